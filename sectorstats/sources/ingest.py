"""Process a table of requests according to the service's retry policy and land the responses.

The service queues requests for large slices and reports this in the response. Queued requests are retried
once; all other requests get a single attempt.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorstats.session import run_concurrently
from sectorstats.sources.requests import endpoint, query_string
from sectorstats.storage import SavedTable, TableFolder

# A response means "queued" if it has one of these statuses and its body contains the marker (case-insensitive).
QUEUED_STATUSES = (400, 413)
QUEUED_MARKER = "ASYNCHRONOUS"

# Takes the outstanding requests and returns their responses in the ``cube_responses`` schema. A service may checkpoint
# its progress in the given journal table; an interrupted fetch receives the same journal on restart.
Service = Callable[[DataFrame, SavedTable], DataFrame]

_REQUEST_COLUMNS = ("request_id", "cube_code", "endpoint", "query")


def make_replay_service(responses: DataFrame) -> Service:
    """Create a service that replays recorded responses without network access."""
    return lambda requests, journal: responses


def get_fetch_journal(output: TableFolder, table_name: str) -> SavedTable:
    """Return the journal for the fetch that will write the next version of the given table."""
    return output.folder("journals").table(
        f"{table_name}_after_{output.table(table_name).version_no()}"
    )


def is_queued() -> Column:
    """Return whether a response indicates that its request was queued."""
    return F.col("http_status").isin(*QUEUED_STATUSES) & F.upper("body").contains(
        QUEUED_MARKER
    )


def resolve_request_outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each request's final attempt, its response, and the outcome: landed, failed or pending.

    If an attempt has multiple responses, the one with the lowest ID is used.
    """
    attempt = F.col("attempt")
    response = F.col("answer")
    was_queued = F.col("first.queued")
    attempts = (
        responses.withColumn(
            "answer",
            F.struct("response_id", "http_status", is_queued().alias("queued")),
        )
        .groupBy("request_id")
        .agg(
            F.min(F.when(attempt == 1, response)).alias("first"),
            F.min(F.when(attempt == 2, response)).alias("retry"),
        )
    )
    outcome = (
        F.when(response.isNull(), "pending")
        .when(response["http_status"] == 200, "landed")
        .otherwise("failed")
    )
    return (
        requests.select(
            "request_id",
            "cube_code",
            endpoint().alias("endpoint"),
            query_string().alias("query"),
        )
        .join(attempts, "request_id", "left")
        .withColumn("attempt", F.when(was_queued, 2).otherwise(1))
        .withColumn(
            "answer", F.when(was_queued, F.col("retry")).otherwise(F.col("first"))
        )
        .select(
            *_REQUEST_COLUMNS,
            "attempt",
            "answer.response_id",
            "answer.http_status",
            outcome.alias("outcome"),
        )
    )


def get_landed_responses(output: TableFolder) -> SavedTable:
    """Return the table of landed responses, partitioned by cube. It can be decoded like ``cube_responses``."""
    return output.table("landed", partition_by="cube_code")


def ingest(requests: DataFrame, service: Service, output: TableFolder) -> DataFrame:
    """Fetch the requests that have not landed yet and return the outcomes of all requests.

    Each successful response is appended once to the ``get_landed_responses`` table. Failed requests are written
    to ``failed_requests`` with their status and retried on the next run.
    """
    landed = get_landed_responses(output)
    existing = landed.read() if landed.exists() else None
    outstanding = (
        requests
        if existing is None
        else requests.join(existing, "request_id", "left_anti")
    )

    responses = service(outstanding, get_fetch_journal(output, "landed"))
    outcomes = output.table("last_outcomes").save(
        resolve_request_outcomes(outstanding, responses)
    )
    bodies = responses.where(F.col("http_status") == 200).select(
        "response_id", "received_at", "body"
    )
    newly_landed = outcomes.where(F.col("outcome") == "landed").join(
        bodies.dropDuplicates(["response_id"]), "response_id"
    )
    run_concurrently(
        requests.sparkSession,
        lambda: landed.append(newly_landed),
        lambda: output.table("failed_requests").save(
            outcomes.where(F.col("outcome") == "failed")
        ),
    )
    if existing is None:
        return outcomes
    return outcomes.unionByName(
        existing.join(requests, "request_id", "left_semi").select(*outcomes.columns)
    )
