"""Fetch and publish datasets: the initial release, restarts after a failed fetch, and subsequent releases.

An output folder caches the latest valid response for each slice in ``current_answers``. A response is valid if it has
status 200 and a well-formed document, even an empty one. ``failed_requests`` records the failure reason for every
other request in the last fetch.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorstats.operators.reshape import AREA_YEAR_KEY, union_totals
from sectorstats.operators.slicing import SLICE_COLUMNS
from sectorstats.operators.supersede import find_contained_slices
from sectorstats.plans.catalog import DATASETS
from sectorstats.plans.dataset import Dataset, get_cube_codes
from sectorstats.plans.full_run import run_pipeline, reconcile_answers
from sectorstats.plans.publish import DatasetStore
from sectorstats.session import cube_partition_settings, repartition_by_cell_count
from sectorstats.sources import jsonstat
from sectorstats.sources.ingest import (
    Service,
    resolve_request_outcomes,
    get_fetch_journal,
    make_replay_service,
)
from sectorstats.sources.requests import with_slices
from sectorstats.sources.tables import InputTables
from sectorstats.storage import TableFolder, materialized, output_folder, scratch_scope

log = logging.getLogger(__name__)

_TOTALS_SCHEMA = (
    "dataset string, country_code string, country_name string, year int, breakdown_1 string, breakdown_2 string,"
    " total_weighted double, total_unweighted double, unit string"
)

# Approximate memory footprint of one request, including its filter lists, measured in cells.
_CELLS_PER_REQUEST = 20


@dataclass(frozen=True)
class PublishResult:
    """Each dataset's ``status`` (saved, failed or not_run) and failed request count, plus the failed cubes."""

    status: dict[str, str]
    failed_requests: dict[str, int]
    failed_cubes: list[str]


def _flag_cached_requests(
    requests: DataFrame, cached_responses: DataFrame
) -> DataFrame:
    """Add ``has_earlier``: whether the request has a cached response, its own or an earlier request's for its slice."""
    join_keys = ["slice_id", "request_id"]
    inherited_slices = (
        cached_responses.select(join_keys)
        .join(requests, join_keys, "left_anti")
        .select("slice_id")
        .distinct()
    )
    cached_keys = (
        cached_responses.select(join_keys)
        .union(requests.join(inherited_slices, "slice_id").select(join_keys))
        .distinct()
    )
    cache_flags = cached_keys.withColumn("has_earlier", F.lit(True))
    return requests.join(cache_flags, join_keys, "left").fillna({"has_earlier": False})


def _get_retained_responses(
    cached_responses: DataFrame, new_responses: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the cached responses to retain alongside those of a new release.

    A response is dropped when its slice has a new response. If the release no longer requests its slice, it is flagged
    ``is_outdated``: it is dropped if a single new slice contains it, and otherwise still applies to the cells outside
    the new slices.
    """
    retained = cached_responses.join(
        new_responses.select("slice_id").distinct(), "slice_id", "left_anti"
    )
    retired_slices = materialized(
        cached_responses.select(*SLICE_COLUMNS)
        .distinct()
        .join(requests.select("slice_id"), "slice_id", "left_anti")
    )
    if retired_slices.isEmpty():
        return retained
    return (
        retained.join(
            find_contained_slices(retired_slices, new_responses),
            "slice_id",
            "left_anti",
        )
        .join(
            retired_slices.select("slice_id", F.lit(True).alias("is_retired")),
            "slice_id",
            "left",
        )
        .withColumn("is_outdated", F.coalesce("is_retired", "is_outdated"))
        .drop("is_retired")
    )


def fetch_responses(
    requests: DataFrame, service: Service, output: TableFolder, force: bool = False
) -> DataFrame:
    """Send the requests with no valid cached response (all of them with ``force``) and return those that failed.

    A slice is identified by its cube, endpoint and filters, regardless of which job or command fetched it. With
    ``force``, a valid response supersedes the earlier ones. If the request fails, they are retained and the request
    is flagged ``has_earlier``.
    """
    cache_table = output.table("current_answers", partition_by="cube_code")
    cached_responses = cache_table.read() if cache_table.exists() else None
    requests = with_slices(requests)
    to_fetch = (
        requests.withColumn("has_earlier", F.lit(False))
        if cached_responses is None
        else _flag_cached_requests(requests, cached_responses)
    )
    has_geo_filter = F.exists(
        "params", lambda param: (param.dim == "geo") & param.code.isNotNull()
    ).eqNullSafe(True)

    with cube_partition_settings(output.spark), scratch_scope(output.spark):
        to_fetch = materialized(
            to_fetch if force else to_fetch.where(~F.col("has_earlier"))
        )
        responses = service(to_fetch, get_fetch_journal(output, "current_answers"))
        request_metadata = to_fetch.select(
            "request_id",
            "slice_id",
            "filters",
            "has_earlier",
            has_geo_filter.alias("names_area"),
        )
        outcomes = materialized(
            resolve_request_outcomes(to_fetch, responses).join(
                request_metadata, "request_id"
            )
        )
        succeeded = outcomes.where(F.col("outcome") == "landed").select(
            "response_id", "slice_id", "filters"
        )
        new_responses = materialized(
            responses.dropDuplicates(["response_id"]).join(succeeded, "response_id")
        )
        parse_errors = (
            jsonstat.parse_responses(new_responses)
            .select("response_id", "fault")
            .where(F.col("fault").isNotNull())
        )

        outcome = F.col("outcome")
        reason = F.when(outcome == "pending", "pending").when(
            outcome == "failed", "http_error"
        )
        classified = outcomes.join(parse_errors, "response_id", "left").withColumn(
            "reason", F.coalesce(reason, "fault")
        )
        failed_requests = output.table("failed_requests").save(
            classified.dropna(subset="reason").drop("outcome", "fault")
        )

        metadata_columns = {
            "fetch_no": F.lit(cache_table.version_no()),
            "is_outdated": F.lit(False),
        }
        valid_responses = new_responses.join(
            failed_requests, "response_id", "left_anti"
        ).withColumns(metadata_columns)
        if force and cached_responses is not None:
            cache_table.save(
                valid_responses.unionByName(
                    _get_retained_responses(cached_responses, valid_responses, to_fetch)
                )
            )
        else:
            cache_table.append(valid_responses)
    return failed_requests


def publish_fetched(
    tables: InputTables,
    output: TableFolder,
    datasets: Sequence[Dataset] = DATASETS,
    force: bool = False,
    strict: bool = False,
    **run_options,
) -> PublishResult:
    """Call ``run_pipeline`` on the fetched responses, stopping at the first dataset that reads a failed cube.

    Such a dataset would be empty or incomplete. A cube fails if it has no responses, or if a request for all areas
    has no response. With ``strict``, any failed request fails its cube. Without ``force``, a saved dataset is always
    reused.
    """
    responses = output.read("current_answers")
    cube_codes = get_cube_codes(datasets)
    causes_gap = ~F.col("names_area") & ~F.col("has_earlier")
    failures_by_cube = (
        output.read("failed_requests")
        .where(F.col("cube_code").isin(cube_codes))
        .groupBy("cube_code")
        .agg(F.count("*").alias("n_failed"), F.bool_or(causes_gap).alias("has_gap"))
        .collect()
    )
    fetched_cubes = output.table("current_answers").partitions()
    failed_cubes = (
        set(cube_codes)
        .difference(fetched_cubes)
        .union(row.cube_code for row in failures_by_cube if row.has_gap or strict)
    )

    reused_names = [] if force else DatasetStore(output).names()
    runnable = list(
        takewhile(
            lambda dataset: dataset.name in reused_names
            or failed_cubes.isdisjoint(get_cube_codes([dataset])),
            datasets,
        )
    )
    if len(runnable) < len(datasets):
        run_options["extract_only"] = True
    run_pipeline(
        tables.replace(cube_responses=responses),
        output,
        force=force,
        datasets=runnable,
        **run_options,
    )

    statuses = ["saved"] * len(runnable) + ["failed"] + ["not_run"] * len(datasets)
    return PublishResult(
        {dataset.name: status for dataset, status in zip(datasets, statuses)},
        {
            dataset.name: sum(
                row.n_failed
                for row in failures_by_cube
                if row.cube_code in get_cube_codes([dataset])
            )
            for dataset in datasets
        },
        sorted(failed_cubes.intersection(get_cube_codes(datasets[len(runnable) :]))),
    )


def fetch_and_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    service: Service | None = None,
    strict: bool = False,
    datasets: Sequence[Dataset] = DATASETS,
) -> DataFrame:
    """Fetch, decode, weight and save the datasets, stopping at the first one that reads a failed cube.

    Returns the saved row totals with each dataset's ``status`` and ``failed_requests``. A dataset with no saved
    rows gets a single row of nulls. Recorded responses are replayed unless a ``service`` is given.
    """
    tables = InputTables(spark, data_dir)
    output = output_folder(spark, output_dir)
    fetch_responses(
        tables["cube_requests"],
        service or make_replay_service(tables["cube_responses"]),
        output,
    )
    result = publish_fetched(tables, output, datasets, strict=strict, extract_only=True)
    if result.failed_cubes:
        log.error(
            "the run stopped, because these cubes failed: %s",
            ", ".join(result.failed_cubes),
        )

    saved_dfs = {
        name: DatasetStore(output).read(name)
        for name, status in result.status.items()
        if status == "saved"
    }
    totals_df = (
        union_totals(saved_dfs)
        if saved_dfs
        else spark.createDataFrame([], _TOTALS_SCHEMA)
    )
    non_empty_names = {
        row.dataset for row in totals_df.select("dataset").distinct().collect()
    }
    placeholder_df = spark.createDataFrame(
        [(name,) for name in result.status if name not in non_empty_names],
        "dataset string",
    )
    status_rows = [
        (name, status, result.failed_requests[name])
        for name, status in result.status.items()
    ]
    status_df = spark.createDataFrame(
        status_rows, "dataset string, status string, failed_requests long"
    )
    return totals_df.unionByName(placeholder_df, allowMissingColumns=True).join(
        F.broadcast(status_df), "dataset"
    )


def fetch_release(
    tables: InputTables,
    output: TableFolder,
    service: Service,
    force: bool = False,
    datasets: Sequence[Dataset] = DATASETS,
) -> DataFrame:
    """Fetch each slice of ``cube_requests`` once, publish from the updated response cache, and return the totals.

    An uncached slice is fetched using its earliest request. With ``force``, every slice is refetched using its
    latest request and every dataset is replaced. Failed slices are reported but do not stop the run.
    """
    request_struct = F.struct(
        "request_id", "cube_code", "comext", "params", "nace_codes"
    )
    selected_request = (F.max_by if force else F.min_by)(
        request_struct, F.struct("requested_at", "request_id")
    )
    requests = tables["cube_requests"]
    partitioned_requests = repartition_by_cell_count(
        with_slices(requests), ["slice_id"], requests.count() * _CELLS_PER_REQUEST
    )
    deduplicated_requests = partitioned_requests.groupBy("slice_id").agg(
        selected_request.alias("request")
    )

    if n_failed := fetch_responses(
        deduplicated_requests.select("request.*"), service, output, force
    ).count():
        log.warning(
            "%d slices could not be fetched; see %s/failed_requests",
            n_failed,
            output.path,
        )
    fetched_tables = tables.replace(cube_responses=output.read("current_answers"))
    run_pipeline(
        fetched_tables, output, force=force, extract_only=True, datasets=datasets
    )
    return union_totals(
        {dataset.name: DatasetStore(output).read(dataset.name) for dataset in datasets}
    )


def release_refetch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    service: Service | None = None,
    datasets: Sequence[Dataset] = DATASETS,
) -> DataFrame:
    """Fetch a new release, republish the datasets, and return each row's old and new totals.

    If the output has no release yet, the initial release is published first. Recorded responses are replayed
    unless a ``service`` is given.
    """
    tables = InputTables(spark, data_dir)
    output = output_folder(spark, output_dir)
    service = service or make_replay_service(tables["cube_responses"])
    join_keys = ["dataset", *AREA_YEAR_KEY, "breakdown_1", "breakdown_2"]
    # Saved versions are immutable, so the old totals can still be read after the forced run.
    old_df = fetch_release(tables, output, service, datasets=datasets)
    new_df = fetch_release(tables, output, service, force=True, datasets=datasets)
    old_df = old_df.drop("unit").withColumnsRenamed(
        {"total_weighted": "old_weighted", "total_unweighted": "old_unweighted"}
    )
    new_df = new_df.drop("unit").withColumnsRenamed(
        {"total_weighted": "new_weighted", "total_unweighted": "new_unweighted"}
    )
    return old_df.join(new_df, join_keys, "full")


def slice_supersede(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile overlapping responses: the latest response whose slice covers a cell replaces or withdraws it.

    Returns every cell found in a valid response, marked 'current' or 'withdrawn'. Failed, malformed and pending
    responses never withdraw cells. The current cells overwrite the output's ``cells`` table, from which datasets can
    be published.
    """
    output = output_folder(spark, output_dir)
    reconcile_answers(InputTables(spark, data_dir), output)
    return output.read("cell_statuses")
