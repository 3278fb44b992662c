"""Fetch from the live statistics API in batches, persisting each batch as it completes."""

import math
import time
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sectorstats.sources import client as client_module
from sectorstats.sources.client import RESPONSE_SCHEMA, Client, utc_now
from sectorstats.sources.ingest import is_queued
from sectorstats.sources.requests import query_string
from sectorstats.storage import SavedTable, scratch_folder

# Pickle the client module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(client_module)

# Public Eurostat endpoints: the standard one for most cubes, and Comext for trade cubes.
STANDARD_URL = "https://ec.europa.eu/eurostat/api/dissemination/statistics/1.0/data"
COMEXT_URL = (
    "https://ec.europa.eu/eurostat/api/comext/dissemination/statistics/1.0/data"
)

_RESPONSE_SPARK_SCHEMA = from_arrow_schema(RESPONSE_SCHEMA, prefer_timestamp_ntz=True)
_REQUEST_COLUMNS = ["request_id", "cube_code", "url"]


@dataclass(frozen=True)
class LiveService:
    """A service for ``ingest`` that sends one GET per request to ``<endpoint URL>/<cube>?<query>``.

    Requests are sent in batches of about ``wave_size``. Each batch runs as ``connections`` tasks and is then appended
    to the journal, so a task failure or restart repeats only part of one batch. Queued requests are retried together
    in further batches after a single wait, once the latest queued response is ``retry_after_seconds`` old.
    """

    standard_url: str = STANDARD_URL
    comext_url: str = COMEXT_URL
    connections: int = 4
    client: Client = Client()
    retry_after_seconds: float = 30
    wave_size: int = 2000

    def __call__(self, requests: DataFrame, journal: SavedTable) -> DataFrame:
        base_url = F.when(F.col("comext"), self.comext_url.rstrip("/")).otherwise(
            self.standard_url.rstrip("/")
        )
        url = F.concat(
            base_url,
            F.lit("/"),
            F.url_encode("cube_code"),
            F.lit("?"),
            query_string(escaped=True),
        )
        request_urls = requests.select("request_id", "cube_code", url.alias("url"))
        if not journal.exists():
            journal.save(
                requests.sparkSession.createDataFrame([], _RESPONSE_SPARK_SCHEMA)
            )

        def read_responses() -> DataFrame:
            return journal.read().join(request_urls, _REQUEST_COLUMNS, "left_semi")

        def get_unsent_attempts(candidates: DataFrame, attempt: int) -> DataFrame:
            attempts = candidates.withColumn("attempt", F.lit(attempt))
            return attempts.join(
                journal.read(), [*_REQUEST_COLUMNS, "attempt"], "left_anti"
            )

        self._send(get_unsent_attempts(request_urls, 1), journal)
        retries = get_unsent_attempts(
            read_responses().where((F.col("attempt") == 1) & is_queued()), 2
        )
        self._wait_until_due(retries)
        self._send(retries, journal)
        response_id = F.xxhash64("request_id", "attempt", "received_at").alias(
            "response_id"
        )
        return read_responses().select(response_id, "*").drop("url")

    def _wait_until_due(self, retries: DataFrame) -> None:
        (last_queued_at,) = retries.agg(F.max("received_at")).first()
        if last_queued_at is not None:
            # Clamp to zero because an executor's clock may be ahead of the driver's.
            elapsed_seconds = max((utc_now() - last_queued_at).total_seconds(), 0)
            time.sleep(max(self.retry_after_seconds - elapsed_seconds, 0))

    def _send(self, attempts: DataFrame, journal: SavedTable) -> None:
        n_batches = math.ceil(attempts.count() / self.wave_size)
        if not n_batches:
            return
        batched = attempts.select(
            *_REQUEST_COLUMNS,
            "attempt",
            F.pmod(F.xxhash64("request_id"), F.lit(n_batches)).alias("wave")
        )
        with scratch_folder(journal.spark, "waves") as scratch:
            batches = SavedTable(journal.spark, scratch, partition_by="wave")
            batches.save(batched.repartition("wave"))
            for batch_id in batches.partitions():
                batch = batches.read([batch_id]).repartition(
                    self.connections, "request_id"
                )
                journal.append(
                    batch.mapInArrow(self.client.ask_all, _RESPONSE_SPARK_SCHEMA)
                )
