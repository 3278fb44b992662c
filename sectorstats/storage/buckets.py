"""Bucketed tables, which Spark can join on their bucket keys without a shuffle."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sectorstats.storage.folders import new_scratch_path
from sectorstats.storage.versions import VersionStore


class BucketedTable:
    """A Parquet table with one file per bucket, versioned like ``SavedTable``.

    Spark only gets bucketing metadata from its catalog. The table is registered there as an external table just
    while it is being written or opened, so it needs no persistent metastore and any session can read it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._versions = VersionStore(spark, path)

    def _current(self) -> dict:
        manifest = self._versions.current()
        if manifest is None:
            raise FileNotFoundError(f"no table has been saved at {self._versions.path}")
        return manifest

    def notes(self) -> dict:
        """Return the custom metadata stored with the current version."""
        return (self._versions.current() or {}).get("notes", {})

    def n_buckets(self) -> int:
        return self._current()["n_buckets"]

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        table_name = f"sectorstats_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def save(
        self,
        df: DataFrame,
        keys: Sequence[str],
        n_buckets: int,
        metadata: Mapping | None = None,
    ) -> None:
        """Overwrite the table. Each bucket is written by a single task, so the keys must not be skewed."""

        def write_version(version: str) -> dict:
            writer = (
                df.repartition(n_buckets, *keys)
                .write.bucketBy(n_buckets, *keys)
                .sortBy(*keys)
            )
            with self._catalog_entry() as table_name:
                writer.saveAsTable(
                    table_name,
                    "parquet",
                    path=f"{self._versions.qualified()}/{version}",
                )
            layout = {
                "schema": df.schema.jsonValue(),
                "keys": list(keys),
                "n_buckets": n_buckets,
            }
            return {**layout, "notes": dict(metadata or {})}

        self._versions.add(write_version)

    def read(self) -> DataFrame:
        manifest = self._current()
        schema_ddl = StructType.fromJson(manifest["schema"]).toNullable().toDDL()
        keys = ", ".join(f"`{key}`" for key in manifest["keys"])
        location = f"{self._versions.qualified()}/{manifest['version']}"
        with self._catalog_entry() as table_name:
            bucket_spec = f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {manifest['n_buckets']} BUCKETS"
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {bucket_spec} LOCATION {{path}}",
                path=location,
            )
            return self.spark.table(table_name)


def materialize_bucketed(
    df: DataFrame, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Materialize a DataFrame like ``materialized``, bucketed by the keys of an upcoming join."""
    table = BucketedTable(df.sparkSession, new_scratch_path(df.sparkSession))
    table.save(df, keys, n_buckets)
    return table.read()
