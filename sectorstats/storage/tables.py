"""Versioned Parquet tables with atomic writes, and the directories that contain them."""

import re
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sectorstats.storage.folders import (
    Folder,
    scratch_folder,
    scratch_scope,
    new_scratch_path,
    work_folder,
)
from sectorstats.storage.versions import VersionStore, version_number

# Spark's placeholder for an empty partition value in directory names.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Readers skip whole pages using min/max statistics, so clustered tables use small pages.
_ROWS_PER_PAGE = 4096

# Parquet only writes a Bloom filter if a column has too many distinct values for dictionary encoding.
# Otherwise the dictionary serves the same purpose.
_VALUES_PER_BLOOM_FILTER = 100_000


def _partition_value(folder: str) -> str:
    value = unquote(folder.rpartition("=")[2])
    return "" if value == _EMPTY_PARTITION else value


def _filter_partition_folders(
    partition_values: Collection, folders: Sequence[str]
) -> list[str]:
    selected_values = set(map(str, partition_values))
    return [folder for folder in folders if _partition_value(folder) in selected_values]


def _data_skipping_options(columns: Sequence[str]) -> dict[str, int | bool]:
    options = {"parquet.page.row.count.limit": _ROWS_PER_PAGE}
    for column in columns:
        options[f"parquet.bloom.filter.enabled#{column}"] = True
        options[f"parquet.bloom.filter.expected.ndv#{column}"] = (
            _VALUES_PER_BLOOM_FILTER
        )
    return options


def _escape_glob(path: str) -> str:
    return re.sub(r"([{}\[\]*?\\])", r"\\\1", path)


class SavedTable:
    """A Parquet table, optionally partitioned by one non-null column.

    Every write commits a new version (see ``storage.versions``) and returns the table read back from
    storage. Unchanged directories are shared with the previous version.

    With ``cluster_by``, each file is sorted by those columns, which needs no shuffle. Filters on them can then skip
    non-matching pages and row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.partition_by = partition_by
        self.cluster_by = cluster_by
        self._versions = VersionStore(spark, path)
        self.path = self._versions.path

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._versions.current() is not None

    def notes(self) -> dict:
        """Return the custom metadata stored with the current version."""
        return (self._versions.current() or {}).get("notes", {})

    def version(self) -> str | None:
        """Return the current version name, which downstream tables can record to track lineage."""
        return (self._versions.current() or {}).get("version")

    def version_no(self) -> int:
        """Return the version number, which increases with every commit; 0 before the first."""
        version = self.version()
        return version_number(version) if version else 0

    def folders(self) -> list[str]:
        """Return the current version's data directories, relative to ``path``."""
        return (self._versions.current() or {}).get("folders", [])

    def partitions(self) -> list[str]:
        """Return the partition values from the manifest, without scanning any data."""
        return sorted({_partition_value(folder) for folder in self.folders()})

    def superseded_versions(self) -> list[str]:
        """Return the paths of older versions that are no longer referenced, for a retention job to delete."""
        manifest = self._versions.current()
        if manifest is None:
            return []
        referenced_versions = {
            folder.partition("/")[0] for folder in manifest["folders"]
        }
        return [
            f"{self.path}/{name}"
            for name in self._versions.before(manifest["version"])
            if name not in referenced_versions
        ]

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table, or only the given partitions. Other partitions are pruned before file listing."""
        manifest = self._versions.current()
        if manifest is None:
            raise FileNotFoundError(f"no table has been saved at {self.path}")
        if partitions is None:
            return self._read(manifest)
        folders = _filter_partition_folders(partitions, manifest["folders"])
        return (
            self._read(manifest | {"folders": folders})
            if folders
            else self._read(manifest).limit(0)
        )

    def save(self, rows: DataFrame, metadata: Mapping | None = None) -> DataFrame:
        """Overwrite the whole table. Sort order is preserved across files in filename order."""
        return self._write(rows, [], metadata)

    def append(self, rows: DataFrame) -> DataFrame:
        return self._write(rows, self.folders(), self.notes())

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_values: Collection,
        metadata: Mapping | None = None,
    ) -> DataFrame:
        """Overwrite the given partitions with ``rows``, without rewriting the others."""
        folders = self.folders()
        return self._write(
            rows,
            sorted(
                set(folders).difference(
                    _filter_partition_folders(partition_values, folders)
                )
            ),
            metadata,
        )

    def _write(
        self, rows: DataFrame, retained_folders: Sequence[str], metadata: Mapping | None
    ) -> DataFrame:
        writer = rows.write
        if self.cluster_by:
            sort_columns = (
                [self.partition_by, *self.cluster_by]
                if self.partition_by
                else self.cluster_by
            )
            writer = rows.sortWithinPartitions(*sort_columns).write.options(
                **_data_skipping_options(self.cluster_by)
            )

        def write_version(version: str) -> dict:
            writer.parquet(f"{self.path}/{version}", partitionBy=self.partition_by)
            new_folders = [version]
            if self.partition_by:
                names = self._versions.subfolders(version)
                new_folders = [
                    f"{version}/{name}"
                    for name in names
                    if name.startswith(f"{self.partition_by}=")
                ]
            return {
                "schema": rows.schema.jsonValue(),
                "partition_by": self.partition_by,
                "folders": [*retained_folders, *new_folders],
                "notes": dict(metadata or {}),
            }

        return self._read(self._versions.add(write_version))

    def _read(self, manifest: dict) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        folders = manifest["folders"] or [manifest["version"]]
        paths = [_escape_glob(f"{self.path}/{folder}") for folder in folders]
        reader = self.spark.read.schema(schema)
        if not manifest["partition_by"]:
            return reader.parquet(*paths)
        df = reader.option("basePath", self.path).parquet(*paths).select(*schema.names)
        if "" in map(_partition_value, folders):
            return df.fillna("", subset=[manifest["partition_by"]])
        return df


class TableFolder:
    """A directory of saved tables and nested table directories, accessed by name."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def table(
        self, name: str, partition_by: str | None = None, cluster_by: Sequence[str] = ()
    ) -> SavedTable:
        return SavedTable(self.spark, f"{self.path}/{name}", partition_by, cluster_by)

    def folder(self, name: str) -> "TableFolder":
        return TableFolder(self.spark, f"{self.path}/{name}")

    def names(self) -> list[str]:
        """List the tables that have a committed version."""
        return [
            name
            for name in Folder(self.spark, self.path).subfolders()
            if self.table(name).exists()
        ]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def read_all(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in self.names()}


def output_folder(spark: SparkSession, output_dir: str | None) -> TableFolder:
    """Where a job saves: the given folder, else a new one under ``spark.checkpoint.dir``."""
    return TableFolder(spark, output_dir or work_folder(spark, "output"))


def materialized(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to ``path`` (by default a ``new_scratch_path``) and read it back.

    This truncates the lineage in a way that survives executor loss, and gives Spark accurate size statistics.
    """
    spark = rows.sparkSession
    return SavedTable(spark, path or new_scratch_path(spark)).save(rows)


def result_of(spark: SparkSession, compute_fn: Callable[[], DataFrame]) -> DataFrame:
    """Run ``compute_fn``, materialize its result and delete the intermediate tables that it wrote."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return materialized(compute_fn(), path)


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for reuse by several actions within a block, and delete the table on exit."""
    with scratch_folder(rows.sparkSession, "step") as path:
        yield materialized(rows, path)
