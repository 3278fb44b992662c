"""Persistent storage for the weight matrix."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sectorstats.operators.headers import rename_from_headers
from sectorstats.session import get_max_open_files, concurrent_writer_settings
from sectorstats.sources.csv_records import read_table
from sectorstats.storage import TableFolder
from sectorstats.storage.buckets import BucketedTable
from sectorstats.weights.blend import DEFAULT_BLEND, Blend
from sectorstats.weights.lookup import WEIGHT_KEY, look_up, weights_by_name_or_code
from sectorstats.weights.matrix import (
    BUILT_TYPES,
    to_matrix_schema,
    build_matrix,
    matrix_by_area,
    refresh_matrix,
    resolve_type,
)


def read_edited_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read a matrix from ``*.parquet`` or exported CSV files. CSV record order sets the precedence of duplicate keys."""
    if path.rstrip("/").endswith(".parquet"):
        return to_matrix_schema(spark.read.parquet(path))
    records_df = rename_from_headers(read_table(spark, path))
    return to_matrix_schema(
        records_df.drop("row_no").withColumnRenamed("position", "row_no")
    )


class WeightStore:
    """Read and write the ``weight_matrix`` table of an output folder, partitioned by weight type.

    A failed save leaves the previous matrix intact. Weights are extrapolated with ``blend``, which defaults
    to the blend of the saved matrix, or to ``DEFAULT_BLEND`` if there is none.
    """

    def __init__(self, output: TableFolder, blend: Blend | None = None):
        self.table = output.table("weight_matrix", partition_by="weight_type")
        self._index = BucketedTable(
            output.spark, f"{output.path}/colocated/matrix_index"
        )
        self._given_blend = blend

    def _saved_blend(self) -> Blend:
        metadata = self.table.notes()
        return (
            Blend(metadata["target_year"], tuple(metadata["coefficients"]))
            if "target_year" in metadata
            else DEFAULT_BLEND
        )

    @property
    def blend(self) -> Blend:
        return self._given_blend or self._saved_blend()

    def exists(self) -> bool:
        return self.table.exists()

    def types(self) -> list[str]:
        """Return the stored weight types, including user-defined ones."""
        return self.table.partitions()

    def load(self, weight_type: str | None = None) -> DataFrame:
        """Load the whole matrix, or one weight type by name or alias. The result is empty if the type isn't stored."""
        return to_matrix_schema(
            self.table.read(
                None if weight_type is None else [resolve_type(weight_type)]
            )
        )

    def save(self, matrix_df: DataFrame) -> DataFrame:
        """Overwrite the whole matrix and return it as read back from storage."""
        return self.table.save(matrix_df, asdict(self.blend))

    def save_built(self, shares_df: DataFrame, areas_df: DataFrame) -> DataFrame:
        """Build the matrix from the given shares, save it and return it."""
        with concurrent_writer_settings(self.table.spark):
            # With a lower open-file limit, Spark would sort by type alone, which may reorder the rows within a type.
            build_fn = (
                matrix_by_area
                if get_max_open_files(self.table.spark) > len(BUILT_TYPES)
                else build_matrix
            )
            return self.table.save(
                build_fn(shares_df, areas_df, self.blend),
                {"state": "built", **asdict(self.blend)},
            )

    def save_refreshed(self, edited_df: DataFrame) -> DataFrame:
        """Refresh an edited matrix so that it is ready for use, save it and return it."""
        return self.table.save(
            refresh_matrix(edited_df, self.blend),
            {"state": "refreshed", **asdict(self.blend)},
        )

    def weights(self) -> DataFrame | None:
        """Return the weights to apply to the datasets, or None if no matrix is saved.

        The matrix is refreshed first if it has changed since it was last built or refreshed, or if its blend
        differs. A manually edited matrix may hold an area's code in place of its name, so both are matched.
        """
        if not self.exists():
            return None
        state = (
            self.table.notes().get("state")
            if self.blend == self._saved_blend()
            else None
        )
        if state == "built":
            return self.load().withColumnRenamed("country_code", "geo")
        matrix_df = (
            self.load() if state == "refreshed" else self.save_refreshed(self.load())
        )
        return weights_by_name_or_code(matrix_df, order=["country_code"])

    def look_up(self, keys_df: DataFrame, strict: bool = False) -> DataFrame:
        """Run ``lookup.look_up`` on the saved matrix, which is bucketed once per change to avoid a shuffle per lookup."""
        source_versions = {"matrix": self.table.version()}
        if self._index.notes() != source_versions:
            n_buckets = int(
                keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            self._index.save(
                weights_by_name_or_code(self.load()),
                WEIGHT_KEY,
                n_buckets,
                source_versions,
            )
        return look_up(keys_df, self.load(), strict, self._index)

    def replace_type(self, weight_type: str, weights_df: DataFrame) -> DataFrame:
        """Overwrite only the partition of one weight type, given by name or alias, and return the whole matrix."""
        weight_type = resolve_type(weight_type)
        partition_df = to_matrix_schema(
            weights_df.withColumn("weight_type", lit(weight_type))
        )
        return self.table.replace_partitions(
            partition_df, [weight_type], asdict(self.blend)
        )
