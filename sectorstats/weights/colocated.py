"""Reapply weights to the same rows after each matrix edit without reshuffling the rows.

Rows and weights are bucketed identically on the join key, so each task joins one file of rows to one file of weights.
Hot keys that would skew a bucket are stored separately: their rows keep their input partitioning, and their weights
(one per key) are broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorstats.codes import HORIZONTAL_SECTORS
from sectorstats.operators.joins import join_bucketed_lookup, split_hot_keys
from sectorstats.session import run_concurrently
from sectorstats.storage import TableFolder, scratch_scope
from sectorstats.storage.buckets import BucketedTable
from sectorstats.weights.apply import weighted_columns
from sectorstats.weights.store import WeightStore

_JOIN_KEY = ["geo", "year", "nace_code", "weight_type"]

# Unbucketed tables: the hot keys, their rows, and the rows of non-horizontal sectors.
_AUXILIARY_TABLES = ("hot_keys", "hot_rows", "other_rows")


class ColocatedRowStore:
    """Bucketed storage for long-format rows in an output's ``colocated`` folder.

    Rows must have the columns ``geo``, ``year``, ``nace_code`` and ``weight_type``.
    """

    def __init__(self, output: TableFolder):
        self._folder = output.folder("colocated")
        self._matrix = WeightStore(output)
        self._rows = BucketedTable(output.spark, f"{self._folder.path}/rows")
        self._weights = BucketedTable(output.spark, f"{self._folder.path}/weights")

    def _side_versions(self) -> dict[str, str | None]:
        return {name: self._folder.table(name).version() for name in _AUXILIARY_TABLES}

    def exists(self) -> bool:
        """Return whether the bucketed and auxiliary tables all come from the same completed save."""
        return self._rows.notes() == self._side_versions()

    def save(self, long_df: DataFrame, n_buckets: int | None = None) -> None:
        """Overwrite the stored rows.

        Only horizontal-sector rows are shuffled. ``n_buckets`` defaults to the number of shuffle partitions.
        """
        spark = long_df.sparkSession
        n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        long_df = long_df.withColumn("year", F.col("year").cast("int"))
        is_horizontal = F.col("nace_code").isin(*HORIZONTAL_SECTORS).eqNullSafe(True)
        with scratch_scope(spark):
            hot_keys, hot_rows, regular_rows = split_hot_keys(
                long_df.where(is_horizontal), _JOIN_KEY, n_buckets
            )
            run_concurrently(
                spark,
                lambda: self._folder.table("hot_keys").save(hot_keys),
                lambda: self._folder.table("hot_rows").save(hot_rows),
                lambda: self._folder.table("other_rows").save(
                    long_df.where(~is_horizontal)
                ),
            )
            self._rows.save(regular_rows, _JOIN_KEY, n_buckets, self._side_versions())

    def _current_weights(self) -> DataFrame:
        """Return the weights bucketed like the rows, rewriting them only if the matrix or bucket count has changed."""
        weights = self._matrix.weights()
        if weights is None:
            raise FileNotFoundError(
                f"no weight matrix has been saved at {self._matrix.table.path}"
            )
        metadata = {
            "matrix": self._matrix.table.version(),
            "n_buckets": self._rows.n_buckets(),
        }
        if self._weights.notes() != metadata:
            weights = weights.withColumnsRenamed(
                {"horizontal_code": "nace_code", "weight": "stored"}
            )
            self._weights.save(
                weights.select(*_JOIN_KEY, "stored"),
                _JOIN_KEY,
                metadata["n_buckets"],
                metadata,
            )
        return self._weights.read()

    def weighted(self) -> DataFrame:
        """Return all saved rows with ``sector_class``, ``weight`` and ``weighted_value``, using the current matrix."""
        hot_keys, hot_rows, other_rows = map(self._folder.read, _AUXILIARY_TABLES)
        joined = join_bucketed_lookup(
            hot_keys, hot_rows, self._rows.read(), self._current_weights()
        )
        all_rows = joined.unionByName(other_rows, allowMissingColumns=True)
        return all_rows.select(*other_rows.columns, *weighted_columns(F.col("stored")))
