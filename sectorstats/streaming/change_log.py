"""Streaming sink: a merge-on-read table to which each micro-batch appends only its changed rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorstats.session import default_settings
from sectorstats.storage import Folder, TableFolder, scratch_scope

# When the table would exceed this many batches, the most recent ones are compacted into one.
_MAX_BATCHES = 16

# State never expires, so keep it on disk instead of the executor heap, and upload only each batch's changes.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


class ChangeLog:
    """A changelog table partitioned by ``batch_no``.

    ``merge_fn`` reduces any range of consecutive batches to one row per key, as if they had been a single batch.
    """

    def __init__(
        self,
        output: TableFolder,
        name: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        cluster_by: Sequence[str] = (),
    ):
        self.saved = output.table(name, "batch_no", cluster_by)
        self._fold = merge_fn

    def add(self, changes_df: DataFrame, batch_no: int) -> None:
        """Write a batch idempotently: if Spark replays it after a restart, the earlier attempt is overwritten."""
        self._compact(before=batch_no)
        self.saved.replace_partitions(
            changes_df.withColumn("batch_no", F.lit(batch_no).cast("long")), [batch_no]
        )

    def _compact(self, before: int) -> None:
        """Compact from the oldest batch no larger than all later ones combined, so rows get O(log n) rewrites."""
        folder_by_batch = {
            int(folder.rpartition("=")[2]): folder for folder in self.saved.folders()
        }
        batch_nos = sorted(
            batch_no for batch_no in folder_by_batch if batch_no < before
        )
        if len(batch_nos) < _MAX_BATCHES:
            return
        sizes = [
            Folder(self.saved.spark, self.saved.path).size_of(folder_by_batch[batch_no])
            for batch_no in batch_nos
        ]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        compacted_df = self._fold(self.saved.read(batch_nos[start:])).withColumn(
            "batch_no", F.lit(batch_nos[-1]).cast("long")
        )
        self.saved.replace_partitions(compacted_df, batch_nos[start:])

    def follow(
        self,
        stream_df: DataFrame,
        compute_changes: Callable[[DataFrame, int], DataFrame],
        interval: str | None = None,
    ) -> DataFrame:
        """Write each micro-batch's changes, resuming from this table's checkpoint, and return the merged table.

        The query stops once all available data is processed. With a trigger ``interval``, it runs until stopped.
        """
        spark = stream_df.sparkSession

        def write_batch(batch_df: DataFrame, batch_no: int) -> None:
            with scratch_scope(spark):
                self.add(compute_changes(batch_df, batch_no), batch_no)

        writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with default_settings(spark, _ROCKSDB_STATE_SETTINGS):
            query = writer.option(
                "checkpointLocation", f"{self.saved.path}/_checkpoint"
            ).start()
        query.awaitTermination()
        if not self.saved.exists():
            write_batch(spark.createDataFrame([], stream_df.schema), -1)
        return self._fold(self.saved.read())
