"""Directory utilities for any file system that Spark supports: local disk, HDFS or an object store."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# The directory of the innermost ``scratch_scope`` and the paths of the checkpoints created in that scope.
_SCRATCH_SCOPE: ContextVar[tuple[str, list[str]] | None] = ContextVar(
    "scratch_scope", default=None
)


class Folder:
    """A thin Hadoop FileSystem wrapper for file operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._locate().getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _locate(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def _remove(self) -> None:
        self._file_system.delete(self._locate(), True)

    def qualified(self) -> str:
        """Return the fully qualified path in the format that Spark expects."""
        return self._file_system.makeQualified(self._locate()).toString()

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI for readers other than Spark."""
        return self._file_system.makeQualified(self._locate()).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._locate(name))

    def subfolders(self, name: str = "") -> list[str]:
        """List the subdirectory names of this directory or its child ``name``; empty if it does not exist."""
        if not self.has(name):
            return []
        entries = self._file_system.listStatus(self._locate(name))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def size_of(self, name: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._file_system.getContentSummary(self._locate(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = self._locate(f"{name}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._locate(name)):
            raise OSError(f"could not write {self.path}/{name}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder that ``spark.checkpoint.dir`` names; afterwards ``DataFrame.checkpoint`` can be used.

    A cluster has to set it. A local session without one gets a temporary folder until Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="sectorstats-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, where tables outlive a lost executor.

    All those of one application lie in one folder, which can be dropped once the application has ended.
    """
    return f"{ensure_checkpoint_dir(spark)}/sectorstats-{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new work directory and delete it on exit. DataFrames used after the block must not read from it."""
    folder = Folder(spark, work_folder(spark, purpose))
    try:
        yield folder.path
    finally:
        folder._remove()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all intermediate tables written in the block, including those written by helpers."""
    with scratch_folder(spark, "steps") as path:
        checkpoint_paths: list[str] = []
        token = _SCRATCH_SCOPE.set((path, checkpoint_paths))
        try:
            yield
        finally:
            _SCRATCH_SCOPE.reset(token)
            for checkpoint_path in checkpoint_paths:
                Folder(spark, checkpoint_path)._remove()


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. The innermost ``scratch_scope`` deletes the files on exit, since Spark does not."""
    ensure_checkpoint_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if scope := _SCRATCH_SCOPE.get():
        scope[1].append(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique intermediate table path in the innermost ``scratch_scope``, or else a new work directory."""
    scope = _SCRATCH_SCOPE.get()
    return f"{scope[0]}/{uuid.uuid4().hex}" if scope else work_folder(spark, "step")
