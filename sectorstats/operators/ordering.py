"""Sorting and row numbering for skewed data, where a single group may be far too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorstats.operators.joins import lookup_join
from sectorstats.storage import materialized

# A sort sends identical rows to the same partition, so duplicates are split into batches of at most this size.
COPIES_PER_BUNDLE = 100_000


def sort_and_explode_copies(
    df: DataFrame, order_by: Sequence[Column | str], bundle: int = COPIES_PER_BUNDLE
) -> DataFrame:
    """Sort the rows, then explode each into ``copies`` identical rows.

    Duplicates are shuffled as counts, and a row with a very high count is still spread across several tasks.
    """
    copies = F.col("copies")
    batch_size = F.least(copies - F.col("_dealt"), F.lit(bundle)).cast("int")
    return (
        df.groupBy(*df.drop("copies").columns)
        .agg(F.sum(copies).alias("copies"))
        .withColumn(
            "_dealt", F.explode(F.sequence(F.lit(0), copies - 1, F.lit(bundle)))
        )
        .orderBy(*order_by, "_dealt")
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), batch_size)))
        .drop("copies", "_dealt", "_copy")
    )


def add_row_numbers_across_files(
    df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` and the ``group_size`` to rows read from sorted files.

    Each row must have its file name in ``_file`` and its index within that file in ``_index``. The files
    must be sorted by the non-null ``group_cols`` first. The window runs only over row counts per group
    and file, so a window partition has one row per file regardless of the group's size.
    """
    # Spark names each file after the task that wrote it. Sort numerically, as the number may exceed five digits.
    task_number = F.regexp_extract("_file", "^part-([0-9]+)", 1).try_cast("long")
    group_window = Window.partitionBy(*group_cols)
    n_rows = F.col("n_rows")
    offset = (
        F.sum(n_rows).over(group_window.orderBy(task_number, "_file"))
        - n_rows
        - F.col("first_index")
    )
    offsets = (
        df.groupBy(*group_cols, "_file")
        .agg(F.count("*").alias("n_rows"), F.min("_index").alias("first_index"))
        .select(
            *group_cols,
            "_file",
            offset.alias("_offset"),
            F.sum(n_rows).over(group_window).alias("group_size"),
        )
    )
    numbered_df = df.join(offsets, [*group_cols, "_file"]).withColumn(
        "position", F.col("_offset") + F.col("_index") + 1
    )
    return numbered_df.drop("_file", "_index", "_offset")


def add_parquet_row_numbers(
    parquet_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Apply ``add_row_numbers_across_files`` to a DataFrame read directly from sorted Parquet files."""
    metadata_cols = {
        "_file": F.col("_metadata.file_name"),
        "_index": F.col("_metadata.row_index"),
    }
    return add_row_numbers_across_files(
        parquet_df.withColumns(metadata_cols), group_cols
    )


def add_csv_row_numbers(csv_df: DataFrame) -> DataFrame:
    """Apply ``add_row_numbers_across_files`` to freshly read CSV files. Each task indexes its file as it reads it."""
    indexed_df = csv_df.withColumns(
        {
            "_file": F.col("_metadata.file_name"),
            "_index": F.monotonically_increasing_id(),
        }
    )
    return add_row_numbers_across_files(materialized(indexed_df))


def add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    scratch_path: str | None = None,
) -> DataFrame:
    """Compute the equivalent of ``row_number`` and ``count`` over a window, spreading large groups across tasks.

    The sorted rows are written to ``scratch_path`` (a new working directory by default), then read back and numbered.
    """
    return add_parquet_row_numbers(
        materialized(df.orderBy(*group_cols, *order_by), scratch_path), group_cols
    )


def add_rank_and_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, identity: str
) -> DataFrame:
    """Add ``place`` (rank by descending value, with ties sharing a rank), ``group_size`` and ``group_median``.

    All three are exact and derived from row numbers. The ``identity`` column must be unique within a group.
    """
    numbered_df = materialized(
        add_row_numbers(df, group_cols, [F.desc(value_col), identity])
    )
    ranks = numbered_df.groupBy(*group_cols, value_col).agg(
        F.min("position").alias("place")
    )
    middle_rows = numbered_df.where(
        (2 * F.col("position") - F.col("group_size")).between(0, 2)
    )
    medians = middle_rows.groupBy(*group_cols).agg(
        F.avg(value_col).alias("group_median")
    )
    return lookup_join(
        lookup_join(numbered_df.drop("position"), ranks, [*group_cols, value_col]),
        medians,
        group_cols,
    )
