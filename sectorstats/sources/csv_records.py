"""Split CSV files of any size into records and fields using built-in Spark functions.

Spark's CSV reader cannot split a file with multiline fields, so it reads the whole file in a single task.
"""

import csv
import io

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from sectorstats.operators.ordering import add_row_numbers_across_files
from sectorstats.storage import materialized

# RFC 4180. Possessive quantifiers prevent backtracking, so matching runs in linear time without growing the stack.
_OPEN_QUOTED_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTED_PATTERN}")?+(?:[^,\r\n]++|\r(?!\n))*+'
RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_UNCLOSED_QUOTE_PATTERN = (
    rf'^(?:(?:{_OPEN_QUOTED_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTED_PATTERN}\z'
)


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes."""
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), quoted_fields).otherwise(F.split(record, ","))


def unquoted(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unescaped).otherwise(field)


def _propagate_quote_state(chunks: DataFrame, window: WindowSpec) -> DataFrame:
    """Propagate the "inside quotes" state across consecutive chunks of text.

    On input, ``ends_quoted`` holds two flags: whether the chunk ends inside quotes if it starts outside them, and if it
    starts inside. On output, the flags are cumulative through the current chunk, and ``begins_quoted`` holds those
    of the preceding chunks. Each chunk sets, preserves or flips the state, so running aggregates are sufficient.
    """
    running = window.rowsBetween(Window.unboundedPreceding, 0)
    from_outside = F.col("ends_quoted")[0]
    from_inside = F.col("ends_quoted")[1]
    flipped = F.col("flipped")
    last_set = F.last(
        F.when(from_outside == from_inside, from_outside != flipped), ignorenulls=True
    ).over(running)
    return (
        chunks.withColumn(
            "flipped", F.count_if(from_outside & ~from_inside).over(running) % 2 == 1
        )
        .withColumn(
            "ends_quoted",
            F.array(
                *(
                    F.coalesce(last_set, F.lit(state)) != flipped
                    for state in (False, True)
                )
            ),
        )
        .withColumn(
            "begins_quoted",
            F.coalesce(F.lag("ends_quoted").over(window), F.lit([False, True])),
        )
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-empty records of a CSV file or folder as ``file_id``, ``file_name``, ``record_no``, ``record``.

    Spark reads each file's lines in input splits. Records are counted twice per split: once assuming it starts
    outside quotes and once assuming it starts inside. A summary row per split then determines which count applies.

    The header is record 0, which is null if the file has only empty lines. An unclosed quote would merge the rest of
    the file into one record, so those lines remain separate rows that share a record number and are flagged ``unclosed``.
    """
    line = F.col("line")
    split_keys = ["file_id", "file_name", "split"]
    lines = spark.read.text(path, lineSep="\n").select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line"),
    )
    ends_quoted = F.array(
        line.rlike(_UNCLOSED_QUOTE_PATTERN),
        F.concat(F.lit('"'), line).rlike(_UNCLOSED_QUOTE_PATTERN),
    )
    split_window = Window.partitionBy(*split_keys).orderBy("line_id")
    is_empty = line.isin("", "\r")
    n_started = F.array(
        *(
            F.count_if(~F.col("begins_quoted")[case] & ~is_empty).over(split_window)
            for case in (0, 1)
        )
    )
    lines = _propagate_quote_state(
        lines.withColumn("ends_quoted", ends_quoted), split_window
    ).withColumn("n_begun", n_started)
    lines = materialized(lines)

    file_window = Window.partitionBy("file_id").orderBy("split")
    n_in_split = F.col("n_begun")[F.col("case")]
    split_ends = lines.groupBy(*split_keys).agg(
        *(F.max_by(name, "line_id").alias(name) for name in ("ends_quoted", "n_begun"))
    )
    file_ends_quoted = F.max_by(F.col("ends_quoted")[0], "split").over(
        Window.partitionBy("file_id")
    )
    last_record_no = F.sum(n_in_split).over(Window.partitionBy("file_id")) - 1
    splits = (
        _propagate_quote_state(split_ends, file_window)
        .withColumn("case", F.col("begins_quoted")[0].cast("int"))
        .withColumns(
            {"file_ends_quoted": file_ends_quoted, "last_record_no": last_record_no}
        )
        .withColumn("n_before", F.sum(n_in_split).over(file_window) - n_in_split)
        .select(*split_keys, "case", "n_before", "file_ends_quoted", "last_record_no")
    )

    record_keys = ["file_id", "file_name", "record_no", "unclosed"]
    joined_lines = F.array_join(
        F.sort_array(F.collect_list(F.struct("split", "line_id", line)))["line"], "\n"
    )
    records = (
        lines.join(splits, split_keys)
        .where(F.col("begins_quoted")[F.col("case")] | ~is_empty)
        .withColumn("record_no", F.col("n_before") + n_in_split - 1)
        .withColumn(
            "unclosed",
            F.col("file_ends_quoted") & (F.col("record_no") == F.col("last_record_no")),
        )
        .groupBy(*record_keys, F.when(F.col("unclosed"), F.struct("split", "line_id")))
        .agg(F.regexp_replace(joined_lines, r"\r\z", "").alias("record"))
        .select(*record_keys, "record")
    )
    blank_files = splits.where((F.col("split") == 0) & (F.col("last_record_no") < 0))
    return materialized(
        records.union(
            blank_files.select(
                "file_id", "file_name", F.lit(0), F.lit(False), F.lit(None)
            )
        )
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a header as string columns, plus a 1-based ``position`` by file name and record order.

    Empty fields become null and quoted empty fields become empty strings. A malformed record fails the job that
    reads the result.
    """
    records = read_records(spark, path)
    record = F.col("record")
    is_header = (F.col("record_no") == 0) & ~F.col("unclosed")
    headers = records.where(is_header).select(record).dropna().distinct().take(2)
    if len(headers) != 1:
        raise ValueError(f"the CSV files in {path} must all have the same header")
    (column_names,) = csv.reader(io.StringIO(headers[0].record, newline=""))

    is_valid = ~F.col("unclosed") & (F.size("fields") == len(column_names))
    error_message = F.format_string(
        "record %d of %s is malformed", "record_no", "file_name"
    )
    validated = records.where(~is_header).withColumn("fields", split_fields(record))
    validated = validated.withColumn(
        "fields",
        F.when(is_valid, F.col("fields")).otherwise(F.raise_error(error_message)),
    )
    columns = (
        unquoted(F.nullif(F.col("fields")[i], F.lit(""))).alias(name)
        for i, name in enumerate(column_names)
    )
    indexed = validated.select(
        *columns, F.col("file_name").alias("_file"), F.col("record_no").alias("_index")
    )
    return add_row_numbers_across_files(indexed).drop("group_size")
