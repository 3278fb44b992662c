"""Read weight share CSV files, resolving columns by header name.

Column order varies between files, but Spark's CSV reader maps the columns of all files in a read by position. Instead,
the text is split into records and fields with built-in functions, and fields are mapped using each file's own header.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorstats.operators.joins import lookup_join
from sectorstats.session import run_concurrently
from sectorstats.sources.csv_records import (
    RECORD_PATTERN,
    split_fields,
    read_records,
    unquoted,
)
from sectorstats.storage import TableFolder, scratch_scope, scratch_table

# Maps each required CSV header to its ``weight_shares`` column.
HEADER_TO_COLUMN = {
    "NACE": "primary_nace",
    "geo": "geo",
    "TIME_PERIOD": "ref_year",
    "Horizontal NACE code": "horizontal_nace",
    "Turnover weight": "turnover_weight",
    "Persons employed weight": "persons_employed_weight",
    "Employees in FTEs weight": "employees_fte_weight",
    "Amount of Enterprises weight": "enterprises_weight",
}
_WEIGHT_COLUMNS = [
    column for column in HEADER_TO_COLUMN.values() if column.endswith("_weight")
]

_DECIMAL_PATTERN = r"^[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_YEAR_PATTERN = r"^[0-9]{4}\z"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A single task splits each file into records, which are then repartitioned in blocks so large files don't cause skew.
_RECORDS_PER_BLOCK = 1000


def _with_header_layout(files: DataFrame, header_record: Column) -> DataFrame:
    """Add each file's header layout: ``n_fields``, ``places`` (required column positions) and ``missing_columns``."""
    header = F.col("header")
    required = F.lit(list(HEADER_TO_COLUMN))
    layout = {
        "n_fields": F.size(header),
        "places": F.transform(
            required, lambda name: F.array_position(header, name).cast("int") - 1
        ),
        "missing_columns": F.array_except(required, header),
    }
    column_names = F.coalesce(
        F.transform(split_fields(header_record), unquoted), F.array()
    )
    return files.withColumn("header", column_names).withColumns(layout).drop("header")


def split_file_records(files: DataFrame) -> DataFrame:
    """Split a ``share_files`` table into non-empty records, numbered from 0, each with its file's header layout."""
    text = F.col("csv_text")
    text = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    records = F.array_remove(F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1), "")
    # Exploding a single-element array stops Spark from re-evaluating the split in every downstream expression.
    file_records = files.select(
        "file_id", "file_name", F.explode(F.array(records)).alias("records")
    )
    return (
        _with_header_layout(file_records, F.get("records", 0))
        .select("*", F.posexplode_outer("records").alias("record_no", "record"))
        .drop("records")
        .repartition("file_id", F.floor(F.col("record_no") / _RECORDS_PER_BLOCK))
        # When a file is parsed as a single string, an unclosed quote is treated as part of its field.
        .withColumn("unclosed", F.lit(False))
    )


def read_folder_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read a CSV file or folder of any size into the same format as ``split_file_records``."""
    records = read_records(spark, folder).withColumn(
        "record_no", F.col("record_no").cast("int")
    )
    # A header with an unclosed quote is treated as having no columns.
    headers = records.where(F.col("record_no") == 0).withColumn(
        "record", F.when(~F.col("unclosed"), F.col("record"))
    )
    files = _with_header_layout(headers.distinct(), F.col("record"))
    layouts = files.select("file_id", "n_fields", "places", "missing_columns")
    return files.unionByName(
        lookup_join(records.where(F.col("record_no") > 0), layouts, ["file_id"])
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the records of accepted files into string columns, setting ``reason`` on those that fail validation.

    A file that is missing a required column yields a single row instead, with the reason ``missing_columns``.
    """

    def get_field_value(position: Column) -> Column:
        value = unquoted(F.get("fields", position))
        return F.when(~value.isin("", "NA", "NaN"), value)

    is_rejected = F.size("missing_columns") > 0
    reason = (
        F.when(is_rejected, "missing_columns")
        .when(F.col("unclosed"), "unclosed_quote")
        .when(F.size("fields") != F.col("n_fields"), "field_count")
        .when(~F.col("ref_year").rlike(_YEAR_PATTERN), "bad_year")
    )
    for column in _WEIGHT_COLUMNS:
        reason = reason.when(~F.col(column).rlike(_DECIMAL_PATTERN), f"bad_{column}")
    return (
        records.where(is_rejected == (F.coalesce("record_no", F.lit(0)) == 0))
        .withColumn("fields", split_fields(F.col("record")))
        .withColumn("texts", F.transform("places", get_field_value))
        .withColumns(
            {
                column: F.col("texts")[index]
                for index, column in enumerate(HEADER_TO_COLUMN.values())
            }
        )
        .withColumn("reason", reason)
        .drop("fields", "texts", "places", "n_fields", "unclosed")
    )


def ingest_shares(records: DataFrame, output: TableFolder) -> DataFrame:
    """Cast valid records to the ``weight_shares`` types, save them as ``shares``, and return them.

    Invalid records are saved verbatim to ``bad_records``, and files missing a required column to ``refused_files``.
    """
    types = {"ref_year": "int", **dict.fromkeys(_WEIGHT_COLUMNS, "double")}
    reason = F.col("reason")
    typed_columns = (
        F.col(column).try_cast(types.get(column, "string")).alias(column)
        for column in HEADER_TO_COLUMN.values()
    )
    with scratch_table(parse_records(records)) as parsed:
        valid = parsed.where(reason.isNull()).select(
            "file_id", "record_no", *typed_columns
        )
        invalid = parsed.where(reason != "missing_columns").select(
            "file_id", "file_name", "record_no", "reason", "record"
        )
        rejected_files = parsed.where(reason == "missing_columns").select(
            "file_id", "file_name", "missing_columns"
        )
        shares, _, _ = run_concurrently(
            records.sparkSession,
            lambda: output.table("shares").save(valid),
            lambda: output.table("bad_records").save(invalid),
            lambda: output.table("refused_files").save(rejected_files),
        )
    return shares


def load_shares_from_folder(folder: str, output: TableFolder) -> DataFrame:
    """Load shares from CSV files for building a matrix, raising ``ValueError`` if a file lacks a required column."""
    staging = output.folder("share_files")
    with scratch_scope(output.spark):
        shares = ingest_shares(read_folder_records(output.spark, folder), staging)
    if rejected := staging.read("refused_files").first():
        raise ValueError(
            f"weight shares in {rejected.file_name}: missing column {', '.join(rejected.missing_columns)}"
        )
    return shares
