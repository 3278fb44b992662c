"""Input tables, stored as ``<name>.parquet`` (a single file or a directory of files) in one input directory."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from sectorstats.sources.defaults import DEFAULT_ROWS
from sectorstats.storage.folders import Folder

log = logging.getLogger(__name__)

_CELL_SCHEMA = "cube_code STRING, dims STRING, nace_r2 STRING, geo STRING, time_period STRING, obs_value DOUBLE"

SCHEMAS = {
    "observations": f"{_CELL_SCHEMA}, obs_flag STRING",
    "cell_revisions": f"revision_id BIGINT, {_CELL_SCHEMA}, released_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ",
    "cube_requests": (
        "request_id BIGINT, cube_code STRING, comext BOOLEAN, params ARRAY<STRUCT<dim: STRING, code: STRING>>, "
        "nace_codes ARRAY<STRING>, requested_at TIMESTAMP_NTZ"
    ),
    "cube_responses": (
        "response_id BIGINT, request_id BIGINT, cube_code STRING, attempt INT, http_status INT, "
        "received_at TIMESTAMP_NTZ, body STRING"
    ),
    "geo_labels": "cube_code STRING, geo STRING, geo_label STRING",
    "areas": "geo STRING, area_name STRING, parent_geo STRING, is_member BOOLEAN",
    "sectors": "nace_code STRING, parent_code STRING",
    "code_labels": "code_list STRING, code STRING, code_label STRING",
    "share_files": "file_id BIGINT, file_name STRING, csv_text STRING",
    "weight_shares": (
        "primary_nace STRING, geo STRING, ref_year INT, horizontal_nace STRING, turnover_weight DOUBLE, "
        "persons_employed_weight DOUBLE, employees_fte_weight DOUBLE, enterprises_weight DOUBLE"
    ),
    "weight_store": (
        "row_no BIGINT, weight_type STRING, country_code STRING, country_name STRING, ref_year INT, "
        "horizontal_code STRING, weight DOUBLE, primary_codes STRING"
    ),
    "weight_edits": (
        "edit_id BIGINT, country STRING, ref_year INT, data_type STRING, nace_code STRING, weight DOUBLE, "
        "edited_at TIMESTAMP_NTZ"
    ),
}

# These tables are edited by hand, so their schema is inferred from the files. An explicit schema would
# fill a missing column with nulls instead of letting it fail validation.
_MANUALLY_EDITED_TABLES = ("weight_shares", "weight_store")


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Fail fast with a ``ValueError`` if any required column is missing."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise ValueError(f"{source_name}: missing column {', '.join(missing)}")


def read_or_default(spark: SparkSession, input_dir: str | None, name: str) -> DataFrame:
    """Read ``areas`` or ``code_labels`` from the input directory, falling back to the built-in defaults."""
    if input_dir is not None and Folder(spark, input_dir).has(f"{name}.parquet"):
        return spark.read.schema(SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")
    log.warning("no table %s among the inputs; using the built-in list", name)
    return spark.createDataFrame(DEFAULT_ROWS[name], SCHEMAS[name])


class InputTables:
    """Provides access to input tables by name, e.g. ``tables["observations"]``.

    A DataFrame passed as a keyword argument overrides the table of that name. If all tables are passed this way,
    no input directory is needed. Tables are loaded lazily, so only those that a job reads have to exist.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str | None = None, **overrides: DataFrame
    ):
        self.spark = spark
        self.folder = input_dir
        self._tables = overrides

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._open(name)
        return self._tables[name]

    def __contains__(self, name: str) -> bool:
        if name in self._tables:
            return True
        return self.folder is not None and Folder(self.spark, self.folder).has(
            f"{name}.parquet"
        )

    def replace(self, **overrides: DataFrame) -> "InputTables":
        """Return a copy with the given tables overridden."""
        return InputTables(self.spark, self.folder, **{**self._tables, **overrides})

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if f"{name}.parquet" in Folder(self.spark, self.folder).subfolders():
            return reader.parquet(f"{self.folder}/{name}.parquet")
        # The streaming file source only accepts a single file through a glob pattern.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def _open(self, name: str) -> DataFrame:
        if name in DEFAULT_ROWS:
            return read_or_default(self.spark, self.folder, name)
        if self.folder is None:
            raise KeyError(f"table {name} was not given")
        reader = (
            self.spark.read
            if name in _MANUALLY_EDITED_TABLES
            else self.spark.read.schema(SCHEMAS[name])
        )
        return reader.parquet(f"{self.folder}/{name}.parquet")
