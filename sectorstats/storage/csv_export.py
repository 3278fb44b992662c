"""CSV exports for spreadsheet users."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from sectorstats.storage.versions import VersionStore

# RFC 4180 in UTF-8, with no whitespace trimming.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_LINE_SEPARATOR = "\n"


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a strict reader for exported files. Fields may contain line breaks, so files are not splittable."""
    # Use a null marker that never occurs, so only unquoted empty fields are null and "" stays an empty string.
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue="\0"
    )


class CsvExport:
    """A directory of CSV files, each with a header row. A new export atomically replaces the previous one."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._versions = VersionStore(spark, path)

    def _current(self) -> dict:
        manifest = self._versions.current()
        if manifest is None:
            raise FileNotFoundError(
                f"nothing has been exported to {self._versions.path}"
            )
        return manifest

    def folder(self) -> str:
        """Return the directory that contains only the current export's files."""
        return f"{self._versions.path}/{self._current()['version']}"

    def save(self, df: DataFrame) -> None:
        """Export a DataFrame, writing nulls as empty fields. Sort order is preserved across files in filename order."""

        def write_version(version: str) -> dict:
            df.write.options(**_CSV_OPTIONS, lineSep=_LINE_SEPARATOR).csv(
                f"{self._versions.path}/{version}"
            )
            return {"schema": df.schema.jsonValue()}

        self._versions.add(write_version)

    def read(self) -> DataFrame:
        """Read the current export with its original schema."""
        schema = StructType.fromJson(self._current()["schema"])
        return (
            csv_reader(self.spark)
            .option("lineSep", _LINE_SEPARATOR)
            .schema(schema)
            .csv(self.folder())
        )
