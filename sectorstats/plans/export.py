"""Export output tables to CSV for spreadsheet users."""

from functools import partial

from pyspark.sql import DataFrame

from sectorstats.operators.headers import rename_to_headers
from sectorstats.operators.reshape import get_key_columns
from sectorstats.plans.publish import DatasetStore
from sectorstats.session import run_concurrently
from sectorstats.storage import TableFolder
from sectorstats.storage.csv_export import CsvExport
from sectorstats.weights.matrix import MATRIX_KEY
from sectorstats.weights.store import WeightStore


def export_table(output: TableFolder, name: str, rows: DataFrame) -> CsvExport:
    """Export rows with display headers to ``csv/<name>``, overwriting any previous export."""
    export = CsvExport(output.spark, f"{output.path}/csv/{name}")
    export.save(rename_to_headers(rows))
    return export


def export_output(output: TableFolder) -> dict[str, str]:
    """Export all saved datasets, indicators and the weight matrix, and return the export folders by table name."""
    tables = {
        name: wide_df.orderBy(*get_key_columns(wide_df))
        for name, wide_df in DatasetStore(output).read_all().items()
    }
    tables |= {
        f"indicators/{name}": df
        for name, df in output.folder("indicators").read_all().items()
    }
    if (weight_store := WeightStore(output)).exists():
        tables["weight_matrix"] = (
            weight_store.load().orderBy(*MATRIX_KEY, "row_no").drop("row_no")
        )
    exports = run_concurrently(
        output.spark,
        *(partial(export_table, output, *table) for table in tables.items()),
    )
    return {name: export.folder() for name, export in zip(tables, exports)}
