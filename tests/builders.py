"""Builders for small test tables. All areas, values and documents in the tests are synthetic."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sectorstats.sources.defaults import DEFAULT_ROWS
from sectorstats.sources.tables import SCHEMAS, InputTables

EMPLOYMENT_DIMS = "age=Y_GE15;sex=T;unit=THS_PER"
AREAS = [
    ("AT", "Austria", None, True),
    ("BE", "Belgium", None, True),
    ("NO", "Norway", None, False),
]


def timestamp_at_hour(hour: float) -> datetime:
    return datetime(2026, 3, 28) + timedelta(hours=hour)


def employment_row(
    sector: str | None,
    value: float | None,
    geo: str = "AT",
    period: str = "2023",
    dims: str = EMPLOYMENT_DIMS,
):
    return ("lfsa_egan22d", dims, sector, geo, period, value)


def share_row(
    sector: str | None,
    year: int | None,
    weight: float | None,
    geo: str | None = "AT",
    primary: str = "F41",
):
    """Return a ``weight_shares`` row with the same weight for all four weight types."""
    return (primary, geo, year, sector, weight, weight, weight, weight)


def document(
    dimensions: Mapping[str, Sequence | Mapping],
    values: Mapping,
    labels: Mapping | None = None,
) -> str:
    dimension_specs = {
        name: {"category": {"index": index}} for name, index in dimensions.items()
    }
    if labels is not None:
        dimension_specs["geo"]["category"]["label"] = labels
    return json.dumps(
        {"id": list(dimensions), "dimension": dimension_specs, "value": values}
    )


def response_row(
    response_id: int,
    body: str | None,
    status: int | None = 200,
    at: float = 0,
    cube: str = "cube",
):
    return (response_id, response_id, cube, 1, status, timestamp_at_hour(at), body)


class TableBuilder:
    """Build test tables from rows, given a table name or a DDL schema. Short rows are padded with nulls."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = folder

    def _arrow(self, name_or_schema: str, rows: Iterable[tuple]) -> pa.Table:
        schema = to_arrow_schema(
            StructType.fromDDL(SCHEMAS.get(name_or_schema, name_or_schema))
        )
        return pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )

    def frame(self, name_or_schema: str, rows: Iterable[tuple]) -> DataFrame:
        return self.spark.createDataFrame(
            self._arrow(name_or_schema, rows),
            SCHEMAS.get(name_or_schema, name_or_schema),
        )

    def cells(self, *rows: tuple) -> DataFrame:
        return self.frame("observations", rows).drop("obs_flag")

    def inputs(self, **rows: Iterable[tuple]) -> InputTables:
        """Build in-memory input tables. Areas and code lists have default rows; labels and shares default to empty."""
        rows_by_table = {
            "areas": AREAS,
            "code_labels": DEFAULT_ROWS["code_labels"],
            "geo_labels": [],
            "weight_shares": [],
        } | rows
        return InputTables(
            self.spark,
            **{
                name: self.frame(name, table_rows)
                for name, table_rows in rows_by_table.items()
            },
        )

    def files(self, **rows: Iterable[tuple]) -> str:
        """Append a Parquet file to each given table and return the path of the input folder."""
        for name, table_rows in rows.items():
            table_dir = self.folder / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                self._arrow(name, table_rows),
                table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
            )
        return str(self.folder)
