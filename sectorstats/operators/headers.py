"""Map between column names and the display headers of published tables."""

import re

from pyspark.sql import DataFrame

from sectorstats.codes import CONSTRUCTION, DIVISIONS

_CONSTRUCTION_HEADER = f"{CONSTRUCTION}({','.join(DIVISIONS)})"

# Headers that are not simply the column's name in title case.
_HEADER_BY_COLUMN = {
    "total_weighted": "Total Weighted Value",
    "total_unweighted": "Total Unweighted Value",
    "ai_usage": "AI Usage",
    "nace_code": "NACE Code",
    "obs_value": "Value",
    "primary_codes": "Associated Primary Construction NACE Codes",
}
_COLUMN_BY_HEADER = {header: column for column, header in _HEADER_BY_COLUMN.items()}


def header_of(column: str) -> str:
    """``weighted_c25`` becomes ``Weighted value for NACE code C25``, and ``size_class`` ``Size Class``."""
    if match := re.fullmatch("(weighted|unweighted)_(.+)", column):
        sector = match[2].upper()
        return f"{match[1].title()} value for NACE code {_CONSTRUCTION_HEADER if sector == CONSTRUCTION else sector}"
    return _HEADER_BY_COLUMN.get(column) or column.replace("_", " ").title()


def column_of(header: str) -> str:
    """Return the column name for a header, inverting ``header_of``. Plain column names are returned unchanged."""
    if match := re.fullmatch("(Weighted|Unweighted) value for NACE code (.+)", header):
        return f"{match[1]}_{CONSTRUCTION if match[2] == _CONSTRUCTION_HEADER else match[2]}".lower()
    return _COLUMN_BY_HEADER.get(header) or header.replace(" ", "_").lower()


def rename_to_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*map(header_of, df.columns))


def rename_from_headers(df: DataFrame) -> DataFrame:
    columns = [column_of(header) for header in df.columns]
    return df if columns == df.columns else df.toDF(*columns)
