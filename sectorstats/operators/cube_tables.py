"""Convert between the common cell schema and a per-cube table with one column per dimension plus ``value``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorstats.functions import dim_code
from sectorstats.operators.distinct import collect_distinct_values
from sectorstats.sources.tables import require_columns

# Real cubes have about ten dimensions.
_MAX_DIMENSIONS = 1000


def find_time_column(columns: Sequence[str]) -> str:
    """Find the time column, ignoring case: ``time``, then ``time_period``, then the first name containing "time"."""
    priority = {"time": 0, "time_period": 1}
    candidates = [column for column in columns if "time" in column.lower()]
    return min(
        candidates,
        key=lambda column: priority.get(column.lower(), len(priority)),
        default="time",
    )


def cells_to_cube_table(cells: DataFrame, cube: str) -> DataFrame:
    """Return a cube's non-null values with one column per dimension, null where a cell lacks that dimension."""
    cube_df = cells.where((F.col("cube_code") == cube) & F.col("obs_value").isNotNull())
    pairs = (
        cube_df.select("dims")
        .distinct()
        .select(F.explode(F.array_remove(F.split("dims", ";"), "")).alias("pair"))
    )
    dim_names = collect_distinct_values(
        pairs, F.substring_index("pair", "=", 1), _MAX_DIMENSIONS
    )
    fixed_cols = (
        "nace_r2",
        "geo",
        F.col("time_period").alias("time"),
        F.col("obs_value").alias("value"),
    )
    return cube_df.select(
        *(dim_code(name).alias(name) for name in dim_names), *fixed_cols
    )


def cube_table_to_cells(df: DataFrame, cube: str) -> DataFrame:
    """Convert a table from any source to the cell schema so datasets can be defined on it. NaN becomes null."""
    time_col = find_time_column(df.columns)
    require_columns(df, ("geo", time_col, "value"), f"cube {cube}")
    dim_names = sorted(set(df.columns) - {"nace_r2", "geo", time_col, "value"})
    pairs = (F.concat(F.lit(f"{name}="), F.col(f"`{name}`")) for name in dim_names)
    return df.select(
        F.lit(cube).alias("cube_code"),
        F.concat_ws(";", *pairs).alias("dims"),
        (F.col("nace_r2") if "nace_r2" in df.columns else F.lit(None))
        .cast("string")
        .alias("nace_r2"),
        "geo",
        F.col(f"`{time_col}`").cast("string").alias("time_period"),
        F.nanvl(F.col("value").cast("double"), F.lit(None)).alias("obs_value"),
    )
