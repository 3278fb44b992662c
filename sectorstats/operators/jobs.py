"""Jobs on the table of ingested cells. Each reads its tables from ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorstats.codes import BUSINESS_CUBES, CELL_KEY, CELL_LAYOUT
from sectorstats.operators.annual import compute_annual_means
from sectorstats.operators.cube_tables import cells_to_cube_table
from sectorstats.operators.hierarchy import (
    append_parent,
    consolidate_parent,
    roll_up_tree,
)
from sectorstats.operators.revisions import merge_revisions
from sectorstats.operators.slicing import select_requested_cells
from sectorstats.storage import output_folder


def dimension_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ingested cells that match each request, as the service would return them."""
    requests = spark.read.parquet(f"{data_dir}/cube_requests.parquet")
    cells = spark.read.parquet(f"{data_dir}/observations.parquet")
    return select_requested_cells(requests, cells)


def cube_table(
    spark: SparkSession, data_dir: str, cube: str = "lfsa_egan22d"
) -> DataFrame:
    """Return one cube as a table with a column per dimension, for exploration before defining a dataset."""
    cells = spark.read.parquet(f"{data_dir}/observations.parquet")
    return cells_to_cube_table(cells, cube)


def rollup_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all non-null cells plus derived construction rows summed from its divisions."""
    cells = spark.read.parquet(f"{data_dir}/observations.parquet")
    non_null_df = cells.where(F.col("obs_value").isNotNull()).select(
        *CELL_KEY, "obs_value"
    )
    return append_parent(non_null_df)


def rollup_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all non-null cells, replacing construction and its divisions with the divisions' sum if a cube has any."""
    cells = spark.read.parquet(f"{data_dir}/observations.parquet")
    non_null_df = cells.where(F.col("obs_value").isNotNull()).select(
        *CELL_KEY, "obs_value"
    )
    return consolidate_parent(non_null_df)


def annual_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annual means of all monthly and quarterly series."""
    cells = spark.read.parquet(f"{data_dir}/observations.parquet")
    return compute_annual_means(cells)


def sector_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the business cubes through the full sector tree without double counting."""
    cells = spark.read.parquet(f"{data_dir}/observations.parquet")
    sectors = spark.read.parquet(f"{data_dir}/sectors.parquet")
    return roll_up_tree(cells.where(F.col("cube_code").isin(*BUSINESS_CUBES)), sectors)


def revision_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all revisions into the cells and save them by cube as ``cells`` under ``output_dir``.

    The previous version of the table remains current until the new one is fully written.
    """
    cells = spark.read.parquet(f"{data_dir}/observations.parquet")
    revisions = spark.read.parquet(f"{data_dir}/cell_revisions.parquet")
    merged_df = merge_revisions(cells, revisions)
    return (
        output_folder(spark, output_dir).table("cells", **CELL_LAYOUT).save(merged_df)
    )
