"""Hierarchical rollups: construction from its divisions, and trees of arbitrary depth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorstats.codes import CROSS_SECTOR_KEY, CONSTRUCTION, DIVISIONS
from sectorstats.functions import sum_present
from sectorstats.operators.joins import lookup_join, anti_join
from sectorstats.session import repartition_by_cell_count
from sectorstats.storage import materialized

# Self-joins per pass. Each pass multiplies the maximum path length by this number plus one.
_JOINS_PER_PASS = 4
# More passes than any realistic tree needs; reaching this limit indicates a cycle.
_MAX_PASSES = 7


def _sum_children(cells: DataFrame, parent: str, children: Sequence[str]) -> DataFrame:
    """Sum children into parent rows, adding them in the listed order so rounding ties resolve deterministically."""
    sector = F.col("nace_r2")
    total = sum_present(
        [F.sum(F.when(sector == child, F.col("obs_value"))) for child in children]
    )
    grouped = cells.where(sector.isin(*children)).groupBy(
        *cells.drop("nace_r2", "obs_value").columns
    )
    return grouped.agg(F.lit(parent).alias("nace_r2"), total.alias("obs_value"))


def append_parent(
    cells: DataFrame, parent: str = CONSTRUCTION, children: Sequence[str] = DIVISIONS
) -> DataFrame:
    """Append the sum of the children, grouped by all other columns, as parent rows flagged ``derived``.

    All input rows are kept, including published parent rows.
    """
    sums_df = _sum_children(cells, parent, children)
    return cells.withColumn("derived", F.lit(False)).unionByName(
        sums_df.withColumn("derived", F.lit(True))
    )


def consolidate_parent(
    cells: DataFrame, parent: str = CONSTRUCTION, children: Sequence[str] = DIVISIONS
) -> DataFrame:
    """Replace child rows with their sum as parent rows, without duplicating the parent.

    If a cube has any child row, all of its published parent rows are dropped, even those with no
    children to replace them. Other cubes keep their published rows.
    """
    sector = F.col("nace_r2")
    replaced_keys = cells.where(sector.isin(*children)).select(
        "cube_code", F.lit(parent).alias("nace_r2")
    )
    retained_df = anti_join(
        cells.where(sector.isNull() | ~sector.isin(*children)),
        replaced_keys,
        replaced_keys.columns,
    )
    return retained_df.unionByName(_sum_children(cells, parent, children))


def build_ancestor_paths(tree: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return each node with its ``path``: the node itself followed by its ancestors, nearest first.

    A path ends when the parent is null or not in the tree. Paths are self-joined, so the number of
    passes is logarithmic in the depth. Each pass is materialized to truncate the lineage.
    """
    paths = tree.select(node_col, F.array(node_col), parent_col).toDF(
        "node", "path", "above"
    )
    for _ in range(_MAX_PASSES):
        ancestor_paths = paths.toDF("above", "rest", "beyond")
        for _ in range(_JOINS_PER_PASS):
            paths = lookup_join(paths, ancestor_paths, ["above"], "left").select(
                "node",
                F.concat("path", F.coalesce("rest", F.array())).alias("path"),
                F.col("beyond").alias("above"),
            )
        paths = materialized(paths)
        if paths.where(F.col("above").isNotNull()).isEmpty():
            return paths.select(F.col("node").alias(node_col), "path")
    raise ValueError(f"the values of {parent_col} form a cycle")


def roll_up_tree(cells: DataFrame, sectors: DataFrame) -> DataFrame:
    """Roll up cells through the sector tree, replacing a parent's published value wherever its children have data.

    A source is a sector that has data while none of its descendants do. Only sources contribute to the sectors on
    their path, which avoids double counting. After the first aggregation, group size is bounded by the tree size.
    A single shuffle into partitions of bounded size serves all steps.
    """
    keys = CROSS_SECTOR_KEY
    paths = build_ancestor_paths(sectors, "nace_code", "parent_code").withColumnRenamed(
        "nace_code", "nace_r2"
    )
    value = F.col("obs_value")
    is_source = F.col("is_source")
    non_null_df = repartition_by_cell_count(cells.where(value.isNotNull()), keys)
    published_df = non_null_df.groupBy(*keys, "nace_r2").agg(
        F.sum(value).alias("obs_value")
    )
    ancestors = F.flatten(
        F.collect_list(F.slice("path", 2, F.size("path"))).over(
            Window.partitionBy(*reversed(keys))
        )
    )
    return (
        lookup_join(published_df, paths, ["nace_r2"])
        .withColumn("is_source", ~F.array_contains(ancestors, F.col("nace_r2")))
        .select(
            *keys, value, is_source, F.posexplode("path").alias("steps_up", "nace_code")
        )
        .groupBy(*keys, "nace_code")
        .agg(
            F.sum(F.when(is_source, value)).alias("rolled_value"),
            F.count_if(is_source).cast("int").alias("n_sources"),
            F.max(F.when(F.col("steps_up") == 0, value)).alias("published"),
        )
    )
