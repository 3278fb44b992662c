"""Merge a change feed of updated, inserted and deleted cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorstats.codes import CELL_SORT_KEY, CELL_KEY
from sectorstats.operators.joins import anti_join


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision per cell by release time, breaking ties by highest id. Arrival order is ignored."""
    latest = F.max(F.struct("released_at", "revision_id", "obs_value")).alias("latest")
    return revisions.groupBy(*CELL_SORT_KEY).agg(latest).select(*CELL_KEY, "latest.*")


def merge_revisions(cells: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert each cell's latest revision, replacing all its existing rows. A null value deletes the cell.

    ``revisions`` must be the full feed to date. The merge is idempotent.
    """
    latest_revisions = get_latest_revisions(revisions)
    retained_cols = [
        column
        for column in (*CELL_KEY, "obs_value", "revision_id")
        if column in cells.columns
    ]
    upserts_df = latest_revisions.where(F.col("obs_value").isNotNull()).drop(
        "released_at"
    )
    unchanged_df = anti_join(
        cells.select(retained_cols), revisions, CELL_SORT_KEY, few_match=True
    )
    return unchanged_df.unionByName(upserts_df, allowMissingColumns=True)
