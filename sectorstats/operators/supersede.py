"""Reconcile responses so that newer ones supersede older ones, even when their slices differ.

A response *covers* the cells it contains and the cells its slice selects. A cell that is covered by a response but
missing from it has been withdrawn by the source.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorstats.codes import CELL_SORT_KEY, CELL_KEY
from sectorstats.operators.joins import lookup_join
from sectorstats.operators.slicing import (
    DIM_TO_COLUMN,
    SLICE_COLUMNS,
    join_cells_to_slices,
)
from sectorstats.skew import split_by_composite_key
from sectorstats.storage import materialized


def find_contained_slices(
    inner_slices: DataFrame, outer_slices: DataFrame
) -> DataFrame:
    """Return the ``slice_id`` of each inner slice that is fully contained in one of the outer slices.

    Each inner slice is represented by a probe cell that has the first code of each filtered dimension and no other
    dimensions. Only outer slices that select the probe cell can contain the slice, so only their filters are compared.
    """

    def is_first_for_dim(entry: Column, index: Column) -> Column:
        return ~entry["dim"].eqNullSafe(F.get("filters", index - 1)["dim"])

    def format_dim_pair(entry: Column) -> Column:
        return F.when(
            ~entry["dim"].isin(*DIM_TO_COLUMN),
            F.concat_ws("=", entry["dim"], entry["code"]),
        )

    first_filters = F.filter("filters", is_first_for_dim)
    probe_cells = inner_slices.dropDuplicates(["slice_id"]).select(
        F.col("slice_id").alias("inner_id"),
        F.col("filters").alias("inner"),
        "cube_code",
        F.array_join(F.transform(first_filters, format_dim_pair), ";").alias("dims"),
        *(
            F.try_element_at(F.map_from_entries(first_filters), F.lit(dim)).alias(name)
            for dim, name in DIM_TO_COLUMN.items()
        ),
    )
    candidates = join_cells_to_slices(
        probe_cells,
        outer_slices.select(*SLICE_COLUMNS, F.col("filters").alias("outer")).distinct(),
    )
    is_contained = ~F.arrays_overlap(
        F.array_except("inner", "outer")["dim"], "outer.dim"
    )
    return (
        candidates.where(is_contained)
        .select(F.col("inner_id").alias("slice_id"))
        .distinct()
    )


def reconcile_cells(decoded_cells: DataFrame, responses: DataFrame) -> DataFrame:
    """Derive each cell's ``status`` from the latest response that contains it and the latest that covers it.

    ``responses`` has the slice and ``received_at`` of every usable ``response_id``, including empty responses. Timestamp
    ties are broken by highest id. Only the latest value per cell is joined to the latest response per slice, so a
    frequently fetched slice does not become a hot key. After that join, only the withdrawn cells are shuffled.
    """
    version = F.struct("received_at", "response_id")
    latest = F.max(
        F.struct("received_at", "response_id", "cell_index", "obs_value")
    ).alias("newest")
    latest_cells = materialized(
        decoded_cells.groupBy(*CELL_SORT_KEY).agg(latest).select(*CELL_KEY, "newest.*")
    )
    # Embed the latest response's version in the slice id so the join can drop cells that are not older than it.
    versioned_id = F.struct("cover", F.monotonically_increasing_id().alias("number"))
    slices = (
        responses.groupBy(*SLICE_COLUMNS)
        .agg(F.max(version).alias("cover"))
        .withColumn("slice_id", versioned_id)
        .drop("cover")
    )
    cell_key = F.struct(*CELL_SORT_KEY).alias("cell")
    slice_version = F.col("slice_id.cover")
    withdrawals = materialized(
        join_cells_to_slices(latest_cells, slices, where=slice_version > version)
        .groupBy(cell_key)
        .agg(F.max(slice_version)["response_id"].alias("withdrawn_by"))
    )
    candidate_cells, current_cells = split_by_composite_key(
        latest_cells, withdrawals.select("cell.*"), CELL_SORT_KEY
    )
    return (
        candidate_cells.select("*", cell_key)
        # Force a sort-merge join; Spark would otherwise broadcast the withdrawals because their files are small.
        .join(withdrawals.hint("merge"), "cell", "left")
        .unionByName(current_cells, allowMissingColumns=True)
        .select(
            *CELL_KEY,
            F.when(F.col("withdrawn_by").isNull(), "current")
            .otherwise("withdrawn")
            .alias("status"),
            F.col("obs_value").alias("held_value"),
            F.col("response_id").alias("value_response_id"),
            F.coalesce("withdrawn_by", "response_id").alias("deciding_response_id"),
        )
    )


def drop_superseded(decoded_cells: DataFrame, responses: DataFrame) -> DataFrame:
    """Drop cells that belong to an outdated response and are selected by the slice of a later fetch.

    ``responses`` has the slice, ``fetch_no`` and ``is_outdated`` flag of each ``response_id``.
    """
    outdated_responses = responses.where(F.col("is_outdated")).select(
        "response_id", "fetch_no"
    )
    if outdated_responses.isEmpty():
        return decoded_cells
    candidate_cells = materialized(
        lookup_join(decoded_cells, outdated_responses, ["response_id"])
    )
    latest_fetches = responses.groupBy(*SLICE_COLUMNS).agg(
        F.max("fetch_no").alias("last_fetch_no")
    )
    superseded_cells = join_cells_to_slices(candidate_cells, latest_fetches).where(
        F.col("last_fetch_no") > F.col("fetch_no")
    )
    retained_cells = candidate_cells.join(
        superseded_cells, ["response_id", "cell_index"], "left_anti"
    ).drop("fetch_no")
    return lookup_join(
        decoded_cells, outdated_responses, ["response_id"], "left_anti"
    ).unionByName(retained_cells)
