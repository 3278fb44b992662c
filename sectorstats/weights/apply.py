"""Apply sector weights to observation values."""

from collections.abc import Collection, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorstats.codes import (
    FULL_WEIGHT_SECTORS,
    HORIZONTAL_SECTORS,
    SERIES_KEY,
    ZERO_WEIGHT_TYPE,
)
from sectorstats.functions import is_year
from sectorstats.operators.joins import skew_safe_left_join
from sectorstats.operators.reshape import UNWEIGHTED, WEIGHTED, sector_column
from sectorstats.weights.blend import DEFAULT_BLEND, Blend
from sectorstats.weights.matrix import resolve_type
from sectorstats.weights.shares import blend_shares, get_matrix_years

# The ``dimension=code`` pairs in a cell's ``dims`` that select each weight type. The first match takes precedence.
_DIMS_BY_WEIGHT_TYPE = {
    "persons_employed": ["unit=THS_PER"],
    "turnover": ["indic_sb=V12110"],
    "enterprises": ["indic_sb=V11110", "unit=PC_ENT"],
}

WEIGHTED_CELL_COLUMNS = (
    *SERIES_KEY,
    "year",
    "weight_type",
    "sector_class",
    "obs_value",
    "weight",
    "weighted_value",
)


def _filter_by_weight_type(weights_df: DataFrame, weight_type: str) -> DataFrame:
    return weights_df.where(F.col("weight_type") == resolve_type(weight_type)).drop(
        "weight_type"
    )


def weighted_columns(horizontal_weight: Column) -> list[Column]:
    """Build the ``sector_class``, ``weight`` and ``weighted_value`` columns.

    NaN is treated as null, and a zero weight yields 0 even for an infinite value.
    """
    is_full = F.col("nace_code").isin(*FULL_WEIGHT_SECTORS)
    is_horizontal = F.col("nace_code").isin(*HORIZONTAL_SECTORS)
    weight = F.when(is_full, 1.0).when(
        is_horizontal, F.nanvl(horizontal_weight, F.lit(None))
    )
    return [
        F.when(is_full, "full")
        .when(is_horizontal, "horizontal")
        .otherwise("unknown")
        .alias("sector_class"),
        weight.alias("weight"),
        F.nanvl(F.nanvl("obs_value", F.lit(None)) * weight, F.lit(0.0)).alias(
            "weighted_value"
        ),
    ]


def _join_weights(
    long_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    weight: Column,
    min_buckets: int = 1,
) -> DataFrame:
    """Left join the weight lookup. Only horizontal sectors need it, so all other rows bypass the shuffle."""
    joined_df = skew_safe_left_join(
        long_df,
        lookup_df,
        join_keys,
        F.col("nace_code").isin(*HORIZONTAL_SECTORS),
        min_buckets,
    )
    return joined_df.select(*long_df.columns, *weighted_columns(weight))


def apply_weights(
    long_df: DataFrame,
    weights_df: DataFrame,
    weight_type: str | None = None,
    geo: str = "geo",
) -> DataFrame:
    """Add ``sector_class``, ``weight`` and ``weighted_value`` to rows with ``year``, ``nace_code`` and ``obs_value``.

    If ``weight_type`` is None, it is read from each row's ``weight_type`` column. All rows are preserved. Unknown
    sectors and horizontal sectors without a matching weight get null. ``weights_df`` must have one row per key.
    """
    weights_df = weights_df.select(
        F.col("geo").alias(geo),
        "year",
        F.col("horizontal_code").alias("nace_code"),
        "weight_type",
        F.col("weight").alias("stored"),
    )
    if weight_type is not None:
        weights_df = _filter_by_weight_type(weights_df, weight_type)
    return _join_weights(
        long_df, weights_df, weights_df.drop("stored").columns, F.col("stored")
    )


def apply_share_weights(
    long_df: DataFrame,
    shares_df: DataFrame,
    areas_df: DataFrame,
    weight_types: Sequence[str],
    geo: str = "geo",
    blend: Blend = DEFAULT_BLEND,
    min_buckets: int = 1,
) -> DataFrame:
    """Apply weights directly from shares, equivalent to ``apply_weights`` with the matrix built from them.

    Each row must have the zero weight type or one of ``weight_types``.

    The matrix is sparse, so the lookup has one row per member area and year of its grid, with a map of the
    known weights. Weights missing from the map default to 0, and rows outside the grid get null.
    If the lookup is too large to broadcast, the join runs in at least ``min_buckets`` tasks.
    """
    map_entry = F.struct("horizontal_code", F.struct(*weight_types))
    entries_df = blend_shares(shares_df, weight_types, blend).select(
        "geo", "year", map_entry.alias("entry")
    )
    years = F.explode(F.lit(get_matrix_years(shares_df, blend))).alias("year")
    grid_df = areas_df.where(F.col("is_member")).select("geo", years, "is_member")
    lookup_df = (
        grid_df.unionByName(entries_df, allowMissingColumns=True)
        .groupBy(F.col("geo").alias(geo), "year")
        .agg(
            F.max("is_member").alias("is_on_grid"),
            F.map_from_entries(F.collect_list("entry")).alias("weights"),
        )
        .where(F.col("is_on_grid"))
    )
    sector_weights = F.try_element_at("weights", F.col("nace_code"))
    weight_cases = (
        F.when(F.col("weight_type") == weight_type, sector_weights[weight_type])
        for weight_type in weight_types
    )
    weight = F.when(F.col("is_on_grid"), F.coalesce(*weight_cases, F.lit(0.0)))
    return _join_weights(long_df, lookup_df, [geo, "year"], weight, min_buckets)


def assign_weight_types(cells_df: DataFrame) -> DataFrame:
    """Return annual cells in long format, with ``weight_type`` derived from ``dims`` (the zero type by default)."""
    delimited_dims = F.concat(F.lit(";"), "dims", F.lit(";"))
    type_cases = (
        F.when(delimited_dims.contains(f";{pair};"), weight_type)
        for weight_type, pairs in _DIMS_BY_WEIGHT_TYPE.items()
        for pair in pairs
    )
    return cells_df.where(is_year()).select(
        *SERIES_KEY,
        "obs_value",
        F.col("nace_r2").alias("nace_code"),
        F.col("time_period").try_cast("int").alias("year"),
        F.coalesce(*type_cases, F.lit(ZERO_WEIGHT_TYPE)).alias("weight_type"),
    )


def apply_cell_weights(
    cells_df: DataFrame, shares_df: DataFrame, areas_df: DataFrame
) -> DataFrame:
    """Apply the weights derived from the shares to all cells returned by ``assign_weight_types``."""
    return apply_share_weights(
        assign_weight_types(cells_df), shares_df, areas_df, list(_DIMS_BY_WEIGHT_TYPE)
    ).select(*WEIGHTED_CELL_COLUMNS)


@cache
def _weight_of(sector: str) -> Column:
    """Build the aggregate for a sector's weight per area and year. Cached across datasets to reduce JVM calls."""
    return F.max(F.when(F.col("horizontal_code") == sector, F.col("weight"))).alias(
        f"weight_{sector}"
    )


@cache
def _weighted_sum(sector: str, is_looked_up: bool) -> Column:
    """Build a sector's weighted column, cached like ``_weight_of``. An infinite share times weight 0 is 0, not NaN."""
    value = F.col(sector_column(UNWEIGHTED, sector))
    weighted_value = (
        value if sector in FULL_WEIGHT_SECTORS else F.when(value.isNotNull(), 0.0)
    )
    if is_looked_up:
        weight = F.col(f"weight_{sector}")
        weighted_value = F.when(weight != 0, value * weight).otherwise(weighted_value)
    return weighted_value.alias(f"{WEIGHTED}_{sector.lower()}")


def apply_pivot_weights(
    pivot_df: DataFrame,
    sectors: Collection[str],
    weights_df: DataFrame | None,
    weight_type: str,
) -> DataFrame:
    """Add a weighted column for each sector to a pivot of unweighted sums.

    Weighting after the pivot joins one row per area and year instead of one per sector. Missing weights
    default to 0, so all horizontal sectors are weighted by 0 when ``weights_df`` is None.
    """
    lookup_sectors = (
        []
        if weights_df is None
        else [sector for sector in sectors if sector in HORIZONTAL_SECTORS]
    )
    if lookup_sectors:
        grouped_weights = _filter_by_weight_type(weights_df, weight_type).groupBy(
            F.col("geo").alias("country_code"), "year"
        )
        pivot_df = pivot_df.join(
            grouped_weights.agg(*map(_weight_of, lookup_sectors)),
            ["country_code", "year"],
            "left",
        )
    return pivot_df.select(
        "*", *(_weighted_sum(sector, sector in lookup_sectors) for sector in sectors)
    )
