"""Impute weights for regions and future years that the shares do not cover."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorstats.operators.areas import members
from sectorstats.operators.hierarchy import build_ancestor_paths
from sectorstats.operators.joins import lookup_join
from sectorstats.weights.blend import DEFAULT_BLEND, Blend
from sectorstats.weights.shares import SHARE_KEY, sum_member_shares, sum_shares


def inherit_from_ancestors(
    shares: DataFrame, areas: DataFrame, weight_type: str = "turnover"
) -> DataFrame:
    """Return each member's own positive weight, falling back to the nearest ancestor area that has one."""
    share_sums = sum_shares(shares, [weight_type]).withColumnsRenamed(
        {"geo": "source_geo", weight_type: "weight"}
    )
    paths = build_ancestor_paths(areas, "geo", "parent_geo").join(
        members(areas), "geo", "left_semi"
    )
    ancestors = paths.select(
        "geo", F.posexplode("path").alias("distance", "source_geo")
    )
    return (
        lookup_join(ancestors, share_sums.where(F.col("weight") > 0), ["source_geo"])
        .groupBy(*SHARE_KEY)
        .agg(F.min(F.struct("distance", "source_geo", "weight")).alias("nearest"))
        .select(*SHARE_KEY, "nearest.weight", "nearest.source_geo", "nearest.distance")
    )


def roll_forward(
    shares: DataFrame, areas: DataFrame, last_year: int, blend: Blend = DEFAULT_BLEND
) -> DataFrame:
    """Extrapolate weights from the blend's target year through ``last_year``, feeding each result into the next year.

    The recurrence is evaluated within a single row per series, so additional years need no extra shuffle.
    """
    if last_year < blend.target_year:
        raise ValueError(f"the last year must not be before {blend.target_year}")
    series_key = ["weight_type", "geo", "horizontal_code"]
    n_years = last_year - blend.target_year + 1

    def prepend_next_year(acc: Column, _: Column) -> Column:
        return F.array_prepend(acc, blend.mean([acc[lag - 1] for lag in blend.lags]))

    lagged_weights = (
        F.max(F.when(F.col("year") == year, F.col("weight")))
        for year in blend.source_years
    )
    extended_series = F.aggregate(
        F.array_repeat(F.lit(0), n_years), F.col("recent"), prepend_next_year
    )
    return (
        sum_member_shares(
            shares.where(F.col("ref_year").isin(blend.source_years)), areas
        )
        .where(F.col("weight") > 0)
        .groupBy(*series_key)
        .agg(F.array(*lagged_weights).alias("recent"))
        .select(
            *series_key,
            F.posexplode(F.slice(extended_series, 1, n_years)).alias(
                "years_back", "weight"
            ),
        )
        .select(*series_key, (last_year - F.col("years_back")).alias("year"), "weight")
    )
