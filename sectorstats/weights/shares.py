"""Aggregate raw shares, one per primary sector served, into one weight per area, year and horizontal sector."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorstats.codes import HORIZONTAL_SECTORS, SHARE_TYPES
from sectorstats.operators.areas import members
from sectorstats.operators.distinct import collect_distinct_values
from sectorstats.sources.tables import require_columns
from sectorstats.weights.blend import DEFAULT_BLEND, Blend

SHARE_COLUMNS = (
    "primary_nace",
    "geo",
    "ref_year",
    "horizontal_nace",
    *(f"{name}_weight" for name in SHARE_TYPES),
)
SHARE_KEY = ("geo", "year", "horizontal_code")

# Upper bound on the number of distinct four-digit years.
MAX_YEARS = 10_000


def _filter_valid_shares(shares: DataFrame, types: Sequence[str]) -> DataFrame:
    """Return the horizontal-sector shares with a non-null area and year, with one column per weight type."""
    require_columns(shares, SHARE_COLUMNS, "weight shares")
    rows = shares.select(
        "primary_nace",
        "geo",
        F.col("ref_year").cast("int"),
        F.col("horizontal_nace").alias("horizontal_code"),
        *(
            F.nanvl(F.col(f"{name}_weight").cast("double"), F.lit(None)).alias(name)
            for name in types
        ),
    )
    has_geo_and_year = F.col("geo").isNotNull() & F.col("ref_year").isNotNull()
    return rows.where(
        has_geo_and_year & F.col("horizontal_code").isin(*HORIZONTAL_SECTORS)
    )


def get_matrix_years(shares: DataFrame, blend: Blend = DEFAULT_BLEND) -> list[int]:
    """Return the sorted matrix years: the target year plus every year in the shares, including invalid rows."""
    return sorted(
        {
            *collect_distinct_values(shares, F.col("ref_year").cast("int"), MAX_YEARS),
            blend.target_year,
        }
    )


def sum_shares(shares: DataFrame, types: Sequence[str] = SHARE_TYPES) -> DataFrame:
    """Sum shares by area, year and sector into one column per weight type. A sum is null if all its shares are."""
    rows = _filter_valid_shares(shares, types).withColumnRenamed("ref_year", "year")
    return rows.groupBy(*SHARE_KEY).agg(*(F.sum(name).alias(name) for name in types))


def sum_shares_with_primary_codes(shares: DataFrame) -> DataFrame:
    """Sum all share types as in ``sum_shares``, and collect the distinct primary sectors into ``served``."""
    rows = _filter_valid_shares(shares, SHARE_TYPES).withColumnRenamed(
        "ref_year", "year"
    )
    sum_exprs = (F.sum(name).alias(name) for name in SHARE_TYPES)
    return rows.groupBy(*SHARE_KEY).agg(
        *sum_exprs, F.collect_set("primary_nace").alias("served")
    )


def blend_shares(shares: DataFrame, types: Sequence[str], blend: Blend) -> DataFrame:
    """Sum shares as in ``sum_shares``, but extrapolate the target year and ignore its own shares.

    Each source-year share is exploded into its own year and the target year, so one aggregation computes both.
    """
    year, ref_year = F.col("year"), F.col("ref_year")
    is_target = year == blend.target_year
    is_lag = {lag: year - ref_year == lag for lag in (0, *blend.lags)}
    lag_sums = [
        F.sum(F.when(is_lag[lag], F.col(name))).alias(f"{name}_{lag}")
        for name in types
        for lag in is_lag
    ]
    lagged = {name: [F.col(f"{name}_{lag}") for lag in blend.lags] for name in types}
    weights = [
        F.when(is_target, blend.mean(lagged[name]))
        .otherwise(F.col(f"{name}_0"))
        .alias(name)
        for name in types
    ]

    ref_and_target_years = F.array(ref_year, F.lit(blend.target_year))
    output_years = F.when(
        ref_year.isin(blend.source_years), ref_and_target_years
    ).otherwise(F.array(ref_year))
    return (
        _filter_valid_shares(shares, types)
        .where(ref_year != blend.target_year)
        .withColumn("year", F.explode(output_years))
        .groupBy(*SHARE_KEY)
        .agg(*lag_sums)
        .select(*SHARE_KEY, *weights)
    )


def sum_member_shares(
    shares: DataFrame, areas: DataFrame, types: Sequence[str] = SHARE_TYPES
) -> DataFrame:
    """Return the members' summed shares as long-format weights, without gap filling or extrapolation."""
    share_sums = sum_shares(shares, types).join(members(areas), "geo", "left_semi")
    return share_sums.unpivot(SHARE_KEY, list(types), "weight_type", "weight")


def weights_from_shares(
    shares: DataFrame,
    areas: DataFrame,
    types: Sequence[str] = SHARE_TYPES,
    blend: Blend = DEFAULT_BLEND,
) -> DataFrame:
    """Return the weights of the matrix built from these shares in sparse form, without zero-filling the gaps."""
    weights = blend_shares(shares, types, blend).join(
        members(areas), "geo", "left_semi"
    )
    return weights.unpivot(SHARE_KEY, list(types), "weight_type", "weight")


def with_lagged_weights(
    shares: DataFrame, areas: DataFrame, lags: Sequence[int]
) -> DataFrame:
    """Return ``sum_member_shares`` plus ``weight_<lag>`` columns: the weight that many calendar years ago, or null."""
    year_window = Window.partitionBy("geo", "horizontal_code").orderBy("year")
    lag_windows = {lag: year_window.rangeBetween(-lag, -lag) for lag in lags}
    lag_columns = {
        f"{name}_{lag}": F.max(name).over(lag_windows[lag])
        for name in SHARE_TYPES
        for lag in lags
    }
    structs = (
        F.struct(F.lit(name), name, *(f"{name}_{lag}" for lag in lags))
        for name in SHARE_TYPES
    )
    row_schema = f"struct<weight_type: string, weight: double, {', '.join(f'weight_{lag}: double' for lag in lags)}>"
    share_sums = (
        sum_shares(shares)
        .join(members(areas), "geo", "left_semi")
        .withColumns(lag_columns)
    )
    return share_sums.select(
        *SHARE_KEY, F.inline(F.array(*(struct.cast(row_schema) for struct in structs)))
    )
