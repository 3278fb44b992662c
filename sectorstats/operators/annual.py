"""Aggregate monthly and quarterly series to annual values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorstats.codes import SERIES_KEY
from sectorstats.functions import has_dim, starts_with_year, year_of


def yearly_mean() -> Column:
    """Return the mean of a year's rows, even for a partial year, rounded half to even to two decimals.

    These means often fall exactly on a rounding tie, so floating-point error is rounded off first. Otherwise the
    result would depend on the order of the distributed sum.
    """
    return F.rint(F.rint(F.avg("obs_value") * 1e9) / 1e7) / 100


def compute_annual_means(cells: DataFrame) -> DataFrame:
    """Return the mean, row count and distinct period count per year for each monthly or quarterly series."""
    return (
        cells.where(
            (has_dim("freq", "M") | has_dim("freq", "Q"))
            & F.col("obs_value").isNotNull()
            & starts_with_year()
        )
        .groupBy(*SERIES_KEY, year_of().alias("year"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("time_period").alias("n_periods"),
            yearly_mean().alias("annual_value"),
        )
    )
