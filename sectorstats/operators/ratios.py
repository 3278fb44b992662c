"""Percentage calculations between two DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorstats.functions import percent
from sectorstats.operators.joins import lookup_join


def compute_percentages(
    numerator_df: DataFrame, denominator_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Express each numerator's ``obs_value`` as a percentage of every denominator with the same join keys.

    Duplicate denominators are counted before the join, so each output row represents ``copies`` pairs.
    Unmatched numerators and 0/0 are dropped; x/0 yields signed infinity.
    """
    numerator = F.col("obs_value")
    denominator = F.col("whole")
    denominator_counts = denominator_df.groupBy(
        *on, F.col("obs_value").alias("whole")
    ).agg(F.count("*").alias("copies"))
    joined_df = lookup_join(numerator_df, denominator_counts, on).where(
        (numerator != 0) | (denominator != 0)
    )
    return joined_df.withColumn("obs_value", percent(numerator, denominator)).select(
        *numerator_df.columns, "copies"
    )
