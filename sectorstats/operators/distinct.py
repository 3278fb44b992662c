"""Collect small sets of distinct values needed to build a query plan, such as pivot columns."""

from pyspark.sql import Column, DataFrame


def collect_distinct_values(df: DataFrame, column: Column | str, at_most: int) -> list:
    """Return a column's sorted distinct non-null values. Raise instead of truncating if they exceed ``at_most``."""
    rows = (
        df.select(column)
        .toDF("value")
        .dropna()
        .distinct()
        .orderBy("value")
        .take(at_most + 1)
    )
    if len(rows) > at_most:
        raise ValueError(f"{column} has more than {at_most} distinct values")
    return [row.value for row in rows]
