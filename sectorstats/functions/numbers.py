"""Rounding, ratios and row-wise sums."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, decimals: int = 0) -> Column:
    """Scale, round half to even and scale back, all in double precision.

    This matches the rounding of published figures. Spark's ``round`` and ``bround`` use the decimal
    representation of a double and differ near ties: to two places, 0.545 gives 0.55 here and 0.54 with ``bround``.
    """
    return (
        F.rint(value * 10.0**decimals) / 10.0 ** decimals if decimals else F.rint(value)
    )


def percent(numerator: Column, denominator: Column, decimals: int = 4) -> Column:
    """Return a rounded percentage. x/0 gives signed infinity; 0/0 or a null operand gives null."""
    rounded = round_half_even(F.try_divide(numerator, denominator) * 100, decimals)
    return F.when(denominator != 0, rounded).when(
        (denominator == 0) & (numerator != 0), F.signum(numerator) * math.inf
    )


def sum_present(values: Sequence[Column | str]) -> Column:
    """Sum the non-null values in the given order; return null if all are null."""
    return F.when(
        F.coalesce(*values).isNotNull(),
        sum(F.coalesce(value, F.lit(0.0)) for value in values),
    )


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return sum(
        (F.when(condition, 1).otherwise(0) for condition in conditions), F.lit(0)
    )
