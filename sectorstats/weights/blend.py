"""Extrapolate a year's weight as a weighted average of the preceding years."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Blend:
    """Extrapolation settings: the target year and the coefficients of the preceding years, most recent first."""

    target_year: int = 2024
    coefficients: tuple[float, ...] = (0.7, 0.2, 0.1)

    @property
    def lags(self) -> range:
        return range(1, len(self.coefficients) + 1)

    @property
    def source_years(self) -> list[int]:
        return [self.target_year - lag for lag in self.lags]

    def mean(self, lagged_weights: Sequence[Column]) -> Column:
        """Return the weighted mean of the positive lagged weights, or null if none is positive.

        The terms are added in a fixed order, so the result doesn't depend on the partitioning.
        """
        terms = list(zip(self.coefficients, lagged_weights, strict=True))
        numerator = sum(
            F.when(weight > 0, coefficient * weight).otherwise(0.0)
            for coefficient, weight in terms
        )
        denominator = sum(
            F.when(weight > 0, coefficient).otherwise(0.0)
            for coefficient, weight in terms
        )
        return F.try_divide(numerator, denominator)


DEFAULT_BLEND = Blend()
