"""Transformations applied to a dataset's cell values before aggregation and weighting."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorstats.codes import AGGREGATE_GEO
from sectorstats.functions import is_year, round_half_even, starts_with_year
from sectorstats.operators.annual import yearly_mean
from sectorstats.operators.areas import members
from sectorstats.operators.ratios import compute_percentages
from sectorstats.operators.slicing import Slice, select_yearly_values
from sectorstats.sources.tables import InputTables

GDP = Slice({"nama_10_gdp": None}, {"na_item": "B1GQ", "unit": "CP_MEUR"})


class Measure:
    """Base measure that passes yearly values through unchanged. Subclass it to apply a transformation."""

    # Predicate for the periods the measure supports; rows that fail it are skipped and reported.
    valid_period = staticmethod(is_year)
    # Slices the measure reads in addition to the dataset's own.
    further_cells: tuple[Slice, ...] = ()
    # Whether the result for an area and year depends only on the cells of that area and year.
    is_local = True
    # Whether rows for non-member areas are dropped from the result.
    members_only = False
    # Geo code of the published aggregate that member states are compared against, if any.
    aggregate_geo: str | None = None

    def apply(self, values_df: DataFrame, tables: InputTables) -> DataFrame:
        """Transform rows with columns ``cube_code``, ``geo``, ``year``, the breakdowns, ``nace_code`` and ``obs_value``.

        The result has the same columns plus ``copies``, the number of identical rows that each row represents.
        """
        return values_df.withColumn("copies", F.lit(1).cast("long"))


@dataclass(frozen=True)
class ConvertedMeasure(Measure):
    """Applies a column conversion function to ``obs_value``."""

    convert: Callable[[Column], Column]

    def apply(self, values_df: DataFrame, tables: InputTables) -> DataFrame:
        return super().apply(
            values_df.withColumn("obs_value", self.convert(F.col("obs_value"))), tables
        )


class YearlyMean(Measure):
    """Aggregates monthly values to a yearly mean."""

    valid_period = staticmethod(starts_with_year)

    def apply(self, values_df: DataFrame, tables: InputTables) -> DataFrame:
        group_cols = [column for column in values_df.columns if column != "obs_value"]
        return super().apply(
            values_df.groupBy(*group_cols).agg(yearly_mean().alias("obs_value")), tables
        )


@dataclass(frozen=True)
class ShareOfAggregate(Measure):
    """Expresses member states' values as percentages of a published aggregate, which may differ from their sum."""

    aggregate_geo: str = AGGREGATE_GEO
    is_local = False
    members_only = True

    def apply(self, values_df: DataFrame, tables: InputTables) -> DataFrame:
        is_aggregate = F.col("geo") == self.aggregate_geo
        # Self-joining the aggregate is quadratic in its row count, so exclude it unless it is listed as a member.
        numerators_df = (
            values_df.where(~is_aggregate)
            if members(tables["areas"]).where(is_aggregate).isEmpty()
            else values_df
        )
        return compute_percentages(
            numerators_df, values_df.where(is_aggregate), ["year", "nace_code"]
        )


class ShareOfGdp(Measure):
    """Expresses each member state's values as percentages of its own GDP."""

    further_cells = (GDP,)
    members_only = True

    def apply(self, values_df: DataFrame, tables: InputTables) -> DataFrame:
        return compute_percentages(
            values_df,
            select_yearly_values(tables["observations"], GDP),
            ["geo", "year"],
        )


AS_PUBLISHED = Measure()
THOUSANDS_TO_PERSONS = ConvertedMeasure(lambda value: round_half_even(value * 1000))
THOUSANDS_TO_MILLIONS = ConvertedMeasure(lambda value: round_half_even(value / 1000, 2))
