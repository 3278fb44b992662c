"""Build a weight matrix from shares, refresh an edited matrix, and generate blank templates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorstats.codes import (
    DROPPED_TYPES,
    HORIZONTAL_SECTORS,
    SHARE_TYPES,
    TYPE_ALIASES,
    ZERO_WEIGHT_TYPE,
)
from sectorstats.functions import join_codes, tidy_codes
from sectorstats.operators.areas import member_codes_by_name, members
from sectorstats.operators.distinct import collect_distinct_values
from sectorstats.operators.headers import rename_from_headers
from sectorstats.session import repartition_across_cores
from sectorstats.sources.tables import require_columns
from sectorstats.weights.blend import DEFAULT_BLEND, Blend
from sectorstats.weights.shares import get_matrix_years, sum_shares_with_primary_codes

# Columns that identify a grid cell within one weight type.
GRID_COLUMNS = ("country_code", "country_name", "year", "horizontal_code")
MATRIX_KEY = ("weight_type", "country_code", "year", "horizontal_code")
MATRIX_COLUMNS = ("row_no", "weight_type", *GRID_COLUMNS, "weight", "primary_codes")

# Weight types included in a matrix built from shares.
BUILT_TYPES = (*SHARE_TYPES, ZERO_WEIGHT_TYPE)

_COLUMN_TYPES = {"row_no": "long", "year": "int", "weight": "double"}
# A row is extrapolated only if all of these columns are non-null.
_IDENTIFIER_COLUMNS = ["country_code", "country_name", "horizontal_code"]

# Cardinality limit: weight types are named manually, and each gets its own directory in the saved matrix.
_MAX_TYPES = 10_000


def resolve_type(name: str) -> str:
    """Resolve a name or alias to its canonical weight type."""
    return TYPE_ALIASES.get(name, name)


def resolve_type_column(column: str) -> Column:
    """Resolve a column of names or aliases to canonical weight types, as in ``resolve_type``."""
    return F.coalesce(
        *(
            F.when(F.col(column) == alias, canonical)
            for alias, canonical in TYPE_ALIASES.items()
        ),
        column,
    )


def list_weight_types(matrix: DataFrame) -> list[str]:
    """Return the distinct weight types in the matrix."""
    return collect_distinct_values(matrix, "weight_type", _MAX_TYPES)


def to_matrix_schema(df: DataFrame) -> DataFrame:
    """Conform a manually created table to the matrix schema, raising an error if a required column is missing.

    Accepts display headers, and ``ref_year`` in place of ``year``. ``row_no``, which orders
    duplicate keys, and ``primary_codes`` are optional.
    """
    df = rename_from_headers(df).withColumnRenamed("ref_year", "year")
    require_columns(df, ("weight_type", *GRID_COLUMNS, "weight"), "weight matrix")
    exprs = {
        name: F.col(name) if name in df.columns else F.lit(None)
        for name in MATRIX_COLUMNS
    }
    exprs["weight"] = F.nanvl(F.col("weight").cast("double"), F.lit(None))
    return df.select(
        *(
            expr.cast(_COLUMN_TYPES.get(name, "string")).alias(name)
            for name, expr in exprs.items()
        )
    )


def _expand_years_and_sectors(countries: DataFrame, years: Sequence[int]) -> DataFrame:
    country_years = countries.withColumn(
        "year", F.explode(F.lit(list(years)).cast("array<int>"))
    )
    return country_years.withColumn(
        "horizontal_code", F.explode(F.lit(list(HORIZONTAL_SECTORS)))
    )


def _year_sector_index(year: Column, sector_index: Column, lag: int = 0) -> Column:
    """Encode ``year - lag`` and a zero-based index into ``HORIZONTAL_SECTORS`` as a single integer key."""
    return (year.cast("long") - lag) * len(HORIZONTAL_SECTORS) + sector_index


def _collect_shares_by_member(
    shares: DataFrame, areas: DataFrame, blend: Blend
) -> DataFrame:
    """Return one row per member, sorted by code, with its ``names`` and a ``known`` map of summed shares.

    The map is keyed by ``_year_sector_index``.
    """
    map_key = _year_sector_index(
        F.col("year"),
        F.array_position(F.lit(list(HORIZONTAL_SECTORS)), F.col("horizontal_code")) - 1,
    )
    map_value = F.struct(
        F.array(*SHARE_TYPES).alias("weights"),
        "served",
        join_codes(F.col("served")).alias("codes"),
    )
    share_sums = sum_shares_with_primary_codes(shares).where(
        F.col("year") != blend.target_year
    )
    member_rows = members(areas).select("geo", F.struct("area_name").alias("member"))
    # Set the partition count explicitly; Spark would size it for the small shuffle input, not the exploded grid.
    n_partitions = int(shares.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        share_sums.select("geo", F.struct(map_key, map_value).alias("entry"))
        .unionByName(member_rows, allowMissingColumns=True)
        .repartitionByRange(n_partitions, "geo")
        # Shares are pre-aggregated, so an area has one entry per year and sector even if the input is skewed.
        .groupBy("geo")
        .agg(
            F.collect_list("member").alias("members"),
            F.map_from_entries(F.collect_list("entry")).alias("known"),
        )
        .select(
            F.col("geo").alias("country_code"),
            F.col("members.area_name").alias("names"),
            "known",
        )
        .where(F.size("names") > 0)
        .sortWithinPartitions("country_code")
    )


def matrix_by_area(
    shares: DataFrame, areas: DataFrame, blend: Blend = DEFAULT_BLEND
) -> DataFrame:
    """Return the rows of ``build_matrix`` in area order. Each type's rows are ordered without sorting the grid."""
    year = F.col("year")
    type_index = F.col("type_no")
    current_entry = F.col("known_0")
    is_target = year == blend.target_year
    has_shares = F.col("weight_type") != ZERO_WEIGHT_TYPE
    lag_conditions = {0: has_shares & ~is_target} | dict.fromkeys(
        blend.lags, has_shares & is_target
    )
    lag_columns = {
        f"known_{lag}": F.when(
            condition,
            F.try_element_at(
                "known", _year_sector_index(year, F.col("sector_no"), lag)
            ),
        )
        for lag, condition in lag_conditions.items()
    }
    lagged_weights = [F.col(f"known_{lag}.weights")[type_index] for lag in blend.lags]
    lagged_codes = (F.col(f"known_{lag}.served") for lag in blend.lags)
    used_codes = (
        F.when(weight > 0, codes).otherwise(F.array())
        for weight, codes in zip(lagged_weights, lagged_codes)
    )
    is_blended = F.coalesce(*lagged_weights).isNotNull()
    return (
        _collect_shares_by_member(shares, areas, blend)
        .select(
            "*", F.posexplode(F.lit(list(BUILT_TYPES))).alias("type_no", "weight_type")
        )
        .withColumn(
            "year", F.explode(F.lit(get_matrix_years(shares, blend)).cast("array<int>"))
        )
        .select(
            "*",
            F.posexplode(F.lit(list(HORIZONTAL_SECTORS))).alias(
                "sector_no", "horizontal_code"
            ),
        )
        .withColumn("country_name", F.explode("names"))
        .withColumns(lag_columns)
        .withColumn(
            "weight",
            F.when(is_blended, blend.mean(lagged_weights)).otherwise(
                current_entry["weights"][type_index]
            ),
        )
        .withColumn(
            "codes",
            F.when(is_blended, join_codes(F.concat(*used_codes))).otherwise(
                current_entry["codes"]
            ),
        )
        .select(
            "weight_type",
            *GRID_COLUMNS,
            F.coalesce("weight", F.lit(0.0)).alias("weight"),
            F.coalesce("codes", F.lit("")).alias("primary_codes"),
        )
    )


def build_matrix(
    shares: DataFrame, areas: DataFrame, blend: Blend = DEFAULT_BLEND
) -> DataFrame:
    """Build the dense matrix of every weight type, member, horizontal sector and year, filling gaps with 0.

    It covers the target year and every year in the shares; shares outside this grid are dropped.
    Each type's rows are sorted by code, year and sector. Only the summed shares and one row per member
    are shuffled: the grid, the types and the extrapolated year are generated in the task that writes them.
    """
    return matrix_by_area(shares, areas, blend).sortWithinPartitions(*MATRIX_KEY)


def _extrapolate_target_year(history: DataFrame, blend: Blend) -> DataFrame:
    """Return one target-year row for each weight type, country code, country name and sector in ``history``.

    Each source year is deduplicated to the first row per type, code and sector, regardless of country name.
    That row contributes only if its weight is positive.
    """
    series_key = ["country_code", "horizontal_code", "weight_type"]
    year_columns = {f"in_{year}": year for year in blend.source_years}
    sortable_row = F.struct(
        F.col("row_no").isNull(), "row_no", "weight", "primary_codes"
    )
    source_rows = (
        history.where(F.col("year").isin(blend.source_years))
        .groupBy(*series_key)
        .agg(
            *(
                F.min(F.when(F.col("year") == year, sortable_row)).alias(name)
                for name, year in year_columns.items()
            )
        )
    )
    weights = [F.col(f"{name}.weight") for name in year_columns]
    used_codes = (
        F.when(weight > 0, F.col(f"{name}.primary_codes"))
        for name, weight in zip(year_columns, weights)
    )
    named_series = (
        history.dropna(subset=_IDENTIFIER_COLUMNS)
        .select(*series_key, "country_name")
        .distinct()
    )
    return named_series.join(source_rows, series_key, "left").select(
        *series_key,
        "country_name",
        F.lit(blend.target_year).alias("year"),
        F.coalesce(blend.mean(weights), F.lit(0.0)).alias("weight"),
        tidy_codes(F.concat_ws(",", *used_codes)).alias("primary_codes"),
    )


def build_zero_weights(grid: DataFrame) -> DataFrame:
    """Return a ``ZERO_WEIGHT_TYPE`` row with weight 0 for each distinct grid cell."""
    constants = {
        "weight_type": F.lit(ZERO_WEIGHT_TYPE),
        "weight": F.lit(0.0),
        "primary_codes": F.lit(""),
    }
    return grid.select(*GRID_COLUMNS).distinct().withColumns(constants)


def refresh_matrix(stored_matrix: DataFrame, blend: Blend = DEFAULT_BLEND) -> DataFrame:
    """Prepare an edited matrix for use: drop retired types, rebuild the zero-weight type and extrapolate.

    The zero-weight type covers every grid cell present in any other type. Extrapolated rows replace a type's
    target-year rows, unless the type has no history to extrapolate from.
    """
    year = F.col("year")
    weight_type = F.col("weight_type")
    matrix = (
        to_matrix_schema(stored_matrix)
        .where(~weight_type.isin(*DROPPED_TYPES))
        .fillna({"primary_codes": ""})
    )
    history = matrix.where(year != blend.target_year)
    extrapolated_types = list_weight_types(history.dropna(subset=_IDENTIFIER_COLUMNS))
    if not extrapolated_types:
        return matrix.unionByName(build_zero_weights(matrix), allowMissingColumns=True)

    years = F.when(
        F.concat(*_IDENTIFIER_COLUMNS).isNotNull(),
        F.array(year, F.lit(blend.target_year)),
    ).otherwise(F.array(year))
    return (
        matrix.where(
            (year != blend.target_year) | ~weight_type.isin(extrapolated_types)
        )
        .unionByName(_extrapolate_target_year(history, blend), allowMissingColumns=True)
        .unionByName(
            build_zero_weights(history.withColumn("year", F.explode(years))),
            allowMissingColumns=True,
        )
    )


def build_weight_template(
    names_df: DataFrame, areas: DataFrame, weight_type: str, years: Sequence[int]
) -> DataFrame:
    """Build all-zero weights for each ``country_name``, for users to fill in. Unmatched names get an empty code."""
    countries = (
        names_df.select("country_name")
        .dropna()
        .distinct()
        .join(member_codes_by_name(areas, "country_name"), "country_name", "left")
        .select(
            F.lit(resolve_type(weight_type)).alias("weight_type"),
            F.coalesce("member_code", F.lit("")).alias("country_code"),
            "country_name",
        )
    )
    grid = _expand_years_and_sectors(
        repartition_across_cores(countries, "country_name"), years
    )
    return grid.withColumns({"weight": F.lit(0.0), "primary_codes": F.lit("")})
