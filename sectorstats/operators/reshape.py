"""Pivot and unpivot between long tables (one row per sector) and wide tables (two columns per sector).

The wide schema is: the key columns, ``weighted_<sector>`` and ``unweighted_<sector>`` for the sixteen
standard sectors followed by any others, ``total_weighted``, ``total_unweighted`` and ``unit``.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import cache, reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorstats.codes import CONSTRUCTION, DIVISIONS, WIDE_SECTORS
from sectorstats.operators.distinct import collect_distinct_values

AREA_YEAR_KEY = ("country_code", "country_name", "year")
WEIGHTED, UNWEIGHTED = "weighted", "unweighted"

# The full classification has about a thousand codes, so a cardinality above this limit indicates bad data.
MAX_SECTORS = 2000


def sector_column(measure: str, sector: str) -> str:
    """Return the column name for a sector's measure, backtick-quoted because codes may contain any character."""
    return f"`{measure}_{sector.lower().replace('`', '``')}`"


def null_unless_has_unweighted(
    wide_df: DataFrame, column: Column, data_type: str = "double"
) -> Column:
    """Return ``column``, or a typed null if the wide table was published without unweighted columns."""
    return (
        column
        if f"total_{UNWEIGHTED}" in wide_df.columns
        else F.lit(None).cast(data_type)
    )


def list_sectors(wide_df: DataFrame) -> list[str]:
    """Return the sector codes that have columns in a wide table."""
    prefix = f"{WEIGHTED}_"
    return [
        column.removeprefix(prefix).upper()
        for column in wide_df.columns
        if column.startswith(prefix)
    ]


def get_key_columns(wide_df: DataFrame) -> list[str]:
    """Return the key columns of a wide table, i.e. those before the first sector column."""
    return wide_df.columns[
        : wide_df.columns.index(f"{WEIGHTED}_{WIDE_SECTORS[0].lower()}")
    ]


def resolve_source_sectors(
    input_sectors: Collection[str],
) -> dict[str, tuple[str, ...]]:
    """Map each output sector to the input sector codes that are summed into its columns.

    If any division is present, construction is derived from the divisions and its published rows are ignored.
    """
    if len({sector.lower() for sector in {*input_sectors, *WIDE_SECTORS}}) < len(
        {*input_sectors, *WIDE_SECTORS}
    ):
        raise ValueError(
            "sectors that differ only in letter case cannot be columns of one table"
        )
    sources = {
        sector: (sector,) for sector in sorted(input_sectors) if sector not in DIVISIONS
    }
    if set(input_sectors) & set(DIVISIONS):
        sources[CONSTRUCTION] = DIVISIONS
    return sources


@cache
def _sector_sum(measure: str, sector: str, codes: tuple[str, ...]) -> Column:
    """Build the sum of ``measure`` over the given sector codes. Cached across datasets to reduce JVM calls."""
    return F.sum(F.when(F.col("nace_code").isin(*codes), F.col(measure))).alias(
        f"{measure}_{sector.lower()}"
    )


def pivot_sectors(
    long_df: DataFrame,
    key_cols: Sequence[str],
    sources: Mapping[str, Sequence[str]],
    values: Mapping[str, Column | str],
) -> DataFrame:
    """Sum each column in ``values`` into one column per sector, using a single partial aggregation.

    A sector with no rows is null; one with only null or NaN values is 0. Rows with a null key column are dropped.
    """
    zero = F.lit(0.0)
    codes = [code for source_codes in sources.values() for code in source_codes]
    filtered_df = long_df.where(F.col("nace_code").isin(codes)).dropna(
        subset=list(key_cols)
    )
    if not sources:
        return filtered_df.select(*key_cols)

    filled_values = {
        measure: F.coalesce(F.nanvl(value, zero), zero)
        for measure, value in values.items()
    }
    sums = (
        _sector_sum(measure, sector, tuple(source_codes))
        for sector, source_codes in sources.items()
        for measure in values
    )
    return filtered_df.withColumns(filled_values).groupBy(*key_cols).agg(*sums)


@cache
def _value_columns(
    present: frozenset[str], measures: tuple[str, ...]
) -> tuple[Column, ...]:
    """Build the sector columns in published order, then the row totals. Cached across datasets with the same schema."""
    sectors = [*WIDE_SECTORS, *sorted(present.difference(WIDE_SECTORS))]
    zero = F.lit(0.0)
    null_value = F.lit(None).cast("double")
    sector_cols = [
        (
            F.col(sector_column(measure, sector))
            if sector in present
            else null_value.alias(f"{measure}_{sector.lower()}")
        )
        for sector in sectors
        for measure in measures
    ]
    totals = []
    for measure in measures:
        terms = [
            sector_column(measure, sector) for sector in sectors if sector in present
        ] or [null_value]
        total = reduce(add, (F.coalesce(term, zero) for term in terms))
        totals.append(
            F.when(F.coalesce(*terms).isNotNull(), total).alias(f"total_{measure}")
        )
    return *sector_cols, *totals


def format_wide_table(
    pivoted_df: DataFrame,
    key_cols: Sequence[str],
    present: Collection[str],
    unit: str,
    measures: Sequence[str] = (WEIGHTED, UNWEIGHTED),
) -> DataFrame:
    """Conform a pivot of the ``present`` sectors to the wide schema, adding row totals and the unit."""
    quoted_key_cols = (f"`{column}`" for column in key_cols)
    return pivoted_df.select(
        *quoted_key_cols,
        *_value_columns(frozenset(present), tuple(measures)),
        F.lit(unit).alias("unit"),
    )


def to_wide(
    long_df: DataFrame,
    breakdowns: Sequence[str] = (),
    unit: str = "",
    weighted: str = "weighted_value",
    unweighted: str | None = "obs_value",
) -> DataFrame:
    """Pivot a weighted long table to wide format. Pass ``unweighted=None`` to omit the unweighted columns.

    The input is scanned twice: once to collect its distinct sectors and once to pivot.
    """
    key_cols = [*AREA_YEAR_KEY, *breakdowns]
    values = (
        {WEIGHTED: weighted, UNWEIGHTED: unweighted}
        if unweighted
        else {WEIGHTED: weighted}
    )
    sources = resolve_source_sectors(
        collect_distinct_values(long_df, "nace_code", MAX_SECTORS)
    )
    return format_wide_table(
        pivot_sectors(long_df, key_cols, sources, values),
        key_cols,
        sources,
        unit,
        list(values),
    )


def to_wide_paired(
    weighted: DataFrame,
    unweighted: DataFrame,
    breakdowns: Sequence[str] = (),
    unit: str = "",
    value_col: str = "obs_value",
) -> DataFrame:
    """Pivot two long tables, whose rows need not match, and left join the unweighted one to the weighted one.

    Each is pivoted separately, with construction derived from its own divisions, so the join cannot fan out.
    """
    key_cols = [*AREA_YEAR_KEY, *breakdowns]
    tables = {WEIGHTED: weighted, UNWEIGHTED: unweighted}
    sources = {
        name: resolve_source_sectors(
            collect_distinct_values(df, "nace_code", MAX_SECTORS)
        )
        for name, df in tables.items()
    }
    present = resolve_source_sectors({*sources[WEIGHTED], *sources[UNWEIGHTED]})
    left_df, right_df = (
        pivot_sectors(df, key_cols, sources[name], {name: value_col})
        for name, df in tables.items()
    )
    missing_cols = [
        f"{name}_{sector.lower()}"
        for name in tables
        for sector in present
        if sector not in sources[name]
    ]
    joined_df = left_df.join(right_df, key_cols, "left").withColumns(
        dict.fromkeys(missing_cols, F.lit(None).cast("double"))
    )
    return format_wide_table(joined_df, key_cols, present, unit)


def union_datasets(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Union tables whose schemas differ only in their breakdown columns, given as ``{name: (df, breakdowns)}``.

    The name is stored in ``dataset`` and the breakdowns in ``breakdown_1``, ``breakdown_2``, etc., padded with ''.
    """
    if not tables:
        raise ValueError("there is no dataset to read")
    n_breakdowns = max(2, *(len(breakdowns) for _, breakdowns in tables.values()))

    def align_schema(name: str, df: DataFrame, breakdowns: Sequence[str]) -> DataFrame:
        padded_cols = [*map(F.col, breakdowns)] + [F.lit("")] * (
            n_breakdowns - len(breakdowns)
        )
        breakdown_cols = (
            column.alias(f"breakdown_{number}")
            for number, column in enumerate(padded_cols, 1)
        )
        other_cols = (
            column
            for column in df.columns
            if column not in (*AREA_YEAR_KEY, *breakdowns)
        )
        return df.select(
            F.lit(name).alias("dataset"), *AREA_YEAR_KEY, *breakdown_cols, *other_cols
        )

    return reduce(
        DataFrame.union, (align_schema(name, *table) for name, table in tables.items())
    )


def _union_wide_tables(
    tables: Mapping[str, DataFrame], get_value_cols: Callable[[DataFrame], list[Column]]
) -> DataFrame:
    def project_columns(wide_df: DataFrame) -> tuple[DataFrame, list[str]]:
        key_cols = get_key_columns(wide_df)
        return (
            wide_df.select(*key_cols, *get_value_cols(wide_df), "unit"),
            key_cols[len(AREA_YEAR_KEY) :],
        )

    return union_datasets(
        {name: project_columns(wide_df) for name, wide_df in tables.items()}
    )


def union_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the row totals of several wide tables, keyed by dataset name."""

    def get_total_cols(wide_df: DataFrame) -> list[Column]:
        return [
            F.col("total_weighted"),
            null_unless_has_unweighted(wide_df, F.col("total_unweighted")).alias(
                "total_unweighted"
            ),
        ]

    return _union_wide_tables(tables, get_total_cols)


def unpivot_sectors(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot several wide tables, keyed by dataset name, into one long table with a row per non-null sector."""

    def build_sector_arrays(wide_df: DataFrame) -> list[Column]:
        sectors = list_sectors(wide_df)
        weighted = F.array(*(sector_column(WEIGHTED, sector) for sector in sectors))
        unweighted = F.array(*(sector_column(UNWEIGHTED, sector) for sector in sectors))
        unweighted = null_unless_has_unweighted(wide_df, unweighted, "array<double>")
        return [
            F.lit(sectors).alias("sectors"),
            weighted.alias(WEIGHTED),
            unweighted.alias(UNWEIGHTED),
        ]

    unioned_df = _union_wide_tables(tables, build_sector_arrays)
    key_cols = unioned_df.drop("sectors", WEIGHTED, UNWEIGHTED, "unit").columns
    value_cols = (
        F.col(measure)[F.col("place")].alias(measure)
        for measure in (WEIGHTED, UNWEIGHTED)
    )
    return (
        unioned_df.select("*", F.posexplode("sectors").alias("place", "nace_code"))
        .select(*key_cols, "nace_code", *value_cols, "unit")
        .where(F.coalesce(UNWEIGHTED, WEIGHTED).isNotNull())
    )


def unpivot_values(wide_df: DataFrame, n_key_columns: int) -> DataFrame:
    """Unpivot a wide table to one row per non-null sector value or total, with its column position and name."""
    key_cols = wide_df.columns[:n_key_columns]
    value_cols = [f"`{column}`" for column in wide_df.columns[n_key_columns:-1]]
    column_no = F.array_position(F.lit(wide_df.columns), F.col("column_name")).cast(
        "int"
    )
    unpivoted_df = wide_df.unpivot(
        key_cols, value_cols, "column_name", "cell_value"
    ).dropna(subset="cell_value")
    return unpivoted_df.select(
        *key_cols, column_no.alias("column_no"), "column_name", "cell_value"
    )
