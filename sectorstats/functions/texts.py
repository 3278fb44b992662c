"""Parse structured string columns.

- ``dims`` holds ``name=code`` pairs, sorted by name and joined by ``;``.
- ``time_period`` is ``2023``, ``2023-07`` or ``2023-Q3``.
- A list of sector codes is a comma-separated string, such as ``C31, F41``.

Building a Column expression requires JVM calls, so the expressions used by nearly every job are cached.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel for a missing dimension; no code can contain this character.
ABSENT_MARKER = "="

# Patterns are anchored with \z because "$" would also match before a trailing newline.
_YEAR_PATTERN = "^[0-9]{4}"
_MONTH_PATTERN = "-(0[1-9]|1[0-2])"
_QUARTER_PATTERN = "-Q[1-4]"

# All Unicode whitespace characters; the highest code point is U+3000.
_WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))


@cache
def has_dim(name: str, code: str) -> Column:
    """Check whether ``dims`` contains this exact pair. All four predicates can be pushed down to a Parquet scan."""
    dims, pair = F.col("dims"), f"{name}={code}"
    return (
        dims.endswith(f";{pair}")
        | dims.startswith(f"{pair};")
        | dims.contains(f";{pair};")
        | (dims == pair)
    )


@cache
def dim_code_or(name: str, default: str = ABSENT_MARKER) -> Column:
    """Extract a dimension's code from ``dims``, or return ``default`` if the dimension is missing.

    The result is non-nullable, so when it is used as a join key Spark doesn't evaluate it again to filter out nulls.
    """
    dims_with_default = F.concat(
        F.lit(f";{name}={default};"), F.coalesce("dims", F.lit(""))
    )
    return F.substring_index(
        F.substring_index(dims_with_default, f";{name}=", -1), ";", 1
    )


def dim_code(name: str) -> Column:
    """Extract a dimension's code from ``dims``, or return null if the dimension is missing."""
    dims = F.col("dims")
    return F.when(
        dims.startswith(f"{name}=") | dims.contains(f";{name}="), dim_code_or(name)
    )


def total_or_absent(name: str, total_code: str) -> Column:
    """Check whether the dimension is missing or equal to its total code."""
    return dim_code_or(name, total_code) == total_code


@cache
def is_year() -> Column:
    """Check whether the period is exactly four digits. A fast path avoids the regex for nearly all rows."""
    period = F.col("time_period")
    fast_path = F.when(F.octet_length(period) != 4, False).when(
        period.try_cast("int") >= 1000, True
    )
    return fast_path.otherwise(period.rlike(rf"{_YEAR_PATTERN}\z"))


def is_month() -> Column:
    """Check whether the period is a calendar month."""
    return F.col("time_period").rlike(rf"{_YEAR_PATTERN}{_MONTH_PATTERN}\z")


def is_period() -> Column:
    """Check whether the period is a year, a month or a quarter."""
    return F.col("time_period").rlike(
        rf"{_YEAR_PATTERN}({_MONTH_PATTERN}|{_QUARTER_PATTERN})?\z"
    )


def starts_with_year() -> Column:
    """Check whether the period starts with four digits, ignoring any suffix."""
    return F.col("time_period").rlike(_YEAR_PATTERN)


@cache
def year_of() -> Column:
    """Extract the year from a period already validated by one of the predicates above."""
    return F.substring("time_period", 1, 4).try_cast("int")


def month_number() -> Column:
    """Return the first month of a year, quarter or month period, as months since January of year 0."""
    period = F.col("time_period")
    return year_of() * 12 + (
        F.when(F.length(period) == 4, 0)
        .when(period.substr(6, 1) == "Q", period.substr(7, 1).try_cast("int") * 3 - 3)
        .otherwise(period.substr(6, 2).try_cast("int") - 1)
    )


def join_codes(codes: Column) -> Column:
    """Deduplicate and sort an array of codes, then join them with a comma and a space."""
    return F.array_join(F.sort_array(F.array_distinct(codes)), ", ")


def tidy_codes(text: Column | str) -> Column:
    """Normalize a manually entered code list: trim whitespace, drop empty items, deduplicate and sort."""
    items = F.transform(
        F.split(text, ","), lambda item: F.btrim(item, F.lit(_WHITESPACE_CHARS))
    )
    return join_codes(F.array_remove(items, ""))
