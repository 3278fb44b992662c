"""Column functions for the string and numeric fields of statistical cubes."""

from sectorstats.functions.numbers import (
    count_true,
    percent,
    round_half_even,
    sum_present,
)
from sectorstats.functions.texts import (
    dim_code,
    dim_code_or,
    has_dim,
    is_month,
    is_period,
    is_year,
    join_codes,
    month_number,
    starts_with_year,
    tidy_codes,
    total_or_absent,
    year_of,
)

__all__ = [
    "count_true",
    "dim_code",
    "dim_code_or",
    "has_dim",
    "is_month",
    "is_period",
    "is_year",
    "join_codes",
    "month_number",
    "percent",
    "round_half_even",
    "starts_with_year",
    "sum_present",
    "tidy_codes",
    "total_or_absent",
    "year_of",
]
