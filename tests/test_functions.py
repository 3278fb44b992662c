import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sectorstats import functions as fn


def evaluate(build, schema, rows, expression):
    return [row[0] for row in build.frame(schema, rows).select(expression).collect()]


def test_round_half_even_matches_numpy(build):
    values = [*(np.arange(-2000, 2000) / 1000).tolist(), 0.00015, 2.5, 3.5]
    for decimals in (0, 2, 4):
        rounded = evaluate(
            build,
            "x DOUBLE",
            [(value,) for value in values],
            fn.round_half_even(F.col("x"), decimals),
        )
        assert rounded == np.round(values, decimals).tolist()


def test_percent_handles_zero_and_null_operands(build):
    rows = [
        (1.0, 3.0),
        (5.0, 0.0),
        (-5.0, 0.0),
        (0.0, 0.0),
        (0.0, 2.0),
        (1.0, None),
        (None, 0.0),
    ]
    expected = [33.3333, math.inf, -math.inf, None, 0.0, None, None]
    assert (
        evaluate(build, "a DOUBLE, b DOUBLE", rows, fn.percent(F.col("a"), F.col("b")))
        == expected
    )


def test_sum_present_is_null_only_if_all_inputs_are_null(build):
    rows = [(1.0, 2.0), (None, 2.0), (0.0, None), (None, None)]
    assert evaluate(build, "a DOUBLE, b DOUBLE", rows, fn.sum_present(["a", "b"])) == [
        3.0,
        2.0,
        0.0,
        None,
    ]


def test_dimension_name_and_code_must_match_exactly(build):
    matching = ["unit=PC", "unit=PC;z=1", "a=1;unit=PC", "a=1;unit=PC;z=1"]
    non_matching = ["unit=PC_ENT", "subunit=PC", "a=1;unit=pc", "unit=PC ", ""]
    rows = [(dims,) for dims in matching + non_matching]
    assert (
        evaluate(build, "dims STRING", rows, fn.has_dim("unit", "PC"))
        == [True] * 4 + [False] * 5
    )
    assert evaluate(build, "dims STRING", rows, fn.dim_code("unit")) == ["PC"] * 4 + [
        "PC_ENT",
        None,
        "pc",
        "PC ",
        None,
    ]


@pytest.mark.parametrize(
    ("test", "accepted"),
    [
        (fn.is_year, {"2021"}),
        (fn.is_month, {"2021-07"}),
        (fn.is_period, {"2021", "2021-07", "2021-Q3"}),
        (
            fn.starts_with_year,
            {"2021", "2021-07", "2021-Q3", "2021 ", "2021\n", "2021-13", "20211"},
        ),
    ],
)
def test_period_predicates_accept_expected_formats(build, test, accepted):
    periods = [
        "2021",
        "2021-07",
        "2021-Q3",
        "2021 ",
        "2021\n",
        "2021-13",
        "20211",
        "+202",
        "202",
        "202 ",
        "٢٠٢١",
        "",
    ]
    results = evaluate(
        build, "time_period STRING", [(period,) for period in periods], test()
    )
    assert {
        period for period, is_match in zip(periods, results) if is_match
    } == accepted
    assert None not in results


def test_month_number_uses_first_month_of_period(build):
    rows = [("2021",), ("2021-01",), ("2021-12",), ("2021-Q3",)]
    assert evaluate(
        build, "time_period STRING", rows, fn.month_number() - 2021 * 12
    ) == [0, 0, 11, 6]


def test_tidy_codes_trims_deduplicates_and_sorts(build):
    rows = [
        ("F42, C31,, F42 ",),
        ("\tN81\n,\N{NO-BREAK SPACE}F 41",),
        (" , ",),
        ("",),
        (None,),
        ("b, a, B",),
    ]
    assert evaluate(build, "t STRING", rows, fn.tidy_codes("t")) == [
        "C31, F42",
        "F 41, N81",
        "",
        "",
        None,
        "B, a, b",
    ]


def test_has_dim_handles_special_characters(build):
    codes = [
        "it's",
        'a "b"',
        "back\\slash\\",
        "line\nbreak",
        "≥ 250",
        "${spark.app.name}",
        "' OR '1",
        "",
    ]
    match_count = fn.count_true(fn.has_dim("a `b`.c", code) for code in codes)
    assert evaluate(
        build, "dims STRING", [(f"a `b`.c={code}",) for code in codes], match_count
    ) == [1] * len(codes)
