import pytest
from pyspark.sql import functions as F

from sectorstats.operators.headers import column_of, header_of, rename_to_headers
from sectorstats.operators.reshape import unpivot_sectors, to_wide, to_wide_paired
from sectorstats.weights.apply import apply_weights
from tests.compare import assert_rows

LONG_FORMAT_SCHEMA = "country_code STRING, country_name STRING, year INT, sex STRING, nace_code STRING, obs_value DOUBLE"
WEIGHT_SCHEMA = (
    "weight_type STRING, geo STRING, year INT, horizontal_code STRING, weight DOUBLE"
)
VALUES = {"C25": 100, "C28": 40, "C31": 8, "F41": 10, "F42": 20, "F": 999, "G47": 5}


@pytest.fixture
def weighted(build):
    rows = [
        ("AT", "Austria", 2023, "Total", sector, value)
        for sector, value in VALUES.items()
    ]
    rows += [
        ("BE", "Belgium", 2023, "Total", "F", 50),
        ("AT", "Austria", 2023, None, "C31", 1),
    ]
    weights = [
        ("persons_employed", "AT", 2023, sector, 0.25)
        for sector in ("C25", "C31", "G47")
    ]
    return apply_weights(
        build.frame(LONG_FORMAT_SCHEMA, rows),
        build.frame(WEIGHT_SCHEMA, weights),
        "employment",
        geo="country_code",
    )


def get_non_null_floats(row):
    return {
        column: value
        for column, value in row.asDict().items()
        if isinstance(value, float)
    }


def test_long_format_uses_null_for_missing_weight(weighted):
    condition = (F.col("country_code") == "AT") & (F.col("sex") == "Total")
    result_df = weighted.where(condition).select("nace_code", "weighted_value")
    assert dict(result_df.collect()) == {
        "C25": 25,
        "C28": None,
        "C31": 8,
        "F41": 10,
        "F42": 20,
        "F": 999,
        "G47": None,
    }
    assert weighted.count() == 9


def test_wide_format_uses_zero_for_missing_weight_and_null_for_missing_value(weighted):
    (row,) = to_wide(weighted, ["sex"], "Persons").collect()
    assert (len(row), row.unit) == (41, "Persons")
    assert get_non_null_floats(row) == {
        "weighted_c25": 25,
        "unweighted_c25": 100,
        "weighted_c28": 0,
        "unweighted_c28": 40,
        "weighted_c31": 8,
        "unweighted_c31": 8,
        "weighted_f": 30,
        "unweighted_f": 30,
        "weighted_g47": 0,
        "unweighted_g47": 5,
        "total_weighted": 63,
        "total_unweighted": 183,
    }


def test_keeps_published_construction_total_when_table_has_no_divisions(weighted):
    (row,) = to_wide(
        weighted.where(F.col("country_code") == "BE"), unweighted=None
    ).collect()
    assert (len(row), get_non_null_floats(row)) == (
        21,
        {"weighted_f": 50, "total_weighted": 50},
    )


def test_empty_table_has_standard_columns(weighted):
    wide_df = to_wide(weighted.where(F.col("year") == 0))
    assert (len(wide_df.columns), wide_df.count()) == (38, 0)


def test_display_headers(weighted):
    wide_df = to_wide(weighted.replace("G47", "M69-M71.x"), ["sex"])
    headers = rename_to_headers(wide_df).columns
    assert headers[:5] == [
        "Country Code",
        "Country Name",
        "Year",
        "Sex",
        "Weighted value for NACE code C25",
    ]
    assert headers[21] == "Unweighted value for NACE code F(F41,F42,F43)"
    assert headers[-4:] == [
        "Unweighted value for NACE code M69-M71.X",
        "Total Weighted Value",
        "Total Unweighted Value",
        "Unit",
    ]
    assert list(map(column_of, headers)) == wide_df.columns
    assert (header_of("ai_usage"), column_of("AI Usage")) == ("AI Usage", "ai_usage")


def test_rejects_sectors_differing_only_in_case(weighted):
    with pytest.raises(ValueError, match="letter case"):
        to_wide(weighted.replace("G47", "c25"))


def test_unpivot_unions_wide_tables_with_different_schemas(weighted):
    tables = {
        "by_sex": to_wide(weighted.where(F.col("nace_code") == "G47"), ["sex"]),
        "plain": to_wide(weighted.where(F.col("obs_value") == 50)),
    }
    assert_rows(
        unpivot_sectors(tables).drop("country_name", "year", "unit"),
        [
            ("by_sex", "AT", "Total", "", "G47", 0.0, 5.0),
            ("plain", "BE", "", "", "F", 50.0, 50.0),
        ],
    )


def test_to_wide_paired_consolidates_and_sums_each_input_independently(build):
    def create_long_df(*rows):
        return build.frame(
            LONG_FORMAT_SCHEMA,
            [(geo, geo, 2023, "Total", sector, value) for geo, sector, value in rows],
        )

    weighted_df = create_long_df(
        ("AT", "F41", 1),
        ("AT", "F41", 2),
        ("AT", "F", 99),
        ("AT", "C25", float("nan")),
        ("BE", "C28", 4),
    )
    unweighted_df = create_long_df(
        ("AT", "F", 10), ("AT", "F", 20), ("AT", "G47", 5), ("NO", "F", 7)
    )
    wide_rows = (
        to_wide_paired(weighted_df, unweighted_df, ["sex"], "Persons")
        .orderBy("country_code")
        .collect()
    )
    assert [get_non_null_floats(row) for row in wide_rows] == [
        {"weighted_c25": 0, "weighted_f": 3, "unweighted_f": 30, "unweighted_g47": 5}
        | {"total_weighted": 3, "total_unweighted": 35},
        {"weighted_c28": 4, "total_weighted": 4},
    ]
