"""Tests for indicators and data quality checks, using small synthetic inputs and hand-calculated results."""

from math import inf
from sectorstats.indicators import jobs as indicators
from sectorstats.plans import catalog, dataset_jobs
from sectorstats.plans import jobs as plans
from sectorstats.quality import jobs as quality
from tests.builders import AREAS, employment_row, timestamp_at_hour, share_row
from tests.compare import assert_rows, assert_same_table


def turnover_row(sector, value, geo="AT", size="TOTAL"):
    cube = "sbs_sc_con_r2" if sector.startswith("F") else "sbs_sc_ind_r2"
    return (cube, f"indic_sb=V12110;size_emp={size}", sector, geo, "2023", value)


def gdp_row(value, geo="AT"):
    return ("nama_10_gdp", "na_item=B1GQ;unit=CP_MEUR", None, geo, "2023", value)


def test_growth_includes_only_sectors_present_in_both_years(spark, build):
    cells = [
        employment_row("C25", 2, period="2022"),
        employment_row("C25", 4),
        employment_row("F41", 9),
    ]
    cells += [
        employment_row("C25", 1, "NO", "2022"),
        employment_row("C25", 1, "NO"),
        employment_row("F41", 1, "BE", "2021"),
    ]
    cells += [employment_row("F41", 1, "BE")]
    shares = [
        share_row("C25", 2022, 0.25),
        share_row("C25", 2023, 0.5),
        share_row("C25", 2022, 1, "NO"),
    ]
    growth_df = indicators.employment_growth(
        spark, build.files(observations=cells, weight_shares=shares, areas=AREAS)
    )
    assert_rows(
        growth_df,
        [
            ("AT", 2023, 1, 2000.0, 500.0, 400.0, 200.0),
            ("NO", 2023, 1, 0.0, 0.0, None, None),
        ],
    )


def test_specialisation_excludes_small_areas_and_breaks_ties_by_code(spark, build):
    cells = [
        employment_row("F41", 5),
        employment_row("C25", 5),
        employment_row("F41", 15, "BE"),
        employment_row("C28", 15, "BE"),
    ]
    cells += [
        employment_row("C25", 0, "BE"),
        employment_row("F41", 9.999, "CZ"),
        employment_row("F41", 50, "NO"),
    ]
    input_dir = build.files(
        observations=cells, areas=[*AREAS, ("CZ", "Czechia", None, True)]
    )
    expected = [
        (2023, "F41", 1, "AT", 5000.0, 0.5, 1.0),
        (2023, "F41", 2, "BE", 15000.0, 0.5, 1.0),
        (2023, "C25", 1, "AT", 5000.0, 0.5, 4.0),
        (2023, "C28", 1, "BE", 15000.0, 0.5, 4 / 3),
    ]
    assert_rows(indicators.sector_specialisation(spark, input_dir), expected)


def test_productivity_requires_both_turnover_and_employment_per_sector(spark, build):
    cells = [
        turnover_row("C25", 8),
        turnover_row("C25", 3, size="0-9"),
        employment_row("C25", 2),
        turnover_row("F41", 100),
    ]
    cells += [
        turnover_row("C25", 1, "BE"),
        employment_row("C25", 1, "BE"),
        turnover_row("F41", 1, "NO"),
        employment_row("F41", 1, "NO"),
    ]
    input_dir = build.files(
        observations=cells,
        weight_shares=[("F41", "AT", 2023, "C25", 0.5, 0.25)],
        areas=AREAS,
    )
    expected = [("AT", 2023, 1, 4.0, 500.0, 8000.0), ("BE", 2023, 1, 0.0, 0.0, None)]
    assert_rows(indicators.turnover_per_person(spark, input_dir), expected)


def test_construction_share_is_ratio_of_sums(spark, build):
    cells = [
        turnover_row("F41", 1),
        turnover_row("F42", 3),
        turnover_row("F42", 2, size="0-9"),
        gdp_row(100),
        gdp_row(200),
    ]
    cells += [
        turnover_row("F41", 10, "EU27_2020"),
        turnover_row("F42", 0, "EU27_2020"),
        turnover_row("C25", 0, "BE"),
        gdp_row(0, "BE"),
    ]
    expected = [
        ("AT", 2023, "F41", 1.0, 10.0, 0.5),
        ("AT", 2023, "F42", 3.0, inf, 1.5),
        ("AT", 2023, "F", 4.0, 40.0, 2.0),
        ("BE", 2023, "C25", 0.0, None, None),
    ]
    assert_rows(
        indicators.turnover_shares_long(
            spark, build.files(observations=cells, areas=AREAS)
        ),
        expected,
    )


def test_momentum_uses_calendar_months_without_filling_gaps(spark, build):
    values = [
        ("2022-01", 40),
        ("2022-01", 60),
        ("2022-02", 0),
        ("2023-01", 100),
        ("2023-02", 80),
        ("2023-13", 7),
    ]
    cells = [
        ("sts_copr_m", "indic_bt=PRD;s_adj=SCA;unit=I21", "F41", "AT", *value)
        for value in values
    ]
    expected = [
        ("2022-01", 50.0, 1, 50.0, None),
        ("2022-02", 0.0, 2, 25.0, None),
        ("2023-01", 100.0, 2, 50.0, 200.0),
        ("2023-02", 80.0, 2, 90.0, None),
    ]
    momentum_df = indicators.production_momentum(spark, build.files(observations=cells))
    assert_rows(momentum_df.drop("geo", "nace_code"), expected)


def test_row_is_reported_under_each_unmapped_code(spark, build):
    unmapped_row = employment_row("F41 ", None, "BE", "2023-Q5", "indic_is=X;sex=UNK")
    input_dir = build.files(
        observations=[
            unmapped_row,
            unmapped_row,
            employment_row(None, 1, dims="sex=UNK"),
            employment_row("F41", 1, dims="sex=T"),
        ],
        geo_labels=[
            ("lfsa_egan22d", "AT", "Austria"),
            ("another_cube", "BE", "Belgium"),
        ],
        sectors=[("F41", None)],
    )
    expected = [
        ("geo", "BE", 2, 1),
        ("nace_r2", "F41 ", 2, 1),
        ("time_period", "2023-Q5", 2, 1),
        ("sex", "UNK", 3, 2),
    ]
    assert_rows(quality.unmapped_codes(spark, input_dir).drop("cube_code"), expected)


def test_drift_uses_first_stored_row_and_skips_extrapolated_year(spark, build):
    rows = [
        (2023, "C25", 0.2),
        (2023, "C25", 0.5),
        (2023, "C28", 0.31),
        (2022, "C25", None),
        (2024, "C25", 0.9),
    ]
    stored_rows = [
        (row_no, "turnover", "AT", "Austria", *row) for row_no, row in enumerate(rows)
    ]
    shares = [share_row("C25", 2023, 0.25)] * 2 + [
        share_row("C28", 2023, 0.3),
        share_row("C33", 2023, None),
    ]
    drift_df = quality.weight_drift(
        spark, build.files(weight_store=stored_rows, weight_shares=shares, areas=AREAS)
    )
    assert_rows(
        drift_df.where(drift_df.weight_type == "turnover").drop(
            "weight_type", "country_code"
        ),
        [
            (2023, "C25", "differs", 0.2, 0.5),
            (2022, "C25", "stored_only", 0.0, None),
            (2023, "C33", "source_only", None, 0.0),
        ],
    )


def test_coverage_assigns_first_matching_reason_to_each_row(spark, build):
    cells = [
        employment_row("C25", 1, "NO"),
        employment_row("C25", 1),
        employment_row("C25", 2),
        employment_row("C28", 1),
        employment_row("C33", 1),
    ]
    cells += [
        employment_row(sector, 1, period=year)
        for sector, year in [("C25", "2024"), ("C28", "2024"), ("C25", "2019")]
    ]
    shares = [
        share_row("C25", 2023, 0.5),
        share_row("C28", 2023, -0.1),
        share_row("C33", 2023, None),
    ]
    expected = [
        (2023, "C25", "not_member", 1, 1, 1000.0),
        (2023, "C25", "weighted", 2, 1, 3000.0),
        (2023, "C28", "not_positive", 1, 1, 1000.0),
        (2023, "C33", "no_shares", 1, 1, 1000.0),
        (2024, "C25", "extrapolated", 1, 1, 1000.0),
        (2024, "C28", "no_history", 1, 1, 1000.0),
        (2019, "C25", "year_uncovered", 1, 1, 1000.0),
    ]
    input_dir = build.files(observations=cells, weight_shares=shares, areas=AREAS)
    assert_rows(quality.weight_coverage(spark, input_dir), expected)


def test_edit_impact_includes_inserted_weights(spark, build):
    edits = [("C25", 0.75), ("C28", 0.5), ("C33", None), ("C31", 0.0)]
    input_dir = build.files(
        observations=[employment_row(sector, 1) for sector, _ in edits],
        weight_store=[(1, "persons_employed", "AT", "Austria", 2023, "C25", 0.25)],
        weight_edits=[
            (edit_id, "Austria", 2023, "employment", *edit, timestamp_at_hour(0))
            for edit_id, edit in enumerate(edits)
        ],
        areas=AREAS,
    )
    assert_rows(
        quality.weight_edit_impact(spark, input_dir), [("AT", 2023, 1250.0, 2250.0, 2)]
    )


def test_backtest_does_not_fill_missing_years(spark, build):
    weights = {2016: 0.9, 2020: 0.8, 2021: 0.0, 2022: 0.4, 2023: 0.5}
    input_dir = build.files(
        weight_shares=[share_row("C25", *weight) for weight in weights.items()],
        areas=AREAS,
    )
    errors_df = quality.extrapolation_backtest(spark, input_dir)
    assert_rows(
        errors_df.where(errors_df.weight_type == "turnover").drop(
            "weight_type", "horizontal_code"
        ),
        [(2022, 1, 0.4, 0.4), (2023, 1, 0.05, 0.1)],
    )


def test_infinite_share_with_zero_weight_counts_as_zero(spark, build):
    cells = [
        turnover_row("C25", 4),
        turnover_row("C31", 2),
        gdp_row(0),
        gdp_row(0),
        turnover_row("C25", 4, "NO"),
    ]
    input_dir = build.files(
        observations=cells,
        weight_shares=[share_row("C25", 2023, 0)],
        areas=AREAS,
        geo_labels=[],
    )
    long_df = plans.weighted_long_datasets(spark, input_dir)
    assert_rows(
        long_df.select(
            "dataset",
            "country_code",
            "nace_code",
            "obs_value",
            "copies",
            "weighted_value",
        ),
        [
            ("turnover", "AT", "C25", 4.0, 1, 0.0),
            ("turnover", "AT", "C31", 2.0, 1, 2.0),
            ("turnover", "NO", "C25", 4.0, 1, None),
            ("turnover_share_gdp", "AT", "C25", inf, 2, 0.0),
            ("turnover_share_gdp", "AT", "C31", inf, 2, inf),
        ],
    )
    wide_df = plans.reshape_to_wide(spark, input_dir, catalog.TURNOVER_SHARE_GDP)
    assert_rows(wide_df.select("weighted_c25", "total_weighted"), [(0.0, inf)])
    assert_same_table(
        wide_df.toArrow(), dataset_jobs.turnover_share_gdp(spark, input_dir).toArrow()
    )
