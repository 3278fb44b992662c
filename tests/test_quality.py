import numpy as np

from sectorstats.quality import jobs
from sectorstats.weights.sql import MEMBER_SUMS
from tests.builders import AREAS, employment_row
from tests.compare import assert_rows, data_dir, run_sql


def assert_is_quantile(estimate, values, q):
    values = np.array(values)
    assert np.isclose(values, estimate, rtol=0, atol=1e-12).any()
    assert (values < estimate - 1e-12).sum() <= (q + 0.01) * len(values) + 1
    assert (values <= estimate + 1e-12).sum() >= (q - 0.01) * len(values) - 1


def test_approx_cube_profile_is_within_tolerance(spark):
    folder = data_dir("sf0.1")
    query = """
        SELECT cube_code, count(*) AS n_rows, count(DISTINCT (dims, nace_r2, geo)) AS n_series,
               count(DISTINCT geo) AS n_geos, list(obs_value) FILTER (obs_value IS NOT NULL) AS values
        FROM observations GROUP BY ALL"""
    exact_stats = {row["cube_code"]: row for row in run_sql(query, folder).to_pylist()}
    profiles = jobs.approx_cube_profile(spark, folder).collect()
    assert len(profiles) == len(exact_stats)
    for profile in profiles:
        expected = exact_stats[profile.cube_code]
        assert (profile.n_rows, profile.n_values) == (
            expected["n_rows"],
            len(expected["values"]),
        )
        assert (
            abs(profile.approx_series - expected["n_series"])
            <= 0.05 * expected["n_series"]
        )
        assert (
            abs(profile.approx_geos - expected["n_geos"]) <= 0.05 * expected["n_geos"]
        )
        for q, estimate in (
            (0.05, profile.p05),
            (0.5, profile.p50),
            (0.95, profile.p95),
        ):
            assert_is_quantile(estimate, expected["values"], q)


def test_all_null_cube_has_null_quantiles(spark, build):
    folder = build.files(
        observations=[
            employment_row(None, None),
            employment_row(None, None),
            employment_row("", None),
        ]
    )
    assert_rows(
        jobs.approx_cube_profile(spark, folder),
        [("lfsa_egan22d", 3, 0, 2, 1, None, None, None)],
    )


def test_approx_weight_quantiles_are_within_tolerance(spark, rough_data):
    query = f"""
        SELECT weight_type, year, horizontal_code, list(weight) FROM ({MEMBER_SUMS}) WHERE weight > 0 GROUP BY ALL"""
    weights_by_key = {
        tuple(key): values
        for *key, values in map(dict.values, run_sql(query, rough_data).to_pylist())
    }
    quantile_rows = jobs.approx_weight_quantiles(spark, rough_data).collect()
    assert {row[:3]: row.n_geos for row in quantile_rows} == {
        key: len(values) for key, values in weights_by_key.items()
    }
    for row in quantile_rows:
        for q, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert_is_quantile(estimate, weights_by_key[row[:3]], q)


def test_parent_sector_check_statuses(spark, build):
    cases = {
        "parent_only": {"F": 1},
        "incomplete": {"F": 2, "F41": 1, "F42": 1, "F43": None},
        "children_only": {"F41": 1, "F42": 1, "F43": 1},
        "agrees": {"F": 100, "F41": 50, "F42": 50, "F43": 1.2},
        "differs": {"F": 100, "F41": 50, "F42": 50, "F43": 1.3},
    }
    rows = [
        employment_row(sector, value, geo)
        for geo, values in cases.items()
        for sector, value in values.items()
    ]
    result = jobs.parent_sector_check(
        spark, build.files(observations=[*rows, employment_row("F41", 5, "agrees")])
    )
    assert_rows(result.select("geo", "status"), [(status, status) for status in cases])


def test_total_is_checked_only_when_all_members_are_present(spark, build):
    def make_rows_by_sex(geo, **values):
        return [
            employment_row(None, value, geo, dims=f"sex={sex};zsex=M")
            for sex, value in values.items()
        ]

    rows = [
        *make_rows_by_sex("off", T=10, M=5, F=6),
        *make_rows_by_sex("close", T=10, M=5, F=5.4),
        *make_rows_by_sex("partial", T=10, M=5, X=9),
    ]
    assert_rows(
        jobs.total_member_check(spark, build.files(observations=rows)),
        [("lfsa_egan22d", "sex=T;zsex=M", None, "off", "2023", "sex", 10.0, 11.0)],
    )


def test_double_count_audit_treats_missing_dimension_as_varying(spark, build):
    def turnover_row(geo, dims, value):
        return ("sbs_sc_con_r2", f"indic_sb=V12110{dims}", "F41", geo, "2023", value)

    rows = [
        turnover_row("AT", ";size_emp=TOTAL", 10),
        turnover_row("AT", ";partner=X;size_emp=0-9", 4),
    ]
    rows += [
        turnover_row("BE", "", 1),
        turnover_row("BE", "", 2),
        turnover_row("NO", "", 1),
    ]
    audit = jobs.double_count_audit(spark, build.files(observations=rows)).drop(
        "year", "nace_code"
    )
    assert_rows(
        audit,
        [("AT", 2, 2, "partner,size_emp", 14.0, 10.0), ("BE", 2, 1, "", 3.0, 2.0)],
    )


def test_series_coverage(spark, build):
    values = [
        ("0001", 1),
        ("2018", 0),
        ("2018", None),
        ("2019", None),
        ("2022", 1),
        ("9999", None),
        ("2025-01", 1),
    ]
    cells = [
        *(employment_row(None, value, period=period) for period, value in values),
        employment_row("F", None),
    ]
    expected = [(None, 3, 2, 1, 2022, 2016), ("F", 0, 1, None, None, None)]
    assert_rows(
        jobs.series_coverage(spark, build.files(observations=cells)).drop(
            "cube_code", "dims", "geo"
        ),
        expected,
    )


def test_exactly_five_times_median_is_not_an_outlier(spark, build):
    series_by_geo = {"AT": [1.9, 2, 9, 11, 50, 51, -5], "BE": [1, 1, 100]}
    cells = [
        employment_row(None, v, geo, str(n))
        for geo, series in series_by_geo.items()
        for n, v in enumerate(series)
    ]
    outliers = jobs.series_outliers(spark, build.files(observations=cells * 2))
    assert_rows(
        outliers.select("obs_value", "series_median"), [(1.9, 10.0), (51.0, 10.0)]
    )


def test_weight_store_audit_reports_multiple_findings_per_row(spark, build):
    rows = [
        (1, "t", "AT", "Austria", 2023, "C25", 1.0, ""),
        (2, "t", "AT", None, 2023, "C25", 1.5, "F41,C31"),
        (3, "t", None, "Norway", 2023, None, None, None),
        (4, "t", None, "Norway", 2023, None, 0.0, None),
    ]
    findings = jobs.weight_store_audit(
        spark, build.files(weight_store=rows, areas=AREAS)
    )
    expected = [
        (2, "out_of_range", None),
        (2, "name_mismatch", "Austria"),
        (2, "shadowed", None),
    ]
    expected += [(2, "untidy_codes", "C31, F41"), (3, "null_weight", None)]
    expected += [
        (row_id, finding, None)
        for row_id in (3, 4)
        for finding in ("unknown_sector", "unknown_country")
    ]
    assert_rows(findings.drop("weight_type"), expected)
