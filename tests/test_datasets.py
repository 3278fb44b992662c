import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from sectorstats.functions import total_or_absent
from sectorstats.plans import catalog
from sectorstats.plans.build import build_long_table, build_wide_table
from sectorstats.plans.jobs import TRADE
from sectorstats.sources.tables import InputTables
from tests.builders import employment_row, share_row
from tests.compare import assert_rows


def turnover_row(sector, value, geo="AT", size="TOTAL"):
    cube = "sbs_sc_con_r2" if sector.startswith("F") else "sbs_sc_ind_r2"
    return (cube, f"indic_sb=V12110;size_emp={size}", sector, geo, "2023", value)


def gdp_row(value, geo="AT"):
    return ("nama_10_gdp", "na_item=B1GQ;unit=CP_MEUR", None, geo, "2023", value)


def production_row(sector, month, value):
    return (
        "sts_copr_m",
        "indic_bt=PRD;s_adj=SCA;unit=I21",
        sector,
        "AT",
        f"2023-{month:02}",
        value,
    )


def test_employment_is_rounded_per_row_then_summed_and_weighted(build):
    observations = [
        employment_row("C25", 0.0025),
        employment_row("C25", 0.0025, dims="age=Y_GE15;partner=BE;sex=T;unit=THS_PER"),
        employment_row("F41", 1),
        employment_row("F", 99),
        employment_row("C25", 1, geo="NO"),
        employment_row("C25", 1, period="2024"),
        employment_row("C25", None, period="2022"),
        employment_row("C25", 1, period="2023 "),
        employment_row("C25", 1, dims="age=Y_GE15;sex=UNK;unit=THS_PER"),
    ]
    shares = [share_row("C25", 2023, 0.25), share_row("C25", 2023, 0.25, geo="NO")]
    tables = build.inputs(
        observations=observations,
        weight_shares=shares,
        geo_labels=[("lfsa_egan22d", "AT", "Austria")],
    )
    wide_df = build_wide_table(catalog.EMPLOYMENT_BY_SEX, tables)
    assert_rows(
        wide_df.select(
            "country_name",
            "year",
            "sex",
            "weighted_c25",
            "unweighted_c25",
            "weighted_f",
            "total_weighted",
        ),
        [
            ("Austria", 2023, "Total", 1.0, 4.0, 1000.0, 1001.0),
            ("Austria", 2024, "Total", 250.0, 1000.0, None, 250.0),
            ("NO", 2023, "Total", 0.0, 1000.0, None, 0.0),
        ],
    )


def test_cubes_merge_into_one_row_only_if_geo_labels_match(build):
    observations = [
        turnover_row(sector, 1, geo)
        for sector in ("F41", "C31")
        for geo in ("AT", "BE")
    ]
    labels = [
        ("sbs_sc_con_r2", "AT", "Austria"),
        ("sbs_sc_ind_r2", "AT", "Austria"),
        ("sbs_sc_con_r2", "BE", "Belgium"),
    ]
    wide_df = build_wide_table(
        catalog.TURNOVER, build.inputs(observations=observations, geo_labels=labels)
    )
    assert_rows(
        wide_df.select("country_name", "total_unweighted"),
        [("Austria", 2.0), ("Belgium", 1.0), ("BE", 1.0)],
    )


def test_size_classes_are_summed_and_cross_joined_unless_filtered(build):
    values_by_size = {"TOTAL": (10, 100), "0-9": (4, 50), "GE250": (6, 50)}
    observations = [
        turnover_row("C31", v, geo, size)
        for size, values in values_by_size.items()
        for geo, v in zip(("AT", "EU27_2020"), values)
    ]
    tables = build.inputs(observations=observations)

    def get_austria_c31(dataset):
        return (
            build_wide_table(dataset, tables)
            .where(F.col("country_code") == "AT")
            .first()
            .unweighted_c31
        )

    assert (
        get_austria_c31(catalog.TURNOVER),
        get_austria_c31(catalog.TURNOVER_SHARE_EU),
    ) == (20, 100)
    assert (
        get_austria_c31(
            catalog.TURNOVER.narrowed(lambda: total_or_absent("size_emp", "TOTAL"))
        )
        == 10
    )
    assert get_austria_c31(catalog.TURNOVER_SHARE_EU.narrowed(size_emp="TOTAL")) == 10
    assert build_long_table(catalog.TURNOVER_SHARE_EU, tables).count() == 9


def test_construction_share_is_sum_of_ratios_in_wide_and_ratio_of_sums_in_long(build):
    observations = [
        turnover_row("F41", 10),
        turnover_row("F42", 30),
        turnover_row("F41", 100, "EU27_2020"),
        turnover_row("F42", 100, "EU27_2020"),
    ]
    tables = build.inputs(observations=[*observations, turnover_row("F41", 7, "NO")])
    assert_rows(
        build_wide_table(catalog.TURNOVER_SHARE_EU, tables).select("unweighted_f"),
        [(40.0,)],
    )
    long_df = build_long_table(catalog.TURNOVER_SHARE_EU, tables).select(
        "nace_code", "obs_value"
    )
    assert list(map(tuple, long_df.collect())) == [("F", 20), ("F41", 10), ("F42", 30)]


def test_share_is_infinite_for_zero_denominator_and_dropped_for_null(build):
    observations = [
        turnover_row("C25", 5),
        turnover_row("C28", 0),
        turnover_row("C31", 5),
        gdp_row(0),
        turnover_row("C31", 5, "BE"),
        gdp_row(None, "BE"),
    ]
    wide_df = build_wide_table(
        catalog.TURNOVER_SHARE_GDP, build.inputs(observations=observations)
    )
    assert_rows(
        wide_df.select(
            "weighted_c25", "unweighted_c25", "unweighted_c28", "total_weighted"
        ),
        [(0.0, math.inf, None, math.inf)],
    )


def test_production_index_sums_annual_means_of_divisions(build):
    tables = build.inputs(
        observations=[
            production_row("F41", 1, 100),
            production_row("F41", 2, 110),
            production_row("F42", 1, 90),
        ]
    )
    assert build_wide_table(catalog.PRODUCTION_INDEX, tables).first().weighted_f == 195
    assert dict(
        build_long_table(catalog.PRODUCTION_INDEX, tables)
        .select("nace_code", "obs_value")
        .collect()
    ) == {
        "F": 150,
        "F41": 105,
        "F42": 90,
    }


def test_dataset_without_sector_list_infers_columns_from_data(build):
    rows = [
        ("flow=IMP;unit=MIO_EUR", sector, 2)
        for sector in ("F", "A01", "C25", "c28", None)
    ] + [("unit=MIO_EUR", "F41", 9)]
    tables = build.inputs(
        observations=[
            ("DS-900101", dims, sector, "AT", "2023", value)
            for dims, sector, value in rows
        ]
    )
    wide_df = build_wide_table(replace(TRADE, with_unweighted=False), tables)
    assert wide_df.columns[-4:] == [
        "weighted_n81",
        "weighted_a01",
        "total_weighted",
        "unit",
    ]
    assert_rows(
        wide_df.select(
            "flow", "weighted_f", "weighted_a01", "weighted_c28", "total_weighted"
        ),
        [("IMP", 2.0, 0.0, None, 2.0)],
    )


def test_rejects_unknown_weight_type(build):
    with pytest.raises(ValueError, match="no type Exports"):
        build_wide_table(
            replace(catalog.TURNOVER, weight_type="Exports"),
            build.inputs(observations=[]),
        )


def test_member_states_and_code_lists_fall_back_to_defaults(spark, build):
    input_dir = build.files(
        observations=[employment_row("C25", 1, "CZ")],
        geo_labels=[],
        weight_shares=[share_row("C25", 2023, 0.5, "CZ")],
    )
    wide_df = build_wide_table(
        catalog.EMPLOYMENT_BY_AGE_SEX, InputTables(spark, input_dir)
    )
    assert_rows(
        wide_df.select("sex", "age", "total_weighted"),
        [("Total", "Total (15+)", 500.0)],
    )
