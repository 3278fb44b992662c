from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sectorstats.plans.export import export_output
from sectorstats.sources.tables import InputTables
from sectorstats.weights.blend import Blend
from sectorstats.weights.edits import upsert_edits
from sectorstats.weights.gaps import inherit_from_ancestors, roll_forward
from sectorstats.weights.lookup import look_up
from sectorstats.weights.matrix import (
    to_matrix_schema,
    build_weight_template,
    build_matrix,
    refresh_matrix,
)
from sectorstats.weights.store import WeightStore, read_edited_matrix
from tests.builders import AREAS, timestamp_at_hour, share_row
from tests.compare import assert_rows, data_dir


@pytest.fixture
def areas(build):
    return build.frame("areas", AREAS)


def make_stored_matrix(build, *rows):
    return to_matrix_schema(
        build.frame(
            "weight_store", [(row_no, *row) for row_no, row in enumerate(rows, 1)]
        )
    )


def test_matrix_contains_every_key_combination(build, areas):
    shares = [
        share_row("C25", 2023, 0.125),
        share_row("C25", 2023, 0.25, primary="C31"),
        share_row("C25", 2023, None, primary="M71"),
        share_row("C25", 2023, float("nan"), primary=None),
        share_row("C25", 2021, 0.5, geo="NO"),
        share_row("G47", None, 0.5),
    ]
    matrix_df = build_matrix(build.frame("weight_shares", shares), areas)
    assert matrix_df.count() == 5 * 2 * 3 * 12
    is_populated = (F.col("weight") != 0) | (F.col("primary_codes") != "")
    populated_df = matrix_df.where(
        is_populated & F.col("weight_type").isin("turnover", "other")
    )
    assert_rows(
        populated_df,
        [
            ("turnover", "AT", "Austria", year, "C25", 0.375, "C31, F41, M71")
            for year in (2023, 2024)
        ],
    )


def test_built_matrix_is_sorted_within_each_weight_type_partition(
    spark, output, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    tables = InputTables(spark, data_dir("sf0.001"))
    store = WeightStore(output)
    store.save_built(tables["weight_shares"], tables["areas"])
    for partition_dir in store.table.folders():
        files = sorted(Path(store.table.path, partition_dir).glob("*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        keys = [
            (row["country_code"], row["year"], row["horizontal_code"]) for row in rows
        ]
        assert len(files) > 1 and keys == sorted(set(keys))


def test_target_year_is_weighted_average_of_positive_prior_years(build, areas):
    weights_by_sector = {
        "C25": {2021: 0.1, 2022: 0.2, 2023: 0.3, 2024: 0.9},
        "C28": {2021: 0.1, 2022: 0.0, 2023: 0.3},
        "C33": {2020: 0.9, 2022: 0.2},
        "E36": {2021: 0.0, 2022: -0.1, 2024: 0.9},
    }
    rows = [
        share_row(sector, year, w, primary=f"P{year}")
        for sector, years in weights_by_sector.items()
        for year, w in years.items()
    ]
    shares_df = build.frame("weight_shares", rows)

    def extrapolate_weights(blend):
        is_austria_turnover = (F.col("weight_type") == "turnover") & (
            F.col("country_code") == "AT"
        )
        matrix_df = build_matrix(shares_df, areas, blend).where(is_austria_turnover)
        target_year_df = matrix_df.where(
            (F.col("year") == blend.target_year) & (F.col("horizontal_code") < "E37")
        )
        return target_year_df.select("horizontal_code", "weight", "primary_codes")

    assert_rows(
        extrapolate_weights(Blend()),
        [
            ("C25", 0.26, "P2021, P2022, P2023"),
            ("C28", 0.275, "P2021, P2023"),
            ("C33", 0.2, "P2022"),
            ("E36", 0.0, ""),
        ],
    )
    assert_rows(
        extrapolate_weights(Blend(2025, (1, 1))).select("weight"),
        [(0.6,), (0.3,), (0.0,), (0.9,)],
    )


def test_rejects_tables_with_missing_columns(build, areas, output):
    with pytest.raises(ValueError, match="missing column employees_fte_weight"):
        build_matrix(
            build.frame("weight_shares", []).drop("employees_fte_weight"), areas
        )
    with pytest.raises(ValueError, match="missing column country_name"):
        refresh_matrix(build.frame("weight_store", []).drop("country_name"))
    with pytest.raises(ValueError, match="missing column weight"):
        WeightStore(output).replace_type(
            "turnover", make_stored_matrix(build).drop("weight")
        )


def test_refreshes_stored_matrix(build):
    matrix_df = make_stored_matrix(
        build,
        ("Mine", "AT", "Austria", 2023, "C25", 0.3, "F42 ,\tC31,"),
        ("Mine", "AT", "Old name", 2023, "C25", 0.9, "N81"),
        ("Mine", "BE", "Belgium", 2024, "C25", 0.5, "F41"),
        ("draft", "AT", "Austria", 2024, "C25", 0.7, None),
        ("Value Added", "NO", "Norway", 2023, "C25", 0.1, ""),
        ("other", "NO", "Norway", 2023, "C25", 0.1, ""),
    )
    refreshed_df = refresh_matrix(matrix_df)
    expected = [
        (1, "Mine", "Austria", 2023, 0.3, "F42 ,\tC31,"),
        (2, "Mine", "Old name", 2023, 0.9, "N81"),
        (4, "draft", "Austria", 2024, 0.7, ""),
        *(
            (None, "Mine", name, 2024, 0.3, "C31, F42")
            for name in ("Austria", "Old name")
        ),
        *(
            (None, "other", name, year, 0.0, "")
            for name in ("Austria", "Old name")
            for year in (2023, 2024)
        ),
    ]
    assert_rows(refreshed_df.drop("country_code", "horizontal_code"), expected)


def test_refresh_is_noop_for_newly_built_matrix(build, areas, output):
    shares_df = build.frame(
        "weight_shares",
        [share_row("C25", 2023, 0.3), share_row("C25", 2021, 0.1, primary="C31")],
    )
    matrix_df = WeightStore(output).save(build_matrix(shares_df, areas))
    assert_rows(refresh_matrix(matrix_df).drop("row_no"), matrix_df.collect())


def test_lookup_matches_country_name_then_falls_back_to_code(build):
    matrix_df = make_stored_matrix(
        build,
        ("persons_employed", "AT", "Austria", 2023, "C25", 0.1),
        ("persons_employed", "XX", "AT", 2023, "C25", None),
        ("persons_employed", "BE", None, 2023, "C25", 0.3),
        ("persons_employed", "BE", None, 2023, "C25", 0.2),
        ("persons_employed", "AT", "Austria", 2023, "F41", 0.5),
        ("value_added", "AT", "Austria", 2023, "C25", 0.6),
    )
    cases = {
        ("Austria", 2023, "employment", "C25"): ("by_name", 1, 0.1),
        ("AT", 2023, "employment", "C25"): ("by_name", 2, None),
        ("BE", 2023, "persons_employed", "C25"): ("by_code", 3, 0.3),
        ("Atlantis", 1900, "none", "F"): ("core", None, 1.0),
        ("AT", 2023, "employment", "F41"): ("unknown_sector", None, None),
        ("AT", 2023, "value_added", "C25"): ("unknown_type", None, None),
        ("AT", 2022, "employment", "C25"): ("missing", None, None),
    }
    schema = "country STRING, ref_year INT, data_type STRING, nace_code STRING"
    assert_rows(
        look_up(build.frame(schema, cases), matrix_df).drop("weight_type"),
        [key + expected for key, expected in cases.items()],
    )
    assert (
        look_up(build.frame(schema, list(cases)[:4]), matrix_df, strict=True).count()
        == 4
    )
    with pytest.raises(Exception, match="missing for AT 2022 employment C25"):
        look_up(build.frame(schema, list(cases)[-1:]), matrix_df, strict=True).count()


def test_upserts_latest_edit_per_key(build, areas):
    row = ("turnover", "AT", "Old name", 2023, "C25", 0.1, "F41")
    matrix_df = make_stored_matrix(
        build, row, row, ("turnover", None, None, 2023, None, 0.2, None)
    )
    edits_df = build.frame(
        "weight_edits",
        [
            (3, "AT", 2023, "turnover", "C25", 0.9, timestamp_at_hour(1)),
            (1, "Austria", 2023, "value_added", "C25", None, timestamp_at_hour(2)),
            (4, "Belgium", 2023, "mine", "F41", 0.4, timestamp_at_hour(0)),
            (5, "BE", 2023, "mine", "F41", 0.5, timestamp_at_hour(0)),
            (6, "Norway", 2023, "mine", "C25", 0.6, timestamp_at_hour(0)),
            (7, "AT", 2023, "turnover", "M71", 0.7, timestamp_at_hour(0)),
        ],
    )
    upserted_df = upsert_edits(matrix_df, edits_df, areas)
    expected = [
        (1, "AT", "Old name", None, "F41", "updated"),
        (2, "AT", "Old name", None, "F41", "updated"),
        (3, None, None, 0.2, None, "kept"),
        (None, "BE", "Belgium", 0.5, "", "inserted"),
        (None, "Norway", "Norway", 0.6, "", "inserted"),
    ]
    assert_rows(upserted_df.drop("weight_type", "year", "horizontal_code"), expected)
    assert_rows(
        upsert_edits(to_matrix_schema(upserted_df), edits_df, areas).drop("action"),
        upserted_df.drop("action").collect(),
    )


def test_template_has_empty_code_for_unknown_country_name(build, areas):
    names_df = build.frame(
        "country_name STRING", [("Austria",), ("Austria",), ("Atlantis",), (None,)]
    )
    template_df = build_weight_template(names_df, areas, "employment", [2022, 2023])
    expected = [("persons_employed", "AT", 0.0, 24), ("persons_employed", "", 0.0, 24)]
    assert_rows(
        template_df.groupBy("weight_type", "country_code", "weight").count(), expected
    )


def test_replace_type_does_not_rewrite_other_partitions(build, output):
    store = WeightStore(output)
    store.save(
        make_stored_matrix(
            build,
            *(
                (weight_type, "AT", "Austria", 2023, "C25", 0.1, "")
                for weight_type in ("My Type", "persons_employed")
            ),
        )
    )
    store.replace_type(
        "employment",
        make_stored_matrix(build, ("ignored", "BE", "Belgium", 2022, "C28", 0.2)).drop(
            "row_no"
        ),
    )
    assert store.types() == ["My Type", "persons_employed"]
    assert [partition_dir.split("/")[0] for partition_dir in store.table.folders()] == [
        "table_version=1",
        "table_version=2",
    ]
    assert_rows(
        store.load("employment"),
        [(None, "persons_employed", "BE", "Belgium", 2022, "C28", 0.2, None)],
    )
    assert store.load("my type").isEmpty()


def test_exported_matrix_can_be_edited_and_read_back(spark, build, output, tmp_path):
    rows = [
        ("turnover", "AT", 'The "Alps", East', 2023, "C25", weight, "C31, F41")
        for weight in (0.75, 0.125)
    ]
    WeightStore(output).save(make_stored_matrix(build, *rows))
    (exported_path,) = Path(export_output(output)["weight_matrix"]).glob("*.csv")
    edited_path = tmp_path / "edited.csv"
    edited_path.write_text(
        exported_path.read_text().replace("0.75", "0.5"),
        encoding="utf-8-sig",
        newline="\r\n",
    )
    assert_rows(
        read_edited_matrix(spark, str(edited_path)),
        [(1, *rows[0][:5], 0.5, "C31, F41"), (2, *rows[1])],
    )


def test_region_inherits_from_nearest_ancestor(build):
    hierarchy = [
        ("A", "a", "gone", True),
        ("A1", "b", "A", False),
        ("A11", "c", "A1", True),
    ]
    shares = [
        share_row("C25", 2023, 0.1, "A"),
        share_row("C25", 2023, 0.2, "A1"),
        share_row("C25", 2023, -0.3, "A11"),
    ]
    shares += [share_row("C28", 2023, 0.4, "A"), share_row("C33", 2023, 0.5, "gone")]
    assert_rows(
        inherit_from_ancestors(
            build.frame("weight_shares", shares), build.frame("areas", hierarchy)
        ).drop("year"),
        [
            ("A", "C25", 0.1, "A", 0),
            ("A", "C28", 0.4, "A", 0),
            ("A11", "C25", 0.2, "A1", 1),
            ("A11", "C28", 0.4, "A", 2),
        ],
    )


def test_roll_forward_uses_previously_extrapolated_years(build, areas):
    shares = [
        share_row("C25", 2021, 0.1),
        share_row("C25", 2023, 0.3),
        share_row("C25", 2024, 0.9),
        share_row("C28", 2020, 0.5),
    ]
    weight_2025 = (0.7 * 0.275 + 0.2 * 0.3) / 0.9
    extrapolated_df = roll_forward(build.frame("weight_shares", shares), areas, 2026)
    assert_rows(
        extrapolated_df.where(F.col("weight_type") == "turnover").select(
            "year", "weight"
        ),
        [
            (2024, 0.275),
            (2025, weight_2025),
            (2026, 0.7 * weight_2025 + 0.2 * 0.275 + 0.1 * 0.3),
        ],
    )
