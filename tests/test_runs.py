import logging
import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sectorstats import cli
from sectorstats.indicators.sql import AREA_SCORECARD, FEMALE_SHARE
from sectorstats.operators.revisions import merge_revisions
from sectorstats.plans import catalog, jobs
from sectorstats.plans.build import build_wide_table
from sectorstats.plans.full_run import run_pipeline
from sectorstats.plans.measures import ConvertedMeasure
from sectorstats.plans.publish import DatasetStore
from sectorstats.plans.refresh import refresh_dataset
from sectorstats.sources.tables import InputTables
from sectorstats.storage import SavedTable
from sectorstats.weights.blend import Blend
from sectorstats.weights.matrix import to_matrix_schema
from sectorstats.weights.store import WeightStore
from tests.builders import (
    AREAS,
    response_row,
    document,
    employment_row,
    timestamp_at_hour,
    share_row,
)
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    assert_same_table,
    data_dir,
    executed_plan,
)

BY_SEX = catalog.EMPLOYMENT_BY_SEX
BY_AGE = catalog.EMPLOYMENT_BY_AGE_SEX


def run(tables, output, datasets=(BY_SEX,), **options):
    return run_pipeline(
        tables,
        output,
        from_answers=False,
        datasets=datasets,
        **{"extract_only": True, **options},
    )


def total(output, dataset=BY_SEX):
    (row,) = DatasetStore(output).read(dataset.name).collect()
    return row.total_weighted


def inputs(build, thousands=1, weight=0.5):
    return build.inputs(
        observations=[employment_row("C25", thousands)],
        weight_shares=[share_row("C25", 2023, weight)],
    )


def get_file_mtimes(output):
    return {path: path.stat().st_mtime_ns for path in Path(output.path).rglob("*")}


def test_restart_computes_only_incomplete_datasets(build, output):
    failing_measure = ConvertedMeasure(
        lambda value: F.when(value > 0, F.raise_error("bad measure")).otherwise(0.0)
    )
    failing_dataset = replace(BY_AGE, measure=failing_measure)
    with pytest.raises(Exception, match="bad measure"):
        run(inputs(build), output, [failing_dataset, BY_SEX, catalog.HOURS_WORKED])
    assert DatasetStore(output).names() == ["employment_by_sex", "hours_worked"]
    assert DatasetStore(output).read("hours_worked").isEmpty()

    assert run(inputs(build, thousands=2), output, [BY_AGE, BY_SEX]) == [
        "employment_by_sex"
    ]
    assert (total(output), total(output, BY_AGE)) == (500, 1000)

    mtimes_before = get_file_mtimes(output)
    run(inputs(build, thousands=3), output, [BY_AGE, BY_SEX])
    assert get_file_mtimes(output) == mtimes_before


def test_stored_weights_take_priority_over_newer_shares(build, output):
    run(inputs(build), output)
    run(inputs(build, thousands=2, weight=0.9), output, force=True)
    assert total(output) == 1000

    edited_rows = [
        (1, "persons_employed", "AT", "Austria", 2023, "C25", 0.1),
        (2, "persons_employed", None, "AT", 2023, "C25", 0.25),
    ]
    run(
        inputs(build),
        output,
        force=True,
        edited_matrix=build.frame("weight_store", edited_rows),
    )
    assert total(output) == 250
    assert WeightStore(output).types() == ["other", "persons_employed"]

    run(inputs(build, thousands=4), output, force=True)
    assert total(output) == 1000


def test_publish_and_refresh_use_stored_weight_matrix(build, output):
    edited_rows = [(1, "persons_employed", "AT", "Austria", 2023, "C25", 0.25)]
    WeightStore(output).save(to_matrix_schema(build.frame("weight_store", edited_rows)))
    DatasetStore(output).publish([BY_SEX], inputs(build))
    assert total(output) == 250

    revisions_df = build.frame(
        "cell_revisions", [(1, *employment_row("C25", 2), timestamp_at_hour(0))]
    )
    changes_df = refresh_dataset(
        BY_SEX, inputs(build).replace(cell_revisions=revisions_df), output
    )
    assert_rows(
        changes_df.select("action", "sectors_changed", "old_weighted", "new_weighted"),
        [("updated", 1, 250.0, 500.0)],
    )
    assert total(output) == 500


def test_edited_matrix_is_saved_when_no_dataset_is_pending(build, output, caplog):
    run(inputs(build), output)
    run(
        inputs(build),
        output,
        edited_matrix=build.frame(
            "weight_store", [(1, "mine", "AT", "Austria", 2023, "C25", 0.1)]
        ),
    )
    assert (total(output), WeightStore(output).types()) == (500, ["mine", "other"])
    assert "forced run" in caplog.text


def test_run_without_weights_logs_warning(spark, build, output, caplog):
    input_dir = build.files(
        observations=[employment_row("C25", 1), employment_row("M71", 2)], geo_labels=[]
    )
    with caplog.at_level(logging.WARNING):
        run(InputTables(spark, input_dir), output)
    assert total(output) == 2000
    assert "neither a weight matrix nor weight shares" in caplog.text


def test_reports_rows_with_malformed_period(build, output, caplog):
    cells = [
        employment_row("C25", 1, period="2023_FY"),
        employment_row("C25", None, period="x"),
        employment_row("G47", 1, period="x"),
    ]
    cells += [
        employment_row("C25", 2, period="2023 ", dims="age=Y15-24;sex=T;unit=THS_PER"),
        employment_row("C25", 3),
    ]
    store = DatasetStore(output)
    with caplog.at_level(logging.WARNING):
        store.publish([BY_SEX, BY_AGE], build.inputs(observations=cells))
    assert "malformed period" in caplog.text
    assert_rows(
        store.skipped_rows(BY_SEX.name).select("time_period", "obs_value"),
        [("2023_FY", 1.0)],
    )
    assert_rows(
        store.skipped_rows(BY_AGE.name).select("time_period", "obs_value"),
        [("2023_FY", 1.0), ("2023 ", 2.0)],
    )


def test_valid_cells_are_scanned_once_and_clear_skipped_rows_report(
    build, output, monkeypatch
):
    store = DatasetStore(output)
    datasets = [BY_SEX, catalog.HOURS_WORKED]
    store.publish(
        [BY_SEX],
        build.inputs(observations=[employment_row("F41", 1, period="2023_FY")]),
    )
    assert store.skipped_rows(BY_SEX.name).count() == 1

    hours_row = (
        "lfsa_ewhun2",
        "age=Y_GE15;sex=T;unit=HR;worktime=TOTAL;wstatus=EMP",
        "F",
        "AT",
        "2023",
        40,
    )
    input_dir = build.files(
        observations=[employment_row("F41", 1), hours_row],
        geo_labels=[],
        weight_shares=[],
    )
    scan_counts = []
    original_write = SavedTable._write

    def count_scans_and_write(table, df, *args):
        scan_counts.append(
            len(re.findall(r"FileScan parquet \[[^]]*time_period", executed_plan(df)))
        )
        return original_write(table, df, *args)

    monkeypatch.setattr(SavedTable, "_write", count_scans_and_write)
    store.publish(datasets, InputTables(output.spark, input_dir))
    assert (
        sum(scan_counts) == len(datasets) and store.skipped_rows(BY_SEX.name).isEmpty()
    )


def test_sql_indicator_joins_datasets_and_reads_republished_data(
    spark, build, output, tmp_path, capsys
):
    query = """
        WITH both_totals AS (
            SELECT by_sex.total_weighted - by_age.total_weighted AS gap, '{braces}' AS note
            FROM Employment_By_Sex by_sex JOIN employment_by_age_sex by_age USING (country_code, year, sex))
        SELECT * FROM both_totals;"""
    options = {"processors": {"gap": query}, "extract_only": False}
    run(inputs(build), output, [BY_SEX, BY_AGE], **options)
    assert_rows(output.folder("indicators").read("gap"), [(0.0, "{braces}")])
    run(inputs(build, thousands=3), output, force=True, **options)
    assert_rows(output.folder("indicators").read("gap"), [(1000.0, "{braces}")])
    assert spark.catalog.listTables() == []

    (tmp_path / "from_file.sql").write_text(query)
    cli.main(
        [
            "sql",
            query,
            "--output",
            output.path,
            "--indicators",
            str(tmp_path / "from_file.sql"),
        ]
    )
    assert "|1000.0|{braces}|" in capsys.readouterr().out
    assert output.folder("indicators").names() == ["from_file", "gap"]


def test_views_refresh_only_on_writes_to_their_own_output(spark, build, output):
    store = DatasetStore(output)
    store.publish([BY_SEX], inputs(build))
    store.create_views()
    try:
        assert_rows(
            spark.sql("SELECT total_weighted FROM employment_by_sex"), [(500.0,)]
        )
        store.publish([BY_SEX, BY_AGE], inputs(build, thousands=2))
        DatasetStore(output.folder("other")).publish(
            [BY_SEX], inputs(build, thousands=9)
        )
        for name in store.names():
            assert_rows(spark.sql(f"SELECT total_weighted FROM {name}"), [(1000.0,)])
    finally:
        store.drop_views()
    assert spark.catalog.listTables() == []


def test_saved_dataset_is_sorted_across_files(spark, rough_data, output, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    DatasetStore(output).publish(
        [catalog.EDUCATION_LEVEL], InputTables(spark, rough_data)
    )
    files = sorted(Path(output.path, "datasets").rglob("*.parquet"))
    keys = [
        tuple(row.values())
        for file in files
        for row in pq.ParquetFile(file).read(catalog.EDUCATION_LEVEL.key).to_pylist()
    ]
    assert len(files) > 1 and keys == sorted(set(keys))


def test_processors_receive_saved_datasets_and_results_are_saved(build, output):
    persons_col = (F.col("total_weighted") * 2).alias("persons")
    processors = {
        "doubled": lambda datasets: datasets["employment_by_sex"].select(persons_col)
    }
    run(inputs(build), output, processors=processors)
    assert output.folder("indicators").names() == []
    run(inputs(build), output, processors=processors, extract_only=False)
    assert_rows(output.folder("indicators").read("doubled"), [(1000.0,)])


def test_builtin_processors_match_standalone_indicator_jobs(spark, output):
    input_dir = data_dir("sf0.001")
    summary_df = jobs.run_registered_processors(spark, input_dir, output.path)
    indicators = output.folder("indicators").read_all()
    assert_rows(
        summary_df,
        [(name, ", ".join(df.columns), df.count()) for name, df in indicators.items()],
    )
    assert_matches_sql(indicators["female_employment_share"], FEMALE_SHARE, input_dir)
    assert_matches_sql(indicators["area_scorecard"], AREA_SCORECARD, input_dir)


@pytest.mark.parametrize(
    "dataset",
    [catalog.TURNOVER_SHARE_EU, catalog.TURNOVER_SHARE_GDP, catalog.PRODUCTION_INDEX],
    ids=lambda d: d.name,
)
def test_incremental_refresh_matches_full_recomputation(
    spark, rough_data, output, dataset
):
    tables = InputTables(spark, rough_data)
    store = DatasetStore(output)
    store.publish([dataset], tables)
    assert not refresh_dataset(dataset, tables, output).isEmpty()
    revised_tables = tables.replace(
        observations=merge_revisions(tables["observations"], tables["cell_revisions"])
    )
    assert_same_table(
        store.read(dataset.name).toArrow(),
        build_wide_table(dataset, revised_tables).toArrow(),
    )


def test_dataset_built_from_responses_is_refreshed_from_same_responses(build, output):
    dimensions = {
        "unit": ["THS_PER"],
        "age": ["Y_GE15"],
        "sex": ["T"],
        "geo": ["AT"],
        "time": ["2023"],
    }
    body = document(
        dimensions | {"nace_r2": ["F41", "F42"]}, {0: 1, 1: 2}, {"AT": "Austria"}
    )
    tables = build.inputs(
        cube_responses=[response_row(1, body, cube="lfsa_egan22d")],
        observations=[employment_row("F43", 50)],
        cell_revisions=[(1, *employment_row("F41", 4), timestamp_at_hour(0))],
    )
    run_pipeline(tables, output, datasets=[BY_SEX], extract_only=True)
    assert_rows(
        refresh_dataset(BY_SEX, tables, output).select("country_name", "action"),
        [("Austria", "updated")],
    )
    assert total(output) == 6000

    output.table("cells", partition_by="cube_code").save(tables["observations"])
    with pytest.raises(ValueError, match="cells has been replaced"):
        refresh_dataset(BY_SEX, tables, output)


def test_dataset_is_stale_only_for_relevant_revisions_until_refreshed(
    spark, build, output
):
    skipped_cells = [
        employment_row("C25", 1, dims="age=Y_GE15;sex=UNK;unit=THS_PER"),
        employment_row("C25", 1, period="2021_FY"),
    ]
    revisions = [
        (revision_id, *cell, timestamp_at_hour(0))
        for revision_id, cell in enumerate(
            [*skipped_cells, employment_row("F41", None)]
        )
    ]
    input_dir = build.files(
        observations=[employment_row("F41", 1)],
        cell_revisions=revisions,
        areas=AREAS,
        geo_labels=[],
        weight_shares=[],
    )

    def get_stale_datasets(output_dir=output.path):
        return jobs.stale_datasets(spark, input_dir, output_dir).select(
            "dataset", "n_cells", "n_withdrawn"
        )

    assert_rows(get_stale_datasets(None), [(BY_SEX.name, 1, 1), (BY_AGE.name, 1, 1)])
    DatasetStore(output).publish([BY_SEX], InputTables(spark, input_dir))
    assert_rows(get_stale_datasets(), [(BY_SEX.name, 1, 1)])
    jobs.revision_refresh(spark, input_dir, output.path, BY_SEX)
    assert get_stale_datasets().isEmpty()
    build.files(cell_revisions=[(9, *employment_row("F42", 1), timestamp_at_hour(1))])
    assert_rows(get_stale_datasets(), [(BY_SEX.name, 1, 0)])


def test_run_extrapolates_weights_for_configured_year(build, output):
    shares = [share_row("C25", 2023, 0.5), share_row("C25", 2024, 0.25)]
    tables = build.inputs(
        observations=[employment_row("C25", 1, period="2025")], weight_shares=shares
    )
    run(tables, output, blend=Blend(2025, (0.5, 0.5)))
    assert total(output) == 375
    run(tables, output, force=True, blend=Blend(2025, (1.0,)))
    assert total(output) == 250
    assert WeightStore(output).blend == Blend(2025, (1.0,))
