from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sectorstats.operators.joins import matching
from sectorstats.storage import SavedTable
from sectorstats.streaming import jobs
from sectorstats.streaming.change_log import ChangeLog
from tests.builders import (
    AREAS,
    response_row,
    document,
    employment_row,
    timestamp_at_hour,
    share_row,
)
from tests.compare import assert_rows, count_scanned_rows

DAY = date(2026, 3, 28)


@pytest.fixture
def stop_at(monkeypatch):
    """Return a function that runs a job and injects a failure just before or after it writes a given table."""

    def run_with_failure(job, table: str, after: bool) -> None:
        original_write = SavedTable.replace_partitions

        def failing_write(self, *args):
            if not self.path.endswith(table) or after:
                result = original_write(self, *args)
            if self.path.endswith(table):
                raise RuntimeError("power cut")
            return result

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(SavedTable, "replace_partitions", failing_write)
            job()

    return run_with_failure


def revision_row(
    number, value, released_hour, received_hour=100, sector="C25", geo="AT"
):
    return (
        number,
        *employment_row(sector, value, geo),
        timestamp_at_hour(released_hour),
        timestamp_at_hour(received_hour),
    )


@pytest.mark.parametrize("after", [False, True])
def test_cube_decode_counts_each_response_once_across_restart(
    spark, build, output, stop_at, after
):
    def make_response(response_id, hour, values_by_index):
        return response_row(
            response_id, document({"geo": ["AT", "BE", "AT"]}, values_by_index), at=hour
        )

    first_batch = [make_response(1, 5, {0: 1, 1: 1, 2: 1.5}), response_row(9, "<html>")]
    input_dir = build.files(cube_responses=first_batch)
    jobs.stream_cube_decode(spark, input_dir, output.path)
    build.files(
        cube_responses=[
            *first_batch,
            make_response(2, 1, {0: 2}),
            make_response(3, 9, {0: None, 1: 3}),
            response_row(8, None, 500),
        ]
    )
    stop_at(
        lambda: jobs.stream_cube_decode(spark, input_dir, output.path),
        "newest_cells",
        after,
    )

    cells_df = jobs.stream_cube_decode(spark, input_dir, output.path)
    assert_rows(
        cells_df.select("geo", "obs_value", "response_id", "n_versions"),
        [("AT", 1.5, 1, 2), ("BE", 3.0, 3, 2)],
    )
    assert_rows(
        output.read("quarantined_answers").select("response_id", "verdict"),
        [(8, "http_error"), (9, "not_json")],
    )


def test_totals_reflect_revisions_and_withdrawals_across_restart(
    spark, build, output, stop_at
):
    observations = [
        employment_row("C25", 1),
        employment_row("C25", 1),
        employment_row("F41", 1),
        employment_row("F41", 7, "BE"),
    ]
    input_dir = build.files(
        observations=observations,
        weight_shares=[share_row("C25", 2023, 0.5)],
        areas=AREAS,
        cell_revisions=[revision_row(1, None, 5, sector="F41", geo="BE")],
    )
    assert_rows(
        jobs.stream_weighted_employment(spark, input_dir, output.path),
        [("AT", 2023, 2000.0, 3000.0)],
    )

    build.files(
        cell_revisions=[
            revision_row(2, 9, 4, sector="F41", geo="BE"),
            revision_row(3, 6, 1),
            revision_row(4, 1, 1, geo="NO"),
        ]
    )
    stop_at(
        lambda: jobs.stream_weighted_employment(spark, input_dir, output.path),
        "employment_totals",
        after=False,
    )
    totals_df = jobs.stream_weighted_employment(spark, input_dir, output.path)
    assert_rows(totals_df, [("AT", 2023, 4000.0, 7000.0), ("NO", 2023, 0.0, 1000.0)])


def test_late_arriving_edit_renumbers_later_versions_across_restart(
    spark, build, output, stop_at
):
    def edit_row(edit_id, hour, country="AT", sector="C25"):
        return (
            edit_id,
            country,
            2023,
            "employment",
            sector,
            None,
            timestamp_at_hour(hour),
        )

    input_dir = build.files(
        areas=AREAS,
        weight_edits=[
            edit_row(1, 1),
            edit_row(2, 5),
            edit_row(3, 0, sector="F"),
            edit_row(6, 0, "BE"),
        ],
    )
    jobs.stream_weight_history(spark, input_dir, output.path)
    build.files(
        weight_edits=[edit_row(5, 3, "Austria"), edit_row(4, 3), edit_row(2, 5)]
    )
    stop_at(
        lambda: jobs.stream_weight_history(spark, input_dir, output.path),
        "weight_history",
        after=True,
    )
    history_df = jobs.stream_weight_history(spark, input_dir, output.path).select(
        "edit_id", "version", "replaced_by"
    )
    assert_rows(
        history_df, [(1, 1, 4), (4, 2, 5), (5, 3, 2), (2, 4, None), (6, 1, None)]
    )


def test_delays_are_measured_in_utc_regardless_of_session_time_zone(
    spark, build, output, settings
):
    # Daylight saving time starts in this time zone on the night after DAY.
    settings({"spark.sql.session.timeZone": "Europe/Vienna"})
    one_second = 1 / 3600
    revisions = [
        revision_row(1, 1, 23.5, 47.5),
        revision_row(2, None, 2.5, 26.5 + 0.5 * one_second),
        revision_row(3, 1, 24, 24 - 0.5 * one_second),
    ]
    counts_df = jobs.stream_release_monitor(
        spark, build.files(cell_revisions=revisions), output.path
    )
    assert_rows(
        counts_df.drop("cube_code"),
        [(DAY, 2, 1, 1, 86_400), (date(2026, 3, 29), 1, 0, 0, -1)],
    )


def test_compaction_skips_large_first_batch_and_is_idempotent_on_replay(
    spark, output, monkeypatch
):
    monkeypatch.setattr("sectorstats.streaming.change_log._MAX_BATCHES", 3)
    change_log = ChangeLog(
        output, "counts", lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )
    change_log.add(spark.range(20_000).withColumn("n", F.lit(1).cast("long")), 0)
    first_batch_dirs = change_log.saved.folders()
    for batch_id in (1, 2, 3, 3, 4):
        change_log.add(spark.range(1).withColumn("n", F.lit(1).cast("long")), batch_id)
    assert len(change_log.saved.folders()) == 3 and set(first_batch_dirs) < set(
        change_log.saved.folders()
    )
    assert_rows(change_log.saved.read().agg(F.sum("n")), [(20_004,)])


def test_stream_without_input_files_returns_empty_table(spark, output, tmp_path):
    Path(tmp_path, "cell_revisions.parquet").mkdir()
    assert jobs.stream_release_monitor(spark, str(tmp_path), output.path).isEmpty()


@pytest.mark.parametrize("chosen", [None, "HDFSBackedStateStoreProvider"])
def test_state_store_defaults_to_rocksdb_unless_session_overrides_it(
    spark, build, output, settings, chosen
):
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    if chosen:
        settings({conf_key: f"org.apache.spark.sql.execution.streaming.state.{chosen}"})
    original_conf = spark.conf.getAll
    jobs.stream_release_monitor(
        spark, build.files(cell_revisions=[revision_row(1, 1, 0)]), output.path
    )
    offset_log = Path(
        output.path, "release_counts", "_checkpoint", "offsets", "0"
    ).read_text()
    assert (
        chosen or "RocksDBStateStoreProvider"
    ) in offset_log and spark.conf.getAll == original_conf


def test_small_batch_scans_only_a_fraction_of_large_history(
    spark, build, output, monkeypatch
):
    input_dir = build.files(
        areas=AREAS,
        weight_edits=[edit_for(number, f"G{number}") for number in range(100_000)],
    )
    jobs.stream_weight_history(spark, input_dir, output.path)
    scanned_row_counts = []

    def matching_spy(log_df, edits_df, on):
        scanned_row_counts.append(count_scanned_rows(log_df, "country_code"))
        return matching(log_df, edits_df, on)

    monkeypatch.setattr(jobs, "matching", matching_spy)
    history_df = jobs.stream_weight_history(
        spark, build.files(weight_edits=[edit_for(100_000, "G5")]), output.path
    )
    assert_rows(
        history_df.where(F.col("country_code") == "G5").select("edit_id", "version"),
        [(5, 1), (100_000, 2)],
    )
    assert 0 < sum(scanned_row_counts) <= 8 * 4096


def answer_for(number, geo):
    return response_row(number, document({"geo": [geo]}, {0: number}))


def revision_for(number, geo):
    return revision_row(number, 1, 24 * number, geo=geo)


def edit_for(number, geo):
    return (number, geo, 2023, "turnover", "C25", 0.5, timestamp_at_hour(number))


@pytest.mark.parametrize(
    ("job", "feed", "row_for", "n_written"),
    [
        (jobs.stream_cube_decode, "cube_responses", answer_for, 3),
        (jobs.stream_weighted_employment, "cell_revisions", revision_for, 50),
        (jobs.stream_weight_history, "weight_edits", edit_for, 6),
        (jobs.stream_release_monitor, "cell_revisions", revision_for, 3),
    ],
)
def test_small_batch_writes_only_changed_rows(
    spark, build, output, job, feed, row_for, n_written
):
    backlog = [row_for(number, f"G{number}") for number in range(1000)]
    input_dir = build.files(
        observations=[], weight_shares=[], areas=AREAS, **{feed: backlog}
    )
    assert job(spark, input_dir, output.path).count() == 1000
    existing_files = set(Path(output.path).rglob("*.parquet"))

    build.files(
        **{
            feed: backlog[:50]
            + [row_for(1000 + number, f"G{number}") for number in range(3)]
        }
    )
    job(spark, input_dir, output.path)
    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in set(Path(output.path).rglob("*.parquet")) - existing_files
    )
    assert rows_written == n_written
