import io
import urllib.error
from collections import Counter
from types import SimpleNamespace
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from sectorstats.codes import CELL_KEY
from sectorstats.operators.joins import matching
from sectorstats.operators.slicing import select_requested_cells
from sectorstats.plans import catalog
from sectorstats.plans.build import build_wide_table
from sectorstats.plans.fetch_plan import plan_requests
from sectorstats.plans.jobs import TRADE, request_plan
from sectorstats.sources.client import Client, http_get
from sectorstats.sources.fetch import LiveService
from sectorstats.sources.ingest import (
    resolve_request_outcomes,
    ingest,
    get_landed_responses,
)
from sectorstats.sources.tables import InputTables
from sectorstats.storage import SavedTable
from tests.builders import timestamp_at_hour
from tests.compare import assert_rows, assert_same_table, data_dir


def request(number, params=None, sectors=None, cube="cube", comext=False, at=0):
    return (number, cube, comext, params, sectors, timestamp_at_hour(at))


def test_only_queued_requests_are_retried_and_only_once(build):
    attempts = [
        (1, 1, 200, "body"),
        (1, 2, 500, "not due"),
        (2, 1, 413, "Asynchronous job"),
        (2, 2, 200, "body"),
        (3, 1, 400, "ASYNCHRONOUS"),
        (3, 2, 400, "ASYNCHRONOUS"),
        (4, 1, 503, "asynchronous"),
        (5, 1, 400, "asynchronous"),
        (6, 1, None, None),
        (6, 1, 200, "a later answer to the same attempt"),
    ]
    responses = [
        (response_id, request_id, "cube", attempt, status, timestamp_at_hour(0), body)
        for response_id, (request_id, attempt, status, body) in enumerate(attempts)
    ]
    outcomes = resolve_request_outcomes(
        build.frame("cube_requests", map(request, range(1, 8))),
        build.frame("cube_responses", responses),
    )
    assert_rows(
        outcomes.select("request_id", "attempt", "response_id", "outcome"),
        [
            (1, 1, 0, "landed"),
            (2, 2, 3, "landed"),
            (3, 2, 5, "failed"),
            (4, 1, 6, "failed"),
            (5, 2, None, "pending"),
            (6, 1, 8, "failed"),
            (7, 1, None, "pending"),
        ],
    )


def test_restart_skips_landed_requests(build, output):
    requests = build.frame("cube_requests", [request(1), request(2)])
    requested_ids = []

    def make_service(*statuses):
        def fetch(pending_requests, journal):
            requested_ids.append(
                sorted(row.request_id for row in pending_requests.collect())
            )
            rows = [
                (
                    10 * len(requested_ids) + n,
                    n,
                    "cube",
                    1,
                    status,
                    timestamp_at_hour(0),
                    f"body {n}",
                )
                for n, status in enumerate(statuses, 1)
            ]
            return build.frame("cube_responses", rows * 2)

        return fetch

    ingest(requests, make_service(200, 500), output)
    assert_rows(
        output.read("failed_requests").select("request_id", "http_status"), [(2, 500)]
    )
    outcomes = ingest(requests, make_service(200, 200), output)
    assert requested_ids == [[1, 2], [2]]
    assert_rows(
        outcomes.select("response_id", "outcome"), [(11, "landed"), (22, "landed")]
    )
    assert_rows(
        get_landed_responses(output).read().select("body"), [("body 1",), ("body 2",)]
    )
    assert output.read("failed_requests").isEmpty()


def test_live_service_escapes_urls_and_retries_queued_requests(build, output, tmp_path):
    def transport(url, timeout):
        marker_file = tmp_path / quote(url, safe="")
        is_first_call = not marker_file.exists()
        marker_file.touch()
        if "/dead?" in url:
            return None, None
        return (
            (413, "Asynchronous")
            if "/large?" in url and is_first_call
            else (200, f"{url} within {timeout}")
        )

    requests = [
        request(1, [("size", "a&b c")], ["F"]),
        request(2, cube="large", comext=True),
        request(3, cube="dead"),
    ]
    client = Client(transport=transport)
    service = LiveService(
        "https://a.invalid/data/",
        "https://b.invalid",
        client=client,
        retry_after_seconds=0,
    )
    outcomes = ingest(build.frame("cube_requests", requests), service, output)
    assert_rows(
        outcomes.select("request_id", "attempt", "outcome"),
        [(1, 1, "landed"), (2, 2, "landed"), (3, 1, "failed")],
    )
    assert_rows(
        get_landed_responses(output).read().select("body"),
        [
            (
                "https://a.invalid/data/cube?format=JSON&lang=EN&size=a%26b+c&nace_r2=F within 180",
            ),
            ("https://b.invalid/large?format=JSON&lang=EN within 180",),
        ],
    )


@pytest.fixture
def waits(monkeypatch):
    """Stub the sleep before queued requests are retried and record each duration in seconds."""
    sleep_durations = []
    monkeypatch.setattr(
        "sectorstats.sources.fetch.time", SimpleNamespace(sleep=sleep_durations.append)
    )
    return sleep_durations


@pytest.fixture
def queueing(tmp_path):
    """Return a service that queues every other call to a URL, and a function that counts URLs by call count."""
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def transport(url, timeout):
        with open(calls_dir / quote(url, safe=""), "a") as counter_file:
            counter_file.write("|")
            return (413, "ASYNCHRONOUS") if counter_file.tell() % 2 else (200, "body")

    service = LiveService(
        "https://a.invalid",
        connections=2,
        client=Client(transport=transport),
        wave_size=40,
    )
    return service, lambda: Counter(file.stat().st_size for file in calls_dir.iterdir())


def make_hundred_requests(build):
    return build.frame(
        "cube_requests",
        [request(number, [("geo", f"G{number}")]) for number in range(100)],
    )


def test_queued_requests_share_one_retry_delay(build, output, waits, queueing):
    service, get_call_histogram = queueing
    outcomes = ingest(make_hundred_requests(build), service, output)
    assert_rows(outcomes.groupBy("attempt", "outcome").count(), [(2, "landed", 100)])
    assert len(waits) == 1 and 0 < waits[0] <= 30 and get_call_histogram() == {2: 100}


@pytest.mark.parametrize(
    "lost_wave", [2, 5], ids=["among the first attempts", "among the retries"]
)
def test_restart_repeats_only_unfinished_batches(
    build, output, waits, queueing, monkeypatch, lost_wave
):
    service, get_call_histogram = queueing
    batches, original_append = [], SavedTable.append

    def failing_append(journal, responses):
        batches.append(responses)
        if len(batches) == lost_wave:
            raise RuntimeError("power cut")
        return original_append(journal, responses)

    monkeypatch.setattr(SavedTable, "append", failing_append)
    with pytest.raises(RuntimeError, match="power cut"):
        ingest(make_hundred_requests(build), service, output)
    assert 0 < get_call_histogram()[1] < 100
    assert_rows(
        ingest(make_hundred_requests(build), service, output)
        .groupBy("outcome")
        .count(),
        [("landed", 100)],
    )
    assert get_call_histogram() == {2: 100}


def test_new_fetch_does_not_replay_failures_from_previous_journal(build, output):
    requests = build.frame("cube_requests", [request(1)])
    for status, outcome in [(503, "failed"), (200, "landed")]:
        service = LiveService(
            "https://a.invalid",
            client=Client(transport=lambda url, timeout: (status, "body")),
        )
        assert_rows(ingest(requests, service, output).select("outcome"), [(outcome,)])


@pytest.mark.parametrize(
    ("error", "expected"),
    [
        (
            urllib.error.HTTPError(
                "https://a.invalid", 413, "", {}, io.BytesIO(b"queued")
            ),
            (413, "queued"),
        ),
        (urllib.error.URLError("no route"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_default_transport_converts_errors_to_responses(monkeypatch, error, expected):
    def urlopen(url, timeout):
        raise error

    monkeypatch.setattr("urllib.request.urlopen", urlopen)
    assert http_get("https://a.invalid", 1) == expected


def test_requests_for_shared_slices_are_deduplicated(build):
    code_labels = build.inputs()["code_labels"]
    planned = plan_requests([*catalog.DATASETS, TRADE], code_labels).collect()
    assert len(planned) == len({row.request_id for row in planned}) == 26
    assert [row.cube_code for row in planned if row.comext] == ["DS-900101"]
    (temp_employment_request,) = (
        row for row in planned if row.cube_code == "lfsa_etgan2"
    )
    assert [f"{dim}={code}" for dim, code in temp_employment_request.params] == [
        "age=Y_GE15",
        "sex=F",
        "sex=M",
        "sex=T",
        "unit=THS_PER",
    ]
    assert (
        temp_employment_request
        == plan_requests([catalog.TEMPORARY_EMPLOYMENT], code_labels).first()
    )


def test_requests_can_be_split_by_area(build):
    tables = build.inputs()
    datasets = [catalog.HOURS_WORKED, catalog.ICT_USAGE.narrowed(geo="BE")]
    planned = plan_requests(datasets, tables["code_labels"], tables["areas"])
    assert_rows(
        planned.select(
            "cube_code", F.filter("params", lambda param: param["dim"] == "geo")["code"]
        ),
        [
            ("lfsa_ewhun2", ["AT"]),
            ("lfsa_ewhun2", ["BE"]),
            ("lfsa_ewhun2", ["NO"]),
            ("isoc_r_ci_cm_pn2", ["BE"]),
        ],
    )


def test_planned_requests_cover_all_dataset_inputs(spark):
    tables = InputTables(spark, data_dir("sf0.001"))
    requests = plan_requests(catalog.DATASETS, tables["code_labels"], tables["areas"])
    plan_df = request_plan(spark, tables.folder)
    assert (
        plan_df.select("request_id").distinct().count()
        == plan_df.count()
        == 25 * tables["areas"].count()
    )

    fetched = matching(
        tables["observations"],
        select_requested_cells(requests, tables["observations"]),
        CELL_KEY,
    )
    for dataset in (catalog.TURNOVER_SHARE_GDP, catalog.EDUCATION_LEVEL):
        from_fetched = build_wide_table(
            dataset, tables.replace(observations=fetched)
        ).toArrow()
        assert from_fetched.num_rows > 0
        assert_same_table(from_fetched, build_wide_table(dataset, tables).toArrow())
