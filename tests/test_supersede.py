"""Tests for superseding identical, nested and overlapping slices. All requests and responses are synthetic."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from sectorstats import cli
from sectorstats.operators import slicing
from sectorstats.operators.slicing import select_requested_cells
from sectorstats.plans import catalog
from sectorstats.plans.publish import DatasetStore
from sectorstats.plans.releases import (
    fetch_and_publish,
    fetch_responses,
    publish_fetched,
    release_refetch,
    slice_supersede,
)
from sectorstats.sources.ingest import make_replay_service
from tests.builders import AREAS, response_row, document, timestamp_at_hour
from tests.compare import assert_rows

WASTE_CUBE = "env_wasgen"
CODES = {
    "geo": ["A", "A;.B", ""],
    "time": ["1", "B;.1"],
    "nace_r2": ["F", "C25"],
    "sex": ["M", "F"],
    "age": ["M", "Y"],
}


def request_row(request_id, at=0, cube=WASTE_CUBE, **filters):
    return (
        request_id,
        cube,
        False,
        [(dim, code) for dim, codes in filters.items() for code in codes],
        None,
        timestamp_at_hour(at),
    )


def waste_response_row(response_id, at, **values):
    """Build a waste response row from values in tonnes, keyed by geo and year, e.g. ``AT_2020=5``."""
    geos, years = ["AT", "BE", "NO"], ["2020", "2022"]
    dimensions = {
        "hazard": ["HAZ"],
        "waste": ["TOTAL"],
        "unit": ["T"],
        "nace_r2": ["F"],
        "geo": geos,
        "time": years,
    }
    cells = (
        values.get(f"{geo}_{year}") for geo, year in itertools.product(geos, years)
    )
    return response_row(
        response_id,
        document(dimensions, dict(enumerate(cells))),
        at=at,
        cube=WASTE_CUBE,
    )


def read_published(output):
    return (
        DatasetStore(output)
        .read("hazardous_waste")
        .select("country_code", "year", "total_weighted")
    )


def generate_request_filters(seed, count):
    rng = random.Random(seed)
    sampled_dims = (rng.sample(list(CODES), rng.randint(0, 4)) for _ in range(count))
    return [
        {dim: rng.choices(CODES[dim], k=rng.randint(1, 3)) for dim in dims}
        for dims in sampled_dims
    ]


@pytest.mark.parametrize(
    "keys_per_filter", [64, 0.5, 0], ids=["all keyed", "some keyed", "none keyed"]
)
def test_requests_select_same_cells_regardless_of_join_key_dimensions(
    build, monkeypatch, keys_per_filter
):
    monkeypatch.setattr(slicing, "_KEYS_PER_FILTER", keys_per_filter)
    codes_by_dim = CODES | {
        "nace_r2": ["F", "C25", None],
        "sex": ["M", "F", None],
        "age": ["M", None],
    }
    cells = [
        dict(zip(codes_by_dim, codes))
        for codes in itertools.product(*codes_by_dim.values())
    ]
    request_filters = [
        *generate_request_filters(1, 40),
        {"age=M;sex": ["M"]},
        {"age": ["M;sex=M"]},
        {"unknown": ["M"]},
    ]

    def to_row(value, cell):
        dims = ";".join(f"{dim}={cell[dim]}" for dim in ("age", "sex") if cell[dim])
        return (WASTE_CUBE, dims, cell["nace_r2"], cell["geo"], cell["time"], value)

    requests_df = build.frame(
        "cube_requests",
        [
            request_row(request_id, **filters)
            for request_id, filters in enumerate(request_filters)
        ],
    )
    selected_df = select_requested_cells(
        requests_df, build.cells(*itertools.starmap(to_row, enumerate(cells)))
    )
    expected = [
        (request_id, value)
        for (request_id, filters), (value, cell) in itertools.product(
            enumerate(request_filters), enumerate(cells)
        )
        if all(cell.get(dim) in codes for dim, codes in filters.items())
    ]
    assert_rows(selected_df.select("request_id", "obs_value"), expected)


def test_latest_covering_response_takes_precedence_and_rerun_removes_withdrawn_cells(
    spark, build, output
):
    requests = [
        request_row(1),
        request_row(2, geo=["AT"]),
        request_row(3, time=["2022"]),
        request_row(4),
        request_row(5),
        request_row(6),
    ]
    responses = [
        waste_response_row(1, 1, AT_2020=1, AT_2022=2, BE_2020=3, BE_2022=4),
        waste_response_row(2, 2, AT_2022=5, NO_2020=6),
        waste_response_row(3, 0, NO_2022=7),
        response_row(4, "<html>", at=9, cube=WASTE_CUBE),
        response_row(
            5, waste_response_row(5, 9)[-1], status=500, at=9, cube=WASTE_CUBE
        ),
    ]
    input_dir = build.files(
        cube_requests=requests, cube_responses=responses * 2, areas=AREAS
    )
    assert_rows(
        slice_supersede(spark, input_dir, output.path).drop(
            "cube_code", "dims", "nace_r2"
        ),
        [
            ("AT", "2020", "withdrawn", 1.0, 1, 2),
            ("AT", "2022", "current", 5.0, 2, 2),
            ("BE", "2020", "current", 3.0, 1, 1),
            ("BE", "2022", "current", 4.0, 1, 1),
            ("NO", "2020", "current", 6.0, 2, 2),
            ("NO", "2022", "withdrawn", 7.0, 3, 1),
        ],
    )
    assert_rows(
        output.read("cells").select("obs_value"), [(3.0,), (4.0,), (5.0,), (6.0,)]
    )

    # An empty response also withdraws cells. On a timestamp tie, the higher ID counts as the latest.
    build.files(
        cube_requests=[request_row(7, geo=["BE", "NO"], time=["2020"])],
        cube_responses=[waste_response_row(7, 2)],
    )
    cli.main(
        [
            "run",
            "--input",
            input_dir,
            "--output",
            output.path,
            "--withdraw",
            "--only",
            "hazardous_waste",
        ]
    )
    assert_rows(output.read("cells").select("obs_value"), [(4.0,), (5.0,)])
    assert_rows(read_published(output), [("AT", 2022, 5.0), ("BE", 2022, 4.0)])


def test_new_release_replaces_responses_fetched_by_another_job(spark, build, output):
    build.files(
        cube_requests=[request_row(1, geo=["AT"], unit=["T"])],
        cube_responses=[waste_response_row(1, 1, AT_2020=20, AT_2022=2)],
    )
    input_dir = build.files(areas=AREAS)
    datasets = [catalog.HAZARDOUS_WASTE]
    fetch_and_publish(spark, input_dir, output.path, datasets=datasets)

    build.files(
        cube_requests=[request_row(2, at=1, unit=["T", "T"], geo=["AT"])],
        cube_responses=[waste_response_row(2, 2, AT_2022=3)],
    )
    totals_df = release_refetch(spark, input_dir, output.path, datasets=datasets)
    assert_rows(
        totals_df.select("year", "old_weighted", "new_weighted"),
        [(2020, 20.0, None), (2022, 2.0, 3.0)],
    )


def test_forced_fetch_supersedes_responses_for_different_slices(build, output):
    def run_release(requests, responses):
        service = make_replay_service(build.frame("cube_responses", responses))
        fetch_responses(
            build.frame("cube_requests", requests), service, output, force=True
        )
        publish_fetched(
            build.inputs(),
            output,
            [catalog.HAZARDOUS_WASTE],
            force=True,
            extract_only=True,
        )
        return output.read("current_answers").select("response_id", "is_outdated")

    run_release(
        [request_row(1, unit=["T"])],
        [waste_response_row(1, 5, AT_2020=1, AT_2022=2, BE_2020=3, NO_2020=4)],
    )

    # One request per area. The BE fetch fails and NO is not requested, so their existing cells remain current.
    per_area_requests = [
        request_row(2, unit=["T"], geo=["AT"]),
        request_row(3, unit=["T"], geo=["BE"]),
    ]
    assert_rows(
        run_release(
            per_area_requests,
            [waste_response_row(2, 1, AT_2022=5), response_row(3, None, 503)],
        ),
        [(1, True), (2, False)],
    )
    assert_rows(
        read_published(output),
        [("AT", 2022, 5.0), ("BE", 2020, 3.0), ("NO", 2020, 4.0)],
    )

    # The full cube contains both earlier slices, so it supersedes them entirely.
    assert_rows(
        run_release([request_row(4)], [waste_response_row(4, 9, BE_2022=6)]),
        [(4, False)],
    )
    assert_rows(read_published(output), [("BE", 2022, 6.0)])
