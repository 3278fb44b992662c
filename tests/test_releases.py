"""Tests for fetching and publishing. All requests and responses are mocked, so no network calls are made."""

import json
from urllib.parse import parse_qs, urlsplit

import pytest

from sectorstats import cli
from sectorstats.plans import catalog
from sectorstats.plans.fetch_plan import plan_requests
from sectorstats.plans.publish import DatasetStore
from sectorstats.plans.releases import (
    fetch_and_publish,
    fetch_responses,
    publish_fetched,
    release_refetch,
)
from sectorstats.sources.client import Client
from sectorstats.sources.defaults import DEFAULT_ROWS
from sectorstats.sources.fetch import LiveService
from tests.builders import AREAS, response_row, document, timestamp_at_hour
from tests.compare import assert_rows

WASTE, ANALYTICS = "env_wasgen", "isoc_eb_dan2"
DATASETS = [catalog.HAZARDOUS_WASTE, catalog.DATA_ANALYTICS, catalog.HOURS_WORKED]
DIMENSIONS = {
    WASTE: {"hazard": ["HAZ"], "waste": ["TOTAL"], "unit": ["T"]},
    ANALYTICS: {"unit": ["PC_ENT"], "indic_is": ["E_DAOWN"]},
}


def request_row(request_id, cube, geo=None, at=0):
    return (
        request_id,
        cube,
        False,
        [("geo", geo)] if geo else None,
        None,
        timestamp_at_hour(at),
    )


def yearly_response_row(request_id, cube, geo, **values_by_year):
    years = [name.removeprefix("in_") for name in values_by_year]
    dimensions = DIMENSIONS[cube] | {"nace_r2": ["F"], "geo": [geo], "time": years}
    return response_row(
        request_id,
        document(dimensions, dict(enumerate(values_by_year.values()))),
        cube=cube,
    )


def test_failed_cube_stops_run_and_is_retried_on_restart(spark, build, output):
    requests = [
        request_row(1, WASTE, "AT"),
        request_row(2, WASTE, "BE"),
        request_row(3, ANALYTICS, "AT"),
        request_row(4, ANALYTICS),
    ]
    responses = [
        yearly_response_row(1, WASTE, "AT", in_2022=5),
        yearly_response_row(3, ANALYTICS, "AT", in_2022=1),
        response_row(4, "<html>"),
    ]
    input_dir = build.files(
        cube_requests=requests, cube_responses=responses * 2, areas=AREAS
    )
    columns = ["dataset", "total_weighted", "status", "failed_requests"]

    assert_rows(
        fetch_and_publish(spark, input_dir, output.path, datasets=DATASETS).select(
            columns
        ),
        [
            ("hazardous_waste", 5.0, "saved", 1),
            ("data_analytics", None, "failed", 1),
            ("hours_worked", None, "not_run", 0),
        ],
    )
    assert DatasetStore(output).names() == ["hazardous_waste"]
    assert_rows(
        output.read("failed_requests").select("request_id", "reason"),
        [(2, "pending"), (4, "not_json")],
    )
    with pytest.raises(SystemExit, match=f"these cubes failed: {ANALYTICS};"):
        cli.main(
            [
                "release",
                "--input",
                input_dir,
                "--output",
                output.path,
                "--only",
                "data_analytics",
            ]
        )

    def mock_service(pending_df, journal):
        assert sorted(row.request_id for row in pending_df.collect()) == [2, 4]
        return build.frame(
            "cube_responses", [yearly_response_row(4, ANALYTICS, "BE", in_2022=2)]
        )

    assert_rows(
        fetch_and_publish(
            spark, input_dir, output.path, mock_service, datasets=DATASETS[:2]
        ).select(columns),
        [
            ("hazardous_waste", 5.0, "saved", 1),
            ("data_analytics", 1.0, "saved", 0),
            ("data_analytics", 2.0, "saved", 0),
        ],
    )


def test_strict_mode_stops_on_any_failed_request(spark, build):
    responses = [
        yearly_response_row(1, WASTE, "AT", in_2022=5),
        response_row(2, None, 500),
    ]
    input_dir = build.files(
        cube_requests=[request_row(1, WASTE, "AT"), request_row(2, WASTE, "BE")],
        cube_responses=responses,
    )
    result_df = fetch_and_publish(spark, input_dir, strict=True, datasets=DATASETS[:1])
    assert_rows(result_df, [("hazardous_waste", *[None] * 8, "failed", 1)])


def test_new_release_overwrites_entire_slice_unless_fetch_fails(spark, build, output):
    requests = [
        request_row(request_id, WASTE, geo, at=request_id)
        for request_id, geo in enumerate(["AT", "AT", "BE", "BE"], 1)
    ]
    responses = [
        yearly_response_row(1, WASTE, "AT", in_2018=1, in_2020=2),
        yearly_response_row(2, WASTE, "AT", in_2020=3, in_2022=4),
    ]
    responses += [yearly_response_row(3, WASTE, "BE", in_2020=7), response_row(4, "{")]
    input_dir = build.files(
        cube_requests=requests, cube_responses=responses, areas=AREAS
    )
    totals_df = release_refetch(spark, input_dir, output.path, datasets=DATASETS[:1])
    assert_rows(
        totals_df.select("country_code", "year", "old_weighted", "new_weighted"),
        [
            ("AT", 2018, 1.0, None),
            ("AT", 2020, 2.0, 3.0),
            ("AT", 2022, None, 4.0),
            ("BE", 2020, 7.0, 7.0),
        ],
    )
    assert_rows(
        output.read("failed_requests").select("request_id", "has_earlier"), [(4, True)]
    )


@pytest.mark.parametrize(
    "areas",
    [DEFAULT_ROWS["areas"], AREAS],
    ids=["members only", "without the aggregate"],
)
def test_per_area_fetch_includes_eu_aggregate(build, output, areas):
    def mock_transport(url, timeout):
        query_params = parse_qs(urlsplit(url).query)
        values_by_geo = (
            {"AT": 5, "EU27_2020": 20} if "C31" in query_params["nace_r2"] else {}
        )
        geos = [
            geo
            for geo in values_by_geo
            if geo in query_params.get("geo", values_by_geo)
        ]
        codes = {
            "indic_sb": ["V12110"],
            "nace_r2": ["C31"],
            "time": ["2023"],
            "geo": geos,
        }
        dimensions = {
            name: {"category": {"index": index}} for name, index in codes.items()
        }
        values = dict(enumerate(map(values_by_geo.get, geos)))
        return 200, json.dumps(
            {"id": list(codes), "dimension": dimensions, "value": values}
        )

    tables = build.inputs(areas=areas)
    datasets = [catalog.TURNOVER_SHARE_EU]
    service = LiveService(
        "https://a.invalid",
        "https://b.invalid",
        client=Client(transport=mock_transport),
    )
    assert fetch_responses(
        plan_requests(datasets, tables["code_labels"], tables["areas"]), service, output
    ).isEmpty()
    assert (
        publish_fetched(tables, output, datasets, extract_only=True).failed_cubes == []
    )
    assert_rows(
        DatasetStore(output)
        .read("turnover_share_eu")
        .select("country_code", "total_weighted"),
        [("AT", 25.0)],
    )
