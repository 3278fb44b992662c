import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sectorstats.operators.annual import compute_annual_means
from sectorstats.operators.cube_tables import cube_table_to_cells, cells_to_cube_table
from sectorstats.operators.distinct import collect_distinct_values
from sectorstats.operators.hierarchy import (
    build_ancestor_paths,
    append_parent,
    consolidate_parent,
    roll_up_tree,
)
from sectorstats.operators.ordering import (
    add_row_numbers,
    add_parquet_row_numbers,
    sort_and_explode_copies,
    add_rank_and_median,
)
from sectorstats.operators.revisions import merge_revisions
from sectorstats.operators.slicing import Slice, select_requested_cells
from tests.builders import timestamp_at_hour
from tests.compare import assert_rows


def observation_row(sector, value, geo="AT", period="2023", dims="", cube="a"):
    return (cube, dims, sector, geo, period, value)


@pytest.fixture
def many_files(settings):
    """Force even a small sorted table to span multiple partitions, with multiple files per partition."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxRecordsPerFile": "40",
        }
    )


def test_slice_requires_a_listed_code_in_every_filtered_dimension(build):
    cube_slice = Slice(
        {"a": ["F"], "b": []}, {"sex": ["M", "F"], "unit": "PC", "geo": "AT"}
    )
    cells = build.cells(
        observation_row("F", 1, dims="age=X;sex=M;unit=PC"),
        observation_row(None, 2, dims="sex=F;unit=PC", cube="b"),
        observation_row("C", 3, dims="sex=M;unit=PC"),
        observation_row("F", 4, dims="sex=T;unit=PC"),
        observation_row("F", 5, dims="sex=M"),
        observation_row("F", 6, dims="sex=M;unit=PC", geo="BE"),
    )
    assert_rows(
        cells.filter(cube_slice.condition).select("obs_value"), [(1.0,), (2.0,)]
    )


def test_selects_each_matching_row_once_per_request(build):
    cells = build.cells(
        observation_row("F", 1, dims="sex=M"),
        observation_row("F", 1, dims="sex=M"),
        observation_row(None, 2, "BE", "2022"),
        observation_row("F", None, dims="sex=M"),
    )
    filters = [
        (None, None),
        (
            [("geo", "AT"), ("geo", "AT"), ("sex", "M"), ("sex", "M"), ("sex", "F")],
            ["F", "F"],
        ),
        ([("time", "2022"), ("geo", None), None], [None]),
        ([("geo", "BE")], ["F"]),
        ([("age", "M")], []),
    ]
    requests = build.frame(
        "cube_requests",
        [(n, "a", False, *request_filter) for n, request_filter in enumerate(filters)],
    )
    expected = [(0, 1.0), (0, 1.0), (0, 2.0), (1, 1.0), (1, 1.0), (2, 2.0)]
    assert_rows(
        select_requested_cells(requests, cells).select("request_id", "obs_value"),
        expected,
    )


def test_cells_round_trip_through_cube_table(build):
    rows = [
        observation_row("F", 1.0, dims="sex=M;worktime=FULL"),
        observation_row(None, 2.0, dims="a b=;sex=F"),
        observation_row("C", 0.0),
    ]
    table = cells_to_cube_table(
        build.cells(
            *rows,
            observation_row("F", None, dims="gone=1"),
            observation_row("F", 1, dims="x=1", cube="b"),
        ),
        "a",
    )
    assert table.columns == [
        "a b",
        "sex",
        "worktime",
        "nace_r2",
        "geo",
        "time",
        "value",
    ]
    assert_rows(cube_table_to_cells(table, "a"), rows)


def test_converts_external_table_to_cells(build):
    schema = "worktime STRING, TIME_PERIOD INT, geo STRING, value DOUBLE"
    table = build.frame(schema, [("FULL", 2023, "AT", float("nan"))])
    assert_rows(
        cube_table_to_cells(table, "a"),
        [observation_row(None, None, dims="worktime=FULL")],
    )
    with pytest.raises(ValueError, match="missing column time"):
        cube_table_to_cells(table.select("geo", "value"), "a")


def test_append_parent_adds_derived_row_and_keeps_published_parent(build):
    cells = build.cells(
        observation_row("F41", 1),
        observation_row("F41", 1),
        observation_row("F42", 4),
        observation_row("F", 9),
        observation_row("F41 ", 50),
        observation_row(None, 7),
    )
    appended = append_parent(cells)
    assert appended.where(~F.col("derived")).count() == 6
    assert_rows(
        appended.where(F.col("derived")).drop("derived"), [observation_row("F", 6.0)]
    )


def test_consolidate_parent_drops_all_published_parents_if_cube_has_any_child(build):
    cells = build.cells(
        observation_row("F41", 1),
        observation_row("F", 9),
        observation_row("F", 50, geo="BE"),
        observation_row("F", 3, cube="b"),
        observation_row(None, 7),
    )
    expected = [
        observation_row("F", 1.0),
        observation_row("F", 3.0, cube="b"),
        observation_row(None, 7.0),
    ]
    assert_rows(consolidate_parent(cells), expected)
    assert_rows(consolidate_parent(consolidate_parent(cells)), expected)


def test_annual_mean_rounds_half_to_even_regardless_of_row_order(build):
    values = [100.1, 100.2, 100.3, 100.3]
    rows = [
        observation_row("F", v, geo, f"2023-Q{n % 3}", "freq=Q")
        for geo in "AB"
        for n, v in enumerate(sorted(values, reverse=geo == "B"))
    ]
    means = compute_annual_means(
        build.cells(
            *rows,
            observation_row("F", 1, dims="freq=A"),
            observation_row("F", 1, period="n/a", dims="freq=Q"),
        )
    )
    assert_rows(
        means.select("geo", "n_rows", "n_periods", "annual_value"),
        [("A", 4, 3, 100.22), ("B", 4, 3, 100.22)],
    )


def test_ancestor_paths_reach_root_of_deep_tree(build):
    edges = [(f"n{depth}", f"n{depth - 1}") for depth in range(60)]
    paths = dict(
        build_ancestor_paths(
            build.frame("sectors", [*edges, ("alone", None)]),
            "nace_code",
            "parent_code",
        ).collect()
    )
    assert paths == {"alone": ["alone"]} | {
        f"n{d}": [f"n{ancestor}" for ancestor in range(d, -1, -1)] for d in range(60)
    }


def test_ancestor_paths_raise_on_cycle(build):
    with pytest.raises(ValueError, match="cycle"):
        build_ancestor_paths(
            build.frame("sectors", [("a", "b"), ("b", "a")]), "nace_code", "parent_code"
        )


def test_rollup_replaces_published_value_with_descendants_at_any_depth(build):
    tree = [
        ("ALL", None),
        ("F", "ALL"),
        ("C", "ALL"),
        ("F41", "F"),
        ("F42", "F"),
        ("F411", "F41"),
    ]
    cells = build.cells(
        observation_row("F", 100),
        observation_row("F411", 1),
        observation_row("F411", 2),
        observation_row("C", 10),
        observation_row("X", 5),
        observation_row("F42", None),
    )
    rollup_df = roll_up_tree(cells, build.frame("sectors", tree)).select(
        "nace_code", "rolled_value", "n_sources", "published"
    )
    expected = [
        ("F411", 3.0, 1, 3.0),
        ("F41", 3.0, 1, None),
        ("F", 3.0, 1, 100.0),
        ("C", 10.0, 1, 10.0),
        ("ALL", 13.0, 2, None),
    ]
    assert_rows(rollup_df, expected)


def test_latest_revision_replaces_all_rows_for_cell_key(build):
    cells = build.cells(
        observation_row(None, 1),
        observation_row(None, 2),
        observation_row("F", 3),
        observation_row("C", None),
        observation_row("C", None),
        observation_row("", 8),
    )
    revision_rows = [
        (5, *observation_row(None, 10), timestamp_at_hour(2)),
        (6, *observation_row(None, 11), timestamp_at_hour(2)),
        (7, *observation_row(None, 12), timestamp_at_hour(1)),
    ]
    revision_rows += [
        (8, *observation_row("F", None), timestamp_at_hour(0)),
        (9, *observation_row("M", 4), timestamp_at_hour(0)),
    ] * 2
    revisions = build.frame("cell_revisions", revision_rows)
    merged = merge_revisions(cells, revisions)
    expected = [
        (None, 11.0, 6),
        ("M", 4.0, 9),
        ("C", None, None),
        ("C", None, None),
        ("", 8.0, None),
    ]
    for result in (merged, merge_revisions(merged, revisions)):
        assert_rows(result.select("nace_r2", "obs_value", "revision_id"), expected)


def test_collect_distinct_values_raises_above_limit(spark):
    assert collect_distinct_values(
        spark.range(9), F.nullif(F.col("id") % 3, F.lit(0)), at_most=2
    ) == [1, 2]
    with pytest.raises(ValueError, match="more than 2"):
        collect_distinct_values(spark.range(9), F.col("id") % 3, at_most=2)


def test_row_numbers_span_partitions_and_files(spark, many_files):
    team = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50)
    df = spark.range(900).select(team.alias("team"), F.hash("id").alias("score"))
    team_window = Window.partitionBy("team")
    expected = df.select(
        "*",
        F.row_number().over(team_window.orderBy("score")),
        F.count("*").over(team_window),
    ).collect()
    assert_rows(
        add_row_numbers(df, ["team"], ["score"]).select(
            "team", "score", "position", "group_size"
        ),
        expected,
    )


def test_exploded_copies_span_partitions_without_row_loss(build, output, many_files):
    df = build.frame(
        "name STRING, copies BIGINT", [("b", 250), ("c", 1), ("b", 53), ("a", 10)]
    )
    saved_df = output.table("t").save(sort_and_explode_copies(df, ["name"], bundle=10))
    partition_prefix = F.substring("_metadata.file_name", 1, 10)
    assert (
        saved_df.where(F.col("name") == "b").select(partition_prefix).distinct().count()
        > 4
    )
    assert_rows(
        add_parquet_row_numbers(saved_df).select("position", "name"),
        enumerate("a" * 10 + "b" * 303 + "c", 1),
    )


def test_ranks_and_medians_are_exact(build, many_files):
    rng = random.Random(1)
    groups = {
        size: [float(rng.randint(-9, 30)) for _ in range(size)]
        for size in (1, 2, 7, 400)
    }
    rows = [
        (size, row_id, value)
        for size, values in groups.items()
        for row_id, value in enumerate(values)
    ]
    ranked_df = add_rank_and_median(
        build.frame("team INT, id INT, score DOUBLE", rows),
        ["team"],
        "score",
        identity="id",
    )
    assert_rows(
        ranked_df.select("team", "id", "place", "group_size", "group_median"),
        [
            (
                size,
                row_id,
                1 + sum(v > value for v in groups[size]),
                size,
                statistics.median(groups[size]),
            )
            for size, row_id, value in rows
        ],
    )
