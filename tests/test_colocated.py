"""Tests for co-located joins on bucketed tables."""

import pytest
from pyspark.sql import functions as F

from sectorstats.storage.buckets import BucketedTable
from sectorstats.weights.apply import apply_weights
from sectorstats.weights.colocated import ColocatedRowStore
from sectorstats.weights.lookup import look_up
from sectorstats.weights.matrix import to_matrix_schema
from sectorstats.weights.store import WeightStore
from tests.compare import assert_rows, assert_same_table, executed_plan, rows_per_task


@pytest.fixture(autouse=True)
def plans_of_large_tables(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def long(spark):
    """Return a skewed long-format table: a third of the rows share one join key, and another sixth share one geo."""
    row_id = F.col("id")
    is_hot_key = row_id % 3 == 0
    return spark.range(0, 12_000, numPartitions=8).select(
        F.when(is_hot_key | (row_id % 6 == 1), "G0")
        .otherwise(F.concat(F.lit("G"), row_id % 101))
        .alias("geo"),
        F.when(is_hot_key, 2000)
        .otherwise(2000 + row_id % 17)
        .cast("int")
        .alias("year"),
        F.when(row_id % 50 == 2, "F41")
        .when(row_id % 50 != 4, "C25")
        .alias("nace_code"),
        F.lit("turnover").alias("weight_type"),
        row_id.cast("double").alias("obs_value"),
    )


def make_matrix(build, base_weight):
    rows = [
        (
            n,
            "turnover",
            f"G{n % 90}",
            f"Area {n % 90}",
            2000 + n // 90,
            "C25",
            base_weight + n,
        )
        for n in range(900)
    ]
    return to_matrix_schema(build.frame("weight_store", rows))


def test_bucketed_join_avoids_shuffle_and_splits_skewed_geo(build, output, long):
    weight_store = WeightStore(output)
    row_store = ColocatedRowStore(output)
    weight_store.save(make_matrix(build, 0.5))
    row_store.save(long, n_buckets=6)
    weighted_df = row_store.weighted()
    plan = executed_plan(weighted_df)
    assert "SortMergeJoin" in plan and plan.count("Exchange") == plan.count(
        "BroadcastExchange"
    )
    assert max(rows_per_task(weighted_df)) < 12_000 / 5
    assert_same_table(
        weighted_df.toArrow(), apply_weights(long, weight_store.weights()).toArrow()
    )


def test_matrix_update_rewrites_only_weights(build, output, long, monkeypatch):
    weight_store = WeightStore(output)
    row_store = ColocatedRowStore(output)
    weight_store.save(make_matrix(build, 0.5))
    assert not row_store.exists()
    row_store.save(long.where(F.col("obs_value") == 3))
    assert_rows(row_store.weighted().select("weighted_value"), [(1.5,)])

    save_calls, original_save = [], BucketedTable.save
    monkeypatch.setattr(
        BucketedTable,
        "save",
        lambda *args: save_calls.append(args[1].columns[-1]) or original_save(*args),
    )
    row_store.weighted()
    weight_store.replace_type("turnover", make_matrix(build, 0.25))
    assert_rows(row_store.weighted().select("weighted_value"), [(0.75,)])
    assert row_store.exists() and save_calls == ["stored"]


def test_lookup_in_saved_matrix_shuffles_only_keys(build, output, long):
    weight_store = WeightStore(output)
    weight_store.save(make_matrix(build, 0.5))
    keys_df = long.toDF("country", "ref_year", "nace_code", "data_type", "number")
    result_df = weight_store.look_up(keys_df)
    assert executed_plan(result_df).count("Exchange hashpartitioning") == 1
    assert max(rows_per_task(result_df)) < 12_000 / 5
    assert_same_table(
        result_df.toArrow(), look_up(keys_df, weight_store.load()).toArrow()
    )


def test_bucketed_table_leaves_catalog_empty_and_allows_special_characters_in_path(
    spark, tmp_path
):
    path = f"{tmp_path}/it's 100% odd"
    for n_rows in (5, 3):
        BucketedTable(spark, path).save(
            spark.range(n_rows), ["id"], 2, {"rows": n_rows}
        )
    table = BucketedTable(spark.newSession(), path)
    assert_rows(table.read(), [(0,), (1,), (2,)])
    assert table.notes() == {"rows": 3} and spark.catalog.listTables() == []
