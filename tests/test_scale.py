"""Scalability tests for running on a cluster: balanced tasks, predicate pushdown and no Python UDFs in query plans."""

import re

import pytest
from pyspark.sql import functions as F

from sectorstats.codes import AGGREGATE_GEO, CELL_LAYOUT, WIDE_SECTORS
from sectorstats.operators import joins
from sectorstats.operators.joins import (
    skew_safe_left_join,
    lookup_join,
    matching,
    anti_join,
    prune_for_join,
)
from sectorstats.operators.slicing import select_requested_cells
from sectorstats.plans import catalog
from sectorstats.plans.build import build_wide_table
from sectorstats.plans.measures import ShareOfAggregate
from sectorstats.sources import jsonstat, share_csv
from sectorstats.sources.tables import InputTables
from sectorstats.weights.jobs import apply_weights, weight_lookup
from sectorstats.weights.matrix import build_matrix
from tests.builders import AREAS
from tests.compare import (
    assert_rows,
    assert_same_table,
    data_dir,
    rows_per_task,
    count_scanned_rows,
)


@pytest.fixture
def no_broadcast(settings, monkeypatch):
    """Disable broadcast joins and partition coalescing so queries are planned as if every table were large."""
    monkeypatch.setattr("sectorstats.operators.joins._ALWAYS_SMALL_BYTES", -1)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})

    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def tables(spark):
    return InputTables(spark, data_dir("sf0.001"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, how):
    id_col = F.col("id")
    key = F.when(id_col % 3 == 0, 7).when(id_col % 3 == 1, id_col.cast("int"))
    df = spark.range(900).select(key.alias("key"), F.floor(id_col / 50).alias("value"))
    lookup_df = spark.range(600).select(
        F.nullif(F.floor(id_col / 2), F.lit(4)).alias("key"), id_col.alias("found")
    )
    assert_rows(
        lookup_join(df, lookup_df, ["key"], how),
        df.join(lookup_df, "key", how).collect(),
    )
    assert lookup_join(df.where(F.col("value") < 0), lookup_df, ["key"], how).isEmpty()


@pytest.mark.parametrize("n_values", [60_000, 1], ids=["one key", "copies of one row"])
def test_skewed_key_is_distributed_across_tasks(spark, no_broadcast, n_values):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    value = F.col("id") % n_values
    df = spark.range(0, 60_000, numPartitions=64).select(
        key.alias("key"), value.alias("value")
    )
    joined_df = lookup_join(df, spark.range(60_000).toDF("key").distinct(), ["key"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 60_000 / 5


def test_lookup_is_broadcast_based_on_measured_size(spark, settings, plan_of):
    settings({"spark.sql.autoBroadcastJoinThreshold": "200k"})
    df = spark.range(1_000_000)
    small_subset_df = df.where(F.hash("id") % 10_000 == 0)
    large_compressible_df = spark.range(0, 10_000, numPartitions=1).withColumn(
        "text", F.lit("x" * 1000)
    )
    assert "BroadcastHashJoin" in plan_of(lookup_join(df, small_subset_df, ["id"]))
    assert "Broadcast" not in plan_of(lookup_join(df, large_compressible_df, ["id"]))


def test_joins_are_null_safe_when_null_sector_is_skewed(spark, no_broadcast):
    cells_df = spark.range(90).withColumn(
        "nace_r2", F.when(F.col("id") % 3 != 0, F.col("id").cast("string"))
    )
    lookup_df = cells_df.where(F.col("id") < 4)
    assert (
        matching(cells_df, lookup_df, ["nace_r2"]).count(),
        anti_join(cells_df, lookup_df, ["nace_r2"]).count(),
    ) == (32, 58)


def test_weighting_scans_cells_twice_and_shuffles_only_horizontal_rows(
    spark, no_broadcast, plan_of, monkeypatch
):
    materialized_plans = []
    original_materialized = joins.materialized
    monkeypatch.setattr(
        joins,
        "materialized",
        lambda df: materialized_plans.append(plan_of(df)) or original_materialized(df),
    )
    final_plan = plan_of(apply_weights(spark, data_dir("sf0.001")))
    (horizontal_plan,) = [
        plan for plan in materialized_plans if "observations.parquet" in plan
    ]
    assert "Exchange" not in horizontal_plan and "In(nace_r2" in horizontal_plan
    # Only the materialized rows, in the first branch, are shuffled. The last branch scans the remaining rows.
    first_branch, *_, last_scan = final_plan.split("FileScan")
    assert (
        final_plan.count("observations.parquet")
        == last_scan.count("observations.parquet")
        == 1
    )
    assert (
        final_plan.count("Exchange hashpartitioning")
        == first_branch.count("Exchange hashpartitioning")
        == 1
    )


def test_weighting_with_small_weight_table_scans_cells_once(spark, plan_of):
    assert (
        plan_of(apply_weights(spark, data_dir("sf0.001"))).count("observations.parquet")
        == 1
    )


@pytest.mark.parametrize("job", [apply_weights, weight_lookup])
def test_weights_too_large_to_broadcast_use_bucketed_join(
    spark, no_broadcast, plan_of, job
):
    plan_prefix, bucketed_marker, _ = plan_of(
        job(spark, data_dir("sf0.001"))
    ).partition("Bucketed: true")
    above_first_scan, *_, above_weights_scan, _ = plan_prefix.split("FileScan")
    assert (
        bucketed_marker
        and "SortMergeJoin" in above_first_scan
        and "Exchange" not in above_weights_scan
    )


def test_skewed_key_bypasses_bucketed_join(spark, no_broadcast):
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    df = spark.range(0, 60_000, numPartitions=8).select(key.alias("key"), "id")
    lookup_df = spark.range(50_000).groupBy(F.col("id").alias("key")).count()
    joined_df = skew_safe_left_join(df, lookup_df, ["key"], is_wanted=F.lit(True))
    assert max(rows_per_task(joined_df)) < 60_000 / 5
    assert_same_table(joined_df.toArrow(), df.join(lookup_df, "key", "left").toArrow())


def test_requests_for_skewed_area_join_only_matching_cells(spark, build, no_broadcast):
    id_col = F.col("id")
    cells_df = spark.range(0, 6000, numPartitions=16).select(
        F.lit("cube").alias("cube_code"),
        F.format_string("partner=P%d;unit=PC", id_col % 300).alias("dims"),
        F.lit("F").alias("nace_r2"),
        F.lit("HOT").alias("geo"),
        id_col.cast("string").alias("time_period"),
        F.lit(1.0).alias("obs_value"),
    )
    requests = [
        (n, "cube", False, [("geo", "HOT"), ("unit", "PC"), ("partner", f"P{n % 300}")])
        for n in range(600)
    ]
    matched_df = select_requested_cells(
        build.frame("cube_requests", requests), cells_df
    )
    partition_sizes = [
        row["count"]
        for row in matched_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 12_000 and max(partition_sizes) < 12_000 / 4


def test_dataset_scans_cells_once_with_predicate_pushdown(tables, plan_of):
    (scan,) = re.findall(
        "FileScan parquet .*observations.*",
        plan_of(build_wide_table(catalog.EMPLOYMENT_BY_SEX, tables)),
    )
    pushed_filters = scan.partition("PushedFilters")[2]
    assert (
        "EqualTo(cube_code,lfsa_egan22d)" in pushed_filters
        and "In(nace_r2" in pushed_filters
        and ";unit=THS_PER" in pushed_filters
    )
    assert "obs_flag" not in scan


def test_cells_are_partially_aggregated_before_shuffle(tables, plan_of, no_broadcast):
    plan = plan_of(build_wide_table(catalog.TURNOVER, tables))
    above_scan = plan.partition("observations")[0]
    assert "partial_sum" in above_scan.rpartition("Exchange")[2]
    assert "Broadcast" not in plan


def test_weight_matrix_grid_is_exploded_after_last_shuffle(
    tables, plan_of, no_broadcast
):
    plan = plan_of(build_matrix(tables["weight_shares"], tables["areas"]))
    post_shuffle_plan = plan.partition("Exchange")[0]
    assert plan.count("Exchange") == 2 and "Join" not in plan
    # One Generate node each for names, years, sectors and weight types.
    assert post_shuffle_plan.count("Generate") == 4


def test_only_duplicate_response_bodies_are_shuffled(tables, plan_of, monkeypatch):
    monkeypatch.setattr("sectorstats.session._BYTES_PER_CORE", 0)
    plan = plan_of(jsonstat.parse_deduplicated_responses(tables["cube_responses"]))
    above_unique_responses_scan, _, remaining_plan = plan.partition("FileScan")
    assert (
        "LeftAnti" in above_unique_responses_scan
        and "Exchange" not in above_unique_responses_scan
    )
    assert "body" in remaining_plan.splitlines()[0]


def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(tables, plan_of):
    result_dfs = [build_wide_table(dataset, tables) for dataset in catalog.DATASETS]
    result_dfs.append(
        jsonstat.decode_cells(
            jsonstat.parse_deduplicated_responses(tables["cube_responses"])
        )
    )
    result_dfs.append(
        share_csv.parse_records(share_csv.split_file_records(tables["share_files"]))
    )
    for result_df in result_dfs:
        assert not re.search(
            "Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan_of(result_df)
        )


def test_document_is_parsed_once_regardless_of_downstream_filters(tables, plan_of):
    documents_df = jsonstat.parse_deduplicated_responses(tables["cube_responses"])
    labels_df = jsonstat.extract_area_labels(documents_df)
    classified_df = jsonstat.classify_responses(documents_df)
    for result_df in (
        labels_df.where(F.col("geo") == "AT"),
        classified_df.where(F.col("verdict") == "ok"),
    ):
        assert plan_of(result_df).count("from_json(ArrayType(StructType(") == 1


def test_decode_shuffles_only_large_document_blocks_not_cells(tables, plan_of, output):
    documents_df = output.table("documents").save(
        jsonstat.parse_deduplicated_responses(tables["cube_responses"])
    )
    plan = plan_of(jsonstat.decode_cells(documents_df))
    above_shuffle, below_shuffle = plan.split("Exchange")
    assert "from_json" not in plan and "posexplode(entries" in above_shuffle
    assert (
        "EqualTo(n_blocks,1)" in above_shuffle
        and "GreaterThan(n_blocks,1)" in below_shuffle
    )


@pytest.mark.parametrize("is_member", [False, True])
def test_skewed_aggregate_is_self_joined_only_if_member(spark, build, is_member):
    geo = F.when(F.col("id") <= 3, "AT").otherwise(AGGREGATE_GEO)
    literal_cols = {"year": F.lit(2023), "nace_code": F.lit("F41")}
    values_df = spark.range(1, 304).withColumns(
        {"geo": geo, "obs_value": F.col("id").cast("double"), **literal_cols}
    )
    tables = build.inputs(areas=[*AREAS, (AGGREGATE_GEO, "All", None, is_member)])
    assert (
        ShareOfAggregate().apply(values_df, tables).count()
        == (303 if is_member else 3) * 300
    )


def test_single_sector_dataset_skips_most_of_saved_cube(spark, build, output, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    id_col = F.col("id")
    cells_df = spark.range(0, 480_000, numPartitions=2).select(
        F.when(id_col >= 0, "env_wasgen").alias("cube_code"),
        F.lit("hazard=HAZ;unit=T;waste=TOTAL").alias("dims"),
        F.lit(list(WIDE_SECTORS))[(id_col % 16).cast("int")].alias("nace_r2"),
        F.concat(F.lit("G"), id_col % 7).alias("geo"),
        F.lit("2022").alias("time_period"),
        F.lit(1.0).alias("obs_value"),
    )
    saved_df = output.table("cells", **CELL_LAYOUT).save(cells_df)
    wide_df = build_wide_table(
        catalog.HAZARDOUS_WASTE, build.inputs().replace(observations=saved_df)
    )
    assert 30_000 <= count_scanned_rows(wide_df, "nace_r2") < 48_000
    assert_rows(wide_df.agg(F.sum("total_unweighted")), [(30_000.0,)])


def test_clustered_table_is_pruned_for_few_keys_and_fully_scanned_for_many(
    spark, output, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(0, 200_000, numPartitions=1).select(
        F.md5(F.col("id").cast("string")).alias("geo")
    )
    saved_df = output.table("weights", cluster_by=["geo"]).save(df)
    assert (
        3
        <= count_scanned_rows(prune_for_join(saved_df, df.limit(3), "geo"), "geo")
        < 15_000
    )
    # Min/max statistics cannot rule out this value; only the Bloom filter can.
    assert count_scanned_rows(saved_df.where(F.col("geo") == "7" * 32), "geo") == 0
    assert prune_for_join(saved_df, df.limit(5000), "geo").count() == 200_000
