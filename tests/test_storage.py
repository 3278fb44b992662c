import csv
import math
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sectorstats.session import run_concurrently
from sectorstats.storage import scratch_folder, work_folder
from sectorstats.storage.csv_export import CsvExport
from sectorstats.storage.folders import Folder
from tests.compare import assert_rows

PAIR_SCHEMA = "kind STRING, n INT"


def test_failed_save_preserves_previous_version(spark, build, output):
    table = output.table("t")
    table.save(build.frame(PAIR_SCHEMA, [("a", 1)]))
    with pytest.raises(Exception, match="disk on fire"):
        failing_col = F.when(F.col("id") == 7, F.raise_error("disk on fire")).otherwise(
            "b"
        )
        table.save(
            spark.range(8).select(failing_col.alias("kind"), F.lit(2).alias("n"))
        )
    assert_rows(table.read(), [("a", 1)])
    assert_rows(table.save(build.frame(PAIR_SCHEMA, [("c", 3)])), [("c", 3)])


def test_uncommitted_write_is_not_visible(build, output):
    build.frame(PAIR_SCHEMA, [("a", 1)]).write.parquet(
        f"{output.path}/t/table_version=1"
    )
    assert output.names() == []
    with pytest.raises(FileNotFoundError):
        output.read("t")


def test_table_can_be_overwritten_from_its_own_data(build, output):
    table = output.table("t")
    table.save(build.frame(PAIR_SCHEMA, [("a", 1)]))
    assert_rows(table.save(table.read().withColumn("n", F.col("n") + 1)), [("a", 2)])


def test_partition_values_round_trip(build, output):
    partition_values = [
        "",
        " ",
        "007",
        "1e3",
        "Other",
        "other",
        "Value Added",
        "a/b=c%20",
        "{x}*[y]?",
        "2024-01-01",
        "null",
        "é+ü",
    ]
    table = output.table("t", partition_by="kind")
    rows = [(kind, n) for n, kind in enumerate(partition_values)]
    assert_rows(table.save(build.frame(PAIR_SCHEMA, rows)), rows)
    assert table.partitions() == sorted(partition_values)


def test_replace_partitions_preserves_other_partitions(build, output):
    table = output.table("t", partition_by="kind")
    table.save(build.frame(PAIR_SCHEMA, [("a", 1), ("b", 2), ("c", 3)]))
    assert_rows(
        table.replace_partitions(build.frame(PAIR_SCHEMA, [("b", 20)]), ["b", "c"]),
        [("a", 1), ("b", 20)],
    )
    assert table.folders() == ["table_version=1/kind=a", "table_version=2/kind=b"]
    assert_rows(
        table.append(build.frame(PAIR_SCHEMA, [("a", 5)])),
        [("a", 1), ("a", 5), ("b", 20)],
    )


def test_only_versions_without_current_rows_are_superseded(build, output):
    table = output.table("t", partition_by="kind")
    assert table.superseded_versions() == []
    table.save(build.frame(PAIR_SCHEMA, [("a", 1), ("b", 1)]))
    for n in (2, 3):
        table.replace_partitions(build.frame(PAIR_SCHEMA, [("b", n)]), ["b"])
    assert table.superseded_versions() == [f"{table.path}/table_version=2"]
    assert_rows(table.read(["b", "absent"]), [("b", 3)])
    assert table.read([]).isEmpty()


@pytest.mark.parametrize("partition_by", [None, "kind"])
def test_empty_table_preserves_schema(build, output, partition_by):
    output.table("t", partition_by).save(build.frame(PAIR_SCHEMA, []))
    assert (output.read("t").dtypes, output.read("t").count()) == (
        [("kind", "string"), ("n", "int")],
        0,
    )


def test_save_preserves_sort_order_within_partitions(spark, output, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3000).select(
        (F.col("id") % 2).cast("string").alias("kind"), F.hash("id").alias("n")
    )
    table = output.table("t", partition_by="kind")
    table.save(df.orderBy("kind", "n"))
    for partition_dir in table.folders():
        files = sorted(Path(table.path, partition_dir).glob("*.parquet"))
        stored_values = [
            n for file in files for n in pq.ParquetFile(file).read()["n"].to_pylist()
        ]
        assert len(files) > 1 and stored_values == sorted(stored_values)


def test_work_folders_are_unique_paths_under_checkpoint_dir(spark):
    path = work_folder(spark, "x")
    assert path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert path != work_folder(spark, "x")


def test_work_folder_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_folder(SimpleNamespace(sparkContext=mock_context, conf={}), "x")


def test_scratch_folder_is_deleted_on_exit(spark):
    with scratch_folder(spark, "x") as path:
        Folder(spark, path).write_text("note", "text")
        assert Folder(spark, path).read_text("note") == "text"
    assert not Folder(spark, path).has("note")


def test_run_concurrently_runs_remaining_actions_after_failure(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(True), at_once=1
        )
    assert completed == [True]


def test_csv_export_round_trips(spark, build, tmp_path):
    texts = [
        'a, "b"',
        "  outer  ",
        "Łyfe ≥ é",
        "two\nlines",
        "cr\r\nlf",
        "back\\slash\\",
        "#hash",
        '"',
        "",
        None,
    ]
    numbers = [0.1 + 0.2, 1e-320, 1e22, math.inf, -math.inf, 0.0, -1.5, 2.0, 3.0, None]
    rows = [(n, *fields) for n, fields in enumerate(zip(texts, numbers))]
    export = CsvExport(spark, str(tmp_path))
    export.save(build.frame("n INT, text STRING, x DOUBLE", rows))
    assert sorted(map(tuple, export.read().collect())) == rows


def test_csv_export_overwrites_previous_export_and_writes_header_per_file(
    spark, tmp_path
):
    export = CsvExport(spark, str(tmp_path))
    export.save(spark.range(100, 200))
    export.save(spark.range(0, 6, numPartitions=3))
    files = sorted(Path(export.folder()).glob("*.csv"))
    contents = [list(csv.reader(file.read_text().splitlines())) for file in files]
    assert contents == [
        [["id"], ["0"], ["1"]],
        [["id"], ["2"], ["3"]],
        [["id"], ["4"], ["5"]],
    ]
