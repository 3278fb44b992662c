import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sectorstats.llm.exact_dedup import (
    DUPLICATE_GROUPS_SQL,
    drop_exact_duplicates,
    exact_dedup,
    find_exact_duplicates,
)
from tests.compare import assert_matches_sql, assert_rows, data_dir
from tests.llm.corpus import frame, check_and_strip_extra_columns, get_executed_plan

LONG_TEXT = "word " * 400_000
ROWS = [
    (5, "a b"),
    (3, "a \t\n\x0b\x0c\r b"),
    (4, " a b"),
    (6, "A b"),
    (7, "a\N{NO-BREAK SPACE}b"),
    (9, None),
    (8, ""),
    (10, "\n"),
    (11, "twice"),
    (11, "twice"),
    (11, "same id, other text"),
    (None, "a b"),
    (None, "no id"),
    (12, LONG_TEXT + "x"),
    (13, LONG_TEXT + "y"),
    (14, LONG_TEXT + "x"),
]

PARAMETRIZE_HASHES = pytest.mark.parametrize(
    "content_hash",
    [F.md5, lambda content: F.length(content) % 2],
    ids=["md5", "colliding hash"],
)


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for content, ids in groups.items():
        keep_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        for doc_id in ids:
            yield doc_id, keep_id, len(ids), doc_id == keep_id, hashlib.sha256(
                content.encode()
            ).hexdigest()


@PARAMETRIZE_HASHES
def test_groups_by_content_regardless_of_hash_collisions(spark, content_hash):
    assert_rows(
        find_exact_duplicates(frame(spark, ROWS), content_hash=content_hash),
        brute_force(ROWS),
    )


@PARAMETRIZE_HASHES
def test_keeps_one_unmodified_row_per_group(spark, content_hash):
    deduplicated_rows = check_and_strip_extra_columns(
        drop_exact_duplicates(frame(spark, ROWS), content_hash=content_hash)
    )
    assert Counter(deduplicated_rows) == Counter(
        set(ROWS) - {(5, "a b"), (None, "a b"), (9, None), (14, LONG_TEXT + "x")}
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(frame(spark, [])).isEmpty()
        and drop_exact_duplicates(frame(spark, [])).isEmpty()
    )


def test_deduplicates_map_side_before_shuffle(spark):
    docs_df = spark.range(0, 3000, numPartitions=4).select(
        F.col("id").alias("doc_id"), (F.col("id") % 2).cast("string")
    )
    deduplicated_df = drop_exact_duplicates(docs_df.toDF("doc_id", "text"))
    assert re.search(
        "Exchange.*WindowGroupLimit[^\n]*Partial",
        get_executed_plan(deduplicated_df),
        re.DOTALL,
    )
    assert_rows(deduplicated_df, [(0, "0"), (1, "1")])


def test_job_matches_reference_sql(spark, tmp_path):
    assert_matches_sql(
        exact_dedup(spark, data_dir("sf0.01"), str(tmp_path)),
        DUPLICATE_GROUPS_SQL,
        data_dir("sf0.01"),
    )
