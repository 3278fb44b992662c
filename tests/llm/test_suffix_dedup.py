import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sectorstats.llm import suffix_dedup as module
from sectorstats.llm.suffix_dedup import (
    SubstringDedupConfig,
    remove_duplicate_substrings,
    suffix_array_dedup,
    build_suffix_arrays,
)
from tests.compare import assert_rows, data_dir
from tests.llm.corpus import frame, generate_text, sample_rows


def brute_force(rows, window):
    """Compute the expected deduplication result. Rows must be ordered from earliest to latest."""
    seen, results = set(), {}
    for doc_id, text in dict.fromkeys(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results[doc_id, text] = (
            doc_id,
            len(data),
            spans,
            bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        )
    return [results[row] for row in rows]


def assert_matches_brute_force(spark, rows, config):
    actual = remove_duplicate_substrings(
        frame(spark, rows[::-1]).repartition(3), config
    ).collect()
    actual = [
        (doc_id, n_bytes, list(map(tuple, spans)), bytes(deduped))
        for doc_id, n_bytes, spans, deduped in actual
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force(rows, config.window), key=repr
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 97, 255]), max_size=40).map(bytes),
        min_size=1,
        max_size=5,
    )
)
def test_suffix_arrays_equal_sorted_suffixes(texts):
    offsets = np.cumsum([0, *map(len, texts)])
    expected = [
        offset + start
        for text, offset in zip(texts, offsets)
        for _, start in sorted((text[start:], start) for start in range(len(text)))
    ]
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )


def test_groups_are_lyndon_prefixes_in_descending_order():
    text = b"\0abaababbabaabaabbbabcabcab\0"

    def lyndon_prefix(start):
        return text[
            start : next(
                end for end in range(start + 1, len(text)) if text[end:] < text[start:]
            )
        ]

    symbols = np.array([0, *(257 + byte for byte in text[1:])])
    steps = module._lyndon_groups(symbols, np.array([0, len(text) - 1]))
    groups = [{lyndon_prefix(member) for member in members} for members, *_ in steps]
    assert groups == [
        {prefix}
        for prefix in sorted(
            set(map(lyndon_prefix, range(1, len(text) - 1))), reverse=True
        )
    ]


def test_handles_edge_case_rows_and_window_boundaries(spark):
    first_text = generate_text(1)
    long_text = generate_text(2, 30_000)
    rows = [
        (-1, first_text),
        (1, f"<{first_text[:99]}> <{first_text[200:300]}>"),
        (2, first_text[300:400] + first_text[:100]),
        (3, None),
        (4, ""),
        (5, generate_text(3)[:60]),
        (6, generate_text(3)[60:120]),
        (7, generate_text(3)[:120]),
        (8, "é" * 51 + "è"),
        (9, "a" * 101),
        (10, "ab" * 100_000),
        (11, long_text + long_text[65_500:65_700]),
        (12, long_text[1000:]),
        (13, generate_text(4) + first_text),
        (13, generate_text(4) + first_text),
        (None, generate_text(4)),
    ]
    assert [spans for _, _, spans, _ in brute_force(rows, 100)[1:3]] == [
        [(103, 203)],
        [(0, 200)],
    ]
    assert_matches_brute_force(spark, rows, SubstringDedupConfig())


@pytest.mark.parametrize(
    "repeats",
    [
        SubstringDedupConfig(12, 3, 2),
        SubstringDedupConfig(12, 9, 6),
        SubstringDedupConfig(12, 12, 3),
    ],
    ids=str,
)
def test_small_alphabet_texts_match_brute_force(spark, repeats):
    rng = random.Random(5)
    rows = [
        (doc_id, "".join(rng.choices("ab\0", [6, 3, 1], k=rng.randrange(120))))
        for doc_id in range(150)
    ]
    assert_matches_brute_force(spark, rows, repeats)


def test_finds_all_matches_with_heavy_duplication_and_boilerplate(spark):
    line = generate_text(1, 10)
    passage = generate_text(2, 40)
    rows = [
        (
            n,
            [
                passage,
                f"{generate_text(n, 8)} {line} {generate_text(n % 4, 8)}",
                f"{n}{passage[n % 50 :]}",
            ][n % 3],
        )
        for n in range(600)
    ]
    assert_matches_brute_force(spark, rows, SubstringDedupConfig())


def test_oversized_anchor_groups_are_not_assigned_to_suffix_arrays(spark):
    text = F.concat(
        F.sha2(F.col("id").cast("string"), 256),
        F.lit(generate_text(1, 12)),
        F.md5(F.col("id").cast("string")),
    )
    location_columns = {
        name: F.col("id") for name in ("doc_id", "text_hash", "start", "holder")
    }
    texts_df = spark.range(0, 300, numPartitions=60).withColumns(
        {**location_columns, "bytes": text.cast("binary")}
    )
    anchors_df = module._find_repeated_anchors(texts_df, SubstringDedupConfig()).select(
        F.inline("recurring")
    )
    groups_df = anchors_df.groupBy("anchor").agg(
        F.count("*").alias("size"), F.count_distinct("home").alias("n_homes")
    )
    assert groups_df.where(F.col("size") > 100).count() > 0
    assert all(
        row.n_homes == (row.size <= SubstringDedupConfig().max_crowd)
        for row in groups_df.collect()
    )


def test_keeps_one_copy_of_substring_across_rows_with_same_id(spark):
    lengths_df = remove_duplicate_substrings(
        frame(spark, [(1, f"a{generate_text(1)}"), (1, f"b{generate_text(1)}")])
    ).select(F.length("kept"))
    assert_rows(lengths_df, [(1,), (len(generate_text(1)) + 1,)])


def test_empty_input_returns_empty_output(spark):
    assert remove_duplicate_substrings(frame(spark, [])).isEmpty()


def test_config_rejects_gram_longer_than_window():
    with pytest.raises(ValueError):
        SubstringDedupConfig(window=10, gram=11)


def test_job_matches_brute_force(spark, tmp_path):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped in brute_force(
            sorted(sample_rows("documents", "doc_id", "text")), 100
        )
    ]
    assert_rows(suffix_array_dedup(spark, data_dir("sf0.01"), str(tmp_path)), expected)
