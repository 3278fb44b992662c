import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from sectorstats.llm import mixing
from sectorstats.llm.mixing import (
    MixConfig,
    allocate_capped_shares,
    mix_documents,
    apportion_sainte_lague,
    select_blocks,
    compute_shard_quotas,
)
from tests.compare import data_dir
from tests.llm.corpus import (
    frame,
    check_and_strip_extra_columns,
    get_executed_plan,
    generate_text,
    sample_rows,
    split_words,
)

ROWS = [
    *((n, generate_text(n, 20 + n % 50), "b") for n in range(100)),
    *((n, generate_text(n, 30), "a") for n in range(100, 110)),
    *((n, generate_text(n, 90), None) for n in range(110, 170)),
    (170, generate_text(170, 5000), "B"),
    (171, None, "a"),
    (172, "", "empty"),
    (5, generate_text(5, 25), "b"),
    (None, generate_text(173), "a"),
]
SMALL_SHARDS = MixConfig(block_words=8, blocks_per_shard=100, cut_documents=True)


def reference_apportionment(votes, n_seats):
    seats, winners = [0] * len(votes), []
    for _ in range(n_seats):
        winners.append(
            max(range(len(votes)), key=lambda n: Fraction(votes[n], 2 * seats[n] + 1))
        )
        seats[winners[-1]] += 1
    return winners


def reference_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_budget = 1.5 * sizes.total() - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in targets
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return sizes, targets | capped
        capped |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


def assert_meets_targets(selection, rows, block_words):
    sizes, targets = reference_targets(rows)
    assert Counter((row.doc_id, row.size) for row in selection) == Counter(
        (n, len(split_words(t))) for n, t, _ in rows
    )
    sampled_words = Counter()
    for row in selection:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 2 * block_words
        for source, target in targets.items()
    )


def test_apportionment_matches_sequential_reference():
    rng = random.Random(0)
    for _ in range(200):
        votes, n_seats = [1, *rng.choices(range(12), k=rng.randint(0, 6))], rng.randint(
            0, 60
        )
        expected_seats = Counter(reference_apportionment(votes, n_seats))
        assert apportion_sainte_lague(votes, n_seats) == [
            expected_seats[index] for index in range(len(votes))
        ]


def test_redistributes_excess_over_cap():
    assert allocate_capped_shares(90, [3, 1, 2], [10, 100, 40]) == [10, 40, 40]
    assert allocate_capped_shares(90, [1, 0], [10, 100]) == [10, 0]


def test_shard_quotas_match_reference_apportionment(spark):
    quotas = compute_shard_quotas(spark, [53, 24, 23, 1], 95, 10).collect()
    expected = Counter(
        (seat // 10, winner)
        for seat, winner in enumerate(reference_apportionment([53, 24, 23, 1], 95))
    )
    assert {
        (row.shard, row.source_no): row.last_block - row.first_block + 1
        for row in quotas
    } == expected


def test_edge_case_rows_meet_targets_regardless_of_partitioning(spark):
    def collect_selection(docs_df, config=SMALL_SHARDS):
        return Counter(
            select_blocks(docs_df, (3, 1, 2), config).drop("draws").collect()
        )

    docs_df = frame(spark, ROWS)
    selection = collect_selection(docs_df)
    assert_meets_targets(list(selection.elements()), ROWS, 8)
    assert (
        collect_selection(docs_df.repartition(3))
        == selection
        != collect_selection(docs_df, replace(SMALL_SHARDS, seed=1))
    )


def test_mixed_word_counts_match_selection(spark):
    docs_df = frame(spark, ROWS)
    expected = [
        (row.doc_id, *draw)
        for row in select_blocks(docs_df, (3, 1, 2), SMALL_SHARDS).collect()
        for draw in row.draws
    ]
    mixed_rows = mix_documents(docs_df, (3, 1, 2), SMALL_SHARDS).collect()
    actual = [
        (row.document.doc_id, row.epoch, row.shard, len(split_words(row.document.text)))
        for row in mixed_rows
    ]
    assert Counter(actual) == Counter(expected)


def test_samples_whole_documents_by_named_source_weights(spark):
    rows = [(n, generate_text(n, 16), "abc"[n % 3]) for n in range(30)]
    mixed_rows = check_and_strip_extra_columns(
        mix_documents(frame(spark, rows), {"a": 3, "b": 1}, MixConfig(0.8)).select(
            "document.*"
        ),
        3,
    )
    assert set(mixed_rows) <= set(rows) and max(Counter(mixed_rows).values()) == 2
    assert Counter(source for _, _, source in mixed_rows) == {"a": 18, "b": 6}


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_empty_input_returns_no_rows(spark, rows):
    assert mix_documents(frame(spark, rows), (1,)).isEmpty()


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="more than 2 sources"):
        select_blocks(frame(spark, ROWS), (1,))


def test_job_meets_source_targets(spark):
    selection = mixing.source_mixing(spark, data_dir("sf0.01")).collect()
    assert_meets_targets(
        selection,
        sample_rows("documents", "doc_id", "text", "source"),
        MixConfig.block_words,
    )


def test_spreads_hot_key_duplicates_across_tasks(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    doc_id = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id"))
    docs_df = spark.range(8000).select(
        doc_id.alias("doc_id"),
        F.lit("a b c d").alias("text"),
        F.lit("s").alias("source"),
    )
    mixed_rows = (
        mix_documents(docs_df, [1])
        .select("document.doc_id", "epoch", F.spark_partition_id().alias("task"))
        .collect()
    )
    assert Counter(row.epoch for row in mixed_rows) == {0: 8000, 1: 4000}
    assert 1400 < sum(row.doc_id == -1 and row.epoch == 1 for row in mixed_rows) < 2600
    assert max(Counter(row.task for row in mixed_rows).values()) < len(mixed_rows) / 3


def test_shuffles_text_once_without_hot_keys(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    # One exchange shuffles the text; the other shuffles the sampled draws.
    assert get_executed_plan(mix_documents(docs_df, [1])).count("Exchange") == 2
