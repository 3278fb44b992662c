import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sectorstats.llm.hard_negatives import (
    MiningConfig,
    PackedVectors,
    hard_negatives,
    mine_hard_negatives,
)
from tests.compare import assert_rows, data_dir
from tests.llm.corpus import frame, sample_rows

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "label": pa.int32(), "embedding": pa.list_(pa.float64())}
)


def brute_force(rows, anchor_interval, config=MiningConfig()):
    quantized = {}
    valid_rows = (
        row
        for row in rows
        if None not in row and all(x is not None and math.isfinite(x) for x in row[2])
    )
    for vec_id, label, vector in sorted(valid_rows):
        quantized.setdefault(
            vec_id, (label, [math.floor(config.scale * x) for x in vector])
        )
    for anchor in (vec_id for vec_id in quantized if vec_id % anchor_interval == 0):
        anchor_label, query = quantized[anchor]
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, (_, vector) in quantized.items()
        }
        ranked_ids = [
            vec_id
            for _, vec_id in sorted(
                (-score, vec_id)
                for vec_id, score in scores.items()
                if abs(score) < 2**63
            )
        ]
        for positive in [
            vec_id
            for vec_id in ranked_ids
            if quantized[vec_id][0] == anchor_label and vec_id != anchor
        ][: config.positives]:
            low, high = (
                config.min_percent * scores[positive],
                config.max_percent * scores[positive],
            )
            negatives = [
                vec_id
                for vec_id in ranked_ids
                if quantized[vec_id][0] != anchor_label
                and low <= 100 * scores[vec_id] <= high
            ]
            for rank, negative in enumerate(negatives[: config.negatives], 1):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


@settings(max_examples=200, deadline=None, database=None)
@given(st.data(), st.integers(0, 70), st.integers(0, 5))
def test_packed_dot_products_are_exact_for_any_component_magnitude(
    data, bits, n_components
):
    component = st.one_of(
        st.sampled_from([-(2**bits), 2**bits]), st.integers(-(2**bits), 2**bits)
    )
    vector = st.lists(component, min_size=n_components, max_size=n_components)
    anchor, *vectors = data.draw(st.lists(vector, min_size=2, max_size=40))
    packed = PackedVectors(np.array(vectors, object), sum(map(abs, anchor)))
    assert packed.scores(np.array(anchor, object)).tolist() == [
        math.sumprod(anchor, vector) for vector in vectors
    ]


def test_packs_three_unit_vectors_per_machine_word():
    packed = PackedVectors(np.full((10, 64), 256), reach=64 * 32)
    assert (packed.n_fields, packed.field_bits) == (3, 21)


def test_handles_edge_case_rows_and_score_range_boundaries(spark):
    def make_vector(score):
        return [score / 256, 0.0]

    rows = [
        (0, 1, make_vector(1)),
        (1, 1, make_vector(100)),
        (2, 1, make_vector(0)),
        (3, 1, make_vector(-50)),
        *(
            (11 + n, 2, make_vector(score))
            for n, score in enumerate([29, 30, 90, 91, 0, -20])
        ),
        (12, 2, make_vector(30)),
        (13, 3, make_vector(60)),
        (21, 2, []),
        (22, 2, [50 / 256]),
        (23, 2, [50 / 256, 1.0, 1e30]),
        (24, 1, [1e30]),
        (None, 2, make_vector(50)),
        (30, None, make_vector(50)),
        (40, 2, None),
        (50, 2, [0.2, None]),
        (60, 2, [0.2, math.nan]),
        (70, 2, [0.2, -math.inf]),
        (-10, 7, make_vector(45)),
    ]
    expected = list(brute_force(rows, 10))
    assert [negative for _, positive, _, negative, *_ in expected if positive == 1] == [
        13,
        22,
        23,
        -10,
        12,
    ]
    assert_rows(
        mine_hard_negatives(
            frame(spark, rows, EMBEDDING_SCHEMA), F.col("vec_id") % 10 == 0
        ),
        expected,
    )


@pytest.mark.parametrize("block_rows", [3, 40, 1000])
def test_block_size_does_not_affect_results_with_tied_scores(spark, block_rows):
    rng = random.Random(4)
    vectors = [[rng.randint(-2, 3) / 256 for _ in range(3)] for _ in range(60)] + [
        [2 / 256] * 3
    ] * 30
    rows = [
        (vec_id, rng.choice([0, 0, 1, 2]), vector)
        for vec_id, vector in enumerate(vectors)
    ]
    config = MiningConfig(positives=3, negatives=4, block_rows=block_rows)
    result_df = mine_hard_negatives(
        frame(spark, rows, EMBEDDING_SCHEMA), F.col("vec_id") % 9 == 0, config
    )
    assert_rows(result_df, brute_force(rows, 9, config))


def test_empty_input_returns_no_rows(spark):
    assert mine_hard_negatives(
        frame(spark, [], EMBEDDING_SCHEMA), F.lit(True)
    ).isEmpty()


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        MiningConfig(min_percent=91)


def test_job_matches_brute_force(spark, tmp_path):
    expected = list(
        brute_force(sample_rows("embeddings", "vec_id", "label", "embedding"), 100)
    )
    assert len(expected) == 250
    assert_rows(hard_negatives(spark, data_dir("sf0.01"), str(tmp_path)), expected)
