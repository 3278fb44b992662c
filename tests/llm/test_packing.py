import math
import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sectorstats.llm import packing
from sectorstats.llm.packing import (
    CachedTokenizer,
    OpenBins,
    PackingConfig,
    assemble_sequences,
    pack_documents,
)
from tests.compare import data_dir
from tests.llm.corpus import frame, generate_text, sample_rows


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{packing.TOKENIZER_FILE}"
    )


@pytest.fixture(scope="module")
def forgetful_cache(tokenizer):
    return CachedTokenizer(tokenizer.to_str(), cache_bytes=500)


def expected_pieces(rows, tokenizer, capacity):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, zlib.crc32(
                struct.pack(f"<{end - start}I", *ids[start:end])
            )


def count_gapless_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_open_bins_matches_list_based_best_fit(limit):
    rng, bins, free_spaces = random.Random(limit), OpenBins(100, limit), []
    for length in rng.choices(range(1, 101), k=2000):
        best_fit = min((space for space in free_spaces if space >= length), default=100)
        assert bins.place(length)[1] == 100 - best_fit
        if best_fit < 100:
            free_spaces.remove(best_fit)
        free_spaces = sorted(filter(None, [*free_spaces, best_fit - length]))[-limit:]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text(" \n\t'stabé1.😀\x00\x85\xa0\u2003\u3000") | st.text(), min_size=1)
)
def test_cached_tokenizer_matches_uncached_tokenizer(tokenizer, forgetful_cache, texts):
    ids, offsets = forgetful_cache.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_splits_and_packs_edge_case_rows(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (3, "a" + " a" * 62),
        (4, "a" + " a" * 63),
        (5, generate_text(1, 30_000)),
        (None, "no id"),
    ]
    rows += [(6, "twice <|endoftext|> "), (6, "twice <|endoftext|> ")]
    pieces = pack_documents(
        frame(spark, rows), packing=PackingConfig(64, open_sequences=2)
    ).collect()
    assert Counter(piece[:5] for piece in pieces) == Counter(
        expected_pieces(rows, tokenizer, 64)
    )
    count_gapless_sequences(pieces, 64)


def test_sequences_decode_to_original_documents(spark, tokenizer):
    texts = {doc_id: generate_text(doc_id, 5 + doc_id) for doc_id in range(20)}
    pieces_df = pack_documents(
        frame(spark, list(texts.items())).coalesce(1), packing=PackingConfig(256)
    )
    decoded = {}
    for sequence in assemble_sequences(pieces_df).collect():
        ids = struct.unpack(f"<{len(sequence.token_ids) // 4}I", sequence.token_ids)
        for doc_id, start, end in zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], len(ids)]
        ):
            decoded[doc_id] = tokenizer.decode(ids[start : end - 1])
    assert decoded == texts


def test_large_batch_is_tokenized_in_chunks(tokenizer, monkeypatch):
    rows = [(doc_id, generate_text(doc_id % 7, 2000)) for doc_id in range(300)]
    batch = pa.record_batch([*zip(*rows), [0] * len(rows)], ["doc_id", "text", "task"])
    cached_tokenizer = CachedTokenizer(tokenizer.to_str())
    chunk_sizes = []
    original_encode = cached_tokenizer.encode
    monkeypatch.setattr(
        cached_tokenizer,
        "encode",
        lambda texts: chunk_sizes.append(texts.nbytes) or original_encode(texts),
    )
    pieces = pa.Table.from_batches(
        packing._pack_partition([batch], cached_tokenizer, PackingConfig())
    ).to_pylist()
    assert max(chunk_sizes) <= 2**20 < sum(chunk_sizes)
    actual = [
        (p["doc_id"], p["piece"], p["start"], p["length"], zlib.crc32(p["token_ids"]))
        for p in pieces
    ]
    assert actual == list(expected_pieces(rows, tokenizer, 2048))


@pytest.mark.parametrize(("chosen", "most"), [(None, 4 * 2**20), ("1m", 2**20)])
def test_limits_arrow_batch_size(spark, settings, chosen, most):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    settings({conf_key: chosen or "64m"})
    if chosen is None:
        spark.conf.unset(conf_key)
    docs_df = spark.range(1200, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('some word ', 1000) AS text"
    )
    pack_documents(docs_df)
    batch_sizes = docs_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [b.nbytes]}) for b in batches), "n long"
    ).collect()
    assert 0.9 * most < max(size.n for size in batch_sizes) < 1.1 * most


def test_empty_input_returns_empty_output(spark):
    assert pack_documents(frame(spark, [])).isEmpty()


def test_job_packing_overhead_is_within_one_percent(spark, tokenizer):
    pieces = packing.best_fit_packing(spark, data_dir("sf0.01")).collect()
    expected = expected_pieces(
        sample_rows("documents", "doc_id", "text"), tokenizer, 2048
    )
    assert Counter(piece[:5] for piece in pieces) == Counter(expected)
    assert count_gapless_sequences(pieces, 2048) <= 1.01 * math.ceil(
        sum(piece.length for piece in pieces) / 2048
    )
