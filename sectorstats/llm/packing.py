"""Pack documents into training sequences with bounded-space online best-fit bin packing.

Each task tokenizes its partition, splits long documents into pieces, and assigns each piece to the open sequence
with the tightest fit. The number of open sequences is capped: a bitset indexed by free space finds the best fit,
and the fullest sequence is closed when a new one exceeds the cap. No shuffle is needed.
"""

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sectorstats.llm.batches import SMALL_BATCH_CONF, split_batches
from sectorstats.session import set_defaults
from sectorstats.storage import ensure_checkpoint_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")

# A sequence ID holds the partition ID in its high bits and a per-partition counter in this many low bits.
_COUNT_BITS = 36

# Bytes of text whose pieces are packed together, longest first.
_TEXT_BYTES_PER_BATCH = 4 * 2**20

# Tokenize in smaller chunks, because the word and token arrays take about 20 times as many bytes as the text.
_TEXT_BYTES_PER_ENCODING = 2**20

_WORDS_PER_RUN = 128
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())

# Lookup table for the UTF-8 lead bytes of whitespace characters, plus the control characters.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. ``open_sequences`` bounds task memory; higher values leave less unused space."""

    sequence_length: int = 2048
    open_sequences: int = 1024
    end_id: int = 0

    def __post_init__(self):
        if min(self.sequence_length, self.open_sequences) < 1:
            raise ValueError("sequence_length and open_sequences must be positive")


# Tokenization


def _splits_before_words(config: dict) -> bool:
    """Check that the tokenizer preserves a text's bytes and always starts a new token at the space before a word."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added = config["added_tokens"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(
            re.fullmatch("[!-~]+", token["content"])
            and not token["lstrip"] | token["rstrip"]
            for token in added
        )
    )


def _find_offsets_and_word_starts(
    texts: pa.LargeStringArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets of the texts, and a per-byte mask of the spaces that precede a word."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    text_bytes = np.frombuffer(data_buffer, np.uint8)[: offsets[-1]]
    space_offsets = np.flatnonzero(text_bytes[offsets[0] : -1] == ord(" ")) + offsets[0]
    is_word_start = np.zeros(len(text_bytes) + 1, bool)
    is_word_start[
        space_offsets[~_IS_WHITESPACE_LEAD_BYTE[text_bytes[space_offsets + 1]]]
    ] = True
    is_word_start[offsets - 1] = False
    return offsets, is_word_start


def _split_at_offsets(
    texts: pa.LargeStringArray, offsets: np.ndarray
) -> pa.LargeStringArray:
    """Return a zero-copy view of the same bytes, split into strings at ``offsets``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), texts.buffers()[2]
    )


class CachedTokenizer:
    """Produces the same IDs as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A byte-level tokenizer never merges across words, so token IDs are cached per word, for up to ``cache_bytes``
    of words. Any other tokenizer bypasses the cache and encodes the full texts.
    """

    def __init__(self, tokenizer_json: str, cache_bytes: int = 4 * 2**20):
        # Disable tokenizer parallelism, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_before_words(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._cache_bytes = cache_bytes
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def _tokenize(self, texts: pa.LargeStringArray) -> pa.LargeListArray:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array([encoding.ids for (encoding,) in encodings], _TOKEN_IDS_TYPE)

    def _tokenize_words(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        """Tokenize words in runs to avoid a slow call per word, then use token lengths to split the IDs by word."""
        offsets, is_word_start = _find_offsets_and_word_starts(words)
        is_run_start = ~is_word_start[offsets] | (
            np.arange(len(offsets)) % _WORDS_PER_RUN == 0
        )
        ids = self._tokenize(_split_at_offsets(words, offsets[is_run_start])).values
        token_offsets = np.cumsum(
            np.concatenate([offsets[:1], self._token_bytes[ids.to_numpy()]])
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_offsets, offsets), ids
        )

    def _look_up(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        """Return each word's token IDs. The cache never evicts, as the first words seen include the frequent ones."""
        n_cached = len(self._words)
        encoded = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        ids = pa.concat_arrays(
            [self._ids, self._tokenize_words(encoded.dictionary[n_cached:])]
        )
        if encoded.dictionary.nbytes <= self._cache_bytes:
            self._words, self._ids = encoded.dictionary, ids
        return ids.take(encoded.indices[n_cached:])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of non-null texts, and the ``len(texts) + 1`` offsets that delimit them."""
        # Copy the input: if it is a slice, the arrays below would otherwise span all the bytes before it.
        texts = pa.concat_arrays([texts]).cast(pa.large_string())
        if not self._by_word:
            ids = self._tokenize(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        text_offsets, is_boundary = _find_offsets_and_word_starts(texts)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids = self._look_up(_split_at_offsets(texts, word_offsets))
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )


# Packing


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class OpenBins:
    """Best-fit bin packer with at most ``limit`` open bins. Bit f of the bitset is set if a bin has f free slots."""

    def __init__(self, capacity: int, limit: int):
        self._capacity = capacity
        self._limit = limit
        self._bitset = 0
        self._with_free: dict[int, list[int]] = defaultdict(list)
        self._n_open = 0
        self._n_started = 0

    def _put(self, bin_id: int, free_space: int) -> None:
        self._with_free[free_space].append(bin_id)
        self._bitset |= 1 << free_space
        self._n_open += 1

    def _take(self, free_space: int) -> int:
        bin_id = self._with_free[free_space].pop()
        if not self._with_free[free_space]:
            self._bitset ^= 1 << free_space
        self._n_open -= 1
        return bin_id

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to the best-fitting open bin and return the bin ID and offset.

        If none fits, open a new bin, and close the fullest one if that exceeds the limit.
        """
        if candidate_bits := self._bitset >> length:
            free_space = length + _lowest_set_bit(candidate_bits)
            bin_id = self._take(free_space)
        else:
            free_space = self._capacity
            bin_id = self._n_started
            self._n_started += 1
        if free_space > length:
            self._put(bin_id, free_space - length)
        if self._n_open > self._limit:
            self._take(_lowest_set_bit(self._bitset))
        return bin_id, self._capacity - free_space


def _split_into_pieces(
    doc_lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, ...]:
    """Return each piece's document index, piece index, start and length. Only a document's first piece can be short."""
    n_pieces = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_index = (
        np.arange(len(doc_index)) - (np.cumsum(n_pieces) - n_pieces)[doc_index]
    )
    end = doc_lengths[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * capacity
    start = np.maximum(end - capacity, 0)
    return doc_index, piece_index, start, end - start


def _tokenize_batch(
    batch: pa.RecordBatch, tokenizer: CachedTokenizer, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's concatenated token IDs, with ``end_id`` after each document, and each document's token count."""
    ids, doc_lengths = [], []
    for chunk in split_batches([batch], _TEXT_BYTES_PER_ENCODING):
        chunk_ids, offsets = tokenizer.encode(chunk["text"])
        ids.append(np.insert(chunk_ids, offsets[1:], end_id))
        doc_lengths.append(np.diff(offsets) + 1)
    return np.concatenate(ids).astype(TOKEN_ID_DTYPE, copy=False), np.concatenate(
        doc_lengths
    )


def _pack_partition(
    batches: Iterable[pa.RecordBatch],
    tokenizer: CachedTokenizer,
    packing: PackingConfig,
) -> Iterator[pa.RecordBatch]:
    bins = OpenBins(packing.sequence_length, packing.open_sequences)
    for batch in split_batches(batches, _TEXT_BYTES_PER_BATCH):
        ids, doc_lengths = _tokenize_batch(batch, tokenizer, packing.end_id)
        doc_index, piece_index, start, length = _split_into_pieces(
            doc_lengths, packing.sequence_length
        )

        # Pack each batch longest first (best-fit decreasing), so that the short pieces fill the remaining gaps.
        order = np.argsort(-length, kind="stable")
        placements = np.empty((len(length), 2), np.int64)
        placements[order] = [bins.place(size) for size in length[order].tolist()]

        byte_offsets = (
            np.concatenate([[0], np.cumsum(length)]) * TOKEN_ID_DTYPE.itemsize
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": start,
                "length": length,
                "token_ids": pa.Array.from_buffers(
                    pa.large_binary(), len(length), buffers
                ).cast(pa.binary()),
                "sequence_id": placements[:, 0]
                + (batch["task"][0].as_py() << _COUNT_BITS),
                "offset": placements[:, 1],
            }
        )
    pa.default_memory_pool().release_unused()


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    packing: PackingConfig = PackingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize the documents, split them into pieces, and assign each piece to a sequence and offset.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset`` and ``token_ids``
    (little-endian uint32, checksummed by ``ids_crc32``). Each document's token IDs are followed by ``end_id``.
    Only documents longer than a sequence are split; the first piece may be short and the rest are full length.
    ``tokenizer_path`` is a local ``tokenizers`` file, needed only on the driver. It defaults to ``TOKENIZER_FILE``
    in the directory set by the ``TOKENIZER_DIR`` environment variable.

    Each task packs its partition in a streaming pass, so there is no shuffle and no sequence spans two partitions.
    A retried task replaces all its sequences. Write or checkpoint the pieces before shuffling them, as
    ``assemble_sequences`` does, unless the input order is deterministic, as it is when reading from files.
    ``spark.sql.execution.arrow.maxBytesPerBatch`` is set to 4 MB unless the session already sets it. It is not
    restored afterwards, because Spark only reads it when the result is evaluated.

    A null or empty text produces only ``end_id``. Every row is packed, including duplicates and rows with a null ID.
    Pieces of equal length keep their input order. Invalid UTF-8 bytes become replacement characters. Other columns
    are ignored, and empty input gives empty output.
    """
    if tokenizer_path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    tokenizer_json = Path(
        tokenizer_path or f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    ).read_text(encoding="utf-8")
    set_defaults(docs.sparkSession, SMALL_BATCH_CONF)
    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        F.make_valid_utf8(F.coalesce(text_col, F.lit(""))).alias("text"),
        # In a plain projection of an in-memory table, Spark would evaluate the partition ID once for all tasks.
        F.explode(F.array(F.spark_partition_id())).alias("task"),
    )
    pieces = texts.mapInArrow(
        lambda batches: _pack_partition(
            batches, CachedTokenizer(tokenizer_json), packing
        ),
        f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, token_ids binary,"
        " sequence_id long, offset long",
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "token_ids",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``token_ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    ensure_checkpoint_dir(pieces.sparkSession)
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    sequences = (
        pieces.checkpoint().groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def best_fit_packing(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 2048-token sequences and return each piece's placement and token ID checksum.

    The table written to ``output_dir`` also includes the token IDs.
    """
    documents = spark.read.parquet(f"{input_dir}/documents.parquet")
    pieces = pack_documents(documents)
    if output_dir is not None:
        pieces.write.parquet(f"{output_dir}/packed_pieces")
        pieces = spark.read.parquet(f"{output_dir}/packed_pieces")
    return pieces.drop("token_ids")
