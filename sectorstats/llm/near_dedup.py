"""Near-duplicate detection with MinHash LSH.

1. Convert each text to a set of word shingles and a MinHash signature. Identical sets are deduplicated up front.
2. Split the signatures into LSH bands. Documents that share a bucket, and whose full signatures agree closely
   enough, are candidates. Instead of being enumerated as pairs, they are grouped under a common *anchor* ID.
3. Handle hot buckets, which come from boilerplate and large clusters of near-duplicates. Their documents (flagged
   ``crowded``) get anchors by prefix filtering on their rarest shingles, which loses no matches and needs no
   pairwise comparisons.
4. Verify the candidates of each anchor on the full shingle sets, in blocks of bounded size. If a large anchor group
   turns out to be mostly non-duplicates, such as pages from one template, its documents first go through another
   round of banding and signature verification, with signatures whose length grows with the group size.
5. Compute the connected components of the resulting edges with alternating large-star and small-star steps.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorstats.llm.batches import SMALL_BATCH_CONF, get_bytes_and_offsets
from sectorstats.session import default_settings
from sectorstats.skew import salt_hot_keys, split_by_bloom_filter, with_group_aggregates
from sectorstats.storage import checkpointed, materialized, scratch_scope

_SHINGLE_DTYPE = np.dtype("<u8")
_MINHASH_DTYPE = np.dtype("<u2")

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_WORD_BITS = np.uint64(32)

# Chunk sizes that bound task memory. A text's word arrays take about 20 times as many bytes as the text itself.
_TEXT_BYTES_PER_BATCH = 3 * 2**19
_SHINGLES_PER_HASH_CHUNK = 512
_SHINGLES_PER_MATMUL = 16_384

# Number of counters for shingle frequencies in hot-bucket documents. Bounds the data collected and broadcast.
_COUNT_TABLE_SIZE = 2**20

# Number of standard errors by which the agreement of two signatures may fall below the threshold.
_MARGIN_STANDARD_ERRORS = 6

# For re-banding: the false negative rate for a pair at the threshold, and the maximum number of hashes compared.
_HOT_BUCKET_MISS_RATE = 1e-6
_HOT_BUCKET_NUM_HASHES = 1024


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings for near-duplicate detection.

    Two documents match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``
    percent. A pair with similarity s shares no band with probability ``(1 - s**rows) ** bands``. By default that is
    3e-6 at 0.8, 7e-9 at 0.85 and 4e-13 at 0.9. The last three settings bound the work per task without losing
    matches: a bucket with more than ``max_bucket`` documents is hot, and a block holds on average at most
    ``block_docs`` documents and ``block_shingles`` shingles.
    """

    percent: int = 80
    words: int = 5
    bands: int = 32
    rows: int = 5
    seed: int = 0
    max_bucket: int = 32
    block_docs: int = 128
    block_shingles: int = 500_000

    def __post_init__(self):
        sizes = (
            self.words,
            self.bands,
            self.rows,
            self.max_bucket,
            self.block_docs,
            self.block_shingles,
        )
        if not 0 < self.percent <= 100 or min(sizes) < 1:
            raise ValueError(
                "percent must lie in 1..100, and all sizes must be positive"
            )

    @property
    def n_hashes(self) -> int:
        return self.bands * self.rows

    def min_agreement(self, n_hashes: int) -> int:
        """Return how many of ``n_hashes`` MinHash values must be equal for a pair to be worth verifying."""
        ratio = self.percent / 100
        return math.floor(
            n_hashes * ratio
            - _MARGIN_STANDARD_ERRORS * math.sqrt(n_hashes * ratio * (1 - ratio))
        )

    def for_crowd(self, n_docs: int) -> "MinHash":
        """Return settings with longer bands for re-banding a group of ``n_docs`` documents.

        The bands are long enough that, at a pairwise similarity of 0.5, each document shares its bucket with about
        one other. The number of bands needed grows as ``n_docs ** 0.23`` at 85 percent, and ``n_docs ** 0.32`` at 80.
        """
        rows = max(n_docs.bit_length(), self.rows)
        bands = math.ceil(
            -math.log(_HOT_BUCKET_MISS_RATE) / (self.percent / 100) ** rows
        )
        return replace(self, rows=rows, bands=bands, seed=self.seed + 1)


# Step 1: shingles and signatures


def _hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each n-gram of ``ngram_size`` consecutive words."""
    hashes = np.zeros(max(len(word_hashes) - ngram_size + 1, 0), _SHINGLE_DTYPE)
    for offset in range(ngram_size):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> _HALF_WORD_BITS
    return hashes


def _compute_shingle_sets(texts: pa.Array, ngram_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing.

    A text with fewer than ``ngram_size`` words is a single shingle; a text without words has none.
    """
    if texts.nbytes > _TEXT_BYTES_PER_BATCH and len(texts) > 1:
        yield from _compute_shingle_sets(texts[: len(texts) // 2], ngram_size)
        yield from _compute_shingle_sets(texts[len(texts) // 2 :], ngram_size)
        return
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(trimmed)
    encoded = pc.dictionary_encode(words.values)
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), _SHINGLE_DTYPE
    )[encoded.indices.to_numpy()]
    ngram_hashes = _hash_ngrams(word_hashes, ngram_size)
    offsets = words.offsets.to_pylist()
    for start, end, n_bytes in zip(
        offsets, offsets[1:], pc.binary_length(trimmed).to_pylist()
    ):
        if not n_bytes:
            yield ngram_hashes[:0]
        elif end - start < ngram_size:
            yield _hash_ngrams(word_hashes[start:end], end - start)
        else:
            sorted_hashes = np.sort(ngram_hashes[start : end - ngram_size + 1])
            yield sorted_hashes[
                np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
            ]


def _make_signature_fn(minhash: MinHash) -> Callable[[np.ndarray], bytes]:
    """Return a function that computes the MinHash signature of a shingle set.

    The hash functions are multiply-add-shift, which is strongly universal for 32-bit keys (Dietzfelbinger, 1996).
    A signature keeps the low 16 bits of each function's minimum.
    """
    coefficients = [
        xxhash.xxh3_64_intdigest(str(i).encode(), minhash.seed)
        for i in range(2 * minhash.n_hashes)
    ]
    multipliers, increments = np.array(coefficients, _SHINGLE_DTYPE).reshape(
        2, minhash.n_hashes, 1
    )

    def compute_signature(shingles: np.ndarray) -> bytes:
        keys = shingles >> _HALF_WORD_BITS
        min_hashes = np.full(
            minhash.n_hashes, np.iinfo(_SHINGLE_DTYPE).max, _SHINGLE_DTYPE
        )
        for start in range(0, len(keys), _SHINGLES_PER_HASH_CHUNK):
            hashes = multipliers * keys[start : start + _SHINGLES_PER_HASH_CHUNK]
            hashes += increments
            np.minimum(min_hashes, hashes.min(axis=1), out=min_hashes)
        return (min_hashes >> _HALF_WORD_BITS).astype(_MINHASH_DTYPE).tobytes()

    return compute_signature


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each text's ``doc_id``, ``n_shingles``, 128-bit shingle set ``digest`` and MinHash ``signature``."""
    signature_fn = _make_signature_fn(minhash)

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = _compute_shingle_sets(batch["text"], minhash.words)
            columns = zip(
                *(
                    (len(s), xxhash.xxh3_128_digest(s), signature_fn(s))
                    for s in shingle_sets
                )
            )
            yield pa.record_batch(
                [batch["doc_id"], *columns],
                ["doc_id", "n_shingles", "digest", "signature"],
            )
        pa.default_memory_pool().release_unused()

    return texts.mapInArrow(
        sketch_batches, "doc_id long, n_shingles long, digest binary, signature binary"
    )


def _recompute_shingle_sets(
    texts: DataFrame, doc_ids: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return each requested ``doc_id`` with its ``crowded`` flag and its ``shingles``, recomputed from the text."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = [
                hashes.view(np.int64)
                for hashes in _compute_shingle_sets(batch["text"], minhash.words)
            ]
            yield batch.drop_columns("text").append_column(
                "shingles", pa.array(signed, pa.list_(pa.int64()))
            )
        pa.default_memory_pool().release_unused()

    prefiltered, _ = split_by_bloom_filter(texts, doc_ids, "doc_id")
    selected = prefiltered.join(
        doc_ids.groupBy("doc_id").agg(F.max("crowded").alias("crowded")), "doc_id"
    ).distinct()
    return selected.mapInArrow(
        shingle_batches, "doc_id long, crowded boolean, shingles array<long>"
    )


# Step 2: banding and signature verification


def _min_reachable_ids(ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Label each document with the smallest ID in its connected component, given a small symmetric adjacency matrix."""
    adjacency = adjacency | (ids[:, None] == ids)
    labels = ids
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels


def _match_signatures(
    ids: np.ndarray,
    hashes: np.ndarray,
    minhash: MinHash,
    mask: np.ndarray | bool = True,
) -> tuple:
    """Return the indices of documents whose signature matches another's, and the smallest ID in each one's component.

    Only the pairs allowed by ``mask`` can match.
    """
    matches = np.array(
        [(hashes == row).sum(axis=1) for row in hashes]
    ) >= minhash.min_agreement(hashes.shape[1])
    anchors = _min_reachable_ids(ids, matches & mask)
    (indices,) = ((anchors[:, None] == anchors).sum(axis=1) > 1).nonzero()
    return indices, anchors[indices]


def _build_lsh_buckets(
    signatures: DataFrame, minhash: MinHash
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct ``members`` lists of small shared buckets, and each hot-bucket ``doc_id`` as ``crowded``."""
    band_bytes = minhash.rows * _MINHASH_DTYPE.itemsize
    band_hashes = F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    bands = signatures.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(minhash.bands - 1)))
    ).select("doc_id", F.xxhash64("band", band_hashes).alias("bucket"))
    # Spark also applies this limit before the shuffle, so a hot bucket is detected without collecting all its rows.
    buckets = (
        bands.withColumn(
            "place", F.row_number().over(Window.partitionBy("bucket").orderBy("doc_id"))
        )
        .where(F.col("place") <= minhash.max_bucket + 1)
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list("doc_id")).alias("members"))
        .where(F.size("members") > 1)
        .transform(checkpointed)
    )
    is_hot = F.size("members") > minhash.max_bucket
    hot_buckets = buckets.where(is_hot).select("bucket")
    prefiltered, _ = split_by_bloom_filter(bands, hot_buckets, "bucket")
    salted_bands, hot_buckets = salt_hot_keys(prefiltered, hot_buckets, ["bucket"])
    hot_docs = (
        salted_bands.join(hot_buckets, ["bucket", "_salt"], "left_semi")
        .select("doc_id")
        .distinct()
    )
    small_buckets = buckets.where(~is_hot).select("members").distinct()
    return small_buckets, hot_docs.withColumn("crowded", F.lit(True)).transform(
        checkpointed
    )


def _anchors_by_signature(
    buckets: DataFrame, signatures: DataFrame, hot_docs: DataFrame, minhash: MinHash
) -> DataFrame:
    """Group the members of each small bucket by matching signatures, with the group's smallest ID as ``anchor``.

    Pairs of two hot-bucket documents are left to ``_anchors_by_prefix_filter``, which is more selective.
    """

    def verify_bucket(bucket: pa.Table) -> pa.Table:
        ids = bucket["doc_id"].to_numpy()
        is_hot = bucket["crowded"].to_numpy()
        min_hashes = np.frombuffer(
            b"".join(bucket["signature"].to_pylist()), _MINHASH_DTYPE
        ).reshape(len(ids), -1)
        indices, anchors = _match_signatures(
            ids, min_hashes, minhash, ~(is_hot[:, None] & is_hot)
        )
        return pa.table(
            {
                "anchor": anchors,
                "doc_id": ids[indices],
                "n_shingles": bucket["n_shingles"].take(indices),
            }
        )

    flagged_signatures = signatures.join(hot_docs, "doc_id", "left").fillna(
        {"crowded": False}
    )
    # Deduplicate members: a duplicate row appears once per copy on both sides, so the join would square its count.
    member = F.explode(F.array_distinct("members"))
    return (
        buckets.select(F.xxhash64("members").alias("bucket"), member.alias("doc_id"))
        .join(flagged_signatures, "doc_id")
        .groupBy("bucket")
        .applyInArrow(verify_bucket, "anchor long, doc_id long, n_shingles long")
    )


# Step 3: hot buckets


def _count_shingles(shingle_sets: DataFrame) -> np.ndarray:
    """Return approximate shingle frequencies, summed by hash in a fixed-size table."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_COUNT_TABLE_SIZE, np.int64)
        for batch in batches:
            np.add.at(
                counts, batch["shingles"].flatten().to_numpy() % _COUNT_TABLE_SIZE, 1
            )
        slots = np.flatnonzero(counts)
        yield pa.record_batch({"slot": slots, "n": counts[slots]})

    partial_counts = shingle_sets.select("shingles").mapInArrow(
        count_partition, "slot long, n long"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["slot"], totals["n"], _COUNT_TABLE_SIZE).astype(
        np.float32
    )


def _anchors_by_prefix_filter(sets: DataFrame, percent: int) -> DataFrame:
    """Assign anchors so that any two shingle sets that meet the similarity threshold share at least one.

    This is prefix filtering with a positional filter (Xiao et al., 2008). Given a global shingle order, the overlap
    of two sets is limited to the shingles from their first shared one onward, and the other set is at least as large
    as the smallest set containing that shingle. Only the few shingles for which these bounds still allow a match are
    shuffled, and each yields an anchor: the smallest ``doc_id`` in its posting list. The filter is exact for any
    order. Approximate counts put rare shingles first, so documents that merely share a passage get no common anchor.

    ``typicality`` is the mean frequency of a document's shingles.
    """
    counts = _count_shingles(sets)

    def extract_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes, mean_frequencies = [], []
            for shingle_set in batch["shingles"]:
                shingles = shingle_set.values.to_numpy()
                frequencies = counts[shingles % _COUNT_TABLE_SIZE]
                max_unshared = len(shingles) * (100 - percent) // 100
                prefixes.append(
                    shingles[np.lexsort((shingles, frequencies))[: max_unshared + 1]]
                )
                mean_frequencies.append(float(frequencies.mean()))
            columns = [
                batch["doc_id"],
                batch["shingles"].value_lengths(),
                mean_frequencies,
                prefixes,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", "typicality", "rarest"]
            )

    prefix_df = sets.mapInArrow(
        extract_prefixes,
        "doc_id long, n_shingles int, typicality double, rarest array<long>",
    )
    postings = prefix_df.select(
        "doc_id",
        "n_shingles",
        "typicality",
        F.posexplode("rarest").alias("place", "shingle"),
    )
    shingle_aggs = {
        "anchor": F.min("doc_id"),
        "n_holders": F.count("*"),
        "least_size": F.min("n_shingles"),
    }
    max_overlap = (F.col("n_shingles") - F.col("place")).cast("long")
    min_union = F.col("n_shingles") + F.greatest(
        F.col("least_size") - max_overlap, F.lit(0)
    )
    return (
        with_group_aggregates(postings, ["shingle"], **shingle_aggs)
        .where((F.col("n_holders") > 1) & (100 * max_overlap >= percent * min_union))
        .select("anchor", "doc_id", "n_shingles", "typicality")
    )


# Step 4: exact verification on the full shingle sets


def _intersection_sizes(sizes: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Return the pairwise intersection sizes of distinct sets, given their sizes and concatenated shingles."""
    _, shingle_ids, doc_counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = (doc_counts > 1)[shingle_ids]
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    chunk_ids, columns = np.divmod(
        np.cumsum(doc_counts > 1)[shingle_ids[is_shared]] - 1, _SHINGLES_PER_MATMUL
    )
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        in_chunk = chunk_ids == chunk_id
        incidence = np.zeros((len(sizes), columns[in_chunk].max() + 1), np.float32)
        incidence[rows[in_chunk], columns[in_chunk]] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _link_within_blocks(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Link each ``doc_id`` to the smallest ID it is connected to within its ``anchor`` and ``block``.

    That ID is ``other_id``, so a task returns a spanning forest rather than all matching pairs. ``reaches_hub``
    indicates whether the document is connected to the anchor's ``hub``.
    """

    def link_block(block: pa.Table) -> pa.Table:
        ids = block["doc_id"].to_numpy()
        shingles = block["shingles"].combine_chunks()
        sizes = np.diff(shingles.offsets.to_numpy()).astype(np.int64)
        intersections = _intersection_sizes(sizes, shingles.flatten().to_numpy())
        roots = _min_reachable_ids(
            ids,
            100 * intersections >= percent * (sizes[:, None] + sizes - intersections),
        )
        reaches_hub = (roots[:, None] == roots[ids == block["hub"][0].as_py()]).any(
            axis=1
        )
        return pa.table(
            {
                "anchor": block["anchor"],
                "doc_id": ids,
                "other_id": roots,
                "reaches_hub": reaches_hub,
            }
        )

    blocks, sets = salt_hot_keys(
        checkpointed(blocks.select("doc_id", "anchor", "block", "hub")),
        sets,
        ["doc_id"],
    )
    return (
        blocks.join(sets, ["doc_id", "_salt"])
        .groupBy("anchor", "block")
        .applyInArrow(
            link_block, "anchor long, doc_id long, other_id long, reaches_hub boolean"
        )
    )


def _anchors_by_long_bands(shingle_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Assign anchors by LSH banding and signature verification, with no limit on bucket size.

    Only signatures are shuffled, truncated to one byte per MinHash value. Large buckets are verified in block pairs.
    """
    signature_fn = _make_signature_fn(minhash)
    band_bytes = minhash.rows * _MINHASH_DTYPE.itemsize

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, truncated_signatures = [], []
            for shingle_set in batch["shingles"]:
                signature = signature_fn(
                    shingle_set.values.to_numpy().view(_SHINGLE_DTYPE)
                )
                bands = (
                    signature[start : start + band_bytes]
                    for start in range(0, len(signature), band_bytes)
                )
                buckets.append(
                    np.fromiter(
                        map(xxhash.xxh3_64_intdigest, bands), _SHINGLE_DTYPE
                    ).view(np.int64)
                )
                truncated_signatures.append(
                    signature[:: _MINHASH_DTYPE.itemsize][:_HOT_BUCKET_NUM_HASHES]
                )
            columns = [
                batch["doc_id"],
                batch["shingles"].value_lengths(),
                truncated_signatures,
                buckets,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", "signature", "buckets"]
            )

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, signatures = batch["members"].flatten().flatten()
            ids, min_hashes = ids.to_numpy(), get_bytes_and_offsets(signatures)[
                0
            ].reshape(len(ids), -1)
            matches = []
            for start, end in pairwise(batch["members"].offsets.to_pylist()):
                indices, anchors = _match_signatures(
                    ids[start:end], min_hashes[start:end], minhash
                )
                matches.append((start + indices, anchors))
            indices, anchors = map(np.concatenate, zip(*matches))
            yield pa.record_batch(
                {
                    "anchor": anchors,
                    "doc_id": ids[indices],
                    "n_shingles": sizes.take(indices),
                }
            )

    sketch_schema = "doc_id long, n_shingles int, signature binary, buckets array<long>"
    sketches = checkpointed(shingle_sets.mapInArrow(sketch_batches, sketch_schema))
    doc_buckets = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    n_blocks = F.ceil(F.col("n_docs") / minhash.block_docs)
    own_block = F.col("own")
    other_block = F.col("other")
    return (
        with_group_aggregates(doc_buckets, ["bucket"], n_docs=F.count("*"))
        .where(F.col("n_docs") > 1)
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), n_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .where((own_block != other_block) | (n_blocks == 1))
        .join(sketches, "doc_id")
        .groupBy(
            "bucket",
            F.least(own_block, other_block),
            F.greatest(own_block, other_block),
        )
        .agg(
            F.collect_list(F.struct("doc_id", "n_shingles", "signature")).alias(
                "members"
            )
        )
        .mapInArrow(verify_batches, "anchor long, doc_id long, n_shingles int")
        .withColumn("typicality", F.lit(0.0))
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, minhash: MinHash, may_band: bool = True
) -> DataFrame:
    """Return edges that give the same components as an all-pairs comparison within each anchor group.

    Most groups fit in one block. A large group is split into many, and its most typical document, the hub, is
    replicated to each. Documents connected to the hub form one component, the core, and need no further comparison
    with each other, so a large cluster of near-duplicates takes linear time. Only the remaining documents, the
    outliers, are then compared with the rest, in block pairs.

    That would be quadratic for a group of mostly outliers, so such groups are re-banded with longer bands instead.
    """

    def count_blocks(condition: Column) -> Column:
        by_docs = F.count_if(condition) / minhash.block_docs
        return F.ceil(
            F.greatest(
                by_docs,
                F.sum(F.when(condition, F.col("n_shingles"))) / minhash.block_shingles,
            )
        )

    deduplicated = candidates.groupBy("anchor", "doc_id").agg(
        F.max("n_shingles").alias("n_shingles"), F.max("typicality").alias("typicality")
    )
    hub = F.max_by("doc_id", F.struct("typicality", "doc_id"))
    members = (
        with_group_aggregates(
            deduplicated,
            ["anchor"],
            hub=hub,
            n_docs=F.count("*"),
            n_blocks=count_blocks(F.lit(True)),
        )
        .where(F.col("n_docs") > 1)
        .transform(checkpointed)
    )
    hub_blocks = (
        members.withColumn("block", F.pmod(F.xxhash64("doc_id"), "n_blocks"))
        .select(
            "anchor",
            "block",
            "hub",
            F.explode(F.array("doc_id", "hub")).alias("doc_id"),
        )
        .distinct()
    )
    edges = _link_within_blocks(hub_blocks, sets, minhash.percent).transform(
        checkpointed
    )

    is_outlier = ~F.col("reaches_hub")
    n_outlier = F.col("n_stray")
    n_core = F.col("n_core")
    large_groups = checkpointed(
        members.where(F.col("n_blocks") > 1).join(edges, ["anchor", "doc_id"])
    )
    if not large_groups.where(is_outlier).count():
        return edges.select("doc_id", "other_id")

    # Outlier blocks are numbered first. Each is paired with every other block, or with an empty one if there is none.
    block_counts = {
        "n_stray": count_blocks(is_outlier),
        "n_core": F.greatest(count_blocks(~is_outlier), F.lit(1)),
    }
    doc_hash = F.xxhash64("doc_id")
    own_block = F.col("own")
    other_block = F.col("other")
    large_groups = (
        with_group_aggregates(large_groups, ["anchor"], **block_counts)
        .where(n_outlier > 0)
        .transform(checkpointed)
    )
    needs_rebanding = (n_outlier > F.greatest(n_core, F.lit(2))) & F.lit(may_band)
    block_pairs = (
        large_groups.where(~needs_rebanding)
        .withColumn(
            "own",
            F.when(is_outlier, F.pmod(doc_hash, n_outlier)).otherwise(
                n_outlier + F.pmod(doc_hash, n_core)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(is_outlier, n_outlier + n_core).otherwise(n_outlier) - 1,
                )
            ),
        )
        .where(own_block != other_block)
        .withColumn(
            "block",
            F.greatest(own_block, other_block) * n_outlier
            + F.least(own_block, other_block),
        )
    )
    edges = edges.unionByName(
        _link_within_blocks(block_pairs, sets, minhash.percent)
    ).select("doc_id", "other_id")

    (max_group_size,) = large_groups.where(needs_rebanding).agg(F.max("n_docs")).first()
    if max_group_size is None:
        return edges
    sets_to_reband = sets.join(
        large_groups.where(needs_rebanding), "doc_id", "left_semi"
    )
    rebanded_candidates = _anchors_by_long_bands(
        sets_to_reband, minhash.for_crowd(max_group_size)
    )
    return edges.union(
        _verify_candidates(rebanded_candidates, sets, minhash, may_band=False)
    )


# Step 5: connected components


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to ``component_id``, the smallest ID in its component, given (``doc_id``, ``other_id``) edges.

    Uses the alternating algorithm of Kiveris et al. (2014). The smallest ID of a component has no row of its
    own. No step collects a node's adjacency list, and the number of edges never grows.
    """
    high, low, node, neighbour, smallest = map(
        F.col, ("high", "low", "node", "neighbour", "smallest")
    )
    both_directions = F.array(
        F.struct(high.alias("node"), low.alias("neighbour")),
        F.struct(low.alias("node"), high.alias("neighbour")),
    )
    edges = links.select(
        F.greatest("doc_id", "other_id").alias("high"),
        F.least("doc_id", "other_id").alias("low"),
    )
    while True:
        adjacency = (
            edges.where(high != low).distinct().select(F.inline(both_directions))
        )
        graph = checkpointed(
            with_group_aggregates(
                adjacency, ["node"], smallest=F.min(neighbour), degree=F.count("*")
            )
        )
        # The graph has converged to stars once every node with a smaller neighbour has degree 1.
        if not graph.where((smallest < node) & (F.col("degree") > 1)).count():
            return graph.where(smallest < node).select(
                node.alias("doc_id"), smallest.alias("component_id")
            )

        # Large-star: connect a node's larger neighbours to the minimum of the node and its neighbours.
        edges = graph.where(neighbour > node).select(
            neighbour.alias("high"), F.least(node, smallest).alias("low")
        )
        # Small-star: connect a node and its smaller neighbours to the minimum of those neighbours.
        edges = with_group_aggregates(edges, ["high"], smallest=F.min(low)).select(
            F.when(low == smallest, high).otherwise(low).alias("high"),
            smallest.alias("low"),
        )


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning each row's integer ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest ID in the connected component of matches, and that document is kept. Every
    match is verified on the full shingle sets, comparing shingles by 64-bit hash. No bucket or group is truncated,
    so only the signatures can cause false negatives, with the small probability documented in ``MinHash``, plus
    1e-6 within a re-banded group.

    A text that is null or has no words matches nothing, and long texts are not truncated. The threshold is
    inclusive. Rows with the same ID are treated as one document with the matches of all their texts. A row with a
    null ID matches nothing and is kept. Invalid UTF-8 bytes are hashed as is. Other columns are ignored, and empty
    input gives empty output.
    """
    spark = docs.sparkSession
    doc_id = F.col("doc_id")
    first_id = F.col("first_id")
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )

    with default_settings(spark, SMALL_BATCH_CONF), scratch_scope(spark):
        sketches = with_group_aggregates(
            _compute_signatures(texts, minhash), ["digest"], first_id=F.min(doc_id)
        )
        sketches = materialized(sketches.drop("digest"))
        non_empty = sketches.where(F.col("n_shingles") > 0)
        exact_edges = non_empty.where(doc_id != first_id).select(
            doc_id, first_id.alias("other_id")
        )
        signatures = non_empty.where(doc_id == first_id).drop("first_id")

        small_buckets, hot_docs = _build_lsh_buckets(signatures, minhash)
        lsh_candidates = _anchors_by_signature(
            small_buckets, signatures, hot_docs, minhash
        ).transform(checkpointed)
        candidate_ids = lsh_candidates.select(
            doc_id, F.lit(False).alias("crowded")
        ).union(hot_docs)
        sets = materialized(_recompute_shingle_sets(texts, candidate_ids, minhash))

        prefix_candidates = _anchors_by_prefix_filter(
            sets.where(F.col("crowded")), minhash.percent
        )
        candidates = prefix_candidates.unionByName(
            lsh_candidates, allowMissingColumns=True
        )
        components = connected_components(
            _verify_candidates(candidates, sets, minhash).unionByName(exact_edges)
        )
        return (
            sketches.join(components, "doc_id", "left").select(
                "doc_id",
                "n_shingles",
                F.coalesce("component_id", "doc_id").alias("component_id"),
                F.col("component_id").isNull().alias("kept"),
            )
            # Checkpoint the result so that it outlives the scratch scope's intermediate data.
            .checkpoint()
        )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, deduplicated by ID and with all columns unchanged."""
    duplicate_ids = (
        find_near_duplicates(docs, minhash, id_col, text_col)
        .groupBy("doc_id", "kept")
        .count()
        .where(~F.col("kept") | (F.col("count") > 1))
        .transform(checkpointed)
    )
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    possible_duplicates, unique_rows = split_by_bloom_filter(
        rows, duplicate_ids, "doc_id"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64(F.col("row")[text_col]))
    )
    deduplicated = (
        possible_duplicates.join(
            duplicate_ids.where(~F.col("kept")), "doc_id", "left_anti"
        )
        .withColumn("place", row_number)
        .where(F.col("place") == 1)
    )
    return unique_rows.select("row.*").union(deduplicated.select("row.*"))


def near_dedup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each document to the representative of its near-duplicate cluster, at a similarity threshold of 0.85."""
    documents = spark.read.parquet(f"{input_dir}/documents.parquet")
    components = find_near_duplicates(documents, MinHash(percent=85))
    if output_dir is None:
        return components
    components.write.parquet(f"{output_dir}/near_copies")
    return spark.read.parquet(f"{output_dir}/near_copies")
