"""Exact substring deduplication with suffix arrays.

A *window* is a fixed-length byte sequence within one text. A window is removed if an identical one starts earlier.

1. A window's *anchor* (minimizer) is the minimum hash of its n-grams, so identical windows have the same anchor.
   Consecutive windows with the same anchor form a *passage*. Only passages whose anchor is repeated are extracted.
2. Each anchor is assigned a group key, ``home``: one of the text blocks in which it occurs. One suffix array is built
   per group, whose passages cover that block and its copies. Identical windows are adjacent in the suffix array, and
   all but the earliest are removed.
3. A *hot* anchor has too many passages for one suffix array. Its passages are deduplicated before the shuffle, and the
   distinct ones are reprocessed with whole windows as n-grams, which splits the hot key without losing matches.

Hashes are used only for partitioning. Duplicates are always confirmed by comparing bytes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorstats.llm.batches import (
    split_batches,
    get_bytes_and_offsets,
    find_run_bounds,
)
from sectorstats.skew import split_by_bloom_filter
from sectorstats.storage import materialized, result_of

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_WORD_BITS = np.uint64(32)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)

# Batch sizes within a task. Suffix sorting needs about 150 bytes of memory per input byte.
_WINDOWS_PER_HASH_CHUNK = 2**14
_BYTES_PER_COUNT_BATCH = 8 * 2**20
_BYTES_PER_SORT_BATCH = 2**20

# Size of the text blocks used to group anchors. Together with ``max_crowd``, it bounds the size of a suffix array.
_ANCHOR_GROUP_BYTES = 1024

# A byte's location in the corpus, in sort order. The hash distinguishes different texts that share an id.
_LOCATION_COLUMNS = ("doc_id", "text_hash", "start")
_LOCATION_SCHEMA = "doc_id long, text_hash long, start long"


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Deduplication settings. ``window`` is the minimum duplicate length in bytes; the others only affect performance.

    A smaller ``gram`` (n-gram size) yields fewer anchors, but more of them repeat by chance. An anchor that occurs more
    than ``max_crowd`` times is treated as a hot key.
    """

    window: int = 100
    gram: int = 40
    max_crowd: int = 32

    def __post_init__(self):
        if not 0 < self.gram <= self.window or self.max_crowd < 2:
            raise ValueError(
                "a gram must fit into the window, and max_crowd must be at least 2"
            )


# Step 1: find candidate passages with repeated anchors


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` bytes by repeatedly combining the hashes of n-grams half as long."""
    width = 8 if ngram_size >= 8 else 1
    hashes = (
        np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1)
        * _HASH_MULTIPLIER
    )
    while width < ngram_size:
        step = min(width, ngram_size - width)
        head = hashes[:-step]
        hashes = ((head ^ (head >> _HALF_WORD_BITS)) + hashes[step:]) * _HASH_MULTIPLIER
        width += step
    return hashes


def _find_anchor_changes(
    data: np.ndarray, config: SubstringDedupConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and anchors of windows that select a different n-gram than the previous window."""
    ngrams_per_window = config.window - config.gram + 1
    changes = []
    for offset in range(0, len(data) - config.window + 1, _WINDOWS_PER_HASH_CHUNK):
        hashes = _hash_ngrams(
            data[offset : offset + _WINDOWS_PER_HASH_CHUNK + config.window - 1],
            config.gram,
        )
        minima = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width += step
        starts, _ = find_run_bounds(minima)
        anchor_positions = (minima[starts] & _LOW_32_BITS_MASK).view(np.int64)
        changes.append(
            (
                offset + starts,
                offset + anchor_positions,
                hashes[anchor_positions].view(np.int64),
            )
        )
    starts, anchor_positions, anchors = map(np.concatenate, zip(*changes))
    run_starts, _ = find_run_bounds(anchor_positions)
    return starts[run_starts], anchors[run_starts]


def _split_into_passages(
    data: np.ndarray, offsets: np.ndarray, config: SubstringDedupConfig
) -> tuple[np.ndarray, ...]:
    """Return each passage's row index, anchor, anchor occurrence count, and start and end within its text."""
    changes, anchors = _find_anchor_changes(data, config)
    starts = np.insert(changes, np.searchsorted(changes, offsets[:-1]), offsets[:-1])
    rows = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)) + config.window - 1, offsets[rows + 1]
    )
    rows, starts, ends = np.stack([rows, starts, ends])[
        :, ends - starts >= config.window
    ]
    anchors = anchors[np.searchsorted(changes, starts, "right") - 1]
    starts = starts - offsets[rows]
    ends = ends - offsets[rows]
    # Periodic text selects the same n-gram repeatedly; merge these runs to avoid one passage per occurrence.
    run_starts, run_ends = find_run_bounds(anchors, rows, starts // config.window)
    return (
        rows[run_starts],
        anchors[run_starts],
        run_ends - run_starts,
        starts[run_starts],
        ends[run_ends - 1],
    )


def _find_repeated_anchors(texts: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    """Collect the repeated anchors per text key (``holder``), each with its group key (``home``, null if hot).

    If an anchor is already hot within a single batch, one row carries its count. The other rows get weight zero and
    are salted by ``holder``, so no batch sends more than ``max_crowd`` rows of an anchor to one task.
    """

    def extract_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BYTES_PER_COUNT_BATCH):
            rows, anchors, weights, starts, _ = _split_into_passages(
                *get_bytes_and_offsets(batch["bytes"]), config
            )
            _, first_indices, inverse = np.unique(
                anchors, return_index=True, return_inverse=True
            )
            is_hot = np.bincount(inverse, weights) > config.max_crowd
            weights[is_hot[inverse]] = 0
            weights[first_indices[is_hot]] = config.max_crowd + 1
            columns = [
                weights,
                starts // _ANCHOR_GROUP_BYTES,
                batch["holder"].take(rows),
                anchors,
            ]
            yield pa.record_batch(columns, ["weight", "page", "holder", "anchor"])

    anchor_window = Window.partitionBy("anchor", "salt")
    total = F.col("total")
    return (
        texts.select("holder", "bytes")
        .mapInArrow(extract_anchors, "weight long, page long, holder long, anchor long")
        .withColumn("salt", F.when(F.col("weight") == 0, F.col("holder")))
        # Hash the block ids (``page``) after this shuffle, since the hashes would nearly double its size.
        .repartition("anchor", "salt")
        .withColumn("page", F.xxhash64("holder", "page"))
        .withColumns(
            {
                "total": F.sum("weight").over(anchor_window),
                "home": F.min("page").over(anchor_window),
            }
        )
        .where(total != 1)
        .withColumn("home", F.when(total.between(2, config.max_crowd), F.col("home")))
        # Repartition first: each task has too few anchors per ``holder`` to benefit from partial aggregation.
        .repartition("holder")
        .groupBy("holder")
        .agg(F.collect_set(F.struct("anchor", "home")).alias("recurring"))
    )


def _find_candidate_passages(
    texts: DataFrame, config: SubstringDedupConfig
) -> DataFrame:
    """Return the location, ``bytes`` and ``home`` of candidate duplicates, merging adjacent passages of one group."""

    def extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BYTES_PER_SORT_BATCH):
            data, offsets = get_bytes_and_offsets(batch["bytes"])
            rows, anchors, _, starts, ends = _split_into_passages(data, offsets, config)
            repeated_anchors, group_keys = batch["recurring"].flatten().flatten()
            lookup_indices = pc.index_in(anchors, repeated_anchors)
            matches = np.flatnonzero(lookup_indices.is_valid())
            group_keys = group_keys.take(lookup_indices.drop_null())
            hot_passage_ids = np.where(group_keys.is_null(), matches, -1)
            run_starts, run_ends = find_run_bounds(
                matches - np.arange(len(matches)),
                rows[matches],
                group_keys.fill_null(0).to_numpy(),
                hot_passage_ids,
            )
            rows, starts, ends = (
                rows[matches[run_starts]],
                starts[matches[run_starts]],
                ends[matches[run_ends - 1]],
            )
            passages = [
                data[start:end].tobytes()
                for start, end in zip(offsets[rows] + starts, offsets[rows] + ends)
            ]
            doc_id, text_hash, base_offset = (
                batch.select(_LOCATION_COLUMNS).take(rows).columns
            )
            columns = [
                doc_id,
                text_hash,
                pc.add(base_offset, starts),
                group_keys.take(run_starts),
                pa.array(passages, pa.binary()),
            ]
            yield pa.record_batch(columns, [*_LOCATION_COLUMNS, "home", "bytes"])

    texts = texts.where(F.length("bytes") >= config.window)
    texts_with_anchors = texts.join(
        _find_repeated_anchors(texts, config).hint("merge"), "holder"
    )
    return texts_with_anchors.mapInArrow(
        extract_passages, f"{_LOCATION_SCHEMA}, home long, bytes binary"
    )


# Step 2: find duplicates with suffix arrays


def _lyndon_groups(
    symbols: np.ndarray, sentinels: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Group the suffixes by their longest Lyndon prefix, and yield each text's groups in descending order.

    A group's id is its first rank in the suffix array. Its members share a known prefix, initially one symbol. The
    prefix of the highest unprocessed group is complete, so a member's previous smaller suffix (its parent) is the
    nearest unprocessed suffix to its left outside the group. The parent's prefix is extended by those of its children,
    so it moves to a new group at the top of its old one. Parents with more children rank higher.

    Each iteration processes one group per text. It yields the members, their group ids, the number of prefix
    repetitions starting at each member, and the smaller suffix that follows those repetitions.
    """
    n = len(symbols)
    # The pool of member lists is append-only; stale entries for moved suffixes are skipped on read.
    pool = np.resize(np.argsort(symbols, kind="stable"), 2 * n)
    pool_size = n
    group_by_suffix, group_sizes, list_offsets, list_sizes, prev_group = np.zeros(
        (5, n + 1), np.int64
    )
    starts, ends = find_run_bounds(symbols[pool[:n]])
    group_by_suffix[pool[:n]] = np.repeat(starts, ends - starts)
    group_sizes[starts] = list_sizes[starts] = ends - starts
    list_offsets[starts] = prev_group[ends] = starts
    prev_active = np.arange(-1, n - 1)
    next_active = np.arange(1, n + 1)

    groups = sentinels[1:] + 1
    lower_bounds = sentinels[:-1] + 1
    while True:
        groups = prev_group[groups]
        is_active = groups > lower_bounds
        groups = groups[is_active]
        lower_bounds = lower_bounds[is_active]
        if not len(groups):
            return
        entries = pool[_concat_ranges(list_offsets[groups], list_sizes[groups])]
        group_ids = np.repeat(groups, list_sizes[groups])
        is_member = group_by_suffix[entries] == group_ids
        members = entries[is_member]
        group_ids = group_ids[is_member]

        # Consecutive members have the same previous smaller suffix.
        predecessors = prev_active[members]
        run_starts = np.flatnonzero(predecessors != np.roll(members, 1))
        run_ends = np.append(run_starts[1:], len(members))
        parents = predecessors[run_starts]
        n_children = run_ends - run_starts
        successors = next_active[members[run_ends - 1]]
        next_active[parents], prev_active[successors] = successors, parents
        yield members, group_ids, np.repeat(run_ends, n_children) - np.arange(
            len(members)
        ), np.repeat(successors, n_children)

        sort_keys = group_by_suffix[parents] * n + n_children
        order = np.argsort(sort_keys, kind="stable")
        parents = parents[order]
        sort_keys = sort_keys[order]
        run_starts, run_ends = find_run_bounds(sort_keys)
        old_ids = sort_keys[run_starts] // n
        n_moved = run_ends - run_starts
        split_starts, split_ends = find_run_bounds(old_ids)
        new_ids = (
            old_ids
            + group_sizes[old_ids]
            - np.repeat(run_ends[split_ends - 1], split_ends - split_starts)
            + run_starts
        )
        # If a group loses all its members, the lowest new group reuses its id.
        nonempty = split_starts[new_ids[split_starts] > old_ids[split_starts]]
        group_sizes[old_ids[nonempty]], prev_group[new_ids[nonempty]] = (
            new_ids[nonempty] - old_ids[nonempty],
            old_ids[nonempty],
        )
        group_sizes[new_ids] = list_sizes[new_ids] = n_moved
        list_offsets[new_ids], prev_group[new_ids + n_moved] = (
            pool_size + run_starts,
            new_ids,
        )
        group_by_suffix[parents] = np.repeat(new_ids, n_moved)
        pool[pool_size : pool_size + len(parents)] = parents
        pool_size += len(parents)


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the texts delimited by ``offsets``, as positions in ``data``.

    Uses the non-recursive grouping algorithm of Baier (2016) with the second phase of Bertram, Ellert and Fischer
    (2021): groups are processed in ascending order, and each is sorted by the already computed ranks of the suffixes
    that follow its Lyndon prefix. All texts are processed in lockstep.
    """
    # Each text ends in a sentinel that sorts before any byte, and an extra sentinel precedes the first text.
    sentinels = offsets + np.arange(len(offsets))
    text_ids = np.repeat(np.arange(len(offsets)), np.diff(sentinels, prepend=-1))
    symbols = np.insert(data.astype(np.int64) + 1, offsets, 0) + 257 * text_ids

    n = len(symbols)
    rank = np.zeros(n, np.int64)
    rank[sentinels[1:]] = sentinels[:-1] + 1
    for members, group_ids, n_repeats, successors in reversed(
        list(_lyndon_groups(symbols, sentinels))
    ):
        # A prefix's repeat count never exceeds its group size, so sort keys of different groups cannot overlap.
        order = np.argsort(
            (group_ids + n_repeats) * n + rank[successors], kind="stable"
        )
        run_starts, run_ends = find_run_bounds(group_ids)
        rank[members[order]] = _concat_ranges(
            group_ids[run_starts], run_ends - run_starts
        )

    suffixes = np.empty(len(data), np.int64)
    suffixes[np.delete(rank - text_ids - 1, sentinels)] = np.arange(len(data))
    return suffixes


def _find_duplicate_windows(
    passage_groups: pa.ListArray, window_size: int
) -> pa.RecordBatch:
    """Return the spans of windows that duplicate an earlier one in their group. Passages must be in corpus order."""
    passages = pa.RecordBatch.from_struct_array(passage_groups.flatten())
    data, offsets = get_bytes_and_offsets(passages["bytes"])
    suffixes = build_suffix_arrays(
        data,
        offsets[passage_groups.offsets.to_numpy() - passage_groups.offsets[0].as_py()],
    )
    passage_ids = np.repeat(np.arange(len(passages)), np.diff(offsets))
    suffixes = suffixes[suffixes + window_size <= offsets[passage_ids[suffixes] + 1]]

    windows = np.lib.stride_tricks.sliding_window_view(data, window_size)[suffixes]
    run_starts, _ = find_run_bounds(windows.view(f"S{window_size}").ravel())
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffixes] = True
    is_duplicate[np.minimum.reduceat(suffixes, run_starts)] = False

    duplicates = np.flatnonzero(is_duplicate)
    run_starts, run_ends = find_run_bounds(
        duplicates - np.arange(len(duplicates)), passage_ids[duplicates]
    )
    span_passage_ids = passage_ids[duplicates[run_starts]]
    doc_id, text_hash, base_offset = (
        passages.select(_LOCATION_COLUMNS).take(span_passage_ids).columns
    )
    starts = base_offset.to_numpy() + duplicates[run_starts] - offsets[span_passage_ids]
    return pa.record_batch(
        [doc_id, text_hash, starts, starts + run_ends - run_starts + window_size - 1],
        [*_LOCATION_COLUMNS, "end"],
    )


def _find_spans_by_suffix_array(passages: DataFrame, window_size: int) -> DataFrame:
    """Find duplicate spans with one suffix array per group. Every passage must have a group key (``home``)."""

    def find_duplicates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BYTES_PER_SORT_BATCH):
            yield _find_duplicate_windows(batch["passages"], window_size)

    passage = F.struct(
        F.col("doc_id").isNull().alias("has_no_id"), *_LOCATION_COLUMNS, "bytes"
    )
    sorted_passages = F.sort_array(F.collect_set(passage))
    return (
        passages.groupBy("home")
        .agg(
            sorted_passages.alias("passages"), F.sum(F.length("bytes")).alias("n_bytes")
        )
        # Groups in a batch are suffix-sorted in lockstep, so they should be of similar size.
        .sortWithinPartitions("n_bytes")
        .select("passages")
        .mapInArrow(find_duplicates, f"{_LOCATION_SCHEMA}, end long")
    )


# Step 3: handle hot anchors


def _find_duplicate_spans(texts: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    """Return the location and ``end`` of spans that together cover exactly the windows duplicating an earlier one."""
    passages = materialized(_find_candidate_passages(texts, config))
    spans = _find_spans_by_suffix_array(
        passages.where(F.col("home").isNotNull()), config.window
    )
    hot_passages = passages.where(F.col("home").isNull())
    if hot_passages.isEmpty():
        return spans

    # Spark also applies the top-1 filter before the shuffle, so any number of identical passages is safe.
    dedup_window = Window.partitionBy("bytes").orderBy(
        *map(F.asc_nulls_last, _LOCATION_COLUMNS)
    )
    first_occurrences = materialized(
        hot_passages.withColumn("turn", F.row_number().over(dedup_window)).where(
            F.col("turn") == 1
        )
    )
    span_columns = [
        *_LOCATION_COLUMNS,
        (F.col("start") + F.length("bytes")).alias("end"),
    ]
    spans = spans.union(
        hot_passages.select(span_columns).subtract(
            first_occurrences.select(span_columns).hint("merge")
        )
    )
    if config.gram == config.window:
        # Each passage is now a single window or a run of one byte. Runs with identical windows differ only in length.
        keyed_passages = first_occurrences.withColumn(
            "home", F.substring("bytes", 1, config.window)
        )
        return spans.union(_find_spans_by_suffix_array(keyed_passages, config.window))
    distinct_passages = first_occurrences.select(
        *_LOCATION_COLUMNS, "bytes", F.xxhash64(*_LOCATION_COLUMNS).alias("holder")
    )
    return spans.union(
        _find_duplicate_spans(distinct_passages, replace(config, gram=config.window))
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's sorted intervals (``stretches``) into maximal ``spans`` and remove them from its ``bytes``."""
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    for batch in split_batches(batches, _BYTES_PER_COUNT_BATCH):
        spans, deduped_texts = [], []
        for text, intervals in zip(batch["bytes"].to_pylist(), batch["stretches"]):
            starts, ends = (column.to_numpy() for column in intervals.values.flatten())
            gap_starts = np.append(0, np.maximum.accumulate(ends))
            gap_ends = np.append(starts, len(text))
            is_gap = gap_starts < gap_ends
            is_gap[[0, -1]] = True
            gaps = list(zip(gap_starts[is_gap].tolist(), gap_ends[is_gap].tolist()))
            spans.append([(start, end) for (_, start), (end, _) in pairwise(gaps)])
            deduped_texts.append(b"".join(text[start:end] for start, end in gaps))
        columns = {"spans": pa.array(spans, pa.list_(span_type)), "kept": deduped_texts}
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], **columns}
        )


def _empty_spans() -> Column:
    return F.array().cast("array<struct<start: long, end: long>>")


def remove_duplicate_substrings(
    docs: DataFrame,
    config: SubstringDedupConfig = SubstringDedupConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's integer ``doc_id``, ``n_bytes``, removed ``spans`` and remaining bytes (``kept``).

    A byte is removed if it lies in a window that also occurs earlier, either in a document with a smaller id or in the
    same document. Windows may overlap and are compared on the original input. Spans are maximal, sorted and
    end-exclusive. They may split a multi-byte character, so ``kept`` is binary.

    Null text is treated as empty, long text is not truncated, and invalid UTF-8 is compared as raw bytes. Duplicate
    rows count as one document and get identical results. Different texts that share an id are ordered by hash, and
    null ids sort last. Other columns are ignored; empty input produces empty output.
    """
    content = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    texts = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), content.alias("bytes"))
        .withColumns({"text_hash": F.xxhash64("bytes"), "start": F.lit(0).cast("long")})
        .withColumn("holder", F.coalesce("doc_id", "text_hash"))
    )

    def aggregate_spans_by_text() -> DataFrame:
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias(
            "stretches"
        )
        return _find_duplicate_spans(texts, config).groupBy(join_key).agg(sorted_spans)

    join_key = F.struct("doc_id", "text_hash").alias("identity")
    spans_by_text = result_of(docs.sparkSession, aggregate_spans_by_text)
    keyed_texts = texts.select(
        join_key, "doc_id", F.length("bytes").cast("long").alias("n_bytes"), "bytes"
    )
    candidates, unchanged = split_by_bloom_filter(
        keyed_texts, spans_by_text, "identity"
    )
    deduped = (
        candidates.join(spans_by_text.hint("merge"), "identity", "left")
        .select(
            "doc_id",
            "n_bytes",
            "bytes",
            F.coalesce("stretches", _empty_spans()).alias("stretches"),
        )
        .mapInArrow(
            _remove_spans,
            "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
        )
    )
    return deduped.union(unchanged.select("doc_id", "n_bytes", _empty_spans(), "bytes"))


def suffix_array_dedup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes and return removal statistics per document.

    If ``output_dir`` is set, also write a table with the removed spans and the remaining bytes.
    """
    texts = remove_duplicate_substrings(
        spark.read.parquet(f"{input_dir}/documents.parquet")
    )
    if output_dir is not None:
        texts.write.parquet(f"{output_dir}/without_repeats")
        texts = spark.read.parquet(f"{output_dir}/without_repeats")
    return texts.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
