"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size blocks.

Each block has a fixed number of words, and each shard a fixed number of blocks. Blocks are allocated to sources
by highest quotient, which gives each shard integer quotas and keeps every prefix of the shard sequence at the
target weights. To fill a source's quotas, its documents are put in a seeded random order, concatenated once per
epoch, and split into blocks.
"""

import heapq
import itertools
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorstats.skew import salt_hot_keys
from sectorstats.storage import ensure_checkpoint_dir

# Weights keyed by source name, or a sequence cycled over the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

SOURCE_WEIGHTS = (3, 1, 2)

# One row per source is collected and broadcast. Exceeding this limit raises an error instead of truncating.
MAX_SOURCES = 100_000

# Words are delimited by ASCII whitespace only.
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SPACE_AND_WORD_PATTERN = rf"\G[\x20\x09-\x0D]*+{_WORD_PATTERN}"

_SOURCES_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "source_no": pa.int64(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "budget": pa.int64(),
        "n_piles": pa.int64(),
        "stride": pa.int64(),
    }
)


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``volume`` times the corpus word count, using each word at most ``max_epochs`` times.

    A source's last block can end mid-document. With ``cut_documents``, that document is truncated at the block
    boundary; otherwise it is included in full if at least half of it fits.
    """

    volume: float = 1.5
    max_epochs: int = 2
    block_words: int = 16
    blocks_per_shard: int = 65_536
    seed: int = 0
    cut_documents: bool = False

    def __post_init__(self):
        if (
            self.volume < 0
            or min(self.max_epochs, self.block_words, self.blocks_per_shard) < 1
        ):
            raise ValueError(
                "volume must not be negative, and epochs, blocks and shards must be positive"
            )


def allocate_capped_shares(
    amount: float, weights: Sequence[float], caps: Sequence[int]
) -> list[float]:
    """Allocate ``amount`` in proportion to the weights, redistributing any excess over a cap to the other entries.

    If every entry with a nonzero weight reaches its cap, the remainder is left unallocated.
    """
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    shares = [0.0] * len(weights)
    nonzero_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight
    }
    remaining_amount = Fraction(amount)
    remaining_weight = sum(nonzero_weights.values())
    for index in sorted(
        nonzero_weights, key=lambda index: caps[index] / nonzero_weights[index]
    ):
        share = min(
            remaining_amount * nonzero_weights[index] / remaining_weight, caps[index]
        )
        shares[index] = float(share)
        remaining_amount = remaining_amount - share
        remaining_weight = remaining_weight - nonzero_weights[index]
    return shares


def apportion_sainte_lague(votes: Sequence[float], n_seats: int) -> list[int]:
    """Assign each seat to the highest quotient votes / (2 * seats held + 1), breaking ties by lowest index.

    Increasing ``n_seats`` never reduces an allocation. Runtime is independent of ``n_seats``: all but at most
    two seats per entry are guaranteed and are assigned up front.
    """
    total = sum(votes)
    if not total:
        return [0] * len(votes)
    seats = [int(vote / total * max(n_seats - len(votes), 0)) for vote in votes]

    def make_heap_entry(index: int) -> tuple[float, int]:
        return -votes[index] / (2 * seats[index] + 1), index

    heap = sorted(map(make_heap_entry, range(len(votes))))
    for _ in range(n_seats - sum(seats)):
        _, winner = heap[0]
        seats[winner] += 1
        heapq.heapreplace(heap, make_heap_entry(winner))
    return seats


def compute_shard_quotas(
    spark: SparkSession, targets: Sequence[float], n_blocks: int, blocks_per_shard: int
) -> DataFrame:
    """Return ``first_block`` and ``last_block`` for each ``shard`` and ``source_no`` with a nonzero quota.

    A quota is the increase in a source's allocation when the shard is added, so shards are computed independently.
    """

    def generate_quota_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in itertools.chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            blocks_before = apportion_sainte_lague(targets, shard * blocks_per_shard)
            blocks_after = apportion_sainte_lague(
                targets, min((shard + 1) * blocks_per_shard, n_blocks)
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "shard": shard,
                        "source_no": source_no,
                        "first_block": start,
                        "last_block": end - 1,
                    }
                    for source_no, (start, end) in enumerate(
                        zip(blocks_before, blocks_after)
                    )
                    if end > start
                ]
            )

    shards_df = spark.range(math.ceil(n_blocks / blocks_per_shard))
    return shards_df.mapInArrow(
        generate_quota_batches,
        "shard long, source_no long, first_block long, last_block long",
    )


def _apportion_blocks(
    sizes_df: DataFrame, weights: Weights, mix: MixConfig
) -> tuple[DataFrame, DataFrame]:
    """Return one ``_SOURCES_SCHEMA`` row per source, and the shard quotas.

    A source's ``budget`` is the number of words in its allocated blocks.
    """
    source_totals_df = sizes_df.groupBy("key.source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("words"),
        F.sum("copies").alias("docs"),
    )
    totals = source_totals_df.orderBy(F.asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources")
    if not isinstance(weights, Mapping):
        weights = dict(zip((row.source for row in totals), itertools.cycle(weights)))

    targets = allocate_capped_shares(
        mix.volume * sum(row.words for row in totals),
        [weights.get(row.source, 0) for row in totals],
        [mix.max_epochs * row.words for row in totals],
    )
    n_blocks = math.ceil(math.fsum(targets) / mix.block_words)
    n_shards = max(math.ceil(n_blocks / mix.blocks_per_shard), 1)
    block_counts = apportion_sainte_lague(targets, n_blocks)
    source_columns = {
        "source": [row.source for row in totals],
        "source_no": range(len(totals)),
        "source_size": [row.words for row in totals],
        "target": targets,
        "budget": [count * mix.block_words for count in block_counts],
        "n_piles": [math.isqrt(row.docs) for row in totals],
        "stride": [count // n_shards + 1 for count in block_counts],
    }
    spark = sizes_df.sparkSession
    quotas_df = compute_shard_quotas(spark, targets, n_blocks, mix.blocks_per_shard)
    return spark.createDataFrame(pa.table(source_columns, _SOURCES_SCHEMA)), quotas_df


def _assign_word_offsets(sizes_df: DataFrame, seed: int) -> DataFrame:
    """Explode each document's ``copies`` into rows and add ``offset``, the word offset in the source's seeded order.

    A source's n documents are hashed into sqrt(n) buckets (``pile``), and c duplicates of a row are split into
    sqrt(c) chunks (the ``bundle_*`` columns). This limits both cumulative sums to about sqrt(n) rows per window
    partition and avoids exploding all duplicates in a single bucket.
    """
    size = F.col("size")
    copies = F.col("copies")
    first_copy = F.col("first_copy")
    copies_per_chunk = F.ceil(F.sqrt(copies))
    words = F.col("bundle_words")
    bucketed_df = (
        sizes_df.withColumn(
            "first_copy", F.explode(F.sequence(F.lit(0), copies - 1, copies_per_chunk))
        )
        .withColumn("copies", F.least(copies_per_chunk, copies - first_copy))
        .withColumn("bundle_words", size * copies)
        .withColumn("draw", F.xxhash64(F.lit(seed), "key", first_copy))
        .withColumn("pile", F.pmod("draw", "n_piles"))
    )
    source_window = Window.partitionBy("source_no").orderBy("pile")
    bucket_offsets_df = (
        bucketed_df.groupBy("source_no", "pile")
        .agg(F.sum(words).alias("bundle_words"))
        .select(
            "source_no",
            "pile",
            (F.sum(words).over(source_window) - words).alias("pile_start"),
        )
    )
    bucket_window = Window.partitionBy("source_no", "pile").orderBy(
        "draw", "key", first_copy
    )
    return (
        bucketed_df.join(bucket_offsets_df, ["source_no", "pile"])
        .withColumn(
            "bundle_start",
            F.col("pile_start") + F.sum(words).over(bucket_window) - words,
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(0), copies - 1)))
        .select(
            *sizes_df.drop("copies").columns,
            (F.col("bundle_start") + F.col("copy") * size).alias("offset"),
        )
    )


def _document_key(id_col: str, text_col: str, source_col: str) -> Column:
    """Build a composite key that distinguishes documents with duplicate ids. Struct equality is null-safe per field."""
    source = F.col(source_col).cast("string").alias("source")
    return F.struct(
        F.col(id_col).alias("doc_id"), source, F.xxhash64(text_col).alias("text_hash")
    ).alias("key")


def select_blocks(
    docs_df: DataFrame,
    weights: Weights,
    mix: MixConfig = MixConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute how much of each document is sampled. Text is scanned once, and only ids and sizes are shuffled.

    Returns ``doc_id``, ``size`` in words, the source's ``source_size`` and ``target``, the sampled word count
    ``taken``, ``source``, the individual ``draws`` (``epoch``, starting ``shard``, ``words``), and the composite
    document ``key``. Targets are proportional to the weights and capped at ``max_epochs`` times the source size;
    any excess is redistributed by weight. Sources without a weight are not sampled. The result depends on the
    input rows and seed, not on partitioning; quotient ties go to the first source in code point order.

    Null or empty text has size 0 and is never sampled, and long text spans multiple blocks. Null is a valid source
    or id. Duplicate rows count as separate documents. Other columns are ignored, and empty input produces empty
    output. Invalid UTF-8 bytes count as word characters.
    """
    ensure_checkpoint_dir(docs_df.sparkSession)
    n_words = F.regexp_count(
        F.coalesce(text_col, F.lit("")), F.lit(_WORD_PATTERN)
    ).cast("long")
    sizes_df = (
        docs_df.select(
            _document_key(id_col, text_col, source_col), n_words.alias("size")
        )
        .groupBy("key", "size")
        .agg(F.count("*").alias("copies"))
        .checkpoint()
    )
    sources_df, quotas_df = _apportion_blocks(sizes_df, weights, mix)
    enriched_df = sizes_df.join(
        F.broadcast(sources_df), F.col("key.source").eqNullSafe(F.col("source"))
    )
    offsets_df = (
        _assign_word_offsets(enriched_df, mix.seed)
        .withColumn("row_no", F.monotonically_increasing_id())
        .checkpoint()
    )

    size = F.col("size")
    start = F.col("epoch") * F.col("source_size") + F.col("offset")
    remaining_budget = F.col("budget") - start
    sampled_df = (
        offsets_df.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(mix.max_epochs - 1)))
        )
        .withColumn(
            "words",
            (
                F.least(size, remaining_budget)
                if mix.cut_documents
                else F.when(2 * remaining_budget >= size, size)
            ),
        )
        .where(F.col("words") > 0)
        .withColumn("block", F.floor(start / mix.block_words))
    )

    # Binned range join: stride is roughly a source's per-shard quota, so an equi-join on bins leaves few candidates.
    first_bin, last_bin = (
        F.floor(F.col(block_col) / F.col("stride"))
        for block_col in ("first_block", "last_block")
    )
    quota_bins_df = quotas_df.join(F.broadcast(sources_df), "source_no").select(
        *quotas_df.columns, F.explode(F.sequence(first_bin, last_bin)).alias("stretch")
    )
    sorted_draws = F.sort_array(F.collect_list(F.struct("epoch", "shard", "words")))
    draws_df = (
        sampled_df.withColumn("stretch", F.floor(F.col("block") / F.col("stride")))
        .join(quota_bins_df, ["source_no", "stretch"])
        .where(F.col("block").between(F.col("first_block"), F.col("last_block")))
        .groupBy("row_no")
        .agg(F.sum("words").alias("taken"), sorted_draws.alias("draws"))
    )
    return offsets_df.join(draws_df, "row_no", "left").select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).alias("taken"),
        "source",
        F.coalesce("draws", F.array()).alias("draws"),
        "key",
    )


def mix_documents(
    docs_df: DataFrame,
    weights: Weights,
    mix: MixConfig = MixConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Build the mixed dataset, with ``shard``, ``epoch`` and a ``document`` struct for each ``select_blocks`` draw.

    The struct contains all input columns; truncation changes only the text. Text is shuffled once using hash
    partitioning, so every partition is a representative sample of the mix. Rows within a partition are sorted by
    shard, then by a seeded hash.
    """
    draws_df = select_blocks(
        docs_df, weights, mix, id_col, text_col, source_col
    ).select("key", "size", F.inline("draws"))
    keyed_df = docs_df.select(
        _document_key(id_col, text_col, source_col), F.struct("*").alias("document")
    )
    # Salt the join key to avoid skew: all draws of a heavily duplicated row share one key.
    draws_df, documents_df = salt_hot_keys(
        draws_df.checkpoint(), keyed_df.dropDuplicates(["key"]), ["key"]
    )
    mixed_df = documents_df.join(draws_df, ["key", "_salt"])
    if mix.cut_documents:
        text = F.col("document")[text_col]
        words = F.col("words")
        leading_words = F.slice(
            F.regexp_extract_all(text, F.lit(_SPACE_AND_WORD_PATTERN), 0),
            1,
            words.cast("int"),
        )
        truncated_text = F.when(
            words < F.col("size"), F.array_join(leading_words, "")
        ).otherwise(text)
        mixed_df = mixed_df.withColumn(
            "document", F.col("document").withField(text_col, truncated_text)
        )
    sort_key = F.xxhash64(F.lit(mix.seed), "epoch", "key")
    return mixed_df.sortWithinPartitions("shard", sort_key).select(
        "shard", "epoch", "document"
    )


def source_mixing(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each document's sampled word count and shard assignments for a mix 1.5 times the corpus size."""
    documents_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    shards = F.array_join(F.col("draws.shard").cast("array<string>"), ",")
    selection_df = select_blocks(
        documents_df, SOURCE_WEIGHTS, MixConfig(cut_documents=True)
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        shards.alias("shards"),
    )
    if output_dir is None:
        return selection_df
    selection_df.write.parquet(f"{output_dir}/mix_selection")
    return spark.read.parquet(f"{output_dir}/mix_selection")
