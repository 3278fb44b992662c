"""Skew-resistant joins and group aggregations that balance tasks when one key holds a large share of the rows.

Adaptive query execution (AQE) alone is not enough. It does not split a hot key if the other side was just
aggregated by that key or the result is about to be, it never splits a window partition, and it detects skew
by compressed size, which is small for large numbers of identical rows.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorstats.storage import checkpointed

# Keys are counted in hash slots, so the number of counts is bounded regardless of key cardinality.
_SLOTS_PER_TASK = 32

# Salts are hash-partitioned, so several are needed per task's share of rows to balance the load.
_SALTS_PER_TASK = 8
_MIN_ROWS_PER_SALT = 16

# A Bloom filter has at most 2**21 64-bit words regardless of its contents, which bounds the broadcast size.
_BLOOM_ADDRESS_BITS = 21
_BLOOM_NUM_HASHES = 3


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add aggregates over rows with equal non-null ``keys``, like a window function but for groups of any size.

    Each row is salted with its partition ID. Groups are partially aggregated before the shuffle, and the
    results are joined back on key and salt, so a hot group stays as distributed as it was in the input.
    """
    salted = checkpointed(rows.withColumn("_salt", F.spark_partition_id()))
    aggregated = salted.groupBy(*keys).agg(
        F.collect_set("_salt").alias("_salt"),
        *(column.alias(name) for name, column in aggregates.items())
    )
    return salted.join(
        aggregated.withColumn("_salt", F.explode("_salt")), [*keys, "_salt"]
    ).drop("_salt")


def salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a join with an extra ``_salt`` join key. Scans the keys of ``rows`` once.

    A key is hot if it has at least half the average rows per task. It gets salts in proportion to its row count,
    and its lookup rows are replicated for each salt. Salts are independent of row order, so a retried task
    sends each row to the same partition. Identical rows from one input partition therefore stay together,
    but that is no more data than a single task already held.
    """
    n_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slot = F.pmod(
        F.xxhash64(*(F.col(key).cast("string") for key in on)),
        F.lit(_SLOTS_PER_TASK * n_tasks),
    )
    row_counts = dict(rows.groupBy(slot).count().collect())
    rows_per_salt = max(
        sum(row_counts.values()) // (n_tasks * _SALTS_PER_TASK), _MIN_ROWS_PER_SALT
    )
    salt_counts = {
        slot_id: count // rows_per_salt for slot_id, count in sorted(row_counts.items())
    }
    hot_slots = {
        slot_id: n_salts
        for slot_id, n_salts in salt_counts.items()
        if 2 * n_salts >= _SALTS_PER_TASK
    }
    if not hot_slots:
        return rows.withColumn("_salt", F.lit(0)), lookup.withColumn("_salt", F.lit(0))

    salts_by_slot = F.map_from_arrays(
        F.lit(list(hot_slots)).cast("array<long>"), F.lit(list(hot_slots.values()))
    )
    n_salts = F.when(slot.isin(*hot_slots), salts_by_slot[slot]).otherwise(1)
    return (
        rows.withColumn("_salt", F.pmod(F.hash("*", F.spark_partition_id()), n_salts)),
        lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))),
    )


def _build_bloom_filter(lookup: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Return the Bloom filter's words and a join condition that matches rows whose key may be in ``lookup``."""
    key_hash = F.xxhash64(key)
    address = F.shiftrightunsigned(key_hash, 64 - _BLOOM_ADDRESS_BITS)
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BLOOM_NUM_HASHES)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)

    words = F.broadcast(
        lookup.groupBy(address.alias("_address")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (
        F.col(key).isNotNull()
        & (address == F.col("_address"))
        & (F.col("_bits").bitwiseAND(mask) == mask)
    )
    return words, might_contain


def with_bloom_flag(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column that is true if a row's key may be in ``lookup``. Key comparison is null-safe.

    This flags the rows instead of splitting them as ``split_by_bloom_filter`` does.
    """
    key_hash = F.xxhash64(*on).alias("_key")
    joined = rows.select("*", key_hash).join(
        *_build_bloom_filter(lookup.select(key_hash), "_key"), "left"
    )
    return joined.withColumn(flag_col, F.col("_bits").isNotNull()).drop(
        "_key", "_address", "_bits"
    )


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into candidates whose ``key`` may be in ``lookup`` and unmatched rows.

    This keeps most of a wide table out of a join that affects few of its rows. The filter's size is bounded,
    so the candidates include false positives: the rate is about 1% for ten million lookup keys and nearly 100%
    from two hundred million, where the join costs what it would without the filter. Null keys never match.
    The key must have the same type in both DataFrames.
    """
    words, might_contain = _build_bloom_filter(lookup, key)
    return rows.join(words, might_contain, "left_semi"), rows.join(
        words, might_contain, "left_anti"
    )


def split_by_composite_key(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Apply ``split_by_bloom_filter`` to a composite key. Key comparison is null-safe."""
    key_hash = F.xxhash64(*on)
    # Exploding a single-element array stops Spark from recomputing the hash for each probe.
    keyed = rows.withColumn("_key", F.explode(F.array(key_hash)))
    candidates, unmatched = split_by_bloom_filter(
        keyed, lookup.select(key_hash.alias("_key")), "_key"
    )
    return candidates.drop("_key"), unmatched.drop("_key")
