"""Skew-safe joins for unaggregated data, where a single join key may account for a large fraction of the rows.

Small lookups are broadcast; for larger ones, hot keys are salted. A large lookup with unique keys is bucketed
instead: the input rows are shuffled to match its buckets, and only the lookup rows for hot keys are broadcast.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorstats.session import estimate_size_bytes
from sectorstats.skew import salt_hot_keys, split_by_composite_key
from sectorstats.storage import materialized
from sectorstats.storage.buckets import materialize_bucketed

# Tiny lookups such as code lists are broadcast even when automatic broadcast joins are disabled.
_ALWAYS_SMALL_BYTES = 64 * 1024

# The broadcast threshold applies to compressed files; a lookup's uncompressed rows may be this many times larger.
_TYPICAL_COMPRESSION_RATIO = 8

# Pushing down a longer IN list would skip little data anyway.
_MAX_PUSHDOWN_VALUES = 1000


def _check_broadcastable(
    lookup: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, bool]:
    """The lookup, and whether it may be broadcast under ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's estimate is that of the compressed files behind a table, whatever is filtered out of them,
    so it is trusted only well below the limit. Any other lookup is written and its rows are measured.
    """
    threshold = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    limit = max(threshold, _ALWAYS_SMALL_BYTES)
    if estimate_size_bytes(lookup) <= limit // 3:
        return lookup, True
    materialized_df = materialize(lookup)
    if estimate_size_bytes(materialized_df) > limit:
        return materialized_df, False
    (uncompressed_bytes,) = materialized_df.agg(
        F.sum(F.octet_length(F.struct("*").cast("string")))
    ).first()
    if (uncompressed_bytes or 0) <= limit * _TYPICAL_COMPRESSION_RATIO:
        return materialized_df, True
    # Force a sort-merge join; Spark would otherwise broadcast this lookup because its files are small.
    return materialized_df.hint("merge"), False


def _broadcast_or_salt(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], read_once: bool = False
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Prepare both sides for a broadcast or salted join and return them with the join keys."""
    lookup, can_broadcast = _check_broadcastable(lookup, materialized)
    if can_broadcast:
        return rows, F.broadcast(lookup), list(on)
    return *salt_hot_keys(materialized(rows) if read_once else rows, lookup, on), [
        *on,
        "_salt",
    ]


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    read_once: bool = False,
) -> DataFrame:
    """Run ``rows.join(lookup, on, how)`` as an inner or any left join, handling key skew in ``rows``.

    Detecting hot keys takes an extra pass over the rows. With ``read_once`` they are materialized first, which
    helps if they are a small subset of a large table or expensive to compute.
    """
    rows, lookup, on = _broadcast_or_salt(rows, lookup, on, read_once)
    return rows.join(lookup, on, how).drop("_salt")


def split_hot_keys(
    rows: DataFrame, on: Sequence[str], n_buckets: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the hot keys, their rows, and the remaining rows.

    A key is hot if it has more than half an average bucket's rows, so there are fewer than ``2 * n_buckets`` of them.
    """
    # Materialize first, or Spark would constant-fold a literal join key and the keys would not match the bucketing.
    rows = materialized(rows)
    counts = materialized(rows.groupBy(*on).agg(F.count("*").alias("_n_rows")))
    (n_rows,) = counts.agg(F.sum("_n_rows")).first()
    hot_keys = counts.where(F.col("_n_rows") > (n_rows or 0) // (2 * n_buckets)).drop(
        "_n_rows"
    )
    # Compare as structs for null-safe equality. Keys with nulls never match the lookup but can still be hot.
    keys_df = F.broadcast(hot_keys.select(F.struct(*on).alias("_key")))
    is_hot = F.struct(*on) == F.col("_key")
    return (
        hot_keys,
        rows.join(keys_df, is_hot, "left_semi"),
        rows.join(keys_df, is_hot, "left_anti"),
    )


def join_bucketed_lookup(
    hot_keys: DataFrame, hot_df: DataFrame, non_hot_df: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Left join the output of ``split_hot_keys`` to a bucketed lookup with one row per key.

    Non-hot rows are shuffled to the lookup's buckets unless already bucketed the same way. Hot rows are never shuffled.
    """
    on = hot_keys.columns
    hot_lookup = F.broadcast(lookup.join(F.broadcast(hot_keys), on, "left_semi"))
    return non_hot_df.join(lookup.hint("merge"), on, "left").union(
        hot_df.join(hot_lookup, on, "left")
    )


def skew_safe_left_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    is_wanted: Column,
    min_buckets: int = 1,
) -> DataFrame:
    """Left join to a lookup with one row per key, handling key skew. Rows not matching ``is_wanted`` may get nulls.

    Only rows matching ``is_wanted`` are shuffled. If the lookup was just aggregated by the join keys, bucketing reuses
    that shuffle, unless ``min_buckets`` exceeds the session's shuffle partitions.
    """
    n_buckets = max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), min_buckets
    )
    lookup, can_broadcast = _check_broadcastable(
        lookup, lambda df: materialize_bucketed(df, on, n_buckets)
    )
    if can_broadcast:
        return rows.join(F.broadcast(lookup), list(on), "left")
    joined_df = join_bucketed_lookup(
        *split_hot_keys(rows.where(is_wanted), on, n_buckets), lookup
    )
    return joined_df.unionByName(
        rows.where(~is_wanted.eqNullSafe(True)), allowMissingColumns=True
    )


def prune_for_join(
    clustered_df: DataFrame, other_df: DataFrame, column: str
) -> DataFrame:
    """Filter a table clustered by ``column`` to the join keys in ``other_df``, if there are few enough to push down."""
    values = [
        value
        for (value,) in other_df.select(column)
        .dropna()
        .distinct()
        .take(_MAX_PUSHDOWN_VALUES + 1)
    ]
    return (
        clustered_df
        if len(values) > _MAX_PUSHDOWN_VALUES
        else clustered_df.where(F.col(column).isin(values))
    )


def _filter_by_join(
    cells: DataFrame, other_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    key_pairs = {name: (F.col(f"cell.{name}"), F.col(f"other.{name}")) for name in on}
    conditions = [
        lhs.eqNullSafe(rhs) if name == "nace_r2" else lhs == rhs
        for name, (lhs, rhs) in key_pairs.items()
    ]
    return (
        cells.alias("cell").join(other_df.alias("other"), conditions, how).drop("_salt")
    )


def matching(cells: DataFrame, other_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Semi join ``cells`` to ``other_df`` on the given keys, using null-safe equality for ``nace_r2``."""
    return _filter_by_join(
        *_broadcast_or_salt(cells, other_df.select(*on).distinct(), on), "left_semi"
    )


def anti_join(
    cells: DataFrame, other_df: DataFrame, on: Sequence[str], few_match: bool = False
) -> DataFrame:
    """Return the cells with no match in ``other_df``, the complement of ``matching``.

    If ``few_match`` is set and the keys are too large to broadcast, a Bloom filter lets most rows skip the shuffle.
    """
    keys = other_df.select(*on).distinct()
    if not few_match:
        return _filter_by_join(*_broadcast_or_salt(cells, keys, on), "left_anti")
    keys, can_broadcast = _check_broadcastable(keys, materialized)
    if can_broadcast:
        return _filter_by_join(cells, F.broadcast(keys), on, "left_anti")
    candidates, unmatched = split_by_composite_key(cells, other_df, on)
    return unmatched.union(
        _filter_by_join(
            *salt_hot_keys(materialized(candidates), keys, on),
            [*on, "_salt"],
            "left_anti",
        )
    )
