"""Exact deduplication by 128-bit content hash, verified by byte comparison. Uses only built-in Spark functions.

A document's content is its UTF-8 text with each run of ASCII whitespace collapsed to one space, without trimming.
Among documents with identical content, the one with the smallest id is kept.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorstats.skew import salt_hot_keys, split_by_bloom_filter, with_group_aggregates

# Skip single spaces: they make up most of the whitespace, and replacing them would be a no-op.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

# DuckDB reference query for the job's output.
DUPLICATE_GROUPS_SQL = r"""
WITH contents AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM contents WINDOW same AS (PARTITION BY content)
"""


def _normalize_content(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), _WHITESPACE_PATTERN, " ").cast(
        "binary"
    )


def _split_duplicate_candidates(
    df: DataFrame, groups: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates and rows known to be unique, without shuffling any text."""
    # Key the Bloom filter on a hash of the id so that null ids are handled too.
    duplicate_id_hashes = groups.where(F.col("group_size") > 1).select(
        F.xxhash64("doc_id").alias("id_hash")
    )
    return split_by_bloom_filter(
        df.withColumn("id_hash", F.xxhash64("doc_id")), duplicate_id_hashes, "id_hash"
    )


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the content's ``text_sha256`` for each row.

    Rows are grouped by hash, then groups of two or more are compared byte for byte to detect hash collisions.
    Duplicates are collapsed before that shuffle, so groups can be arbitrarily large.

    Null text is treated as empty, and long text is compared in full. Repeated rows are each counted and get identical
    results. A null id is kept only if its group has no non-null id. Other columns are ignored, and empty input gives
    empty output. Invalid UTF-8 bytes are treated as replacement characters.
    """
    hashed_df = docs.select(
        F.col(id_col).alias("doc_id"),
        _normalize_content(F.col(text_col)).alias("content"),
    ).withColumns(
        {"hash": content_hash(F.col("content")), "text_sha256": F.sha2("content", 256)}
    )
    group_aggs = {"keep_id": F.min("doc_id"), "group_size": F.count("*")}
    groups = with_group_aggregates(
        hashed_df.drop("content"), ["hash"], **group_aggs
    ).checkpoint()

    candidates, _ = _split_duplicate_candidates(hashed_df, groups)
    distinct_contents = candidates.select("hash", "content").distinct()
    collisions = (
        distinct_contents.groupBy("hash")
        .count()
        .where(F.col("count") > 1)
        .select("hash")
        .checkpoint()
    )

    if collisions.count():
        candidates, salted_collisions = salt_hot_keys(candidates, collisions, ["hash"])
        colliding_df = candidates.join(
            salted_collisions, ["hash", "_salt"], "left_semi"
        )
        regrouped = with_group_aggregates(
            colliding_df, ["hash", "content"], **group_aggs
        ).select(groups.columns)
        groups, salted_collisions = salt_hot_keys(groups, collisions, ["hash"])
        groups = (
            groups.join(salted_collisions, ["hash", "_salt"], "left_anti")
            .drop("_salt")
            .unionByName(regrouped)
        )

    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return groups.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged. Repeated rows appear once.

    Rows are grouped by hash, and only text in groups of two or more is shuffled for byte comparison. Spark also
    selects the first row of each group before that shuffle, so each task emits one row per group regardless of how
    many duplicates it reads.
    """
    df = docs.select(
        F.struct("*").alias("row"),
        F.col(id_col).alias("doc_id"),
        _normalize_content(F.col(text_col)).alias("content"),
    )
    df = df.withColumn("hash", content_hash(F.col("content")))
    groups = with_group_aggregates(
        df.select("doc_id", "hash"), ["hash"], group_size=F.count("*")
    )
    candidates, unique_df = _split_duplicate_candidates(df, groups)
    window = Window.partitionBy("hash", "content")
    row_number = F.row_number().over(
        window.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64(F.col("row")[text_col]))
    )
    deduplicated_df = candidates.withColumn("place", row_number).where(
        F.col("place") == 1
    )
    return unique_df.select("row.*").union(deduplicated_df.select("row.*"))


def exact_dedup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each document to the one kept from its group of exact duplicates."""
    documents = spark.read.parquet(f"{input_dir}/documents.parquet")
    duplicate_groups = find_exact_duplicates(documents)
    if output_dir is None:
        return duplicate_groups
    duplicate_groups.write.parquet(f"{output_dir}/exact_copies")
    return spark.read.parquet(f"{output_dir}/exact_copies")
