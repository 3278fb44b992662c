"""Hard negative mining for contrastive training, using exact integer inner products.

A hard negative has a different label from the anchor. It scores far enough below a positive that it is unlikely to be
a mislabelled positive, but high enough to provide a useful training signal.

Anchors and rows are hash-partitioned into blocks of bounded size, and each task scores one anchor block against one row
block. The components of several rows are packed into the bit fields of one wide integer (Kronecker substitution), so a
single multiplication by an anchor component covers all of them. Each task emits only its top-ranked rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorstats.storage import materialized, result_of

_MAX_LONG = 2**63 - 1
_WORD_BITS = 63

# Number of fields per arbitrary-precision Python integer, used when a machine word can't hold two fields.
_FIELDS_PER_BIG_INTEGER = 32


@dataclass(frozen=True)
class MiningConfig:
    """Hard negative mining parameters.

    Each component x is quantized to ``floor(scale * x)``. An anchor gets up to ``positives`` rows with the same label
    and, for each positive, up to ``negatives`` rows scoring between ``min_percent`` and ``max_percent`` of its score.
    ``block_rows`` is the approximate number of anchors or rows per block; it limits task size without affecting results.
    """

    scale: int = 256
    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    block_rows: int = 16_384

    def __post_init__(self):
        if (
            min(self.scale, self.positives, self.negatives, self.block_rows) < 1
            or self.min_percent > self.max_percent
        ):
            raise ValueError(
                "all sizes must be positive, and min_percent may not exceed max_percent"
            )


class PackedVectors:
    """Integer vectors packed into wide integers, for inner products with anchors whose L1 norm is at most ``reach``.

    A bias makes every component non-negative, and each field is wide enough for any score plus the bound on all scores.
    Carries and borrows between fields therefore cancel in the final sum, and the scores unpack exactly.
    """

    def __init__(self, vectors: np.ndarray, reach: int):
        self._n_vectors, n_components = vectors.shape
        self._bias = int(np.abs(vectors).max(initial=1))
        self._bound = self._bias * max(reach, 1)
        self.field_bits = (2 * self._bound).bit_length()
        fits_in_word = 2 * self.field_bits <= _WORD_BITS
        self.n_fields = (
            _WORD_BITS // self.field_bits if fits_in_word else _FIELDS_PER_BIG_INTEGER
        )
        self._type = np.int64 if fits_in_word else object

        self._shifts = (np.arange(self.n_fields) * self.field_bits).astype(self._type)
        self._ones = int((1 << self._shifts).sum())
        biased = np.zeros(
            (-(-len(vectors) // self.n_fields) * self.n_fields, n_components),
            self._type,
        )
        biased[: len(vectors)] = vectors.astype(self._type) + self._bias
        self._wide = sum(
            biased[field :: self.n_fields] << shift
            for field, shift in enumerate(self._shifts)
        )

    def scores(self, anchor: np.ndarray) -> np.ndarray:
        """Return the inner product of each vector with the anchor."""
        anchor = anchor.astype(self._type)
        sums = (
            self._wide @ anchor
            + (self._bound - self._bias * int(anchor.sum())) * self._ones
        )
        fields = (sums[:, None] >> self._shifts) & ((1 << self.field_bits) - 1)
        return fields.ravel()[: self._n_vectors] - self._bound


def _quantize_vectors(
    vectors: pa.ChunkedArray, n_components: int, scale: int
) -> np.ndarray:
    """Quantize vectors into an integer matrix, zero-padding each row to ``n_components``."""
    quantized = np.zeros((len(vectors), n_components))
    has_value = (
        np.arange(n_components) < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    quantized[has_value] = np.floor(
        pc.list_flatten(vectors).to_numpy().astype(np.float64) * scale
    )
    return (
        quantized.astype(np.int64)
        if np.abs(quantized).max(initial=0) < 2**31
        else np.frompyfunc(int, 1, 1)(quantized)
    )


def _score(
    anchors: pa.Table, rows: pa.Table, scale: int
) -> Iterator[tuple[dict, np.ndarray]]:
    """Return an iterator that pairs each anchor with its scores against all rows."""
    n_components = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 0
        for table in (anchors, rows)
    )
    queries, vectors = (
        _quantize_vectors(table["vector"], n_components, scale)
        for table in (anchors, rows)
    )
    packed = PackedVectors(vectors, int(np.abs(queries).sum(axis=1).max(initial=0)))
    return zip(anchors.drop_columns("vector").to_pylist(), map(packed.scores, queries))


def _select_top_n(
    ids: np.ndarray,
    scores: np.ndarray,
    is_eligible: np.ndarray,
    low: int,
    high: int,
    n: int,
) -> np.ndarray:
    """Return id and score of the top ``n`` eligible rows scoring in ``[low, high]``. ``ids`` must be sorted ascending."""
    (indices,) = (
        is_eligible
        & (scores >= max(low, -_MAX_LONG))
        & (scores <= min(high, _MAX_LONG))
    ).nonzero()
    if len(indices) > n:
        indices = indices[scores[indices] >= np.partition(scores[indices], -n)[-n]]
    indices = indices[np.argsort(-scores[indices], kind="stable")[:n]]
    return np.column_stack([ids[indices], scores[indices].astype(np.int64)])


# Per-task search output: tuples of key column values, each paired with an array of (id, score) matches.
SearchResults = Iterator[tuple[tuple[int, ...], np.ndarray]]


def _find_positives(
    anchors: pa.Table, rows: pa.Table, mining: MiningConfig
) -> SearchResults:
    for label in pc.unique(anchors["label"]):
        label_anchors, label_rows = (
            table.filter(pc.equal(table["label"], label)) for table in (anchors, rows)
        )
        ids = label_rows["id"].to_numpy()
        for anchor, scores in _score(label_anchors, label_rows, mining.scale):
            yield (anchor["id"],), _select_top_n(
                ids,
                scores,
                ids != anchor["id"],
                -_MAX_LONG,
                _MAX_LONG,
                mining.positives,
            )


def _find_negatives(
    anchors: pa.Table, rows: pa.Table, mining: MiningConfig
) -> SearchResults:
    ids = rows["id"].to_numpy()
    labels = rows["label"].to_numpy()
    for anchor, scores in _score(anchors, rows, mining.scale):
        has_different_label = labels != anchor["label"]
        for positive_id, score in map(dict.values, anchor["positives"]):
            low = -(-mining.min_percent * score // 100)
            high = mining.max_percent * score // 100
            yield (anchor["id"], positive_id, score), _select_top_n(
                ids, scores, has_different_label, low, high, mining.negatives
            )


def _search_blocks(
    anchors: DataFrame,
    rows: DataFrame,
    mining: MiningConfig,
    search_fn: Callable[..., SearchResults],
    columns: list[str],
) -> DataFrame:
    """Apply ``search_fn`` to every pair of anchor and row blocks, and add each match's ``rank`` across all blocks."""

    def search_tile(anchor_block: pa.Table, row_block: pa.Table) -> pa.Table:
        results = [np.empty((0, len(columns)), np.int64)]
        for key, matches in search_fn(anchor_block, row_block.sort_by("id"), mining):
            results.append(
                np.column_stack(
                    [np.broadcast_to(key, (len(matches), len(key))), matches]
                )
            )
        return pa.table(list(np.concatenate(results).T), columns)

    def assign_tiles(df: DataFrame, block_col: str, other_block_col: str) -> DataFrame:
        other_block_ids = F.explode(
            F.sequence(F.lit(0), F.lit(n_blocks[other_block_col] - 1))
        )
        return df.withColumn(
            block_col, F.pmod(F.hash("id"), F.lit(n_blocks[block_col]))
        ).withColumn(other_block_col, other_block_ids)

    tile_cols = ["anchor_block", "row_block"]
    n_blocks = {
        name: df.count() // mining.block_rows + 1
        for name, df in zip(tile_cols, (anchors, rows))
    }
    *key_cols, match_id_col, score_col = columns
    return (
        assign_tiles(anchors, *tile_cols)
        .groupBy(tile_cols)
        .cogroup(assign_tiles(rows, *reversed(tile_cols)).groupBy(tile_cols))
        .applyInArrow(search_tile, ", ".join(f"{name} long" for name in columns))
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy(key_cols).orderBy(F.desc(score_col), match_id_col)
            ),
        )
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Mine (anchor, positive, hard negative) training triplets.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Each row matching ``is_anchor`` is scored against all rows. Matches are ranked by descending score, with ties broken
    by the smaller id. See ``MiningConfig`` for the selection criteria; by default, a positive with a score below zero
    gets no negatives. Anchors and positives without negatives produce no output rows.

    Rows with a null id, label, vector or component, or with a component that isn't finite after scaling, are excluded,
    as are pairs whose score overflows a bigint. Short and empty vectors are zero-padded. Rows are deduplicated by id,
    keeping the smallest by label and vector. Other columns are ignored, and empty input gives empty output.
    """

    def is_finite(component: Column) -> Column:
        return F.abs(component.cast("double") * mining.scale) < float("inf")

    def build_triplets() -> DataFrame:
        input_cols = {
            "id": F.col(id_col).cast("long"),
            "label": F.col(label_col),
            "vector": F.col(vector_col),
        }
        rows = materialized(
            embeddings.select(
                *(column.alias(name) for name, column in input_cols.items()),
                is_anchor.alias("is_anchor"),
            )
            .where(
                F.col("id").isNotNull()
                & F.col("label").isNotNull()
                & F.forall("vector", is_finite)
            )
            .groupBy("id")
            .agg(F.min(F.struct("label", "vector", "is_anchor")).alias("least"))
            .select("id", "least.*")
        )
        anchors = rows.where(F.col("is_anchor")).drop("is_anchor")
        rows = rows.drop("is_anchor")
        positive_cols = ["positive_id", "positive_score"]
        anchors_with_positives = materialized(
            _search_blocks(
                anchors, rows, mining, _find_positives, ["id", *positive_cols]
            )
            .where(F.col("rank") <= mining.positives)
            .groupBy("id")
            .agg(F.collect_list(F.struct(*positive_cols)).alias("positives"))
            .join(anchors.hint("merge"), "id")
        )
        columns = ["anchor_id", *positive_cols, "negative_id", "negative_score"]
        return (
            _search_blocks(
                anchors_with_positives, rows, mining, _find_negatives, columns
            )
            .where(F.col("rank") <= mining.negatives)
            .select(
                "anchor_id",
                "positive_id",
                "rank",
                "negative_id",
                "positive_score",
                "negative_score",
            )
        )

    return result_of(embeddings.sparkSession, build_triplets)


def hard_negatives(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, every: int = 100
) -> DataFrame:
    """Mine training triplets for each row of ``embeddings`` whose id is divisible by ``every``."""
    embeddings = spark.read.parquet(f"{input_dir}/embeddings.parquet")
    triplets = mine_hard_negatives(embeddings, F.col("vec_id") % every == 0)
    if output_dir is None:
        return triplets
    triplets.write.parquet(f"{output_dir}/hard_negatives")
    return spark.read.parquet(f"{output_dir}/hard_negatives")
