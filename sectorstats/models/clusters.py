"""K-means clustering of areas by their sector shares of employment.

Spark's built-in k-means initialization depends on how rows are partitioned, so its clusters change with the file
layout. Here all randomness comes from a hash of the share vector, so the result is deterministic. Multiple runs are
initialized and fitted together. Each iteration scans all areas and collects only a few aggregates per run.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorstats.codes import DETAILED_SECTORS
from sectorstats.indicators.sector_figures import ALL_EMPLOYED
from sectorstats.operators.slicing import select_yearly_values
from sectorstats.storage import output_folder, scratch_table

# Pickle this module by value so the executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_N_INIT = 24
_N_CANDIDATES = 3
_MAX_ITERATIONS = 300
# A run continues while each iteration lowers its cost by more than this fraction.
_MIN_COST_IMPROVEMENT = 1e-3
# The lowest-cost run also continues while an iteration reassigns more than this fraction of the areas.
_MAX_REASSIGNED_FRACTION = 0.02
# Round shares to this many decimals so results don't depend on the order of distributed sums.
_DECIMALS = 12


def get_latest_sector_shares(cells: DataFrame) -> DataFrame:
    """Return each area's latest ``year`` with employment and ``mix``, its vector of sector shares in that year."""
    value = F.col("obs_value")
    persons = F.array(
        *(
            F.sum(F.when(F.col("nace_r2") == sector, value).otherwise(0.0))
            for sector in DETAILED_SECTORS
        )
    )
    shares = F.transform(
        "latest.persons", lambda x: F.round(x / F.col("latest.total"), _DECIMALS)
    )
    return (
        select_yearly_values(cells, ALL_EMPLOYED)
        .where(value > 0)
        .groupBy("geo", "year")
        .agg(persons.alias("persons"), F.sum(value).alias("total"))
        .groupBy("geo")
        .agg(F.max(F.struct("year", "persons", "total")).alias("latest"))
        .select("geo", "latest.year", shares.alias("mix"))
    )


def _to_weighted_points(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's distinct share vectors as matrix rows, and the number of areas with each vector."""
    return (
        batch["mix"].flatten().to_numpy().reshape(len(batch), -1),
        batch["count"].to_numpy(),
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    differences = points[:, None] - centroids
    return np.einsum("pcs,pcs->pc", differences, differences)


def _stable_argmin(costs: np.ndarray) -> np.ndarray:
    """Return ``argmin`` over the last axis, treating costs that differ only by floating-point error as ties."""
    return (costs <= costs.min(axis=-1, keepdims=True) * (1 + 1e-9)).argmax(axis=-1)


def _sample_candidates(points_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Sample candidate centroids for each run, weighting areas by squared distance to the nearest centroid.

    Dividing the weights by exponential noise and taking the maximum gives a weighted sample without a cumulative sum.
    """

    def sample_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, counts = _to_weighted_points(batch)
            noise = (
                batch["noise"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), _N_INIT, _N_CANDIDATES)
            )
            min_distances = [
                _squared_distances(points, c).min(axis=1) if len(c) else 1
                for c in centroids
            ]
            weights = np.stack(
                [counts * distance for distance in min_distances], axis=1
            )
            scores = (weights[:, :, None] / noise).reshape(len(batch), -1)
            samples = list(points[scores.argmax(axis=0)])
            yield pa.record_batch(
                {
                    "draw": np.arange(len(samples)),
                    "score": scores.max(axis=0),
                    "mix": samples,
                }
            )

    def exp_noise(draw: Column) -> Column:
        return -F.log(
            (
                F.pmod(F.xxhash64("mix", F.lit(centroids.shape[1]), draw), F.lit(2**40))
                + 0.5
            )
            / 2**40
        )

    samples_df = (
        points_df.withColumn(
            "noise",
            F.transform(
                F.sequence(F.lit(1), F.lit(_N_INIT * _N_CANDIDATES)), exp_noise
            ),
        )
        .mapInArrow(sample_partition, "draw long, score double, mix array<double>")
        .groupBy("draw")
        .agg(F.max(F.struct("score", "mix"))["mix"].alias("mix"))
    )
    return np.array([row.mix for row in sorted(samples_df.collect())]).reshape(
        _N_INIT, _N_CANDIDATES, -1
    )


def _add_centroid(points_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Perform one greedy k-means++ step, adding to each run the candidate that minimizes its total cost."""
    candidates = _sample_candidates(points_df, centroids)

    def sum_costs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = np.zeros((_N_INIT, _N_CANDIDATES))
        for points, counts in map(_to_weighted_points, batches):
            for run in range(_N_INIT):
                min_distances = _squared_distances(points, centroids[run]).min(
                    axis=1, initial=np.inf, keepdims=True
                )
                costs[run] += counts @ np.minimum(
                    min_distances, _squared_distances(points, candidates[run])
                )
        yield pa.record_batch({"draw": np.arange(costs.size), "cost": costs.ravel()})

    costs_df = (
        points_df.mapInArrow(sum_costs, "draw long, cost double")
        .groupBy("draw")
        .agg(F.sum("cost").alias("cost"))
    )
    costs = np.array([row.cost for row in sorted(costs_df.collect())]).reshape(
        _N_INIT, _N_CANDIDATES
    )
    return np.concatenate(
        [centroids, candidates[np.arange(_N_INIT), _stable_argmin(costs)][:, None]],
        axis=1,
    )


def _assign_clusters(
    df: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> np.ndarray:
    """Return the area count, cost, reassigned area count and summed share vector for each run and cluster."""
    n_runs, k, n_features = centroids.shape

    def sum_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_runs, k, 3 + n_features))
        for points, counts in map(_to_weighted_points, batches):
            for run in range(n_runs):
                distances = _squared_distances(points, centroids[run])
                labels = distances.argmin(axis=1)
                is_reassigned = labels != _squared_distances(
                    points, prev_centroids[run]
                ).argmin(axis=1)
                point_stats = np.column_stack(
                    [np.ones(len(points)), distances.min(axis=1), is_reassigned, points]
                )
                sums[run] += (counts * (labels == np.arange(k)[:, None])) @ point_stats
        yield pa.record_batch({"place": np.arange(sums.size), "total": sums.ravel()})

    stats_df = (
        df.mapInArrow(sum_stats, "place long, total double")
        .groupBy("place")
        .agg(F.sum("total").alias("total"))
    )
    return np.array([row.total for row in sorted(stats_df.collect())]).reshape(
        n_runs, k, -1
    )


def _fit_kmeans(
    points_df: DataFrame, initial_centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit all runs with Lloyd's algorithm and return the best run's assignment centroids and cluster means."""
    centroids = initial_centroids.copy()
    means = initial_centroids.copy()
    costs = np.full(_N_INIT, np.inf)
    active = np.arange(_N_INIT)
    for _ in range(_MAX_ITERATIONS):
        sums = _assign_clusters(points_df, means[active], centroids[active])
        n_areas, cost, n_reassigned = sums[:, :, :3].sum(axis=1).T
        all_nonempty = (sums[:, :, 0] > 0).all(axis=1)
        improved = cost < costs[active] * (1 - _MIN_COST_IMPROVEMENT)
        costs[active] = np.where(all_nonempty, cost, np.inf)
        best = _stable_argmin(costs)
        is_active = all_nonempty & (
            improved
            | ((active == best) & (n_reassigned > _MAX_REASSIGNED_FRACTION * n_areas))
        )
        active, sums = active[is_active], sums[is_active]
        if not len(active):
            return centroids[best], means[best]
        centroids[active] = means[active]
        means[active] = np.round(sums[:, :, 3:] / sums[:, :, :1], _DECIMALS)
    raise RuntimeError(f"the groups have not settled after {_MAX_ITERATIONS} passes")


def cluster_areas(df: DataFrame, k: int = 5) -> DataFrame:
    """Add ``cluster_id`` and the ``distance`` to the cluster mean. ``k`` is capped at the distinct vector count."""
    with scratch_table(df.groupBy("mix").count()) as points_df:
        n_distinct, n_features = points_df.agg(
            F.count("*"), F.max(F.size("mix"))
        ).first()
        if not n_distinct:
            return df.withColumns({"cluster_id": F.lit(0), "distance": F.lit(0.0)})
        initial_centroids = np.empty((_N_INIT, 0, n_features))
        for _ in range(min(k, n_distinct)):
            initial_centroids = _add_centroid(points_df, initial_centroids)
        centroids, means = _fit_kmeans(points_df, initial_centroids)

    def squared_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with("mix", centroid, lambda x, y: (x - y) * (x - y))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    def indexed_distance(centroid: Column, index: Column) -> Column:
        return F.struct(squared_distance(centroid), index.alias("number"))

    labelled_df = df.withColumn(
        "cluster_id",
        F.array_min(F.transform(F.lit(centroids.tolist()), indexed_distance))["number"],
    )
    return labelled_df.withColumn(
        "distance", F.sqrt(squared_distance(F.lit(means.tolist())[F.col("cluster_id")]))
    )


def area_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Cluster the areas, saving assignments to ``area_clusters`` and sizes and mean shares to ``cluster_means``."""
    cells = spark.read.parquet(f"{data_dir}/observations.parquet")
    output = output_folder(spark, output_dir)
    with scratch_table(get_latest_sector_shares(cells)) as shares_df:
        clustered_df = output.table("area_clusters").save(cluster_areas(shares_df, k))
    shares = (
        F.avg(F.col("mix")[i]).alias(f"share_{sector.lower()}")
        for i, sector in enumerate(DETAILED_SECTORS)
    )
    output.table("cluster_means").save(
        clustered_df.groupBy("cluster_id").agg(F.count("*").alias("n_areas"), *shares)
    )
    return clustered_df.drop("mix")
