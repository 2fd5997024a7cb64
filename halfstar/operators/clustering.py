"""K-means clustering with robust initialisation.

Candidate centres are sampled from all rows over several rounds, in proportion to their squared
distance from earlier candidates, so even small outlying groups get one (Bahmani et al., "Scalable
K-Means++", 2012). Each candidate then represents the rows nearest to it. Many restarts on that
small weighted summary give a few good initialisations, which are refined together over all rows
until they converge.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from halfstar.functions.hashing import uniform
from halfstar.operators.dense import as_matrix, sum_over_rows
from halfstar.session import create_small_df
from halfstar.sources.scratch import materialize, release

# Number of sampling rounds, and number of candidate centres sampled per round.
SAMPLING_ROUNDS = 4
CANDIDATES_PER_ROUND = 128

# Number of local k-means runs on the candidates, and how many of the best are refined on all rows.
RESTARTS = 150
STARTS = 4


class ClusteringResult(NamedTuple):
    """Row assignments (`cluster_id`, `distance`) and per-cluster `size` and mean `centre`."""

    members: DataFrame
    clusters: DataFrame


def _find_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared distance to it."""
    sq_distances = np.empty((len(centres), len(points)))
    for row, centre in zip(sq_distances, centres):
        deltas = points - centre
        np.einsum("pd,pd->p", deltas, deltas, out=row)
    return sq_distances.argmin(0), sq_distances.min(0)


def _compute_cluster_stats(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return the total weight, cost and weighted sum of the points assigned to each centre."""
    labels, sq_distances = _find_nearest_centres(points, centres)
    sums = (
        np.bincount(labels, weights * values, len(centres))
        for values in (1, sq_distances, *points.T)
    )
    return np.column_stack(list(sums))


def _update_centres(tally: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each cluster's mean from its statistics; empty clusters keep their current centre."""
    sizes = tally[:, :1]
    return np.divide(tally[:, 2:], sizes, out=centres.copy(), where=sizes > 0)


def _run_local_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run k-means++ once on distinct weighted points and return the cost and centres."""
    centres = rng.choice(points, 1, p=weights / weights.sum())
    while len(centres) < k:
        point_costs = weights * _find_nearest_centres(points, centres)[1]
        probabilities = point_costs / point_costs.sum() if point_costs.any() else None
        centres = np.vstack([centres, rng.choice(points, p=probabilities)])
    cost = np.inf
    while True:
        stats = _compute_cluster_stats(points, weights, centres)
        previous_cost, cost = cost, stats[:, 1].sum()
        if cost >= previous_cost * (1 - 1e-4):
            return cost, centres
        centres = _update_centres(stats, centres)


def _sample_candidates(
    points_df: DataFrame, sampled: list[list[float]]
) -> list[list[float]]:
    """Sample more points without replacement, by weight times squared distance from `sampled`."""

    def compute_sort_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sq_distances = (
                _find_nearest_centres(as_matrix(batch["point"]), np.array(sampled))[1]
                if sampled
                else 1.0
            )
            rates = batch["weight"].to_numpy() * sq_distances
            # Taking the smallest exponential variates at these rates gives a weighted sample.
            sort_keys = (
                -np.log1p(-batch["draw"].to_numpy()[rates > 0]) / rates[rates > 0]
            )
            yield pa.record_batch(
                {"point": batch["point"].filter(rates > 0), "wait": sort_keys}
            )

    random_df = points_df.withColumn("draw", uniform(["point"], seed=len(sampled)))
    keyed_df = random_df.mapInArrow(
        compute_sort_keys, "point array<double>, wait double"
    )
    return [row.point for row in keyed_df.orderBy("wait").take(CANDIDATES_PER_ROUND)]


def _starts(df: DataFrame, vector_col: str, k: int) -> np.ndarray:
    """Return the sets of initial centres from the best local k-means runs on the candidates.

    Each set has fewer than `k` centres if there are fewer than `k` distinct points.
    """
    # Rounding to single precision hides summation-order differences, so sampling is reproducible.
    point = col(vector_col).cast("array<float>").cast("array<double>").alias("point")
    points_df, sampled = (
        materialize(df.groupBy(point).agg(count("*").alias("weight"))),
        [],
    )
    while len(sampled) < max(SAMPLING_ROUNDS * CANDIDATES_PER_ROUND, 4 * k):
        sampled += (new_candidates := _sample_candidates(points_df, sampled))
        if len(new_candidates) < CANDIDATES_PER_ROUND:
            break
    release(points_df)
    if not sampled:
        return np.empty(0)
    candidates = np.array(sampled)
    stats = sum_over_rows(
        df,
        vector_col,
        lambda block: _compute_cluster_stats(block, np.ones(len(block)), candidates),
    )
    stats = stats.reshape(len(candidates), -1)
    weighted_points = (_update_centres(stats, candidates), stats[:, 0])
    rng = np.random.default_rng(0)
    centres_by_cost = dict(
        _run_local_kmeans(*weighted_points, min(k, len(sampled)), rng)
        for _ in range(RESTARTS)
    )
    return np.array(
        [centres_by_cost[cost] for cost in sorted(centres_by_cost)[:STARTS]]
    )


def _refine_centres(
    df: DataFrame, vector_col: str, initial_centres: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Refine each initialisation on all rows and return the lowest-cost centres and their stats.

    Every iteration that reassigns rows lowers that run's cost, so all runs converge.
    """
    previous, current, run_stats = initial_centres, initial_centres, None
    while True:

        def compute_iteration_stats(
            points: np.ndarray,
            previous: np.ndarray = previous,
            current: np.ndarray = current,
        ) -> np.ndarray:
            reassigned = (
                _find_nearest_centres(points, a)[0]
                != _find_nearest_centres(points, b)[0]
                for a, b in zip(previous, current)
            )
            sums = (
                _compute_cluster_stats(points, np.ones(len(points)), centres)
                for centres in current
            )
            return np.array(
                [np.append(stats, mask.sum()) for stats, mask in zip(sums, reassigned)]
            )

        sums = sum_over_rows(df, vector_col, compute_iteration_stats).reshape(
            len(initial_centres), -1
        )
        if (
            run_stats is not None
            and sums[:, -1].max() <= tolerance * run_stats[0, :, 0].sum()
        ):
            best_run = run_stats[:, :, 1].sum(1).argmin()
            return previous[best_run], run_stats[best_run]
        run_stats = sums[:, :-1].reshape(*initial_centres.shape[:2], -1)
        previous, current = current, np.array(
            list(map(_update_centres, run_stats, current))
        )


def cluster(
    df: DataFrame, vector_col: str, k: int = 8, tolerance: float = 0.01
) -> ClusteringResult:
    """Cluster rows by an array column into `k` clusters, capped at the number of distinct vectors.

    Cluster IDs start at 1, and `distance` is measured to the mean of the row's cluster. `tolerance`
    is the maximum fraction of rows that may be closer to another cluster's mean.
    """
    spark, df = df.sparkSession, materialize(df)
    members_schema = (
        f"{df.drop(vector_col).schema.toDDL()}, cluster_id int, distance double"
    )
    clusters_schema = "cluster_id int, size long, centre array<double>"
    initial_centres = _starts(df, vector_col, k)
    if not len(initial_centres):
        return ClusteringResult(
            create_small_df(spark, [], members_schema),
            create_small_df(spark, [], clusters_schema),
        )
    centres, stats = _refine_centres(df, vector_col, initial_centres, tolerance)
    means = _update_centres(stats, centres)

    def assign_clusters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = as_matrix(batch[vector_col])
            labels, _ = _find_nearest_centres(points, centres)
            distances = np.linalg.norm(points - means[labels], axis=1)
            batch = batch.append_column("cluster_id", pa.array(labels + 1, pa.int32()))
            yield batch.append_column("distance", pa.array(distances)).drop_columns(
                vector_col
            )

    cluster_rows = [
        (i + 1, int(stats[i, 0]), mean.tolist()) for i, mean in enumerate(means)
    ]
    return ClusteringResult(
        df.mapInArrow(assign_clusters, members_schema),
        create_small_df(spark, cluster_rows, clusters_schema),
    )
