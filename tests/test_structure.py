"""Test iterative methods against direct solutions of the same small problems."""

import math
from collections import Counter

import numpy as np
import pytest

from halfstar.operators import graph
from halfstar.operators.clustering import cluster
from halfstar.plans import effects
from halfstar.session import create_small_df
from halfstar.sources.store import Store
from tests.brute import read_valid_ratings
from tests.compare import assert_rows_equal, rows_of
from tests.faults import recorded_writes
from tests.tables import generate_edge_case_tables, write_tables


def ends(row: tuple) -> tuple[tuple[str, int], tuple[str, int]]:
    return ("user", row[0]), ("movie", row[1])


def solve_joint_effects(rows: list[tuple]) -> list[tuple]:
    counts = Counter(key for row in rows for key in ends(row))
    column_index = {key: i for i, key in enumerate(counts)}
    design = np.zeros((len(rows), len(counts)))
    for i, row in enumerate(rows):
        design[i, [column_index[key] for key in ends(row)]] = 1
    ratings = np.array([row[2] for row in rows])
    penalties = np.diag([5 if entity == "user" else 2 for entity, _ in counts])
    solution = np.linalg.solve(
        design.T @ design + penalties, design.T @ (ratings - ratings.mean())
    )
    return [(*key, n, effect) for (key, n), effect in zip(counts.items(), solution)]


def test_joint_effects_converge_to_direct_solution_after_resume(
    spark, tmp_path, output
):
    # Many ratings for the same user-movie pair slow the convergence of alternating updates.
    ratings = (
        generate_edge_case_tables()["ratings"]
        + [(500, 500, 5.0)] * 300
        + [(500, 2, 1.0)]
    )
    input_dir = write_tables(tmp_path / "in", ratings=ratings)
    with pytest.raises(RuntimeError, match="not settled"):
        effects.fit_joint_effects(spark, input_dir, output, max_iterations=2)
    assert not Store(spark, output).read("joint_report").first().settled

    with recorded_writes() as writes:
        effects_df = effects.fit_joint_effects(spark, input_dir, output)
    report = Store(spark, output).read("joint_report").first()
    assert report.settled and report.iterations == 2 + writes.count("joint_iterations")
    assert_rows_equal(
        effects_df,
        solve_joint_effects(read_valid_ratings(input_dir)),
        tolerance=report.error_bound,
    )


def test_k_core_reads_fewer_edges_in_later_iterations(spark, caplog, monkeypatch):
    monkeypatch.setattr(graph, "MAX_BROADCAST_IDS", 100)
    chain_edges = [(i, movie_id) for i in range(4) for movie_id in (i, i + 1)]
    star_edges = [(i, 99) for i in range(10, 500)]
    edges_df = create_small_df(
        spark, chain_edges + star_edges, "user_id long, movie_id long"
    )
    with caplog.at_level("INFO", graph.log.name):
        assert all(
            vertices_df.isEmpty() for vertices_df in graph.find_k_core(edges_df, 2)
        )
    edges_read = [record.args[1] for record in caplog.records]
    assert (
        edges_read[0] == 498
        and edges_read[1] <= 8
        and edges_read == sorted(edges_read, reverse=True)
    )


def noise(num_users: int, num_movies: int, first_movie: float = 1.0) -> np.ndarray:
    weights = [first_movie, *[1.0] * (num_movies - 1)]
    return np.random.default_rng(0).normal(size=(num_users, num_movies)) * weights


EDGE_CASE_MATRICES = {
    "zero": np.zeros((3, 7)),
    "repeated values": 2 * np.eye(12),
    "rank one": np.outer(np.arange(1.0, 9), np.arange(-3.0, 4)),
    "rank three": noise(40, 3) @ noise(3, 70),
    "two rows": noise(2, 30),
    "few columns": noise(30, 13),
    "uneven columns": np.diag([1000.0, 30, 1, 0.3, 0.1, 0.05]),
    "a hot movie": noise(150, 120, first_movie=100),
    "an overwhelming movie": noise(150, 120, first_movie=30_000),
    "an overwhelming user": noise(60, 50, first_movie=30_000).T,
}


def compute_best_kmeans_cost(points: np.ndarray, k: int, restarts: int = 100) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(restarts):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            min_sq_distances = ((points[:, None] - centroids) ** 2).sum(2).min(1)
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=min_sq_distances / min_sq_distances.sum()),
                ]
            )
        for _ in range(30):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(2)
            labels = sq_distances.argmin(1)
            centroids = np.array(
                [points[labels == i].mean(0) for i in np.unique(labels)]
            )
        costs.append(sq_distances.min(1).sum())
    return min(costs)


def assert_good_clusters(
    members_df, clusters_df, vectors: dict[int, list[float]], max_cost_ratio: float
) -> None:
    keys, _, cluster_ids, distances = map(np.array, zip(*rows_of(members_df)))
    assert sorted(keys) == sorted(vectors) and set(cluster_ids) == set(range(1, 9))
    points = np.array([vectors[key] for key in keys])
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(0) for cluster_id in range(1, 9)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(keys)), cluster_ids - 1], abs=1e-9
    )
    assert np.mean(centroid_distances.argmin(1) == cluster_ids - 1) >= 0.97
    assert (distances**2).sum() <= max_cost_ratio * compute_best_kmeans_cost(points, 8)
    for row in clusters_df.collect():
        assert row["size"] == (cluster_ids == row.cluster_id).sum()
        assert row.centre == pytest.approx(centroids[row.cluster_id - 1], abs=1e-9)


@pytest.mark.parametrize("different", [1, 3, 8])
def test_low_cardinality_input_yields_one_cluster_per_distinct_vector(spark, different):
    vectors_df = spark.range(2000).selectExpr(
        "id", f"array(exp(-2 * least(id, {different - 1}))) AS x"
    )
    max_distances_df = (
        cluster(vectors_df, "x").members.groupBy("cluster_id").max("distance")
    )
    assert_rows_equal(max_distances_df, [(i + 1, 0.0) for i in range(different)])


def test_rare_outliers_in_large_dataset_form_singleton_clusters(spark):
    inlier_expr = "array(sin(id) / 150, cos(id * 3) / 150)"
    vectors_df = spark.range(300_007).selectExpr(
        "id", f"if(id < 7, array(5 * id + 5D, 1), {inlier_expr}) AS x"
    )
    sizes_df = cluster(vectors_df, "x").clusters.select("size")
    assert_rows_equal(sizes_df, [(300_000,), *[(1,)] * 7])
