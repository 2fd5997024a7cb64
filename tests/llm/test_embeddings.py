"""Test that HNSW search matches brute force and links no pair below the similarity threshold."""

import numpy as np
import pytest

from halfstar.llm.embeddings import (
    SearchConfig,
    _build_index,
    _Shard,
    find_near_duplicate_vectors,
)
from halfstar.llm.hnsw import HnswGraph
from halfstar.session import create_small_df
from tests.compare import assert_rows_equal, rows_of
from tests.llm import plain
from tests.llm.corpora import with_clashing_columns


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_vectors_at_cosine(rng, vectors: np.ndarray, cosines) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(1, keepdims=True)
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def create_embeddings_df(spark, rows):
    return create_small_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)


def run_similarity_grouping(
    spark, vectors: np.ndarray, config: SearchConfig = SearchConfig()
) -> tuple[np.ndarray, list]:
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    groups_df, audits_df = find_near_duplicate_vectors(embeddings_df, search=config)
    return np.array(sorted(rows_of(groups_df))), audits_df.collect()


def group_by_brute_force(vectors: np.ndarray) -> np.ndarray:
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    components = plain.find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return np.array(
        [
            (i, adjacency[i].sum() - 1, min_id, i == min_id)
            for i, min_id in components.items()
        ]
    )


def test_hnsw_graph_is_layered_and_wider_beam_improves_recall():
    rng = np.random.default_rng(0)
    vectors = normalize_vectors(rng.normal(size=(3000, 48))).astype(np.float32)
    graph = HnswGraph.build(vectors, degree=8, beam=32)
    assert [len(layer) for layer in graph.layers] == [12, 188, 3000]
    queries = generate_vectors_at_cosine(rng, vectors[-300:], 0.9).astype(np.float32)
    narrow_hits, wide_hits = (
        graph.search(queries, beam)[0][:, 0] == range(2700, 3000) for beam in (2, 96)
    )
    assert narrow_hits.mean() < 0.9 and wide_hits.mean() > 0.98


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    originals = normalize_vectors(rng.normal(size=(3000, 48)))
    near_duplicates = generate_vectors_at_cosine(
        rng, originals[:1000], rng.uniform(0.88, 0.92, 1000)
    )
    vectors = np.vstack([originals, near_duplicates]) * rng.uniform(0.1, 10, (4000, 1))
    actual, audits = run_similarity_grouping(
        spark, vectors, SearchConfig(first_beam=2, shard_size=800)
    )
    expected = group_by_brute_force(vectors)
    assert (actual[:, 1] <= expected[:, 1]).all() and (
        actual[:, 2] >= expected[:, 2]
    ).all()
    assert actual[:, 1].sum() >= 0.99 * expected[:, 1].sum()
    assert len(audits) == 25 and all(
        row.beam > 2 and row.recall >= 0.98 for row in audits
    )


def test_finds_neighbors_in_clusters_much_larger_than_beam(spark, as_if_large):
    rng = np.random.default_rng(2)
    originals = normalize_vectors(rng.normal(size=(1500, 32)))
    tight_cluster = generate_vectors_at_cosine(rng, originals[[0] * 700], 0.999)
    loose_cluster = generate_vectors_at_cosine(
        rng, originals[[1] * 400], rng.uniform(0.9, 0.99, 400)
    )
    chain = [originals[2:3]]
    for _ in range(60):
        chain.append(generate_vectors_at_cosine(rng, chain[-1], 0.93))
    vectors = rng.permutation(
        np.vstack(
            [originals, tight_cluster, loose_cluster, *chain, originals[[3] * 500]]
        )
    )
    actual = run_similarity_grouping(spark, vectors)[0]
    expected = group_by_brute_force(vectors)
    assert (actual[:, 2:] == expected[:, 2:]).all()
    assert actual[:, 1] == pytest.approx(expected[:, 1], abs=1)


@pytest.mark.parametrize("kind, width", [("float", 4), ("double", 8)])
def test_index_stores_clusters_and_beam_and_preserves_vector_precision(
    spark, monkeypatch, kind, width
):
    rng = np.random.default_rng(3)
    config = SearchConfig(min_shards=1, first_beam=1)
    vectors = normalize_vectors(rng.normal(size=(600, 48)))
    vectors = np.vstack([vectors, generate_vectors_at_cosine(rng, vectors[:50], 0.99)])
    nodes_df = create_embeddings_df(spark, enumerate(vectors.tolist())).selectExpr(
        *("vec_id AS node_id", "1L AS copies", "false AS audited", "48 AS dimensions"),
        f"CAST(embedding AS array<{kind}>) AS vector",
    )
    index = _build_index(nodes_df, config).toArrow()
    assert {len(vector) for vector in index["vector"].to_pylist()} == {48 * width}
    for method_name in ("_find_clumps", "_probes"):
        monkeypatch.delattr(_Shard, method_name)
    shard = _Shard.load(index, config)
    clusters = dict(zip(shard.nodes, shard.clump))
    assert len(set(clusters.values())) == 600 and all(
        clusters[n] == clusters[600 + n] for n in range(50)
    )
    beam, recall = shard.audit(shard.units[:20])
    assert beam > 1 and recall >= 0.98


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2, 100))
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in rows]
    rows += [
        (5, [1.0, 1.0]),
        (5, [1.0, 1.0]),
        (None, [1e300, 1e300]),
        (7, [1e-300, 1.1e-300]),
    ]
    expected += [
        (5, 3, 5, True),
        (5, 3, 5, True),
        (None, 3, 5, False),
        (7, 3, 5, False),
    ]
    rows += [(1, [1.0, 1.0, 0.0]), (2, [-1.0, -1.0]), (3, [2.0]), (4, [3.0])]
    expected += [(1, 0, 1, True), (2, 0, 2, True), (3, 1, 3, True), (4, 1, 3, False)]
    groups_df, _ = find_near_duplicate_vectors(
        with_clashing_columns(create_embeddings_df(spark, rows))
    )
    assert_rows_equal(groups_df, expected)


def test_empty_input_returns_no_rows(spark):
    assert [
        *map(rows_of, find_near_duplicate_vectors(create_embeddings_df(spark, [])))
    ] == [[], []]
