"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode

from halfstar.functions.hashing import mix64
from halfstar.llm import bloom, jaccard
from halfstar.llm.frames import row_key
from halfstar.llm.jaccard import drop_near_duplicates, jaccard_components
from halfstar.llm.segments import SetPartition, SimilarityConfig
from tests.compare import assert_rows_equal, rows_of
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    documents,
    mutate_text,
    generate_text,
    with_clashing_columns,
)


def generate_texts_near_threshold() -> dict[int, str | None]:
    rng = random.Random(4)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A b", "a  B", "a b c", "É", "é"]
    for seed, length in enumerate([1, 3, 6, 9, 14, 22, 30, 45, 70, 110, 170, 260] * 2):
        text = generate_text(seed, length)
        for _ in range(8):
            texts.append(
                mutate_text(text, rng.randint(0, 1 + length // 25), rng.random())
            )
            text = rng.choice([text, texts[-1]])
    # With a small vocabulary, shingle sets share many segments by chance.
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(80)]
    return dict(zip(rng.sample(range(-50, 1000), len(texts)), texts))


def group_by_brute_force(
    texts: dict[int, str | None], similarity: SimilarityConfig
) -> list[tuple]:
    pairs = plain.find_similar_pairs(texts, similarity.width, similarity.percent)
    component_ids = plain.find_connected_components(texts, pairs)
    link_counts = Counter(chain(*pairs))
    shingle_counts = {
        doc_id: len(plain.shingles(text, similarity.width))
        for doc_id, text in texts.items()
    }
    return [
        (doc_id, shingle_counts[doc_id], component_ids[doc_id], link_counts[doc_id])
        for doc_id in texts
    ]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 90),
        SimilarityConfig(5, 80),
        SimilarityConfig(1, 50),
        SimilarityConfig(2, 100),
    ],
)
def test_components_and_link_counts_match_brute_force(spark, similarity):
    texts = generate_texts_near_threshold()
    docs_df = documents(spark, texts.items())
    components_df = jaccard_components(
        docs_df, similarity=similarity, count_links=True, block_bytes=1 << 17
    )
    assert_rows_equal(components_df, group_by_brute_force(texts, similarity))


@given(st.integers(1, 300), st.integers(30, 100), st.data())
@settings(deadline=None)
def test_similar_sets_share_a_band_with_distance_below_both_budgets(
    overlap, percent, data
):
    distance = data.draw(st.integers(0, overlap * (100 - percent) // percent))
    left_only = data.draw(st.integers(0, distance))
    sets = [
        mix64(np.arange(overlap + left_only) + 1),
        mix64(np.arange(left_only, overlap + distance) + 1),
    ]
    partition = SetPartition.of(sets, SimilarityConfig(1, percent))
    in_shared_band = (
        partition.band
        == partition.band[partition.row == np.argmin(list(map(len, sets)))].max()
    )
    assert partition.row[in_shared_band].tolist() == [0, 1]
    assert distance < partition.budget[in_shared_band].min()
    assert (partition.budget <= np.diff(partition.offsets)).all()


def spy_on_row_counts(monkeypatch, step_name: str) -> list[int]:
    """Patch the named join step and return a list that collects each call's output row count."""
    original_step = getattr(jaccard, step_name)
    row_counts = []

    def record_row_count(*args):
        row_counts.append((result_df := original_step(*args)).count())
        return result_df

    monkeypatch.setattr(jaccard, step_name, record_row_count)
    return row_counts


def test_large_near_duplicate_cluster_is_verified_in_few_tiles(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", 8)
    original = generate_text(1, 200)
    mutation_chain = [generate_text(1, 200)]
    for seed in range(12):
        mutation_chain.append(mutate_text(mutation_chain[-1], 2 + seed % 4, seed))
    texts = (
        [mutate_text(original, 1, seed) for seed in range(600)]
        + mutation_chain
        + [original] * 200
    )
    texts = dict(enumerate(texts))

    edge_counts = spy_on_row_counts(monkeypatch, "_verify")
    similarity = SimilarityConfig(3, 90)
    docs_df = documents(spark, texts.items())
    components_df = jaccard_components(
        docs_df, similarity=similarity, block_bytes=1 << 17
    )
    assert_rows_equal(
        components_df, [row[:3] for row in group_by_brute_force(texts, similarity)]
    )
    assert len(edge_counts) == 2 and sum(edge_counts) < 4 * 600


def test_near_duplicates_are_connected_with_few_edges_per_document(spark, monkeypatch):
    words = generate_text(1, 150).split()
    original_connected_components = jaccard.connected_components
    edge_counts = []
    texts = [
        " ".join([*words[: n % 150], f"w{n}", *words[n % 150 + 1 :]])
        for n in range(450)
    ]

    def record_edge_count(edges_df):
        edge_counts.append(edges_df.count())
        return original_connected_components(edges_df)

    monkeypatch.setattr(jaccard, "connected_components", record_edge_count)
    assert_rows_equal(
        drop_near_duplicates(documents(spark, enumerate(texts))).select("doc_id"),
        [(0,)],
    )
    assert max(edge_counts) < 4 * len(texts)


def test_long_similarity_chain_avoids_all_pairs_comparison(spark, monkeypatch):
    texts = [" ".join(map(str, range(4 * n, 4 * n + 100))) for n in range(2000)]
    original_verify = jaccard._verify
    partner_counts = []

    def record_partner_count(blocked_df, partners, similarity):
        partner_counts.append(blocked_df.select(explode(partners)).count())
        return original_verify(blocked_df, partners, similarity)

    monkeypatch.setattr(jaccard, "_verify", record_partner_count)
    docs_df = documents(spark, enumerate(texts))
    components_df = jaccard_components(
        docs_df, similarity=SimilarityConfig(3, 90), block_bytes=1 << 17
    )
    assert_rows_equal(components_df, [(n, 98, 0) for n in range(2000)])
    assert sum(partner_counts) < 8 * 2000


def test_shared_footer_produces_no_candidate_pairs(spark, monkeypatch):
    texts = [
        f"{generate_text(seed, 100)} {generate_text(-1, 40)}" for seed in range(2, 200)
    ]
    edge_counts = spy_on_row_counts(monkeypatch, "_candidate_edges")
    components_df = jaccard_components(documents(spark, enumerate(texts)))
    assert components_df.filter("doc_id != component_id").isEmpty() and edge_counts == [
        0
    ]


def test_handles_null_ids_duplicate_ids_and_very_long_texts(spark):
    text_a = generate_text(1)
    text_b = generate_text(2)
    long_text = generate_text(3, 200_000)
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (9, text_b),
        (None, "alone"),
        (None, None),
    ]
    rows += [
        (20, long_text),
        (21, mutate_text(long_text, 50, 0)),
        (22, "again " * 100_000),
        (23, "again " * 9),
    ]
    components_df = jaccard_components(with_clashing_columns(documents(spark, rows)))
    expected = [5, 5, 5, 5, 5, None, None, 20, 20, 22, 22]
    assert_rows_equal(
        components_df.drop("n_shingles"),
        [(row[0], component) for row, component in zip(rows, expected)],
    )


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(1)
    rows = [
        (3, text),
        (3, text),
        (4, mutate_text(text, 1, 0)),
        (None, text.upper()),
        (7, generate_text(2)),
    ]
    rows += [(8, None), (9, ""), (9, "")]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    )
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), [rows[0], *rows[4:]])
    assert_clashing_columns_kept(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert rows_of(drop_near_duplicates(documents(spark, []))) == []


def test_deduplicates_on_both_current_and_earlier_texts(spark, as_if_large):
    rng = random.Random(5)
    originals = [generate_text(seed, 200) for seed in range(60)]

    def generate_variant() -> str:
        return mutate_text(rng.choice(originals), rng.randrange(6), rng.random())

    current = {n: generate_variant() for n in range(70)}
    earlier = {
        n: rng.choice([generate_variant(), mutate_text(current[n], 1, n)])
        for n in range(0, 70, 2)
    }
    all_versions = {
        (n, version): text
        for version, texts in enumerate([current, earlier])
        for n, text in texts.items()
    }
    edges = [(a, b) for (a, _), (b, _) in plain.find_similar_pairs(all_versions, 5, 80)]
    expected_ids = set(plain.find_connected_components(current, edges).values())
    docs_df = documents(
        spark, [(n, text, earlier.get(n)) for n, text in current.items()]
    )
    earlier_df = (
        docs_df.dropna()
        .select(row_key(docs_df.doc_id, docs_df.text), "lang")
        .toDF("key", "text")
    )
    assert_rows_equal(
        jaccard.drop_near_duplicates(docs_df, earlier=earlier_df).select("doc_id"),
        zip(expected_ids),
    )
