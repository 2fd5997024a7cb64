"""Tests for connected components and the array utilities shared by the operators."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from halfstar.llm.arrays import (
    TokenizedTexts,
    label_components,
    pack_columns,
    iter_slices,
)
from halfstar.llm.components import connected_components
from halfstar.session import create_small_df
from tests.compare import assert_rows_equal
from tests.llm import plain

TEXTS = st.lists(
    st.none() | st.text(" \t\n\r\x0b\x0c\x1f abé", max_size=12), min_size=1
)


@given(TEXTS)
def test_tokenizer_splits_on_ascii_whitespace(texts):
    tokenized = TokenizedTexts.of(pa.array(texts, pa.string()))
    tokens = np.array(tokenized.vocabulary.to_pylist(), object)[tokenized.codes]
    actual = [
        row_tokens.tolist() for row_tokens in np.split(tokens, tokenized.offsets[1:-1])
    ]
    assert actual == [plain.words(text) for text in texts]


@given(TEXTS, st.integers(1, 40))
def test_slices_cover_every_row_once(texts, size):
    slices = iter_slices(pa.array(texts, pa.string()), size, row_cost=1)
    assert [text for row_slice in slices for text in texts[row_slice]] == texts


@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2**31 - 1])] * 5), min_size=1))
def test_packed_columns_preserve_order_and_equality_beyond_64_bits(rows):
    packed = pack_columns(list(np.array(rows).T))
    assert [row for _, row in sorted(zip(packed, rows))] == sorted(rows)
    assert len(set(packed)) == len(set(rows))


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_local_components_are_labeled_with_minimum_vertex(edges):
    labels = label_components(30, *np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(labels)) == plain.find_connected_components(range(30), edges)


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_chains_and_skewed_star_graph_merge_across_tasks(spark, edges_per_task):
    shuffled = random.Random(1).sample(range(1000, 1600), 600)
    edges = [*zip(range(500), range(1, 501)), *zip(shuffled, shuffled[1:])]
    edges += [(2**40, -leaf) for leaf in range(1, 700)]
    edges_df = create_small_df(
        spark, [*edges, *edges[:9], (7777, 7777), (None, 3)], "a long, b long"
    )
    expected = plain.find_connected_components(
        {vertex for edge in edges for vertex in edge}, edges
    )
    assert_rows_equal(connected_components(edges_df, edges_per_task), expected.items())
