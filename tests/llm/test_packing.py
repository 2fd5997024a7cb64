"""Test that histogram-based packing matches per-piece packing and preserves every token."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfstar.llm import packing
from halfstar.llm.queries import WORD_VOCABULARY, resolve_vocabulary_path
from halfstar.session import create_small_df
from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpora import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    documents,
    generate_text,
    with_clashing_columns,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


def reference_packing_gaps(lengths: list[int], capacity: int) -> list[int]:
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    gaps = []
    while large_lengths:
        gap = capacity - large_lengths.pop()
        if paired_length := max(
            (length for length in large_lengths if length <= gap), default=0
        ):
            large_lengths.remove(paired_length)
        gaps.append(gap - paired_length)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        gap = min((gap for gap in gaps if gap >= length), default=capacity)
        if gap < capacity:
            gaps.remove(gap)
        gaps.append(gap - length)
    return sorted(gaps)


@given(st.lists(st.integers(1, 30), max_size=80))
def test_layout_gaps_match_reference_pairing_and_best_fit(lengths):
    layouts = packing.plan_layouts(Counter(lengths), 30)
    sequence_layouts = [layout for layout in layouts for _ in range(layout.count)]
    assert sorted(layout.gap for layout in sequence_layouts) == reference_packing_gaps(
        lengths, 30
    )
    packed_lengths = [
        length
        for layout in sequence_layouts
        for length, copies in layout.runs
        for _ in range(copies)
    ]
    assert sorted(packed_lengths) == sorted(lengths)


def test_plan_size_is_bounded_for_a_trillion_pieces():
    rng = random.Random(1)
    histogram = {
        length: rng.randrange(1, 10**12 // length) for length in range(1, 4097)
    }
    layouts = packing.plan_layouts(histogram, 4096)
    total_tokens = sum(length * count for length, count in histogram.items())
    assert len(layouts) <= 3 * 4096
    assert sum(layout.count for layout in layouts) < 1.001 * total_tokens / 4096


def test_skewed_lengths_are_packed_contiguously_regardless_of_partitioning(
    spark, as_if_large
):
    rng = random.Random(2)
    lengths = [rng.choice([17, rng.randint(1, 100)]) for _ in range(3000)]
    pieces_df = create_small_df(
        spark, [(n, 0, length) for n, length in enumerate(lengths)], PIECES_SCHEMA
    )
    single_partition_df, multi_partition_df = (
        packing.pack(pieces_df.repartition(n), 100) for n in (1, 5)
    )
    assert_rows_equal(single_partition_df, multi_partition_df)
    sequence_lengths = Counter()
    for row in single_partition_df.orderBy("offset").collect():
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert sorted(
        100 - size for size in sequence_lengths.values()
    ) == reference_packing_gaps(lengths, 100)


@pytest.mark.parametrize(
    "vocabulary, by_word", [(WORD_VOCABULARY, True), ("byte_bpe_50k.json", False)]
)
def test_sequences_preserve_all_document_tokens(spark, vocabulary, by_word):
    path = resolve_vocabulary_path(vocabulary)
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(0, 50_000),
        "z" * 5000,
    ]
    texts += [
        "Ab, Cd.. W\u030a Ef!? it's. IT'S,x <|ENDOFTEXT|>a<|endoftext|>. A.B. a1. 's*'t"
    ]
    texts += [generate_text(n, n, lang) for n in range(25) for lang in LANGUAGES]
    texts += [
        "".join(rng.choices("".join(EDGE_CASE_TEXTS[1:]), k=30)) for _ in range(200)
    ]
    pieces_df = packing.tokenise_and_chunk(
        documents(spark, enumerate(texts)), path, 64, 1, by_word=by_word
    )
    packed_df = packing.pack(pieces_df, 64)
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }

    tokens_by_doc = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        sequence = sequences[row.sequence_id]
        assert row.start == len(tokens_by_doc[row.doc_id]) == 64 * row.piece
        assert row.doc_id in sequence.documents and sum(sequence.lengths) <= 64
        tokens_by_doc[row.doc_id] += np.frombuffer(sequence.ids, "<u4")[row.offset :][
            : row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        assert tokens_by_doc[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]


def test_handles_nulls_duplicate_rows_and_invalid_lengths(spark):
    rows = [(None, None, 4), (1, 0, 4), (1, 0, 4), (2, 0, None), (3, 0, 0), (4, 0, 9)]
    packed_df = packing.pack(
        with_clashing_columns(create_small_df(spark, rows, PIECES_SCHEMA)), 8
    )
    expected_positions = [(0, 0), (0, 4), (1, 0), *[(None, None)] * 3]
    assert_rows_equal(packed_df.select("sequence_id", "offset"), expected_positions)
    assert_clashing_columns_kept(packed_df)


def test_empty_input_returns_no_rows(spark):
    pieces_df = packing.tokenise_and_chunk(
        documents(spark, []), resolve_vocabulary_path(WORD_VOCABULARY), 8, 1
    )
    assert rows_of(packing.assemble_sequences(packing.pack(pieces_df, 8))) == []
