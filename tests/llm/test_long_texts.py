"""Test that splitting long texts to bound per-task memory does not change results."""

import re
from itertools import chain, pairwise

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import phrases, trie_bpe
from halfstar.llm.arrays import split_long_texts
from halfstar.llm.word_split import SPLIT_PATTERN, compile_boundary_pattern
from tests.compare import assert_rows_equal
from tests.llm import plain
from tests.llm.corpora import documents, generate_text
from tests.llm.test_trie_bpe import END_OF_TEXT_TOKEN, assert_matches_library_tokenizer

TEXTS = st.lists(
    st.none() | st.text("ab's1!é。 \n\t\u3000\xa0", max_size=40), max_size=6
)


def split_into_parts(
    texts: pa.Array, size: int, pattern: re.Pattern
) -> list[list[str]]:
    parts, offsets = split_long_texts(texts, size, pattern)
    return [parts[start:stop].to_pylist() for start, stop in pairwise(offsets)]


def test_splits_at_first_boundary_after_target_size():
    texts = pa.array(["not. read", "ab.c.defg.h", "", "unbroken", ".", "a.b"])[1:]
    expected = [["ab.c", ".defg", ".h"], [""], ["unbroken"], ["."], ["a.b"]]
    assert split_into_parts(texts, 3, re.compile(rb"\.")) == expected


@settings(max_examples=500, deadline=None)
@given(TEXTS, st.integers(1, 12), st.integers(0, 2))
def test_splitting_preserves_words(texts, size, offset):
    parts_per_text = split_into_parts(
        pa.array(texts, pa.string())[offset:], size, compile_boundary_pattern()
    )
    for text, parts in zip(texts[offset:], parts_per_text, strict=True):
        words = chain.from_iterable(
            regex.findall(SPLIT_PATTERN, part) for part in parts
        )
        assert list(words) == regex.findall(SPLIT_PATTERN, text or "")


def test_special_token_containing_space_is_not_split():
    parts = split_into_parts(
        pa.array(["x <end of> y。\nz"]), 1, compile_boundary_pattern([b"<end of>"])
    )
    assert parts == [["x", " <end of>", " y。", "\nz"]]


def test_text_spanning_multiple_tries_is_fully_encoded(spark):
    passage = f"{generate_text(1, 40)} it's  {END_OF_TEXT_TOKEN} \n\n"
    assert_matches_library_tokenizer(
        spark, ["a", passage * (trie_bpe.TRIE_BYTES // len(passage) + 500), None]
    )


def test_text_spanning_multiple_batches_is_fully_counted(spark):
    passage = "One two three four five six seven\n"
    copies = 2 * phrases.COUNT_BATCH_BYTES // len(passage) + 100
    docs_df = documents(spark, [(1, passage * copies), (2, None), (3, passage)])
    docs_df = docs_df.selectExpr(
        "text", "if(doc_id = 1, 'long', 'short') AS lang"
    ).coalesce(1)
    passage_counts = plain.count_phrases([(1, passage, "long")])
    expected = [(*key, count * copies) for key, count in passage_counts.items()]
    assert_rows_equal(phrases.mine_frequent_phrases(docs_df).drop("n_words"), expected)
