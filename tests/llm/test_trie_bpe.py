"""Test that trie-based BPE matches the tokenizers library and that decoding restores the text."""

import json
import random
import string
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfstar.llm.queries import MERGE_VOCABULARY, resolve_vocabulary_path
from halfstar.llm.trie_bpe import (
    Encoder,
    Vocabulary,
    WordTrie,
    decode,
    encode,
    read_vocabulary,
)
from halfstar.session import create_small_df
from tests.compare import assert_rows_equal, get_physical_plan, rows_of
from tests.llm.corpora import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    documents,
    generate_text,
    with_clashing_columns,
)

BYTE_VOCABULARY = Vocabulary(tuple(bytes([value]) for value in range(256)), ())
END_OF_TEXT_TOKEN = "<|endoftext|>"


def assert_matches_library_tokenizer(spark, texts, match_special: bool = True) -> None:
    path = resolve_vocabulary_path(MERGE_VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    vocabulary = read_vocabulary(path)
    tokenizer.encode_special_tokens = not match_special
    docs_df = documents(spark, enumerate(texts))
    docs_df = docs_df.withColumn("ids", encode("text", vocabulary, match_special))
    actual = (
        docs_df.withColumn("text", decode("ids", vocabulary))
        .toArrow()
        .sort_by("doc_id")
    )
    for text, row in zip(texts, actual.to_pylist(), strict=True):
        expected_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert row["ids"] == expected_ids, repr(text)[:200]
        assert (
            row["text"]
            == tokenizer.decode(expected_ids, skip_special_tokens=False)
            == (text or "")
        )


def test_matches_library_on_prose_and_edge_cases(spark):
    rng = random.Random(1)
    alphabet = "".join(filter(None, EDGE_CASE_TEXTS)) + string.printable
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 60, lang) for seed in range(20) for lang in LANGUAGES),
    ]
    texts += ["".join(rng.choices(alphabet, k=40)) for _ in range(500)]
    unicode_chars = map(chr, [*range(0x3100), *range(0xE000, 0x34000, 23)])
    texts += [" ".join(f"a{char}'s {char} 1{char}  {char}!" for char in unicode_chars)]
    assert_matches_library_tokenizer(spark, texts * 2)


@pytest.mark.parametrize("match_special", [True, False])
def test_matches_library_on_special_token_literals(spark, match_special):
    texts = [
        END_OF_TEXT_TOKEN,
        END_OF_TEXT_TOKEN * 2,
        f"a  {END_OF_TEXT_TOKEN}  b",
        f"!{END_OF_TEXT_TOKEN}'s",
        f"<|{END_OF_TEXT_TOKEN}|>",
        END_OF_TEXT_TOKEN[:-1],
        ">",
        f"é{END_OF_TEXT_TOKEN}\n",
    ]
    assert_matches_library_tokenizer(spark, texts, match_special)


def test_matches_library_on_very_long_texts_and_words(spark):
    letters = "".join(random.Random(2).choices(string.ascii_lowercase, k=200_000))
    texts = [
        generate_text(1, 50_000) * 14,
        "a" * 50_001,
        " " * 7001 + "x",
        "=-" * 4000,
        "-" * 9999,
    ]
    assert_matches_library_tokenizer(
        spark, [*texts, letters, letters[:-1], "漢字" * 900, "0" * 3000]
    )


def test_matches_library_on_null_and_empty_texts(spark):
    assert_matches_library_tokenizer(spark, [None, "", None])


def reference_bpe_merge(word: bytes, merges: list[tuple[bytes, bytes]]) -> list[bytes]:
    tokens = [bytes([byte]) for byte in word]
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        pos = min(candidates)[1]
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tokens


@settings(max_examples=300, deadline=None)
@given(
    st.randoms(use_true_random=False), st.sets(st.text("abc", min_size=1), max_size=30)
)
def test_matches_reference_bpe_for_arbitrary_merges_and_ranks(rng, texts):
    tokens, merges = [b"a", b"b", b"c"], []
    for _ in range(14):
        if (pair := (rng.choice(tokens), rng.choice(tokens))) not in merges:
            merges.insert(rng.randint(0, len(merges)), pair)
            tokens.append(b"".join(pair))
    pieces = tuple(dict.fromkeys([*BYTE_VOCABULARY.pieces, *tokens]))
    vocabulary = Vocabulary(
        pieces, tuple(tuple(map(pieces.index, pair)) for pair in merges)
    )
    words = list({*map(str.encode, texts), *tokens})
    encoded_words = Encoder(vocabulary).walk(WordTrie(pa.array(words))).to_pylist()
    assert [[pieces[n] for n in ids] for ids in encoded_words] == [
        reference_bpe_merge(w, merges) for w in words
    ]


def test_trie_stores_shared_prefix_once():
    trie = WordTrie(pa.array(["team", "a", "ten", "te", "tea", "to"]))
    expected = [(0, b"a"), (0, b"te"), (2, b"a"), (3, b"m"), (2, b"n"), (1, b"o")]
    assert list(trie.branches()) == expected


def test_other_columns_pass_through_without_a_shuffle(spark):
    docs_df = with_clashing_columns(
        create_small_df(spark, [(None, "ab")] * 2, "doc_id long, text string")
    )
    encoded_df = docs_df.withColumn("ids", encode("text", BYTE_VOCABULARY))
    assert_rows_equal(encoded_df.select("doc_id", "ids"), [(None, [97, 98])] * 2)
    assert_clashing_columns_kept(encoded_df)
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert (
        rows_of(
            docs_df.limit(0).select(
                decode(encode("text", BYTE_VOCABULARY), BYTE_VOCABULARY).alias("text")
            )
        )
        == []
    )


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    vocabulary = Vocabulary((*BYTE_VOCABULARY.pieces, b"<end>"), (), special=(256,))
    ids_df = create_small_df(
        spark, [([97, None, -1, 999, 0xC3, 256],), ([],), (None,)], "ids array<int>"
    )
    decoded_cols = (
        decode("ids", vocabulary, skip_special).alias(str(skip_special))
        for skip_special in (False, True)
    )
    assert_rows_equal(
        ids_df.select(*decoded_cols), [("a�<end>", "a�"), ("", ""), (None, None)]
    )


def test_rejects_unsupported_tokenizers(tmp_path):
    spec = json.loads(Path(resolve_vocabulary_path(MERGE_VOCABULARY)).read_bytes())
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFC"}})
    )
    with pytest.raises(ValueError, match="no plain byte-level"):
        read_vocabulary(tmp_path / "other.json")
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary(BYTE_VOCABULARY.pieces[1:], ())
