"""Test that sample-based phrase mining matches exhaustive counting regardless of sample quality."""

import random
from dataclasses import replace

import pyarrow as pa
import pytest

from halfstar.llm import phrases
from halfstar.llm.phrases import (
    MiningConfig,
    top_k_collocations,
    mine_frequent_phrases,
    score_collocations,
)
from halfstar.session import create_small_df
from tests.compare import assert_rows_equal, rows_of
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

LOW_COUNT_MINING = MiningConfig(min_count=6, sample_fraction=0.3, lowering=1.5)
COUNTS_SCHEMA = "lang string, phrase string, n_words int, count long"


def generate_corpus() -> list[tuple]:
    rng = random.Random(1)
    langs = ["aa", "bb", None, "und", ""]
    parts = [
        "New York",
        "new\tyork  city",
        "of",
        "the",
        "Ö",
        "ö",
        "a b",
        ",",
        ".x",
        "\r",
        "!?",
    ]
    parts += ["to be or not to be", "\x00", "\x1f", "🎬"]
    texts = [
        " ".join(rng.choices(parts, k=25)) + " " + generate_text(seed, 30)
        for seed in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS * 12, "la " * 40, "only here and six times over; " * 6]
    return [(i % 100 or None, text, rng.choice(langs)) for i, text in enumerate(texts)]


def get_frequent_phrase_rows(counts, min_count: int) -> list[tuple]:
    rows = ((*key, len(plain.words(key[1])), n) for key, n in counts.items())
    return [row for row in rows if row[3] >= min_count]


@pytest.fixture
def passes(monkeypatch) -> list:
    """Record the frequent phrases from the two sample passes, then from each full-corpus pass."""
    pass_results, original_run = [], phrases._run

    def record_pass(*args):
        result_df = original_run(*args)
        pass_results.append(result_df.collect())
        return result_df

    monkeypatch.setattr(phrases, "_run", record_pass)
    return pass_results


@pytest.mark.parametrize(
    "mining, full_passes",
    [
        (LOW_COUNT_MINING, 3),
        (replace(LOW_COUNT_MINING, sample_fraction=1.0, lowering=1.0), 1),
        (replace(LOW_COUNT_MINING, sample_fraction=0.0, reach=1), 5),
        (replace(LOW_COUNT_MINING, sample_fraction=0.0, reach=4), 2),
        (replace(LOW_COUNT_MINING, filter_bytes=400), 3),
        (replace(LOW_COUNT_MINING, max_words=1), 1),
    ],
    ids=[
        "usual",
        "perfect sample",
        "no sample",
        "far reach",
        "crowded filters",
        "words",
    ],
)
def test_counts_match_exhaustive_ngram_counts(spark, passes, mining, full_passes):
    rows = generate_corpus()
    counts_df = mine_frequent_phrases(
        with_clashing_columns(documents(spark, rows)), mining
    )
    assert_rows_equal(
        counts_df,
        get_frequent_phrase_rows(
            plain.count_phrases(rows, mining.max_words), mining.min_count
        ),
    )
    assert len(passes) - 2 == full_passes


def test_extra_pass_counts_only_extensions_of_missed_phrases(spark, passes):
    common_rows = [(n, "one two three", "aa") for n in range(300)]
    rare_rows = [(300, "one two seldom. " * 6, "aa")]
    mine_frequent_phrases(
        documents(spark, common_rows + rare_rows),
        replace(LOW_COUNT_MINING, lowering=10),
    )
    assert {row.phrase for row in passes[3]} == {"two seldom", "one two seldom"}


def test_word_codebook_round_trips_edge_case_words():
    common_words = [str(n) for n in range(70_000)]
    words = ["0", "!", "69999", "\x85", "55263", "é", "55262", "\x00", "100"]
    codebook = phrases._WordCodebook(pa.array(common_words))
    encoded = codebook.write(pa.array(words, pa.large_string())).to_pylist()
    assert list(map(len, encoded)) == [1, 3] * 4 + [1]
    decoded = codebook.read(pa.array(["".join(encoded), ""])).to_pylist()
    assert decoded == [" ".join(words), ""]


def test_counts_all_overlapping_ngrams_in_very_long_text(spark):
    counts_df = mine_frequent_phrases(
        documents(spark, [(1, "Ha " * 2_000_000 + "x" * 100_000)])
    )
    expected = [("aa", " ".join(["ha"] * n), n, 2_000_001 - n) for n in range(6)]
    assert_rows_equal(counts_df, expected)


@pytest.mark.parametrize("percent", [100, 70])
def test_scores_and_subsumed_phrases_match_reference(spark, as_if_large, percent):
    counts = plain.count_phrases(generate_corpus())
    scored_df = score_collocations(
        create_small_df(spark, get_frequent_phrase_rows(counts, 6), COUNTS_SCHEMA),
        percent,
    )
    assert_rows_equal(scored_df, plain.find_collocations(counts, 6, percent))


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    scale = 10**15
    counts = {
        "": 9 * scale + 7,
        "a": 3 * scale,
        "b": 2 * scale,
        "c": 3 * scale + 1,
        "a b c": scale - 1,
    }
    counts = {
        ("aa", key): n
        for key, n in (counts | {"a b": scale + 1, "b c": scale + 1}).items()
    }
    scored_df = score_collocations(
        create_small_df(spark, get_frequent_phrase_rows(counts, 1), COUNTS_SCHEMA)
    )
    assert_rows_equal(scored_df, plain.find_collocations(counts, 1))
    assert scored_df.filter("phrase = 'a b c'").first().cut == 1


def test_ties_rank_by_count_and_then_by_utf8_bytes(spark):
    ranked = [
        ("z", 9, 2),
        ("y", 2, 1),
        ("Z", 1, 1),
        ("é", 1, 1),
        ("￮", 1, 1),
        ("🎬", 1, 1),
    ]
    rows = [(lang, *row) for lang in ("aa", "bb") for row in ranked]
    scored_df = create_small_df(
        spark, rows[::-1], "lang string, phrase string, a long, score long"
    )
    expected = [
        (lang, rank, *row)
        for lang in ("aa", "bb")
        for rank, row in enumerate(ranked[:5], 1)
    ]
    assert_rows_equal(top_k_collocations(scored_df, 5), expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, "")]], ids=["no rows", "no words"]
)
def test_empty_input_returns_no_rows(spark, rows):
    scored_df = score_collocations(
        mine_frequent_phrases(documents(spark, rows), MiningConfig(min_count=1))
    )
    assert rows_of(top_k_collocations(scored_df, 10)) == []
