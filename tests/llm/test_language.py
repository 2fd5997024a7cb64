"""Test hypervector bundling against its definition, and language identification on unseen texts."""

import re
from collections import Counter
from hashlib import shake_128

import numpy as np
import pytest

from halfstar.llm.language import VectorSpaceConfig, fit_prototypes, identify_language
from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpora import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    documents,
    generate_text,
    with_clashing_columns,
)

TRAINING_ROWS = [
    (n, generate_text(n, 80, lang), lang) for n in range(20) for lang in LANGUAGES
]
TRAINING_ROWS += [
    (None, "123", "digits"),
    (None, None, "aa"),
    (1, generate_text(1), None),
]


@pytest.fixture(scope="module")
def prototypes(spark):
    return fit_prototypes(with_clashing_columns(documents(spark, TRAINING_ROWS)))


def reference_bundle(text: str, dimensions: int) -> np.ndarray:
    def encode_letter(letter: str) -> np.ndarray:
        hash_bytes = shake_128(b"0:%d" % ord(letter)).digest(dimensions)
        return np.unpackbits(np.frombuffer(hash_bytes, np.uint8))[:dimensions] * 2.0 - 1

    letters = re.sub(r"[\W\d]+", "\x01", f" {text.lower()} ")
    bundle = np.zeros(dimensions)
    for trigram, count in Counter(zip(letters, letters[1:], letters[2:])).items():
        first, second, third = map(encode_letter, trigram)
        bundle += count.bit_length() * np.roll(first, 2) * np.roll(second, 1) * third
    return bundle


def test_bundle_equals_weighted_sum_of_trigram_vectors():
    texts = [generate_text(1, 400, "bb"), "", "Ab, ab 7 AB!", "?", "x"]
    for text, bundle in zip(texts, VectorSpaceConfig(dimensions=100).bundle(texts)):
        assert bundle.tolist() == reference_bundle(text, 100).tolist()


def test_prototypes_predictions_and_scores_match_reference(spark, prototypes):
    def normalize(vector: np.ndarray) -> np.ndarray:
        return vector / np.linalg.norm(vector)

    centroids = {
        lang: normalize(
            sum(
                reference_bundle(text or "", 2048)
                for _, text, label in TRAINING_ROWS
                if label == lang
            )
        )
        for lang in LANGUAGES
    }
    assert prototypes.vectors == pytest.approx(np.array(list(centroids.values())))
    texts = [
        generate_text(500 + n, 1 + n % 9, lang) for n in range(20) for lang in LANGUAGES
    ]
    vectors = (normalize(reference_bundle(text, 2048)) for text in texts)
    best_matches = (
        max((float(vector @ centroids[lang]), lang) for lang in centroids)
        for vector in vectors
    )
    result_df = identify_language(documents(spark, enumerate(texts)), prototypes)
    assert_rows_equal(
        result_df.select("doc_id", "score", "lang_pred"),
        [(n, *m) for n, m in enumerate(best_matches)],
    )


def test_exceeding_max_languages_raises(spark):
    with pytest.raises(ValueError, match="more than 3 languages"):
        fit_prototypes(documents(spark, TRAINING_ROWS), max_languages=3)


def test_identifies_language_of_unseen_texts(spark, prototypes):
    rows = [
        (n, generate_text(1000 + n, 4 + n % 30, lang), lang)
        for n in range(200)
        for lang in LANGUAGES
    ]
    rows.append(
        (
            None,
            generate_text(0, 100, "aa") + " " + generate_text(0, 200_000, "bb"),
            "bb",
        )
    )
    predictions = (
        identify_language(documents(spark, rows), prototypes).drop("text").collect()
    )
    assert np.mean([row.lang == row.lang_pred for row in predictions]) >= 0.99
    assert all(0 <= row.score <= 1 for row in predictions)
    assert [row.lang_pred for row in predictions if row.doc_id is None] == ["bb"]


def test_only_texts_without_letters_are_undetermined(spark, prototypes):
    docs_df = with_clashing_columns(
        documents(spark, enumerate([*EDGE_CASE_TEXTS, "́"] * 2))
    )
    result_df = identify_language(docs_df.selectExpr("*", "'old' AS score"), prototypes)
    for row in result_df.collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in LANGUAGES
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert_clashing_columns_kept(result_df)


def test_prototypes_do_not_depend_on_partitioning(spark, prototypes):
    refitted = fit_prototypes(documents(spark, TRAINING_ROWS[::-1]).repartition(7))
    assert (
        refitted.languages == list(LANGUAGES)
        and (refitted.vectors == prototypes.vectors).all()
    )


def test_ties_resolve_to_first_language_alphabetically(spark):
    docs_df = documents(spark, [(1, "same words", "zz"), (2, "same words", "mm")])
    result_df = identify_language(docs_df, fit_prototypes(docs_df))
    assert_rows_equal(result_df.select("lang_pred", "score"), [("mm", 1.0)] * 2)


def test_empty_training_set_predicts_undetermined(spark):
    empty_prototypes = fit_prototypes(documents(spark, []))
    assert rows_of(identify_language(documents(spark, []), empty_prototypes)) == []
    result_df = identify_language(documents(spark, [(1, "words")]), empty_prototypes)
    assert_rows_equal(result_df.select("lang_pred", "score"), [("und", 0.0)])
