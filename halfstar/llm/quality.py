"""Text quality filters based on repetition and distance from per-language reference distributions.

Each text has two histograms: one over character classes and one over a language's most common
words. Both are compared by Jensen-Shannon distance with references fitted on the whole corpus.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    desc,
    length,
    lit,
    make_valid_utf8,
    median,
    row_number,
    struct,
    xxhash64,
)

from halfstar.llm.arrays import (
    TokenizedTexts,
    as_bytes,
    as_strings,
    lengths_to_offsets,
    pack_columns,
    offsets_to_row_indices,
    iter_slices,
    translate,
)
from halfstar.llm.frames import (
    arrow_schema,
    column,
    make_text_udf,
    iter_releasing_memory,
    expand_struct,
)

CHAR_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "punctuation",
    "emphasis",
    "markup",
    "other",
)
MARKUP_CHARS = "#*$%&|<>"
UNKNOWN_LANGUAGE = "und"
REPEAT_WINDOW_SIZE = 5

QUALITY_RESULT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, reason string, class_distance double, word_distance double
"""
WORD_COUNT_SCHEMA = "lang string, word string, uses long, texts long"


@dataclass(frozen=True)
class DistanceThreshold:
    """Maximum allowed distance between a histogram and its reference distribution.

    Short texts have higher variance, so for a histogram of n items, `noise` / n is added to the
    squared `distance`. This must exceed the noise of independent sampling, because items occur in
    bursts, such as the digits of a phone number. The check is skipped below `min_items` items.
    """

    distance: float
    noise: float
    min_items: int

    def exceeded(self, distances: np.ndarray, n_items: np.ndarray) -> np.ndarray:
        """Return a mask of the distances that exceed the threshold. NaN never exceeds it."""
        squared_threshold = self.distance**2 + self.noise / np.maximum(n_items, 1)
        return (n_items >= self.min_items) & (distances**2 > squared_threshold)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for word count, percentage of repeated words, and the two histogram distances."""

    min_words: int = 10
    max_repeat_percent: int = 20
    # This noise value minimises misclassifications on labelled documents.
    classes: DistanceThreshold = DistanceThreshold(
        distance=0.15, noise=5.0, min_items=200
    )
    words: DistanceThreshold = DistanceThreshold(distance=0.33, noise=6.0, min_items=50)


@dataclass(frozen=True)
class ReferenceDistributions:
    """Per-language relative frequencies of `CHAR_CLASSES` and of the most common words."""

    classes: dict[str, list[float]]
    words: dict[str, dict[str, float]]


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance (0 to 1) between each row of `counts` and `reference`."""

    def entropy(freqs: np.ndarray) -> np.ndarray:
        return -(freqs * np.log2(np.where(freqs > 0, freqs, 1))).sum(-1)

    freqs = counts / np.maximum(counts.sum(-1, keepdims=True), 1)
    reference = reference / reference.sum()
    divergence = (
        entropy((freqs + reference) / 2) - (entropy(freqs) + entropy(reference)) / 2
    )
    return np.where(counts.any(-1), np.sqrt(np.clip(divergence, 0, 1)), np.nan)


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    matches = {
        "markup": character in MARKUP_CHARS,
        "emphasis": character in "!?",
        "space": character.isspace(),
        "capital": category in ("Lu", "Lt"),
        "letter": category[0] in "LM",
        "digit": category[0] == "N",
        "punctuation": category[0] == "P",
    }
    return CHAR_CLASSES.index(
        next((name for name, is_match in matches.items() if is_match), "other")
    )


def _class_counts(texts: pa.Array) -> np.ndarray:
    contents = as_strings(texts)
    class_ids = translate("".join(contents), _classify_char, np.uint8)
    ids_per_text = np.split(
        class_ids, lengths_to_offsets([len(content) for content in contents])[1:-1]
    )
    return np.array(
        [np.bincount(ids, minlength=len(CHAR_CLASSES)) for ids in ids_per_text]
    )


def _class_distances(
    counts: np.ndarray, references: dict[str, list[float]]
) -> np.ndarray:
    distances = np.full(len(counts), np.nan)
    for freqs in references.values():
        distances = np.fmin(distances, jensen_shannon(counts, np.array(freqs)))
    return distances


def _normalise_words(words: TokenizedTexts) -> pa.Array:
    """Lowercase the vocabulary and strip leading and trailing punctuation."""
    return pc.utf8_trim(pc.utf8_lower(words.vocabulary), ".,;:!?\"'()«»“”„‘’¿¡")


def _word_distances(
    words: TokenizedTexts, references: dict[str, dict[str, float]]
) -> np.ndarray:
    terms = _normalise_words(words)
    rows = offsets_to_row_indices(words.offsets)
    counts = words.counts
    reference_vocab = list(
        dict.fromkeys(word for freqs in references.values() for word in freqs)
    )
    vocab_indices = (
        pc.index_in(terms, pa.array(reference_vocab, terms.type))
        .fill_null(-1)
        .to_numpy()[words.codes]
    )
    rows = rows[vocab_indices >= 0]
    vocab_indices = vocab_indices[vocab_indices >= 0]
    distances = np.full(len(counts), np.nan)
    for freqs in references.values():
        # The last bin counts all out-of-vocabulary words for this language.
        n_bins = len(freqs) + 1
        bins = (
            pc.index_in(pa.array(reference_vocab), pa.array(list(freqs)))
            .fill_null(n_bins - 1)
            .to_numpy()
        )
        flat_counts = np.bincount(
            rows * n_bins + bins[vocab_indices], minlength=len(counts) * n_bins
        )
        histograms = flat_counts.reshape(-1, n_bins)
        histograms[:, -1] = counts - histograms[:, :-1].sum(1)
        reference = np.array([*freqs.values(), max(0, 1 - sum(freqs.values()))])
        distances = np.fmin(distances, jensen_shannon(histograms, reference))
    return distances


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    starts, offsets = words.windows(REPEAT_WINDOW_SIZE)
    rows = offsets_to_row_indices(offsets)
    # Prefilter on the first two words, which eliminates most n-grams before the full comparison.
    for width in (2, REPEAT_WINDOW_SIZE):
        keys = pack_columns([rows, *(words.codes[starts + i] for i in range(width))])
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        is_repeated = counts[inverse] > 1
        starts, rows = starts[is_repeated], rows[is_repeated]
    newly_covered = np.minimum(
        np.diff(starts, prepend=-REPEAT_WINDOW_SIZE), REPEAT_WINDOW_SIZE
    )
    return np.bincount(rows, newly_covered, len(words.counts)).astype(np.int64)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _inputs(text: str, lang: str) -> list:
    language = coalesce(column(lang).cast("string"), lit(UNKNOWN_LANGUAGE))
    return [make_valid_utf8(column(text)).alias("text"), language.alias("lang")]


def _fit_class_distributions(
    corpus: DataFrame, rules: QualityRules, min_texts: int, max_languages: int
) -> dict:
    """Return each character class's median relative frequency over distinct texts, per language."""
    count_udf = make_text_udf(
        lambda texts: {"n": _class_counts(texts).tolist()}, "n array<long>"
    )
    counts_df = corpus.where(length("text") >= max(1, rules.classes.min_items)).select(
        "lang",
        xxhash64("text"),
        length("text").alias("size"),
        count_udf("text")["n"].alias("n"),
    )
    # Rounding limits cardinality, which bounds the aggregation state of the exact median.
    freqs = (F.round(col("n")[i] / col("size"), 3) for i in range(len(CHAR_CLASSES)))
    medians_df = (
        counts_df.distinct()
        .groupBy("lang")
        .agg(count("*").alias("texts"), array(*map(median, freqs)).alias("shares"))
    )
    eligible_df = medians_df.where(
        (col("texts") >= min_texts) & (array_max("shares") > 0)
    )
    rows = eligible_df.orderBy("lang").take(max_languages + 1)
    if len(rows) > max_languages:
        raise ValueError(
            f"There are more than {max_languages} languages; raise max_languages."
        )
    return {row.lang: row.shares for row in rows}


def _fit_word_distributions(
    corpus: DataFrame, rules: QualityRules, class_freqs: dict, vocab_size: int
) -> dict:
    """Return relative frequencies of each language's top words, ranked by document frequency.

    Only texts that pass the character class check are counted.
    """
    schema = arrow_schema(WORD_COUNT_SCHEMA)

    def count_slice(texts: pa.Array, lang: str) -> pa.RecordBatch:
        class_counts = _class_counts(texts)
        is_outlier = rules.classes.exceeded(
            _class_distances(class_counts, class_freqs), class_counts.sum(1)
        )
        words = TokenizedTexts.of(texts.filter(~is_outlier))
        terms = _normalise_words(words).dictionary_encode()
        n_terms = len(terms.dictionary)
        doc_term_keys = (
            offsets_to_row_indices(words.offsets) * n_terms
            + terms.indices.to_numpy()[words.codes]
        )
        doc_term_keys, term_counts = np.unique(doc_term_keys, return_counts=True)
        # The last row, with a null word, holds the totals.
        columns = {
            "lang": pa.repeat(lang, n_terms + 1),
            "word": pa.concat_arrays(
                [terms.dictionary, pa.nulls(1, terms.dictionary.type)]
            ),
            "uses": np.append(
                np.bincount(doc_term_keys % n_terms, term_counts, n_terms),
                term_counts.sum(),
            ).astype(np.int64),
            "texts": np.append(
                np.bincount(doc_term_keys % n_terms, minlength=n_terms),
                len(words.counts),
            ),
        }
        return pa.record_batch(columns, schema)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_releasing_memory(batches):
            for lang in pc.unique(batch["lang"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                yield from (
                    count_slice(texts[rows], lang)
                    for rows in iter_slices(texts, 2 << 20)
                )

    partial_counts_df = corpus.where(col("lang").isin(list(class_freqs))).mapInArrow(
        count_partition, WORD_COUNT_SCHEMA
    )
    totals_df = (
        partial_counts_df.where("uses > 0")
        .groupBy("lang", "word")
        .agg(F.sum("uses").alias("uses"), F.sum("texts").alias("texts"))
    )
    # Spark applies the top-k limit within each partition before shuffling for this window.
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("texts"), "word"))
    top_rows = (
        totals_df.withColumn("place", rank)
        .where(col("place") <= vocab_size + 1)
        .collect()
    )
    total_words = {row.lang: row.uses for row in top_rows if row.word is None}
    word_freqs = {lang: {} for lang in sorted(total_words)}
    for row in sorted(top_rows, key=lambda row: row.place):
        if row.word is not None:
            word_freqs[row.lang][row.word] = row.uses / total_words[row.lang]
    return word_freqs


def fit_references(
    documents: DataFrame,
    text: str = "text",
    lang: str = "lang",
    rules: QualityRules = QualityRules(),
    vocab_size: int = 32,
    min_texts: int = 20,
    max_languages: int = 500,
) -> ReferenceDistributions:
    """Fit per-language reference distributions on the unfiltered corpus.

    Character class frequencies are medians over distinct texts, making them robust to low-quality
    and heavily duplicated documents. Words are then counted in all texts that pass the character
    class check. A null language becomes 'und'.

    A language needs at least `min_texts` distinct texts that are long enough to evaluate. Raises
    ValueError if more than `max_languages` qualify, since all references are sent to every task.
    Empty input produces no references.
    """
    corpus = documents.select(*_inputs(text, lang))
    class_freqs = _fit_class_distributions(corpus, rules, min_texts, max_languages)
    return ReferenceDistributions(
        class_freqs, _fit_word_distributions(corpus, rules, class_freqs, vocab_size)
    )


def evaluate_quality(
    documents: DataFrame,
    references: ReferenceDistributions,
    text: str = "text",
    lang: str = "lang",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics and a pass/fail result for each full text, in one pass without a shuffle.

    - `n_words`, `word_chars`: number of words, split on ASCII whitespace, and their code points.
    - `n_symbols`: number of characters that are in `MARKUP_CHARS`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a repeated 5-gram.
    - `base_failed`: whether the text has too few words or too many repeated words.
    - `class_distance`, `word_distance`: distance to the nearest reference of any language, which
      tolerates mislabelled languages.
    - `kept`: whether the text passes all checks.
    - `reason`: the first failed check, if any: 'short', 'repetitive', 'characters' or 'words'.

    A null or empty text has zero counts and null distances, and fails as 'short'. The word distance
    is null if the row's language has no reference, and the class distance is null if there are no
    references at all. A null distance never fails a check. Rows are evaluated independently and
    none are dropped. Existing columns with these names are replaced.
    """

    def evaluate_batch(texts: pa.Array, langs: pa.Array) -> dict:
        words = TokenizedTexts.of(texts)
        class_counts = _class_counts(texts)
        word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        n_repeated = _count_repeated_words(words)
        class_distance = _class_distances(class_counts, references.classes)
        word_distance = _word_distances(words, references.words)
        word_distance[[lang not in references.words for lang in as_strings(langs)]] = (
            np.nan
        )
        violations = {
            "short": words.counts < rules.min_words,
            "repetitive": 100 * n_repeated > rules.max_repeat_percent * words.counts,
            "characters": rules.classes.exceeded(class_distance, class_counts.sum(1)),
            "words": rules.words.exceeded(word_distance, words.counts),
        }
        reason = np.select(list(violations.values()), list(violations), "")
        return {
            "n_words": words.counts,
            "word_chars": np.diff(lengths_to_offsets(word_lengths)[words.offsets]),
            "n_symbols": class_counts[:, CHAR_CLASSES.index("markup")],
            "n_dup_lines": [
                _count_duplicate_lines(content) for content in as_bytes(texts)
            ],
            "n_repeat_words": n_repeated,
            "base_failed": violations["short"] | violations["repetitive"],
            "kept": reason == "",
            "reason": pa.array(reason, mask=reason == ""),
            "class_distance": pa.array(class_distance, from_pandas=True),
            "word_distance": pa.array(word_distance, from_pandas=True),
        }

    return expand_struct(
        documents,
        make_text_udf(evaluate_batch, QUALITY_RESULT_SCHEMA)(*_inputs(text, lang)),
    )


def drop_low_quality_documents(
    documents: DataFrame,
    references: ReferenceDistributions,
    text: str = "text",
    lang: str = "lang",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with exactly their original columns."""
    input_df = documents.select(*_inputs(text, lang), struct("*").alias("row"))
    return (
        evaluate_quality(input_df, references, rules=rules)
        .where("kept")
        .select("row.*")
    )
