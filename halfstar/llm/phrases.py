"""Mine frequent phrases with Toivonen's sampling algorithm and score them as collocations.

Counting every n-gram of up to five words would shuffle many times the corpus size. Instead:

1. Generate candidate phrases from a sample, using a lowered support threshold.
2. In one full pass, count the candidates and their *negative border*: every word, and every n-gram
   whose prefix and suffix of n - 1 words are both candidates.
3. A frequent phrase on the border is a *failure*: longer ones that contain it may have been missed.
   Additional passes expand only the failures, until the border contains no frequent phrase.

The border is never materialised, since it includes every pair of frequent words. Tasks test for
membership with Bloom filters, whose false positives only add candidates. Phrases are grouped by a
lossless dictionary encoding of their words, so all counts are exact and independent of the sample.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    make_valid_utf8,
    sequence,
    split,
    struct,
)

from halfstar.functions.hashing import mix64
from halfstar.llm.arrays import (
    TokenizedTexts,
    as_bytes,
    as_strings,
    split_long_texts,
    hash_strings,
    pack_columns,
    release_memory,
    offsets_to_row_indices,
    run_offsets,
    iter_slices,
    concat_by_index,
)
from halfstar.llm.bloom import MAX_FILTER_BYTES, BloomBitArray, BloomFilter
from halfstar.llm.frames import column, make_text_udf, expand_struct
from halfstar.operators.joins import lookup_join, stack
from halfstar.operators.ordering import add_row_number
from halfstar.sources.scratch import materialize, release

# Phrase delimiters. Each is replaced by the sentinel STOP, which cannot collide with a real word.
BREAKS, STOP = b".,;:!?\n\x0b\x0c\r", "."
_CASE_FOLD_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + BREAKS,
    (string.ascii_lowercase + STOP * len(BREAKS)).encode(),
)
_BREAK = re.compile(b"[%b]" % re.escape(BREAKS))

UNKNOWN_LANGUAGE = "und"
PHRASE_KEYS = ["lang", "phrase"]

# Bytes of text over which phrase counts are pre-aggregated before being returned to Spark.
COUNT_BATCH_BYTES = 4 << 20

# Maximum number of words that get a single-character code.
MAX_CODEBOOK_SIZE = 250_000


@dataclass(frozen=True)
class MiningConfig:
    """Phrase mining settings. Only `min_count` and `max_words` affect the result.

    Attributes:
        min_count: minimum number of occurrences for a phrase to be frequent in a language.
        max_words: maximum phrase length in words.
        sample_fraction: fraction of documents sampled for candidate generation.
        lowering: factor applied to the proportionally scaled support threshold in the sample.
        reach: number of words by which each additional pass extends the failures.
        filter_bytes: maximum size of a broadcast Bloom filter; a pass uses at most two.
    """

    min_count: int = 100
    max_words: int = 5
    sample_fraction: float = 0.05
    lowering: float = 0.6
    reach: int = 2
    filter_bytes: int = MAX_FILTER_BYTES

    def __post_init__(self) -> None:
        if min(self.min_count, self.max_words, self.reach) < 1:
            raise ValueError("min_count, max_words and reach must be at least 1.")


class _WordCodebook:
    """Encodes common words as single characters and other words as space-delimited literals.

    More frequent words get codes with fewer bytes. This compresses phrases to a third of the size.
    """

    def __init__(self, words: pa.Array = pa.array([])):
        code_points = np.r_[ord("!") : 0xD800, 0xE000 : 0xE000 + len(words)][
            : len(words)
        ]
        self._words = words.cast(pa.large_string())
        self._signs = pa.array(map(chr, code_points), pa.large_string())

    def write(self, words: pa.Array) -> pa.Array:
        space, empty = (pa.scalar(text, words.type) for text in (" ", ""))
        literals = pc.binary_join_element_wise(space, words, space, empty)
        return pc.coalesce(self._signs.take(pc.index_in(words, self._words)), literals)

    def read(self, phrases: pa.Array) -> pa.Array:
        tokens = [re.findall(" [^ ]+ |.", phrase) for phrase in as_strings(phrases)]
        tokens = pa.array(tokens, pa.list_(self._signs.type))
        decoded = self._words.take(pc.index_in(tokens.values, self._signs))
        words = pc.coalesce(decoded, pc.ascii_trim(tokens.values, " ")).cast(
            pa.string()
        )
        return pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, words), " ")


class _WordStream:
    """The words in a batch of texts, with a `STOP` sentinel at each delimiter and end of text."""

    def __init__(self, texts: pa.Array, langs: pa.Array, shorthand: _WordCodebook):
        stop = STOP.encode()
        padded_stop = f" {STOP} ".encode()
        normalised = (text.translate(_CASE_FOLD_TABLE) for text in as_bytes(texts))
        delimited = [
            text.replace(stop, padded_stop) + padded_stop for text in normalised
        ]
        self.words = TokenizedTexts.of(
            pa.array(delimited, pa.large_binary()).view(pa.large_string())
        )
        encoded_langs = langs.dictionary_encode()
        self._names = encoded_langs.dictionary
        self._langs = encoded_langs.indices.to_numpy()
        self._langs = self._langs[offsets_to_row_indices(self.words.offsets)]
        self._hashes = hash_strings(as_bytes(self.words.vocabulary))
        self._written = shorthand.write(self.words.vocabulary).cast(pa.binary())

    def word_positions(self) -> np.ndarray:
        return np.flatnonzero(
            self.words.codes != pc.index(self.words.vocabulary, STOP).as_py()
        )

    def empty_keys(self, starts: np.ndarray) -> np.ndarray:
        """Return the hash of the empty phrase for the language at each position."""
        return hash_strings(as_bytes(self._names))[self._langs[starts]]

    def extend(self, keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the phrase hashes after appending the word at each position."""
        return mix64(keys + self._hashes[self.words.codes[positions]])

    def tally(
        self, starts: np.ndarray, length: int, on_border: np.ndarray
    ) -> pa.RecordBatch:
        """Count occurrences of each distinct phrase of `length` words beginning at `starts`."""
        codes = [self.words.codes[starts + i] for i in range(length)]
        group_keys = pack_columns([self._langs[starts], *codes])
        sort_order = np.argsort(group_keys)
        group_offsets = run_offsets(group_keys[sort_order])
        first_indices = sort_order[group_offsets[:-1]]
        word_codes = self.words.codes[
            starts[first_indices, None] + np.arange(length)
        ].ravel()
        encoded = concat_by_index(
            self._written, word_codes, np.arange(len(group_offsets)) * length
        )
        return pa.record_batch(
            {
                "lang": self._names.take(self._langs[starts[first_indices]]),
                "written": encoded,
                "on_border": on_border[first_indices],
                "count": np.diff(group_offsets),
            }
        )


def _iter_word_streams(
    texts: pa.Array, langs: pa.Array, shorthand: _WordCodebook
) -> Iterator[_WordStream]:
    """Yield a stream per `COUNT_BATCH_BYTES`, splitting longer texts only at phrase delimiters."""
    chunks, offsets = split_long_texts(texts, COUNT_BATCH_BYTES, _BREAK)
    langs = langs.take(offsets_to_row_indices(offsets))
    return (
        _WordStream(chunks[rows], langs[rows], shorthand)
        for rows in iter_slices(chunks, COUNT_BATCH_BYTES)
    )


@dataclass(frozen=True)
class _CountingPass:
    """Selects and counts phrases in one pass over the texts.

    An n-gram is counted if it inherits a positive expansion budget from its prefix or suffix of
    n - 1 words, and it propagates that budget minus one. Single words inherit `word_credit`, and
    `seeds` propagate `reach`. A prefix or suffix with no budget must be `known` to be frequent.
    Selection depends only on the phrase's words, so either all occurrences are counted or none are.
    """

    max_words: int
    word_credit: int = 0
    seeds: BloomBitArray | None = None
    reach: int = 1
    known: BloomBitArray | None = None

    def count(self, stream: _WordStream) -> Iterator[pa.RecordBatch]:
        starts = stream.word_positions()
        keys = stream.empty_keys(starts)
        budget = np.full(len(starts), self.word_credit, np.int16)
        if self.word_credit:
            yield stream.tally(starts, 0, np.zeros(len(starts), bool))
        for length in range(1, self.max_words + 1):
            keys = stream.extend(keys, starts + length - 1)
            is_counted = budget > 0
            budget = budget - is_counted
            can_extend = (
                self.known.admits(keys) if self.known else np.zeros(len(keys), bool)
            )
            if self.seeds:
                probe_indices = np.flatnonzero(can_extend if self.known else is_counted)
                budget[probe_indices[self.seeds.admits(keys[probe_indices])]] = (
                    self.reach
                )
            yield stream.tally(starts[is_counted], length, budget[is_counted] == 0)
            can_extend |= budget > 0
            prefix_indices = np.flatnonzero(
                can_extend[:-1] & can_extend[1:] & (np.diff(starts) == 1)
            )
            starts = starts[prefix_indices]
            keys = keys[prefix_indices]
            budget = np.maximum(budget[prefix_indices], budget[prefix_indices + 1])


def _build_phrase_columns(
    written: pa.Array, langs: pa.Array, shorthand: _WordCodebook
) -> dict:
    phrases = shorthand.read(written)
    stream = _WordStream(phrases, langs, shorthand)
    starts = stream.words.offsets[:-1]
    lengths = stream.words.counts - 1
    keys = stream.empty_keys(starts)
    for i in range(lengths.max(initial=0)):
        keys[lengths > i] = stream.extend(keys[lengths > i], starts[lengths > i] + i)
    return {"phrase": phrases, "n_words": lengths, "key": keys.view(np.int64)}


def _run(
    texts: DataFrame,
    plan: _CountingPass,
    min_count: int,
    shorthand: _WordCodebook = _WordCodebook(),
) -> DataFrame:
    """Run a counting pass and materialise phrases that reach `min_count`, with their hash `key`."""
    plan_bc, codebook_bc = map(
        texts.sparkSession.sparkContext.broadcast, (plan, shorthand)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            streams = _iter_word_streams(*batch.columns, codebook_bc.value)
            yield from chain.from_iterable(map(plan_bc.value.count, streams))
            release_memory()

    def decode_phrases(written: pa.Array, langs: pa.Array) -> dict:
        return _build_phrase_columns(written, langs, codebook_bc.value)

    partial_counts_df = texts.mapInArrow(
        count_partition, "lang string, written binary, on_border boolean, count long"
    )
    totals_df = partial_counts_df.groupBy("lang", "on_border", "written").agg(
        F.sum("count").alias("count")
    )
    decoded = make_text_udf(decode_phrases, "phrase string, n_words int, key long")(
        "written", "lang"
    )
    frequent_df = materialize(
        expand_struct(totals_df.filter(col("count") >= min_count), decoded)
    )
    plan_bc.destroy()
    codebook_bc.destroy()
    return frequent_df


def _generate_candidates(
    texts: DataFrame, config: MiningConfig
) -> tuple[DataFrame, _WordCodebook]:
    """Return candidate phrases from a sample, and a codebook of its most common words."""
    sample_min_count = math.ceil(
        config.min_count * config.sample_fraction * config.lowering
    )
    sample_df = materialize(texts.sample(config.sample_fraction, seed=0))
    max_words = config.max_words
    words_df = _run(sample_df, _CountingPass(1, word_credit=1), sample_min_count)
    top_words_df = (
        words_df.filter("n_words = 1")
        .orderBy(desc("count"), "phrase")
        .limit(MAX_CODEBOOK_SIZE)
    )
    codebook = _WordCodebook(top_words_df.select("phrase").toArrow()["phrase"].unique())
    candidates_df = _run(
        sample_df,
        _CountingPass(max_words - 1, word_credit=max_words),
        sample_min_count,
        codebook,
    )
    release(sample_df, words_df)
    return candidates_df, codebook


def mine_frequent_phrases(
    documents: DataFrame,
    config: MiningConfig = MiningConfig(),
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Return each frequent `phrase` per `lang`, including single words, with `n_words` and `count`.

    ASCII letters are lowercased. Words are split on spaces and tabs and rejoined with one space.
    Phrases never cross a delimiter in `BREAKS`, and occurrences may overlap. The empty phrase holds
    the total word count.

    A null or empty text has no words, and a null language becomes 'und'. Texts are not truncated
    and rows are not deduplicated. Other columns are ignored. Empty input returns no rows.
    """
    language = coalesce(column(lang).cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = documents.select(
        make_valid_utf8(column(text)).alias("text"), language.alias("lang")
    )
    max_words = config.max_words
    min_count = config.min_count

    def build_bloom_filter(phrases: DataFrame) -> BloomBitArray:
        extendable_df = phrases.filter(col("n_words") < max_words)
        return BloomFilter(extendable_df.select("key"), config.filter_bytes).bits()

    candidates_df, codebook = _generate_candidates(texts, config)
    initial_pass = _CountingPass(
        max_words, word_credit=1, seeds=build_bloom_filter(candidates_df)
    )
    new_df = _run(texts, initial_pass, min_count, codebook)
    release(candidates_df)
    frequent_df = new_df
    while not (
        failures_df := new_df.filter(f"on_border AND n_words < {max_words}")
    ).isEmpty():
        expansion_pass = _CountingPass(
            max_words,
            0,
            build_bloom_filter(failures_df),
            config.reach,
            known=build_bloom_filter(frequent_df),
        )
        new_df = materialize(
            _run(texts, expansion_pass, min_count).join(
                frequent_df, PHRASE_KEYS, "left_anti"
            )
        )
        frequent_df = stack(frequent_df, new_df)
    return frequent_df.select(*PHRASE_KEYS, "n_words", "count")


def _words(first: Column | int, count: Column) -> Column:
    return array_join(F.slice(split("phrase", " "), first, count), " ")


def _drop_subsumed_phrases(candidates_df: DataFrame, percent: int) -> DataFrame:
    """Drop phrases contained in a longer phrase that occurs at least `percent` percent as often.

    Counts never increase as a phrase grows, so only one-word extensions need to be checked.
    """
    subphrases = array(*(_words(first, col("n_words") - 1) for first in (1, 2)))
    subphrases_df = candidates_df.filter("n_words > 2").select(
        "lang", explode(subphrases).alias("phrase"), "a"
    )
    max_counts_df = subphrases_df.groupBy(*PHRASE_KEYS).agg(F.max("a").alias("inside"))
    not_subsumed = isnull("inside") | (100 * col("inside") < percent * col("a"))
    return (
        candidates_df.join(max_counts_df, PHRASE_KEYS, "left")
        .filter(not_subsumed)
        .drop("inside")
    )


def score_collocations(phrases: DataFrame, subsumption_percent: int = 100) -> DataFrame:
    """Score each multi-word phrase from `mine_frequent_phrases` by its lowest-scoring split.

    For a phrase that occurs `a` times among the `n` words of its language, a split into two parts
    that occur `l` and `r` times has the `score` floor(1000 * a * n / (l * r)), computed exactly.
    Ties go to the earliest split position, `cut`. A phrase is dropped if a single longer frequent
    phrase contains it and occurs at least `subsumption_percent` percent as often.
    """

    def select_counts(count_column: str, part_column: str) -> DataFrame:
        return phrases.select(
            "lang", col("phrase").alias(part_column), col("count").alias(count_column)
        )

    candidates_df = phrases.filter("n_words >= 2").withColumnRenamed("count", "a")
    split_pos = col("cut")
    n_words = col("n_words")
    splits_df = _drop_subsumed_phrases(candidates_df, subsumption_percent).withColumn(
        "cut", explode(sequence(lit(1), n_words - 1))
    )
    parts = {
        "head": _words(1, split_pos),
        "tail": _words(split_pos + 1, n_words - split_pos),
    }
    totals_df = phrases.filter("n_words = 0").select("lang", col("count").alias("n"))
    splits_df = lookup_join(
        materialize(splits_df.withColumns(parts)), ["lang"], materialize(totals_df)
    )
    for count_column, part_column in zip("lr", parts):
        splits_df = lookup_join(
            splits_df, ["lang", part_column], select_counts(count_column, part_column)
        )
    phrase_count, total_words, left_count, right_count = (
        col(name).cast("decimal(19, 0)") for name in "anlr"
    )
    score = call_function(
        "div", phrase_count * total_words * 1000, left_count * right_count
    ).alias("score")
    min_split = F.min(struct(score, split_pos, "l", "r")).alias("weakest")
    scored_df = (
        splits_df.groupBy(*PHRASE_KEYS, "a", "n")
        .agg(min_split)
        .select("*", "weakest.*")
    )
    return scored_df.select(*PHRASE_KEYS, "a", "l", "r", "n", "score", "cut")


def top_k_collocations(scored_df: DataFrame, k: int) -> DataFrame:
    """Return the top `k` collocations per language, with a `rank` column.

    Rows are ranked by descending score, then descending count, then phrase in UTF-8 order.
    """
    sort_keys = [desc("score"), desc("a"), "phrase"]
    ranked_df = add_row_number(scored_df, sort_keys, ["lang"], name="rank").filter(
        col("rank") <= k
    )
    return ranked_df.select("lang", "rank", *scored_df.drop("lang").columns)
