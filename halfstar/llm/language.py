"""Language identification with hyperdimensional vectors.

Each letter maps to a fixed random vector of +1 and -1. An n-gram is encoded by rotating its letter
vectors by position and multiplying them (binding), and a text by summing its n-gram vectors
(bundling). A language prototype is the sum of its text vectors, and texts are classified by nearest
prototype (Joshi, Halseth and Kanerva, "Language geometry using random indexing", 2016).
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from halfstar.llm.arrays import (
    as_strings,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    iter_slices,
    translate,
)
from halfstar.llm.frames import column, make_text_udf, expand_struct

UNDETERMINED = "und"

# Texts are encoded in groups of GROUP_BYTES. The per-row overhead limits a group to 256 texts.
GROUP_BYTES, ROW_BYTES = 1 << 19, 1 << 11
NGRAMS_PER_BATCH = 512

# Sentinel symbols for a run of non-letters and for the end of a text.
GAP, END = 1, 0


def _char_to_symbol(character: str) -> int:
    if unicodedata.category(character)[0] in "LM":
        return ord(character.lower()[0])
    return GAP


@dataclass(frozen=True)
class VectorSpaceConfig:
    """Vector dimensionality, n-gram length and the random seed for letter vectors."""

    dimensions: int = 2048
    gram: int = 3
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.gram <= 3:
            raise ValueError("An n-gram has one to three letters.")

    def letter_vectors(self, symbols: np.ndarray) -> np.ndarray:
        """Derive each code point's vector from its hash, so no lookup table is needed."""
        num_bytes = -(-self.dimensions // 8)
        bits = b"".join(
            hashlib.shake_128(b"%d:%d" % (self.seed, s)).digest(num_bytes)
            for s in symbols
        )
        bits = np.unpackbits(
            np.frombuffer(bits, np.uint8).reshape(-1, num_bytes), 1, self.dimensions
        )
        return bits.astype(np.int8) * 2 - 1

    def _count_grams(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Return the alphabet and parallel arrays of n-gram code, text index and count.

        N-grams are encoded in base `len(alphabet)`. Entries are sorted by n-gram, then by text.
        """
        symbols = translate(
            "".join(f" {text}  " for text in texts), _char_to_symbol, np.int32
        )
        symbols[lengths_to_offsets([len(text) + 3 for text in texts])[1:] - 1] = END
        symbols = symbols[np.append(True, (symbols[1:] != GAP) | (symbols[:-1] != GAP))]
        is_present = np.bincount(symbols) > 0
        alphabet = np.flatnonzero(is_present)
        codes = (np.cumsum(is_present) - 1).take(symbols)
        is_end = symbols == END
        num_ngrams = max(0, len(codes) - self.gram + 1)
        ngrams = np.zeros(num_ngrams, np.int64)
        crosses_boundary = np.zeros(num_ngrams, bool)
        for position in range(self.gram):
            ngrams = ngrams * len(alphabet) + codes[position : position + num_ngrams]
            crosses_boundary |= is_end[position : position + num_ngrams]
        packed_keys = np.sort(
            (ngrams * len(texts) + np.cumsum(is_end[:num_ngrams]))[~crosses_boundary]
        )
        offsets = run_offsets(packed_keys)
        return (
            alphabet,
            *np.divmod(packed_keys[offsets[:-1]], len(texts)),
            np.diff(offsets),
        )

    def bundle(self, texts: list[str]) -> np.ndarray:
        """Encode each text as the weighted sum of its n-gram vectors.

        Each n-gram has weight `1 + floor(log2(count))`, so a repeated word cannot dominate.
        Integer weights keep the sums exact regardless of summation order.
        """
        alphabet, ngrams, rows, counts = self._count_grams(texts)
        vectors = self.letter_vectors(alphabet)
        rotated = [np.roll(vectors, position, axis=1) for position in range(self.gram)]
        offsets = run_offsets(ngrams)
        text_vectors = np.zeros((len(texts), self.dimensions), np.float32)
        for start in range(0, len(offsets) - 1, NGRAMS_PER_BATCH):
            batch_offsets = offsets[start : start + NGRAMS_PER_BATCH + 1]
            ngram_vectors = np.int8(1)
            remaining_codes = ngrams[batch_offsets[:-1]]
            for position_vectors in rotated:
                remaining_codes, letter_indices = np.divmod(
                    remaining_codes, len(alphabet)
                )
                ngram_vectors = ngram_vectors * position_vectors[letter_indices]
            batch_slice = slice(batch_offsets[0], batch_offsets[-1])
            weights = np.zeros((len(texts), len(batch_offsets) - 1), np.float32)
            weights[rows[batch_slice], offsets_to_row_indices(batch_offsets)] = (
                np.frexp(counts[batch_slice])[1]
            )
            text_vectors += weights @ ngram_vectors.astype(np.float32)
        return text_vectors


@dataclass(frozen=True)
class Prototypes:
    """The fitted languages in alphabetical order, each with a unit-length prototype vector."""

    space: VectorSpaceConfig
    languages: list[str]
    vectors: np.ndarray


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def fit_prototypes(
    documents: DataFrame,
    text: str = "text",
    lang: str = "lang",
    space: VectorSpaceConfig = VectorSpaceConfig(),
    max_languages: int = 1000,
) -> Prototypes:
    """Fit one prototype per language, raising `ValueError` if there are over `max_languages`.

    Rows with a null language or no letters are ignored, and empty input yields no prototypes.
    Vectors are pre-aggregated per partition, so a dominant language does not create a hot key.
    """
    labelled = documents.select(column(text), column(lang).cast("string")).toDF(
        "text", "lang"
    )
    labelled = labelled.filter(col("lang").isNotNull())
    language_rows = (
        labelled.select("lang").distinct().orderBy("lang").take(max_languages + 1)
    )
    if len(language_rows) > max_languages:
        raise ValueError(
            f"There are more than {max_languages} languages; raise max_languages."
        )
    languages = sorted(row.lang for row in language_rows)
    language_to_index = {language: index for index, language in enumerate(languages)}

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            # Texts in the same language share n-grams, so encoding them together is cheaper.
            batch = batch.sort_by("lang")
            for rows in iter_slices(batch["text"], GROUP_BYTES, ROW_BYTES):
                text_vectors = space.bundle(as_strings(batch["text"][rows])).astype(
                    np.int64
                )
                for language, vector in zip(
                    as_strings(batch["lang"][rows]), text_vectors
                ):
                    sums[language_to_index[language]] += vector
        for index, total in sums.items():
            flat_indices = index * space.dimensions + np.arange(space.dimensions)
            yield pa.record_batch({"cell": flat_indices, "total": total})

    partial_sums = labelled.mapInArrow(aggregate_partition, "cell long, total long")
    totals = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    vectors = np.zeros((len(languages), space.dimensions))
    vectors.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    fitted_indices = np.flatnonzero(vectors.any(1))
    return Prototypes(
        space,
        [languages[i] for i in fitted_indices],
        _l2_normalise(vectors[fitted_indices]),
    )


def identify_language(
    documents: DataFrame, prototypes: Prototypes, text: str = "text"
) -> DataFrame:
    """Add the nearest language as `lang_pred` and its cosine similarity (0 to 1) as `score`.

    Predictions use the full text and no other column. Texts that are null or have no letters get
    'und' and 0, as do all texts if there are no prototypes. Ties are broken alphabetically. Every
    row is kept and scored independently, without a shuffle. Existing output columns are replaced.
    """
    labels = np.array([*prototypes.languages, UNDETERMINED], object)

    def predict_batch(texts: pa.Array) -> dict:
        contents = as_strings(texts)
        cosines = (
            _l2_normalise(prototypes.space.bundle(contents)) @ prototypes.vectors.T
        )
        # Append a fallback column for 'und', selected only when no language is eligible.
        cosines = np.pad(cosines, [(0, 0), (0, 1)], constant_values=-2)
        cosines[[not any(map(str.isalpha, content)) for content in contents], :-1] = (
            -np.inf
        )
        return {
            "lang_pred": labels[cosines.argmax(1)],
            "score": cosines.max(1).clip(0, 1).round(9),
        }

    predict_udf = make_text_udf(
        predict_batch, "lang_pred string, score double", GROUP_BYTES, ROW_BYTES
    )
    return expand_struct(documents, predict_udf(column(text)))
