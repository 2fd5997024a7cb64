"""Word shingle sets and their partition-based signatures for set similarity joins.

Two similar sets differ in at most H shingles, where H depends on their size. Hash the shingle
universe into segments and give each a budget of 0, 1 or 2 such that the budgets sum to more than H.
By the pigeonhole principle, the sets differ by less than the budget in some segment, where they are
equal or equal after one deletion (Deng, Li, Wen and Feng, "An efficient partition based method for
exact set similarity joins", 2015). Sets in the same size band use the same number of segments.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.functions.hashing import mix64
from halfstar.llm.arrays import (
    TokenizedTexts,
    as_bytes,
    distinct,
    hash_strings,
    lengths_to_offsets,
    pack_columns,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
)

SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle `width` in words, and the minimum Jaccard similarity (`percent`) for texts to match.

    ASCII letters are lowercased. A text shorter than `width` words forms a single shingle.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "The width must be positive, and the percentage from 1 to 100."
            )

    def max_difference(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set of this size and a matching set."""
        return size * (100 - self.percent) // self.percent

    def band_edges(self) -> np.ndarray:
        """Return each band's minimum set size; a set's matches are at most one band below it."""
        growth = max(1.2, (100 / self.percent) ** 2)
        edges = [1]
        while edges[-1] < 1 << 32:
            edges.append(int(edges[-1] * growth) + 1)
        return np.array(edges)

    def _windows(
        self, texts: pa.Array
    ) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
        words = TokenizedTexts.of(pc.ascii_lower(texts)).padded(self.width)
        return words, *words.windows(self.width)

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        words, starts, offsets = self._windows(texts)
        word_hashes = hash_strings(as_bytes(words.vocabulary))[words.codes]
        hashes = np.zeros(len(starts), np.uint64)
        for position in range(self.width):
            hashes = (
                hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes[starts + position]
            )
        return [
            distinct(text_hashes)
            for text_hashes in np.split(mix64(hashes), offsets[1:-1])
        ]

    def links(self, texts: pa.Array) -> np.ndarray:
        """Return the pairwise match matrix of a bounded batch of texts, comparing words, not hashes."""
        words, starts, offsets = self._windows(texts)
        shingles = pack_columns(
            [words.codes[starts + position] for position in range(self.width)]
        )
        # Number shingles by first occurrence so that adjacent ones tend to be in the same few texts.
        _, first_indices, inverse = np.unique(
            shingles, return_index=True, return_inverse=True
        )
        postings = distinct(
            first_indices[inverse] * len(texts) + offsets_to_row_indices(offsets)
        )
        shingles, rows = np.divmod(postings, len(texts))
        sizes = np.bincount(rows, minlength=len(texts))
        doc_freq = np.diff(run_offsets(shingles))
        rows = rows[np.repeat(doc_freq > 1, doc_freq)]
        posting_offsets = lengths_to_offsets(doc_freq[doc_freq > 1])
        overlap = np.zeros((len(texts), len(texts)))
        for start in range(0, len(posting_offsets) - 1, SHINGLES_PER_BATCH):
            batch_offsets = posting_offsets[start : start + SHINGLES_PER_BATCH + 1]
            batch_rows, local_rows = np.unique(
                rows[batch_offsets[0] : batch_offsets[-1]], return_inverse=True
            )
            incidence = np.zeros((len(batch_rows), len(batch_offsets) - 1), np.float32)
            incidence[local_rows, offsets_to_row_indices(batch_offsets)] = 1
            overlap[np.ix_(batch_rows, batch_rows)] += incidence @ incidence.T
        np.fill_diagonal(overlap, 0)
        # This is 100 * overlap >= percent * (size_a + size_b - overlap), rearranged to work in place.
        overlap *= 100 + self.percent
        overlap -= self.percent * sizes
        return overlap >= self.percent * sizes[:, None]


@dataclass(frozen=True)
class SetPartition:
    """Sets assigned to their own size band and, if lower, that of their smallest possible match.

    Per assignment: the set's `row`, the `band`, and the total `budget` to allocate to its segments.
    `offsets` maps an assignment to its segments, each with its `signature`. Per shingle of an
    assignment: its `hash` and its `segment`.
    """

    row: np.ndarray
    band: np.ndarray
    budget: np.ndarray
    offsets: np.ndarray
    signature: np.ndarray
    hash: np.ndarray
    segment: np.ndarray

    @classmethod
    def of(cls, sets: list[np.ndarray], similarity: SimilarityConfig) -> SetPartition:
        """Assign sets to bands and compute their segment signatures, skipping empty sets."""
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        edges = similarity.band_edges()
        max_band = np.searchsorted(edges, sizes, "right") - 1
        min_band = (
            np.searchsorted(edges, -(-sizes * similarity.percent // 100), "right") - 1
        )
        band_counts = (max_band - min_band + 1) * (sizes > 0)
        row = offsets_to_row_indices(lengths_to_offsets(band_counts))
        band = concat_ranges(min_band, band_counts)
        max_size = edges[band + 1] - 1
        budget = similarity.max_difference(np.minimum(sizes[row], max_size)) + 1
        # A few extra segments beyond the budget let a set skip those that match by chance.
        segment_counts = similarity.max_difference(max_size) * 11 // 10 + 4
        offsets = lengths_to_offsets(segment_counts)

        hashes = np.concatenate(sets)[
            concat_ranges(lengths_to_offsets(sizes)[row], sizes[row])
        ]
        high_bits = (hashes >> np.uint64(33)).astype(np.int64)
        segment = high_bits * np.repeat(segment_counts, sizes[row]) >> 31
        segment += np.repeat(offsets[:-1], sizes[row])
        # Signatures are additive, so a shingle can be deleted by subtracting its hash.
        signature = mix64(concat_ranges(band << 32, segment_counts) + 1)
        np.add.at(signature, segment, hashes)
        return cls(row, band, budget, offsets, signature, hashes, segment)

    def segment_sizes(self) -> np.ndarray:
        """Return the number of shingles in each segment."""
        return np.bincount(self.segment, minlength=len(self.signature))
