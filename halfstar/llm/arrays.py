"""Vectorised operations on a single Arrow batch, shared by code that runs inside tasks.

A ragged array is a flat array of values with `offsets`: row i is `offsets[i]:offsets[i + 1]`.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays are tens of times larger than the text, so batches are processed in slices.
SLICE_BYTES = 1 << 20


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    size = len(columns[0])
    is_boundary = np.zeros(size + 1, bool)
    for column in columns:
        is_boundary[1:size] |= column[1:] != column[:-1]
    is_boundary[[0, size]] = True
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_by_index(values: pa.Array, indices, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values selected by each row of the ragged array `indices`."""
    return pc.binary_join(to_list_array(values.take(indices), offsets), b"")


def release_memory() -> None:
    """Release unused memory to the OS, since workers stay alive alongside those of other tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in A-Z or a-z."""
    return (data | 32) - np.uint8(ord("a")) < 26


def hash_strings(strings: list[bytes]) -> np.ndarray:
    """Compute a 64-bit hash of each byte string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating null as empty."""
    return (
        texts.fill_null("")
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def as_strings(texts: pa.Array) -> list[str]:
    """Convert each text to a Python string. Null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def get_sizes(values: pa.Array) -> np.ndarray:
    """Return the byte length of each text or the element count of each list; 0 for null."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def iter_slices(
    texts: pa.Array, size: int = SLICE_BYTES, row_cost: int = 64
) -> Iterator[slice]:
    """Yield row slices whose total size (`get_sizes` plus `row_cost` per row) is at most `size`.

    An oversized text gets its own slice and is never split.
    """
    offsets = lengths_to_offsets(get_sizes(texts) + row_cost)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def split_long_texts(
    texts: pa.Array, size: int, boundary: re.Pattern[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Split the texts into chunks, returned as a ragged array.

    Each chunk ends before the first `boundary` match after `size` bytes. Chunks share memory with
    the texts. Every text has at least one chunk, and null is treated as empty.
    """
    texts = (texts.fill_null("") if texts.null_count else texts).cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    split_rows, split_offsets = [], []
    for row in np.flatnonzero(np.diff(offsets) > size):
        start, stop = offsets[row : row + 2].tolist()
        while match := boundary.search(data, start + size, stop):
            split_rows.append(row)
            split_offsets.append(start := match.start())
    split_rows = np.array(split_rows, np.int64)
    row_indices = np.arange(len(offsets))
    offsets = np.insert(offsets, split_rows + 1, split_offsets)
    chunks = pa.Array.from_buffers(
        texts.type, len(offsets) - 1, [None, pa.py_buffer(offsets), data]
    )
    return chunks, row_indices + np.searchsorted(split_rows, row_indices)


def translate(text: str, func: Callable[[str], int], dtype) -> np.ndarray:
    """Map each character of the text through `func`, calling it once per distinct character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.int32)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(unique_code_points.max(initial=0) + 1, dtype)
    lookup[unique_code_points] = [
        func(chr(code_point)) for code_point in unique_code_points
    ]
    return lookup.take(code_points)


def factorize(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Encode values as zero-based integer codes, and return the codes and the distinct count."""
    uniques, codes = np.unique(values, return_inverse=True)
    return codes, len(uniques)


def pack_columns(columns: list[np.ndarray]) -> np.ndarray:
    """Pack non-negative columns into one composite integer key per row.

    The key preserves the columns' sort order and, unlike a hash, cannot collide.
    """
    packed = np.zeros(len(columns[0]), np.int64)
    bound = 1
    for column in columns:
        base = int(column.max(initial=0)) + 1
        if bound * base >= 1 << 63:
            packed, bound = factorize(packed)
        packed = packed * base + column
        bound = bound * base
    return packed


def label_components(n_vertices: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label vertices 0 to `n_vertices` - 1 with the lowest vertex in their connected component."""
    parent = np.arange(n_vertices)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return parent


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split into words, stored as a ragged array of indices into `vocabulary`.

    Words are delimited by ASCII whitespace: tab through carriage return, and space.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize the texts. A null text has no words."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
        # Drop the empty tokens produced by leading or trailing whitespace.
        empty_indices = np.flatnonzero(
            codes == pc.index(encoded.dictionary, "").as_py()
        )
        offsets -= np.searchsorted(empty_indices, offsets)
        return cls(encoded.dictionary, np.delete(codes, empty_indices), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def padded(self, width: int) -> TokenizedTexts:
        """Pad shorter texts to `width` words, leaving texts with no words unchanged.

        The padding token is a space, which cannot collide with a real word.
        """
        counts = self.counts
        padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
        codes = np.insert(
            self.codes, np.repeat(self.offsets[1:], padding), len(self.vocabulary)
        )
        vocabulary = pa.concat_arrays(
            [self.vocabulary, pa.array([" "], self.vocabulary.type)]
        )
        return TokenizedTexts(vocabulary, codes, lengths_to_offsets(counts + padding))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return start indices in `codes` of each text's `width`-word windows as a ragged array."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)
