"""Byte-level BPE by traversing a trie of distinct words.

Dropping the last token of an encoding gives the encoding of the remaining prefix, so it is enough
to know the last token of every prefix. That is the unique token ending there that is compatible
with the preceding prefix's last token, meaning the pair re-encodes to itself. A depth-first trie
traversal finds it once for all words sharing the prefix, in time linear in the word length.

Each task builds a trie from the distinct words in every few megabytes of text, and splits longer
texts at word boundaries. There is no shuffle, memory is bounded, and a lost task is simply rerun.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from halfstar.llm.arrays import (
    as_bytes,
    as_strings,
    split_long_texts,
    to_list_array,
    lengths_to_offsets,
    get_sizes,
    iter_slices,
    concat_by_index,
)
from halfstar.llm.frames import make_text_udf
from halfstar.llm.word_split import (
    split_into_spans,
    is_one_word,
    compile_boundary_pattern,
    make_splitter,
)

# Bytes of text processed per trie.
TRIE_BYTES = 4 << 20

# Size of each per-worker LRU cache: state transitions and token pair checks.
CACHE_SIZE = 1 << 18

# Bytes that map to themselves in a tokenizer file. The rest map to code points from U+0100, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {
    0x100 + i: byte
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}

# Unsupported model and added-token options that would change the token ids.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes by id, merge pairs in priority order, and special token ids."""

    pieces: tuple[bytes, ...]
    merges: tuple[tuple[int, int], ...]
    special: tuple[int, ...] = ()

    def __post_init__(self) -> None:
        if not {bytes([value]) for value in range(256)} <= set(self.pieces):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte."
            )


def read_vocabulary(path: str) -> Vocabulary:
    """Read a `tokenizers` JSON file, ignoring its truncation and padding settings."""
    spec = json.loads(Path(path).read_bytes())
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    is_supported = (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, _MODEL_OPTIONS))
        and not any(
            token[option] for token in added_tokens for option in _TOKEN_OPTIONS
        )
    )
    if not is_supported:
        raise ValueError(f"{path} is no plain byte-level BPE tokenizer.")
    ids = model["vocab"]
    special = {token["id"]: token["content"].encode() for token in added_tokens}
    ordinary = {
        i: token.translate(_CODEPOINT_TO_BYTE)
        for token, i in ids.items()
        if i not in special
    }
    pieces = {i: token.encode("latin-1") for i, token in ordinary.items()} | special
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    return Vocabulary(
        tuple(pieces.get(i, b"") for i in range(max(pieces) + 1)),
        tuple((ids[left], ids[right]) for left, right in pairs),
        tuple(special),
    )


class WordTrie:
    """A trie of distinct, non-empty words, stored in depth-first order.

    Words are inserted in sorted `order`. Each diverges from the previous word after their common
    prefix and adds a branch with one node per remaining byte.
    """

    def __init__(self, words: pa.Array):
        self.order = pc.sort_indices(words).to_numpy()
        sorted_words = words.take(self.order)
        self._words = as_bytes(sorted_words)
        sizes = get_sizes(sorted_words)
        self.height = int(sizes.max(initial=0))
        data = np.frombuffer(b"".join(self._words), np.uint8)
        starts = lengths_to_offsets(sizes)[:-1]
        position = np.arange(len(data))
        depth = position - np.repeat(starts, sizes)
        prev_size = np.repeat(np.append(0, sizes)[:-1], sizes)
        is_mismatch = (depth >= prev_size) | (data != data[position - prev_size])
        mismatches = np.flatnonzero(is_mismatch)
        self._forks = depth[mismatches[np.searchsorted(mismatches, starts)]].tolist()

    def branches(self) -> Iterator[tuple[int, bytes]]:
        """Iterate over each word's branching depth and remaining bytes."""
        return ((depth, word[depth:]) for depth, word in zip(self._forks, self._words))


class Encoder:
    """Encodes the words in a trie, caching vocabulary computations for reuse across tries."""

    def __init__(self, vocabulary: Vocabulary):
        self._pieces = pieces = vocabulary.pieces
        self._ids = {piece: i for i, piece in enumerate(pieces)}
        self._ranks = {pair: rank for rank, pair in enumerate(vocabulary.merges)}
        self._beginnings = {
            piece[:end] for piece in pieces for end in range(len(piece) + 1)
        }
        self._history = cache(self._merge_alone)
        self._state = cache(self._tokens_ending)
        self._step = lru_cache(CACHE_SIZE)(self._next_state)
        self._fit = lru_cache(CACHE_SIZE)(self._stay_apart)

    def _merge_alone(self, token: int) -> list[tuple[float, int, int]]:
        """Run BPE on the token's bytes, recording (rank, first part, last part) before each merge.

        A final entry with infinite rank holds the first and last parts after all merges.
        """
        parts = [self._ids[bytes([byte])] for byte in self._pieces[token]]
        history = []
        while True:
            ranks = [self._ranks.get(pair, math.inf) for pair in pairwise(parts)]
            min_rank = min(ranks, default=math.inf)
            history.append((min_rank, parts[0], parts[-1]))
            if min_rank == math.inf:
                return history
            i = ranks.index(min_rank)
            parts[i : i + 2] = [
                self._ids[self._pieces[parts[i]] + self._pieces[parts[i + 1]]]
            ]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return True if BPE on the two tokens' concatenated bytes never merges across the boundary."""
        left_merges = iter(self._history(left))
        right_merges = iter(self._history(right))
        (left_rank, _, left_last), (right_rank, right_first, _) = next(
            left_merges
        ), next(right_merges)
        while True:
            boundary_rank = self._ranks.get((left_last, right_first), math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank > right_rank:
                right_rank, right_first, _ = next(right_merges)
            elif left_rank < math.inf:
                left_rank, _, left_last = next(left_merges)
            else:
                return True

    def _tokens_ending(self, suffix: bytes) -> tuple[bytes, list[tuple[int, int]]]:
        """Return `suffix` and the (id, size) of each token it ends with that BPE can produce."""
        candidates = (self._ids.get(suffix[start:]) for start in range(len(suffix)))
        reachable = (
            token
            for token in candidates
            if token is not None and self._history(token)[-1][1] == token
        )
        return suffix, [(token, len(self._pieces[token])) for token in reachable]

    def _next_state(
        self, suffix: bytes, byte: int
    ) -> tuple[bytes, list[tuple[int, int]]]:
        """Advance by one byte. `suffix` is the longest suffix of the input that is a token prefix."""
        suffix += bytes([byte])
        while suffix not in self._beginnings:
            suffix = suffix[1:]
        return self._state(suffix)

    def walk(self, trie: WordTrie) -> pa.ListArray:
        """Return the token ids of each word, in the trie's original input order."""
        step = self._step
        is_compatible = self._fit
        pieces = self._pieces
        suffixes = [b""] * (trie.height + 1)
        last_tokens = [0] * (trie.height + 1)
        reversed_ids, offsets = [], [0]
        for depth, branch in trie.branches():
            suffix = suffixes[depth]
            for byte in branch:
                depth += 1
                suffix, candidates = step(suffix, byte)
                for token, size in candidates:
                    if size == depth or is_compatible(last_tokens[depth - size], token):
                        break
                suffixes[depth], last_tokens[depth] = suffix, token
            while depth:
                reversed_ids.append(last_tokens[depth])
                depth -= len(pieces[last_tokens[depth]])
            offsets.append(len(reversed_ids))
        encoded_desc = to_list_array(
            np.array(reversed_ids[::-1], np.int32),
            offsets[-1] - np.array(offsets[::-1]),
        )
        return encoded_desc.take(np.argsort(trie.order[::-1]))


@lru_cache(maxsize=1)
def _get_worker_encoder(vocabulary: Vocabulary) -> Encoder:
    return Encoder(vocabulary)


def _concat_lists_by_index(
    lists: pa.ListArray, indices: pa.Array, offsets: Sequence[int]
) -> pa.ListArray:
    """Concatenate the lists selected by each row of the ragged `indices` array."""
    selected = lists.take(indices)
    return to_list_array(
        selected.flatten(), lengths_to_offsets(get_sizes(selected))[offsets]
    )


def encode(
    text: Column | str, vocabulary: Vocabulary, match_special: bool = True
) -> Column:
    """Encode text to an array of token ids without truncation; null or empty text gives no ids.

    No extra tokens are added. Special token strings map to their ids unless `match_special` is
    False, in which case they are ordinary text. Rows are encoded independently, so duplicate rows
    get the same ids, other columns are unaffected, and an empty table stays empty.
    """
    split_words = make_splitter()
    special = {vocabulary.pieces[i]: i for i in vocabulary.special if match_special}
    boundary_pattern = compile_boundary_pattern(special)

    def encode_spans(spans: pa.Array) -> pa.ListArray:
        is_word = is_one_word(spans)
        split_spans = list(map(split_words, as_strings(spans.filter(~is_word))))
        word_counts = np.append(
            np.ones(is_word.sum(), np.int64), list(map(len, split_spans))
        )
        words = [spans.filter(is_word), pa.array(chain(*split_spans), spans.type)]
        indexed_words = pa.concat_arrays(words).dictionary_encode()
        ids = _get_worker_encoder(vocabulary).walk(WordTrie(indexed_words.dictionary))
        encoded = _concat_lists_by_index(
            ids, indexed_words.indices, lengths_to_offsets(word_counts)
        )
        encoded_indices = (
            np.where(is_word, np.cumsum(is_word), is_word.sum() + np.cumsum(~is_word))
            - 1
        )
        special_indices = pc.index_in(spans, pa.array(list(special), spans.type))
        special_ids = pa.array(
            [[token_id] for token_id in special.values()], encoded.type
        )
        indices = pc.coalesce(
            special_indices.cast(pa.int64()), encoded_indices + len(special)
        )
        return pa.concat_arrays([special_ids, encoded]).take(indices)

    def encode_chunks(chunks: pa.Array) -> pa.ListArray:
        spans, offsets = split_into_spans(chunks, special)
        return _concat_lists_by_index(
            encode_spans(spans.dictionary), spans.indices, offsets
        )

    def encode_batch(texts: pa.Array) -> dict:
        chunks, offsets = split_long_texts(texts, TRIE_BYTES, boundary_pattern)
        ids = pa.concat_arrays(
            [encode_chunks(chunks[rows]) for rows in iter_slices(chunks, TRIE_BYTES)]
        )
        return {
            "ids": to_list_array(
                ids.flatten(), lengths_to_offsets(get_sizes(ids))[offsets]
            )
        }

    return make_text_udf(encode_batch, "ids array<int>", TRIE_BYTES)(text)["ids"]


def decode(
    ids: Column | str, vocabulary: Vocabulary, skip_special: bool = False
) -> Column:
    """Decode an array of token ids to text; a null array gives null and an empty array gives ''.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    skipped_ids = set(vocabulary.special if skip_special else ())
    token_bytes = (
        b"" if i in skipped_ids else piece for i, piece in enumerate(vocabulary.pieces)
    )
    pieces = pa.array([*token_bytes, b""])
    unknown_id = len(vocabulary.pieces)

    def decode_batch(id_lists: pa.Array) -> dict:
        flat_ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id
        )
        texts = as_strings(
            concat_by_index(pieces, flat_ids, lengths_to_offsets(get_sizes(id_lists)))
        )
        return {
            "text": pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)
        }

    return make_text_udf(decode_batch, "text string")(ids)["text"]
