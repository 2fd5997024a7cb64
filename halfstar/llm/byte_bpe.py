"""Byte-level BPE tokenization that applies merges with Spark's higher-order functions.

A corpus has far fewer distinct words than total words, so only distinct words are merged. Joining
against a global dictionary would shuffle every word in the corpus. Instead, each task
dictionary-encodes its own words, and its rows carry only the words it has not seen before:

    split and index (Arrow) -> merge new words (Spark SQL) -> look up each word's ids (Arrow)

All three steps run in the same task, so there is no shuffle and a failed task can be retried.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property
from itertools import chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_min,
    array_position,
    arrow_udf,
    call_function,
    coalesce,
    col,
    concat,
    from_json,
    get,
    least,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from halfstar.llm.arrays import (
    as_bytes,
    as_strings,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    get_sizes,
    iter_slices,
    concat_by_index,
)
from halfstar.llm.frames import column, coalesce_small_partitions, prefetch_on_stall
from halfstar.llm.word_split import split_into_spans, is_one_word, make_splitter

# Roughly the most words a dict holds before its hash table doubles again (about 150 MB in total).
MAX_WORDS_PER_TASK = 1_350_000

# For words longer than this many bytes, consecutive merges of the same rank run in a single step.
LONG_WORD_THRESHOLD = 256

# Each part of a word is packed into one long: id + ID_LIMIT * position + RANK_LIMIT * the rank of
# its merge with the next part. In a short word, the minimum part is therefore the next to merge.
ID_LIMIT = 1 << 26
RANK_LIMIT = ID_LIMIT * 2 * LONG_WORD_THRESHOLD
NO_MERGE = RANK_LIMIT * ID_LIMIT


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file with one base64-encoded token and its rank per line."""
    fields = Path(path).read_bytes().split()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once however often it is referenced."""
    return aggregate(array().cast("array<int>"), value, lambda acc, _: acc, body)


class MergeTable:
    """Lookup table of merge ranks by token pair, and the expression that applies the merges.

    Spark map lookups are linear scans, so the literal is bucketed into an array of small maps. A
    pair's bucket and left id determine its right id, so the left id alone is a sufficient key.
    """

    STRIDE = 7919

    def __init__(self, ranks: Mapping[bytes, int]):
        self.unused_id = max(ranks.values()) + 1
        self.buckets = [{} for _ in range(self.unused_id + 1)]
        for token, rank in ranks.items():
            for split_pos in range(1, len(token)):
                left = ranks.get(token[:split_pos])
                right = ranks.get(token[split_pos:])
                if left is not None and right is not None:
                    self.buckets[self._bucket(left, right)][left] = rank * RANK_LIMIT

    def _bucket(self, left, right):
        return (left * self.STRIDE + right) % len(self.buckets)

    def apply(self, words: Column) -> Column:
        """Convert each word in `words` from an array of byte ranks to an array of token ranks."""
        literal = from_json(lit(json.dumps(self.buckets)), "array<map<string, long>>")
        return _let(
            literal.cast("array<map<long, long>>"),
            lambda table: transform(words, lambda word: self._fold(word, table)),
        )

    def _fold(self, word: Column, table: Column) -> Column:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no merge applies."""

        def lookup_rank(left: Column, right: Column) -> Column:
            return coalesce(table[self._bucket(left, right)][left], lit(NO_MERGE))

        def get_merged_id(part: Column) -> Column:
            return call_function("div", part, lit(RANK_LIMIT))

        def pack_parts(ids: Column) -> Column:
            def pack_part(token_id: Column, i: Column) -> Column:
                return (
                    token_id
                    + i.cast("long") * ID_LIMIT % RANK_LIMIT
                    + lookup_rank(token_id, get(ids, i + 1))
                )

            return transform(ids, pack_part)

        def merge_at(parts: Column, pos: Column) -> Column:
            merged_id = get_merged_id(parts[pos])
            left = parts[pos - 1]
            right = get(parts, pos + 2)
            merged_part = merged_id + parts[pos].bitwiseAND(RANK_LIMIT - ID_LIMIT)
            updated = left % RANK_LIMIT + lookup_rank(
                left % ID_LIMIT, merged_id
            ), merged_part + lookup_rank(merged_id, right % ID_LIMIT)
            before = F.slice(parts, 1, pos - 1)
            after = F.slice(parts, pos + 3, LONG_WORD_THRESHOLD)
            spliced = concat(before, array(*updated), after)
            return when(parts[pos] < NO_MERGE, spliced).otherwise(parts)

        def merge_leftmost(parts: Column, _: Column) -> Column:
            min_pos = array_position(parts, array_min(parts)).cast("int") - 1
            return _let(min_pos, lambda pos: merge_at(parts, pos))

        def tag_merge_pairs(parts: Column, merged_id: Column) -> Column:
            """Tag pairs forming `merged_id` as 'L' and 'R' until one enables a lower-rank merge."""

            def truncate_tags(tags: Column) -> Column:
                def enables_lower_rank(tag: Column, i: Column) -> Column:
                    left = when(tags[i - 1] == "R", merged_id).otherwise(
                        parts[i - 1] % ID_LIMIT
                    )
                    ranks = lookup_rank(left, merged_id), lookup_rank(
                        merged_id, get(parts, i + 2) % ID_LIMIT
                    )
                    return when(tag == "L", get_merged_id(least(*ranks)) < merged_id)

                stop_flags = concat(
                    transform(tags, enables_lower_rank), array(lit(True))
                )
                return F.slice(
                    tags, 1, array_position(stop_flags, True).cast("int") + 1
                )

            # For overlapping pairs, as in 'aaa', the regex matches every other pair from the left.
            matches = transform(
                parts,
                lambda part: when(get_merged_id(part) == merged_id, "1").otherwise("0"),
            )
            return _let(
                split(regexp_replace(array_join(matches, ""), "1.", "LR"), ""),
                truncate_tags,
            )

        def merge_all(parts: Column, min_part: Column) -> Column:
            def apply_tag(part: Column, tag: Column) -> Column:
                new_id = when(tag == "L", get_merged_id(min_part)).when(
                    tag == "R", None
                )
                return new_id.otherwise(part % ID_LIMIT)

            ids = array_compact(
                zip_with(
                    parts, tag_merge_pairs(parts, get_merged_id(min_part)), apply_tag
                )
            )
            # A negative first part marks the word as fully merged, so later steps short-circuit.
            done = transform(parts, lambda part, i: when(i > 0, part).otherwise(-1))
            return when(min_part < NO_MERGE, _let(ids, pack_parts)).otherwise(done)

        def merge_in_bulk(parts: Column, _: Column) -> Column:
            merged = _let(array_min(parts), lambda min_part: merge_all(parts, min_part))
            return when(parts[0] < 0, parts).otherwise(merged)

        def apply_merges(ids: Column) -> Column:
            initial = pack_parts(ids).cast("array<long>")
            short_result, long_result = (
                aggregate(word, initial, f) for f in (merge_leftmost, merge_in_bulk)
            )
            parts = when(size(word) <= LONG_WORD_THRESHOLD, short_result).otherwise(
                long_result
            )
            return transform(
                F.slice(parts, 2, size(word)),
                lambda part: (part % ID_LIMIT).cast("int"),
            )

        # Prepend a sentinel that never merges, so every pair has a left neighbour.
        return _let(concat(array(lit(self.unused_id).cast("long")), word), apply_merges)


class _LongWordSplitter:
    """Splits very long words at positions no token can span, so merges are unaffected."""

    def __init__(self, ranks: Mapping[bytes, int]):
        # Parts must be longer than the longest token so they are never mistaken for a whole token.
        self._ranks = ranks
        self._least = max(map(len, ranks)) + 1

    @cached_property
    def _beginnings(self) -> set[bytes]:
        return {token[:end] for token in self._ranks for end in range(1, len(token))}

    def parts(self, word: bytes) -> Iterator[bytes]:
        start = max_token_end = 0
        for pos in range(
            len(word) - self._least if len(word) > LONG_WORD_THRESHOLD else 0
        ):
            if pos >= max(max_token_end, start + self._least):
                yield word[start:pos]
                start = pos
            end = pos + 1
            while word[pos:end] in self._beginnings:
                end += 1
                if word[pos:end] in self._ranks:
                    max_token_end = max(max_token_end, end)
        yield word[start:]


def _pack_int_lists(int_lists: pa.ListArray) -> pa.Array:
    """Pack each list as little-endian int32 binary, which Spark transfers far faster than arrays."""
    values = int_lists.flatten().to_numpy().astype("<i4", copy=False)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(get_sizes(int_lists) * 4)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(int_lists), buffers).cast(
        pa.binary()
    )


def _unpack_int_lists(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of `_pack_int_lists` into flat values and offsets."""
    return np.frombuffer(b"".join(as_bytes(packed)), "<i4"), lengths_to_offsets(
        get_sizes(packed) // 4
    )


def _make_word_indexer(ranks: Mapping[bytes, int], max_words: int) -> Callable:
    """Build a `mapInArrow` function that dictionary-encodes each text's words as `numbers`.

    The dictionary grows from row to row: `fresh` holds new words to append after the first `known`
    entries. Each is given as its byte ranks, or as a single rank if the whole word is a token.
    """
    split_words = make_splitter()
    long_word_splitter = _LongWordSplitter(ranks)
    byte_ranks = np.array([ranks[bytes([value])] for value in range(256)])

    def get_initial_ids(words: list[bytes]) -> pa.ListArray:
        word_ranks = np.array([ranks.get(word, -1) for word in words], np.int64)
        offsets = lengths_to_offsets(list(map(len, words)))
        ids = byte_ranks[np.frombuffer(b"".join(words), np.uint8)]
        ids[offsets[:-1][word_ranks >= 0]] = word_ranks[word_ranks >= 0]
        lengths = np.where(word_ranks >= 0, 1, np.diff(offsets))
        return to_list_array(
            ids[concat_ranges(offsets[:-1], lengths)], lengths_to_offsets(lengths)
        )

    def extract_words(spans: pa.Array) -> tuple[list[bytes], np.ndarray]:
        """Split spans into a flat word list and offsets. Most spans are already a single word."""
        is_word = is_one_word(spans) & (get_sizes(spans) <= LONG_WORD_THRESHOLD)
        split_spans = [
            [
                part
                for word in split_words(span)
                for part in long_word_splitter.parts(word.encode())
            ]
            for span in as_strings(spans.filter(~is_word))
        ]
        counts = np.ones(len(spans), np.int64)
        counts[~is_word] = list(map(len, split_spans))
        words = np.repeat(np.array(as_bytes(spans), object), counts)
        words[np.repeat(~is_word, counts)] = np.fromiter(chain(*split_spans), object)
        return words.tolist(), lengths_to_offsets(counts)

    def index_slice(
        batch: pa.RecordBatch, word_index: dict[bytes, int]
    ) -> pa.RecordBatch:
        if len(word_index) > max_words:
            word_index.clear()
        n_known, (spans, span_offsets) = len(word_index), split_into_spans(
            batch["text"]
        )
        words, offsets = extract_words(spans.dictionary)
        indices = np.array(
            [word_index.setdefault(word, len(word_index)) for word in words], np.int32
        )
        new_words = list(islice(reversed(word_index), len(word_index) - n_known))[::-1]
        is_after_first = np.arange(len(batch) + 1) > 0
        return pa.record_batch(
            {
                "row": batch["row"],
                "numbers": concat_by_index(
                    _pack_int_lists(to_list_array(indices, offsets)),
                    spans.indices,
                    span_offsets,
                ),
                "known": n_known + len(new_words) * is_after_first[:-1],
                "fresh": to_list_array(
                    get_initial_ids(new_words), len(new_words) * is_after_first
                ),
            }
        )

    def index_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_index = {}
        for batch in prefetch_on_stall(batches):
            yield from (
                index_slice(batch[rows], word_index)
                for rows in iter_slices(batch["text"])
            )
        del word_index
        release_memory()

    return index_words


def _gather_ids(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Rebuild the task's word dictionary as packed token ids and look up each text's words in it."""
    dictionary = pa.array([], pa.binary())
    for batch in batches:
        is_reset = (batch["known"].to_numpy() == 0) & (get_sizes(batch["fresh"]) > 0)
        for start, end in pairwise(
            [*np.union1d(np.flatnonzero(is_reset), 0), len(batch)]
        ):
            chunk = batch[start:end]
            n_known = chunk["known"][0].as_py()
            if n_known not in (0, len(dictionary)):
                raise RuntimeError("Rows were reordered between the steps of one task.")
            dictionary = pa.concat_arrays(
                [dictionary[:n_known], _pack_int_lists(chunk["fresh"].flatten())]
            )
            for rows in iter_slices(chunk["numbers"]):
                yield chunk["row"][rows], concat_by_index(
                    dictionary, *_unpack_int_lists(chunk["numbers"][rows])
                )
        release_memory()


def _encode(
    documents: DataFrame,
    ranks: Mapping[bytes, int],
    text_col: str,
    max_words: int,
    output_fields: StructType,
    build_outputs: Callable[[pa.Array], list[pa.Array]],
) -> DataFrame:
    """Replace `text_col` with `output_fields`, computed by `build_outputs` from packed token ids."""
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError("A byte-level vocabulary needs a rank for every single byte.")
    if max(ranks.values()) >= ID_LIMIT - 1:
        raise ValueError(f"Ranks must be below {ID_LIMIT - 1}.")
    passthrough_fields = documents.drop(text_col, *output_fields.names).schema
    # The placeholder literal keeps the struct non-empty.
    passthrough = struct(
        *map(column, passthrough_fields.names), lit(0).alias(text_col)
    ).alias("row")
    texts = coalesce_small_partitions(documents).select(
        passthrough, column(text_col).alias("text")
    )
    word_fields = StructType.fromDDL(
        "numbers binary, known long, fresh array<array<long>>"
    )
    indexed = texts.mapInArrow(
        _make_word_indexer(ranks, max_words),
        StructType([texts.schema["row"], *word_fields]),
    )
    merged = indexed.withColumn("fresh", MergeTable(ranks).apply(col("fresh")))
    result_schema = StructType([*passthrough_fields, *output_fields])

    def assemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids in _gather_ids(batches):
            yield pa.record_batch(
                [*rows.flatten()[:-1], *build_outputs(ids)], result_schema.names
            )

    return merged.mapInArrow(assemble_batches, result_schema)


def encode(
    documents: DataFrame,
    ranks: Mapping[bytes, int],
    text_col: str = "text",
    max_words_per_task: int = MAX_WORDS_PER_TASK,
) -> DataFrame:
    """Tokenize every row, replacing `text_col` with an `ids` array covering the full text.

    Each match of `word_split.SPLIT_PATTERN` is encoded independently, with no special tokens. Null
    or empty text yields no ids, duplicate rows get identical ids, and empty input gives empty
    output. Other columns pass through, but an existing `ids` column is overwritten. A task resets
    its word dictionary once it exceeds `max_words_per_task`, which bounds memory use without
    affecting the result.
    """
    output_fields = StructType.fromDDL("ids array<int>")

    def build_outputs(ids: pa.Array) -> list[pa.Array]:
        return [to_list_array(*_unpack_int_lists(ids))]

    return _encode(
        documents, ranks, text_col, max_words_per_task, output_fields, build_outputs
    )


def _make_decoder(ranks: Mapping[bytes, int]) -> Callable[[pa.Array], pa.Array]:
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    unknown_id = max(tokens_by_rank) + 1
    token_bytes = pa.array(
        [tokens_by_rank.get(rank, b"") for rank in range(unknown_id + 1)]
    )

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        decoded = []
        for chunk in (id_lists[rows] for rows in iter_slices(id_lists)):
            flat_ids = chunk.flatten().fill_null(unknown_id).to_numpy()
            flat_ids = np.where(
                (flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id
            )
            concatenated = concat_by_index(
                token_bytes, flat_ids, lengths_to_offsets(get_sizes(chunk))
            )
            decoded.append(pc.if_else(chunk.is_valid(), concatenated, None))
        return pa.concat_arrays(decoded)

    return decode_ids


def decode(ids: Column, ranks: Mapping[bytes, int]) -> Column:
    """Decode token ids to one binary value. Null input returns null; unknown ids are skipped."""
    return arrow_udf(_make_decoder(ranks), "binary")(ids)


def round_trip(
    documents: DataFrame, ranks: Mapping[bytes, int], text_col: str = "text"
) -> DataFrame:
    """Run `encode` and `decode` in one step to avoid serializing the ids through Spark in between.

    Replaces `text_col` with `ids`, packed as little-endian int32, and the `decoded` bytes. Both are
    empty for null text. Otherwise behaves like `encode`.
    """
    decode_ids = _make_decoder(ranks)
    output_fields = StructType.fromDDL("ids binary, decoded binary")

    def build_outputs(ids: pa.Array) -> list[pa.Array]:
        return [ids, decode_ids(to_list_array(*_unpack_int_lists(ids)))]

    return _encode(
        documents, ranks, text_col, MAX_WORDS_PER_TASK, output_fields, build_outputs
    )
