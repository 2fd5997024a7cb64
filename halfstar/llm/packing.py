"""Pack tokenised documents into fixed-capacity sequences, minimising padding and document splits.

Chunks longer than a third of the capacity fit at most two to a sequence and are paired greedily.
The remaining chunks are placed by best-fit decreasing bin packing.

Chunks of equal length are interchangeable, so packing is planned on the length histogram, which has
at most `capacity` rows regardless of corpus size. The result is as efficient as packing all chunks
on a single machine (see Krell et al., "Efficient sequence packing", 2021).
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    lit,
    pmod,
    row_number,
    struct,
    unhex,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from halfstar.llm.arrays import (
    TokenizedTexts,
    as_bytes,
    as_strings,
    is_ascii_letter,
    lengths_to_offsets,
    release_memory,
    get_sizes,
    iter_slices,
    concat_by_index,
)
from halfstar.llm.frames import (
    column,
    coalesce_small_partitions,
    unique_column_name,
    iter_releasing_memory,
    expand_struct,
)
from halfstar.session import create_small_df
from halfstar.sources.scratch import materialize

TOKEN_DTYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 690_000
WORDS_PER_CALL = 128

# Punctuation that terminates a word. Excludes characters used in special tokens.
PUNCTUATION = b".,;:!?#$%&*)"

SLOT_SCHEMA = (
    "length long, first long, stop long, sequence long, copies long, offset long"
)


@dataclass(frozen=True)
class PackingLayout:
    """A layout shared by `count` sequences: `runs` of (length, copies), with `gap` tokens free."""

    runs: tuple[tuple[int, int], ...]
    gap: int
    count: int

    def adding(self, length: int, copies: int, count: int) -> PackingLayout:
        """Return a layout for `count` sequences with `copies` chunks of `length` appended."""
        return PackingLayout(
            (*self.runs, (length, copies)), self.gap - length * copies, count
        )


def _match_large(counts: dict[int, int], capacity: int) -> Iterator[PackingLayout]:
    """Greedily pair each chunk, longest first, with the longest remaining chunk that fits."""
    lengths = sorted(counts)
    while lengths:
        longest = lengths[-1]
        unpaired = PackingLayout(((longest, 1),), capacity - longest, counts[longest])
        # A length can be paired with itself only if at least two such chunks remain.
        n_candidates = bisect_right(
            lengths, unpaired.gap, hi=len(lengths) - (unpaired.count == 1)
        )
        layout = unpaired
        if n_candidates:
            best_fit = lengths[n_candidates - 1]
            n_pairs = (
                unpaired.count // 2
                if best_fit == longest
                else min(unpaired.count, counts[best_fit])
            )
            layout = unpaired.adding(best_fit, 1, n_pairs)
        for length, _ in layout.runs:
            counts[length] -= layout.count
            if not counts[length]:
                del lengths[bisect_left(lengths, length)]
        yield layout


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[PackingLayout]:
    """Pack a histogram of lengths from 1 to `capacity`; each length adds at most three layouts."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"A piece must have 1 to {capacity} tokens.")

    def get_gap(layout: PackingLayout) -> int:
        return layout.gap

    large_counts = {
        length: count for length, count in histogram.items() if 3 * length > capacity
    }
    layouts = sorted(_match_large(dict(large_counts), capacity), key=get_gap)
    for length in sorted(histogram.keys() - large_counts, reverse=True):
        remaining = histogram[length]
        while remaining:
            best_idx = bisect_left(layouts, length, key=get_gap)
            layout = (
                layouts.pop(best_idx)
                if best_idx < len(layouts)
                else PackingLayout((), capacity, remaining)
            )
            # A sequence remains the best fit until it runs out of room, so fill it before the next.
            copies = min(layout.gap // length, remaining)
            n_filled = min(layout.count, remaining // copies)
            insort(layouts, layout.adding(length, copies, n_filled), key=get_gap)
            if layout.runs and n_filled < layout.count:
                insort(
                    layouts,
                    PackingLayout(layout.runs, layout.gap, layout.count - n_filled),
                    key=get_gap,
                )
            remaining -= n_filled * copies
    return layouts


def _slots(layouts: list[PackingLayout]) -> Iterator[tuple[int, ...]]:
    """Yield `SLOT_SCHEMA` rows, each placing the chunks of one length ranked in [first, stop)."""
    sequence_id, assigned_counts = 0, {}
    for layout in layouts:
        offset = 0
        for length, copies in layout.runs:
            first_rank = assigned_counts.get(length, 0)
            assigned_counts[length] = first_rank + copies * layout.count
            yield length, first_rank, assigned_counts[
                length
            ], sequence_id, copies, offset
            offset += length * copies
        sequence_id += layout.count


def pack(
    chunks: DataFrame,
    capacity: int,
    order_by: tuple[str, ...] = ("doc_id", "piece"),
    length_column: str = "length",
) -> DataFrame:
    """Assign each chunk a zero-based `sequence_id` and an `offset`, with no gaps between chunks.

    Chunks of equal length are assigned slots using the `order_by` columns, so the result does not
    depend on partitioning. Duplicate rows each get a slot. The n chunks of a length are ranked in
    about sqrt(n) salted buckets, which avoids skew in both the ranking and the running total.

    A chunk whose length is null, below 1 or above the capacity gets nulls. Existing `sequence_id`
    and `offset` columns are replaced; other columns pass through. Empty input returns no rows.
    """
    spark = chunks.sparkSession
    length = column(length_column).cast("long")
    length = when(length.between(1, capacity), length)
    staged_df = materialize(
        chunks.select(struct("*").alias("row"), length.alias("length"))
    )
    valid_df = staged_df.filter(col("length").isNotNull())
    histogram = dict(valid_df.groupBy("length").count().collect())
    # Both lookup tables are bounded by the capacity, regardless of data volume.
    slots_df = create_small_df(
        spark, _slots(plan_layouts(histogram, capacity)), SLOT_SCHEMA
    )
    salt_factors = [(length, math.isqrt(count)) for length, count in histogram.items()]
    salt_factors = create_small_df(spark, salt_factors, "length long, spread long")

    sort_keys = [col("row")[name] for name in order_by]
    salted_df = valid_df.join(broadcast(salt_factors), "length")
    salted_df = salted_df.withColumn("salt", pmod(xxhash64(*sort_keys), col("spread")))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    buckets_df = salted_df.groupBy("length", "salt").count()
    buckets_df = buckets_df.select(
        "length", "salt", (running_total - col("count")).alias("before")
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "salt").orderBy(*sort_keys)) - 1
    )
    ranked_df = salted_df.withColumn("within", rank_in_bucket).join(
        buckets_df, ["length", "salt"]
    )

    rank = col("before") + col("within")
    assigned_df = ranked_df.join(broadcast(slots_df), "length").filter(
        rank >= col("first")
    )
    relative_rank = rank - col("first")
    assignment = struct(
        (col("sequence") + call_function("div", relative_rank, col("copies"))).alias(
            "sequence_id"
        ),
        (col("offset") + relative_rank % col("copies") * col("length")).alias("offset"),
    )
    temp_column = unique_column_name(chunks, "place")
    assigned_df = assigned_df.filter(rank < col("stop")).select(
        "row.*", assignment.alias(temp_column)
    )
    invalid_df = staged_df.filter(col("length").isNull()).select(
        "row.*", lit(None).alias(temp_column)
    )
    return expand_struct(assigned_df.union(invalid_df), col(temp_column)).drop(
        temp_column
    )


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> list[bytes]:
    encodings = tokenizer.encode_batch_fast(as_strings(texts), add_special_tokens=False)
    return [np.array(encoding.ids, TOKEN_DTYPE).tobytes() for encoding in encodings]


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Normalise texts to shrink the vocabulary: 'Word,' becomes 'word ,'. Affects only ASCII."""
    contents = [b" " + content for content in as_bytes(texts)]
    data = np.frombuffer(bytearray().join(contents), np.uint8)
    is_letter = is_ascii_letter(data)
    data[1:-1] |= (
        (data[:-2] <= ord(" ")) & is_letter[1:-1] & is_letter[2:]
    ) * np.uint8(32)
    word_ends = 1 + np.flatnonzero(
        is_letter[:-1] & (data[1:] > ord(" ")) & (data[1:] < ord("A"))
    )
    word_ends = word_ends[np.isin(data[word_ends], list(PUNCTUATION))]
    offsets = lengths_to_offsets(list(map(len, contents)))
    buffers = offsets + np.searchsorted(word_ends, offsets), np.insert(
        data, word_ends, ord(" ")
    )
    return pa.Array.from_buffers(
        pa.large_string(), len(texts), [None, *map(pa.py_buffer, buffers)]
    )


class _WordEncoder:
    """Encodes each distinct word once and stores its token ids in a bounded cache.

    The cache is held in two Arrow arrays. Python objects would take four times the memory, and the
    worker could not release it.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.binary())

    def _encode_each(self, words: pa.Array) -> Iterator[bytes]:
        for batch_start in range(0, len(words), WORDS_PER_CALL):
            batch = (
                words[batch_start : batch_start + WORDS_PER_CALL]
                .view(pa.large_binary())
                .to_numpy(False)
            )
            batch = [word.decode(errors="replace") for word in batch]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            token_bytes = np.array(encoding.ids, TOKEN_DTYPE).tobytes()
            offsets = (
                np.searchsorted(encoding.word_ids, range(len(batch) + 1))
                * TOKEN_DTYPE.itemsize
            )
            yield from (
                token_bytes[start:end] for start, end in pairwise(offsets.tolist())
            )

    def __call__(self, texts: pa.Array) -> list[bytes]:
        words = TokenizedTexts.of(_normalise_texts(texts))
        # Probe the small batch vocabulary with the much larger cache to keep the hash table small.
        codes = pc.index_in(self._words, words.vocabulary)
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[codes.drop_null()] = pc.indices_nonzero(codes.is_valid())
        new_words = words.vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = pa.array(self._encode_each(new_words), pa.binary())
        ids = pa.concat_arrays([self._ids, new_ids]).take(cache_indices)
        to_cache = np.flatnonzero(get_sizes(new_ids) < 100)[
            : MAX_CACHED_WORDS - len(self._words)
        ]
        self._words = pa.concat_arrays([self._words, new_words.take(to_cache)])
        self._ids = pa.concat_arrays([self._ids, new_ids.take(to_cache)])
        return as_bytes(concat_by_index(ids, words.codes, words.offsets))


def tokenise_and_chunk(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int,
    eos_token_id: int,
    id_column: str = "doc_id",
    text: str = "text",
    by_word: bool = False,
) -> DataFrame:
    """Tokenise each full text, append `eos_token_id`, and split it only if it exceeds `capacity`.

    Each output row has the document id, the zero-based chunk index `piece`, the token offset
    `start`, the chunk's `length`, and its `ids` as little-endian unsigned 32-bit integers. A null
    or empty text yields only the EOS token. Null and duplicate document ids are preserved; other
    input columns are dropped. Empty input returns no rows.

    `tokenizer_file` uses the `tokenizers` library format. Set `by_word` for a tokenizer that is
    case-insensitive, drops whitespace and splits on punctuation: each distinct word is then
    tokenised only once per task, which produces the same ids several times faster.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    eos_suffix = np.array(eos_token_id, TOKEN_DTYPE).tobytes()
    bytes_per_chunk = capacity * TOKEN_DTYPE.itemsize

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = (
            _WordEncoder(tokenizer)
            if by_word
            else partial(_encode_full_texts, tokenizer)
        )
        for batch in iter_releasing_memory(batches):
            for rows in iter_slices(batch["text"], 2 << 20):
                encoded = [ids + eos_suffix for ids in encode(batch["text"][rows])]
                chunk_offsets = (range(0, len(ids), bytes_per_chunk) for ids in encoded)
                positions = [
                    (i, offset)
                    for i, offsets in enumerate(chunk_offsets)
                    for offset in offsets
                ]
                ids = [
                    encoded[i][offset : offset + bytes_per_chunk]
                    for i, offset in positions
                ]
                row_indices, starts = np.array(positions).T
                yield pa.record_batch(
                    {
                        "id": batch["id"][rows].take(row_indices),
                        "piece": (starts // bytes_per_chunk).astype(np.int32),
                        "start": starts // TOKEN_DTYPE.itemsize,
                        "length": [len(chunk) // TOKEN_DTYPE.itemsize for chunk in ids],
                        "ids": ids,
                    }
                )
        del encode, tokenizer
        release_memory()

    texts = documents.select(column(id_column).alias("id"), column(text).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, piece int, start long, length long, ids binary"
    return (
        coalesce_small_partitions(texts)
        .mapInArrow(tokenise_partition, schema)
        .withColumnRenamed("id", id_column)
    )


def assemble_sequences(packed_df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per `sequence_id` with its chunks' `ids`, `documents` and `lengths` in order.

    Each group is bounded in size, since it holds no more tokens than the sequence capacity.
    """
    doc_id = column(id_column).alias("document")
    chunk = struct("offset", doc_id, "length", F.hex("ids").alias("hex"))
    assigned_df = packed_df.filter(col("sequence_id").isNotNull())
    grouped_df = assigned_df.groupBy("sequence_id").agg(
        array_sort(collect_list(chunk)).alias("pieces")
    )
    return grouped_df.select(
        "sequence_id",
        col("pieces.document").alias("documents"),
        col("pieces.length").alias("lengths"),
        unhex(array_join("pieces.hex", "")).alias("ids"),
    )
