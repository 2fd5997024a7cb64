"""Deduplicate multi-line passages across the corpus.

Texts are chunked with a sliding window over their lines, so a passage yields the same chunks
regardless of its context. A rolling hash over the line hashes selects duplicate candidates.
These are compared byte by byte, and confirmed duplicates are merged into maximal ranges.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from halfstar.functions.hashing import mix64
from halfstar.llm.arrays import as_bytes, hash_strings
from halfstar.llm.bloom import split_by_bloom_filter
from halfstar.llm.frames import column, row_key, unique_column_name, make_text_udf
from halfstar.operators.joins import lookup_join
from halfstar.sources.scratch import materialize, release

CHUNKS_SCHEMA = "chunks array<struct<start: int, end: int, hash: long>>"
COPIES_SCHEMA = "copies array<struct<start: int, end: int, hash: long, bytes: binary>>"
CUTS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for splitting texts into overlapping chunks.

    Each window of `min_lines` consecutive lines is a chunk, so a repeated passage of at least that
    length is fully covered by repeated chunks. `hash_bits` is the width of the hash used to select
    candidates for comparison.
    """

    min_lines: int = 2
    hash_bits: int = 63

    def _hashes(self, lines: list[bytes]) -> list[int]:
        """Return the rolling hash of the `min_lines` window starting at each line."""
        line_hashes = hash_strings(lines)
        rolling = np.zeros(len(lines), np.uint64)
        for offset in range(self.min_lines):
            rolling = rolling * np.uint64(0x100000001B3) + np.roll(line_hashes, -offset)
        return (mix64(rolling) >> np.uint64(64 - self.hash_bits)).tolist()

    def chunks(self, texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
        """Return the byte range and hash of each chunk per text, excluding the trailing newline.

        Blank lines are not counted or hashed. A range includes them only when they fall between
        two of the chunk's lines.
        """
        lines, spans_by_text = [], []
        for text in texts:
            start, line_spans = 0, []
            for line in text.split(b"\n"):
                if line.strip():
                    lines.append(line)
                    line_spans.append((start, start + len(line)))
                start += len(line) + 1
            spans_by_text.append(line_spans)
        hashes = self._hashes(lines)
        line_offset = 0
        chunks_by_text = []
        for line_spans in spans_by_text:
            windows = zip(
                line_spans,
                line_spans[self.min_lines - 1 :],
                hashes[line_offset : line_offset + len(line_spans)],
            )
            chunks_by_text.append(
                [
                    (start, end, chunk_hash)
                    for (start, _), (_, end), chunk_hash in windows
                ]
            )
            line_offset += len(line_spans)
        return chunks_by_text


def _find_duplicate_candidates(texts: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return the `spans` of chunks whose hash occurs more than once, grouped by document `key`."""

    def chunk_batch(batch: pa.Array) -> dict:
        return {"chunks": chunking.chunks(as_bytes(batch))}

    chunk_array = make_text_udf(chunk_batch, CHUNKS_SCHEMA)("text")["chunks"]
    chunks = materialize(texts.select("key", inline(chunk_array)))
    duplicate_hashes = materialize(
        chunks.groupBy("hash").count().filter("count > 1").select("hash")
    )
    spans = collect_set(struct("start", "end", "hash")).alias("spans")
    matched_chunks = lookup_join(chunks, ["hash"], duplicate_hashes, how="inner")
    candidates = materialize(matched_chunks.groupBy("key").agg(spans))
    release(chunks, duplicate_hashes)
    return candidates


def _with_bytes(text: Column, spans: Column) -> Column:
    """Add `bytes` to each span in a UDF, as Spark built-ins would copy the whole text per span."""

    def extract_bytes(texts: pa.Array, spans_by_text: pa.Array) -> dict:
        spans_with_bytes = [
            [
                {**span, "bytes": content[span["start"] : span["end"]]}
                for span in text_spans
            ]
            for content, text_spans in zip(as_bytes(texts), spans_by_text.to_pylist())
        ]
        return {"copies": spans_with_bytes}

    return make_text_udf(extract_bytes, COPIES_SCHEMA)(text, spans)["copies"]


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping spans. Both their starts and their ends must be in ascending order."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left["end"] < right["start"], lit(True))

    start_spans = F.filter(spans, lambda span, i: has_gap(get(spans, i - 1), span))
    end_spans = F.filter(spans, lambda span, i: has_gap(span, get(spans, i + 1)))
    return arrays_zip(start_spans["start"], end_spans["end"]).cast(CUTS_TYPE)


def find_repeated_chunks(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    chunking: ChunkingConfig = ChunkingConfig(),
    keep_first: bool = True,
) -> DataFrame:
    """Return each affected document's `row_key` as `key` and its byte ranges to remove as `cuts`.

    The first pass shuffles hashes rather than content. Chunks with a repeated hash are then grouped
    by their bytes, so hash collisions never cause a removal. Each group is reduced to its first and
    last position before the shuffle. Only the positions to keep are joined back, so the bytes are
    shuffled once. All other candidate chunks are marked for removal and merged where they overlap.
    """
    key = row_key(column(id_column), column(text))
    texts = documents.select(key.alias("key"), column(text).alias("text"))
    candidates = _find_duplicate_candidates(texts, chunking)
    candidate_texts, _ = split_by_bloom_filter(texts, col("key"), candidates)
    with_bytes = inline(_with_bytes(col("text"), col("spans")))
    occurrences = candidate_texts.join(candidates, "key").select("key", with_bytes)
    position = struct("key", "start")
    groups = occurrences.groupBy("hash", "bytes").agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    retained = groups if keep_first else groups.filter(col("first") == col("last"))
    chunks = candidates.select("key", inline("spans"))
    duplicates = chunks.join(retained.select("first.*"), ["key", "start"], "left_anti")
    spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
    document_spans = duplicates.groupBy("key").agg(spans)
    removal_ranges = materialize(
        document_spans.select("key", _merge_spans(col("spans")).alias("cuts"))
    )
    release(candidates)
    return removal_ranges


def _remove_ranges(text: Column, ranges: Column) -> Column:
    """Remove the lines in the given byte ranges from the text."""

    def remove_from_batch(texts: pa.Array, ranges_by_text: pa.Array) -> dict:
        cleaned_texts = []
        for content, text_ranges in zip(as_bytes(texts), ranges_by_text.to_pylist()):
            boundaries = [
                0,
                *(
                    offset
                    for span in text_ranges
                    for offset in (span["start"], span["end"] + 1)
                ),
                None,
            ]
            lines = content + b"\n"
            cleaned_texts.append(
                b"".join(
                    lines[start:end]
                    for start, end in zip(boundaries[::2], boundaries[1::2])
                )[:-1]
            )
        return {"text": cleaned_texts}

    # Mark the UDF nondeterministic so a downstream filter on the text does not evaluate it twice.
    remove_udf = make_text_udf(remove_from_batch, "text binary").asNondeterministic()
    return remove_udf(text, ranges)["text"].cast("string")


def remove_repeated_chunks(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    chunking: ChunkingConfig = ChunkingConfig(),
    keep_first: bool = True,
    output: str = "removed",
) -> DataFrame:
    """Return all rows with repeated passages removed and the removed byte ranges in `output`.

    Byte-identical chunks are deduplicated within and across documents. The first occurrence is kept
    unless `keep_first` is false. Occurrences are ordered by id (nulls last), then by position in
    the text.

    A line is removed if any chunk containing it is, so three or more identical consecutive lines
    collapse to one. With `keep_first`, the first occurrence of every line is kept. A line that
    repeats without its neighbours is never removed.

    A text made up entirely of removed chunks becomes empty; null and empty texts are unchanged.
    Rows with the same id and text count as one document and get the same result. Texts are searched
    in full regardless of length, and empty input returns no rows. Other columns pass through, but
    an existing column with the `output` name is replaced.
    """
    removal_ranges = find_repeated_chunks(
        documents, id_column, text, chunking, keep_first
    )
    key = row_key(column(id_column), column(text))
    candidates, unaffected = split_by_bloom_filter(documents, key, removal_ranges)
    empty_ranges = array().cast(CUTS_TYPE)
    key_column = unique_column_name(documents, "key")
    ranges_column = unique_column_name(documents, "cuts")
    joined = candidates.join(
        removal_ranges.toDF(key_column, ranges_column), key == col(key_column), "left"
    )
    ranges = coalesce(ranges_column, empty_ranges)
    cleaned_text = when(
        size(ranges) > 0, _remove_ranges(column(text), ranges)
    ).otherwise(column(text))
    cleaned = joined.withColumns({text: cleaned_text, output: ranges}).drop(
        key_column, ranges_column
    )
    return cleaned.union(unaffected.withColumn(output, empty_ranges))


def drop_repeated_chunks(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Apply `remove_repeated_chunks` without adding a column, and drop the rows it makes blank."""
    removed_column = unique_column_name(documents, "removed")
    cleaned = remove_repeated_chunks(
        documents, id_column, text, chunking, output=removed_column
    )
    return cleaned.filter((size(removed_column) == 0) | column(text).rlike(r"\S")).drop(
        removed_column
    )


def get_original_texts(
    documents: DataFrame,
    originals: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the current `row_key` as `key` and original `text` of documents with lines removed.

    An original is any different text in `originals` that has the same id and contains all of the
    document's lines. Only hashes are shuffled to find it. Documents with a null id or no words are
    excluded.
    """
    key = row_key(column(id_column), column(text))
    line_hashes = transform(split(column(text), "\n"), lambda line: F.hash(line))
    current = (
        documents.filter(column(text).rlike(r"\S"))
        .select(key, line_hashes)
        .toDF("key", "lines")
    )
    earlier = originals.select(key, line_hashes).toDF("old_key", "old_lines")
    versions = current.distinct().join(
        earlier.distinct(), col("key.id") == col("old_key.id")
    )
    has_all_lines = size(array_except("lines", "old_lines")) == 0
    key_pairs = materialize(
        versions.filter("key != old_key").filter(has_all_lines).select("key", "old_key")
    )
    texts = originals.select(key, column(text)).toDF("old_key", "text")
    candidate_texts, _ = split_by_bloom_filter(
        texts, col("old_key"), key_pairs.select(col("old_key").alias("key"))
    )
    return (
        candidate_texts.dropDuplicates(["old_key"])
        .join(key_pairs, "old_key")
        .select("key", "text")
    )
