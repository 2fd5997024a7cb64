"""Write web archive (WARC) files and read them as hashed byte ranges.

A file is a sequence of records, either uncompressed or each in its own gzip member. Corrupt data
never fails a read: unparseable bytes become a separate range, so every byte is hashed exactly once.

Files are read in splits, one block at a time, and each split yields the records that start in it.
A task has to scan for its first record boundary, and may falsely match an archive nested inside a
record. Each split is therefore checked against the end of the preceding splits, and re-read if it
is misaligned.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    format_string,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    substring,
)

from halfstar.llm.frames import map_rows, make_text_udf
from halfstar.operators.joins import stack
from halfstar.sources.landing import list_input_files
from halfstar.sources.listing import BYTES_PER_TASK, repartition_by_size
from halfstar.sources.ranged import RangedFile
from halfstar.sources.scratch import materialize

Content = bytes | RangedFile

RANGE_SCHEMA = """
    archive string, offset long, length long, digest string,
    readable boolean, record_id string, uri string
"""

# Magic bytes of plain and gzip records, and the terminator of a record's header and content block.
PLAIN_START = b"WARC/1."
GZIP_START = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
IDENTIFIER_FIELDS = (b"WARC-Record-ID", b"WARC-Target-URI")
GZIP_WBITS = 31
MAX_HEADER_BYTES = 1 << 16
READ_STEP, HASH_STEP = 1 << 13, 1 << 20

_RECORD_START = re.compile(re.escape(PLAIN_START) + b"|" + GZIP_START)

# `stop` is a split's exclusive end offset; `entry` is where its task starts scanning for a record.
_SPLIT_COLUMNS = ["path", "stop", "entry", "archive"]


def response_record(
    identifier: Column, url: Column, html: Column, date: Column
) -> Column:
    """Build a binary WARC response record. `date` is ISO 8601; nulls are treated as empty."""

    def format_header_line(name: str, value: Column) -> Column:
        value = regexp_replace(coalesce(value.cast("string"), lit("")), r"[\r\n]", "")
        return concat(lit(f"{name}: "), value, lit("\r\n"))

    block = concat(
        lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"),
        coalesce(html, lit("")),
    )
    record = concat(
        lit("WARC/1.1\r\nWARC-Type: response\r\n"),
        format_header_line(
            "WARC-Record-ID", format_string("<urn:page:%s>", identifier)
        ),
        format_header_line("WARC-Date", date),
        format_header_line("WARC-Target-URI", url),
        format_header_line("Content-Type", lit("application/http; msgtype=response")),
        format_header_line("Content-Length", octet_length(block)),
        lit("\r\n"),
        block,
        lit("\r\n\r\n"),
    )
    return record.cast("binary")


def gzip_member(record: Column, level: int = 6) -> Column:
    """Compress each record separately so it can be read by offset. Nulls are preserved.

    The output always ends in a zero byte, as `write_archives` requires. A gzip member ends with its
    uncompressed size, so for records of 16 MB or more the last byte goes into a separate member.
    """

    def compress_record(content: bytes) -> bytes:
        parts = [content] if len(content) < 1 << 24 else [content[:-1], content[-1:]]
        return b"".join(zlib.compress(part, level, GZIP_WBITS) for part in parts)

    def compress_batch(records: pa.Array) -> dict:
        return {
            "member": [
                content and compress_record(content) for content in records.to_pylist()
            ]
        }

    return make_text_udf(compress_batch, "member binary")(record)["member"]


def write_archives(
    records_df: DataFrame,
    folder: str,
    compressed: bool,
    partition_by: Sequence[str] = (),
) -> None:
    """Write the binary `record` column in row order, one file per task and `partition_by` value.

    Spark's text writer appends a separator to each row, so each record's last byte is stripped and
    written as the separator. That byte is the same for all plain records, and likewise for all
    `gzip_member` outputs. Null records are skipped.
    """
    record = col("record")
    output_df = records_df.filter(record.isNotNull()).select(
        *partition_by, substring(record, 1, F.length(record) - 1).cast("string")
    )
    output_df.write.partitionBy(*partition_by).text(
        folder, lineSep="\0" if compressed else "\n"
    )


def _get_header_field(header: bytes, name: bytes) -> str | None:
    match = re.search(rb"\r\n" + name + rb":[ \t]*([^\r\n]*)", header, re.IGNORECASE)
    return match and match[1].strip().decode(errors="replace")


def _parse_plain_record(content: Content, start: int) -> tuple[int, bytes] | None:
    """Return the end offset and header of the record at `start`, or None if it is malformed."""
    prefix = content[start : start + MAX_HEADER_BYTES]
    header = prefix[: max(0, prefix.find(BLANK_LINE))]
    length = _get_header_field(header, b"Content-Length") or ""
    if not re.fullmatch("[0-9]{1,18}", length):
        return None
    end = start + len(header) + int(length) + 2 * len(BLANK_LINE)
    is_complete = content[end - len(BLANK_LINE) : end] == BLANK_LINE
    return (end, header) if is_complete else None


def _parse_compressed_record(content: Content, start: int) -> tuple[int, bytes] | None:
    """Return the end offset and header of the gzip member at `start`, or None if it is malformed.

    The member is decompressed in small chunks and validated against its checksum.
    """
    decompressor = zlib.decompressobj(GZIP_WBITS)
    prefix = b""
    position = start
    while not decompressor.eof and position < len(content):
        chunk = content[position : position + READ_STEP]
        try:
            prefix += decompressor.decompress(chunk)[: MAX_HEADER_BYTES - len(prefix)]
        except zlib.error:
            return None
        position += len(chunk) - len(decompressor.unused_data)
    return (position, prefix.partition(BLANK_LINE)[0]) if decompressor.eof else None


def _find_next_record(
    content: Content, start: int, stop: int
) -> tuple[int, int, bytes] | None:
    """Return (start, end, header) of the first valid record starting in [start, stop), if any."""
    for offset in range(start, stop, READ_STEP):
        size = min(READ_STEP, stop - offset)
        for match in _RECORD_START.finditer(
            content[offset : offset + size + len(PLAIN_START)]
        ):
            parse = (
                _parse_plain_record
                if match[0] == PLAIN_START
                else _parse_compressed_record
            )
            if match.start() < size and (
                record := parse(content, offset + match.start())
            ):
                return offset + match.start(), *record
    return None


def split_ranges(
    content: Content, entry: int = 0, stop: int | None = None
) -> Iterator[tuple[int, int, bytes | None]]:
    """Yield (start, end, header) for each record that starts in [entry, stop).

    Unparseable bytes after a record, or before the file's first record, are yielded as a range
    whose header is None. An empty file yields one such range of length 0.
    """
    size = len(content)
    stop = size if stop is None else min(stop, size)
    record = _find_next_record(content, entry, stop if entry else size)
    if not entry and (not record or record[0]):
        yield 0, record[0] if record else size, None
    while record and record[0] < stop:
        yield record
        gap_start = record[1]
        record = _find_next_record(content, record[1], size)
        if gap_start < (gap_end := record[0] if record else size):
            yield gap_start, gap_end, None


def _iter_hashed_ranges(
    content: Content, entry: int = 0, stop: int | None = None
) -> Iterator[tuple]:
    for start, end, header in split_ranges(content, entry, stop):
        digest = hashlib.sha256()
        for offset in range(start, end, HASH_STEP):
            digest.update(content[offset : min(offset + HASH_STEP, end)])
        identifiers = (
            _get_header_field(header or b"", name) for name in IDENTIFIER_FIELDS
        )
        yield start, end - start, digest.hexdigest(), header is not None, *identifiers


def hash_ranges(files_df: DataFrame) -> DataFrame:
    """Hash every record and corrupt byte range in rows of `archive` and binary `content`.

    The result follows `RANGE_SCHEMA`, where `digest` is the SHA-256 of the bytes as stored. Empty
    content produces one range of length 0, and null content produces none.
    """

    def hash_files(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (archive, *byte_range)
            for archive, content in rows
            for byte_range in _iter_hashed_ranges(content)
        )

    return map_rows(
        files_df.select("archive", "content").dropna(subset="content"),
        hash_files,
        RANGE_SCHEMA,
    )


def _read_splits(splits_df: DataFrame) -> DataFrame:
    """Materialize the splits' hashed ranges, plus one placeholder row (null range) per split."""

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for split in rows:
            path, stop, entry, _ = split
            yield *split, *[None] * 6
            with RangedFile(path) as file:
                yield from (
                    (*split, *byte_range)
                    for byte_range in _iter_hashed_ranges(file, entry, stop)
                )

    repartitioned_df = repartition_by_size(
        splits_df.withColumn("length", col("stop") - col("entry"))
    ).select(*_SPLIT_COLUMNS)
    return materialize(
        map_rows(
            repartitioned_df,
            read_partition,
            f"path string, stop long, entry long, {RANGE_SCHEMA}",
        )
    )


def _find_misaligned_splits(ranges_df: DataFrame) -> DataFrame:
    """Return splits that did not resume where the preceding ones ended, with `entry` corrected."""
    bounds_df = ranges_df.groupBy(*_SPLIT_COLUMNS).agg(
        F.min("offset").alias("first"),
        F.max(col("offset") + col("length")).alias("end"),
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("stop")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_end = coalesce(
        F.max(greatest("end", "stop")).over(preceding_window), lit(0)
    )
    misaligned_df = bounds_df.withColumn("due", least(previous_end, "stop")).filter(
        "due < entry OR due > first"
    )
    return misaligned_df.withColumn("entry", col("due")).select(*_SPLIT_COLUMNS)


def read_ranges(
    spark: SparkSession, folder: str, split_bytes: int = BYTES_PER_TASK
) -> DataFrame:
    """Return the hashed ranges of all files under `folder`, with `archive` as the relative path.

    The output matches `hash_ranges`. Empty and hidden files are included; only Hadoop marker and
    checksum files are skipped. Files and records may be any size, and the result does not depend on
    `split_bytes`. A nonexistent folder has no ranges, so an audit reports all its records missing.
    """
    start_offsets = sequence(
        lit(0), greatest(col("length") - 1, lit(0)), lit(split_bytes)
    )
    files_df = list_input_files(spark, folder).withColumnRenamed("file_name", "archive")
    splits_df = files_df.withColumn("entry", explode(start_offsets))
    ranges_df = _read_splits(
        splits_df.withColumn("stop", least(col("entry") + split_bytes, "length"))
    )
    while not (
        misaligned_df := materialize(_find_misaligned_splits(ranges_df))
    ).isEmpty():
        ranges_df = stack(
            ranges_df.join(misaligned_df, ["path", "stop"], "left_anti"),
            _read_splits(misaligned_df),
        )
    return ranges_df.filter(isnotnull("offset")).drop("path", "stop", "entry")
