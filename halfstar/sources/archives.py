"""Read zip archives that each contain a ratings file and a movie catalogue file.

Spark cannot read zip files, so tasks extract them in Python. A task fetches the central directory
at the end of an archive and then streams the byte ranges of the two members block by block, so
memory usage is independent of member size and other members are never read.

Compressed members are not splittable, so each archive is decompressed by a single task. That task
only emits blocks of text. Spark repartitions the blocks before splitting and parsing them, so one
very large archive does not skew the downstream stages.
"""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    split,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.operators.joins import can_broadcast, lookup_join
from halfstar.sources import filesystem
from halfstar.sources.landing import list_input_files, filter_hidden_or_empty
from halfstar.sources.listing import repartition_by_size, read_parts
from halfstar.sources.ranged import RangedFile
from halfstar.sources.scratch import materialize

# Target size of a block of lines, and the amount of text a task buffers before emitting a batch.
BLOCK_CHARACTERS = 1 << 15
BATCH_CHARACTERS = 1 << 22

# Block size for fetching the central directory, which is stored at the end of an archive.
DIRECTORY_BLOCK_BYTES = 1 << 16

_INSPECTION_SCHEMA = "status string, n_rating_lines long, n_movie_lines long"

# The statuses of archives whose ratings can be loaded.
LOADABLE_STATUSES = ("ok", "no_movies")

# Exceptions raised by the zip reader and its codecs on corrupt, encrypted or unsupported content.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


@dataclass(frozen=True)
class ArchiveMembers:
    """Full paths of the ratings and movies files inside an archive."""

    ratings: str = "export/ratings.dat"
    movies: str = "export/movies.dat"


DEFAULT_MEMBERS = ArchiveMembers()


class _ArchiveReader:
    """Single-pass archive reader. `status` and `line_counts` are valid once `blocks` is exhausted."""

    def __init__(self, file: BinaryIO, members: ArchiveMembers):
        self._file, self._members = file, members
        self.line_counts: dict[str, int] = {}
        self.status = "unreadable" if file.seek(0, io.SEEK_END) else "empty"

    def blocks(self) -> Iterator[tuple[str, int, str]]:
        """Yield (member name, first line number, text) for each block of newline-joined lines.

        The checksum is verified at the end of a member, so corruption may be detected only after
        some blocks have been yielded. A corrupt member gets no entry in `line_counts`.
        """
        try:
            archive = zipfile.ZipFile(self._file)
        except _CORRUPT_ARCHIVE_ERRORS:
            return
        ratings_member = self._members.ratings
        movies_member = self._members.movies
        present_members = {ratings_member, movies_member}.intersection(
            archive.namelist()
        )
        for member in sorted(present_members):
            with suppress(*_CORRUPT_ARCHIVE_ERRORS):
                line_count = 0
                with io.TextIOWrapper(
                    archive.open(member), "utf-8", "replace"
                ) as stream:
                    while block := stream.read(BLOCK_CHARACTERS) + stream.readline():
                        block = block.removesuffix("\n")
                        yield member, line_count + 1, block
                        line_count += block.count("\n") + 1
                self.line_counts[member] = line_count
        if len(self.line_counts) == len(present_members):
            loadable_status = "ok" if movies_member in present_members else "no_movies"
            self.status = (
                loadable_status if ratings_member in present_members else "no_ratings"
            )

    def findings(self) -> tuple[str, int | None, int | None]:
        """Read both members in full and return (status, ratings line count, movies line count)."""
        deque(self.blocks(), maxlen=0)
        counts = {} if self.status == "unreadable" else self.line_counts
        return (
            self.status,
            counts.get(self._members.ratings),
            counts.get(self._members.movies),
        )


def inspect_archives(
    archives: DataFrame, members: ArchiveMembers = DEFAULT_MEMBERS
) -> DataFrame:
    """Replace each archive's `content` with its `status`, `n_rating_lines` and `n_movie_lines`.

    The status is one of `empty`, `unreadable`, `no_ratings`, `no_movies` and `ok`, in order of
    precedence. A count is null if its member is missing or the archive is unreadable.
    """
    passthrough_columns = archives.drop("content").columns
    inspection_schema = to_arrow_schema(StructType.fromDDL(_INSPECTION_SCHEMA))

    def inspect_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                reader = _ArchiveReader(io.BytesIO(row["content"]), members)
                row.update(zip(inspection_schema.names, reader.findings()))
            fields = [*batch.select(passthrough_columns).schema, *inspection_schema]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))

    return archives.mapInArrow(
        inspect_batches,
        f"{archives.select(*passthrough_columns).schema.toDDL()}, {_INSPECTION_SCHEMA}",
    )


def inspect_files(
    files: DataFrame, members: ArchiveMembers = DEFAULT_MEMBERS
) -> DataFrame:
    """Like `inspect_archives`, but per `file_name` for files of any size from `list_input_files`."""

    def inspect_file(path: str, file_name: str, length: int) -> Iterator[tuple]:
        with RangedFile(path) as file:
            yield file_name, *_ArchiveReader(file, members).findings()

    parts = files.select("path", "file_name", "length")
    return read_parts(parts, inspect_file, f"file_name string, {_INSPECTION_SCHEMA}")


def _read_zip_directory(file: BinaryIO, members: ArchiveMembers) -> list[tuple]:
    null_fields = (None,) * 5
    try:
        entries = zipfile.ZipFile(file).infolist()
    except _CORRUPT_ARCHIVE_ERRORS:
        return [(*null_fields, "unreadable")]
    status_by_name = {members.movies: "movies", members.ratings: "ratings"}
    last_entry_by_name = {entry.filename: entry for entry in entries}
    rows = []
    for member_no, entry in enumerate(entries, 1):
        name = entry.filename
        status = (
            status_by_name.get(name, "ignored")
            if last_entry_by_name[name] is entry
            else "replaced"
        )
        sizes = (
            size if size < 2**63 else None
            for size in (entry.file_size, entry.compress_size)
        )
        rows.append((member_no, name, *sizes, entry.CRC, status))
    return rows or [(*null_fields, "no_members")]


def list_members(
    files: DataFrame, members: ArchiveMembers = DEFAULT_MEMBERS
) -> DataFrame:
    """Return one row per central directory entry of the archives from `list_input_files`.

    Members are not read, so `n_bytes`, `n_packed_bytes` and `crc32` are unverified metadata.
    `status` is 'replaced' if a later member has the same name, and otherwise 'ratings', 'movies' or
    'ignored'. An archive without entries gets a single row with status 'unreadable' or 'no_members'.
    """
    schema_ddl = """file_name string, member_no long, member_name string, n_bytes long,
        n_packed_bytes long, crc32 long, status string"""

    def read_entries(path: str, file_name: str, length: int) -> list[tuple]:
        with RangedFile(path, DIRECTORY_BLOCK_BYTES) as file:
            return [(file_name, *entry) for entry in _read_zip_directory(file, members)]

    read_length = least("length", lit(DIRECTORY_BLOCK_BYTES)).alias("length")
    return read_parts(
        files.select("path", "file_name", read_length), read_entries, schema_ddl
    )


def _repartition_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.repartition("path", "member_name", "first_line")


class UnpackResult(NamedTuple):
    """Materialized DataFrames of text `blocks`, `faulty` archives and `skipped` files."""

    blocks: DataFrame
    faulty: DataFrame
    skipped: DataFrame

    @property
    def rejected(self) -> DataFrame:
        """The `path` and `status` of every file that was skipped or has no loadable ratings."""
        return self.faulty.drop("intact").union(self.skipped)

    def lines(self, loadable_only: bool = False) -> DataFrame:
        """Return each `line` of the intact members with `path`, `member_name` and 1-based `line_no`."""
        blocks_with_status = lookup_join(self.blocks, ["path"], self.faulty)
        if not can_broadcast(self.faulty):
            blocks_with_status = _repartition_blocks(blocks_with_status)
        is_intact = array_contains("intact", col("member_name")) & lit(
            not loadable_only
        )
        lines = blocks_with_status.where(isnull("status") | is_intact).select(
            "*", posexplode(split("text", "\n")).alias("line_no", "line")
        )
        line_no = (col("first_line") + col("line_no")).alias("line_no")
        return lines.select("path", "member_name", line_no, "line")


def unpack_archives(
    files: DataFrame, members: ArchiveMembers = DEFAULT_MEMBERS
) -> UnpackResult:
    """Decompress the 'ready' archives from `list_input_files` once, into evenly partitioned blocks.

    Corrupt content marks an archive as faulty. Storage errors fail the task instead, so that Spark
    retries it and valid archives are never rejected.
    """
    schema_ddl = """path string, member_name string, first_line long, text string,
        status string, intact array<string>"""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def extract_rows(batch: pa.RecordBatch) -> Iterator[dict]:
        for path in batch["path"].to_pylist():
            with RangedFile(path) as file:
                reader = _ArchiveReader(file, members)
                for block in reader.blocks():
                    yield dict(zip(arrow_schema.names, (path, *block)))
            if reader.status not in LOADABLE_STATUSES:
                yield {
                    "path": path,
                    "status": reader.status,
                    "intact": list(reader.line_counts),
                }

    def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffered_rows, buffered_chars = [], 0
            for row in extract_rows(batch):
                buffered_rows.append(row)
                buffered_chars += len(row.get("text", ""))
                if buffered_chars >= BATCH_CHARACTERS:
                    yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)
                    buffered_rows, buffered_chars = [], 0
            yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

    ready_files = repartition_by_size(
        files.where("status = 'ready'").select("path", "length")
    )
    unpacked = materialize(
        _repartition_blocks(ready_files.mapInArrow(unpack_batches, schema_ddl))
    )
    faulty_archives = materialize(
        unpacked.where(isnotnull("status")).select("path", "status", "intact")
    )
    blocks = unpacked.where(isnull("status")).drop("status", "intact")
    return UnpackResult(blocks, faulty_archives, filter_hidden_or_empty(files))


def list_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return `list_input_files` for a folder, raising FileNotFoundError if it does not exist."""
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(f"There are no archives at {folder}.")
    return list_input_files(spark, folder)


def unpack_folder(
    spark: SparkSession, folder: str, members: ArchiveMembers = DEFAULT_MEMBERS
) -> UnpackResult:
    """Run `unpack_archives` on all files under a folder, recursively. The folder must exist."""
    return unpack_archives(list_archive_files(spark, folder), members)
