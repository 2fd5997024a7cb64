"""Detect duplicate input files of any size by content hash.

Duplicates must have the same length, so files with a unique length are never opened. The remaining
files are hashed in parallel by byte range, and a file's digest is the hash of its range digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    least,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
)

from halfstar.operators.joins import lookup_join
from halfstar.sources.listing import BYTES_PER_TASK, read_parts
from halfstar.sources.ranged import BLOCK_BYTES, RangedFile
from halfstar.sources.scratch import materialize


def _hash_byte_range(
    path: str, file_name: str, start: int, length: int
) -> Iterator[tuple]:
    hasher, end = hashlib.sha256(), start + length
    with RangedFile(path) as file:
        for offset in range(start, end, BLOCK_BYTES):
            hasher.update(file[offset : min(offset + BLOCK_BYTES, end)])
    yield file_name, start, hasher.hexdigest()


def hash_files(files: DataFrame, range_bytes: int = BYTES_PER_TASK) -> DataFrame:
    """Return `file_name` and `digest` for each non-empty file. Digests depend on `range_bytes`."""
    length, step = col("length"), lit(range_bytes)
    start = explode(sequence(lit(0), length - 1, step)).alias("start")
    ranges = files.filter(length > 0).select("path", "file_name", start, "length")
    ranges = ranges.withColumn("length", least(length - col("start"), step))
    range_digests = read_parts(
        ranges, _hash_byte_range, "file_name string, start long, digest string"
    )
    ordered_digests = sort_array(collect_list(struct("start", "digest")))["digest"]
    return range_digests.groupBy("file_name").agg(
        sha2(array_join(ordered_digests, ""), 256).alias("digest")
    )


def flag_duplicate_files(
    files: DataFrame, range_bytes: int = BYTES_PER_TASK
) -> DataFrame:
    """Add a `copy_of` column to the output of `list_input_files`.

    Among files with identical content, the one whose name sorts first is the original. `copy_of`
    holds that name for its duplicates and is null otherwise. Hidden and empty files are never
    loaded, so they count as neither duplicates nor originals.
    """
    ready_files = files.filter("status = 'ready'")
    duplicate_lengths = materialize(
        ready_files.groupBy("length").count().filter("count > 1").select("length")
    )
    candidates = lookup_join(ready_files, ["length"], duplicate_lengths, how="inner")
    digests = materialize(hash_files(candidates, range_bytes))
    originals = digests.groupBy("digest").agg(F.min("file_name").alias("copy_of"))
    duplicates = (
        lookup_join(digests, ["digest"], originals)
        .filter("copy_of != file_name")
        .drop("digest")
    )
    return files.join(duplicates, "file_name", "left")
