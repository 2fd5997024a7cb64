"""List and stream the input files in landing folders, and report the files that are skipped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    length,
    lit,
    regexp_replace,
    substr,
    substring_index,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from halfstar.sources import filesystem
from halfstar.sources.listing import list_files

# Process a backlog in micro-batches of about this size, so that an interruption loses little work.
BYTES_PER_BATCH = 64 << 30

# Patterns for relative paths: those Spark treats as hidden, and job markers and temporary output.
_HIDDEN_PATH_PATTERN = r"(\A|/)(\.|_[^/=]*(/|\z))|\._COPYING_(/|\z)"
_JOB_MARKER_PATTERN = r"(\A|/)(_SUCCESS\z|\.[^/]*\.crc\z|_temporary/|_spark_metadata/)"

_SCHEME_AND_AUTHORITY_PATTERN = r"\A[^:/]+:(//[^/]*)?"


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that processes every file once, in micro-batches of bounded size."""
    # By default Spark ignores files more than a week older than the latest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)


def relative_path(folder: str, path: Column) -> Column:
    """Return `path` relative to `folder` (both full paths), or the base name if they are equal."""
    file_path, root_path = (
        regexp_replace(uri, _SCHEME_AND_AUTHORITY_PATTERN, "")
        for uri in (path, lit(folder))
    )
    relative = substr(file_path, length(root_path) + 2)
    return when(file_path == root_path, substring_index(path, "/", -1)).otherwise(
        relative
    )


def list_input_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list a folder's files with `path`, relative `file_name`, `length` and `status`.

    The status is 'hidden' if any component of the relative path starts with '.' or '_', otherwise
    'empty' for a zero-byte file, and otherwise 'ready'. Spark's readers only see 'ready' files.
    Hadoop marker and checksum files are excluded, and a missing folder returns no rows.
    """
    root_path = (
        filesystem.resolve_physical_path(spark, folder)
        if filesystem.exists(spark, folder)
        else ""
    )
    file_name = col("file_name")
    status = when(file_name.rlike(_HIDDEN_PATH_PATTERN), "hidden").when(
        col("length") == 0, "empty"
    )
    files = list_files(spark, folder).withColumn(
        "file_name", relative_path(root_path, col("path"))
    )
    input_files = files.filter(~file_name.rlike(_JOB_MARKER_PATTERN))
    return input_files.select(
        "path", file_name, "length", status.otherwise("ready").alias("status")
    )


def filter_hidden_or_empty(files: DataFrame) -> DataFrame:
    """Return the `path` and `status` of the hidden or empty files from `list_input_files`."""
    return files.filter("status != 'ready'").select("path", "status")


def skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path` and `status` of each file that Spark's readers silently skip."""
    return filter_hidden_or_empty(list_input_files(spark, folder))
