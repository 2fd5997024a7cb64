"""Read and parse headerless `::`-delimited rating and catalogue files.

The files are read as lines and parsed with column expressions. Spark's CSV reader would drop the
extra fields of a catalogue line, skip empty lines, and accept signs and exponents in numbers.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    replace,
    struct,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from halfstar.functions import fields
from halfstar.operators.joins import lookup_join
from halfstar.sources import filesystem
from halfstar.sources.landing import create_stream_reader, relative_path
from halfstar.sources.scratch import materialize

_SPLIT_KEYS = ["file_path", "file_block_start"]


def _read_text(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    return reader.schema("line string").text(
        str(folder), lineSep="\n", recursiveFileLookup=True
    )


def _decode_uri(name: str) -> Column:
    """Decode a column of file URIs reported by Spark, treating plus signs as literal characters."""
    return url_decode(replace(col(name), lit("+"), lit("%2B")))


def _read_lines_with_file_name(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    file_name = _decode_uri("_metadata.file_name").alias("file_name")
    return _read_text(reader, folder).select(file_name, "line")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the UTF-8 files under a folder as `file_name` and `line` columns.

    A byte-order mark is stripped at the start of a file and preserved anywhere else. Files
    reported by `landing.skipped_files` are not read.
    """
    return _read_lines_with_file_name(spark.read, folder)


def _read_lines_with_position(spark: SparkSession, folder: str) -> DataFrame:
    """Read each `line` with its split keys and a position, `place`, consecutive within the split."""
    position = monotonically_increasing_id().alias("place")
    split_columns = (f"_metadata.{name}" for name in _SPLIT_KEYS)
    return _read_text(spark.read, folder).select(*split_columns, position, "line")


def _compute_split_offsets(lines: DataFrame, count: Column, folder: str) -> DataFrame:
    """Return each split's `file_name`, line count `n` and position-to-line-number offset `shift`."""
    splits = lines.groupBy(*_SPLIT_KEYS).agg(
        count.alias("n"), F.max("place").alias("last")
    )
    cumulative_count = F.sum("n").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    file_name = relative_path(
        filesystem.qualify_path(lines.sparkSession, folder), _decode_uri("file_path")
    )
    offset = (cumulative_count - col("last")).alias("shift")
    return materialize(
        splits.select(*_SPLIT_KEYS, file_name.alias("file_name"), "n", offset)
    )


def _add_line_numbers(lines: DataFrame, split_offsets: DataFrame) -> DataFrame:
    line_no = (col("place") + col("shift")).alias("line_no")
    return lookup_join(lines, _SPLIT_KEYS, split_offsets).select(
        "file_name", line_no, "line"
    )


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_lines`, but with a 1-based `line_no` and the relative path as `file_name`.

    A large file is read in splits by many tasks. A line's number is its position in its split plus
    the line count of the file's preceding splits. Only one row per split needs sorting, and the
    result is independent of split boundaries. The lines are materialized first, because a second
    scan might split the files differently.
    """
    lines = materialize(_read_lines_with_position(spark, folder))
    return _add_line_numbers(lines, _compute_split_offsets(lines, F.count("*"), folder))


class LineScanResult(NamedTuple):
    """The matching `lines` with line numbers, and `files` with the total `n_lines` per `file_name`."""

    lines: DataFrame
    files: DataFrame


def find_lines(spark: SparkSession, folder: str, wanted: Column) -> LineScanResult:
    """Find the rows of `read_numbered_lines` that match a predicate on `line`, in a single scan.

    Non-matching lines are only counted. They are aggregated map-side to one row per split, so
    shuffle and write volume scale with the number of matches rather than with file size.
    """
    matched_line = when(wanted, struct("place", "line")).alias("found")
    grouped = _read_lines_with_position(spark, folder).groupBy(
        *_SPLIT_KEYS, matched_line
    )
    line_counts = materialize(
        grouped.agg(F.count("*").alias("n"), F.max("place").alias("place"))
    )
    split_offsets = _compute_split_offsets(line_counts, F.sum("n"), folder)
    lines = _add_line_numbers(
        line_counts.filter(isnotnull("found")).select(*_SPLIT_KEYS, "found.*"),
        split_offsets,
    )
    return LineScanResult(
        lines, split_offsets.groupBy("file_name").agg(F.sum("n").alias("n_lines"))
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Like `read_lines`, but stream files as they arrive in the folder."""
    return _read_lines_with_file_name(
        create_stream_reader(spark, files_per_batch), folder
    )


def parse_ratings(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse valid lines into typed rating columns, preceded by the columns in `keep`."""
    user_id, movie_id, rating, epoch_seconds = fields.split_fixed(col("line"), 4)
    return lines.filter(fields.is_rating_line(col("line"))).select(
        *keep,
        user_id.try_cast("long").alias("user_id"),
        movie_id.try_cast("long").alias("movie_id"),
        rating.try_cast("double").alias("rating"),
        fields.from_epoch_seconds(epoch_seconds.try_cast("long")).alias("rated_at"),
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that `parse_ratings` rejects, with a `reason` column."""
    line = col("line")
    rejected = lines.filter(~fields.is_rating_line(line))
    return rejected.withColumn("reason", fields.rating_line_error(line))


def parse_movies(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse every line into `movie_id` (null if invalid) and the raw `title` and `genres`."""
    raw_movie_id, title, genres = fields.split_fixed(col("line"), 3)
    movie_id = fields.parse_id(raw_movie_id).alias("movie_id")
    return lines.select(*keep, movie_id, title.alias("title"), genres.alias("genres"))


def deduplicate_movie_entries(
    entries: DataFrame, order_by: Sequence[str], last: bool
) -> DataFrame:
    """Keep each movie's first or last catalogue entry by `order_by`, dropping invalid IDs."""
    entry = struct(*(name for name in entries.columns if name != "movie_id"))
    selected_entry = (max_by if last else min_by)(entry, struct(*order_by)).alias(
        "entry"
    )
    grouped = entries.filter(isnotnull("movie_id")).groupBy("movie_id")
    return grouped.agg(selected_entry).select("movie_id", "entry.*")
