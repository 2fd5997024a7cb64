"""Ingestion of zipped and plain files into one ratings table and catalogue, with row lineage."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, isnull, lit, substring_index, when

from halfstar.operators.joins import lookup_join, combine_summaries, stack, anti_join
from halfstar.session import run_concurrently, create_small_df
from halfstar.sources import archives, delimited, filesystem
from halfstar.sources.archives import DEFAULT_MEMBERS, ArchiveMembers
from halfstar.sources.dataset import Dataset
from halfstar.sources.landing import (
    list_input_files,
    relative_path,
    filter_hidden_or_empty,
)
from halfstar.sources.scratch import released_afterwards
from halfstar.sources.store import Store

# The subdirectories of a delivery, in ascending order of precedence for catalogue lines.
ARCHIVES = "archives"
MOVIE_FILES = "movies"
RATING_FILES = "ratings"

_LINEAGE_COLUMNS = ["file_name", "line_no"]


def _read_unarchived_lines(spark: SparkSession, folder: str, part: str) -> DataFrame:
    if not filesystem.exists(spark, f"{folder}/{part}"):
        return create_small_df(spark, [], "file_name string, line_no long, line string")
    lines = delimited.read_numbered_lines(spark, f"{folder}/{part}")
    return lines.withColumn("file_name", concat(lit(f"{part}/"), "file_name"))


def _read_input_folder(
    spark: SparkSession, folder: str, members: ArchiveMembers
) -> list[DataFrame]:
    """Return the rating lines, the catalogue lines, and the skipped or partially read files."""
    subdir = substring_index("file_name", "/", 1)
    files = list_input_files(spark, folder)
    is_misplaced = (col("status") == "ready") & ~subdir.isin(
        ARCHIVES, MOVIE_FILES, RATING_FILES
    )
    files = files.withColumn(
        "status", when(is_misplaced, "misplaced").otherwise(col("status"))
    )
    unpacked, *unarchived_lines = run_concurrently(
        spark,
        [
            partial(
                archives.unpack_archives, files.filter(subdir == ARCHIVES), members
            ),
            *(
                partial(_read_unarchived_lines, spark, folder, name)
                for name in (RATING_FILES, MOVIE_FILES)
            ),
        ],
    )
    file_name = relative_path(
        filesystem.resolve_physical_path(spark, folder), col("path")
    ).alias("file_name")
    archived_lines = (
        unpacked.lines()
        .filter(col("member_name") == member)
        .select(file_name, "line_no", "line")
        for member in (members.ratings, members.movies)
    )
    rejected_files = stack(
        unpacked.rejected, filter_hidden_or_empty(files.filter(subdir != ARCHIVES))
    )
    return [
        *map(stack, archived_lines, unarchived_lines),
        rejected_files.select(file_name, "status"),
    ]


def _upsert_catalogue(lines: DataFrame, existing: DataFrame | None) -> DataFrame:
    entries = delimited.deduplicate_movie_entries(
        delimited.parse_movies(lines, _LINEAGE_COLUMNS), _LINEAGE_COLUMNS, last=True
    )
    updates = entries.select(
        "movie_id", "title", "genres", *_LINEAGE_COLUMNS
    ).withColumnsRenamed(
        {"file_name": "catalogue_file", "line_no": "catalogue_line_no"}
    )
    if existing is None:
        return updates
    return stack(updates, anti_join(existing, updates, ["movie_id"]))


def _build_file_audit(
    lines: DataFrame, loaded: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Return each file's last rating line number and its loaded and rejected row counts."""
    return combine_summaries(
        lines.groupBy("file_name").agg(F.max("line_no").alias("n_lines")),
        loaded.groupBy("file_name").agg(count("*").alias("n_loaded")),
        rejected.groupBy("file_name").agg(count("*").alias("n_rejected")),
        keys=["file_name"],
    ).fillna(0)


def consolidate_rating_files(
    spark: SparkSession,
    delivery_dir: str,
    output_dir: str | None = None,
    catalogue_dir: str | None = None,
    members: ArchiveMembers = DEFAULT_MEMBERS,
) -> DataFrame:
    """Load zipped and plain files into one ratings table with titles and source file and line.

    The delivery contains any of the subdirectories `archives`, `ratings` and `movies`, with files
    of any size. Movies are deduplicated to the last entry by file name and line number, so plain
    files override archives. A movie with no entry keeps its `movies` row from `catalogue_dir`, if
    there is one.

    Overwrites `ratings` and `catalogue`. Unusable input is quarantined with its lineage in
    `rejected_files`, `rejected_lines` and `rejected_movie_lines`. `line_counts` reconciles each
    file's rating lines, and the job fails if any line is neither loaded nor rejected.
    """
    folder = str(delivery_dir).rstrip("/")
    store = Store(spark, output_dir)
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(f"There is no delivery at {folder}.")
    existing_movies = (
        Dataset(spark, catalogue_dir).table("movies") if catalogue_dir else None
    )
    with released_afterwards():
        rating_lines, movie_lines, rejected_files = _read_input_folder(
            spark, folder, members
        )
        entries = delimited.parse_movies(movie_lines, movie_lines.columns)
        catalogue, rejected, *_ = store.write_all(
            catalogue=_upsert_catalogue(movie_lines, existing_movies),
            rejected_lines=delimited.get_rejected_lines(rating_lines),
            rejected_movie_lines=entries.filter(isnull("movie_id")).select(
                *movie_lines.columns
            ),
            rejected_files=rejected_files,
        )
        ratings = delimited.parse_ratings(rating_lines, _LINEAGE_COLUMNS)
        loaded = store.write("ratings", lookup_join(ratings, ["movie_id"], catalogue))
        file_audit = store.write(
            "line_counts", _build_file_audit(rating_lines, loaded, rejected)
        )
    if mismatch := file_audit.filter("n_lines != n_loaded + n_rejected").first():
        raise ValueError(f"Not every line is accounted for once: {mismatch}.")
    return loaded
