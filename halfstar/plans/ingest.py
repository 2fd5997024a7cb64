"""Jobs that validate input files and load them into typed tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    octet_length,
    sha2,
    when,
)

from halfstar.functions.fields import is_rating_line
from halfstar.operators.joins import lookup_join, combine_summaries, stack
from halfstar.operators.ordering import add_previous_row
from halfstar.session import run_concurrently
from halfstar.sources import archives, delimited
from halfstar.sources.copies import flag_duplicate_files
from halfstar.sources.dataset import Dataset
from halfstar.sources.landing import list_input_files, skipped_files
from halfstar.sources.scratch import materialize, released_afterwards
from halfstar.sources.store import Store


def _load_and_record_skipped(
    store: Store, file_dir: str, load: Callable[[], DataFrame]
) -> DataFrame:
    """Return the result of `load`, writing the directory's `skipped_files` concurrently."""

    def write_skipped_files() -> DataFrame:
        return store.write("skipped_files", skipped_files(store.spark, file_dir))

    return run_concurrently(store.spark, [load, write_skipped_files])[0]


def inventory_files(
    spark: SparkSession, file_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every input file with its size and detect changes since the previous inventory.

    `status` indicates whether loaders will read a file: 'ready', 'hidden' or 'empty'. `change` is
    'new', 'resized', 'same', or 'gone' for a removed file. Overwrites `inventory`.
    """
    files = list_input_files(spark, file_dir).drop("path")
    inventory = Store(spark, output_dir).table("inventory", files.schema)
    previous_sizes = inventory.read().select("file_name", col("length").alias("before"))
    change = (
        when(isnull("before"), "new")
        .when(isnull("length"), "gone")
        .when(col("length") != col("before"), "resized")
        .otherwise("same")
    )
    joined = inventory.write(files).join(previous_sizes, "file_name", "full")
    return joined.select(*files.columns, change.alias("change"))


def list_file_lines(
    spark: SparkSession, file_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the numbered lines of the text files in a directory, regardless of file size.

    Writes `skipped_files`, which lists hidden and empty files.
    """
    read_lines = partial(delimited.read_numbered_lines, spark, file_dir)
    return _load_and_record_skipped(Store(spark, output_dir), file_dir, read_lines)


def list_archive_lines(
    spark: SparkSession,
    archive_dir: str,
    members: archives.ArchiveMembers = archives.DEFAULT_MEMBERS,
    output_dir: str | None = None,
) -> DataFrame:
    """List the numbered lines of the ratings and catalogue files in a directory of zip archives.

    A missing or corrupt member yields no lines and does not fail the job. Writes
    `rejected_archives`, which lists every file that yielded no ratings or was skipped.
    """
    unpacked = archives.unpack_folder(spark, archive_dir, members)
    Store(spark, output_dir).write("rejected_archives", unpacked.rejected)
    return unpacked.lines()


def check_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each downloaded archive can be loaded and whether it is a duplicate.

    `copy_of` is the first archive with identical content. Archives are compared by SHA-256 digest,
    so their content is read once and never shuffled.
    """
    size = octet_length("content").cast("long")
    digest = when(size > 0, sha2("content", 256))
    raw_df = Dataset(spark, data_dir).table("rating_archives")
    raw_df = raw_df.select(
        "archive_id", size.alias("n_bytes"), digest.alias("digest"), "content"
    )
    checked = materialize(archives.inspect_archives(raw_df))
    originals = checked.groupBy("digest").agg(F.min("archive_id").alias("copy_of"))
    copy_of = when(col("copy_of") < col("archive_id"), col("copy_of"))
    return (
        lookup_join(checked, ["digest"], originals)
        .withColumn("copy_of", copy_of)
        .drop("digest")
    )


def find_copied_files(
    spark: SparkSession, file_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find byte-identical duplicate input files, whose data would be loaded twice.

    `copy_of` is the first file by name with identical content. Only files that loaders read are
    compared, and a file is opened only if another has the same size. Overwrites `copied_files`.
    """
    with released_afterwards():
        duplicates = flag_duplicate_files(list_input_files(spark, file_dir)).dropna(
            subset="copy_of"
        )
        return Store(spark, output_dir).write(
            "copied_files", duplicates.drop("path", "status")
        )


def check_archive_files(
    spark: SparkSession,
    archive_dir: str,
    members: archives.ArchiveMembers = archives.DEFAULT_MEMBERS,
    output_dir: str | None = None,
) -> DataFrame:
    """Check whether each zip file in a directory can be loaded and whether it is a duplicate.

    Supports files of any size. The columns match `check_archives`, with file names in place of ids
    and the additional status 'hidden'. Duplicates are not decompressed; they inherit the results
    of the original. Overwrites `checked_archives`.
    """
    with released_afterwards():
        files = materialize(
            flag_duplicate_files(archives.list_archive_files(spark, archive_dir))
        )
        ready, skipped = files.filter("status = 'ready'"), files.filter(
            "status != 'ready'"
        )
        results = archives.inspect_files(ready.filter(isnull("copy_of")), members)
        results = materialize(results.withColumnRenamed("file_name", "original"))
        ready = ready.drop("status").withColumn(
            "original", coalesce("copy_of", "file_name")
        )
        checked = stack(lookup_join(ready, ["original"], results), skipped)
        size = col("length").alias("n_bytes")
        result_cols = results.drop("original").columns
        checked = checked.select("file_name", size, *result_cols, "copy_of")
        return Store(spark, output_dir).write("checked_archives", checked)


def list_archive_members(
    spark: SparkSession,
    archive_dir: str,
    members: archives.ArchiveMembers = archives.DEFAULT_MEMBERS,
    output_dir: str | None = None,
) -> DataFrame:
    """List the members of a directory's zip files and their uncompressed sizes, without extracting.

    Useful for sizing a load and finding ratings files it would miss due to unexpected names. See
    `archives.list_members` for `status`; a 'hidden' or 'empty' file has one row with a null
    member. Overwrites `archive_members`.
    """
    with released_afterwards():
        files = archives.list_archive_files(spark, archive_dir)
        members_df = archives.list_members(files.filter("status = 'ready'"), members)
        skipped = files.filter("status != 'ready'").select("file_name", "status")
        return Store(spark, output_dir).write(
            "archive_members", stack(members_df, skipped)
        )


def load_rating_files(
    spark: SparkSession, file_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a directory of `user::movie::rating::epoch seconds` files, skipping invalid lines.

    Overwrites `ratings`, so reruns are idempotent, and `skipped_files`, which lists hidden and
    empty files.
    """
    ratings = delimited.parse_ratings(delimited.read_lines(spark, file_dir))
    store = Store(spark, output_dir)
    return _load_and_record_skipped(
        store, file_dir, lambda: store.write("ratings", ratings)
    )


def reject_rating_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid rating lines, each with its source and rejection reason.

    Writes `rejected_lines`, and `line_counts` with the valid and rejected line counts per file.
    """
    lines = Dataset(spark, data_dir).table("rating_lines")
    flagged = lines.select("file_name", is_rating_line(col("line")).alias("good"))
    counts = flagged.groupBy("file_name").agg(
        count_if("good").alias("n_good"), count_if(~col("good")).alias("n_rejected")
    )
    rejected, _ = Store(spark, output_dir).write_all(
        rejected_lines=delimited.get_rejected_lines(lines), line_counts=counts
    )
    return rejected


def quarantine_rating_files(
    spark: SparkSession, file_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine a directory's invalid rating lines with their file, line number and reason.

    These are the lines that `load_rating_files` skips. The files are read once, and valid lines are
    never shuffled or written. Overwrites `rejected_lines`, `line_counts` with the valid and
    rejected line counts per file, and `skipped_files`.
    """
    store = Store(spark, output_dir)
    find_invalid = partial(
        delimited.find_lines, spark, file_dir, ~is_rating_line(col("line"))
    )
    with released_afterwards():
        invalid, files = _load_and_record_skipped(store, file_dir, find_invalid)
        rejected_counts = invalid.groupBy("file_name").agg(
            count("*").alias("n_rejected")
        )
        file_stats = combine_summaries(
            files, rejected_counts, keys=["file_name"]
        ).fillna(0)
        counts = file_stats.selectExpr(
            "file_name", "n_lines - n_rejected AS n_good", "n_rejected"
        )
        return store.write_all(
            rejected_lines=delimited.get_rejected_lines(invalid), line_counts=counts
        )[0]


def _load_catalogue_files(store: Store, file_dir: str) -> list[DataFrame]:
    lineage_cols = ["file_name", "line_no"]
    read_lines = delimited.read_numbered_lines
    with released_afterwards():
        lines = _load_and_record_skipped(
            store, file_dir, partial(read_lines, store.spark, file_dir)
        )
        entries = delimited.parse_movies(lines, lineage_cols)
        latest = delimited.deduplicate_movie_entries(entries, lineage_cols, last=True)
        catalogue = latest.select("movie_id", "title", "genres", *lineage_cols)
        return store.write_all(
            movie_entries=entries.drop(*lineage_cols), catalogue=catalogue
        )


def load_movie_files(
    spark: SparkSession, file_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a directory of `movie::title::genres` files, one row per line, even if malformed.

    Overwrites `movie_entries`, which it returns, and `catalogue` (see `load_catalogue`).
    `skipped_files` lists hidden and empty files.
    """
    return _load_catalogue_files(Store(spark, output_dir), file_dir)[0]


def load_catalogue(
    spark: SparkSession, file_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a directory of catalogue files, keeping the latest record for each movie.

    Each movie takes its title, genres, `file_name` and `line_no` from its last line, ordered by
    file name and line number. Writes the same tables as `load_movie_files`.
    """
    return _load_catalogue_files(Store(spark, output_dir), file_dir)[1]


def trace_catalogue_changes(
    spark: SparkSession, file_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a change log of movie inserts and updates from a directory of catalogue files.

    Lines are ordered as in `load_catalogue`. `change` is 'new', 'title', 'genres' or 'both',
    relative to `old_title` and `old_genres` from the movie's previous line. A genre change moves
    ratings to a different user-genre effect. Overwrites `catalogue_history` and `skipped_files`.
    """
    store = Store(spark, output_dir)
    lineage_cols = ["file_name", "line_no"]
    read_lines = partial(delimited.read_numbered_lines, spark, file_dir)
    old_cols = {f"old_{name}": col("previous")[name] for name in ("title", "genres")}
    title_changed = expr("title != old_title")
    genres_changed = expr("genres != old_genres")
    change = (
        when(isnull("old_title"), "new")
        .when(title_changed & genres_changed, "both")
        .when(title_changed, "title")
        .when(genres_changed, "genres")
    )
    with released_afterwards():
        lines = _load_and_record_skipped(store, file_dir, read_lines)
        entries = materialize(
            delimited.parse_movies(lines, lineage_cols).dropna(subset="movie_id")
        )
        lagged = add_previous_row(
            entries, [*lineage_cols, "title", "genres"], ["movie_id"]
        ).withColumns(old_cols)
        history = lagged.select(
            "movie_id",
            *lineage_cols,
            "title",
            "genres",
            *old_cols,
            change.alias("change"),
        )
        return store.write("catalogue_history", history.dropna(subset="change"))


def enrich_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each rating to its movie's title and genres, which are null for unmatched movies.

    Writes `rated_movies`, and fails if the join changes the row count, either by dropping ratings
    or by fanning out on a duplicate catalogue id.
    """
    data = Dataset(spark, data_dir)
    ratings = data.table("ratings")
    enriched = lookup_join(ratings, ["movie_id"], data.table("movies"))
    enriched = Store(spark, output_dir).write("rated_movies", enriched)
    n_input = ratings.count()
    n_output = enriched.count()
    if n_output != n_input:
        raise ValueError(
            f"{n_input} ratings became {n_output} rows; is movies.movie_id unique?"
        )
    return enriched
