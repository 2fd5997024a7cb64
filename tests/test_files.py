"""Tests for text and zip file ingestion. Malformed lines and corrupt archives are synthetic."""

import gzip
import zipfile
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    regexp_extract,
    spark_partition_id,
)

from halfstar.plans import ingest, ingest_sql
from halfstar.sources import archives, delimited
from halfstar.sources.store import Store
from halfstar.streaming.files import stream_rating_files
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.tables import (
    EDGE_CASE_MOVIE_LINES,
    EDGE_CASE_RATING_LINES,
    read_rows,
    write_tables,
    make_zip,
)

RATINGS = archives.DEFAULT_MEMBERS.ratings
MOVIES = archives.DEFAULT_MEMBERS.movies

INTACT_ARCHIVE = make_zip(
    {RATINGS: b"a\r\nb\rc\n\nc\xe9", MOVIES: b"m\n", "export/old/ratings.dat": b"old"}
)
UNCOMPRESSED_ARCHIVE = make_zip(
    {RATINGS: b"1::2::3::4\n", MOVIES: b"m"}, zipfile.ZIP_STORED
)
CORRUPTED_ARCHIVE = UNCOMPRESSED_ARCHIVE.replace(b"::3", b"::5")

ARCHIVES = {
    1: INTACT_ARCHIVE,
    2: make_zip({RATINGS: b"\n"}, zipfile.ZIP_STORED),
    3: make_zip({MOVIES: b""}),
    4: INTACT_ARCHIVE[:-30],
    5: b"not a zip",
    6: b"",
    7: None,
    8: CORRUPTED_ARCHIVE,
    9: INTACT_ARCHIVE,
    10: b"",
    11: b"not a zip",
}

INTACT_ARCHIVE_LINES = [
    (RATINGS, i, line) for i, line in enumerate(["a", "b", "c", "", "c�"], 1)
]
INTACT_ARCHIVE_LINES.append((MOVIES, 1, "m"))


def write_lines(path: Path, lines: list[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def test_loading_rating_files_uses_utc_and_is_idempotent(spark, tmp_path, output):
    write_lines(tmp_path / "in" / "ratings.dat", EDGE_CASE_RATING_LINES)
    for _ in range(2):
        ingest.load_rating_files(spark, tmp_path / "in", output)
    assert_rows_equal(
        Store(spark, output).read("ratings"),
        [
            (1, 2, 3.5, datetime(2023, 11, 14, 22, 13, 20)),
            (1, 2, 3.5, datetime(2023, 11, 14, 22, 13, 20)),
            (7, 2, 5.0, datetime(1970, 1, 1)),
            (999999999999999999, 2, 0.0, datetime(2286, 11, 20, 17, 46, 39)),
        ],
    )


def test_every_line_is_counted_as_valid_or_rejected(spark, odd, output):
    rejected_df = ingest.reject_rating_lines(spark, odd, output)
    counts_df = Store(spark, output).read("line_counts")
    assert_rows_equal(counts_df, [("r0.dat", 2, 6), ("r1.dat", 1, 7), ("r2.dat", 1, 7)])
    assert rejected_df.count() == 20


def test_catalogue_lines_parse_to_three_columns_regardless_of_field_count(
    spark, tmp_path
):
    lines = [*EDGE_CASE_MOVIE_LINES[3:7], '1::"A", b\rc::d\r', "x::y::z", ""]
    write_lines(tmp_path / "movies.dat", lines)
    assert_rows_equal(
        ingest.load_movie_files(spark, tmp_path),
        [
            (3, "Short", ""),
            (4, "a", "b::c"),
            (5, "a", ":b"),
            (6, "", ""),
            (1, '"A", b\rc', "d"),
            (None, "y", "z"),
            (None, "", ""),
        ],
    )


def test_loaded_files_are_readable_by_downstream_jobs(spark, tmp_path, output):
    write_lines(tmp_path / "ratings" / "r.dat", ["7::1::4::0", "7::2::3::0"])
    write_lines(tmp_path / "movies" / "1.dat", ["1::Old::Drama", "x::Bad::Drama"])
    write_lines(tmp_path / "movies" / "2.dat", ["1::New::Comedy"])
    ingest.load_rating_files(spark, tmp_path / "ratings", output)
    ingest.load_movie_files(spark, tmp_path / "movies", output)
    enriched_df = ingest.enrich_ratings(spark, output).select("movie_id", "title")
    assert_rows_equal(enriched_df, [(1, "New"), (2, None)])


def test_lines_include_unescaped_file_name(spark, tmp_path):
    write_lines(tmp_path / "below" / "a b+c%20.dat", ["x"])
    assert_rows_equal(delimited.read_lines(spark, tmp_path), [("a b+c%20.dat", "x")])


@pytest.mark.parametrize("split_bytes", [997, 4096, 1 << 27])
def test_line_numbers_are_independent_of_split_size(
    spark, tmp_path, configure, as_if_large, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    base_lines = [
        *(f"é{number}\r" * (number % 3) for number in range(3000)),
        "x" * 9000,
        "",
        "last",
    ]
    files = {
        "a.dat": base_lines,
        "deep/a.dat": base_lines[::-1],
        "b +%20.dat": [""],
        "c.gz": base_lines[:50],
    }
    folder = tmp_path / "in 100%"
    for name, lines in files.items():
        write_lines(folder / name, lines)
    (folder / "a.dat").write_bytes("\n".join(base_lines).encode())
    (folder / "c.gz").write_bytes(gzip.compress((folder / "c.gz").read_bytes()))
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert_rows_equal(delimited.read_numbered_lines(spark, folder), expected)
    result = delimited.find_lines(
        spark, folder, expr("line = '' OR contains(line, '7')")
    )
    assert_rows_equal(
        result.lines, [row for row in expected if not row[2] or "7" in row[2]]
    )
    assert_rows_equal(
        result.files, [(name, len(lines)) for name, lines in files.items()]
    )


def test_rejected_lines_are_numbered_without_materializing_valid_lines(
    spark, tmp_path, output, configure
):
    configure("spark.sql.files.maxPartitionBytes", 100_000)
    invalid_lines = {
        1: ("x", "field_count"),
        9091: ("", "blank"),
        50_000: ("1::2::7::4", "rating_range"),
    }
    lines = [
        invalid_lines[line_no][0] if line_no in invalid_lines else "1::2::3::4"
        for line_no in range(1, 50_001)
    ]
    write_lines(tmp_path / "in" / "a.dat", lines)
    write_lines(tmp_path / "in" / "clean.dat", lines[1:9])
    rejected_df = ingest.quarantine_rating_files(spark, tmp_path / "in", output)
    assert_rows_equal(
        rejected_df,
        [
            ("a.dat", line_no, *rejection)
            for line_no, rejection in invalid_lines.items()
        ],
    )
    counts_df = Store(spark, output).read("line_counts")
    assert_rows_equal(counts_df, [("a.dat", 49_997, 3), ("clean.dat", 8, 0)])
    materialized_files = delimited.find_lines(
        spark, tmp_path / "in", col("line") == "x"
    ).lines.inputFiles()
    assert spark.read.schema("n long").parquet(*materialized_files).count() < 20


def test_hot_key_change_history_follows_line_order_across_splits(
    spark, tmp_path, configure, as_if_large
):
    configure("spark.sql.files.maxPartitionBytes", 50_000)
    write_lines(
        tmp_path / "a.dat", [f"1::T{number // 9000 % 2}::G" for number in range(27_000)]
    )
    write_lines(
        tmp_path / "b.dat", ["1::T0::G", "1::T0", "x::T::G", "2", "2::::", "1::T1::G"]
    )
    assert_rows_equal(
        ingest.trace_catalogue_changes(spark, tmp_path),
        [
            (1, "a.dat", 1, "T0", "G", None, None, "new"),
            (1, "a.dat", 9001, "T1", "G", "T0", "G", "title"),
            (1, "a.dat", 18_001, "T0", "G", "T1", "G", "title"),
            (1, "b.dat", 2, "T0", "", "T0", "G", "genres"),
            (2, "b.dat", 4, "", "", None, None, "new"),
            (1, "b.dat", 6, "T1", "G", "T0", "", "both"),
        ],
    )


def test_stored_catalogue_keeps_last_line_per_movie_across_splits(
    spark, tmp_path, output, configure
):
    configure("spark.sql.files.maxPartitionBytes", 5000)
    lines = [f"{number % 3}::Title {9999 - number}::Drama" for number in range(3000)]
    write_lines(tmp_path / "in" / "b.dat", lines)
    write_lines(tmp_path / "in" / "a.dat", [*lines, "0::Zulu::Drama", "7::Only::"])
    assert ingest.load_movie_files(spark, tmp_path / "in", output).count() == 6002
    expected = [(n, f"Title {7002 - n}", "Drama", "b.dat", 2998 + n) for n in range(3)]
    assert_rows_equal(
        Store(spark, output).read("catalogue"),
        [*expected, (7, "Only", "", "a.dat", 3002)],
    )


@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
@pytest.mark.parametrize(
    "job, table, sql",
    [
        (ingest.list_file_lines, "rating_lines", ingest_sql.NUMBERED_LINES),
        (ingest.load_catalogue, "movie_lines", ingest_sql.LATEST_ENTRIES),
        (
            ingest.quarantine_rating_files,
            "rating_lines",
            ingest_sql.NUMBERED_REJECTED_LINES,
        ),
        (ingest.trace_catalogue_changes, "movie_lines", ingest_sql.CATALOGUE_HISTORY),
    ],
    ids=["lines", "catalogue", "quarantine", "history"],
)
def test_numbered_files_match_sql(spark, request, tmp_path, job, table, sql, tables):
    folder = request.getfixturevalue(tables)
    rows = sorted(read_rows(folder, table))
    for name in {row[1] for row in rows}:
        write_lines(
            tmp_path / name,
            [line for _, source_file, line in rows if source_file == name],
        )
    assert_matches_sql(job(spark, tmp_path), folder, sql)


def test_validates_archives_and_flags_duplicates(spark, tmp_path):
    archive_rows = [
        (archive_id, "same name.zip", content)
        for archive_id, content in ARCHIVES.items()
    ]
    result_df = ingest.check_archives(
        spark, write_tables(tmp_path, rating_archives=archive_rows)
    )
    assert_rows_equal(
        result_df,
        [
            (1, len(INTACT_ARCHIVE), "ok", 5, 1, None),
            (2, len(ARCHIVES[2]), "no_movies", 1, None, None),
            (3, len(ARCHIVES[3]), "no_ratings", None, 0, None),
            (4, len(INTACT_ARCHIVE) - 30, "unreadable", None, None, None),
            (5, 9, "unreadable", None, None, None),
            (6, 0, "empty", None, None, None),
            (7, None, "empty", None, None, None),
            (8, len(CORRUPTED_ARCHIVE), "unreadable", None, None, None),
            (9, len(INTACT_ARCHIVE), "ok", 5, 1, 1),
            (10, 0, "empty", None, None, None),
            (11, 9, "unreadable", None, None, 5),
        ],
    )


def test_reads_lines_only_from_intact_configured_members(spark, tmp_path):
    folder = tmp_path / "with space"
    folder.mkdir()
    for archive_id, content in ARCHIVES.items():
        (folder / f"{archive_id}.zip").write_bytes(content or b"")
    lines_df = ingest.list_archive_lines(spark, folder)
    archive_id = regexp_extract("path", r"(\d+)\.zip", 1).cast("int")
    assert_rows_equal(
        lines_df.select(archive_id, "member_name", "line_no", "line"),
        [
            *(
                (archive_id, *line)
                for archive_id in (1, 9)
                for line in INTACT_ARCHIVE_LINES
            ),
            (2, RATINGS, 1, ""),
            (8, MOVIES, 1, "m"),
        ],
    )


def test_corruption_at_end_of_member_discards_all_its_lines(spark, tmp_path):
    content = make_zip(
        {RATINGS: b"1::2::3::4\n" * 50_000 + b"last"}, zipfile.ZIP_STORED
    )
    (tmp_path / "a.zip").write_bytes(content.replace(b"last", b"lost"))
    assert ingest.list_archive_lines(spark, tmp_path).isEmpty()


@pytest.mark.parametrize(
    "job", [ingest.load_rating_files, ingest.load_movie_files, stream_rating_files]
)
def test_every_text_file_is_loaded_or_reported_as_skipped(spark, tmp_path, output, job):
    folder = tmp_path / "_in"
    hidden_files = ["_b.dat", ".c.dat", "_old/d.dat", "e.dat._COPYING_"]
    for name in ["a.dat", "_day=1/f.dat", *hidden_files, "_SUCCESS"]:
        write_lines(folder / name, ["1::2::3::4"])
    write_lines(folder / "empty.dat", [])
    assert job(spark, folder, output).count() == 2
    skipped = [*((name, "hidden") for name in hidden_files), ("empty.dat", "empty")]
    expected = [(f"file:{folder}/{name}", status) for name, status in skipped]
    assert_rows_equal(Store(spark, output).read("skipped_files"), expected)


def test_byte_order_mark_is_stripped_only_at_start_of_file(spark, tmp_path, output):
    line = "\ufeff1::2::3::4"
    write_lines(tmp_path / "in" / "a.dat", [line, line])
    counts_df = stream_rating_files(spark, tmp_path / "in", output)
    assert_rows_equal(counts_df.select("n_good", "n_bad"), [(1, 1)])
    assert_rows_equal(
        Store(spark, output).read("quarantined_lines").select("line"), [(line,)]
    )


def test_large_archive_is_split_across_partitions_with_correct_line_numbers(
    spark, tmp_path, as_if_large
):
    num_lines = 1_000_000
    text = "".join(f"{line_no}\r\n" for line_no in range(1, num_lines + 1))
    (tmp_path / "large.zip").write_bytes(make_zip({"other/votes.dat": text.encode()}))
    lines_df = ingest.list_archive_lines(
        spark, tmp_path, archives.ArchiveMembers(ratings="other/votes.dat")
    )
    match_count = count_if(col("line") == col("line_no").cast("string"))
    partition_counts = [
        row[1]
        for row in lines_df.groupBy(spark_partition_id()).agg(match_count).collect()
    ]
    assert sum(partition_counts) == num_lines == lines_df.count()
    assert len(partition_counts) > 1
