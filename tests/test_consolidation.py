"""Tests for consolidating input files into one table with lineage. Invalid inputs are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest

from halfstar.plans import consolidation, profile
from halfstar.plans.consolidation import consolidate_rating_files
from halfstar.sources.archives import DEFAULT_MEMBERS
from halfstar.sources.store import Store
from tests.compare import assert_rows_equal
from tests.tables import write_tables, make_zip

EPOCH = datetime(1970, 1, 1)

INPUT_FILES = {
    "archives/1.zip": make_zip(
        {
            DEFAULT_MEMBERS.ratings: b"7::1::4::0\r\nbad\r7::2::3::0",
            DEFAULT_MEMBERS.movies: b"1::Old::A\n2::Old::A",
        }
    ),
    "archives/2.zip": make_zip(
        {DEFAULT_MEMBERS.movies: b"2::Z::B\nx::Bad::A\n2::Newer::B\n"}
    ),
    "archives/3.zip": b"not a zip",
    "ratings/a b+.dat": b"\n8::3::2::0\r\n8::3::2::0\n8::4::1::0",
    "ratings/_hidden.dat": b"9::1::1::0\n",
    "movies/a.dat": b"1::First::C\n" * 40,
    "movies/b.dat": b"1::Wrong::D\n1\n",
    "notes.txt": b"9::1::1::0\n",
}


def write_input_files(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def test_loads_or_rejects_every_line_and_applies_latest_corrections(
    spark, tmp_path, output, configure
):
    tables_dir = write_tables(
        tmp_path / "tables", movies=[(2, "Known", "K"), (3, "Known", None)]
    )
    input_dir = write_input_files(tmp_path / "in", INPUT_FILES)
    store = Store(spark, output)
    expected = [
        ("archives/1.zip", 1, 7, 1, 4.0, EPOCH, "", "", "movies/b.dat", 2),
        ("archives/1.zip", 3, 7, 2, 3.0, EPOCH, "Newer", "B", "archives/2.zip", 3),
        ("ratings/a b+.dat", 2, 8, 3, 2.0, EPOCH, "Known", None, None, None),
        ("ratings/a b+.dat", 3, 8, 3, 2.0, EPOCH, "Known", None, None, None),
        ("ratings/a b+.dat", 4, 8, 4, 1.0, EPOCH, None, None, None, None),
    ]
    assert_rows_equal(
        consolidate_rating_files(spark, input_dir, output, tables_dir), expected
    )
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.files.maxPartitionBytes", 200)
    consolidate_rating_files(spark, input_dir, output, tables_dir)
    assert_rows_equal(store.read("ratings"), expected)
    assert_rows_equal(store.read("catalogue").select("movie_id"), [(1,), (2,), (3,)])
    assert_rows_equal(
        store.read("rejected_files"),
        [
            ("archives/2.zip", "no_ratings"),
            ("archives/3.zip", "unreadable"),
            ("notes.txt", "misplaced"),
            ("ratings/_hidden.dat", "hidden"),
        ],
    )
    assert_rows_equal(
        store.read("rejected_lines"),
        [
            ("archives/1.zip", 2, "bad", "field_count"),
            ("ratings/a b+.dat", 1, "", "blank"),
        ],
    )
    assert_rows_equal(
        store.read("rejected_movie_lines"), [("archives/2.zip", 2, "x::Bad::A")]
    )
    expected_counts = [("archives/1.zip", 3, 2, 1), ("ratings/a b+.dat", 4, 3, 1)]
    assert_rows_equal(store.read("line_counts"), expected_counts)
    assert profile.top_titles(spark, output).first().title == "Known"


def test_input_folder_may_be_empty_but_must_exist(spark, tmp_path):
    assert consolidate_rating_files(spark, tmp_path).isEmpty()
    with pytest.raises(FileNotFoundError):
        consolidate_rating_files(spark, tmp_path / "absent")


def test_line_count_mismatch_fails_the_job(spark, tmp_path, monkeypatch):
    original_parse = consolidation.delimited.parse_ratings
    monkeypatch.setattr(
        consolidation.delimited,
        "parse_ratings",
        lambda *args: original_parse(*args).limit(1),
    )
    with pytest.raises(ValueError, match="accounted for"):
        consolidate_rating_files(
            spark, write_input_files(tmp_path, {"ratings/a": b"1::2::3::4\n" * 2})
        )
