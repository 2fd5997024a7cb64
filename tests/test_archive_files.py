"""Tests for validating, listing and comparing archive files. Corrupt archives are synthetic."""

import io
import random
import zipfile
import zlib
from pathlib import Path

import pytest

from halfstar.plans import ingest, ingest_sql
from halfstar.sources import archives
from halfstar.sources.copies import flag_duplicate_files
from halfstar.sources.landing import list_input_files
from halfstar.sources.ranged import RangedFile
from tests.compare import assert_matches_sql, assert_rows_equal, rows_of
from tests.tables import read_rows, write_tables, make_zip
from tests.test_files import ARCHIVES, MOVIES, RATINGS, INTACT_ARCHIVE


def write_input_files(folder: Path, files: dict[str, bytes | None]) -> Path:
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(content or b"")
    return folder


@pytest.fixture
def damaged(tmp_path) -> str:
    """Input tables whose archives cover every failure mode."""
    archive_rows = [
        (archive_id, "a.zip", content) for archive_id, content in ARCHIVES.items()
    ]
    return write_tables(tmp_path / "tables", rating_archives=archive_rows)


@pytest.mark.parametrize("tables", ["small", "damaged", "empty"])
def test_file_validation_matches_table_validation(spark, request, tmp_path, tables):
    def to_file_name(archive_id: int | None) -> str | None:
        return None if archive_id is None else f"{archive_id:020}.zip"

    tables = request.getfixturevalue(tables)
    files = {
        to_file_name(archive_id): content
        for archive_id, _, content in read_rows(tables, "rating_archives")
    }
    expected = [
        (to_file_name(archive_id), size or 0, *check_results, to_file_name(original_id))
        for archive_id, size, *check_results, original_id in rows_of(
            ingest.check_archives(spark, tables)
        )
    ]
    assert_rows_equal(
        ingest.check_archive_files(spark, write_input_files(tmp_path / "in", files)),
        expected,
    )


@pytest.mark.parametrize("tables", ["medium", "damaged", "empty"])
def test_duplicate_files_match_sql(spark, request, tmp_path, tables):
    tables = request.getfixturevalue(tables)
    files = {
        f"{archive_id}.zip": content
        for archive_id, _, content in read_rows(tables, "rating_archives")
    }
    duplicates_df = ingest.find_copied_files(
        spark, write_input_files(tmp_path / "in", files)
    )
    assert_matches_sql(duplicates_df, tables, ingest_sql.DUPLICATE_ARCHIVES)


@pytest.mark.parametrize("range_bytes", [7, 50, 1 << 27])
def test_duplicate_detection_is_sensitive_to_every_byte_and_range_order(
    spark, tmp_path, as_if_large, range_bytes
):
    content = bytes(range(100))
    files = {
        f"changed/{offset}": content[:offset] + b"\xff" + content[offset + 1 :]
        for offset in range(100)
    }
    files |= {"_hidden": content, "a": content, "deep/a": content, "e1": b"", "e2": b""}
    files |= {"swapped": content[50:] + content[:50], "z": files["changed/99"]}
    flagged_df = flag_duplicate_files(
        list_input_files(spark, write_input_files(tmp_path, files)), range_bytes
    )
    duplicate_of = {"deep/a": "a", "z": "changed/99"}
    assert_rows_equal(
        flagged_df.select("file_name", "copy_of"),
        [(name, duplicate_of.get(name)) for name in files],
    )


def test_file_with_unique_size_is_never_opened(spark, tmp_path):
    files = list_input_files(
        spark, write_input_files(tmp_path, {"a": b"1", "b": b"1", "longer": b"12"})
    )
    (tmp_path / "longer").unlink()
    assert_rows_equal(
        flag_duplicate_files(files).select("copy_of"), [(None,), ("a",), (None,)]
    )


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_lists_all_members_and_files_without_members(spark, tmp_path):
    buffer = io.BytesIO(make_zip({RATINGS: b"old", "notes": b""}, zipfile.ZIP_STORED))
    with zipfile.ZipFile(buffer, "a") as archive:
        archive.writestr(RATINGS, b"1\n2\n")
        archive.writestr(MOVIES, b"m" * 1000, zipfile.ZIP_DEFLATED)
        compressed_size = archive.getinfo(MOVIES).compress_size
    invalid_files = {
        "unreadable": INTACT_ARCHIVE[:-30],
        "no_members": make_zip({}),
        "empty": b"",
        "_/hidden": INTACT_ARCHIVE,
    }
    write_input_files(tmp_path, {"a.zip": buffer.getvalue(), **invalid_files})
    assert_rows_equal(
        ingest.list_archive_members(spark, tmp_path),
        [
            ("a.zip", 1, RATINGS, 3, 3, zlib.crc32(b"old"), "replaced"),
            ("a.zip", 2, "notes", 0, 0, 0, "ignored"),
            ("a.zip", 3, RATINGS, 4, 4, zlib.crc32(b"1\n2\n"), "ratings"),
            (
                "a.zip",
                4,
                MOVIES,
                1000,
                compressed_size,
                zlib.crc32(b"m" * 1000),
                "movies",
            ),
            *((name, *[None] * 5, Path(name).name) for name in invalid_files),
        ],
    )


def test_listing_members_fetches_only_the_end_of_an_archive(tmp_path, monkeypatch):
    content = make_zip({RATINGS: random.randbytes(1 << 21)})
    fetched_offsets = []
    original_fetch = RangedFile._fetch
    monkeypatch.setattr(
        RangedFile,
        "_fetch",
        lambda self, offset: fetched_offsets.append(offset)
        or original_fetch(self, offset),
    )
    block_size = archives.DIRECTORY_BLOCK_BYTES
    with RangedFile(
        f"file:{write_input_files(tmp_path, {'a.zip': content})}/a.zip", block_size
    ) as file:
        assert archives._read_zip_directory(file, archives.DEFAULT_MEMBERS)[0][1:3] == (
            RATINGS,
            1 << 21,
        )
    assert min(fetched_offsets) > len(content) - 2 * block_size


def test_validates_and_lists_five_gigabyte_archive(spark, tmp_path):
    # The file is sparse, so the gap between the members uses no disk space.
    with open(tmp_path / "huge.zip", "wb") as file, zipfile.ZipFile(
        file, "w"
    ) as archive:
        archive.writestr(MOVIES, b"m")
        archive.start_dir = file.seek(5 << 30)
        archive.writestr(RATINGS, b"a\nb")
    size = (tmp_path / "huge.zip").stat().st_size
    assert_rows_equal(
        ingest.check_archive_files(spark, tmp_path),
        [("huge.zip", size, "ok", 2, 1, None)],
    )
    members_df = ingest.list_archive_members(spark, tmp_path).select(
        "status", "n_bytes"
    )
    assert_rows_equal(members_df, [("movies", 1), ("ratings", 3)])


@pytest.mark.parametrize(
    "job", [ingest.check_archive_files, ingest.list_archive_members]
)
def test_missing_folder_raises(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError, match="no archives"):
        job(spark, tmp_path / "absent")
