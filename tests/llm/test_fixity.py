"""Tests for WARC archive round trips and locating corruption. All corruption is synthetic."""

import gzip
import hashlib
import random
import tracemalloc
from itertools import accumulate, groupby
from operator import itemgetter
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from halfstar.llm import fixity, warc
from halfstar.llm.queries import audit_archives
from halfstar.session import create_small_df
from halfstar.sources.ranged import RangedFile
from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpora import EDGE_CASE_TEXTS, with_clashing_columns

RECORD_SIZE = 200
TREE_OPTIONS = {"leaf_bytes": 4 * RECORD_SIZE, "fanout": 4, "height": 2}


def record(number: int) -> bytes:
    header = (
        b"WARC/1.0\r\nWARC-Record-ID: <%03d>\r\nContent-Length: 140\r\n\r\n" % number
    )
    return header + b"." * 140 + b"\r\n\r\n"


INTACT_ARCHIVE = b"".join(map(record, range(300)))


def flip_bit(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def hash_archive_ranges(spark, **archives: bytes | None):
    return warc.hash_ranges(
        create_small_df(spark, archives.items(), "archive string, content binary")
    )


@pytest.mark.parametrize("compressed", [False, True])
def test_records_round_trip_with_correct_offsets(spark, tmp_path, compressed):
    bodies = [*EDGE_CASE_TEXTS, record(1).decode(), "x" * (1 << 24)]
    rows = [
        (n, None if n % 2 else "http://é/\r\n", body) for n, body in enumerate(bodies)
    ]
    pages_df = create_small_df(spark, rows, "id long, url string, html string")
    record_col = warc.response_record(
        pages_df.id, pages_df.url, pages_df.html, lit("2025-01-01T00:00:00Z")
    )
    records_df = pages_df.select(
        (warc.gzip_member(record_col) if compressed else record_col).alias("record")
    )
    archive_dir = tmp_path / "with space"
    warc.write_archives(records_df, str(archive_dir), compressed)

    (path,) = archive_dir.glob("part-*")
    content = path.read_bytes()
    ranges = sorted(warc.read_ranges(spark, str(archive_dir)).collect())
    uncompressed = gzip.decompress(content) if compressed else content
    assert uncompressed == b"".join(
        row[0] for row in pages_df.select(record_col).collect()
    )
    assert {(row.archive, row.readable) for row in ranges} == {(path.name, True)}
    assert [row.record_id for row in ranges[: len(rows)]] == [
        f"<urn:page:{n}>" for n, *_ in rows
    ]
    assert [row.uri for row in ranges[:2]] == ["http://é/", ""]
    for row in ranges:
        assert (
            row.digest
            == hashlib.sha256(content[row.offset :][: row.length]).hexdigest()
        )


@given(
    st.lists(st.sampled_from([record(1), gzip.compress(record(2))]) | st.binary()),
    st.data(),
)
def test_ranges_cover_every_byte_of_any_file_once(parts, data):
    content = b"".join(
        part[: data.draw(st.sampled_from([None, None, 9, 40]))] for part in parts
    )
    assert (
        b"".join(content[start:end] for start, end, _ in warc.split_ranges(content))
        == content
    )


def test_reading_continues_after_corrupt_gzip_member():
    members = [gzip.compress(record(n), mtime=0) for n in range(3)]
    content = members[0] + flip_bit(members[1], 30) + members[2]
    actual = [
        (end - start, header is not None)
        for start, end, header in warc.split_ranges(content)
    ]
    assert actual == list(zip(map(len, members), [True, False, True]))


def test_merkle_tree_isolates_bit_flip_to_one_leaf(spark):
    corrupted = flip_bit(INTACT_ARCHIVE, 201 * RECORD_SIZE + 100)
    replicas = {
        "x": hash_archive_ranges(spark, a=INTACT_ARCHIVE, b=INTACT_ARCHIVE),
        "y": hash_archive_ranges(spark, a=corrupted, b=INTACT_ARCHIVE),
    }
    forest = fixity.build_forest(replicas, **TREE_OPTIONS)
    roots = {(row.replica, row.archive): row.root for row in forest.roots().collect()}
    assert roots["x", "a"] == roots["x", "b"] == roots["y", "b"] != roots["y", "a"]
    assert_rows_equal(forest.disputed_leaves(), [("a", 50)])
    expected = (
        "y",
        "a",
        201 * RECORD_SIZE,
        RECORD_SIZE,
        "altered",
        None,
        "<201>",
        None,
        1,
        201 * RECORD_SIZE,
    )
    assert_rows_equal(fixity.locate_damage(forest), [expected])


def test_majority_vote_classifies_corruption_per_replica(spark, tmp_path):
    short_archive = INTACT_ARCHIVE[: 4 * RECORD_SIZE]
    faults = {
        "x": {
            "bit": flip_bit(short_archive, RECORD_SIZE + 3),
            "cut": short_archive[: 2 * RECORD_SIZE + 5],
        },
        "y": {
            "gap": short_archive[:RECORD_SIZE] + short_archive[2 * RECORD_SIZE :],
            "long": short_archive + b"junk",
        },
        "z": {"lost": None},
    }
    for replica, overrides in faults.items():
        Path(tmp_path, replica).mkdir()
        for name in ("bit", "cut", "gap", "long", "lost", "well"):
            if content := overrides.get(name, short_archive):
                Path(tmp_path, replica, name).write_bytes(content)
    replicas = {name: warc.read_ranges(spark, f"{tmp_path}/{name}") for name in faults}
    report_df = fixity.audit_replicas(replicas, **TREE_OPTIONS)
    assert report_df.filter("intact").count() == 13
    assert_rows_equal(
        report_df.filter("NOT intact").select(
            "replica", "archive", "offset", "problem", "record_id"
        ),
        [
            ("x", "bit", RECORD_SIZE, "altered", "<001>"),
            ("x", "cut", 2 * RECORD_SIZE, "altered", "<002>"),
            ("x", "cut", 3 * RECORD_SIZE, "missing", "<003>"),
            ("y", "gap", RECORD_SIZE, "missing", "<001>"),
            ("y", "gap", RECORD_SIZE, "moved", "<002>"),
            ("y", "long", 4 * RECORD_SIZE, "unexpected", None),
            *(("z", "lost", n * RECORD_SIZE, "missing", f"<00{n}>") for n in range(4)),
        ],
    )


def write_replicas(base_dir: Path, **replicas: dict[str, bytes]) -> dict[str, str]:
    for replica, files in replicas.items():
        for name, content in files.items():
            (base_dir / replica / name).parent.mkdir(parents=True, exist_ok=True)
            (base_dir / replica / name).write_bytes(content)
    return {replica: str(base_dir / replica) for replica in replicas}


def make_warc_record(block: bytes) -> bytes:
    return b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)


@pytest.mark.parametrize("split_bytes", [61, 200, 4099])
def test_digests_are_independent_of_split_size(spark, tmp_path, split_bytes):
    rng = random.Random(split_bytes)
    # Records with nested archives, and one with a false header whose length extends into the next record.
    nested = make_warc_record(
        INTACT_ARCHIVE[: 6 * RECORD_SIZE]
        + make_warc_record(INTACT_ARCHIVE[: 3 * RECORD_SIZE])
    )
    overlapping = make_warc_record(
        b"." * 300 + b"WARC/1.0\r\nContent-Length: 200\r\n\r\n"
    ) + record(5)
    parts = [
        nested,
        overlapping,
        gzip.compress(nested, 0),
        b"junk" * 200,
        record(7)[:90],
    ]
    parts += [
        record(1),
        gzip.compress(record(2)),
        make_warc_record(rng.randbytes(9000)),
    ]
    files = {f"{n}.warc.gz": b"".join(rng.sample(parts * 2, 16)) for n in range(3)}
    files |= {"_hidden/.none": b"", "noise": rng.randbytes(20_000)}
    (replica_dir,) = write_replicas(tmp_path, x=files).values()
    assert_rows_equal(
        warc.read_ranges(spark, replica_dir, split_bytes),
        hash_archive_ranges(spark, **files),
    )


def test_peak_read_memory_stays_well_below_record_size(tmp_path):
    (tmp_path / "a").write_bytes(
        make_warc_record(bytes(40 << 20)) + bytes(20 << 20) + INTACT_ARCHIVE
    )
    tracemalloc.start()
    with RangedFile(f"file:{tmp_path}/a", block_bytes=1 << 18) as file:
        num_ranges = sum(1 for _ in warc._iter_hashed_ranges(file))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert num_ranges == 302 and peak_bytes < 4 << 20


def test_deleted_record_in_large_archive_reports_one_missing_and_one_moved_row(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(fixity, "MERGE_BYTES", 100_000)
    records = [record(10_000 + number) for number in range(20_000)]
    size = RECORD_SIZE + 2
    x = b"".join(records)
    y = b"".join(records[:5] + records[6:])
    report_df = audit_archives(spark, write_replicas(tmp_path, x={"a": x}, y={"a": y}))
    columns = (
        "problem",
        "record_id",
        "offset",
        "last_offset",
        "expected_offset",
        "n_records",
    )
    assert_rows_equal(
        report_df.filter("NOT intact").select(*columns),
        [
            ("missing", "<10005>", 5 * size, 5 * size, None, 1),
            ("moved", "<10006>", 5 * size, 19_998 * size, 6 * size, 19_994),
        ],
    )


def test_hidden_and_empty_files_are_audited(spark, tmp_path):
    x = dict.fromkeys(["_x.warc", ".y/z", "emptied"], record(1)) | {
        "lost": b"",
        "_SUCCESS": b"",
    }
    y = {"_x.warc": flip_bit(record(1), 100), ".y/z": record(1), "emptied": b""}
    report_df = audit_archives(spark, write_replicas(tmp_path, x=x, y=y)).filter(
        "replica = 'y'"
    )
    expected = [
        ("_x.warc", "altered"),
        (".y/z", None),
        ("emptied", "altered"),
        ("lost", "missing"),
    ]
    assert_rows_equal(report_df.select("archive", "problem"), expected)


def reference_compare_records(
    expected: list[bytes], actual: list[bytes]
) -> list[tuple]:
    """Diff record by record and return (problem, offset, expected offset, record count) rows."""
    expected_offsets, actual_offsets = (
        dict(zip(records, [0, *accumulate(map(len, records))]))
        for records in (expected, actual)
    )
    missing = {
        offset
        for content, offset in expected_offsets.items()
        if content not in actual_offsets
    }
    unexpected = {
        offset
        for content, offset in actual_offsets.items()
        if content not in expected_offsets
    }
    rows = [
        ("altered" if offset in missing else "unexpected", offset, None, 1)
        for offset in unexpected
    ]
    rows += [("missing", offset, None, 1) for offset in missing - unexpected]
    shifts = [
        (offset - expected_offsets.get(content, offset), offset)
        for content, offset in actual_offsets.items()
    ]
    for shift, group in groupby(shifts, itemgetter(0)):
        offsets = [offset for _, offset in group]
        rows += [("moved", offsets[0], offsets[0] - shift, len(offsets))] * bool(shift)
    return rows


def test_audit_matches_record_by_record_comparison(spark, tmp_path):
    rng = random.Random(1)
    original = {}
    corrupted = {}
    for name in map(str, range(30)):
        original[name] = [
            make_warc_record(rng.randbytes(rng.choice([90, 700, 2000])))
            for _ in range(200)
        ]
        corrupted[name] = records = original[name].copy()
        for _ in range(rng.randrange(6)):
            i = rng.randrange(len(records) - 1)
            new_record = make_warc_record(rng.randbytes(90))
            mutations = [
                [records[i]],
                [new_record, *records[i : i + 2]],
                [records[i + 1], records[i]],
            ]
            records[i : i + 2] = rng.choice(
                [*mutations, [records[i], flip_bit(records[i + 1], 60)]]
            )
    x, y = (
        {name: b"".join(records) for name, records in files.items()}
        for files in (original, corrupted)
    )
    report_df = audit_archives(spark, write_replicas(tmp_path, x=x, y=y)).filter(
        "NOT intact"
    )
    expected = [
        ("y", archive, *row)
        for archive in original
        for row in reference_compare_records(original[archive], corrupted[archive])
    ]
    columns = "replica", "archive", "problem", "offset", "expected_offset", "n_records"
    assert_rows_equal(report_df.select(*columns), expected)


def test_handles_duplicate_rows_nulls_and_empty_input(spark):
    ranges_df = hash_archive_ranges(spark, a=INTACT_ARCHIVE, empty=b"", null=None)
    nulls_df = create_small_df(spark, [(None,) * 7], warc.RANGE_SCHEMA)
    replicas = {
        "x": ranges_df,
        "y": with_clashing_columns(ranges_df.union(ranges_df).union(nulls_df)),
    }
    report_df = fixity.audit_replicas(replicas).select("replica", "archive", "intact")
    assert_rows_equal(
        report_df,
        [(replica, name, True) for replica in "xy" for name in ("a", "empty")],
    )
    assert (
        rows_of(
            fixity.audit_replicas(
                {"x": hash_archive_ranges(spark), "y": hash_archive_ranges(spark)}
            )
        )
        == []
    )
