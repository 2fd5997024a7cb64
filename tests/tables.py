"""Helpers for building small input tables. All ids, titles and invalid records are synthetic."""

from __future__ import annotations

import io
import random
import zipfile
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from halfstar.sources.dataset import SCHEMAS

_ARROW_TYPES = {
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

NEW_YEAR = datetime(2025, 1, 1)
LARGE_ID = 2**40


def append_parquet_file(
    folder: Path | str, table_name: str, rows: Sequence[tuple]
) -> None:
    """Atomically append the rows to a table as a single Parquet file."""
    fields = [field.split() for field in SCHEMAS[table_name].split(",")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    pq.write_table(arrow_table, table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def write_tables(folder: Path | str, **tables: Sequence[tuple]) -> str:
    """Write all input tables, leaving unspecified ones empty."""
    for table_name in SCHEMAS:
        append_parquet_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def read_rows(folder: Path | str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
    ]


def make_zip(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


EDGE_CASE_LABELS = ["Drama", "Comedy", "Dark-Comedy", "Thriller", "Romance", "Void"]

EDGE_CASE_MOVIES = [
    (1, "Alpha (1995)", "Comedy|Romance"),
    (2, "Beta (1999)", "Drama"),
    (3, "Beta (1999)", "Drama"),
    (4, "Gamma: Two (2021)  ", "Thriller|Drama"),
    (5, "Delta, The (2004-2006)", "Dark-Comedy"),
    (6, None, None),
    (7, '"Quoted" (2001)\n', ""),
    (8, "Café (2010)", " Drama | Drama ||comedy|Western"),
    (9, "Café (2010)", "Drama|Thriller"),
    (10, "\U0001f3ac (１９９９)", "(unclassified)"),
    (11, "Ａ (1980) (1981)", "Romance|Comedy"),
    (12, "Never rated (2000)", "Drama"),
    (-3, "(2019)", "Comedy"),
    (LARGE_ID, " \tPadded (1960)", "Comedy"),
    *(
        (20 + i, f"More {i % 9} ({1990 + i})", ("Drama", "Comedy", None)[i % 3])
        for i in range(45)
    ),
]

EDGE_CASE_RATING_LINES = [
    "1::2::3.5::1700000000",
    "1::2::3.5::1700000000",
    " 007 :: 2 :: 05.000 :: 0 \r",
    "999999999999999999::2::0::9999999999",
    "1::2::3.25::5\r\r",
    "",
    "   \r",
    "user::movie::rating::time",
    "1::2::3",
    "1::2::3::4::",
    "1:::2::3::4",
    "1234567890123456789::2::3::4",
    "１::2::3::4",
    "\t1::2::3::4",
    '"1"::2::3::4',
    "1::-2::3::4",
    "1::2::-1::4",
    "1::2::NaN::4",
    "1::2::3.::4",
    "1::2::1e0::4",
    "1::2::5.5::4",
    "1::2::10::4",
    "1::2::3::1700000000000",
    "1,2,3,4",
]

EDGE_CASE_MOVIE_LINES = [
    "1::Alpha (1995)::Comedy|Romance\r",
    "2::Beta (1999)::Comedy",
    "2::Beta, again (1999)::Thriller|Drama",
    " 3 ::Short",
    "4::a::b::c",
    "5::a:::b",
    "6",
    "9::Café (2010)::Drama",
    "777::Listed at last (2020)::Drama",
    "x::Bad id::Drama",
    "::No id::Drama",
    "",
]


def _generate_edge_case_ratings(
    rng: random.Random, count: int, num_users: int
) -> list[tuple]:
    movie_ids = [movie[0] for movie in EDGE_CASE_MOVIES if movie[0] != 12] + [777, 778]
    rows = []
    for _ in range(count):
        user = rng.choice(
            [1, LARGE_ID, -5, None, *(rng.randrange(num_users) for _ in range(12))]
        )
        movie = rng.choice([2, 2, 2, None, *rng.choices(movie_ids, k=16)])
        valid_rating = (
            min(10, max(0, round(rng.gauss(6 + (movie or 0) % 3 - (user or 0) % 2, 2))))
            / 2
        )
        rating = rng.choice(
            [None, float("nan"), -1.0, 10.0, 3.25, *[valid_rating] * 40]
        )
        rated_at = datetime(2018, 1, 1) + timedelta(hours=rng.randrange(5 * 365 * 24))
        rows.append((user, movie, rating, rng.choice([None, *[rated_at] * 15])))
    tied_timestamp = datetime(2020, 2, 29, 12)
    repeat_ratings = [
        (1, 3, 2.0, tied_timestamp + timedelta(days=days)) for days in (0, 1, 31, 396)
    ]
    return [
        *rows,
        *rng.choices(rows, k=count // 10),
        *repeat_ratings,
        (1, 3, 4.5, tied_timestamp),
    ]


def _generate_edge_case_events(rng: random.Random) -> list[tuple]:
    events = []
    for user, movie, rating, rated_at in _generate_edge_case_ratings(rng, 220, 12):
        event_time = NEW_YEAR + timedelta(
            days=rng.randrange(3) * 4, minutes=15 * rng.randrange(14)
        )
        delay = rng.choice(
            [timedelta(days=7), timedelta(days=7, seconds=1), *[timedelta(0)] * 8]
        )
        event_type = rng.choice(["retract", "rate", "rate", "rate", "rate", "rate"])
        event_rating = None if event_type == "retract" else rating
        events.append(
            (
                len(events),
                event_type,
                user,
                movie,
                event_rating,
                rated_at and event_time,
                event_time + delay,
            )
        )
    events.append((len(events), "unheard of", 1, 2, 3.0, NEW_YEAR, NEW_YEAR))
    events.append(
        (len(events), "retract", 1, 3, 4.0, NEW_YEAR + timedelta(days=99), NEW_YEAR)
    )
    events += rng.choices(events, k=30)
    rng.shuffle(events)
    return events


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate tables with nulls, NaN, duplicates, ties, orphan and unseen ids, and boundary times."""
    rng = random.Random(7)
    feed = _generate_edge_case_events(rng)
    lead_times = [
        timedelta(0),
        timedelta(days=7),
        timedelta(days=7, seconds=1),
        timedelta(seconds=-1),
    ]
    requests = [
        (index // 9, user, movie, (event_time or NEW_YEAR) - rng.choice(lead_times))
        for index, (_, _, user, movie, _, event_time, _) in enumerate(feed[:150])
    ]
    pre_epoch_rating = (1, 1, 5.0, datetime(1969, 12, 31, 23, 59, 59))
    return {
        "ratings": [
            *_generate_edge_case_ratings(rng, 700, 40),
            pre_epoch_rating,
            (900, 901, 0.0, NEW_YEAR),
        ],
        "tuning_ratings": [
            *_generate_edge_case_ratings(rng, 120, 50),
            (1, 902, 4.0, None),
        ],
        "validation_ratings": [
            *_generate_edge_case_ratings(rng, 200, 60),
            (1, 903, 4.0, None),
        ],
        "movies": EDGE_CASE_MOVIES,
        "genre_labels": list(zip(EDGE_CASE_LABELS)),
        "rating_lines": [
            (i, f"r{i % 3}.dat", line) for i, line in enumerate(EDGE_CASE_RATING_LINES)
        ],
        "movie_lines": [
            (i, "m.dat", line) for i, line in enumerate(EDGE_CASE_MOVIE_LINES)
        ],
        "rating_feed": feed,
        "score_requests": requests + requests[:20],
    }
