"""Fuzz tests: randomly corrupted synthetic lines and archives must never crash a job."""

import random
import re
import zipfile
from decimal import Decimal

from halfstar.session import create_small_df
from halfstar.sources import archives, delimited
from tests.compare import assert_rows_equal, rows_of
from tests.tables import make_zip

NOISE = [*"0159.: \r\t-+e\x00\x85 ٣\U0001f3ac", "::", "", "0" * 9]


def generate_garbled_lines(count: int) -> list[str]:
    rng, lines = random.Random(0), []
    for _ in range(count):
        tokens = list(
            rng.choice(["12::34::4.5::1600000000", "1::2::5::0", "7::Title::A|B", " "])
        )
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(tokens) + 1)
            tokens[index : index + rng.randrange(2)] = [rng.choice(NOISE)]
        lines.append("".join(tokens))
    return lines


def is_digits(field: str, max_digits: int) -> bool:
    return re.fullmatch(f"[0-9]{{1,{max_digits}}}", field.strip(" ")) is not None


def get_rejection_reason(line: str) -> str | None:
    fields = [field.strip(" ") for field in line.removesuffix("\r").split("::")]
    if fields == [""]:
        return "blank"
    if len(fields) != 4:
        return "field_count"
    is_number = re.fullmatch(r"[0-9]+(\.[0-9]+)?", fields[2])
    checks = {
        "user_id": is_digits(fields[0], 18),
        "movie_id": is_digits(fields[1], 18),
        "rating": is_number,
        "rating_range": is_number and Decimal(fields[2]) <= 5,
        "timestamp": is_digits(fields[3], 10),
    }
    return next((reason for reason, passed in checks.items() if not passed), None)


def test_every_rating_line_is_parsed_or_rejected_with_first_failed_check(spark):
    lines = generate_garbled_lines(20_000)
    lines_df = create_small_df(spark, zip(lines), "line string")
    assert_rows_equal(
        delimited.get_rejected_lines(lines_df),
        [(x, get_rejection_reason(x)) for x in lines if get_rejection_reason(x)],
    )
    valid_rows = [line.split("::") for line in lines if not get_rejection_reason(line)]
    expected = [
        (int(user), int(movie), float(rating)) for user, movie, rating, _ in valid_rows
    ]
    assert_rows_equal(delimited.parse_ratings(lines_df).drop("rated_at"), expected)


def test_every_catalogue_line_parses_to_three_columns(spark):
    lines = generate_garbled_lines(20_000)
    expected = []
    for line in lines:
        movie, title, genres, *_ = *line.removesuffix("\r").split("::", 2), "", ""
        expected.append((int(movie) if is_digits(movie, 18) else None, title, genres))
    assert_rows_equal(
        delimited.parse_movies(create_small_df(spark, zip(lines), "line string")),
        expected,
    )


def test_corrupt_archive_line_counts_are_correct_or_null(spark):
    rng, corrupt_archives = random.Random(0), []
    members = {
        archives.DEFAULT_MEMBERS.ratings: b"1::2::3::4\n" * 9,
        archives.DEFAULT_MEMBERS.movies: b"2::A::B",
    }
    for compression in (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    ):
        intact_archive = make_zip(members, compression)
        for _ in range(3000):
            content = bytearray(intact_archive)
            for _ in range(rng.randrange(1, 4)):
                content[rng.randrange(len(content))] = rng.choice(
                    [0, 255, rng.randrange(256)]
                )
            corrupt_archives.append((len(corrupt_archives), bytes(content)))
    result_df = archives.inspect_archives(
        create_small_df(spark, corrupt_archives, "id long, content binary")
    )
    assert set(rows_of(result_df.drop("id"))) == {
        ("ok", 9, 1),
        ("no_movies", 9, None),
        ("no_ratings", None, 1),
        ("no_ratings", None, None),
        ("unreadable", None, None),
    }
