"""Parse and validate the `::`-delimited lines of rating and catalogue files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    get,
    left,
    length,
    lit,
    size,
    split,
    trim,
    when,
)

SEPARATOR = "::"

# Regex patterns for valid fields. Eighteen digits always fit in a 64-bit ID.
_ID = "[0-9]{1,18}"
_DECIMAL = r"[0-9]+(?:\.[0-9]+)?"
_DECIMAL_UP_TO_FIVE = r"0*(?:[0-4](?:\.[0-9]+)?|5(?:\.0+)?)"
_EPOCH_SECONDS = "[0-9]{1,10}"


def _matches_pattern(field: Column, pattern: str) -> Column:
    return field.rlike(rf"\A *{pattern} *\z")


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_fixed(line: Column, n_fields: int) -> list[Column]:
    """Split into exactly `n_fields` fields. Missing ones are empty; extras stay in the last."""
    fields = split(_strip_carriage_return(line), SEPARATOR, n_fields)
    return [coalesce(get(fields, i), lit("")) for i in range(n_fields)]


def parse_id(field: Column) -> Column:
    """Parse an ID made of plain digits, ignoring surrounding spaces. Return null if invalid."""
    return when(_matches_pattern(field, _ID), trim(field).try_cast("long"))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a TIMESTAMP_NTZ in UTC, regardless of the session time zone."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + seconds * expr(
        "INTERVAL 1 SECOND"
    )


def is_rating_line(line: Column) -> Column:
    """Check whether the line is a valid `user::movie::rating::epoch seconds` record."""
    pattern = f" *{SEPARATOR} *".join([_ID, _ID, _DECIMAL_UP_TO_FIVE, _EPOCH_SECONDS])
    return line.rlike(rf"\A *{pattern} *\r?\z")


def rating_line_error(line: Column) -> Column:
    """Return the first validation error for a rating line, or null if it is valid."""
    text = _strip_carriage_return(line)
    fields = split(text, SEPARATOR)
    user, movie, rating = (get(fields, i) for i in range(3))
    return (
        when(is_rating_line(line), lit(None))
        .when(trim(text) == "", "blank")
        .when(size(fields) != 4, "field_count")
        .when(~_matches_pattern(user, _ID), "user_id")
        .when(~_matches_pattern(movie, _ID), "movie_id")
        .when(~_matches_pattern(rating, _DECIMAL), "rating")
        .when(~_matches_pattern(rating, _DECIMAL_UP_TO_FIVE), "rating_range")
        .otherwise("timestamp")
    )
