"""Parse release years and individual genres from catalogue entries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    trim,
    year,
)

# Four digits in parentheses at the very end of a title. Uses `\z` because Java's `$` also matches
# before a trailing newline.
_RELEASE_YEAR = r"\(([0-9]{4})\) *\z"


def release_year(title: Column | str = "title") -> Column:
    """Extract the trailing year from a title such as `Name (1987)`, or null if there is none."""
    return regexp_extract(title, _RELEASE_YEAR, 1).try_cast("int")


def strip_release_year(title: Column | str = "title") -> Column:
    """Remove the release year from the title and trim surrounding spaces."""
    return trim(regexp_replace(title, _RELEASE_YEAR, ""))


def movie_age() -> Column:
    """Return calendar years from `release_year` to `rated_at`; negative if rated before release."""
    return year("rated_at") - col("release_year")


def split_genres(genres: Column | str = "genres") -> Column:
    """Split a genres string on `|` into distinct, trimmed values, treating null as empty."""
    return array_distinct(split(trim(coalesce(genres, lit(""))), r" *\| *"))


def label_array(labels: Sequence[str]) -> Column:
    """Return the labels as an array literal."""
    return lit(list(labels)).cast("array<string>")


def genre_labels(
    allowed_labels: Sequence[str], genres: Column | str = "genres"
) -> Column:
    """Return the genres that match an allowed label (case-sensitive)."""
    return array_intersect(split_genres(genres), label_array(allowed_labels))
