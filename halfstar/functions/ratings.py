"""Validation rules for ratings and live feed events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import ceil, col, greatest, lit, make_dt_interval, pmod, when

MIN_RATING = 0.0
MAX_RATING = 5.0
RATING_STEP = 0.5

# An event is late if it is received more than this many days after its event time.
LATE_AFTER_DAYS = 7


def is_rating_in_range() -> Column:
    """Check whether `rating` is in range. Null and NaN ratings yield false rather than null."""
    rating = col("rating")
    return rating.isNotNull() & rating.between(MIN_RATING, MAX_RATING)


def has_ids() -> Column:
    """Check whether `user_id` and `movie_id` are both non-null."""
    return col("user_id").isNotNull() & col("movie_id").isNotNull()


def is_valid() -> Column:
    """Check whether the row is valid for training or evaluation."""
    return has_ids() & is_rating_in_range()


def is_multiple_of(step: float) -> Column:
    """Check whether `rating` is a multiple of `step`; a step of 1 tests for whole stars."""
    return pmod(col("rating"), lit(step)) == 0


def star_class() -> Column:
    """Round `rating` up to whole stars, from 1 to 5."""
    return greatest(ceil("rating"), lit(1)).cast("int")


def is_retraction() -> Column:
    """Check whether the event retracts a rating."""
    return col("event_kind") == "retract"


def is_new_rating() -> Column:
    """Check whether the event submits a valid rating."""
    return (col("event_kind") == "rate") & is_valid()


def event_error() -> Column:
    """Return the event's first validation error, or null for a valid rating or retraction."""
    return (
        when(~col("event_kind").isin("rate", "retract"), "event_kind")
        .when(col("user_id").isNull(), "user_id")
        .when(col("movie_id").isNull(), "movie_id")
        .when(~is_retraction() & ~is_rating_in_range(), "rating")
    )


def is_late() -> Column:
    """Check whether the event arrived late. Return null if `rated_at` is null.

    The check uses only the event's own two timestamps, so unlike a watermark it does not depend
    on event order or batch boundaries.
    """
    return col("received_at") > col("rated_at") + make_dt_interval(lit(LATE_AFTER_DAYS))
