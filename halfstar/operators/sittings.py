"""Sessionization of each user's ratings by inactivity gap.

Sessions can be merged with additional ratings or sessions in any order, with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    expr,
    lit,
    make_dt_interval,
    unix_date,
    when,
)

from halfstar.operators.joins import lookup_join

MAX_SESSION_GAP_MINUTES = 30

SESSION_SCHEMA = """user_id long, started_at timestamp_ntz, ended_at timestamp_ntz, n long,
    rating_sum double, min_rating double, max_rating double"""


def to_single_rating_sessions(ratings: DataFrame) -> DataFrame:
    """Convert each timestamped rating into its own session."""
    rating = col("rating")
    rated_at = col("rated_at")
    return ratings.select(
        "user_id",
        rated_at.alias("started_at"),
        rated_at.alias("ended_at"),
        lit(1).cast("long").alias("n"),
        *(rating.alias(name) for name in ("rating_sum", "min_rating", "max_rating")),
    )


def find_extendable_sessions(sessions: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the stored sessions that new ratings could extend.

    `sessions` must have a `day` column holding the end date. The filter on it is pushed down to
    the scan, so files of earlier sessions are skipped.
    """
    max_gap = make_dt_interval(mins=lit(MAX_SESSION_GAP_MINUTES))
    earliest = F.min("rated_at") - max_gap
    latest = F.max("rated_at") + max_gap
    first_day = ratings.agg(unix_date(earliest.cast("date"))).first()[0]
    recent_sessions = sessions.filter(col("day") >= date_from_unix_date(lit(first_day)))
    user_bounds = ratings.groupBy("user_id").agg(
        earliest.alias("earliest"), latest.alias("latest")
    )
    candidates = lookup_join(recent_sessions, ["user_id"], user_bounds, how="inner")
    return candidates.filter("ended_at >= earliest AND started_at <= latest").select(
        *sessions.columns
    )


def _aggregate_sessions(groups: GroupedData) -> DataFrame:
    return groups.agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n").alias("n"),
        F.sum("rating_sum").alias("rating_sum"),
        F.min("min_rating").alias("min_rating"),
        F.max("max_rating").alias("max_rating"),
    )


def merge_sessions(
    sessions: DataFrame, max_gap_minutes: int = MAX_SESSION_GAP_MINUTES
) -> DataFrame:
    """Merge each user's sessions that overlap or are at most `max_gap_minutes` apart.

    Sessions starting in the same time bucket of that length always merge, so they are
    pre-aggregated. Even for a hot user, the window then sees only one row per active bucket.
    """
    epoch = expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    max_gap = make_dt_interval(mins=lit(max_gap_minutes))
    time_bucket = call_function("div", col("started_at") - epoch, max_gap)
    bucketed = _aggregate_sessions(
        sessions.groupBy("user_id", time_bucket.alias("slot"))
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = col("started_at") <= previous_end + max_gap
    with_start_flags = bucketed.withColumn(
        "opens", when(is_continuation, 0).otherwise(1)
    )
    with_session_ids = with_start_flags.withColumn(
        "sitting", F.sum("opens").over(user_window)
    )
    return _aggregate_sessions(with_session_ids.groupBy("user_id", "sitting")).drop(
        "sitting"
    )
