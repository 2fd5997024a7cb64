"""Stream-stream join of prediction requests with subsequent ratings.

Both sides are stored in tables sorted by week rather than in streaming state. Each batch joins only
against the relevant weeks, regardless of history size. Hot keys are detected and salted per batch.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    isnotnull,
    lit,
    sequence,
    unix_date,
)

from halfstar.functions.hashing import hash_bucket
from halfstar.functions.ratings import has_ids, is_late, is_new_rating
from halfstar.operators.joins import prefilter_by_keys, stack
from halfstar.operators.skew import SPREAD, HotKeys
from halfstar.operators.standings import PAIR
from halfstar.session import run_concurrently
from halfstar.sources.dataset import Dataset
from halfstar.sources.scratch import materialize, release
from halfstar.sources.store import Store, Table
from halfstar.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    for_each_batch,
)

# Attribution window: a rating is a request's outcome if it follows within this many days.
OUTCOME_DAYS = 7

_REQUESTS_SCHEMA = "week long, user_id long, movie_id long, request_id long, requested_at timestamp_ntz"
_EVENTS_SCHEMA = """week long, user_id long, movie_id long, event_id long, rating double,
    rated_at timestamp_ntz"""
_OUTCOMES_SCHEMA = """request_id long, requested_at timestamp_ntz, event_id long, user_id long,
    movie_id long, rating double, rated_at timestamp_ntz"""


def _week_bucket(timestamp_col: str) -> Column:
    """Return the index of the `OUTCOME_DAYS`-day bucket containing the timestamp."""
    return floor(unix_date(col(timestamp_col).cast("date")) / OUTCOME_DAYS)


def match_outcomes(requests_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Join each request to the events in its attribution window. Both inputs need a `week` column.

    Each side has its own salt column to handle skew. Rows of a hot user-movie pair get a single
    salt on the skewed side and are replicated across all salt values on the other side.
    """
    sides = {"request_id": requests_df, "event_id": events_df}
    hot_keys = {id_col: HotKeys(df, PAIR) for id_col, df in sides.items()}

    def add_salts(side_id_col: str) -> DataFrame:
        df = sides[side_id_col]
        for id_col in sides:
            all_salts = explode(sequence(lit(0), col(SPREAD) - 1))
            salt = (
                hash_bucket([id_col], col(SPREAD)).cast("int")
                if id_col == side_id_col
                else all_salts
            )
            df = (
                hot_keys[id_col]
                .mark(df)
                .withColumn(f"{id_col}_salt", salt)
                .drop(SPREAD)
            )
        return df

    week = col("week")
    requested_at = col("requested_at")
    exploded_df = add_salts("request_id").withColumn(
        "week", explode(array(week, week + 1))
    )
    joined_df = exploded_df.join(
        add_salts("event_id"), ["week", *PAIR, *(f"{id_col}_salt" for id_col in sides)]
    )
    return joined_df.filter(
        col("rated_at").between(
            requested_at, requested_at + timedelta(days=OUTCOME_DAYS)
        )
    )


def _get_stored_and_new_rows(
    table: Table, batch: DataFrame, weeks: list[int]
) -> tuple[DataFrame, DataFrame]:
    """Return the stored rows that could join with the batch, and the batch rows not yet stored."""
    stored_df = prefilter_by_keys(
        table.read().filter(col("week").isin(weeks)), batch, PAIR
    )
    incoming_df = batch.select(*table.schema.names).dropna().distinct()
    return stored_df, materialize(
        incoming_df.join(stored_df, incoming_df.columns, "left_anti")
    )


def stream_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Join prediction requests to the ground-truth ratings that follow within a week.

    Appends to `request_outcomes`, and stores the deduplicated inputs in `seen_requests` and
    `seen_events`. Either side may arrive first, with any delay. The streaming query is stateless,
    so it ignores `max_disorder` and drops no out-of-order rows.
    """
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    outcomes_table = store.table("request_outcomes", _OUTCOMES_SCHEMA)
    seen_tables = store.table("seen_requests", _REQUESTS_SCHEMA), store.table(
        "seen_events", _EVENTS_SCHEMA
    )

    def update_outcomes(batch: DataFrame, tag: str) -> None:
        batch_weeks = [row.week for row in batch.select("week").distinct().collect()]
        weeks = sorted({week + offset for week in batch_weeks for offset in (-1, 0, 1)})
        sides = run_concurrently(
            spark,
            [
                partial(_get_stored_and_new_rows, table, batch, weeks)
                for table in seen_tables
            ],
        )
        (stored_requests_df, new_requests_df), (stored_events_df, new_events_df) = sides
        new_request_matches_df = match_outcomes(
            new_requests_df, stack(stored_events_df, new_events_df)
        )
        matches_df = stack(
            new_request_matches_df, match_outcomes(stored_requests_df, new_events_df)
        )
        # Write matches first: once a side is stored, a retried batch no longer sees its rows as new.
        outcomes_table.append(matches_df.select(*outcomes_table.schema.names), tag)
        for table, (_, new_df) in zip(seen_tables, sides):
            table.append(new_df.sortWithinPartitions("week"), tag)
            release(new_df)

    requests_df = dataset.stream("score_requests", options.files_per_batch).filter(
        has_ids()
    )
    feed = dataset.stream("rating_feed", options.files_per_batch).filter(
        is_new_rating() & ~is_late()
    )
    combined_df = stack(
        requests_df.withColumn("week", _week_bucket("requested_at")),
        feed.withColumn("week", _week_bucket("rated_at")),
    )
    for_each_batch(
        combined_df.filter(isnotnull("week")),
        update_outcomes,
        store,
        "request_outcomes",
        options,
    )
    return outcomes_table.read()
