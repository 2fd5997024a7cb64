"""Streaming jobs that track user activity: current ratings, sessions and weekly top titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_sub,
    desc,
    explode,
    isnotnull,
    isnull,
    max_by,
    sequence,
)

from halfstar.functions.ratings import event_error, is_late, is_new_rating
from halfstar.operators.joins import lookup_join, stack
from halfstar.operators.ordering import top_per_group
from halfstar.operators.sittings import (
    SESSION_SCHEMA,
    merge_sessions,
    to_single_rating_sessions,
    find_extendable_sessions,
)
from halfstar.operators.skew import HotKeys
from halfstar.operators.standings import PAIR, event_entries, standings
from halfstar.sources.dataset import Dataset
from halfstar.sources.scratch import materialize, release
from halfstar.sources.store import DELETED, Store
from halfstar.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    deduplicate_events,
    for_each_batch,
    for_each_event_batch,
)


def _read_on_time_ratings(dataset: Dataset, options: StreamOptions) -> DataFrame:
    feed = dataset.stream("rating_feed", options.files_per_batch)
    return feed.filter(is_new_rating() & ~is_late())


def stream_current_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Track the current rating for each user-movie pair, applying updates and retractions.

    Each batch upserts the affected pairs into `standing_ratings`. Late events are accepted, but an
    older event never overwrites a newer one.
    """
    store = Store(spark, output_dir)
    feed = Dataset(spark, data_dir).stream("rating_feed", options.files_per_batch)
    feed = feed.filter(event_error().isNull())
    latest_df = standings(event_entries(deduplicate_events(feed, options)))
    table = store.table("standing_ratings", latest_df.schema)

    def upsert_ratings(updates_df: DataFrame, tag: str) -> None:
        table.upsert(updates_df, PAIR, tag)

    for_each_batch(
        latest_df, upsert_ratings, store, "current_ratings", options, "update", feed
    )
    return table.read().select(
        *PAIR, "event_id", "rated_at", "rating", "retracted", "n_events"
    )


def stream_rating_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Sessionize each user's live ratings, splitting on inactivity gaps of over 30 minutes.

    Maintains the `sittings` table, including open sessions, sorted by end date (`day`). Each batch
    is merged only with the sessions its ratings could extend. An event that bridges a gap merges
    two sessions, and the later session's row is deleted.
    """
    store = Store(spark, output_dir)
    keys = ["day", "user_id", "started_at"]
    table = store.table("sittings", f"day date, {SESSION_SCHEMA}")

    def upsert_sessions(events_df: DataFrame, tag: str) -> None:
        stored_df = materialize(find_extendable_sessions(table.read(), events_df))
        merged_df = merge_sessions(
            stored_df.drop("day").unionByName(to_single_rating_sessions(events_df))
        )
        merged_df = merged_df.withColumn("day", col("ended_at").cast("date"))
        # Sessions never lose ratings, so one with the same start time and count is unchanged.
        joined_df = merged_df.join(
            stored_df.select(*keys, col("n").alias("n_stored")), keys, "full"
        )
        changed_df = joined_df.filter(~col("n").eqNullSafe(col("n_stored"))).drop(
            "n_stored"
        )
        upserts_df = changed_df.withColumn(DELETED, isnull("n"))
        table.upsert(upserts_df.sortWithinPartitions("day"), keys, tag)
        release(stored_df)

    feed = _read_on_time_ratings(Dataset(spark, data_dir), options)
    for_each_event_batch(feed, upsert_sessions, store, "rating_sessions", options)
    mean = (col("rating_sum") / col("n")).alias("mean_rating")
    return table.read().select(
        *keys[1:], "ended_at", "n", mean, "min_rating", "max_rating"
    )


def stream_top_titles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    k: int = 6,
) -> DataFrame:
    """Track the `k` most-rated titles in each seven-day sliding window.

    Maintains `weekly_top_titles`, with the counts held in streaming state. Counts only increase, so
    a window's ranking is recomputed from its previous top `k` and the titles updated in the batch.
    `k` must stay the same across restarts.
    """
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    table = store.table(
        "weekly_top_titles",
        "week_start date, place int, title string, n long, mean_rating double",
    )

    def update_top_titles(updates_df: DataFrame, tag: str) -> None:
        if table.has(tag):
            return
        latest_stats = F.max("n").alias("n"), max_by("mean_rating", "n").alias(
            "mean_rating"
        )
        candidates_df = (
            stack(table.read(), updates_df)
            .groupBy("week_start", "title")
            .agg(*latest_stats)
        )
        top_df = top_per_group(candidates_df, ["week_start"], [desc("n"), "title"], k)
        table.write(top_df.select(*table.schema.names), tag)

    hot_keys = HotKeys(dataset.table("rating_feed"), ["movie_id"])
    titles_df = dataset.titles().filter(isnotnull("title"))
    feed = _read_on_time_ratings(dataset, options)
    enriched_df = lookup_join(
        deduplicate_events(feed, options),
        ["movie_id"],
        titles_df,
        how="inner",
        hot=hot_keys,
    )
    day = col("rated_at").cast("date")
    weekly_df = enriched_df.withColumn(
        "week_start", explode(sequence(date_sub(day, 6), day))
    )
    counts_df = weekly_df.groupBy("week_start", "title").agg(
        count("*").alias("n"), avg("rating").alias("mean_rating")
    )
    for_each_batch(
        counts_df, update_top_titles, store, "top_titles", options, "update", feed
    )
    return table.read()
