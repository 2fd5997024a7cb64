"""Streaming jobs that update the model and monitor its accuracy on live ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, sqrt, try_divide, when

from halfstar.functions.metrics import shrunk_mean
from halfstar.functions.ratings import event_error, is_late, is_new_rating
from halfstar.operators.joins import stack
from halfstar.operators.model import MOVIE, is_warm
from halfstar.plans.fits import load_or_extend_model
from halfstar.sources.dataset import Dataset
from halfstar.sources.scratch import materialize_with, release
from halfstar.sources.store import Store, Table
from halfstar.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    for_each_event_batch,
)

_EFFECTS_SCHEMA = (
    "movie_id long, n long, n_feed long, total double, mu double, b_movie double"
)
_SCORED_SCHEMA = """event_id long, user_id long, movie_id long, rating double, prediction double,
    cold boolean"""
_DAILY_ERRORS_SCHEMA = """rating_date date, n long, n_late long, errors double, squares double, rmse double,
    mean_error double"""


def _sum_by_key(df: DataFrame, key: str, *value_cols: str) -> DataFrame:
    return df.groupBy(key).agg(*(F.sum(name).alias(name) for name in value_cols))


def _to_movie_increments(ratings_df: DataFrame, from_feed: bool) -> DataFrame:
    count_cols = lit(1).alias("n"), lit(int(from_feed)).alias("n_feed")
    return ratings_df.select("movie_id", *count_cols, col("rating").alias("total"))


def _write_movie_effects(table: Table, increments_df: DataFrame, tag: str) -> None:
    totals_df, global_stats = materialize_with(
        _sum_by_key(increments_df, "movie_id", "n", "n_feed", "total"),
        mu=try_divide(F.sum("total"), F.sum("n")),
    )
    mu = lit(global_stats["mu"]).cast("double")
    b_movie = shrunk_mean(col("total") - col("n") * mu, "n", MOVIE.lam)
    table.write(totals_df.withColumns({"mu": mu, "b_movie": b_movie}), tag)
    release(totals_df)


def stream_movie_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Update the global mean and movie effects to match a fit on `ratings` plus the feed so far.

    Maintains `live_movie_effects`, which also stores each movie's rating count and sum. Every effect
    depends on the global mean, so each batch rewrites the table from its previous version without
    rereading any ratings.
    """
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    table = store.table("live_movie_effects", _EFFECTS_SCHEMA)
    if table.newest() is None:
        _write_movie_effects(
            table, _to_movie_increments(dataset.valid(), from_feed=False), "start"
        )

    def update_effects(events_df: DataFrame, tag: str) -> None:
        if not table.has(tag):
            _write_movie_effects(
                table, stack(table.read(), _to_movie_increments(events_df, True)), tag
            )

    feed = dataset.stream("rating_feed", options.files_per_batch).filter(
        is_new_rating()
    )
    for_each_event_batch(feed, update_effects, store, "movie_effects", options)
    return table.read().drop("total")


def stream_score_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Score incoming ratings with the stored model, recording actual and predicted values.

    Appends to `scored_events`, and quarantines invalid events in `invalid_events` with the reason.
    """
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir, dataset.paths("ratings", "movies"))
    model = load_or_extend_model(dataset, store)
    scored_table = store.table("scored_events", _SCORED_SCHEMA)
    invalid_table = store.table("invalid_events")

    def score_batch(events_df: DataFrame, tag: str) -> None:
        scored_df = model.predict(events_df.filter(is_new_rating()), dataset.genres())
        scored_table.append(
            scored_df.withColumn("cold", ~is_warm()).select(*scored_table.schema.names),
            tag,
        )
        invalid_table.append(
            events_df.withColumn("reason", event_error()).filter(isnotnull("reason")),
            tag,
        )

    feed = dataset.stream("rating_feed", options.files_per_batch)
    for_each_event_batch(feed, score_batch, store, "score_feed", options)
    return scored_table.read()


def stream_daily_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Monitor the stored model's prediction error on live ratings, grouped by rating date.

    Maintains `daily_errors`. Late events are counted there but excluded from the error metrics, and
    are appended to `late_events`.
    """
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir, dataset.paths("ratings", "movies"))
    model = load_or_extend_model(dataset, store)
    daily_table = store.table("daily_errors", _DAILY_ERRORS_SCHEMA)
    late_table = store.table("late_events")

    def update_daily_errors(events_df: DataFrame, tag: str) -> None:
        late_table.append(events_df.filter(is_late()), tag)
        if daily_table.has(tag):
            return
        error = when(~is_late(), col("residual"))
        scored_df = model.residualize(events_df, dataset.genres()).select(
            col("rated_at").cast("date").alias("rating_date"),
            (~is_late()).cast("long").alias("n"),
            is_late().cast("long").alias("n_late"),
            error.alias("errors"),
            (error * error).alias("squares"),
        )
        daily_df = (
            _sum_by_key(stack(daily_table.read(), scored_df), *scored_df.columns)
            .withColumn("rmse", sqrt(try_divide("squares", "n")))
            .withColumn("mean_error", try_divide("errors", "n"))
        )
        daily_table.write(daily_df, tag)

    feed = dataset.stream("rating_feed", options.files_per_batch)
    ratings_df = feed.filter(is_new_rating() & isnotnull("rated_at"))
    for_each_event_batch(ratings_df, update_daily_errors, store, "daily_error", options)
    return daily_table.read().drop("errors", "squares")
