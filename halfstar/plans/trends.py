"""Jobs that compute rating trends over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from halfstar.functions.catalogue import genre_labels, movie_age, release_year
from halfstar.functions.ratings import is_multiple_of
from halfstar.operators.joins import lookup_join
from halfstar.operators.smoothing import smooth_loess
from halfstar.sources.dataset import Dataset


def rating_trend_by_month(
    spark: SparkSession, data_dir: str, trailing: int = 12
) -> DataFrame:
    """Compute monthly rating volume, new users, mean rating and share of whole-star ratings.

    `trailing_mean` covers all ratings of the last `trailing` calendar months.
    """
    dated_ratings = Dataset(spark, data_dir).valid().filter(isnotnull("rated_at"))
    month = trunc(col("rated_at").cast("date"), "month").alias("month")
    user_months = dated_ratings.groupBy("user_id", month).agg(
        count("*").alias("n"),
        F.sum("rating").alias("total"),
        count_if(is_multiple_of(1.0)).alias("whole"),
    )
    user_months = user_months.withColumn(
        "first", F.min("month").over(Window.partitionBy("user_id"))
    )
    monthly_totals = user_months.groupBy("month").agg(
        *(F.sum(name).alias(name) for name in ("n", "total", "whole")),
        count("*").alias("n_users"),
        count_if(col("month") == col("first")).alias("n_new_users"),
    )
    # Replicate each month's totals into every trailing window that includes that month.
    exploded = monthly_totals.withColumn(
        "ahead", explode(sequence(lit(0), lit(trailing - 1)))
    )
    trend = exploded.groupBy(
        add_months("month", col("ahead")).alias("month_start")
    ).agg(
        F.max(when(col("ahead") == 0, struct(*monthly_totals.columns))).alias("own"),
        (F.sum("total") / F.sum("n")).alias("trailing_mean"),
    )
    month_stats = col("own")
    return trend.filter(month_stats.isNotNull()).select(
        "month_start",
        "own.n",
        "own.n_users",
        "own.n_new_users",
        (month_stats.total / month_stats.n).alias("mean_rating"),
        (month_stats.whole / month_stats.n).alias("whole_share"),
        "trailing_mean",
    )


def rating_trend_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating by genre and years since release, with LOESS smoothing."""
    data = Dataset(spark, data_dir)
    movies = data.table("movies").select(
        "movie_id",
        release_year().alias("release_year"),
        genre_labels(data.labels()).alias("labels"),
    )
    ratings_with_age = lookup_join(data.valid(), ["movie_id"], movies).withColumn(
        "age", movie_age()
    )
    genre_ratings = ratings_with_age.filter(col("age") >= 0).withColumn(
        "genre", explode("labels")
    )
    curves = genre_ratings.groupBy("genre", "age").agg(
        count("*").alias("n"), avg("rating").alias("mean_rating")
    )
    return smooth_loess(curves, "age", "mean_rating", by=["genre"])
