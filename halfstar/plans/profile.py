"""Jobs that profile ratings, users and movies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    format_string,
    lit,
    stddev_samp,
    when,
)

from halfstar.functions.catalogue import genre_labels
from halfstar.functions.metrics import null_to_zero
from halfstar.functions.ratings import is_multiple_of
from halfstar.operators import profile
from halfstar.operators.joins import lookup_join, combine_summaries, stack
from halfstar.operators.ordering import add_row_number
from halfstar.operators.profile import count_by_key
from halfstar.operators.quantiles import exact_quantiles
from halfstar.operators.skew import HotKeys, repartition_for_aggregation
from halfstar.sources.dataset import Dataset

# Rating values, genres and top-N size used in the standard profile.
PROFILED_RATINGS = (0, 3)
PROFILED_GENRES = ("Drama", "Comedy", "Thriller", "Romance")
TOP_N = 6


def _count_by_movie(data: Dataset) -> DataFrame:
    """Count all rows per movie id, aggregating before the catalogue join to avoid hot-key skew."""
    counts = count_by_key(data.table("ratings"), "movie_id")
    return counts.join(data.table("movies"), "movie_id", "left")


def _count_by_rating(data: Dataset) -> DataFrame:
    return count_by_key(data.table("ratings"), "rating")


def count_given_ratings(
    spark: SparkSession, data_dir: str, values: Sequence[float] = PROFILED_RATINGS
) -> DataFrame:
    """Count the rows for each of the given rating values."""
    conditions = {f"{value:g}": col("rating") == value for value in values}
    return profile.count_matching(
        _count_by_rating(Dataset(spark, data_dir)), conditions
    )


def count_genre_mentions(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = PROFILED_GENRES
) -> DataFrame:
    """Count the ratings whose movie's genres match each regular expression; the counts overlap."""
    conditions = {pattern: col("genres").rlike(pattern) for pattern in patterns}
    return profile.count_matching(_count_by_movie(Dataset(spark, data_dir)), conditions)


def top_titles(spark: SparkSession, data_dir: str, k: int = TOP_N) -> DataFrame:
    """List the most rated titles; movies with the same title are counted together."""
    return profile.top_values(_count_by_movie(Dataset(spark, data_dir)), "title", k)


def top_ratings(spark: SparkSession, data_dir: str, k: int = TOP_N) -> DataFrame:
    """List the most frequent rating values."""
    return profile.top_values(_count_by_rating(Dataset(spark, data_dir)), "rating", k)


def count_whole_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings that are whole stars and those that are not."""
    counts = _count_by_rating(Dataset(spark, data_dir))
    return counts.groupBy(is_multiple_of(1.0).alias("whole")).agg(F.sum("n").alias("n"))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns, movies and users of the ratings joined with the catalogue."""
    data = Dataset(spark, data_dir)
    ratings = data.table("ratings")
    n_cols = lit(len({*ratings.columns, *data.table("movies").columns})).cast("long")
    return combine_summaries(
        count_by_key(ratings, "movie_id").agg(
            null_to_zero(F.sum("n")).alias("rows"),
            n_cols.alias("columns"),
            count("*").alias("movies"),
        ),
        ratings.select("user_id").distinct().agg(count("*").alias("users")),
    )


def profile_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard profile metrics on the raw ratings, including invalid rows."""

    def tag_metric(measure: str, df: DataFrame, label: Column) -> DataFrame:
        return df.withColumns({"measure": lit(measure), "label": label})

    shape = table_shape(spark, data_dir).unpivot([], None, "measure", "n")
    rating_label = when(
        col("rating").isNotNull(), format_string("%.2f", bround("rating", 2))
    )
    metrics = stack(
        shape.withColumn("label", lit("")),
        tag_metric("rating_equals", count_given_ratings(spark, data_dir), col("label")),
        tag_metric("genre", count_genre_mentions(spark, data_dir), col("label")),
        tag_metric("top_title", top_titles(spark, data_dir), col("title")),
        tag_metric("top_rating", top_ratings(spark, data_dir), rating_label),
        tag_metric(
            "whole", count_whole_stars(spark, data_dir), col("whole").cast("string")
        ),
    )
    return metrics.select("measure", "label", null_to_zero("place").alias("place"), "n")


def explore_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the rating matrix: size, sparsity, mean, activity, most and least rated movie."""
    data = Dataset(spark, data_dir)
    return profile.summarize(data.valid(), data.table("movies"))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by ascending rating count, with their mean rating and active period."""
    ratings = Dataset(spark, data_dir).valid()
    user_stats = ratings.groupBy("user_id").agg(
        count("*").alias("n"),
        count_distinct("movie_id").alias("n_movies"),
        avg("rating").alias("mean_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    return add_row_number(user_stats, ["n", "user_id"])


def movie_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rated movies by ascending rating count, with user count, mean, median and stddev."""
    data = Dataset(spark, data_dir)
    ratings = data.valid()
    movie_stats = ratings.groupBy("movie_id").agg(
        count("*").alias("n"),
        count_distinct("user_id").alias("n_users"),
        avg("rating").alias("mean_rating"),
        stddev_samp("rating").alias("sd_rating"),
    )
    medians = exact_quantiles(ratings, "rating", [0.5], by=["movie_id"])
    median = col("quantiles")[0].alias("median_rating")
    return (
        add_row_number(movie_stats, ["n", "movie_id"])
        .join(medians, "movie_id")
        .join(data.titles(), "movie_id", "left")
        .select(
            "movie_id",
            "title",
            "n",
            "n_users",
            "mean_rating",
            median,
            "sd_rating",
            "place",
        )
    )


def activity_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the long tail: the share of ratings in each activity decile of users and movies."""
    ratings = Dataset(spark, data_dir).valid()
    aggs = count("*").alias("n"), F.sum("rating").alias("total")
    totals = profile.union_entities(
        *(ratings.groupBy(key).agg(*aggs) for key in ("user_id", "movie_id"))
    )
    ranked = add_row_number(
        totals, [desc("n"), "entity_id"], by=["entity"], total="ids"
    )
    decile = expr("CAST(10 * (place - 1) DIV ids + 1 AS INT)").alias("decile")
    deciles = ranked.groupBy("entity", decile).agg(
        count("*").alias("n_ids"),
        F.min("n").alias("min_n"),
        F.max("n").alias("max_n"),
        F.sum("n").alias("n_ratings"),
        F.sum("total").alias("total"),
    )
    n = col("n_ratings")
    window = Window.partitionBy("entity")
    metric_cols = {
        "rating_share": n / F.sum(n).over(window),
        "cumulative_share": F.sum(n).over(window.orderBy("decile"))
        / F.sum(n).over(window),
        "mean_rating": col("total") / n,
    }
    return deciles.withColumns(metric_cols).drop("total")


def genre_cell_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sample sizes for user-genre effects, including cells with only one rating."""
    data = Dataset(spark, data_dir)
    ratings = lookup_join(data.valid(), ["movie_id"], data.genres())
    n_rows = data.table("ratings").count()
    hot_keys = HotKeys(data.valid(), ["user_id"])
    cells = count_by_key(
        repartition_for_aggregation(ratings, n_rows, hot_keys), "user_id", "genres"
    )
    return cells.agg(
        count("*").alias("n_cells"),
        count_if(col("n") == 1).alias("n_singletons"),
        null_to_zero(F.max("n")).alias("largest_cell"),
        null_to_zero(F.sum("n")).alias("n_ratings"),
    )


def genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie counts, user counts and rating statistics for each individual genre.

    A rating counts once under each label of its movie. Labels with no movies are included.
    """
    data = Dataset(spark, data_dir)
    labelled = data.genres().withColumn("labels", genre_labels(data.labels()))
    genre = explode("labels")
    movie_genres = labelled.withColumn("genre", genre)
    ratings = lookup_join(data.valid(), ["movie_id"], labelled.drop("genres"))
    hot_keys = HotKeys(data.valid(), ["user_id"])
    ratings = repartition_for_aggregation(
        ratings, data.table("ratings").count(), hot_keys
    ).withColumn("genre", genre)
    metrics = combine_summaries(
        data.table("genre_labels"),
        movie_genres.groupBy("genre").agg(
            count("*").alias("n_movies"),
            count_distinct("genres").alias("n_combinations"),
        ),
        ratings.groupBy("genre").agg(
            count("*").alias("n_ratings"),
            count_distinct("user_id").alias("n_users"),
            avg("rating").alias("mean_rating"),
            stddev_samp("rating").alias("sd_rating"),
        ),
        keys=["genre"],
    )
    return metrics.fillna(0, ["n_movies", "n_combinations", "n_ratings", "n_users"])
