"""Jobs that run data quality checks before modelling."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_remove,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    sort_array,
    try_divide,
    when,
)

from halfstar.functions import catalogue
from halfstar.functions.metrics import rmse
from halfstar.functions.ratings import (
    RATING_STEP,
    has_ids,
    is_multiple_of,
    is_valid,
    is_rating_in_range,
)
from halfstar.operators.joins import lookup_join, combine_summaries
from halfstar.operators.ordering import add_previous_row
from halfstar.operators.skew import HotKeys, repartition_for_aggregation
from halfstar.session import create_small_df
from halfstar.sources.dataset import RATING_COLUMNS, RATING_TABLES, Dataset

_FITTED, *_HOLDOUTS = RATING_TABLES

# Buckets for the time between consecutive ratings of a user-movie pair (exclusive upper bounds).
_GAPS = {
    "day": timedelta(days=1),
    "month": timedelta(days=30),
    "year": timedelta(days=365),
}


def parse_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each movie's release year and genres; flag unknown labels and duplicate titles."""
    data = Dataset(spark, data_dir)
    movies = data.table("movies")
    allowed_labels = catalogue.label_array(data.labels())
    movie_labels = array_remove(catalogue.split_genres(), "")
    title_counts = movies.groupBy("title").agg(count("*").alias("n_same_title"))
    enriched = lookup_join(movies, ["title"], title_counts).fillna({"n_same_title": 0})
    return enriched.select(
        "movie_id",
        catalogue.strip_release_year().alias("bare_title"),
        catalogue.release_year().alias("release_year"),
        sort_array(array_intersect(movie_labels, allowed_labels)).alias("known_labels"),
        sort_array(array_except(movie_labels, allowed_labels)).alias("unknown_labels"),
        "n_same_title",
    )


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, invalid values, unknown movies, duplicates and pre-release ratings per table."""
    data = Dataset(spark, data_dir)
    ratings = data.all_ratings()
    releases = data.table("movies").select(
        "movie_id",
        catalogue.release_year().alias("release_year"),
        lit(True).alias("listed"),
    )
    violations = {
        "null_user": isnull("user_id"),
        "null_movie": isnull("movie_id"),
        "null_rating": isnull("rating"),
        "null_time": isnull("rated_at"),
        "off_scale": isnotnull("rating") & ~is_rating_in_range(),
        "off_step": is_rating_in_range() & ~is_multiple_of(RATING_STEP),
        "unlisted": isnotnull("movie_id") & isnull("listed"),
    }
    enriched = lookup_join(ratings, ["movie_id"], releases)
    violation_counts = enriched.groupBy("table_name").agg(
        count("*").alias("n_rows"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
        count_if(catalogue.movie_age() < 0).alias("before_release"),
    )
    distinct_rows = ratings.groupBy("table_name", *RATING_COLUMNS).agg(
        count("*").alias("copies")
    )
    pair_counts = distinct_rows.groupBy("table_name", "user_id", "movie_id").agg(
        F.sum("copies").alias("rows"), count("*").alias("different")
    )
    duplicate_counts = pair_counts.groupBy("table_name").agg(
        F.sum(col("rows") - col("different")).alias("extra_copies"),
        count_if(has_ids() & (col("rows") > 1)).alias("repeated_pairs"),
    )
    table_names = create_small_df(spark, zip(RATING_TABLES), "table_name string")
    counts = combine_summaries(
        table_names, violation_counts, duplicate_counts, keys=["table_name"]
    ).fillna(0)
    return counts.select(
        "table_name",
        "n_rows",
        *violations,
        "extra_copies",
        "repeated_pairs",
        "before_release",
    )


def _sum_per_holdout(
    df: DataFrame, keys: list[str], output_col: str, expr_fn: Callable[[str], Column]
) -> DataFrame:
    """Sum `expr_fn(table)` over all key groups for each holdout table.

    The expression can reference each table's per-key row count as a column named after the table.
    """
    counts = (
        count_if(col("table_name") == table).alias(table) for table in RATING_TABLES
    )
    sums = (F.sum(expr_fn(table)).alias(table) for table in _HOLDOUTS)
    return (
        df.groupBy(*keys)
        .agg(*counts)
        .agg(*sums)
        .unpivot([], None, "table_name", output_col)
    )


def audit_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the tuning and validation sets for unseen keys, leaked pairs and distribution shift.

    The tables are compared by aggregating their union per key, which avoids joining them.
    `distribution_gap` is the total variation distance between the holdout and training rating
    distributions.
    """
    data = Dataset(spark, data_dir)
    ratings = data.all_ratings().filter(is_valid())
    table_stats = ratings.groupBy("table_name").agg(count("*"), avg("rating")).collect()
    sizes = {table: n for table, n, _ in table_stats}
    means = {table: value for table, _, value in table_stats}

    def unseen_count(table: str) -> Column:
        return when(col(_FITTED) == 0, col(table))

    def overlap_count(table: str) -> Column:
        return when(col(_FITTED) > 0, col(table))

    def total_variation_term(table: str) -> Column:
        p_holdout, p_train = (
            try_divide(name, lit(sizes.get(name, 0))) for name in (table, _FITTED)
        )
        return F.abs(p_holdout - p_train) / 2

    def compute_mean_shift(table: str) -> float | None:
        return (
            means[table] - means[_FITTED]
            if table in means and _FITTED in means
            else None
        )

    hot_keys = HotKeys(ratings, ["user_id"])
    by_user, with_genres = (
        repartition_for_aggregation(df, sum(sizes.values()), hot_keys)
        for df in (ratings, lookup_join(ratings, ["movie_id"], data.genres()))
    )
    holdout_stats = [
        (table, sizes.get(table, 0), compute_mean_shift(table)) for table in _HOLDOUTS
    ]
    count_cols = ["n_new_user", "n_new_movie", "n_new_cell", "n_shared_pair"]
    metrics = combine_summaries(
        create_small_df(
            spark, holdout_stats, "table_name string, n long, mean_shift double"
        ),
        _sum_per_holdout(by_user, ["user_id"], "n_new_user", unseen_count),
        _sum_per_holdout(ratings, ["movie_id"], "n_new_movie", unseen_count),
        _sum_per_holdout(
            with_genres, ["user_id", "genres"], "n_new_cell", unseen_count
        ),
        _sum_per_holdout(
            by_user, ["user_id", "movie_id"], "n_shared_pair", overlap_count
        ),
        _sum_per_holdout(ratings, ["rating"], "distribution_gap", total_variation_term),
        keys=["table_name"],
    ).fillna(0, count_cols)
    return metrics.select(
        "table_name", "n", *count_cols, "mean_shift", "distribution_gap"
    )


def rerating_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much ratings change when users rerate a movie, bucketed by elapsed time.

    This rating noise sets a lower bound on any model's error. Exact duplicates are counted once.
    """
    pair_keys = ["user_id", "movie_id"]
    dated = Dataset(spark, data_dir).valid().filter(isnotnull("rated_at"))
    lagged = add_previous_row(
        dated.distinct(),
        ["rated_at", "rating"],
        pair_keys,
        hot=HotKeys(dated, pair_keys),
    )
    elapsed = col("rated_at") - col("previous.rated_at")
    bucket_exprs = (when(elapsed < lit(limit), name) for name, limit in _GAPS.items())
    gap_bucket = coalesce(*bucket_exprs, lit("longer")).alias("gap")
    change = col("rating") - col("previous.rating")
    reratings = lagged.filter(isnotnull("previous"))
    return reratings.groupBy(gap_bucket).agg(
        count("*").alias("n"),
        count_distinct(*pair_keys).alias("n_pairs"),
        avg(change).alias("mean_change"),
        rmse(change).alias("rms_change"),
        avg((F.abs(change) <= 1 + 1e-9).cast("double")).alias("within_one_share"),
    )
