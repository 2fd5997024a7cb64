"""Summary statistics for profiling a ratings table before modelling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bround,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    isnull,
    lit,
    mode,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from halfstar.functions.metrics import null_to_zero
from halfstar.operators.joins import combine_summaries, stack

ENTITIES = ("user", "movie")

# The activity charts show the users and movies with fewer ratings than this.
CHART_COUNT_LIMIT = 200


def union_entities(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union user and movie tables, replacing their keys with leading `entity` and `entity_id`."""
    entity_dfs = []
    for entity, table in zip(ENTITIES, (users, movies)):
        key = f"{entity}_id"
        value_cols = (name for name in table.columns if name != key)
        entity_cols = lit(entity).alias("entity"), col(key).alias("entity_id")
        entity_dfs.append(table.select(*entity_cols, *value_cols))
    return stack(*entity_dfs)


def count_by_key(ratings: DataFrame, *keys: str | Column) -> DataFrame:
    """Return the row count `n` per key."""
    return ratings.groupBy(*keys).agg(count("*").alias("n"))


def count_matching(counts: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return each condition's `label` and the sum `n` of matching counts, or 0 if none match."""
    n = col("n")
    sums = (
        null_to_zero(F.sum(when(cond, n))).alias(label)
        for label, cond in conditions.items()
    )
    return counts.agg(*sums).unpivot([], None, "label", "n")


def top_values(counts: DataFrame, value_col: str, k: int) -> DataFrame:
    """Return the `k` most frequent values with their rank `place` and count `n`.

    Ties are broken by ascending value, with nulls last.
    """
    totals = counts.groupBy(value_col).agg(F.sum("n").alias("n"))
    top_k = totals.orderBy(desc("n"), asc_nulls_last(value_col)).limit(k)
    sort_key = struct(
        (-col("n")).alias("rarity"), isnull(value_col).alias("missing"), value_col, "n"
    )
    collected = top_k.agg(sort_array(collect_list(sort_key)).alias("list"))
    ranked = collected.select(posexplode("list"))
    return ranked.select((col("pos") + 1).alias("place"), f"col.{value_col}", "col.n")


def activity_curves(ratings: DataFrame) -> DataFrame:
    """Return the `frequency` of each rating count `n` per `entity`, flagging the mode."""
    counts = union_entities(
        count_by_key(ratings, "user_id"), count_by_key(ratings, "movie_id")
    )
    histogram = counts.groupBy("entity", "n").agg(count("*").alias("frequency"))
    # R ratings produce at most sqrt(2 R) distinct counts, so the window stays small.
    frequency_window = Window.partitionBy("entity").orderBy(desc("frequency"), "n")
    return histogram.withColumns(
        {
            "charted": col("n") < CHART_COUNT_LIMIT,
            "is_mode": row_number().over(frequency_window) == 1,
        }
    )


def activity_range_aggs(prefix: str) -> list[Column]:
    """Return aggregates for the min, max and mode of `n`. The mode uses the smallest on ties."""
    return [
        F.min("n").alias(f"{prefix}_min"),
        F.max("n").alias(f"{prefix}_max"),
        mode("n", deterministic=True).alias(f"{prefix}_mode"),
    ]


def most_and_least_rated_aggs() -> list[Column]:
    """Return aggregates for the most and least rated titles, ordered by `n`, then `movie_id`."""
    sort_key = struct("n", "movie_id", "title")
    return [
        F.max(sort_key).title.alias("most_rated"),
        F.min(sort_key).title.alias("least_rated"),
    ]


def summarize(ratings: DataFrame, movies: DataFrame | None = None) -> DataFrame:
    """Return a one-row summary of the size, sparsity, mean and activity of valid ratings.

    Titles and genres come from `movies`, which is joined after aggregation. If it is omitted, they
    come from `ratings`, and a movie with multiple titles uses the one that sorts first.
    """
    rating_aggs = count("*").alias("n"), F.sum("rating").alias("total")
    n_genres = count_distinct(struct("genres")).alias("n_genres")
    movie_aggs = [
        null_to_zero(F.sum("n")).alias("n_ratings"),
        count("*").alias("n_movies"),
        try_divide(F.sum("total"), F.sum("n")).alias("mu"),
        *activity_range_aggs("movie"),
        *most_and_least_rated_aggs(),
    ]
    if movies is None:
        per_title = ratings.groupBy("movie_id", "title").agg(*rating_aggs)
        per_movie = per_title.groupBy("movie_id").agg(
            F.sum("n").alias("n"),
            F.sum("total").alias("total"),
            F.min("title").alias("title"),
        )
        movie_summaries = [
            per_movie.agg(*movie_aggs),
            ratings.select("genres").distinct().agg(n_genres),
        ]
    else:
        per_movie = (
            ratings.groupBy("movie_id")
            .agg(*rating_aggs)
            .join(movies, "movie_id", "left")
        )
        movie_summaries = [per_movie.agg(*movie_aggs, n_genres)]
    user_summary = count_by_key(ratings, "user_id").agg(
        count("*").alias("n_users"), *activity_range_aggs("user")
    )
    summary = combine_summaries(user_summary, *movie_summaries)
    density = try_divide("n_ratings", col("n_users").cast("double") * col("n_movies"))
    return summary.select(
        "n_ratings",
        "n_users",
        "n_movies",
        "n_genres",
        "mu",
        bround(100 * (1 - density), 1).alias("sparsity"),
        *(f"{entity}_{stat}" for entity in ENTITIES for stat in ("min", "max", "mode")),
        "most_rated",
        "least_rated",
    )
