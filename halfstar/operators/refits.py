"""Batched fitting of the three-stage model at roughly the cost of a single fit.

Cross-validation, backtests and grid searches fit the same model to overlapping rows or with
different penalties. Each fit is one index in an array of aggregates, so all fits share the same
two passes over the ratings, and ratings are not duplicated per fit.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    explode,
    get,
    lit,
    when,
)

from halfstar.functions.hashing import hash_bucket
from halfstar.functions.metrics import null_to_zero, shrunk_mean
from halfstar.operators.dense import as_matrix
from halfstar.operators.joins import lookup_join
from halfstar.operators.model import GENRE, MOVIE, USER
from halfstar.operators.skew import SPREAD, HotKeys
from halfstar.sources.scratch import materialize, materialize_with

# More fits than this would make the aggregations too wide for Spark's code generation.
MAX_FITS = 32

RATINGS_PER_BLOCK = 2_500_000

# Below this block size, scheduling overhead outweighs the gain in parallelism.
_MIN_RATINGS = 100_000

_TERMS_SCHEMA = (
    "b_movie double, n_user long, total_user double, n_genre long, total_genre double"
)


class FitSpec(NamedTuple):
    """The training-row predicate and movie penalty for one fit.

    The user and genre penalties do not affect the aggregates and are passed at prediction time.
    """

    learns_from: Column
    lam_movie: float = MOVIE.lam


def _sums(fits: Sequence[FitSpec], residuals: Sequence[Column]) -> list[Column]:
    counts = (count_if(fit.learns_from) for fit in fits)
    totals = (
        F.sum(when(fit.learns_from, value)) for fit, value in zip(fits, residuals)
    )
    return [array(*counts).alias("counts"), array(*totals).alias("totals")]


def _sum_elementwise(array_col: str, size: int) -> Column:
    return array(*(F.sum(col(array_col)[i]) for i in range(size)))


def _compute_fit_terms(
    means: Sequence[float | None], ratings: pa.Table, movies: pa.Table
) -> pa.Table:
    """Return the ratings with a non-null `_fit`, adding that fit's `_TERMS_SCHEMA` columns.

    `ratings` must contain all ratings for each of its users. `_learners` is a bitmask of the fits
    that train on the row.
    """
    movie_idx = pc.index_in(ratings["movie_id"], movies["movie_id"]).to_numpy()
    genre_idx = pc.index_in(movies["genres"], movies["genres"].unique()).to_numpy()[
        movie_idx
    ]
    _, user_idx = np.unique(ratings["user_id"], return_inverse=True)
    _, user_genre_idx = np.unique(
        user_idx * len(movies) + genre_idx, return_inverse=True
    )
    effects = as_matrix(movies["effects"])
    values = ratings["rating"].to_numpy()
    fit_indices = ratings["_fit"].fill_null(-1).to_numpy()
    train_bitmasks = ratings["_learners"].to_numpy()

    counts = np.zeros((2, len(ratings)), np.int64)
    totals = np.zeros((2, len(ratings)))
    for fit_idx, mean in enumerate(means):
        train_idx = np.flatnonzero(train_bitmasks >> fit_idx & 1)
        score_idx = np.flatnonzero(fit_indices == fit_idx)
        residuals = (
            values[train_idx] - (mean or 0.0) - effects[movie_idx[train_idx], fit_idx]
        )
        for keys, n, total in zip((user_idx, user_genre_idx), counts, totals):
            n[score_idx] = np.bincount(keys[train_idx], minlength=len(keys))[
                keys[score_idx]
            ]
            total[score_idx] = np.bincount(keys[train_idx], residuals, len(keys))[
                keys[score_idx]
            ]
    result = ratings.append_column(
        "b_movie", pa.array(effects[movie_idx, fit_indices], from_pandas=True)
    )
    for stage, n, total in zip((USER, GENRE), counts, totals):
        result = result.append_column(f"n_{stage.name}", pa.array(n))
        result = result.append_column(f"total_{stage.name}", pa.array(total))
    return result.filter(fit_indices >= 0)


@dataclass(frozen=True)
class Refits:
    """The global mean of each fit and the per-key arrays used to derive its effects."""

    means: tuple[float | None, ...]
    movies: DataFrame
    ratings: DataFrame
    catalogue: DataFrame
    fits: Sequence[FitSpec]

    @classmethod
    def of(
        cls, ratings: DataFrame, catalogue: DataFrame, fits: Sequence[FitSpec]
    ) -> Refits:
        """Run up to `MAX_FITS` fits on valid ratings. `catalogue` has `movie_id` and `genres`."""
        size = len(fits)
        if not 0 < size <= MAX_FITS:
            raise ValueError(
                f"Between 1 and {MAX_FITS} fits can run together, not {size}."
            )
        movie_sums, global_sums = materialize_with(
            ratings.groupBy("movie_id").agg(*_sums(fits, [col("rating")] * size)),
            counts=_sum_elementwise("counts", size),
            totals=_sum_elementwise("totals", size),
        )
        means = tuple(
            t / n if n else None
            for t, n in zip(global_sums["totals"], global_sums["counts"])
        )
        mu = [lit(mean).cast("double") for mean in means]
        counts, totals = col("counts"), col("totals")
        effects = (
            shrunk_mean(totals[i] - counts[i] * mu[i], counts[i], fit.lam_movie)
            for i, fit in enumerate(fits)
        )
        movies = movie_sums.select("movie_id", array(*effects).alias("effects"))
        return cls(means, movies, ratings, catalogue, fits)

    @cached_property
    def cells(self) -> DataFrame:
        """The `counts` and `totals` of residuals after the movie stage, per user and genres."""
        mu = [lit(mean).cast("double") for mean in self.means]
        residuals = [
            col("rating") - fit_mean - col("effects")[i]
            for i, fit_mean in enumerate(mu)
        ]
        enriched = lookup_join(self.ratings, MOVIE.keys, self.movies, self.catalogue)
        return materialize(
            enriched.groupBy(*GENRE.keys).agg(*_sums(self.fits, residuals))
        )

    @cached_property
    def users(self) -> DataFrame:
        """The `counts` and `totals` of `cells`, summed per user."""
        sums = (
            _sum_elementwise(name, len(self.fits)).alias(name)
            for name in ("counts", "totals")
        )
        return materialize(self.cells.groupBy("user_id").agg(*sums))

    def _mean(self, fit_idx: Column) -> Column:
        return get(lit(list(self.means)).cast("array<double>"), fit_idx)

    def attach_own(self, fit_idx: Column) -> DataFrame:
        """Like `attach`, but for the rows of `self.ratings` with a non-null `fit_idx`.

        Each block of users only needs the effects of its movies, so the ratings are shuffled once
        and the aggregates not at all. Only hot users, too large for a block, fall back to `attach`.
        """
        hot = HotKeys(self.ratings, USER.keys)
        marked = hot.mark(self.ratings)
        is_hot = col(SPREAD) > 1
        enriched = self._in_blocks(marked.where(~is_hot).drop(SPREAD), fit_idx)
        if not hot.found():
            return enriched
        hot_ratings = materialize(marked.where(is_hot).drop(SPREAD))
        hot_enriched = replace(self, ratings=hot_ratings).attach(
            hot_ratings.where(fit_idx.isNotNull()), fit_idx
        )
        return enriched.union(hot_enriched.select(*enriched.columns))

    def _in_blocks(self, ratings: DataFrame, fit_idx: Column) -> DataFrame:
        n_rows = ratings.count()
        parallelism = ratings.sparkSession.sparkContext.defaultParallelism
        n_blocks = math.ceil(
            max(1, n_rows / RATINGS_PER_BLOCK, min(n_rows / _MIN_RATINGS, parallelism))
        )
        train_bits = (
            when(fit.learns_from, 1 << i).otherwise(0).cast("long")
            for i, fit in enumerate(self.fits)
        )
        block_id = hash_bucket(USER.keys, n_blocks).cast("int")
        block_ratings = ratings.withColumns(
            {"_block": block_id, "_fit": fit_idx, "_learners": sum(train_bits)}
        )
        block_movies = block_ratings.groupBy("movie_id").agg(
            collect_set("_block").alias("_block")
        )
        block_movies = block_movies.join(self.movies, "movie_id").join(
            self.catalogue, "movie_id", "left"
        )
        block_movies = block_movies.withColumn("_block", explode("_block"))
        rating_groups, movie_groups = (
            df.toDF(*df.columns).repartitionById(n_blocks, "_block").groupBy("_block")
            for df in (block_ratings, block_movies)
        )
        schema = f"{block_ratings.schema.toNullable().toDDL()}, {_TERMS_SCHEMA}"
        enriched = rating_groups.cogroup(movie_groups).applyInArrow(
            partial(_compute_fit_terms, self.means), schema
        )
        enriched = enriched.withColumn("mu", self._mean(col("_fit")))
        return enriched.drop("_block", "_fit", "_learners")

    def attach(self, df: DataFrame, fit_idx: Column) -> DataFrame:
        """Add the columns required by `depths`, using the fit at each row's 0-based `fit_idx`."""

        def add_genres(sample: DataFrame) -> DataFrame:
            return lookup_join(sample, MOVIE.keys, self.catalogue)

        enriched = (
            lookup_join(df, MOVIE.keys, self.movies, self.catalogue)
            .withColumns(
                {"mu": self._mean(fit_idx), "b_movie": get("effects", fit_idx)}
            )
            .drop("effects")
        )
        n = get("counts", fit_idx)
        total = get("totals", fit_idx)
        for stage, sums in ((USER, self.users), (GENRE, self.cells)):
            hot = HotKeys(df, stage.keys, add_genres)
            enriched = (
                lookup_join(
                    enriched, stage.keys, sums, nullable=stage.nullable, hot=hot
                )
                .withColumns({f"n_{stage.name}": n, f"total_{stage.name}": total})
                .drop("counts", "totals")
            )
        return enriched

    @staticmethod
    def depths(
        lam_user: float = USER.lam, lam_genre: float = GENRE.lam
    ) -> dict[str, Column]:
        """Return the `mean` baseline and the prediction after each stage, for `attach` output."""
        b_user = null_to_zero(shrunk_mean("total_user", "n_user", lam_user))
        residual_sum = col("total_genre") - col("n_genre") * b_user
        b_genre = null_to_zero(shrunk_mean(residual_sum, "n_genre", lam_genre))
        movie_prediction = col("mu") + null_to_zero("b_movie")
        return {
            "mean": col("mu"),
            "movie": movie_prediction,
            "user": movie_prediction + b_user,
            "genre": movie_prediction + b_user + b_genre,
        }

    @staticmethod
    def is_cold() -> Column:
        """Flag cold-start rows in `attach` output, whose user or movie is unseen by their fit."""
        return col("b_movie").isNull() | (null_to_zero("n_user") == 0)
