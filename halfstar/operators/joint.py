"""Joint fitting of movie and user effects by regularised least squares.

Given the movie effects, the optimal user effects have a closed form. Substituting it leaves one
linear system over the movies, which the conjugate gradient method solves in a few iterations where
alternating updates would take dozens. The system is diagonally dominant, so the largest ratio of an
equation's absolute residual to its dominance margin bounds the error of every effect. Convergence
(`settled`) therefore guarantees accuracy, not just a small final step.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from halfstar.functions.metrics import null_to_zero
from halfstar.operators.joins import lookup_join
from halfstar.operators.model import MOVIE, USER
from halfstar.operators.sparse import SparseMatrix, rating_pairs
from halfstar.sources.scratch import materialize, materialize_with
from halfstar.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JointFit:
    """Fitted effects per `movie_id` and `user_id`, with an error bound and convergence status."""

    mu: float | None
    movies: DataFrame
    users: DataFrame
    iterations: int
    error_bound: float
    settled: bool


class _MovieSystem:
    """The linear system for the movie effects after eliminating the user effects."""

    def __init__(self, ratings: DataFrame, lam_movie: float, lam_user: float):
        self.lam_movie = lam_movie
        self.lam_user = lam_user
        n = col("n")
        pairs, stats = materialize_with(
            rating_pairs(ratings), mu=try_divide(F.sum(n * col("rating")), F.sum(n))
        )
        self.mu = stats["mu"]
        centred = col("rating") - lit(self.mu).cast("double")
        self.pairs = pairs.withColumns(
            {"total": n * centred, "value": n.cast("double")}
        )
        self.users = materialize(
            self.pairs.groupBy("user_id").agg(
                F.sum(n).alias("user_n"), F.sum("total").alias("user_total")
            )
        )

    def per_user(self, value: Column) -> Column:
        return value / (col("user_n") + self.lam_user)

    def start(self) -> DataFrame:
        """Build the initial state: each movie's diagonal, margin and residual at zero effects."""
        n = col("n")
        by_movie = lookup_join(self.pairs, ["user_id"], self.users).groupBy("movie_id")
        equations = by_movie.agg(
            F.sum(n).alias("n"),
            (F.sum(n - self.per_user(n * col("value"))) + self.lam_movie).alias(
                "diagonal"
            ),
            (F.sum(self.per_user(n * self.lam_user)) + self.lam_movie).alias("margin"),
            F.sum(col("total") - self.per_user(n * col("user_total"))).alias(
                "residual"
            ),
        )
        return materialize(equations).withColumns(
            {"effect": lit(0.0), "direction": col("residual") / col("diagonal")}
        )

    def with_image(self, matrix: SparseMatrix, state: DataFrame) -> DataFrame:
        """Add `image`, the product of the system matrix and the `direction` vector."""
        users = matrix.to_users(state, "direction").join(self.users, "user_id")
        coupling = matrix.to_movies(
            users.withColumn("echo", self.per_user(col("direction"))), "echo"
        )
        product = (col("n") + self.lam_movie) * col("direction") - col("echo")
        return (
            state.join(coupling, "movie_id").withColumn("image", product).drop("echo")
        )

    def user_effects(self, matrix: SparseMatrix, movies: DataFrame) -> DataFrame:
        user_sums = matrix.to_users(movies, "effect").join(self.users, "user_id")
        effect = self.per_user(col("user_total") - col("effect"))
        return user_sums.select(
            "user_id", col("user_n").alias("n"), effect.alias("effect")
        )


def _step(state: DataFrame) -> tuple[DataFrame, float]:
    """Return the state and error bound after one conjugate gradient step. Requires `image`."""
    residual = col("residual")
    direction = col("direction")
    diagonal = col("diagonal")
    norm_sq = null_to_zero(F.sum(residual * residual / diagonal))
    old_norm_sq, curvature = state.agg(norm_sq, F.sum(direction * col("image"))).first()
    step_size = old_norm_sq / curvature if curvature else 0.0
    updated = state.withColumns(
        {
            "effect": col("effect") + step_size * direction,
            "residual": residual - step_size * col("image"),
        }
    )
    new_norm_sq, error_bound = updated.agg(
        norm_sq, null_to_zero(F.max(F.abs(residual) / col("margin")))
    ).first()
    next_direction = (
        residual / diagonal
        + (new_norm_sq / old_norm_sq if old_norm_sq else 0.0) * direction
    )
    return updated.withColumn("direction", next_direction).drop("image"), error_bound


def fit_jointly(
    ratings: DataFrame,
    store: Store,
    lam_movie: float = MOVIE.lam,
    lam_user: float = USER.lam,
    tolerance: float = 5e-4,
    max_iterations: int = 500,
) -> JointFit:
    """Fit movie and user effects on valid ratings to within `tolerance` of the optimum.

    Each iteration is checkpointed to `store`, and a rerun resumes from the latest checkpoint.
    """
    if lam_movie <= 0 or lam_user <= 0:
        raise ValueError("The joint minimum is unique only with positive penalties.")
    system = _MovieSystem(ratings, lam_movie, lam_user)
    checkpoints = store.table("joint_iterations")
    tag = store.tag((lam_movie, lam_user))
    versions = list(checkpoints.versions(tag))
    iterations = len(versions)
    if versions:
        state, error_bound = _step(store.spark.read.parquet(versions[0].path))
    else:
        state, error_bound = system.start(), float("inf")
    with SparseMatrix(system.pairs) as matrix:
        while error_bound > tolerance and iterations < max_iterations:
            state, error_bound = _step(
                checkpoints.write(system.with_image(matrix, state), tag)
            )
            iterations += 1
            log.info(
                "After iteration %d, no effect is off by over %.2g",
                iterations,
                error_bound,
            )
        movies = state.select("movie_id", "n", "effect")
        users = materialize(system.user_effects(matrix, movies))
    return JointFit(
        system.mu, movies, users, iterations, error_bound, error_bound <= tolerance
    )
