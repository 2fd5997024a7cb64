"""Effects per genre label, as an alternative to treating each genres string as one category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, explode, lit, when

from halfstar.functions.catalogue import genre_labels
from halfstar.functions.metrics import null_to_zero, shrunk_mean
from halfstar.operators.joins import lookup_join
from halfstar.operators.model import Effect
from halfstar.operators.skew import HotKeys, repartition_for_aggregation


def _repartition_by_user(genre_effect: Effect, n_ratings: int) -> DataFrame:
    """Repartition the effect's counts and totals by user, sizing the shuffle from `n_ratings`."""
    return repartition_for_aggregation(
        genre_effect.totals(), n_ratings, HotKeys(genre_effect.table, ["user_id"])
    )


def compute_label_effects(
    genre_effect: Effect, labels: Sequence[str], n_ratings: int = 0
) -> DataFrame:
    """Compute the count `n` and shrunken mean `b_label` per `user_id` and rated `genre` label.

    A rating has full weight under each of its labels. The sums come from the fitted user-genre
    effect, which has the same residuals and penalty, so the ratings are not rescanned.
    """
    exploded = _repartition_by_user(genre_effect, n_ratings).withColumn(
        "genre", explode(genre_labels(labels))
    )
    effect = shrunk_mean(F.sum("total"), F.sum("n"), genre_effect.stage.lam)
    return exploded.groupBy("user_id", "genre").agg(
        F.sum("n").alias("n"), effect.alias("b_label")
    )


def build_label_vectors(
    genre_effect: Effect, labels: Sequence[str], n_ratings: int = 0
) -> DataFrame:
    """Return each user's rating count `n` and `tastes`: effects in label order, 0 if unrated."""

    def compute_label_effect(label: str) -> Column:
        has_label = array_contains("labels", label)
        total, n = (F.sum(when(has_label, col(name))) for name in ("total", "n"))
        return null_to_zero(shrunk_mean(total, n, genre_effect.stage.lam))

    effect_vector = array(*map(compute_label_effect, labels)).cast("array<double>")
    by_user = (
        _repartition_by_user(genre_effect, n_ratings)
        .withColumn("labels", genre_labels(labels))
        .groupBy("user_id")
    )
    return by_user.agg(F.sum("n").alias("n"), effect_vector.alias("tastes"))


def attach_label_sum(
    df: DataFrame,
    vectors: DataFrame,
    labels: Sequence[str],
    hot: HotKeys | None = None,
    n_ratings: int = 0,
) -> DataFrame:
    """Add `b_labels`, the sum of the user's effects (`tastes`) for the labels in `genres`."""
    terms = (
        null_to_zero(when(array_contains("labels", label), col("tastes")[i]))
        for i, label in enumerate(labels)
    )
    user_vectors = vectors.select("user_id", "tastes")
    joined = lookup_join(df, ["user_id"], user_vectors, hot=hot, n_rows=n_ratings)
    labelled = joined.withColumn("labels", genre_labels(labels))
    return labelled.withColumn("b_labels", sum(terms, lit(0.0))).drop(
        "labels", "tastes"
    )
