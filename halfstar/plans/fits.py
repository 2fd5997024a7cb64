"""Shared helpers for fitting and loading the default, tuned and stored models."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from halfstar.functions.metrics import null_to_zero, shrunk_mean
from halfstar.operators.fitting import (
    TuningCurve,
    TunedModel,
    fit_model,
    sweep_penalties,
    tune_model,
)
from halfstar.operators.model import MOVIE, STAGES, USER, Effect, Model, Stage
from halfstar.operators.sparse import rating_pairs
from halfstar.sources.dataset import Dataset
from halfstar.sources.models import (
    commit_model,
    extend_model,
    folded_events_table,
    load_model,
    model_version,
)
from halfstar.sources.scratch import materialize, shuffle_cleanup
from halfstar.sources.store import Store

STAGES_WITHOUT_GENRE = (MOVIE, USER)


def _get_catalogue_if_needed(
    data: Dataset, stages: Sequence[Stage]
) -> DataFrame | None:
    return data.genres() if any("genres" in stage.keys for stage in stages) else None


def fit_default_model(
    data: Dataset, stages: Sequence[Stage] = STAGES, store: Store | None = None
) -> Model:
    """Fit the stages on `ratings` using their default penalties."""
    return fit_model(
        data.valid(),
        stages,
        catalogue=_get_catalogue_if_needed(data, stages),
        store=store,
    )


def tuned_model(
    data: Dataset, stages: Sequence[Stage] = STAGES, store: Store | None = None
) -> TunedModel:
    """Tune all stages on `tuning_ratings`, then refit on its union with `ratings`."""
    training = data.valid()
    tuning = data.valid("tuning_ratings")
    return tune_model(training, tuning, stages, catalogue=data.genres(), store=store)


def tuning_curves(
    data: Dataset, stages: Sequence[Stage] = STAGES, store: Store | None = None
) -> dict[str, TuningCurve]:
    """Compute the same tuning curves as `tuned_model`, without the final refit."""
    splits = data.valid(), data.valid("tuning_ratings")
    return sweep_penalties(
        *splits, stages, catalogue=_get_catalogue_if_needed(data, stages), store=store
    )


def _truncate_model(model: Model, stages: Sequence[Stage]) -> Model:
    missing = {stage.name for stage in stages} - {
        effect.name for effect in model.effects
    }
    if missing:
        raise ValueError(f"The stored model lacks the stages {sorted(missing)}.")
    return model.up_to(stages[-1].name)


def get_fitted_ratings(data: Dataset, model: Model) -> DataFrame:
    """Return a stored model's training data: `ratings`, with or without `tuning_ratings`."""
    ratings = data.valid()
    if ratings.count() < model.n:
        ratings = ratings.unionByName(data.valid("tuning_ratings"))
    n, mean = ratings.agg(count("*"), null_to_zero(avg("rating"))).first()
    if n != model.n or not math.isclose(mean, model.mu or 0.0):
        raise ValueError(
            f"The stored model was not fitted on the ratings in {data.folder}."
        )
    return ratings


def _fit_next_effect(data: Dataset, model: Model, stage: Stage) -> Effect:
    residuals = model.residualize(
        get_fitted_ratings(data, model), _get_catalogue_if_needed(data, [stage])
    )
    effect = shrunk_mean(F.sum("residual"), count("*"), stage.lam).alias("effect")
    return Effect(
        stage, residuals.groupBy(*stage.keys).agg(count("*").alias("n"), effect)
    )


def load_or_extend_model(
    data: Dataset,
    store: Store,
    stages: Sequence[Stage] = STAGES,
    corrected: bool = True,
) -> Model:
    """Load the store's current model, fitting and publishing any missing stages first."""
    if model_version(store) is None:
        commit_model(fit_default_model(data, stages, store), store)
    model = load_model(store, corrected)
    for stage in stages[len(model.effects) :]:
        extend_model(
            store, _fit_next_effect(data, load_model(store, corrected=False), stage)
        )
        model = load_model(store, corrected)
    return _truncate_model(model, stages)


def load_or_fit_model(
    data: Dataset, model_dir: str | None, stages: Sequence[Stage] = STAGES
) -> Model:
    """Load the current model from `model_dir` to avoid a refit, or fit the default model if None."""
    if model_dir is None:
        return fit_default_model(data, stages)
    return _truncate_model(load_model(Store(data.spark, model_dir)), stages)


def get_known_ratings(data: Dataset, model: Model, model_dir: str | None) -> DataFrame:
    """Return the training ratings of a `load_or_fit_model` model, to exclude from recommendations."""
    if model_dir is None:
        return data.valid()
    current_table = Store(data.spark, model_dir).table("current_ratings")
    if current_table.newest() and (ratings := current_table.read()).count() == model.n:
        return ratings
    return get_fitted_ratings(data, model)


def get_folded_in_ratings(data: Dataset, model_dir: str | None) -> DataFrame | None:
    """Return any ratings folded into a stored model since training; these also count as known."""
    if model_dir is None:
        return None
    folded_table = folded_events_table(Store(data.spark, model_dir))
    return folded_table.read() if folded_table.newest() else None


def compute_pair_residuals(model: Model, ratings: DataFrame) -> DataFrame:
    """Compute the mean residual per user-movie pair, for a model without a genre effect.

    Intended for one-off use: unlike `materialize_pair_residuals`, it writes nothing. Aggregation
    runs last, after the join with the user effect has co-located each pair's rows.
    """
    pairs = model.predict(ratings).groupBy("user_id", "movie_id")
    return pairs.agg((avg("rating") - F.max("prediction")).alias("value"))


def materialize_pair_residuals(
    model: Model, ratings: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Materialize the mean residual `value` for each rated (`user_id`, `movie_id`) pair."""
    residuals = model.residualize(rating_pairs(ratings), catalogue, like=ratings)
    pair_residuals = residuals.select(
        "user_id", "movie_id", col("residual").alias("value")
    )
    with shuffle_cleanup(ratings.sparkSession):
        return materialize(pair_residuals)
