"""Incremental ingestion of deliveries, with a full refit of the stored model after each one."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.hashing import hash_bucket
from halfstar.operators.fitting import fit_model
from halfstar.operators.model import STAGES
from halfstar.plans import upkeep
from halfstar.plans.serving import model_terms
from halfstar.session import run_concurrently
from halfstar.sources.dataset import Dataset
from halfstar.sources.delimited import parse_ratings, get_rejected_lines
from halfstar.sources.models import load_model, model_version, save_model
from halfstar.sources.scratch import materialize, released_afterwards
from halfstar.sources.store import Store

# Maps each input table to the column hashed to split it into deliveries.
_INPUT_KEY_COLUMNS = {
    "rating_lines": "file_name",
    "rating_feed": "event_id",
    "movie_lines": "file_name",
}


def _refit(dataset: Dataset, store: Store, tag: str) -> None:
    """Refit and publish the model on current ratings and genres, reusing its stored penalties."""
    stored_effects = load_model(store).effects if model_version(store) else ()
    penalties = {effect.name: effect.stage.lam for effect in stored_effects}
    stages = [stage.fixed(penalties.get(stage.name)) for stage in STAGES]
    genres = (
        upkeep.get_catalogue_table(dataset, store).read().select("movie_id", "genres")
    )
    with released_afterwards():
        # Materialize the ratings: the table is merge-on-read, and fitting scans it repeatedly.
        ratings = (
            upkeep.get_rating_table(dataset, store)
            .read()
            .select("user_id", "movie_id", "rating")
        )
        model = fit_model(materialize(ratings), stages, catalogue=genres)
        save_model(model, store, genres, tag)


def _apply_updates(
    dataset: Dataset,
    store: Store,
    rating_lines: DataFrame,
    feed: DataFrame,
    movie_lines: DataFrame,
) -> None:
    merges = [
        partial(
            upkeep.apply_ratings, dataset, store, feed, parse_ratings(rating_lines)
        ),
        partial(upkeep.apply_catalogue_lines, dataset, store, movie_lines),
        partial(
            store.table("rejected_lines").upsert,
            get_rejected_lines(rating_lines),
            ["line_id"],
        ),
    ]
    run_concurrently(dataset.spark, merges)


def update_model_from_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Update the full model from new rating files, feed events and catalogue lines.

    An initial model is fitted on `ratings` and `movies` and saved. The files and events are then
    processed in `deliveries` batches. Each batch is merged into `current_ratings` and `catalogue`,
    with invalid records quarantined in the `rejected_*` tables. A new global mean changes every
    effect, so each batch ends with a refit, which is published atomically with its genres.
    Completed batches are skipped. Returns all terms of the latest model.
    """
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir, dataset.paths(*_INPUT_KEY_COLUMNS))
    if model_version(store) is None:
        _refit(dataset, store, "start")
    for batch_idx in range(deliveries):
        tag = store.tag((batch_idx, deliveries))
        if model_version(store, tag) is None:
            batch_inputs = (
                dataset.table(name).filter(hash_bucket([key], deliveries) == batch_idx)
                for name, key in _INPUT_KEY_COLUMNS.items()
            )
            _apply_updates(dataset, store, *batch_inputs)
            _refit(dataset, store, tag)
    return model_terms(load_model(store))
