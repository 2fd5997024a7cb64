"""Save fitted models and load them without the training ratings.

A model consists of one table per effect and a small manifest table, `model`, which records mu, the
regularization penalties and the exact version of each effect table. The manifest is written last,
so an interrupted run leaves either the previous model or none, never a mix of versions.

Effects that scale with the number of users are bucketed by their keys, and the manifest records the
bucket count. The user-genre effect has nearly as many rows as the ratings, and scoring never
shuffles it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, size
from pyspark.sql.types import StructType

from halfstar.operators.bucketed import BucketSpec
from halfstar.operators.factors import Factors
from halfstar.operators.model import BucketedEffect, Effect, Model, Stage
from halfstar.operators.profile import union_entities
from halfstar.session import run_concurrently, create_small_df
from halfstar.sources.store import Store, Table

GENRE_CHANGES = "genre_changes"

_MANIFEST = "model"
_MANIFEST_SCHEMA = """position int, stage string, keys array<string>, nullable array<string>,
    lam double, mu double, n long, buckets int, location string, columns string,
    genres_location string"""


def _latest_location(store: Store, name: str) -> str:
    return store.table(name).newest().path.removeprefix(store.path(""))


def _read_effect(
    store: Store,
    stage: Stage,
    location: str,
    schema_ddl: str,
    bucket_spec: BucketSpec | None,
) -> Effect:
    if bucket_spec is None:
        return Effect(
            stage, store.spark.read.schema(schema_ddl).parquet(store.path(location))
        )
    bucketed_table = bucket_spec.open(store.spark, store.path(location), schema_ddl)
    return BucketedEffect(stage, bucketed_table.table, bucketed_table)


def store_effect(
    effect: Effect, n_ratings: int, store: Store, tag: str | None = None
) -> Effect:
    """Write an effect table unless its latest version has `tag`, and return the stored effect."""
    name = f"{effect.name}_effect"
    bucket_spec = effect.stage.layout(n_ratings)
    effect_df = effect.table.select(*effect.stage.keys, "n", "effect")
    if tag is None or not store.table(name).is_at(tag):
        store.table(name).write(effect_df, tag, bucket_spec)
    location = _latest_location(store, name)
    schema_ddl = effect_df.schema.toNullable().toDDL()
    return _read_effect(store, effect.stage, location, schema_ddl, bucket_spec)


def _build_manifest_entry(
    model: Model, position: int, store: Store, genres_location: str | None = None
) -> tuple:
    """Build the manifest row for an effect, referencing the latest stored version of its table."""
    effect = model.effects[position]
    stage = effect.stage
    schema_ddl = effect.table.schema.toDDL()
    stage_fields = (
        position,
        stage.name,
        list(stage.keys),
        list(stage.nullable),
        stage.lam,
    )
    n_buckets = (
        effect.fitted.layout.count if isinstance(effect, BucketedEffect) else None
    )
    location = _latest_location(store, f"{stage.name}_effect")
    return (
        *stage_fields,
        model.mu,
        model.n,
        n_buckets,
        location,
        schema_ddl,
        genres_location,
    )


def _publish_manifest(
    entries: Sequence[tuple], store: Store, tag: str | None = None
) -> None:
    manifest = create_small_df(store.spark, entries, _MANIFEST_SCHEMA)
    table_refs = [entry[-3:] for entry in entries]
    store.table(_MANIFEST).write_once(tag or store.tag(table_refs), lambda: manifest)


def save_model(
    model: Model, store: Store, genres: DataFrame | None = None, tag: str | None = None
) -> None:
    """Write the model's effect tables and publish it as the store's current model.

    `genres` is saved with the model for later scoring. `model_version` can look it up by `tag`.
    """
    genres = model.genres if genres is None else genres
    write_tasks = [
        partial(store_effect, effect, model.n, store) for effect in model.effects
    ]
    model, genres_location = (
        replace(model, effects=tuple(run_concurrently(store.spark, write_tasks))),
        None,
    )
    if genres is not None:
        store.write("model_genres", genres)
        genres_location = _latest_location(store, "model_genres")
    _publish_manifest(
        [
            _build_manifest_entry(model, i, store, genres_location)
            for i in range(len(model.effects))
        ],
        store,
        tag,
    )


def commit_model(model: Model, store: Store) -> None:
    """Publish a model whose effect tables were already written to this store during fitting."""
    _publish_manifest(
        [_build_manifest_entry(model, i, store) for i in range(len(model.effects))],
        store,
    )


def extend_model(store: Store, effect: Effect) -> None:
    """Append a stage to the current model, preserving the corrections to its existing effects."""
    model = load_model(store, corrected=False)
    effect = store_effect(effect, model.n, store)
    new_entry = _build_manifest_entry(
        replace(model, effects=(*model.effects, effect)), len(model.effects), store
    )
    _publish_manifest([*_read_manifest(store), new_entry], store)


def model_version(store: Store, tag: str | None = None) -> int | None:
    """Return the current model's version number, or None if there is no model.

    The number changes whenever a different model is published. If `tag` is given, return the
    version of the model saved under that tag.
    """
    latest_version = next(store.table(_MANIFEST).versions(tag), None)
    return latest_version.number if latest_version else None


def _read_manifest(store: Store) -> list[Row]:
    entries = sorted(store.table(_MANIFEST, _MANIFEST_SCHEMA).read().collect())
    if not entries:
        raise FileNotFoundError(f"There is no complete model in {store.folder}.")
    return entries


def _stage_entry(store: Store, stage_name: str) -> Row:
    return {entry.stage: entry for entry in _read_manifest(store)}[stage_name]


def _corrections_table(store: Store, entry: Row) -> Table:
    return store.table(f"corrections/{entry.location}", entry.columns)


def model_state(store: Store) -> list[int | None]:
    """Return version numbers that change whenever the current model is replaced or corrected."""
    correction_versions = (
        _corrections_table(store, entry).newest() for entry in _read_manifest(store)
    )
    return [
        model_version(store),
        *(version and version.number for version in correction_versions),
    ]


def fit_scoped_table(
    store: Store, stage_name: str, name: str, schema: StructType | str
) -> Table:
    """Return a table for changes since a stored effect was fitted. Refitting starts a new table."""
    return store.table(f"{name}/{_stage_entry(store, stage_name).location}", schema)


def folded_events_table(store: Store) -> Table:
    """Return the table of ratings folded into the stored user effects since they were fitted."""
    schema_ddl = "event_id long, user_id long, movie_id long, rating double"
    return fit_scoped_table(store, "user", "folded_events", schema_ddl)


def load_model(store: Store, corrected: bool = True) -> Model:
    """Load the store's current model, applying post-fit corrections if `corrected` is true."""
    entries = _read_manifest(store)
    reader = store.spark.read
    first_entry, effects = entries[0], []
    saved_genres = first_entry.genres_location and reader.parquet(
        store.path(first_entry.genres_location)
    )
    model = Model(first_entry.mu, first_entry.n, (), saved_genres)
    for entry in entries:
        stage = Stage(
            entry.stage, tuple(entry["keys"]), entry.lam, nullable=tuple(entry.nullable)
        )
        bucket_spec = entry.buckets and BucketSpec(
            stage.keys, entry.buckets, stage.nullable
        )
        effect = _read_effect(store, stage, entry.location, entry.columns, bucket_spec)
        corrections = _corrections_table(store, entry)
        if corrected and (latest_version := corrections.newest()):
            effect = effect.corrected(corrections.read())
            if latest_version.tag:
                genre_changes = reader.parquet(
                    store.path(f"{GENRE_CHANGES}/{entry.location}/{latest_version.tag}")
                )
                model = model.with_genres(genre_changes.select("movie_id", "genres"))
        effects.append(effect)
    return replace(model, effects=tuple(effects))


def upsert_effect(
    store: Store,
    stage_name: str,
    updates: DataFrame,
    genre_changes: Table | None = None,
) -> None:
    """Upsert rows into a stored effect table; a row with `n` = 0 deletes its key.

    `updates` must contain all changes since the fit, because it overwrites earlier corrections.
    This makes the upsert idempotent. The next full fit starts without corrections.

    If the updates result from genre changes, pass the stage's `GENRE_CHANGES` table as
    `genre_changes`. The correction references its latest version, so both take effect atomically.
    """
    entry = _stage_entry(store, stage_name)
    genres_version = genre_changes and genre_changes.newest().path.rpartition("/")[2]
    _corrections_table(store, entry).write(
        updates.select(*entry["keys"], "n", "effect"), genres_version
    )


def _model_scoped_name(store: Store, name: str) -> str:
    version = model_version(store)
    if version is None:
        raise FileNotFoundError(f"There is no complete model in {store.folder}.")
    return f"{name}/model-{version}"


def _factor_table(store: Store) -> Table:
    return store.table(_model_scoped_name(store, "factors"))


def _as_factors(factors_df: DataFrame, rank: int) -> Factors:
    def select_factors(entity: str) -> DataFrame:
        entity_df = factors_df.filter(col("entity") == entity)
        return entity_df.select(col("entity_id").alias(f"{entity}_id"), "factors")

    return Factors(rank, select_factors("user"), select_factors("movie"))


def save_factors(factors: Factors, store: Store) -> Factors:
    """Save factors fitted to the current model's residuals with it, and return the stored copy.

    User and movie factors share one table, so that vectors from different fits are never paired.
    """
    factors_df = union_entities(factors.users, factors.movies)
    return _as_factors(_factor_table(store).write(factors_df), factors.rank)


def load_factors(store: Store) -> Factors:
    """Load the factors saved with the current model."""
    factors_df = _factor_table(store).read()
    rank_row = factors_df.select(size("factors")).first()
    return _as_factors(factors_df, rank_row[0] if rank_row else 0)


class Refinement:
    """Tables and a tuned hyperparameter that refine the current model and are stored with it.

    The tables are written to `store`. As with a model, they take effect only once `commit` has
    recorded their versions.
    """

    def __init__(self, model_store: Store, name: str):
        self.store = model_store.within(_model_scoped_name(model_store, name))
        self._choice = self.store.table(
            "choice", "name string, location string, setting double"
        )

    def commit(
        self, hyperparameter: float, table_names: Iterable[str], tag: str
    ) -> None:
        """Publish the latest versions of the tables together with the hyperparameter."""
        rows = [
            (name, _latest_location(self.store, name), hyperparameter)
            for name in table_names
        ]
        self._choice.write(
            create_small_df(self.store.spark, rows, self._choice.schema.toDDL()), tag
        )

    def is_at(self, tag: str) -> bool:
        """Return whether the latest commit has this tag."""
        return self._choice.is_at(tag)

    def load(self) -> tuple[float, dict[str, DataFrame]]:
        """Load the hyperparameter and tables from the latest commit."""
        rows = self._choice.read().collect()
        read_parquet = self.store.spark.read.parquet
        if not rows:
            raise FileNotFoundError(
                f"Nothing has been tuned and stored in {self.store.folder}."
            )
        return rows[0].setting, {
            row.name: read_parquet(self.store.path(row.location)) for row in rows
        }
