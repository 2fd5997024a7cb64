"""Jobs that incrementally update the stored tables and model.

All jobs are idempotent: rerunning with the same input leaves the stored content unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from halfstar.functions.metrics import null_to_zero, shrunk_mean
from halfstar.functions.ratings import event_error, is_new_rating
from halfstar.operators.joins import lookup_join, prefilter_by_keys, stack, anti_join
from halfstar.operators.model import GENRE, Model
from halfstar.operators.standings import (
    PAIR,
    event_entries,
    loaded_entries,
    precedence,
    standings,
)
from halfstar.plans.fits import (
    STAGES_WITHOUT_GENRE,
    get_fitted_ratings,
    load_or_extend_model,
)
from halfstar.session import run_concurrently
from halfstar.sources.dataset import RATING_COLUMNS, Dataset
from halfstar.sources.delimited import deduplicate_movie_entries, parse_movies
from halfstar.sources.models import (
    GENRE_CHANGES,
    upsert_effect,
    folded_events_table,
    fit_scoped_table,
)
from halfstar.sources.scratch import materialize
from halfstar.sources.store import DELETED, Store, Table

_CHANGES_SCHEMA = "movie_id long, line_id long, genres string, old_genres string"


def _get_or_create_table(store: Store, name: str, initial_rows: DataFrame) -> Table:
    """Return the named table, creating it from `initial_rows` if it does not exist."""
    table = store.table(name, initial_rows.schema)
    if table.newest() is None:
        table.write(initial_rows)
    return table


def _latest_entries(lines: DataFrame) -> DataFrame:
    """Return the title, genres and `line_id` of each movie's latest catalogue line."""
    return deduplicate_movie_entries(
        parse_movies(lines, ["line_id"]), ["line_id"], last=True
    )


def get_catalogue_table(data: Dataset, store: Store) -> Table:
    """Return the `catalogue` table, initializing it from `movies` if needed."""
    initial_rows = data.table("movies").withColumn("line_id", lit(None).cast("long"))
    return _get_or_create_table(store, "catalogue", initial_rows)


def get_rating_table(data: Dataset, store: Store) -> Table:
    """Return `current_ratings`, initialized from the latest `ratings` row per user and movie."""
    initial_rows = standings(loaded_entries(data.valid())).select(
        *RATING_COLUMNS, "event_id"
    )
    return _get_or_create_table(store, "current_ratings", initial_rows)


def apply_catalogue_lines(data: Dataset, store: Store, lines: DataFrame) -> DataFrame:
    """Upsert lines into the stored catalogue and return it, quarantining lines with no movie id."""
    rejected = (
        parse_movies(lines, lines.columns)
        .filter(isnull("movie_id"))
        .select(*lines.columns)
    )
    store.table("rejected_movie_lines").upsert(rejected, ["line_id"])

    catalogue = get_catalogue_table(data, store)
    applied_line_ids = catalogue.read().select(
        "movie_id", col("line_id").alias("applied")
    )
    entries = _latest_entries(lines)
    entries = entries.join(
        prefilter_by_keys(applied_line_ids, entries, ["movie_id"]), "movie_id", "left"
    )
    changes = entries.filter(isnull("applied") | (col("line_id") > col("applied")))
    catalogue.upsert(changes.select(*catalogue.schema.names), ["movie_id"])
    return catalogue.read()


def apply_ratings(
    data: Dataset, store: Store, feed: DataFrame, *loaded: DataFrame
) -> DataFrame:
    """Merge feed events and any ratings loaded from files into `current_ratings`, and return it."""
    events = event_entries(feed)
    rejected = feed.withColumn("reason", event_error()).filter(isnotnull("reason"))
    retractions = store.table("retractions", events.schema)
    rating_table, *_ = run_concurrently(
        data.spark,
        [
            lambda: get_rating_table(data, store),
            lambda: store.table("rejected_events").upsert(
                rejected.distinct(), ["event_id"]
            ),
            lambda: retractions.upsert(
                events.filter(isnull("rating")).distinct(), ["event_id"]
            ),
        ],
    )

    entries = stack(events, *map(loaded_entries, loaded))
    incoming = standings(
        entries.unionByName(prefilter_by_keys(retractions.read(), entries, PAIR))
    )
    existing = prefilter_by_keys(rating_table.read(), entries, PAIR).select(
        *PAIR, precedence().alias("held")
    )
    should_apply = when(isnull("held"), ~col("retracted")).otherwise(
        precedence() > col("held")
    )
    changes = incoming.join(existing, PAIR, "left").filter(should_apply)
    rating_table.upsert(
        changes.select(*rating_table.schema.names, col("retracted").alias(DELETED)),
        PAIR,
    )
    return rating_table.read()


def merge_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming lines into the stored catalogue, keeping the latest line per movie.

    Maintains the `catalogue` table, initialized from `movies`, and writes lines without a valid id
    to `rejected_movie_lines`. `outcome` compares each stored movie with its row in `movies`.
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    movies = data.table("movies")
    merged = apply_catalogue_lines(data, store, data.table("movie_lines"))
    entry = struct("title", "genres")
    original_entry = col("before")
    outcome = when(original_entry.isNull(), "inserted").when(
        entry == original_entry, "unchanged"
    )
    original_movies = movies.select("movie_id", entry.alias("before"))
    joined = merged.join(original_movies, "movie_id", "left")
    return joined.select(*movies.columns, outcome.otherwise("updated").alias("outcome"))


def merge_rating_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new ratings, updates and retractions into each user's current rating of each movie.

    Maintains the `current_ratings` table, initialized from `ratings`, and writes invalid events to
    `rejected_events`. Tombstones are stored in `retractions` so that a late-arriving older rating
    cannot restore a deleted user-movie pair.
    """
    data = Dataset(spark, data_dir)
    return apply_ratings(data, Store(spark, output_dir), data.table("rating_feed"))


def fold_in_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored user effects from the rating feed, holding mu and the movie effects fixed.

    Ratings folded in since the model was fitted are deduplicated and stored in `folded_events`.
    Returns the users those ratings updated or added. If the output directory has no model, one
    with the movie and user stages is fitted on `ratings` first.
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, output_dir, data.paths("ratings"))
    model = load_or_extend_model(data, store, STAGES_WITHOUT_GENRE, corrected=False)

    event_table = folded_events_table(store)
    events = (
        data.table("rating_feed")
        .filter(is_new_rating())
        .select(*event_table.schema.names)
    )
    existing_events = prefilter_by_keys(event_table.read(), events, ["event_id"])
    event_table.append(anti_join(events.distinct(), existing_events, ["event_id"]))
    events = event_table.read()

    residuals = model.up_to("movie").residualize(events)
    deltas = residuals.groupBy("user_id").agg(
        count("*").alias("n_new"), F.sum("residual").alias("added")
    )
    user_effect = model.effect("user")
    n = null_to_zero("n") + col("n_new")
    b_user_new = shrunk_mean(
        null_to_zero("total") + col("added"), n, user_effect.stage.lam
    )
    changes = materialize(
        deltas.join(
            prefilter_by_keys(user_effect.totals(), events, ["user_id"]),
            "user_id",
            "left",
        ).select(
            "user_id",
            null_to_zero("n").alias("n_old"),
            "n_new",
            col("effect").alias("b_user_old"),
            b_user_new.alias("b_user_new"),
        )
    )
    effect_columns = {"n": col("n_old") + col("n_new"), "effect": col("b_user_new")}
    upsert_effect(store, "user", changes.withColumns(effect_columns))
    return changes


def _compute_cell_deltas(
    model: Model, ratings: DataFrame, genre_changes: DataFrame
) -> DataFrame:
    """Compute the net change in rating count and residual sum for each affected user-genre cell."""
    affected_ratings = lookup_join(
        ratings, ["movie_id"], genre_changes, how="inner", n_rows=model.n
    )
    affected_ratings = model.up_to("user").residualize(affected_ratings, like=ratings)
    signed_genres = (
        struct(col(column).alias("genres"), lit(sign).alias("sign"))
        for column, sign in (("old_genres", -1), ("new_genres", 1))
    )
    by_cell = affected_ratings.select(
        "user_id", "residual", inline(array(*signed_genres))
    ).groupBy(*GENRE.keys)
    return by_cell.agg(
        F.sum("sign").alias("n_moved"),
        F.sum(col("sign") * col("residual")).alias("moved"),
    )


def _merge_genre_changes(
    changes_table: Table, lines: DataFrame, fitted_genres: DataFrame
) -> DataFrame:
    """Merge lines into the changes table, keeping each movie's latest and fit-time genres."""
    incoming = _latest_entries(lines).withColumn("is_new", lit(True))
    incoming = incoming.join(
        fitted_genres.toDF("movie_id", "old_genres"), "movie_id", "left"
    )
    combined = stack(changes_table.read().withColumn("is_new", lit(False)), incoming)
    return changes_table.write(
        combined.groupBy("movie_id").agg(
            F.max("line_id").alias("line_id"),
            max_by("genres", struct("line_id", "is_new")).alias("genres"),
            min_by("old_genres", "is_new").alias("old_genres"),
        )
    )


def refresh_genre_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored user-genre effects to reflect genre changes in the catalogue lines.

    The movie and user effects do not depend on genres, so moving the changed movies' residuals
    from their old user-genre cells to their new ones is equivalent to a full refit with the
    stored model's penalties. Changes accumulate across batches in `genre_changes` and are applied
    at scoring time. Returns the cells that have gained or lost a rating since the fit. Fails if
    the input ratings differ from those the model was fitted on.
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, output_dir, data.paths("ratings", "movies"))
    model = load_or_extend_model(data, store, corrected=False)
    ratings = get_fitted_ratings(data, model)
    lam = model.effect("genre").stage.lam

    changes_table = fit_scoped_table(store, "genre", GENRE_CHANGES, _CHANGES_SCHEMA)
    genre_changes = _merge_genre_changes(
        changes_table, data.table("movie_lines"), model.catalogue(data.genres())
    )
    genre_changes = genre_changes.filter(
        ~col("genres").eqNullSafe(col("old_genres"))
    ).drop("line_id")
    deltas = _compute_cell_deltas(
        model, ratings, genre_changes.withColumnRenamed("genres", "new_genres")
    )
    cells = model.effect("genre").attach(materialize(deltas))
    n_new = null_to_zero("n_genre") + col("n_moved")
    residual_sum = null_to_zero(col("b_genre") * (col("n_genre") + lam))
    b_new = when(n_new > 0, shrunk_mean(residual_sum + col("moved"), n_new, lam))
    changes = materialize(
        cells.select(
            *GENRE.keys,
            null_to_zero("n_genre").alias("n_old"),
            col("b_genre").alias("b_old"),
            n_new.alias("n_new"),
            b_new.alias("b_new"),
        )
    )
    updated_effects = changes.withColumnsRenamed({"n_new": "n", "b_new": "effect"})
    upsert_effect(store, "genre", updated_effects, changes_table)
    return changes
