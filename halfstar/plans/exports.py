"""End-to-end pipeline from a directory of zipped exports to a tuned and validated model."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, min_by, struct, when, xxhash64

from halfstar.functions.hashing import row_hash
from halfstar.operators.fitting import TunedModel, tune_model
from halfstar.operators.joins import lookup_join
from halfstar.operators.model import LambdaGrids
from halfstar.operators.profile import activity_curves, summarize
from halfstar.operators.split import TUNING_SEED, stratified_split, warm_holdout
from halfstar.plans.holdout import union_labelled_subsets
from halfstar.plans.tuning import publish_tuned_model
from halfstar.session import run_concurrently, create_small_df
from halfstar.sources import archives, delimited
from halfstar.sources.archives import DEFAULT_MEMBERS, ArchiveMembers
from halfstar.sources.dataset import RATING_COLUMNS
from halfstar.sources.scratch import materialize, released_afterwards
from halfstar.sources.store import Store

_SPLIT_NAMES = ("dev", "validation")
_SIDE_TABLES = ("rejected_archives", "rejected_lines", "catalogue", "descriptions")


def _description_key() -> Column:
    """Return a surrogate key that replaces title and genres while ratings are shuffled and split."""
    return when(isnotnull("title"), row_hash(["title", "genres"])).alias("description")


def _join_descriptions(ratings: DataFrame, descriptions: DataFrame) -> DataFrame:
    joined = lookup_join(ratings, ["movie_id", "description"], descriptions)
    return joined.select(*RATING_COLUMNS, "title", "genres")


class _ArchiveSource:
    """Extracts a directory of archives once and exposes the tables parsed from it."""

    def __init__(self, spark: SparkSession, folder: str, members: ArchiveMembers):
        unpacked = archives.unpack_folder(spark, folder, members)
        self._rejected = unpacked.rejected
        lines = unpacked.lines(loadable_only=True)
        self._rating_lines, movie_lines = (
            lines.filter(col("member_name") == name).drop("member_name")
            for name in (members.ratings, members.movies)
        )
        entries = delimited.parse_movies(movie_lines, ["path", "line_no"])
        first_entry = min_by(struct("title", "genres"), "line_no").alias("entry")
        per_archive = entries.groupBy("path", "movie_id").agg(first_entry)
        self._catalogues = materialize(
            per_archive.select("path", "movie_id", "entry.*")
        )

    def ratings(self) -> DataFrame:
        """Return all loadable ratings with the movie's first `description` in the same archive."""
        archive_key = xxhash64("path").alias("archive")
        ratings = delimited.parse_ratings(
            self._rating_lines.select(archive_key, "line"), ["archive"]
        )
        description_keys = self._catalogues.select(
            archive_key, "movie_id", _description_key()
        )
        return lookup_join(ratings, ["archive", "movie_id"], description_keys).drop(
            "archive"
        )

    def side_tables(self) -> list[DataFrame]:
        """Return the tables listed in `_SIDE_TABLES`, in the same order."""
        return [
            self._rejected,
            delimited.get_rejected_lines(self._rating_lines),
            delimited.deduplicate_movie_entries(
                self._catalogues, ["path"], last=False
            ).drop("path"),
            self._catalogues.drop("path").distinct().select("*", _description_key()),
        ]


def _split_dev_validation(
    store: Store, folder: str, members: ArchiveMembers
) -> list[DataFrame]:
    if store.is_done(*_SPLIT_NAMES, *_SIDE_TABLES):
        return [store.read(name) for name in _SPLIT_NAMES]
    with released_afterwards():
        source = _ArchiveSource(store.spark, folder, members)
        write_side_tables = partial(store.steps, _SIDE_TABLES, source.side_tables)
        splits, (*_, descriptions) = run_concurrently(
            store.spark, [lambda: warm_holdout(source.ratings()), write_side_tables]
        )
        return store.steps(
            _SPLIT_NAMES,
            lambda: [_join_descriptions(df, descriptions) for df in splits],
        )


def _split_train_tune(store: Store, dev: DataFrame) -> list[DataFrame]:
    def build_splits() -> list[DataFrame]:
        flagged = stratified_split(
            dev.select(*RATING_COLUMNS, _description_key()), TUNING_SEED
        )
        descriptions = store.read("descriptions")
        return [
            _join_descriptions(flagged.filter(condition), descriptions)
            for condition in ("NOT held", "held")
        ]

    with released_afterwards():
        return store.steps(["train", "tune"], build_splits)


def prepare_rating_sets(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    members: ArchiveMembers = DEFAULT_MEMBERS,
) -> DataFrame:
    """Load a directory of zipped exports and split it into development and validation sets.

    Samples 10% of each rating stratum for validation; sampled rows whose user or movie would be
    missing from the development set are moved back to it. Writes `dev` and `validation`, and
    quarantines unloadable input, including hidden and empty files, in `rejected_archives` and
    `rejected_lines`. `descriptions` holds every distinct title and genres pair for a movie.
    `catalogue` holds each movie's entry from the first archive (by path) that lists it, so the
    output directory can be used as input to other jobs.
    """
    store = Store(spark, output_dir, inputs=[archive_dir], settings=members)
    dev, validation = _split_dev_validation(store, archive_dir, members)
    return union_labelled_subsets(dev=dev, validation=validation)


def archive_to_tuned_model(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    members: ArchiveMembers = DEFAULT_MEMBERS,
    grids: LambdaGrids = LambdaGrids(),
) -> DataFrame:
    """Load, split and profile the zipped exports, then tune, publish and validate the model.

    Writes the outputs of `prepare_rating_sets` and `train_tuned_model`, plus `train`, `tune`,
    `dev_summary` and `dev_activity_curves`. A rerun on the same archives resumes from the last
    completed table. Returns the tuning curves, with the validation RMSE for each selected penalty.
    """
    store = Store(spark, output_dir, inputs=[archive_dir], settings=members)
    dev, validation = _split_dev_validation(store, archive_dir, members)

    def profile_ratings() -> tuple[int, int]:
        tables = ["dev_summary", "dev_activity_curves"]
        summary, _ = store.steps(tables, lambda: [summarize(dev), activity_curves(dev)])
        n_validation = validation.count()
        return n_validation, n_validation + summary.first().n_ratings

    def tune() -> TunedModel:
        return tune_model(*_split_train_tune(store, dev), grids.stages(), store=store)

    row_counts, tuned = run_concurrently(spark, [profile_ratings, tune])
    errors = publish_tuned_model(tuned, validation, store)
    rows = [("mean", 0.0, None, True, errors["mean"].rmse, *row_counts)]
    for stage, curve in tuned.curves.items():
        for point in curve.eligible:
            is_best = point == curve.best
            validation_rmse = errors[stage].rmse if is_best else None
            rows.append(
                (stage, point.lam, point.rmse, is_best, validation_rmse, *row_counts)
            )
    return create_small_df(
        spark,
        rows,
        """stage string, lam double, tuning_rmse double, chosen boolean, validation_rmse double,
        n_validation long, n_ratings long""",
    )
