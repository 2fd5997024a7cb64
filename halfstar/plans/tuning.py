"""Jobs that tune the model's regularization penalties."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import batched, product

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, count, count_if, explode, lit, sequence

from halfstar.functions.metrics import rmse
from halfstar.functions.ratings import is_valid
from halfstar.operators.evaluation import model_errors
from halfstar.operators.fitting import TuningCurve, TunedModel
from halfstar.operators.model import (
    GENRE,
    MOVIE,
    USER,
    LambdaGrids,
    Model,
    RangeSearch,
    Stage,
    is_warm,
)
from halfstar.operators.refits import MAX_FITS, FitSpec, Refits
from halfstar.plans.fits import tuned_model, tuning_curves
from halfstar.session import run_concurrently, create_small_df
from halfstar.sources.dataset import RATING_TABLES, Dataset
from halfstar.sources.models import commit_model
from halfstar.sources.store import Store

_CURVES_SCHEMA = "stage string, lam double, rmse double, n_scored long, eligible boolean, chosen boolean"
_RANGES_SCHEMA = "stage string, first double, last double, lam double, at_edge boolean"


def build_curve_table(spark: SparkSession, curves: dict[str, TuningCurve]) -> DataFrame:
    """Return one row per tuning curve point; `chosen` marks each stage's refit penalty."""
    rows = [
        (stage, *point, point == curve.best)
        for stage, curve in curves.items()
        for point in curve.points
    ]
    return create_small_df(spark, rows, _CURVES_SCHEMA)


def compute_warm_errors(
    model: Model, validation: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Compute the error at each model depth, excluding cold-start users and movies."""
    return model_errors(
        model.attach(validation, catalogue).filter(is_warm()), model.depths()
    )


def publish_tuned_model(
    tuned: TunedModel,
    validation: DataFrame,
    store: Store,
    catalogue: DataFrame | None = None,
) -> dict[str, Row]:
    """Commit a model tuned in `store`, and write its tuning curves and validation errors."""

    def build_outputs() -> list[DataFrame]:
        curves = build_curve_table(store.spark, tuned.curves)
        return [curves, compute_warm_errors(tuned.model, validation, catalogue)]

    commit_model(tuned.model, store)
    _, errors = store.steps(
        ["tuning_curves", "validation_errors"], build_outputs, tuned.curves
    )
    return {row.model: row for row in errors.collect()}


def train_tuned_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grids: LambdaGrids = LambdaGrids(),
) -> DataFrame:
    """Tune, refit and publish the three effects, and report the validation error at each depth.

    Each stage is tuned on `tuning_ratings` and refitted on its union with `ratings`; validation
    rows are only scored. Writes the model, `tuning_curves`, `validation_errors`, and `input_counts`
    with the number of invalid rows dropped. Interrupted runs resume from the last completed step.
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, output_dir, data.paths(*RATING_TABLES, "movies"))

    def count_input_rows() -> DataFrame:
        by_table = data.all_ratings().groupBy("table_name")
        return by_table.agg(
            count("*").alias("n_rows"), count_if(~is_valid()).alias("n_invalid")
        )

    tune = partial(tuned_model, data, grids.stages(), store)
    tuned, _ = run_concurrently(
        spark, [tune, lambda: store.step("input_counts", count_input_rows)]
    )
    errors = publish_tuned_model(
        tuned, data.valid("validation_ratings"), store, data.genres()
    )
    best_by_stage = {
        stage: (curve.best.lam, curve.best.rmse)
        for stage, curve in tuned.curves.items()
    }
    rows = [
        (stage, *best_by_stage.get(stage, (None, None)), error.rmse, error.n_scored)
        for stage, error in errors.items()
    ]
    schema = "stage string, lam double, tuning_rmse double, validation_rmse double, n_scored long"
    return create_small_df(spark, rows, schema)


def find_lambda_ranges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    search: RangeSearch = RangeSearch(),
) -> DataFrame:
    """Tune each stage's penalty with a coarse-to-fine search, and publish the model.

    Unless given a range, each stage scores a coarse grid and then every step between the best
    point's neighbours. `at_edge` flags a penalty that is the lowest or highest allowed, meaning
    the optimum may be out of bounds. Writes the model, `tuning_curves`, `validation_errors`, and
    `lambda_ranges` with each stage's range and selected penalty.
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, output_dir, data.paths(*RATING_TABLES, "movies"))
    tuned = tuned_model(data, search.stages(), store)
    errors = publish_tuned_model(
        tuned, data.valid("validation_ratings"), store, data.genres()
    )
    ranges, rows = [], []
    for stage, curve in tuned.curves.items():
        min_lam, max_lam = curve.searched
        ranges.append((stage, min_lam, max_lam, curve.best.lam, curve.at_edge))
        for point in curve.points:
            is_best = point == curve.best
            diagnostics = (
                (curve.at_edge, errors[stage].rmse) if is_best else (False, None)
            )
            in_range = min_lam <= point.lam <= max_lam
            rows.append((stage, point.lam, point.rmse, in_range, is_best, *diagnostics))
    store.write("lambda_ranges", create_small_df(spark, ranges, _RANGES_SCHEMA))
    return create_small_df(
        spark,
        rows,
        """stage string, lam double, tuning_rmse double, in_range boolean, chosen boolean,
        at_edge boolean, validation_rmse double""",
    )


def _sweep_last_stage(
    data: Dataset, stages: Sequence[Stage], store: Store | None = None
) -> DataFrame:
    """Return the last stage's tuning curve, holding the earlier stages' penalties fixed."""
    curves = tuning_curves(
        data, [*(stage.fixed() for stage in stages[:-1]), stages[-1]], store
    )
    points = build_curve_table(data.spark, curves).drop("stage")
    return points.withColumn("chosen", col("chosen") & col("rmse").isNotNull())


def sweep_movie(
    spark: SparkSession, data_dir: str, lams: Sequence[float] = MOVIE.grid
) -> DataFrame:
    """Score every candidate penalty of the movie effect on the tuning rows of known movies."""
    return _sweep_last_stage(Dataset(spark, data_dir), [MOVIE.searching(lams)]).drop(
        "eligible"
    )


def sweep_user(
    spark: SparkSession, data_dir: str, lams: Sequence[float] = USER.grid
) -> DataFrame:
    """Score every candidate penalty of the user effect on the tuning rows of known users."""
    return _sweep_last_stage(
        Dataset(spark, data_dir), [MOVIE, USER.searching(lams)]
    ).drop("eligible")


def sweep_genre(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lams: Sequence[float] = GENRE.grid,
) -> DataFrame:
    """Score every candidate penalty of the user-genre effect on all tuning rows.

    Penalty 0 is reported as a baseline and cannot be selected. The movie and user stages are
    checkpointed for reuse by later runs.
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, output_dir, data.paths("ratings", "tuning_ratings", "movies"))
    return _sweep_last_stage(data, [MOVIE, USER, GENRE.searching(lams)], store)


def sweep_joint_grid(
    spark: SparkSession,
    data_dir: str,
    lams_movie: Sequence[float] = (0.0, 2.0, 5.0),
    lams_user: Sequence[float] = (0.0, 5.0, 10.0),
    lams_genre: Sequence[float] = (6.0, 9.0, 12.0),
) -> DataFrame:
    """Run a grid search over the three penalties, holding the tuning rows out of every fit.

    This cross-checks the stagewise tuning results. All combinations for a batch of up to
    `MAX_FITS` movie penalties share two passes over the ratings and one over the tuning rows.
    """
    data = Dataset(spark, data_dir)
    user_genre_grid = list(product(lams_user, lams_genre))
    rmse_array = array(
        *(
            rmse(col("rating") - Refits.depths(*lams)["genre"])
            for lams in user_genre_grid
        )
    )
    points = []
    for batch in batched(lams_movie, MAX_FITS):
        refits = Refits.of(
            data.valid(), data.genres(), [FitSpec(lit(True), lam) for lam in batch]
        )
        fit_ids = explode(sequence(lit(0), lit(len(batch) - 1)))
        scored = refits.attach(
            data.valid("tuning_ratings").withColumn("fit", fit_ids), col("fit")
        )
        metric_rows = scored.groupBy("fit").agg(rmse_array, count("*")).collect()
        metrics_by_fit = {fit_id: metrics for fit_id, *metrics in metric_rows}
        for fit_id, lam_movie in enumerate(batch):
            errors, n_scored = metrics_by_fit.get(
                fit_id, ([None] * len(user_genre_grid), 0)
            )
            points += [
                (error, (lam_movie, *lams), n_scored)
                for lams, error in zip(user_genre_grid, errors)
            ]
    best = min((point for point in points if point[0] is not None), default=None)
    return create_small_df(
        spark,
        [(*lams, error, n, (error, lams, n) == best) for error, lams, n in points],
        """lam_movie double, lam_user double, lam_genre double, rmse double, n_scored long,
        chosen boolean""",
    )
