"""Jobs that compute the metrics and chart data for the model report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, concat, concat_ws, lit, when

from halfstar.functions.metrics import error_margin
from halfstar.operators.fitting import TuningCurve
from halfstar.operators.joins import stack
from halfstar.operators.profile import activity_curves, summarize
from halfstar.operators.smoothing import smooth_loess
from halfstar.plans.fits import tuned_model, tuning_curves
from halfstar.plans.tuning import build_curve_table, compute_warm_errors
from halfstar.session import run_concurrently, create_small_df
from halfstar.sources.dataset import Dataset
from halfstar.sources.store import Store

# Decimal places in the report: for results (the mean and validation errors) and for tuning errors.
RESULT_DECIMALS = 4
TUNING_DECIMALS = 5

_TITLE_COLUMNS = ("most_rated", "least_rated")


def report_activity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for the distributions of rating counts per user and per movie."""
    return activity_curves(Dataset(spark, data_dir).valid())


def report_tuning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for each stage's tuning RMSE by penalty, with a LOESS trend."""
    points = build_curve_table(spark, tuning_curves(Dataset(spark, data_dir)))
    return smooth_loess(
        points.filter("eligible").drop("eligible"), "lam", "rmse", by=["stage"]
    )


def _stage_summary(spark: SparkSession, curves: dict[str, TuningCurve]) -> DataFrame:
    rmse = col("rmse")
    by_stage = build_curve_table(spark, curves).groupBy("stage")
    return by_stage.agg(
        F.max(when(col("chosen"), col("lam"))).alias("lambda"),
        bround(F.max(when(col("lam") == 0, rmse)), TUNING_DECIMALS).alias("rmse_zero"),
        bround(F.min(rmse), TUNING_DECIMALS).alias("rmse_best"),
    )


def sweep_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage's selected penalty and its unregularised and best tuning RMSE."""
    return _stage_summary(spark, tuning_curves(Dataset(spark, data_dir)))


def report_figures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute every metric in the report, rounded half to even to its display precision.

    Includes the development set summary, the penalty and tuning errors of each stage, the
    validation errors and the error margin. Writes `report_figures`.
    """
    data = Dataset(spark, data_dir)
    dev = data.valid().unionByName(data.valid("tuning_ratings"))
    summary = summarize(dev, data.table("movies")).withColumn(
        "mu", bround("mu", RESULT_DECIMALS)
    )
    summary_row, tuned = run_concurrently(
        spark, [summary.first, lambda: tuned_model(data)]
    )
    summary_metrics = [
        (name, None, value) if name in _TITLE_COLUMNS else (name, value, None)
        for name, value in summary_row.asDict().items()
    ]
    stage_metrics = _stage_summary(spark, tuned.curves).unpivot(
        "stage", None, "figure", "number"
    )
    errors = compute_warm_errors(
        tuned.model, data.valid("validation_ratings"), data.genres()
    )
    errors = create_small_df(spark, errors.collect(), errors.schema.toDDL())
    metrics = stack(
        create_small_df(
            spark, summary_metrics, "metric string, number double, title string"
        ),
        stage_metrics.select(
            concat_ws("_", "figure", "stage").alias("metric"), "number"
        ),
        errors.select(
            concat(lit("rmse_"), "model").alias("metric"),
            bround("rmse", RESULT_DECIMALS).alias("number"),
        ),
        errors.filter(col("model") == tuned.model.effects[-1].name).select(
            lit("error_band").alias("metric"), error_margin(col("rmse")).alias("number")
        ),
    )
    return Store(spark, output_dir).write("report_figures", metrics.coalesce(1))
