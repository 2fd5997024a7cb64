"""Jobs that evaluate the model on held-out ratings."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    lit,
    when,
)

from halfstar.functions.hashing import hash_bucket
from halfstar.functions.metrics import error_margin, null_to_zero, format_rmse, rmse
from halfstar.operators.dense import fit_least_squares
from halfstar.operators.evaluation import bootstrap_errors, model_errors, ndcg
from halfstar.operators.joins import stack
from halfstar.operators.labels import attach_label_sum, build_label_vectors
from halfstar.operators.model import is_warm
from halfstar.operators.ordering import number_duplicates
from halfstar.operators.refits import MAX_FITS, FitSpec, Refits
from halfstar.operators.skew import HotKeys
from halfstar.operators.sparse import rating_pairs
from halfstar.plans.fits import (
    load_or_fit_model,
    fit_default_model,
    load_or_extend_model,
)
from halfstar.plans.tuning import compute_warm_errors
from halfstar.session import create_small_df
from halfstar.sources.dataset import Dataset
from halfstar.sources.scratch import materialize, materialize_with
from halfstar.sources.store import Store

# Lower bounds of the support buckets, in training rows per key.
SUPPORT_BANDS = (0, 1, 2, 5, 20, 200)


def _with_result_line(errors: DataFrame) -> DataFrame:
    return errors.withColumn("line", format_rmse(col("model"), col("rmse")))


def validation_errors(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report validation RMSE for the global mean baseline and after each effect is added.

    Only rows whose user and movie appear in training are scored, so all stages use the same rows.
    """
    data = Dataset(spark, data_dir)
    model = load_or_fit_model(data, model_dir)
    return _with_result_line(
        compute_warm_errors(model, data.valid("validation_ratings"), data.genres())
    )


def compare_basic_regularized(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare validation RMSE with and without regularisation at each stage.

    Checkpoints each stage and resumes from the checkpoints on rerun. Writes `comparison`, which
    includes a formatted result line per model.
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, output_dir, data.paths("ratings", "movies"))
    model = fit_default_model(data, store=store)
    stage_predictions = model.depths()
    predictions = {"mean": stage_predictions["mean"]}
    for previous_prediction, effect in zip(stage_predictions.values(), model.effects):
        predictions[f"{effect.name}_basic"] = previous_prediction + null_to_zero(
            effect.unshrunk()
        )
        predictions[effect.name] = stage_predictions[effect.name]
    scored = model.attach(data.valid("validation_ratings"), data.genres()).filter(
        is_warm()
    )
    errors = _with_result_line(model_errors(scored, predictions))
    return store.write("comparison", errors).drop("line")


def compare_genre_models(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare the validation RMSE of genre combination effects and summed genre label effects."""
    data = Dataset(spark, data_dir)
    model = load_or_fit_model(data, model_dir)
    labels = data.labels()
    label_vectors = materialize(
        build_label_vectors(model.effect("genre"), labels, model.n)
    )
    validation = data.valid("validation_ratings")
    scored = model.attach(validation, data.genres())
    scored = attach_label_sum(
        scored, label_vectors, labels, HotKeys(validation, ["user_id"]), model.n
    )
    stage_predictions = model.depths()
    predictions = {
        "none": stage_predictions["user"],
        "combination": stage_predictions["genre"],
        "labels": stage_predictions["user"] + col("b_labels"),
    }
    return model_errors(scored, predictions)


def error_by_support(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report validation RMSE bucketed by the number of training ratings behind each effect."""
    data = Dataset(spark, data_dir)
    model = load_or_fit_model(data, model_dir)

    def support_bucket(stage: str) -> Column:
        matching_bounds = (
            when(null_to_zero(f"n_{stage}") >= lower, lower) for lower in SUPPORT_BANDS
        )
        return greatest(*matching_bounds).alias(stage)

    scored = model.residualize(data.valid("validation_ratings"), data.genres())
    bucketed = scored.select(
        "rating", "residual", *(support_bucket(effect.name) for effect in model.effects)
    )
    per_effect = bucketed.unpivot(
        ["rating", "residual"], None, "effect", "support_from"
    )
    return per_effect.groupBy("effect", "support_from").agg(
        count("*").alias("n"),
        rmse(col("residual")).alias("rmse"),
        rmse(col("rating") - model.mean()).alias("rmse_mean"),
    )


def prediction_calibration(
    spark: SparkSession,
    data_dir: str,
    bin_width: float = 0.5,
    model_dir: str | None = None,
) -> DataFrame:
    """Report calibration and the share of ratings within the error margin per prediction bin."""
    data = Dataset(spark, data_dir)
    model = load_or_fit_model(data, model_dir)
    scored = model.residualize(data.valid("validation_ratings"), data.genres())
    residual = col("residual")
    scored, global_metrics = materialize_with(
        scored.filter(is_warm()).select("rating", "prediction", "residual"),
        band=error_margin(rmse(residual)),
    )
    margin = lit(global_metrics["band"]).cast("double")
    bin_from = floor(col("prediction") / bin_width) * float(bin_width)
    return scored.groupBy(bin_from.alias("bin_from")).agg(
        count("*").alias("n"),
        avg("prediction").alias("mean_prediction"),
        avg("rating").alias("mean_rating"),
        rmse(residual).alias("rmse"),
        margin.alias("error_band"),
        avg((F.abs(residual) <= margin).cast("double")).alias("within_band_share"),
    )


def bootstrap_rmse_interval(
    spark: SparkSession,
    data_dir: str,
    resamples: int = 256,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the validation RMSE at each stage."""
    data = Dataset(spark, data_dir)
    model = load_or_fit_model(data, model_dir)
    validation = number_duplicates(
        data.valid("validation_ratings").select("user_id", "movie_id", "rating")
    )
    scored = model.attach(materialize(validation), data.genres())
    return bootstrap_errors(scored, model.depths(), validation.columns, resamples)


def ranking_quality(
    spark: SparkSession, data_dir: str, k: int = 10, model_dir: str | None = None
) -> DataFrame:
    """Compute NDCG@k for popularity and effect-based rankings of each user's validation movies."""
    data = Dataset(spark, data_dir)
    validation = data.valid("validation_ratings")
    pairs = rating_pairs(validation).withColumnRenamed("rating", "gain")
    rankers = {
        "popularity": null_to_zero("n_movie"),
        "movie": null_to_zero("b_movie"),
        "genre": null_to_zero("b_movie") + null_to_zero("b_genre"),
    }
    scored = load_or_fit_model(data, model_dir).attach(
        pairs, data.genres(), like=validation
    )
    return ndcg(scored, rankers, k)


def blend_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a weight per effect on the tuning set and evaluate the blend on the validation set.

    Writes `blend_weights` next to the stored model, whose training data should exclude the tuning rows.
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, output_dir, data.paths("ratings", "movies"))
    model = load_or_extend_model(data, store)
    effects = {
        f"w_{effect.name}": null_to_zero(f"b_{effect.name}") for effect in model.effects
    }
    tuning = model.attach(data.valid("tuning_ratings"), data.genres())
    centred_rating = null_to_zero(col("rating") - model.mean())
    intercept, weights = fit_least_squares(
        tuning, list(effects.values()), centred_rating
    )
    coefficients = {"intercept": intercept, **dict(zip(effects, weights))}
    schema = ", ".join(f"{name} double" for name in coefficients)
    store.write(
        "blend_weights", create_small_df(spark, [list(coefficients.values())], schema)
    )

    weighted_sum = sum(coefficients[name] * effect for name, effect in effects.items())
    return model.residualize(data.valid("validation_ratings"), data.genres()).agg(
        *(lit(value).alias(name) for name, value in coefficients.items()),
        rmse(col("rating") - model.mean() - intercept - weighted_sum).alias(
            "rmse_blend"
        ),
        rmse(col("residual")).alias("rmse_plain"),
        count("*").alias("n_scored"),
    )


def cross_validate_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Compute an out-of-fold prediction for every rating.

    Folds are assigned by row hash, so exact duplicates cannot leak across folds. Writes
    `fold_predictions`, and `fold_errors` with the per-fold RMSE and the overall RMSE (null fold).
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    ratings, fold = data.valid(), col("fold")
    ratings = ratings.withColumn(
        "fold", (hash_bucket(ratings.columns, folds, seed) + 1).cast("int")
    )

    def predict_folds(fold_ids: tuple[int, ...]) -> DataFrame:
        refits = Refits.of(
            ratings,
            data.genres(),
            [FitSpec(fold != holdout_fold) for holdout_fold in fold_ids],
        )
        scored = refits.attach_own(when(fold.isin(*fold_ids), fold - fold_ids[0]))
        return scored.select(
            *ratings.columns, Refits.depths()["genre"].alias("prediction")
        )

    batches = map(predict_folds, batched(range(1, folds + 1), MAX_FITS))
    predictions = store.write("fold_predictions", stack(*batches))
    rmse_col = rmse(col("rating") - col("prediction")).alias("rmse")
    store.write(
        "fold_errors", predictions.rollup("fold").agg(count("*").alias("n"), rmse_col)
    )
    return predictions


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each year's ratings with a model fitted on all prior years, simulating production use."""
    data = Dataset(spark, data_dir)
    year = col("test_year")
    ratings = (
        data.valid()
        .withColumn("test_year", F.year("rated_at"))
        .filter(year.isNotNull())
    )
    ratings = ratings.drop("rated_at")
    counts_by_year = dict(ratings.groupBy(year).count().collect())

    def backtest(years: list[int]) -> DataFrame:
        refits = Refits.of(
            ratings, data.genres(), [FitSpec(year < test_year) for test_year in years]
        )
        fit_index = (array_position(lit(years), year) - 1).cast("int")
        n_train = [
            sum(
                n
                for rating_year, n in counts_by_year.items()
                if rating_year < test_year
            )
            for test_year in years
        ]
        rmse_cols = (
            rmse(col("rating") - prediction).alias(f"rmse_{stage}")
            for stage, prediction in Refits.depths().items()
        )
        scored = refits.attach_own(when(year.isin(years), fit_index))
        return scored.groupBy(year).agg(
            get(lit(n_train), fit_index).cast("long").alias("n_train"),
            count("*").alias("n_test"),
            count_if(Refits.is_cold()).alias("n_cold"),
            *rmse_cols,
        )

    test_years = sorted(counts_by_year)[1:]
    schema = "test_year int, n_train long, n_test long, n_cold long"
    schema += "".join(f", rmse_{stage} double" for stage in Refits.depths())
    batches = (
        backtest(test_years[i : i + MAX_FITS])
        for i in range(0, len(test_years), MAX_FITS)
    )
    return stack(create_small_df(spark, [], schema), *batches)
