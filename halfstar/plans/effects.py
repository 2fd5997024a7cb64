"""Jobs that estimate the model's effects and additional effects outside the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    count,
    isnotnull,
    lit,
    sqrt,
    trunc,
    var_pop,
    when,
)

from halfstar.functions.catalogue import genre_labels, movie_age, release_year
from halfstar.functions.metrics import null_to_zero, rmse, shrunk_mean
from halfstar.operators.dense import fit_least_squares
from halfstar.operators.joint import fit_jointly
from halfstar.operators.labels import compute_label_effects
from halfstar.operators.model import GENRE, MOVIE, Model
from halfstar.operators.profile import union_entities
from halfstar.plans.fits import STAGES_WITHOUT_GENRE, load_or_fit_model
from halfstar.session import create_small_df
from halfstar.sources.dataset import Dataset
from halfstar.sources.store import Store


def _last_effect_table(model: Model) -> DataFrame:
    effect = model.effects[-1]
    n = col(f"n_{effect.name}").alias("n")
    b_basic = effect.unshrunk().alias("b_basic")
    return effect.named().select(*effect.stage.keys, n, b_basic, f"b_{effect.name}")


def effect_movie(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Estimate each movie's deviation from the global mean, with and without regularisation."""
    return _last_effect_table(
        load_or_fit_model(Dataset(spark, data_dir), model_dir, [MOVIE])
    )


def effect_user(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Estimate each user's bias after removing movie effects, with and without regularisation."""
    return _last_effect_table(
        load_or_fit_model(Dataset(spark, data_dir), model_dir, STAGES_WITHOUT_GENRE)
    )


def effect_genre(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Estimate each user's bias per rated genre combination, with and without regularisation."""
    return _last_effect_table(load_or_fit_model(Dataset(spark, data_dir), model_dir))


def effect_single_genre(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Estimate each user's bias per genre label after removing the movie and user effects."""
    data = Dataset(spark, data_dir)
    model = load_or_fit_model(data, model_dir)
    return compute_label_effects(model.effect("genre"), data.labels(), model.n)


def residualize_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute each rating's residual after each stage of the model. Writes `residuals`."""
    data = Dataset(spark, data_dir)
    model = load_or_fit_model(data, model_dir)
    residual_cols = (
        (col("rating") - prediction).alias(f"residual_{stage}")
        for stage, prediction in model.depths().items()
    )
    scored = model.attach(data.valid(), data.genres())
    scored = scored.select("user_id", "movie_id", "genres", "rating", *residual_cols)
    return Store(spark, output_dir).write("residuals", scored)


def effect_movie_age(
    spark: SparkSession,
    data_dir: str,
    lam: float = GENRE.lam,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit an extra effect for years since release and compare validation RMSE at each age."""
    data = Dataset(spark, data_dir)
    model = load_or_fit_model(data, model_dir)
    movies = data.table("movies").select(
        "movie_id", "genres", release_year().alias("release_year")
    )

    # Union both tables so they share the effect joins. Only the year of `rated_at` is needed.
    def load_split(table: str) -> DataFrame:
        return data.valid(table).withColumns(
            {"rated_at": trunc("rated_at", "year"), "fitted": lit(table == "ratings")}
        )

    residuals = model.residualize(
        load_split("ratings").union(load_split("validation_ratings")), movies
    )
    with_age = residuals.withColumn("age", movie_age()).filter(isnotnull("age"))
    train_residual, validation_residual = (
        when(col("fitted") == is_train, col("residual")) for is_train in (True, False)
    )
    b_age = shrunk_mean(F.sum(train_residual), count(train_residual), lam)
    age_stats = with_age.groupBy("age").agg(
        count(train_residual).alias("n"),
        b_age.alias("b_age"),
        count(validation_residual).alias("n_scored"),
        rmse(validation_residual).alias("rmse_before"),
        sqrt(
            var_pop(validation_residual) + (avg(validation_residual) - b_age) ** 2
        ).alias("rmse_after"),
    )
    return age_stats.filter("n > 0")


def fit_joint_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_iterations: int = 500,
) -> DataFrame:
    """Fit the movie and user effects jointly until convergence, instead of in one sequential pass.

    Checkpoints every iteration and resumes from the latest on rerun. Writes `joint_report` with the
    iteration count, convergence status and an error bound that holds for every effect. Raises if
    the fit has not converged after `max_iterations`, rather than returning inaccurate effects.
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, output_dir, data.paths("ratings"))
    fit = fit_jointly(data.valid(), store, max_iterations=max_iterations)
    report = [(fit.mu, fit.iterations, fit.settled, fit.error_bound)]
    schema = "mu double, iterations int, settled boolean, error_bound double"
    store.write("joint_report", create_small_df(spark, report, schema))
    if not fit.settled:
        raise RuntimeError(
            f"The effects have not settled after {fit.iterations} iterations. Run again with a "
            f"higher limit and the output folder {store.folder} to go on from there."
        )
    return union_entities(fit.users, fit.movies)


def predict_new_movie_effect(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = 1.0,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict movie effects from genre labels, including for unrated (cold-start) movies.

    Fits a ridge regression on the rated movies. Writes `label_weights`, where the row with a null
    genre holds the intercept.
    """
    data = Dataset(spark, data_dir)
    labels = data.labels()
    effects = load_or_fit_model(data, model_dir, [MOVIE]).effect("movie").named()
    movies = data.genres().withColumn("labels", genre_labels(labels))
    movies = movies.join(effects, "movie_id", "left")
    features = [array_contains("labels", label).cast("double") for label in labels]
    rated_movies = movies.filter(isnotnull("b_movie"))
    intercept, weights = fit_least_squares(
        rated_movies, features, col("b_movie"), penalty
    )

    coefficients = [(None, intercept), *zip(labels, weights)]
    label_weights = create_small_df(spark, coefficients, "genre string, weight double")
    Store(spark, output_dir).write("label_weights", label_weights)
    estimate = sum(
        (weight * feature for weight, feature in zip(weights, features)), lit(intercept)
    )
    return movies.select(
        "movie_id",
        null_to_zero("n_movie").alias("n"),
        "b_movie",
        estimate.alias("b_predicted"),
    )
