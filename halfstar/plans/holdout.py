"""Jobs that create and repair holdout splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from halfstar.operators import split
from halfstar.operators.joins import stack
from halfstar.sources.dataset import RATING_COLUMNS, Dataset
from halfstar.sources.store import Store


def union_labelled_subsets(**subsets: DataFrame) -> DataFrame:
    """Union the given DataFrames, adding a `subset` column with each one's name."""
    return stack(*(df.withColumn("subset", lit(name)) for name, df in subsets.items()))


def split_quantile_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the rating quartile strata, including the holdout size for each."""
    ratings = Dataset(spark, data_dir).valid()
    strata = split.Strata.of(ratings)
    lower, upper = strata.bounds(col("stratum"))
    stratum_stats = ratings.groupBy(strata.number().alias("stratum")).agg(
        count("*").alias("n"), avg("rating").alias("mean_rating")
    )
    return stratum_stats.select(
        "stratum",
        lower.alias("lower_bound"),
        upper.alias("upper_bound"),
        "n",
        "mean_rating",
        split.holdout_size(col("n")).alias("quota"),
    )


def split_stratified(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = split.TUNING_SEED,
) -> DataFrame:
    """Hold out a reproducible 10% sample of each rating stratum for tuning.

    The tuning set may contain users or movies unseen in training. Writes `train` and `tune`.
    """
    flagged = split.stratified_split(Dataset(spark, data_dir).valid(), seed)
    train, tune = Store(spark, output_dir).write_all(
        train=flagged.filter(~col("held")).drop("held"),
        tune=flagged.filter("held").drop("held"),
    )
    return union_labelled_subsets(train=train, tune=tune)


def split_warm_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = split.VALIDATION_SEED,
) -> DataFrame:
    """Sample a stratified validation set with no cold-start users or movies.

    Writes `dev` and `validation`.
    """
    dev, validation = split.warm_holdout(Dataset(spark, data_dir).valid(), seed)
    dev, validation = Store(spark, output_dir).write_all(dev=dev, validation=validation)
    return union_labelled_subsets(dev=dev, validation=validation)


def repair_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Move validation rows with a cold-start user or movie to the development set.

    Writes `dev` and `validation`, then verifies on the written tables that no such rows remain.
    """
    data = Dataset(spark, data_dir)
    dev, validation = split.repair_holdout(
        data.table("ratings"), data.table("validation_ratings")
    )
    dev, validation = Store(spark, output_dir).write_all(dev=dev, validation=validation)
    n_cold = split.flag_warm(validation, dev).filter(~col("warm")).count()
    if n_cold:
        raise RuntimeError(
            f"{n_cold} validation rows have a user or movie that dev lacks."
        )
    combined = union_labelled_subsets(
        dev=dev, validation=validation.withColumn("moved", lit(False))
    )
    return combined.select(*RATING_COLUMNS, "subset", "moved")
