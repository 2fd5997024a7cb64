"""Model terms for training ratings are computed in user blocks, without an aggregate table."""

from pyspark.sql.functions import col, when

from halfstar.operators import refits
from halfstar.operators.refits import FitSpec, Refits
from tests.compare import assert_rows_equal


def test_block_predictions_match_join_predictions_with_skewed_user(spark, monkeypatch):
    monkeypatch.setattr(refits, "RATINGS_PER_BLOCK", 2000)
    ratings = spark.range(12_000).selectExpr(
        "if(id % 3 = 0, 0, pmod(xxhash64(id, 1), 2000)) AS user_id",
        "pmod(xxhash64(id, 2), 3000) AS movie_id",
        "pmod(hash(id), 11) / 2 AS rating",
        "int(id % 4) AS fold",
    )
    genres = spark.range(2900).selectExpr(
        "id AS movie_id", "nullif(hex(id % 4), '0') AS genres"
    )
    fold = col("fold")
    fit_specs = [FitSpec(col("fold") < cutoff) for cutoff in range(3)]
    models = Refits.of(ratings, genres, fit_specs)
    columns = [*ratings.columns, *Refits.depths().values(), Refits.is_cold()]
    blockwise_df = models.attach_own(when(fold < 3, fold)).select(*columns)
    assert "cells" not in vars(models)
    assert_rows_equal(
        blockwise_df, models.attach(ratings.filter(fold < 3), fold).select(*columns)
    )
