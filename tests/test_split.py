"""Tests for quantiles, stratified splits and holdout sets."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, expr, lit

from halfstar.operators import split
from halfstar.operators.quantiles import exact_quantiles, overall_quantiles
from halfstar.plans import holdout
from halfstar.session import create_small_df
from halfstar.sources.dataset import Dataset
from halfstar.sources.store import Store
from tests.brute import read_valid_ratings
from tests.compare import assert_rows_equal, rows_of

values = st.one_of(st.floats(0, 5), st.sampled_from([0.5, 3.0, 5.0]))


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(
    groups=st.lists(st.lists(values, min_size=1, max_size=30), min_size=10, max_size=30)
)
def test_quantiles_are_exact(spark, groups):
    rows = [
        (key, value) for key, group in enumerate(groups) for value in [*group, None]
    ]
    df = create_small_df(spark, rows, "key int, value double")
    actual = dict(exact_quantiles(df, "value", split.QUARTILES, ["key"]).collect())
    for key, group in enumerate(groups):
        assert actual[key] == pytest.approx(
            np.quantile(group, split.QUARTILES), abs=1e-12
        )


@pytest.mark.parametrize(
    ("ratings", "strata"),
    [
        ([3.0] * 3, [1, 1, 1]),
        ([1.0, 5.0], [1, 4]),
        ([1.0, 1.0, 1.0, 2.0, 3.0], [1, 1, 1, 1, 2]),
    ],
)
def test_strata_are_right_closed_between_distinct_quartiles(spark, ratings, strata):
    df = create_small_df(spark, zip(ratings), "rating double")
    assert_rows_equal(
        df.select("rating", split.Strata.of(df).number()), zip(ratings, strata)
    )


def test_split_meets_stratum_quotas_and_preserves_all_rows(spark, odd, output):
    split_rows = rows_of(holdout.split_stratified(spark, odd, output))
    assert Counter(row[:4] for row in split_rows) == Counter(read_valid_ratings(odd))
    quotas = {
        stratum: math.ceil(n / 10)
        for stratum, n in Counter(row[4] for row in split_rows).items()
    }
    assert Counter(row[4] for row in split_rows if row[5] == "tune") == quotas
    assert Store(spark, output).read("tune").count() == sum(quotas.values())


def test_split_depends_on_seed_but_not_partitioning_or_row_order(
    spark, odd, as_if_large
):
    ratings = Dataset(spark, odd).valid()
    baseline = rows_of(split.stratified_split(ratings, seed=1))
    reordered_df = ratings.repartition(5).sortWithinPartitions(desc("rating"))
    assert rows_of(split.stratified_split(reordered_df, seed=1)) == baseline
    assert rows_of(split.stratified_split(ratings, seed=2)) != baseline


@pytest.mark.parametrize(("share", "held"), [(Fraction(1, 10), 10_000), (0.07, 7_000)])
def test_duplicate_rows_are_sampled_individually(spark, share, held):
    duplicates_df = spark.range(100_000).select(lit(4.0).alias("rating"))
    assert (
        split.stratified_split(duplicates_df, seed=3, share=share)
        .filter("held")
        .count()
        == held
    )


def test_sampling_is_uniform_across_users(spark):
    df = spark.range(100_000).select(
        "id", expr("id % 10 AS user_id"), expr("3.0D AS rating")
    )
    holdout_counts = (
        split.stratified_split(df, seed=1)
        .filter("held")
        .groupBy("user_id")
        .count()
        .collect()
    )
    assert [n for _, n in holdout_counts] == pytest.approx([1000] * 10, abs=120)


def test_warm_holdout_has_no_unseen_user_or_movie(spark, small):
    rows = rows_of(holdout.split_warm_holdout(spark, small))
    dev, validation = (
        [row for row in rows if row[4] == name] for name in ("dev", "validation")
    )
    assert Counter(row[:4] for row in rows) == Counter(read_valid_ratings(small))
    assert 0.09 * len(rows) < len(validation) <= len(rows) / 10 + 4
    for key in (0, 1):
        assert {row[key] for row in validation} <= {row[key] for row in dev}


def test_repair_holdout_does_not_treat_keys_of_moved_rows_as_seen(spark):
    schema = "user_id long, movie_id long"
    train_df = create_small_df(spark, [(1, 10), (None, 20)], schema)
    holdout_df = create_small_df(
        spark, [(1, 20), (None, 10), (4, 10), (4, 10), (1, 50), (1, None)], schema
    )
    dev_df, validation_df = split.repair_holdout(train_df, holdout_df)
    assert_rows_equal(validation_df, [(1, 20), (None, 10)])
    assert_rows_equal(
        dev_df.filter("moved").drop("moved"), [(4, 10), (4, 10), (1, 50), (1, None)]
    )


def test_overall_quantiles_are_exact_for_values_clustered_in_one_bin(spark):
    samples = [1e9, -3.0, *(1 + np.random.default_rng(0).random(5000) * 1e-7).tolist()]
    df = create_small_df(spark, zip([None, *samples]), "value double")
    actual = overall_quantiles(df, "value", split.QUARTILES)
    assert actual == pytest.approx(np.quantile(samples, split.QUARTILES), rel=1e-15)
