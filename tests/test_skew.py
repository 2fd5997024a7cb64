"""Joins and rankings stay correct and evenly partitioned when one key has a third of the rows."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lag,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from halfstar.operators import ordering
from halfstar.operators.joins import flag_key_exists, lookup_join, prefilter_by_keys
from halfstar.operators.skew import HotKeys
from tests.compare import assert_rows_equal, get_physical_plan

NUM_ROWS = 36_000


@pytest.fixture(params=[7, None], ids=["hot id", "hot null"])
def skewed(spark, request) -> DataFrame:
    key = when(col("id") % 3 == 0, lit(request.param)).otherwise(col("id") % 1000)
    return spark.range(NUM_ROWS, numPartitions=24).withColumns(
        {"key": key, "value": F.hash("id") % 50}
    )


def largest_task_share(df: DataFrame) -> float:
    sizes = df.withColumn("task", spark_partition_id()).toArrow()["task"].value_counts()
    return max(sizes.field("counts").to_pylist()) / sum(
        sizes.field("counts").to_pylist()
    )


@pytest.mark.parametrize("nullable", [(), ("key",)])
def test_salted_lookup_matches_plain_join_and_splits_hot_key(
    spark, skewed, nullable, as_if_large, configure
):
    configure("spark.sql.shuffle.partitions", 32)
    lookup_df = spark.range(-1, 900).select(
        nullif("id", lit(-1)).alias("key"), F.hex("id")
    )
    condition = (
        col("key").eqNullSafe(col("other")) if nullable else col("key") == col("other")
    )
    unsalted_df = skewed.join(
        lookup_df.withColumnRenamed("key", "other"), condition, "left"
    ).drop("other")
    salted_df = lookup_join(skewed, ["key"], lookup_df, nullable=nullable)
    assert_rows_equal(salted_df, unsalted_df)
    assert largest_task_share(salted_df) < 0.1 < 1 / 3 < largest_task_share(unsalted_df)


def test_hot_key_in_single_partition_is_split(spark, as_if_large):
    df = (
        spark.range(NUM_ROWS)
        .coalesce(1)
        .selectExpr("id AS user_id", "id DIV 30000 AS movie_id")
    )
    movies = spark.range(2).selectExpr("id AS movie_id", "hex(id) AS title")
    assert largest_task_share(lookup_join(df, ["movie_id"], movies)) < 0.5


def test_lookup_table_is_broadcast_only_within_threshold(spark, configure):
    df = spark.range(10)
    lookup_df = spark.range(1000).withColumn("name", F.hex("id"))
    assert "BroadcastHashJoin" in get_physical_plan(lookup_join(df, ["id"], lookup_df))
    configure("spark.sql.autoBroadcastJoinThreshold", 1000)
    assert "BroadcastHashJoin" not in get_physical_plan(
        lookup_join(df, ["id"], lookup_df)
    )


def test_prefilter_applies_only_when_keys_fit_broadcast_threshold(
    spark, skewed, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", 1000)
    few_keys, many_keys = (
        spark.range(size).selectExpr("nullif(id, 0) AS key") for size in (3, 900)
    )
    assert_rows_equal(
        prefilter_by_keys(skewed, few_keys, ["key"]),
        skewed.filter("key IN (1, 2) OR key IS NULL"),
    )
    assert prefilter_by_keys(skewed, many_keys, ["key"]) is skewed


def test_input_is_shuffled_once_for_multiple_large_lookups(spark, skewed, as_if_large):
    tables = [
        spark.range(1000).select(col("id").alias("key"), lit(i)) for i in range(2)
    ]
    n_shuffles = get_physical_plan(lookup_join(skewed, ["key"], *tables)).count(
        "Exchange hashpartitioning"
    )
    assert n_shuffles == 1 + len(tables)


def test_duplicate_lookup_keys_do_not_multiply_rows(skewed, as_if_large):
    flagged_df = flag_key_exists(skewed, ["key"], skewed.filter("key < 500"), "known")
    assert_rows_equal(
        flagged_df, skewed.withColumn("known", expr("coalesce(key < 500, false)"))
    )


@pytest.mark.parametrize("only_hot", [False, True])
def test_skew_aware_windows_match_native_windows(
    skewed, only_hot, as_if_large, configure
):
    configure("spark.sql.shuffle.partitions", 32)
    hot_keys = HotKeys(skewed, ["key"]) if only_hot else None
    window = Window.partitionBy("key")

    order_by = [desc("value"), "id"]
    numbered_df = ordering.add_row_number(
        skewed, order_by, ["key"], total="size", hot=hot_keys
    )
    expected_df = skewed.select(
        "*", row_number().over(window.orderBy(*order_by)), count("*").over(window)
    )
    assert_rows_equal(numbered_df, expected_df)
    assert largest_task_share(numbered_df) < 0.25

    lag_col = lag(struct("value", "id")).over(window.orderBy("value", "id"))
    lagged_df = ordering.add_previous_row(
        skewed, ["value", "id"], ["key"], hot=hot_keys
    )
    expected_df = skewed.withColumn("previous", lag_col)
    assert_rows_equal(
        lagged_df.select("id", "previous.*"), expected_df.select("id", "previous.*")
    )


def test_global_running_total(spark, as_if_large):
    totals = ordering.running_total(spark.range(1000), col("id"), ["id"], name="so_far")
    assert_rows_equal(totals, [(i, i * (i + 1) // 2) for i in range(1000)])


def test_top_per_group_applies_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in get_physical_plan(
        ordering.top_per_group(skewed, ["key"], ["id"], 3)
    )


def test_large_duplicate_group_is_numbered_across_partitions(spark, as_if_large):
    n_duplicates = 20 * ordering.RANGE_CHUNK + 1
    df = spark.range(n_duplicates + 2).select(when(col("id") < 2, "twin").alias("row"))
    numbered_df = ordering.number_duplicates(df)
    aggregates = count("*"), count_distinct("copy"), F.min("copy"), F.max("copy")
    expected = [
        (None, n_duplicates, n_duplicates, 1, n_duplicates),
        ("twin", 2, 2, 1, 2),
    ]
    assert_rows_equal(numbered_df.groupBy("row").agg(*aggregates), expected)
    assert largest_task_share(numbered_df) < 1 / 3
