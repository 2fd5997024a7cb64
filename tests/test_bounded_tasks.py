"""High-cardinality aggregations (nearly one group per rating) scale task count with row count."""

import re

import pytest

from halfstar.operators import skew
from tests.compare import assert_rows_equal

NUM_TASKS = 11


def test_hot_key_is_split_across_partitions_without_changing_counts(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1000)
    skewed_df = spark.range(30_000).selectExpr(
        "id % 2 * id AS user_id", "id AS movie_id"
    )
    repartitioned_df = skew.repartition_for_aggregation(
        skewed_df, 30_000, skew.HotKeys(skewed_df, ["user_id"])
    )
    partition_sizes = (
        repartitioned_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        len(partition_sizes) == 30 and max(size for _, size in partition_sizes) < 10_000
    )
    assert_rows_equal(
        repartitioned_df.groupBy("user_id").count(),
        skewed_df.groupBy("user_id").count(),
    )
