"""Helpers for measuring a workload's shuffle size from its shuffle files on disk."""

from __future__ import annotations

import os
from collections.abc import Callable
from contextlib import nullcontext, suppress
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from halfstar.sources import scratch


def _get_shuffle_file_sizes(spark: SparkSession) -> dict[str, int]:
    manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    sizes = {}
    for folder, _, names in (
        entry for local_dir in manager.localDirsString() for entry in os.walk(local_dir)
    ):
        for name in (name for name in names if name.startswith("shuffle_")):
            with suppress(FileNotFoundError):
                sizes[name] = os.path.getsize(os.path.join(folder, name))
    return sizes


def measure_remaining_shuffle_bytes(
    spark: SparkSession, workload: Callable[[], object]
) -> int:
    """Run `workload` and return the total size of the shuffle files it leaves on disk."""
    existing_files = _get_shuffle_file_sizes(spark)
    workload()
    return sum(
        size
        for name, size in _get_shuffle_file_sizes(spark).items()
        if name not in existing_files
    )


def measure_total_shuffle_bytes(
    spark: SparkSession, workload: Callable[[], object]
) -> int:
    """Run `workload` with shuffle cleanup disabled and return the size of its shuffle files."""
    with patch.object(scratch, "with_setting", lambda *_: nullcontext(), create=True):
        return measure_remaining_shuffle_bytes(spark, workload)


def generate_matrix_entries(
    spark: SparkSession, num_users: int, num_movies: int, movies_per_user: int
) -> DataFrame:
    """Return a materialized table where each user has a `value` for about `movies_per_user` movies."""
    pairs_df = spark.range(num_users * movies_per_user).selectExpr(
        f"id % {num_users} AS user_id", f"pmod(xxhash64(id), {num_movies}) AS movie_id"
    )
    value_expr = "hash(user_id, movie_id) / 2147483647 AS value"
    return scratch.materialize(pairs_df.distinct().selectExpr("*", value_expr))
