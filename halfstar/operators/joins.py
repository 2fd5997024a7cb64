"""Helpers for joining a large, possibly skewed table to lookup tables."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, isnull, lit

from halfstar.operators.skew import (
    SALT,
    HotKeys,
    estimate_num_partitions,
    fits_one_task,
)

# Broadcast threshold, in stored bytes, for joins that would otherwise shuffle a much larger side.
IN_PLACE_BYTES = 16 << 20


def can_broadcast(table: DataFrame, max_bytes: int = 0) -> bool:
    """Whether the table's size is within the session's `autoBroadcastJoinThreshold`.

    The size is the optimizer's, which for a written table follows from its files. A larger
    `allowance` takes the place of the threshold, unless the session has broadcasts switched off.
    """
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    threshold = max(threshold, max_bytes) if threshold > 0 else threshold
    return (
        int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nullable: Collection[str] = (),
) -> DataFrame:
    """Join on `keys`, keeping the left key columns. Keys in `nullable` use null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) if key in nullable else col(key) == col(alias)
        for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def _join_key_exprs(keys: Sequence[str], nullable: Collection[str]) -> Iterator[Column]:
    """Yield the shuffle keys of `join_on_keys`. Partitioning by them avoids a second shuffle."""
    for key in keys:
        if key in nullable:
            yield from (coalesce(col(key).cast("string"), lit("")), isnull(key))
        else:
            yield col(key)


def lookup_join(
    df: DataFrame,
    keys: Sequence[str],
    *tables: DataFrame,
    how: str = "left",
    nullable: Collection[str] = (),
    hot: HotKeys | None = None,
    n_rows: int = 0,
) -> DataFrame:
    """Join a possibly skewed DataFrame to lookup tables that have few rows per key.

    Tables that pass `can_broadcast` are broadcast. Larger ones share a single shuffle of `df`, with
    each hot key salted in proportion to its frequency. Pass `hot` if the hot keys are already known
    or can be detected more cheaply than from `df`. If given, `n_rows` is the approximate row count
    of the larger side, used to choose a partition count that bounds each task's sort.
    """
    hot = hot or HotKeys(df, keys)
    large_tables = []
    for table in tables:
        if can_broadcast(table):
            df = join_on_keys(df, broadcast(table), keys, how, nullable)
        else:
            large_tables.append(table)
    if not large_tables:
        return df
    df = hot.scatter(df)
    if not fits_one_task(n_rows) and not df.isStreaming:
        df = df.repartition(
            estimate_num_partitions(df, n_rows),
            *_join_key_exprs(hot.salted_keys, nullable),
        )
    for table in large_tables:
        df = join_on_keys(df, hot.replicate(table), hot.salted_keys, how, nullable)
    return df.drop(SALT)


def lookup_join_prefer_broadcast(
    df: DataFrame,
    keys: Sequence[str],
    table: DataFrame,
    how: str = "left",
    nullable: Collection[str] = (),
) -> DataFrame:
    """Like `lookup_join`, but broadcast up to `IN_PLACE_BYTES` to avoid an expensive shuffle."""
    if can_broadcast(table, IN_PLACE_BYTES):
        return join_on_keys(df, broadcast(table), keys, how, nullable)
    return lookup_join(df, keys, table, how=how, nullable=nullable)


def prefilter_by_keys(
    table: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large table to the keys in `batch_df` to reduce the shuffle in a later join.

    Intended for joining a small batch to a stored table or model. Uses a broadcast semi join, and
    returns the table unchanged if it is already small or the batch keys are too large to broadcast.
    """
    if not keys or batch_df.isStreaming or can_broadcast(table):
        return table
    batch_keys = batch_df.select(*keys).distinct()
    if not can_broadcast(batch_keys):
        return table
    return join_on_keys(table, broadcast(batch_keys), keys, "left_semi", nullable=keys)


def flag_key_exists(
    df: DataFrame,
    keys: Sequence[str],
    reference_df: DataFrame,
    flag_col: str,
    nullable: Collection[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in `reference_df`."""
    existing_keys = (
        reference_df.select(*keys).distinct().withColumn(flag_col, lit(True))
    )
    return lookup_join(df, keys, existing_keys, nullable=nullable, hot=hot).fillna(
        {flag_col: False}
    )


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of `left` with no null-safe key match in `right`. Keys should be unique."""
    return join_on_keys(left, right.select(*keys), keys, "left_anti", nullable=keys)


def stack(*frames: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def combine_summaries(*frames: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge summaries that have disjoint value columns and at most one row per key each."""
    combined = stack(*frames)
    aggs = [F.max(name).alias(name) for name in combined.columns if name not in keys]
    return combined.groupBy(*keys).agg(*aggs)
