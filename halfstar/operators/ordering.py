"""Skew-tolerant window operations: row numbers, running totals and lag.

A standard window processes each group in a single task. Here, groups are first range-partitioned
into consecutive slices. The window runs within each slice, and values from preceding slices are
carried over through a summary table with at most two rows per slice.

`order_by` must be unique within each group. If most groups are small, pass `hot` so that only the
hot groups are sliced and the rest need just one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lag,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    struct,
)

from halfstar.functions.metrics import null_to_zero
from halfstar.operators.joins import join_on_keys
from halfstar.operators.skew import SPREAD, HotKeys
from halfstar.sources.scratch import materialize

Order = Sequence[Column | str]

# Maximum rows that one task generates from a single input row in `explode_range`.
RANGE_CHUNK = 1 << 14

_SLICE = "_slice"
_ALL = "_all"


def _assign_slices(
    df: DataFrame, by: Sequence[str], order_by: Order, hot: HotKeys | None
) -> tuple[DataFrame, DataFrame | None]:
    """Return all rows with a slice id, and the range-partitioned subset (None if there is none)."""

    def range_partition(input_df: DataFrame) -> DataFrame:
        # Spark resamples range bounds on each evaluation, so materialize to keep slice ids stable.
        partitioned = input_df.repartitionByRange(*by, *order_by)
        return materialize(partitioned.withColumn(_SLICE, spark_partition_id()))

    if hot is None:
        sliced = range_partition(df)
        return sliced, sliced
    if not hot.found():
        return df.withColumn(_SLICE, lit(0)), None
    marked = hot.mark(df)
    sliced = range_partition(marked.filter(col(SPREAD) > 1).drop(SPREAD))
    unsliced = marked.filter(col(SPREAD) == 1).drop(SPREAD).withColumn(_SLICE, lit(0))
    return unsliced.unionByName(sliced), sliced


def running_total(
    df: DataFrame,
    weight: Column,
    order_by: Order,
    by: Sequence[str] = (),
    *,
    name: str,
    total: str | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add column `name` with the cumulative sum of `weight` per group, including the current row.

    `total`, if given, names an additional column for the group total.
    """
    if not by:
        df, by = df.withColumn(_ALL, lit(0)), [_ALL]
    df, sliced = _assign_slices(df, by, order_by, hot)
    slice_window = Window.partitionBy(*by, _SLICE)
    running_window = slice_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    df = df.withColumn(name, F.sum(weight).over(running_window))
    if total:
        df = df.withColumn(total, F.sum(weight).over(slice_window))
    if sliced is not None:
        group_window = Window.partitionBy(*by)
        preceding_window = group_window.orderBy(_SLICE).rowsBetween(
            Window.unboundedPreceding, -1
        )
        slice_sums = sliced.groupBy(*by, _SLICE).agg(F.sum(weight).alias("_own"))
        offsets = slice_sums.select(
            *by,
            _SLICE,
            F.sum("_own").over(preceding_window).alias("_earlier"),
            (F.sum("_own").over(group_window) - col("_own")).alias("_elsewhere"),
            count("*").over(group_window).alias("_slices"),
        ).filter(col("_slices") > 1)
        # Only a slice's first and last groups can span slices, which bounds the broadcast size.
        df = join_on_keys(df, broadcast(offsets), [*by, _SLICE], "left", nullable=by)
        df = df.withColumn(name, col(name) + null_to_zero("_earlier"))
        if total:
            df = df.withColumn(total, col(total) + null_to_zero("_elsewhere"))
    return df.drop(_SLICE, _ALL, "_earlier", "_elsewhere", "_slices")


def add_row_number(
    df: DataFrame,
    order_by: Order,
    by: Sequence[str] = (),
    *,
    name: str = "place",
    total: str | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a consecutive, 1-based row number within each group, as a 64-bit column."""
    return running_total(df, lit(1), order_by, by, name=name, total=total, hot=hot)


def add_previous_row(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str],
    *,
    name: str = "previous",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a struct of the previous row's `order_by` columns in ascending order, or null if none."""
    df, sliced = _assign_slices(df, by, order_by, hot)
    sort_key = struct(*order_by)
    slice_window = Window.partitionBy(*by, _SLICE).orderBy(*order_by)
    df = df.withColumn(name, lag(sort_key).over(slice_window))
    if sliced is not None:
        slice_ends = sliced.groupBy(*by, _SLICE).agg(F.max(sort_key).alias("_last"))
        previous_end = lag("_last").over(Window.partitionBy(*by).orderBy(_SLICE))
        boundaries = slice_ends.withColumn("_last", previous_end).filter(
            col("_last").isNotNull()
        )
        # Only a slice's first group can start in an earlier slice, which bounds the broadcast size.
        df = join_on_keys(df, broadcast(boundaries), [*by, _SLICE], "left", nullable=by)
        df = df.withColumn(name, coalesce(name, "_last"))
    return df.drop(_SLICE, "_last")


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their 1-based rank in `place`.

    For `k` up to 1000, Spark limits each group to `k` rows per task before the shuffle, so hot
    groups do not need slicing.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def explode_range(df: DataFrame, end: Column, name: str) -> DataFrame:
    """Repeat each row with column `name` running from 1 to `end`, inclusive.

    Long ranges are split into chunks and repartitioned across the cluster before being exploded.
    """
    df = df.withColumn("_last", end.cast("long"))
    end, start = col("_last"), col("_first")
    short_ranges = df.filter(end.between(1, RANGE_CHUNK)).withColumn(
        "_first", lit(1).cast("long")
    )
    chunk_starts = explode(sequence(lit(1), end, lit(RANGE_CHUNK)))
    long_ranges = df.filter(end > RANGE_CHUNK).withColumn("_first", chunk_starts)
    chunks = short_ranges.unionByName(long_ranges.repartition(*long_ranges.columns))
    numbers = sequence(start, least(end, start + (RANGE_CHUNK - 1)))
    return chunks.withColumn(name, explode(numbers)).drop("_first", "_last")


def number_duplicates(df: DataFrame, name: str = "copy") -> DataFrame:
    """Number the exact duplicates of each row from 1, making every row unique."""
    counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    return explode_range(counts, col("_copies"), name).drop("_copies")
