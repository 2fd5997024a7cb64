"""Exact quantiles computed without collecting a group's values in a single task."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, floor, when

from halfstar.operators.ordering import running_total

BINS_PER_PASS = 4096


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute a `quantiles` array for each group, ignoring null values.

    Quantile p of n sorted values lies at position 1 + p * (n - 1), linearly interpolated. Values
    are pre-aggregated into counts, so only distinct values are sorted.
    """
    counts = df.filter(col(value_col).isNotNull()).groupBy(*by, value_col).count()
    cumulative = running_total(
        counts, col("count"), [value_col], by, name="_reached", total="_n"
    )

    def compute_quantile(p: float) -> Column:
        position = 1 + p * (col("_n") - 1)
        lower = F.min(when(col("_reached") >= floor(position), col(value_col)))
        upper = F.min(when(col("_reached") >= ceil(position), col(value_col)))
        return lower + (upper - lower) * F.max(position - floor(position))

    return cumulative.groupBy(*by).agg(
        array(*map(compute_quantile, probabilities)).alias("quantiles")
    )


def overall_quantiles(
    df: DataFrame, value_col: str, probabilities: Sequence[float]
) -> list[float]:
    """Compute ungrouped quantiles of finite values, interpolated as in `exact_quantiles`.

    Avoids sorting the data by counting values in equal-width bins, then recursing only into bins
    that contain a target rank and more than one distinct value. Ratings need only one such pass.
    Returns an empty list if there are no non-null values.
    """
    x = col(value_col).cast("double")
    summary_aggs = F.min(x), F.max(x), F.count(x)
    low, high, n = df.agg(*summary_aggs).first()
    if not n:
        return []
    if not math.isfinite(high - low):
        raise ValueError(f"'{value_col}' must be finite to have quantiles.")
    positions = [1 + p * (n - 1) for p in probabilities]
    target_ranks = {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }

    def find_rank_values(
        low: float, high: float, count: int, offset: int
    ) -> Iterator[tuple[int, float]]:
        ranks_in_bin = [
            rank for rank in target_ranks if offset < rank <= offset + count
        ]
        if low == high:
            yield from ((rank, low) for rank in ranks_in_bin)
        elif ranks_in_bin:
            bin_index = floor((x - low) / (high - low) * BINS_PER_PASS)
            bins = df.filter(x.between(low, high)).groupBy(bin_index).agg(*summary_aggs)
            for _, *bin_stats in sorted(bins.collect()):
                yield from find_rank_values(*bin_stats, offset)
                offset += bin_stats[-1]

    value_by_rank = dict(find_rank_values(low, high, n, 0))
    intervals = (
        (value_by_rank[math.floor(p)], value_by_rank[math.ceil(p)], p % 1)
        for p in positions
    )
    return [lower + (upper - lower) * fraction for lower, upper, fraction in intervals]
