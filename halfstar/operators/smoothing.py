"""Trend smoothing with local regression (LOESS).

Follows Cleveland, "Robust Locally Weighted Regression and Smoothing Scatterplots" (1979), with a
quadratic fit, tricube weights and no robustness iterations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    collect_list,
    floor,
    get,
    lit,
    raise_error,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

# Curves are aggregates meant for charting, and all points of a curve are collected into one array.
MAX_POINTS = 10_000


def smooth_loess(
    df: DataFrame,
    x_col: str,
    y_col: str,
    by: Sequence[str],
    span: float = 0.75,
    output_col: str = "smoothed",
) -> DataFrame:
    """Add the local quadratic fit at each point, treating each `by` group as one curve.

    On a curve of k points, a neighbour at distance d < h has weight (1 - (d / h) ** 3) ** 3, where
    the bandwidth h is the distance to the floor(span * k)-th nearest point. The result is null if
    fewer than three distinct x values have nonzero weight, or if any such point has a null y. A
    curve with more than `MAX_POINTS` points raises an error.
    """
    current_x = col(x_col).cast("double")
    points = collect_list(struct(current_x.alias("x"), col(y_col).alias("y")))
    size_error = raise_error(
        f"A curve has more than {MAX_POINTS} points; aggregate it first."
    )
    n_points = when(size("_points") <= MAX_POINTS, size("_points")).otherwise(
        size_error
    )
    distances = sort_array(
        transform("_points", lambda point: F.abs(point.x - current_x))
    )
    bandwidth = get(distances, floor(span * n_points).cast("int") - 1)

    def apply_tricube_weight(point: Column) -> Column:
        offset = (point.x - current_x) / col("_reach")
        weight = (1 - F.abs(offset) ** 3) ** 3
        return struct(
            offset.alias("u"), weight.alias("w"), (weight * point.y).alias("wy")
        )

    def compute_moment(field: str, power: int) -> Column:
        return aggregate("_near", lit(0.0), lambda acc, p: acc + p[field] * p.u**power)

    neighbours = F.filter(
        "_points", lambda point: F.abs(point.x - current_x) < col("_reach")
    )
    moments = {
        "_s": array(*(compute_moment("w", power) for power in range(5))),
        "_t": array(*(compute_moment("wy", power) for power in range(3))),
    }
    # Offsets are centred on the current point, so the fitted value is the quadratic's intercept.
    # Solve for it by applying Cramer's rule to the 3 x 3 normal equations.
    s, t = col("_s"), col("_t")
    cofactors = [
        s[2] * s[4] - s[3] * s[3],
        s[2] * s[3] - s[1] * s[4],
        s[1] * s[3] - s[2] * s[2],
    ]
    fitted = try_divide(
        sum(t[i] * cofactor for i, cofactor in enumerate(cofactors)),
        sum(s[i] * cofactor for i, cofactor in enumerate(cofactors)),
    )
    has_enough_points = size(array_distinct("_near.u")) >= 3
    return (
        df.withColumn("_points", points.over(Window.partitionBy(*by)))
        .withColumn("_reach", bandwidth)
        .withColumn("_near", transform(neighbours, apply_tricube_weight))
        .withColumns(moments)
        .select(*df.columns, when(has_enough_points, fitted).alias(output_col))
    )
