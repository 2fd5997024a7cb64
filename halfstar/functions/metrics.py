"""Error metrics, shrinkage, and rounding for rankings and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    rint,
    sqrt,
    try_divide,
    when,
)

# Scores that match to this many decimal places are tied, so Spark's nondeterministic
# floating-point summation order cannot change a ranking.
RANKING_DECIMALS = 9

# Scores that differ by more than this cannot tie.
TIE_MARGIN = 2 * 10.0**-RANKING_DECIMALS


def rmse(error: Column) -> Column:
    """Aggregate errors into the root mean squared error, ignoring nulls."""
    return sqrt(avg(error * error))


def shrunk_mean(total: Column | str, n: Column | str, lam: Column | float) -> Column:
    """Compute `total / (n + lam)`, the mean shrunk towards 0 by a pseudo-count of `lam`.

    Return null when both the row count and the penalty are zero.
    """
    count = col(n) if isinstance(n, str) else n
    return try_divide(total, count + lam)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def ranking_key(score: Column) -> Column:
    """Scale the score by 10 ** RANKING_DECIMALS and round it for use as a sort key."""
    return rint(score * 10.0**RANKING_DECIMALS)


def error_margin(model_rmse: Column) -> Column:
    """Return the reported error margin: the RMSE rounded half-even to one decimal, then doubled."""
    return 2 * bround(model_rmse, 1)


def format_rmse(label: Column, model_rmse: Column) -> Column:
    """Format the RMSE for display, e.g. `RMSE of movie = 0.94310`."""
    value = when(model_rmse.isNotNull(), format_string("%.5f", model_rmse)).otherwise(
        "n/a"
    )
    return concat_ws(" ", lit("RMSE of"), label, lit("="), value)
