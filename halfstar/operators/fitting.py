"""Fit and tune the additive model in two passes over the ratings.

A shrunken mean and its error on the tuning set depend only on a few sufficient statistics per key:

    n, total                                   count and sum of the residuals of all rows
    tuning_n, tuning_total, tuning_squares     count, sum and sum of squares of the tuning rows

Subtracting an effect from a key's rows updates these sums in closed form. The first pass aggregates
the ratings by the first stage's keys. The second subtracts that stage's effect and aggregates by
the keys of all later stages combined. The remaining stages, and every penalty in every grid, are
computed from those two tables, so tuning rows are never joined to a candidate effect.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from halfstar.functions.metrics import null_to_zero, shrunk_mean
from halfstar.operators.joins import lookup_join
from halfstar.operators.model import STAGES, Effect, Model, Stage, lambda_grid
from halfstar.operators.skew import HotKeys, fits_one_task, repartition_for_aggregation
from halfstar.sources.models import store_effect
from halfstar.sources.scratch import materialize
from halfstar.sources.store import Store

log = logging.getLogger(__name__)

_SUM_COLUMNS = ("n", "total", "tuning_n", "tuning_total", "tuning_squares")

# Window totals of `n` and `total` per stage key, repeated on each finer-grained row.
_GROUP_SUM_COLUMNS = {"group_n": "n", "group_total": "total"}


class CurvePoint(NamedTuple):
    """The tuning error of one penalty. `rmse` is None if no row could be scored."""

    lam: float
    rmse: float | None
    n_scored: int
    eligible: bool


@dataclass(frozen=True)
class TuningCurve:
    """A stage's tuning errors in ascending penalty order, and the exhaustively searched range."""

    points: tuple[CurvePoint, ...]
    searched: tuple[float, float]

    @property
    def eligible(self) -> list[CurvePoint]:
        """The points eligible for selection."""
        return [point for point in self.points if point.eligible]

    @property
    def best(self) -> CurvePoint:
        """The eligible point with the lowest RMSE, or the smallest penalty if tied or unscored."""
        return min(self.eligible, key=lambda point: (point.rmse or 0.0, point.lam))

    @property
    def at_edge(self) -> bool:
        """Whether the best point is on the grid boundary, so the optimum may lie outside it."""
        return self.best in (self.eligible[0], self.eligible[-1])

    def around_best(self) -> tuple[float, float]:
        """Return the penalties on either side of the best, clamped to the ends of the curve."""
        best_index = self.points.index(self.best)
        neighbours = self.points[max(0, best_index - 1) : best_index + 2]
        return neighbours[0].lam, neighbours[-1].lam


class TunedModel(NamedTuple):
    """A model refitted on the training and tuning sets, and the curve of each tuned stage."""

    model: Model
    curves: dict[str, TuningCurve]


def _derive_sums_from_total(df: DataFrame) -> DataFrame:
    """Derive the sum columns of unaggregated rows from `total` and, if present, `tuning_n`."""
    df = df.withColumn("n", lit(1))
    if "tuning_n" not in df.columns:
        return df
    tuning_total = col("tuning_n") * col("total")
    return df.withColumns(
        {"tuning_total": tuning_total, "tuning_squares": tuning_total * tuning_total}
    )


def _row_sums(df: DataFrame) -> DataFrame:
    return _derive_sums_from_total(df.withColumn("total", col("rating")))


def _tuning_sums(training_df: DataFrame, tuning_df: DataFrame) -> DataFrame:
    combined_df = training_df.withColumn("tuning_n", lit(0)).unionByName(
        tuning_df.withColumn("tuning_n", lit(1))
    )
    return _row_sums(combined_df)


def _sum_by(sums_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    sum_columns = [name for name in _SUM_COLUMNS if name in sums_df.columns]
    return sums_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )


def _squared_error(effect: Column) -> Column:
    """Return the sum of (residual - effect) ** 2 over a key's tuning rows."""
    n = col("tuning_n")
    total = col("tuning_total")
    sum_squares = col("tuning_squares")
    return sum_squares + effect * (effect * n - 2 * total)


def _subtract_effect(sums_df: DataFrame, effect: Column) -> DataFrame:
    updates = {"total": col("total") - effect * col("n")}
    if "tuning_n" in sums_df.columns:
        updates["tuning_total"] = col("tuning_total") - effect * col("tuning_n")
        updates["tuning_squares"] = _squared_error(effect)
    return sums_df.withColumns(updates)


def _compute_tuning_curve(totals_df: DataFrame, stage: Stage) -> DataFrame:
    """Compute a stage's tuning curve in a single aggregation over its per-key sums."""
    training_n = col("n") - col("tuning_n")
    training_total = when(training_n > 0, col("total") - col("tuning_total"))
    scored_df = totals_df.filter(col("tuning_n") > 0)
    if not stage.score_unseen:
        scored_df = scored_df.filter(training_n > 0)
    n_scored = null_to_zero(F.sum("tuning_n"))

    def score_penalty(lam: float) -> Column:
        error = _squared_error(
            null_to_zero(shrunk_mean(training_total, training_n, lam))
        )
        return struct(
            lit(float(lam)).alias("lam"),
            sqrt(try_divide(F.sum(greatest(error, lit(0.0))), n_scored)).alias("rmse"),
            n_scored.alias("n_scored"),
            lit(lam in stage.grid).alias("eligible"),
        )

    points = array(*map(score_penalty, sorted({*stage.grid, *stage.comparisons})))
    return scored_df.agg(points.alias("points")).select(inline("points"))


class _FitState:
    """Mutable state carried between the stages of a model fit."""

    def __init__(
        self,
        sums_df: DataFrame,
        stages: Sequence[Stage],
        catalogue: DataFrame | None,
        store: Store | None,
        curves_only: bool = False,
    ):
        self.sums = sums_df
        self.summed_by: set[str] | None = None
        self.stages = tuple(stages)
        self.unjoined = [] if catalogue is None else [catalogue]
        self.store = store
        self.curves_only = curves_only
        self.settings = (self.stages, "tuning_n" in sums_df.columns)
        self.n_ratings = 0
        self.effects: list[Effect] = []
        self.curves: dict[str, TuningCurve] = {}

    def run(self) -> TunedModel:
        first_stage = self.stages[0]
        totals_df = self._keep(
            f"{first_stage.name}_totals", lambda: _sum_by(self.sums, first_stage.keys)
        )
        n, mu = totals_df.agg(
            null_to_zero(F.sum("n")), try_divide(F.sum("total"), F.sum("n"))
        ).first()
        global_mean = lit(mu).cast("double")
        self.n_ratings, self.sums = n, _subtract_effect(self.sums, global_mean)
        self._estimate(
            first_stage, _subtract_effect(totals_df, global_mean), is_written=True
        )
        for stage_index in range(1, len(self.stages)):
            self._next_stage(*self.stages[stage_index:])
        return TunedModel(Model(mu, n, tuple(self.effects)), self.curves)

    def _keep(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if self.store is None:
            return materialize(build())
        return self.store.step(name, build, self.settings)

    def _has_group_sums(self) -> bool:
        return _GROUP_SUM_COLUMNS.keys() <= set(self.sums.columns)

    def _without_newest_effect(self) -> DataFrame:
        latest_effect = self.effects[-1]
        if self._has_group_sums():
            effect = shrunk_mean("group_total", "group_n", latest_effect.stage.lam)
            return _subtract_effect(self.sums, effect).drop(*_GROUP_SUM_COLUMNS)
        joined_df = latest_effect.attach(
            self.sums, *self.unjoined, n_rows=self.n_ratings
        )
        return _subtract_effect(joined_df, col(f"b_{latest_effect.name}"))

    def _hot_keys(self, keys: Sequence[str]) -> HotKeys:
        first_stage = self.stages[0]
        return HotKeys(
            self.sums,
            keys,
            lambda df: lookup_join(df, first_stage.keys, *self.unjoined),
        )

    def _coarser_sums(self, stage: Stage, keys: Sequence[str]) -> DataFrame:
        """Aggregate by `keys`; if no key is hot, add `_GROUP_SUM_COLUMNS` to avoid a later join."""
        hot_keys = self._hot_keys(stage.keys)
        is_skewed = not fits_one_task(self.n_ratings) and hot_keys.found()
        if is_skewed and set(keys) != set(stage.keys):
            # The finer-grained keys rarely need salting, which would shuffle all sums again.
            hot_keys = self._hot_keys(keys)
        repartitioned_df = repartition_for_aggregation(
            self._without_newest_effect(), self.n_ratings, hot_keys
        )
        # Derive the other per-row sums after repartitioning, so no sort or shuffle carries them.
        sums_df = _sum_by(
            (
                _derive_sums_from_total(repartitioned_df)
                if self.summed_by is None
                else repartitioned_df
            ),
            keys,
        )
        if set(keys) == set(stage.keys) or is_skewed:
            return sums_df
        stage_window = Window.partitionBy(*stage.keys)
        return sums_df.withColumns(
            {
                name: F.sum(source_col).over(stage_window)
                for name, source_col in _GROUP_SUM_COLUMNS.items()
            }
        )

    def _next_stage(self, stage: Stage, *later_stages: Stage) -> None:
        """Subtract the latest effect, aggregate by the keys still needed, and fit the stage."""
        keys = tuple(
            dict.fromkeys(
                key for pending in (stage, *later_stages) for key in pending.keys
            )
        )
        needs_aggregation = set(keys) != self.summed_by
        is_written = needs_aggregation or self._has_group_sums()
        if needs_aggregation:
            self.sums = self._keep(
                f"{stage.name}_sums", lambda: self._coarser_sums(stage, keys)
            )
        else:
            self.sums = self._without_newest_effect()
        self.summed_by, self.unjoined = set(keys), []
        if set(stage.keys) == self.summed_by:
            self._estimate(stage, self.sums, is_written)
        elif stage.grid:
            totals_df = self._keep(
                f"{stage.name}_totals", lambda: _sum_by(self.sums, stage.keys)
            )
            self._estimate(stage, totals_df, is_written=True)
        else:
            self._estimate(stage, _sum_by(self.sums, stage.keys), is_written=False)

    def _curve(self, stage: Stage, totals_df: DataFrame) -> TuningCurve:
        def score_grid(name: str, candidate_stage: Stage) -> TuningCurve:
            curve_df = _compute_tuning_curve(totals_df, candidate_stage)
            if self.store is not None:
                curve_df = self._keep(
                    f"{stage.name}_{name}", lambda curve_df=curve_df: curve_df
                )
            points = sorted(CurvePoint(*row) for row in curve_df.collect())
            return TuningCurve(tuple(points), (points[0].lam, points[-1].lam))

        curve = score_grid("curve", stage)
        if stage.step is None:
            return curve
        fine_grid = set(lambda_grid(*curve.around_best(), stage.step)) - set(
            stage.comparisons
        )
        refined_curve = score_grid(
            "closer_curve", stage.searching([*fine_grid, *stage.grid])
        )
        return TuningCurve(refined_curve.points, curve.around_best())

    def _estimate(self, stage: Stage, totals_df: DataFrame, is_written: bool) -> None:
        """Select the stage's penalty and append its effect, estimated from its per-key sums."""
        if stage.grid:
            curve = self._curve(stage, totals_df)
            if curve.at_edge and curve.best.n_scored:
                log.warning(
                    "The best %s penalty, %g, ends its range",
                    stage.name,
                    curve.best.lam,
                )
            self.curves[stage.name], stage = curve, stage.fixed(curve.best.lam)
        estimate = shrunk_mean("total", "n", stage.lam).alias("effect")
        effect = Effect(stage, totals_df.select(*stage.keys, "n", estimate))
        is_unused = self.curves_only and len(self.effects) == len(self.stages) - 1
        self.effects.append(
            effect if is_unused else self._keep_effect(effect, is_written)
        )

    def _keep_effect(self, effect: Effect, is_written: bool) -> Effect:
        if self.store is not None:
            return store_effect(
                effect, self.n_ratings, self.store, self.store.tag(self.settings)
            )
        return effect if is_written else Effect(effect.stage, materialize(effect.table))


def fit_model(
    ratings: DataFrame,
    stages: Sequence[Stage] = STAGES,
    *,
    catalogue: DataFrame | None = None,
    store: Store | None = None,
) -> Model:
    """Fit the stages in order on valid ratings, each with its configured penalty.

    `catalogue` is joined on the first stage's keys and supplies later keys that the ratings lack.
    With a `store`, each completed step is checkpointed, and a rerun resumes from those checkpoints.
    """
    fixed_stages = [stage.fixed() for stage in stages]
    return _FitState(_row_sums(ratings), fixed_stages, catalogue, store).run().model


def tune_model(
    training_df: DataFrame,
    tuning_df: DataFrame,
    stages: Sequence[Stage] = STAGES,
    *,
    catalogue: DataFrame | None = None,
    store: Store | None = None,
) -> TunedModel:
    """Fit on both sets as `fit_model` does, tuning the penalty of each stage that has a grid.

    Each stage fits every candidate on `training_df`, scores it on `tuning_df`, and is then refitted
    on both. Tuning data therefore leaks into later stages through the earlier effects, making their
    tuning errors slightly optimistic; evaluate the final model on a separate validation set.
    """
    return _FitState(
        _tuning_sums(training_df, tuning_df), stages, catalogue, store
    ).run()


def sweep_penalties(
    training_df: DataFrame,
    tuning_df: DataFrame,
    stages: Sequence[Stage] = STAGES,
    *,
    catalogue: DataFrame | None = None,
    store: Store | None = None,
) -> dict[str, TuningCurve]:
    """Return the curves of `tune_model` without the cost of refitting the last, largest effect."""
    sums_df = _tuning_sums(training_df, tuning_df)
    return _FitState(sums_df, stages, catalogue, store, curves_only=True).run().curves
