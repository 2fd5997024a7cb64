"""The additive rating model: rating = mu + b_movie + b_user + b_genre + noise.

Each effect is a per-key shrunken mean of the residuals from the preceding terms. The three stages
differ only in their parameters, and more can be added in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from halfstar.functions.metrics import null_to_zero
from halfstar.operators.bucketed import BucketedTable, BucketSpec
from halfstar.operators.joins import (
    can_broadcast,
    lookup_join,
    prefilter_by_keys,
    stack,
    anti_join,
)
from halfstar.operators.skew import HotKeys

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class Stage:
    """Configuration for fitting and tuning one effect.

    Attributes:
        name: suffix of the columns `b_<name>` (the effect) and `n_<name>` (its row count).
        keys: the grouping columns for the effect.
        lam: the regularisation penalty used when the stage is not tuned.
        grid: the candidate penalties for tuning.
        comparisons: baseline penalties that tuning scores but never selects.
        score_unseen: if true, tuning scores rows with unseen keys at effect 0; otherwise it
            excludes them.
        step: if set, `grid` is a coarse search, refined around its best value with this step size.
        nullable: the keys compared with null-safe equality.
    """

    name: str
    keys: tuple[str, ...]
    lam: float
    grid: tuple[float, ...] = ()
    comparisons: tuple[float, ...] = ()
    score_unseen: bool = False
    step: float | None = None
    nullable: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if min(self.lam, *self.grid, *self.comparisons, 0) < 0:
            raise ValueError(
                f"The penalties of stage '{self.name}' must not be negative."
            )

    def searching(self, lams: Sequence[float]) -> Stage:
        """Return a copy with `lams` as its search grid."""
        if not lams:
            raise ValueError(f"Stage '{self.name}' needs a penalty to choose.")
        return replace(self, grid=tuple(sorted(map(float, lams))))

    def fixed(self, lam: float | None = None) -> Stage:
        """Return a copy with tuning disabled, optionally overriding the penalty."""
        return replace(
            self, lam=self.lam if lam is None else float(lam), grid=(), comparisons=()
        )

    def layout(self, n_ratings: int) -> BucketSpec | None:
        """Return the bucket spec for an effect keyed by user, or None to store it unbucketed.

        Bucket count and size both grow with the square root of the number of ratings: 32 buckets
        for ten million ratings, and 10,000 for a trillion.
        """
        n_buckets = min(math.ceil(math.sqrt(n_ratings) / 100) or 1, MAX_BUCKETS)
        return (
            BucketSpec(self.keys, n_buckets, self.nullable)
            if "user_id" in self.keys
            else None
        )


def lambda_grid(first: float, last: float, step: float) -> tuple[float, ...]:
    """Return penalties from `first` in increments of `step`, always ending with `last`."""
    if step <= 0 or last < first:
        raise ValueError(
            f"No penalties lead from {first} to {last} in steps of {step}."
        )
    steps = range(math.ceil(round((last - first) / step, 9)))
    return (*(round(float(first + i * step), 9) for i in steps), float(last))


# The standard stages, with their default penalties and tuning grids.
MOVIE = Stage("movie", ("movie_id",), lam=2.0, grid=lambda_grid(0, 5, 0.5))
USER = Stage("user", ("user_id",), lam=5.0, grid=lambda_grid(0, 10, 1))
GENRE = Stage(
    "genre",
    ("user_id", "genres"),
    lam=9.0,
    grid=lambda_grid(6, 12, 1),
    comparisons=(0.0,),
    score_unseen=True,
    nullable=("genres",),
)
STAGES = (MOVIE, USER, GENRE)

# Coarse grid of penalties used to locate a stage's search range.
PROBE_LAMBDAS = (0.0, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0)


@dataclass(frozen=True)
class LambdaGrids:
    """Candidate penalties for each standard stage."""

    lams_movie: Sequence[float] = MOVIE.grid
    lams_user: Sequence[float] = USER.grid
    lams_genre: Sequence[float] = GENRE.grid

    def stages(self) -> list[Stage]:
        """Return the standard stages configured with these grids."""
        return [
            stage.searching(getattr(self, f"lams_{stage.name}")) for stage in STAGES
        ]


@dataclass(frozen=True)
class RangeSearch:
    """Coarse-to-fine search settings per standard stage. An explicit range skips the coarse pass."""

    probes_movie: Sequence[float] = PROBE_LAMBDAS
    probes_user: Sequence[float] = PROBE_LAMBDAS
    probes_genre: Sequence[float] = PROBE_LAMBDAS
    step_movie: float = 0.5
    step_user: float = 1.0
    step_genre: float = 1.0
    range_movie: Sequence[float] = ()
    range_user: Sequence[float] = ()
    range_genre: Sequence[float] = ()

    def _stage(self, stage: Stage) -> Stage:
        field_names = (
            f"{prefix}_{stage.name}" for prefix in ("probes", "step", "range")
        )
        coarse_grid, step, bounds = (getattr(self, name) for name in field_names)
        lams = lambda_grid(*bounds, step) if bounds else coarse_grid
        baseline_lams = tuple(lam for lam in stage.comparisons if lam in lams)
        search_stage = stage.searching(
            [lam for lam in lams if lam not in baseline_lams]
        )
        return replace(
            search_stage, comparisons=baseline_lams, step=None if bounds else step
        )

    def stages(self) -> list[Stage]:
        """Return the standard stages configured for this search."""
        return list(map(self._stage, STAGES))


@dataclass(frozen=True)
class Effect:
    """A fitted stage. `table` has the stage's keys, `n` and `effect`, for observed keys only."""

    stage: Stage
    table: DataFrame

    @property
    def name(self) -> str:
        return self.stage.name

    def named(self) -> DataFrame:
        """Return the table with `n` and `effect` renamed to `n_<name>` and `b_<name>`."""
        return self.table.withColumnsRenamed(
            {"n": f"n_{self.name}", "effect": f"b_{self.name}"}
        )

    def totals(self) -> DataFrame:
        """Return the table with `total`, each key's sum of residuals before shrinkage."""
        return self.table.withColumn(
            "total", col("effect") * (col("n") + self.stage.lam)
        )

    def unshrunk(self) -> Column:
        """Return the unregularised mean residual, computed from the columns of `named`."""
        n = col(f"n_{self.name}")
        return col(f"b_{self.name}") * ((n + self.stage.lam) / n)

    def attach(
        self,
        df: DataFrame,
        *extra_tables: DataFrame,
        hot: HotKeys | None = None,
        n_rows: int = 0,
    ) -> DataFrame:
        """Left join `named` and any `extra_tables` on the stage's keys. Unseen keys get nulls."""
        stage = self.stage
        tables = (self.named(), *extra_tables)
        return lookup_join(
            df, stage.keys, *tables, nullable=stage.nullable, hot=hot, n_rows=n_rows
        )

    def corrected(self, corrections: DataFrame) -> Effect:
        """Return a copy with `corrections` upserted. A row with `n` = 0 deletes its key."""
        unchanged = anti_join(self.table, corrections, self.stage.keys)
        return replace(self, table=unchanged.unionByName(corrections.filter("n > 0")))

    def _narrow(self, table: DataFrame, df: DataFrame) -> DataFrame:
        return prefilter_by_keys(
            table, df, [key for key in self.stage.keys if key in df.columns]
        )

    def narrowed(self, df: DataFrame) -> Effect:
        """Return a copy prefiltered to the keys in `df`, if they are small enough to broadcast."""
        return replace(self, table=self._narrow(self.table, df))


@dataclass(frozen=True)
class BucketedEffect(Effect):
    """An effect stored in buckets. `table` is the `fitted` table with any `corrections` applied.

    The fitted table and the corrections are joined separately to avoid shuffling the fitted table.
    """

    fitted: BucketedTable
    corrections: DataFrame | None = None

    def attach(
        self,
        df: DataFrame,
        *extra_tables: DataFrame,
        hot: HotKeys | None = None,
        n_rows: int = 0,
    ) -> DataFrame:
        if can_broadcast(self.table):
            return super().attach(df, *extra_tables, hot=hot, n_rows=n_rows)
        stage = self.stage
        matched = col("_fitted")
        tables = list(extra_tables)
        hot = hot or HotKeys(df, stage.keys)
        if self.corrections is not None:
            correction = struct("n", "effect").alias("_corrected")
            tables.append(self.corrections.select(*stage.keys, correction))
            matched = coalesce("_corrected", matched)
        df = self.fitted.attach(df, "_fitted", hot)
        df = lookup_join(df, stage.keys, *tables, nullable=stage.nullable, hot=hot)
        active = when(matched["n"] > 0, matched)
        effect_cols = {
            f"n_{self.name}": active["n"],
            f"b_{self.name}": active["effect"],
        }
        return df.withColumns(effect_cols).drop("_fitted", "_corrected")

    def corrected(self, corrections: DataFrame) -> Effect:
        table = Effect(self.stage, self.fitted.table).corrected(corrections).table
        return replace(self, table=table, corrections=corrections)

    def narrowed(self, df: DataFrame) -> Effect:
        stored = self._narrow(self.fitted.pruned(df).stored, df)
        return replace(self, fitted=replace(self.fitted, stored=stored))


@dataclass(frozen=True)
class Model:
    """A fitted model: the mean `mu` of `n` training ratings, and the effects in fitting order.

    `genres`, if set, holds the `movie_id` and `genres` used to fit the effects, for movies where
    the caller's catalogue may be stale.
    """

    mu: float | None
    n: int
    effects: tuple[Effect, ...]
    genres: DataFrame | None = None

    def catalogue(self, base_catalogue: DataFrame) -> DataFrame:
        """Return `base_catalogue` with the model's genre overrides applied."""
        if self.genres is None:
            return base_catalogue
        return stack(anti_join(base_catalogue, self.genres, ["movie_id"]), self.genres)

    def with_genres(self, genre_updates: DataFrame) -> Model:
        """Return a copy with `genre_updates` upserted into its genre overrides."""
        updated = replace(self, genres=genre_updates)
        return (
            updated
            if self.genres is None
            else replace(self, genres=updated.catalogue(self.genres))
        )

    def effect(self, name: str) -> Effect:
        """Return the effect of the named stage."""
        return {effect.name: effect for effect in self.effects}[name]

    def up_to(self, name: str) -> Model:
        """Return the model truncated after the named stage."""
        n_stages = [effect.name for effect in self.effects].index(name) + 1
        return replace(self, effects=self.effects[:n_stages])

    def mean(self) -> Column:
        """Return `mu` as a literal column, which is null if the training set was empty."""
        return lit(self.mu).cast("double")

    def attach(
        self,
        df: DataFrame,
        catalogue: DataFrame | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Add `n_<stage>` and `b_<stage>` for every stage, null where the row's key is unseen.

        `catalogue` has the keys of the first stage and supplies columns that later stages need and
        `df` lacks, such as `genres`. It is joined in the same shuffle as the first effect.
        `like` is a cheaper DataFrame with the same keys as `df`, used for hot key detection.
        """
        like = df if like is None else like
        first_keys = self.effects[0].stage.keys
        catalogues = [] if catalogue is None else [self.catalogue(catalogue)]
        catalogues = [prefilter_by_keys(table, df, first_keys) for table in catalogues]

        def join_catalogue(sample: DataFrame) -> DataFrame:
            return lookup_join(sample, first_keys, *catalogues)

        joined = df
        for position, effect in enumerate(self.effects):
            extra_tables = catalogues if position == 0 else []
            hot = HotKeys(like, effect.stage.keys, join_catalogue)
            joined = effect.narrowed(df).attach(
                joined, *extra_tables, hot=hot, n_rows=self.n
            )
        return joined

    def depths(self) -> dict[str, Column]:
        """Return cumulative prediction expressions for `mean` alone and after each stage.

        The expressions require the columns added by `attach`. A missing effect counts as 0, and
        predictions are not clipped to the rating scale.
        """
        prediction = self.mean()
        predictions = {"mean": prediction}
        for effect in self.effects:
            predictions[effect.name] = prediction = prediction + null_to_zero(
                f"b_{effect.name}"
            )
        return predictions

    def predict(
        self,
        df: DataFrame,
        catalogue: DataFrame | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Run `attach` and add the full model's `prediction`."""
        *_, prediction = self.depths().values()
        return self.attach(df, catalogue, like).withColumn("prediction", prediction)

    def residualize(
        self,
        df: DataFrame,
        catalogue: DataFrame | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Run `predict` and add `residual`, the rating minus the prediction."""
        residual = col("rating") - col("prediction")
        return self.predict(df, catalogue, like).withColumn("residual", residual)


def is_warm() -> Column:
    """Return whether both the user and movie were seen in training. Use after `Model.attach`."""
    return col("b_movie").isNotNull() & col("b_user").isNotNull()
