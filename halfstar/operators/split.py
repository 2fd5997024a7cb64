"""Exact-size stratified holdout splits that are independent of row order and partitioning."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, get, lit, shiftright, when

from halfstar.functions.hashing import UNIFORM_HASH_BITS, uniform_hash
from halfstar.operators.joins import flag_key_exists
from halfstar.operators.ordering import number_duplicates
from halfstar.operators.quantiles import overall_quantiles
from halfstar.operators.skew import HotKeys
from halfstar.sources.scratch import materialize

# The holdout fraction, and the seeds for the validation and tuning splits.
HOLDOUT_SHARE = Fraction(1, 10)
VALIDATION_SEED = 1
TUNING_SEED = 1956

QUARTILES = (0.0, 0.25, 0.5, 0.75, 1.0)

# The number of bits of a stratum's hash threshold resolved by each radix selection pass.
BITS_PER_PASS = 12


@dataclass(frozen=True)
class Strata:
    """Right-closed bins between ascending cut points; the first also includes its lower bound."""

    target: str
    cuts: tuple[float, ...]

    @classmethod
    def of(cls, df: DataFrame, target: str = "rating") -> Strata:
        """Bin a numeric column at its distinct quartiles, including the minimum and maximum."""
        return cls(target, tuple(sorted(set(overall_quantiles(df, target, QUARTILES)))))

    def number(self) -> Column:
        """Return the row's 1-based stratum number. A constant target has one stratum."""
        above_cut_flags = (
            when(col(self.target) > cut, 1).otherwise(0) for cut in self.cuts[1:-1]
        )
        return sum(above_cut_flags, lit(1))

    def bounds(self, stratum: Column) -> tuple[Column, Column]:
        """Return the lower and upper bounds of a stratum."""
        cuts = lit([*self.cuts, *self.cuts[-1:]]).cast("array<double>")
        return get(cuts, stratum - 1), get(cuts, stratum)


def holdout_size(n: Column, share: Fraction = HOLDOUT_SHARE) -> Column:
    """Return the holdout row count, ceil(share * n), using exact integer arithmetic."""
    dividend = n * share.numerator + (share.denominator - 1)
    return call_function("div", dividend, lit(share.denominator))


def _stratum_value(values: dict[int, int]) -> Column:
    """Look up the value for the row's stratum, returning null if it has none."""
    case_expr = lit(None).cast("long")
    for stratum, value in values.items():
        case_expr = when(col("stratum") == stratum, value).otherwise(case_expr)
    return case_expr


def _find_hash_thresholds(hashed: DataFrame, share: Fraction) -> dict[int, int]:
    """Find the inclusive hash threshold that selects exactly the holdout size of each stratum.

    Uses radix selection to avoid a sort. Each pass counts hashes by their leading bits and finds
    the bucket containing the target rank; the next pass considers only that bucket.
    Each pass collects at most 2 ** BITS_PER_PASS counts per stratum.
    """
    thresholds: dict[int, int] = {}
    remaining_ranks: dict[int, int] = {}
    candidates, shift = hashed, UNIFORM_HASH_BITS
    while True:
        shift = max(0, shift - BITS_PER_PASS)
        prefix = shiftright("_ticket", shift)
        counts = (
            candidates.groupBy("stratum", prefix.alias("prefix"))
            .count()
            .toArrow()
            .to_pandas()
        )
        unresolved_buckets = {}
        for stratum, buckets in counts.sort_values("prefix").groupby("stratum"):
            cumulative_counts = buckets["count"].cumsum()
            target_rank = remaining_ranks.get(stratum) or math.ceil(
                share * int(cumulative_counts.iloc[-1])
            )
            bucket_idx = cumulative_counts.searchsorted(target_rank)
            surplus = int(cumulative_counts.iloc[bucket_idx]) - target_rank
            bucket = int(buckets["prefix"].iloc[bucket_idx])
            if surplus == 0 or shift == 0:
                thresholds[int(stratum)] = ((bucket + 1) << shift) - 1
            else:
                unresolved_buckets[int(stratum)] = bucket
                remaining_ranks[stratum] = (
                    int(buckets["count"].iloc[bucket_idx]) - surplus
                )
        if not unresolved_buckets:
            return thresholds
        candidates = hashed.where(prefix == _stratum_value(unresolved_buckets))


def stratified_split(
    df: DataFrame, seed: int, target: str = "rating", share: Fraction = HOLDOUT_SHARE
) -> DataFrame:
    """Add `stratum` and a `held` flag, true for exactly ceil(share * n) of each stratum's n rows.

    Each row is hashed on the seed, its values and its duplicate index, and the lowest hashes in
    each stratum are held out. Duplicate rows are therefore sampled separately.
    """
    if not 0 < share <= 1:
        raise ValueError(
            f"The share to hold out must be above 0 and at most 1, not {share}."
        )
    row_hash = uniform_hash([*df.columns, "_copy"], seed).alias("_ticket")
    hashed = materialize(number_duplicates(df, "_copy").select(*df.columns, row_hash))
    hashed = hashed.withColumn("stratum", Strata.of(hashed, target).number())
    threshold = _stratum_value(_find_hash_thresholds(hashed, Fraction(str(share))))
    return hashed.withColumn("held", col("_ticket") <= threshold).drop("_ticket")


def flag_warm(
    holdout: DataFrame, train: DataFrame, keys: Sequence[str] = ("movie_id", "user_id")
) -> DataFrame:
    """Add a `warm` flag to holdout rows, true if each key, checked separately, occurs in `train`.

    A model fitted on `train` has an effect for every key of a warm row. Matching is null-safe.
    """
    flagged = holdout.withColumn("warm", lit(True))
    for key in keys:
        flagged = flag_key_exists(
            flagged, [key], train, "_known", [key], HotKeys(holdout, [key])
        )
        flagged = flagged.withColumn("warm", col("warm") & col("_known")).drop("_known")
    return flagged


def repair_holdout(train: DataFrame, holdout: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the development and validation sets, moving cold-start holdout rows to development.

    The development set has an extra `moved` column. Rows are checked once against the original
    `train`, so all holdout rows of an unseen user or movie are moved together.
    """
    flagged = materialize(flag_warm(holdout, train))
    cold_rows = flagged.where(~col("warm")).drop("warm").withColumn("moved", lit(True))
    dev = train.withColumn("moved", lit(False)).unionByName(cold_rows)
    return dev, flagged.where("warm").drop("warm")


def warm_holdout(
    df: DataFrame, seed: int = VALIDATION_SEED, share: Fraction = HOLDOUT_SHARE
) -> tuple[DataFrame, DataFrame]:
    """Split into a development set and a stratified validation set with no unseen user or movie."""
    split_df = stratified_split(df, seed, share=share)
    train = split_df.where(~col("held")).select(*df.columns)
    dev, validation = repair_holdout(train, split_df.where("held").select(*df.columns))
    return dev.drop("moved"), validation
