"""Deterministic, hash-based randomness.

Every random choice in this package is a hash of a seed and the row's values. Results do not depend
on input order or partitioning, and stay the same when Spark recomputes a lost partition.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, pmod, shiftrightunsigned, xxhash64

UNIFORM_HASH_BITS = 63


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash of the columns.

    Spark's hash skips nulls, which would make (1, null) and (null, 1) collide. Adding a null flag
    per column prevents this.
    """
    return xxhash64(
        lit(seed), *(part for name in columns for part in (isnull(name), name))
    )


def uniform_hash(columns: Sequence[str], seed: int) -> Column:
    """Hash the columns to a uniformly distributed integer in [0, 2 ** UNIFORM_HASH_BITS)."""
    return shiftrightunsigned(row_hash(columns, seed), 64 - UNIFORM_HASH_BITS)


def uniform(columns: Sequence[str], seed: int) -> Column:
    """Hash the columns to a uniformly distributed double between 0 and 1."""
    return uniform_hash(columns, seed) / float(2**UNIFORM_HASH_BITS)


def hash_bucket(
    columns: Sequence[str], n_buckets: Column | int, seed: int = 0
) -> Column:
    """Assign each row to one of `n_buckets` equally likely buckets, numbered from 0."""
    return pmod(row_hash(columns, seed), lit(n_buckets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values, for use inside tasks."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
