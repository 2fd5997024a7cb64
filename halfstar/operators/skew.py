"""Hot key detection and salting to mitigate data skew."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from halfstar.session import get_shuffle_partitions, create_small_df

SALT = "_salt"
SPREAD = "_spread"

SAMPLE_FRACTION = 0.01

# A key with fewer sampled rows is too small to cause skew, regardless of its share.
MIN_SAMPLED_ROWS = 20

ROWS_PER_TASK = 500_000


class HotKeys:
    """The keys of `df` that would each fill more than half a shuffle partition.

    Detection runs lazily on a sample and is cached. It affects only partitioning, never results,
    so `df` may be any cheap DataFrame with a key distribution similar to the one being joined or
    ranked. If it lacks some key columns, `add_missing_keys` adds them to the sample, which is far
    cheaper than adding them to all rows.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        add_missing_keys: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._rows = df
        self._complete = add_missing_keys
        self.keys = list(keys)

    @cached_property
    def _sample(self) -> DataFrame:
        sample = self._rows.sample(SAMPLE_FRACTION, seed=0)
        if self._complete and not set(self.keys) <= set(sample.columns):
            sample = self._complete(sample)
        return sample.select(*self.keys)

    def _key_hash(self) -> Column:
        return xxhash64(
            *(col(field.name).try_cast(field.dataType) for field in self._sample.schema)
        )

    @cached_property
    def _spreads(self) -> DataFrame | None:
        """The number of salt buckets per hot key. Has at most two rows per shuffle partition."""
        if self._rows.isStreaming:
            return None
        spark = self._rows.sparkSession
        max_buckets = 2 * get_shuffle_partitions(spark)
        counts = (
            self._sample.select(self._key_hash().alias("key")).rollup("key").count()
        )
        top_counts = dict(counts.orderBy(desc("count"), "key").take(max_buckets + 1))
        total = top_counts.pop(None, 0)
        hot_keys = [
            (key, math.ceil(max_buckets * n / total))
            for key, n in top_counts.items()
            if n >= MIN_SAMPLED_ROWS and max_buckets * n > total
        ]
        return (
            create_small_df(spark, hot_keys, f"_hot_key long, {SPREAD} int")
            if hot_keys
            else None
        )

    def found(self) -> bool:
        """Return whether any hot key was detected."""
        return self._spreads is not None

    @property
    def salted_keys(self) -> list[str]:
        """The join keys for the outputs of `scatter` and `replicate`."""
        return [*self.keys, SALT] if self.found() else self.keys

    def mark(self, df: DataFrame) -> DataFrame:
        """Add `SPREAD`, the number of salt buckets for the row's key (1 unless the key is hot)."""
        if not self.found():
            return df.withColumn(SPREAD, lit(1))
        hashed = df.withColumn("_hot_key", self._key_hash())
        marked = hashed.join(broadcast(self._spreads), "_hot_key", "left").drop(
            "_hot_key"
        )
        return marked.fillna({SPREAD: 1})

    def table(self) -> DataFrame:
        """Return the distinct hot keys with their `SPREAD`."""
        return self.mark(self._sample).filter(col(SPREAD) > 1).distinct()

    def lot(self, df: DataFrame) -> Column:
        """Return a hash for salting that varies across rows with the same key.

        It combines the row's non-key ID columns with its partition ID, which also separates exact
        duplicates. Unlike a random number or a float sum, both are stable across task retries.
        """
        id_cols = (
            name
            for name in df.columns
            if name.endswith("_id") and name not in self.keys
        )
        return F.hash(lit(0), *id_cols).bitwiseXOR(spark_partition_id())

    def scatter(self, df: DataFrame) -> DataFrame:
        """Salt the rows of each hot key using the hash from `lot`."""
        if not self.found():
            return df
        return (
            self.mark(df).withColumn(SALT, pmod(self.lot(df), col(SPREAD))).drop(SPREAD)
        )

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate the rows of each hot key once per salt value that `scatter` can assign."""
        if not self.found():
            return table
        salts = explode(sequence(lit(0), col(SPREAD) - 1))
        return self.mark(table).withColumn(SALT, salts).drop(SPREAD)


def fits_one_task(n_rows: int) -> bool:
    """Return whether `n_rows` rows can be aggregated in one task, regardless of their keys."""
    return n_rows <= ROWS_PER_TASK


def estimate_num_partitions(df: DataFrame, n_rows: int) -> int:
    """Return the partition count needed for `n_rows` rows, with at least one per core."""
    return math.ceil(
        max(n_rows / ROWS_PER_TASK, df.sparkSession.sparkContext.defaultParallelism)
    )


def repartition_for_aggregation(df: DataFrame, n_rows: int, hot: HotKeys) -> DataFrame:
    """Repartition about `n_rows` rows by the keys of `hot` for a high-cardinality aggregation.

    Spark runs a partial aggregation before the shuffle. With nearly as many groups as rows, that
    saves little and holds a task's entire input in memory. After repartitioning, each task gets
    about `ROWS_PER_TASK` rows, and an aggregation whose grouping keys include those of `hot`
    shuffles again only if there is a hot key.
    """
    if fits_one_task(n_rows):
        return df
    return (
        hot.scatter(df)
        .repartition(estimate_num_partitions(df, n_rows), *hot.salted_keys)
        .drop(SALT)
    )
