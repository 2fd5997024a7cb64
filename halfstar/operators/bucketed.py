"""Keyed tables that are bucketed so downstream joins do not have to shuffle them.

Spark skips the shuffle only if a table is bucketed by exactly the join keys and the join uses plain
rather than null-safe equality. Each nullable key is therefore also stored in a non-null encoding,
as `<key>_key`.

Spark keeps bucketing metadata in its catalog, not in the files. To write or open a table, it is
temporarily registered as an external table; dropping that entry does not delete the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, concat, lit, struct, when

from halfstar.operators.joins import can_broadcast, join_on_keys
from halfstar.operators.skew import SPREAD, HotKeys
from halfstar.sources import filesystem

_FOUND, _HOT = "_found", "_found_hot"

# Maximum number of values of a table's first key to push down to its scan as a filter.
MAX_PUSHED_KEYS = 2000


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"halfstar_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class BucketSpec:
    """Bucket layout of a table with one row per key: `count` files, each sorted by the keys."""

    keys: tuple[str, ...]
    count: int
    nullable: tuple[str, ...] = ()

    def columns(self) -> dict[str, Column]:
        """Map each bucket column name to the expression that derives it from its key."""
        bucket_columns = {}
        for key in self.keys:
            if key in self.nullable:
                prefixed_key = concat(lit("="), col(key).cast("string"))
                bucket_columns[f"{key}_key"] = coalesce(prefixed_key, lit(""))
            else:
                bucket_columns[key] = col(key)
        return bucket_columns

    def write(self, df: DataFrame, path: str, **options: object) -> None:
        """Write `df` as a bucketed table in a new directory, still readable as plain Parquet."""
        spark = df.sparkSession
        bucket_columns = self.columns()
        repartitioned_df = df.repartition(
            self.count, *bucket_columns.values()
        ).withColumns(bucket_columns)
        writer = (
            repartitioned_df.write.bucketBy(self.count, *bucket_columns)
            .sortBy(*bucket_columns)
            .options(**options)
        )
        with _temporary_table(spark) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=filesystem.qualify_path(spark, path)
            )

    def open(self, spark: SparkSession, path: str, schema: str) -> BucketedTable:
        """Open the bucketed table that `write` saved at `path` with the given schema."""
        stored_schema = ", ".join(
            [schema, *(f"{key}_key string" for key in self.nullable)]
        )
        with _temporary_table(spark) as table_name:
            spark.sql(
                f"""CREATE TABLE {table_name} ({stored_schema}) USING parquet LOCATION :path
                CLUSTERED BY ({", ".join(self.columns())}) INTO {self.count} BUCKETS""",
                {"path": filesystem.qualify_path(spark, path)},
            )
            return BucketedTable(self, spark.table(table_name))


@dataclass(frozen=True)
class BucketedTable:
    """A bucket-aware DataFrame (`stored`) and its bucket specification (`layout`)."""

    layout: BucketSpec
    stored: DataFrame

    @property
    def table(self) -> DataFrame:
        """The original rows, without the derived `<key>_key` columns."""
        return self.stored.drop(*(f"{key}_key" for key in self.layout.nullable))

    def pruned(self, batch_df: DataFrame) -> BucketedTable:
        """Return the table with a pushed-down filter that skips data a small batch cannot match.

        The filter uses the batch's values of the first key. If that is the only key, Spark prunes
        buckets; either way the files are sorted by it, so Parquet skips non-matching pages. The
        table is returned unchanged if it is small or the batch is too large.
        """
        key = self.layout.keys[0]
        if (
            batch_df.isStreaming
            or key not in batch_df.columns
            or key in self.layout.nullable
        ):
            return self
        if can_broadcast(self.stored) or not can_broadcast(batch_df.select(key)):
            return self
        key_rows = batch_df.select(key).dropna().distinct().take(MAX_PUSHED_KEYS + 1)
        if len(key_rows) > MAX_PUSHED_KEYS:
            return self
        return replace(
            self, stored=self.stored.filter(col(key).isin([row[0] for row in key_rows]))
        )

    def attach(
        self, df: DataFrame, output_col: str, hot: HotKeys | None = None
    ) -> DataFrame:
        """Left join the table's non-key columns onto `df` as one struct, null for unmatched rows.

        Only `df` is shuffled. Rows with a hot key would all land in one bucket, so they are salted
        across buckets and matched through a broadcast join with one row per hot key.
        """
        keys = self.layout.keys
        nullable = self.layout.nullable
        bucket_columns = self.layout.columns()
        hot = hot or HotKeys(df, keys)
        value_struct = struct(*self.table.drop(*keys).columns)
        probe_keys = list(bucket_columns.values())
        matched_value = col(_FOUND)
        is_hot = col(SPREAD) > 1
        if hot.found():
            salt = hot.lot(df).cast(df.select(probe_keys[0]).schema[0].dataType)
            probe_keys[0] = when(is_hot, salt).otherwise(probe_keys[0])
            hot_lookup_df = (
                hot.mark(self.table)
                .filter(is_hot)
                .select(*keys, value_struct.alias(_HOT))
            )
            df = join_on_keys(
                hot.mark(df), broadcast(hot_lookup_df), keys, "left", nullable
            )
            matched_value = when(is_hot, col(_HOT)).otherwise(matched_value)
        join_keys = [f"_{key}" for key in bucket_columns]
        bucketed_df = self.stored.select(*bucket_columns, value_struct).toDF(
            *join_keys, _FOUND
        )
        cast_keys = {
            key: probe_key.cast(bucketed_df.schema[key].dataType)
            for key, probe_key in zip(join_keys, probe_keys)
        }
        repartitioned_df = df.withColumns(cast_keys).repartition(
            self.layout.count, *join_keys
        )
        joined_df = join_on_keys(repartitioned_df, bucketed_df, join_keys, "left")
        return joined_df.withColumn(output_col, matched_value).drop(
            *join_keys, _FOUND, _HOT, SPREAD
        )
