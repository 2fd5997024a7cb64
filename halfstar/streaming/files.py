"""Streaming ingestion of rating files from a landing folder."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from halfstar.functions.metrics import null_to_zero
from halfstar.operators.joins import stack
from halfstar.session import run_concurrently
from halfstar.sources import delimited
from halfstar.sources.landing import skipped_files
from halfstar.sources.store import Store
from halfstar.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    for_each_batch,
)

_FILE_AUDIT_SCHEMA = """file_name string, n_good long, n_bad long, rating_sum double,
    first_rated_at timestamp_ntz, last_rated_at timestamp_ntz"""


def _aggregate_by_file(audit_df: DataFrame) -> DataFrame:
    return audit_df.groupBy("file_name").agg(
        *(
            null_to_zero(F.sum(name)).alias(name)
            for name in ("n_good", "n_bad", "rating_sum")
        ),
        F.min("first_rated_at").alias("first_rated_at"),
        F.max("last_rated_at").alias("last_rated_at"),
    )


def _build_file_audit(valid_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    loaded_df = valid_df.select(
        "file_name",
        lit(1).alias("n_good"),
        col("rating").alias("rating_sum"),
        *(col("rated_at").alias(name) for name in ("first_rated_at", "last_rated_at")),
    )
    return _aggregate_by_file(
        stack(loaded_df, rejected_df.select("file_name", lit(1).alias("n_bad")))
    )


def stream_rating_files(
    spark: SparkSession,
    file_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Ingest each rating file in a landing folder exactly once and record audit metrics.

    Appends to `loaded_ratings`, `quarantined_lines` and the `ledger` audit table, and returns the
    metrics per file name. Files must arrive atomically, for example by being moved into the folder.
    `skipped_files` lists the hidden and empty files present when the stream last started.
    """
    store = Store(spark, output_dir)
    store.write("skipped_files", skipped_files(spark, file_dir))
    audit_table = store.table("ledger", _FILE_AUDIT_SCHEMA)
    tables = [
        store.table("loaded_ratings"),
        store.table("quarantined_lines"),
        audit_table,
    ]

    def load_batch(batch_df: DataFrame, tag: str) -> None:
        valid_df = delimited.parse_ratings(batch_df, ["file_name"])
        rejected_df = delimited.get_rejected_lines(batch_df)
        appends = zip(
            tables, [valid_df, rejected_df, _build_file_audit(valid_df, rejected_df)]
        )
        run_concurrently(
            spark, [partial(table.append, df, tag) for table, df in appends]
        )

    lines_df = delimited.stream_lines(spark, file_dir, options.files_per_batch)
    for_each_batch(lines_df, load_batch, store, "rating_files", options)
    return _aggregate_by_file(audit_table.read())
