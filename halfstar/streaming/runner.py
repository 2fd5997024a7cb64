"""Run streaming queries and write their micro-batches to tables exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_diff,
    timestamp_millis,
    unix_millis,
)
from pyspark.sql.streaming import DataStreamWriter

from halfstar.operators.joins import stack
from halfstar.sources.scratch import materialize, release
from halfstar.sources.store import Store

# State grows with the number of events, so keep it on disk rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_stream_start_lock = Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Options for running a streaming query.

    Attributes:
        files_per_batch: Maximum number of input files per micro-batch.
        interval: Trigger interval, such as "1 minute". If set, the query runs until stopped.
        max_disorder: Watermark delay on `received_at`, such as "30 days". Allows old event IDs to
            be evicted from state; events behind the watermark go to the `overdue_events` table
            instead of being processed. By default, state is retained indefinitely.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    max_disorder: str | None = None


DEFAULT_STREAM_OPTIONS = StreamOptions()


def deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle.

    Streaming `dropDuplicates` has no map-side combine, unlike an aggregation. Without this step,
    every copy of a heavily duplicated row would be shuffled to a single task.
    """

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def _arrival_time() -> Column:
    return col("received_at").cast("timestamp")


def deduplicate_events(feed: DataFrame, options: StreamOptions) -> DataFrame:
    """Deduplicate the feed by `event_id`, plus arrival time if a watermark is configured."""
    events_df = deduplicate_arrow_batches(feed)
    if options.max_disorder is None:
        return events_df.dropDuplicates(["event_id"])
    watermarked_df = events_df.withColumn("_mark", _arrival_time()).withWatermark(
        "_mark", options.max_disorder
    )
    return watermarked_df.dropDuplicates(["event_id", "_mark"]).drop("_mark")


def _quarantine_overdue_events(
    events_df: DataFrame, store: Store, name: str, batch_id: int, delay: str
) -> None:
    """Append the batch's events that were dropped by the watermark to `overdue_events`.

    Spark derives the late-event watermark for batch N from the maximum arrival time through batch
    N - 2, at millisecond precision.
    """
    tag = f"{name}-{batch_id}"
    watermark_table = store.table(f"arrivals/{name}", "batch long, mark long")
    watermarks_df = watermark_table.read()
    watermark_ms = (
        watermarks_df.filter(col("batch") < batch_id - 1).agg(F.max("mark")).first()[0]
    )
    overdue_df = events_df.filter(
        _arrival_time() <= timestamp_millis(lit(watermark_ms).cast("long"))
    ).distinct()
    store.table("overdue_events").append(
        overdue_df.withColumn("stream", lit(name)), tag
    )
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    delay_ms = timestamp_diff("MILLISECOND", epoch, epoch + expr(f"INTERVAL {delay}"))
    batch_watermark_ms = unix_millis(F.max(_arrival_time())) - delay_ms
    watermark_table.append(
        events_df.agg(lit(batch_id).cast("long"), batch_watermark_ms).toDF(
            *watermarks_df.columns
        ),
        tag,
    )


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any unset state store settings while a query starts."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_stream(
    writer: DataStreamWriter, store: Store, name: str, options: StreamOptions
) -> None:
    """Run a streaming query, checkpointed in the store, until it catches up or is stopped."""
    writer = writer.option("checkpointLocation", store.path(f"checkpoints/{name}"))
    if options.interval:
        writer = writer.trigger(processingTime=options.interval)
    else:
        writer = writer.trigger(availableNow=True)
    with _stream_start_lock, _state_store_defaults(store.spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    store: Store,
    name: str,
    options: StreamOptions,
    output_mode: str = "append",
    feed: DataFrame | None = None,
) -> None:
    """Run a streaming query that calls `handler` with each non-empty micro-batch and its tag.

    After a restart, Spark replays the unfinished batch with the same tag. The store's tables skip
    writes whose tag is already committed, so each batch is applied to each table exactly once.

    If `df` is derived from `deduplicate_events`, pass the source `feed` to quarantine the events
    dropped by the `max_disorder` watermark.
    """
    should_quarantine = feed is not None and options.max_disorder is not None
    if should_quarantine:
        df = stack(df, feed.select(struct("*").alias("_event")))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing computes the batch exactly once and commits the streaming state even when
        # every table already has the batch. Read it back in the job's session, because adaptive
        # query execution is disabled in the streaming session.
        results_df = materialized_df = materialize(batch_df, read_with=store.spark)
        try:
            if should_quarantine:
                events_df = materialized_df.filter(isnotnull("_event")).select(
                    "_event.*"
                )
                _quarantine_overdue_events(
                    events_df, store, name, batch_id, options.max_disorder
                )
                results_df = materialized_df.filter(isnull("_event")).drop("_event")
            if not results_df.isEmpty():
                handler(results_df, f"{name}-{batch_id}")
        finally:
            release(materialized_df)

    run_stream(
        df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        store,
        name,
        options,
    )


def for_each_event_batch(
    feed: DataFrame,
    handler: Callable[[DataFrame, str], None],
    store: Store,
    name: str,
    options: StreamOptions,
) -> None:
    """Run `for_each_batch` on the deduplicated events of a feed."""
    for_each_batch(
        deduplicate_events(feed, options), handler, store, name, options, feed=feed
    )
