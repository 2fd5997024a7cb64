"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from queue import SimpleQueue
from threading import Event, Thread
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, inline, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.llm.arrays import SLICE_BYTES, release_memory, iter_slices

T = TypeVar("T")

# Target input size, in stored bytes, for tasks that benefit from caching across rows.
LARGE_TASK_BYTES = 128 << 20

# The executor and its workers hold several copies of each batch, which is 64 MB by default.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

ROWS_PER_BATCH = 10_000


def use_small_batches(spark: SparkSession, max_bytes: int = BATCH_BYTES) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, max_bytes)


def column(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with an existing column."""
    existing_names = {existing.lower() for existing in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any with the same name.

    Expanding with a generator prevents a downstream filter from evaluating the struct again.
    """
    temp_name = unique_column_name(df, "fields")
    df = df.withColumn(temp_name, struct)
    fields = df.schema[temp_name].dataType.names
    return df.drop(*fields).select("*", inline(array(temp_name))).drop(temp_name)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], output_ddl: str
) -> DataFrame:
    """Stream each partition through `func` as tuples, transferring the data in Arrow batches."""
    schema = arrow_schema(output_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for output_rows in batched(func(rows), ROWS_PER_BATCH):
            yield pa.record_batch(dict(zip(schema.names, zip(*output_rows))), schema)

    return df.mapInArrow(process_partition, output_ddl)


def make_text_udf(
    func: Callable[..., dict],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
    row_cost: int = 64,
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a text column and any extra columns to a struct.

    `func` receives Arrow arrays in size-bounded slices (see `iter_slices`) and returns the values
    for each field in `output_ddl`.
    """
    schema = arrow_schema(output_ddl)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(func(*(values[row_slice] for values in columns)), schema)
            for row_slice in iter_slices(columns[0], slice_bytes, row_cost)
        ]
        release_memory()
        return pa.concat_batches(results).to_struct_array()

    return arrow_udf(process_batch, StructType.fromDDL(output_ddl))


def coalesce_small_partitions(df: DataFrame) -> DataFrame:
    """Coalesce small partitions without a shuffle and without leaving cores idle."""
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    cores = df.sparkSession.sparkContext.defaultParallelism
    task_waves = max(1, -(-size_bytes // (LARGE_TASK_BYTES * cores)))
    return df.coalesce(min(task_waves * cores, 2**31 - 1))


def iter_releasing_memory(batches: Iterator[T]) -> Iterator[T]:
    """Yield a task's batches, releasing unused memory after each one."""
    for batch in batches:
        yield batch
        release_memory()


def prefetch_on_stall(batches: Iterator[T], patience: float = 3.0) -> Iterator[T]:
    """Yield a large task's batches, prefetching one more whenever the task appears stalled.

    Spark fills a worker's socket with input. While that buffer is full, some Linux kernels also
    stop delivering the worker's output, causing a deadlock that reading another batch resolves.
    The timeout is `patience` seconds, doubled for each buffered batch, so a task that is merely
    slow buffers few batches. The reader thread leaves memory allocated in the worker, so use this
    only for tasks that are known to hang.
    """
    buffer, batch_requested = SimpleQueue(), Event()

    def prefetch() -> None:
        try:
            for batch in batches:
                buffer.put(batch)
                batch_requested.wait(patience * 2 ** buffer.qsize())
                batch_requested.clear()
            buffer.put(None)
        except Exception as error:
            buffer.put(error)

    Thread(target=prefetch, daemon=True).start()
    while (batch := buffer.get()) is not None:
        if isinstance(batch, Exception):
            raise batch
        yield batch
        release_memory()
        if buffer.empty():
            batch_requested.set()


def row_key(doc_id: Column, text: Column) -> Column:
    """Build a composite key of id and text hash to distinguish rows with null or duplicate ids.

    Keys sort by id, nulls last. Rows with the same id and text share a key.
    """
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        xxhash64(text).alias("content"),
    )
