"""Distributed recursive file listing, materialized as a DataFrame by the executors.

Spark's built-in listing is collected on the driver and omits empty and hidden files. Here each task
lists a bounded number of folders and returns the subfolders it has not visited. These are
repartitioned for the next iteration, so a small tree takes one iteration and a huge one only a few.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import batched, chain
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.functions.metrics import null_to_zero
from halfstar.operators.joins import stack
from halfstar.session import create_small_df
from halfstar.sources import filesystem, ranged
from halfstar.sources.scratch import materialize_with

# Each task runs this many list requests concurrently, because object stores have high latency.
CONCURRENT_LISTINGS = 16
FOLDERS_PER_TASK = 512
ROWS_PER_BATCH = 10_000

BYTES_PER_TASK = 128 << 20

_LISTING_SCHEMA = "path string, length long, modified long"
_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "length": pa.int64(), "modified": pa.int64()}
)


class _Entry(NamedTuple):
    """A path with its size in bytes and modification time in milliseconds, both None for folders."""

    path: str
    length: int | None = None
    modified: int | None = None


def _list_with_arrow(path: str) -> list[_Entry]:
    def to_entry(full_path: str, info: FileInfo) -> _Entry:
        if info.type == FileType.Directory:
            return _Entry(full_path)
        return _Entry(full_path, info.size or 0, (info.mtime_ns or 0) // 10**6)

    fs, arrow_path = ranged.resolve_arrow_path(path)
    if (path_info := fs.get_file_info(arrow_path)).is_file:
        return [to_entry(path, path_info)]
    children = fs.get_file_info(FileSelector(arrow_path, allow_not_found=True))
    return [to_entry(f"{path}/{info.base_name}", info) for info in children]


def _list_with_hadoop(spark: SparkSession, path: str) -> list[_Entry]:
    def to_entry(status) -> _Entry:
        metadata = (
            ()
            if status.isDirectory()
            else (status.getLen(), status.getModificationTime())
        )
        return _Entry(status.getPath().toString(), *metadata)

    fs, hadoop_path = filesystem.resolve_path(spark, path)
    return list(map(to_entry, fs.listStatus(hadoop_path)))


def _walk(
    folders: Iterable[str],
    list_entries: Callable[[str], list[_Entry]],
    limit: float = math.inf,
) -> Iterator[_Entry]:
    """Yield the files of up to `limit` folders breadth-first, followed by the unvisited folders."""
    pending = deque(folders)
    with ThreadPoolExecutor(CONCURRENT_LISTINGS) as pool:
        while batch_size := min(len(pending), limit, CONCURRENT_LISTINGS):
            limit -= batch_size
            listings = pool.map(
                list_entries, [pending.popleft() for _ in range(batch_size)]
            )
            for entry in chain.from_iterable(listings):
                if entry.length is None:
                    pending.append(entry.path)
                else:
                    yield entry
    yield from map(_Entry, pending)


def _walk_distributed(
    spark: SparkSession, roots: list[str], folders_per_task: int
) -> Iterator[DataFrame]:
    def walk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        for entries in batched(
            _walk(paths, _list_with_arrow, folders_per_task), ROWS_PER_BATCH
        ):
            yield pa.record_batch(
                dict(zip(_Entry._fields, zip(*entries))), _ARROW_SCHEMA
            )

    folders = create_small_df(spark, zip(roots), "path string")
    n_folders = len(roots)
    is_folder = isnull("length")
    parallelism = spark.sparkContext.defaultParallelism
    while n_folders:
        listing, metrics = materialize_with(
            folders.mapInArrow(walk_partition, _LISTING_SCHEMA), n=count_if(is_folder)
        )
        yield listing.where(~is_folder)
        n_folders = metrics["n"]
        n_partitions = max(
            min(n_folders, parallelism), math.ceil(n_folders / folders_per_task), 1
        )
        folders = listing.where(is_folder).select("path").repartition(n_partitions)


def list_files(
    spark: SparkSession, *paths: str, folders_per_task: int = FOLDERS_PER_TASK
) -> DataFrame:
    """Return a snapshot of `path`, `length` and `modified` for every file at or under the paths.

    Missing paths are ignored. Storage that only Hadoop can access is listed by threads on the
    driver, with the same result.
    """
    roots = {
        filesystem.resolve_physical_path(spark, path)
        for path in paths
        if filesystem.exists(spark, path)
    }
    arrow_roots = sorted(filter(ranged.is_reachable, roots))
    listings = list(_walk_distributed(spark, arrow_roots, folders_per_task))
    if (hadoop_roots := roots.difference(arrow_roots)) or not listings:
        listings.append(
            create_small_df(
                spark,
                _walk(hadoop_roots, partial(_list_with_hadoop, spark)),
                _LISTING_SCHEMA,
            )
        )
    return stack(*listings)


def repartition_by_size(parts: DataFrame) -> DataFrame:
    """Repartition file parts for reading based on total size. Each is `length` bytes of a `path`."""
    n_parts, total_bytes, sample_path = parts.agg(
        count("*"), null_to_zero(F.sum("length")), F.max("path")
    ).first()
    if n_parts and not ranged.is_reachable(sample_path):
        raise ranged.StorageError(
            f"Reading {sample_path} by byte range needs an Arrow file system."
        )
    parallelism = parts.sparkSession.sparkContext.defaultParallelism
    return parts.repartition(
        max(1, min(n_parts, max(parallelism, math.ceil(total_bytes / BYTES_PER_TASK))))
    )


def read_parts(
    parts: DataFrame, read_part: Callable[..., Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Apply `repartition_by_size` and return the rows that `read_part` yields for each part.

    A part's columns are passed to `read_part` as keyword arguments.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for part in batch.to_pylist()
            for row in read_part(**part)
        )
        for row_batch in batched(rows, ROWS_PER_BATCH):
            yield pa.record_batch(
                dict(zip(arrow_schema.names, zip(*row_batch))), arrow_schema
            )

    return repartition_by_size(parts).mapInArrow(read_partition, schema_ddl)
