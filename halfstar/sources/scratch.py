"""Materialize intermediate results as Parquet in the cluster's shared checkpoint folder.

Materialized data truncates the lineage, survives executor loss, and has a known size, which lets
Spark decide whether to broadcast it in a downstream join.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from halfstar.session import with_setting
from halfstar.sources import filesystem

_application_folders: dict[tuple[str, str], str] = {}
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_frames: ContextVar[list[DataFrame]] = ContextVar("written in this block")


@cache
def _create_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="halfstar-")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temp folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        folder = _create_temp_folder()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/halfstar-{purpose}-{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch folder, which is deleted on exit."""
    key = (spark.sparkContext.applicationId, get_checkpoint_folder(spark))
    if key not in _application_folders:
        folder = new_shared_path(spark, "scratch")
        fs, fs_path = filesystem.resolve_path(spark, folder)
        fs.mkdirs(fs_path)
        fs.deleteOnExit(fs_path)
        _application_folders[key] = folder
    return f"{_application_folders[key]}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, read_with: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, optionally in another session."""
    spark = read_with or df.sparkSession
    path = scratch_path(spark)
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _written[materialized_df] = path
    _scoped_frames.get([]).append(materialized_df)
    return materialized_df


def materialize_with(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with the named aggregates computed over its rows."""
    materialized_df = materialize(df)
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialized_df, materialized_df.agg(*agg_exprs).first().asDict()


def release(*dfs: DataFrame) -> None:
    """Delete the scratch files of DataFrames returned by `materialize`, ignoring any others."""
    for df in dfs:
        if path := _written.pop(df, None):
            fs, fs_path = filesystem.resolve_path(df.sparkSession, path)
            fs.delete(fs_path, True)


@contextmanager
def released_afterwards() -> Iterator[None]:
    """On exit, release every DataFrame materialized in the block.

    DataFrames that depend on them must not be used after the block.
    """
    token = _scoped_frames.set(dfs := [])
    try:
        yield
    finally:
        _scoped_frames.reset(token)
        release(*dfs)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete the shuffle files of each action in the block as soon as it completes.

    Otherwise they accumulate until the driver runs garbage collection.
    """
    return with_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )
