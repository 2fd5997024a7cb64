"""Versioned Parquet output tables with safe overwrites, appends, upserts and job restarts.

Every write goes to a new folder `<table>/<number>-<kind>/` and is committed only once Spark writes
its `_SUCCESS` marker. An interrupted write therefore leaves the table unchanged, a job can read a
table while writing its next version, and work whose tag is already committed can be skipped.
Nothing is ever deleted; old versions are left to the storage's retention policy. Each table
supports one writer at a time.
"""

from __future__ import annotations

import hashlib
import logging
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, xxhash64
from pyspark.sql.types import StructType

from halfstar.operators.bucketed import BucketSpec
from halfstar.operators.joins import anti_join
from halfstar.session import run_concurrently, create_small_df
from halfstar.sources import filesystem
from halfstar.sources.listing import list_files
from halfstar.sources.scratch import new_shared_path, released_afterwards

log = logging.getLogger(__name__)

# Tombstone column: an upserted row with this flag set deletes its key.
DELETED = "deleted"

# Version kinds: a full snapshot, appended rows, or upserts by key.
_FULL, _ROWS, _CHANGES = "full", "rows", "changes"

_VERSION_NAME_PATTERN = re.compile(
    rf"([0-9]{{8}})-({_FULL}|{_ROWS}|{_CHANGES})(?:-(.+))?"
)


@dataclass(frozen=True)
class Version:
    """A single write to a table. Its `path` is a plain Parquet folder."""

    number: int
    kind: str
    tag: str | None
    path: str


class Table:
    """A versioned table: the latest full snapshot plus either subsequent appends or upserts.

    If a schema is declared, a table that has never been written reads as empty.
    """

    # Upserts are compacted into a new full snapshot once the live version count exceeds this.
    max_changes = 32

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def versions(self, tag: str | None = None) -> Iterator[Version]:
        """Yield committed versions, newest first, optionally filtered by tag."""
        for version in reversed(self._started()):
            matches_tag = tag in (None, version.tag)
            if matches_tag and filesystem.exists(
                self.spark, f"{version.path}/_SUCCESS"
            ):
                yield version

    def newest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self.versions(), None)

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return any(self.versions(tag))

    def is_at(self, tag: str) -> bool:
        """Return whether the latest version has this tag."""
        latest = self.newest()
        return latest is not None and latest.tag == tag

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        live_versions = self._live_versions()
        change_versions = [
            version for version in live_versions if version.kind == _CHANGES
        ]
        if not change_versions:
            return self._scan(live_versions)
        changes_df = self.spark.read.parquet(
            *(version.path for version in change_versions)
        )
        keys = [field.name for field in changes_df.schema if field.metadata.get("key")]
        if len(change_versions) > 1:
            # Version numbers are zero-padded, so the path of the latest change sorts last.
            latest_row = max_by(
                struct(*changes_df.drop(*keys).columns), "_metadata.file_path"
            )
            latest_df = (
                changes_df.groupBy(*keys)
                .agg(latest_row.alias("last"))
                .select(*keys, "last.*")
            )
            changes_df = latest_df.select(*changes_df.columns)
        upserts_df = changes_df.filter(~col(DELETED)).drop(DELETED)
        base_versions = live_versions[len(change_versions) :]
        if not base_versions:
            return upserts_df
        return anti_join(self._scan(base_versions), changes_df, keys).unionByName(
            upserts_df
        )

    def write(
        self,
        df: DataFrame,
        tag: str | None = None,
        bucket_spec: BucketSpec | None = None,
    ) -> DataFrame:
        """Overwrite the table and return a DataFrame that reads the new version."""
        return self.spark.read.schema(df.schema).parquet(
            self._commit(df, _FULL, tag, bucket_spec)
        )

    def write_once(self, tag: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Write the result of `build`, unless the latest version already has this tag."""
        if self.is_at(tag):
            log.info("Reusing %s", self.path)
            return self.read()
        return self.write(build(), tag)

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append rows, skipping the write if its tag is already committed."""
        if tag is None or not self.has(tag):
            self._commit(df, _ROWS, tag)

    def upsert(
        self, changes_df: DataFrame, keys: Sequence[str], tag: str | None = None
    ) -> None:
        """Insert or replace one row per key, or delete the key if its `DELETED` flag is set.

        Only the changes are written. The write is skipped if its tag is already committed.
        """
        if tag is not None and self.has(tag):
            return
        if DELETED not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED, lit(False))
        for key in keys:
            changes_df = changes_df.withMetadata(key, {"key": True})
        self._commit(changes_df, _CHANGES, tag)
        if len(self._live_versions()) > self.max_changes:
            # Sort by key when compacting so that filters on the first key can skip most files.
            self.write(self.read().orderBy(*keys), tag)

    def _started(self) -> list[Version]:
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch,
            filesystem.list_names(self.spark, self.path),
        )
        return [
            Version(int(m[1]), m[2], m[3], f"{self.path}/{m[0]}") for m in matches if m
        ]

    def _live_versions(self) -> list[Version]:
        """Return the versions that make up the current table state, newest first."""
        live_versions = []
        for version in self.versions():
            live_versions.append(version)
            if version.kind == _FULL:
                break
        return live_versions

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        if versions:
            reader = (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            )
            return reader.parquet(*(version.path for version in versions))
        if self.schema:
            return create_small_df(self.spark, [], self.schema.toDDL())
        raise FileNotFoundError(f"There is no complete table at {self.path}.")

    def _commit(
        self,
        df: DataFrame,
        kind: str,
        tag: str | None,
        bucket_spec: BucketSpec | None = None,
    ) -> str:
        next_number = (
            max((version.number for version in self._started()), default=0) + 1
        )
        path = f"{self.path}/{next_number:08d}-{kind}" + (f"-{tag}" if tag else "")
        write_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
        if bucket_spec:
            bucket_spec.write(df, path, **write_options)
        else:
            df.write.options(**write_options).parquet(path)
        log.info("Wrote %s", path)
        return path


class Store:
    """A collection of tables in one output folder.

    If no folder is given, a new one under the cluster's checkpoint folder is used. `inputs` are the
    job's input paths: a saved step is reused only while the input files and the `repr` of the
    job's `settings` are unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        inputs: Sequence[str] = (),
        settings: object = None,
    ):
        self.spark = spark
        self._settings = settings
        self.folder = (
            str(folder).rstrip("/") if folder else new_shared_path(spark, "output")
        )
        self._inputs = [str(path) for path in inputs] if folder else []
        if not folder:
            log.info("No output folder was given; using %s", self.folder)

    def path(self, name: str) -> str:
        """Return the path of `name` under the output folder."""
        return f"{self.folder}/{name}"

    def within(self, name: str) -> Store:
        """Return a store in a subfolder, for a part of the job that has its own tables."""
        return Store(self.spark, self.path(name), self._inputs, self._settings)

    def table(self, name: str, schema: StructType | str | None = None) -> Table:
        """Return a handle to the named table, which need not exist yet."""
        return Table(self.spark, self.path(name), schema)

    def read(self, name: str) -> DataFrame:
        """Read the named table."""
        return self.table(name).read()

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the new version."""
        return self.table(name).write(df)

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Overwrite tables concurrently and return DataFrames that read the new versions."""
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return run_concurrently(self.spark, writes)

    @cached_property
    def _input_state(self) -> tuple:
        """The input file count and an order-independent hash of paths, sizes and timestamps."""
        if not self._inputs:
            return ()
        with released_afterwards():
            files_df = list_files(self.spark, *self._inputs)
            file_hash = xxhash64(*files_df.columns).cast("decimal(38, 0)")
            return tuple(files_df.agg(count("*"), F.sum(file_hash)).first())

    def tag(self, settings: object = None) -> str:
        """Return a short fingerprint of the input files, the job's settings and `settings`."""
        state = repr((self._input_state, self._settings, settings))
        return hashlib.sha256(state.encode()).hexdigest()[:16]

    def step(
        self, name: str, build: Callable[[], DataFrame], settings: object = None
    ) -> DataFrame:
        """Write a table, or reuse it if it was already built from the same inputs and settings."""
        return self.table(name).write_once(self.tag(settings), build)

    def steps(
        self,
        names: Sequence[str],
        build: Callable[[], Sequence[DataFrame]],
        settings: object = None,
    ) -> list[DataFrame]:
        """Like `step`, but for several tables produced by a single `build` call."""
        if self.is_done(*names, settings=settings):
            return [self.read(name) for name in names]
        writes = [
            partial(self.step, name, lambda df=df: df, settings)
            for name, df in zip(names, build(), strict=True)
        ]
        return run_concurrently(self.spark, writes)

    def is_done(self, *names: str, settings: object = None) -> bool:
        """Return whether `steps` would reuse all of these tables."""
        return all(self.table(name).is_at(self.tag(settings)) for name in names)
