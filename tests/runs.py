"""Run jobs concurrently, once per input folder, and cache the results for reuse across tests."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import ContextVar

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from halfstar.jobs import JOBS
from tests.compare import get_physical_plan

_plans: ContextVar[list[str] | None] = ContextVar("plans", default=None)


def _with_plan_recording(write: Callable) -> Callable:
    def wrapper(writer: DataFrameWriter, *args, **kwargs) -> None:
        if (plans := _plans.get()) is not None:
            plans.append(get_physical_plan(writer._df))
        write(writer, *args, **kwargs)

    return wrapper


class JobRuns:
    """Cache of job results that also records the physical plans of runs on the `planned` folder."""

    def __init__(self, spark: SparkSession, planned: str):
        self._spark, self._planned = spark, planned
        self._results: dict[tuple[str, str], Future] = {}
        self.plans: dict[str, list[str]] = {}

    def _run(self, job: str, folder: str) -> pa.Table:
        _plans.set(
            plans := self.plans.setdefault(job, []) if folder == self._planned else None
        )
        result_df = JOBS[job](self._spark, folder)
        if plans is not None:
            plans.append(get_physical_plan(result_df))
        return result_df.toArrow()

    def run_all(self, cases: Iterable[tuple[str, str]]) -> None:
        """Run all uncached (job, folder) pairs. Exceptions are deferred until `result` is called."""
        with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
            max_workers=6
        ) as pool:
            for name in ("parquet", "saveAsTable"):
                patch.setattr(
                    DataFrameWriter,
                    name,
                    _with_plan_recording(getattr(DataFrameWriter, name)),
                )
            for case in cases:
                if case not in self._results:
                    self._results[case] = pool.submit(self._run, *case)

    def result(self, job: str, folder: str) -> pa.Table:
        """Return the job's result for the folder, running the job if needed."""
        self.run_all([(job, folder)])
        return self._results[job, folder].result()
