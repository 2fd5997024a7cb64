"""Physical plans avoid operators that do not scale and scan only the data they need."""

import inspect
import re

import pytest
from pyspark.sql import DataFrameWriter

from halfstar.jobs import JOBS
from tests.compare import get_physical_plan

TABLE_INPUT_JOBS = [
    name
    for name, job in JOBS.items()
    if "data_dir" in inspect.signature(job).parameters
]

RATINGS_SCAN = re.compile(r"FileScan parquet [^\n]*/ratings\.parquet[^\n]*")
SINGLE_PARTITION_WINDOW = re.compile(
    r"Window [^\n]*\n[^\n]*Sort [^\n]*\n[^\n]*Exchange SinglePartition"
)


@pytest.fixture
def written_plans(monkeypatch, configure) -> list[str]:
    """Capture the untruncated physical plan of every Parquet write during the test."""
    configure("spark.sql.maxMetadataStringLength", 10_000)
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


def test_pattern_detects_single_partition_window(spark):
    numbered_df = spark.range(9).selectExpr("row_number() OVER (ORDER BY id)")
    assert SINGLE_PARTITION_WINDOW.search(get_physical_plan(numbered_df))


@pytest.mark.parametrize("job", TABLE_INPUT_JOBS)
def test_no_cross_join_global_window_or_row_wise_python_udf(job_runs, odd, job):
    job_runs.run_all((name, odd) for name in TABLE_INPUT_JOBS)
    job_runs.result(job, odd)
    for plan in job_runs.plans[job]:
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        )
        assert not SINGLE_PARTITION_WINDOW.search(plan)


def test_sweep_summary_scans_ratings_twice_with_column_pruning_and_pushdown(
    spark, odd, written_plans
):
    JOBS["sweep_summary"](spark, odd)
    scans = RATINGS_SCAN.findall("\n".join(written_plans))
    assert len(scans) == 2
    for scan in scans:
        assert (
            "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>" in scan
        )
        assert re.search(r"PushedFilters: \[[^]]*LessThanOrEqual\(rating,5.0\)", scan)
