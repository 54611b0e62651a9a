"""Check that every job handles empty tables and that no physical plan contains an operator that cannot scale."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tallyhouse.cli import discover_jobs
from tests.support import settings, write_tables

JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if "folder" not in inspect.signature(job).parameters
}


@pytest.fixture(scope="module")
def runs(spark, data_dir, tmp_path_factory):
    """Return each job's row-count futures and the physical plans of all results and intermediate writes.

    Jobs run on empty tables and on the smallest sample. Automatic broadcast joins are disabled to match plans at scale.
    """
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
    plans = []
    original_write = DataFrameWriter.parquet
    sample_dir = str(Path(data_dir).with_name("sf0.001"))

    def capture_plan(df: DataFrame) -> DataFrame:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    def spy_write(writer: DataFrameWriter, path: str) -> None:
        capture_plan(writer._df)
        original_write(writer, path)

    def count_rows(job, input_dir: str) -> int:
        return capture_plan(job(spark, input_dir)).toArrow().num_rows

    no_broadcasts = settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with pytest.MonkeyPatch.context() as patch, no_broadcasts, ThreadPoolExecutor(
        6
    ) as pool:
        patch.setattr(DataFrameWriter, "parquet", spy_write)
        return {
            name: [
                pool.submit(count_rows, job, input_dir)
                for input_dir in (empty_dir, sample_dir)
            ]
            for name, job in JOBS.items()
        }, plans


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables_and_without_auto_broadcast(runs, name):
    empty_run_count, _ = (future.result() for future in runs[0][name])
    assert (empty_run_count > 0) == (name == "market_day_gaps")


@pytest.mark.parametrize(
    "step", ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]
)
def test_plans_avoid_cross_joins_and_row_wise_python_udfs(runs, step):
    assert len(runs[1]) > len(JOBS)
    assert [plan for plan in runs[1] if step in plan] == []


def test_only_aggregates_are_shuffled_to_single_partition(runs):
    child_operators = [
        operator
        for plan in runs[1]
        for operator in re.findall(r"Exchange SinglePartition.*\n\W*(\w+)", plan)
    ]
    assert child_operators and all(
        operator.endswith("Aggregate") for operator in child_operators
    ), set(child_operators)
