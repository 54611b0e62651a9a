import os
from itertools import count

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.session import build_session
from tallyhouse.sources.folders import Folder
from tests.support import write_table, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run many short jobs, which benefit from a throughput GC, fast JIT compilation and large caches.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -Xms3g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        # They also write many small files, so _SUCCESS markers, checksums and listing jobs add significant overhead.
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000",
        "spark.sql.ui.explainMode": "simple",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.maxMetadataStringLength": "500",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from both UTC and the data's zone to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the sample data directory. Set TEST_DATA_SET to override the default, sf0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_DATA_SET", "sf0.01")
    )


@pytest.fixture
def warehouse_dir(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def make_data(spark, tmp_path):
    """Return a factory that writes Python rows to a directory of source tables. Omitted tables are empty."""
    dir_ids = count()
    return lambda **tables: write_tables(tmp_path / f"data-{next(dir_ids)}", tables)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Simulate cluster loss by failing one table write after its data files are written but before the commit."""

    def inject_failure(table_name: str, after: int = 0) -> None:
        original_write_text = Folder.write_text
        attempts = count()

        def write_text_or_fail(folder: Folder, name: str, text: str) -> None:
            if (
                folder.path.endswith(f"/{table_name}/commits")
                and next(attempts) == after
            ):
                raise InterruptedError("stopped for the test")
            original_write_text(folder, name, text)

        monkeypatch.setattr(Folder, "write_text", write_text_or_fail)

    return inject_failure


@pytest.fixture
def feed(spark, tmp_path, warehouse_dir):
    """Return a helper that writes any given rows to a new inbox file, then runs a job on the pending input."""
    inbox = tmp_path / "inbox"

    def write_and_run(job, source_dir, table, rows):
        if rows:
            write_table(inbox / f"{len(list(inbox.glob('*')))}.parquet", table, rows)
        return job(spark, source_dir, warehouse_dir, inbox=str(inbox))

    return write_and_run
