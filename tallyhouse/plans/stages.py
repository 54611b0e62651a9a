"""Stage execution and run logging for the daily pipelines."""

import json
import logging
import uuid
from collections.abc import Callable
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOG_FOLDER = "run_log"
LOG_SCHEMA = "job string, run_date date, attempt string, stage string, event string, logged_at timestamp, error string"


class Run:
    """A single job attempt that logs each stage's start and its completion or failure to the warehouse.

    Stages commit atomically and derive their pending work from the stored tables, so rerunning an interrupted job
    resumes it. They share no other state, so each stage's intermediate results are deleted when it ends.
    """

    def __init__(self, warehouse: Warehouse, job: str, run_date: date):
        self._warehouse = warehouse
        self._identity = {
            "job": job,
            "run_date": run_date.isoformat(),
            "attempt": uuid.uuid4().hex,
        }

    def stages(self, **stage_fns: Callable[[], object]) -> None:
        """Run independent stages concurrently, using each keyword as the stage name."""
        run_concurrently(
            self._warehouse.spark,
            *[partial(self._stage, name, fn) for name, fn in stage_fns.items()],
        )

    def _stage(self, name: str, stage_fn: Callable[[], object]) -> None:
        self._log(name, "started")
        try:
            with scratch_scope():
                stage_fn()
        except Exception as error:
            self._log(name, "failed", repr(error))
            raise
        self._log(name, "finished")

    def _log(self, stage: str, event: str, error: str | None = None) -> None:
        entry = {
            "stage": stage,
            "event": event,
            "logged_at": datetime.now(UTC).isoformat(),
            "error": error,
        }
        payload = json.dumps(self._identity | entry)
        logger.log(logging.ERROR if error else logging.INFO, payload)
        (self._warehouse.root / LOG_FOLDER).write_text(
            f"{self._identity['attempt']}-{stage}-{event}.json", payload
        )


def read_run_log(warehouse: Warehouse) -> DataFrame:
    """Read the logged events of all runs."""
    return warehouse.spark.read.schema(LOG_SCHEMA).json(
        (warehouse.root / LOG_FOLDER).path
    )
