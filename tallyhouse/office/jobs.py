"""Office jobs. Each takes a Spark session, the input data directory and an optional warehouse directory."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.defaults import HOLIDAYS, RUN_DATE
from tallyhouse.functions.jalali import Holidays
from tallyhouse.office import books, calendar, schedules
from tallyhouse.sources.landed import get_quarantine_table, get_rejected_lines
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import LANDED_FILES, TRADES
from tallyhouse.sources.warehouse import Table, Warehouse

TASK_HISTORY = Table("task_history")
CHART = Table("chart_of_accounts", key=tuple(books.LEDGER_ACCOUNT_KEY))

AGENDA_DAYS = 30


def _load_tasks(warehouse: Warehouse) -> DataFrame:
    lines = materialize(schedules.parse_task_lines(warehouse.read(LANDED_FILES)))
    warehouse.replace(get_quarantine_table("tasks"), get_rejected_lines(lines))
    return schedules.get_valid_tasks(lines)


def business_calendar(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    holidays: Holidays = HOLIDAYS,
) -> DataFrame:
    """Build the business calendar for the trading history and the year ahead. Stored holidays also apply."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return calendar.build_business_calendar(
        warehouse.read(TRADES), calendar.load_holidays(warehouse, holidays)
    )


def expand_schedules(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    days_ahead: int = AGENDA_DAYS,
) -> DataFrame:
    """Expand recurring tasks into dated occurrences and quarantine invalid lines."""
    tasks = _load_tasks(Warehouse(spark, data_dir, warehouse_dir))
    return schedules.expand_occurrences(tasks, run_date + timedelta(days_ahead))


def open_obligations(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    days_ahead: int = AGENDA_DAYS,
) -> DataFrame:
    """Return open task occurrences and store the full task history for drill-down."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    warehouse.overwrite(
        TASK_HISTORY,
        schedules.task_history(
            _load_tasks(warehouse), run_date + timedelta(days_ahead)
        ),
    )
    return schedules.get_open_obligations(warehouse.read(TASK_HISTORY), run_date)


def bank_balances(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    fiscal_year: str = "1403",
    excluded_prefixes: Sequence[str] = books.EXCLUDED_PREFIXES,
) -> DataFrame:
    """Compute bank balances for every company with journal and chart exports for a Jalali fiscal year."""
    landed_files = Warehouse(spark, data_dir, warehouse_dir).read(LANDED_FILES)
    exports = books.get_latest_complete_exports(
        landed_files.where(col("ref_note") == fiscal_year), "journal", "chart"
    )
    return books.compute_bank_balances(
        exports,
        books.read_export_lines(exports, "journal"),
        books.parse_chart_of_accounts(exports),
        excluded_prefixes,
    )


def provision_accounts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add missing personal sub-accounts to the stored charts of accounts and return those created by this run."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    exports = materialize(
        books.get_latest_complete_exports(
            warehouse.read(LANDED_FILES), "persons", "chart"
        )
    )
    exported_chart = books.parse_chart_of_accounts(exports)
    chart = exported_chart.unionByName(
        warehouse.read_or_empty(CHART, like=exported_chart), allowMissingColumns=True
    )
    new_accounts = materialize(
        books.find_missing_personal_accounts(
            books.read_export_lines(exports, "persons"), chart
        )
    )
    warehouse.append_missing(
        CHART, new_accounts.unionByName(exported_chart, allowMissingColumns=True)
    )
    return new_accounts
