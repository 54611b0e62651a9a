"""Recurring tasks, parsed from each company's latest JSON Lines export."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_add,
    try_element_at,
    when,
)

from tallyhouse.defaults import UTC_OFFSET_SECONDS
from tallyhouse.functions import jalali
from tallyhouse.functions.documents import parse_json_document
from tallyhouse.functions.exact import null_to_zero, int_divide
from tallyhouse.functions.text import parse_local_time
from tallyhouse.operators.partitions import spread
from tallyhouse.operators.snapshots import first_per_key
from tallyhouse.sources.landed import (
    get_latest_files,
    filter_files_with_owner,
    read_lines,
)

TASK_SCHEMA = """struct<
    task_id: string, title: string, person: string, repetition: string, reminder: bigint, deadline: bigint,
    actions: array<struct<deadline: string, action: string, postponed_to: string, ts: string>>>"""

STEP_DAYS = {"daily": 1, "weekly": 7}
STEP_MONTHS = {"monthly": 1, "quarterly": 3, "yearly": 12}

# Bounds of the supported date range (years 1 to 9999), in local Unix seconds.
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799

TASK_KEY = ["symbol", "task_id"]


def _epoch_to_local_date(epoch_seconds: Column) -> Column:
    local_seconds = try_add(epoch_seconds, lit(UTC_OFFSET_SECONDS))
    return when(
        local_seconds.between(FIRST_SECOND, LAST_SECOND),
        date_from_unix_date(floor(local_seconds / 86_400).cast("int")),
    )


def _recurrence_interval(intervals: dict[str, int]) -> Column:
    return coalesce(
        *[
            when(col("repetition") == frequency, interval)
            for frequency, interval in intervals.items()
        ]
    )


def parse_task_lines(landed_files: DataFrame) -> DataFrame:
    """Parse each company's latest task export, recording any validation error in ``problem``."""
    lines = read_lines(
        get_latest_files(filter_files_with_owner(landed_files, "tasks"), ["ref_key"])
    )
    task = col("task")
    time_fields = ("reminder", "deadline")
    validation_error = coalesce(
        when(task.isNull(), "invalid_json"),
        *[
            when(task[name].isNull(), f"no_{name}")
            for name in ("task_id", *time_fields)
        ],
        *[
            when(_epoch_to_local_date(task[name]).isNull(), f"{name}_beyond_any_date")
            for name in time_fields
        ],
    )
    return lines.withColumn("task", parse_json_document("line", TASK_SCHEMA)).select(
        *lines.columns,
        col("ref_key").alias("symbol"),
        *[
            f"task.{name}"
            for name in ("task_id", "title", "person", "repetition", "actions")
        ],
        *[
            _epoch_to_local_date(task[name]).alias(f"{name}_date")
            for name in time_fields
        ],
        validation_error.alias("problem"),
    )


def get_valid_tasks(lines: DataFrame) -> DataFrame:
    """Return the first valid line for each task."""
    return first_per_key(lines.where(col("problem").isNull()), TASK_KEY, ["line_no"])


def expand_occurrences(tasks: DataFrame, end_date: date) -> DataFrame:
    """Expand tasks into one row per occurrence with a reminder on or before ``end_date``.

    Occurrences are offset from the task's original dates, so a day clamped in a short month is restored in a longer
    one. Open-ended deadlines are capped at the maximum date, the end of the year 9999.
    """
    date_cols = ("reminder_date", "deadline_date")
    occurrence_no = col("occurrence_no")
    step_days = col("days")
    step_months = col("months")
    started_tasks = tasks.where(col("reminder_date") <= end_date).withColumns(
        {
            "days": _recurrence_interval(STEP_DAYS),
            "months": _recurrence_interval(STEP_MONTHS),
        }
        | {f"{name}_month": jalali.month_index(name) for name in date_cols}
        | {f"{name}_day": jalali.day_of_month(name) for name in date_cols}
    )
    # Jalali months have at least 29 days, so this is an upper bound. Extra occurrences are filtered out below.
    max_occurrence_no = null_to_zero(
        int_divide(
            datediff(lit(end_date), "reminder_date"),
            coalesce(step_days, step_months * 29),
        )
    ).cast("int")

    def shift_date(name: str) -> Column:
        by_months = jalali.date_in_month(
            col(f"{name}_month") + step_months * occurrence_no, col(f"{name}_day")
        )
        by_days = date_add(name, null_to_zero(step_days) * occurrence_no)
        return least(
            when(step_months.isNotNull(), by_months).otherwise(by_days), lit(date.max)
        )

    return (
        spread(started_tasks, *TASK_KEY)
        .withColumn("occurrence_no", explode(sequence(lit(0), max_occurrence_no)))
        .select(
            *TASK_KEY,
            "occurrence_no",
            "title",
            *[shift_date(name).alias(name) for name in date_cols],
        )
        .where(col("reminder_date") <= end_date)
    )


def task_history(tasks: DataFrame, end_date: date) -> DataFrame:
    """Join occurrences to their ``actions`` by deadline. Actions are sorted oldest first; the last sets the status."""
    action = col("action")
    action_struct = struct(
        parse_local_time(action["ts"]).alias("acted_at"),
        "position",
        action["action"].alias("action"),
        jalali.parse(action["postponed_to"], "-").alias("postponed_to"),
    )
    actions = (
        tasks.select(*TASK_KEY, posexplode("actions").alias("position", "action"))
        .groupBy(*TASK_KEY, action["deadline"].alias("named"))
        .agg(sort_array(collect_list(action_struct)).alias("actions"))
    )
    occurrences = expand_occurrences(tasks, end_date).withColumn(
        "named", col("deadline_date").cast("string")
    )
    return occurrences.join(actions, [*TASK_KEY, "named"], "left").drop("named")


def get_open_obligations(history: DataFrame, today: date) -> DataFrame:
    """Return open occurrences, listed on their postponed date or else the later of their reminder and ``today``."""
    latest_action = try_element_at("actions", lit(-1))
    return history.where(~latest_action["action"].eqNullSafe("done")).select(
        *TASK_KEY,
        "occurrence_no",
        "reminder_date",
        "deadline_date",
        coalesce(
            latest_action["postponed_to"], greatest("reminder_date", lit(today))
        ).alias("listed_on"),
        (col("reminder_date") < today).alias("reminder_overdue"),
        (col("deadline_date") < today).alias("deadline_overdue"),
        null_to_zero(array_size("actions")).alias("action_count"),
    )
