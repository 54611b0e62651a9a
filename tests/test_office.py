import json
from datetime import UTC, date, datetime, timedelta
from itertools import count

import pytest

from tallyhouse.office import jobs
from tallyhouse.sources.landed import get_quarantine_table
from tallyhouse.sources.warehouse import Warehouse
from tests.by_hand import basics
from tests.by_hand.basics import (
    TODAY,
    parse_csv_rows,
    files,
    integer,
    jalali_days,
    jalali_parts,
)
from tests.rows import day, make_landed_file, make_trade
from tests.support import assert_same_rows, load, tuples


def moved(epoch_seconds, repetition, periods):
    start = (datetime.fromtimestamp(epoch_seconds, UTC) + timedelta(minutes=210)).date()
    if repetition not in ("monthly", "quarterly", "yearly"):
        return start + timedelta(periods * (7 if repetition == "weekly" else 1))
    year, month, day_of_month = jalali_parts()[start]
    year, month = divmod(
        year * 12
        + month
        - 1
        + periods * {"monthly": 1, "quarterly": 3, "yearly": 12}[repetition],
        12,
    )
    return jalali_days()[
        year, month + 1, min(day_of_month, basics.days_in_jalali_month(year, month + 1))
    ]


def reference_occurrences(landed_files):
    for symbol, file in {
        file["ref_key"]: file for file in files(landed_files, "tasks")
    }.items():
        tasks = {}
        for line in basics.lines(file["body"].decode(errors="replace")):
            try:
                task = json.loads(line)
            except json.JSONDecodeError:
                continue
            if all(
                task.get(field) is not None
                for field in ("task_id", "reminder", "deadline")
            ):
                tasks.setdefault(task["task_id"], task)
        for task in tasks.values():
            is_recurring = task.get("repetition") in (
                "daily",
                "weekly",
                "monthly",
                "quarterly",
                "yearly",
            )
            for occurrence_no in count() if is_recurring else [0]:
                reminder, deadline = (
                    moved(task[field], task.get("repetition"), occurrence_no)
                    for field in ("reminder", "deadline")
                )
                if reminder > date(2024, 5, 6):
                    break
                yield symbol, task, occurrence_no, reminder, deadline


def reference_obligations(landed_files):
    for symbol, task, occurrence_no, reminder, deadline in reference_occurrences(
        landed_files
    ):
        actions = [
            a
            for a in task.get("actions") or []
            if a and a.get("deadline") == deadline.isoformat()
        ]
        latest_action = (
            sorted(
                actions,
                key=lambda a: basics.parse_timestamp(a.get("ts")) or datetime.min,
            )[-1]
            if actions
            else {}
        )
        if latest_action.get("action") != "done":
            listed_on = basics.parse_jalali_date(
                latest_action.get("postponed_to"), "-"
            ) or max(reminder, TODAY)
            overdue_flags = reminder < TODAY, deadline < TODAY
            yield symbol, task[
                "task_id"
            ], occurrence_no, reminder, deadline, listed_on, *overdue_flags, len(
                actions
            )


def reference_books(landed_files, export_kind):
    """Yield (company, year, chart of accounts, export rows) for each company and year that has both files."""
    latest_files = {
        (f["ref_key"], f["ref_note"], f["kind"]): f
        for f in files(landed_files, "chart", export_kind)
    }
    for (company, year, kind), file in latest_files.items():
        if (
            kind == export_kind
            and year is not None
            and (company, year, "chart") in latest_files
        ):
            yield company, year, dict(
                reversed(parse_csv_rows(latest_files[company, year, "chart"], 2))
            ), parse_csv_rows(file, 3)


def test_schedules_match_reference_on_sample_data(spark, data_dir):
    landed_files = load(data_dir, "landed_files")
    expected = [
        (symbol, task["task_id"], occurrence_no, task.get("title"), *dates)
        for symbol, task, occurrence_no, *dates in reference_occurrences(landed_files)
    ]
    assert_same_rows(jobs.expand_schedules(spark, data_dir), expected)
    assert_same_rows(
        jobs.open_obligations(spark, data_dir), reference_obligations(landed_files)
    )


def test_schedules_handle_month_ends_tied_actions_and_malformed_lines(
    spark, make_data, warehouse_dir
):
    # Just after local midnight on the last day of a 31-day Jalali month.
    start = int(datetime(2023, 9, 21, 20, 31, tzinfo=UTC).timestamp())
    actions = [
        {"deadline": "2023-09-22", "action": "done", "ts": "2023-09-01T00:00:00"},
        {
            "deadline": "2023-09-22",
            "action": "postpone",
            "postponed_to": "1402-07-05",
            "ts": "2023-09-01T00:00:00",
        },
        {"deadline": "2023-10-22", "action": "done", "ts": "2023-09-01T00:00:00"},
        {"deadline": "2023-10-22", "action": "postpone"},
        {"deadline": "2023-11-21", "action": "postpone", "postponed_to": "1402-12-30"},
        None,
    ]
    task_json = json.dumps(
        {
            "task_id": "t",
            "repetition": "monthly",
            "reminder": start,
            "deadline": start,
            "actions": actions,
        }
    )
    # The first three lines are intentionally malformed.
    lines = [
        task_json[:-5],
        task_json + " trailing",
        '{"task_id": "t", "deadline": 1}',
        task_json,
        task_json.replace("monthly", "daily"),
    ]
    exports = [make_landed_file("tasks", "\n".join(lines), "S")]
    input_dir = make_data(landed_files=exports)
    dates = [
        jalali_parts()[row[0]]
        for row in tuples(
            jobs.expand_schedules(spark, input_dir).select("deadline_date")
        )
    ]
    assert (dates[:2], dates[-2:]) == (
        [(1402, 6, 31), (1402, 7, 30)],
        [(1402, 12, 29), (1403, 1, 31)],
    )
    assert_same_rows(
        jobs.open_obligations(spark, input_dir, warehouse_dir),
        reference_obligations(exports),
    )
    warehouse = Warehouse(spark, input_dir, warehouse_dir)
    assert (
        warehouse.read(jobs.TASK_HISTORY).count(),
        warehouse.read(get_quarantine_table("tasks")).count(),
    ) == (8, 3)


def test_keeps_open_ended_deadline_and_quarantines_out_of_range_deadline(
    spark, make_data, warehouse_dir
):
    reminder, max_deadline = (
        int(datetime(*parts, tzinfo=UTC).timestamp())
        for parts in ((2024, 4, 25), (9999, 12, 31))
    )
    lines = [
        json.dumps(
            {
                "task_id": task_id,
                "repetition": "weekly",
                "reminder": reminder,
                "deadline": deadline,
            }
        )
        for task_id, deadline in (("open", max_deadline), ("beyond", 2**63 - 1))
    ]
    input_dir = make_data(
        landed_files=[make_landed_file("tasks", "\n".join(lines), "S")]
    )
    for job in (jobs.expand_schedules, jobs.open_obligations):
        result_df = job(spark, input_dir, warehouse_dir).select(
            "task_id", "reminder_date", "deadline_date"
        )
        assert tuples(result_df) == [
            ("open", day(25), date.max),
            ("open", day(32), date.max),
        ]
    quarantined_df = Warehouse(spark, input_dir, warehouse_dir).read(
        get_quarantine_table("tasks")
    )
    assert tuples(quarantined_df.select("problem")) == [("deadline_beyond_any_date",)]


def test_bank_balances_on_sample_data(spark, data_dir):
    expected = []
    for company, year, chart, journal in reference_books(
        load(data_dir, "landed_files"), "journal"
    ):
        balances = {}
        for code, debit, credit in journal:
            if code and code in chart and code.split("-")[0] == "100":
                balances[code] = (
                    balances.get(code, 0)
                    + (integer(debit) or 0)
                    - (integer(credit) or 0)
                )
        included_balances = {
            code: balance
            for code, balance in balances.items()
            if not code.startswith("100-03-")
        }
        if year == "1403":
            expected += [
                (
                    company,
                    "account",
                    code,
                    chart[code],
                    balances[code],
                    code in included_balances,
                )
                for code in balances
            ]
            expected.append(
                (
                    company,
                    "total",
                    "",
                    "",
                    sum(included_balances.values()),
                    bool(included_balances),
                )
            )
    assert_same_rows(jobs.bank_balances(spark, data_dir), expected)


def test_fiscal_year_and_excluded_prefixes_are_configurable(spark, make_data):
    chart = "code,name\n100-01,First\n100-01,Second\n1001-01,Not a bank"
    journal = (
        "code,debit,credit\n100-01,5,\n100-01,5,\n100-01,x,3\n1001-01,9,0\n100-77,9,0"
    )
    exports = [
        make_landed_file("chart", chart, company, ref_note="1401") for company in "AB"
    ]
    input_dir = make_data(
        landed_files=[
            *exports,
            make_landed_file("journal", journal, "A", ref_note="1401"),
        ]
    )
    for excluded_prefixes, is_included in (([], True), (["100-0"], False)):
        assert tuples(
            jobs.bank_balances(
                spark,
                input_dir,
                fiscal_year="1401",
                excluded_prefixes=excluded_prefixes,
            )
        ) == [
            ("A", "account", "100-01", "First", 7, is_included),
            ("A", "total", "", "", 7 * is_included, is_included),
        ]


def test_provision_accounts_is_idempotent_on_sample_data(
    spark, data_dir, warehouse_dir
):
    expected = {}
    for company, year, chart, persons in reference_books(
        load(data_dir, "landed_files"), "persons"
    ):
        for code, name, mobile in persons:
            if (integer(code) or 0) >= 30_000 and f"110-03-{code}" not in chart:
                expected.setdefault(
                    (company, year, f"110-03-{code}"), (int(code), name, mobile)
                )
    assert_same_rows(
        jobs.provision_accounts(spark, data_dir, warehouse_dir),
        [key + row for key, row in expected.items()],
    )
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    chart = tuples(warehouse.read(jobs.CHART))
    assert jobs.provision_accounts(spark, data_dir, warehouse_dir).isEmpty()
    assert tuples(warehouse.read(jobs.CHART)) == chart


@pytest.mark.parametrize(
    "holidays", [[(1, 15)], [(1403, 1, 15), (1402, 1, 14)]], ids=["yearly", "dated"]
)
def test_holidays_are_configurable(spark, make_data, holidays):
    calendar_df = jobs.business_calendar(
        spark, make_data(trades=[make_trade(2, "a", "b")]), holidays=holidays
    )
    # The first five days are Tuesday, the holiday, the Thursday-Friday weekend and Saturday.
    first_days = tuples(
        calendar_df.select(
            "calendar_date", "is_workday", "closed_before", "closed_after"
        )
    )[:5]
    assert first_days == [
        (day(2), True, 0, 3),
        *((day(n), False, 0, 0) for n in (3, 4, 5)),
        (day(6), True, 3, 0),
    ]
