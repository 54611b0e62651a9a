"""Test streaming state store retention and eviction, and the handling of late rows behind the watermark."""

import csv
import os
import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.definitions import build_sql_definition
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import jobs, positions
from tallyhouse.streaming.sheets import LIVE_SHEETS
from tests.rows import at, day, make_fill, position
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    count_rows_in_all_files,
    tuples,
)


def read_state_keys(spark, warehouse_dir: str, stream: str):
    return (
        spark.read.format("statestore")
        .load(f"{warehouse_dir}/streams/{stream}/checkpoint")
        .select("key.*")
    )


def test_micro_batch_writes_only_changed_accounts_even_on_replay(
    spark, make_data, warehouse_dir, feed, monkeypatch
):
    data = make_data()
    original_upsert = positions.upsert
    batch1 = [
        position(str(account), at(2), symbol, 2**62 + 1)
        for account in range(2000)
        for symbol in "ab"
    ]
    feed(jobs.stream_latest_positions, data, "positions", batch1)

    def upsert_then_fail(*args):
        original_upsert(*args)
        monkeypatch.undo()
        raise InterruptedError("stopped for the test")

    monkeypatch.setattr(positions, "upsert", upsert_then_fail)
    batch2 = [
        position("1", at(3), "new"),
        position("2", at(2), "more"),
        position("3", at(1), "stale"),
        *batch1[-50:],
    ]
    with pytest.raises(StreamingQueryException):
        feed(jobs.stream_latest_positions, data, "positions", batch2)
    batch3 = [position("1", at(2), "stale"), position("1", at(3), "rest")]
    holdings_df = feed(jobs.stream_latest_positions, data, "positions", batch3)

    expected = connect_duckdb(make_data(positions=batch1 + batch2 + batch3)).sql(
        build_sql_definition("stream_latest_positions")
    )
    assert_same_rows(holdings_df, expected.to_arrow_table())
    assert (
        count_rows_in_all_files(warehouse_dir, "live_holdings")
        == len(batch1) + (1 + 3) + 2
    )


def test_expired_days_are_evicted_from_state_without_losing_late_fills(
    spark, make_data, warehouse_dir, feed, monkeypatch
):
    data = make_data()
    days_read = []
    original_read = Warehouse.read
    monkeypatch.setattr(
        Warehouse,
        "read",
        lambda *args: days_read.extend(args[2:]) or original_read(*args),
    )
    evicted = make_fill(9)
    retained = make_fill(10)
    latest = make_fill(40)
    feed(jobs.stream_fills, data, "fills", [evicted, retained, latest])
    assert tuples(
        read_state_keys(spark, warehouse_dir, "fills").select("trade_date")
    ) == [(day(10),), (day(40),)]

    late = [make_fill(10, loaded_at=at(39)), make_fill(9)]
    feed(
        jobs.stream_fills,
        data,
        "fills",
        [retained | {"loaded_at": at(39)}, late[0], latest],
    )
    assert days_read == []
    stored_df = feed(
        jobs.stream_fills, data, "fills", [evicted, late[1], late[1], retained]
    )
    assert days_read == [[day(9)]]
    assert tuples(stored_df.select("trade_no")) == [
        (row["trade_no"],) for row in (evicted, retained, latest, *late)
    ]


def test_turnover_matches_batch_result_for_out_of_order_files(
    spark, make_data, warehouse_dir, feed
):
    rng = random.Random(0)
    times = [
        at(d, *time)
        for d in (-80, 0, 1, 2, 31, 32, 33)
        for time in ((0, 0), (3, 29), (20, 30), (23, 59))
    ]
    fills = [
        make_fill(0, rng.choice(["Buy", "Sell"]), ts=ts, is_bond=rng.random() < 0.3)
        for ts in times * 3
    ]
    deliveries = [
        row | {"loaded_at": row["ts"] + timedelta(rng.choice([0, 9, 30, 31]))}
        for row in fills * 3
    ]
    deliveries.sort(key=lambda row: row["ts"] + timedelta(rng.choice([0, 0, 200, 400])))
    for start in range(0, len(deliveries), 63):
        totals_df = feed(
            jobs.stream_daily_turnover,
            make_data(),
            "fills",
            deliveries[start : start + 63],
        )
    expected = connect_duckdb(make_data(fills=deliveries)).sql(
        build_sql_definition("stream_daily_turnover")
    )
    assert_same_rows(totals_df, expected.to_arrow_table())
    assert (
        read_state_keys(spark, warehouse_dir, "turnover_windows")
        .select("window")
        .distinct()
        .count()
        == 4
    )


def test_market_sheets_handle_out_of_order_files_across_restart(
    spark, make_data, warehouse_dir, tmp_path, stop_before_commit
):
    data = make_data()
    sheets_dir = tmp_path / "sheets"
    sheets_dir.mkdir()
    titles = [' صندوق, "الف" ', "اجاره\\", "", "two\nlines", *"abcdefg"]

    def write_sheet(filename: str, n_rows: int, volume: int, age_days: int = 0) -> None:
        rows = [
            [title, 7 if i else "", f"s{i}", "unused", volume, 100]
            for i, title in enumerate(titles)
        ]
        header_rows = [
            ["دیده‌بان, بازار"],
            ["نماد"],
            ["نام", "قیمت پایانی - مقدار", "نماد", "دیگر", "حجم", "ارزش"],
        ]
        with open(sheets_dir / filename, "w", encoding="utf-8", newline="") as file:
            csv.writer(file).writerows([*header_rows, *rows[:n_rows] * 2])
        os.utime(
            sheets_dir / filename,
            ((sheets_dir / filename).stat().st_mtime - 86_400 * age_days,) * 2,
        )

    def run_stream() -> list[tuple]:
        return tuples(
            jobs.stream_market_sheets(
                spark, data, warehouse_dir, folder=str(sheets_dir)
            )
        )

    assert run_stream() == []
    write_sheet("2024-04-01_20240401T120000.csv", 11, 1)
    write_sheet("2024-04-02_20240402T150000.csv", 11, 2)
    run_stream()
    write_sheet("2024-04-01_20240401T150000.csv", 11, 3, age_days=400)
    write_sheet("2024-04-02_20240402T120000.csv", 11, 4)
    write_sheet("2024-04-02_20240402T160000.csv", 10, 5)
    write_sheet("2024-04-03_20240403T150000.csv", 0, 6)
    stop_before_commit("market_sheet_files")
    with pytest.raises(StreamingQueryException):
        run_stream()
    # Overwrite the file on purpose: a run that re-read it would flag it as "short" (too few rows).
    write_sheet("2024-04-02_20240402T150000.csv", 1, 9)
    assert run_stream() == [
        (day(1), at(1, 12), 22, 11, "superseded", *[None] * 5),
        (day(1), at(1, 15), 22, 11, "standing", 1, 1, 1, 33, 1100),
        (day(2), at(2, 12), 22, 11, "superseded", *[None] * 5),
        (day(2), at(2, 15), 22, 11, "standing", 1, 1, 1, 22, 1100),
        (day(2), at(2, 16), 20, 10, "short", *[None] * 5),
        (day(3), at(3, 15), 0, 0, "short", *[None] * 5),
    ]
    stored_df = Warehouse(spark, data, warehouse_dir).read(LIVE_SHEETS, [day(1)])
    assert tuples(stored_df.select("title")) == tuples(zip(titles))
