"""Check that the trading-day index yields the same dormant holders as the raw trades. All uploads are synthetic."""

import random
from datetime import timedelta

import pytest

from tallyhouse.plans.registry import (
    DERIVED_REPORT_DATES,
    refresh,
    refresh_dormant,
    refresh_trading_months,
)
from tallyhouse.registry import dormancy
from tallyhouse.registry.loading import load_uploads
from tallyhouse.registry.tables import DORMANT_HOLDERS, TRADING_MONTHS
from tallyhouse.sources.tables import SHARE_REGISTER, TRADES
from tallyhouse.sources.warehouse import Warehouse
from tests.by_hand.basics import group_rows
from tests.rows import at, day, holding, make_trade
from tests.support import assert_same_rows, tuples
from tests.test_uploads import upload


def reference_dormant_holders(register: list[dict], trades: list[dict]) -> set[tuple]:
    dormant_rows = set()
    for symbol, rows in group_rows(register, "symbol").items():
        snapshots = group_rows(rows, "report_date")
        as_of = max(snapshots)
        for months in dormancy.DORMANCY_MONTHS:
            cutoff = as_of - timedelta(30 * months)
            recent_trades = [
                row
                for row in trades
                if row["symbol"] == symbol and cutoff <= row["trade_date"] <= as_of
            ]
            active_holders = {
                row[side] for row in recent_trades for side in ("buyer", "seller")
            }
            if snapshot_date := max(
                (report_date for report_date in snapshots if report_date < cutoff),
                default=None,
            ):
                inactive_holders = {
                    row["holder"] for row in snapshots[snapshot_date]
                } - active_holders
                dormant_rows |= {
                    (symbol, months, holder, as_of, snapshot_date)
                    for holder in inactive_holders
                }
    return dormant_rows


def test_trades_at_dormancy_period_boundaries(spark, make_data):
    register, trades = [], []
    # Cover periods ending on the first of a month, on the 31st, on a leap day and mid-month.
    for as_of in (1, 0, -31, -45):
        boundaries = [
            as_of,
            *(as_of - 30 * months for months in dormancy.DORMANCY_MONTHS),
        ]
        trade_days, symbol = [
            boundary + offset for boundary in boundaries for offset in (-1, 0, 1)
        ] + [as_of + 40], f"S{as_of}"
        trades += [
            make_trade(
                trade_day,
                *random.Random(trade_day).sample([str(trade_day), "dealer"], 2),
                symbol=symbol,
            )
            for trade_day in trade_days
        ]
        register += [
            holding(report_day, str(trade_day), 1, symbol)
            for report_day in (as_of, boundaries[1], boundaries[2] - 1, -900)
            for trade_day in trade_days
        ]
    warehouse = Warehouse(
        spark, make_data(share_register=register * 2, trades=trades * 2)
    )
    dormant_df = dormancy.dormant_holders(
        warehouse.read(SHARE_REGISTER), warehouse.read(TRADES)
    )
    assert_same_rows(
        dormant_df.drop("full_name", "shares"),
        reference_dormant_holders(register, trades),
    )


def test_refresh_reads_only_new_trades_and_correction_retracts_last_trade(
    spark, make_data, warehouse_dir, monkeypatch, stop_before_commit
):
    base_tables = {
        "trades": [
            make_trade(-900, "c", "z"),
            make_trade(-120, "a", "z"),
            make_trade(1, "a", "b"),
            make_trade(2, "b", "z"),
        ],
        "share_register": [
            holding(report_day, holder, 5)
            for report_day in (-900, -300, -200, -100, 1, 2)
            for holder in "abc"
        ],
    }
    files, days_read, original_read = [], {}, Warehouse.read

    def spy_read(self, table, days=None, **options):
        days_read.setdefault(table.name, []).append(days and sorted(days))
        return original_read(self, table, days, **options)

    def run_pipeline() -> Warehouse:
        warehouse = Warehouse(
            spark, make_data(**base_tables, landed_files=files), warehouse_dir
        )
        load_uploads(warehouse)
        days_read.clear()
        refresh(warehouse, DERIVED_REPORT_DATES)
        refresh_trading_months(warehouse)
        refresh_dormant(warehouse)
        return warehouse

    def read_dormant_holders(warehouse: Warehouse) -> list[tuple]:
        return tuples(
            warehouse.read(DORMANT_HOLDERS).select("holder", "period_months", "as_of")
        )

    monkeypatch.setattr(Warehouse, "read", spy_read)
    assert read_dormant_holders(run_pipeline()) == [
        ("c", months, day(2)) for months in dormancy.DORMANCY_MONTHS
    ]

    files += upload(
        [make_trade(3, "c", "z")], [holding(3, "c", 5)], received_at=at(6, 1)
    )
    assert read_dormant_holders(run_pipeline()) == []
    assert days_read["trades"] == [[day(3)]]
    assert days_read["share_register"] == [[day(3)], [day(-900), day(-200), day(-100)]]

    files += upload(
        [make_trade(1, "y", "z")], [holding(1, "y", 5)], received_at=at(6, 2)
    )
    stop_before_commit("dormant_holders")
    with pytest.raises(InterruptedError):
        run_pipeline()
    warehouse = run_pipeline()
    assert read_dormant_holders(warehouse) == [("a", 3, day(3))]
    assert_same_rows(
        warehouse.read(TRADING_MONTHS),
        dormancy.trading_months(warehouse.read(TRADES)).toArrow(),
    )
