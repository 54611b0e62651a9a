from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import jobs
from tallyhouse.streaming.fills import SKIPPED_DELIVERIES
from tallyhouse.streaming.transfers import LIVE_DECISIONS
from tests.by_hand import ledger as by_hand
from tests.rows import at, day, make_fill, position, make_private_holder, request
from tests.support import assert_same_rows, load, tuples


def test_streaming_balances_match_batch_result_on_sample_data(spark, data_dir):
    register = load(data_dir, "private_register")
    _, transfer_log, closing_balances = by_hand.transfers(
        register, load(data_dir, "ledger_requests")
    )
    bought, sold = Counter(), Counter()
    for transfer in transfer_log.values():
        bought[transfer["symbol"], transfer["counterparty"]] += transfer["quantity"]
        sold[transfer["symbol"], transfer["party"]] += transfer["quantity"]
    expected = [
        (*key, row["shares"], bought[key], sold[key], closing_balances[key])
        for key, row in by_hand.get_current_holders(register).items()
    ]
    assert_same_rows(jobs.stream_transfer_ledger(spark, data_dir), expected)


def test_fills_are_appended_exactly_once_across_restart(
    spark, make_data, warehouse_dir, feed, stop_before_commit
):
    data = make_data()
    first_fill = make_fill(1, trade_no=1)
    feed(
        jobs.stream_fills,
        data,
        "fills",
        [first_fill, first_fill, make_fill(1, net_value=None)],
    )
    stop_before_commit("live_fills_skipped")
    next_batch = [
        first_fill | {"loaded_at": at(29), "commission": 0},
        make_fill(1, trade_no=2, loaded_at=at(31)),
    ]
    with pytest.raises(StreamingQueryException):
        feed(
            jobs.stream_fills,
            data,
            "fills",
            [*next_batch, make_fill(1, loaded_at=at(31, 10, 1))],
        )
    assert tuples(
        feed(jobs.stream_fills, data, "fills", next_batch).select("trade_no")
    ) == [(1,), (2,)]
    skipped_df = Warehouse(spark, data, warehouse_dir).read(SKIPPED_DELIVERIES)
    assert tuples(skipped_df.select("problem")) == [("no_amounts",), ("too_late",)]


@pytest.mark.parametrize("stopped_at", ["live_turnover", "live_turnover_fills"])
def test_late_fills_update_daily_turnover_exactly_once(
    make_data, feed, stop_before_commit, stopped_at
):
    data, first_fill = make_data(), make_fill(1)
    feed(jobs.stream_daily_turnover, data, "fills", [first_fill])
    stop_before_commit(stopped_at)
    next_batch = [
        first_fill | {"loaded_at": at(9), "is_bond": True},
        make_fill(1, "Sell", ts=at(1, 23, 59), loaded_at=at(9)),
        make_fill(9),
    ]
    with pytest.raises(StreamingQueryException):
        feed(jobs.stream_daily_turnover, data, "fills", next_batch)
    assert tuples(feed(jobs.stream_daily_turnover, data, "fills", [])) == [
        (day(1), "stock", 2, 1000, 1000),
        (day(9), "stock", 1, 1000, 0),
    ]


def test_same_day_turnover_deduplicates_fills_across_restart(
    make_data, feed, stop_before_commit
):
    data = make_data()
    first_fill = make_fill(1, ts=at(1, 0))
    feed(jobs.stream_same_day_turnover, data, "fills", [first_fill, first_fill])
    stop_before_commit("live_same_day_turnover")
    next_batch = [
        row | {"loaded_at": at(1, 23, 59)}
        for row in (first_fill, make_fill(1, "Sell", ts=at(1, 23, 59)))
    ]
    with pytest.raises(StreamingQueryException):
        feed(jobs.stream_same_day_turnover, data, "fills", next_batch)
    totals_df = feed(
        jobs.stream_same_day_turnover,
        data,
        "fills",
        [*next_batch, make_fill(1, loaded_at=at(2)), make_fill(2)],
    )
    assert tuples(totals_df) == [
        (day(1), "S1", 2, 1000, 1000),
        (day(2), "S1", 1, 1000, 0),
    ]


def test_same_day_turnover_includes_file_arriving_days_late(make_data, feed):
    data, duplicate_fill = make_data(), make_fill(2)
    for rows in (
        [duplicate_fill, make_fill(6)],
        [make_fill(6)],
        [duplicate_fill, make_fill(2)],
    ):
        totals_df = feed(jobs.stream_same_day_turnover, data, "fills", rows)
    assert tuples(totals_df) == [(day(2), "S1", 2, 2000, 0), (day(6), "S1", 2, 2000, 0)]


def test_second_backfill_ingests_only_new_rows(spark, make_data, warehouse_dir):
    rows = [position("a", at(2), "old"), position("b", at(1), "new")]
    for source_rows in (rows[:1], rows):
        holdings_df = jobs.stream_latest_positions(
            spark, make_data(positions=source_rows), warehouse_dir
        )
    assert (
        holdings_df.count()
        == spark.read.parquet(f"{warehouse_dir}/streams/positions/inbox").count()
        == 2
    )


def test_latest_positions_handle_partial_and_out_of_order_snapshots(make_data, feed):
    data = make_data()
    for rows in (
        [position("a", at(1), "gone"), position("b", at(1), "kept")],
        [position("a", at(3), "first")],
        [
            position("a", at(3), "second"),
            position("a", at(3), "first"),
            position("a", at(2), "stale"),
        ],
    ):
        holdings_df = feed(jobs.stream_latest_positions, data, "positions", rows)
    assert tuples(holdings_df.select("account", "symbol")) == [
        ("a", "first"),
        ("a", "second"),
        ("b", "kept"),
    ]


def test_transfers_are_applied_exactly_once_across_restart(
    spark, make_data, warehouse_dir, feed, stop_before_commit
):
    data = make_data(
        private_register=[make_private_holder("a", 10), make_private_holder("b", 0)]
    )
    first_batch = [
        request(1, "transfer", "b", "a", 2),
        request(2, "transfer", "a", "b", 6),
    ]
    feed(jobs.stream_transfer_ledger, data, "ledger_requests", first_batch)
    stop_before_commit("live_share_balances")
    next_batch = [
        request(3, "transfer", "a", "b", 6, on=2),
        request(4, "transfer", "b", "b", 6, on=2),
    ]
    with pytest.raises(StreamingQueryException):
        feed(
            jobs.stream_transfer_ledger,
            data,
            "ledger_requests",
            first_batch + next_batch,
        )
    balances_df = feed(jobs.stream_transfer_ledger, data, "ledger_requests", [])
    assert tuples(balances_df) == [("P", "a", 10, 0, 6, 4), ("P", "b", 0, 12, 6, 6)]
    rejected_df = (
        Warehouse(spark, data, warehouse_dir)
        .read(LIVE_DECISIONS)
        .where("status <> 'accepted'")
    )
    assert tuples(rejected_df.select("request_id")) == [(1,), (3,)]
