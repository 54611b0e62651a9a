import random
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from fractions import Fraction

import pytest

from tallyhouse.registry import jobs
from tallyhouse.registry.identity import cluster_holder_identities
from tallyhouse.registry.tables import DORMANT_HISTORY
from tallyhouse.sources.tables import SHARE_REGISTER
from tallyhouse.sources.warehouse import Warehouse
from tests.by_hand.basics import group_rows, jalali_parts
from tests.rows import day, holding, make_trade
from tests.support import assert_same_rows, load, tuples


def reference_parties(register):
    parties = {row["holder"]: {row["holder"]} for row in register}
    first_holder_by_id = {}
    for row in register:
        for raw_id in filter(None, (row.get("national_id"), row.get("legal_id"))):
            merged = (
                parties[row["holder"]]
                | parties[
                    first_holder_by_id.setdefault(raw_id.rjust(10, "0"), row["holder"])
                ]
            )
            parties |= dict.fromkeys(merged, merged)
    return [(holder, min(party), len(party)) for holder, party in parties.items()]


def test_first_day_reports_newcomer_and_leaver(spark, make_data):
    trades = [
        make_trade(1, "a", "b", 10, 100, buyer_last_name="Last"),
        make_trade(1, "a", "b", 20, 101, buyer_station="later"),
    ]
    data = make_data(trades=trades * 2, share_register=[holding(1, "a", 30)] * 2)
    assert tuples(jobs.trader_daily(spark, data).drop("symbol", "trade_date")) == [
        ("a", 30, 0, 100, 0, "Last", "", "", 30),
        ("b", 0, 30, 0, 100, "", "", "", 0),
    ]
    flow_df = jobs.holder_flow(spark, data).select(
        "buyers", "sellers", "newcomer_codes", "leaver_codes"
    )
    assert tuples(flow_df) == [(1, 1, ["a"], ["b"])]


def test_incremental_refresh_overwrites_only_days_since_date(
    spark, make_data, warehouse_dir
):
    jobs.trader_daily(
        spark,
        make_data(trades=[make_trade(1, "a", "a"), make_trade(2, "a", "a")]),
        warehouse_dir,
    )
    corrected_data = make_data(
        trades=[make_trade(1, "b", "b"), make_trade(2, "b", "b")]
    )
    stored_df = jobs.trader_daily(spark, corrected_data, warehouse_dir, since=day(2))
    assert tuples(stored_df.select("trade_date", "holder")) == [
        (day(1), "a"),
        (day(2), "b"),
    ]


def test_balances_are_not_carried_forward(spark, make_data):
    data = make_data(
        share_register=[holding(1, "a", 5), holding(2, "b", 1), holding(3, "a", 5)]
    )
    assert [row[-1] for row in tuples(jobs.balance_history(spark, data))] == [
        5,
        0,
        5,
        1,
        0,
    ]


def test_latest_trade_determines_broker_even_without_station(spark, make_data):
    aliases = [("Old", "north", 1), ("New", "north gate", 2), ("Other", "gate", 2)]
    data = make_data(
        trades=[
            make_trade(2, "a", "z", buyer_station="the north gate"),
            make_trade(3, "a", "z"),
            make_trade(4, "z", "a", seller_station="x"),
        ],
        share_register=[holding(d, "a", 1) for d in (1, 2, 3, 4)],
        broker_aliases=[
            dict(zip(("broker", "alias", "ordinal"), alias)) for alias in aliases
        ],
    )
    assert tuples(
        jobs.register_last_brokers(spark, data).select(
            "report_date", "buy_broker", "sell_broker"
        )
    ) == [
        (day(1), "house", "house"),
        (day(2), "Other", "Other"),
        (day(3), "house", "house"),
        (day(4), "house", "unknown"),
    ]


def test_mean_price_and_profit_do_not_overflow_beyond_64_bits(spark, make_data):
    volume, price = 10**14, 10**9
    data = make_data(
        trades=[
            make_trade(1, "a", "b", volume, price),
            make_trade(2, "c", "d", volume, 2 * price),
        ],
        share_register=[holding(2, "a", volume), holding(2, "e", 1)],
    )
    assert tuples(jobs.station_daily(spark, data).select("buy_price")) == [
        (price,),
        (2 * price,),
    ]
    profit = (
        jobs.trader_pnl(spark, data)
        .where("holder = 'a'")
        .select("profit_millions", "profit_pct")
        .first()
    )
    assert tuple(profit) == (10**17, 100)


def test_profit_matches_exact_arithmetic_at_any_magnitude(spark, make_data):
    rng = random.Random(0)
    trades = []
    register = []
    expected = []
    for symbol in map(str, range(300)):
        max_volume, max_price = rng.choice([(3, 3), (10**6, 10**5), (10**14, 10**9)])
        specs = (1, "a", "b"), (1, "c", "d"), (2, "c", "a"), (2, "c", "d")
        rows = [
            make_trade(
                *spec, rng.randint(1, max_volume), rng.randint(1, max_price), symbol
            )
            for spec in specs
        ]
        closing_shares = rng.randint(0, max_volume)
        if symbol == "0":
            rows, closing_shares = [
                make_trade(*spec, 1, price, symbol)
                for spec, price in zip(specs, (3, 1, 10**16, 1))
            ], 0
        volumes = [t["volume"] for t in rows]
        values = [t["volume"] * t["price"] for t in rows]
        cost = values[0] + (closing_shares - volumes[0] + volumes[2]) * Fraction(
            sum(values[:2]), sum(volumes[:2])
        )
        profit = (
            values[2]
            + closing_shares * Fraction(sum(values[2:]), sum(volumes[2:]))
            - cost
        )
        expected.append(
            (symbol, int(profit / 10**6), int(100 * profit / cost) if cost else None)
        )
        trades += rows
        register.append(holding(2, "a", closing_shares, symbol))
    actual_df = jobs.trader_pnl(
        spark, make_data(trades=trades, share_register=register)
    ).where("holder = 'a'")
    assert tuples(
        actual_df.select("symbol", "profit_millions", "profit_pct")
    ) == tuples(expected)


@pytest.mark.parametrize(
    "job", [jobs.ownership, jobs.balance_history, jobs.trader_activity]
)
def test_filters_are_pushed_down_without_changing_results(
    spark, make_data, written_plans, job
):
    cases = [
        (symbol, d, holder)
        for symbol in "ST"
        for d in range(1, 6)
        for holder in ("ab" if d % 2 else "b")
    ]
    data = make_data(
        trades=[
            make_trade(d, holder, "z", d, 100 + d, symbol)
            for symbol, d, holder in cases
        ],
        share_register=[
            holding(d, holder, d + ord(holder), symbol) for symbol, d, holder in cases
        ],
    )
    actual = tuples(job(spark, data, symbol="S", holder="a", start=day(2), end=day(4)))
    assert re.search(
        r"PushedFilters: .*EqualTo\(symbol,S\).*LessThanOrEqual\(\w+_date",
        written_plans[0],
    )
    expected = [
        row
        for row in tuples(job(spark, data))
        if {"S", "a"} <= set(row) and {day(2), day(3), day(4)} & set(row)
    ]
    assert actual == expected != []


def test_previously_dormant_holders_remain_only_in_history(
    spark, make_data, warehouse_dir
):
    register = [holding(-100, "a", 10), holding(1, "a", 10)]
    assert (
        jobs.dormant_holders(
            spark, make_data(share_register=register), warehouse_dir
        ).count()
        == 1
    )
    data = make_data(
        share_register=[*register, holding(2, "a", 20)],
        trades=[make_trade(2, "a", "b")],
    )
    assert jobs.dormant_holders(spark, data, warehouse_dir).isEmpty()
    history_df = Warehouse(spark, data, warehouse_dir).read(DORMANT_HISTORY)
    assert tuples(history_df.select("holder", "as_of")) == [("a", day(1))]


def test_identity_clusters_match_reference_on_sample_data(spark, data_dir):
    assert_same_rows(
        jobs.holder_identity_clusters(spark, data_dir),
        reference_parties(load(data_dir, "share_register")),
    )


def test_identity_clusters_link_long_chains_and_shared_placeholder_ids(
    spark, make_data
):
    chained_rows = [
        holding(1, f"chain {n:03}", 1, national_id=str(n), legal_id=f"{n + 1:010}")
        for n in range(1, 120)
    ]
    shared_id_rows = [
        holding(1, f"crowd {n}", 1, national_id="9999999999") for n in range(50)
    ]
    register = [
        *chained_rows,
        *shared_id_rows,
        holding(1, "blank", 1, national_id=""),
        holding(1, "blank too", 1, legal_id=""),
    ]
    register_df = Warehouse(spark, make_data(share_register=register)).read(
        SHARE_REGISTER
    )
    assert_same_rows(
        cluster_holder_identities(register_df), reference_parties(register)
    )


def test_approx_trader_counts_are_within_tolerance(spark, data_dir):
    traders = defaultdict(set)
    sessions = defaultdict(set)
    for row in load(data_dir, "trades"):
        year, month, _ = jalali_parts()[row["trade_date"]]
        for key in (
            ("symbol", row["symbol"], year * 100 + month),
            ("market", "", year * 100 + month),
        ):
            traders[key] |= {row["buyer"], row["seller"]}
            sessions[key].add(row["trade_date"])
    estimates = {
        row[:3]: row[3:] for row in tuples(jobs.approx_active_traders(spark, data_dir))
    }
    assert estimates.keys() == traders.keys()
    for key, (n_days, estimate) in estimates.items():
        assert n_days == len(sessions[key])
        assert abs(estimate - len(traders[key])) <= max(1, 0.03 * len(traders[key]))


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    snapshots = group_rows(load(data_dir, "share_register"), "symbol", "report_date")
    estimates = tuples(jobs.approx_holding_quantiles(spark, data_dir))
    assert len(estimates) == len(snapshots)
    for symbol, report_date, n_holders, *quantiles, max_shares in estimates:
        shares = sorted(
            {
                row["holder"]: row["shares"] for row in snapshots[symbol, report_date]
            }.values()
        )
        assert (n_holders, max_shares) == (len(shares), shares[-1])
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            tolerance = 0.001 * n_holders + 1
            assert value in shares
            assert (
                bisect_left(shares, value) + 1 - tolerance
                <= q * n_holders
                <= bisect_right(shares, value) + tolerance
            )


@pytest.mark.parametrize("job", [jobs.trade_statement, jobs.trader_pnl])
def test_single_holder_report_matches_filtered_full_report(spark, make_data, job):
    specs = [
        (1, "a", "b", 5, 10**6),
        (2, "c", "a", 2, 2 * 10**6),
        (2, "a", "a", 1, 10**6),
        (3, "b", "c", 1, 9 * 10**6),
    ]
    data = make_data(
        trades=[make_trade(*spec, symbol) for spec in specs for symbol in "ST"],
        share_register=[holding(3, "a", 3)],
    )
    expected_df = job(spark, data).where("symbol = 'S' AND holder = 'a'")
    assert tuples(job(spark, data, symbol="S", holder="a")) == tuples(expected_df) != []
