from collections import Counter
from datetime import timedelta

import pytest

from tallyhouse.brokerage import jobs, loading, tables
from tallyhouse.definitions import build_sql_definition
from tallyhouse.plans.brokerage import brokerage_daily_run
from tallyhouse.plans.customers import customer_daily_run
from tallyhouse.plans.stages import read_run_log
from tallyhouse.sources.feed import read_records
from tallyhouse.sources.landed import get_quarantine_table
from tallyhouse.sources.warehouse import Warehouse
from tests.by_hand import feeds as by_hand
from tests.by_hand.basics import TODAY
from tests.rows import (
    EVENING,
    at,
    day,
    make_fill,
    make_landed_file,
    page,
    position,
    record,
    sheet,
)
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    load,
    count_rows_in_all_files,
    tuples,
)

FUND_TITLE = "صندوق نمونه"


def make_trade_record(**overrides):
    fields = {
        "TradeCode": "7001a",
        "TradeDate": "2024-04-01T10:00:00",
        "TradeNumber": 1,
        "TradeSymbol": "S1",
    }
    fields |= {
        "TradeType": "Buy",
        "Volume": 10,
        "Price": 100,
        "NetPrice": 1000,
        "InstrumentCategory": "false",
    }
    return record("Trade", **fields | overrides)


def get_recent_records(data_dir):
    records = by_hand.trade_records(load(data_dir, "landed_files"))
    return [
        r for r in records if r["is_valid"] and 0 <= (TODAY - r["ts"].date()).days < 30
    ]


class TestOnTheSampleTables:
    def test_trade_pages(self, spark, data_dir):
        expected = [
            tuple(r.values())
            for r in by_hand.trade_records(load(data_dir, "landed_files"))
        ]
        assert_same_rows(jobs.fill_pages_read(spark, data_dir), expected)

    def test_late_reload(self, spark, data_dir):
        stored_keys = by_hand.get_distinct_fill_keys(load(data_dir, "fills"))
        merged_keys = stored_keys | by_hand.get_distinct_fill_keys(
            get_recent_records(data_dir)
        )
        expected = []
        for trade_date in {key[0] for key in merged_keys}:
            day_keys = {key for key in merged_keys if key[0] == trade_date}
            totals = sum(key[1] for key in day_keys), sum(key[2] for key in day_keys)
            expected.append(
                (
                    trade_date,
                    len(day_keys & stored_keys),
                    len(day_keys - stored_keys),
                    *totals,
                )
            )
        assert_same_rows(jobs.fills_late_reload(spark, data_dir), expected)

    def test_daily_run(self, spark, data_dir, make_data):
        stored_fills = load(data_dir, "fills")
        stored_keys = by_hand.get_distinct_fill_keys(stored_fills)
        late_fills = [
            r | {"loaded_at": EVENING}
            for r in get_recent_records(data_dir)
            if not by_hand.get_distinct_fill_keys([r]) <= stored_keys
        ]
        merged_dir = make_data(
            fills=stored_fills + late_fills,
            **{name: load(data_dir, name) for name in ("market_watch", "companies")},
        )
        expected_sql = f"""
            SELECT trade_date, count(*) AS fill_count,
                   sum(if(f.asset_class = 'stock', net_value, 0)) AS stock_value,
                   sum(if(f.asset_class = 'fund', net_value, 0)) AS fund_value,
                   sum(if(f.asset_class = 'bond', net_value, 0)) AS bond_value, managed_value, market_value, share_pct
            FROM ({build_sql_definition("fills_ingest")}) f
            JOIN ({build_sql_definition("managed_turnover")} WHERE asset_class = 'total') USING (trade_date)
            LEFT JOIN ({build_sql_definition("broker_market_share")} WHERE asset_class = 'total') USING (trade_date)
            GROUP BY ALL
        """
        assert_same_rows(
            brokerage_daily_run(spark, data_dir),
            connect_duckdb(merged_dir).sql(expected_sql).to_arrow_table(),
        )

    def test_current_holdings(self, spark, data_dir):
        fills = load(data_dir, "fills")
        client_symbols = {row["symbol"] + "1" for row in load(data_dir, "companies")}
        latest_date = max(row["ts"].date() for row in fills)
        due_accounts = {
            row["account"]
            for row in fills
            if row["ts"].date() == latest_date and row["symbol"] in client_symbols
        }
        snapshots = by_hand.get_retained_snapshots(
            load(data_dir, "positions"),
            load(data_dir, "landed_files"),
            due_accounts,
            per_day=False,
        )
        expected = [
            (account, symbol, *amounts, taken_at, refreshed)
            for (account, _), (taken_at, holdings, refreshed) in snapshots.items()
            for symbol, amounts in holdings.items()
        ]
        assert_same_rows(jobs.positions_refresh(spark, data_dir), expected)

    def test_holdings_history(self, spark, data_dir):
        traders_sql = f"""SELECT account FROM ({build_sql_definition("fills_ingest")}) WHERE asset_class <> 'stock'
                      QUALIFY trade_date = max(trade_date) OVER ()"""
        due_accounts = {
            account
            for (account,) in connect_duckdb(data_dir).sql(traders_sql).fetchall()
        }
        snapshots = by_hand.get_retained_snapshots(
            load(data_dir, "positions"),
            load(data_dir, "landed_files"),
            due_accounts,
            per_day=True,
        )
        expected = [
            (*key, len(holdings), sum(v for _, v in holdings.values()), refreshed)
            for key, (_, holdings, refreshed) in snapshots.items()
        ]
        assert_same_rows(jobs.fixed_income_positions_upsert(spark, data_dir), expected)

    def test_cash_balances_and_idle_cash(self, spark, data_dir):
        balances = list(
            by_hand.cash_balances(
                load(data_dir, "landed_files"), load(data_dir, "fills")
            )
        )
        assert_same_rows(jobs.cash_balances_refresh(spark, data_dir), balances)
        idle_balances = [
            (
                account,
                adjusted,
                last_trade_at.date(),
                (TODAY - last_trade_at.date()).days,
                branch,
            )
            for account, _, adjusted, *_, last_trade_at, branch in balances
            if (adjusted or 0) > 0 and last_trade_at.date() <= TODAY - timedelta(60)
        ]
        assert_same_rows(jobs.idle_cash(spark, data_dir), idle_balances)

    def test_customer_run(self, spark, data_dir, make_data):
        base_tables = {
            name: load(data_dir, name) for name in ("market_watch", "companies")
        }
        positions = load(data_dir, "positions")
        files = load(data_dir, "landed_files")
        fills = load(data_dir, "fills") + [
            r | {"loaded_at": at(9)} for r in get_recent_records(data_dir)
        ]
        fills = sorted(
            (row for row in fills if by_hand.get_distinct_fill_keys([row])),
            key=lambda row: row["ts"],
        )
        last_trade_dates = {row["account"]: row["ts"].date() for row in fills}
        watched_by_symbol = {
            row["symbol"] + "1": row["watched"] for row in base_tables["companies"]
        }
        latest_date = fills[-1]["ts"].date()
        due_accounts = {
            row["account"]
            for row in fills
            if row["ts"].date() == latest_date and row["symbol"] in watched_by_symbol
        }
        current_snapshots = by_hand.get_retained_snapshots(
            positions, files, due_accounts, per_day=False
        )
        traders_sql = f"""SELECT account FROM ({build_sql_definition("fills_ingest")}) WHERE asset_class <> 'stock'
                      QUALIFY trade_date = max(trade_date) OVER ()"""
        due_accounts = {
            account
            for (account,) in connect_duckdb(make_data(fills=fills, **base_tables))
            .sql(traders_sql)
            .fetchall()
        }
        history = by_hand.get_retained_snapshots(
            positions, files, due_accounts, per_day=True
        )
        competitor_totals = {}
        for (account, _), (_, snapshot, _) in sorted(history.items()):
            if large_values := [
                value
                for symbol, (_, value) in snapshot.items()
                if watched_by_symbol.get(symbol) and value >= 5e8
            ]:
                competitor_totals[account] = sum(large_values)
        ranks = {
            account: n
            for n, account in enumerate(
                sorted(
                    competitor_totals, key=lambda acct: (-competitor_totals[acct], acct)
                ),
                1,
            )
        }
        cash = {
            account: adjusted
            for account, _, adjusted, *_ in by_hand.cash_balances(files, fills)
        }
        snapshot_counts = Counter(account for account, _ in history)
        expected = []
        for account in last_trade_dates.keys() | {row["account"] for row in positions}:
            _, snapshot, refreshed = current_snapshots.get(
                (account, None), (None, {}, False)
            )
            is_idle = (cash.get(account) or 0) > 0 and (
                TODAY - last_trade_dates[account]
            ).days >= 60
            holdings_fields = (
                len(snapshot),
                sum(value for _, value in snapshot.values()),
                snapshot_counts[account],
                refreshed,
            )
            segment_fields = is_idle, ranks.get(account), competitor_totals.get(account)
            expected.append(
                (
                    account,
                    *holdings_fields,
                    cash.get(account),
                    last_trade_dates.get(account),
                    *segment_fields,
                )
            )
        assert_same_rows(customer_daily_run(spark, data_dir), expected)

    def test_feed_dimensions(self, spark, data_dir):
        expected = by_hand.extract_directory_fields(load(data_dir, "landed_files"))
        assert_same_rows(jobs.feed_dimensions_load(spark, data_dir), expected)


def test_quarantines_malformed_trade_pages_and_records(spark, make_data, warehouse_dir):
    # Intentionally malformed pages and values.
    edge_case_records = [
        make_trade_record(BranchTitle=" a &amp; b ", TotalCommission=""),
        make_trade_record().replace("<a:Volume>", '<a:Volume i:nil="true">'),
        make_trade_record(TradeDate="2024-02-30T10:00:00"),
        make_trade_record(TradeDate="2024-04-01 10:00:00"),
        make_trade_record(Price="1.5", TradeNumber=" 1", NetPrice="۱۲", Volume=2**63),
        make_trade_record(TradeType="buy", InstrumentCategory="True"),
    ]
    bodies = [
        page(),
        page(make_trade_record()),
        page(*edge_case_records),
        page(make_trade_record())[:-4],
        page(make_trade_record()) + "<x",
        b"\xff",
        "",
    ]
    files = [make_landed_file("feed_fills", body) for body in bodies]
    data = make_data(landed_files=files)
    for _ in range(2):
        records_df = jobs.fill_pages_read(spark, data, warehouse_dir)
    assert_same_rows(
        records_df, [tuple(r.values()) for r in by_hand.trade_records(files)]
    )
    warehouse = Warehouse(spark, data, warehouse_dir)
    assert (
        warehouse.read(tables.FILL_RECORDS).count(),
        warehouse.read(get_quarantine_table("feed_fills")).count(),
    ) == (2, 9)


def test_late_fill_reload_is_idempotent(spark, make_data, warehouse_dir):
    late_record = make_trade_record(TradeNumber=2)
    expired_record = make_trade_record(TradeDate="2024-03-07T10:00:00")
    data = make_data(
        fills=[make_fill(1, trade_no=1, commission=0)],
        landed_files=[
            make_landed_file(
                "feed_fills",
                page(make_trade_record(), late_record, late_record, expired_record),
            )
        ],
    )
    assert tuples(jobs.fills_late_reload(spark, data, warehouse_dir)) == [
        (day(1), 1, 1, 20, 2000)
    ]
    assert tuples(jobs.fills_late_reload(spark, data, warehouse_dir)) == [
        (day(1), 2, 0, 20, 2000)
    ]


def test_ingest_rewrites_only_changed_dates(spark, make_data, warehouse_dir):
    fills = [
        make_fill(1),
        make_fill(2, symbol="T1"),
        make_fill(3),
        make_fill(3, volume=None),
    ]
    sheets = sheet(1, {"S": "steel", "T": "tin"})
    jobs.fills_ingest(spark, make_data(fills=fills, market_watch=sheets), warehouse_dir)
    data = make_data(
        fills=[*fills, make_fill(3)], market_watch=sheets + sheet(2, {"T": FUND_TITLE})
    )
    for _ in range(2):
        result_df = jobs.fills_ingest(spark, data, warehouse_dir)
        assert_same_rows(
            result_df,
            connect_duckdb(data)
            .sql(build_sql_definition("fills_ingest"))
            .to_arrow_table(),
        )
    warehouse = Warehouse(spark, data, warehouse_dir)
    rewritten_df = (
        warehouse.read(tables.CLEAN_FILLS, after_version=1)
        .select("trade_date")
        .distinct()
    )
    assert tuples(rewritten_df) == [(day(2),), (day(3),)]
    assert warehouse.read(tables.CLEAN_FILLS, after_version=2).isEmpty()
    assert warehouse.read(tables.FILLS_WITHOUT_AMOUNTS).count() == 1


def test_incomplete_download_does_not_overwrite_stored_sheet(
    spark, make_data, warehouse_dir
):
    jobs.market_sheet_load(
        spark, make_data(market_watch=sheet(1, {}, rows=11)), warehouse_dir
    )
    incomplete_sheet = sheet(1, {}, hour=16, rows=10) * 2
    assert (
        jobs.market_sheet_load(
            spark, make_data(market_watch=incomplete_sheet), warehouse_dir
        ).count()
        == 11
    )


def test_interrupted_daily_run_resumes(
    spark, make_data, warehouse_dir, stop_before_commit
):
    data = make_data(
        fills=[make_fill(1), make_fill(2)],
        market_watch=sheet(1, {"S": FUND_TITLE}),
        companies=[
            {
                "symbol": "M",
                "kind": "manager",
                "managed_accounts": [{"account": "7001b"}, None] * 2,
            }
        ],
        landed_files=[
            make_landed_file(
                "feed_fills",
                page(make_trade_record(TradeCode="7001b", InstrumentCategory="true")),
            )
        ],
    )
    stop_before_commit("clean_fills")
    with pytest.raises(InterruptedError):
        brokerage_daily_run(spark, data, warehouse_dir)
    for _ in range(2):
        assert tuples(brokerage_daily_run(spark, data, warehouse_dir)) == [
            (day(1), 2, 0, 1000, 1000, 1000, 11_000, 18.18),
            (day(2), 1, 0, 1000, 0, 0, None, None),
        ]
    event_counts_df = (
        read_run_log(Warehouse(spark, data, warehouse_dir))
        .where("stage = 'clean_fills'")
        .groupBy("event")
        .count()
    )
    assert tuples(event_counts_df) == [("failed", 1), ("finished", 2), ("started", 3)]


def test_holdings_refresh_requires_due_account_and_newer_valid_page(
    spark, make_data, warehouse_dir
):
    assets_page = page(
        *(
            record("Asset", Symbol="N1", Volume=volume, VolumeInPrice=50)
            for volume in ("x", 5, 6)
        )
    )
    accounts = ["replaced", "same time", "not due", "empty page"]
    data = make_data(
        companies=[{"symbol": "S", "kind": "listed"}],
        fills=[
            make_fill(5 if account == "not due" else 6, account=account)
            for account in [*accounts, "new"]
        ],
        positions=[position(account, at(5), "OLD1") for account in accounts] * 2,
        landed_files=[
            *(
                make_landed_file("feed_assets", assets_page, account)
                for account in ("replaced", "not due", "new")
            ),
            make_landed_file("feed_assets", assets_page[:-9], "replaced", at(6, 23)),
            make_landed_file("feed_assets", assets_page, "same time", at(5)),
            make_landed_file("feed_assets", page(), "empty page"),
        ],
    )
    expected = [
        ("replaced", "N1", 5),
        ("new", "N1", 5),
        *((account, "OLD1", 10) for account in accounts[1:]),
    ]
    for _ in range(2):
        assert_same_rows(
            jobs.positions_refresh(spark, data, warehouse_dir).select(
                "account", "symbol", "volume"
            ),
            expected,
        )


def test_ignores_stale_balance_page(spark, make_data, warehouse_dir):
    for amount, received_at in ((5, at(6)), (9, at(5))):
        files = [
            make_landed_file(
                "feed_balance",
                page(record("Remain", AdjustedRemain=amount)),
                "7001a",
                received_at,
            )
        ]
        balances_df = jobs.cash_balances_refresh(
            spark, make_data(fills=[make_fill(1)], landed_files=files), warehouse_dir
        )
        assert tuples(balances_df.select("adjusted", "credit")) == [(5, None)]


@pytest.fixture
def parsed_pages(monkeypatch):
    """Record the file IDs of the balance and holdings pages passed to the parser."""
    file_ids = []

    def spy_read_records(files_df, *args):
        file_ids.extend(file_id for (file_id,) in tuples(files_df.select("file_id")))
        return read_records(files_df, *args)

    for module in (loading.cash, loading.positions):
        monkeypatch.setattr(module, "read_records", spy_read_records)
    return file_ids


def test_balance_page_is_parsed_once_and_deferred_until_first_trade(
    spark, make_data, warehouse_dir, parsed_pages
):
    # The last page is intentionally truncated.
    bodies = [page(record("Remain", AdjustedRemain=amount)) for amount in range(6)] + [
        page()[:-3]
    ]
    files = [
        make_landed_file("feed_balance", body, account)
        for body, account in zip(bodies, "aabbcdd")
    ]
    initial_data = make_data(
        fills=[make_fill(1, account=account) for account in "abd"],
        landed_files=[files[n] for n in (0, 3, 4, 5)],
    )
    jobs.cash_balances_refresh(spark, initial_data, warehouse_dir)
    fills = [make_fill(2, account=account, branch="north") for account in "abcd"]
    for _ in range(2):
        balances_df = jobs.cash_balances_refresh(
            spark, make_data(fills=fills, landed_files=files), warehouse_dir
        )
        assert_same_rows(balances_df, by_hand.cash_balances(files, fills))
    assert sorted(parsed_pages) == [file["file_id"] for file in files]


def test_holdings_page_is_deferred_until_account_is_due_and_not_reparsed(
    spark, make_data, warehouse_dir, parsed_pages, stop_before_commit
):
    files = [
        make_landed_file(
            "feed_assets",
            page(record("Asset", Symbol="S1", Volume=volume, VolumeInPrice=50)),
            account,
            at(day_num),
        )
        for account, day_num, volume in (
            ("a", 3, 1),
            ("b", 1, 2),
            ("a", 2, 3),
            ("c", 4, 4),
        )
    ]

    def refresh_positions(due_accounts: str, landed_files: list[dict]) -> list[tuple]:
        fills = [make_fill(6, account=account) for account in due_accounts]
        data = make_data(
            companies=[{"symbol": "S", "kind": "listed"}],
            fills=fills,
            landed_files=landed_files,
        )
        parsed_pages.clear()
        return tuples(
            jobs.positions_refresh(spark, data, warehouse_dir).select(
                "account", "volume"
            )
        )

    assert refresh_positions("a", files[:2]) == [("a", 1)]
    stop_before_commit("current_holdings")
    with pytest.raises(InterruptedError):
        refresh_positions("ab", files)
    for pending_files in (files[1:3], []):
        assert refresh_positions("ab", files) == [("a", 1), ("b", 2)]
        assert parsed_pages == [file["file_id"] for file in pending_files]


def test_counts_round_trips_once_and_skips_only_unchanged_accounts(
    spark, make_data, warehouse_dir
):
    fills = [
        make_fill(day_num, side, 10, value)
        for day_num, side, value in (
            (1, "Buy", 100),
            (2, "Sell", 110),
            (3, "Buy", 200),
            (4, "Sell", 230),
            (5, "Buy", 1),
        )
    ]
    fills.append(make_fill(1, account="7001c"))
    columns = ["account", "trips", "profit", "symbols"]
    initial_df = jobs.round_trip_profit(spark, make_data(fills=fills), warehouse_dir)
    assert tuples(initial_df.select(*columns)) == [
        ("7001a", 2, 40, ["S"]),
        ("7001c", 0, 0, []),
    ]
    data = make_data(
        fills=[*fills, make_fill(6, "Sell", 10, 3), make_fill(1, account="7001b")]
    )
    updated_df = jobs.round_trip_profit(spark, data, warehouse_dir)
    assert tuples(updated_df.select(*columns)) == [
        ("7001a", 3, 42, ["S"]),
        ("7001b", 0, 0, []),
        ("7001c", 0, 0, []),
    ]
    rewritten_df = Warehouse(spark, data, warehouse_dir).read(
        tables.ROUND_TRIPS, after_version=1
    )
    assert tuples(rewritten_df.select("account")) == [("7001a",), ("7001b",)]


def test_daily_run_parses_only_new_pages_and_writes_only_new_sheets(
    spark, make_data, warehouse_dir, monkeypatch
):
    parsed_counts = []
    original_parse = loading.fills.trade_records
    monkeypatch.setattr(
        loading.fills,
        "trade_records",
        lambda files_df: parsed_counts.append(files_df.count())
        or original_parse(files_df),
    )
    pages = [
        make_landed_file(
            "feed_fills", page(make_trade_record(TradeNumber=n)), received_at=at(6 - n)
        )
        for n in range(3)
    ]
    brokerage_daily_run(
        spark,
        make_data(landed_files=pages[:2], market_watch=sheet(1, {})),
        warehouse_dir,
    )
    data = make_data(landed_files=pages, market_watch=sheet(1, {}) + sheet(2, {}))
    results = [
        tuples(brokerage_daily_run(spark, data, warehouse_dir)) for _ in range(2)
    ]
    assert parsed_counts == [2, 1]
    assert results == [tuples(brokerage_daily_run(spark, data))] * 2
    rewritten_df = Warehouse(spark, data, warehouse_dir).read(
        tables.MARKET_SHEETS, after_version=1
    )
    assert tuples(rewritten_df.select("sheet_date").distinct()) == [(day(2),)]


def test_late_fill_clears_idle_flag_and_rewrites_only_its_account(
    spark, make_data, warehouse_dir, stop_before_commit
):
    accounts = [f"7001{letter}" for letter in "abcdefgh"]
    pages = {
        "feed_balance": page(record("Remain", AdjustedRemain=5)),
        "feed_assets": page(
            record("Asset", Symbol="S1", Volume=1, VolumeInPrice=10**9)
        ),
    }
    files = [
        make_landed_file(kind, body, account)
        for kind, body in pages.items()
        for account in accounts
    ]
    base_tables = {
        "companies": [{"symbol": "S", "kind": "fund", "watched": True}],
        "fills": [make_fill(-90, account=account, symbol="X1") for account in accounts],
        "positions": [position(account, at(0), "OLD1") for account in accounts],
    }
    initial_rows = tuples(
        customer_daily_run(
            spark, make_data(**base_tables, landed_files=files), warehouse_dir
        )
    )
    assert initial_rows == [
        (account, 1, 1000, 1, False, 5, day(-90), True, None, None)
        for account in accounts
    ]

    late_bond_file = make_landed_file(
        "feed_fills", page(make_trade_record(InstrumentCategory="true"))
    )
    data = make_data(**base_tables, landed_files=[*files, late_bond_file])
    stop_before_commit("idle_cash")
    with pytest.raises(InterruptedError):
        customer_daily_run(spark, data, warehouse_dir)
    updated_row = "7001a", 1, 10**9, 2, True, 5, day(1), False, 1, 10**9
    assert tuples(customer_daily_run(spark, data, warehouse_dir)) == [
        updated_row,
        *initial_rows[1:],
    ]
    for table in (
        tables.CURRENT_HOLDINGS,
        tables.HOLDINGS_HISTORY,
        tables.CASH_BALANCES,
    ):
        assert count_rows_in_all_files(warehouse_dir, table.name) == len(accounts) + 1
