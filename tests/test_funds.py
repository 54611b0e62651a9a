from datetime import timedelta
from fractions import Fraction
from statistics import mean

import pytest

from tallyhouse.brokerage import positions
from tallyhouse.definitions import build_sql_definition
from tallyhouse.funds import bonds, jobs, loading
from tallyhouse.funds.tables import FUND_HOLDINGS
from tallyhouse.plans.funds import fund_daily_run
from tallyhouse.sources.landed import get_quarantine_table
from tallyhouse.sources.tables import FUND_QUOTES, LANDED_FILES
from tallyhouse.sources.warehouse import Warehouse
from tests.by_hand import feeds as by_hand
from tests.by_hand.basics import TODAY, group_rows
from tests.rows import (
    at,
    day,
    make_landed_file,
    page,
    position,
    make_quote,
    record,
    sheet,
)
from tests.support import assert_same_rows, connect_duckdb, load, tuples


def price_history(quote_dates, received_at, nav="1,234"):
    lines = [f"Fé,{quote_date},1,2,3,4,5,6,7,D,1,8" for quote_date in quote_dates]
    return make_landed_file(
        "price_history",
        "\r\n".join(["header", *lines]).encode("latin-1"),
        "F",
        received_at,
        nav,
    )


def fund(**overrides):
    return {"symbol": "F", "kind": "fund", "account": "7002f"} | overrides


def notice(jalali_date, nav, received_at):
    return make_landed_file(
        "nav_notice", f"{jalali_date}\n{nav}\n1\n", "F", received_at
    )


@pytest.fixture
def files_given_to(monkeypatch):
    """Return a helper that spies on a parser and records the file IDs passed to each call."""

    def install_spy(module, name):
        calls, original_parse = [], getattr(module, name)

        def spy_parse(files_df):
            calls.append([file_id for (file_id,) in tuples(files_df.select("file_id"))])
            return original_parse(files_df)

        monkeypatch.setattr(module, name, spy_parse)
        return calls

    return install_spy


class TestOnTheSampleTables:
    def test_price_append(self, spark, data_dir):
        expected = by_hand.get_appended_quotes(
            load(data_dir, "landed_files"), load(data_dir, "fund_quotes")
        )
        assert_same_rows(jobs.fund_price_append(spark, data_dir), expected)

    def test_nav_merge(self, spark, data_dir):
        notices = by_hand.nav_notices(load(data_dir, "landed_files"))
        stored_navs = {
            (q["symbol"], q["quote_date"]): (q["nav_statistical"], q["units"])
            for q in load(data_dir, "fund_quotes")
        }
        expected = [
            (*key, *notices.get(key, values), key in notices)
            for key, values in stored_navs.items()
        ]
        assert_same_rows(jobs.fund_nav_merge(spark, data_dir), expected)

    def test_bond_yields(self, spark, data_dir):
        assert_same_rows(
            jobs.bond_yields_load(spark, data_dir),
            by_hand.bond_yields(load(data_dir, "landed_files")),
        )

    def test_bond_screen_and_benchmarks(self, spark, data_dir):
        yields = by_hand.bond_yields(load(data_dir, "landed_files"))
        latest_date = max(row[0] for row in yields)
        sheets = (
            connect_duckdb(data_dir)
            .sql(f"{build_sql_definition('market_sheet_load')} ORDER BY sheet_date")
            .to_arrow_table()
        )
        recent_by_symbol = group_rows(
            (
                row
                for row in sheets.to_pylist()
                if row["sheet_date"] > latest_date - timedelta(30)
            ),
            "symbol",
        )
        expected_screen = []
        liquid_bonds = {"government": [], "corporate": []}
        for _, market, symbol, _, ytm, _, maturity in (
            row for row in yields if row[0] == latest_date
        ):
            issuer = (
                "government"
                if any(stem in symbol for stem in ("اخزا", "اراد", "افاد"))
                else "corporate"
            )
            volumes = [Fraction(row["volume"]) for row in recent_by_symbol[symbol]]
            liquidity = (
                (len(volumes), int(volumes[-1]), int(mean(volumes)))
                if volumes
                else (0, 0, 0)
            )
            expected_screen.append(
                (
                    market,
                    symbol,
                    issuer,
                    ytm,
                    maturity and (maturity - TODAY).days,
                    *liquidity,
                )
            )
            liquid_bonds[issuer] += (
                [(-mean(volumes), symbol, market, Fraction(str(ytm)))]
                if volumes
                else []
            )
        assert_same_rows(jobs.bond_screen(spark, data_dir), expected_screen)

        market_yields = [
            (
                float(round(mean(b[-1] for b in sorted(issuer_bonds)[:10]), 1))
                if issuer_bonds
                else None
            )
            for issuer_bonds in liquid_bonds.values()
        ]
        expected = []
        for company in group_rows(load(data_dir, "companies"), "kind")["fund"]:
            valid_deposits = [
                d
                for d in company["deposits"] or []
                if d and None not in (d["balance"], d["rate_pct"])
            ]
            total_balance = sum(d["balance"] for d in valid_deposits)
            weighted_rate_sum = sum(
                d["balance"] * Fraction(str(d["rate_pct"])) for d in valid_deposits
            )
            expected.append(
                (
                    company["symbol"],
                    (
                        int(weighted_rate_sum * 10 / total_balance) / 10
                        if total_balance
                        else None
                    ),
                    *market_yields,
                )
            )
        assert_same_rows(jobs.benchmark_yields(spark, data_dir), expected)

    def test_daily_run(self, spark, data_dir):
        files = load(data_dir, "landed_files")
        stored_quotes = load(data_dir, "fund_quotes")
        funds = group_rows(load(data_dir, "companies"), "kind")["fund"]
        quotes = {
            (q["symbol"], q["quote_date"]): (q["close_price"], q["nav_statistical"])
            for q in stored_quotes
        }
        quotes |= {
            row[:2]: (row[5], None)
            for row in by_hand.get_appended_quotes(files, stored_quotes)
        }
        quotes |= {
            key: (quotes[key][0], nav)
            for key, (nav, _) in by_hand.nav_notices(files).items()
            if key in quotes
        }
        snapshots = by_hand.get_retained_snapshots(
            load(data_dir, "positions"),
            files,
            {f["account"] for f in funds},
            per_day=False,
        )
        expected = []
        for company in funds:
            fund_quotes = sorted(
                (key[1], *values)
                for key, values in quotes.items()
                if key[0] == company["symbol"]
            )
            latest_close = max((row[:2] for row in fund_quotes), default=(None, None))
            latest_nav = max(
                (
                    (quote_date, nav)
                    for quote_date, _, nav in fund_quotes
                    if (nav or 0) > 0
                ),
                default=(None, None),
            )
            holdings = snapshots.get((company["account"], None), (None, {}))[1].values()
            expected.append(
                (
                    company["symbol"],
                    len(fund_quotes),
                    *latest_close,
                    *latest_nav,
                    len(holdings),
                    sum(v for _, v in holdings),
                )
            )
        assert_same_rows(fund_daily_run(spark, data_dir), expected)


def test_each_price_history_appends_only_dates_after_high_water_mark(
    spark, make_data, warehouse_dir
):
    data = make_data(
        fund_quotes=[make_quote(1, 100)],
        landed_files=[
            price_history([20240404, 20240402, 20240402, 20240401, 20240231], at(5)),
            price_history([20240406, 20240405, 20240403], at(6), nav="n/a"),
        ],
    )
    appended_df = jobs.fund_price_append(spark, data, warehouse_dir).select(
        "quote_date", "nav"
    )
    assert tuples(appended_df) == [
        (day(2), 0),
        (day(4), 1234),
        (day(5), 0),
        (day(6), 0),
    ]
    assert jobs.fund_price_append(spark, data, warehouse_dir).isEmpty()
    warehouse = Warehouse(spark, data, warehouse_dir)
    assert warehouse.read(FUND_QUOTES).count() == 5
    assert tuples(
        warehouse.read(get_quarantine_table("price_history")).select(
            "line_no", "problem"
        )
    ) == [(6, "bad_quote_date")]


def test_interrupted_daily_run_resumes_and_merges_nav_into_new_quote(
    spark, make_data, warehouse_dir, stop_before_commit
):
    data = make_data(
        companies=[fund(), fund(symbol="G", account=None)],
        fund_quotes=[make_quote(1, 100)] * 2,
        positions=[position("7002f", at(6), "A1"), position("7002f", at(6), "B1")],
        landed_files=[
            price_history([20240406], at(6)),
            make_landed_file("nav_notice", "۱۴۰۳/۰۱/۱۸\n۱۲,۳۴۵ ریال\n1,000\n", "F"),
            make_landed_file("nav_notice", "1403/01/17\n1\n1\n", "F"),
            make_landed_file("nav_notice", "1403/01/18\n-\n1\n", "F", at(6, 23)),
            make_landed_file(
                "feed_assets",
                page(record("Asset", Symbol="C1", Volume=1, VolumeInPrice=77)),
                "7002f",
            ),
        ],
    )
    stop_before_commit("fund_quotes", after=1)
    with pytest.raises(InterruptedError):
        fund_daily_run(spark, data, warehouse_dir)
    for _ in range(2):
        assert tuples(fund_daily_run(spark, data, warehouse_dir)) == [
            ("F", 2, day(6), 4, day(6), 12_345, 1, 77),
            ("G", 0, None, None, None, None, 0, 0),
        ]
    assert tuples(jobs.fund_holdings(spark, data, warehouse_dir).select("symbol")) == [
        ("C1",)
    ]
    quarantined_df = Warehouse(spark, data, warehouse_dir).read(
        get_quarantine_table("nav_notice")
    )
    assert tuples(quarantined_df.select("problem")) == [
        ("no_such_quote",),
        ("unreadable",),
    ]


def test_skips_files_received_after_run_date(spark, make_data):
    data = make_data(
        companies=[fund()],
        landed_files=[
            price_history([20240400 + day_num], at(day_num)) for day_num in (5, 6)
        ],
    )
    assert tuples(
        fund_daily_run(spark, data, run_date=day(5)).select("last_quote_date")
    ) == [(day(5),)]


def test_later_download_overwrites_yields_for_same_date(
    spark, make_data, warehouse_dir
):
    morning_file = make_landed_file(
        "yields_zero", "h\n1,old,1404/01/01,20/5%,19%", received_at=at(6, 9)
    )
    evening_file = make_landed_file(
        "yields_zero",
        "h\n1,new,1402/12/30,23/5%,-\n2,bad,,-,1\n3,,,1,1",
        received_at=at(6, 19),
    )
    jobs.bond_yields_load(spark, make_data(landed_files=[morning_file]), warehouse_dir)
    yields_df = jobs.bond_yields_load(
        spark, make_data(landed_files=[morning_file, evening_file]), warehouse_dir
    )
    assert tuples(yields_df) == [(day(6), "otc", "new", False, 23.5, None, None)]


@pytest.mark.parametrize(
    "table", ["standing_nav_notices", "quarantine_nav_notice", "read_notice_files"]
)
def test_interrupted_merge_does_not_drop_or_duplicate_notices(
    spark, make_data, warehouse_dir, stop_before_commit, table
):
    files = [notice("1403/01/17", 20, at(5)), notice("1403/01/18", 30, at(6))]
    data = make_data(fund_quotes=[make_quote(5, 100)], landed_files=files)
    stop_before_commit(table)
    with pytest.raises(InterruptedError):
        jobs.fund_nav_merge(spark, data, warehouse_dir)
    assert tuples(jobs.fund_nav_merge(spark, data, warehouse_dir)) == [
        ("F", day(5), 20, 1, True)
    ]
    quarantined_df = Warehouse(spark, data, warehouse_dir).read(
        get_quarantine_table("nav_notice")
    )
    assert tuples(quarantined_df.select("quote_date", "problem")) == [
        (day(6), "no_such_quote")
    ]


def test_holdings_page_is_reparsed_only_when_fund_is_added_to_account(
    spark, make_data, warehouse_dir, files_given_to
):
    assets_file = make_landed_file(
        "feed_assets",
        page(record("Asset", Symbol="C1", Volume=1, VolumeInPrice=77)),
        "7002f",
    )
    parser_calls = files_given_to(positions, "asset_records")
    for funds in ([fund()], [fund()], [fund(), fund(symbol="G")]):
        warehouse = Warehouse(
            spark, make_data(companies=funds, landed_files=[assets_file]), warehouse_dir
        )
        loading.book_landed_holdings(warehouse, warehouse.read(LANDED_FILES))
    assert parser_calls == [[assets_file["file_id"]], [], [assets_file["file_id"]]]
    assert tuples(warehouse.read(FUND_HOLDINGS).select("fund", "market_value")) == [
        ("F", 77),
        ("G", 77),
    ]


def test_valuation_fills_price_gaps_and_excludes_purchases_from_returns(
    spark, make_data
):
    close_prices = {(2, "A"): 10, (3, "A"): 0, (4, "A"): 15, (5, "A"): 30, (3, "كي"): 4}
    sheets = [
        row for day_num in range(1, 6) for row in sheet(day_num, {"A": "a", "كي": "b"})
    ]
    data = make_data(
        companies=[fund(), fund(symbol="G", account="no snapshots")],
        market_watch=[
            row
            | {"close_price": close_prices.get((row["sheet_date"].day, row["symbol"]))}
            for row in sheets
        ]
        * 2,
        positions=[
            position("7002f", at(2), "A1"),
            position("7002f", at(2), "never quoted", 100),
        ]
        * 2
        + [
            position("7002f", at(4, 23), "A1", volume=20),
            position("7002f", at(4, 23), "کی1", volume=25),
        ],
    )
    expected = [
        (day(1), at(2), 0, 1, 1, 200, 1, 1),
        (day(2), at(2), 0, 0, 1, 200, 1, 1),
        (day(3), at(2), 1, 0, 1, 200, 1, 1),
        (day(4), at(4, 23), 1, 0, 0, 400, 1.25, 1.25),
        (day(5), at(4, 23), 1, 0, 0, 700, 1.75, 1.25 * 1.75),
    ]
    assert_same_rows(jobs.fund_daily_valuation(spark, data).drop("fund"), expected)


def test_trailing_returns_are_exact_and_require_quote_near_period_start(
    spark, make_data
):
    quotes = [
        make_quote(-365, 1000),
        make_quote(0, 1250),
        make_quote(-361, 1000, "late"),
        make_quote(0, 1250, "late"),
    ]
    quotes += [
        make_quote(-730, 100, "square"),
        make_quote(0, 121, "square"),
        make_quote(-730, 100, "loss"),
        make_quote(0, 81, "loss"),
    ]
    returns = {
        row[:2]: row[2:]
        for row in tuples(jobs.trailing_returns(spark, make_data(fund_quotes=quotes)))
    }
    assert returns["F", 365] == (True, 25.0, 25.0, 25.0, 0.0)
    assert returns["late", 365] == (False, 0.0, 0.0, 0.0, -25.0)
    assert returns["square", 730] == (True, 21.0, 10.0, 10.5, -15.0)
    assert returns["loss", 730] == (True, -19.0, -10.0, -9.5, -35.0)


def test_compounded_return_does_not_overflow_int64(spark, make_data):
    returns_df = jobs.periodic_returns(
        spark,
        make_data(
            fund_quotes=[make_quote(1, 100), make_quote(2, 200), make_quote(3, 0)]
        ),
    )
    assert_same_rows(
        returns_df, [("F", 1, day(1), 100.0, 100 * (2.0**365 - 1), 36_500.0)]
    )


def test_fund_type_can_be_overridden(spark, make_data):
    data = make_data(
        market_watch=sheet(1, {"F": "صندوق س. طلا", "G": "صندوق س. طلا"})
        + sheet(2, {}, rows=3)
    )
    universe_df = jobs.fund_universe(spark, data, type_overrides={"G": "fixed_income"})
    assert tuples(universe_df.drop("title")) == [
        ("F", "commodity"),
        ("G", "fixed_income"),
    ]


def test_headroom_is_amount_needed_to_reach_limit(spark, make_data):
    data = make_data(
        companies=[
            fund(symbol=str(v), account=str(v), deposits=[{"balance": 1000 - v}, None])
            for v in (50, 100, 150)
        ],
        positions=[
            position(str(value), at(1), "S1", value) for value in (50, 100, 150)
        ],
    )
    stock_limits_df = jobs.limit_compliance(spark, data).where(
        "limit_name = 'all_stocks'"
    )
    assert tuples(stock_limits_df.select("held_value", "breach", "to_max")) == [
        (50, False, 55),
        (100, False, 0),
        (150, True, -55),
    ]


def test_allocation_accepts_per_fund_inflows_and_expected_returns(spark, make_data):
    data = make_data(
        companies=[fund(deposits=[{"balance": 350}])],
        positions=[position("7002f", at(1), "S1", 650)],
    )
    inflows_df = spark.createDataFrame(
        [("F", 200, 30.0, 20.0, 10.0, 5.0)],
        ["fund", "inflow", "bank_pct", "corporate_pct", "government_pct", "stock_pct"],
    )
    allocation_df = jobs.allocate_inflow(spark, data, inflows=inflows_df).where(
        "strategy = 'normal' AND allotted > 0"
    )
    assert tuples(allocation_df.select("asset_class", "allotted")) == [
        ("bank", 130),
        ("corporate", 70),
    ]


def test_price_path_can_defer_all_holiday_accrual_to_next_business_day(
    spark, make_data
):
    data = make_data(fund_quotes=[make_quote(9, 1_000_000), make_quote(13, 7)])
    price_path_df = jobs.target_price_path(
        spark, data, start=day(1), target_pct=100.0, days_before=0, share_after=1.0
    )
    # The price path starts on a Tuesday, and Saturday includes the accrual for Thursday and Friday.
    expected = [
        round(1_000_000 * 2 ** (accrued_days / 365))
        for accrued_days in (1, 2, 2, 2, 5, 6)
    ]
    first_rows = tuples(
        price_path_df.select("plan_date", "target_price", "actual_price")
    )[:6]
    assert [row[1:] for row in first_rows] == list(
        zip(expected, [1_000_000] * 4 + [7, None])
    )
