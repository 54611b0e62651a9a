"""Generate small random tables with nulls, duplicates, ties, zeros and orphaned foreign keys. All data is synthetic."""

import random

from tests.rows import at, day

NAMES = ["علي", "علی", " علی  رضا ", "نيک‌نام", "", None]
IDS = ["123", "0000000123", "45", "12345678901", "99", "", None]
STATIONS = ["north gate", "north", " north", "south gate", "unknown", "", None]
HOLDERS = [*"abcdefghijklm", "", "ی"]
LISTED = ["S", "T", "کی"]
FUNDS = [*"FGHIJKL"]
PRIVATE = ["P", "Q", "R"]
ACCOUNTS = [
    "70010000000123",
    "70010000000045",
    "700212345678901",
    "7002f",
    "7002g",
    "x",
    "",
]
INSTRUMENTS = [symbol + "1" for symbol in LISTED + FUNDS[:3]] + [
    "S2",
    "اخزا۰۱1",
    "صکو021",
    "1",
]
TITLES = ["صندوق س. نمونه-د"] * 6 + [
    "ص.س. درآمد ثابت مشاركت",
    "صندوق س طلا",
    "صندوق",
    "اجاره",
    "فولاد",
    "",
]
DAY_OFFSETS = [
    -800,
    -400,
    -355,
    -354,
    -175,
    -174,
    -85,
    -84,
    -55,
    -54,
    -25,
    -24,
    -12,
    -11,
    1,
    2,
    6,
    9,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table except the landed files, enforcing only each table's data contract."""
    rng = random.Random(seed)

    def make_row(**choices):
        return {
            name: options() if callable(options) else rng.choice(options)
            for name, options in choices.items()
        }

    def make_table(num_rows, key_columns, **choices):
        rows = [make_row(**choices) for _ in range(num_rows)]
        rows = (
            list(
                {tuple(row[name] for name in key_columns): row for row in rows}.values()
            )
            if key_columns
            else rows
        )
        return rows + rng.choices(rows, k=num_rows // 10)

    def make_array_sampler(make_element, length_bound=5):
        def sample_array():
            elements = [
                make_element() if rng.random() < 0.9 else None
                for _ in range(rng.randrange(length_bound))
            ]
            return elements if rng.random() < 0.9 else None

        return sample_array

    def make_party_spec(side):
        details = {
            "first_name": NAMES,
            "last_name": NAMES,
            "issue_place": NAMES,
            "station": STATIONS,
        }
        return {side: HOLDERS} | {
            f"{side}_{name}": options for name, options in details.items()
        }

    days = [day(offset) for offset in DAY_OFFSETS]
    amounts = [-7, 0, 1, 5, 5, 125, 499_999_999, 500_000_000, 1_500_000_000]
    rates = [None, 0.0, 0.07, 18.5, 23.45, 29.0]
    trade_spec = {
        "ticket": [-70_000, *range(12), 70_000],
        "volume": [1, 3, 3, 10**6],
        "price": [100, 101, 33_333],
    }
    trade_spec |= {
        "uploaded_at": [at(6)],
        **make_party_spec("buyer"),
        **make_party_spec("seller"),
    }
    fill_times = [
        at(offset, *time)
        for offset in (-100, -30, 1, 2, 4, 6)
        for time in ((0, 0), (10, 0), (23, 59))
    ]
    fills = make_table(
        500,
        None,
        account=ACCOUNTS,
        ts=fill_times,
        trade_no=[1, 2],
        symbol=INSTRUMENTS,
        side=["Buy", "Sell"],
        volume=[None, 0, 5, 5, 5, 10],
        price=[7],
        net_value=[None, *amounts],
        commission=[None, 0, 3],
        is_bond=[False, False, True],
        branch=NAMES,
        loaded_at=fill_times,
    )
    company_spec = {
        "issued_shares": [None, 0, 7, 1000],
        "fiscal_id": [None, "A1B2C3", "000000"],
        **dict.fromkeys(
            ("account", "maker_account", "reserve_account"),
            [*ACCOUNTS[3:], None, "nobody"],
        ),
        "pays_out": [None, False, False, False, True],
        "watched": [None, False, True, True],
        "holder_groups": make_array_sampler(
            lambda: make_row(
                group_name=["g", "h", "", None],
                members=make_array_sampler(lambda: rng.choice(HOLDERS[:4])),
            )
        ),
        "deposits": make_array_sampler(
            lambda: make_row(
                bank=["b", "c", "", None],
                balance=[None, *amounts],
                rate_pct=rates,
                payout=["monthly", "x", None],
            )
        ),
        "asset_rates": make_array_sampler(
            lambda: make_row(
                rate_date=[day(1), day(2), None], title=[*TITLES, None], rate_pct=rates
            ),
            12,
        ),
        "managed_accounts": make_array_sampler(
            lambda: make_row(account=[*ACCOUNTS[:3], None], customer=NAMES), 2
        ),
    }
    # Some tax authority responses are intentionally truncated to produce malformed JSON.
    responses = [
        '{"uid": "u", "status": "SUCCESS"}',
        '{"status": null, "data": {"error": [{"message": "m"}, null, {}]}}',
    ]
    responses += [
        responses[0][:-1],
        '{"referenceNumber": "r", "data": {"error": []}}',
        "[]",
        "",
        None,
    ]
    line_spec = {
        "product": NAMES,
        "quantity": [0, *[1, 3] * 5],
        "gross": [None, *amounts],
        "discount": [None, 7, 999],
    }
    line_spec |= {"tax_pct": [0, 9], "cash": [None, 0, 5]}
    invoice_spec = {
        "seller_id": [*FUNDS, "nobody"],
        "sold_at": [at(-12), at(1)],
        "issued_at": [at(-12), at(1), at(2)],
    }
    invoice_spec |= {
        "invoice_lines": make_array_sampler(lambda: make_row(**line_spec), 4),
        "submit_json": responses,
        "inquiry_json": responses,
    }

    trade_key = ("symbol", "trade_date", "ticket")
    tables = {
        "trades": make_table(
            250, trade_key, symbol=LISTED, trade_date=days, **trade_spec
        )
        + make_table(
            150,
            trade_key,
            symbol=["long"],
            trade_date=[day(-offset) for offset in range(70)],
            **trade_spec,
        )
        + make_table(2, trade_key, symbol=["once"], trade_date=days[:1], **trade_spec),
        "share_register": make_table(
            250,
            ("symbol", "report_date", "holder"),
            symbol=[*LISTED, "untraded"],
            report_date=days[:-1],
            holder=[*HOLDERS, "idle"],
            shares=amounts,
            birth_date=["13991230", "14001230", "x", None],
            **dict.fromkeys(
                ("full_name", "last_name", "father_name", "issue_place"), NAMES
            ),
            **dict.fromkeys(("national_id", "legal_id"), IDS),
        ),
        "broker_aliases": make_table(
            10,
            None,
            broker=["A", "B", "C"],
            alias=["north", "gate", " n", "east"],
            ordinal=[1, 2, 3],
        ),
        "companies": [
            make_row(symbol=[symbol], kind=[kind], **company_spec)
            for kind, symbols in (
                ("listed", LISTED[:2]),
                ("fund", FUNDS),
                ("private", PRIVATE[:2]),
            )
            for symbol in symbols
        ],
        "private_register": make_table(
            60,
            None,
            symbol=PRIVATE,
            snapshot_date=days[:3],
            national_id=IDS,
            full_name=NAMES[:-1],
            father_name=NAMES,
            phone=["000123", " ۰۰۰۱۲۳ ", " ", "", None],
            shares=[-1, 0, 0, 1, 5, 7],
        ),
        "ledger_requests": make_table(
            120,
            ("request_id",),
            request_id=range(1000),
            symbol=["S", "کی", *PRIVATE],
            requested_at=[at(1), at(1, 11), at(2)],
            kind=["attend", "vote", "vote", "capital_increase"],
            party=IDS,
            quantity=[None, 0, 5, 5, 101],
            full_name=NAMES,
            choice=["cash", "cash", "x", "", None],
        ),
        "fills": fills
        + [
            fill | make_row(loaded_at=fill_times, is_bond=[True, False], branch=NAMES)
            for fill in fills[:200]
        ],
        "market_watch": make_table(
            170,
            ("sheet_date", "fetched_at", "symbol"),
            symbol=["S", "S2", "T", "كي", "اخزا۰۱", "F2", "2", *FUNDS, *"vwxyz"],
            sheet_date=[day(offset) for offset in (-100, 1, 2, 3, 6)],
            fetched_at=[at(6, 12), at(6, 15)],
            title=TITLES,
            volume=amounts,
            traded_value=amounts,
        ),
        "positions": make_table(
            200,
            ("account", "taken_at", "symbol"),
            account=ACCOUNTS[1:],
            taken_at=fill_times[6:12],
            customer=[*NAMES, None, None],
            symbol=INSTRUMENTS,
            title=TITLES,
            volume=[0, 5, 5, 9],
            market_value=amounts,
        ),
        "fund_quotes": make_table(
            300,
            ("symbol", "quote_date"),
            symbol=[*FUNDS, "stranger"],
            quote_date=[
                day(offset)
                for offset in (*DAY_OFFSETS, -724, -721, -359, -356, *range(-30, 7))
            ],
            close_price=[0, 800, 800, 801, 805, 968],
            final_price=[0, 800, 1000, 1000],
            nav=[0, 799, 801, 1000],
            nav_statistical=[None, 0, 803, 10**12],
            units=[None, 10**12],
            volume=[1],
        ),
        "invoices": [
            make_row(invoice_id=[invoice_id], **invoice_spec)
            for invoice_id in range(120)
        ],
    }
    for market_row in tables["market_watch"]:
        market_row["close_price"] = rng.choice([None, 0, -1, 7, 9, 1000])
    return tables
