"""Reference implementations of feed page and fund file ingestion, processing one file at a time."""

import re

from tests.by_hand.basics import (
    parse_csv_rows,
    files,
    normalize_persian_letters,
    parse_jalali_date,
    group_rows,
    integer,
    lines,
    parse_timestamp,
    parse_xml_records,
)


def trade_records(landed_files):
    for file in files(landed_files, "feed_fills", owned=False):
        for record_no, (_, fields) in enumerate(parse_xml_records(file, "Trade"), 1):
            record = {
                "account": fields.get("TradeCode"),
                "ts": parse_timestamp(fields.get("TradeDate")),
                "trade_no": integer(fields.get("TradeNumber")),
                "symbol": fields.get("TradeSymbol"),
                "isin": fields.get("MarketInstrumentISIN"),
                "side": {"Buy": "Buy", "Sell": "Sell"}.get(fields.get("TradeType")),
                "volume": integer(fields.get("Volume")),
                "price": integer(fields.get("Price")),
                "net_value": integer(fields.get("NetPrice")),
                "commission": integer(fields.get("TotalCommission")),
                "is_bond": {"true": True, "false": False}.get(
                    fields.get("InstrumentCategory")
                ),
                "branch": fields.get("BranchTitle"),
            }
            is_valid = {name for name, value in record.items() if value is None} <= {
                "isin",
                "commission",
                "branch",
            }
            yield {
                "file_id": file["file_id"],
                "record_no": record_no,
                **record,
                "is_valid": is_valid,
            }


def get_distinct_fill_keys(fills):
    return {
        (
            f["ts"].date(),
            f["volume"],
            f["net_value"],
            f["account"],
            f["trade_no"],
            f["symbol"],
            f["side"],
            f["price"],
        )
        + (f["commission"] or 0,)
        for f in fills
        if f["volume"] is not None and f["net_value"] is not None
    }


def get_retained_snapshots(positions, landed_files, due_accounts, per_day):
    """Return the latest (taken_at, {symbol: (volume, value)}, refreshed) snapshot per (account, day or None)."""
    existing = {}
    for (account, taken_at), rows in sorted(
        group_rows(positions, "account", "taken_at").items()
    ):
        holdings = {row["symbol"]: (row["volume"], row["market_value"]) for row in rows}
        existing[account, taken_at.date() if per_day else None] = (
            taken_at,
            holdings,
            False,
        )
    updates = {}
    for file in files(landed_files, "feed_assets"):
        holdings = {}
        for _, fields in parse_xml_records(file, "Asset"):
            amounts = integer(fields.get("Volume")), integer(
                fields.get("VolumeInPrice")
            )
            if fields.get("Symbol") is not None and None not in amounts:
                holdings.setdefault(fields["Symbol"], amounts)
        if holdings and file["ref_key"] in due_accounts:
            updates[
                file["ref_key"], file["received_at"].date() if per_day else None
            ] = (file["received_at"], holdings, True)
    return existing | {
        key: new
        for key, new in updates.items()
        if key not in existing or new[0] > existing[key][0]
    }


def cash_balances(landed_files, fills):
    balances = {}
    by_account = group_rows(fills, "account")
    for file in files(landed_files, "feed_balance"):
        for _, fields in parse_xml_records(file, "Remain")[:1]:
            amounts = [
                integer(fields.get(name))
                for name in (
                    "AdjustedRemain",
                    "BlockedRemain",
                    "Credit",
                    "CurrentRemain",
                )
            ]
            balances[file["ref_key"]] = file["received_at"], *amounts
    for account in balances.keys() & by_account.keys():
        latest_fill = max(
            by_account[account],
            key=lambda f: (f["ts"], f["trade_no"], f["loaded_at"], f["branch"] or ""),
        )
        yield account, *balances[account], latest_fill["ts"], latest_fill["branch"]


def extract_directory_fields(landed_files):
    records = {
        (name, fields["Id"]): fields
        for file in files(landed_files, "feed_directory", owned=False)
        for name, fields in parse_xml_records(
            file, "Branch", "Customer", "Firm", "Instrument", "LastPrice"
        )
        if fields.get("Id") is not None
    }
    return [
        (*key, name, value)
        for key, fields in records.items()
        for name, value in fields.items()
        if name != "Id"
    ]


def get_appended_quotes(landed_files, quotes):
    watermarks = {
        symbol: max(row["quote_date"] for row in rows)
        for symbol, rows in group_rows(quotes, "symbol").items()
    }
    for file in files(landed_files, "price_history"):
        fund, quotes_by_date = file["ref_key"], {}
        for row in parse_csv_rows(file, 12, "latin-1"):
            timestamp = parse_timestamp(row[1], "%Y%m%d")
            values = [integer(row[i]) for i in (2, 3, 4, 5, 11, 6, 7, 8)]
            if (
                timestamp
                and None not in values
                and (fund not in watermarks or timestamp.date() > watermarks[fund])
            ):
                quotes_by_date.setdefault(timestamp.date(), values)
        for day, values in quotes_by_date.items():
            watermarks[fund] = max(quotes_by_date)
            nav = (
                integer((file["ref_note"] or "").replace(",", ""))
                if day == max(quotes_by_date)
                else 0
            )
            yield fund, day, *values, nav or 0


def nav_notices(landed_files):
    notices = {}
    for file in files(landed_files, "nav_notice"):
        text = (
            file["body"].decode().translate(str.maketrans("۰۱۲۳۴۵۶۷۸۹", "0123456789"))
        )
        day, nav, units = (
            [re.sub("[ ,]|ریال", "", line) for line in lines(text)] + [""] * 3
        )[:3]
        if (
            parse_jalali_date(day, "/")
            and integer(nav) is not None
            and integer(units) is not None
        ):
            notices[file["ref_key"], parse_jalali_date(day, "/")] = int(nav), int(units)
    return notices


def bond_yields(landed_files):
    def parse_percent(text):
        number = (text or "").replace("%", "").replace("/", ".")
        return float(number) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", number) else None

    yield_files = files(
        landed_files, "yields_zero", "yields_coupon", "yields_exchange", owned=False
    )
    latest_received_at = {
        (file["kind"], file["received_at"].date()): file["received_at"]
        for file in yield_files
    }
    bonds = {}
    for file in sorted(yield_files, key=lambda file: file["file_id"]):
        day = file["received_at"].date()
        on_exchange = file["kind"] == "yields_exchange"
        for row in (
            parse_csv_rows(file, 5)
            if latest_received_at[file["kind"], day] == file["received_at"]
            else []
        ):
            if on_exchange and row[0] and (parse_percent(row[2]) or 0) > 0:
                bonds[day, "exchange", normalize_persian_letters(row[0])] = (
                    False,
                    parse_percent(row[2]),
                    None,
                    None,
                )
            elif not on_exchange and row[1] and parse_percent(row[3]) is not None:
                values = (
                    parse_percent(row[3]),
                    parse_percent(row[4]),
                    parse_jalali_date(row[2], "/"),
                )
                bonds[day, "otc", normalize_persian_letters(row[1])] = (
                    file["kind"] == "yields_coupon",
                    *values,
                )
    return [(*key, *values) for key, values in bonds.items()]
