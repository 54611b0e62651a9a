"""Builders for small input rows. All people, accounts and files here are synthetic test data."""

import io
import zipfile
from datetime import date, datetime, timedelta
from itertools import count

_ids = count(1)

EVENING = datetime(2024, 4, 6, 18)


def day(number: int) -> date:
    """Return the given day of April 2024; values of 0 and below count back from March 31."""
    return date(2024, 3, 31) + timedelta(number)


def at(day_number: int, hour: int = 10, minute: int = 0) -> datetime:
    return datetime(2024, 3, 31, hour, minute) + timedelta(day_number)


def make_trade(on, buyer, seller, volume=10, price=100, symbol="S", **overrides):
    row = {
        "symbol": symbol,
        "trade_date": day(on),
        "ticket": next(_ids),
        "volume": volume,
        "price": price,
    }
    return (
        row | {"buyer": buyer, "seller": seller, "uploaded_at": at(on, 17)} | overrides
    )


def holding(on, holder, shares, symbol="S", **overrides):
    return {
        "symbol": symbol,
        "report_date": day(on),
        "holder": holder,
        "shares": shares,
    } | overrides


def make_private_holder(national_id, shares, symbol="P", on=-100, **overrides):
    row = {
        "symbol": symbol,
        "snapshot_date": day(on),
        "national_id": national_id,
        "shares": shares,
    }
    return row | {"full_name": f"Holder {national_id}"} | overrides


def request(
    request_id,
    kind,
    party=None,
    counterparty=None,
    quantity=None,
    symbol="P",
    on=1,
    **overrides,
):
    row = {
        "request_id": request_id,
        "symbol": symbol,
        "requested_at": at(on),
        "kind": kind,
    }
    return (
        row
        | {"party": party, "counterparty": counterparty, "quantity": quantity}
        | overrides
    )


def make_fill(
    on, side="Buy", volume=10, net_value=1000, account="7001a", symbol="S1", **overrides
):
    row = {
        "account": account,
        "ts": at(on),
        "trade_no": next(_ids),
        "symbol": symbol,
        "side": side,
        "volume": volume,
    }
    return (
        row
        | {
            "price": 100,
            "net_value": net_value,
            "is_bond": False,
            "page_no": 1,
            "loaded_at": at(on, 11),
        }
        | overrides
    )


def position(account, taken_at, symbol, market_value=1000, volume=10, **overrides):
    row = {"account": account, "taken_at": taken_at, "symbol": symbol, "title": symbol}
    return row | {"volume": volume, "market_value": market_value} | overrides


def sheet(on, titles, hour=15, rows=11):
    """Build a market watch snapshot from a {symbol: title} mapping, padded to ``rows`` with filler instruments."""
    instruments = titles | {
        f"filler{chr(97 + index)}": "filler" for index in range(rows - len(titles))
    }
    common_fields = {
        "sheet_date": day(on),
        "fetched_at": at(on, hour),
        "volume": 1,
        "traded_value": 1000,
    }
    return [
        common_fields | {"symbol": symbol, "title": title}
        for symbol, title in instruments.items()
    ]


def make_quote(on, price, symbol="F", **overrides):
    row = {
        "symbol": symbol,
        "quote_date": day(on),
        "close_price": price,
        "final_price": price,
    }
    return row | {"nav": 0, "volume": 1} | overrides


def make_landed_file(kind, body, ref_key=None, received_at=EVENING, ref_note=None):
    row = {
        "file_id": next(_ids),
        "kind": kind,
        "ref_key": ref_key,
        "ref_note": ref_note,
        "received_at": received_at,
    }
    return row | {"body": body.encode() if isinstance(body, str) else body}


def page(*records: str) -> str:
    namespaces = 'xmlns:s="urn:envelope" xmlns:a="urn:records" xmlns:i="urn:instance"'
    response = f"<Response><Result>{''.join(records)}</Result></Response>"
    return f"<s:Envelope {namespaces}><s:Body>{response}</s:Body></s:Envelope>"


def record(name: str, **fields) -> str:
    return f"<a:{name}>{''.join(f'<a:{key}>{value}</a:{key}>' for key, value in fields.items())}</a:{name}>"


def make_zip_archive(*members: str | bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for index, member in enumerate(members):
            archive.writestr(f"member{index}.txt", member)
    return buffer.getvalue()
