import re
from collections import Counter
from datetime import date, timedelta
from json import JSONDecodeError, loads

import pytest

from tallyhouse.invoicing import jobs, steps
from tallyhouse.plans.invoicing import invoice_daily_run
from tallyhouse.sources.tables import INVOICES
from tallyhouse.sources.warehouse import Warehouse
from tests.rows import at, day
from tests.support import assert_same_rows, load, count_rows_in_all_files, tuples

SELLERS = [
    {"symbol": "A", "kind": "private", "fiscal_id": "A1B2C3"},
    {"symbol": "B", "kind": "private", "fiscal_id": None},
]


def verhoeff_check_digit(digits):
    """Compute the Verhoeff check digit by brute force using the dihedral group D5."""
    rotations = [
        tuple((vertex + shift) % 5 for vertex in range(5)) for shift in range(5)
    ]
    symmetries = rotations + [
        tuple(rotation[-vertex] for vertex in range(5)) for rotation in rotations
    ]

    def is_valid(number):
        checksum = rotations[0]
        for position, digit in enumerate(map(int, reversed(number))):
            for _ in range(position):
                digit = (1, 5, 7, 6, 2, 8, 3, 0, 9, 4)[digit]
            checksum = tuple(checksum[vertex] for vertex in symmetries[digit])
        return checksum == rotations[0]

    return next(digit for digit in "0123456789" if is_valid(digits + digit))


def tax_id(fiscal_id, epoch_day, serial):
    encoded_fiscal_id = "".join(
        char if char.isdigit() else str(ord(char)) for char in fiscal_id
    )
    return f"{fiscal_id}{epoch_day:05X}{serial:010X}{verhoeff_check_digit(f'{encoded_fiscal_id}{epoch_day:06}{serial:012}')}"


def to_epoch_day(timestamp):
    return (timestamp.date() - date(1970, 1, 1)).days


def assign_invoice_numbers(new_invoices, timestamp_col, data_dir):
    """Yield (invoice, serial, tax ID), continuing each seller's serial numbers in timestamp order."""
    fiscal_ids = {
        company["symbol"]: company["fiscal_id"]
        for company in load(data_dir, "companies")
    }
    serials = Counter()
    for row in load(data_dir, "invoices"):
        serials[row["seller_id"]] = max(
            serials[row["seller_id"]], row["serial_no"] or 0
        )
    for row in sorted(
        (row for row in new_invoices if fiscal_ids.get(row["seller_id"])),
        key=lambda r: (r[timestamp_col], r["invoice_id"]),
    ):
        seller = row["seller_id"]
        serials[seller] += 1
        yield row, serials[seller], tax_id(
            fiscal_ids[seller], to_epoch_day(row[timestamp_col]), serials[seller]
        )


def invoice(invoice_id, **overrides):
    row = {
        "invoice_id": invoice_id,
        "seller_id": "A",
        "sold_at": at(1),
        "issued_at": at(2),
    }
    return row | {"invoice_lines": [line()]} | overrides


def line(**overrides):
    return {"quantity": 3, "gross": 1000, "discount": 100, "tax_pct": 9} | overrides


def test_check_digit_matches_published_example():
    assert verhoeff_check_digit("236") == "3"


def test_assign_tax_ids_on_sample_data(spark, data_dir):
    built_ids = {
        row[0]
        for row in tuples(jobs.build_invoices(spark, data_dir))
        if row[1] == "built"
    }
    new_invoices = [
        row
        for row in load(data_dir, "invoices")
        if row["serial_no"] is None and row["invoice_id"] in built_ids
    ]
    expected = [
        (row["invoice_id"], row["seller_id"], *numbers)
        for row, *numbers in assign_invoice_numbers(new_invoices, "sold_at", data_dir)
    ]
    assert_same_rows(jobs.assign_tax_ids(spark, data_dir), expected)


def test_audit_tax_ids_on_sample_data(spark, data_dir):
    fiscal_ids = {
        company["symbol"]: company["fiscal_id"]
        for company in load(data_dir, "companies")
    }
    invoices = [row for row in load(data_dir, "invoices") if row["tax_id"] is not None]
    tax_id_counts = Counter(row["tax_id"] for row in invoices)

    def get_verdict(row):
        text = row["tax_id"]
        if not re.fullmatch("[A-Z0-9]{6}[0-9A-F]{15}[0-9]", text):
            return "malformed"
        parsed_fields = text[:6], int(text[6:11], 16), int(text[11:21], 16)
        if tax_id(*parsed_fields) != text:
            return "bad_check"
        stored_fields = (
            fiscal_ids.get(row["seller_id"]),
            to_epoch_day(row["sold_at"]),
            row["serial_no"],
        )
        return "ok" if parsed_fields == stored_fields else "mismatch"

    expected = [
        (
            row["invoice_id"],
            row["tax_id"],
            get_verdict(row),
            tax_id_counts[row["tax_id"]] > 1,
        )
        for row in invoices
    ]
    assert_same_rows(jobs.audit_tax_ids(spark, data_dir), expected)


def test_cancel_invoices_on_sample_data(spark, data_dir):
    def is_accepted(row):
        try:
            return loads(row["inquiry_json"] or "{}").get("status") == "SUCCESS"
        except JSONDecodeError:
            return False

    withdrawals = [
        row
        for row in load(data_dir, "invoices")
        if row["withdrawal"] in ("delete", "cancel")
    ]
    outcomes = {
        row["invoice_id"]: (
            (
                "deleted"
                if row["withdrawal"] == "delete" and not is_accepted(row)
                else "refused"
            ),
            *[None] * 6,
        )
        for row in withdrawals
    }
    cancelled = [
        r
        for r in withdrawals
        if r["withdrawal"] == "cancel" and None not in (r["tax_id"], r["withdrawal_at"])
    ]
    for row, *numbers in assign_invoice_numbers(cancelled, "withdrawal_at", data_dir):
        timestamps = row["withdrawal_at"], row["withdrawal_at"] + timedelta(seconds=1)
        outcomes[row["invoice_id"]] = (
            "cancelled",
            3,
            *timestamps,
            row["tax_id"],
            *numbers,
        )
    assert_same_rows(
        jobs.cancel_invoices(spark, data_dir),
        [(key, *values) for key, values in outcomes.items()],
    )


def test_audit_reports_each_verdict(spark, make_data):
    valid_id = tax_id("A1B2C3", to_epoch_day(at(1)), 7)
    # All IDs except the first are intentionally invalid.
    cases = {
        valid_id: "ok",
        valid_id[:-1] + str(9 - int(valid_id[-1])): "bad_check",
        tax_id("A1B2C3", 1, 7): "mismatch",
    }
    cases |= dict.fromkeys(
        ["", valid_id.lower(), valid_id + "\n", valid_id[:-1], "-" * 22, "ش" * 22],
        "malformed",
    )
    invoices = [
        invoice(invoice_id, tax_id=text, serial_no=7)
        for invoice_id, text in enumerate([*cases, valid_id])
    ]
    audit_df = (
        jobs.audit_tax_ids(spark, make_data(invoices=invoices, companies=SELLERS))
        .drop("invoice_id")
        .distinct()
    )
    assert_same_rows(
        audit_df, [(text, verdict, text == valid_id) for text, verdict in cases.items()]
    )


def test_build_computes_settlement_and_rejects_invalid_invoices(spark, make_data):
    invoices = [
        invoice(n, invoice_lines=[line(cash=cash)])
        for n, cash in enumerate((None, 900, 400))
    ]
    invoices += [invoice(3, seller_id="B"), invoice(4, sold_at=at(3))]
    invoices += [
        invoice(n, invoice_lines=lines)
        for n, lines in enumerate((None, [], [None], [line(quantity=0)]), 5)
    ]
    built_df = jobs.build_invoices(
        spark, make_data(invoices=invoices, companies=SELLERS)
    )
    rows = [
        row[1:]
        for row in tuples(
            built_df.select("invoice_id", "status", "total", "settlement", "credit")
        )
    ]
    assert rows[:3] == [
        ("built", 981, 2, 981),
        ("built", 981, 1, 0),
        ("built", 981, 3, 500),
    ]
    assert [row[0] for row in rows[3:]] == [
        "unknown_seller",
        "sold_after_issue",
        *["bad_lines"] * 4,
    ]


def test_numbering_is_idempotent_and_cancellations_continue_sequence(
    spark, make_data, warehouse_dir
):
    stored_id = tax_id("A1B2C3", to_epoch_day(at(1)), 7)
    input_dir = make_data(
        companies=SELLERS,
        invoices=[
            invoice(
                1,
                serial_no=7,
                tax_id=stored_id,
                withdrawal="cancel",
                withdrawal_at=at(5),
                submit_json="{}",
            ),
            invoice(2, sold_at=at(2)),
            invoice(3),
            invoice(
                4,
                seller_id="B",
                withdrawal="delete",
                inquiry_json='{"status": "SUCCESS"}',
            ),
            # This JSON response is intentionally truncated.
            invoice(
                5,
                seller_id="B",
                withdrawal="delete",
                inquiry_json='{"status": "SUCCESS", "da',
            ),
        ],
    )
    assert tuples(
        jobs.assign_tax_ids(spark, input_dir, warehouse_dir).select(
            "invoice_id", "serial_no"
        )
    ) == [(2, 9), (3, 8)]
    assert jobs.assign_tax_ids(spark, input_dir, warehouse_dir).isEmpty()

    columns = ["invoice_id", "outcome", "new_serial_no"]
    first_run_df = jobs.cancel_invoices(spark, input_dir, warehouse_dir).select(
        *columns
    )
    assert tuples(first_run_df) == [
        (1, "cancelled", 10),
        (4, "refused", None),
        (5, "deleted", None),
    ]
    assert tuples(
        jobs.cancel_invoices(spark, input_dir, warehouse_dir).select(*columns)
    ) == [(4, "refused", None)]

    invoices = {
        row.invoice_id: row
        for row in Warehouse(spark, input_dir, warehouse_dir).read(INVOICES).collect()
    }
    assert sorted(invoices) == [-1, 1, 2, 3, 4]
    cancellation = invoices[-1]
    assert (
        cancellation.refers_to,
        cancellation.submit_json,
        cancellation.invoice_lines,
    ) == (stored_id, None, invoices[1].invoice_lines)
    assert (
        tuples(
            jobs.audit_tax_ids(spark, input_dir, warehouse_dir).select(
                "verdict", "is_shared"
            )
        )
        == [("ok", False)] * 4
    )


def test_numbering_new_invoice_does_not_rewrite_earlier_partitions(
    spark, make_data, warehouse_dir
):
    earlier_invoices = [
        invoice(n, sold_at=at(-n), issued_at=at(-n)) for n in range(1, 101)
    ]
    jobs.assign_tax_ids(
        spark, make_data(companies=SELLERS, invoices=earlier_invoices), warehouse_dir
    )
    input_dir = make_data(
        companies=SELLERS,
        invoices=[*earlier_invoices, invoice(101, sold_at=at(2), issued_at=at(2))],
    )
    warehouse = Warehouse(spark, input_dir, warehouse_dir)
    original_parts = warehouse.contents(INVOICES).parts
    assert tuples(
        jobs.assign_tax_ids(spark, input_dir, warehouse_dir).select(
            "invoice_id", "serial_no"
        )
    ) == [(101, 101)]
    assert warehouse.contents(INVOICES).parts[:-1] == original_parts
    assert count_rows_in_all_files(warehouse_dir, "invoices/rows") == 101
    assert tuples(
        warehouse.read(INVOICES, [day(2)]).select("invoice_id", "serial_no")
    ) == [(101, 101)]


def test_delete_only_batch_removes_source_invoice(spark, make_data, warehouse_dir):
    input_dir = make_data(
        companies=SELLERS, invoices=[invoice(1, withdrawal="delete"), invoice(2)]
    )
    jobs.cancel_invoices(spark, input_dir, warehouse_dir)
    assert tuples(
        Warehouse(spark, input_dir, warehouse_dir).read(INVOICES).select("invoice_id")
    ) == [(2,)]


def test_daily_run_resumes_preserves_rejections_and_never_reuses_serials(
    spark, make_data, warehouse_dir, stop_before_commit
):
    success_json = '{"status": "SUCCESS"}'
    invoices = [
        invoice(
            1,
            serial_no=1,
            tax_id="x",
            withdrawal="cancel",
            withdrawal_at=at(5),
            inquiry_json=success_json,
        ),
        invoice(2, serial_no=2, submit_json='{"referenceNumber": "r"}'),
        invoice(3, withdrawal="cancel", withdrawal_at=at(5)),
        invoice(4, seller_id="B", withdrawal="cancel"),
        invoice(5, seller_id="C", serial_no=9, withdrawal="delete"),
    ]
    sellers = [*SELLERS, SELLERS[0] | {"symbol": "C"}]
    input_dir = make_data(companies=sellers, invoices=invoices)
    stop_before_commit("invoices", after=1)
    with pytest.raises(InterruptedError):
        invoice_daily_run(spark, input_dir, warehouse_dir)
    expected = [
        (1, "cancellation", "A", 3, 981, "to_send"),
        (1, "original", "A", 1, 981, "accepted"),
        (2, "original", "A", 2, 981, "sent"),
        (3, "original", "A", 4, 981, "to_send"),
        (4, "original", "B", None, None, "refused"),
    ]
    assert (
        tuples(invoice_daily_run(spark, input_dir, warehouse_dir).drop("tax_id"))
        == expected
    )

    input_dir = make_data(
        companies=sellers, invoices=[*invoices, invoice(6, seller_id="C")]
    )
    next_run_df = invoice_daily_run(spark, input_dir, warehouse_dir)
    assert tuples(next_run_df.drop("tax_id")) == [
        *expected,
        (6, "original", "C", 10, 981, "to_send"),
    ]
    warehouse = Warehouse(spark, input_dir, warehouse_dir)
    assert tuples(warehouse.read(steps.OUTBOX).select("header.serial_no")) == [
        (3,),
        (4,),
        (10,),
    ]
    rejected_df = warehouse.read(steps.REJECTED_WITHDRAWALS).select(
        "invoice_id", "reason"
    )
    assert tuples(rejected_df) == [(3, "no_tax_id"), (4, "no_tax_id")]
