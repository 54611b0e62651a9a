import io
import zipfile
from collections import defaultdict

import pytest

from tallyhouse.definitions import build_sql_definition
from tallyhouse.plans.registry import DERIVED_TABLES, registry_refresh
from tallyhouse.plans.stages import read_run_log
from tallyhouse.registry import jobs, uploads
from tallyhouse.registry.tables import (
    BROKER_DAILY,
    DORMANT_HISTORY,
    DORMANT_HOLDERS,
    REJECTED_UPLOADS,
)
from tallyhouse.registry.uploads import REGISTER_FILE_LAYOUT, TRADE_FILE_LAYOUT
from tallyhouse.sources.archives import unzip_chunks
from tallyhouse.sources.tables import SHARE_REGISTER, TRADES
from tallyhouse.sources.warehouse import Warehouse
from tests.by_hand.basics import (
    files,
    parse_jalali_date,
    group_rows,
    integer,
    jalali_parts,
    lines,
)
from tests.rows import (
    EVENING,
    at,
    day,
    holding,
    make_landed_file,
    make_trade,
    make_zip_archive,
)
from tests.support import assert_same_rows, connect_duckdb, load, tuples

LAYOUTS = (TRADE_FILE_LAYOUT, REGISTER_FILE_LAYOUT)


def reference_parse_file(file, layout):
    """Return a file's typed rows and whether it has all required headers, or None if it is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(file["body"]))
        header, *data_lines = lines(archive.read(archive.namelist()[0]).decode()) or [
            ""
        ]
    except (zipfile.BadZipFile, UnicodeDecodeError, IndexError):
        return None
    header_names = [name.strip(" ") for name in header.split("|")]
    rows = []
    for line in data_lines:
        fields = dict(zip(header_names, line.split("|")))
        row = {
            column: fields.get(name) or None
            for name, column in layout.headers.items()
            if column
        }
        row |= {name: integer(row[name]) for name in layout.integers} | {
            layout.day: parse_jalali_date(row[layout.day])
        }
        rows.append(
            row | {"symbol": file["ref_key"], "uploaded_at": file["received_at"]}
        )
    return rows, set(layout.headers) <= set(header_names)


def reference_uploads(landed_files):
    """Yield (symbol, received_at, verdict, trade rows, register rows) for each upload in order of receipt."""
    files_by_upload = defaultdict(dict)
    for file in files(landed_files, *(layout.kind for layout in LAYOUTS)):
        layout = next(layout for layout in LAYOUTS if layout.kind == file["kind"])
        files_by_upload[file["ref_key"], file["received_at"]][layout.kind] = (
            reference_parse_file(file, layout)
        )
    for key, parsed in files_by_upload.items():
        (trades, trades_ok), (register, register_ok) = (
            parsed.get(layout.kind) or (None, None) for layout in LAYOUTS
        )
        required_values = [
            row[name]
            for layout, rows in zip(LAYOUTS, (trades, register))
            for row in rows or []
            for name in (layout.day, *layout.integers, *layout.codes)
        ]
        failures = {
            "missing_file": len(parsed) < 2,
            "unreadable": None in parsed.values(),
            "empty_trades": not trades,
            "empty_register": not register,
            "trades_header": not trades_ok,
            "register_header": not register_ok,
            "bad_value": None in required_values,
            "date_mismatch": set(group_rows(trades or [], "trade_date"))
            != set(group_rows(register or [], "report_date")),
        }
        yield *key, next(
            (name for name, failed in failures.items() if failed), "accepted"
        ), trades, register


def reference_loaded_rows(data_dir):
    """Apply accepted uploads; return trades and register rows grouped by (symbol, date), and the uploaded keys."""
    trades = group_rows(load(data_dir, "trades"), "symbol", "trade_date")
    register = group_rows(load(data_dir, "share_register"), "symbol", "report_date")
    uploaded_keys = set()
    for _, _, verdict, trade_rows, register_rows in reference_uploads(
        load(data_dir, "landed_files")
    ):
        if verdict == "accepted":
            trades |= group_rows(trade_rows, "symbol", "trade_date")
            register |= group_rows(register_rows, "symbol", "report_date")
            uploaded_keys |= set(group_rows(trade_rows, "symbol", "trade_date"))
    return trades, register, uploaded_keys


def text(layout, rows, without=None):
    """Serialize table rows as upload file text, with reversed column order and CRLF line endings."""
    headers = [header for header in reversed(layout.headers) if header != without]
    formatted_rows = [
        row
        | {
            layout.day: "{:04}{:02}{:02}".format(
                *jalali_parts().get(row[layout.day], (1402, 12, 30))
            )
        }
        for row in rows
    ]
    data_lines = [
        "|".join(str(row.get(layout.headers[header], "")) for header in headers)
        for row in formatted_rows
    ]
    return "\r\n".join(
        ["", "|".join(f"{header} " for header in headers), *data_lines, "", ""]
    )


def upload(trades, register, symbol="S", received_at=EVENING):
    """Build the trade and register files of an upload, each from rows or raw bytes."""
    return [
        make_landed_file(
            layout.kind,
            rows if isinstance(rows, bytes) else make_zip_archive(text(layout, rows)),
            symbol,
            received_at,
        )
        for layout, rows in zip(LAYOUTS, (trades, register))
    ]


def connect_to_loaded_tables(data_dir, make_data):
    trades, register, _ = reference_loaded_rows(data_dir)
    return connect_duckdb(
        make_data(
            trades=[row for rows in trades.values() for row in rows],
            share_register=[row for rows in register.values() for row in rows],
            broker_aliases=load(data_dir, "broker_aliases"),
        )
    )


def assert_derived_tables_match_rebuild(warehouse, make_data):
    connection = connect_to_loaded_tables(warehouse.data_dir, make_data)
    for table in DERIVED_TABLES:
        name = table.name
        connection.execute(f"CREATE TABLE {name} AS {build_sql_definition(name)}")
        assert_same_rows(
            warehouse.read(table), connection.sql(f"FROM {name}").to_arrow_table()
        )
    return connection


def test_layouts_have_all_required_headers():
    assert [len(layout.headers) for layout in LAYOUTS] == [35, 25]


def test_upload_validation_matches_reference(spark, data_dir):
    expected = [
        (
            symbol,
            received_at,
            verdict,
            *(None if rows is None else len(rows) for rows in rows_per_file),
        )
        for symbol, received_at, verdict, *rows_per_file in reference_uploads(
            load(data_dir, "landed_files")
        )
    ]
    assert_same_rows(jobs.daily_upload_validate(spark, data_dir), expected)


def test_upload_load_matches_reference(spark, data_dir):
    trades, register, uploaded_keys = reference_loaded_rows(data_dir)
    expected = []
    for key in set(trades) | set(register):
        trade_rows, register_rows = (
            [dict(row) for row in {tuple(row.items()) for row in table[key]}]
            for table in (trades, register)
        )
        trade_totals = sum(t["volume"] for t in trade_rows), sum(
            t["volume"] * t["price"] for t in trade_rows
        )
        register_totals = len({row["holder"] for row in register_rows}), sum(
            row["shares"] for row in register_rows
        )
        expected.append(
            (
                *key,
                len(trade_rows),
                *trade_totals,
                *register_totals,
                key in uploaded_keys,
            )
        )
    assert_same_rows(jobs.daily_upload_load(spark, data_dir), expected)


def test_registry_refresh_matches_full_rebuild(
    spark, data_dir, warehouse_dir, make_data
):
    summary_df = registry_refresh(spark, data_dir, warehouse_dir)
    connection = assert_derived_tables_match_rebuild(
        Warehouse(spark, data_dir, warehouse_dir), make_data
    )
    expected_sql = """
        SELECT symbol, trade_date, trader_rows, station_rows, broker_rows, holder_flow.newcomers, leavers,
               coalesce(dormant, 0) AS dormant_rows, mean50_ratio
        FROM holder_flow JOIN market_features USING (symbol, trade_date)
        NATURAL JOIN (SELECT symbol, trade_date, count(*) AS trader_rows FROM trader_daily GROUP BY ALL)
        NATURAL JOIN (SELECT symbol, trade_date, count(*) AS station_rows FROM station_daily GROUP BY ALL)
        NATURAL JOIN (SELECT symbol, trade_date, count(*) AS broker_rows FROM broker_daily GROUP BY ALL)
        LEFT JOIN (SELECT symbol, count(*) AS dormant FROM dormant_holders GROUP BY ALL) USING (symbol)
    """
    assert_same_rows(summary_df, connection.sql(expected_sql).to_arrow_table())


def test_upload_validation_reports_each_verdict(spark, make_data, warehouse_dir):
    trades = [make_trade(1, "a", "b")]
    register = [holding(1, "a", 10)]
    # The archives are intentionally corrupted.
    corrupt_archive = make_zip_archive(text(TRADE_FILE_LAYOUT, trades)).replace(
        b"|a|", b"|x|"
    )
    cases = {
        "accepted": upload(
            make_zip_archive(text(TRADE_FILE_LAYOUT, trades), "second member"), register
        ),
        "missing_file": upload(trades, register)[:1],
        "unreadable cut off": upload(make_zip_archive("x")[:30], register),
        "unreadable checksum": upload(corrupt_archive, register),
        "unreadable encoding": upload(trades, make_zip_archive(b"header\n\xff")),
        "unreadable no member": upload(trades, make_zip_archive()),
        "empty_trades": upload([], []),
        "empty_register": upload(trades, make_zip_archive("")),
        "trades_header": upload(
            make_zip_archive(text(TRADE_FILE_LAYOUT, trades, without="نماد")), register
        ),
        "register_header": upload(
            trades,
            make_zip_archive(text(REGISTER_FILE_LAYOUT, register, without="سری")),
        ),
        "bad_value day": upload([trades[0] | {"trade_date": None}], register),
        "bad_value number": upload(trades, [holding(1, "a", 2**63)]),
        "bad_value holder": upload([make_trade(1, "a", "")], register),
        "date_mismatch": upload(trades, register + [holding(2, "a", 10)]),
    }
    null_symbol_files = upload(trades, register, symbol=None)
    data_dir = make_data(
        landed_files=[
            file | {"ref_key": name} for name, pair in cases.items() for file in pair
        ]
        + null_symbol_files
    )
    expected = [(name, name.split()[0]) for name in cases]
    assert_same_rows(
        jobs.daily_upload_validate(spark, data_dir, warehouse_dir).select(
            "symbol", "verdict"
        ),
        expected,
    )
    assert_same_rows(
        Warehouse(spark, data_dir, warehouse_dir)
        .read(REJECTED_UPLOADS)
        .select("symbol", "verdict"),
        expected[1:],
    )


@pytest.mark.parametrize("size", [1, 7, 8, 9, 1000])
def test_unzip_chunks_splits_on_line_boundaries_without_data_loss(spark, size):
    body = "".join(f"{number:03}\n" for number in range(20))
    archives_df = spark.createDataFrame(
        [(1, make_zip_archive("head\n" + body))], "file_id bigint, body binary"
    )
    chunks = unzip_chunks(archives_df, size).collect()
    assert "".join(chunk.text for chunk in chunks) == body
    assert all(chunk.header == "head" and len(chunk.text) % 4 == 0 for chunk in chunks)


def test_interrupted_load_completes_on_rerun(
    spark, make_data, warehouse_dir, stop_before_commit
):
    corrected_trade = make_trade(1, "c", "b", volume=7)
    data_dir = make_data(
        trades=[
            make_trade(1, "a", "b"),
            make_trade(2, "a", "b"),
            make_trade(1, "a", "b", symbol="T"),
        ],
        share_register=[holding(1, "a", 10)],
        landed_files=upload([corrected_trade, corrected_trade], [holding(1, "c", 7)])
        + upload([make_trade(1, "x", "b")], [holding(1, "x", 1)], received_at=at(6, 9)),
    )
    stop_before_commit("share_register")
    with pytest.raises(InterruptedError):
        jobs.daily_upload_load(spark, data_dir, warehouse_dir)
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    for _ in range(2):
        jobs.daily_upload_load(spark, data_dir, warehouse_dir)
        trades_df = warehouse.read(TRADES).select("symbol", "trade_date", "buyer")
        assert tuples(trades_df) == [
            ("S", day(1), "c"),
            ("S", day(2), "a"),
            ("T", day(1), "a"),
        ]
        assert tuples(warehouse.read(SHARE_REGISTER).select("holder", "shares")) == [
            ("c", 7)
        ]


def test_incremental_load_unzips_only_uploads_with_new_files(
    spark, make_data, warehouse_dir, monkeypatch
):
    unzip_counts = []
    monkeypatch.setattr(
        uploads,
        "unzip_chunks",
        lambda df: unzip_counts.append(df.count()) or unzip_chunks(df),
    )
    complete_upload = upload([make_trade(1, "a", "b")], [holding(1, "a", 10)])
    split_upload = upload(
        [make_trade(2, "c", "b")], [holding(2, "c", 10)], received_at=at(5)
    )
    for landed_files in (
        complete_upload + split_upload[:1],
        complete_upload + split_upload,
        complete_upload + split_upload,
    ):
        totals_df = jobs.daily_upload_load(
            spark, make_data(landed_files=landed_files), warehouse_dir
        )
    assert unzip_counts == [3, 2]
    assert tuples(totals_df) == tuples(
        jobs.daily_upload_load(
            spark, make_data(landed_files=complete_upload + split_upload)
        )
    )


def test_correction_refreshes_later_days_after_interruption(
    spark, make_data, warehouse_dir, stop_before_commit
):
    source_tables = {
        "trades": [
            make_trade(
                day_num, buyer, "z", symbol=symbol, buyer_station=f"north {day_num}"
            )
            for symbol in "ST"
            for day_num, buyer in ((-200, "a"), (1, "b"), (2, "b"))
        ],
        "share_register": [
            holding(day_num, "a", 10, symbol)
            for symbol in "ST"
            for day_num in (-200, 1, 2)
        ],
        "broker_aliases": [{"broker": "North", "alias": "north", "ordinal": 1}],
    }
    registry_refresh(spark, make_data(**source_tables), warehouse_dir)
    correction = upload(
        [make_trade(1, "c", "y"), make_trade(3, "d", "a")],
        [holding(1, "c", 10), holding(3, "d", 10)],
    )
    data_dir = make_data(**source_tables, landed_files=correction)
    stop_before_commit("holder_flow")
    with pytest.raises(InterruptedError):
        registry_refresh(spark, data_dir, warehouse_dir)

    summary = tuples(registry_refresh(spark, data_dir, warehouse_dir))
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    assert_derived_tables_match_rebuild(warehouse, make_data)
    assert tuples(
        read_run_log(warehouse).where("event = 'failed'").select("stage")
    ) == [("holder_flow",)]
    dormant_dfs = (
        warehouse.read(table).select("symbol", "as_of").distinct()
        for table in (DORMANT_HOLDERS, DORMANT_HISTORY)
    )
    assert list(map(tuples, dormant_dfs)) == [
        [("T", day(2))],
        [("S", day(2)), ("T", day(2))],
    ]

    commits = list(map(warehouse.commits, DERIVED_TABLES))
    assert tuples(registry_refresh(spark, data_dir, warehouse_dir)) == summary
    assert list(map(warehouse.commits, DERIVED_TABLES)) == commits

    source_tables["broker_aliases"][0]["broker"] = "Renamed"
    registry_refresh(
        spark,
        make_data(**source_tables, landed_files=correction),
        warehouse_dir,
        rebuild=True,
    )
    assert ("Renamed",) in tuples(warehouse.read(BROKER_DAILY).select("broker"))


def test_initial_refresh_joins_trades_to_register_once(spark, make_data, written_plans):
    data_dir = make_data(
        trades=[make_trade(1, "a", "b"), make_trade(2, "b", "a", 4)],
        share_register=[holding(2, "a", 6)],
    )
    summary_df = registry_refresh(spark, data_dir).select(
        "trade_date", "newcomers", "leavers"
    )
    assert tuples(summary_df) == [(day(1), 1, 1), (day(2), 0, 0)]
    assert (
        sum(
            "trades.parquet" in plan and "share_register.parquet" in plan
            for plan in written_plans
        )
        == 1
    )


def test_reconcile_register_matches_sql_definition(spark, data_dir, make_data):
    expected = (
        connect_to_loaded_tables(data_dir, make_data)
        .sql(build_sql_definition("unexplained_changes"))
        .to_arrow_table()
    )
    assert_same_rows(jobs.reconcile_register(spark, data_dir), expected)


def test_reconcile_register_reports_only_changes_not_explained_by_trades(
    spark, make_data
):
    trades = [
        make_trade(1, "x", "y"),
        make_trade(2, "b", "a", 4),
        make_trade(3, "b", "a", 1),
        make_trade(3, "a", "a", 7),
    ]
    trades += [make_trade(4, "unlisted", "a", 2), make_trade(5, "x", "y")]
    shares_by_day = {
        1: {"a": 10, "left": 3},
        3: {"a": 5, "b": 5, "heir": 3},
        4: {"a": 5, "b": 5, "heir": 3},
    }
    register = [
        holding(day_num, *entry)
        for day_num, holdings in shares_by_day.items()
        for entry in holdings.items()
    ]
    data_dir = make_data(trades=trades * 2, share_register=register * 2)
    assert tuples(jobs.reconcile_register(spark, data_dir).drop("symbol")) == [
        (day(3), "heir", day(1), 0, 0, 0, 3, 3),
        (day(3), "left", day(1), 3, 0, 0, 0, -3),
        (day(4), "a", day(3), 5, 0, 2, 5, 2),
        (day(4), "unlisted", day(3), 0, 2, 0, 0, -2),
    ]
