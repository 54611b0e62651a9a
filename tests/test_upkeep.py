import json
import os
from datetime import UTC, datetime

import pytest

from tallyhouse import cli
from tallyhouse.brokerage.jobs import market_sheet_load
from tallyhouse.funds.jobs import deposit_yield
from tallyhouse.plans import upkeep
from tallyhouse.sources.revisions import read_current, upsert, upsert_newer
from tallyhouse.sources.tables import LANDED_FILES, MARKET_WATCH
from tallyhouse.sources.warehouse import Table, Warehouse
from tests.rows import at, day, make_private_holder, sheet
from tests.support import tuples


def save(path, text, modified_at=datetime(2024, 4, 6, 20, 30, tzinfo=UTC)):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    os.utime(path, (modified_at.timestamp(),) * 2)


def test_land_files_is_idempotent_and_parses_path_metadata(
    spark, make_data, warehouse_dir, tmp_path
):
    landing_dir = tmp_path / "landing"
    data_dir = make_data()
    save(
        landing_dir
        / "kind=chart/ref_key=نماد 007/ref_note=1403/received_at=20240405T100000/chart.csv",
        "stated",
    )
    save(landing_dir / "kind=feed_fills/page.xml", "modified")
    save(landing_dir / "readme.txt", "no kind")
    for _ in range(2):
        upkeep.land_files(spark, data_dir, warehouse_dir, folder=str(landing_dir))
    assert tuples(
        Warehouse(spark, data_dir, warehouse_dir).read(LANDED_FILES).drop("file_id")
    ) == [
        ("chart", "نماد 007", "1403", at(5), b"stated"),
        ("feed_fills", None, None, at(7, 0), b"modified"),
    ]


def test_imports_csv_sheets_into_market_table(
    spark, make_data, warehouse_dir, tmp_path
):
    rows = [f'"1,000",{letter},صندوق {letter},۵,unused' for letter in "abcdefghijk"]
    save(
        tmp_path / "sheets/watch-14030118.csv",
        "\n".join(["ارزش,نماد,نام,حجم,دیگر", *rows, "-,z,z,1,"]),
    )
    data_dir = make_data()
    for _ in range(2):
        rejected_df = upkeep.import_market_sheets(
            spark, data_dir, warehouse_dir, folder=str(tmp_path / "sheets")
        )
    assert tuples(rejected_df.select("symbol")) == [("z",)]
    loaded_df = market_sheet_load(spark, data_dir, warehouse_dir).select(
        "sheet_date", "volume", "traded_value", "is_fund"
    )
    assert tuples(loaded_df) == [(day(6), 5, 1000, True)] * 11


def test_import_documents_upserts_by_company(spark, make_data, warehouse_dir, tmp_path):
    funds = [
        {
            "symbol": symbol,
            "kind": "fund",
            "deposits": [{"balance": 1, "rate_pct": 10.0}],
        }
        for symbol in "FG"
    ]
    save(
        tmp_path / "edits/companies.json",
        json.dumps(funds[0] | {"deposits": [{"balance": 1, "rate_pct": 20.0}]}),
    )
    data_dir = make_data(companies=funds)
    upkeep.import_documents(
        spark,
        data_dir,
        warehouse_dir,
        table="companies",
        folder=str(tmp_path / "edits"),
    )
    rates_df = (
        deposit_yield(spark, data_dir, warehouse_dir)
        .select("fund", "effective_pct")
        .distinct()
    )
    assert tuples(rates_df) == [("F", 20.0), ("G", 10.0)]


def test_compaction_preserves_rows(spark, make_data, warehouse_dir):
    data_dir = make_data(market_watch=sheet(1, {}))
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    for _ in range(2):
        warehouse.append(MARKET_WATCH, warehouse.read(MARKET_WATCH))
    rows_before = tuples(warehouse.read(MARKET_WATCH))
    assert tuples(upkeep.compact_tables(spark, data_dir, warehouse_dir)) == [
        ("market_watch", 1)
    ]
    assert tuples(
        upkeep.compact_tables(spark, data_dir, warehouse_dir, max_versions=1)
    ) == [("market_watch", 3)]
    assert tuples(warehouse.read(MARKET_WATCH)) == rows_before


def test_upserts_write_incrementally_and_compaction_drops_superseded_rows(
    spark, make_data, warehouse_dir
):
    data_dir = make_data()
    table = Table("accounts", key=("account",))
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    upsert(
        warehouse,
        table,
        spark.range(20_000).selectExpr("id div 4 AS account", "5L AS time"),
    )
    upsert(warehouse, table, spark.range(40).selectExpr("id AS account", "6L AS time"))
    upsert_newer(
        warehouse,
        table,
        spark.range(10).selectExpr("id AS account", "id AS time"),
        "time",
    )
    assert warehouse.read(table).count() == 20_000 + 40 + 3
    expected = [(5, 20_000 - 160), (6, 37), (7, 1), (8, 1), (9, 1)]
    assert tuples(read_current(warehouse, table).groupBy("time").count()) == expected

    upkeep.compact_tables(spark, data_dir, warehouse_dir, max_versions=1)
    assert tuples(warehouse.read(table).groupBy("time").count()) == expected
    upsert(
        warehouse, table, spark.range(9, 10).selectExpr("id AS account", "10L AS time")
    )
    assert tuples(read_current(warehouse, table).groupBy("time").count()) == [
        *expected[:-1],
        (10, 1),
    ]


def test_cli_passes_options_and_exports_result(spark, make_data, tmp_path):
    data_dir = make_data(private_register=[make_private_holder("a", 3)])
    output_dir = tmp_path / "report"
    cli.main(
        [
            "company_stats",
            "--data",
            data_dir,
            "--par-value",
            "7",
            "--output",
            str(output_dir),
            "--format",
            "json",
        ]
    )
    assert [
        json.loads(path.read_text())["capital"] for path in output_dir.glob("*.json")
    ] == [21]
    with pytest.raises(SystemExit):
        cli.main(["land_files", "--data", data_dir])
