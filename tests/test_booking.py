"""Booked snapshots have one row per holder per day, so they must be built in a single pass and written once."""

from pyspark.sql.functions import col

from tallyhouse.ledger import booking, jobs
from tallyhouse.plans.ledger import ledger_daily_run
from tallyhouse.sources.tables import PRIVATE_REGISTER
from tallyhouse.sources.warehouse import Warehouse
from tests.rows import day, holding, make_private_holder, request
from tests.support import assert_same_rows, tuples


def test_explodes_holders_into_daily_rows_after_all_joins(spark, make_data):
    register_rows = [
        make_private_holder("a", 10),
        make_private_holder("a", 4),
        make_private_holder(None, 3),
        make_private_holder(None, 3),
    ]
    register_rows += [
        make_private_holder("a", 20, on=3),
        make_private_holder("idle", 1, on=3),
    ]
    register_df = Warehouse(spark, make_data(private_register=register_rows)).read(
        PRIVATE_REGISTER
    )
    transfers = [
        (None, "early", -101, 7),
        ("a", "b", -1, 1),
        ("a", "b", 1, 2),
        ("a", "c", 2, 4),
        ("b", "a", 40, 3),
    ]
    entries_df = spark.createDataFrame(
        [(0, "P", *parties, day(offset), n) for *parties, offset, n in transfers],
        booking.BOOKING_SCHEMA,
    )
    snapshots_df = booking.booked_snapshots(register_df, entries_df)
    expected = {
        -101: {"early": 7},
        -100: {"early": 7, "a": 10, None: 3},
        -1: {"early": 7, "a": 9, "b": 1, None: 3},
        1: {"early": 7, "a": 7, "b": 3, None: 3},
        2: {"early": 7, "a": 3, "b": 3, "c": 4, None: 3},
        3: {"early": 7, "a": 13, "b": 3, "c": 4, "idle": 1},
        40: {"early": 7, "a": 16, "b": 0, "c": 4, "idle": 1},
    }
    expected_rows = [
        (day(offset), *entry)
        for offset, balances in expected.items()
        for entry in balances.items()
    ]
    assert_same_rows(
        snapshots_df.select("snapshot_date", "national_id", "shares"), expected_rows
    )
    plan_after_explode = (
        snapshots_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Generate")[0]
    )
    assert [
        operator
        for operator in ("Exchange", "Join", "Window")
        if operator in plan_after_explode
    ] == []


def test_daily_run_writes_enriched_snapshot_once(spark, make_data, warehouse_dir):
    source_dir = make_data(
        private_register=[make_private_holder("a", 10), make_private_holder("b", 10)],
        share_register=[holding(1, "code-a", 1, legal_id="a")],
        ledger_requests=[request(1, "transfer", "a", "b", 4)],
    )
    ledger_daily_run(spark, source_dir, warehouse_dir)
    all_versions_df = spark.read.parquet(
        f"{warehouse_dir}/private_register/rows", recursiveFileLookup=True
    )
    booked_df = all_versions_df.where(col("snapshot_date") == day(1)).select(
        "national_id", "shares", "exchange_code"
    )
    assert tuples(booked_df) == [("a", 6, "code-a"), ("b", 14, None)]


def test_sync_identity_writes_only_from_first_changed_snapshot(
    spark, make_data, warehouse_dir
):
    register_rows = [
        make_private_holder("b", 1, on=-200),
        make_private_holder("a", 2),
        make_private_holder("b", 3),
    ]
    register_rows += [
        make_private_holder("b", 4, "Q"),
        make_private_holder("a", 5, None),
    ]
    source_dir = make_data(
        private_register=register_rows,
        share_register=[holding(1, "code-a", 1, legal_id="a")],
    )
    for _ in range(2):
        synced_df = jobs.sync_identity(spark, source_dir, warehouse_dir).select(
            "shares", "exchange_code"
        )
        assert tuples(synced_df) == [
            (1, None),
            (2, "code-a"),
            (3, None),
            (4, None),
            (5, "code-a"),
        ]
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    assert len(warehouse.commits(PRIVATE_REGISTER)) == 1
    assert tuples(
        warehouse.read(PRIVATE_REGISTER, after_version=0).select("shares")
    ) == [(2,), (3,), (5,)]
