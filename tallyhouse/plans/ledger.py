"""Daily ledger pipeline for unlisted companies: apply clerks' requests to the share register."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, replace, struct

from tallyhouse.defaults import RUN_DATE
from tallyhouse.functions.exact import null_to_zero
from tallyhouse.ledger import holder_list, holders, issues, shares, tables
from tallyhouse.ledger.holders import HOLDER_KEY
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.stages import Run
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import PRIVATE_REGISTER
from tallyhouse.sources.warehouse import Warehouse


def ledger_daily_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = RUN_DATE
) -> DataFrame:
    """Apply all requests to the register and return each current holder's shares, broken down by source.

    Rights are allocated first because they are based on holdings before the day's edits and transfers. Personal
    details are also synced before booking, so the many snapshots that contain them are written only once.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    run = Run(warehouse, "ledger_daily_run", run_date)
    exchange_records, _ = run_concurrently(
        spark,
        lambda: shares.read_exchange_records(warehouse),
        lambda: run.stages(rights=partial(issues.open_book, warehouse)),
    )
    sync_identity = partial(shares.sync_identity, warehouse, exchange_records)
    run.stages(holder_edits=partial(shares.edit_holders, warehouse))
    run.stages(
        transfers=partial(shares.decide_transfers, warehouse),
        opening_identity=sync_identity,
    )
    run.stages(changes=partial(shares.decide_changes, warehouse))
    run.stages(booking=partial(shares.book_transfers, warehouse))
    run.stages(closings=partial(issues.close_issues, warehouse, run_date))
    opening_balances = materialize(shares.read_opening_balances(warehouse))
    run.stages(
        identity=sync_identity,
        statements=partial(shares.publish_transfers, warehouse, opening_balances),
        transfer_log=partial(shares.publish_changes, warehouse, opening_balances),
    )
    return _build_summary(
        warehouse,
        opening_balances.withColumnRenamed("shares", "opening_shares"),
        exchange_records,
    )


def _build_summary(
    warehouse: Warehouse, opening_balances: DataFrame, exchange_records: DataFrame
) -> DataFrame:
    current_holders = holder_list.build_opening_list(warehouse.read(PRIVATE_REGISTER))
    issued_by_holder = shares.issued_shares(warehouse).groupBy(
        "symbol", col("counterparty").alias("national_id")
    )
    # The run has tried to close each company's latest active issue, so one that is still open has unmatched holders.
    latest_state = max_by(
        replace("state", lit("open"), lit("unmatched")), struct("issued_at", "issue_id")
    )
    active_issues = warehouse.read(tables.ISSUES).where(col("state") != "withdrawn")
    holder_balances = (
        holders.sync_identity(current_holders, exchange_records)
        .join(opening_balances, HOLDER_KEY)
        .join(
            issued_by_holder.agg(F.sum("quantity").alias("exercised")),
            HOLDER_KEY,
            "left",
        )
    )
    return lookup_join(
        holder_balances,
        active_issues.groupBy("symbol").agg(latest_state.alias("issue_status")),
        "symbol",
    ).select(
        *HOLDER_KEY,
        "full_name",
        "opening_shares",
        (col("shares") - col("opening_shares") - null_to_zero("exercised")).alias(
            "transferred"
        ),
        null_to_zero("exercised").alias("exercised"),
        "shares",
        coalesce("issue_status", lit("none")).alias("issue_status"),
        "matched",
    )
