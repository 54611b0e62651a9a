"""Load uploads into the trades and register tables, and maintain the dormant holder history."""

from pyspark.sql.functions import col

from tallyhouse.operators.snapshots import filter_newer_than
from tallyhouse.registry.holders import get_latest_report_dates
from tallyhouse.registry.tables import (
    DORMANT_HISTORY,
    DORMANT_HOLDERS,
    PROCESSED_UPLOAD_FILES,
    REJECTED_UPLOADS,
    UPLOADED_DAYS,
)
from tallyhouse.registry.uploads import (
    ACCEPTED,
    REGISTER_FILE_LAYOUT,
    TRADE_FILE_LAYOUT,
    UPLOAD_KEY,
    Uploads,
    read_uploads,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.landed import filter_files_with_owner, get_unprocessed_files
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import LANDED_FILES, SHARE_REGISTER, TRADES
from tallyhouse.sources.warehouse import Table, Warehouse


def quarantine_rejected_uploads(warehouse: Warehouse, uploads: Uploads) -> None:
    """Quarantine rejected uploads with their validation status, and release any that have since been completed."""
    rejected = uploads.verdicts.where(col("verdict") != ACCEPTED).drop("days")
    warehouse.replace(
        REJECTED_UPLOADS, rejected, scope=uploads.verdicts.select(*UPLOAD_KEY)
    )


def load_uploads(warehouse: Warehouse) -> None:
    """Overwrite the symbol-days in accepted uploads, skipping those already loaded from the same or a later upload.

    Only uploads with an unprocessed file are unzipped. A day is marked as loaded only after both tables are written,
    and files are marked as processed last, so an interrupted load can be completed by rerunning it.
    """
    landed_files = filter_files_with_owner(
        warehouse.read(LANDED_FILES), TRADE_FILE_LAYOUT.kind, REGISTER_FILE_LAYOUT.kind
    )
    files = get_unprocessed_files(
        warehouse, PROCESSED_UPLOAD_FILES, landed_files, unit=["ref_key", "received_at"]
    )
    if warehouse.exists(PROCESSED_UPLOAD_FILES) and files.isEmpty():
        return
    uploads = read_uploads(files)
    incoming_days = uploads.days()
    loaded_days = warehouse.read_or_empty(UPLOADED_DAYS, like=incoming_days)
    days_to_load = materialize(
        filter_newer_than(incoming_days, loaded_days, UPLOADED_DAYS.key, "received_at")
    )
    run_concurrently(
        warehouse.spark,
        lambda: quarantine_rejected_uploads(warehouse, uploads),
        lambda: warehouse.replace(TRADES, uploads.trades(days_to_load)),
        lambda: warehouse.replace(SHARE_REGISTER, uploads.register(days_to_load)),
    )
    warehouse.replace(UPLOADED_DAYS, days_to_load)
    warehouse.append(PROCESSED_UPLOAD_FILES, files.select("file_id"))


def keep_dormant_history(warehouse: Warehouse, dates: Table) -> None:
    """Idempotently write the current dormant holders to history under each symbol's latest report date in ``dates``."""
    commit_label = f"dormant-{warehouse.commits(DORMANT_HOLDERS)[-1].version}"
    latest_dates = get_latest_report_dates(warehouse.read(dates))
    warehouse.replace(
        DORMANT_HISTORY, warehouse.read(DORMANT_HOLDERS), latest_dates, commit_label
    )
