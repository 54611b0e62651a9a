"""Incremental registry pipeline: publish each upload's days and restate later days after a correction."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    col,
    explode,
    lag,
    row_number,
    when,
)

from tallyhouse.defaults import RUN_DATE
from tallyhouse.operators.joins import flag_matches, lookup_join
from tallyhouse.operators.snapshots import filter_newer_than
from tallyhouse.plans.stages import Run
from tallyhouse.registry.facts import SESSION_KEY
from tallyhouse.registry.loading import quarantine_rejected_uploads
from tallyhouse.registry.tables import (
    INBOX_FILES,
    PUBLICATIONS,
    PUBLISHED_FILES,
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
from tallyhouse.research import continuation
from tallyhouse.research.tables import SESSION_CALENDARS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.landed import filter_files_with_owner, get_unprocessed_files
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.tables import LANDED_FILES, SHARE_REGISTER, TRADES
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.landing import land_new_files

UPLOADS_PER_BATCH = 16
PUBLICATION_SCHEMA = """symbol string, received_at timestamp_ntz, trade_date date, uploaded boolean,
    newcomers_before bigint, newcomers bigint, leavers bigint, mean50_ratio double, forecast double"""


def registry_day_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    inbox: str | None = None,
    run_date: date = RUN_DATE,
    uploads_at_once: int = UPLOADS_PER_BATCH,
) -> DataFrame:
    """Load new uploads, incrementally update holder flow, features and forecasts, and return the publication log.

    Archives are read from the landing folder ``inbox`` if given, otherwise from the landed files table. Each upload
    publishes every session from its earliest day onward, with the values after the upload and the newcomer count before
    it. Up to ``uploads_at_once`` uploads per symbol are batched into one query plan, which does not affect the results.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    run = Run(warehouse, "registry_day_run", run_date)
    landed = warehouse.read(LANDED_FILES)
    if inbox:
        run.stages(landing=partial(land_new_files, warehouse, inbox, INBOX_FILES))
        landed = warehouse.read_or_empty(INBOX_FILES, like=landed)
    if not warehouse.exists(SESSION_CALENDARS):
        run.stages(history=partial(continuation.rebuild, warehouse))
    run.stages(uploads=partial(work_new_uploads, warehouse, landed, uploads_at_once))
    return warehouse.read_or_empty(
        PUBLICATIONS, like=warehouse.no_rows(PUBLICATION_SCHEMA)
    )


def work_new_uploads(
    warehouse: Warehouse, landed: DataFrame, at_once: int = UPLOADS_PER_BATCH
) -> None:
    """Validate uploads that contain a new file, and publish the accepted ones in order of receipt."""
    archives = filter_files_with_owner(
        landed, TRADE_FILE_LAYOUT.kind, REGISTER_FILE_LAYOUT.kind
    )
    files = get_unprocessed_files(
        warehouse, PUBLISHED_FILES, archives, unit=["ref_key", "received_at"]
    )
    if files.isEmpty():
        return
    uploads = read_uploads(files)
    quarantine_rejected_uploads(warehouse, uploads)
    arrival_rank = row_number().over(
        Window.partitionBy("symbol").orderBy("received_at")
    )
    accepted = uploads.verdicts.where(col("verdict") == ACCEPTED).withColumn(
        "turn", arrival_rank
    )
    for offset in range(0, accepted.agg(F.max("turn")).first()[0] or 0, at_once):
        batch = accepted.withColumn("step", col("turn") - offset).where(
            col("step").between(1, at_once)
        )
        with scratch_scope():
            _publish_uploads(
                warehouse, uploads, batch.select(*UPLOAD_KEY, "step", "days")
            )
    warehouse.append(PUBLISHED_FILES, files.select("file_id"))


def _publish_uploads(warehouse: Warehouse, uploads: Uploads, batch: DataFrame) -> None:
    """Publish a batch of uploads. The log is committed before any table changes, and a retry keeps existing entries."""
    incoming = batch.select(*UPLOAD_KEY, "step", explode("days").alias("business_date"))
    existing = warehouse.read_or_empty(UPLOADED_DAYS, like=incoming)
    # A late-arriving upload must not overwrite a newer one.
    non_stale = filter_newer_than(
        incoming, existing, UPLOADED_DAYS.key, "received_at", or_equal=True
    )
    incoming = materialize(
        flag_matches(incoming, non_stale, [*UPLOAD_KEY, "business_date"], "applies")
    )
    days_to_apply = incoming.where("applies")
    versions = batch.select(*UPLOAD_KEY, col("step").alias("version"))

    version = when(col("applies"), col("step")).otherwise(continuation.STORED_VERSION)
    changes = incoming.select("symbol", "business_date", "step", version).toDF(
        *SESSION_KEY, "step", "version"
    )
    versioned_lines = (
        lookup_join(lines, versions, UPLOAD_KEY, "inner")
        for lines in uploads.lines(days_to_apply)
    )
    restated = continuation.restate(warehouse, changes, *versioned_lines)
    warehouse.append_missing(
        PUBLICATIONS, _build_publication_log(restated.sessions, batch)
    )

    latest_uploads = days_to_apply.groupBy(*UPLOADED_DAYS.key).agg(
        F.max("received_at").alias("received_at")
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(TRADES, uploads.trades(latest_uploads)),
        lambda: warehouse.replace(SHARE_REGISTER, uploads.register(latest_uploads)),
        lambda: continuation.publish(warehouse, restated),
    )
    warehouse.replace(UPLOADED_DAYS, latest_uploads)


def _build_publication_log(sessions: DataFrame, batch: DataFrame) -> DataFrame:
    previous_newcomers = lag("newcomers").over(
        Window.partitionBy(*SESSION_KEY).orderBy("step")
    )
    published = sessions.withColumn("newcomers_before", previous_newcomers).join(
        batch, ["symbol", "step"]
    )
    return published.where(col("trade_date") >= array_min("days")).select(
        *UPLOAD_KEY,
        "trade_date",
        array_contains("days", col("trade_date")).alias("uploaded"),
        "newcomers_before",
        "newcomers",
        "flow.leavers",
        "mean50_ratio",
        "forecast",
    )
