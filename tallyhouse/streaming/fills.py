"""Streaming deduplication of fills, regardless of how often or how late the feed delivers them.

The state store holds the fill keys of the *open* days, which cover the feed's reload window, and a watermark evicts
each day as it closes. A normal batch therefore reads no stored data. Only a late-arriving file contains fills for a
closed day, and those are deduplicated against that day's stored partition.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, timestamp_add, to_date, when

from tallyhouse.brokerage.fills import (
    FILL_KEY,
    RELOAD_DAYS,
    classify_fills,
    has_amounts,
    keyed_deliveries,
)
from tallyhouse.functions import instruments
from tallyhouse.functions.clock import to_instant
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import FILLS
from tallyhouse.sources.warehouse import Table, Warehouse, collect_distinct_days

LIVE_FILLS = Table("live_fills", dated_by="trade_date", daily_folders=True)
SKIPPED_DELIVERIES = Table(
    "live_fills_skipped",
    key=("account", "ts", "trade_no", "symbol", "side", "loaded_at"),
)

OPEN_DAYS = RELOAD_DAYS + 1


def is_ahead_of_watermark(max_trade_date: date | None) -> Column:
    """Check whether trade_date is guaranteed to be ahead of the watermark, given its maximum in earlier batches."""
    return (
        col("trade_date") > max_trade_date - timedelta(OPEN_DAYS)
        if max_trade_date
        else lit(True)
    )


def with_first_sightings(deliveries: DataFrame) -> DataFrame:
    """Return all deliveries plus a marker row, flagged ``is_sighting``, for each fill key not yet in the state store.

    The deliveries themselves bypass ``dropDuplicates``, which would drop rows behind the watermark and keep an
    arbitrary duplicate of the rest rather than the first one loaded.
    """
    keys = keyed_deliveries(deliveries.where(_rejection_reason().isNull())).select(
        *FILL_KEY
    )
    watermarked_keys = keys.withColumn(
        "day_start", to_instant("trade_date")
    ).withWatermark("day_start", f"{OPEN_DAYS} days")
    new_keys = watermarked_keys.dropDuplicates().select(
        *FILL_KEY, lit(True).alias("is_sighting")
    )
    return deliveries.withColumn("is_sighting", lit(False)).unionByName(
        new_keys, allowMissingColumns=True
    )


def append_new_fills(
    warehouse: Warehouse,
    table: Table,
    skipped: Table | None,
    titles: DataFrame,
    batch: DataFrame,
    label: str,
) -> None:
    """Append the new fills in a ``with_first_sightings`` batch and quarantine invalid rows in ``skipped``, if given."""
    batch = materialize(batch)
    if warehouse.exists(table) and batch.isEmpty():
        return
    deliveries = batch.where(~col("is_sighting")).select(
        *FILLS.columns().names, _rejection_reason().alias("problem")
    )
    valid_df = deliveries.where(isnull("problem")).withColumn(
        "trade_date", to_date("ts")
    )

    # The table is partitioned by day, and partition values are days since the Unix epoch.
    partitions = [part.folder for part in warehouse.contents(table).parts]
    is_open_day = is_ahead_of_watermark(
        date(1970, 1, 1) + timedelta(max(partitions)) if partitions else None
    )
    new_fills = (
        valid_df.where(is_open_day)
        .transform(keyed_deliveries)
        .join(batch.where("is_sighting"), FILL_KEY, "left_semi")
    )
    if closed_days := collect_distinct_days(valid_df.where(~is_open_day), "trade_date"):
        late_fills = keyed_deliveries(valid_df.where(~is_open_day))
        new_fills = new_fills.unionByName(
            late_fills.join(warehouse.read(table, closed_days), FILL_KEY, "left_anti")
        )

    enriched_df = (
        classify_fills(new_fills, titles, "ts")
        .drop("deliveries")
        .withColumn("is_fund", instruments.is_fund("title"))
    )
    writes = [lambda: warehouse.append(table, enriched_df, label)]
    if skipped:
        writes.append(
            lambda: warehouse.replace(
                skipped, deliveries.dropna(subset=["problem"]), label=label
            )
        )
    run_concurrently(warehouse.spark, *writes)


def _rejection_reason() -> Column:
    is_too_late = col("loaded_at") > timestamp_add("DAY", lit(RELOAD_DAYS), "ts")
    return when(~has_amounts(), "no_amounts").when(is_too_late, "too_late")
