"""Intraday turnover per instrument for the dealing desk."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from tallyhouse.brokerage.fills import FILL_KEY, deduplicate_fills
from tallyhouse.functions import named
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Table, Warehouse, collect_distinct_days
from tallyhouse.streaming.turnover import add_fills_to_totals, turnover_aggregates

COUNTED_FILLS = Table("live_same_day_fills", dated_by="trade_date")
SAME_DAY_TURNOVER = Table(
    "live_same_day_turnover", key=("trade_date", "symbol"), dated_by="trade_date"
)


def add_same_day_turnover(warehouse: Warehouse, batch: DataFrame, label: str) -> None:
    """Update each instrument's turnover with the batch's fills that were loaded on their trade date.

    Every poll redelivers the whole day and its file can arrive arbitrarily late, so fills are deduplicated against the
    stored keys for their trade date. Fills that the feed itself delivered on a later day are left to the daily turnover
    stream. Totals are committed before keys; if the job fails between the two commits, the label prevents the replayed
    batch from being double-counted.
    """
    same_day_fills = batch.where(to_date("loaded_at") == to_date("ts"))
    days = collect_distinct_days(
        same_day_fills.select(to_date("ts").alias("day")), "day"
    )
    key_cols = list(SAME_DAY_TURNOVER.key)
    new_fills = deduplicate_fills(same_day_fills)
    if warehouse.exists(COUNTED_FILLS):
        new_fills = new_fills.join(
            warehouse.read(COUNTED_FILLS, days), FILL_KEY, "left_anti"
        )
    new_fills = materialize(new_fills)
    if warehouse.exists(SAME_DAY_TURNOVER):
        totals = add_fills_to_totals(
            warehouse.read(SAME_DAY_TURNOVER, days), new_fills, key_cols
        )
    else:
        totals = new_fills.groupBy(*key_cols).agg(*named(turnover_aggregates()))
    warehouse.replace(SAME_DAY_TURNOVER, totals, label=label)
    warehouse.append(COUNTED_FILLS, new_fills.select(*FILL_KEY), label)
