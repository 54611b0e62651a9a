"""Maintain current holdings from snapshots that may arrive out of order or split across batches.

The state store holds each account's latest snapshot, whose size is bounded by the number of instruments. A batch looks
up state only for its own accounts and writes only those that changed. The stored holdings are never read.
"""

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    explode,
    from_json,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyhouse.functions.clock import to_instant, to_local_time
from tallyhouse.sources.revisions import upsert
from tallyhouse.sources.warehouse import Table, Warehouse

LIVE_HOLDINGS = Table("live_holdings", key=("account",))

HOLDING_SCHEMA = "symbol string, volume bigint, market_value bigint"
# The UDFs only compare timestamps and union sets, so pass timestamps as microseconds and each holding as a JSON string.
SNAPSHOT_SCHEMA = "taken bigint, holdings array<string>"
Snapshot = tuple[int, set[str]]


def changed_holdings(positions: DataFrame) -> DataFrame:
    """Emit all current holdings of the accounts that change in each batch of a positions stream."""
    serialized_df = positions.dropna(subset=["account", "taken_at"]).select(
        "account",
        unix_micros(to_instant("taken_at")),
        to_json(struct("symbol", "volume", "market_value")),
    )
    output_schema = f"account string, {SNAPSHOT_SCHEMA}"
    partial_snapshots = serialized_df.toDF("account", "taken", "holding").mapInArrow(
        _preaggregate_snapshots, output_schema
    )
    changed_snapshots = partial_snapshots.groupBy("account").applyInPandasWithState(
        _update_account_state,
        output_schema,
        SNAPSHOT_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    taken_at = to_local_time(timestamp_micros("taken")).alias("taken_at")
    exploded_df = changed_snapshots.select(
        "account", taken_at, explode("holdings").alias("holding")
    )
    return exploded_df.withColumn(
        "holding", from_json("holding", HOLDING_SCHEMA)
    ).select("account", "taken_at", "holding.*")


def upsert_holdings(warehouse: Warehouse, changed: DataFrame, label: str) -> None:
    """Upsert a ``changed_holdings`` batch. An already committed batch must still run to update the state store."""
    if warehouse.has_commit(LIVE_HOLDINGS, label):
        changed.write.format("noop").mode("overwrite").save()
    else:
        upsert(warehouse, LIVE_HOLDINGS, changed, label)


def _merge_snapshot(
    held: Snapshot | None, taken: int, holdings: Iterable[str]
) -> Snapshot:
    """Merge a partial snapshot into ``held``: replace if newer, union if the timestamps match, ignore if older."""
    if held is None or taken > held[0]:
        return taken, set(holdings)
    if taken == held[0]:
        held[1].update(holdings)
    return held


def _preaggregate_snapshots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each Arrow batch to one row per account to avoid shuffling a hot key's stale and duplicate rows."""
    for batch in batches:
        latest_by_account = {}
        for account, taken, holding in zip(*batch.to_pydict().values()):
            latest_by_account[account] = _merge_snapshot(
                latest_by_account.get(account), taken, [holding]
            )
        yield pa.RecordBatch.from_pylist(
            [
                {"account": account, "taken": taken, "holdings": list(holdings)}
                for account, (taken, holdings) in latest_by_account.items()
            ]
        )


def _update_account_state(
    key: tuple[str], pieces: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous_state = state.getOption
    snapshot = _merge_snapshot(None, *previous_state) if previous_state else None
    for pdf in pieces:
        for taken, holdings in zip(pdf["taken"], pdf["holdings"]):
            snapshot = _merge_snapshot(snapshot, taken, holdings)
    new_state = snapshot[0], sorted(snapshot[1])
    if new_state != previous_state:
        state.update(new_state)
        yield pd.DataFrame(
            [(*key, *new_state)], columns=["account", "taken", "holdings"]
        )
