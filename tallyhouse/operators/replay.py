"""Stateful replay of requests whose outcomes depend on earlier requests.

The state of a book (a company or a rights issue) is a set of key-value entries called *cells*. Requests that share no
cell, directly or transitively, are independent, so each book is split into connected components (*lanes*) that are
replayed in parallel. Each lane is processed in bounded batches (*waves*). A wave loads each cell it accesses once and
passes the final values to the next wave.

The result is always equivalent to replaying the whole book sequentially.
"""

from collections.abc import Callable, Iterator
from copy import copy
from dataclasses import dataclass
from itertools import groupby, islice
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    desc,
    explode,
    lit,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import number_rows
from tallyhouse.sources.scratch import materialize

REQUEST_ORDER = ("requested_at", "request_id")
ACCEPTED = "accepted"
WAVE_LENGTH = 500_000
ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class ReplayRule:
    """Defines how one type of request is evaluated.

    ``touching(requests, state)`` adds the ``cells`` array: every state key a request may read or write, given the
    current state. ``decide(request, cells)`` returns the request's ``outcome`` columns as a dict and updates the
    ``cells`` dict in place. Cells that have never been set are absent. ``opens`` deserializes each state value for
    ``decide``, and ``closes`` serializes it for the next wave.
    """

    book: str
    outcome: str
    touching: Callable[[DataFrame, DataFrame], DataFrame]
    decide: Callable[[dict[str, Any], dict[str, Any]], dict[str, Any]]
    opens: Callable[[Any], Any] = copy
    closes: Callable[[Any], Any] = copy


def cell(kind: str, key: str) -> Column:
    """Return the state key ``<kind>:<key>``, or null if the ``key`` column is null."""
    return concat(lit(f"{kind}:"), col(key).cast("string"))


def with_cells(requests: DataFrame, *cells: Column | str) -> DataFrame:
    """Add the ``cells`` array of state keys that each request accesses. At least one must be non-null."""
    return requests.withColumn("cells", array_compact(array(*cells)))


def accepted(decisions: DataFrame) -> DataFrame:
    """Return the accepted requests."""
    return decisions.where(col("status") == ACCEPTED)


def refused(decisions: DataFrame) -> DataFrame:
    """Return the rejected requests; ``status`` gives the reason."""
    return decisions.where(col("status") != ACCEPTED)


def replay(
    requests: DataFrame,
    rule: ReplayRule,
    state: DataFrame,
    wave_length: int = WAVE_LENGTH,
) -> DataFrame:
    """Evaluate requests with a null ``status`` in request order, and return all requests with their outcomes.

    ``state`` holds the initial ``value`` for each book and ``cell``. No task processes more than ``wave_length``
    requests from one lane.
    """
    requests = materialize(requests)
    pending = requests.where(col("status").isNull()).drop("status")
    outcome_schema = StructType.fromDDL(rule.outcome)
    if pending.isEmpty():
        null_outcomes = {
            field.name: lit(None).cast(field.dataType)
            for field in outcome_schema
            if field.name != "status"
        }
        return requests.withColumns(null_outcomes)
    with_lanes = _assign_lanes(rule.touching(pending, state), rule.book).select(
        *pending.columns, "lane"
    )
    waves = _split_into_waves(with_lanes, wave_length)
    outcomes = None
    outcome_cols = outcome_schema.names
    for wave in waves:
        has_next_wave = wave is not waves[-1]
        results = materialize(
            _decide_wave(rule.touching(wave, state), rule, state, has_next_wave)
        )
        wave_outcomes = results.dropna(subset=["request_id"]).select(
            "request_id", struct(*outcome_cols).alias("outcome")
        )
        outcomes = wave_outcomes if outcomes is None else outcomes.union(wave_outcomes)
        if has_next_wave:
            state_updates = results.dropna(subset=["cell"]).select(*state.columns)
            state = materialize(
                state.join(state_updates, [rule.book, "cell"], "left_anti").unionByName(
                    state_updates
                )
            )
    outcome_exprs = {name: col("outcome")[name] for name in outcome_cols} | {
        "status": coalesce("status", "outcome.status")
    }
    return (
        requests.join(outcomes, "request_id", "left")
        .withColumns(outcome_exprs)
        .drop("outcome")
    )


def _assign_lanes(requests: DataFrame, book_col: str) -> DataFrame:
    """Assign lanes as connected components of hashed state keys. Collisions merge lanes without affecting outcomes."""
    with_nodes = requests.withColumn("node", xxhash64(book_col, col("cells")[0]))
    edges = with_nodes.select(
        "node",
        explode(transform("cells", lambda state_key: xxhash64(book_col, state_key))),
    )
    components = connected_components(edges.toDF("node", "neighbour"), stored=True)
    return lookup_join(with_nodes, components, "node").withColumn(
        "lane", coalesce("component", "node")
    )


def _split_into_waves(requests: DataFrame, wave_length: int) -> list[DataFrame]:
    """Split each lane into waves of at most ``wave_length`` requests. Only lanes over that limit are sorted."""
    long_lanes = requests.groupBy("lane").count().where(col("count") > wave_length)
    if not (longest_lane := long_lanes.orderBy(desc("count")).first()):
        return [requests]
    numbered = number_rows(
        lookup_join(requests, long_lanes, "lane", "left_semi"),
        ["lane"],
        REQUEST_ORDER,
        "position",
    )
    first_wave, *later_waves = (
        numbered.where(col("position").between(offset + 1, offset + wave_length)).drop(
            "position"
        )
        for offset in range(0, longest_lane["count"], wave_length)
    )
    return [
        lookup_join(requests, long_lanes, "lane", "left_anti").unionByName(first_wave),
        *later_waves,
    ]


def _decide_wave(
    requests: DataFrame, rule: ReplayRule, state: DataFrame, hands_on: bool
) -> DataFrame:
    """Return one outcome row per request and, if ``hands_on`` is set, one row per cell with its final value."""
    accessed_cells = requests.select(
        "lane", rule.book, explode("cells").alias("cell")
    ).distinct()
    wave_input = requests.drop("cells").unionByName(
        accessed_cells.join(state, [rule.book, "cell"]), allowMissingColumns=True
    )
    schema = StructType(
        [
            wave_input.schema["request_id"],
            *StructType.fromDDL(rule.outcome),
            *state.schema,
        ]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def replay_lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        input_rows = (row for batch in batches for row in batch.to_pylist())
        for (_, book), lane_rows in groupby(
            input_rows, lambda row: (row["lane"], row[rule.book])
        ):
            cells = {}
            for row in lane_rows:
                if row["cell"] is None:
                    yield rule.decide(row, cells) | {"request_id": row["request_id"]}
                else:
                    cells[row["cell"]] = rule.opens(row["value"])
            if hands_on:
                yield from (
                    {rule.book: book, "cell": state_key, "value": rule.closes(value)}
                    for state_key, value in cells.items()
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        output_rows = replay_lanes(batches)
        while chunk := list(islice(output_rows, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    # State rows have a null timestamp, so they sort before their lane's requests.
    sorted_input = wave_input.repartition("lane").sortWithinPartitions(
        "lane", rule.book, *REQUEST_ORDER
    )
    return sorted_input.drop("requested_at").mapInArrow(process_partition, schema)
