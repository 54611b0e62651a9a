import math
import random
from itertools import accumulate
from operator import mul

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    expr,
    floor,
    last,
    row_number,
    sort_array,
    when,
)

from tallyhouse.operators import replay
from tallyhouse.operators.balances import settle_transfers
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import contains_join, lookup_join
from tallyhouse.operators.ordered import (
    average_rank,
    fill_gaps,
    number_rows,
    running_product,
    running_totals,
)
from tallyhouse.operators.range_tree import RangeTree
from tallyhouse.operators.snapshots import first_per_key, latest_snapshot
from tests.support import assert_same_rows, settings, tuples

SMALL_PARTITIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame with two thirds of its rows on one key and many duplicate values."""
    key = when(col("id") % 3 > 0, 0).otherwise(col("id") % 100)
    return spark.range(60_000, numPartitions=8).select(
        key.alias("key"), "id", (F.hash("id") % 20).alias("value")
    )


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_splits_skewed_partition(spark, skewed):
    with settings(spark, SMALL_PARTITIONS_CONF):
        assert "skew=true" in get_executed_plan(
            lookup_join(skewed, skewed.groupBy("key").count(), "key")
        )


def test_lookup_join_splits_skewed_partition_before_group_by(spark, skewed):
    with settings(spark, SMALL_PARTITIONS_CONF):
        grouped_df = (
            lookup_join(skewed, skewed.groupBy("key").count(), "key")
            .groupBy("key", "id")
            .sum("count")
        )
        assert "skew=true" in get_executed_plan(grouped_df)


def test_latest_snapshot_splits_skewed_partition(spark, skewed):
    with settings(spark, SMALL_PARTITIONS_CONF):
        assert "skew=true" in get_executed_plan(
            latest_snapshot(skewed.withColumn("day", col("key") * 2), ["key"], "day")
        )


def test_first_per_key_limits_rows_before_shuffle(skewed):
    plan = get_executed_plan(first_per_key(skewed, ["key"], [desc("value"), "id"]))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_running_totals_match_window_sum(skewed):
    totals_df = running_totals(
        skewed, ["key"], floor(col("id") / 1000), ["id"], {"total": col("value")}
    )
    assert tuples(totals_df) == tuples(
        skewed.select("*", F.sum("value").over(Window.partitionBy("key").orderBy("id")))
    )


@pytest.mark.parametrize("block_rows", [7, None])
def test_running_product_preserves_sign_and_propagates_zero(spark, block_rows):
    rng = random.Random(0)
    series = {
        key: rng.choices([None, -1.5, -1.0, 0.5, 1.01, 2.0], k=200) for key in "ab"
    }
    series["b"][120] = 0.0
    rows = [
        (key, *entry) for key, factors in series.items() for entry in enumerate(factors)
    ]
    products = [
        value
        for xs in series.values()
        for value in accumulate((1 if x is None else x for x in xs), mul)
    ]
    df = spark.createDataFrame(rows, "key string, id int, x double")
    block = block_rows and expr(f"id div {block_rows}")
    with settings(spark, SMALL_PARTITIONS_CONF):
        actual_df = running_product(df, ["key"], block, ["id"], "x", "product")
    assert_same_rows(
        actual_df, [(*row, product) for row, product in zip(rows, products)]
    )


def test_running_product_recovers_from_double_overflow(spark):
    df = spark.createDataFrame(
        enumerate([1e200, -1e200, 1e-300, 0.0]), "id int, x double"
    )
    actual = [
        row[-1]
        for row in tuples(running_product(df, [], col("id"), ["id"], "x", "product"))
    ]
    assert actual == pytest.approx([1e200, -math.inf, -1e100, 0])


@pytest.mark.parametrize("block_rows", [500, None])
def test_forward_and_backward_fill_match_window_across_empty_blocks(
    spark, skewed, block_rows
):
    sparse_df = skewed.withColumn("value", when(F.hash("id") % 4000 == 0, col("id")))
    block = block_rows and expr(f"id div {block_rows}")
    with settings(spark, SMALL_PARTITIONS_CONF):
        filled_df = fill_gaps(
            sparse_df,
            ["key"],
            block,
            ["id"],
            forward={"value": "value"},
            backward={"next": "value"},
        )
    fill_cols = (
        last("value", True).over(Window.partitionBy("key").orderBy(sort("id")))
        for sort in (asc, desc)
    )
    assert tuples(filled_df) == tuples(sparse_df.select("key", "id", *fill_cols))


@pytest.mark.parametrize("size", [1, 2, 13, 64])
def test_range_tree_matches_plain_list(size):
    rng = random.Random(size)
    values = [rng.randrange(2**62) for _ in range(size)]
    tree = RangeTree(values)
    for _ in range(300):
        (start, stop), (low, high) = (
            sorted(rng.choices(range(size + 1), k=2)) for _ in range(2)
        )
        amount = rng.randint(-(2**61), 2**61)
        tree.add(start, stop, amount)
        values[start:stop] = [value + amount for value in values[start:stop]]
        assert tree.minimum(low, high) == min(values[low:high], default=math.inf)
    assert tree.values() == values


def test_range_tree_update_refreshes_logarithmic_number_of_nodes(monkeypatch):
    tree = RangeTree(range(50_000))
    refreshed_nodes = []
    monkeypatch.setattr(tree, "_refresh", refreshed_nodes.append)
    tree.add(1, 49_999, 1)
    assert len(refreshed_nodes) <= 2 * 16


def test_number_rows_matches_window_row_number(spark, skewed):
    order_by = [desc("value"), "id"]
    with settings(spark, SMALL_PARTITIONS_CONF):
        numbered_df = number_rows(skewed, ["key"], order_by, "number")
    assert len(numbered_df.inputFiles()) > 4
    assert tuples(numbered_df) == tuples(
        skewed.select(
            "*", row_number().over(Window.partitionBy("key").orderBy(*order_by))
        )
    )


def test_average_rank_assigns_mean_rank_to_ties(spark):
    df = spark.createDataFrame(
        [("k", value) for value in (30.0, 20.0, 20.0, 19.9, -1.0)],
        "key string, value double",
    )
    ranked_df = average_rank(df, ["key"], "value", "rank", descending=True)
    assert [row[-1] for row in tuples(ranked_df)] == [5, 4, 2.5, 2.5, 1]


def test_contains_join_returns_exactly_the_substring_matches(spark):
    rng = random.Random(0)
    words = sorted(
        {"".join(rng.choices("aب%", k=rng.randrange(8))) for _ in range(150)}
    )
    texts_df, substrings_df = (
        spark.createDataFrame([(w,) for w in [*words, None]], f"{name} string")
        for name in ("text", "part")
    )
    expected = [
        (text, substring) for text in words for substring in words if substring in text
    ]
    assert tuples(contains_join(texts_df, "text", substrings_df, "part")) == expected


@pytest.mark.parametrize(
    ("kind", "batch_edges"), [("bigint", 1), ("string", 50), ("bigint", 10_000)]
)
def test_connected_components_of_cycle_path_and_star_graphs(spark, kind, batch_edges):
    groups = [list(range(0, 30)), list(range(100, 103)), [200, 201]]
    edges = [pair for group in groups for pair in zip(group, group[1:])] + [
        (29, 0),
        (201, 200),
        (7, 7),
        (999, 999),
    ]
    groups.append(list(range(300, 900)))
    edges += [(300, leaf) for leaf in groups[-1]] + [(None, 5)]
    edges_df = spark.createDataFrame(edges, f"node {kind}, neighbour {kind}")
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_edges)}
    ):
        labels_df = connected_components(edges_df)
    members_df = labels_df.groupBy("component").agg(
        sort_array(collect_list(col("node").cast("bigint")))
    )
    assert sorted(row[1] for row in members_df.collect()) == groups


def test_connected_components_converge_in_few_passes_on_multi_batch_path(
    spark, written_plans
):
    labels_df = connected_components(
        spark.range(100_000).selectExpr("id AS node", "id + 1 AS neighbour")
    )
    assert tuples(labels_df.groupBy("component").count().select("count")) == [
        (100_001,)
    ]
    assert sum("MapInArrow" in plan for plan in written_plans) <= 8


def test_stored_edges_give_same_components_without_being_rewritten(
    spark, written_plans
):
    edges = [(1, 2), (2, 1), (2, 3), (4, 4), (5, None), (6, 7), (6, 7)]
    labels_df = connected_components(
        spark.createDataFrame(edges, "node int, neighbour int").coalesce(1), stored=True
    )
    assert "MapInArrow" in written_plans[0] and len(written_plans) == 2
    members_df = (
        labels_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .drop("component")
    )
    assert tuples(members_df) == [([1, 2, 3],), ([6, 7],)]


def test_underfunded_senders_with_same_recipient_are_replayed_independently(
    spark, monkeypatch
):
    lane_counts = []
    original_decide_wave = replay._decide_wave

    def spy_decide_wave(requests_df, *args, **kwargs):
        lane_counts.append(requests_df.select("lane").distinct().count())
        return original_decide_wave(requests_df, *args, **kwargs)

    monkeypatch.setattr(replay, "_decide_wave", spy_decide_wave)
    transfers = [
        ("hub", "a", 99),
        *((sender, "hub", quantity) for sender in "abc" for quantity in (99, 6, 6, 4)),
    ]
    transfers_df = spark.createDataFrame(
        [(request_id, *transfer) for request_id, transfer in enumerate(transfers)],
        "request_id bigint, giver string, taker string, quantity bigint",
    ).selectExpr(
        "*",
        "1 AS book",
        "0 AS requested_at",
        "quantity AS cover",
        "10L AS opening",
        "string(NULL) AS status",
    )
    statuses = [
        status
        for _, status in tuples(
            settle_transfers(transfers_df, "book").select("request_id", "status")
        )
    ]
    assert statuses == ["insufficient", *["insufficient", "accepted"] * 6]
    assert lane_counts == [3]
