import re

from tallyhouse.operators import partitions
from tallyhouse.registry.reconciliation import unexplained_changes
from tallyhouse.sources.tables import SHARE_REGISTER, TRADES
from tallyhouse.sources.warehouse import Warehouse
from tests.rows import day, holding, make_trade
from tests.support import tuples


def test_shuffle_partition_count_scales_with_register_size(
    spark, make_data, monkeypatch
):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 2, raising=False)
    n_holders = 2 * spark.sparkContext.defaultParallelism
    register = [holding(d, f"h{i}", 5) for d in (1, 2) for i in range(n_holders)]
    warehouse = Warehouse(
        spark, make_data(share_register=register, trades=[make_trade(2, "h0", "h1", 3)])
    )
    unexplained_df = unexplained_changes(
        warehouse.read(TRADES), warehouse.read(SHARE_REGISTER)
    )
    plan = unexplained_df._jdf.queryExecution().executedPlan().toString()
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(symbol#\d+, report_date#\d+, holder#\d+, (\d+)\)",
        plan,
    )
    assert sorted(map(int, partition_counts)) == [n_holders, 2 * n_holders + 1]
    assert tuples(unexplained_df.select("report_date", "holder", "unexplained")) == [
        (day(2), "h0", -3),
        (day(2), "h1", 3),
    ]
