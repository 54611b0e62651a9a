from datetime import timedelta

from tallyhouse.funds import jobs, tables
from tallyhouse.office.jobs import business_calendar
from tallyhouse.sources.warehouse import Warehouse
from tests.rows import day, make_quote, make_trade
from tests.support import tuples

PLANS_SCHEMA = """symbol string, start date, target_pct int,
    share_before double, days_before int, share_after double, days_after int"""


def reference_target_prices(
    is_workday, price, target_pct, share_before, days_before, share_after, days_after
):
    workdays = [offset for offset, is_open in enumerate(is_workday) if is_open]
    weights = [float(is_open) for is_open in is_workday]
    for non_workday in set(range(365)) - set(workdays):
        for offset in [n for n in reversed(workdays) if n < non_workday][:days_before]:
            weights[offset] += share_before
        for offset in [n for n in workdays if n > non_workday][:days_after]:
            weights[offset] += share_after
    return [
        round(price * (1 + target_pct / 100) ** (sum(weights[: offset + 1]) / 365))
        for offset in range(365)
    ]


def test_schedules_follow_each_fund_plan_and_are_recomputed_when_holidays_change(
    spark, make_data, warehouse_dir
):
    data = make_data(
        fund_quotes=[
            make_quote(d, 10_000 * d, symbol) for symbol in "FGH" for d in (1, 2)
        ],
        trades=[make_trade(1, "a", "b")],
    )
    plans = [("F", day(0), 20, 0.1, 4, 0.2, 3), ("G", day(2), 31, 0.5, 0, 1.0, 1)]
    warehouse = Warehouse(spark, data, warehouse_dir)
    runs = (
        {
            "plans": spark.createDataFrame(plans * 2, PLANS_SCHEMA),
            "holidays": [(1403, 1, 15)],
        },
        {"holidays": [(1, 18)]},
        {},
    )
    for options, holiday in zip(runs, (day(3), day(6), day(6))):
        monthly_df = jobs.price_plan_run(spark, data, warehouse_dir, **options)
        assert tuples(monthly_df.groupBy("symbol", "target_pct").sum("plan_days")) == [
            ("F", 20, 365),
            ("G", 31, 365),
        ]
        schedules = tuples(warehouse.read(tables.PRICE_SCHEDULES))
        for (symbol, _, *plan_params), start_day in zip(plans, (1, 2)):
            _, dates, is_workday, targets, *_ = zip(
                *(row for row in schedules if row[0] == symbol)
            )
            assert list(dates) == [
                day(start_day) + timedelta(offset) for offset in range(365)
            ]
            assert [
                date for date in (day(3), day(6)) if not is_workday[dates.index(date)]
            ] == [holiday]
            assert list(targets) == reference_target_prices(
                is_workday, 10_000 * start_day, *plan_params
            )
    calendar = dict(
        tuples(
            business_calendar(spark, data, warehouse_dir).select(
                "calendar_date", "is_workday"
            )
        )
    )
    assert calendar[day(3)] and not calendar[day(6)]
