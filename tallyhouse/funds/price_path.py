"""Daily target prices required for a fixed-income fund to deliver a target yield."""

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    rint,
    sequence,
    size,
    when,
)

from tallyhouse.defaults import HOLIDAYS
from tallyhouse.functions import jalali, named, rates
from tallyhouse.funds.quotes import distinct_quotes
from tallyhouse.operators.partitions import spread
from tallyhouse.operators.snapshots import first_per_key


@dataclass(frozen=True)
class PricePlan:
    """A target yield and the rules for redistributing accrual from days when the market is closed.

    Each closed day allocates ``share_before`` of its accrual to each of the preceding ``days_before`` workdays, and
    ``share_after`` to each of the following ``days_after`` workdays.
    """

    start: date = date(2023, 10, 23)
    target_pct: float = 25.0
    share_before: float = 0.3
    days_before: int = 2
    share_after: float = 0.4
    days_after: int = 1

    def for_all(self, quotes: DataFrame) -> DataFrame:
        """Return one row with this plan's settings for each symbol in ``quotes``."""
        return (
            quotes.select("symbol")
            .distinct()
            .withColumns({name: lit(value) for name, value in asdict(self).items()})
        )


PLAN_COLUMNS = {
    "start": "date",
    "target_pct": "double",
    "share_before": "double",
    "days_before": "int",
    "share_after": "double",
    "days_after": "int",
}


def normalize_plans(plans: DataFrame) -> DataFrame:
    """Fill null settings with defaults and deduplicate by symbol, keeping the plan with the latest start date."""
    defaults = asdict(PricePlan())
    settings = {
        name: coalesce(name, lit(defaults[name])).cast(data_type)
        for name, data_type in PLAN_COLUMNS.items()
    }
    filled_plans = plans.dropna(subset=["symbol"]).select("symbol", *named(settings))
    return first_per_key(
        filled_plans, ["symbol"], [desc(name) for name in PLAN_COLUMNS]
    )


def build_target_price_path(
    quotes: DataFrame, plans: DataFrame, holidays: jalali.Holidays = HOLIDAYS
) -> DataFrame:
    """Return one year of target and actual prices from each fund's first quote on or after its plan's start date.

    ``plans`` has one row per symbol, with the settings of a ``PricePlan``.
    """
    prices = distinct_quotes(quotes.where(col("final_price") > 0), "final_price")
    prices = prices.withColumnRenamed("quote_date", "plan_date")
    plan_starts = (
        prices.join(plans, "symbol")
        .where(col("plan_date") >= col("start"))
        .groupBy("symbol", *PLAN_COLUMNS)
        .agg(
            F.min("plan_date").alias("first_day"),
            F.max("plan_date").alias("last_quoted"),
            min_by("final_price", "plan_date").alias("first_price"),
        )
    )
    plan_days = (
        spread(plan_starts, "symbol")
        .withColumn(
            "plan_date",
            explode(
                sequence("first_day", date_add("first_day", rates.DAYS_PER_YEAR - 1))
            ),
        )
        .withColumn("is_workday", jalali.is_workday("plan_date", holidays))
        .join(prices, ["symbol", "plan_date"], "left")
    )

    running_window = Window.partitionBy("symbol").orderBy("plan_date")
    day_offset = datediff("plan_date", "first_day")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    workday_offsets = collect_list(when(col("is_workday"), day_offset)).over(
        full_window
    )
    numbered_days = plan_days.withColumns(
        {
            "workday_no": count_if("is_workday").over(running_window),
            "workdays": concat(
                array(lit(-1)), workday_offsets, array(lit(rates.DAYS_PER_YEAR))
            ),
        }
    )
    workday_no = col("workday_no")
    upcoming_closed_days = _closed_days_before(
        workday_no + greatest("days_before", lit(0))
    ) - _closed_days_before(workday_no)
    preceding_closed_days = _closed_days_before(workday_no) - _closed_days_before(
        workday_no - greatest("days_after", lit(0))
    )
    accrual_days = (
        1.0
        + upcoming_closed_days * col("share_before")
        + preceding_closed_days * col("share_after")
    )
    accruals = numbered_days.withColumn(
        "earned", when(col("is_workday"), accrual_days).otherwise(0.0)
    )
    target_price = rates.future_value(
        "first_price", "target_pct", F.round(F.sum("earned").over(running_window), 9)
    )
    actual_price = when(
        col("plan_date") <= col("last_quoted"),
        last("final_price", ignorenulls=True).over(running_window),
    )
    return accruals.select(
        "symbol",
        "plan_date",
        "is_workday",
        rint(target_price).cast("bigint").alias("target_price"),
        actual_price.alias("actual_price"),
    ).withColumn("price_gap", col("target_price") - col("actual_price"))


def aggregate_monthly_targets(schedules: DataFrame, plans: DataFrame) -> DataFrame:
    """Aggregate each plan by Jalali month: day and workday counts, and the last plan day's target price and gap."""
    month = (jalali.year("plan_date") * 100 + jalali.month("plan_date")).alias(
        "jalali_month"
    )
    return (
        schedules.join(plans.select("symbol", "target_pct"), "symbol")
        .groupBy("symbol", month, "target_pct")
        .agg(
            count("*").cast("int").alias("plan_days"),
            count_if("is_workday").cast("int").alias("workdays"),
            *[
                max_by(name, "plan_date").alias(name)
                for name in ("target_price", "price_gap")
            ],
        )
    )


def _closed_days_before(workday_no: Column) -> Column:
    """Count the plan's closed days before the given workday.

    The ``workdays`` column holds the workday offsets, padded with sentinels for the days just before and after the plan.
    """
    index = least(greatest(workday_no, lit(0)), size("workdays") - 1).cast("int")
    return col("workdays")[index] + 1 - index
