"""The Jalali business calendar."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    sequence,
    when,
)

from tallyhouse.defaults import HOLIDAYS
from tallyhouse.functions import jalali
from tallyhouse.sources.warehouse import Table, Warehouse

# Holidays in addition to the fixed ones. Recurring holidays have a null year.
STORED_HOLIDAYS = Table("holidays")


def store_holidays(warehouse: Warehouse, holidays: jalali.Holidays) -> None:
    """Overwrite the holidays table with the given holidays, deduplicated."""
    holiday_rows = list(dict.fromkeys((None, *holiday)[-3:] for holiday in holidays))
    warehouse.overwrite(
        STORED_HOLIDAYS,
        warehouse.spark.createDataFrame(holiday_rows, "year int, month int, day int"),
    )


def load_holidays(
    warehouse: Warehouse, fixed_holidays: jalali.Holidays = HOLIDAYS
) -> jalali.Holidays:
    """Return the fixed and stored holidays. The calendar bounds the table's size, so it is safe to collect."""
    stored_holidays = (
        warehouse.read(STORED_HOLIDAYS).collect()
        if warehouse.exists(STORED_HOLIDAYS)
        else []
    )
    return [
        *fixed_holidays,
        *(
            tuple(part for part in holiday if part is not None)
            for holiday in stored_holidays
        ),
    ]


def build_business_calendar(
    trades: DataFrame, holidays: jalali.Holidays = HOLIDAYS, days_ahead: int = 365
) -> DataFrame:
    """Build a date dimension from the first trade to ``days_ahead`` days after the last.

    Each workday includes the number of consecutive closed days immediately before and after it.
    """
    day = col("calendar_date")
    date_spine = (
        trades.agg(
            F.min("trade_date").alias("first_day"),
            date_add(F.max("trade_date"), days_ahead).alias("last_day"),
            collect_set("trade_date").alias("traded"),
        )
        .withColumn("calendar_date", explode(sequence("first_day", "last_day")))
        .withColumns(
            {
                "is_workday": jalali.is_workday(day, holidays),
                "has_trades": array_contains("traded", day),
            }
        )
    )
    workday_window = Window.partitionBy("is_workday").orderBy(day)
    gap_before = (
        datediff(day, coalesce(lag(day).over(workday_window), date_sub("first_day", 1)))
        - 1
    )
    gap_after = (
        datediff(coalesce(lead(day).over(workday_window), date_add("last_day", 1)), day)
        - 1
    )
    return date_spine.select(
        day,
        jalali.to_number(day).alias("jalali_date"),
        jalali.quarter(day).alias("jalali_quarter"),
        jalali.week(day).alias("jalali_week"),
        jalali.month_length(jalali.year(day), jalali.month(day)).alias("month_days"),
        jalali.weekday(day).alias("weekday_no"),
        "is_workday",
        when(col("is_workday"), gap_before).otherwise(0).alias("closed_before"),
        when(col("is_workday"), gap_after).otherwise(0).alias("closed_after"),
        "has_trades",
    )
