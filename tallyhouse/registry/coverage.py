"""Date coverage of the loaded datasets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_sub,
    lit,
    sort_array,
    to_date,
    unix_millis,
)

from tallyhouse.functions import jalali
from tallyhouse.functions.clock import to_instant


def compute_data_coverage(
    trades: DataFrame, register: DataFrame, fills: DataFrame
) -> DataFrame:
    """Summarize the loaded dates (Gregorian and Jalali) of each symbol's trades and register and of brokerage fills."""
    loaded_days = (
        trades.select(
            lit("trades").alias("dataset"), "symbol", col("trade_date").alias("day")
        )
        .union(register.select(lit("register"), "symbol", "report_date"))
        .union(fills.select(lit("fills"), lit(""), to_date("ts")))
        .distinct()
    )
    coverage = loaded_days.groupBy("dataset", "symbol").agg(
        count("*").alias("loaded_days"),
        sort_array(collect_list(jalali.to_number("day"))).alias("jalali_days"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )
    return coverage.withColumns(
        {
            "last_jalali": jalali.to_text("last_date"),
            "week_before_jalali": jalali.to_text(date_sub("last_date", 7)),
            "last_epoch_ms": unix_millis(to_instant("last_date")),
        }
    )
