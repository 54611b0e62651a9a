"""A grid of rolling statistics over nine daily series, and feature screening for predictors of new buyers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    collect_list,
    covar_pop,
    inline,
    lead,
    lit,
    reverse,
    shiftright,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_samp,
    when,
)

from tallyhouse.operators.partitions import spread
from tallyhouse.registry.facts import SESSION_KEY
from tallyhouse.research.features import mean_per_trader

WINDOW_SIZES = (5, 10, 20, 50)
STATISTICS = ("mean", "min", "max", "median", "std", "var", "rank")
RATIOS = (
    ("std", "mean"),
    ("max", "min"),
    ("mean", "median"),
    ("mean", "min"),
    ("mean", "max"),
)
SCREENED_FEATURES = (
    "mean_rel",
    "min_rel",
    "max_rel",
    "median_rel",
    "std_rel",
    "roll_rank",
)


def build_feature_grid(
    bars: DataFrame,
    window_sizes: Sequence[int] = WINDOW_SIZES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Compute rolling statistics per session, series and window size, both raw and relative to the current value.

    The series are unpivoted and all window frames share one sort, so the grid needs only a single shuffle.
    ``carry`` lists additional columns to pass through from ``bars``.
    """
    series = {
        "price": col("price"),
        "volume": col("volume"),
        "value": col("value"),
        "buyers": col("buyers"),
        "sellers": col("sellers"),
        "value_per_seller": mean_per_trader("value", "seller"),
        "volume_per_seller": mean_per_trader("volume", "seller"),
        "value_per_buyer": mean_per_trader("value", "buyer"),
        "power": col("sellers") / col("buyers"),
    }
    id_columns = [*SESSION_KEY, *carry]
    unpivoted = bars.select(
        *id_columns,
        *[value.cast("double").alias(name) for name, value in series.items()],
    ).unpivot(id_columns, None, "series", "today")
    series_window = Window.partitionBy("symbol", "series").orderBy("trade_date")
    window_aggs = [
        _window_aggregates(size, series_window.rowsBetween(1 - size, 0))
        for size in window_sizes
    ]
    with_window_aggs = spread(unpivoted, "symbol", "series").withColumn(
        "frames", array(*window_aggs)
    )
    exploded = with_window_aggs.select(*unpivoted.columns, inline("frames"))

    sorted_values = col("ordered")
    count = F.size("ordered")
    current_value = col("today")
    min_rank = array_position(sorted_values, current_value)
    max_rank = count + 1 - array_position(reverse(sorted_values), current_value)
    statistics = exploded.select(
        *id_columns,
        "series",
        "window_size",
        "today",
        # Floating-point error when summing equal values could make a constant series appear to vary.
        when(sorted_values[0] == sorted_values[count - 1], current_value)
        .otherwise(col("mean"))
        .alias("roll_mean"),
        sorted_values[0].alias("roll_min"),
        sorted_values[count - 1].alias("roll_max"),
        (
            (
                sorted_values[shiftright(count - 1, 1)]
                + sorted_values[shiftright(count, 1)]
            )
            / 2
        ).alias("roll_median"),
        sqrt("variance").alias("roll_std"),
        col("variance").alias("roll_var"),
        ((min_rank + max_rank) / 2).alias("roll_rank"),
    )
    return statistics.withColumns(
        {f"{name}_rel": try_divide(f"roll_{name}", "today") for name in STATISTICS}
        | {
            f"{numerator}_over_{denominator}": try_divide(
                f"roll_{numerator}", f"roll_{denominator}"
            )
            for numerator, denominator in RATIOS
        }
    )


def _window_aggregates(size: int, frame: WindowSpec) -> Column:
    return struct(
        lit(size).alias("window_size"),
        sort_array(collect_list("today").over(frame)).alias("ordered"),
        avg("today").over(frame).alias("mean"),
        var_samp("today").over(frame).alias("variance"),
    )


def screen_newcomer_features(bars: DataFrame, min_sessions: int = 51) -> DataFrame:
    """Correlate each screened feature with the next session's newcomer count, returning null if either is constant."""
    symbol_window = Window.partitionBy("symbol")
    labelled = bars.withColumns(
        {
            "label": lead("newcomers").over(symbol_window.orderBy("trade_date")),
            "sessions": F.count("*").over(symbol_window),
        }
    )
    grid = build_feature_grid(
        labelled.where(col("sessions") >= min_sessions), carry=["label"]
    )
    group_keys = ["symbol", "series", "window_size"]
    correlations = (
        grid.where(col("label").isNotNull())
        .groupBy(*group_keys)
        .agg(array(*map(_feature_correlation, SCREENED_FEATURES)).alias("screens"))
    )
    return correlations.select(*group_keys, inline("screens"))


def _feature_correlation(feature: str) -> Column:
    label = when(col(feature).isNotNull(), col("label"))
    both_vary = (F.min(feature) < F.max(feature)) & (F.min(label) < F.max(label))
    correlation = try_divide(
        covar_pop(feature, label), stddev_pop(feature) * stddev_pop(label)
    )
    return struct(
        lit(feature).alias("feature"),
        F.count(feature).alias("pairs"),
        when(both_vary, correlation).alias("correlation"),
    )
