"""Daily bars, rolling features and sentiment scores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_if,
    lag,
    stddev_samp,
    try_divide,
    when,
)

from tallyhouse.functions.exact import null_to_zero
from tallyhouse.registry.facts import (
    SESSION_KEY,
    SIDES,
    explode_sides,
    compute_session_totals,
)
from tallyhouse.registry.traders import with_newcomers

# Maps each sentiment score to its source feature and the sign applied to it.
SENTIMENT_FEATURES = {
    "fluctuation": ("spread_cv50", 1),
    "seller_consensus": ("sellers_mean50", -1),
    "fear": ("sellers_swing5", -1),
    "price_floor": ("min20_ratio", -1),
}


def build_daily_bars(trades: DataFrame) -> DataFrame:
    """Build daily bars: session totals, the volume-weighted ``price``, and buyer, seller and newcomer counts."""
    # Duplicate trades do not affect participant counts, so there is no need to deduplicate first.
    participants = (
        trades.select(*SESSION_KEY, explode_sides("holder"))
        .groupBy(*SESSION_KEY, "holder")
        .agg(
            *[
                bool_or(col("side") == side).alias(f"is_{role}")
                for side, role in SIDES.items()
            ]
        )
    )
    participant_stats = (
        with_newcomers(participants)
        .groupBy(*SESSION_KEY)
        .agg(
            *[
                count_if(f"is_{role}").alias(f"{role}s")
                for role in ("buyer", "seller", "newcomer")
            ]
        )
    )
    return build_priced_bars(compute_session_totals(trades), participant_stats)


def build_priced_bars(totals: DataFrame, participant_stats: DataFrame) -> DataFrame:
    """Join session totals to per-session participant statistics and add the volume-weighted ``price``."""
    return totals.join(participant_stats, list(SESSION_KEY)).withColumn(
        "price", col("value").cast("double") / col("volume")
    )


def mean_per_trader(measure: str, role: str) -> Column:
    """Return a bar's mean 'value' or 'volume' per 'buyer' or 'seller'."""
    return col(measure).cast("double") / col(f"{role}s")


def compute_buyer_seller_power(bars: DataFrame) -> DataFrame:
    """Compare the mean value and volume per buyer with the mean per seller for each session."""
    return bars.select(
        *SESSION_KEY,
        "volume",
        col("value").cast("bigint").alias("traded_value"),
        "buyers",
        "sellers",
        *[
            mean_per_trader(measure, role).alias(f"{measure}_per_{role}")
            for measure in ("value", "volume")
            for role in ("buyer", "seller")
        ],
        (col("sellers") / col("buyers")).alias("buyer_power"),
    )


def market_features(bars: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Compute rolling price and seller statistics over 5, 20 and 50 sessions, and their daily changes.

    Any ``passthrough_columns`` are copied from ``bars`` to the output.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    window_5, window_20, window_50 = (
        symbol_window.rowsBetween(1 - size, 0) for size in (5, 20, 50)
    )
    spread = (col("high") - col("low")) / col("plain_mean_price")
    daily = bars.select(
        *SESSION_KEY,
        "price",
        "high",
        "low",
        "sellers",
        "newcomers",
        spread.alias("spread"),
        *passthrough_columns,
    )
    rolling = daily.withColumns(
        {
            "mean50_ratio": avg("price").over(window_50) / col("price"),
            "mean20_ratio": avg("price").over(window_20) / col("price"),
            "min20_ratio": F.min("price").over(window_20) / col("price"),
            "high_mean20_ratio": avg("high").over(window_20) / col("high"),
            "high_min20_ratio": F.min("high").over(window_20) / col("high"),
            "low_min20_ratio": F.min("low").over(window_20) / col("low"),
            "sellers_mean50": avg("sellers").over(window_50),
            "spread_cv50": try_divide(
                stddev_samp("spread").over(window_50), avg("spread").over(window_50)
            ),
            "sellers_swing5": F.max("sellers").over(window_5)
            / F.min("sellers").over(window_5),
            "high_mean20": avg("high").over(window_20),
        }
    )

    def lag_ratio(name: str) -> Column:
        return null_to_zero(try_divide(name, lag(name).over(symbol_window)))

    def lag_diff(name: str) -> Column:
        return null_to_zero(col(name) - lag(name).over(symbol_window))

    return rolling.withColumns(
        {
            "sellers_growth": lag_ratio("sellers_mean50"),
            "high_growth": lag_ratio("high_mean20"),
            "sellers_change": lag_diff("sellers_mean50"),
            "cv_change": lag_diff("spread_cv50"),
            "swing_change": lag_diff("sellers_swing5"),
        }
    ).drop("high_mean20")


def compute_sentiment_scores(features: DataFrame) -> DataFrame:
    """Compute z-scores of four ``market_features`` over each symbol's full history. Constant features score 0."""
    symbol_window = Window.partitionBy("symbol")

    def z_score(value: Column) -> Column:
        score = (value - avg(value).over(symbol_window)) / stddev_samp(value).over(
            symbol_window
        )
        return when(
            F.min(value).over(symbol_window) < F.max(value).over(symbol_window), score
        ).otherwise(0.0)

    return features.select(
        *SESSION_KEY,
        *[
            z_score(null_to_zero(feature) * sign).alias(name)
            for name, (feature, sign) in SENTIMENT_FEATURES.items()
        ],
    )
