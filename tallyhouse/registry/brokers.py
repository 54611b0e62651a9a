"""Trading aggregates by station and broker. A station is a broker's branch or terminal, named in free text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions import ColumnLike
from tallyhouse.functions.exact import mean_price, sum_if, to_wide_decimal
from tallyhouse.operators.joins import asof_join, contains_join, lookup_join
from tallyhouse.operators.sessions import forward_fill_sessions
from tallyhouse.registry.facts import (
    SESSION_KEY,
    SIDES,
    explode_sides,
    holdings,
    compute_session_totals,
    side_totals,
    explode_trade_legs,
)

UNKNOWN_BROKER = "unknown"
HOUSE_BROKER = "house"


def map_stations_to_brokers(trades: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map stations to brokers by alias substring match, breaking ties by highest ordinal, then greatest broker."""
    stations = trades.select(explode_sides("station")).select("station").distinct()
    matches = contains_join(stations, "station", aliases, "alias")
    return matches.groupBy("station").agg(
        F.max(struct("ordinal", "broker"))["broker"].alias("broker")
    )


def with_broker(df: DataFrame, broker_lookup: DataFrame) -> DataFrame:
    """Add each station's ``broker`` from the ``map_stations_to_brokers`` lookup, defaulting to 'unknown'."""
    return lookup_join(df, broker_lookup, "station").fillna({"broker": UNKNOWN_BROKER})


def station_daily(trades: DataFrame) -> DataFrame:
    """Compute each station's volume and truncated mean price per side, symbol and day."""
    legs = explode_trade_legs(trades, "station").fillna({"station": UNKNOWN_BROKER})
    return (
        legs.groupBy(*SESSION_KEY, "station")
        .agg(*side_totals())
        .select(
            *SESSION_KEY,
            "station",
            "buy_volume",
            "sell_volume",
            mean_price("buy_value", "buy_volume").alias("buy_price"),
            mean_price("sell_value", "sell_volume").alias("sell_price"),
        )
    )


def broker_daily(
    stations: DataFrame, broker_lookup: DataFrame, child_col: ColumnLike = "station"
) -> DataFrame:
    """Roll up ``station_daily`` by broker, collecting each station's ``child_col`` into a sorted array.

    Prices are volume-weighted averages of the already truncated station prices, so a drill-down reconciles.
    """
    prices = [
        mean_price(
            F.sum(to_wide_decimal(f"{side}_volume") * col(f"{side}_price")),
            F.sum(f"{side}_volume"),
        ).alias(f"{side}_price")
        for side in SIDES
    ]
    return (
        with_broker(stations, broker_lookup)
        .groupBy(*SESSION_KEY, "broker")
        .agg(
            F.sum("buy_volume").alias("buy_volume"),
            F.sum("sell_volume").alias("sell_volume"),
            *prices,
            sort_array(collect_list(child_col)).alias("stations"),
        )
    )


def build_broker_station_tree(
    stations: DataFrame, broker_lookup: DataFrame
) -> DataFrame:
    """Return ``broker_daily`` with nested station metrics and each session's maximum volumes for scaling bar charts."""
    station_metrics = struct(
        "station", "buy_volume", "sell_volume", "buy_price", "sell_price"
    )
    # Window partitions stay small: a session has at most one row per broker in the alias list.
    max_volumes = {
        f"largest_{side}_volume": F.max(f"{side}_volume").over(
            Window.partitionBy(*SESSION_KEY)
        )
        for side in SIDES
    }
    return broker_daily(stations, broker_lookup, station_metrics).withColumns(
        max_volumes
    )


def register_last_brokers(
    register: DataFrame,
    trades: DataFrame,
    broker_lookup: DataFrame,
    house_broker: str = HOUSE_BROKER,
) -> DataFrame:
    """Enrich each register row with the station and broker of the holder's latest buy and sell as of its date.

    If the buy station is unknown, the broker defaults to the house broker. If the sell station is unknown, the sell
    side falls back to the buy station and broker.
    """
    last_legs = (
        trades.select(
            "symbol",
            col("trade_date").alias("report_date"),
            "ticket",
            explode_sides("holder", "station"),
        )
        .groupBy("symbol", "holder", "report_date", "side")
        .agg(max_by("station", "ticket").alias("station"))
    )
    # The struct is non-null even when its station is null, so a later trade without a station overrides an earlier one.
    holder_brokers = with_broker(last_legs, broker_lookup).select(
        "symbol",
        "holder",
        "report_date",
        *[
            when(col("side") == side, struct("station", "broker")).alias(side)
            for side in SIDES
        ],
    )
    buy = when(col("buy.station").isNotNull(), col("buy"))
    sell = when(col("sell.station").isNotNull(), col("sell")).otherwise(buy)
    return asof_join(
        holdings(register), holder_brokers, ["symbol", "holder"], "report_date"
    ).select(
        "symbol",
        "report_date",
        "holder",
        "shares",
        buy["station"].alias("buy_station"),
        coalesce(buy["broker"], lit(house_broker)).alias("buy_broker"),
        sell["station"].alias("sell_station"),
        coalesce(sell["broker"], lit(house_broker)).alias("sell_broker"),
    )


def compute_intermediary_activity(
    trades: DataFrame, broker_lookup: DataFrame
) -> DataFrame:
    """Compute each station's and broker's running net position per symbol, for every session since its first trade."""
    entity_cols = ["intermediary_kind", "intermediary"]
    cumulative_window = Window.partitionBy("symbol", *entity_cols).orderBy("trade_date")
    daily_activity = (
        with_broker(explode_trade_legs(trades, "station"), broker_lookup)
        .fillna({"station": UNKNOWN_BROKER})
        .unpivot([*SESSION_KEY, "side", "volume"], ["station", "broker"], *entity_cols)
        .groupBy(*SESSION_KEY, *entity_cols)
        .agg(
            *[
                sum_if(col("side") == side, "volume").alias(f"{side}_volume")
                for side in SIDES
            ]
        )
        .withColumn(
            "net_volume",
            F.sum(col("buy_volume") - col("sell_volume")).over(cumulative_window),
        )
    )
    market_prices = compute_session_totals(trades).select(
        *SESSION_KEY,
        (col("value").cast("double") / col("volume")).alias("market_price"),
    )
    return forward_fill_sessions(
        daily_activity, market_prices, entity_cols, "trade_date"
    ).select(
        "symbol",
        *entity_cols,
        "trade_date",
        *[
            when(col("is_own_day"), col(name)).otherwise(0).alias(name)
            for name in ("buy_volume", "sell_volume")
        ],
        "net_volume",
        "market_price",
    )
