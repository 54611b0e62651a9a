"""Holder-level trading metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from tallyhouse.functions import jalali, named
from tallyhouse.functions.exact import mean_price, int_divide, sum_if
from tallyhouse.functions.text import normalize_persian, or_blank, tidy
from tallyhouse.operators.ordered import running_totals
from tallyhouse.operators.sessions import forward_fill_sessions
from tallyhouse.operators.snapshots import top_per_key
from tallyhouse.registry.brokers import with_broker
from tallyhouse.registry.facts import (
    SESSION_KEY,
    SIDES,
    explode_sides,
    deduplicate_trades,
    aggregate_holder_days,
    holdings,
    filter_by_holder,
    party_name,
    compute_session_totals,
    side_totals,
    explode_trade_legs,
)

TICKETS_PER_BLOCK = 65_536
HLL_LG_CONFIG_K = 14
# Trade side for each flow type: holders enter a symbol by buying and leave it by selling.
FLOW_SIDES = {"newcomer": "buy", "leaver": "sell"}


def with_closing_shares(holder_days: DataFrame, register: DataFrame) -> DataFrame:
    """Add each holder's ``shares`` from that day's register, or 0 if the holder or the snapshot is missing."""
    closing_holdings = holdings(register).withColumnRenamed("report_date", "trade_date")
    return holder_days.join(closing_holdings, [*SESSION_KEY, "holder"], "left").fillna(
        {"shares": 0}
    )


def trader_daily(trades: DataFrame, register: DataFrame) -> DataFrame:
    """Aggregate buys and sells per holder, symbol and day, with closing shares and details from the first trade leg."""
    detail_columns = ["full_name", "issue_place", "station"]
    # Finding the first leg requires a sort. Repartition first to avoid a second one; map-side aggregation saves little.
    holder_days = (
        explode_trade_legs(trades, "holder", *detail_columns)
        .repartition(*SESSION_KEY, "holder")
        .groupBy(*SESSION_KEY, "holder")
        .agg(
            *side_totals(),
            F.min(struct("side", "ticket", *detail_columns)).alias("first_leg"),
        )
    )
    return with_closing_shares(holder_days, register).select(
        *SESSION_KEY,
        "holder",
        "buy_volume",
        "sell_volume",
        mean_price("buy_value", "buy_volume").alias("buy_price"),
        mean_price("sell_value", "sell_volume").alias("sell_price"),
        *[or_blank(col("first_leg")[name]).alias(name) for name in detail_columns],
        "shares",
    )


def with_newcomers(
    holder_days: DataFrame, has_prior_trades: Column | None = None
) -> DataFrame:
    """Add ``is_first_day`` and ``is_newcomer`` (a buyer on their first day). Requires an ``is_buyer`` column.

    For a partial history, ``has_prior_trades`` flags holders who traded the symbol before the given days.
    """
    is_first_day = col("trade_date") == F.min("trade_date").over(
        Window.partitionBy("symbol", "holder")
    )
    flagged = holder_days.withColumn(
        "is_first_day",
        is_first_day if has_prior_trades is None else is_first_day & ~has_prior_trades,
    )
    return flagged.withColumn("is_newcomer", col("is_buyer") & col("is_first_day"))


def with_roles(
    holder_days: DataFrame, has_prior_trades: Column | None = None
) -> DataFrame:
    """Derive ``is_buyer`` and ``is_seller`` from the volume columns, then apply ``with_newcomers``."""
    return with_newcomers(_with_side_flags(holder_days), has_prior_trades)


def _with_side_flags(holder_days: DataFrame) -> DataFrame:
    return holder_days.withColumns(
        {f"is_{role}": col(f"{side}_volume") > 0 for side, role in SIDES.items()}
    )


def _is_leaver() -> Column:
    return col("is_seller") & (col("shares") <= 0)


def holder_flow(holder_days: DataFrame) -> DataFrame:
    """Compute daily newcomers and leavers per symbol. Requires the full history, with volumes and closing shares."""
    return compute_flow_totals(with_roles(holder_days))


def compute_flow_totals(holder_roles: DataFrame) -> DataFrame:
    """Aggregate the output of ``with_roles`` into the ``holder_flow`` metrics."""
    newcomer_aggs = _flow_aggregates("newcomer", col("is_newcomer"))
    leaver_aggs = _flow_aggregates("leaver", _is_leaver())
    return _select_flow_columns(
        holder_roles.groupBy(*SESSION_KEY).agg(
            *named(_participation_aggregates() | newcomer_aggs | leaver_aggs)
        )
    )


def get_first_trade_days(holder_days: DataFrame) -> DataFrame:
    """Return the earliest trade date in the input per symbol and holder, with that day's ``buy_volume``."""
    first_day_aggs = {
        "trade_date": F.min("trade_date"),
        "buy_volume": min_by("buy_volume", "trade_date"),
    }
    return (
        holder_days.dropna(subset=["trade_date"])
        .groupBy("symbol", "holder")
        .agg(*named(first_day_aggs))
    )


def compute_same_day_flow(holder_days: DataFrame) -> DataFrame:
    """Compute the ``holder_flow`` metrics that do not depend on other days, i.e. all except newcomers."""
    holder_roles = _with_side_flags(holder_days)
    return _with_flow_aggregates(
        holder_roles.groupBy(*SESSION_KEY).agg(*named(_participation_aggregates())),
        holder_roles,
        "leaver",
        _is_leaver(),
    )


def add_newcomers_to_flow(
    same_day_flow: DataFrame, first_trade_days: DataFrame
) -> DataFrame:
    """Build ``holder_flow`` from the outputs of ``compute_same_day_flow`` and ``get_first_trade_days``."""
    return _select_flow_columns(
        _with_flow_aggregates(
            same_day_flow, first_trade_days, "newcomer", col("buy_volume") > 0
        )
    )


def _participation_aggregates() -> dict[str, Column]:
    return {
        "volume": F.sum("buy_volume"),
        "buyers": count_if("is_buyer"),
        "sellers": count_if("is_seller"),
        "traders": count("*"),
    }


def _flow_aggregates(flow_type: str, condition: Column) -> dict[str, Column]:
    return {
        f"{flow_type}s": count_if(condition),
        f"{flow_type}_volume": sum_if(condition, f"{FLOW_SIDES[flow_type]}_volume"),
        f"{flow_type}_codes": sort_array(collect_list(when(condition, col("holder")))),
    }


def _with_flow_aggregates(
    sessions: DataFrame, holder_days: DataFrame, flow_type: str, condition: Column
) -> DataFrame:
    flow_totals = (
        holder_days.where(condition)
        .groupBy(*SESSION_KEY)
        .agg(*named(_flow_aggregates(flow_type, condition)))
    )
    joined = sessions.join(flow_totals, list(SESSION_KEY), "left").fillna(
        0, [f"{flow_type}s", f"{flow_type}_volume"]
    )
    return joined.withColumn(
        f"{flow_type}_codes", coalesce(f"{flow_type}_codes", array())
    )


def _select_flow_columns(totals: DataFrame) -> DataFrame:
    return totals.select(
        *SESSION_KEY,
        *_participation_aggregates(),
        *[f"{flow_type}s" for flow_type in FLOW_SIDES],
        *[f"{flow_type}_volume" for flow_type in FLOW_SIDES],
        *[
            try_divide(f"{flow_type}s", f"{SIDES[side]}s").alias(f"{flow_type}_ratio")
            for flow_type, side in FLOW_SIDES.items()
        ],
        *[
            try_divide(f"{flow_type}_volume", "volume").alias(
                f"{flow_type}_volume_ratio"
            )
            for flow_type in FLOW_SIDES
        ],
        *[f"{flow_type}_codes" for flow_type in FLOW_SIDES],
    )


def get_holder_flow_members(holder_days: DataFrame) -> DataFrame:
    """Return one row per newcomer and leaver in ``holder_flow``. Requires the full ``trader_daily`` history."""
    flow_types = array_compact(
        array(when(col("is_newcomer"), "newcomer"), when(_is_leaver(), "leaver"))
    )
    members = with_roles(holder_days).withColumn("move", explode(flow_types))
    return members.select(
        *SESSION_KEY,
        "move",
        "holder",
        "full_name",
        "station",
        "buy_volume",
        "sell_volume",
        "shares",
    )


def get_top_participants(
    trades: DataFrame, brokers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top buyers and sellers by volume per symbol and day, ranking holders and brokers separately."""
    ranking_keys = [*SESSION_KEY, "participant_kind", "side"]
    volumes = (
        with_broker(explode_trade_legs(trades, "holder", "station"), brokers)
        .withColumnRenamed("holder", "trader")
        .unpivot(
            [*SESSION_KEY, "side", "volume"],
            ["trader", "broker"],
            "participant_kind",
            "participant",
        )
        .groupBy(*ranking_keys, "participant")
        .agg(F.sum("volume").alias("volume"))
    )
    top_participants = top_per_key(
        volumes, ranking_keys, [desc("volume"), "participant"], top_n
    )
    return top_participants.select(*ranking_keys, "place", "participant", "volume")


def build_party_directory(trades: DataFrame, private_register: DataFrame) -> DataFrame:
    """Return the distinct parties of each company, with names normalised so a search matches all spelling variants."""
    trade_parties = trades.select(
        "symbol", explode_sides("holder", "full_name")
    ).select(
        "symbol",
        lit("trades").alias("origin"),
        col("holder").alias("party_code"),
        "full_name",
    )
    register_parties = private_register.select(
        "symbol",
        lit("private").alias("origin"),
        or_blank("national_id").alias("party_code"),
        "full_name",
    )
    parties = trade_parties.unionByName(register_parties).distinct()
    return parties.withColumn(
        "full_name", tidy(normalize_persian(or_blank("full_name")))
    ).distinct()


def build_trade_statement(trades: DataFrame, holder: str | None = None) -> DataFrame:
    """List trades per symbol and holder, optionally filtered to one ``holder``.

    Lines are numbered newest first and include the buyer and seller names. Sell volumes are negative.
    """
    name_columns = [
        party_name(party).alias(f"{party}_name") for party in ("buyer", "seller")
    ]
    legs = deduplicate_trades(
        filter_by_holder(trades, holder), "buyer", "seller", *name_columns
    ).select("*", explode_sides("holder"))
    numbered_legs = running_totals(
        filter_by_holder(legs, holder),
        keys=["symbol", "holder"],
        block=struct(
            -unix_date("trade_date"), -int_divide("ticket", TICKETS_PER_BLOCK)
        ),
        order=[desc("ticket"), "side"],
        totals={"line_no": lit(1)},
    )
    return numbered_legs.select(
        "symbol",
        "holder",
        "line_no",
        "trade_date",
        "ticket",
        "side",
        when(col("side") == "buy", col("volume"))
        .otherwise(-col("volume"))
        .alias("signed_volume"),
        "price",
        "buyer_name",
        "seller_name",
    )


def compute_trader_activity(trades: DataFrame, holder: str | None = None) -> DataFrame:
    """Compute each trader's activity for every session since their first trade, optionally for one ``holder``.

    Includes the trader's running mean buy and sell prices and the session's market price.
    """
    holder_days = filter_by_holder(
        aggregate_holder_days(filter_by_holder(trades, holder)), holder
    )
    running_window = Window.partitionBy("symbol", "holder").orderBy("trade_date")
    running_prices = {
        f"running_{side}_price": mean_price(
            F.sum(f"{side}_value").over(running_window),
            F.sum(f"{side}_volume").over(running_window),
        )
        for side in ("buy", "sell")
    }
    market_prices = compute_session_totals(trades).select(
        *SESSION_KEY, mean_price("value", "volume").alias("market_price")
    )
    return forward_fill_sessions(
        holder_days.withColumns(running_prices), market_prices, ["holder"], "trade_date"
    ).select(
        "symbol",
        "holder",
        "trade_date",
        *[
            when(col("is_own_day"), col(name).cast("bigint")).otherwise(0).alias(name)
            for name in ("buy_volume", "sell_volume", "buy_value", "sell_value")
        ],
        *running_prices,
        "market_price",
    )


def approx_active_traders(trades: DataFrame) -> DataFrame:
    """Estimate distinct traders per Jalali month, by symbol and market-wide, with a standard error under 1%.

    Trades are scanned once. The market row merges the per-symbol HyperLogLog sketches and counts sessions by
    OR-ing the per-symbol day-of-month bitmasks.
    """
    legs = trades.select(
        "symbol",
        (jalali.year("trade_date") * 100 + jalali.month("trade_date")).alias(
            "jalali_month"
        ),
        call_function(
            "shiftleft", lit(1).cast("bigint"), jalali.day_of_month("trade_date")
        ).alias("days"),
        explode_sides("holder"),
    )
    sketches = legs.groupBy("symbol", "jalali_month").agg(
        bit_or("days").alias("days"),
        hll_sketch_agg(xxhash64("holder"), HLL_LG_CONFIG_K).alias("sketch"),
    )
    return (
        sketches.groupingSets(
            [("symbol", "jalali_month"), ("jalali_month",)], "symbol", "jalali_month"
        )
        .agg(
            when(grouping("symbol") == 1, "market")
            .otherwise("symbol")
            .alias("row_kind"),
            bit_count(bit_or("days")).cast("bigint").alias("sessions"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("traders"),
        )
        .select(
            "row_kind",
            or_blank("symbol").alias("symbol"),
            "jalali_month",
            "sessions",
            "traders",
        )
    )
