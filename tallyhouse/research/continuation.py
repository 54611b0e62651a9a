"""Incrementally recompute holder flow, features and forecasts from a start date, without rescanning earlier trades.

Three pieces of state are reused from before the start date: the index of each holder's first trade, the lookback bars,
and the last session's regression moments. Index entries on or after the start date are invalidated and recomputed, so a
holder whose first trade was removed by a correction becomes a newcomer on their next trade.

A symbol can be recomputed for several *steps* at once, each reading its own version of each day. Every (symbol, step)
pair is treated as a separate symbol, so one query plan yields the state after each of several uploads. Only sessions
and candidate first trades are replicated per step; everything else is aggregated once per version of a day.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    lead,
    lit,
    posexplode,
    reverse,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.functions import named
from tallyhouse.operators.joins import lookup_join
from tallyhouse.registry import traders
from tallyhouse.registry.facts import (
    SESSION_KEY,
    aggregate_holder_days,
    compute_session_totals,
)
from tallyhouse.registry.tables import FIRST_TRADES, HOLDER_FLOW
from tallyhouse.research import features, forecast
from tallyhouse.research.tables import (
    SESSION_STATE,
    MARKET_FEATURES,
    NEWCOMER_FORECASTS,
    SESSION_CALENDARS,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import SHARE_REGISTER, TRADES
from tallyhouse.sources.warehouse import Table, Warehouse, collect_distinct_days

# The last lookback session is recomputed because its label changes. Its features compare two 50-session windows.
LOOKBACK_SESSIONS = 51
BAR_COLUMNS = ("price", "high", "low", "plain_mean_price", "sellers", "newcomers")
# The version of a day already stored in the warehouse, and the step that reads only stored versions.
STORED_VERSION = 0


@dataclass(frozen=True)
class Restatement:
    """Recomputed ``first_trades`` and ``sessions`` (flow, features and forecast) per symbol and ``step``.

    ``extents`` holds each symbol's ``start``, ``last_step`` and ``days`` (all its sessions once that step is applied).
    A step's sessions begin on the earliest day changed up to and including the next step. The session before that day
    is included with a null ``flow``.
    """

    extents: DataFrame
    first_trades: DataFrame
    sessions: DataFrame


def rebuild(
    warehouse: Warehouse, label: str = "", days: DataFrame | None = None
) -> None:
    """Recompute and overwrite every symbol's full history. Pass ``trader_daily`` output as ``days`` to reuse it."""
    trades = warehouse.read(TRADES)
    days = days or materialize(
        _build_closing_holder_days(trades, warehouse.read(SHARE_REGISTER))
    )
    first_trade_days = materialize(traders.get_first_trade_days(days))
    flow = traders.add_newcomers_to_flow(
        traders.compute_same_day_flow(days), first_trade_days
    )
    sessions = materialize(
        _compute_incremental_forecasts(
            _build_bars(flow, compute_session_totals(trades))
        )
    )
    warehouse.overwrite_all(
        _split_into_tables(first_trade_days.select(*SESSION_KEY, "holder"), sessions)
    )
    calendars = sessions.groupBy("symbol").agg(
        sort_array(collect_list("trade_date")).alias("days")
    )
    warehouse.overwrite(SESSION_CALENDARS, calendars, label)


def restate(
    warehouse: Warehouse,
    changes: DataFrame,
    trades: DataFrame | None = None,
    register: DataFrame | None = None,
) -> Restatement:
    """Recompute each symbol in ``changes`` (symbol, trade_date, step, version) from its earliest changed day.

    A change with version ``STORED_VERSION`` is already in the warehouse. For any other change, the version equals the
    step, and from that step on its day is replaced by the ``trades`` and ``register`` rows with that ``version``.
    """
    extents = materialize(_compute_extents(changes, warehouse.read(SESSION_CALENDARS)))
    stored_versions = extents.select(
        "symbol",
        explode("later_days").alias("trade_date"),
        lit(STORED_VERSION).alias("version"),
    )
    days_to_read = collect_distinct_days(stored_versions, "trade_date")

    def read_versioned_rows(table: Table, updates: DataFrame | None) -> DataFrame:
        stored_rows = lookup_join(
            warehouse.read(table, days_to_read),
            stored_versions.toDF(*table.key, "version"),
            table.key,
            "inner",
        )
        return _pack_symbol_key(
            (
                stored_rows
                if updates is None
                else stored_rows.unionByName(updates, allowMissingColumns=True)
            ),
            "version",
        )

    new_versions = changes.select(*stored_versions.columns).where(
        col("version") != STORED_VERSION
    )
    step_versions = _expand_versions_to_steps(
        stored_versions.union(new_versions), extents
    )

    def replicate_per_step(df: DataFrame, visible_versions: DataFrame) -> DataFrame:
        return _pack_symbol_key(
            lookup_join(
                df, visible_versions.drop("is_due"), [*SESSION_KEY, "version"], "inner"
            ).drop("version"),
            "step",
        )

    versioned_trades = read_versioned_rows(TRADES, trades)
    holder_days = materialize(
        _unpack_symbol_key(
            _build_closing_holder_days(
                versioned_trades, read_versioned_rows(SHARE_REGISTER, register)
            )
        )
    )
    first_trade_index = lookup_join(
        warehouse.read(FIRST_TRADES),
        extents.select("symbol", "start"),
        "symbol",
        "inner",
    )
    candidates = _filter_first_day_candidates(
        holder_days,
        new_versions,
        first_trade_index.where(col("trade_date") < col("start")),
    )
    first_trade_days = materialize(
        traders.get_first_trade_days(replicate_per_step(candidates, step_versions))
    )
    same_day_flow, totals = (
        replicate_per_step(_unpack_symbol_key(df), step_versions.where("is_due"))
        for df in (
            traders.compute_same_day_flow(_pack_symbol_key(holder_days, "version")),
            compute_session_totals(versioned_trades),
        )
    )
    bars = _build_bars(
        traders.add_newcomers_to_flow(same_day_flow, first_trade_days), totals
    )
    sessions = _compute_incremental_forecasts(
        bars.unionByName(
            _pack_symbol_key(_read_lookback_bars(warehouse, extents), "step"),
            allowMissingColumns=True,
        )
    )
    return Restatement(
        extents,
        _unpack_symbol_key(first_trade_days.select(*SESSION_KEY, "holder")),
        materialize(_unpack_symbol_key(sessions)),
    )


def publish(warehouse: Warehouse, restated: Restatement, label: str = "") -> None:
    """Overwrite the restated sessions with the results of each symbol's last step.

    The state that ``restate`` reuses is not modified, so an interrupted run can safely be retried with the same changes.
    """
    last_steps = restated.extents.select("symbol", col("last_step").alias("step"))
    first_trades, sessions = (
        lookup_join(df, last_steps, ["symbol", "step"], "left_semi").drop("step")
        for df in (restated.first_trades, restated.sessions)
    )
    replace_scopes = {
        FIRST_TRADES: restated.extents.select(
            "symbol", explode("later_days").alias("trade_date")
        )
    }
    writes = _split_into_tables(first_trades, sessions).items()
    run_concurrently(
        warehouse.spark,
        *(
            partial(warehouse.replace, table, df, replace_scopes.get(table))
            for table, df in writes
        )
    )
    warehouse.replace(
        SESSION_CALENDARS, restated.extents.select("symbol", "days"), label=label
    )


def _pack_symbol_key(rows: DataFrame, column: str) -> DataFrame:
    """Pack ``column`` into a composite ``symbol`` key so each of its values is processed as a separate symbol."""
    return rows.withColumn("symbol", struct("symbol", column)).drop(column)


def _unpack_symbol_key(rows: DataFrame) -> DataFrame:
    return rows.select("symbol.*", *rows.drop("symbol").columns)


def _compute_extents(changes: DataFrame, calendars: DataFrame) -> DataFrame:
    """Compute each symbol's restatement range, as described in ``Restatement``.

    Also includes the stored ``calendar``, ``later_days`` (stored sessions on or after ``start``) and ``step_starts``.
    """

    def get_step_start(step: Column) -> Column:
        changes_through_next_step = F.filter(
            "changes", lambda change: change["step"] <= step + 1
        )
        return coalesce(array_min(changes_through_next_step["trade_date"]), "start")

    change_aggs = {
        "start": F.min("trade_date"),
        "last_step": F.max("step"),
        "changes": collect_set(struct("step", "trade_date")),
        "loaded": collect_set(
            when(col("version") == STORED_VERSION, col("trade_date"))
        ),
    }
    stored_days = array_union(coalesce("days", array()), "loaded")
    start = col("start")
    calendar_columns = {
        "calendar": col("days"),
        "step_starts": transform(
            sequence(lit(STORED_VERSION), "last_step"), get_step_start
        ),
        "later_days": F.filter(stored_days, lambda day: day >= start),
        "days": sort_array(array_union(stored_days, "changes.trade_date")),
    }
    changed_symbols = (
        changes.groupBy("symbol")
        .agg(*named(change_aggs))
        .join(calendars, "symbol", "left")
    )
    return changed_symbols.select(
        "symbol", "start", "last_step", *named(calendar_columns)
    )


def _expand_versions_to_steps(versions: DataFrame, extents: DataFrame) -> DataFrame:
    """Expand each version of a day to one row per ``step``, until the next version supersedes it.

    ``is_due`` is true for steps that start on or before the day. Other steps reuse the day's stored state.
    """
    next_version = lead("version").over(
        Window.partitionBy(*SESSION_KEY).orderBy("version")
    )
    validity_ranges = versions.join(extents, "symbol").withColumn(
        "until", coalesce(next_version - 1, "last_step")
    )
    steps = validity_ranges.withColumn("step", explode(sequence("version", "until")))
    needs_recompute = col("trade_date") >= get("step_starts", "step")
    return steps.select(
        *SESSION_KEY, "version", "step", needs_recompute.alias("is_due")
    )


def _filter_first_day_candidates(
    days: DataFrame, new_versions: DataFrame, prior_first_trades: DataFrame
) -> DataFrame:
    """Keep only the holder-days that could be a holder's first trade in some step.

    A row is dropped if the holder has an earlier trade visible to every step, either in ``prior_first_trades`` or on a
    day that is never replaced.
    """
    unchanged_days = lookup_join(
        days, new_versions.select(*SESSION_KEY), SESSION_KEY, "left_anti"
    ).select(*SESSION_KEY, "holder")
    by_holder = unchanged_days.union(
        prior_first_trades.select(*SESSION_KEY, "holder")
    ).groupBy("symbol", "holder")
    with_cutoff = lookup_join(
        days,
        by_holder.agg(F.min("trade_date").alias("at_latest")),
        ["symbol", "holder"],
    )
    return with_cutoff.where(
        col("trade_date") <= coalesce("at_latest", "trade_date")
    ).drop("at_latest")


def _read_lookback_bars(warehouse: Warehouse, extents: DataFrame) -> DataFrame:
    """Read the lookback bars before each step's start. The latest bar holds its stored moments in ``carried``."""
    steps = extents.select(
        "symbol", "calendar", posexplode("step_starts").alias("step", "start")
    )
    lookback_days = F.slice(
        reverse(F.filter("calendar", lambda day: day < col("start"))),
        1,
        LOOKBACK_SESSIONS,
    )
    lookback_keys = steps.select(
        "symbol", "step", posexplode(lookback_days).alias("age", "trade_date")
    )
    bars = warehouse.read(
        SESSION_STATE, collect_distinct_days(lookback_keys, "trade_date")
    ).join(lookback_keys, list(SESSION_KEY))
    return bars.select(
        *SESSION_KEY,
        *BAR_COLUMNS,
        when(col("age") == 0, col("moments")).alias("carried"),
        "step"
    )


def _build_closing_holder_days(trades: DataFrame, register: DataFrame) -> DataFrame:
    """Build holder-days with closing shares, dropping the unused value columns to avoid costly 38-digit sums."""
    return traders.with_closing_shares(
        aggregate_holder_days(trades).drop("buy_value", "sell_value"), register
    )


def _build_bars(flow: DataFrame, totals: DataFrame) -> DataFrame:
    participant_stats = flow.select(
        *SESSION_KEY,
        "sellers",
        "newcomers",
        struct(*flow.drop(*SESSION_KEY).columns).alias("flow")
    )
    return features.build_priced_bars(totals, participant_stats).select(
        *SESSION_KEY, *BAR_COLUMNS, "flow"
    )


def _compute_incremental_forecasts(bars: DataFrame) -> DataFrame:
    """Compute features and forecasts for bars with a ``flow`` or ``carried`` moments. Other bars are lookback only."""
    marker_columns = [name for name in ("flow", "carried") if name in bars.columns]
    session_features = features.market_features(
        bars, "plain_mean_price", *marker_columns
    ).dropna("all", subset=marker_columns)
    features_with_moments = forecast.with_moments(
        session_features, carried="carried" if "carried" in marker_columns else None
    )
    return forecast.fit_and_predict(features_with_moments).drop("carried")


def _split_into_tables(
    first_trades: DataFrame, sessions: DataFrame
) -> dict[Table, DataFrame]:
    sessions_with_flow = sessions.dropna(subset=["flow"])
    internal_columns = ("plain_mean_price", "flow", "moments")
    return {
        FIRST_TRADES: first_trades,
        HOLDER_FLOW: sessions_with_flow.select(*SESSION_KEY, "flow.*"),
        MARKET_FEATURES: sessions_with_flow.drop(
            *internal_columns, *forecast.FITTED_COLUMNS
        ),
        NEWCOMER_FORECASTS: sessions.drop(*internal_columns),
        SESSION_STATE: sessions_with_flow.select(*SESSION_KEY, *BAR_COLUMNS, "moments"),
    }
