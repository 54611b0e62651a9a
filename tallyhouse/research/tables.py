"""Output tables of the research jobs."""

from tallyhouse.registry.facts import SESSION_KEY
from tallyhouse.sources.warehouse import Table

MARKET_FEATURES = Table("market_features", key=SESSION_KEY, dated_by="trade_date")
NEWCOMER_FORECASTS = Table("newcomer_forecasts", key=SESSION_KEY, dated_by="trade_date")

# State for resuming a symbol from any date: each session's bar and regression moments, and the symbol's session list.
SESSION_STATE = Table("carried_sessions", key=SESSION_KEY, dated_by="trade_date")
SESSION_CALENDARS = Table("session_calendars", key=("symbol",))
