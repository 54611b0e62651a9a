"""Market research on listed companies: rolling features, sentiment scores and new-buyer forecasts.

All computations use one row per symbol and session, so window sizes are bounded by the trading calendar.
"""
