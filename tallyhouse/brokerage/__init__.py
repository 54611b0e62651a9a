"""Brokerage pipelines for customer fills, holdings, cash balances and market share."""
