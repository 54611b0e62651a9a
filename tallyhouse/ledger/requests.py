"""Helpers for ledger requests submitted by clerks. Requests are applied in order of requested_at, then request_id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.operators.joins import lookup_join


def get_requests_by_kind(
    requests: DataFrame, kinds: list[str], *columns: str
) -> DataFrame:
    """Return deduplicated requests of the given kinds, with request_id, symbol, requested_at, kind and ``columns``."""
    filtered_requests = requests.where(col("kind").isin(kinds))
    return filtered_requests.select(
        "request_id", "symbol", "requested_at", "kind", *columns
    ).distinct()


def has_invalid_quantity() -> Column:
    """Return a predicate that is true when a request's quantity is null or not positive."""
    return col("quantity").isNull() | (col("quantity") <= 0)


def lookup_for_both_parties(
    requests: DataFrame, holder_lookup: DataFrame, ledger_key: str, value_col: str
) -> DataFrame:
    """Look up ``value_col`` for the party and the counterparty, joining on ``ledger_key`` and national_id.

    Adds the columns ``party_<value_col>`` and ``counterparty_<value_col>``.
    """
    holder_lookup = holder_lookup.select(ledger_key, "national_id", value_col)
    for side in ("party", "counterparty"):
        requests = lookup_join(
            requests,
            holder_lookup.toDF(ledger_key, side, f"{side}_{value_col}"),
            [ledger_key, side],
        )
    return requests
