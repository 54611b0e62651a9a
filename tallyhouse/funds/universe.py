"""The fund universe: client funds and exchange-traded funds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from tallyhouse.functions import instruments
from tallyhouse.functions.text import has_digit


def get_client_funds(companies: DataFrame, *columns: str) -> DataFrame:
    """Return the clients that are funds, with the symbol aliased as ``fund`` and any requested ``columns``."""
    return companies.where(col("kind") == "fund").select(
        col("symbol").alias("fund"), *columns
    )


def build_fund_universe(
    sheet: DataFrame, type_overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the exchange-traded funds in a daily market sheet, classified by title unless in ``type_overrides``."""
    overrides = [
        when(col("symbol") == symbol, fund_type)
        for symbol, fund_type in (type_overrides or {}).items()
    ]
    funds = sheet.where(~has_digit("symbol") & instruments.is_traded_fund("title"))
    return funds.select(
        "symbol",
        "title",
        coalesce(*overrides, instruments.fund_type("title")).alias("fund_type"),
    )
