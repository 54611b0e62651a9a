"""Research jobs. Each takes a Spark session, the source data directory and an optional warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.research import features, forecast, grid
from tallyhouse.research.tables import MARKET_FEATURES, NEWCOMER_FORECASTS
from tallyhouse.sources.tables import TRADES
from tallyhouse.sources.warehouse import Warehouse


def _load_daily_bars(warehouse: Warehouse) -> DataFrame:
    return features.build_daily_bars(warehouse.read(TRADES))


def market_features(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each symbol's daily bars with their rolling price and seller features."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    warehouse.replace(
        MARKET_FEATURES, features.market_features(_load_daily_bars(warehouse))
    )
    return warehouse.read(MARKET_FEATURES)


def buyer_seller_power(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare the average buyer with the average seller, per symbol and day."""
    return features.compute_buyer_seller_power(
        _load_daily_bars(Warehouse(spark, data_dir, warehouse_dir))
    )


def sentiment_scores(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Score each trading session's fluctuation, seller consensus, fear and proximity to the price floor."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return features.compute_sentiment_scores(
        features.market_features(_load_daily_bars(warehouse))
    )


def feature_grid(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute rolling statistics of nine daily series over 5, 10, 20 and 50 sessions."""
    return grid.build_feature_grid(
        _load_daily_bars(Warehouse(spark, data_dir, warehouse_dir))
    )


def newcomer_feature_screen(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Correlate the feature grid with the next session's new buyers."""
    return grid.screen_newcomer_features(
        _load_daily_bars(Warehouse(spark, data_dir, warehouse_dir))
    )


def newcomer_forecast(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Forecast the next session's new buyers and store each forecast with that day's features."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    warehouse.replace(
        NEWCOMER_FORECASTS,
        forecast.with_forecasts(features.market_features(_load_daily_bars(warehouse))),
    )
    return (
        warehouse.read(NEWCOMER_FORECASTS)
        .dropna(subset=["forecast"])
        .select(*forecast.FORECAST_COLUMNS)
    )


def newcomer_forecast_backtest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each symbol's forecast errors with two naive baselines."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return forecast.backtest(
        forecast.with_forecasts(features.market_features(_load_daily_bars(warehouse)))
    )
