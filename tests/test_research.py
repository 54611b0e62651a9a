import numpy as np
import pytest

from tallyhouse.definitions import build_sql_definition
from tallyhouse.research import jobs
from tests.by_hand.basics import group_rows
from tests.rows import make_trade
from tests.support import assert_same_rows, connect_duckdb, tuples

FEATURE_COLUMNS = ("sellers_growth", "min20_ratio", "mean20_ratio", "mean50_ratio")


def reference_forecasts(data_dir):
    """Fit least squares per session and yield (symbol, date, training size, forecast, actual, current count, mean)."""
    table = (
        connect_duckdb(data_dir)
        .sql(f"{build_sql_definition('market_features')} ORDER BY trade_date")
        .to_arrow_table()
    )
    for symbol, rows in group_rows(table.to_pylist(), "symbol").items():
        features = np.array([[row[name] for name in FEATURE_COLUMNS] for row in rows])
        counts = [row["newcomers"] for row in rows] + [None]
        for n in range(50, len(rows)):
            feature_means = features[:n].mean(axis=0)
            labels = np.array(counts[1 : n + 1], dtype=float)
            coefficients = np.linalg.lstsq(
                features[:n] - feature_means, labels - labels.mean(), rcond=1e-10
            )[0]
            forecast = float(
                labels.mean() + (features[n] - feature_means) @ coefficients
            )
            yield symbol, rows[n]["trade_date"], n, forecast, counts[n + 1], counts[
                n
            ], labels.mean()


@pytest.fixture
def flat_then_moving(make_data):
    """Create trades with a flat price for 55 sessions, so three of the four features are initially constant."""
    prices = [100] * 55 + [110, 90, 95, 120, 100]
    trades = [
        make_trade(d, f"new {d} {n}", "s", price=price)
        for d, price in enumerate(prices)
        for n in range(d % 3 + 1)
    ]
    return make_data(trades=[*trades, make_trade(1, "a", "b", symbol="short")])


def test_forecasts_and_backtest_errors_match_reference_on_sample_data(spark, data_dir):
    forecasts = list(reference_forecasts(data_dir))
    assert_same_rows(
        jobs.newcomer_forecast(spark, data_dir), [row[:5] for row in forecasts]
    )
    expected = []
    for symbol, rows in group_rows(
        (row for row in forecasts if row[4] is not None), 0
    ).items():
        model_err, naive_err, mean_err = (
            np.array([abs(row[i] - row[4]) for row in rows]) for i in (3, 5, 6)
        )
        expected.append(
            (
                symbol,
                len(rows),
                model_err.mean(),
                np.sqrt((model_err**2).mean()),
                naive_err.mean(),
                mean_err.mean(),
            )
        )
    assert_same_rows(jobs.newcomer_forecast_backtest(spark, data_dir), expected)


def test_rank_deficient_fit_uses_minimum_norm_solution(spark, flat_then_moving):
    expected = [row[:5] for row in reference_forecasts(flat_then_moving)]
    assert len(expected) == 10
    assert_same_rows(jobs.newcomer_forecast(spark, flat_then_moving), expected)


def test_constant_series_has_no_variance_sentiment_or_correlation(spark, make_data):
    # The mean price is 100 + 1/3, which has no exact floating-point representation.
    trades = [
        make_trade(d, f"buyer {d // 2}", "s", volume, price)
        for d in range(60)
        for volume, price in ((2, 100), (1, 101))
    ]
    data = make_data(trades=trades)
    assert tuples(
        jobs.feature_grid(spark, data).select("roll_var", "mean_rel").distinct()
    ) == [(None, 1.0), (0.0, 1.0)]
    assert tuples(jobs.sentiment_scores(spark, data).drop("trade_date").distinct()) == [
        ("S", 0.0, 0.0, 0.0, 0.0)
    ]
    correlated_df = (
        jobs.newcomer_feature_screen(spark, data).dropna().select("feature").distinct()
    )
    assert tuples(correlated_df) == [("roll_rank",)]
