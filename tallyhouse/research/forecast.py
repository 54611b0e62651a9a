"""A walk-forward least-squares forecast of the next session's new buyers."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    first,
    lead,
    pandas_udf,
    sqrt,
    when,
)

from tallyhouse.registry.facts import SESSION_KEY
from tallyhouse.research.moments import merge_moments, moments_over

INPUT_FEATURES = ("sellers_growth", "min20_ratio", "mean20_ratio", "mean50_ratio")
MIN_TRAINING_ROWS = 50
FITTED_COLUMNS = ("actual", "training_rows", "label_mean", "forecast")
FORECAST_COLUMNS = (*SESSION_KEY, "training_rows", "forecast", "actual")

# Covariance eigenvalues below either tolerance (absolute, or relative to the largest) are treated as rounding noise.
NOISE_VARIANCE = 1e-24
RELATIVE_NOISE_VARIANCE = 1e-12


def with_forecasts(
    features: DataFrame,
    input_columns: Sequence[str] = INPUT_FEATURES,
    min_training_rows: int = MIN_TRAINING_ROWS,
) -> DataFrame:
    """Add ``training_rows``, ``forecast``, ``actual`` and ``label_mean`` to the output of ``market_features``.

    Fits one regression per session on all earlier sessions of the symbol. A fit needs only the means and
    covariances of its training rows, which an expanding window updates in one pass, so the cost is linear in the
    number of sessions. ``forecast`` is null until ``min_training_rows`` rows are available.
    """
    return fit_and_predict(
        with_moments(features, input_columns), input_columns, min_training_rows
    ).drop("moments")


def with_moments(
    features: DataFrame,
    input_columns: Sequence[str] = INPUT_FEATURES,
    carried: str | None = None,
) -> DataFrame:
    """Add the label ``actual`` (the next session's newcomer count) and the ``moments`` of all earlier sessions.

    For a partial history, ``carried`` names the column holding the stored moments of each symbol's first row.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    expanding_moments = moments_over(
        symbol_window.rowsBetween(Window.unboundedPreceding, -1),
        input_columns,
        "actual",
    )
    df = features.withColumn(
        "actual", lead("newcomers").over(symbol_window)
    ).withColumn("moments", expanding_moments)
    if carried is None:
        return df
    df = df.withColumn(carried, first(carried).over(symbol_window))
    return df.withColumn(
        "moments", merge_moments(col(carried), col("moments"), len(input_columns))
    )


def fit_and_predict(
    df: DataFrame,
    input_columns: Sequence[str] = INPUT_FEATURES,
    min_training_rows: int = MIN_TRAINING_ROWS,
) -> DataFrame:
    """Add ``training_rows``, ``label_mean`` and ``forecast`` to the output of ``with_moments``."""
    training_rows = col("moments.rows")
    means = col("moments.means")
    centred_inputs = array(
        *[col(name) - means[index] for index, name in enumerate(input_columns)]
    )
    centred_prediction = pandas_udf(_predict_centred, "double")(
        "moments.covariances", centred_inputs
    )
    return df.withColumns(
        {
            "training_rows": training_rows,
            "label_mean": when(training_rows > 0, means[len(input_columns)]),
            "forecast": when(
                training_rows >= min_training_rows,
                means[len(input_columns)] + centred_prediction,
            ),
        }
    )


def _predict_centred(covariances: pd.Series, centred_inputs: pd.Series) -> pd.Series:
    """Solve a batch of normal equations for the minimum-norm coefficients and apply them to the centred inputs."""
    equations, inputs = (
        np.nan_to_num(np.stack(column)) for column in (covariances, centred_inputs)
    )
    equations = equations.reshape(*inputs.shape, -1)
    (eigenvalues, eigenvectors), label_covariances = (
        np.linalg.eigh(equations[:, :, :-1]),
        equations[:, :, -1],
    )
    is_above_tolerance = eigenvalues > np.maximum(
        eigenvalues[:, -1:] * RELATIVE_NOISE_VARIANCE, NOISE_VARIANCE
    )
    inverse_eigenvalues = np.divide(
        1.0, eigenvalues, out=np.zeros_like(eigenvalues), where=is_above_tolerance
    )
    contributions = (
        np.einsum("ni,nik->nk", inputs, eigenvectors)
        * inverse_eigenvalues
        * np.einsum("ni,nik->nk", label_covariances, eigenvectors)
    )
    return pd.Series(contributions.sum(axis=1))


def backtest(forecasts: DataFrame) -> DataFrame:
    """Compare each symbol's forecast errors with those of the last-value and historical-mean baselines."""
    actual = col("actual")
    return (
        forecasts.dropna(subset=["forecast", "actual"])
        .groupBy("symbol")
        .agg(
            count("*").alias("forecasts"),
            avg(F.abs(col("forecast") - actual)).alias("model_mae"),
            sqrt(avg(F.pow(col("forecast") - actual, 2))).alias("model_rmse"),
            avg(F.abs(col("newcomers") - actual)).alias("last_value_mae"),
            avg(F.abs(col("label_mean") - actual)).alias("history_mean_mae"),
        )
    )
