"""Forecasting for multiple time series using window functions.

A ``points`` DataFrame has key columns, a ``period`` and an ``actual`` value. Values are averaged per period before
windowing, so partition size is bounded by the number of periods regardless of the row count per key. Steps are
positions in the series; gaps are not filled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    last,
    max_by,
    regr_intercept,
    regr_slope,
    row_number,
    sqrt,
    when,
)

from cityloom.functions.columns import ColumnOrName, all_not_null, column
from cityloom.functions.numbers import is_finite
from cityloom.operators.relational import explode_entries


def prepare_series(
    df: DataFrame, keys: Sequence[str], period: Column, value: ColumnOrName
) -> DataFrame:
    """Average the finite values for each non-null key and period."""
    valid_df = df.filter(all_not_null(*keys) & is_finite(value))
    return (
        valid_df.groupBy(*keys, period.alias("period"))
        .agg(avg(column(value)).alias("actual"))
        .dropna(subset="period")
    )


def _series_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("period")


def _full_series_window(keys: Sequence[str]) -> WindowSpec:
    return _series_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def filter_by_min_points(
    points: DataFrame, keys: Sequence[str], min_points: int
) -> DataFrame:
    """Keep series with at least ``min_points`` points; add a zero-based ``position`` and the length as ``points``."""
    indexed_df = points.withColumns(
        {
            "position": row_number().over(_series_window(keys)) - 1,
            "points": count("*").over(_full_series_window(keys)),
        }
    )
    return indexed_df.filter(col("points") >= min_points)


def moving_average(keys: Sequence[str], weights: Sequence[float]) -> Column:
    """Return the trailing weighted average, with the current point's weight first. Null until the window is full."""
    terms = (
        F.lag("actual", lag).over(_series_window(keys)) * weight
        for lag, weight in enumerate(weights)
    )
    return sum(terms) / sum(weights)


def difference(keys: Sequence[str]) -> Column:
    """Return the first difference of each series."""
    return col("actual") - F.lag("actual").over(_series_window(keys))


def forecast_from_level(
    points: DataFrame, keys: Sequence[str], level_column: str
) -> DataFrame:
    """Use the previous point's level as the ``forecast``; add ``mae``, ``rmse`` and ``next_forecast``."""
    error = col("actual") - col("forecast")
    full_window = _full_series_window(keys)
    return points.withColumn(
        "forecast", F.lag(level_column).over(_series_window(keys))
    ).withColumns(
        {
            "mae": avg(F.abs(error)).over(full_window),
            "rmse": sqrt(avg(error * error).over(full_window)),
            "next_forecast": last(level_column).over(full_window),
        }
    )


def linear_trend(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit a linear trend to each series returned by ``filter_by_min_points``.

    Adds ``slope``, ``intercept``, ``trend``, ``mae`` and ``next_forecast``.
    """
    full_window = _full_series_window(keys)
    trend = col("intercept") + col("slope") * col("position")
    return points.withColumns(_trend_coefficients(full_window)).withColumns(
        {
            "trend": trend,
            "mae": avg(F.abs(col("actual") - trend)).over(full_window),
            "next_forecast": col("intercept") + col("slope") * col("points"),
        }
    )


def linear_trend_forecast(keys: Sequence[str]) -> Column:
    """Forecast one step ahead with an expanding-window linear fit on the output of ``filter_by_min_points``."""
    coefficients = _trend_coefficients(
        _series_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    )
    return coefficients["intercept"] + coefficients["slope"] * (col("position") + 1)


def _trend_coefficients(window: WindowSpec) -> dict[str, Column]:
    return {
        "slope": regr_slope("actual", "position").over(window),
        "intercept": regr_intercept("actual", "position").over(window),
    }


def backtest(
    points: DataFrame,
    keys: Sequence[str],
    methods: Sequence[str],
    warm_up: int,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Evaluate one-step forecasts after the first ``warm_up`` points, returning one row per series and method.

    Each method names a column, added to the output of ``filter_by_min_points``, that predicts the next point.
    ``is_best`` marks the first method whose ``mae`` is within ``tolerance`` of the minimum.
    """
    errors = {
        f"{name}_error": F.abs(col("actual") - F.lag(name).over(_series_window(keys)))
        for name in methods
    }
    maes = {name: avg(f"{name}_error") for name in methods}
    min_mae = array_min(array(*maes.values()))
    best_method = coalesce(
        *(when(mae <= min_mae + tolerance, name) for name, mae in maes.items())
    )
    results = explode_entries(
        {
            "method": name,
            "mae": mae,
            "next_forecast": max_by(name, "position"),
            "is_best": best_method == name,
        }
        for name, mae in maes.items()
    )
    return (
        points.withColumns(errors)
        .filter(col("position") >= warm_up)
        .groupBy(*keys)
        .agg(results)
    )
