"""Time-series models that need a recurrence or a solver: smoothing, Holt's method, Dickey-Fuller and ARIMA.

Each series from ``series.prepare_series`` is aggregated into one array. Within a task, series of equal length
are stacked into a matrix with one row per series and fitted together.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    count,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cityloom.runtime import with_column_once, get_compute_partition_count

# The 5% critical value of the Dickey-Fuller statistic for a regression with a constant.
ADF_CRITICAL_VALUE = -2.8615

_VALUES_PER_MATRIX = 8192
_MAX_ROOT = 0.99


def _fit_per_series(
    points: DataFrame,
    keys: Sequence[str],
    min_points: int,
    fit_fn: Callable[[np.ndarray], tuple],
    result_ddl: str,
) -> DataFrame:
    """Return one row per series with ``points``, ``history`` and the ``fit_fn`` outputs declared in ``result_ddl``."""
    result_type = StructType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def fit_batch(series: pa.Array) -> pa.Array:
        values = series.flatten().to_numpy()
        lengths = series.value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        results = [None] * len(series)
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            chunk_size = max(_VALUES_PER_MATRIX // length, 1)
            for rows in np.split(indices, range(chunk_size, len(indices), chunk_size)):
                outputs = fit_fn(values[offsets[rows, None] + np.arange(length)])
                for row, *fields in zip(rows, *(output.tolist() for output in outputs)):
                    results[row] = tuple(fields)
        return pa.array(results, arrow_type)

    # Fitting is CPU-heavy relative to the data size, so Spark must not coalesce these partitions.
    grouped = points.repartition(
        get_compute_partition_count(points.sparkSession), *keys
    ).groupBy(*keys)
    history = sort_array(collect_list(struct("period", "actual"))).alias("history")
    series_df = grouped.agg(count("*").alias("points"), history).where(
        col("points") >= min_points
    )
    fitted_df = with_column_once(
        series_df, "_fit", arrow_udf(fit_batch, result_type)("history.actual")
    )
    return fitted_df.select(*series_df.columns, "_fit.*")


def _explode_forecasts(fitted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    model_columns = [
        name
        for name in fitted_df.columns
        if name not in (*keys, "history", "forecasts")
    ]
    exploded_df = fitted_df.select(
        *keys, *model_columns, posexplode("forecasts").alias("step", "forecast")
    )
    return exploded_df.select(
        *keys, (col("step") + 1).alias("step"), *model_columns, "forecast"
    )


def smoothed_levels(
    points: DataFrame, keys: Sequence[str], alpha: float, min_points: int
) -> DataFrame:
    """Filter and index series like ``series.filter_by_min_points``, adding an exponentially smoothed ``level``.

    The level is initialised to the first value and uses ``alpha`` as the smoothing factor.
    """
    fitted_df = _fit_per_series(
        points, keys, min_points, partial(_smooth, alpha=alpha), "level array<double>"
    )
    exploded_df = fitted_df.select(
        *keys,
        "points",
        posexplode(arrays_zip("history", "level")).alias("position", "point"),
    )
    return exploded_df.select(
        *keys, "point.history.*", "position", "points", "point.level"
    )


def _smooth(values: np.ndarray, alpha: float) -> tuple:
    levels = values.copy()
    for t in range(1, values.shape[1]):
        levels[:, t] = levels[:, t - 1] + alpha * (values[:, t] - levels[:, t - 1])
    return (levels,)


def holt_forecast(
    points: DataFrame, keys: Sequence[str], steps: int, min_points: int = 3
) -> DataFrame:
    """Forecast with Holt's additive trend method, fitting the smoothing factors and initial state by least squares."""
    result_ddl = "alpha double, beta double, level0 double, trend0 double, sse double, forecasts array<double>"
    return _explode_forecasts(
        _fit_per_series(
            points, keys, min_points, partial(_fit_holt, steps=steps), result_ddl
        ),
        keys,
    )


def _fit_holt(values: np.ndarray, steps: int) -> tuple:
    """Fit alpha and beta by coarse-to-fine grid search.

    The errors are linear in the initial level and trend, so those are solved for directly.
    """
    baseline = values[:, :1]
    observed = (values - baseline).T[:, :, None]
    alpha = beta = np.full_like(baseline, 0.5)
    for radius, grid_size in ((0.5, 11), (0.08, 5), (0.02, 5)):
        alpha_offsets, beta_offsets = np.meshgrid(
            *[np.linspace(-radius, radius, grid_size)] * 2
        )
        candidates = (alpha + alpha_offsets.ravel()).clip(0, 1), (
            beta + beta_offsets.ravel()
        ).clip(0, 1)
        errors = _holt_pass(observed, *candidates, 0.0, 0.0)[0]
        regressors = np.stack(
            [
                _holt_pass(0 * observed, *candidates, *unit)[0]
                for unit in ((-1.0, 0.0), (0.0, -1.0))
            ]
        )
        initial_state = _solve_least_squares(regressors, errors)
        best = _squared_error(regressors, errors, initial_state).argmin(
            axis=1, keepdims=True
        )
        alpha, beta, level0, trend0 = (
            np.take_along_axis(grid, best, axis=1)
            for grid in (*candidates, *initial_state)
        )
    errors, level, trend = _holt_pass(observed, alpha, beta, level0, trend0)
    parameters = (alpha, beta, baseline + level0, trend0, (errors**2).sum(axis=0))
    return *(
        parameter[:, 0] for parameter in parameters
    ), baseline + level + trend * np.arange(1, steps + 1)


def _holt_pass(
    observed: np.ndarray, alpha: np.ndarray, beta: np.ndarray, level, trend
) -> tuple:
    errors = np.empty((len(observed), *alpha.shape))
    trend_gain = alpha * beta
    for t, value in enumerate(observed):
        predicted = level + trend
        errors[t] = value - predicted
        level = predicted + alpha * errors[t]
        trend = trend + trend_gain * errors[t]
    return errors, level, trend


def _solve_least_squares(regressors: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve least squares for each series and candidate. Input axes: (regressor,) time, series, candidate."""
    gram = np.einsum("itsc,jtsc->scij", regressors, regressors)
    ridge = (1e-12 * np.trace(gram, axis1=2, axis2=3) + 1e-300)[
        ..., None, None
    ] * np.eye(len(regressors))
    solution = np.linalg.solve(
        gram + ridge, np.einsum("itsc,tsc->sci", regressors, target)[..., None]
    )
    return np.moveaxis(solution[..., 0], -1, 0)


def _squared_error(
    regressors: np.ndarray, target: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    return (_residuals(regressors, target, coefficients) ** 2).sum(axis=0)


def _residuals(
    regressors: np.ndarray, target: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    return target - np.einsum("itsc,isc->tsc", regressors, coefficients)


def arima_forecast(
    points: DataFrame, keys: Sequence[str], steps: int, min_points: int = 10
) -> DataFrame:
    """Forecast with a stationary, invertible ARIMA(2,1,1) without drift, fitted by conditional least squares."""
    result_ddl = (
        "ar1 double, ar2 double, ma1 double, sigma2 double, forecasts array<double>"
    )
    return _explode_forecasts(
        _fit_per_series(
            points, keys, min_points, partial(_fit_arima, steps=steps), result_ddl
        ),
        keys,
    )


def _fit_arima(values: np.ndarray, steps: int) -> tuple:
    """Grid-search the MA coefficient. With the MA term filtered out, the AR coefficients are a linear fit."""
    diffs = np.pad(np.diff(values), ((0, 0), (2, 0))).T
    lagged = np.stack([diffs[2:], diffs[1:-1], diffs[:-2]])[..., None]
    ma = np.zeros((len(values), 1))
    for radius, grid_size in ((0.95, 39), (0.05, 11), (0.01, 11), (0.0, 1)):
        # Sort by absolute offset so that ties favour the smallest adjustment.
        candidates = (
            ma + sorted(np.linspace(-radius, radius, grid_size), key=abs)
        ).clip(-_MAX_ROOT, _MAX_ROOT)
        filtered = np.repeat(lagged, grid_size, axis=-1)
        for t in range(1, filtered.shape[1]):
            filtered[:, t] -= candidates * filtered[:, t - 1]
        ar = _enforce_stationarity(_solve_least_squares(filtered[1:], filtered[0]))
        residuals = _residuals(filtered[1:], filtered[0], ar)
        ma = np.take_along_axis(
            candidates, (residuals**2).sum(axis=0).argmin(axis=1, keepdims=True), axis=1
        )
    (ar1, ar2), ma1, residuals = ar[..., 0], ma[:, 0], residuals[..., 0]
    forecast_diffs = [
        diffs[-1],
        ar1 * diffs[-1] + ar2 * diffs[-2] + ma1 * residuals[-1],
    ]
    while len(forecast_diffs) <= steps:
        forecast_diffs.append(ar1 * forecast_diffs[-1] + ar2 * forecast_diffs[-2])
    return (
        ar1,
        ar2,
        ma1,
        (residuals**2).mean(axis=0),
        values[:, -1:] + np.cumsum(forecast_diffs[1:], axis=0).T,
    )


def _enforce_stationarity(ar: np.ndarray) -> np.ndarray:
    """Shrink the two AR coefficients so that no characteristic root exceeds ``_MAX_ROOT`` in magnitude."""
    spectral_radius = np.abs(np.abs(ar[0]) + np.emath.sqrt(ar[0] ** 2 + 4 * ar[1])) / 2
    scale = _MAX_ROOT / np.maximum(spectral_radius, _MAX_ROOT)
    return np.stack([ar[0] * scale, ar[1] * scale**2])


def stationarity_test(
    points: DataFrame, keys: Sequence[str], min_points: int = 30
) -> DataFrame:
    """Run the augmented Dickey-Fuller test with a constant, selecting the number of ``lags`` by AIC.

    The results are null for a series whose regressions are singular or fit perfectly.
    """
    results_df = _fit_per_series(
        points, keys, min_points, _dickey_fuller, "lags int, statistic double"
    )
    return results_df.drop("history").withColumn(
        "is_stationary", col("statistic") < ADF_CRITICAL_VALUE
    )


def _dickey_fuller(values: np.ndarray) -> tuple:
    max_lags = math.ceil(12 * (values.shape[1] / 100) ** 0.25)
    design = _build_adf_matrix(values, max_lags)
    r_factor = np.linalg.qr(design, mode="r")
    # A linearly dependent column means collinear regressors or, if it is the last column, a perfect fit.
    is_valid = (
        np.abs(np.diagonal(r_factor, axis1=1, axis2=2))
        > 1e-9 * np.linalg.norm(design, axis=1)
    ).all(axis=1)
    # The models are nested, so one QR factorisation gives the sum of squared errors for every lag order.
    sse = np.cumsum(r_factor[:, ::-1, -1] ** 2, axis=1)[:, ::-1][:, 2:]
    aic = design.shape[1] * np.log(np.where(is_valid[:, None], sse, 1)) + 2 * np.arange(
        max_lags + 1
    )
    lags = aic.argmin(axis=1)
    statistics = np.zeros(len(values))
    for num_lags in np.unique(lags[is_valid]):
        selected = is_valid & (lags == num_lags)
        # Make the lagged level the last regressor so its t-statistic follows directly from the R factor.
        design = _build_adf_matrix(values[selected], num_lags)[
            :, :, [0, *range(2, num_lags + 2), 1, -1]
        ]
        r_factor = np.linalg.qr(design, mode="r")
        residual_std = np.abs(r_factor[:, -1, -1]) / math.sqrt(
            design.shape[1] - num_lags - 2
        )
        statistics[selected] = (
            np.sign(r_factor[:, -2, -2]) * r_factor[:, -2, -1] / residual_std
        )
    return np.ma.array(lags, mask=~is_valid), np.ma.array(statistics, mask=~is_valid)


def _build_adf_matrix(values: np.ndarray, num_lags: int) -> np.ndarray:
    """Build each series' ADF matrix with columns: constant, lagged level, lagged differences, current difference."""
    diffs = np.diff(values)
    lagged_level = (values - values[:, :1])[:, num_lags:-1]
    lagged_diffs = [diffs[:, num_lags - lag : -lag] for lag in range(1, num_lags + 1)]
    return np.stack(
        [np.ones_like(lagged_level), lagged_level, *lagged_diffs, diffs[:, num_lags:]],
        axis=2,
    )
