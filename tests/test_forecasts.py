"""Compare the fitted time-series models with single-series reference implementations."""

import json
import math
from collections import defaultdict
from datetime import datetime
from itertools import product

import numpy as np
import pytest

from cityloom.models.table_series import TableSeries
from cityloom.models.tracking import model_history
from cityloom.plans import forecasts
from cityloom.runtime import create_local_df
from tests.support import assert_same_rows, read_rows, write_tables


def read_station_series(data_dir: str) -> dict[str, np.ndarray]:
    trips_by_station = defaultdict(lambda: defaultdict(list))
    for row in read_rows(data_dir, "station_usage"):
        has_valid_date = row["year"] in range(1, 10_000) and row["month"] in range(
            1, 13
        )
        if has_valid_date and None not in (
            row["station_code"],
            row["tap_in_count"],
            row["tap_out_count"],
        ):
            trips_by_station[row["station_code"]][row["year"], row["month"]].append(
                row["tap_in_count"] + row["tap_out_count"]
            )
    return {
        code: np.array(
            [np.mean(monthly_trips[month]) for month in sorted(monthly_trips)]
        )
        for code, monthly_trips in trips_by_station.items()
    }


def write_station_usage(output_dir, **series) -> str:
    rows = [
        {
            "station_code": code,
            "year": 1900 + month_index // 12,
            "month": month_index % 12 + 1,
            "tap_in_count": int(trips),
            "tap_out_count": 0,
        }
        for code, values in series.items()
        for month_index, trips in enumerate(values)
    ]
    return write_tables(output_dir, station_usage=rows)


def reference_holt(values, alpha, beta, level, trend) -> tuple[float, float, float]:
    sse = 0.0
    for value in values:
        sse += (value - level - trend) ** 2
        new_level = alpha * value + (1 - alpha) * (level + trend)
        level, trend = new_level, beta * (new_level - level) + (1 - beta) * trend
    return sse, level, trend


def reference_dickey_fuller(values: np.ndarray) -> tuple:
    diffs = np.diff(values / (values.std() or 1))

    def fit_ols(lags: int, start: int) -> tuple[float, float]:
        time_steps = range(start, len(diffs))
        design = np.array(
            [[1, diffs[:t].sum(), *diffs[t - lags : t]] for t in time_steps]
        )
        pseudoinverse = np.linalg.solve(design.T @ design, design.T)
        sse = ((diffs[start:] - design @ pseudoinverse @ diffs[start:]) ** 2).sum()
        std_error = math.sqrt(
            sse / (len(time_steps) - lags - 2) * pseudoinverse[1] @ pseudoinverse[1]
        )
        return (
            len(time_steps) * math.log(sse) + 2 * lags,
            pseudoinverse[1] @ diffs[start:] / std_error,
        )

    max_lags = math.ceil(12 * (len(values) / 100) ** 0.25)
    try:
        lags = min(
            range(max_lags + 1), key=lambda num_lags: fit_ols(num_lags, max_lags)[0]
        )
    except np.linalg.LinAlgError:
        return None, None, None
    statistic = float(fit_ols(lags, lags)[1])
    return lags, statistic, statistic < -2.8615


def test_holt_matches_reference_and_is_no_worse_than_grid_search(spark, data_dir):
    series = {
        code: values.tolist()
        for code, values in read_station_series(data_dir).items()
        if len(values) >= 3
    }
    param_grid = list(product([tenths / 10 for tenths in range(1, 10)], repeat=2))
    best_grid_sse = {
        code: min(
            reference_holt(values, *params, values[0], 0)[0] for params in param_grid
        )
        for code, values in series.items()
    }
    rows = forecasts.ridership_holt_forecast(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (c, step, len(series[c])) for c in series for step in range(1, 15)
    )
    for row in rows:
        sse, level, trend = reference_holt(
            series[row.station_code], row.alpha, row.beta, row.level0, row.trend0
        )
        assert (row.sse, row.forecast) == pytest.approx((sse, level + row.step * trend))
        assert row.sse <= best_grid_sse[row.station_code]
        assert 0 <= min(row.alpha, row.beta) <= max(row.alpha, row.beta) <= 1


def test_holt_extrapolates_linear_and_constant_series(spark, tmp_path):
    forecast_df = forecasts.ridership_holt_forecast(
        spark,
        write_station_usage(tmp_path, line=[10, 20, 30], flat=[7] * 5, short=[1, 2]),
        2,
    )
    expected = [
        ("line", 1, 40.0),
        ("line", 2, 50.0),
        ("flat", 1, 7.0),
        ("flat", 2, 7.0),
    ]
    assert_same_rows(
        forecast_df.select("station_code", "step", "forecast"), expected, tolerance=1e-6
    )


def test_stationarity_matches_reference_dickey_fuller(spark, sample_dir):
    expected = [
        (code, len(v), *reference_dickey_fuller(v))
        for code, v in read_station_series(sample_dir).items()
        if len(v) >= 30
    ]
    assert_same_rows(forecasts.ridership_stationarity_test(spark, sample_dir), expected)


def test_stationarity_is_null_for_degenerate_series(spark, tmp_path):
    degenerate = {
        "flat": [5] * 40,
        "line": range(40),
        "saw": [1, 9] * 20,
        "closed": [9, 4, 7] + [0] * 37,
    }
    result_df = forecasts.ridership_stationarity_test(
        spark, write_station_usage(tmp_path, short=range(29), **degenerate)
    )
    assert_same_rows(result_df, [(code, 40, None, None, None) for code in degenerate])


def test_arima_recovers_simulated_process(spark, tmp_path):
    shocks = np.random.default_rng(3).normal(0, 1000, 4000)
    diffs = [0.0, 0.0]
    for t in range(1, len(shocks)):
        diffs.append(
            0.6 * diffs[-1] - 0.3 * diffs[-2] + shocks[t] + 0.4 * shocks[t - 1]
        )
    values = np.cumsum(diffs)
    forecast_df = forecasts.ridership_arima_forecast(
        spark,
        write_station_usage(tmp_path, planted=values, flat=[3] * 12, short=[1] * 9),
    )
    rows_by_key = {row[:2]: row for row in forecast_df.collect()}
    first_step = rows_by_key["planted", 1]
    assert (
        first_step.ar1,
        first_step.ar2,
        first_step.ma1,
        first_step.sigma2 / 1e6,
    ) == pytest.approx((0.6, -0.3, 0.4, 1), abs=0.06)
    expected_diffs = [diffs[-1], 0.6 * diffs[-1] - 0.3 * diffs[-2] + 0.4 * shocks[-1]]
    for step in range(1, 8):
        assert rows_by_key["planted", step].forecast == pytest.approx(
            values[-1] + sum(expected_diffs[1:]), abs=300
        )
        assert rows_by_key["flat", step].forecast == 3
        expected_diffs.append(0.6 * expected_diffs[-1] - 0.3 * expected_diffs[-2])
    assert len(rows_by_key) == 14


def test_arima_outperforms_mean_baseline_on_holdout(spark, sample_dir, tmp_path):
    series = {
        code: values
        for code, values in read_station_series(sample_dir).items()
        if len(values) >= 30
    }
    train_dir = write_station_usage(
        tmp_path, **{code: values[:-7] for code, values in series.items()}
    )
    rows = forecasts.ridership_arima_forecast(spark, train_dir).collect()
    actual = np.array([series[row.station_code][row.step - 8] for row in rows])
    mean_baseline = [series[row.station_code][:-7].mean() for row in rows]
    assert (
        np.abs(actual - [row.forecast for row in rows]).mean()
        < np.abs(actual - mean_baseline).mean()
    )


def test_logs_error_metric_for_each_series(spark, warehouse, tmp_path):
    base_row = {"sector": "Homes", "energy_type": "Grid", "year": 2024}
    rows = [
        base_row | {"month": month, "consumption_gwh": gwh}
        for month, gwh in {1: 10, 2: 20, 5: 30, 9: 50}.items()
    ]
    input_dir = write_tables(tmp_path, energy_usage=rows)
    forecasts.energy_sma_forecast(spark, input_dir, warehouse)
    assert (
        forecasts.energy_exp_smoothing_forecast(spark, input_dir, warehouse, alpha=0.5)
        .first()
        .next_forecast
        == 36.25
    )
    logged_runs = [
        (row.metric_value, json.loads(row.parameters), row.dataset_size)
        for row in model_history(warehouse).collect()
    ]
    assert logged_runs == [(17.5, {"alpha": 0.5}, 4), (30.0, {"window": 3}, 4)]


@pytest.mark.parametrize(
    ("schema", "rows"),
    [
        (
            "size double, year int, month int",
            [(1.0, 2024, 3), (3.0, 2024, 3), (9.0, 2024, 13)],
        ),
        (
            "sale_month string, row_id int, size double",
            [("2024-03", 1, 2.0), ("soon", 2, 9.0)],
        ),
    ],
)
def test_infers_period_and_value_columns(spark, schema, rows):
    assert_same_rows(
        TableSeries(create_local_df(spark, rows, schema)).points,
        [(datetime(2024, 3, 1), 2.0, 0)],
    )
