"""Forecasts of energy use by sector and type, of prices by town and flat type, and of trips by station."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, to_json

from cityloom.functions.dates import month_from_parts, parse_year_month
from cityloom.models import series, series_fits
from cityloom.models.tracking import ModelRun
from cityloom.runtime import materialize
from cityloom.sources.tables import read_table
from cityloom.sources.warehouse import Warehouse

_ENERGY_KEYS = ["sector", "energy_type"]
_MARKET_KEYS = ["town", "flat_type"]
_STATION_KEYS = ["station_code"]
_FORECAST_COLUMNS = ["forecast", "mae", "rmse", "next_forecast"]


def _read_energy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = read_table(spark, data_dir, "energy_usage")
    return series.prepare_series(
        readings, _ENERGY_KEYS, month_from_parts(), "consumption_gwh"
    )


def _read_ridership_series(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = col("tap_in_count").cast("double") + col("tap_out_count")
    return series.prepare_series(
        read_table(spark, data_dir, "station_usage"),
        _STATION_KEYS,
        month_from_parts(),
        trips,
    )


def _log_energy_errors(
    warehouse: Warehouse, model_name: str, forecasts: DataFrame, parameters: dict
) -> None:
    metrics = forecasts.filter(col("position") == 0).select(
        col("mae").alias("metric_value"),
        col("points").alias("dataset_size"),
        to_json(struct(*_ENERGY_KEYS)).alias("notes"),
    )
    ModelRun(warehouse, model_name, "time_series").log_each("mae", metrics, parameters)


def energy_sma_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    window: int = 3,
) -> DataFrame:
    """Forecast each monthly energy series with a simple moving average of the preceding points and log the MAE."""
    observations = series.filter_by_min_points(
        _read_energy_series(spark, data_dir), _ENERGY_KEYS, min_points=window + 1
    )
    with_sma = observations.withColumn(
        "sma", series.moving_average(_ENERGY_KEYS, [1] * window)
    )
    forecasts = materialize(series.forecast_from_level(with_sma, _ENERGY_KEYS, "sma"))
    _log_energy_errors(
        warehouse or Warehouse.scratch(spark),
        "moving_average",
        forecasts,
        {"window": window},
    )
    return forecasts.select(
        *_ENERGY_KEYS, "period", "actual", "sma", *_FORECAST_COLUMNS
    )


def energy_exp_smoothing_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    alpha: float = 0.3,
) -> DataFrame:
    """Forecast each energy series with exponential smoothing and log the MAE.

    The first point uses its actual value as the forecast and is excluded from the error metrics.
    """
    levels = series_fits.smoothed_levels(
        _read_energy_series(spark, data_dir), _ENERGY_KEYS, alpha, min_points=3
    )
    forecasts = materialize(series.forecast_from_level(levels, _ENERGY_KEYS, "level"))
    _log_energy_errors(
        warehouse or Warehouse.scratch(spark), "smoothing", forecasts, {"alpha": alpha}
    )
    filled = forecasts.withColumn("forecast", coalesce("forecast", "actual"))
    return filled.select(*_ENERGY_KEYS, "period", "actual", *_FORECAST_COLUMNS)


def energy_forecast_backtest(
    spark: SparkSession, data_dir: str, window: int = 3, alpha: float = 0.3
) -> DataFrame:
    """Backtest moving average, exponential smoothing and linear trend to find the best method per energy series."""
    levels = series_fits.smoothed_levels(
        _read_energy_series(spark, data_dir), _ENERGY_KEYS, alpha, min_points=window + 1
    )
    methods = {
        "sma": series.moving_average(_ENERGY_KEYS, [1] * window),
        "smoothing": col("level"),
        "trend": series.linear_trend_forecast(_ENERGY_KEYS),
    }
    return series.backtest(
        levels.withColumns(methods), _ENERGY_KEYS, list(methods), warm_up=window
    )


def town_price_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to monthly prices for each town and flat type and forecast the next value."""
    resales = read_table(spark, data_dir, "resale_flats")
    prices = series.prepare_series(
        resales, _MARKET_KEYS, parse_year_month("month"), "resale_price"
    )
    trends = series.linear_trend(
        series.filter_by_min_points(prices, _MARKET_KEYS, min_points=3), _MARKET_KEYS
    )
    return trends.select(
        *_MARKET_KEYS,
        "period",
        "actual",
        "trend",
        "slope",
        "intercept",
        "mae",
        "next_forecast",
    )


def ridership_weighted_average(
    spark: SparkSession, data_dir: str, window: int = 7
) -> DataFrame:
    """Return each station's monthly trips with their recency-weighted moving average and first difference."""
    return _read_ridership_series(spark, data_dir).select(
        *_STATION_KEYS,
        "period",
        col("actual").alias("trips"),
        series.moving_average(_STATION_KEYS, range(window, 0, -1)).alias("wma"),
        series.difference(_STATION_KEYS).alias("difference"),
    )


def ridership_holt_forecast(
    spark: SparkSession, data_dir: str, steps: int = 14
) -> DataFrame:
    """Return each station's trip forecast and fitted parameters from Holt's additive-trend method."""
    return series_fits.holt_forecast(
        _read_ridership_series(spark, data_dir), _STATION_KEYS, steps
    )


def ridership_stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each station's monthly trips are stationary or need differencing before modelling."""
    return series_fits.stationarity_test(
        _read_ridership_series(spark, data_dir), _STATION_KEYS
    )


def ridership_arima_forecast(
    spark: SparkSession, data_dir: str, steps: int = 7
) -> DataFrame:
    """Forecast each station's trips with ARIMA(2,1,1), excluding stations with fewer than ten months of data."""
    return series_fits.arima_forecast(
        _read_ridership_series(spark, data_dir), _STATION_KEYS, steps
    )
