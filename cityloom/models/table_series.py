"""Forecasting for a single time series built from an entire table.

At timestamp granularity the series can be as long as the table, so it is never collected into one task. Moving
averages are computed over overlapping blocks, and exponential smoothing uses a parallel prefix scan.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    regr_intercept,
    regr_slope,
    sequence,
    when,
)
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from cityloom.functions.columns import column
from cityloom.functions.dates import as_utc_time, month_from_parts, parse_period
from cityloom.models.features import InsufficientDataError
from cityloom.models.recurrences import with_recurrence_states
from cityloom.models.series import prepare_series
from cityloom.operators.ordering import with_row_number
from cityloom.runtime import materialize_with_metrics, create_local_df

YEAR_AND_MONTH = "year+month"
# A column whose name contains one of these keywords is treated as a date column.
DATE_COLUMN_KEYWORDS = ("date", "time", "month", "year", "period")
METHODS = ("sma_forecast", "exp_smoothing", "linear_trend")
MIN_POINTS = 3

_POINTS_PER_BLOCK = 100_000


class Forecast(NamedTuple):
    """Forecast result. ``points`` holds ``actual`` and ``predicted`` per ``period``, plus a row for the next step."""

    points: DataFrame
    mae: float
    next_forecast: float


class TableSeries:
    """A time series of a table's finite values, averaged per valid date and ordered by date.

    The date defaults to the integer columns ``year`` and ``month``, or else the first column with a date-like name.
    The value defaults to the last remaining numeric column. String dates are parsed with ``parse_period``.
    """

    def __init__(
        self,
        table: DataFrame,
        date_column: str | None = None,
        value_column: str | None = None,
        date_format: str | None = None,
    ):
        self.date_column = date_column or _infer_date_column(table)
        non_date_schema = table.drop(*self.date_column.split("+")).schema
        numeric_columns = [
            field.name
            for field in non_date_schema
            if isinstance(field.dataType, NumericType)
        ]
        if not (value_column or numeric_columns):
            raise InsufficientDataError("A forecast needs a numeric column", 0)
        self.value_column = value_column or numeric_columns[-1]
        value = column(self.value_column).cast("double")
        points = prepare_series(
            table,
            [],
            _parse_period(table, self.date_column, date_format).cast("timestamp_ntz"),
            value,
        )
        self.points = with_row_number(points, ["period"], "position", start=0)
        coefficients = regr_slope("actual", "position"), regr_intercept(
            "actual", "position"
        )
        self.size, self._slope, self._intercept = self.points.agg(
            count("*"), *coefficients
        ).first()

    def forecast(self, method: str, window: int = 3, alpha: float = 0.3) -> Forecast:
        """Predict each point by trailing average (``window``), exponential smoothing (``alpha``) or linear trend."""
        if method not in METHODS or window < 1 or not 0 < alpha <= 1:
            raise ValueError(
                f"Choose one of {METHODS}, a positive window and an alpha above 0 and at most 1"
            )
        min_points = (
            max(MIN_POINTS, window + 1) if method == "sma_forecast" else MIN_POINTS
        )
        if self.size < min_points:
            raise InsufficientDataError(
                f"{method} needs {min_points} points", self.size
            )
        next_step_df = create_local_df(
            self.points.sparkSession, [(self.size,)], "position bigint"
        )
        points = self.points.unionByName(next_step_df, allowMissingColumns=True)
        if method == "linear_trend":
            predictions_df = points.withColumn(
                "predicted", col("position") * self._slope + self._intercept
            )
        elif method == "sma_forecast":
            predictions_df = _forecast_moving_average(points, window)
        else:
            predictions_df = _forecast_exp_smoothing(points, self.size + 1, alpha)
        errors = F.abs(col("actual") - col("predicted"))
        result_df, metrics = materialize_with_metrics(
            predictions_df, mae=avg(errors), ahead=max_by("predicted", "position")
        )
        return Forecast(result_df, metrics["mae"], metrics["ahead"])


def _infer_date_column(table: DataFrame) -> str:
    if {"year", "month"} <= {
        field.name for field in table.schema if isinstance(field.dataType, IntegralType)
    }:
        return YEAR_AND_MONTH
    for name in table.columns:
        if any(keyword in name.lower() for keyword in DATE_COLUMN_KEYWORDS):
            return name
    raise InsufficientDataError("A forecast needs a date column", 0)


def _parse_period(table: DataFrame, name: str, date_format: str | None) -> Column:
    """Parse a column as dates or timestamps, interpreting whole numbers as years."""
    if name == YEAR_AND_MONTH:
        return month_from_parts()
    match table.schema[name].dataType:
        case NumericType():
            return month_from_parts(
                when(column(name) % 1 == 0, column(name).try_cast("int")), lit(1)
            )
        case StringType():
            return parse_period(name, date_format)
        case TimestampType():
            return as_utc_time(column(name))
        case DateType() | TimestampNTZType():
            return column(name)
    raise InsufficientDataError(f"The column {name} holds no dates", 0)


def _forecast_moving_average(points: DataFrame, window: int) -> DataFrame:
    block_size = max(_POINTS_PER_BLOCK, window)
    primary_block = expr(f"position div {block_size}")
    overlap_block = expr(f"(position + {window}) div {block_size}")
    lookback = Window.partitionBy("block").orderBy("position").rowsBetween(-window, -1)
    blocks_df = points.withColumn(
        "block", explode(sequence(primary_block, overlap_block))
    )
    averaged_df = blocks_df.withColumn(
        "predicted", when(col("position") >= window, avg("actual").over(lookback))
    )
    return averaged_df.filter(col("block") == primary_block).drop("block")


def _forecast_exp_smoothing(
    points: DataFrame, num_points: int, alpha: float
) -> DataFrame:
    has_previous = col("position") > 0
    inputs_df = points.withColumn(
        "input", col("actual") * when(has_previous, float(alpha)).otherwise(1.0)
    )
    levels_df = with_recurrence_states(inputs_df, num_points, 1.0 - alpha)
    return levels_df.withColumn("predicted", when(has_previous, col("state"))).drop(
        "state"
    )
