"""Payload parsing, aggregate metrics and alert rules shared by all event jobs.

The functions here and in ``windows`` accept both streaming and batch DataFrames.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bround, col, count_if, when, zeroifnull

from cityloom.functions.dates import parse_iso_time
from cityloom.functions.json_values import with_object_fields
from cityloom.functions.numbers import exact_mean, exact_sum
from cityloom.runtime import with_column_once

CROWDING = "mrt_crowding"
LISTING = "housing_listing"
WEATHER = "weather_update"
UNKNOWN = "Unknown"


class AlertRule(NamedTuple):
    """A rule that fires when a window's rounded metric exceeds the threshold."""

    name: str
    measure: str
    threshold: float
    severity: str
    wording: str


ALERT_RULES = (
    AlertRule(
        "high_crowding",
        "total_passengers",
        2000,
        "warning",
        "Stations counted %.0f passengers",
    ),
    AlertRule(
        "price_spike", "avg_price", 700_000, "info", "Listings ask %.2f on average"
    ),
    AlertRule(
        "poor_air_quality",
        "avg_psi",
        80,
        "warning",
        "The pollution index averages %.0f",
    ),
)


def with_payload_fields(events: DataFrame) -> DataFrame:
    """Add ``payload_ok`` (true for a JSON object) and the known top-level fields that match their expected type."""
    numeric_fields = ("passenger_count", "price", "temperature_c", "psi")
    parsed = with_object_fields(
        events, "payload", ("timestamp", "station", "region"), numeric_fields
    )
    timestamped = with_column_once(parsed, "timestamp", parse_iso_time("timestamp"))
    return timestamped.withColumnRenamed("timestamp", "occurred_at")


def filter_valid_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Return events of the given types with a valid payload, filling null stations and regions with ``Unknown``."""
    parsed = with_payload_fields(events.filter(col("event_type").isin(*event_types)))
    return parsed.filter("payload_ok").fillna(UNKNOWN, subset=["station", "region"])


def build_feed_aggregates() -> dict[str, Column]:
    """Build the aggregate expressions for valid events. Null values count as 0, and a feed with no events yields 0."""

    def count_events(event_type: str) -> Column:
        return count_if(col("event_type") == event_type).cast("double")

    def get_value(event_type: str, column: str) -> Column:
        return when(col("event_type") == event_type, zeroifnull(column))

    aggregates = {
        "crowding_count": count_events(CROWDING),
        "total_passengers": exact_sum(get_value(CROWDING, "passenger_count")),
        "listing_count": count_events(LISTING),
        "avg_price": bround(exact_mean(get_value(LISTING, "price")), 2),
        "weather_count": count_events(WEATHER),
        "avg_temp": bround(exact_mean(get_value(WEATHER, "temperature_c")), 1),
        "avg_psi": bround(exact_mean(get_value(WEATHER, "psi"))),
    }
    return {
        name: zeroifnull(aggregate).alias(name)
        for name, aggregate in aggregates.items()
    }
