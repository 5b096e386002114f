"""Tumbling, sliding and session windows over events.

Without ``lateness`` there is no watermark, so late events are always counted and the state is as large as the
result. With it, Spark evicts windows that far behind the latest event and drops their late-arriving events.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    format_string,
    lit,
    when,
    zeroifnull,
)

from cityloom.functions.dates import as_instant, as_utc_time
from cityloom.operators.relational import explode_entries
from cityloom.streaming.events import (
    ALERT_RULES,
    CROWDING,
    LISTING,
    WEATHER,
    build_feed_aggregates,
    filter_valid_events,
)

WINDOW_DURATION = timedelta(minutes=5)
SLIDE_DURATION = timedelta(minutes=1)
SESSION_GAP = timedelta(minutes=30)


def aggregate_windows(
    events: DataFrame,
    time_column: str,
    keys: list[str],
    aggregates: list[Column],
    duration: timedelta,
    slide: timedelta | None = None,
    lateness: timedelta | None = None,
) -> DataFrame:
    """Aggregate events by ``window_start`` and keys. Windows start at multiples of ``slide`` and are end-exclusive."""
    timestamped = events.withColumn("_instant", as_instant(time_column))
    if lateness is not None:
        timestamped = timestamped.withWatermark("_instant", _format_interval(lateness))
    window = F.window(
        "_instant", _format_interval(duration), _format_interval(slide or duration)
    )
    aggregated = timestamped.groupBy(window, *keys).agg(*aggregates)
    return aggregated.select(
        as_utc_time(col("window.start")).alias("window_start"), *aggregated.columns[1:]
    )


def _format_interval(duration: timedelta) -> str:
    return f"{duration.total_seconds():.6f} seconds"


def _event_count() -> Column:
    return count("*").alias("event_count")


def crowding_windows(
    events: DataFrame,
    duration: timedelta = WINDOW_DURATION,
    lateness: timedelta | None = None,
) -> DataFrame:
    """Compute the crowding event count and mean passenger count per station in tumbling windows on ``occurred_at``."""
    aggregates = [
        _event_count(),
        avg(zeroifnull("passenger_count")).alias("avg_passengers"),
    ]
    crowding = filter_valid_events(events, CROWDING)
    return aggregate_windows(
        crowding, "occurred_at", ["station"], aggregates, duration, lateness=lateness
    )


def weather_windows(
    events: DataFrame,
    duration: timedelta = WINDOW_DURATION,
    slide: timedelta = SLIDE_DURATION,
    lateness: timedelta | None = None,
) -> DataFrame:
    """Compute the mean temperature and pollution index per region in sliding windows on ``occurred_at``."""
    means = [
        avg(zeroifnull("temperature_c")).alias("avg_temp"),
        avg(zeroifnull("psi")).alias("avg_psi"),
    ]
    weather = filter_valid_events(events, WEATHER)
    return aggregate_windows(
        weather,
        "occurred_at",
        ["region"],
        [_event_count(), *means],
        duration,
        slide,
        lateness,
    )


def alert_windows(
    events: DataFrame,
    duration: timedelta = WINDOW_DURATION,
    lateness: timedelta | None = None,
) -> DataFrame:
    """Compute the metrics used by the alert rules in tumbling windows on arrival time."""
    aggregates = build_feed_aggregates()
    alert_aggregates = [aggregates[rule.measure] for rule in ALERT_RULES]
    valid_events = filter_valid_events(events, CROWDING, LISTING, WEATHER)
    return aggregate_windows(
        valid_events, "event_time", [], alert_aggregates, duration, lateness=lateness
    )


def evaluate_alerts(window_metrics: DataFrame) -> DataFrame:
    """Return one row for each alert triggered by a row of ``alert_windows``."""
    candidates = explode_entries(
        {
            "alert_type": rule.name,
            "severity": rule.severity,
            "value": when(col(rule.measure) > rule.threshold, col(rule.measure)),
            "message": format_string(rule.wording, rule.measure),
        }
        for rule in ALERT_RULES
    )
    return window_metrics.select("window_start", candidates).dropna(subset="value")


def build_partial_sessions(
    events: DataFrame, gap: timedelta = SESSION_GAP, lateness: timedelta | None = None
) -> DataFrame:
    """Aggregate each station's crowding events into partial sessions, using tumbling windows of duration ``gap``.

    Events in one window are less than ``gap`` apart, so they always share a session. Unlike Spark's session
    window, this is a regular aggregation, which distributes a hot station across tasks and needs no watermark.
    """
    aggregates = [
        F.min("occurred_at").alias("first_at"),
        F.max("occurred_at").alias("last_at"),
        _event_count(),
        F.sum(zeroifnull("passenger_count")).alias("total_passengers"),
    ]
    crowding = filter_valid_events(events, CROWDING)
    return aggregate_windows(
        crowding, "occurred_at", ["station"], aggregates, gap, lateness=lateness
    )


def merge_partial_sessions(
    partial_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge partial or existing sessions that overlap or are at most ``gap`` apart.

    A station has at most one partial session and one session per ``gap`` interval, regardless of event volume.
    """
    station_window = Window.partitionBy("station").orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_session = col("first_at") > max_previous_end + lit(gap)
    return (
        partial_sessions.withColumn("_starts", starts_session)
        .withColumn("_session", count_if("_starts").over(station_window))
        .groupBy("station", "_session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("event_count").alias("event_count"),
            F.sum("total_passengers").alias("total_passengers"),
        )
        .drop("_session")
    )
