"""Streaming jobs over ``stream_events``.

Each job processes the events that arrived since its last run against the given warehouse, ``files_per_batch`` files
per micro-batch, and returns the cumulative result. See ``windows`` for ``lateness``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from cityloom.sources.tables import stream_table
from cityloom.sources.warehouse import Warehouse
from cityloom.streaming import anomalies, sessions, windows
from cityloom.streaming.events import with_payload_fields
from cityloom.streaming.sinks import process_available_batches, maintain_aggregate


def _read_event_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    return stream_table(spark, data_dir, "stream_events", files_per_batch)


def event_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Write each event's raw payload and parsed fields to ``events`` exactly once, and return the parsed events."""
    warehouse = warehouse or Warehouse.scratch(spark)
    parsed = with_payload_fields(_read_event_stream(spark, data_dir, files_per_batch))
    process_available_batches(
        parsed,
        warehouse,
        "events",
        lambda df, batch_id: warehouse.append("events", df, batch=batch_id),
    )
    return warehouse.read("events").drop("payload", "processed", "region")


def event_stats_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain running counts of all events and of processed events, by type and in total."""
    counts = (
        _read_event_stream(spark, data_dir, files_per_batch)
        .groupBy("event_type")
        .agg(
            count("*").alias("event_count"),
            count_if(col("processed") == 1).alias("processed_count"),
        )
    )
    by_type = maintain_aggregate(
        counts, warehouse or Warehouse.scratch(spark), "event_stats", ["event_type"]
    )
    total = by_type.agg(
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in ("event_count", "processed_count")
        )
    )
    return by_type.select(lit(False).alias("is_total"), "*").unionByName(
        total.withColumn("is_total", lit(True)), allowMissingColumns=True
    )


def event_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
    lateness: timedelta | None = None,
) -> DataFrame:
    """Return the crowding, price and air-quality alerts for each five-minute window.

    The table stores each window's metrics rather than its alerts, so late events can also retract an alert.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    metrics = windows.alert_windows(
        _read_event_stream(spark, data_dir, files_per_batch), lateness=lateness
    )
    return windows.evaluate_alerts(
        maintain_aggregate(metrics, warehouse, "alert_windows", ["window_start"])
    )


def crowding_tumbling_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
    lateness: timedelta | None = None,
) -> DataFrame:
    """Compute the crowding event count and mean passenger count per station in five-minute tumbling windows."""
    warehouse = warehouse or Warehouse.scratch(spark)
    crowding = windows.crowding_windows(
        _read_event_stream(spark, data_dir, files_per_batch), lateness=lateness
    )
    return maintain_aggregate(
        crowding, warehouse, "crowding_windows", ["window_start", "station"]
    )


def weather_sliding_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
    lateness: timedelta | None = None,
) -> DataFrame:
    """Compute the mean temperature and pollution index per region in five-minute windows that slide every minute."""
    warehouse = warehouse or Warehouse.scratch(spark)
    weather = windows.weather_windows(
        _read_event_stream(spark, data_dir, files_per_batch), lateness=lateness
    )
    return maintain_aggregate(
        weather, warehouse, "weather_windows", ["window_start", "region"]
    )


def station_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize crowding events per station. A session ends after more than 30 minutes of inactivity."""
    tracker = sessions.SessionTracker(warehouse or Warehouse.scratch(spark))
    process_available_batches(
        _read_event_stream(spark, data_dir, files_per_batch),
        tracker.warehouse,
        sessions.SESSIONS,
        tracker.take_batch,
    )
    return tracker.sessions()


def crowding_anomaly_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return passenger counts more than two standard deviations from the mean of their station's last 50 readings."""
    detector = anomalies.AnomalyDetector(warehouse or Warehouse.scratch(spark))
    readings = anomalies.select_crowding_readings(
        _read_event_stream(spark, data_dir, files_per_batch)
    )
    process_available_batches(
        readings, detector.warehouse, anomalies.SCORES, detector.take_batch
    )
    return detector.anomalies().select(
        "event_id", "station", "passenger_count", "frame_mean", "z_score"
    )
