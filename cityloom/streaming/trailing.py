"""On-demand, exactly-once processing of the unprocessed events in a trailing window.

Each pass first copies its events to ``handled_events``. That single write marks them as processed and determines what
the pass aggregates, so the two steps are atomic. The next call completes a pass that failed before its summary.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from cityloom.functions.columns import first_matching_label
from cityloom.functions.dates import timestamp_literal
from cityloom.sources.tables import read_table
from cityloom.sources.warehouse import InternalTableName, Warehouse
from cityloom.streaming.events import (
    ALERT_RULES,
    CROWDING,
    UNKNOWN,
    build_feed_aggregates,
    with_payload_fields,
)

HANDLED = "handled_events"
QUARANTINE = InternalTableName("quarantine_events")
SUMMARIES = "window_summaries"


def summarize_events(parsed_events: DataFrame) -> DataFrame:
    """Return one row per metric with any alert it triggers, plus a ``station_count`` of crowding events per station."""
    valid_events = parsed_events.filter("payload_ok")
    aggregates = build_feed_aggregates()
    totals = valid_events.agg(*aggregates.values()).unpivot(
        [], list(aggregates), "metric", "value"
    )
    alert_conditions = {
        rule.name: (col("metric") == rule.measure) & (col("value") > rule.threshold)
        for rule in ALERT_RULES
    }
    station_counts = (
        valid_events.filter(col("event_type") == CROWDING)
        .groupBy(
            lit("station_count").alias("metric"),
            coalesce("station", lit(UNKNOWN)).alias("station"),
        )
        .agg(count("*").cast("double").alias("value"))
    )
    return station_counts.unionByName(
        totals.withColumn("alert", first_matching_label(alert_conditions)),
        allowMissingColumns=True,
    )


def process_window(
    warehouse: Warehouse, events: DataFrame, now: datetime | None, duration: timedelta
) -> DataFrame:
    """Summarize the unprocessed events between ``now - duration`` and ``now``, and mark them as processed.

    Events of every type are marked. Those with a malformed payload are also quarantined.
    """
    pass_no = (
        warehouse.read(SUMMARIES).agg(F.max("pass_no")).first()[0] + 1
        if warehouse.exists(SUMMARIES)
        else 1
    )
    in_window = col("event_time").between(
        timestamp_literal(now) - lit(duration), timestamp_literal(now)
    )
    pending = events.filter(in_window & (col("processed") == 0))
    if warehouse.exists(HANDLED):
        pending = pending.join(
            warehouse.read(HANDLED).filter(in_window), "event_id", "left_anti"
        )
    status_columns = {"processed": lit(1), "pass_no": lit(pass_no)}
    warehouse.append(
        HANDLED, with_payload_fields(pending).withColumns(status_columns), batch=pass_no
    )

    claimed_events = warehouse.read(HANDLED).filter(col("pass_no") == pass_no)
    malformed_events = claimed_events.filter(~col("payload_ok")).select(
        *events.columns, lit("bad_payload").alias("reason")
    )
    warehouse.append(QUARANTINE, malformed_events, batch=pass_no)
    warehouse.append(
        SUMMARIES,
        summarize_events(claimed_events).withColumn("pass_no", lit(pass_no)),
        batch=pass_no,
    )
    return warehouse.read(SUMMARIES).filter(col("pass_no") == pass_no).drop("pass_no")


def event_window_process(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    minutes: float = 60,
    now: datetime | None = None,
) -> DataFrame:
    """Process pending events from the last ``minutes`` minutes. ``now`` defaults to the latest event's arrival time."""
    events = read_table(spark, data_dir, "stream_events")
    now = now or events.agg(F.max("event_time")).first()[0]
    return process_window(
        warehouse or Warehouse.scratch(spark), events, now, timedelta(minutes=minutes)
    )
