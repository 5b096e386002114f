"""Incremental sessionization, where the cost of a micro-batch scales with the sessions it affects.

The stored sessions are the only state. They are partitioned by end date, so a batch reads only the partitions from
just before its first event onward, and overwrites only those in which a session is added or removed.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit, unix_date, when

from cityloom.operators.relational import materialize_lookup
from cityloom.runtime import materialize_with_metrics
from cityloom.sources.warehouse import Warehouse
from cityloom.streaming.windows import (
    SESSION_GAP,
    build_partial_sessions,
    merge_partial_sessions,
)

SESSIONS, END_DAY = "station_sessions", "_end_day"


@dataclass(frozen=True)
class SessionTracker:
    """Maintains per-station sessions of crowding events in ``station_sessions``."""

    warehouse: Warehouse
    gap: timedelta = SESSION_GAP

    def take_batch(self, events: DataFrame, batch_id: int | None) -> None:
        """Process a batch of events, however late. Each starts a session, extends one, or merges two adjacent ones."""
        partial_sessions = build_partial_sessions(events, self.gap).drop("window_start")
        if not self.warehouse.exists(SESSIONS):
            self.warehouse.append(
                SESSIONS,
                _with_end_day(merge_partial_sessions(partial_sessions, self.gap)),
                batch=batch_id,
                partition_by=END_DAY,
            )
            return
        partial_sessions, batch_metrics = materialize_with_metrics(
            partial_sessions, first_day=_epoch_day(F.min("first_at") - lit(self.gap))
        )
        affected = self._touched(partial_sessions, batch_metrics["first_day"])
        affected, affected_metrics = materialize_with_metrics(
            affected, days=collect_set(END_DAY)
        )
        merged = _with_end_day(
            merge_partial_sessions(
                partial_sessions.unionByName(affected.drop(END_DAY)), self.gap
            )
        )
        merged, merged_metrics = materialize_with_metrics(
            merged, days=collect_set(END_DAY)
        )
        # These lists hold at most one entry per calendar day, so they are safe to collect to the driver.
        if days := sorted({*affected_metrics["days"], *merged_metrics["days"]}):
            join_keys = ["station", "first_at"]
            unaffected = self.warehouse.read(SESSIONS).join(
                materialize_lookup(affected.select(join_keys)), join_keys, "anti"
            )
            self.warehouse.replace_partitions(
                SESSIONS, unaffected.unionByName(merged), days, batch=batch_id
            )

    def sessions(self) -> DataFrame:
        """Return all stored sessions. This requires only a table scan."""
        return self.warehouse.read(SESSIONS).drop(END_DAY)

    def _touched(self, partial_sessions: DataFrame, first_day: int | None) -> DataFrame:
        """Return the stored sessions within the session gap of a new partial session."""
        intervals = partial_sessions.select(
            "station", col("first_at") - lit(self.gap), col("last_at") + lit(self.gap)
        )
        intervals = intervals.toDF("station", "first_at", "last_at")
        station_bounds = intervals.groupBy("station").agg(
            F.min("first_at").alias("since"), F.max("last_at").alias("until")
        )
        recent_sessions = self.warehouse.read(SESSIONS).filter(
            col(END_DAY) >= lit(first_day)
        )
        candidates = recent_sessions.join(
            materialize_lookup(station_bounds), "station"
        ).filter("last_at >= since AND first_at <= until")

        # Ordered by start time, a session overlaps an interval that is still open at its start or begins within it.
        station_window = Window.partitionBy("station")
        is_interval = col(END_DAY).isNull()
        max_interval_end = F.max(when(is_interval, col("last_at"))).over(
            station_window.orderBy("first_at")
        )
        next_interval_start = F.min(when(is_interval, col("first_at"))).over(
            station_window.orderBy(desc("first_at"))
        )
        overlaps = (max_interval_end >= col("first_at")) | (
            next_interval_start <= col("last_at")
        )
        combined = (
            candidates.select(recent_sessions.columns)
            .unionByName(intervals, allowMissingColumns=True)
            .withColumn("meets", overlaps)
        )
        return combined.filter(col("meets") & ~is_interval).drop("meets")


def _epoch_day(timestamp: Column) -> Column:
    return unix_date(timestamp.cast("date"))


def _with_end_day(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn(END_DAY, _epoch_day(col("last_at")))
