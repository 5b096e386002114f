"""Detect anomalous passenger counts using a rolling z-score per station.

Per-key state would send a high-volume station through a single task and score readings in arrival order.
Instead, each micro-batch is scored as a static DataFrame, together with the stored readings that precede it.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    lit,
    sequence,
    stddev_samp,
    struct,
    to_date,
    try_divide,
    when,
)

from cityloom.functions.dates import timestamp_literal
from cityloom.operators.ordering import with_row_number
from cityloom.operators.relational import last_per_key, with_join_hint, top_per_key
from cityloom.runtime import materialize
from cityloom.sources.warehouse import InternalTableName, Warehouse
from cityloom.streaming.events import CROWDING, filter_valid_events

SCORES = "crowding_scores"
RECENT = InternalTableName("crowding_recent")

_ORDER_COLUMNS = ("event_time", "event_id")
_READING_COLUMNS = ("station", *_ORDER_COLUMNS, "passenger_count")
_FRAMES_PER_BLOCK = 200


def select_crowding_readings(events_df: DataFrame) -> DataFrame:
    """Return the valid crowding events that have a passenger count."""
    return (
        filter_valid_events(events_df, CROWDING)
        .dropna(subset="passenger_count")
        .select(*_READING_COLUMNS)
    )


def with_rolling_scores(
    readings_df: DataFrame, frame_size: int, min_readings: int
) -> DataFrame:
    """Add each reading's z-score over a window frame of itself and the preceding readings at its station.

    The ordered readings are split into fixed-size blocks, and the last rows of each block are copied into the next
    as lookback. This bounds the size of each window partition, however skewed the stations are.
    """
    block_size = frame_size * _FRAMES_PER_BLOCK
    primary_block = expr(f"_position div {block_size}")
    overlap_block = expr(f"(_position + {frame_size - 1}) div {block_size}")
    numbered_df = with_row_number(
        readings_df, ["station", *_ORDER_COLUMNS], "_position", start=0
    )
    window = (
        Window.partitionBy("_block", "station")
        .orderBy("_position")
        .rowsBetween(1 - frame_size, 0)
    )
    stats_df = numbered_df.withColumn(
        "_block", explode(sequence(primary_block, overlap_block))
    ).withColumns(
        {
            "frame_start": first("event_time").over(window),
            "frame_mean": avg("passenger_count").over(window),
            "_deviation": stddev_samp("passenger_count").over(window),
            "_readings": count("*").over(window),
        }
    )
    z_score = try_divide(
        F.abs(col("passenger_count") - col("frame_mean")), col("_deviation")
    )
    scored_df = stats_df.withColumn(
        "z_score", when(col("_readings") >= min_readings, z_score)
    )
    return scored_df.filter(col("_block") == primary_block).drop(
        "_position", "_block", "_deviation", "_readings"
    )


@dataclass(frozen=True)
class AnomalyDetector:
    """Stores all scores by day in ``crowding_scores`` and each station's latest window in ``crowding_recent``."""

    warehouse: Warehouse
    frame_size: int = 50
    min_readings: int = 10
    threshold: float = 2.0

    def take_batch(self, readings_df: DataFrame, batch: int | None) -> None:
        """Score a micro-batch of readings. An out-of-order reading also causes later readings to be rescored."""
        if batch in self.warehouse.batches(RECENT):
            return
        recent_df = new_df = materialize(readings_df)
        to_score_df = new_df.withColumn("is_revision", lit(False))
        if self.warehouse.exists(RECENT):
            recent_df = new_df.unionByName(self.warehouse.read(RECENT))
            to_score_df = to_score_df.unionByName(self._stored_neighbours(new_df))
        scored_df = with_rolling_scores(
            to_score_df, self.frame_size, self.min_readings
        ).dropna(subset="is_revision")
        output_df = scored_df.withColumns(
            {"batch_no": lit(batch).cast("bigint"), "day": to_date("event_time")}
        )
        self.warehouse.append(SCORES, output_df, batch=batch, partition_by="day")
        newest_first = [desc(name) for name in _ORDER_COLUMNS]
        self.warehouse.replace(
            RECENT,
            top_per_key(recent_df, ["station"], newest_first, self.frame_size),
            batch=batch,
        )

    def anomalies(self) -> DataFrame:
        """Return the readings whose latest score is above the threshold."""
        is_anomaly = col("z_score") > self.threshold
        candidates_df = self.warehouse.read(SCORES).filter(
            is_anomaly | col("is_revision")
        )
        return last_per_key(candidates_df, ["event_id", "station"], "batch_no").filter(
            is_anomaly
        )

    def _stored_neighbours(self, new_df: DataFrame) -> DataFrame:
        """Return the stored readings that precede the new ones (``is_revision`` null) or follow them (true)."""
        sort_key = struct(*_ORDER_COLUMNS)
        recent_df = self.warehouse.read(RECENT)
        earliest_new_df = new_df.groupBy("station").agg(F.min(sort_key).alias("since"))
        stations_df = materialize(
            earliest_new_df.join(
                recent_df.groupBy("station").agg(F.max(sort_key).alias("seen")),
                "station",
            )
        )
        late_stations_df = stations_df.filter(col("since") < col("seen"))
        neighbours_df = recent_df.join(
            stations_df.filter(col("since") >= col("seen")), "station"
        )
        earliest_late_time = late_stations_df.agg(F.min("since.event_time")).first()[0]
        if earliest_late_time is not None:
            # The window frames of the readings after a late event determine how far back to read the stored scores.
            late_stations_df = with_join_hint(late_stations_df)
            lookback_start = (
                self._scores_since(earliest_late_time)
                .join(late_stations_df, "station")
                .agg(F.min("frame_start"))
                .first()[0]
            )
            history_df = (
                self._scores_since(lookback_start)
                .filter(~col("is_revision"))
                .join(late_stations_df, "station")
            )
            neighbours_df = neighbours_df.unionByName(
                history_df.select(*neighbours_df.columns)
            )
        return neighbours_df.select(
            *_READING_COLUMNS, when(sort_key > col("since"), True).alias("is_revision")
        )

    def _scores_since(self, start_time: datetime) -> DataFrame:
        start = timestamp_literal(start_time)
        return self.warehouse.read(SCORES).filter(
            (col("day") >= to_date(start)) & (col("event_time") >= start)
        )
