"""Streaming results must be independent of batch boundaries, arrival order and restarts."""

import json
import os
import time
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cityloom.plans.files import csv_upload_load
from cityloom.sources.tables import read_table
from cityloom.sources.warehouse import Warehouse
from cityloom.streaming import anomalies, feeds, sessions, sinks, trailing, uploads
from tests.support import (
    build_input_table,
    as_tuples,
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    write_tables,
)

START = datetime(2025, 3, 3)


class CrashingWarehouse(Warehouse):
    """A warehouse that simulates a crash right after a given number of appends or partition overwrites."""

    def __init__(self, warehouse: Warehouse, appends: int):
        super().__init__(warehouse.spark, warehouse.root)
        self.appends_left = appends

    def append(self, *args, **kwargs):
        return self._unless_stopped(super().append(*args, **kwargs))

    def replace_partitions(self, *args, **kwargs):
        return self._unless_stopped(super().replace_partitions(*args, **kwargs))

    def _unless_stopped(self, row_count: int) -> int:
        self.appends_left -= 1
        if self.appends_left <= 0:
            raise RuntimeError("stopped")
        return row_count


def read_sql_statement(name: str) -> str:
    return (Path(feeds.__file__).parent / "sql" / f"{name}.sql").read_text()


def append_events(input_dir: Path, events: list[dict]) -> str:
    table_dir = input_dir / "stream_events.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        build_input_table("stream_events", events),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(input_dir)


def make_event(
    event_id: int, minutes: float, event_type: str = "mrt_crowding", **fields
) -> dict:
    timestamp = START + timedelta(minutes=minutes)
    payload = json.dumps({"station": "A", "timestamp": timestamp.isoformat(), **fields})
    return {
        "event_id": event_id,
        "event_type": event_type,
        "payload": payload,
        "event_time": timestamp,
        "processed": 0,
    }


def backdate(path: Path, days: int = 30) -> None:
    os.utime(path, (time.time() - days * 86_400,) * 2)


@pytest.mark.parametrize(
    "job",
    [
        feeds.event_ingest_stream,
        feeds.event_stats_stream,
        feeds.event_alerts_stream,
        feeds.crowding_tumbling_stream,
        feeds.weather_sliding_stream,
        feeds.station_sessions_stream,
        feeds.crowding_anomaly_stream,
    ],
)
def test_stream_matches_sql_after_out_of_order_batches_and_crash(
    spark, warehouse, sample_dir, tmp_path, job
):
    events = read_rows(sample_dir, "stream_events")
    append_events(tmp_path, events[0::3])
    input_dir = append_events(tmp_path, events[1::3])
    with pytest.raises(StreamingQueryException, match="stopped"):
        job(
            spark, input_dir, CrashingWarehouse(warehouse, appends=2), files_per_batch=1
        )
    append_events(tmp_path, events[2::3])
    assert_matches_sql(
        job(spark, input_dir, warehouse), sample_dir, read_sql_statement(job.__name__)
    )


def test_anomaly_stream_resumes_from_recent_readings_and_rescores_only_after_late_event(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(anomalies, "_FRAMES_PER_BLOCK", 2)
    events = [
        make_event(i, i // 2, passenger_count=(i * 37 % 23) ** 3, station="AAB"[i % 3])
        for i in range(900)
    ]
    late_events = [events[700]]
    for batch in (events[:400], events[400:700] + events[701:], late_events):
        result_df = feeds.crowding_anomaly_stream(
            spark, append_events(tmp_path, batch), warehouse
        )
    assert result_df.count() > 10
    assert_matches_sql(
        result_df, str(tmp_path), read_sql_statement("crowding_anomaly_stream")
    )
    revised_df = (
        warehouse.read(anomalies.SCORES).filter("is_revision").select("event_id")
    )
    assert_same_rows(revised_df, [(i,) for i in range(701, 900) if i % 3 != 2])
    assert warehouse.read(anomalies.RECENT).count() == 100


def test_late_event_merges_sessions_at_exact_gap_boundary(spark, warehouse, tmp_path):
    def ingest_and_get_session_sizes(events):
        sessions_df = feeds.station_sessions_stream(
            spark, append_events(tmp_path, events), warehouse
        )
        return [row.event_count for row in sessions_df.orderBy("first_at").collect()]

    assert ingest_and_get_session_sizes(
        [make_event(1, 0), make_event(2, 60), make_event(3, 90.0001)]
    ) == [1, 1, 1]
    assert ingest_and_get_session_sizes([make_event(4, 30)]) == [3, 1]


def test_session_batch_rewrites_only_affected_day_partitions(
    spark, warehouse, tmp_path, plan_of
):
    def ingest_and_get_rewritten_days(*minutes: float) -> list[int]:
        events = [
            make_event(i, minute, passenger_count=1) for i, minute in enumerate(minutes)
        ]
        result_df = feeds.station_sessions_stream(
            spark, append_events(tmp_path, events), warehouse
        )
        assert_matches_sql(
            result_df, str(tmp_path), read_sql_statement("station_sessions_stream")
        )
        assert "Exchange" not in plan_of(result_df)
        partitions = Path(warehouse.folders(sessions.SESSIONS)[-1]).glob(
            f"{sessions.END_DAY}=*"
        )
        return sorted(
            int(path.name.split("=")[1]) - (START - datetime(1970, 1, 1)).days
            for path in partitions
        )

    day = 24 * 60
    assert ingest_and_get_rewritten_days(
        *(i * day + 600 for i in range(10)), 3 * day - 20, 3 * day + 20
    ) == list(range(10))
    assert ingest_and_get_rewritten_days(610, 9 * day + 590) == [0, 9]
    assert ingest_and_get_rewritten_days(3 * day) == [2, 3]
    ingest_and_get_rewritten_days()
    assert len(warehouse.folders(sessions.SESSIONS)) == 3


@pytest.mark.parametrize("job", [feeds.event_ingest_stream, feeds.event_stats_stream])
def test_backdated_file_is_processed_exactly_once_after_restart(
    spark, warehouse, tmp_path, job
):
    job(spark, append_events(tmp_path, [make_event(1, 0)]), warehouse)
    input_dir = append_events(tmp_path, [make_event(2, 1)])
    backdate(tmp_path / "stream_events.parquet" / "1.parquet")
    for _ in range(2):
        assert_matches_sql(
            job(spark, input_dir, warehouse),
            input_dir,
            read_sql_statement(job.__name__),
        )


def test_later_events_retract_alert_across_batch_compaction(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "MAX_UNMERGED_BATCHES", 1)

    def ingest_and_get_alerts(event_id, psi):
        input_dir = append_events(
            tmp_path, [make_event(event_id, 1, "weather_update", psi=psi)]
        )
        return as_tuples(
            feeds.event_alerts_stream(spark, input_dir, warehouse).select(
                "alert_type", "value"
            )
        )

    assert ingest_and_get_alerts(1, 81) == [("poor_air_quality", 81.0)]
    assert ingest_and_get_alerts(2, 80) == []
    assert len(warehouse.folders("alert_windows")) == 1
    assert ingest_and_get_alerts(3, 100) == [("poor_air_quality", 87.0)]


def test_compacted_batches_return_only_latest_row_per_group(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("cityloom.sources.warehouse._SQUASHED_AT_ONCE", 2)
    for event_id in (1, 2):
        append_events(tmp_path, [make_event(event_id, 1)])
    result_df = feeds.crowding_tumbling_stream(
        spark, str(tmp_path), warehouse, files_per_batch=1
    )
    assert_same_rows(result_df.select("event_count"), [(2,)])
    assert list(
        Path(warehouse.root).glob("_streams/*/state/0/0/*.changelog")
    ), "the state is not in RocksDB"
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_watermark_drops_late_events(spark, warehouse, tmp_path):
    for batch in (
        [make_event(1, 0), make_event(2, 600)],
        [make_event(3, 601)],
        [make_event(4, 1), make_event(5, 602)],
    ):
        result_df = feeds.crowding_tumbling_stream(
            spark,
            append_events(tmp_path, batch),
            warehouse,
            lateness=timedelta(hours=1),
        )
    assert_same_rows(
        result_df.select("window_start", "event_count"),
        [(START, 1), (START + timedelta(hours=10), 3)],
    )


@pytest.mark.parametrize("appends", [1, 2])
def test_window_job_recovers_from_crash_and_rerun_finds_no_events(
    spark, warehouse, sample_dir, appends
):
    with pytest.raises(RuntimeError, match="stopped"):
        trailing.event_window_process(
            spark, sample_dir, CrashingWarehouse(warehouse, appends)
        )
    assert_matches_sql(
        trailing.event_window_process(spark, sample_dir, warehouse),
        sample_dir,
        read_sql_statement("event_window_process"),
    )
    assert_same_rows(
        trailing.event_window_process(spark, sample_dir, warehouse).select(
            "value", "alert"
        ),
        [(0.0, None)] * 7,
    )


def test_window_job_marks_only_in_window_events_processed_regardless_of_type(
    spark, warehouse, tmp_path
):
    events = [
        make_event(1, 4.99),
        make_event(2, 5),
        make_event(3, 7, "heartbeat"),
        make_event(4, 10) | {"payload": "{"},
        make_event(5, 11),
    ]
    input_dir = write_tables(tmp_path, stream_events=events)
    trailing.event_window_process(
        spark, input_dir, warehouse, minutes=5, now=START + timedelta(minutes=10)
    )
    assert_same_rows(
        warehouse.read(trailing.HANDLED).select("event_id", "processed"),
        [(2, 1), (3, 1), (4, 1)],
    )
    assert_same_rows(warehouse.read(trailing.QUARANTINE).select("event_id"), [(4,)])


def test_uploads_load_exactly_once_after_crash(spark, warehouse, tmp_path):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    assert uploads.load_upload_folder(warehouse, str(upload_dir)).isEmpty()
    for name in ("a.csv", "same content.csv", "ignored.CSV"):
        (upload_dir / name).write_text(
            "town,resale_price\nNORTH,1.00\nNORTH,1.01\n,x\n"
        )
    (upload_dir / "empty 100%.csv").touch()
    (upload_dir / "refused.csv").write_text("colour\nred\n")
    with pytest.raises(StreamingQueryException, match="stopped"):
        uploads.load_upload_folder(
            CrashingWarehouse(warehouse, appends=1), str(upload_dir)
        )
    (upload_dir / "later.csv").write_text("resale_price,town\n5,SOUTH\n,NORTH\n")
    summary_df = uploads.load_upload_folder(warehouse, str(upload_dir))
    assert_same_rows(
        summary_df, [("NORTH", 3, 5, 1.01), ("SOUTH", 1, 1, 5.0), (None, 2, 2, None)]
    )
    assert warehouse.read(uploads.RAW).count() == 8
    uploads.load_upload_folder(warehouse, str(upload_dir))
    rejected_df = warehouse.read(uploads.REPORT).select("file_name", "refusal").dropna()
    assert_same_rows(
        rejected_df,
        [("refused.csv", "unknown_column"), ("empty 100%.csv", "no_content")],
    )


def test_discovers_old_empty_and_nested_uploads_but_skips_in_progress_files(
    warehouse, tmp_path
):
    upload_dir = tmp_path / "my uploads"
    for name in ("a/b", "c", "_partial"):
        (upload_dir / name).mkdir(parents=True)
    (upload_dir / "first.csv").write_text("town\nNORTH\n")
    uploads.load_upload_folder(warehouse, str(upload_dir))
    for name in (
        "old.csv",
        "a/b/first.csv",
        "c/empty.csv",
        ".hidden.csv",
        "_partial/half.csv",
    ):
        (upload_dir / name).write_text("" if "empty" in name else "town\nNORTH\n")
        backdate(upload_dir / name)
    for _ in range(2):
        summary_df = uploads.load_upload_folder(
            warehouse, str(upload_dir), files_per_batch=2
        )
    assert_same_rows(summary_df, [("NORTH", 3, 3, None)])
    expected_report = [
        ("first.csv", None),
        ("old.csv", None),
        ("a/b/first.csv", None),
        ("c/empty.csv", "no_content"),
    ]
    assert_same_rows(
        warehouse.read(uploads.REPORT).select("file_id", "refusal"), expected_report
    )
    assert warehouse.batches(uploads.RAW) == [0, 1, 2]


def test_upload_summary_matches_batch_load(spark, data_dir):
    expected_df = spark.sql(
        """SELECT town, count(DISTINCT file_id), count(*), double(round(avg(resale_price::decimal(28, 8)), 2))
        FROM {records} JOIN {files} USING (file_id) WHERE file_name LIKE '%.csv' GROUP BY town""",
        records=csv_upload_load(spark, data_dir),
        files=read_table(spark, data_dir, "data_files"),
    )
    assert_same_rows(uploads.load_upload_bundles(spark, data_dir), expected_df)
