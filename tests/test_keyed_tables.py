"""Test upserts, updates and deletes on a range-partitioned table, using a dict as the reference."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from cityloom.operators import keyed_tables
from cityloom.operators.keyed_tables import KEY_RANGE, Delete, KeyedTable, Update
from cityloom.runtime import create_local_df
from cityloom.sources.formats import write_files
from tests.support import assert_same_rows

BATCH_SCHEMA = "id bigint, value bigint, sent int"
# The IDs form two dense, widely separated clusters.
ROWS = {i + 2**60 * (i % 2): i for i in range(4000)}


@pytest.fixture
def table(spark, warehouse) -> KeyedTable:
    table = KeyedTable(warehouse, "things", "id")
    table.create(create_local_df(spark, ROWS.items(), "id bigint, value bigint"))
    return table


def count_last_written_ranges(table: KeyedTable) -> int:
    return len(
        list(Path(table.warehouse.folders(table.name)[-1]).glob(f"{KEY_RANGE}=*"))
    )


def test_single_row_change_rewrites_one_partition(spark, table):
    assert count_last_written_ranges(table) >= 8
    merged_df = table.upsert(
        create_local_df(spark, [(10, None, 2), (10, 5, 1)], BATCH_SCHEMA), "sent"
    )
    assert count_last_written_ranges(table) == 1
    assert_same_rows(
        merged_df.groupBy("action").count(), [("kept", 3999), ("updated", 1)]
    )
    assert (
        table.change(Update(col("value") == 7, {"value": -7}))
        == count_last_written_ranges(table)
        == 1
    )
    assert (
        table.change(Delete(col("id") == 3000)) == count_last_written_ranges(table) == 1
    )
    expected = {
        key: value
        for key, value in (ROWS | {10: None, 2**60 + 7: -7}).items()
        if key != 3000
    }
    assert_same_rows(table.read(), expected.items())


def test_upsert_prunes_unaffected_partitions(spark, table):
    for file in Path(table.warehouse.folders("things")[0]).glob(
        f"{KEY_RANGE}=[0-9]*/*.parquet"
    ):
        file.write_text("corrupted for the test")
    table.upsert(create_local_df(spark, [(-5, 1, 1)], BATCH_SCHEMA), "sent")
    assert count_last_written_ranges(table) == 1


def test_noop_and_failed_changes_leave_table_unchanged(spark, table):
    table.upsert(create_local_df(spark, [], BATCH_SCHEMA), "sent")
    assert table.change(Delete(lit(None).cast("boolean"))) == 0
    with pytest.raises(Exception, match="stop"):
        table.change(
            Update(
                lit(True), {"value": when(col("value") == 3999, raise_error("stop"))}
            )
        )
    with pytest.raises(ValueError, match="key"):
        table.change(Update(lit(True), {"ID": 1}))
    assert len(table.warehouse.folders("things")) == 1
    assert_same_rows(table.read(), ROWS.items())


def test_partitions_split_on_growth_and_can_be_emptied_and_repopulated(
    spark, table, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "ROWS_PER_RANGE", 400)
    monkeypatch.setattr("cityloom.sources.warehouse._SQUASHED_AT_ONCE", 4)
    rng, expected = random.Random(0), dict(ROWS)
    for batch_index in range(3):
        keys = [
            *rng.sample(range(-50, 4000), 300),
            *range(2**61 + 900 * batch_index, 2**61 + 900 * batch_index + 1000),
            -(2**63),
        ]
        table.upsert(
            create_local_df(
                spark, [(key, -batch_index, 0) for key in keys], BATCH_SCHEMA
            ),
            "sent",
        )
        table.change(
            Update(col("id") < 2000, {"value": 10**6}), Delete(col("value") > 3500)
        )
        expected = {
            key: value
            for key, value in (expected | dict.fromkeys(keys, -batch_index)).items()
            if value <= 3500
        }
        expected = {key: value for key, value in expected.items() if key >= 2000}
    assert_same_rows(table.read(), expected.items())
    assert (
        max(
            row["count"]
            for row in table.warehouse.read("things")
            .groupBy(KEY_RANGE)
            .count()
            .collect()
        )
        <= 800
    )


def test_each_partition_is_written_by_a_separate_task(table):
    files = list(
        Path(table.warehouse.folders("things")[0]).glob(f"{KEY_RANGE}=*/*.parquet")
    )
    assert (
        len({file.name.split("-")[1] for file in files})
        == len(files)
        == count_last_written_ranges(table)
    )


def test_uses_concurrent_writers_without_changing_session_config(
    spark, table, monkeypatch
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []

    def spy_write_files(df, *args) -> None:
        assert spark.conf.get(config_key, None) is None
        writer_limits.append(int(df.sparkSession.conf.get(config_key)))
        write_files(df, *args)

    monkeypatch.setattr("cityloom.sources.warehouse.write_files", spy_write_files)
    table.create(table.read())
    table.change(Delete(col("value") % 3 == 0))
    assert len(writer_limits) == 2 and min(writer_limits) > 1
    assert spark.conf.get(config_key, None) is None
