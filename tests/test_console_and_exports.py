import csv
import json
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from cityloom.operators.sql import RefusedQuery
from cityloom.plans.console import query_inputs
from cityloom.plans.exports import export_table, record_message_export, table_csv_export
from cityloom.sources.tables import UnknownTable
from tests.support import as_tuples, read_rows


@pytest.mark.parametrize(
    "text",
    [
        "",
        " ; ",
        "DROP TABLE resale_flats",
        "DELETE FROM resale_flats",
        "UPDATE resale_flats SET town = 'x'",
        "INSERT INTO resale_flats SELECT * FROM resale_flats",
        "WITH one AS (SELECT 1) INSERT INTO resale_flats SELECT * FROM one",
        "FROM resale_flats INSERT INTO copy SELECT *",
        "SELECT 1; DROP TABLE resale_flats",
        "SELECT 1) INSERT INTO resale_flats (SELECT 1",
        "SET spark.sql.ansi.enabled = false",
    ],
)
def test_requires_single_read_only_query(spark, sample_dir, text):
    with pytest.raises(RefusedQuery):
        query_inputs(spark, sample_dir, text)


def test_query_supports_parameters_braces_and_duplicate_column_names(spark, sample_dir):
    query = "WITH ids AS (SELECT resale_id FROM resale_flats) SELECT min(resale_id) AS a, '{x}' || :word AS a FROM ids;"
    assert query_inputs(spark, sample_dir, query, {"word": "'"}).collect() == [
        (1, 1, "{x}'", False)
    ]
    assert not spark.catalog.tableExists("resale_flats")


@pytest.mark.parametrize(("rows", "truncated"), [(500, False), (501, True)])
def test_preview_preserves_order_and_flags_truncation(
    spark, sample_dir, rows, truncated
):
    preview = as_tuples(
        query_inputs(
            spark, sample_dir, f"SELECT id FROM range({rows}) ORDER BY id DESC"
        )
    )
    assert preview == [(row_no, rows - row_no, truncated) for row_no in range(1, 501)]


def test_csv_export_is_idempotent_and_writes_headers(spark, warehouse, hostile_dir):
    for _ in range(2):
        exported_df = table_csv_export(spark, hostile_dir, warehouse)
    (export_dir,) = warehouse.folders("export_resale_flats_csv")
    streets = {}
    for path in Path(export_dir.removeprefix("file:")).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            reader = csv.DictReader(file, strict=True)
            assert reader.fieldnames == exported_df.columns
            streets |= {int(row["resale_id"]): row["street_name"] for row in reader}
    assert streets == {
        row["resale_id"]: row["street_name"] or ""
        for row in read_rows(hostile_dir, "resale_flats")
    }
    with pytest.raises(UnknownTable):
        table_csv_export(spark, hostile_dir, warehouse, table="absent")


def test_message_export_emits_all_records_and_one_state_bookmark(spark, data_dir):
    rows_by_id = {
        row["usage_id"]: {
            k: None if isinstance(v, float) and not math.isfinite(v) else v
            for k, v in row.items()
        }
        for row in read_rows(data_dir, "station_usage")
    }
    *records, state = (
        record_message_export(spark, data_dir).orderBy("message_type").collect()
    )
    assert {
        row.usage_id: json.loads(row.message)["record"] for row in records
    } == rows_by_id
    assert all(
        row.null_fields == list(rows_by_id[row.usage_id].values()).count(None)
        for row in records
    )
    assert json.loads(records[0].message).keys() == {
        "type",
        "stream",
        "record",
        "time_extracted",
    }
    assert state[:5] == ("STATE", None, "station_usage", None, len(rows_by_id))
    assert json.loads(state.message)["value"]["bookmarks"]["station_usage"].keys() == {
        "last_extracted",
        "row_count",
    }


def test_allows_comments_after_trailing_semicolon(spark, sample_dir):
    assert (
        query_inputs(spark, sample_dir, "SELECT 1; -- note\n/* more */").first()[1] == 1
    )
    assert (
        query_inputs(spark, sample_dir, "SELECT '; -- no note'").first()[1]
        == "; -- no note"
    )


def test_export_splits_large_partition_into_files_for_parallel_reads(spark, warehouse):
    exported_df = warehouse.read(
        export_table(warehouse, "numbers", spark.range(600_000, numPartitions=1))
    )
    partition_stats = (
        exported_df.groupBy(spark_partition_id())
        .agg(count("*").alias("rows"), F.sum("id"))
        .collect()
    )
    assert sorted(partition.rows for partition in partition_stats) == [
        100_000,
        250_000,
        250_000,
    ]
    assert sum(partition[-1] for partition in partition_stats) == sum(range(600_000))
