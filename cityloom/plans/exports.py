"""Exports for downstream systems. A rerun replaces the previous export only after the write completes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    from_json,
    get,
    isnull,
    map_keys,
    map_values,
)

from cityloom.operators.quality import non_finite_as_null
from cityloom.operators.relational import union_labelled
from cityloom.runtime import run_concurrently, with_column_once, spread
from cityloom.sources.messages import to_messages
from cityloom.sources.tables import read_table
from cityloom.sources.warehouse import InternalTableName, Warehouse

FORMATS = ("csv", "json", "parquet")

_MESSAGE_SCHEMA = """
    type string, stream string, record map<string, string>,
    value struct<bookmarks: map<string, struct<row_count: bigint>>>
"""


def export_table(
    warehouse: Warehouse, name: str, rows: DataFrame, file_format: str = "csv"
) -> str:
    """Export rows in one of ``FORMATS`` or as ``messages``, and return the export's warehouse table name.

    Use ``Warehouse.folders`` to locate the output files. CSV cannot represent non-finite numbers, so
    they are written as empty fields.
    """
    export_name = InternalTableName(f"export_{name}_{file_format}")
    if file_format == "messages":
        warehouse.replace(export_name, to_messages(rows, name), file_format="text")
    else:
        output_df = non_finite_as_null(rows) if file_format == "csv" else rows
        warehouse.replace(export_name, output_df, file_format=file_format)
    return export_name


def table_csv_export(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    table: str = "resale_flats",
) -> DataFrame:
    """Export a full table as CSV files with headers and read the exported data back."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.read(
        export_table(warehouse, table, spread(read_table(spark, data_dir, table)))
    )


def format_conversion(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    table: str = "module_feedback",
) -> DataFrame:
    """Export a table in each of ``FORMATS``, read the exports back and return their union, labelled by format."""
    warehouse = warehouse or Warehouse.scratch(spark)
    export = partial(export_table, warehouse, table, read_table(spark, data_dir, table))
    export_names = run_concurrently(
        spark, [partial(export, file_format) for file_format in FORMATS]
    )
    return union_labelled(
        "format", dict(zip(FORMATS, map(warehouse.read, export_names)))
    )


def record_message_export(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export station usage as JSON Lines messages and return each message with summary fields parsed from it."""
    warehouse = warehouse or Warehouse.scratch(spark)
    usage_df = spread(read_table(spark, data_dir, "station_usage"))
    messages_df = warehouse.read(
        export_table(warehouse, "station_usage", usage_df, "messages")
    )
    record = col("parsed.record")
    bookmarks = col("parsed.value.bookmarks")
    return with_column_once(
        messages_df, "parsed", from_json("message", _MESSAGE_SCHEMA)
    ).select(
        col("parsed.type").alias("message_type"),
        record["usage_id"].cast("bigint").alias("usage_id"),
        coalesce("parsed.stream", get(map_keys(bookmarks), 0)).alias("stream"),
        array_size(F.filter(map_values(record), isnull)).alias("null_fields"),
        get(map_values(bookmarks), 0)["row_count"].alias("row_count"),
        "message",
    )
