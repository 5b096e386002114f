"""Ingestion jobs for uploaded and downloaded files, stored as rows of binary content in ``data_files``.

A bad file never fails a job: the loaders and readers write a report of the files they could not process.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    md5,
    posexplode,
    regexp_replace,
    substring,
    when,
)
from pyspark.sql.types import StructType

from cityloom.functions.columns import first_matching_label
from cityloom.functions.encodings import (
    decode_any,
    detect_encoding,
    has_byte_order_mark,
)
from cityloom.functions.urls import infer_download_format, is_http_url
from cityloom.operators import grids
from cityloom.operators.maintenance import insert_if_absent
from cityloom.operators.typed_records import fields_by_table
from cityloom.runtime import run_concurrently, materialize, spread
from cityloom.sources import csv_content, json_content, workbooks
from cityloom.sources.run_log import JobRun
from cityloom.sources.schemas import UPLOADED_RESALES_SCHEMA
from cityloom.sources.tables import read_table
from cityloom.sources.warehouse import InternalTableName, Warehouse

LANDING, STAGING, DOWNLOAD_REPORT = map(
    InternalTableName, ("landing_downloads", "stg_downloads", "download_report")
)


def _files(spark: SparkSession, data_dir: str, condition: Column) -> DataFrame:
    return spread(read_table(spark, data_dir, "data_files")).filter(condition)


def _has_extension(*extensions: str) -> Column:
    return col("file_name").rlike(rf"(?i)\.(?:{'|'.join(extensions)})\z")


def _has_content_type(pattern: str) -> Column:
    return col("content_type").rlike(f"(?i){pattern}")


def is_upload_for(target_table: str) -> Column:
    """Return a predicate matching the files uploaded for the given table."""
    return (col("origin") == "upload") & (col("target_table") == target_table)


def read_uploads(uploads_df: DataFrame, schema: str) -> tuple[DataFrame, DataFrame]:
    """Parse uploaded CSV files once, and return their typed records and a report with one row per file.

    The entire file is rejected if it is not well-formed UTF-8 CSV or has a column that is not in the schema.
    """
    parsed_df = csv_content.with_strict_grid(
        uploads_df, StructType.fromDDL(schema).names
    )
    valid_records = when(col("refusal").isNull(), col("records"))
    parsed_df = parsed_df.select(
        "file_id", "file_name", "header", "refusal", valid_records.alias("records")
    )
    parsed_df = materialize(
        parsed_df.withColumn("row_count", coalesce(array_size("records"), lit(0)))
    )
    report_df = parsed_df.select(
        "file_id", "file_name", "row_count", col("header").alias("columns"), "refusal"
    )
    return grids.grid_rows(parsed_df, "file_id", schema), report_df


def load_uploads(
    warehouse: Warehouse, uploads_df: DataFrame, table: str, schema: str
) -> JobRun:
    """Append uploaded CSV files to a table, matching columns by name, and write a report to ``TABLE_files``."""

    def load() -> int:
        records_df, report_df = read_uploads(uploads_df, schema)
        inserted_count = insert_if_absent(
            warehouse, table, records_df, ["file_id", "row_no"]
        )
        insert_if_absent(
            warehouse, InternalTableName(f"{table}_files"), report_df, ["file_id"]
        )
        return inserted_count

    run = JobRun(warehouse, "csv_upload")
    run.step(table, load)
    return run


def csv_upload_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the uploaded resale files and return the target table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    uploads_df = _files(spark, data_dir, is_upload_for("resale"))
    load_uploads(
        warehouse, uploads_df, "uploaded_resale", UPLOADED_RESALES_SCHEMA
    ).check()
    return warehouse.read("uploaded_resale")


def read_downloads(downloads_df: DataFrame) -> DataFrame:
    """Route each download to its reader in one pass, adding ``format``, ``status``, ``row_count``, ``records``."""

    def get_content(file_format: str) -> Column:
        return when(is_http_url("url") & (col("format") == file_format), col("content"))

    df = downloads_df.withColumn("format", infer_download_format("url", "content_type"))
    df = workbooks.with_sheet_grid(workbooks.with_sheet(df, get_content("excel")))
    df = grids.with_named_records(df, "from_excel")
    df = grids.with_named_records(
        csv_content.with_tolerant_grid(df, get_content("csv")), "from_csv"
    )
    df = json_content.with_named_objects(
        json_content.with_file_records(df, get_content("json")), "from_json"
    )
    records = coalesce("from_excel", "from_csv", "from_json")
    status_rules = {
        "bad_url": ~is_http_url("url"),
        "not_fetched": col("content").isNull(),
        "unreadable": col("records").isNull(),
        "empty": array_size("records") == 0,
        "loaded": lit(True),
    }
    return df.withColumn("records", records).select(
        "file_id",
        "target_table",
        "format",
        first_matching_label(status_rules).alias("status"),
        coalesce(array_size("records"), lit(0)).cast("bigint").alias("row_count"),
        "records",
    )


def target_table_name(prefix: str, target: Column) -> Column:
    """Build the name ``PREFIX_TARGET``. Invalid targets are sanitized and given a hash suffix to avoid collisions."""
    sanitized = substring(regexp_replace(target, "[^a-z0-9_]", "_"), 1, 64)
    name = when(sanitized == target, sanitized).otherwise(
        concat_ws("_", sanitized, substring(md5(target), 1, 12))
    )
    return concat(lit(f"{prefix}_"), name)


def load_downloads(warehouse: Warehouse, downloads_df: DataFrame) -> JobRun:
    """Store the downloaded bytes in the landing table and append each file's rows to its target table.

    Types and fields vary between files, so target tables store strings and add a column for each new field. Each
    file's status is written to ``download_report``. The load is idempotent: reloading a file adds no rows.
    """
    fetched_df = downloads_df.filter(is_http_url("url") & col("content").isNotNull())
    routed_df = read_downloads(downloads_df).withColumn(
        "table", target_table_name("downloaded", col("target_table"))
    )

    def read_staged_records() -> DataFrame:
        return grids.explode_records(warehouse.read(STAGING), ["table", "file_id"])

    def load(table: str, fields: Iterable[str]) -> int:
        records_df = grids.expand_record_map(
            read_staged_records().filter(col("table") == table).drop("table"), fields
        )
        return insert_if_absent(
            warehouse, table, records_df, ["_file_id", "_row_no"], add_columns=True
        )

    def write_report() -> int:
        return insert_if_absent(
            warehouse,
            DOWNLOAD_REPORT,
            warehouse.read(STAGING).drop("records", "table"),
            ["file_id"],
        )

    run = JobRun(warehouse, "url_load")
    run.step(
        "land", lambda: insert_if_absent(warehouse, LANDING, fetched_df, ["file_id"])
    )
    run.step(
        "read",
        lambda: warehouse.replace(STAGING, routed_df, partition_by="table"),
        after=["land"],
    )
    if run.completed("read"):
        table_fields = fields_by_table(read_staged_records(), col("table"))
        run_concurrently(
            warehouse.spark,
            [
                partial(run.step, name, partial(load, name, table_fields[name]))
                for name in table_fields
            ],
        )
        run.step("report", write_report, after=list(table_fields))
    return run


def url_dataset_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load all downloaded CSV, JSON and workbook files and return the load status of each."""
    warehouse = warehouse or Warehouse.scratch(spark)
    load_downloads(warehouse, _files(spark, data_dir, col("origin") == "url")).check()
    return warehouse.read(DOWNLOAD_REPORT)


def _write_file_errors(
    warehouse: Warehouse, table: str, files_df: DataFrame, has_error: Column, error: str
) -> None:
    errors_df = files_df.filter(has_error).select(
        "file_id", "file_name", lit(error).alias("error")
    )
    warehouse.replace(InternalTableName(table), errors_df)


def csv_tolerant_read(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Read the cells of the downloaded CSV files, tolerating varying encodings, delimiters and record lengths."""
    is_downloaded = (col("origin") == "url") & col("content").isNotNull()
    files_df = _files(spark, data_dir, is_downloaded & _has_extension("csv"))
    parsed_df = materialize(
        csv_content.with_tolerant_grid(files_df).select(
            "file_id", "file_name", "header", "records"
        )
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    _write_file_errors(
        warehouse, "csv_errors", parsed_df, array_size("records") == 0, "no_data"
    )
    return grids.grid_cells(parsed_df, "file_id")


def json_file_read(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Read the top-level fields of every object in the JSON and JSON Lines files."""
    files_df = _files(
        spark, data_dir, _has_extension("json") | _has_content_type("json")
    )
    parsed_df = materialize(
        json_content.with_file_records(files_df).select(
            "file_id", "file_name", "records"
        )
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    _write_file_errors(
        warehouse, "json_errors", parsed_df, col("records").isNull(), "unreadable"
    )
    return json_content.record_fields(parsed_df, "file_id")


def workbook_read(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Read the non-empty cells from the first sheet of every workbook."""
    files_df = _files(
        spark,
        data_dir,
        _has_extension("xlsx", "xls") | _has_content_type("spreadsheet"),
    )
    parsed_df = materialize(
        workbooks.with_sheet(files_df).select("file_id", "file_name", "sheet")
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    _write_file_errors(
        warehouse, "workbook_errors", parsed_df, col("sheet").isNull(), "unreadable"
    )
    return workbooks.explode_sheet_cells(parsed_df, "file_id")


def file_encoding_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the full content of every CSV and text file using the first encoding that succeeds."""
    files_df = read_table(spark, data_dir, "data_files").filter(
        col("content").isNotNull() & _has_extension("csv", "txt")
    )
    return files_df.withColumn("text", decode_any("content")).select(
        "file_id",
        detect_encoding("content").alias("encoding"),
        has_byte_order_mark("content").alias("had_bom"),
        length("text").cast("bigint").alias("char_count"),
        "text",
    )


def schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream name and schema of each well-formed uploaded CSV file, inferring types from all rows."""
    files_df = _files(
        spark, data_dir, (col("origin") == "upload") & col("file_name").endswith(".csv")
    )
    valid_df = csv_content.with_strict_grid(files_df).filter(col("refusal").isNull())
    stream = regexp_replace("file_name", r"\.csv\z", "").alias("stream")
    columns_df = valid_df.select(
        "file_id", stream, posexplode(grids.grid_column_types()).alias("index", "found")
    )
    return columns_df.select(
        "file_id", (col("index") + 1).alias("column_no"), "stream", "found.*"
    )
