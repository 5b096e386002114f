"""Incremental upload ingestion: load each new resale file exactly once and keep the town summary up to date."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, substring_index

from cityloom.functions.numbers import DecimalTotal
from cityloom.plans.files import is_upload_for, read_uploads
from cityloom.runtime import run_concurrently, scratch_scope
from cityloom.sources import filesystem
from cityloom.sources.listing import LISTING_SCHEMA, list_files, with_content
from cityloom.sources.schemas import UPLOADED_RESALES_SCHEMA
from cityloom.sources.tables import UNLIMITED_FILE_AGE_OPTIONS, stream_table
from cityloom.sources.warehouse import InternalTableName, Warehouse
from cityloom.streaming.sinks import process_available_batches

RAW = "raw_upload_resale"
REPORT = InternalTableName("raw_upload_resale_files")
SUMMARY = "upload_town_summary"

_SUM_COLUMNS = ("file_count", "total_txns", *DecimalTotal._fields)


def load_upload_folder(
    warehouse: Warehouse, upload_dir: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Run ``load_upload_stream`` on the ``.csv`` files in a directory tree, identifying each by its relative path.

    The executors list the directory and append new paths, regardless of modification time or size, to a manifest
    table. The stream reads that manifest, so it tracks only a few files however many are uploaded. Names that start
    with ``_`` or ``.`` are skipped, which is useful for in-progress uploads.
    """
    spark = warehouse.spark
    manifest_path = f"{warehouse.checkpoint_folder(SUMMARY)}/arrivals"
    with scratch_scope():
        new_files = list_files(spark, upload_dir).filter(col("path").endswith(".csv"))
        if filesystem.glob(spark, manifest_path):
            new_files = new_files.join(
                spark.read.schema(LISTING_SCHEMA).parquet(manifest_path).hint("merge"),
                "path",
                "anti",
            )
        if (file_count := new_files.count()) or not warehouse.exists(SUMMARY):
            new_files.repartition(
                max(1, math.ceil(file_count / files_per_batch))
            ).write.parquet(manifest_path, mode="append")
    manifest_stream = (
        spark.readStream.schema(LISTING_SCHEMA)
        .options(**UNLIMITED_FILE_AGE_OPTIONS, maxFilesPerTrigger=1)
        .parquet(manifest_path)
    )
    file_columns = {
        "file_id": col("path"),
        "file_name": substring_index("path", "/", -1),
    }
    return load_upload_stream(
        warehouse, with_content(manifest_stream, upload_dir).withColumns(file_columns)
    )


def load_upload_bundles(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the town summary of uploaded resales as file bundles arrive in ``data_files``.

    Prefer this for billions of uploads, since individual files must all be listed on every call.
    """
    files = stream_table(spark, data_dir, "data_files", files_per_batch)
    uploads = files.filter(is_upload_for("resale") & col("file_name").endswith(".csv"))
    return load_upload_stream(warehouse or Warehouse.scratch(spark), uploads)


def load_upload_stream(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Load new files from a stream and return the cumulative summary by town.

    Each file's records go to the raw table, and its row count or rejection reason goes to the report table.
    """

    def load_batch(uploads: DataFrame, batch_id: int | None) -> None:
        records, report = read_uploads(uploads, UPLOADED_RESALES_SCHEMA)
        writes = [
            lambda: warehouse.append(RAW, records, batch=batch_id),
            lambda: warehouse.append(REPORT, report, batch=batch_id),
            lambda: warehouse.replace(
                SUMMARY, _merge_summary(warehouse, records), batch=batch_id
            ),
        ]
        run_concurrently(warehouse.spark, writes)

    process_available_batches(
        files.select("file_id", "file_name", "content"), warehouse, SUMMARY, load_batch
    )
    return warehouse.read(SUMMARY).drop(*DecimalTotal._fields)


def _merge_summary(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Merge new records into the stored totals to avoid rescanning the raw table."""
    totals = (
        records.groupBy("town")
        .agg(count_distinct("file_id"), count("*"), *DecimalTotal.of("resale_price"))
        .toDF("town", *_SUM_COLUMNS)
    )
    if warehouse.exists(SUMMARY):
        combined = totals.unionByName(warehouse.read(SUMMARY).drop("avg_price"))
        totals = combined.groupBy("town").agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        )
    return totals.withColumn(
        "avg_price", F.round(DecimalTotal(*map(col, DecimalTotal._fields)).mean(), 2)
    )
