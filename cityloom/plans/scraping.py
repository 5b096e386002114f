"""Download data files, HTML tables and API records from URLs and load them into the warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from cityloom.functions.encodings import decode_any
from cityloom.plans.files import load_downloads
from cityloom.plans.typed_loads import load_api_rows, load_page_rows
from cityloom.sources.downloads import FILE_TIMEOUT_SECONDS, Transport, fetch, http_get
from cityloom.sources.run_log import JobRun
from cityloom.sources.warehouse import Warehouse


def scrape_files(
    warehouse: Warehouse,
    addresses: DataFrame,
    target: str,
    transport: Transport = http_get,
) -> JobRun:
    """Download CSV, JSON and workbook files into ``downloaded_TARGET``. Unchanged files are not reloaded."""
    downloads = fetch(
        addresses.withColumn("timeout", lit(FILE_TIMEOUT_SECONDS)), transport
    ).select(
        xxhash64("url", "body", lit(target)).alias("file_id"),
        "url",
        "content_type",
        lit(target).alias("target_table"),
        when(col("error").isNull(), col("body")).alias("content"),
    )
    return load_downloads(warehouse, downloads)


def scrape_tables(
    warehouse: Warehouse,
    addresses: DataFrame,
    target: str,
    table_index: int = 0,
    append: bool = False,
    transport: Transport = http_get,
) -> JobRun:
    """Scrape one HTML table per page into ``target`` as typed rows. Failed downloads count as pages with no table."""
    return load_page_rows(
        warehouse,
        _as_responses(fetch(addresses, transport)),
        target,
        table_index,
        append,
    )


def scrape_api(
    warehouse: Warehouse,
    addresses: DataFrame,
    target: str,
    parameters: Mapping[str, str] | None = None,
    append: bool = False,
    transport: Transport = http_get,
) -> JobRun:
    """Call JSON APIs with optional query parameters and load their records into ``target`` as typed rows."""
    return load_api_rows(
        warehouse,
        _as_responses(fetch(addresses, transport, parameters)),
        target,
        append,
    )


def _as_responses(downloads: DataFrame) -> DataFrame:
    # Fail if no request succeeded, so that an outage cannot overwrite a table with an empty result.
    if downloads.filter(col("error").isNull()).isEmpty():
        raise ConnectionError(
            f"No address was answered: {[row.error for row in downloads.select('error').take(3)]}"
        )
    body = when(col("error").isNull(), decode_any("body")).alias("body")
    return downloads.select(
        xxhash64("url", "body").alias("response_id"), "url", "status_code", body
    )
