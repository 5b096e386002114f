"""Read and write directories of CSV, JSON Lines, text and Parquet files without data loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cityloom.functions.columns import quote_identifier

_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
RFC_4180_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    # Multiline CSV files are not splittable, so cap the records per file to bound each read task.
    "csv": RFC_4180_OPTIONS | _TIMESTAMP_OPTIONS | {"maxRecordsPerFile": 250_000},
    "json": _TIMESTAMP_OPTIONS,
    "parquet": {},
    "text": {},
    "text.lz4": {"compression": "lz4"},
}
_READ_OPTIONS = {
    "csv": RFC_4180_OPTIONS | {"multiLine": True, "mode": "FAILFAST"},
    "json": {"mode": "FAILFAST"},
    "parquet": {},
    "text": {},
    "text.lz4": {},
}


class BucketSpec(NamedTuple):
    """Bucket column and count. Tables with the same spec can be joined on that column without a shuffle."""

    column: str
    count: int


def write_files(
    df: DataFrame,
    output_dir: str,
    file_format: str,
    partition_by: str | None = None,
    bucket_spec: BucketSpec | None = None,
) -> None:
    """Write a DataFrame to a directory that must not exist yet. Each task writes a file per partition or bucket it holds."""
    writer = df.write.format(_get_spark_format(file_format)).options(
        **_get_format_options(_WRITE_OPTIONS, file_format)
    )
    if not bucket_spec:
        return (writer.partitionBy(partition_by) if partition_by else writer).save(
            output_dir
        )
    with _temporary_catalog_table(df.sparkSession) as table_name:
        writer.bucketBy(bucket_spec.count, bucket_spec.column).saveAsTable(
            table_name, path=output_dir
        )


def read_files(
    spark: SparkSession,
    paths: str | list[str],
    file_format: str,
    schema: StructType,
    bucket_spec: BucketSpec | None = None,
) -> DataFrame:
    """Read the output of ``write_files``, one directory at a time if bucketed. Empty CSV strings are read as null."""
    options = _get_format_options(_READ_OPTIONS, file_format)
    if not bucket_spec:
        return spark.read.load(paths, _get_spark_format(file_format), schema, **options)
    options_sql = ", ".join(
        f"{key} {_quote_sql_string(str(value))}"
        for key, value in (options | {"path": paths}).items()
    )
    bucket_clause = f"CLUSTERED BY ({quote_identifier(bucket_spec.column)}) INTO {bucket_spec.count} BUCKETS"
    with _temporary_catalog_table(spark) as table_name:
        using_clause = f"USING {_get_spark_format(file_format)} OPTIONS ({options_sql})"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) {using_clause} {bucket_clause}"
        )
        return spark.table(table_name).to(schema)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, as bucketing requires the catalog. Dropping the table keeps its files."""
    table_name = f"buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _get_spark_format(file_format: str) -> str:
    """Return the Spark format name without the compression suffix."""
    return file_format.partition(".")[0]


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _get_format_options(options_by_format: dict[str, dict], file_format: str) -> dict:
    if file_format not in options_by_format:
        raise ValueError(
            f"Unknown format {file_format!r}; choose from {sorted(options_by_format)}"
        )
    return options_by_format[file_format]
