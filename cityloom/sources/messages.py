"""Serialise tables as JSON Lines messages for downstream loaders: one RECORD per row and one STATE bookmark."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json
from pyspark.sql.types import StringType, StructType

from cityloom.operators.quality import non_finite_as_null
from cityloom.runtime import create_local_df
from cityloom.sources.formats import read_files
from cityloom.sources.run_log import utc_now
from cityloom.sources.warehouse import Warehouse


def to_messages(df: DataFrame, stream: str, row_count: int | None = None) -> DataFrame:
    """Return one RECORD ``message`` per row and one STATE message with the row count.

    Nulls and non-finite numbers become JSON null. Pass ``row_count`` if it is already known to avoid an extra scan.
    """
    now = lit(utc_now().isoformat() + "Z")
    record_message = _build_message(
        type="RECORD", stream=stream, record=struct("*"), time_extracted=now
    )
    records_df = non_finite_as_null(df).select(record_message)
    known_count_df = create_local_df(df.sparkSession, [(row_count,)], "count bigint")
    count_df = df.groupBy().count() if row_count is None else known_count_df
    bookmarks = _build_struct(
        {stream: _build_struct({"last_extracted": now, "row_count": col("count")})}
    )
    return records_df.unionByName(
        count_df.select(
            _build_message(type="STATE", value=_build_struct({"bookmarks": bookmarks}))
        )
    )


def read_records(
    spark: SparkSession, paths: str | list[str], schema: StructType
) -> DataFrame:
    """Read the rows from the RECORD messages in ``paths``. A message that does not match the schema fails the read."""
    envelope_schema = StructType().add("type", StringType()).add("record", schema)
    return (
        read_files(spark, paths, "json", envelope_schema)
        .filter(col("type") == "RECORD")
        .select("record.*")
    )


def load_messages(
    warehouse: Warehouse, table: str, paths: str | list[str], schema: StructType
) -> int:
    """Overwrite a table with the RECORD messages in ``paths``. If there are none, an existing table is unchanged."""
    records_df = read_records(warehouse.spark, paths, schema)
    if warehouse.exists(table) and records_df.isEmpty():
        return 0
    return warehouse.replace(table, records_df)


def _build_struct(fields: dict[str, object]) -> Column:
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def _build_message(**fields: object) -> Column:
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    return to_json(_build_struct(fields), options).alias("message")
