"""Table maintenance: incremental loads, corrections, deduplication and slowly changing dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, count, when

from cityloom.functions.columns import all_not_null
from cityloom.functions.dates import is_year_month, month_from_parts
from cityloom.functions.numbers import exact_sum
from cityloom.operators.history import (
    build_scd3_snapshot,
    build_scd2_history,
    with_versions_as_of,
)
from cityloom.operators.keyed_tables import Delete, KeyedTable, Update
from cityloom.operators.maintenance import screen
from cityloom.operators.relational import deduplicate_by_key, join_null_safe
from cityloom.plans.star import DIM_LOCATION, extend_location_dimension
from cityloom.sources.tables import read_table
from cityloom.sources.warehouse import InternalTableName, Warehouse

RESALES = "resales"
RESALES_BY_MONTH = "resales_by_month"

_STATION_TRACKED_COLUMNS = ("station_name", "line_name")


def _stored_resales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> KeyedTable:
    table = KeyedTable(warehouse or Warehouse.scratch(spark), RESALES, "resale_id")
    if not table.warehouse.exists(RESALES):
        table.create(read_table(spark, data_dir, "resale_flats"))
    return table


def location_dimension_increment(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Insert new locations from the incremental batch and return the dimension with each row's previous ID."""
    warehouse = warehouse or Warehouse.scratch(spark)
    extend_location_dimension(
        warehouse, read_table(spark, data_dir, "resale_flats"), "resale_id"
    )
    before_df = warehouse.read(DIM_LOCATION.table).select(
        *DIM_LOCATION.key, col("location_id").alias("id_before")
    )
    extend_location_dimension(
        warehouse, read_table(spark, data_dir, "resale_resent"), "resend_id"
    )
    return join_null_safe(
        warehouse.read(DIM_LOCATION.table), before_df, DIM_LOCATION.key, "left"
    ).select(
        *DIM_LOCATION.key,
        "floor_area_sqm",
        col("id_before").isNull().alias("is_new"),
        "location_id",
        "id_before",
    )


def merge_resales(resales_table: KeyedTable, batch_df: DataFrame) -> DataFrame:
    """Upsert a batch into the resales table by ID. Each row's ``action`` is returned but not stored."""
    valid_df, rejected_df = screen(
        batch_df, {"missing_resale_id": col("resale_id").isNull()}
    )
    resales_table.warehouse.replace(
        InternalTableName("quarantine_resale_merge"), rejected_df
    )
    return resales_table.upsert(valid_df, "resend_id")


def resale_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert corrected and new resales into the stored table and return it with each row's merge action."""
    return merge_resales(
        _stored_resales(spark, data_dir, warehouse),
        read_table(spark, data_dir, "resale_resent"),
    )


def _partition_by_month(resales_df: DataFrame) -> DataFrame:
    """Rebalance by month for writing. Invalid months share a partition, and large months are split across tasks."""
    partition_value = when(is_year_month("month"), col("month")).otherwise("unknown")
    return resales_df.withColumn("sale_month", partition_value).hint(
        "rebalance", "sale_month"
    )


def reload_months(warehouse: Warehouse, batch_df: DataFrame) -> list[str]:
    """Overwrite only the partitions for valid months in the batch, and return those months."""
    valid_df, rejected_df = screen(batch_df, {"bad_month": ~is_year_month("month")})
    warehouse.replace(InternalTableName("quarantine_month_reload"), rejected_df)
    # Safe to collect: there are fewer than 120,000 valid year-month values.
    months = sorted(row.month for row in valid_df.select("month").distinct().collect())
    warehouse.replace_partitions(
        RESALES_BY_MONTH, _partition_by_month(valid_df.drop("resend_id")), months
    )
    return months


def resale_month_reload(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reload the resent months and return each month's before and after row counts and total price."""
    warehouse = warehouse or Warehouse.scratch(spark)
    if not warehouse.exists(RESALES_BY_MONTH):
        history_df = _partition_by_month(read_table(spark, data_dir, "resale_flats"))
        warehouse.replace(RESALES_BY_MONTH, history_df, partition_by="sale_month")
    before_df = (
        warehouse.read(RESALES_BY_MONTH)
        .groupBy("month")
        .agg(count("*").alias("rows_before"))
    )
    months = reload_months(warehouse, read_table(spark, data_dir, "resale_resent"))
    after_df = (
        warehouse.read(RESALES_BY_MONTH)
        .groupBy("month")
        .agg(
            count("*").alias("rows_after"),
            exact_sum("resale_price").alias("total_price"),
        )
    )
    is_reloaded = col("month").isin(months).eqNullSafe(True).alias("reloaded")
    report_df = join_null_safe(after_df, before_df, ["month"], "left").fillna(
        0, subset="rows_before"
    )
    return report_df.select(
        "month", is_reloaded, "rows_before", "rows_after", "total_price"
    )


def resale_correct_and_purge(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    town: str = "VELMOR QUAY",
    month: str = "2024-01",
    price: float = 660_000,
) -> DataFrame:
    """Update resale prices for one town and month, then delete rows with negative prices, in a single operation."""
    resales_table = _stored_resales(spark, data_dir, warehouse)
    update_condition = (col("town") == town) & (col("month") == month)
    resales_table.change(
        Update(update_condition, {"resale_price": price}),
        Delete(col("resale_price") < 0),
    )
    return resales_table.read().select(
        "resale_id",
        "month",
        "town",
        "resale_price",
        update_condition.eqNullSafe(True).alias("updated"),
    )


def resale_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resales, returning the first record of each with its occurrence count."""
    resales_df = read_table(spark, data_dir, "resale_flats")
    key_columns = [
        name for name in resales_df.columns if name not in ("resale_id", "ingested_at")
    ]
    return deduplicate_by_key(resales_df, key_columns, "resale_id", copies="copies")


def _read_usage_with_period(spark: SparkSession, data_dir: str) -> DataFrame:
    usage_df = read_table(spark, data_dir, "station_usage").withColumn(
        "period", month_from_parts()
    )
    return usage_df.filter(all_not_null("station_code", "period"))


def _build_station_history(usage_df: DataFrame) -> DataFrame:
    valid_df = usage_df.filter(all_not_null(*_STATION_TRACKED_COLUMNS))
    return build_scd2_history(
        valid_df, "station_code", "period", _STATION_TRACKED_COLUMNS, "usage_id"
    )


def station_history_versions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store and return the SCD Type 2 history of each station's name and line, at monthly granularity."""
    warehouse = warehouse or Warehouse.scratch(spark)
    history_df = _build_station_history(_read_usage_with_period(spark, data_dir))
    versions_df = history_df.withColumn(
        "previous_name", col("previous.station_name")
    ).drop("previous")
    warehouse.replace("station_history", versions_df)
    return warehouse.read("station_history")


def ridership_as_of_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usage row with its station's name and line as of that month and one year earlier."""
    usage_df = _read_usage_with_period(spark, data_dir)
    as_of_dates = {"then": col("period"), "year_before": add_months("period", -12)}
    keys_df = usage_df.select("usage_id", "station_code", "period")
    joined_df = with_versions_as_of(
        keys_df,
        _build_station_history(usage_df),
        "station_code",
        "period",
        _STATION_TRACKED_COLUMNS,
        as_of_dates,
    )
    attribute_columns = (
        col(as_of_name)[attribute].alias(f"{prefix}_{as_of_name}")
        for as_of_name in as_of_dates
        for prefix, attribute in zip(("name", "line"), _STATION_TRACKED_COLUMNS)
    )
    return joined_df.select(*keys_df.columns, *attribute_columns)


def school_address_overwrite(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store and return each school's current address, previous address and year of change (SCD Type 3)."""
    warehouse = warehouse or Warehouse.scratch(spark)
    enrollment_df = read_table(spark, data_dir, "school_enrollment").filter(
        all_not_null("school_name", "year", "address")
    )
    addresses_df = enrollment_df.select(
        "school_name", "address", "postal_code", "year", "enrollment_id"
    )
    schools_df = build_scd3_snapshot(
        addresses_df, "school_name", "address", "year", "enrollment_id"
    )
    renamed_df = schools_df.withColumnsRenamed(
        {"previous": "previous_address", "since": "since_year"}
    )
    warehouse.replace("current_schools", renamed_df)
    return warehouse.read("current_schools")
