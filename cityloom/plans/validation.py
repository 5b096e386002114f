"""Data quality expectations and validation jobs for the city's tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, upper

from cityloom.functions.json_values import with_object_fields
from cityloom.operators.quality import (
    Expectations,
    expect_min_distinct,
    expect_no_rows,
    find_orphan_keys,
    validate_schema,
    validate_tables,
)
from cityloom.operators.relational import union_labelled
from cityloom.runtime import spread
from cityloom.sources.tables import read_table
from cityloom.sources.warehouse import InternalTableName, Warehouse

MAX_FLOOR_AREA = 300
MIN_TOWNS = 5

EXPECTED_SCHOOL_COLUMNS = {
    "school_name": "text",
    "year": "integer",
    "enrollment_count": "integer",
    "avg_class_size": "float",
    "postal_code": "integer",
    "planning_area": "text",
}

_REQUIRED_WAREHOUSE_COLUMNS = {
    "dim_location": ("location_id", "town"),
    "dim_time": ("time_id", "year"),
    "dim_property_type": ("property_type_id", "flat_type"),
    "dim_station": ("station_id", "station_name"),
    "dim_school": ("school_id", "school_name"),
    "fact_resale": ("location_id", "time_id", "property_type_id", "resale_price"),
    "fact_ridership": ("station_id", "time_id"),
    "fact_enrollment": ("school_id", "year"),
    "fact_population": ("year", "population_count"),
    "fact_energy": ("year", "month"),
}


def resale_expectations() -> Expectations:
    """Return the resale expectations: required columns, positive price, valid floor area and enough distinct towns."""
    area = col("floor_area_sqm")
    town = col("town")
    checks = [
        expect_no_rows("non_positive_price", col("resale_price") <= 0),
        expect_no_rows("invalid_floor_area", (area <= 0) | (area > MAX_FLOOR_AREA)),
        expect_no_rows("missing_town", town.isNull() | (town == "")),
        expect_min_distinct("town_diversity", "town", MIN_TOWNS),
    ]
    return Expectations(("town", "flat_type", "resale_price"), checks)


def validate_resales(warehouse: Warehouse) -> int:
    """Validate the raw resales and write the results to ``resale_quality``."""
    report_df = validate_tables(
        warehouse.spark, warehouse.read, {"raw_resale": resale_expectations()}
    )
    return warehouse.replace(InternalTableName("resale_quality"), report_df)


def validate_warehouse(warehouse: Warehouse) -> int:
    """Validate the raw resales and all dimension and fact tables, and write the results to ``validation_report``."""
    expectations = {
        table: Expectations(columns)
        for table, columns in _REQUIRED_WAREHOUSE_COLUMNS.items()
    }
    expectations["raw_resale"] = resale_expectations()
    report_df = validate_tables(warehouse.spark, warehouse.read, expectations)
    return warehouse.replace(InternalTableName("validation_report"), report_df)


def validation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all integrity and price checks on the inputs. Missing tables, such as ``land_use``, count as errors."""
    expectations = {
        "resale_flats": resale_expectations(),
        "station_usage": Expectations(("station_name", "year")),
        "area_population": Expectations(),
        "school_enrollment": Expectations(("school_name",)),
        "energy_usage": Expectations(),
        "land_use": Expectations(),
    }
    return validate_tables(spark, partial(read_table, spark, data_dir), expectations)


def preload_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the incoming school table against the expected columns, types and null rates."""
    return validate_schema(
        read_table(spark, data_dir, "school_enrollment"), EXPECTED_SCHOOL_COLUMNS
    )


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan keys: unknown IDs in resent resales, towns without a planning area, and unknown event stations."""
    read = partial(read_table, spark, data_dir)
    resales_df = read("resale_flats")
    crowding_df = spread(read("stream_events")).filter(
        col("event_type") == "mrt_crowding"
    )
    station_events_df = with_object_fields(crowding_df, "payload", strings=["station"])
    orphans_by_relation = {
        "resent_resale": find_orphan_keys(
            read("resale_resent"), "resale_id", resales_df, "resale_id"
        ),
        "resale_area": find_orphan_keys(
            resales_df, "town", read("area_population"), "planning_area", upper
        ),
        "event_station": find_orphan_keys(
            station_events_df, "station", read("station_usage"), "station_name"
        ),
    }
    return union_labelled("relation", orphans_by_relation)
