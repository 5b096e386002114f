"""Load each subject's raw data into the star schema's dimension and fact tables, and define the joined views.

Each load inserts new dimension rows before overwriting its fact table, which preserves referential integrity
and makes interrupted loads safe to rerun. Rejected rows are written to ``quarantine_SUBJECT`` with a reason.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    when,
)

from cityloom.functions.dates import (
    calendar_parts,
    month_from_parts,
    parse_year_month,
    month_key,
)
from cityloom.functions.numbers import exact_mean, finite_or_null, round_half_even
from cityloom.operators.maintenance import (
    Dimension,
    ValidationResult,
    insert_if_absent,
    screen,
)
from cityloom.operators.relational import first_per_key
from cityloom.runtime import run_concurrently, materialize
from cityloom.sources.csv_files import MALFORMED_COLUMN
from cityloom.sources.tables import read_table
from cityloom.sources.warehouse import InternalTableName, Warehouse

DIM_LOCATION = Dimension(
    "dim_location",
    "location_id",
    ("town", "block", "street_name", "flat_type", "storey_range"),
    grows=True,
)
DIM_PROPERTY_TYPE = Dimension(
    "dim_property_type",
    "property_type_id",
    ("flat_type", "flat_model", "lease_commence_year"),
)
DIM_STATION = Dimension("dim_station", "station_id", ("station_code",))
DIM_SCHOOL = Dimension("dim_school", "school_id", ("school_name",))
DIM_TIME_TABLE = "dim_time"

_STATION_ATTRIBUTES = "station_name line_name line_color latitude longitude opening_year is_interchange".split()
_SCHOOL_ATTRIBUTES = (
    "school_type zone cluster address postal_code latitude longitude".split()
)


def validate_batch(
    df: DataFrame, rejection_rules: dict[str, Column]
) -> ValidationResult:
    """Split rows into accepted and rejected with ``screen``, checking for malformed CSV records first."""
    if MALFORMED_COLUMN not in df.columns:
        df = df.withColumn(MALFORMED_COLUMN, lit(None).cast("string"))
    accepted, rejected = screen(
        df, {MALFORMED_COLUMN: col(MALFORMED_COLUMN).isNotNull()} | rejection_rules
    )
    return ValidationResult(accepted.drop(MALFORMED_COLUMN), rejected)


def _null_checks(*columns: str) -> dict[str, Column]:
    return {f"missing_{name}": col(name).isNull() for name in columns}


def _quarantine(warehouse: Warehouse, subject: str, rejected: DataFrame) -> int:
    return warehouse.replace(InternalTableName(f"quarantine_{subject}"), rejected)


def extend_time_dimension(warehouse: Warehouse, facts: DataFrame) -> int:
    """Insert new months from ``period``. The key is ``YYYYMM``, so facts can derive it without a lookup."""
    months = facts.select(col("period").alias("full_date")).distinct()
    months_with_id = months.select(month_key("full_date").alias("time_id"), "full_date")
    return insert_if_absent(
        warehouse,
        DIM_TIME_TABLE,
        months_with_id.withColumns(calendar_parts("full_date")),
        ["time_id"],
    )


def extend_location_dimension(
    warehouse: Warehouse, resales: DataFrame, order_by: str
) -> int:
    """Insert new locations from resales with a non-null town, using the floor area of each location's first resale."""
    candidates = resales.filter(col("town").isNotNull()).select(
        *DIM_LOCATION.key,
        finite_or_null("floor_area_sqm").alias("floor_area_sqm"),
        order_by,
    )
    derived_columns = {"planning_area": col("town"), "region": lit("Region")}
    return DIM_LOCATION.extend(warehouse, candidates, order_by, derived_columns)


def load_resales(warehouse: Warehouse, raw: DataFrame) -> int:
    """Load resales with a valid month, a non-null town and flat type, and a finite price."""
    resales = raw.withColumn("period", parse_year_month("month"))
    rejection_rules = {
        "bad_month": col("period").isNull(),
        **_null_checks("town", "flat_type"),
    }
    accepted, rejected = validate_batch(
        resales,
        rejection_rules | {"missing_price": finite_or_null("resale_price").isNull()},
    )
    accepted = accepted.withColumnRenamed("lease_commence_date", "lease_commence_year")

    def extend_property_type_and_time_dimensions() -> None:
        candidates = accepted.select(
            *DIM_PROPERTY_TYPE.key, "period", "remaining_lease", "resale_id"
        )
        deduplicated = materialize(
            first_per_key(candidates, [*DIM_PROPERTY_TYPE.key, "period"], "resale_id")
        )
        DIM_PROPERTY_TYPE.extend(warehouse, deduplicated.drop("period"), "resale_id")
        extend_time_dimension(warehouse, deduplicated)

    skewed_keys, *_ = run_concurrently(
        warehouse.spark,
        [
            lambda: DIM_LOCATION.crowded_keys(raw),
            lambda: extend_location_dimension(warehouse, accepted, "resale_id"),
            extend_property_type_and_time_dimensions,
            lambda: _quarantine(warehouse, "resale", rejected.drop("period")),
        ],
    )
    area = finite_or_null("floor_area_sqm")
    facts = DIM_PROPERTY_TYPE.look_up(
        warehouse, DIM_LOCATION.look_up(warehouse, accepted)
    ).select(
        "resale_id",
        "location_id",
        month_key("period").alias("time_id"),
        "property_type_id",
        "resale_price",
        when(area > 0, round_half_even(col("resale_price") / area, 2))
        .otherwise(0.0)
        .alias("price_per_sqm"),
    )
    return DIM_LOCATION.store_facts(
        warehouse, "fact_resale", facts, "resale_id", skewed_keys
    )


def load_ridership(warehouse: Warehouse, raw: DataFrame) -> int:
    """Load usage rows with a known station, a valid month and both tap counts.

    A station's attributes come from its first row with a code and name, even if that row is rejected as a fact.
    """
    station_rows = validate_batch(
        raw, _null_checks("station_code", "station_name")
    ).accepted
    DIM_STATION.extend(
        warehouse,
        station_rows.select(*DIM_STATION.key, *_STATION_ATTRIBUTES, "usage_id"),
        "usage_id",
    )
    usage = DIM_STATION.look_up(warehouse, raw, "left").withColumn(
        "period", month_from_parts()
    )
    rejection_rules = {
        "unknown_station": col("station_id").isNull(),
        "bad_month": col("period").isNull(),
    }
    accepted, rejected = validate_batch(
        usage, rejection_rules | _null_checks("tap_in_count", "tap_out_count")
    )
    run_concurrently(
        warehouse.spark,
        [
            lambda: extend_time_dimension(warehouse, accepted),
            lambda: _quarantine(
                warehouse, "ridership", rejected.select(*raw.columns, "reason")
            ),
        ],
    )
    facts = accepted.select(
        "usage_id",
        "station_id",
        month_key("period").alias("time_id"),
        "tap_in_count",
        "tap_out_count",
        (col("tap_in_count") + col("tap_out_count")).alias("total_trips"),
        finite_or_null("peak_hour_pct").alias("peak_hour_pct"),
    )
    return warehouse.replace("fact_ridership", facts)


def load_schools(warehouse: Warehouse, raw: DataFrame) -> int:
    """Load enrolment rows with a non-null school name, year, enrolment count and class count."""
    school_rows = validate_batch(raw, _null_checks("school_name")).accepted
    schools = school_rows.select(*DIM_SCHOOL.key, *_SCHOOL_ATTRIBUTES, "enrollment_id")
    accepted, rejected = validate_batch(
        raw, _null_checks("school_name", "year", "enrollment_count", "num_classes")
    )
    run_concurrently(
        warehouse.spark,
        [
            lambda: DIM_SCHOOL.extend(warehouse, schools, "enrollment_id"),
            lambda: _quarantine(warehouse, "schools", rejected),
        ],
    )
    facts = DIM_SCHOOL.look_up(warehouse, accepted).select(
        "enrollment_id",
        "school_id",
        "year",
        "level",
        "enrollment_count",
        "num_classes",
        finite_or_null("avg_class_size").alias("avg_class_size"),
    )
    return warehouse.replace("fact_enrollment", facts)


def load_population(warehouse: Warehouse, raw: DataFrame) -> int:
    """Load population rows with a non-null year and population count."""
    required_columns = ["year", "population_count"]
    return _load_plain_facts(
        warehouse, raw, "population", "pop_id", required_columns, ["density_per_sqkm"]
    )


def load_energy(warehouse: Warehouse, raw: DataFrame) -> int:
    """Load energy readings with a non-null year and month. Neither is range-checked."""
    measures = ["consumption_gwh", "cost_million_sgd", "carbon_emission_tonnes"]
    return _load_plain_facts(
        warehouse, raw, "energy", "energy_id", ["year", "month"], measures
    )


def _load_plain_facts(
    warehouse: Warehouse,
    raw: DataFrame,
    subject: str,
    id_column: str,
    required_columns: list[str],
    measures: list[str],
) -> int:
    accepted, rejected = validate_batch(raw, _null_checks(*required_columns))
    _quarantine(warehouse, subject, rejected)
    # No foreign keys reference these IDs, so they only need to be unique within one write, which avoids a sort.
    facts = accepted.select((monotonically_increasing_id() + 1).alias(id_column), "*")
    return warehouse.replace(
        f"fact_{subject}",
        facts.withColumns({name: finite_or_null(name) for name in measures}),
    )


def _join_time_dimension(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    # Safe to broadcast: there are fewer than 120,000 valid calendar months.
    return facts.join(broadcast(warehouse.read(DIM_TIME_TABLE)), "time_id")


def _read_resales_with_location(warehouse: Warehouse, *attributes: str) -> DataFrame:
    return DIM_LOCATION.describe(
        warehouse, warehouse.read("fact_resale", in_buckets=True), *attributes
    )


def resale_view(warehouse: Warehouse) -> DataFrame:
    """Join resale facts to the location, time and property type dimensions. Floor area comes from ``dim_location``."""
    joined = _read_resales_with_location(
        warehouse, "town", "planning_area", "floor_area_sqm"
    )
    joined = DIM_PROPERTY_TYPE.describe(
        warehouse, joined, "flat_type", "flat_model", "remaining_lease"
    )
    return _join_time_dimension(warehouse, joined).select(
        *(
            "resale_id",
            "location_id",
            "time_id",
            "property_type_id",
            "town",
            "planning_area",
        ),
        *(
            "year",
            "quarter",
            "month",
            "month_name",
            "flat_type",
            "flat_model",
            "remaining_lease",
        ),
        *("floor_area_sqm", "resale_price", "price_per_sqm"),
    )


def ridership_view(warehouse: Warehouse) -> DataFrame:
    """Join ridership facts to the station and time dimensions."""
    joined = DIM_STATION.describe(
        warehouse,
        warehouse.read("fact_ridership"),
        "station_code",
        "station_name",
        "line_name",
    )
    return _join_time_dimension(warehouse, joined).select(
        *(
            "usage_id",
            "station_id",
            "time_id",
            "station_code",
            "station_name",
            "line_name",
        ),
        *(
            "year",
            "month",
            "tap_in_count",
            "tap_out_count",
            "total_trips",
            "peak_hour_pct",
        ),
    )


def enrollment_view(warehouse: Warehouse) -> DataFrame:
    """Join enrolment facts to the school dimension."""
    facts = warehouse.read("fact_enrollment")
    attributes = ("school_name", "school_type", "zone", "address", "postal_code")
    return DIM_SCHOOL.describe(warehouse, facts, *attributes).select(
        "enrollment_id", "school_id", *attributes, *facts.columns[2:]
    )


VIEWS = {
    "v_resale": resale_view,
    "v_ridership": ridership_view,
    "v_enrollment": enrollment_view,
}


def rebuild_monthly_prices(warehouse: Warehouse) -> int:
    """Overwrite ``agg_monthly_prices`` with resale facts pre-aggregated by town and month for dashboards."""
    monthly_stats = (
        _read_resales_with_location(warehouse, "town")
        .groupBy("town", "time_id")
        .agg(
            count("*").alias("transaction_count"),
            F.round(exact_mean("resale_price")).alias("avg_price"),
            F.min("resale_price").alias("min_price"),
            F.max("resale_price").alias("max_price"),
            F.round(exact_mean("price_per_sqm"), 2).alias("avg_price_sqm"),
        )
    )
    monthly_prices = _join_time_dimension(warehouse, monthly_stats).select(
        "town", "year", "month", *monthly_stats.columns[2:]
    )
    return warehouse.replace("agg_monthly_prices", monthly_prices)


def star_monthly_prices(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load resales into the star schema and return the dashboard table of prices by town and month."""
    warehouse = warehouse or Warehouse.scratch(spark)
    load_resales(warehouse, read_table(spark, data_dir, "resale_flats"))
    rebuild_monthly_prices(warehouse)
    return warehouse.read("agg_monthly_prices")
