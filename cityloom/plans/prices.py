"""Reports on resale prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    desc,
    grouping,
    lit,
    when,
    year,
)

from cityloom.functions.dates import parse_year_month
from cityloom.functions.numbers import (
    band,
    exact_mean,
    finite_or_null,
    is_finite,
    ratio,
)
from cityloom.operators.ordering import with_row_number, with_rank
from cityloom.operators.relational import join_null_safe, with_join_hint
from cityloom.plans import marts
from cityloom.runtime import materialize
from cityloom.sources.tables import read_table

FLAT_TYPE_COLUMNS = {
    "MICRO": "micro",
    "1 BED": "bed_1",
    "2 BED": "bed_2",
    "3 BED": "bed_3",
    "4 BED": "bed_4",
    "DUPLEX": "duplex",
}
MATURE_TOWNS = ("VELMOR QUAY", "QUENTH QUAY", "ORZEV QUAY", "TAVRIN QUAY", "ISKEL QUAY")

# Price band labels and the upper bounds of the first three bands.
PRICE_BANDS = ("Budget", "Mid", "Premium", "Luxury")
PRICE_BAND_EDGES = (400_000, 600_000, 800_000)

_PRICE_COLUMN = "resale_price"


def _read_resales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "resale_flats")


def town_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which towns are dearest, and what a square metre costs there."""
    return marts.town_summary(_read_resales(spark, data_dir)).orderBy(
        desc("avg_price"), "town"
    )


def town_vs_overall_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each town's mean price, the overall mean and their difference, rounded to whole numbers."""
    resales = _read_resales(spark, data_dir)
    town_stats = resales.groupBy("town").agg(
        count("*").alias("txn_count"), exact_mean(_PRICE_COLUMN).alias("mean")
    )
    with_overall_mean = town_stats.withColumn(
        "overall", resales.select(exact_mean(_PRICE_COLUMN)).scalar()
    )
    # Round to 8 decimals first so that floating-point error from the subtraction does not hide a .5 tie.
    difference = F.round(F.round(col("mean") - col("overall"), 8))
    return with_overall_mean.select(
        "town",
        "txn_count",
        F.round("mean").alias("avg_price"),
        F.round("overall").alias("overall_avg"),
        difference.alias("diff"),
    )


def above_average_resales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resales priced above the overall mean, with row numbers assigned by descending price."""
    valid_resales = (
        _read_resales(spark, data_dir)
        .filter(is_finite(_PRICE_COLUMN))
        .select("resale_id", "town", "flat_type", _PRICE_COLUMN)
    )
    mean_price = valid_resales.select(exact_mean(_PRICE_COLUMN)).first()[0]
    above_average = valid_resales.filter(col(_PRICE_COLUMN) > lit(mean_price))
    return with_row_number(
        above_average, [desc(_PRICE_COLUMN), "resale_id"], "list_position"
    )


def large_group_prices(
    spark: SparkSession, data_dir: str, min_town_rows: int = 2, min_type_rows: int = 101
) -> DataFrame:
    """Aggregate prices by town and by (town, flat type), keeping groups that meet their grain's minimum row count."""
    grouped = _read_resales(spark, data_dir).groupingSets(
        [["town"], ["town", "flat_type"]], "town", "flat_type"
    )
    summaries = grouped.agg(
        when(grouping("flat_type") == 1, "town").otherwise("town_type").alias("grain"),
        count("*").alias("txn_count"),
        avg(finite_or_null(_PRICE_COLUMN)).alias("avg_price"),
        F.min(finite_or_null(_PRICE_COLUMN)).alias("min_price"),
        F.max(finite_or_null(_PRICE_COLUMN)).alias("max_price"),
    )
    min_rows = when(col("grain") == "town", min_town_rows).otherwise(min_type_rows)
    large_groups = summaries.filter(col("txn_count") >= min_rows)
    return large_groups.select(
        "grain", "town", "flat_type", "txn_count", "avg_price", "min_price", "max_price"
    )


def price_rank_in_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank resales by price within each town and add the town's mean price."""
    resales = _read_resales(spark, data_dir).select(
        "resale_id",
        "town",
        "flat_type",
        finite_or_null(_PRICE_COLUMN).alias(_PRICE_COLUMN),
    )
    town_means = materialize(
        resales.groupBy("town").agg(
            F.round(exact_mean(_PRICE_COLUMN)).alias("town_avg")
        )
    )
    return join_null_safe(
        with_rank(resales, _PRICE_COLUMN, "price_rank", by=["town"]),
        with_join_hint(town_means),
        ["town"],
    )


def town_type_price_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean prices with towns as rows and flat types as columns, rounded to whole numbers."""
    is_valid = (
        col("town").isNotNull()
        & is_finite(_PRICE_COLUMN)
        & col("flat_type").isin(*FLAT_TYPE_COLUMNS)
    )
    pivoted = (
        _read_resales(spark, data_dir)
        .filter(is_valid)
        .groupBy("town")
        .pivot("flat_type", list(FLAT_TYPE_COLUMNS))
    )
    return pivoted.agg(bround(exact_mean(_PRICE_COLUMN))).withColumnsRenamed(
        FLAT_TYPE_COLUMNS
    )


def resale_wrangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to resales with a positive price and derive the date, unit price, price band and mature-town flag."""
    valid_resales = _read_resales(spark, data_dir).filter(
        is_finite(_PRICE_COLUMN) & (col(_PRICE_COLUMN) > 0)
    )
    return valid_resales.withColumn("period", parse_year_month("month")).select(
        "resale_id",
        "town",
        "period",
        year("period").alias("year"),
        _PRICE_COLUMN,
        ratio(_PRICE_COLUMN, "floor_area_sqm").alias("price_per_sqm"),
        band(_PRICE_COLUMN, PRICE_BAND_EDGES, PRICE_BANDS).alias("price_band"),
        col("town").isin(*MATURE_TOWNS).eqNullSafe(True).alias("is_mature"),
    )
