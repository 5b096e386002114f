"""Transformations that build the housing, transport and energy marts from raw data.

Grouping keys are not normalised, and non-finite values are ignored. Marts use HALF_UP rounding and keep
null keys as groups. Staging tables for downstream analysis use HALF_EVEN rounding and drop null keys.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, count, count_distinct, try_divide

from cityloom.functions.columns import all_not_null
from cityloom.functions.numbers import (
    exact_mean,
    exact_sum,
    finite_or_null,
    ratio,
    round_half_even,
)
from cityloom.operators.ordering import with_rank
from cityloom.runtime import materialize

_ENERGY_TOTALS = {
    "total_gwh": "consumption_gwh",
    "total_cost": "cost_million_sgd",
    "total_carbon": "carbon_emission_tonnes",
}


def _price_measures(round_fn: Callable[[Column, int], Column]) -> list[Column]:
    measures = {
        "avg_price": exact_mean("resale_price"),
        "min_price": F.min(finite_or_null("resale_price")),
        "max_price": F.max(finite_or_null("resale_price")),
        "avg_area": exact_mean("floor_area_sqm"),
    }
    return [round_fn(measure, 2).alias(name) for name, measure in measures.items()]


def _total_trips() -> Column:
    return col("tap_in_count") + col("tap_out_count")


def monthly_price_stats(resales: DataFrame) -> DataFrame:
    """Aggregate transaction count, price statistics and mean area by month, town and flat type."""
    grouped = resales.groupBy("month", "town", "flat_type")
    return grouped.agg(count("*").alias("txn_count"), *_price_measures(F.round))


def town_summary(resales: DataFrame) -> DataFrame:
    """Aggregate transaction count, prices and mean area by town. ``price_per_sqm`` is the mean of per-row ratios."""
    avg_price_per_sqm = F.round(exact_mean("_per_sqm"), 2).alias("price_per_sqm")
    grouped = resales.withColumn(
        "_per_sqm", ratio("resale_price", "floor_area_sqm")
    ).groupBy("town")
    return grouped.agg(
        count("*").alias("total_txns"), *_price_measures(F.round), avg_price_per_sqm
    )


def line_summary(usage: DataFrame) -> DataFrame:
    """Aggregate station count, taps and mean peak share by line. Ridership only includes rows with both tap counts."""
    return usage.groupBy("line_name", "line_color").agg(
        count_distinct("station_code").alias("station_count"),
        F.sum("tap_in_count").alias("total_tap_in"),
        F.sum("tap_out_count").alias("total_tap_out"),
        F.sum(_total_trips()).alias("total_ridership"),
        F.round(exact_mean("peak_hour_pct"), 3).alias("avg_peak_pct"),
    )


def station_rankings(usage: DataFrame) -> DataFrame:
    """Rank all stations by total trips. A renamed station appears once per name."""
    totals = usage.groupBy("station_name", "station_code", "line_name").agg(
        F.sum(_total_trips()).alias("total_trips")
    )
    return with_rank(materialize(totals), "total_trips", "trip_rank")


def energy_yearly(readings: DataFrame) -> DataFrame:
    """Sum consumption, cost and emissions by year, sector and energy type. Totals with no finite inputs are null."""
    totals = (
        F.round(exact_sum(measure), 2).alias(name)
        for name, measure in _ENERGY_TOTALS.items()
    )
    return readings.groupBy("year", "sector", "energy_type").agg(*totals)


def town_type_stats(resales: DataFrame) -> DataFrame:
    """Aggregate prices and mean area by town and flat type for staging. ``txn_count`` only counts finite prices."""
    grouped = resales.filter(all_not_null("town", "flat_type")).groupBy(
        "town", "flat_type"
    )
    return grouped.agg(
        count(finite_or_null("resale_price")).alias("txn_count"),
        *_price_measures(bround)
    )


def line_stats(usage: DataFrame) -> DataFrame:
    """Compute ``line_summary`` for staging, excluding rows with a null line name or colour."""
    return line_summary(usage.filter(all_not_null("line_name", "line_color")))


def energy_trends(readings: DataFrame) -> DataFrame:
    """Sum consumption, cost and emissions by year and sector for staging. Totals with no finite inputs are 0."""
    totals = (
        bround(exact_sum(measure), 2).alias(name)
        for name, measure in _ENERGY_TOTALS.items()
    )
    grouped = readings.filter(all_not_null("year", "sector")).groupBy("year", "sector")
    return grouped.agg(*totals).fillna(0.0, subset=list(_ENERGY_TOTALS))


def price_index(stats: DataFrame) -> DataFrame:
    """Compute each town's price index from ``town_type_stats``, scaled so that the most expensive town is 100.

    A town's price is the unweighted mean across its flat types, so the sales mix does not affect the index.
    """
    town_prices = stats.groupBy("town").agg(
        exact_mean("avg_price").alias("avg_price"),
        F.sum("txn_count").alias("total_txns"),
    )
    max_avg_price = town_prices.select(F.max("avg_price")).scalar()
    indexed = town_prices.withColumn(
        "price_index", try_divide(100 * col("avg_price"), max_avg_price)
    )
    return indexed.withColumn("price_index", round_half_even(col("price_index"), 1))
