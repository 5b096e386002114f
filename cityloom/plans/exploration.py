"""Exploratory analysis of the input tables: profiles, summary statistics, chart data and statistical tests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide

from cityloom.functions.columns import measure_columns
from cityloom.functions.numbers import is_finite
from cityloom.operators import profiling, sampling, statistics
from cityloom.operators.relational import union_labelled
from cityloom.runtime import run_concurrently
from cityloom.sources.schemas import INPUT_TABLE_SCHEMAS
from cityloom.sources.tables import read_table

# Maps each profiled table to the (category, measure) columns of its bar chart.
CHARTS = {
    "resale_flats": ("month", "floor_area_sqm"),
    "station_usage": ("station_name", "tap_in_count"),
    "area_population": ("planning_area", "population_count"),
    "school_enrollment": ("school_name", "enrollment_count"),
    "energy_usage": ("sector", "consumption_gwh"),
}

_AREA, _PRICE = "floor_area_sqm", "resale_price"


def _read_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in CHARTS}


def _read_resales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "resale_flats")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each input table, plus a grand total row with a null ``table_name``."""
    counts_df = profiling.row_counts(
        {name: read_table(spark, data_dir, name) for name in INPUT_TABLE_SCHEMAS}
    )
    return counts_df.rollup("table_name").agg(
        F.count("*").alias("table_count"), F.sum("row_count").alias("row_count")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the role, missing values and distinct values of every input column."""
    profiles = {
        name: profiling.profile_columns(df)
        for name, df in _read_tables(spark, data_dir).items()
    }
    return union_labelled("table_name", profiles)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, dispersion and exact quartiles of every input measure."""
    return profiling.summarize_numbers(_read_tables(spark, data_dir))


def numeric_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and distinct counts of every measure, for tables too large to sort."""
    return profiling.sketch_numbers(_read_tables(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each value in each string column of the resales."""
    return profiling.count_values(_read_resales(spark, data_dir))


def chart_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 categories by mean for each table's bar chart."""
    chart_data = {
        name: profiling.top_categories(df, *CHARTS[name])
        for name, df in _read_tables(spark, data_dir).items()
    }
    return union_labelled("table_name", chart_data)


def area_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Count resales by equal-width floor area bin and flat type."""
    return profiling.histogram(
        _read_resales(spark, data_dir), _AREA, bins, by=["flat_type"]
    )


def scatter_sample(spark: SparkSession, data_dir: str, size: int = 500) -> DataFrame:
    """Return a reproducible random sample of resales for the scatter plot of price against area."""
    points_df = _read_resales(spark, data_dir).filter(
        is_finite(_AREA) & is_finite(_PRICE)
    )
    return sampling.sample_rows(
        points_df.select("resale_id", "flat_type", _AREA, _PRICE), "resale_id", size
    )


def area_price_trendlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of price on floor area for each flat type, without sampling."""
    resales_df = _read_resales(spark, data_dir).filter(col("flat_type").isNotNull())
    return statistics.trend_lines(resales_df, ["flat_type"], _AREA, _PRICE)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations between floor area, lease year and price."""
    return statistics.correlations(
        _read_resales(spark, data_dir), [_AREA, "lease_commence_date", _PRICE]
    )


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between the measures of each input table, regardless of its width."""
    tables = _read_tables(spark, data_dir)
    scans = [
        partial(statistics.pearson_correlations, df, measure_columns(df))
        for df in tables.values()
    ]
    return union_labelled(
        "table_name", dict(zip(tables, run_concurrently(spark, scans)))
    )


def price_distribution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the central tendency, population dispersion and skewness of prices in each town."""
    resales_df = _read_resales(spark, data_dir).filter(col("town").isNotNull())
    count = col("value_count")
    variance = col("m2") / count
    return profiling.describe_groups(resales_df, ["town"], _PRICE).select(
        "town",
        count.alias("price_count"),
        "mean",
        "median",
        variance.alias("variance"),
        sqrt(variance).alias("std"),
        (col("q3") - col("q1")).alias("iqr"),
        try_divide(col("m3") / count, F.pow(variance, 1.5)).alias("skewness"),
    )


def price_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resales priced outside the IQR fences computed over all prices."""
    return profiling.iqr_outliers(
        _read_resales(spark, data_dir).select("resale_id", "town", _PRICE), _PRICE
    )


def town_price_t_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pairwise t-tests of mean price between towns, without correcting for multiple comparisons."""
    return statistics.pairwise_t_tests(_read_resales(spark, data_dir), "town", _PRICE)


def flat_type_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square independence tests of flat type against town, month and street."""
    return statistics.chi_square_tests(
        _read_resales(spark, data_dir), ["town", "month", "street_name"], "flat_type"
    )


def price_bootstrap_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the sampling distribution of the mean price from 1,000 resamples of ten resales each."""
    return sampling.bootstrap_means(
        _read_resales(spark, data_dir).filter(is_finite(_PRICE)), "resale_id", _PRICE
    )
