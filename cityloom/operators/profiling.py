"""Data profiling: column profiles, frequencies, exact and approximate summary statistics, and chart data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from cityloom.functions.columns import (
    column,
    measure_columns,
    quote_identifier,
    string_columns,
)
from cityloom.functions.numbers import exact_mean, finite_or_null, is_finite
from cityloom.operators.ordering import with_running_total
from cityloom.operators.quality import nan_as_null
from cityloom.operators.relational import explode_entries, union_all, union_labelled
from cityloom.runtime import materialize, create_local_df

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_ROLES_BY_TYPE = {
    NumericType: "numeric",
    DateType | TimestampType | TimestampNTZType: "temporal",
    DataType: "categorical",
}


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    count_dfs = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_labelled("table_name", count_dfs)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, role, null count (including NaN) and exact distinct count."""
    ordinals_by_type: dict[DataType, list[str]] = {}
    for ordinal, field in enumerate(df.schema, 1):
        ordinals_by_type.setdefault(field.dataType, []).append(str(ordinal))
    renamed_df = nan_as_null(df).toDF(*map(str, range(1, len(df.columns) + 1)))
    # Unpivot columns of the same type together, so each is scanned once and none is cast to string.
    frequencies_df = union_all(
        renamed_df.unpivot([], ordinals, "column_no", "value")
        .groupBy("column_no", "value")
        .count()
        .select(
            col("column_no").cast("int"),
            col("value").isNull().alias("missing"),
            "count",
        )
        for ordinals in ordinals_by_type.values()
    )
    counts_df = frequencies_df.groupBy("column_no").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(col("missing"), col("count"))).alias("null_count"),
        count_if(~col("missing")).alias("distinct_count"),
    )
    roles = [
        (field.name, ordinal, _infer_role(field.dataType))
        for ordinal, field in enumerate(df.schema, 1)
    ]
    metadata_df = create_local_df(
        df.sparkSession, roles, "column_name string, column_no int, role string"
    )
    null_pct = try_divide(100.0 * col("null_count"), col("row_count")).alias("null_pct")
    profile_df = metadata_df.join(counts_df, "column_no", "left").fillna(0)
    return profile_df.select(
        *metadata_df.columns, "row_count", "null_count", null_pct, "distinct_count"
    )


def _infer_role(data_type: DataType) -> str:
    return next(
        role
        for type_class, role in _ROLES_BY_TYPE.items()
        if isinstance(data_type, type_class)
    )


def count_values(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return non-null value frequencies and the distinct count of each column. Defaults to all string columns."""
    long_df = df.unpivot(
        [],
        [column(name) for name in columns or string_columns(df)],
        "column_name",
        "value",
    )
    frequencies_df = materialize(
        long_df.dropna()
        .groupBy("column_name", "value")
        .agg(count("*").alias("frequency"))
    )
    distinct_counts_df = frequencies_df.groupBy("column_name").agg(
        count("*").alias("distinct_count")
    )
    # Safe to broadcast: one row per column.
    return frequencies_df.join(broadcast(distinct_counts_df), "column_name")


def with_cumulative_frequency(
    frequencies_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add the group's ``total``, ``mean`` and preceding row count (``before``) to each ``value``/``frequency`` row."""
    value = col("value")
    frequency = col("frequency")
    cumulative_df = with_running_total(
        frequencies_df, by, ["value"], "frequency", _sum=value * frequency
    )
    # Skip the division for constant groups, where a rounding error could produce a non-zero variance.
    mean = when(frequency == col("total"), value).otherwise(col("_sum") / col("total"))
    return cumulative_df.withColumn("mean", mean).drop("_sum")


def describe_groups(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Compute exact statistics over each group's finite values. Groups with no finite values are omitted.

    The columns are ``value_count``, ``mean``, ``min_value``, the linearly interpolated ``q1``, ``median``
    and ``q3``, ``max_value``, and ``m2`` and ``m3``, the sums of squared and cubed deviations.

    Spark's exact ``percentile`` holds a whole group in one task's memory. This instead counts each distinct
    value in a single scan, then derives the quartiles from a distributed running total of those counts.
    """
    frequencies_df = (
        df.filter(is_finite(value_col))
        .groupBy(*by, column(value_col).cast("double").alias("value"))
        .agg(count("*").alias("frequency"))
    )
    weight = col("frequency")
    deviation = col("value") - col("mean")
    cumulative_df = with_cumulative_frequency(frequencies_df, by)
    return cumulative_df.groupBy(*by).agg(
        F.sum(weight).alias("value_count"),
        F.max("mean").alias("mean"),
        F.min("value").alias("min_value"),
        *(
            _quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ),
        F.max("value").alias("max_value"),
        F.sum(weight * deviation * deviation).alias("m2"),
        F.sum(weight * deviation * deviation * deviation).alias("m3"),
    )


def _quantile(probability: float) -> Column:
    def value_at(index: Column) -> Column:
        return F.max(when(col("before") <= index, col("value")))

    position = probability * (col("total") - 1)
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + F.max(position - floor(position)) * (upper - lower)


def summarize_numbers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of every measure column."""
    summary_df = describe_groups(_unpivot_measures(tables), ["measure"], "value")
    std = sqrt(try_divide(col("m2"), col("value_count") - 1)).alias("std")
    columns = [
        "measure",
        "value_count",
        "mean",
        std,
        "min_value",
        *QUARTILES,
        "max_value",
    ]
    return _join_measure_names(tables, summary_df.select(*columns)).fillna(
        0, subset="value_count"
    )


def sketch_numbers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the quartiles and distinct count of every measure column using mergeable KLL and HLL sketches.

    Quartile rank error is at most about 0.02% of the rows, and distinct count error is about 1%.
    """

    def build_sketch_aggs(name: str) -> dict[str, object]:
        value = finite_or_null(name)
        sketch = kll_sketch_agg_double(value.cast("double"), 16384)
        quartiles = when(
            count(value) > 0,
            kll_sketch_get_quantile_double(sketch, lit([*QUARTILES.values()])),
        )
        value_hash = when(is_finite(name), xxhash64(column(name)))
        return {
            "column_name": name,
            "value_count": count(value),
            "quartiles": quartiles,
            "distinct_count": hll_sketch_estimate(hll_sketch_agg(value_hash, 14)),
        }

    sketch_dfs = {
        name: df.select(explode_entries(map(build_sketch_aggs, measure_columns(df))))
        for name, df in tables.items()
        if measure_columns(df)
    }
    quartiles = (
        col("quartiles")[index].alias(label) for index, label in enumerate(QUARTILES)
    )
    summary_df = union_labelled("table_name", sketch_dfs)
    return summary_df.select(
        "table_name", "column_name", "value_count", *quartiles, "distinct_count"
    )


def _list_measures(tables: Mapping[str, DataFrame]) -> list[tuple[str, str]]:
    return [
        (table, name) for table, df in tables.items() for name in measure_columns(df)
    ]


def _unpivot_measures(tables: Mapping[str, DataFrame]) -> DataFrame:
    structs: dict[str, list[str]] = {}
    for index, (table, name) in enumerate(_list_measures(tables)):
        structs.setdefault(table, []).append(
            f"struct({index} AS measure, double({quote_identifier(name)}) AS value)"
        )
    return union_all(
        tables[table].selectExpr(f"inline(array({', '.join(exprs)}))")
        for table, exprs in structs.items()
    )


def _join_measure_names(
    tables: Mapping[str, DataFrame], summary_df: DataFrame
) -> DataFrame:
    measures = [
        (index, *measure) for index, measure in enumerate(_list_measures(tables))
    ]
    names_df = create_local_df(
        summary_df.sparkSession,
        measures,
        "measure int, table_name string, column_name string",
    )
    return names_df.join(summary_df, "measure", "left").drop("measure")


def iqr_outliers(
    df: DataFrame, value_col: str, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return rows whose finite value is more than ``iqr_multiplier`` interquartile ranges below Q1 or above Q3."""
    margin = iqr_multiplier * (col("q3") - col("q1"))
    fences = (
        describe_groups(df, [], value_col)
        .select(col("q1") - margin, col("q3") + margin)
        .first()
    )
    lower, upper = (lit(fence).cast("double") for fence in fences)
    outliers_df = df.filter(
        is_finite(value_col)
        & ((column(value_col) < lower) | (column(value_col) > upper))
    )
    side = when(column(value_col) < lower, "low").otherwise("high")
    return outliers_df.withColumns(
        {"side": side, "lower_fence": lower, "upper_fence": upper}
    )


def histogram(
    df: DataFrame, value_col: str, bins: int = 20, by: Sequence[str] = ()
) -> DataFrame:
    """Count finite values in equal-width bins shared by all groups. The last bin includes the maximum."""
    finite_df = df.filter(is_finite(value_col))
    bounds = finite_df.agg(F.min(column(value_col)), F.max(column(value_col))).first()
    min_value, max_value = (lit(bound).cast("double") for bound in bounds)
    value_range = max_value - min_value
    bin_index = coalesce(
        floor(try_divide(bins * (column(value_col) - min_value), value_range)), lit(0)
    )
    counts_df = finite_df.groupBy(
        *by, least(bin_index, lit(bins - 1)).cast("int").alias("bin_no")
    ).count()
    return counts_df.select(
        *by,
        "bin_no",
        (min_value + value_range * col("bin_no") / bins).alias("bin_low"),
        (min_value + value_range * (col("bin_no") + 1) / bins).alias("bin_high"),
        col("count").alias("row_count"),
    )


def category_means(
    df: DataFrame, category_col: str | None = None, value_col: str | None = None
) -> DataFrame:
    """Average the finite values per non-null category. Defaults to the first string column and first measure."""
    category_col = category_col or string_columns(df)[0]
    value_col = value_col or measure_columns(df)[0]
    valid_df = df.filter(column(category_col).isNotNull() & is_finite(value_col))
    return valid_df.groupBy(column(category_col).alias("category")).agg(
        exact_mean(value_col).alias("mean_value")
    )


def top_categories(
    df: DataFrame,
    category_col: str | None = None,
    value_col: str | None = None,
    top_n: int = 20,
) -> DataFrame:
    """Return the ``top_n`` categories by mean, with a one-based ``bar_no``. Ties are broken by name."""
    top_df = (
        category_means(df, category_col, value_col)
        .orderBy(desc("mean_value"), "category")
        .limit(top_n)
    )
    bar_struct = struct(
        (-col("mean_value")).alias("descending"), "category", "mean_value"
    )
    ranked_df = top_df.select(
        posexplode(sort_array(collect_list(bar_struct))).alias("index", "bar")
    )
    return ranked_df.select(
        (col("index") + 1).alias("bar_no"), "bar.category", "bar.mean_value"
    )
