"""Data quality checks. All checks on a table share a single scan."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

from cityloom.functions.columns import column, floating_columns
from cityloom.functions.numbers import finite_or_null, without_nan
from cityloom.operators.relational import explode_entries
from cityloom.runtime import run_concurrently, create_local_df

logger = logging.getLogger(__name__)

_TYPE_FAMILIES = {StringType: "text", IntegralType: "integer", FractionalType: "float"}


class Check(NamedTuple):
    """A count aggregate, its accepted range, and the severity to report outside that range."""

    name: str
    found: Column
    severity: str = "fail"
    at_least: int = 0
    at_most: float = 0

    def status(self, count: int) -> str:
        """Return ``pass`` if the count is within range, otherwise the check's severity."""
        return "pass" if self.at_least <= count <= self.at_most else self.severity


class Expectations(NamedTuple):
    """A table's required non-null columns and additional checks."""

    required: Sequence[str] = ()
    checks: Sequence[Check] = ()


def expect_no_rows(name: str, condition: Column, severity: str = "fail") -> Check:
    """Build a check that no row matches the condition. Rows where it evaluates to null pass."""
    return Check(name, count_if(condition), severity)


def expect_min_distinct(name: str, value_col: str, min_count: int) -> Check:
    """Build a check that warns if a column has fewer than ``min_count`` distinct values."""
    return Check(name, count_distinct(value_col), "warn", min_count, float("inf"))


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns({name: without_nan(name) for name in floating_columns(df)})


def non_finite_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.withColumns({name: finite_or_null(name) for name in floating_columns(df)})


def validate_tables(
    spark: SparkSession,
    read: Callable[[str], DataFrame],
    expectations: Mapping[str, Expectations],
) -> DataFrame:
    """Validate each table and return one row per check, starting with the table's row count.

    Tables are validated concurrently. A missing or unreadable table produces a single ``error`` row
    and does not stop the others.
    """
    actions = [
        partial(_check_table, read, name, expected)
        for name, expected in expectations.items()
    ]
    results = [
        result for report in run_concurrently(spark, actions) for result in report
    ]
    return create_local_df(
        spark,
        results,
        "table_name string, check_name string, found bigint, status string",
    )


def _check_table(
    read: Callable[[str], DataFrame], table: str, expected: Expectations
) -> list[tuple]:
    checks = [
        Check("row_count", F.count("*"), at_most=float("inf")),
        *(
            expect_no_rows(f"null:{name}", column(name).isNull(), "warn")
            for name in expected.required
        ),
        *expected.checks,
    ]
    try:
        counts = (
            nan_as_null(read(table)).agg(*(check.found for check in checks)).first()
        )
    except Exception as error:
        logger.warning("Could not check table %s: %s", table, error)
        return [(table, "row_count", None, "error")]
    return [
        (table, check.name, count, check.status(count))
        for check, count in zip(checks, counts)
    ]


def type_family(data_type: DataType) -> str:
    """Map a type to ``text``, ``integer`` or ``float`` regardless of width, falling back to its Spark type name."""
    families = (
        family
        for type_class, family in _TYPE_FAMILIES.items()
        if isinstance(data_type, type_class)
    )
    return next(families, data_type.simpleString())


def validate_schema(
    df: DataFrame, expected: Mapping[str, str], max_null_rate: float = 0.5
) -> DataFrame:
    """Validate a table before loading and return one row per finding. An empty result means it passed.

    ``expected`` maps column names to type families. The findings are ``missing_column``,
    ``type_mismatch``, ``high_null_rate`` and ``empty_table``. Extra columns are allowed.
    """

    def build_finding(
        kind,
        condition,
        name=None,
        expected_type=None,
        actual_type=None,
        null_count=None,
    ) -> dict[str, Column]:
        string_fields = {
            "finding": kind,
            "column_name": name,
            "expected": expected_type,
            "actual": actual_type,
        }
        entry = {key: lit(value).cast("string") for key, value in string_fields.items()}
        return entry | {
            "null_count": lit(null_count).cast("bigint"),
            "applies": condition,
        }

    actual = {field.name: type_family(field.dataType) for field in df.schema}
    candidates = [build_finding("empty_table", F.count("*") == 0)]
    for name, family in expected.items():
        if name not in actual:
            candidates.append(
                build_finding("missing_column", True, name, family, "MISSING")
            )
        elif actual[name] != family:
            candidates.append(
                build_finding("type_mismatch", True, name, family, actual[name])
            )
    for name in df.columns:
        null_count = count_if(column(name).isNull())
        candidates.append(
            build_finding(
                "high_null_rate",
                null_count > F.count("*") * max_null_rate,
                name,
                null_count=null_count,
            )
        )
    return (
        nan_as_null(df)
        .select(explode_entries(candidates))
        .filter("applies")
        .drop("applies")
    )


def find_orphan_keys(
    child_df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    parent_key: str,
    normalize: Callable[[Column], Column] = column,
) -> DataFrame:
    """Return the non-null foreign keys that match no parent key after ``normalize``, with their row counts.

    Child rows are aggregated by key first, so hot keys do not skew the join.
    """
    key_counts_df = child_df.groupBy(column(foreign_key).alias("key_value")).agg(
        F.count("*").alias("row_count")
    )
    parent_keys_df = parent_df.select(
        normalize(column(parent_key)).alias("_parent")
    ).distinct()
    non_null_df = key_counts_df.filter(col("key_value").isNotNull())
    orphans_df = non_null_df.join(
        parent_keys_df, normalize(col("key_value")) == col("_parent"), "left_anti"
    )
    return orphans_df.withColumn("key_value", col("key_value").cast("string"))
