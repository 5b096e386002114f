"""Run user-supplied, read-only SQL queries against named tables."""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from cityloom.functions.columns import quote_identifier
from cityloom.runtime import materialize

PREVIEW_ROWS = 500

_TRAILING_SEMICOLON = re.compile(r";(?>[\s;]|--[^\n]*|/\*.*?\*/)*\Z", re.DOTALL)


class RefusedQuery(ValueError):
    """Raised when the SQL is not a single well-formed, read-only query."""


def find_referenced_tables(sql: str, table_names: Iterable[str]) -> list[str]:
    """Return every table the query could read: those whose names appear as whole words or in backticks."""
    tokens = set(re.findall(r"\w+", sql.lower()))
    name_lookup = {name.lower(): name for name in reversed(list(table_names))}
    return [
        name
        for key, name in name_lookup.items()
        if key in tokens or quote_identifier(key) in sql.lower()
    ]


def run_read_query(
    spark: SparkSession,
    sql: str,
    table_names: Iterable[str],
    read_table: Callable[[str], DataFrame],
    parameters: Sequence | Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a single read-only query against the named tables, with ``?`` or ``:name`` parameters.

    The SQL is wrapped in parentheses, where Spark's grammar only accepts queries, so DML and DDL statements
    fail to parse even after a WITH clause. Tables are bound as CTEs for this query only, leaving the session's
    views untouched. This prevents accidental writes; access control remains the cluster's responsibility.
    """
    query = _escape_braces(sql.rstrip("; \t\r\n"))
    if not query.strip():
        raise RefusedQuery("The query is empty")
    tables = find_referenced_tables(sql, table_names)
    aliases = (_escape_braces(quote_identifier(name)) for name in tables)
    ctes = ", ".join(
        f"{alias} AS (SELECT * FROM {{table_{index}}})"
        for index, alias in enumerate(aliases)
    )
    table_dfs = {
        f"table_{index}": read_table(name) for index, name in enumerate(tables)
    }
    query_args = (
        dict(parameters) if isinstance(parameters, Mapping) else list(parameters or ())
    )
    try:
        return spark.sql(
            f"{'WITH' if tables else ''} {ctes} (\n{query}\n)",
            query_args or None,
            **table_dfs,
        )
    except ParseException as error:
        # Strip a semicolon before trailing comments only after parsing fails; it could have been in a string literal.
        if semicolon_match := _TRAILING_SEMICOLON.search(sql):
            return run_read_query(
                spark, sql[: semicolon_match.start()], tables, read_table, parameters
            )
        raise RefusedQuery(
            f"Only a single read query is allowed: {error.getMessage()}"
        ) from error


def _escape_braces(text: str) -> str:
    return text.replace("{", "{{").replace("}", "}}")


def preview(result_df: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``limit`` rows with a ``row_no``, and a ``truncated`` flag that is true if more rows exist."""
    row_no = (monotonically_increasing_id() + 1).cast("int")
    # A query result may have duplicate column names, which a materialized table cannot.
    temp_names = [f"column_{index}" for index in range(len(result_df.columns))]
    head_df = materialize(
        result_df.toDF(*temp_names)
        .limit(limit + 1)
        .coalesce(1)
        .withColumn("row_no", row_no)
    )
    preview_df = head_df.filter(col("row_no") <= limit).select(
        "row_no", *temp_names, lit(head_df.count() > limit)
    )
    return preview_df.toDF("row_no", *result_df.columns, "truncated")
