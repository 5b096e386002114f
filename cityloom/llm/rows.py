"""Helpers for reading input columns and adding results to DataFrames with arbitrary ids and column names."""

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from cityloom.functions.columns import ColumnOrName, column
from cityloom.llm.sparse_joins import left_join_sparse
from cityloom.operators.relational import with_join_hint


def text_of(text: ColumnOrName) -> Column:
    """Return the text with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return coalesce(make_valid_utf8(column(text)), lit(""))


def row_key(id_column: str, content: Column) -> Column:
    """Build a non-null join key that uses a content hash to distinguish rows with duplicate or null ids."""
    return struct(
        column(id_column).cast("bigint").alias("id"), xxhash64(content).alias("hash")
    )


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as columns."""
    temp_name = unused_column_name(df)
    df = df.withColumn(temp_name, struct_column)
    return df.withColumns(
        {field: col(temp_name)[field] for field in df.schema[temp_name].dataType.names}
    ).drop(temp_name)


def with_lookup(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join a materialized lookup table on ``key`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives the matching row as a struct, which is null if there is no match.
    """
    temp_name = unused_column_name(df)
    match = col(temp_name)
    joined = df.join(
        with_join_hint(lookup).select(struct("*").alias(temp_name)),
        key.eqNullSafe(match["key"]),
        "left",
    )
    return joined.withColumns(build_columns(match)).drop(temp_name)


def with_sparse_lookup(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Like ``with_lookup``, for when most keys have no match. Unmatched rows are not shuffled."""
    df = df.withColumn(key_col := unused_column_name(df), key)
    match_col = unused_column_name(df)
    return (
        left_join_sparse(df, key_col, lookup, match_col)
        .withColumns(build_columns(col(match_col)))
        .drop(key_col, match_col)
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in itertools.count()
        if (name := f"_result_{suffix}") not in existing_names
    )
