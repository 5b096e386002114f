"""Naming columns and picking them by type."""

import json
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, from_json, lit, when
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """A column by its literal name, which may hold dots or spaces. Expressions pass through."""
    return col(quote_identifier(value)) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """A name as SQL writes it, whatever it holds."""
    return "`" + name.replace("`", "``") + "`"


def collection_literal(values: list | dict, data_type: str) -> Column:
    """A list or map as one literal. ``lit`` would send every element to the JVM on its own."""
    return from_json(lit(json.dumps(values)), data_type)


def all_of(conditions: Iterable[Column]) -> Column:
    """True where every condition holds, and everywhere if there are none."""
    return reduce(lambda left, right: left & right, conditions, lit(True))


def all_not_null(*names: str) -> Column:
    """True where none of the columns is null."""
    return all_of(column(name).isNotNull() for name in names)


def first_matching_label(conditions: dict[str, Column]) -> Column:
    """The label of the first condition that holds, or null."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )


def measure_columns(rows: DataFrame) -> list[str]:
    """The numeric columns, row ids (names ending ``_id``) aside."""
    numeric = [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric if not name.endswith("_id")]


def floating_columns(rows: DataFrame) -> list[str]:
    """The columns that can hold NaN and infinities."""
    return [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]


def string_columns(rows: DataFrame) -> list[str]:
    """The text columns."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
