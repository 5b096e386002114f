"""Convert small tables embedded in files and pages into regular DataFrames.

A *grid* is one such table stored in a single row: ``header``, an array of column names, and ``records``, an array of
string arrays. A record may be shorter than the header. Grids are reshaped within their partition, without a shuffle.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    btrim,
    coalesce,
    col,
    concat,
    forall,
    get,
    lit,
    lower,
    map_from_arrays,
    map_keys,
    posexplode,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import DoubleType, StructType

from cityloom.functions.columns import column
from cityloom.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, parse_number
from cityloom.functions.text import empty_as_null
from cityloom.runtime import with_column_once

BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"


def explode_records(
    df: DataFrame, keep_cols: Sequence[str], records_col: str = "records"
) -> DataFrame:
    """Explode an array column into one ``record`` per row, with a 1-based ``row_no``."""
    exploded = df.select(*keep_cols, posexplode(records_col).alias("row_no", "record"))
    return exploded.withColumn("row_no", col("row_no").cast("bigint") + 1)


def grid_cells(grids: DataFrame, key: str) -> DataFrame:
    """Return one row per cell, with 1-based row and column numbers. Empty and missing fields are null."""
    records = explode_records(grids, [key, "header"])
    cells = records.select(
        key, "row_no", "record", posexplode("header").alias("index", "column_name")
    )
    value = empty_as_null(get("record", "index")).alias("value")
    return cells.select(
        key, "row_no", (col("index") + 1).alias("column_no"), "column_name", value
    )


def grid_rows(grids: DataFrame, key: str, schema: str) -> DataFrame:
    """Cast the records to ``schema``, matching columns by name. Missing or unparseable values are null."""
    fields = StructType.fromDDL(schema)
    header_indices = array(
        *(array_position("header", name).cast("int") - 1 for name in fields.names)
    )
    records = explode_records(
        grids.withColumn("places", header_indices), [key, "places"]
    )
    columns = []
    for index, field in enumerate(fields):
        raw_value = empty_as_null(get("record", col("places")[index]))
        value = (
            parse_number(raw_value)
            if field.dataType == DoubleType()
            else raw_value.try_cast(field.dataType)
        )
        columns.append(value.alias(field.name))
    return records.select(key, "row_no", *columns)


def grid_column_types() -> Column:
    """Infer a grid's schema as an array of each column's ``column_name``, ``column_type`` and ``null_count``.

    The inferred type is the first of integer, number, boolean and string that matches all non-empty fields. A column
    with no values defaults to number.
    """

    def get_non_empty_values(_: Column, index: Column) -> Column:
        return F.filter(
            transform("records", lambda record: get(record, index)),
            lambda value: value != "",
        )

    def profile_column(name: Column, values: Column) -> Column:
        def all_match(pattern: str) -> Column:
            return forall(values, lambda value: value.rlike(pattern))

        column_type = (
            when(size(values) == 0, "number")
            .when(all_match(INTEGER_PATTERN), "integer")
            .when(all_match(DECIMAL_PATTERN), "number")
            .when(all_match(BOOLEAN_PATTERN), "boolean")
            .otherwise("string")
        )
        null_count = (size("records") - size(values)).cast("bigint")
        return struct(
            name.alias("column_name"),
            column_type.alias("column_type"),
            null_count.alias("null_count"),
        )

    return zip_with("header", transform("header", get_non_empty_values), profile_column)


def column_names(labels: Column) -> Column:
    """Normalize an array of header labels, such as ``Price (net)``, into unique lower-case column names.

    A label with no letters or digits, or one that duplicates an earlier name, is suffixed with its position.
    Names never start with an underscore, which is reserved for metadata columns.
    """

    def normalize(label: Column) -> Column:
        name = btrim(regexp_replace(lower(label), r"[^\p{L}\p{N}]++", "_"), lit("_"))
        return coalesce(name, lit(""))

    def make_unique(names: Column) -> Column:
        def disambiguate(name: Column, index: Column) -> Column:
            suffixed = concat(
                when(name == "", "column").otherwise(name), lit("__"), index + 1
            )
            return when(
                (name != "") & (array_position(names, name) == index + 1), name
            ).otherwise(suffixed)

        return transform(names, disambiguate)

    return transform(array(transform(labels, normalize)), make_unique)[0]


def with_named_records(
    grids: DataFrame, output_col: str, names: Column | None = None
) -> DataFrame:
    """Add each grid's records as an array of string maps keyed by unique ``names`` (default: ``column_names``)."""

    def to_map(record: Column) -> Column:
        return map_from_arrays(
            "_names", zip_with("_names", record, lambda _, value: empty_as_null(value))
        )

    with_names = with_column_once(
        grids, "_names", column_names(col("header")) if names is None else names
    )
    return with_column_once(with_names, output_col, transform("records", to_map)).drop(
        "_names"
    )


def expand_record_map(df: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Flatten the ``record`` map into one string column per key, prefixing the other columns with an underscore.

    The keys are inferred by scanning the data unless ``names`` is provided.
    """
    if names is None:
        key_positions = (
            df.select(posexplode(map_keys("record"))).groupBy("col").agg(avg("pos"))
        )
        names = [
            name
            for _, name in sorted(
                (position, name) for name, position in key_positions.collect()
            )
        ]
    metadata_cols = [
        column(name).alias(f"_{name}") for name in df.columns if name != "record"
    ]
    return df.select(
        *metadata_cols, *(col("record")[name].alias(name) for name in names)
    )
