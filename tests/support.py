"""Helpers for building small inputs and comparing results."""

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cityloom.sources.schemas import INPUT_TABLE_SCHEMAS

RESALE_MEASURES = ("floor_area_sqm", "lease_commence_date", "resale_price")


def get_sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def build_input_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(INPUT_TABLE_SCHEMAS[table_name]))
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(build_input_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def add_auxiliary_tables(data_dir: str, num_rows: int) -> str:
    """Copy the first `num_rows` rows of each sample table that some jobs need in addition to the city tables."""
    for name in ("orders", "lineitem", "documents"):
        pq.write_table(
            pq.read_table(f"{get_sample_dir('sf0.001')}/{name}.parquet")[:num_rows],
            f"{data_dir}/{name}.parquet",
        )
    return data_dir


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def is_number(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def read_complete_resales(data_dir: str) -> list[dict]:
    """Return the resales with a finite area, lease year and price, sorted by ID."""
    resales = sorted(
        read_rows(data_dir, "resale_flats"), key=lambda row: row["resale_id"]
    )
    return [
        row for row in resales if all(is_number(row[name]) for name in RESALE_MEASURES)
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.register("source", pq.read_table(path))
            connection.sql(f"CREATE TABLE {path.stem} AS FROM source")
        return pa.table(connection.sql(sql))


def as_tuples(rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    Floats match within the absolute `tolerance` or a relative tolerance of 1e-11.
    """

    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            (
                isinstance(value, float),
                f"{value + 0.0:.6g}" if isinstance(value, float) else "",
            )
            for value in row
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(
                left, right, rel_tol=1e-11, abs_tol=tolerance
            )
        return left == right

    actual_rows, expected_rows = (
        sorted(as_tuples(rows), key=sort_key) for rows in (actual, expected)
    )
    differences = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if len(a) != len(b) or not all(map(values_match, a, b))
    ]
    assert not differences[
        :3
    ], f"{len(differences)} rows differ, such as {differences[:3]}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected, tolerance=1e-7)


def extract_json_fields(records: list) -> list[tuple]:
    """Return (row number, name, JSON type, text value, numeric value) for each top-level field of each object."""

    def describe_value(value) -> tuple:
        if isinstance(value, bool):
            return "boolean", str(value).lower(), None
        if isinstance(value, int | float):
            return "number", None, float(value)
        json_type = {str: "string", dict: "object", list: "array"}.get(
            type(value), "null"
        )
        return json_type, value if json_type == "string" else None, None

    objects = [
        (row_no, record)
        for row_no, record in enumerate(records, 1)
        if isinstance(record, dict)
    ]
    return [
        (row_no, name, *describe_value(value))
        for row_no, record in objects
        for name, value in record.items()
    ]
