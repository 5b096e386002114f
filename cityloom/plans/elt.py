"""ELT pipelines: extract files as messages, load them into a raw table, and build models from it."""

from collections.abc import Mapping, Sequence
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from cityloom.functions.columns import string_columns
from cityloom.operators.discovery import (
    apply_types,
    discover_types,
    types_and_row_count,
)
from cityloom.operators.relational import union_labelled
from cityloom.operators.sql import run_read_query
from cityloom.plans.refresh import REFRESHES, select_refreshes
from cityloom.runtime import run_concurrently, create_local_df, create_arrow_table
from cityloom.sources.messages import load_messages, to_messages
from cityloom.sources.run_log import JobRun
from cityloom.sources.schemas import DELIVERY_SCHEMAS
from cityloom.sources.untyped import read_untyped
from cityloom.sources.warehouse import InternalTableName, Warehouse

# Downstream marts for each subject area, in build order.
ELT_MARTS = {
    "housing": ("monthly", "towns"),
    "transport": ("lines",),
    "energy": ("yearly",),
}

_DISCOVER = "discover source"
_EXTRACT = "extract source"
_CATALOG_SCHEMA = (
    "column_no int, column_name string, discovered_type string, loaded_type string"
)


class Source(NamedTuple):
    """Source files to extract. ``declared`` is an optional partial DDL schema that overrides inferred types."""

    path: str
    source_type: str = "csv"
    declared: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the source as a DataFrame of string columns."""
        return read_untyped(spark, self.path, self.source_type)

    def declared_types(self) -> dict[str, str]:
        """Return the declared data types, keyed by column name."""
        fields = StructType.fromDDL(self.declared) if self.declared else []
        return {field.name: field.dataType.simpleString() for field in fields}


class SqlModel(NamedTuple):
    """A table defined by a read-only warehouse query, with its upstream model dependencies."""

    name: str
    query: str
    depends_on: Sequence[str] = ()


def ingest(
    warehouse: Warehouse, source: Source, table: str, append: bool = False
) -> JobRun:
    """Load a source directly into a table. Rows appended to an existing table are cast to its column types."""

    def load() -> int:
        raw_df = source.read(warehouse.spark)
        if append and warehouse.exists(table):
            target_types = {
                name: dtype
                for name, dtype in warehouse.read(table).dtypes
                if name in string_columns(raw_df)
            }
            return warehouse.append(table, apply_types(raw_df, target_types))
        return warehouse.replace(
            table, apply_types(raw_df, discover_types(raw_df) | source.declared_types())
        )

    run = JobRun(warehouse, "ingest")
    run.step(table, load)
    return run


def extract_and_load(run: JobRun, source: Source, table: str) -> None:
    """Infer a source's schema, extract its rows as messages and load them into ``table``, in three steps.

    The types are stored in ``TABLE_catalog`` and the messages in ``TABLE_messages``. The last step is named
    after the table, and each step depends on the previous one. Message files are compressed because every message
    repeats the column names.
    """
    warehouse = run.warehouse
    catalog_table = InternalTableName(f"{table}_catalog")
    messages_table = InternalTableName(f"{table}_messages")

    @cache
    def inspect_source() -> tuple[DataFrame, dict[str, str], int]:
        raw_df = source.read(warehouse.spark)
        inferred_types, row_count = types_and_row_count(raw_df)
        type_overrides = {
            name: dtype
            for name, dtype in source.declared_types().items()
            if name in inferred_types
        }
        return (
            apply_types(raw_df, inferred_types | type_overrides),
            inferred_types,
            row_count,
        )

    def discover() -> int:
        typed_df, inferred_types, _ = inspect_source()
        loaded_types = dict(typed_df.dtypes)
        entries = [
            (i, name, inferred_types[name], loaded_types[name])
            for i, name in enumerate(inferred_types, 1)
        ]
        return warehouse.replace(
            catalog_table, create_arrow_table(entries, _CATALOG_SCHEMA)
        )

    def extract() -> int:
        typed_df, _, row_count = inspect_source()
        return warehouse.replace(
            messages_table,
            to_messages(typed_df, table, row_count),
            file_format="text.lz4",
        )

    def load() -> int:
        return load_messages(
            warehouse,
            table,
            warehouse.folders(messages_table),
            inspect_source()[0].schema,
        )

    run.step(_DISCOVER, discover)
    run.step(_EXTRACT, extract, after=[_DISCOVER])
    run.step(table, load, after=[_EXTRACT])


def run_elt(
    warehouse: Warehouse, paths: Mapping[str, str], name: str | None = None
) -> list[JobRun]:
    """Load the source CSV files via messages and build the housing, transport or energy marts (all by default)."""

    def run_job(job: str) -> JobRun:
        refresh = REFRESHES[job]
        run = JobRun(warehouse, f"{job}_elt")
        previous_step = f"raw_{refresh.subject}"
        source = Source(
            paths[refresh.subject], "csv", DELIVERY_SCHEMAS[refresh.subject]
        )
        extract_and_load(run, source, previous_step)
        for mart in ELT_MARTS[job]:
            run.step(
                mart, partial(refresh.rebuild, warehouse, mart), after=[previous_step]
            )
            previous_step = mart
        return run

    return run_concurrently(
        warehouse.spark, [partial(run_job, job) for job in select_refreshes(name)]
    )


def run_custom_elt(
    warehouse: Warehouse, source: Source, table: str, models: Sequence[SqlModel] = ()
) -> JobRun:
    """Load a source into ``table``, then rebuild the user's models in the order given.

    A failed model blocks only its downstream models.
    """
    run = JobRun(warehouse, f"{table}_elt")
    extract_and_load(run, source, table)
    for model in models:
        run.step(
            model.name,
            partial(build_model, warehouse, model),
            after=[table, *model.depends_on],
        )
    return run


def build_model(warehouse: Warehouse, model: SqlModel) -> int:
    """Overwrite the model's table with the result of its query."""
    result_df = run_read_query(
        warehouse.spark, model.query, warehouse.names(), warehouse.read
    )
    return warehouse.replace(model.name, result_df)


def model_report(run: JobRun, control_column: str) -> DataFrame:
    """Report the outcome of each table in a custom run, with ``control_total``, the sum of a shared column.

    Reconciling the totals shows where a model dropped or duplicated data.
    """
    tables = [step for step in run.outcomes if step not in (_DISCOVER, _EXTRACT)]
    outcomes = [
        (name, i, run.outcomes[name].status, run.outcomes[name].rows)
        for i, name in enumerate(tables)
    ]
    schema = "model_name string, step_no int, status string, row_count bigint"
    report_df = create_local_df(run.warehouse.spark, outcomes, schema)
    total = coalesce(F.sum(control_column), lit(0)).alias("control_total")
    totals = {
        name: run.warehouse.read(name).agg(total)
        for name in tables
        if run.completed(name)
    }
    if not totals:
        return report_df.withColumn("control_total", lit(None).cast("bigint"))
    return report_df.join(union_labelled("model_name", totals), "model_name", "left")


# Predefined models for school data loaded into `raw_schools`.
STAGED_ENROLLMENT = SqlModel(
    "stg_enrollment",
    "SELECT * FROM raw_schools WHERE school_name IS NOT NULL AND year IS NOT NULL AND enrollment_count > 0",
)


def enrollment_by_year(
    name: str, group_col: str, source: str = STAGED_ENROLLMENT.name
) -> SqlModel:
    """Create a model that sums enrollment by year and ``group_col``, such as the school or the zone."""
    query = f"SELECT {group_col}, year, sum(enrollment_count) AS enrollment_count FROM {source} GROUP BY ALL"
    return SqlModel(name, query, [source])
