"""SQL console for previewing read-only user queries against the input tables or the warehouse."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cityloom.operators.sql import preview, run_read_query
from cityloom.plans.star import VIEWS
from cityloom.sources.tables import read_table, list_table_names
from cityloom.sources.warehouse import Warehouse

Parameters = Sequence | Mapping[str, object] | None

TOP_PRICED_RESALES_SQL = """
    SELECT resale_id, town, flat_type, resale_price
    FROM resale_flats
    WHERE resale_price > ? AND resale_price < double('infinity')
    ORDER BY resale_price DESC, resale_id
"""


def query_inputs(
    spark: SparkSession, data_dir: str, query: str, parameters: Parameters = None
) -> DataFrame:
    """Preview a read-only query against the tables in a data directory."""
    read = partial(read_table, spark, data_dir)
    return preview(
        run_read_query(
            spark, query, list_table_names(spark, data_dir), read, parameters
        )
    )


def query_warehouse(
    warehouse: Warehouse, query: str, parameters: Parameters = None
) -> DataFrame:
    """Preview a read-only query against the warehouse tables and star schema views."""

    def read(name: str) -> DataFrame:
        return (
            VIEWS[name](warehouse)
            if name in VIEWS and not warehouse.exists(name)
            else warehouse.read(name)
        )

    return preview(
        run_read_query(
            warehouse.spark, query, [*warehouse.names(), *VIEWS], read, parameters
        )
    )


def sql_console_query(
    spark: SparkSession, data_dir: str, above: float = 500_000
) -> DataFrame:
    """Run the console's saved query for the highest-priced resales above a price threshold."""
    return query_inputs(spark, data_dir, TOP_PRICED_RESALES_SQL, [above])
