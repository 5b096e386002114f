"""Assets: tables defined as DataFrame transformations of other tables and refreshed by name."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cityloom.plans import marts
from cityloom.runtime import run_concurrently
from cityloom.sources.run_log import JobRun
from cityloom.sources.tables import read_table
from cityloom.sources.warehouse import Warehouse


class _Asset(NamedTuple):
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    needs: tuple[str, ...]
    layer: int


class Assets:
    """A DAG of assets. Dependencies must be registered first, which prevents cycles."""

    def __init__(self):
        self._assets: dict[str, _Asset] = {}

    def add(
        self,
        name: str,
        build: Callable[..., DataFrame],
        inputs: Sequence[str] = (),
        after: Sequence[str] = (),
    ) -> "Assets":
        """Register an asset computed as ``build(*inputs)``. ``after`` lists dependencies not passed as inputs."""
        if name in self._assets:
            raise ValueError(f"Asset {name!r} is already defined")
        dependencies = (*inputs, *after)
        layer = max(
            (self._get(dependency).layer + 1 for dependency in dependencies), default=0
        )
        self._assets[name] = _Asset(build, tuple(inputs), dependencies, layer)
        return self

    def refresh(self, warehouse: Warehouse, name: str | None = None) -> JobRun:
        """Rebuild one asset and its upstream dependencies, or all assets. A failure blocks only downstream assets."""
        selected = set(self._assets) if name is None else self._with_ancestors(name)
        run = JobRun(warehouse, "assets")
        for layer in sorted({self._assets[asset].layer for asset in selected}):
            layer_assets = sorted(
                asset for asset in selected if self._assets[asset].layer == layer
            )
            run_concurrently(
                warehouse.spark,
                [partial(self._rebuild, run, asset) for asset in layer_assets],
            )
        return run

    def _with_ancestors(self, name: str) -> set[str]:
        return {name}.union(*map(self._with_ancestors, self._get(name).needs))

    def _rebuild(self, run: JobRun, name: str) -> None:
        asset = self._assets[name]
        warehouse = run.warehouse
        run.step(
            name,
            lambda: warehouse.replace(
                name, asset.build(*map(warehouse.read, asset.inputs))
            ),
            asset.needs,
        )

    def _get(self, name: str) -> _Asset:
        if name not in self._assets:
            raise ValueError(
                f"Unknown asset {name!r}; choose from {list(self._assets)}"
            )
        return self._assets[name]


def city_assets(spark: SparkSession, data_dir: str) -> Assets:
    """Define the raw, staging and analytics assets for a data directory. Users may add their own to the result."""
    read = partial(read_table, spark, data_dir)
    return (
        Assets()
        .add("raw_resale", lambda: read("resale_flats"))
        .add("raw_ridership", lambda: read("station_usage"))
        .add("raw_energy", lambda: read("energy_usage"))
        .add("raw_population", lambda: read("area_population"))
        .add("stg_town_type_stats", marts.town_type_stats, ["raw_resale"])
        .add("stg_line_stats", marts.line_stats, ["raw_ridership"])
        .add("stg_energy_trends", marts.energy_trends, ["raw_energy"])
        .add(
            "price_index",
            marts.price_index,
            ["stg_town_type_stats"],
            after=["stg_line_stats"],
        )
    )


def asset_refresh_price_index(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild every asset and return the price index by town."""
    warehouse = warehouse or Warehouse.scratch(spark)
    city_assets(spark, data_dir).refresh(warehouse).check()
    return warehouse.read("price_index")


def asset_refresh_town_type_stats(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild and return the price statistics by town and flat type, refreshing only the raw resales upstream."""
    return _refresh_asset(
        spark, data_dir, warehouse or Warehouse.scratch(spark), "stg_town_type_stats"
    )


def asset_refresh_energy_trends(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild and return the energy totals by year and sector, refreshing only the raw readings upstream."""
    return _refresh_asset(
        spark, data_dir, warehouse or Warehouse.scratch(spark), "stg_energy_trends"
    )


def _refresh_asset(
    spark: SparkSession, data_dir: str, warehouse: Warehouse, name: str
) -> DataFrame:
    city_assets(spark, data_dir).refresh(warehouse, name).check()
    return warehouse.read(name)
