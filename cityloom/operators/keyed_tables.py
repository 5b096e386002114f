"""Tables range-partitioned by an integer key, so that a change rewrites only the affected partitions.

Each partition is named after its inclusive lower bound and ends where the next begins. The bounds are derived from the
key distribution, so sparse or skewed ids do not unbalance them. A partition that grows too large is split.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    approx_percentile,
    col,
    collect_set,
    get,
    lit,
    when,
)

from cityloom.functions.columns import column, collection_literal
from cityloom.operators.maintenance import delete_where, overwrite_by_key, update_where
from cityloom.operators.relational import estimate_memory_bytes, last_per_key
from cityloom.runtime import (
    to_isolated_session,
    materialize_with_metrics,
    get_compute_partition_count,
)
from cityloom.sources import filesystem
from cityloom.sources.warehouse import Warehouse

KEY_RANGE = "_key_range"
ROWS_PER_RANGE = 4_000_000

_MIN_KEY = -(2**63)
# Each task writes only a few ranges, so keep one file open per range instead of sorting by range first.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


class Update(NamedTuple):
    """Set columns where the condition is true; see ``update_where``."""

    condition: Column
    assignments: Mapping[str, object]


class Delete(NamedTuple):
    """Delete the rows where the condition is true; see ``delete_where``."""

    condition: Column


class KeyedTable:
    """The warehouse table ``name``, range-partitioned by a non-null ``key``. Every change is atomic."""

    def __init__(self, warehouse: Warehouse, name: str, key: str):
        self.warehouse = warehouse
        self.name = name
        self.key = key

    def create(self, rows: DataFrame) -> int:
        """Create or replace the table from ``rows``, in roughly equal-sized ranges, at least one per task."""
        num_ranges = max(
            get_compute_partition_count(rows.sparkSession),
            math.ceil(rows.count() / ROWS_PER_RANGE),
        )
        partitioned = self._task_per_range(
            rows, {_MIN_KEY, *self._cuts(rows, num_ranges)}
        )
        return self.warehouse.replace(
            self.name,
            to_isolated_session(partitioned, _CONCURRENT_WRITER_CONF),
            partition_by=KEY_RANGE,
        )

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self.warehouse.read(self.name).drop(KEY_RANGE)

    def upsert(self, source: DataFrame, order: str) -> DataFrame:
        """Merge ``source`` as ``maintenance.upsert`` does, reading and writing only the affected key ranges.

        Returns the full updated table with each row's ``action``. The result is lazy, so it costs nothing if unused.
        """
        with self.warehouse.lock(self.name):
            target = self.warehouse.read(self.name)
            updates = self._ranged(
                last_per_key(source, [self.key], order), self._bounds()
            ).select(*target.columns)
            key_bytes = estimate_memory_bytes(updates.select(self.key).schema)
            updates, metrics = materialize_with_metrics(
                updates, hit=collect_set(KEY_RANGE), key_bytes=key_bytes
            )
            is_affected = col(KEY_RANGE).isin(metrics["hit"])
            merged = overwrite_by_key(
                target.filter(is_affected), updates, self.key, metrics["key_bytes"]
            )
            if (
                self._rewrite(merged.drop("action"), metrics["hit"])
                > 2 * ROWS_PER_RANGE
            ):
                self._split_large(metrics["hit"])
            return merged.unionByName(
                target.filter(~is_affected).withColumn("action", lit("kept"))
            ).drop(KEY_RANGE)

    def change(self, *changes: Update | Delete) -> int:
        """Apply updates and deletes in order as one atomic operation, and return the number of ranges rewritten.

        The scan for affected ranges reads only the condition columns and uses file statistics for data skipping.
        """
        updated_cols = {
            name.lower()
            for change in changes
            if isinstance(change, Update)
            for name in change.assignments
        }
        if self.key.lower() in updated_cols:
            raise ValueError(
                f"The key {self.key} cannot be updated; delete the rows and upsert them anew"
            )
        with self.warehouse.lock(self.name):
            rows = self.warehouse.read(self.name)
            matching = rows.filter(
                reduce(lambda acc, change: acc | change.condition, changes, lit(False))
            )
            affected_ranges = matching.agg(collect_set(KEY_RANGE)).first()[0]
            for change in changes:
                rows = (
                    update_where(rows, *change)
                    if isinstance(change, Update)
                    else delete_where(rows, *change)
                )
            self._rewrite(rows, affected_ranges)
            return len(affected_ranges)

    def _rewrite(self, rows: DataFrame, ranges: Collection[int]) -> int:
        if not ranges:
            return 0
        return self.warehouse.replace_partitions(
            self.name,
            to_isolated_session(rows, _CONCURRENT_WRITER_CONF),
            sorted(ranges),
        )

    def _split_large(self, ranges: Sequence[int]) -> None:
        existing = self.warehouse.read(self.name)
        row_counts = (
            existing.filter(col(KEY_RANGE).isin(ranges)).groupBy(KEY_RANGE).count()
        )
        if oversized := dict(
            row_counts.filter(col("count") > 2 * ROWS_PER_RANGE).collect()
        ):
            rows = existing.filter(col(KEY_RANGE).isin(list(oversized)))
            bounds = {
                *oversized,
                *self._cuts(rows, math.ceil(sum(oversized.values()) / ROWS_PER_RANGE)),
            }
            self._rewrite(self._task_per_range(rows, bounds), bounds)

    def _cuts(self, rows: DataFrame, num_ranges: int) -> list[int]:
        """Return split points for roughly equal-sized ranges. The quantile error is a small fraction of one range."""
        quantiles = collection_literal(
            [i / num_ranges for i in range(1, num_ranges)], "array<double>"
        )
        split_points = approx_percentile(
            column(self.key).cast("bigint"), quantiles, max(1000, 10 * num_ranges)
        )
        return (rows.agg(split_points).first()[0] or []) if num_ranges > 1 else []

    def _bounds(self) -> set[int]:
        """Parse the range bounds from the partition names. A partition with no rows left is a valid empty range."""
        patterns = (
            f"{folder}/{KEY_RANGE}=*" for folder in self.warehouse.folders(self.name)
        )
        paths = (
            path
            for pattern in patterns
            for path in filesystem.glob(self.warehouse.spark, pattern)
        )
        return {_MIN_KEY, *(int(path.rpartition("=")[2]) for path in paths)}

    def _ranged(self, rows: DataFrame, bounds: Collection[int]) -> DataFrame:
        """Add the key range partition column."""
        return rows.withColumn(
            KEY_RANGE,
            get(
                collection_literal(sorted(bounds), "array<bigint>"),
                self._range_no(bounds),
            ),
        )

    def _task_per_range(self, rows: DataFrame, bounds: Collection[int]) -> DataFrame:
        """Repartition to one task per range and apply ``_ranged``. Hash partitioning would put several in one task."""
        return self._ranged(
            rows.repartitionById(len(bounds), self._range_no(bounds)), bounds
        )

    def _range_no(self, bounds: Collection[int]) -> Column:
        """Find the index of a row's range by binary search over the bounds."""
        sorted_bounds = collection_literal(sorted(bounds), "array<bigint>")
        strides = collection_literal(
            [2**bit for bit in reversed(range(len(bounds).bit_length()))], "array<int>"
        )

        def advance(low: Column, stride: Column) -> Column:
            return when(
                get(sorted_bounds, low + stride) <= column(self.key), low + stride
            ).otherwise(low)

        return aggregate(strides, lit(0), advance)
