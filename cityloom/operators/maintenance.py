"""Table maintenance: insert-if-absent, upsert, conditional update and delete, and row validation."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from cityloom.functions.columns import first_matching_label
from cityloom.operators.relational import (
    estimate_memory_bytes,
    first_per_key,
    join_null_safe,
    last_per_key,
    with_join_hint,
)
from cityloom.runtime import materialize, get_compute_partition_count
from cityloom.sources.formats import BucketSpec
from cityloom.sources.warehouse import Warehouse

MAX_FACTS_PER_KEY = 2_000_000
MAX_HOT_KEYS = 1000


class ValidationResult(NamedTuple):
    """The accepted and rejected rows from ``screen``. Together they contain every input row."""

    accepted: DataFrame
    refused: DataFrame


def screen(rows: DataFrame, rejection_rules: dict[str, Column]) -> ValidationResult:
    """Split rows into accepted and rejected. A rejected row's ``reason`` is the name of the first matching rule."""
    reason = first_matching_label(rejection_rules)
    return ValidationResult(
        rows.filter(reason.isNull()),
        rows.withColumn("reason", reason).dropna(subset="reason"),
    )


def insert_if_absent(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    keys: Sequence[str],
    add_columns: bool = False,
) -> int:
    """Append only the rows whose key is not already in the table, making the load idempotent."""
    with warehouse.lock(table):
        if warehouse.exists(table) and set(keys) <= set(
            (existing := warehouse.read(table)).columns
        ):
            # Ids mostly increase over time, so a range filter lets the scan skip nearly all of a large table.
            leading_key = col(keys[0])
            in_range = leading_key.between(
                *map(lit, rows.agg(F.min(leading_key), F.max(leading_key)).first())
            )
            existing = existing.filter(in_range | leading_key.isNull()).select(*keys)
            rows = join_null_safe(rows, with_join_hint(existing), keys, "left_anti")
        return warehouse.append(table, rows, add_columns=add_columns)


class Dimension(NamedTuple):
    """A dimension table with a surrogate key and a natural key, which is matched with null-safe equality.

    A dimension that ``grows`` with its facts is bucketed by its surrogate key, as are the facts written by
    ``store_facts``, so they can be joined without a shuffle at any size.
    """

    table: str
    id_column: str
    key: tuple[str, ...]
    grows: bool = False

    def extend(
        self,
        warehouse: Warehouse,
        candidates: DataFrame,
        order: str,
        derived_cols: dict[str, Column] | None = None,
    ) -> int:
        """Insert new natural keys, taking each key's attributes from the candidate with the lowest ``order``.

        Existing rows are never modified. New rows get ``derived_cols`` and surrogate keys above the current maximum.
        Each task generates its own ids, so they are not consecutive, but they need no global sort and are final
        before any fact can reference them.
        """
        new_members = first_per_key(candidates, self.key, order)
        with warehouse.lock(self.table):
            max_id = 0
            if warehouse.exists(self.table):
                existing = warehouse.read(self.table)
                max_id = existing.agg(F.max(self.id_column)).first()[0] or 0
                new_members = join_null_safe(
                    new_members, self._side(warehouse, *self.key), self.key, "left_anti"
                )
            new_id = (monotonically_increasing_id() + (max_id + 1)).alias(
                self.id_column
            )
            buckets = self._enough_buckets(warehouse) if self.grows else None
            if buckets:
                # Ids used as a shuffle key must be deterministic across task retries.
                with_ids = new_members.sortWithinPartitions(order, *self.key).select(
                    new_id, "*"
                )
                inserts = with_ids.repartition(buckets.count, self.id_column)
            else:
                inserts = new_members.select(new_id, "*")
            inserts = inserts.drop(order).withColumns(derived_cols or {})
            return warehouse.append(
                self.table,
                inserts,
                buckets=buckets,
                size=estimate_memory_bytes(inserts.schema),
            )

    def crowded_keys(self, facts: DataFrame) -> list[int]:
        """Return hashes of the hot natural keys (too many facts for one task), using an approximate top-k sketch."""
        if facts.count() <= MAX_FACTS_PER_KEY:
            return []
        top_keys = call_function("approx_top_k", xxhash64(*self.key), lit(MAX_HOT_KEYS))
        return [
            key_hash
            for key_hash, count in facts.agg(top_keys).first()[0]
            if count > MAX_FACTS_PER_KEY
        ]

    def store_facts(
        self,
        warehouse: Warehouse,
        table: str,
        facts: DataFrame,
        fact_id_col: str,
        hot_key_hashes: Sequence[int],
    ) -> int:
        """Overwrite a fact table, bucketing it by surrogate key to match this growing dimension.

        To avoid skew, facts with hot keys are distributed by the bigint ``fact_id_col`` instead. The hot surrogate
        keys are recorded in the column metadata so that ``describe`` can join them separately.
        """
        buckets = warehouse.buckets(self.table)
        surrogate_key = col(self.id_column)
        hot_ids = []
        if hot_key_hashes:
            hot_members = warehouse.read(self.table).filter(
                xxhash64(*self.key).isin(hot_key_hashes)
            )
            hot_ids = [row[self.id_column] for row in hot_members.take(MAX_HOT_KEYS)]
        partitioned = facts.repartition(
            buckets.count,
            when(surrogate_key.isin(hot_ids), col(fact_id_col)).otherwise(
                surrogate_key
            ),
        )
        return warehouse.replace(
            table,
            partitioned.withMetadata(self.id_column, {"crowded": hot_ids}),
            buckets=buckets,
        )

    def look_up(
        self, warehouse: Warehouse, facts: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Add the surrogate key to facts by joining on the natural key."""
        return join_null_safe(
            facts, self._side(warehouse, self.id_column, *self.key), self.key, how
        )

    def describe(
        self, warehouse: Warehouse, facts: DataFrame, *attributes: str
    ) -> DataFrame:
        """Enrich facts with the given dimension attributes by joining on the surrogate key."""
        surrogate_key = col(self.id_column)
        dimension = warehouse.read(self.table, in_buckets=True).select(
            surrogate_key.alias("_id"), *attributes
        )
        hinted_dim = with_join_hint(dimension, warehouse.size_in_memory(self.table))

        def join_dim(fact_df: DataFrame, rows: DataFrame) -> DataFrame:
            return fact_df.join(rows, surrogate_key == col("_id")).drop("_id")

        if not (hot_ids := facts.schema[self.id_column].metadata.get("crowded")):
            return join_dim(facts, hinted_dim)
        hot_dim = broadcast(dimension.filter(col("_id").isin(hot_ids)))
        return join_dim(facts.filter(~surrogate_key.isin(hot_ids)), hinted_dim).union(
            join_dim(facts.filter(surrogate_key.isin(hot_ids)), hot_dim)
        )

    def _enough_buckets(self, warehouse: Warehouse) -> BucketSpec:
        """Return the bucket spec, targeting one bucket per task.

        An existing table is rebucketed once the session has at least twice as many tasks as the table has buckets.
        """
        desired = BucketSpec(
            self.id_column, get_compute_partition_count(warehouse.spark)
        )
        current = warehouse.buckets(self.table)
        if current and desired.count < 2 * current.count:
            return current
        if current:
            rows = warehouse.read(self.table).repartition(desired.count, self.id_column)
            warehouse.replace(self.table, rows, buckets=desired)
        return desired

    def _side(self, warehouse: Warehouse, *columns: str) -> DataFrame:
        return with_join_hint(
            warehouse.read(self.table).select(*columns),
            warehouse.size_in_memory(self.table),
        )


def upsert(target: DataFrame, source: DataFrame, key: str, order: str) -> DataFrame:
    """Merge ``source`` into ``target`` on a non-null key, using the source row with the highest ``order`` per key.

    That row overwrites every column, even with nulls. ``action`` indicates whether a row was ``inserted``,
    ``updated`` or ``kept``. The target is not shuffled as long as the source is small enough to broadcast.
    """
    return overwrite_by_key(
        target,
        materialize(last_per_key(source, [key], order).select(*target.columns)),
        key,
    )


def overwrite_by_key(
    target: DataFrame, source: DataFrame, key: str, key_bytes: int | None = None
) -> DataFrame:
    """Upsert a materialized ``source`` with one row per key. Pass ``key_bytes`` to skip measuring its keys' size."""
    source_keys = with_join_hint(source.select(key), key_bytes)
    matched_keys = (
        target.select(key)
        .join(source_keys, key, "left_semi")
        .withColumn("action", lit("updated"))
    )
    upserted = source.join(matched_keys, key, "left").fillna(
        "inserted", subset="action"
    )
    unchanged = target.join(source_keys, key, "left_anti").withColumn(
        "action", lit("kept")
    )
    return unchanged.unionByName(upserted).select(*target.columns, "action")


def update_where(
    rows: DataFrame, condition: Column, assignments: Mapping[str, object]
) -> DataFrame:
    """Set columns where the condition is true. Assignments are evaluated against the original values, as in SQL."""
    return rows.withColumns(
        {
            name: when(
                condition, lit(value).cast(rows.schema[name].dataType)
            ).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def delete_where(rows: DataFrame, condition: Column) -> DataFrame:
    """Delete the rows where the condition is true. Rows where it evaluates to null are kept, as in SQL."""
    return rows.filter(~condition.eqNullSafe(True))
