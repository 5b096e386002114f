"""Joins, unions and deduplication that handle null and skewed keys."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    inline,
    lit,
    max_by,
    min_by,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from cityloom.functions.columns import ColumnOrName, all_of, column
from cityloom.runtime import materialize_with_metrics, get_compute_partition_count

# Size limits for a single hash table. The broadcast limit is lower because a stage may use several broadcast tables.
MAX_BROADCAST_BYTES = 32 * 2**20
MAX_HASHED_BYTES = 128 * 2**20

# Target rows per aggregation task when nearly all keys are unique.
ROWS_PER_AGGREGATION = 500_000

_BYTES_PER_ROW, _BYTES_PER_FIELD = 32, 8
_PROBES_PER_TASK = 100


def with_join_hint(table: DataFrame, size: int | None = None) -> DataFrame:
    """Hint the cheapest join strategy for a materialized table's ``size`` in bytes, which is estimated if omitted.

    By default, Spark decides to broadcast based on file size, which compression can make a hundred times smaller
    than the in-memory size. In both shuffle joins, adaptive query execution handles skew on the other side.
    """
    if size is None:
        size = table.agg(estimate_memory_bytes(table.schema)).first()[0]
    if size <= MAX_BROADCAST_BYTES:
        return broadcast(table)
    num_partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return table.hint(
        "shuffle_hash" if size <= MAX_HASHED_BYTES * num_partitions else "merge"
    )


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table and apply ``with_join_hint``, estimating its size during the write."""
    table, metrics = materialize_with_metrics(
        rows, size=estimate_memory_bytes(rows.schema)
    )
    return with_join_hint(table, metrics["size"])


def estimate_memory_bytes(schema: StructType) -> Column:
    """Return an aggregate expression that estimates the size in bytes of a hash table of the rows."""
    field_sizes = (
        _estimate_field_bytes(column(field.name), field.dataType) for field in schema
    )
    return zeroifnull(F.sum(sum(field_sizes, lit(_BYTES_PER_ROW))))


def _estimate_field_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_field_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            _BYTES_PER_FIELD,
        )
    if isinstance(data_type, StringType | BinaryType):
        return zeroifnull(octet_length(value)) + _BYTES_PER_FIELD
    if isinstance(data_type, ArrayType | MapType | VariantType):
        return _estimate_field_bytes(value.cast("string"), StringType())
    return _BYTES_PER_FIELD


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join. Join keys appear once in the result."""
    aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    join_condition = all_of(
        column(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(label: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply ``union_all``, adding a leading ``label`` column that identifies each row's source DataFrame."""
    return union_all(df.select(lit(name).alias(label), "*") for name, df in dfs.items())


def explode_entries(entries: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one row per entry. Each entry maps column names to values."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in entry.items()))
        for entry in entries
    )
    return inline(array(*structs))


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: ColumnOrName, copies: str | None = None
) -> DataFrame:
    """Return the row with the lowest ``order`` per key. ``copies`` names an optional column for the key's row count.

    ``order`` must be non-null and unique within a key. Using an aggregation instead of a window reduces
    a hot key to one row per task before the shuffle.
    """
    return _pick_per_key(rows, keys, order, min_by, copies)


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: ColumnOrName, copies: str | None = None
) -> DataFrame:
    """Apply ``first_per_key`` to a materialized table with mostly unique keys, keeping task size bounded.

    Map-side aggregation of unique keys saves nothing and holds a whole input split in memory, so rows are first
    repartitioned by key, with the partition count based on the row count. Only hot keys that would fill half a task
    are still aggregated before the shuffle. They are detected by sampling, which affects routing but never the result.
    """
    num_tasks = math.ceil(rows.count() / ROWS_PER_AGGREGATION)
    if num_tasks <= 1:
        return first_per_key(rows, keys, order, copies)
    hashed_df = rows.withColumn("_key_hash", F.hash(*map(column, keys)))
    sample_df = hashed_df.select("_key_hash").sample(
        _PROBES_PER_TASK / ROWS_PER_AGGREGATION, seed=0
    )
    hot_keys_df = (
        sample_df.groupBy("_key_hash")
        .count()
        .filter(col("count") >= _PROBES_PER_TASK / 2)
    )
    is_hot_key = col("_key_hash").isin(
        [key_hash for key_hash, _ in hot_keys_df.collect()]
    )
    non_skewed_df = hashed_df.filter(~is_hot_key).repartition(
        max(num_tasks, get_compute_partition_count(rows.sparkSession)), "_key_hash"
    )
    deduped_dfs = (
        first_per_key(df, ["_key_hash", *keys], order, copies)
        for df in (non_skewed_df, hashed_df.filter(is_hot_key))
    )
    return union_all(deduped_dfs).drop("_key_hash")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: ColumnOrName
) -> DataFrame:
    """Return the row with the highest ``order`` per key; see ``first_per_key``."""
    return _pick_per_key(rows, keys, order, max_by, None)


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows per key. Spark applies limits of up to 1,000 in each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number)
        .filter(col("_place") <= top_n)
        .drop("_place")
    )


def _pick_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: ColumnOrName,
    agg_func: Callable[..., Column],
    copies: str | None,
) -> DataFrame:
    agg_exprs = [
        agg_func(column(name), column(order)).alias(name)
        for name in rows.columns
        if name not in keys
    ]
    aggregated_df = rows.groupBy(*map(column, keys)).agg(
        *agg_exprs, count("*").alias(copies or "_copies")
    )
    return aggregated_df.select(
        *map(column, rows.columns), *([copies] if copies else [])
    )
