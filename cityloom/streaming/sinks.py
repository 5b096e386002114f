"""Exactly-once streaming sinks for warehouse tables.

Checkpoints are stored in the warehouse and every write carries its micro-batch ID, so a batch that Spark replays
after a restart counts only once. Each call processes the available data and returns; call it again for new data.
"""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cityloom.operators.relational import last_per_key
from cityloom.runtime import scratch_scope
from cityloom.sources.warehouse import Warehouse

MAX_UNMERGED_BATCHES = 8

_STREAM_DEFAULTS = {
    # State grows with the result, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Each partition's state store would otherwise preallocate megabytes of disk before it holds any state.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # These queries process a few large batches and terminate, so keeping state stores loaded would waste memory.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
_QUERY_START_LOCK = threading.Lock()


def process_available_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    write_batch: Callable[[DataFrame, int | None], object],
    output_mode: str = "append",
) -> None:
    """Pass each new micro-batch and its ID to ``write_batch``, which maintains ``table``.

    Scratch data created by a batch is cleaned up when the batch ends.
    """
    write_batch = scratch_scope()(write_batch)
    writer = (
        stream.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    with _QUERY_START_LOCK, _apply_stream_defaults(stream.sparkSession):
        query = writer.start(checkpointLocation=warehouse.checkpoint_folder(table))
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not warehouse.exists(table):
        write_batch(warehouse.spark.createDataFrame([], stream.schema), None)


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys while a query starts, which is when it copies the config."""
    unset_keys = [key for key in _STREAM_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STREAM_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def maintain_aggregate(
    aggregate: DataFrame, warehouse: Warehouse, table: str, keys: Sequence[str]
) -> DataFrame:
    """Incrementally update a streaming aggregate in ``table`` and return its current rows.

    Each batch appends only the groups it changed, and the result keeps the latest row per key. The table is
    compacted once more than ``MAX_UNMERGED_BATCHES`` batches have accumulated.
    """
    needs_dedup_flags = [warehouse.exists(table)]

    def write_changes(changes: DataFrame, batch_id: int | None) -> None:
        needs_dedup_flags.append(warehouse.exists(table))
        # A replayed batch must run again for Spark to rebuild its state. The resulting duplicate rows are harmless.
        warehouse.append(
            table, changes.withColumn("batch_no", lit(batch_id).cast("bigint"))
        )

    process_available_batches(
        aggregate, warehouse, table, write_changes, output_mode="update"
    )
    latest_rows = (
        last_per_key(warehouse.read(table), keys, "batch_no")
        if any(needs_dedup_flags)
        else warehouse.read(table)
    )
    if len(warehouse.folders(table)) > MAX_UNMERGED_BATCHES:
        warehouse.replace(table, latest_rows)
        latest_rows = warehouse.read(table)
    return latest_rows.drop("batch_no")
