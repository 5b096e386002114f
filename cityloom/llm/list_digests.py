"""Hash the sorted ids of each key to compare groups of any size without loading a whole group into memory."""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_list, expr, lit, sort_array

IDS_PER_STRETCH = 2**12


def sorted_id_digests(rows: DataFrame, key: str, id_column: str) -> DataFrame:
    """Return the hex ``sha256`` digest of each ``key``'s integer ids, sorted ascending and comma-separated.

    Rows with a null key or id are dropped. Large groups are sorted and serialized into chunks across many tasks.
    SHA-256 cannot be parallelized, so a single task hashes each group, streaming one chunk at a time.
    """
    ids_df = rows.select(col(key).alias("key"), col(id_column).alias("id")).dropna()
    sorted_df = ids_df.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    numbered_df = sorted_df.withColumn(
        "stretch", expr(f"monotonically_increasing_id() div {IDS_PER_STRETCH}")
    )
    joined_ids = array_join(sort_array(collect_list("id")), ",").cast("binary")
    chunks_df = numbered_df.groupBy("key", "stretch").agg(
        F.min("id").alias("first"), joined_ids.alias("text")
    )

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush_digests(keys: list) -> pa.RecordBatch:
            digests = pa.array(
                [hashers.pop(completed_key).hexdigest() for completed_key in keys],
                pa.string(),
            )
            return pa.record_batch(
                {key: pa.array(keys, batch["key"].type), "sha256": digests}
            )

        hashers = {}
        for batch in batches:
            for group_key, chunk in zip(
                batch["key"].to_pylist(), batch["text"].to_pylist()
            ):
                if group_key in hashers:
                    hashers[group_key].update(b"," + chunk)
                else:
                    hashers[group_key] = hashlib.sha256(chunk)
            yield flush_digests(list(hashers)[:-1])
        if hashers:
            yield flush_digests(list(hashers))

    schema = rows.select(key, lit("").alias("sha256")).schema
    return (
        chunks_df.repartition("key")
        .sortWithinPartitions("key", "first")
        .mapInArrow(hash_partition, schema)
    )
