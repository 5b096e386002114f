"""Route each block's keys to their shards and return the responses, with bounded fan-out.

If every block wrote to every shard, the message count would grow quadratically with the corpus and each message would
shrink to a single key. Each block therefore writes to a bounded number of shards. When more are needed, each of those
shards becomes a set of relays. A relay merges the requests of several blocks and forwards them to the finer-grained
shards of the next level, acting as a block itself.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from cityloom.llm.arrays import run_offsets, run_start_mask
from cityloom.llm.hashing import splitmix64_mix
from cityloom.llm.varints import pack, pack_rising, unpack, unpack_rising
from cityloom.runtime import materialize

MAX_FAN_OUT = 1024


def fan_outs(n_shards: int) -> list[int]:
    """Return the fan-out of each level, using the fewest levels needed to reach ``n_shards`` shards."""
    n_levels = next(count for count in range(1, 64) if MAX_FAN_OUT**count >= n_shards)
    return [min(MAX_FAN_OUT, math.ceil(max(n_shards, 1) ** (1 / n_levels)))] * n_levels


def partition_keys(
    keys: np.ndarray, n_shards: int, level: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Hash-partition sorted keys. Return their shard ids in ascending order and the indices that sort keys by shard."""
    shard_ids = (
        splitmix64_mix(keys.view(np.uint64) + np.uint64(level << 56)) % n_shards
    ).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shard_ids, kind="stable")
    return shard_ids[order], order


def relay_requests(
    requests: DataFrame,
    relay_fan_outs: Sequence[int],
    handler: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Return one response per request, routing through one relay level for each entry of ``relay_fan_outs``.

    A request has a ``block``, a ``shard``, packed ascending ``keys``, and packed counts for those keys. ``handler``
    receives all requests for one last-level shard. It returns their ``block`` and ``shard``, packed values for their
    keys, and optional integer columns, for which only the sum over all responses is preserved.
    """
    if not relay_fan_outs:
        return requests.groupBy("shard").applyInArrow(
            lambda shard: handler(shard), schema
        )
    fan_out = relay_fan_outs[0]
    level = len(relay_fan_outs)
    n_relays = math.prod(relay_fan_outs)

    def deduplicate_keys(batch: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, offsets = unpack_rising(batch["keys"].combine_chunks())
        return *np.unique(keys, return_inverse=True), offsets

    def forward_requests(batch: pa.Table) -> pa.Table:
        keys, inverse, _ = deduplicate_keys(batch)
        shard_ids, order = partition_keys(keys, fan_out, level)
        offsets = run_offsets(run_start_mask(shard_ids))
        columns = {
            "block": np.full(len(offsets) - 1, batch["relay"][0].as_py()),
            "shard": batch["shard"][0].as_py() * fan_out
            + shard_ids[offsets[:-1]].astype(np.int64),
            "keys": pack_rising(keys[order], offsets),
        }
        for name in batch.drop_columns([*columns, "relay"]).column_names:
            columns[name] = pack(
                np.bincount(inverse, _unpack_values(batch[name])).astype(np.int64)[
                    order
                ],
                offsets,
            )
        return pa.table(columns)

    def route_responses(batch: pa.Table, responses: pa.Table) -> pa.Table:
        keys, inverse, offsets = deduplicate_keys(batch)
        indices = np.argsort(partition_keys(keys, fan_out, level)[1])[inverse]
        result = batch.select(["block", "shard"])
        responses = responses.sort_by("shard").drop_columns(result.column_names)
        for name, values in zip(responses.column_names, responses.columns):
            if pa.types.is_integer(values.type):
                result = result.append_column(
                    name, [(np.arange(len(batch)) == 0) * values.to_numpy().sum()]
                )
            else:
                result = result.append_column(
                    name, pack(_unpack_values(values)[indices], offsets)
                )
        return result

    relayed = materialize(
        requests.withColumn(
            "relay", col("shard") * n_relays + pmod(xxhash64("block"), n_relays)
        )
    )
    responses = relay_requests(
        relayed.groupBy("relay").applyInArrow(forward_requests, requests.schema),
        relay_fan_outs[1:],
        handler,
        schema,
    )
    return (
        relayed.groupBy("relay")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(route_responses, schema)
    )


def _unpack_values(packed: pa.ChunkedArray) -> np.ndarray:
    return unpack(packed.combine_chunks())[0]
