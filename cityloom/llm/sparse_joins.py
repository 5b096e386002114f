"""Join documents to a lookup table that matches few of them, without shuffling the unmatched documents.

If the table is too large to broadcast, a size-bounded Bloom filter is built from its join keys. Only documents that
pass the filter enter the shuffle join. Beyond tens of millions of keys the false positive rate rises, which slows
the join but does not affect the result.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    count,
    explode,
    lit,
    pmod,
    shiftright,
    struct,
    substring,
    xxhash64,
)

from cityloom.operators import relational
from cityloom.runtime import materialize

MAX_FILTER_BYTES = 32 * 2**20
BITS_PER_KEY = 16

# Size of a Spark bitmap. All probes for a key use the same bitmap (a blocked Bloom filter).
_BITMAP_BITS = 2**15
_PROBES = 3


def left_join_sparse(
    rows: DataFrame, key: str, table: DataFrame, output_column: str
) -> DataFrame:
    """Left join ``rows`` to the materialized ``table`` on ``key``, adding each match as the struct ``output_column``.

    The struct is null for unmatched rows. The join is null-safe. ``rows`` must be deterministic, as it may be read
    more than once.
    """
    size_bytes, row_count = table.agg(
        relational.estimate_memory_bytes(table.schema), count("*")
    ).first()
    lookup = relational.with_join_hint(table, size_bytes).select(
        struct("*").alias(output_column)
    )
    join_condition = col(key).eqNullSafe(col(output_column)["key"])
    if size_bytes <= relational.MAX_BROADCAST_BYTES:
        return rows.join(lookup, join_condition, "left")

    bitmap_count = max(
        1, math.ceil(min(row_count * BITS_PER_KEY, MAX_FILTER_BYTES * 8) / _BITMAP_BITS)
    )
    bitmap_index, bits = _bloom_probes(col("key"), bitmap_count)
    grouped_bits = table.select(
        bitmap_index.alias("number"), explode(array(*bits)).alias("bit")
    ).groupBy("number")
    bloom = materialize(
        grouped_bits.agg(bitmap_construct_agg("bit").alias("bitmap"))
    ).select(struct("*").alias(output_column))

    bitmap_index, bits = _bloom_probes(col(key), bitmap_count)
    probed = rows.join(
        broadcast(bloom), bitmap_index == col(output_column)["number"], "left"
    )
    might_match = reduce(
        and_, (_is_bit_set(col(output_column)["bitmap"], bit) for bit in bits)
    )
    unmatched = probed.filter(~might_match).withColumn(output_column, lit(None))
    return (
        probed.filter(might_match)
        .drop(output_column)
        .join(lookup, join_condition, "left")
        .union(unmatched)
    )


def _bloom_probes(key: Column, bitmap_count: int) -> tuple[Column, list[Column]]:
    bitmap_hash, *bit_hashes = (
        xxhash64(key, lit(probe)) for probe in range(1 + _PROBES)
    )
    return pmod(bitmap_hash, bitmap_count), [
        pmod(bit_hash, _BITMAP_BITS) for bit_hash in bit_hashes
    ]


def _is_bit_set(bitmap: Column, bit: Column) -> Column:
    byte = conv(
        F.hex(substring(bitmap, shiftright(bit, 3).cast("int") + 1, 1)), 16, 10
    ).cast("int")
    return bit_get(byte, (bit % 8).cast("int")).eqNullSafe(1)
