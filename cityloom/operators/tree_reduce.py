"""Tree aggregation of numeric DataFrames: summarize each partition, then merge the partial results."""

import math
import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Input limits for a single merge step.
MAX_MERGED_BYTES = 64 * 2**20
MAX_FAN_IN = 256

Summary = TypeVar("Summary")

_SUMMARY_SCHEMA = "part bigint, summary binary"


def tree_reduce(
    numbers: DataFrame,
    summarize: Callable[[np.ndarray], Summary],
    merge: Callable[[Summary, Summary], Summary],
    zero_value: Summary,
    summary_bytes: int,
) -> Summary:
    """Summarize each batch of a DataFrame of doubles, passed as a matrix with NaN for null, and merge the results.

    A summary consists of arrays and plain values, and ``zero_value`` is the summary of empty input. Input partitions
    are not coalesced, and each yields one summary. Regardless of the partition count, the fan-in of every merge,
    including the final one on the driver, is bounded based on ``summary_bytes``, the estimated size of one summary.
    """

    def serialize(partition_id: int, summary: Summary) -> dict:
        return {"part": [partition_id], "summary": [pickle.dumps(summary)]}

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = reduce(
            merge,
            (summarize(as_matrix(batch)) for batch in batches if len(batch)),
            zero_value,
        )
        yield pa.record_batch(serialize(TaskContext.get().partitionId(), summary))

    def merge_summaries(summaries: pa.Table) -> Summary:
        return reduce(
            merge,
            (
                pickle.loads(blob.as_py())
                for blob in summaries.sort_by("part")["summary"]
            ),
            zero_value,
        )

    def merge_group(summaries: pa.Table) -> pa.Table:
        return pa.table(
            serialize(
                summaries["part"][0].as_py() // fan_in, merge_summaries(summaries)
            )
        )

    fan_in = max(2, min(MAX_FAN_IN, MAX_MERGED_BYTES // max(summary_bytes, 1)))
    summaries_df = numbers.mapInArrow(summarize_partition, _SUMMARY_SCHEMA)
    num_partitions = numbers.rdd.getNumPartitions()
    while num_partitions > fan_in:
        num_partitions = math.ceil(num_partitions / fan_in)
        grouped_df = summaries_df.withColumn(
            "group", expr(f"part div {fan_in}")
        ).repartition(num_partitions, "group")
        summaries_df = grouped_df.groupBy("group").applyInArrow(
            merge_group, _SUMMARY_SCHEMA
        )
    return merge_summaries(summaries_df.toArrow())


def as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a batch of doubles to a column-major matrix."""
    return np.stack(
        [values.to_numpy(zero_copy_only=False) for values in batch.columns]
    ).T
