"""Utilities for running vectorised code on Arrow batches with bounded memory."""

import ctypes
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cityloom.llm.arrays import chunk_slices, run_offsets, run_start_mask
from cityloom.runtime import create_isolated_session

# Spark's default batch sizes assume short rows. Full documents need smaller batches, because an executor holds
# several off-heap copies of each: as Arrow vectors, in the buffer to the Python worker, and in the worker itself.
DOCUMENT_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**22),
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}

# Kernels allocate tens of bytes per byte of text. At this slice size their arrays fit in the CPU cache.
SLICE_BYTES = 2**17
_BYTES_PER_ROW = 64


def with_small_batches(docs: DataFrame) -> DataFrame:
    """Return ``docs`` in an isolated session that uses ``DOCUMENT_BATCH_CONF`` for options the caller has not set."""
    session = create_isolated_session(docs.sparkSession, DOCUMENT_BATCH_CONF)
    view = f"documents_{uuid.uuid4().hex}"
    # Without the no-op filter, dropping the view would also uncache the caller's DataFrame.
    docs.where(lit(True)).createGlobalTempView(view)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        session.catalog.dropGlobalTempView(view)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length columns."""
    return pa.record_batch(fields).to_struct_array()


def text_slices(*columns: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Return row slices of about ``size`` bytes of text each. A longer text is never split."""
    row_bytes = sum(
        pc.binary_length(texts).fill_null(0).to_numpy() for texts in columns
    )
    return chunk_slices(row_bytes + _BYTES_PER_ROW, size)


def make_text_udf(
    kernel_factory: Callable[[], Callable],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create a text Arrow UDF. ``kernel_factory`` runs once per task and returns the function applied to each slice."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for texts in batches:
            for row_slice in text_slices(texts, size=slice_bytes):
                yield pa.array(kernel(texts[row_slice]), arrow_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from process_slices(batches)
        _release_unused_memory()

    return arrow_udf(process_batches, spark_type)


def _release_unused_memory() -> None:
    """Return unused memory to the OS, so a reused Python worker does not hold its peak memory in later stages."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str | DataType,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups and their offsets, avoiding one Python call per group.

    The keys must be numeric and non-null. The caller must ensure that every group is small.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            offsets = run_offsets(
                run_start_mask(*(batch[key].to_numpy() for key in keys))
            )
            pending = [batch[offsets[-2] :]]
            if len(offsets) > 2:
                yield from func(batch[: offsets[-2]], offsets[:-1])
        for batch in pending:
            yield from func(batch, np.array([0, len(batch)]))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_batches, schema)
    )
