"""Varint encoding (seven bits per byte) for lists of non-negative integers, to reduce the shuffle size of counts."""

import numpy as np
import pyarrow as pa

from cityloom.llm.arrays import offsets_from_sizes
from cityloom.llm.batches import binary_array, flatten_bytes


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Varint-encode ``values`` into one binary value per segment between consecutive ``bounds``."""
    widths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    byte_offsets = offsets_from_sizes(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return binary_array(data, byte_offsets[bounds])


def unpack(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack`` into flattened values and segment offsets."""
    data, byte_offsets = flatten_bytes(packed)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    pending = np.flatnonzero(data[ends - 1] > 127)
    positions = ends[pending] - 1
    while len(pending):
        values[pending] = (values[pending] << 7) | (data[positions] & 127)
        remaining = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[remaining]
        positions = positions[remaining] - 1
    return values, np.searchsorted(ends, byte_offsets)


def pack_rising(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Delta-encode each segment, then ``pack`` it. Segments must be sorted and non-empty."""
    deltas = np.diff(values, prepend=0)
    deltas[bounds[:-1]] = values[bounds[:-1]]
    return pack(deltas, bounds)


def unpack_rising(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_rising`` into flattened values and segment offsets."""
    deltas, bounds = unpack(packed)
    prefix_sums = offsets_from_sizes(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds)),
        bounds,
    )
