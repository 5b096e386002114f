"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

import numpy as np


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment ID and position within its segment, given the segment sizes."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return segment_ids, np.arange(len(segment_ids)) - np.repeat(
        offsets_from_sizes(sizes)[:-1], sizes
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any column differs from its previous value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def chunk_slices(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into contiguous chunks. A chunk may exceed ``target_size`` by less than the size of its last item."""
    boundaries = run_offsets(
        run_start_mask(offsets_from_sizes(sizes)[:-1] // target_size)
    ).tolist()
    return list(map(slice, boundaries, boundaries[1:]))
