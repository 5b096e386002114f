"""Word shingle multisets, exact weighted Jaccard similarity, and BagMinHash signatures (Ertl, 2018)."""

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from cityloom.llm.arrays import (
    offsets_from_sizes,
    segment_indices,
    run_offsets,
    run_start_mask,
)
from cityloom.llm.batches import text_slices
from cityloom.llm.hashing import STRIDE, RollingHasher, splitmix64_mix, encode_words

_TAG_MASK = np.uint64(0xFFFF)


class Bags(NamedTuple):
    """Non-empty multisets in CSR layout: bag ``i`` is the sorted slice ``elements[bounds[i]:bounds[i + 1]]``."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return np.add.reduceat(self.weights, self.bounds[:-1])


def shingle_bags(texts: pa.Array, width: int, hasher: RollingHasher) -> Bags:
    """Hash and count each text's shingles of ``width`` lowercased words. A shorter text yields one shingle."""
    words, sizes = map(
        np.concatenate,
        zip(*(hasher.words(texts[chunk]) for chunk in text_slices(texts))),
    )
    return _bags(words, sizes, width, lambda prefix, word: prefix * STRIDE + word)


def exact_shingle_bags(texts: pa.Array, width: int) -> Bags:
    """Build bags like ``shingle_bags``, with collision-free IDs instead of hashes. IDs are local to this call."""
    return _bags(
        *encode_words(texts),
        width,
        lambda prefix, word: (pd.factorize(prefix)[0].view(np.uint64) << 32) | word
    )


def _bags(
    words: np.ndarray, sizes: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> Bags:
    padded = np.zeros(len(words) + width * len(sizes), np.uint64)
    padded[np.arange(len(words)) + width * np.repeat(np.arange(len(sizes)), sizes)] = (
        words
    )
    window_keys = padded[: len(padded) - width + 1]
    for offset in range(1, width):
        window_keys = combine(window_keys, padded[offset : offset + len(window_keys)])

    counts = np.maximum(sizes - width + 1, 1)
    bag_ids, positions = segment_indices(counts)
    shingles = window_keys[offsets_from_sizes(sizes + width)[bag_ids] + positions]
    bounds = offsets_from_sizes(counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_run_start = run_start_mask(shingles)
    is_run_start[bounds[:-1]] = True
    run_bounds = run_offsets(is_run_start)
    return Bags(
        shingles[run_bounds[:-1]],
        np.diff(run_bounds),
        np.searchsorted(run_bounds, bounds),
    )


class WeightedJaccard:
    """Exact weighted Jaccard similarity between bags: the sum of minimum weights over the sum of maximum weights."""

    def __init__(self, bags: Bags):
        unique_elements, self._slots = np.unique(bags.elements, return_inverse=True)
        self._bags = bags
        self._totals = bags.totals()
        self._sizes = np.diff(bags.bounds)
        self._weight_by_slot = np.zeros(len(unique_elements), np.int64)

    def similarities(self, query_id: int, candidate_ids: np.ndarray) -> np.ndarray:
        """Return the similarity of the query bag to each of one or more candidate bags."""
        _, weights, bounds = self._bags
        query_slice = slice(bounds[query_id], bounds[query_id + 1])
        sizes = self._sizes[candidate_ids]
        offsets = offsets_from_sizes(sizes)
        indices = np.arange(offsets[-1]) + np.repeat(
            bounds[candidate_ids] - offsets[:-1], sizes
        )
        self._weight_by_slot[self._slots[query_slice]] = weights[query_slice]
        intersection = np.add.reduceat(
            np.minimum(self._weight_by_slot[self._slots[indices]], weights[indices]),
            offsets[:-1],
        )
        self._weight_by_slot[self._slots[query_slice]] = 0
        return intersection / (
            self._totals[query_id] + self._totals[candidate_ids] - intersection
        )


def minhash_signatures(bags: Bags, num_hashes: int, seed: int) -> np.ndarray:
    """Compute a BagMinHash signature of ``num_hashes`` 16-bit tags for each bag.

    Two signatures match at each position independently, with probability equal to the weighted Jaccard similarity.

    Weights are discretized into unit levels, each with a unit-rate Poisson process whose points are assigned to
    random registers; a register stores the tag of its earliest point. Levels are grouped into ranges (1, 2, 3-4,
    5-8, ...), each simulated as one merged process, and random bits bisect the range to assign each point a level.
    A point is accepted if the element's weight is at least that level. An element therefore needs only O(log weight)
    processes, each of which stops once its arrival time exceeds the maximum register value of its bag.
    """
    element_ids, depths = segment_indices(np.frexp(bags.weights - 1)[1] + 1)
    level_offsets = (1 << depths) >> 1
    rates = np.maximum(level_offsets, 1).astype(np.uint64)
    residual_weights = (bags.weights[element_ids] - level_offsets).astype(np.uint64)
    bag_ids = segment_indices(np.diff(bags.bounds))[0][element_ids]
    stream_seeds = splitmix64_mix(
        bags.elements[element_ids] + (depths + 64 * seed + 1).astype(np.uint64) * STRIDE
    )
    last_times = np.zeros(len(stream_seeds))

    # Registers store the float bits of a positive arrival time, which preserve its order, with the tag in the low bits.
    registers = np.full((len(bags.bounds) - 1, num_hashes), np.iinfo(np.uint64).max)
    num_draws = 0
    while len(stream_seeds):
        batch_size = 1 + num_draws // 2
        draws = splitmix64_mix(
            stream_seeds
            + np.arange(num_draws + 1, num_draws + batch_size + 1, dtype=np.uint64)[
                :, None
            ]
            * STRIDE
        )
        marks = splitmix64_mix(draws)
        times = (
            last_times
            - np.cumsum(np.log(((draws >> 32).view(np.int64) + 0.5) / 2**32), axis=0)
            / rates
        )
        points = (times.view(np.uint64) & ~_TAG_MASK) | (marks & _TAG_MASK)
        register_indices = bag_ids * num_hashes + (
            ((draws & 0xFFFFFFFF) * num_hashes) >> 32
        ).view(np.int64)
        is_accepted = ((marks >> 16) & (rates - 1)) < residual_weights
        np.minimum.at(
            registers.reshape(-1), register_indices[is_accepted], points[is_accepted]
        )

        active = np.flatnonzero(points[-1] < registers.max(axis=1)[bag_ids])
        stream_seeds, bag_ids, rates, residual_weights, last_times = (
            v[active]
            for v in (stream_seeds, bag_ids, rates, residual_weights, times[-1])
        )
        num_draws += batch_size
    return registers.astype(np.uint16)
