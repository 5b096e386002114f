"""k-means|| initialisation (Bahmani et al., 2012), in four scans regardless of k and the number of restarts.

Each round samples many candidates, weighted by squared distance to the nearest existing candidate. A final scan
assigns rows to their nearest candidate, buckets them into sectors by direction, and computes each sector's mean
and row count. Each restart then clusters this bounded set of weighted means from its own k-means++
initialisation, which yields centres that are already close to convergence.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, log, shiftrightunsigned, xxhash64

from cityloom.operators.sampling import SEED
from cityloom.operators.tree_reduce import tree_reduce

ROUNDS = 3
MIN_CANDIDATES_PER_ROUND = 128
# Number of random hyperplanes through each candidate, used to bucket its rows into sectors.
SECTOR_PLANES = 6

_MAX_DISTANCES_PER_BATCH = 2**16
_MAX_LOCAL_STEPS = 300


def seed_centres(
    points: DataFrame, k_values: Sequence[int], num_restarts: int
) -> dict[int, list[np.ndarray]]:
    """Return the sorted initial centres for each k and restart. Sampling is independent of row order."""
    candidates = np.empty((0, len(points.columns)))
    for round_index in range(ROUNDS):
        sampled = _sample_candidates(
            points,
            candidates,
            max(MIN_CANDIDATES_PER_ROUND, 2 * max(k_values)),
            round_index,
        )
        if not len(sampled):
            break
        candidates = np.vstack((candidates, sampled))
    means, weights = _summarize_sectors(points, candidates)
    seeds = [
        _kmeans_plus_plus(
            means, weights, max(k_values), np.random.default_rng([SEED, i])
        )
        for i in range(num_restarts)
    ]
    return {
        k: [_recluster(means, weights, centres[:k]) for centres in seeds]
        for k in k_values
    }


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances between two sets of points. Identical points give exactly 0."""
    total = np.zeros((len(points), len(other_points)))
    offsets = np.empty((len(points), len(other_points)))
    for coords, other_coords in zip(points.T, np.ascontiguousarray(other_points.T)):
        total += np.square(
            np.subtract(coords[:, None], other_coords, out=offsets), out=offsets
        )
    return total


def nearest_centres(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre, breaking ties by lowest index."""
    return np.concatenate(
        [
            squared_distances(centres, batch).argmin(axis=0)
            for batch in _split_into_batches(points, len(centres))
        ]
    )


def _nearest_candidates(candidates: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Approximate ``nearest_centres`` with a matrix product. Rounding may flip near-ties, which is harmless here."""
    origin = np.median(candidates, axis=0)
    planes = np.vstack(
        ((candidates - origin).T, -np.square(candidates - origin).sum(axis=1) / 2)
    )
    augmented = np.column_stack((points - origin, np.ones(len(points))))
    return np.concatenate(
        [
            (batch @ planes).argmax(axis=1)
            for batch in _split_into_batches(augmented, len(candidates))
        ]
    )


def _split_into_batches(points: np.ndarray, num_centres: int) -> list[np.ndarray]:
    return np.array_split(
        points, math.ceil(len(points) * num_centres / _MAX_DISTANCES_PER_BATCH) or 1
    )


def _sample_candidates(
    points: DataFrame, candidates: np.ndarray, sample_size: int, round_index: int
) -> np.ndarray:
    """Reservoir-sample distinct points, weighted by squared distance to the nearest existing candidate."""

    def select_smallest_keys(*samples: np.ndarray) -> np.ndarray:
        merged = np.vstack(samples)
        return merged[np.unique(merged[:, 0], return_index=True)[1][:sample_size]]

    def sample_batch(batch: np.ndarray) -> np.ndarray:
        coords = batch[:, 1:]
        if not len(candidates):
            return select_smallest_keys(batch)
        weights = np.square(
            coords - candidates[_nearest_candidates(candidates, coords)]
        ).sum(axis=1)
        return select_smallest_keys(
            np.column_stack(
                (batch[weights > 0, 0] / weights[weights > 0], coords[weights > 0])
            )
        )

    # Hash in single precision to mask the rounding noise introduced by scaling.
    point_hash = xxhash64(
        lit(SEED + round_index), *(col(axis).cast("float") for axis in points.columns)
    )
    keyed_df = points.select(
        (-log((shiftrightunsigned(point_hash, 12) + 0.5) / 2**52)).alias("length"), "*"
    )
    empty = np.empty((0, len(keyed_df.columns)))
    return tree_reduce(
        keyed_df,
        sample_batch,
        select_smallest_keys,
        empty,
        sample_size * empty.shape[1] * empty.itemsize,
    )[:, 1:]


def _summarize_sectors(
    points: DataFrame, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign rows to sectors of their nearest candidate and return each non-empty sector's mean and row count."""
    planes = np.random.default_rng(SEED).normal(
        size=(candidates.shape[1], SECTOR_PLANES)
    )
    origins = np.repeat(candidates, 2**SECTOR_PLANES, axis=0)

    def aggregate_batch(batch: np.ndarray) -> np.ndarray:
        nearest = _nearest_candidates(candidates, batch)
        offsets = batch - candidates[nearest]
        sectors = (nearest << SECTOR_PLANES) + (offsets @ planes > 0) @ (
            1 << np.arange(SECTOR_PLANES)
        )
        num_sectors = len(candidates) << SECTOR_PLANES
        return np.column_stack(
            [np.bincount(sectors, values, num_sectors) for values in (None, *offsets.T)]
        )

    zero_value = np.zeros((1, 1 + candidates.shape[1]))
    totals = tree_reduce(
        points, aggregate_batch, np.add, zero_value, len(origins) * zero_value.nbytes
    )
    non_empty = totals[:, 0] > 0
    return (
        np.asfortranarray(
            origins[non_empty] + totals[non_empty, 1:] / totals[non_empty, :1]
        ),
        totals[non_empty, 0],
    )


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++: sample a few points by weighted squared distance and add the one that minimises cost."""
    selected = [rng.choice(len(points), p=weights / weights.sum())]
    costs = weights * squared_distances(points[selected], points)[0]
    while len(selected) < k and costs.any():
        candidates = rng.choice(
            len(points), 2 + int(math.log(k)), p=costs / costs.sum()
        )
        candidate_costs = np.minimum(
            costs, weights * squared_distances(points[candidates], points)
        )
        best = candidate_costs.sum(axis=1).argmin()
        selected = [*selected, candidates[best]]
        costs = candidate_costs[best]
    return points[selected]


def _recluster(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    weighted = weights, *(weights * values for values in points.T)
    for _ in range(_MAX_LOCAL_STEPS):
        assignments = nearest_centres(centres, points)
        sizes, *sums = (
            np.bincount(assignments, values, len(centres)) for values in weighted
        )
        centres, previous = (
            np.divide(sums, sizes, out=centres.T.copy(), where=sizes > 0).T,
            centres,
        )
        if np.array_equal(centres, previous):
            break
    return np.unique(centres, axis=0)
