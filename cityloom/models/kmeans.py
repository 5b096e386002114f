"""K-means over all rows, where every run for every k shares one scan per iteration until it converges.

Initial centres come from ``seeding``. An iteration only needs the rows that change cluster, and a row whose second
nearest centre is much further than its nearest cannot do so until the centres have moved far. Rows near a cluster
boundary are therefore materialized, and iterations scan only those while the triangle inequality guarantees that all
other assignments are unchanged.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, array_position

from cityloom.models.seeding import nearest_centres, seed_centres, squared_distances
from cityloom.operators.tree_reduce import as_matrix, tree_reduce
from cityloom.runtime import materialize, scratch_scope, spread

N_INIT = 10

_MAX_ITERATIONS = 1000
# Most runs converge within a few iterations, before materializing the boundary rows would pay off.
_FULL_PASS_ITERATIONS = 3
# The boundary rows stay valid for this many iterations if the centres keep moving at their latest rate.
_LOOKAHEAD_ITERATIONS = 8


@dataclass(frozen=True)
class Clustering:
    """Cluster centres in the feature space of the ``point`` columns. Clusters are numbered from 0.

    ``inertias`` holds each run's final sum of squared distances; the centres come from the run with the lowest.
    """

    point: Sequence[Column]
    centres: np.ndarray
    inertias: Sequence[float] = ()

    def cluster(self) -> Column:
        """Return the index of each row's nearest centre."""
        distances = self._squared_distances()
        return array_position(distances, array_min(distances)).cast("int") - 1

    def cost(self) -> Column:
        """Return each row's squared distance to its nearest centre."""
        return array_min(self._squared_distances())

    def _squared_distances(self) -> Column:
        offsets = (
            [col - coord for col, coord in zip(self.point, centre)]
            for centre in self.centres.tolist()
        )
        return array(*(sum(delta * delta for delta in offset) for offset in offsets))


def fit_kmeans(
    rows: DataFrame,
    feature_cols: Sequence[Column],
    k_values: Sequence[int],
    n_init: int = N_INIT,
    tolerance: float = 0.0,
) -> dict[int, Clustering]:
    """Return the best of ``n_init`` runs for each k. Requires at least one row; no run is abandoned early.

    ``tolerance`` is the maximum fraction of rows that may be nearer to another cluster's mean than to their own
    (0 by default). With fewer than k distinct points, fewer clusters are returned.
    """
    with scratch_scope():
        points = materialize(
            spread(
                rows.select(*(col.alias(f"x{i}") for i, col in enumerate(feature_cols)))
            )
        )
        seeds_by_k = seed_centres(points, k_values, n_init)
        # Deduplicate runs by initial centres, as identical seeds give identical results.
        runs = {
            centres.tobytes(): _LloydRun(centres)
            for seeds in seeds_by_k.values()
            for centres in seeds
        }
        _run_until_converged(points, list(runs.values()), tolerance)

    def select_best(candidate_runs: list[_LloydRun]) -> Clustering:
        best_run = min(candidate_runs, key=lambda run: float(f"{run.inertia:.9g}"))
        return Clustering(
            feature_cols, best_run.centres, [run.inertia for run in candidate_runs]
        )

    return {
        k: select_best([runs[centres.tobytes()] for centres in seeds])
        for k, seeds in seeds_by_k.items()
    }


class _LloydRun:
    """One run of Lloyd's algorithm. ``centres`` are the means of the clusters defined by the ``previous`` centres."""

    def __init__(self, centres: np.ndarray):
        self.centres, self.previous = centres, None
        self.sizes = np.zeros(len(centres))
        self.inertia = 0.0
        self.settled = False
        self._anchors, self._reach = centres, 0.0

    def changes(self, points: np.ndarray) -> np.ndarray:
        """Return each cluster's count of newly assigned points and its deltas in size, cost and summed offsets."""
        labels = nearest_centres(self.centres, points)
        if self.previous is None:
            added, removed = self._totals(points, labels), 0
        else:
            previous_labels = nearest_centres(self.previous, points)
            is_reassigned = labels != previous_labels
            added, removed = (
                self._totals(points[is_reassigned], clusters[is_reassigned])
                for clusters in (labels, previous_labels)
            )
        return np.column_stack((added[:, 0], added - removed))

    def advance(self, changes: np.ndarray, tolerance: float) -> None:
        """Apply one iteration, given the ``changes`` aggregated over all rows."""
        num_reassigned = changes[:, 0].sum()
        size_deltas = changes[:, 1]
        cost_deltas = changes[:, 2]
        offsets = changes[:, 3:]
        self.settled = num_reassigned <= tolerance * self.sizes.sum()
        if self.settled:
            # The tolerance check applies to the clusters defined by the previous centres; the current ones are their means.
            self.centres = self.previous if num_reassigned else self.centres
            return
        self.sizes = self.sizes + size_deltas
        shifts = np.divide(
            offsets,
            self.sizes[:, None],
            out=np.zeros_like(offsets),
            where=self.sizes[:, None] > 0,
        )
        self.inertia += float(cost_deltas.sum() - (offsets * shifts).sum())
        self.previous, self.centres = self.centres, self.centres + shifts

    def anchor(self) -> None:
        """Set the reference centres and the maximum drift allowed before ``may_move`` must be re-evaluated."""
        self._anchors, self._reach = (
            self.previous,
            _LOOKAHEAD_ITERATIONS * _max_centre_shift(self.previous, self.centres),
        )

    def has_strayed(self) -> bool:
        """Return whether any centre has exceeded the drift limit set by the last ``anchor`` call."""
        return _max_centre_shift(self._anchors, self.centres) > self._reach

    def may_move(self, points: np.ndarray) -> np.ndarray:
        """Return a mask of the points that could change cluster while the centres stay within the drift limit."""
        distances = np.sqrt(squared_distances(self._anchors, points))
        return (distances <= distances.min(axis=0) + 2 * self._reach).sum(axis=0) > 1

    def _totals(self, points: np.ndarray, labels: np.ndarray) -> np.ndarray:
        offsets = points.T - self.centres.T[:, labels]
        terms = (None, (offsets * offsets).sum(axis=0), *offsets)
        return np.column_stack(
            [np.bincount(labels, weights, len(self.centres)) for weights in terms]
        )


def _max_centre_shift(before: np.ndarray, after: np.ndarray) -> float:
    return np.linalg.norm(after - before, axis=1).max()


def _run_until_converged(
    points: DataFrame, runs: list[_LloydRun], tolerance: float
) -> None:
    candidates_df = points
    refresh_at = _FULL_PASS_ITERATIONS
    for iteration in range(_MAX_ITERATIONS):
        if iteration == refresh_at or (
            candidates_df is not points and any(run.has_strayed() for run in runs)
        ):
            candidates_df = _near_borders(points, runs)
            refresh_at = iteration + 2 * _LOOKAHEAD_ITERATIONS
        for run, changes in zip(runs, _aggregate_changes(candidates_df, runs)):
            run.advance(changes, tolerance)
        if not (runs := [run for run in runs if not run.settled]):
            return
    raise ArithmeticError(f"K-means did not settle within {_MAX_ITERATIONS} steps")


def _aggregate_changes(points: DataFrame, runs: list[_LloydRun]) -> list[np.ndarray]:
    def compute_changes(batch_points: np.ndarray) -> np.ndarray:
        return np.vstack([run.changes(batch_points) for run in runs])

    end_offsets = np.cumsum([len(run.centres) for run in runs])
    zero_value = np.zeros((end_offsets[-1], 3 + len(points.columns)))
    return np.split(
        tree_reduce(points, compute_changes, np.add, zero_value, zero_value.nbytes),
        end_offsets[:-1],
    )


def _near_borders(points: DataFrame, runs: list[_LloydRun]) -> DataFrame:
    def filter_boundary_points(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_points = as_matrix(batch)
            yield batch.filter(
                np.any([run.may_move(batch_points) for run in runs], axis=0)
            )

    for run in runs:
        run.anchor()
    return materialize(points.mapInArrow(filter_boundary_points, points.schema))
