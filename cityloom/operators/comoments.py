"""Single-pass pairwise co-moments, computed over the rows where both columns are finite.

For each batch, four matrix products of the values and their validity mask give the counts, sums, sums of squares and
cross products of all pairs at once. The query plan does not grow with the number of pairs, and no rows are shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from cityloom.functions.columns import quote_identifier
from cityloom.operators.tree_reduce import tree_reduce

# Guard against catastrophic cancellation: recompute a pair if centring leaves less than this fraction of its
# sum of squares.
_CANCELLATION_THRESHOLD = 1e-4


class Comoments(NamedTuple):
    """Pairwise statistics as square matrices. Entry ``i, j`` describes column ``i`` where column ``j`` is also finite.

    ``squares`` holds the sum of squared deviations from ``means``, and ``products`` the sum of cross products of
    the two columns' deviations.
    """

    counts: np.ndarray
    means: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Comoments":
        """Compute the co-moments of one or more numeric columns."""
        numeric_df = df.selectExpr(
            *(
                f"double({quote_identifier(name)}) AS x{i}"
                for i, name in enumerate(columns)
            )
        )
        zero_value = np.zeros((len(cls._fields), len(columns), len(columns)))
        return cls(
            *tree_reduce(
                numeric_df,
                _compute_batch_comoments,
                _merged,
                zero_value,
                zero_value.nbytes,
            )
        )

    def pearson(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN where a column is constant or its squares overflow."""
        norms = np.sqrt(
            np.where(
                (self.squares > 0) & np.isfinite(self.squares), self.squares, np.nan
            )
        )
        return np.clip(self.products / (norms * norms.T), -1, 1)


def _compute_batch_comoments(values: np.ndarray) -> np.ndarray:
    is_finite = np.isfinite(values)
    # Shift each column by its median to keep the sums small, even with outliers.
    sorted_values = np.sort(np.where(is_finite, values, np.nan), axis=0)
    median_idx = is_finite.sum(axis=0) // 2
    medians = np.nan_to_num(sorted_values[median_idx, np.arange(len(median_idx))])
    with np.errstate(over="ignore", invalid="ignore"):
        mask = is_finite.astype(float)
        offsets = np.where(is_finite, values - medians, 0)
        counts = mask.T @ mask
        sums = offsets.T @ mask
        raw_squares = (offsets * offsets).T @ mask
        mean_offsets = sums / np.maximum(counts, 1)
        squares = raw_squares - sums * mean_offsets
        products = offsets.T @ offsets - sums * mean_offsets.T
        moments = np.stack((counts, medians[:, None] + mean_offsets, squares, products))

        is_unstable = ~(squares >= _CANCELLATION_THRESHOLD * raw_squares)
        is_unstable = np.triu(is_unstable | is_unstable.T)
        for x_col in np.flatnonzero(is_unstable.any(axis=1)):
            y_cols = np.flatnonzero(is_unstable[x_col])
            both_finite = is_finite[:, [x_col]] & is_finite[:, y_cols]
            (x_mean, x), (y_mean, y) = (
                _centre_columns(values[:, cols], both_finite)
                for cols in ([x_col], y_cols)
            )
            moments[1:, x_col, y_cols] = (
                x_mean,
                (x * x).sum(axis=0),
                (x * y).sum(axis=0),
            )
            moments[1:, y_cols, x_col] = (
                y_mean,
                (y * y).sum(axis=0),
                (x * y).sum(axis=0),
            )
    return moments


def _centre_columns(
    values: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return column means and deviations over the rows selected by ``mask``. Both are exact for a constant column."""
    minimums = np.nan_to_num(np.where(mask, values, np.inf).min(axis=0), posinf=0)
    offsets = np.where(mask, values - minimums, 0)
    mean_offsets = offsets.sum(axis=0) / np.maximum(mask.sum(axis=0), 1)
    return minimums + mean_offsets, np.where(mask, offsets - mean_offsets, 0)


def _merged(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two partial aggregates using the pairwise update of Chan, Golub and LeVeque (1979)."""
    first = Comoments(*left)
    second = Comoments(*right)
    counts = first.counts + second.counts
    weight = second.counts / np.maximum(counts, 1)
    with np.errstate(over="ignore", invalid="ignore"):
        deltas = np.where(
            first.counts * second.counts > 0, second.means - first.means, 0
        )
        means = np.where(first.counts > 0, first.means + deltas * weight, second.means)
        squares = (
            first.squares + second.squares + deltas * deltas * first.counts * weight
        )
        products = (
            first.products + second.products + deltas * deltas.T * first.counts * weight
        )
    return np.stack((counts, means, squares, products))
