"""Means and co-moments of numeric columns: the sufficient statistics for scaling, least squares and PCA."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lit

from cityloom.functions.columns import column

# Variance this small relative to the sums it was computed from is treated as floating-point error.
_NUMERICAL_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Moments:
    """The row count, sums and cross-product sums of columns centred on ``origin``."""

    names: tuple[str, ...]
    origin: np.ndarray
    count: int
    sums: np.ndarray
    products: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two groups from the same ``moments_by_part`` call."""
        totals = (
            self.count + other.count,
            self.sums + other.sums,
            self.products + other.products,
        )
        return Moments(self.names, self.origin, *totals)

    @property
    def means(self) -> np.ndarray:
        """The mean of each column."""
        return self.origin + self.sums / max(self.count, 1)

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix, exactly 0 for constant columns."""
        scatter = self.products - np.outer(self.sums, self.sums) / max(self.count, 1)
        has_variance = np.diag(scatter) > _NUMERICAL_TOLERANCE * np.diag(self.products)
        return scatter * np.outer(has_variance, has_variance) / max(self.count, 1)

    @property
    def scales(self) -> np.ndarray:
        """The reciprocal of each column's population standard deviation; 0 for a constant column."""
        stddevs = np.sqrt(np.diag(self.covariance))
        return np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)

    @property
    def correlation(self) -> np.ndarray:
        """The covariance matrix of the standardised columns."""
        return self.covariance * np.outer(self.scales, self.scales)

    def standardized(self) -> list[Column]:
        """Return each column scaled to zero mean and unit population variance; a constant column becomes 0."""
        parameters = zip(self.names, self.means.tolist(), self.scales.tolist())
        return [(column(name) - mean) * scale + 0.0 for name, mean, scale in parameters]


def moments_by_part(
    df: DataFrame,
    col_names: Sequence[str],
    group_col: Column,
    num_groups: int,
    origin: Sequence[float] | None = None,
) -> list[Moments]:
    """Compute moments for each ``group_col`` value in ``range(num_groups)``. Column values must be finite.

    Centring on an ``origin`` near the means keeps the sums accurate. If omitted, an extra scan computes the means.
    """
    origin = [
        mean or 0.0
        for mean in origin or df.agg(*(avg(column(name)) for name in col_names)).first()
    ]
    centred_cols = [
        (column(name) - mean).alias(f"x{i}")
        for i, (name, mean) in enumerate(zip(col_names, origin))
    ]
    num_cols = len(col_names)
    upper_indices = np.triu_indices(num_cols)
    sum_exprs = [f"sum(x{i})" for i in range(num_cols)] + [
        f"sum(x{i} * x{j})" for i, j in zip(*upper_indices)
    ]
    totals_df = (
        df.select(group_col.alias("part"), *centred_cols)
        .groupBy("part")
        .agg(
            F.count("*").alias("rows"),
            expr(f"array({', '.join(sum_exprs)})").alias("sums"),
        )
    )
    totals_by_group = {row.part: (row.rows, row.sums) for row in totals_df.collect()}
    moments = []
    for group_id in range(num_groups):
        count, sums = totals_by_group.get(group_id, (0, [0.0] * len(sum_exprs)))
        if not np.isfinite(sums).all():
            raise OverflowError(
                f"Some values of {', '.join(col_names)} are too large to be squared"
            )
        products = np.zeros((num_cols, num_cols))
        products[upper_indices] = products.T[upper_indices] = sums[num_cols:]
        moments.append(
            Moments(
                tuple(col_names),
                np.array(origin),
                count,
                np.array(sums[:num_cols]),
                products,
            )
        )
    return moments


def compute_moments(
    df: DataFrame, col_names: Sequence[str], origin: Sequence[float] | None = None
) -> Moments:
    """Compute moments over all rows."""
    return moments_by_part(df, col_names, lit(0), 1, origin)[0]


def with_standardized(
    df: DataFrame, col_names: Sequence[str]
) -> tuple[DataFrame, list[Column]]:
    """Add a standardised ``NAME_scaled`` copy of each named column, and return the DataFrame and the new columns."""
    scaled_cols = dict(
        zip(
            (f"{name}_scaled" for name in col_names),
            compute_moments(df, col_names).standardized(),
        )
    )
    return df.withColumns(scaled_cols), [column(name) for name in scaled_cols]


def weighted_sum(
    columns: Sequence[Column], weights: Sequence[float], constant: float = 0.0
) -> Column:
    """Return a linear combination of columns plus a constant."""
    return sum(
        (col * float(weight) for col, weight in zip(columns, weights)),
        lit(float(constant)),
    )


def principal_components(
    df: DataFrame, col_names: Sequence[str], num_components: int = 2
) -> DataFrame:
    """Add components ``pc1``, ``pc2``, ... of the standardised columns, and explained variance ratios ``explained_N``.

    Each component's sign is chosen so that its largest-magnitude loading is positive.
    """
    moments = compute_moments(df, col_names)
    eigenvalues, eigenvectors = np.linalg.eigh(moments.correlation)
    variance_ratios = eigenvalues.clip(min=0) / (eigenvalues.sum() or 1)
    scaled_cols = moments.standardized()
    component_cols = {}
    explained_cols = {}
    for i in range(1, num_components + 1):
        loadings = eigenvectors[:, -i]
        component_cols[f"pc{i}"] = weighted_sum(
            scaled_cols, loadings * np.sign(max(loadings, key=abs))
        )
        explained_cols[f"explained_{i}"] = lit(float(variance_ratios[-i]))
    return df.withColumns(component_cols | explained_cols)
