"""Least-squares and random-forest regression, with hold-out and cross-validation."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, least, lit

from cityloom.functions.columns import column
from cityloom.models.features import Examples
from cityloom.models.forest import FOREST_PARAMS, HistogramForest
from cityloom.models.moments import (
    Moments,
    moments_by_part,
    compute_moments,
    weighted_sum,
)
from cityloom.operators.ordering import with_row_number
from cityloom.runtime import create_local_df

# MLlib caches a weight and a node ID for every row and tree. Above this row count, use ``HistogramForest`` instead.
MAX_MLLIB_ROWS = 500_000


@dataclass(frozen=True)
class LinearModel:
    """An ordinary least-squares model with an intercept and no regularisation."""

    coefficients: dict[str, float]
    intercept: float

    @classmethod
    def fit(cls, examples: Examples) -> "LinearModel":
        """Fit from the moments of the training data."""
        return cls.from_moments(
            compute_moments(
                examples.rows, [*examples.features, examples.target], examples.means
            )
        )

    @classmethod
    def from_moments(cls, moments: Moments) -> "LinearModel":
        """Regress the last column on the others. Constant or collinear features get the minimum-norm solution."""
        scales = moments.scales[:-1]
        lstsq_result = np.linalg.lstsq(
            moments.correlation[:-1, :-1],
            moments.covariance[:-1, -1] * scales,
            rcond=1e-12,
        )
        coefficients = lstsq_result[0] * scales
        intercept = moments.means[-1] - coefficients @ moments.means[:-1]
        return cls(dict(zip(moments.names, coefficients.tolist())), float(intercept))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``predicted`` column."""
        feature_cols = [column(name) for name in self.coefficients]
        return rows.withColumn(
            "predicted",
            weighted_sum(feature_cols, self.coefficients.values(), self.intercept),
        )

    def r2_score(self, moments: Moments) -> float | None:
        """Return R-squared on the rows summarised by ``moments``, or None if their target is constant."""
        weights = np.array([*self.coefficients.values(), -1.0])
        variance = moments.covariance[-1, -1]
        mse = (
            weights @ moments.covariance @ weights
            + (weights @ moments.means + self.intercept) ** 2
        )
        return float(1 - mse / variance) if variance else None

    def describe(self) -> dict:
        """Return the fitted parameters."""
        return {"coefficients": self.coefficients, "intercept": self.intercept}


@dataclass(frozen=True)
class ForestModel:
    """A random forest trained with ``FOREST_PARAMS``, along with the range of its training targets."""

    forest: RandomForestRegressionModel
    features: Sequence[str]
    lowest: float
    highest: float

    @classmethod
    def fit(cls, examples: Examples) -> "ForestModel | HistogramForest":
        """Fit on all rows, partitioning and sorting by ID first so that bagging is independent of input order."""
        df, row_id, features, target, _ = examples
        row_count, target_min, target_max = df.agg(
            count("*"), F.min(column(target)), F.max(column(target))
        ).first()
        if row_count > MAX_MLLIB_ROWS:
            return HistogramForest.fit(examples)
        num_partitions = df.sparkSession.sparkContext.defaultParallelism
        sorted_df = df.repartition(num_partitions, row_id).sortWithinPartitions(row_id)
        training_df = sorted_df.select(
            _assemble_vector(features).alias("features"), column(target).alias("label")
        )
        # Caching node IDs avoids traversing every tree from its root at each level.
        return cls(
            RandomForestRegressor(**FOREST_PARAMS, cacheNodeIds=True).fit(training_df),
            features,
            target_min,
            target_max,
        )

    def save(self, folder: str) -> dict:
        """Write the trees to a new folder in MLlib's format, and return the remaining arguments for ``load``."""
        self.forest.save(folder)
        return {
            "features": list(self.features),
            "lowest": float(self.lowest),
            "highest": float(self.highest),
        }

    @classmethod
    def load(
        cls,
        folder: str,
        features: Sequence[str],
        lowest: float,
        highest: float,
        thresholds: Sequence | None = None,
    ) -> "ForestModel | HistogramForest":
        """Load an MLlib or histogram forest written by ``save``."""
        if thresholds is not None:
            return HistogramForest.load(folder, thresholds, features, lowest, highest)
        return cls(RandomForestRegressionModel.load(folder), features, lowest, highest)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``predicted`` column, resolving feature columns by name."""
        scored_df = self.forest.transform(
            rows.withColumn("features", _assemble_vector(self.features))
        )
        # Clip because rounding error can push the average outside the target range.
        clipped_prediction = least(
            greatest("prediction", lit(self.lowest)), lit(self.highest)
        )
        return scored_df.withColumn("predicted", clipped_prediction).drop(
            "features", "prediction"
        )

    def describe(self) -> dict:
        """Return the hyperparameters and normalised feature importances."""
        return FOREST_PARAMS | {
            "importances": dict(
                zip(self.features, self.forest.featureImportances.toArray().tolist())
            )
        }


def _assemble_vector(features: Sequence[str]) -> Column:
    return array_to_vector(array(*(column(name).cast("double") for name in features)))


MODEL_TYPES = {"linear": LinearModel, "forest": ForestModel}


def cross_validate_linear(examples: Examples, num_folds: int = 5) -> DataFrame:
    """Cross-validate the linear model on ``num_folds`` contiguous ID ranges, and return R-squared for each fold.

    Each training set's moments are the sum of its folds' moments, so all fits share the same two scans.
    """
    df, row_id, features, target, _ = examples
    row_count = df.count()
    fold_offsets = [
        i * (row_count // num_folds) + min(i, row_count % num_folds)
        for i in range(1, num_folds)
    ]
    ids_df = with_row_number(df.select(row_id), [row_id], "position", start=0)
    start_ids = [
        row[row_id]
        for row in ids_df.filter(col("position").isin(fold_offsets)).collect()
    ]
    fold_col = sum(
        ((col(row_id) >= start_id).cast("int") for start_id in start_ids), lit(0)
    )
    fold_moments = moments_by_part(df, [*features, target], fold_col, num_folds)
    scores = [
        LinearModel.from_moments(
            reduce(operator.add, fold_moments[:i] + fold_moments[i + 1 :])
        ).r2_score(test_moments)
        for i, test_moments in enumerate(fold_moments)
    ]
    valid_scores = [score for score in scores if score is not None]
    summary = (
        (float(np.mean(valid_scores)), float(np.std(valid_scores)))
        if valid_scores
        else (None, None)
    )
    report_rows = [
        (i, fold_moments[i].count, score, *summary) for i, score in enumerate(scores)
    ]
    return create_local_df(
        df.sparkSession,
        report_rows,
        "fold int, test_size bigint, r2 double, mean_r2 double, std_r2 double",
    )
