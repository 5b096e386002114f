"""Compare pairwise correlations of wide tables with NumPy."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cityloom.operators import tree_reduce
from cityloom.operators.statistics import correlations, pearson_correlations
from cityloom.runtime import materialize
from tests.support import assert_same_rows


def matrix_to_table(values: np.ndarray) -> pa.Table:
    return pa.table(
        {
            f"m.{i:03d}": pa.array(column, from_pandas=True)
            for i, column in enumerate(values.T)
        }
    )


def as_matrix(correlations_df, measure: str) -> np.ndarray:
    return (
        correlations_df.toPandas()
        .pivot(index="column_a", columns="column_b", values=measure)
        .to_numpy()
    )


def reference_pearson(x: np.ndarray, y: np.ndarray) -> float:
    finite_mask = np.isfinite(x) & np.isfinite(y)
    return (
        np.corrcoef(x[finite_mask], y[finite_mask])[0, 1]
        if min(len(set(x[finite_mask])), len(set(y[finite_mask]))) > 1
        else np.nan
    )


@pytest.mark.parametrize("fan_in", [2, 256])
def test_handles_constants_outliers_and_large_offsets_at_any_fan_in(
    spark, settings, monkeypatch, fan_in
):
    monkeypatch.setattr(tree_reduce, "MAX_FAN_IN", fan_in)
    settings({"execution.arrow.maxRecordsPerBatch": 17})
    noise = np.random.default_rng(1).normal(size=(4, 400))
    head_mask = np.arange(400) < 100
    columns = [
        np.where(head_mask, noise[0], np.nan),
        np.where(head_mask, np.inf, noise[1]),
        np.where(head_mask, 0.1, noise[2]),
        np.where(head_mask, noise[0] + noise[1], 1e15),
        1e6 + noise[0] + noise[3],
        np.full(400, 0.7),
        np.full(400, np.nan),
    ]
    df = materialize(
        spark.createDataFrame(matrix_to_table(np.column_stack(columns))).repartition(7)
    )
    expected = [[reference_pearson(x, y) for y in columns] for x in columns]
    np.testing.assert_allclose(
        as_matrix(pearson_correlations(df, df.columns), "pearson"), expected, atol=1e-9
    )


def test_overflow_affects_only_pairs_using_the_large_value(spark):
    df = spark.createDataFrame(
        matrix_to_table(np.array([[1e308, np.nan, 1], [1, 1, 2], [2, 3, 3], [3, 5, 4]]))
    )
    expected = [[np.nan, 1, np.nan], [1, 1, 1], [np.nan, 1, 1]]
    np.testing.assert_allclose(
        as_matrix(pearson_correlations(df, df.columns), "pearson"), expected
    )


def test_handles_single_column_and_empty_input(spark):
    assert_same_rows(correlations(spark.range(3), ["id"]), [("id", "id", 3, 1.0, 1.0)])
    assert_same_rows(
        correlations(spark.range(0), ["id"]), [("id", "id", 0, None, None)]
    )
