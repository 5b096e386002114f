import json
from datetime import datetime, timedelta
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest

from cityloom.models import recurrences, table_series
from cityloom.models.tracking import model_history
from cityloom.plans import training
from cityloom.runtime import create_local_df
from cityloom.sources.run_log import read_run_history
from cityloom.sources.warehouse import InternalTableName
from tests.support import assert_same_rows, read_rows
from tests.test_segments import (
    best_inertia,
    exact_silhouettes,
    squared_distances_to_centroids,
    standardized,
)


def reference_forecasts(values: np.ndarray) -> dict[str, tuple[float, float]]:
    levels = [values[0]]
    for value in values[1:]:
        levels.append(levels[-1] + 0.3 * (value - levels[-1]))
    predictions = {
        "sma_forecast": np.convolve(values, np.ones(3) / 3, "valid"),
        "exp_smoothing": np.array(levels),
        "linear_trend": np.polyval(
            np.polyfit(range(len(values)), values, 1), range(len(values) + 1)
        ),
    }
    return {
        name: (np.abs(values[1 - len(pred) :] - pred[:-1]).mean(), pred[-1])
        for name, pred in predictions.items()
    }


def test_named_table_forecasts_match_reference(spark, sample_dir):
    columns = {
        "school_enrollment": ("year", "avg_class_size"),
        "orders": ("o_orderdate", "o_totalprice"),
    }
    expected = []
    for name, (date_col, value_col) in columns.items():
        pdf = pd.DataFrame(read_rows(sample_dir, name))
        values = (
            pdf[np.isfinite(pdf[value_col])]
            .groupby(date_col)[value_col]
            .mean()
            .to_numpy()
        )
        expected += [
            (name, method, date_col, value_col, len(values), *result)
            for method, result in reference_forecasts(values).items()
        ]
    assert_same_rows(
        training.named_table_forecast(spark, sample_dir, tables=list(columns)), expected
    )


def test_multi_block_forecasts_match_reference(spark, monkeypatch):
    monkeypatch.setattr(table_series, "_POINTS_PER_BLOCK", 50)
    monkeypatch.setattr(recurrences, "STEPS_PER_BLOCK", 50)
    values = np.random.default_rng(0).normal(size=1000).cumsum()
    rows = [
        (datetime(2024, 1, 1) + timedelta(seconds=i), value)
        for i, value in enumerate(values.tolist())
    ]
    series = table_series.TableSeries(
        create_local_df(spark, rows, "time timestamp_ntz, level double")
    )
    for method, expected in reference_forecasts(values).items():
        assert series.forecast(method)[1:] == pytest.approx(expected, abs=1e-11)


@pytest.mark.parametrize("alpha", [1e-6, 0.01, 1])
def test_exp_smoothing_with_small_blocks_is_accurate_for_any_alpha(
    spark, monkeypatch, alpha
):
    monkeypatch.setattr(recurrences, "STEPS_PER_BLOCK", 10)
    values = np.random.default_rng(1).normal(size=1000).cumsum().tolist()
    series = table_series.TableSeries(
        create_local_df(spark, enumerate(values, 1), "year int, level double")
    )
    levels = list(
        accumulate(values, lambda level, value: level + alpha * (value - level))
    )
    result_df = series.forecast("exp_smoothing", alpha=alpha).points.select(
        "position", "predicted"
    )
    assert_same_rows(result_df, enumerate([None, *levels]), tolerance=1e-11)


@pytest.mark.parametrize(
    ("date_format", "readable", "unreadable"),
    [
        (
            None,
            {
                "2024-03": (3, 1),
                "2024-03-02": (3, 2),
                "2024-03-10 02:30:00.25": (3, 10, 2, 30, 0, 250_000),
            },
            [
                "2024",
                " 2024-03",
                "2024-02-30",
                "2024-3-2",
                "2024-03-10T02:30",
                "2024-03-10T02:30:00.1234567",
            ],
        ),
        (
            "dd/MM/yyyy HH:mm",
            {"10/03/2024 02:30": (3, 10, 2, 30)},
            ["30/02/2024 00:00", "2024-03-10", "10/03/2024"],
        ),
        ("yyyy-MM-dd'Z'HHX", {"2024-03-10Z08+08": (3, 10)}, ["2024-03-10Z08"]),
        (
            "yyyy-MM",
            {"2024-03": (3, 1)},
            ["2024-03-02", "2024-03 ", "2024-3", "0000-01", "+12024-01"],
        ),
    ],
)
def test_parses_dates_regardless_of_column_name_and_session_timezone(
    spark, date_format, readable, unreadable
):
    df = create_local_df(
        spark,
        [(text, 1) for text in [*readable, *unreadable, None]],
        "month string, size int",
    )
    result_df = table_series.TableSeries(df, date_format=date_format).points.select(
        "period"
    )
    assert_same_rows(
        result_df, [(datetime(2024, *parts),) for parts in readable.values()]
    )


def test_forecast_history_omits_moving_average_for_three_points_and_is_empty_for_two(
    spark, warehouse
):
    rows = [
        ("2024-01-01", 1.0),
        ("2024-01", 3.0),
        ("2024-01-05", 4.0),
        ("2024-02-01", 6.0),
        ("2024-03", np.nan),
    ]
    for name, table_rows in (("three", rows), ("two", rows[:3])):
        warehouse.replace(
            name, create_local_df(spark, table_rows, "period string, value double")
        )
    expected = [
        (1, 2.0, None, 2.0, 2.0),
        (2, 4.0, None, 2.0, 4.0),
        (3, 6.0, None, 2.6, 6.0),
    ]
    history_df = training.forecast_history(warehouse, "three").drop("period")
    assert_same_rows(history_df, [*expected, (4, None, None, 3.62, 8.0)])
    assert training.forecast_history(warehouse, "two").isEmpty()


def test_each_model_type_selects_first_suitable_table(spark, warehouse):
    def train_and_get_sources(*model_types: str, name: str | None = None) -> list:
        results = training.Training(warehouse, name).train(model_types).check().results
        return [
            results[model_type].details.get("source_table")
            for model_type in model_types
        ]

    assert (
        train_and_get_sources("linear_regression", "linear_trend", "sentiment")
        == [None] * 3
    )
    assert (
        read_run_history(warehouse)
        .where("error_message LIKE 'NoSuitableTable%'")
        .count()
        == 3
    )
    df = spark.range(4).selectExpr(
        "id AS row_id", "2020 + id AS year", "double(id * id) AS size"
    )
    tables = {
        **{
            name: df
            for name in ("api_calls", "Model_x", InternalTableName("a_log"), "Zones")
        },
        "a_empty": df.limit(0),
        "b_narrow": df.drop("year"),
        "c_two_years": df.withColumn("year", df.year - df.year % 2),
    }
    for name, table_df in tables.items():
        warehouse.replace(name, table_df)
    assert train_and_get_sources("linear_regression", "linear_trend") == [
        "c_two_years",
        "Zones",
    ]
    assert train_and_get_sources("linear_trend") + train_and_get_sources(
        "linear_trend", name="api_calls"
    ) == ["Zones", "api_calls"]


def test_models_train_on_auto_selected_table(spark, warehouse, sample_dir):
    results = {
        row.model_type: row
        for row in training.auto_table_train(spark, sample_dir, warehouse).collect()
    }
    schools_pdf = pd.DataFrame(read_rows(sample_dir, "school_enrollment")).drop(
        columns="enrollment_id"
    )
    encoded_pdf = (
        schools_pdf.select_dtypes(object)
        .fillna("None")
        .apply(lambda col: np.unique(col, return_inverse=True)[1])
    )
    matrix = (
        encoded_pdf.assign(one=1)
        .join(schools_pdf.select_dtypes("number"))
        .to_numpy(float)
    )
    matrix = matrix[np.isfinite(matrix).all(axis=1)]
    targets = {
        "linear_regression": "avg_class_size",
        "random_forest": "avg_class_size",
        "kmeans": None,
    }
    assert {name: row[1:4] for name, row in results.items()} == {
        name: ("school_enrollment", target, len(matrix))
        for name, target in targets.items()
    }
    residuals = (
        matrix[:, -1]
        - matrix[:, :-1] @ np.linalg.lstsq(matrix[:, :-1], matrix[:, -1])[0]
    )
    assert results["linear_regression"].score == pytest.approx(
        1 - residuals.var() / matrix[:, -1].var(), abs=0.1
    )
    logged_params = [
        json.loads(row.parameters) for row in model_history(warehouse).collect()
    ]
    assert all(
        params["source_table"] == "school_enrollment" and params["features"]
        for params in logged_params
    )


def test_named_table_clusters_match_reference(spark, warehouse, sample_dir):
    result_pdf = (
        training.named_table_clusters(spark, sample_dir, warehouse, ["station_usage"])
        .orderBy("row_id")
        .toPandas()
    )
    features = [
        "latitude",
        "longitude",
        "opening_year",
        "is_interchange",
        "year",
        "month",
    ]
    usage_pdf = (
        pd.DataFrame(read_rows(sample_dir, "station_usage"))
        .sort_values("usage_id")
        .dropna(subset=features)
    )
    points = standardized(usage_pdf[features].to_numpy())
    labels = result_pdf.cluster.to_numpy()
    assert result_pdf.row_id.tolist() == usage_pdf.usage_id.tolist() and set(
        result_pdf.feature_names
    ) == {"|".join(features)}
    squared_distances = squared_distances_to_centroids(points, labels)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.998
    assert squared_distances.min(axis=1).sum() <= 1.05 * best_inertia(points, 4)
    expected_silhouette = exact_silhouettes(points, labels).mean()
    assert model_history(warehouse).first().metric_value == pytest.approx(
        expected_silhouette, abs=0.02
    )


def test_all_eight_models_are_trained_and_logged(spark, warehouse, hostile_dir):
    scores = {
        row.model_type: row
        for row in training.model_train_all(spark, hostile_dir, warehouse).collect()
    }
    assert (
        scores.keys()
        == set(training.MODEL_TYPES)
        == {row.model_name for row in model_history(warehouse).collect()}
    )
    energy_pdf = pd.DataFrame(read_rows(hostile_dir, "energy_usage")).replace(
        [np.inf, -np.inf], np.nan
    )
    n_complete = len(energy_pdf.drop(columns=["sector", "energy_type"]).dropna())
    assert [
        scores[name].dataset_size
        for name in ("linear_regression", "random_forest", "kmeans")
    ] == [n_complete] * 3
    valid_dates_pdf = energy_pdf[
        energy_pdf.year.between(1, 9999) & energy_pdf.month.between(1, 12)
    ]
    values = (
        valid_dates_pdf.groupby(["year", "month"])
        .carbon_emission_tonnes.mean()
        .dropna()
        .to_numpy()
    )
    for method, (mae, _) in reference_forecasts(values).items():
        assert scores[method][1:] == pytest.approx((mae, len(values)))


def test_insufficient_data_fails_only_affected_models(spark, warehouse):
    warehouse.replace(
        "few",
        create_local_df(
            spark, [(2020, 1.0), (2021, 2.0), (2022, 3.0)], "year int, size double"
        ),
    )
    trainer = (
        training.Training(warehouse, "few")
        .train(["kmeans", "linear_regression", *table_series.METHODS])
        .check()
    )
    failed_steps = {
        step
        for step, outcome in trainer.run.outcomes.items()
        if outcome.status == "error"
    }
    assert failed_steps == {
        name for name, result in trainer.results.items() if result.score is None
    }
    assert failed_steps == {"kmeans", "linear_regression", "sma_forecast"}
    with pytest.raises(ValueError, match="Unknown model"):
        trainer.train(["oracle"])
