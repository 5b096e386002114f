"""Test the price models against a NumPy least-squares baseline and check their held-out accuracy."""

import json
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest

from cityloom.models.features import LabelCodes, filter_finite_rows, prepare_examples
from cityloom.models.regression import LinearModel
from cityloom.models.tracking import REPORTS, model_history
from cityloom.plans import price_models, valuation
from cityloom.runtime import create_local_df
from tests.support import (
    assert_same_rows,
    read_complete_resales,
    is_number,
    read_rows,
    get_sample_dir,
    write_tables,
)

TEXT_COLUMNS = (
    "month",
    "town",
    "flat_type",
    "block",
    "street_name",
    "storey_range",
    "flat_model",
    "remaining_lease",
)


def build_design_matrix(data_dir: str) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Return the IDs, features (area, lease year, label-encoded columns) and prices of complete resale records."""

    def to_label(value):
        return "None" if value is None else value

    resales = read_rows(data_dir, "resale_flats")
    complete_resales = read_complete_resales(data_dir)
    codes = {
        name: {
            v: i for i, v in enumerate(sorted({to_label(row[name]) for row in resales}))
        }
        for name in TEXT_COLUMNS
    }
    features = [
        [
            row["floor_area_sqm"],
            row["lease_commence_date"],
            *(codes[name][to_label(row[name])] for name in TEXT_COLUMNS),
        ]
        for row in complete_resales
    ]
    return (
        [row["resale_id"] for row in complete_resales],
        np.array(features),
        np.array([row["resale_price"] for row in complete_resales]),
    )


def predict_least_squares(
    features: np.ndarray, prices: np.ndarray, train: np.ndarray
) -> np.ndarray:
    with_intercept = np.column_stack([features, np.ones(len(features))])
    return with_intercept @ np.linalg.lstsq(with_intercept[train], prices[train])[0]


def columns(predictions_df) -> list[np.ndarray]:
    table = predictions_df.toArrow().sort_by("resale_id")
    return [table[name].to_numpy() for name in ("is_test", "actual", "predicted")]


def test_feature_table_encodes_and_scales_features(spark, data_dir):
    ids, features, prices = build_design_matrix(data_dir)
    scaled = (features[:, :2] - features[:, :2].mean(axis=0)) / features[:, :2].std(
        axis=0
    )
    expected = zip(ids, *features[:, 2:].astype(int).T.tolist(), *scaled.T, prices)
    assert_same_rows(price_models.price_feature_table(spark, data_dir), expected)


def test_unseen_labels_map_to_next_unused_code(spark):
    encoder = LabelCodes.fit(
        create_local_df(spark, [("b",), ("a",), (None,)], "x string"), ["x"]
    )
    encoded_df = encoder.encode(
        create_local_df(spark, [("b",), ("new",), (None,), ("None",)], "x string")
    )
    assert_same_rows(encoded_df, [("b", 2), ("new", 3), (None, 0), ("None", 0)])


def test_linear_regression_matches_least_squares_and_logs_report(
    spark, warehouse, data_dir
):
    _, features, prices = build_design_matrix(data_dir)
    is_test, actual, predicted = columns(
        price_models.price_linear_regression(spark, data_dir, warehouse)
    )
    assert is_test.mean() == pytest.approx(0.2, abs=0.025)
    assert np.array_equal(actual, prices)
    np.testing.assert_allclose(
        predicted, predict_least_squares(features, prices, ~is_test), atol=1e-3, rtol=0
    )
    errors = (actual - predicted)[is_test]
    expected_metrics = {
        "r2_score": 1 - (errors**2).mean() / actual[is_test].var(),
        "rmse": (errors**2).mean() ** 0.5,
    }
    logged_metrics = {
        row.metric_name: row.metric_value for row in model_history(warehouse).collect()
    }
    assert logged_metrics == pytest.approx(
        expected_metrics | {"mae": np.abs(errors).mean()}
    )
    report = json.loads(warehouse.read(REPORTS).first().report)
    assert (
        len(report["coefficients"]),
        report["test_size"],
        len(report["samples"]),
    ) == (10, is_test.sum(), 5)


def test_linear_model_handles_constant_and_collinear_features(spark):
    df = create_local_df(
        spark,
        [(x, 2.0 * x, 0.1, "same", 3.0 * x + 1) for x in range(9)],
        "a int, b double, c double, d string, y double",
    )
    examples = prepare_examples(df)
    model = LinearModel.fit(examples)
    assert model.coefficients["c"] == model.coefficients["d_encoded"] == 0
    assert all(
        row.predicted == pytest.approx(row.y)
        for row in model.predict(examples.rows).collect()
    )


def test_cross_validation_uses_consecutive_folds(spark, data_dir):
    _, features, prices = build_design_matrix(data_dir)
    folds = np.array_split(np.arange(len(prices)), 5)
    scores = []
    for fold in folds:
        errors = (
            prices
            - predict_least_squares(
                features, prices, np.delete(np.arange(len(prices)), fold)
            )
        )[fold]
        scores.append(1 - (errors**2).mean() / prices[fold].var())
    expected = [
        (i, len(fold), scores[i], np.mean(scores), np.std(scores))
        for i, fold in enumerate(folds)
    ]
    assert_same_rows(price_models.price_cross_validation(spark, data_dir), expected)


def test_random_forest_beats_linear_baseline_without_target_leakage(
    spark, warehouse, tmp_path
):
    data_dir = get_sample_dir("sf0.001")
    ids, features, prices = build_design_matrix(data_dir)
    is_test, _, predicted = columns(
        price_models.price_random_forest(spark, data_dir, warehouse)
    )
    area_baseline = predict_least_squares(features[:, :1], prices, ~is_test)
    assert ((prices - predicted)[is_test] ** 2).mean() < (
        (prices - area_baseline)[is_test] ** 2
    ).mean()
    assert (
        prices[~is_test].min()
        <= predicted.min()
        <= predicted.max()
        <= prices[~is_test].max()
    )
    assert sum(
        json.loads(model_history(warehouse).first().parameters)["importances"].values()
    ) == pytest.approx(1)

    test_ids = {
        resale_id for resale_id, in_test_set in zip(ids, is_test) if in_test_set
    }
    modified_rows = [
        r | {"resale_price": 1.0} if r["resale_id"] in test_ids else r
        for r in read_rows(data_dir, "resale_flats")
    ]
    rerun_df = price_models.price_random_forest(
        spark, write_tables(tmp_path, resale_flats=modified_rows[::-1])
    )
    np.testing.assert_allclose(columns(rerun_df)[2], predicted)


def test_returns_no_predictions_for_too_few_rows(spark, sample_dir, tmp_path):
    input_dir = write_tables(
        tmp_path, resale_flats=read_complete_resales(sample_dir)[:4]
    )
    assert price_models.price_linear_regression(spark, input_dir).isEmpty()


def test_scoreboard_reports_current_run_and_preserves_history(
    spark, warehouse, hostile_dir
):
    price_models.price_linear_regression(spark, hostile_dir, warehouse)
    scores = {
        row[:2]: row.metric_value
        for row in price_models.price_model_scoreboard(
            spark, hostile_dir, warehouse
        ).collect()
    }
    variances = [
        scores[model, "rmse"] ** 2 / (1 - scores[model, "r2_score"])
        for model in ("linear", "forest")
    ]
    assert variances[0] == pytest.approx(variances[1])
    timestamps = [row.trained_at for row in model_history(warehouse).collect()]
    assert (len(scores), len(timestamps), timestamps) == (
        6,
        9,
        sorted(timestamps, reverse=True),
    )
    with pytest.raises(ValueError, match="Unknown model type"):
        price_models.train_model(warehouse, None, "neural")


def test_batch_predict_beats_linear_baseline_and_imputes_missing_features(
    spark, sample_dir, tmp_path
):
    offers = read_rows(sample_dir, "resale_resent")
    malformed_offer = {
        "resend_id": -1,
        "town": "UNSEEN",
        "storey_range": "high",
        "month": "2021-13",
        "lease_commence_date": 1990,
    }
    parseable_offer = {
        "resend_id": -2,
        "storey_range": "05 TO 08",
        "month": "2021-12",
        "lease_commence_date": 1990,
    }
    input_dir = write_tables(
        tmp_path,
        resale_flats=read_rows(sample_dir, "resale_flats"),
        resale_resent=[*offers, malformed_offer, parseable_offer],
    )
    predictions = {
        row.resend_id: row
        for row in valuation.price_batch_predict(spark, input_dir).collect()
    }
    assert (predictions[-1][1:4], predictions[-2][1:4], len(predictions)) == (
        (93, 7, 20),
        (93, 6.5, 31),
        len(offers) + 2,
    )
    assert predictions[-1].predicted_price > 0
    _, features, prices = build_design_matrix(sample_dir)
    linear_baseline = np.polynomial.Polynomial.fit(features[:, 0], prices, 1)
    labeled_predictions = [
        (predictions[row["resend_id"]], row["resale_price"])
        for row in offers
        if is_number(row["resale_price"])
    ]
    assert sum(
        abs(row.predicted_price - price) for row, price in labeled_predictions
    ) < sum(abs(linear_baseline(row[1]) - price) for row, price in labeled_predictions)


def test_separate_process_predicts_from_saved_model_without_training_data(
    spark, warehouse, tmp_path
):
    sale = {
        "month": "2020-01",
        "storey_range": "01 TO 03",
        "flat_type": "A",
        "lease_commence_date": 2000,
    }
    training_rows = [
        sale
        | {
            "resale_id": i,
            "town": "NS"[i % 2],
            "floor_area_sqm": i,
            "resale_price": i + 500.0 * (i % 2),
        }
        for i in range(60)
    ]
    offers = [
        row | {"resend_id": i}
        for i, row in enumerate([*training_rows[::7], {"town": "unseen"}])
    ]
    input_dir = write_tables(
        tmp_path / "both", resale_flats=training_rows, resale_resent=offers
    )
    expected = valuation.price_batch_predict(spark, input_dir, warehouse).toArrow()
    assert len(expected["predicted_price"].unique()) > 5
    job_args = [
        "run",
        "price_batch_predict",
        "--data",
        write_tables(tmp_path / "offers", resale_resent=offers),
    ]
    command = [
        sys.executable,
        "-m",
        "cityloom",
        *job_args,
        "--warehouse",
        warehouse.root,
        "--save",
        "valued",
    ]
    subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        check=True,
        capture_output=True,
        timeout=300,
    )
    assert_same_rows(warehouse.read("valued"), expected)


def test_scoreboard_is_independent_of_parallelism(spark, tmp_path, monkeypatch):
    sales = [
        {
            "resale_id": i,
            "floor_area_sqm": i % 4,
            "lease_commence_date": 2000,
            "resale_price": i % 4 * 50 + i % 7,
        }
        for i in range(200)
    ]
    monkeypatch.setattr("cityloom.models.regression.MAX_MLLIB_ROWS", 100)
    input_dir = write_tables(tmp_path, resale_flats=sales)
    scoreboards = []
    for parallelism in (2, 3):
        monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", parallelism)
        scoreboards.append(
            price_models.price_model_scoreboard(spark, input_dir).collect()
        )
    assert_same_rows(*scoreboards)


def test_batch_predictions_are_independent_of_parallelism(spark, tmp_path, monkeypatch):
    sale = {
        "month": "2020-01",
        "storey_range": "01 TO 03",
        "town": "N",
        "flat_type": "A",
        "lease_commence_date": 2000,
    }
    training_rows = [
        sale | {"resale_id": i, "floor_area_sqm": i % 4, "resale_price": i}
        for i in range(200)
    ]
    offers = [row | {"resend_id": i} for i, row in enumerate(training_rows[:4])]
    monkeypatch.setattr("cityloom.models.regression.MAX_MLLIB_ROWS", 100)
    input_dir = write_tables(tmp_path, resale_flats=training_rows, resale_resent=offers)
    predictions = []
    for parallelism in (2, 3):
        monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", parallelism)
        predictions.append(valuation.price_batch_predict(spark, input_dir).collect())
    assert_same_rows(*predictions)


def test_scoreboard_predicts_only_test_rows(spark, warehouse, tmp_path, monkeypatch):
    sales = [
        {
            "resale_id": i,
            "floor_area_sqm": i % 9,
            "lease_commence_date": 2000,
            "resale_price": i % 9 * 50 + i % 7,
        }
        for i in range(200)
    ]
    predict_inputs = []
    original_predict = LinearModel.predict
    monkeypatch.setattr(price_models, "MODEL_TYPES", {"linear": LinearModel})
    monkeypatch.setattr(
        LinearModel,
        "predict",
        lambda model, df: predict_inputs.append(df.toArrow())
        or original_predict(model, df),
    )
    scoreboard = price_models.price_model_scoreboard(
        spark, write_tables(tmp_path, resale_flats=sales), warehouse
    ).collect()
    assert (
        predict_inputs[0]["is_test"].to_pylist()
        == [True] * json.loads(warehouse.read(REPORTS).first().report)["test_size"]
    )
    ids, features, prices = build_design_matrix(str(tmp_path))
    is_test = np.isin(ids, predict_inputs[0]["resale_id"])
    errors = (prices - predict_least_squares(features, prices, ~is_test))[is_test]
    assert {row.metric_name: row[2:] for row in scoreboard}["mae"] == pytest.approx(
        (np.abs(errors).mean(), 200)
    )


def test_feature_filters_do_not_reparse_storey_and_month(spark, tmp_path, plan_of):
    sale = {
        "resale_id": 1,
        "month": "2020-01",
        "storey_range": "01 TO 04",
        "lease_commence_date": 2000,
    }
    input_dir = write_tables(
        tmp_path,
        resale_flats=[sale, sale | {"storey_range": "high"}, sale | {"month": None}],
    )
    features_df = valuation._with_features(
        spark.read.parquet(f"{input_dir}/resale_flats.parquet")
    )
    valid_df = filter_finite_rows(features_df, ["storey", "building_age"]).select(
        "storey", "building_age"
    )
    plan = plan_of(valid_df)
    assert (plan.count("regexp_extract("), plan.count("RLIKE(")) == (2, 1)
    assert_same_rows(valid_df, [(2.5, 20)])
