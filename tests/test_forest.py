"""Compare the histogram random forest with a row-level reference implementation."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor

from cityloom.models import forest
from cityloom.models.features import Examples
from cityloom.models.forest import FOREST_PARAMS, HistogramForest
from cityloom.models.regression import ForestModel

FEATURES = ["smooth", "steps", "noise"]


@pytest.fixture(scope="module")
def examples(spark) -> Examples:
    rng, num_rows = np.random.default_rng(0), 1501
    smooth = rng.random(num_rows)
    steps = rng.integers(5, size=num_rows)
    noise = rng.random(num_rows)
    target = 10 * smooth**2 + steps % 2 - 3 + rng.normal(0, 0.3, num_rows)
    table = pa.table(
        [np.arange(num_rows), smooth, steps, noise, target], ["id", *FEATURES, "target"]
    )
    return Examples(spark.createDataFrame(table), "id", FEATURES, "target")


@pytest.fixture(scope="module")
def model(examples) -> HistogramForest:
    return HistogramForest.fit(examples)


def collect_predictions(
    model: ForestModel | HistogramForest, examples: Examples
) -> np.ndarray:
    return model.predict(examples.rows).toArrow().sort_by("id")["predicted"].to_numpy()


def test_splits_maximize_gain_and_leaves_predict_bootstrap_mean(examples, model):
    pdf = examples.rows.selectExpr(
        "*", f"xxhash64({FOREST_PARAMS['seed']}, id, {', '.join(FEATURES)}) AS key"
    ).toPandas()
    salts = np.random.default_rng(FOREST_PARAMS["seed"]).integers(
        2**64, size=50, dtype=np.uint64
    ) | np.uint64(1)
    candidates = [
        (feature_index, bin_index)
        for feature_index, thresholds in enumerate(model.thresholds)
        for bin_index in range(len(thresholds))
    ]
    is_left = np.array(
        [
            pdf[FEATURES[feature_index]] <= model.thresholds[feature_index][bin_index]
            for feature_index, bin_index in candidates
        ]
    )
    target = pdf.target.to_numpy()
    expected = np.zeros(len(pdf))
    for tree, salt in zip(model.trees, salts, strict=True):
        weights = forest._POISSON_DRAWS[
            pdf.key.to_numpy().view(np.uint64) * salt >> np.uint64(48)
        ]
        assert (weights.mean(), weights.var()) == pytest.approx((1, 1), abs=0.2)
        queue = [(1, np.arange(len(pdf)))]
        for node, indices in queue:
            mean = np.average(target[indices], weights=weights[indices])
            if node >= 2**10:
                expected[indices] += mean / 50
                continue
            left_weight = is_left[:, indices] @ weights[indices]
            total_weight = weights[indices].sum()
            left_residual_sum = is_left[:, indices] @ (
                weights[indices] * (target[indices] - mean)
            )
            sse_reduction = (
                left_residual_sum**2
                * total_weight
                / np.maximum(left_weight * (total_weight - left_weight), 1)
            )
            assert abs(tree.gain[node] ** 2 - sse_reduction.max()) < 1e-7
            if tree.gain[node]:
                split_index = candidates.index(
                    (tree.feature[node], tree.last_left[node])
                )
                assert sse_reduction.max() - sse_reduction[split_index] < 1e-7
                queue += [
                    (2 * node, indices[is_left[split_index, indices]]),
                    (2 * node + 1, indices[~is_left[split_index, indices]]),
                ]
            else:
                queue.append((2 * node, indices))
    np.testing.assert_allclose(
        collect_predictions(model, examples), expected, atol=1e-9
    )
    smooth, steps, noise = model.describe()["importances"].values()
    assert smooth > steps > noise and smooth + steps + noise == pytest.approx(1)


def test_fit_is_independent_of_data_layout_and_trees_per_scan(
    examples, model, settings, monkeypatch
):
    settings({"execution.arrow.maxRecordsPerBatch": 77})
    monkeypatch.setattr(forest, "MAX_HISTOGRAM_BYTES", 10 * 2**20)
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 2)
    refitted = HistogramForest.fit(
        examples._replace(rows=examples.rows.orderBy("noise"))
    )
    np.testing.assert_allclose(
        collect_predictions(refitted, examples),
        collect_predictions(model, examples),
        atol=1e-9,
    )


def test_loading_mllib_forest_preserves_predictions(spark, examples, tmp_path):
    features_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        examples.rows
    )
    fitted = RandomForestRegressor(**FOREST_PARAMS, labelCol="target").fit(
        features_df.limit(100)
    )
    fitted.save(f"{tmp_path}/forest")
    loaded = ForestModel.load(
        f"{tmp_path}/forest", features=FEATURES, lowest=-99.0, highest=99.0
    )
    expected = (
        fitted.transform(features_df)
        .select("id", "prediction")
        .toArrow()
        .sort_by("id")["prediction"]
    )
    np.testing.assert_allclose(
        collect_predictions(loaded, examples), expected, atol=1e-9
    )


def test_large_table_uses_histogram_forest_and_early_stopped_trees_round_trip(
    examples, tmp_path, monkeypatch
):
    monkeypatch.setattr("cityloom.models.regression.MAX_MLLIB_ROWS", 1000)
    fitted = ForestModel.fit(
        examples._replace(features=["noise", "steps"], target="steps")
    )
    loaded = ForestModel.load(f"{tmp_path}/forest", **fitted.save(f"{tmp_path}/forest"))
    assert (
        isinstance(loaded, HistogramForest) and loaded.describe() == fitted.describe()
    )
    np.testing.assert_allclose(
        collect_predictions(loaded, examples),
        examples.rows.toArrow().sort_by("id")["steps"],
    )


def capture_stored_blocks(examples: Examples, monkeypatch) -> pa.Table:
    captured = []
    monkeypatch.setattr(
        forest, "_grow", lambda binned_df, *_: captured.append(binned_df.toArrow())
    )
    HistogramForest.fit(examples._replace(rows=examples.rows.coalesce(1)))
    return captured[0]


def test_packs_all_training_rows_into_few_blocks(examples, settings, monkeypatch):
    settings({"execution.arrow.maxRecordsPerBatch": 100})
    monkeypatch.setattr(forest, "_BLOCK_ROWS", 500)
    blocks = capture_stored_blocks(examples, monkeypatch)
    assert len(blocks) == 4
    targets = np.frombuffer(b"".join(blocks["targets"].to_pylist()))
    assert sorted(targets) == sorted(examples.rows.toArrow()["target"].to_pylist())


@pytest.fixture(scope="module")
def crowded(spark) -> Examples:
    """Return skewed training data: three size values with 300 rows each and two with 5 rows each."""
    sizes = np.arange(5).repeat([300, 5, 300, 5, 300])
    target = 10 * sizes + np.random.default_rng(1).random(len(sizes))
    table = pa.table([np.arange(len(sizes)), sizes, target], ["id", "size", "target"])
    return Examples(spark.createDataFrame(table).coalesce(1), "id", ["size"], "target")


def test_aggregates_each_dense_cell_into_one_entry(crowded, monkeypatch):
    blocks = capture_stored_blocks(crowded, monkeypatch)
    assert len(b"".join(blocks["bins"].to_pylist())) == 3 + 2 * 5
    assert sum(blocks["rows"].to_pylist()) == 910


def test_dense_cells_preserve_per_row_bootstrap_weights_in_every_tree(
    crowded, monkeypatch
):
    monkeypatch.setattr(forest, "_BLOCK_CELLS", 2)
    monkeypatch.setattr(forest, "MAX_HISTOGRAM_BYTES", 4 * 2**20)
    model = HistogramForest.fit(crowded)
    table = crowded.rows.selectExpr(
        "*", f"xxhash64({FOREST_PARAMS['seed']}, id, size) AS key"
    ).toArrow()
    keys, sizes, target = (table[name].to_numpy() for name in ("key", "size", "target"))
    salts = np.random.default_rng(FOREST_PARAMS["seed"]).integers(
        2**64, size=50, dtype=np.uint64
    ) | np.uint64(1)
    bins = np.arange(5, dtype=np.uint8)[None]
    for tree, salt in zip(model.trees, salts, strict=True):
        weights = forest._POISSON_DRAWS[keys.view(np.uint64) * salt >> np.uint64(48)]
        sampled_sizes = np.unique(sizes[weights > 0])
        means = [
            np.average(target[sizes == size], weights=weights[sizes == size])
            for size in sampled_sizes
        ]
        np.testing.assert_allclose(
            tree.value[tree.nodes(bins, forest._above(bins), sampled_sizes, 10)],
            means,
            rtol=1e-9,
        )
    assert (model.lowest, model.highest) == (target.min(), target.max())
