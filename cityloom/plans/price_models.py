"""Train and evaluate resale price models."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, lit

from cityloom.functions.columns import column
from cityloom.models.evaluation import regression_scores, split_sizes
from cityloom.models.features import Examples, filter_finite_rows, prepare_examples
from cityloom.models.moments import compute_moments
from cityloom.models.regression import MODEL_TYPES, cross_validate_linear
from cityloom.models.tracking import ModelRun, model_history
from cityloom.operators.sampling import in_holdout
from cityloom.runtime import run_concurrently, materialize, materialize_with_metrics
from cityloom.sources.tables import read_table
from cityloom.sources.warehouse import Warehouse

TEST_FRACTION = 0.2
MIN_EXAMPLES = 5
SAMPLE_PREDICTIONS = 5

_ID, _PRICE = "resale_id", "resale_price"


class TrainTestSplit(NamedTuple):
    """Materialised examples with an ``is_test`` flag, plus the train and test row counts."""

    examples: Examples
    sizes: dict[str, int]


def _read_examples(spark: SparkSession, data_dir: str) -> Examples:
    return prepare_examples(read_table(spark, data_dir, "resale_flats"), _ID, _PRICE)


def split_train_test(examples: Examples) -> TrainTestSplit:
    """Flag the test rows, materialise the examples for reuse, and compute column means and split sizes."""
    df = materialize(
        examples.rows.withColumn("is_test", in_holdout(examples.row_id, TEST_FRACTION))
    )
    means = array(
        *(
            avg(column(name)).cast("double")
            for name in [*examples.features, examples.target]
        )
    )
    # Aggregate in a separate scan to use codegen; metrics observed during a write are interpreted row by row.
    stats = df.agg(
        means.alias("means"),
        *(size.alias(name) for name, size in split_sizes().items()),
    ).first()
    return TrainTestSplit(
        examples._replace(rows=df, means=stats.means),
        {name: stats[name] for name in split_sizes()},
    )


def train_model(
    run: ModelRun, split: TrainTestSplit, model_type: str, held_out_only: bool = False
) -> DataFrame:
    """Fit a ``linear`` or ``forest`` model on the training set, log the run, and return predictions for all rows.

    ``held_out_only`` limits predictions to the test set without changing what is logged. With too few examples,
    the result is empty and the metrics are logged as null.
    """
    if model_type not in MODEL_TYPES:
        raise ValueError(
            f"Unknown model type {model_type!r}; choose from {list(MODEL_TYPES)}"
        )
    (examples, sizes), df = split, split.examples.rows
    if sum(sizes.values()) < MIN_EXAMPLES or not sizes["train_size"]:
        scored = df.limit(0).withColumn("predicted", lit(None).cast("double"))
        parameters = {}
    else:
        model = MODEL_TYPES[model_type].fit(
            examples._replace(rows=df.filter(~col("is_test")))
        )
        scored = model.predict(df.filter("is_test") if held_out_only else df)
        parameters = model.describe()
    actual_vs_predicted = scored.select(
        examples.row_id, "is_test", column(examples.target).alias("actual"), "predicted"
    )
    predictions, metrics = materialize_with_metrics(
        actual_vs_predicted, **regression_scores(col("is_test"))
    )
    test_predictions = predictions.filter("is_test").drop("is_test")
    samples = [
        row.asDict()
        for row in test_predictions.orderBy(examples.row_id).take(SAMPLE_PREDICTIONS)
    ]
    run.log_scores(metrics, parameters, sum(sizes.values()))
    run.log_report(parameters | sizes | metrics | {"samples": samples})
    return predictions


def price_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encoded categorical features, standardised area and lease year, and price for complete resale rows."""
    numeric_columns = ["floor_area_sqm", "lease_commence_date"]
    complete_resales = filter_finite_rows(
        read_table(spark, data_dir, "resale_flats"), [*numeric_columns, _PRICE]
    )
    area_scaled, lease_scaled = compute_moments(
        complete_resales, numeric_columns
    ).standardized()
    examples = _read_examples(spark, data_dir)
    encoded_columns = [
        name for name in examples.features if name not in numeric_columns
    ]
    return examples.rows.select(
        _ID,
        *encoded_columns,
        area_scaled.alias("area_scaled"),
        lease_scaled.alias("lease_scaled"),
        _PRICE,
    )


def price_linear_regression(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit a linear regression on 80% of complete resale rows and return actual and predicted prices for all of them."""
    run = ModelRun(warehouse or Warehouse.scratch(spark), "linear", "supervised")
    return train_model(run, split_train_test(_read_examples(spark, data_dir)), "linear")


def price_random_forest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit a random forest on 80% of complete resale rows and return actual and predicted prices for all of them."""
    run = ModelRun(warehouse or Warehouse.scratch(spark), "forest", "supervised")
    return train_model(run, split_train_test(_read_examples(spark, data_dir)), "forest")


def price_model_scoreboard(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train both price models on the same split and return their logged test metrics."""
    warehouse = warehouse or Warehouse.scratch(spark)
    split = split_train_test(_read_examples(spark, data_dir))
    runs = {
        model_type: ModelRun(warehouse, model_type, "supervised")
        for model_type in MODEL_TYPES
    }
    run_concurrently(
        spark,
        [
            partial(train_model, run, split, model_type, held_out_only=True)
            for model_type, run in runs.items()
        ],
    )
    metrics = model_history(warehouse).filter(
        col("run_id").isin([run.run_id for run in runs.values()])
    )
    return metrics.select("model_name", "metric_name", "metric_value", "dataset_size")


def price_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Cross-validate the linear price model and return per-fold R-squared scores with their mean and spread."""
    examples = _read_examples(spark, data_dir)
    return cross_validate_linear(
        examples._replace(rows=materialize(examples.rows)), folds
    )
