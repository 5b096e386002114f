"""Evaluation metrics for DataFrames with ``actual`` and ``predicted`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from cityloom.functions.numbers import has_variation
from cityloom.operators.relational import explode_entries

CLASS_SCORES = ("precision", "recall", "f1")


def split_sizes() -> dict[str, Column]:
    """Return aggregate expressions that count the train and test rows, based on ``is_test``."""
    return {"train_size": count_if(~col("is_test")), "test_size": count_if("is_test")}


def regression_scores(condition: Column) -> dict[str, Column]:
    """Return R2, RMSE and MAE aggregates over rows matching ``condition``. R2 is null if ``actual`` is constant."""
    actual = when(condition, col("actual"))
    error = actual - col("predicted")
    mse = avg(error * error)
    r2_score = when(has_variation(actual), 1 - try_divide(mse, var_pop(actual)))
    return {"r2_score": r2_score, "rmse": sqrt(mse), "mae": avg(F.abs(error))}


def class_scores(predictions: DataFrame) -> DataFrame:
    """Compute support, true positives (``hits``), precision, recall and F1 per ``label``. Division by zero gives 0."""
    actual = col("actual")
    predicted = col("predicted")
    row_count = col("count")
    label_counts = [
        {
            "label": actual,
            "support": row_count,
            "calls": 0,
            "hits": when(actual == predicted, row_count).otherwise(0),
        },
        {"label": predicted, "support": 0, "calls": row_count, "hits": 0},
    ]
    support = F.sum("support")
    predicted_positives = F.sum("calls")
    true_positives = F.sum("hits")
    confusion = predictions.groupBy(actual, predicted).count()
    return (
        confusion.select(explode_entries(label_counts))
        .groupBy("label")
        .agg(
            support.alias("support"),
            true_positives.alias("hits"),
            _ratio_or_zero(true_positives, predicted_positives).alias("precision"),
            _ratio_or_zero(true_positives, support).alias("recall"),
            _ratio_or_zero(2 * true_positives, support + predicted_positives).alias(
                "f1"
            ),
        )
    )


def overall_scores(class_metrics: DataFrame) -> dict[str, float | None]:
    """Compute accuracy and the macro and support-weighted averages from the output of ``class_scores``."""
    support = F.sum("support")
    scores = class_metrics.agg(
        try_divide(F.sum("hits"), support).alias("accuracy"),
        *(avg(name).alias(f"macro_{name}") for name in CLASS_SCORES),
        *(
            _ratio_or_zero(F.sum(col(name) * col("support")), support).alias(
                f"weighted_{name}"
            )
            for name in CLASS_SCORES
        ),
    )
    return scores.first().asDict()


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
