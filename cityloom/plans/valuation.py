"""Resale price prediction with a random forest that is trained once and stored in the warehouse."""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, col, count, lit, regexp_extract, year

from cityloom.functions.columns import all_not_null, column
from cityloom.functions.dates import parse_year_month
from cityloom.functions.numbers import finite_or_null
from cityloom.models.features import Examples, LabelCodes, filter_finite_rows
from cityloom.models.regression import ForestModel
from cityloom.models.tracking import ModelRun
from cityloom.runtime import (
    with_columns_once,
    materialize_with_metrics,
    scratch_scope,
    create_arrow_table,
)
from cityloom.sources.tables import read_table
from cityloom.sources.warehouse import InternalTableName, Warehouse

VALUATION_MODEL = InternalTableName("model_valuation")
# Defaults used to impute missing numeric features at prediction time.
VALUATION_DEFAULTS = {"floor_area_sqm": 93.0, "storey": 7.0, "building_age": 20}

_ID, _PRICE = "resale_id", "resale_price"
_CATEGORICAL_COLUMNS = ["town", "flat_type"]
_STOREY_RANGE_PATTERN = r"\A([0-9]+) TO ([0-9]+)\z"
_MODEL_METADATA_SCHEMA = (
    "training_rows bigint, folder string, codes string, forest string"
)


def store_valuation_model(warehouse: Warehouse, history_df: DataFrame) -> int:
    """Fit a random forest on all complete resale rows, publish it as the current model, and return the row count.

    The forest and the town and flat type encodings are saved to a new directory before ``model_valuation`` is updated
    to point to it, so readers see either the old model or the new one, never a mix.
    """
    train_df = filter_finite_rows(
        _with_features(history_df), [*VALUATION_DEFAULTS, _PRICE]
    ).filter(all_not_null(*_CATEGORICAL_COLUMNS))
    with scratch_scope():
        train_df, metrics = materialize_with_metrics(
            train_df.select(_ID, *VALUATION_DEFAULTS, *_CATEGORICAL_COLUMNS, _PRICE),
            rows=count("*"),
        )
        metadata_row = [metrics["rows"]]
        if metrics["rows"]:
            encoder = LabelCodes.fit(train_df, _CATEGORICAL_COLUMNS)
            features = [
                *VALUATION_DEFAULTS,
                *(f"{name}_encoded" for name in _CATEGORICAL_COLUMNS),
            ]
            forest = ForestModel.fit(
                Examples(encoder.encode(train_df), _ID, features, _PRICE)
            )
            model_dir = f"_models/valuation-{uuid.uuid4().hex}"
            artifact_metadata = encoder.save(
                f"{warehouse.root}/{model_dir}/codes"
            ), forest.save(f"{warehouse.root}/{model_dir}/forest")
            metadata_row += [model_dir, *map(json.dumps, artifact_metadata)]
            ModelRun(warehouse, "valuation", "supervised").log_report(
                forest.describe() | {"train_size": metrics["rows"]}
            )
    warehouse.replace(
        VALUATION_MODEL, create_arrow_table([metadata_row], _MODEL_METADATA_SCHEMA)
    )
    return metrics["rows"]


def predict_resale_prices(warehouse: Warehouse, resales_df: DataFrame) -> DataFrame:
    """Add the features and the stored model's ``predicted_price``, which is null if there were no training rows."""
    metadata = warehouse.read(VALUATION_MODEL).first()
    features_df = _with_features(resales_df).fillna(VALUATION_DEFAULTS)
    if not metadata.training_rows:
        return features_df.withColumn("predicted_price", lit(None).cast("double"))
    encoder = LabelCodes.load(
        warehouse.spark,
        f"{warehouse.root}/{metadata.folder}/codes",
        **json.loads(metadata.codes),
    )
    forest = ForestModel.load(
        f"{warehouse.root}/{metadata.folder}/forest", **json.loads(metadata.forest)
    )
    predictions_df = forest.predict(encoder.encode(features_df))
    return predictions_df.select(
        *map(column, features_df.columns),
        bround("predicted", 2).alias("predicted_price"),
    )


def price_batch_predict(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    refit: bool = False,
) -> DataFrame:
    """Predict the price of each incoming resale from its area, storey, age, town and flat type.

    Historical resales are read only if the warehouse has no model yet or ``refit`` is set.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    if refit or not warehouse.exists(VALUATION_MODEL):
        store_valuation_model(warehouse, read_table(spark, data_dir, "resale_flats"))
    predictions_df = predict_resale_prices(
        warehouse, read_table(spark, data_dir, "resale_resent").drop(_PRICE)
    )
    return predictions_df.select("resend_id", *VALUATION_DEFAULTS, "predicted_price")


def _with_features(resales_df: DataFrame) -> DataFrame:
    min_storey, max_storey = (
        regexp_extract("storey_range", _STOREY_RANGE_PATTERN, group).try_cast("double")
        for group in (1, 2)
    )
    age = year(parse_year_month("month")) - col("lease_commence_date").cast("bigint")
    parsed_df = with_columns_once(
        resales_df, {"storey": (min_storey + max_storey) / 2, "building_age": age}
    )
    return parsed_df.withColumns(
        {name: finite_or_null(name) for name in ("floor_area_sqm", "storey")}
    )
