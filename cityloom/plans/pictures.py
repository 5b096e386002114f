"""Processing jobs for the camera images in ``scene_images``. Invalid images never fail a job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from cityloom.models.tracking import ModelRun
from cityloom.operators import images
from cityloom.operators.maintenance import ValidationResult
from cityloom.runtime import run_concurrently, materialize, spread
from cityloom.sources.tables import read_table
from cityloom.sources.warehouse import InternalTableName, Warehouse

_ID_COLUMN = "image_id"


def _read_and_validate_images(spark: SparkSession, data_dir: str) -> ValidationResult:
    valid, invalid = images.validate_images(read_table(spark, data_dir, "scene_images"))
    return ValidationResult(spread(valid), invalid)


def image_preprocess(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Resize each image to 64x64, convert it to greyscale and return intensity statistics on a 0-1 scale.

    The ``prepared_images`` table also stores the edge map and blurred version of each resized image.
    Invalid images are recorded in ``quarantine_images``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    valid, invalid = _read_and_validate_images(spark, data_dir)
    writes = [
        lambda: warehouse.replace(
            "prepared_images", images.preprocess(valid, [_ID_COLUMN, "width", "height"])
        ),
        lambda: warehouse.replace(InternalTableName("quarantine_images"), invalid),
    ]
    run_concurrently(spark, writes)
    return warehouse.read("prepared_images").drop("edges", "blurred")


def image_edges_and_blur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edge map and Gaussian blur of each image at its original resolution."""
    return images.edges_and_blur(
        _read_and_validate_images(spark, data_dir).accepted, [_ID_COLUMN]
    )


def image_color_histogram(
    spark: SparkSession, data_dir: str, bins: int = 8
) -> DataFrame:
    """Compute per-channel histograms for each image."""
    return images.color_histogram(
        _read_and_validate_images(spark, data_dir).accepted, _ID_COLUMN, bins
    )


def image_color_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row of colour features per image for use in a classifier."""
    return images.color_features(
        _read_and_validate_images(spark, data_dir).accepted, _ID_COLUMN
    )


def image_scene_classify(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Classify each image as park, building, sky or mixed and log the confidence of each prediction."""
    predictions = materialize(
        images.classify_scenes(
            _read_and_validate_images(spark, data_dir).accepted, _ID_COLUMN
        )
    )
    metrics = predictions.select(
        col("confidence").alias("metric_value"),
        to_json(struct(_ID_COLUMN, "prediction")).alias("notes"),
    )
    ModelRun(warehouse or Warehouse.scratch(spark), "scene_rules", "vision").log_each(
        "confidence", metrics, {}
    )
    return predictions


def image_augment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate seven augmented copies of each image using flips, rotation, and brightness and contrast changes."""
    return images.augment(
        _read_and_validate_images(spark, data_dir).accepted, _ID_COLUMN
    )
