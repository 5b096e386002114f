"""Transformations for DataFrames with one image per row: ``width``, ``height``, ``color_mode`` and ``pixels``.

Pixels use one byte per channel, in row-major order from the top. They stay packed in their row and are never shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    get,
    inline,
    least,
    lit,
    octet_length,
    posexplode,
    size,
    sqrt,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from cityloom.operators import pixels
from cityloom.operators.maintenance import ValidationResult, screen

COLORS = ("red", "green", "blue")
BLUR_SIGMA = 2.0

AUGMENTATIONS = {
    "mirror": pixels.mirror,
    "rotate_left": partial(pixels.rotate, degrees=15),
    "rotate_right": partial(pixels.rotate, degrees=-15),
    "darker": partial(pixels.scale_brightness, factor=0.7),
    "brighter": partial(pixels.scale_brightness, factor=1.3),
    "low_contrast": partial(pixels.scale_contrast, factor=0.8),
    "high_contrast": partial(pixels.scale_contrast, factor=1.2),
}

_IMAGES_PER_BATCH = 64


def validate_images(images: DataFrame) -> ValidationResult:
    """Reject images with an unknown colour mode, invalid dimensions or a mismatched byte length."""
    num_channels = when(col("color_mode") == "RGB", 3).when(col("color_mode") == "L", 1)
    expected_bytes = col("width").cast("double") * col("height") * num_channels
    rejection_rules = {
        "unknown_mode": num_channels.isNull(),
        "bad_size": ~((col("width") > 0) & (col("height") > 0)).eqNullSafe(True),
        "wrong_length": ~octet_length("pixels").eqNullSafe(expected_bytes),
    }
    return screen(images, rejection_rules)


def map_images(
    images: DataFrame,
    keep_cols: Sequence[str],
    func: Callable[[np.ndarray], tuple],
    result_schema: str,
) -> DataFrame:
    """Apply ``func`` to each image and return ``keep_cols`` followed by the ``result_schema`` columns.

    The images must be valid. Results are emitted in small batches because they can be much larger than the input.
    """
    result_type = StructType.fromDDL(result_schema)
    arrow_type = to_arrow_type(result_type)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _IMAGES_PER_BATCH):
                chunk = batch.slice(start, _IMAGES_PER_BATCH)
                inputs = zip(
                    *(chunk[name].to_pylist() for name in ("pixels", "height", "width"))
                )
                results = [
                    func(np.frombuffer(data, np.uint8).reshape(*shape, -1))
                    for data, *shape in inputs
                ]
                yield chunk.select(list(keep_cols)).append_column(
                    "_result", pa.array(results, arrow_type)
                )

    schema = StructType(
        [*images.select(*keep_cols).schema, StructField("_result", result_type)]
    )
    input_df = images.select(*dict.fromkeys([*keep_cols, "width", "height", "pixels"]))
    return input_df.mapInArrow(process_batches, schema).select(*keep_cols, "_result.*")


def preprocess(
    images: DataFrame, keep_cols: Sequence[str], width: int = 64, height: int = 64
) -> DataFrame:
    """Resize each image and compute its greyscale version, greyscale statistics (scaled to 0-1), edge map and blur."""

    def preprocess_image(picture: np.ndarray) -> tuple:
        resized = pixels.resize(picture, width, height)
        gray = pixels.to_uint8(pixels.luma(resized))
        statistics = (
            float(value) / 255
            for value in (gray.min(), gray.max(), gray.mean(), gray.std())
        )
        return resized.tobytes(), gray.tobytes(), *statistics, *_edges_and_blur(resized)

    result_schema = """
        resized binary, gray binary, gray_min double, gray_max double, gray_mean double, gray_std double,
        edges binary, blurred binary
    """
    return map_images(images, keep_cols, preprocess_image, result_schema)


def edges_and_blur(images: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Compute each image's edge map and Gaussian blur, preserving its size and colour mode."""
    return map_images(
        images, keep_cols, _edges_and_blur, "edges binary, blurred binary"
    )


def _edges_and_blur(picture: np.ndarray) -> tuple[bytes, bytes]:
    return (
        pixels.find_edges(picture).tobytes(),
        pixels.blur(picture, BLUR_SIGMA).tobytes(),
    )


def augment(images: DataFrame, key: str) -> DataFrame:
    """Apply all ``AUGMENTATIONS``, returning one row per image and augmentation."""

    def augment_image(picture: np.ndarray) -> tuple:
        return (
            [
                (name, transform(picture).tobytes())
                for name, transform in AUGMENTATIONS.items()
            ],
        )

    result_schema = "variants array<struct<variant: string, pixels: binary>>"
    augmented = map_images(
        images, [key, "width", "height"], augment_image, result_schema
    )
    return augmented.select(key, "width", "height", inline("variants")).select(
        key, "variant", "width", "height", "pixels"
    )


def channel_statistics(images: DataFrame, key: str, bins: int = 8) -> DataFrame:
    """Compute ``channels`` per image: each channel's mean, population stddev, median and equal-width histogram."""
    levels = np.arange(256)

    def describe_channel(channel: np.ndarray) -> tuple:
        counts = np.bincount(channel, minlength=256)
        mean = counts @ levels / channel.size
        std = np.sqrt(counts @ (levels - mean) ** 2 / channel.size)
        median_levels = np.searchsorted(
            counts.cumsum(), [(channel.size + 1) // 2, channel.size // 2 + 1]
        )
        return (
            mean,
            std,
            median_levels.sum() / 2,
            np.bincount(levels * bins // 256, counts).astype(np.int64),
        )

    def describe_image(picture: np.ndarray) -> tuple:
        return (
            [
                describe_channel(channel)
                for channel in picture.reshape(-1, picture.shape[2]).T
            ],
        )

    result_schema = "channels array<struct<mean: double, std: double, median: double, counts: array<bigint>>>"
    return map_images(images, [key], describe_image, result_schema)


def _rgb_channels() -> list[Column]:
    """Return the red, green and blue entries of ``channels``. Greyscale images use their one channel for all three."""
    return [
        coalesce(get("channels", index), get("channels", 0))
        for index in range(len(COLORS))
    ]


def color_histogram(images: DataFrame, key: str, bins: int = 8) -> DataFrame:
    """Return one row per image, channel and bin, with the channel's mean and stddev (null for greyscale)."""
    is_color = col("is_color")
    channels = channel_statistics(images, key, bins).select(
        key,
        (size("channels") > 1).alias("is_color"),
        posexplode("channels").alias("channel_no", "found"),
    )
    name = when(
        is_color, lit([color.title() for color in COLORS])[col("channel_no")]
    ).otherwise("Gray")
    return channels.select(
        "*", posexplode("found.counts").alias("bin_no", "pixel_count")
    ).select(
        key,
        name.alias("channel"),
        "bin_no",
        ceil(col("bin_no") * 256 / bins).cast("int").alias("bin_start"),
        "pixel_count",
        when(is_color, col("found.mean")).alias("channel_mean"),
        when(is_color, col("found.std")).alias("channel_std"),
    )


def color_features(images: DataFrame, key: str) -> DataFrame:
    """Compute each RGB channel's mean, stddev and median, the overall brightness and the green-to-brightness ratio."""
    colors = dict(zip(COLORS, _rgb_channels()))
    brightness = sum(color["mean"] for color in colors.values()) / 3
    return channel_statistics(images, key).select(
        key,
        *(
            color[stat].alias(f"{name}_{stat}")
            for name, color in colors.items()
            for stat in ("mean", "std", "median")
        ),
        brightness.alias("brightness"),
        (colors["green"]["mean"] / (brightness + 1)).alias("green_ratio"),
    )


def classify_scenes(images: DataFrame, key: str) -> DataFrame:
    """Classify each image's scene from its mean RGB values: mostly green, light grey, mostly blue, or mixed."""
    names = [f"avg_{color}" for color in COLORS]
    means = (
        channel_statistics(images, key)
        .select(key, *(color["mean"] for color in _rgb_channels()))
        .toDF(key, *names)
    )
    red, green, blue = map(col, names)
    total = red + green + blue
    green_fraction = green / (total + 1e-10)
    blue_fraction = blue / (total + 1e-10)
    rgb_std = sqrt(sum(F.pow(mean - total / 3, 2) for mean in (red, green, blue)) / 3)

    def build_prediction(label: str, confidence: Column) -> Column:
        return struct(lit(label).alias("prediction"), confidence.alias("confidence"))

    scene = (
        when(
            green_fraction > 0.38,
            build_prediction("park/nature", least(2 * green_fraction, lit(0.95))),
        )
        .when(
            (rgb_std < 15) & (red > 150),
            build_prediction("building/infrastructure", lit(0.7)),
        )
        .when(
            blue_fraction > 0.38,
            build_prediction("sky/water", least(2 * blue_fraction, lit(0.9))),
        )
        .otherwise(build_prediction("urban/mixed", lit(0.5)))
    )
    return means.withColumn("scene", scene).select(key, "scene.*", *names)
