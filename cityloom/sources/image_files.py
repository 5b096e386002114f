"""Decode directories of PNG, JPEG, GIF and BMP files into the image rows expected by ``operators.images``."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cityloom.runtime import make_arrow_udf


def read_image_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per image, dropping the alpha channel. Undecodable files have only ``origin`` populated."""
    images_df = spark.read.format("image").load(path)
    image = when(col("image.nChannels") > 0, col("image"))
    return images_df.select(
        "image.origin",
        image["width"].alias("width"),
        image["height"].alias("height"),
        when(image["nChannels"] == 1, "L")
        .when(image["nChannels"] > 1, "RGB")
        .alias("color_mode"),
        make_arrow_udf(_bgr_to_rgb, "binary")(image["data"], image["nChannels"]).alias(
            "pixels"
        ),
    )


def _bgr_to_rgb(data: bytes | None, channels: int | None) -> bytes | None:
    """Convert pixels from Spark's BGR or BGRA channel order to RGB."""
    return (
        data and np.frombuffer(data, np.uint8).reshape(-1, channels)[:, 2::-1].tobytes()
    )
