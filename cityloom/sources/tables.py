"""Read input tables from a data directory that holds one ``NAME.parquet`` file or directory per table."""

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cityloom.runtime import repartition_evenly, has_fewer_splits_than_cores
from cityloom.sources import filesystem
from cityloom.sources.schemas import INPUT_TABLE_SCHEMAS

FILES_PER_BATCH = 10_000
# By default the file source ignores new files dated over a week before the newest, which can skip moved backfill files.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "100000d"}

_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


class UnknownTable(LookupError):
    """Raised when the requested table does not exist."""


def validate_table_name(name: str) -> str:
    """Validate a table name to prevent path traversal."""
    if not _TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"A table name is a letter followed by letters, digits or underscores, not {name!r}"
        )
    return name


def list_table_names(spark: SparkSession, data_dir: str) -> list[str]:
    """List the tables in a data directory."""
    paths = filesystem.glob(spark, f"{data_dir}/*.parquet")
    return [path.rpartition("/")[2].removesuffix(".parquet") for path in paths]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name."""
    try:
        return spark.read.parquet(f"{data_dir}/{validate_table_name(name)}.parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise UnknownTable(f"{data_dir} has no table {name!r}") from error


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream with its declared schema, processing each file once."""
    path = f"{data_dir}/{name}.parquet"
    schema = INPUT_TABLE_SCHEMAS[name]
    options = UNLIMITED_FILE_AGE_OPTIONS | {
        "maxFilesPerTrigger": files_per_batch or FILES_PER_BATCH
    }
    reader = spark.readStream.schema(schema).options(**options)
    if not filesystem.is_file(spark, path):
        return reader.parquet(path)
    # The file source accepts directories and glob patterns, but not a plain file path.
    stream_df = reader.parquet(f"{data_dir}/{{{name}.parquet}}")
    return (
        repartition_evenly(stream_df)
        if has_fewer_splits_than_cores(spark.read.schema(schema).parquet(path))
        else stream_df
    )
