"""Read files with an unknown schema as string columns, ready for type inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, explode, lit, raise_error

from cityloom.operators.grids import expand_record_map, with_named_records
from cityloom.runtime import materialize
from cityloom.sources.csv_files import read_csv_files
from cityloom.sources.workbooks import with_sheet, with_sheet_grid

SOURCE_TYPES = ("csv", "json", "json_lines", "excel")


def read_untyped(spark: SparkSession, path: str, source_type: str = "csv") -> DataFrame:
    """Read a file, directory or glob in one of the ``SOURCE_TYPES`` formats. An unreadable file fails the read."""
    if source_type not in SOURCE_TYPES:
        raise ValueError(
            f"Unknown source type {source_type!r}; choose from {SOURCE_TYPES}"
        )
    if source_type == "csv":
        return read_csv_files(spark, path)
    if source_type != "excel":
        return spark.read.json(
            path,
            primitivesAsString=True,
            multiLine=source_type == "json",
            mode="FAILFAST",
        )
    sheets_df = with_sheet(spark.read.format("binaryFile").load(path))
    unreadable_error = raise_error(concat(lit("Unreadable workbook "), col("path")))
    records_df = with_named_records(with_sheet_grid(sheets_df), "named")
    return expand_record_map(
        materialize(
            records_df.select(
                explode(coalesce("named", unreadable_error)).alias("record")
            )
        )
    )
