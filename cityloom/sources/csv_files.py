"""Read supplier CSV files in parallel, failing on malformed quoting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    concat,
    from_csv,
    inline,
    lit,
    lower,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from cityloom.functions.columns import collection_literal
from cityloom.functions.delimited import split_fields
from cityloom.sources.csv_records import read_records
from cityloom.sources.formats import RFC_4180_OPTIONS

MALFORMED_COLUMN = "malformed_record"

_OPTIONS = RFC_4180_OPTIONS | {
    "enforceSchema": False,
    # Spark always reads an unquoted empty field as null, but reads a quoted empty field as null only when
    # nullValue is empty. Using a Unicode noncharacter as the sentinel distinguishes the two.
    "nullValue": "\uffff",
    # NaN and infinity as written by Python and most databases. Java's spellings are also accepted.
    "nanValue": "nan",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT_PATTERN}\z'
)


def read_csv_files(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read a CSV file, directory or glob with headers. Unquoted empty fields are null; ``""`` is an empty string.

    If ``schema`` is given, the header must match it, and malformed records are kept with their raw text
    in an extra ``malformed_record`` column. Otherwise, all columns are read as strings.

    Input with no line ending inside quotes uses Spark's CSV reader directly. Other input is first split into
    records by ``csv_records``, also in parallel, which raises ``UnclosedQuoteError`` on malformed quoting.
    """
    is_multiline = _has_quoted_line_breaks(spark.read.text(path))
    if schema is None:
        header_schema = read_schema = (
            spark.read.options(**_OPTIONS).csv(path, multiLine=is_multiline).schema
        )
        options = _OPTIONS | {"mode": "FAILFAST"}
    else:
        header_schema = StructType.fromDDL(schema)
        read_schema = StructType(
            [*header_schema, StructField(MALFORMED_COLUMN, StringType())]
        )
        options = _OPTIONS | {"columnNameOfCorruptRecord": MALFORMED_COLUMN}
    if not is_multiline:
        return spark.read.options(**options).csv(path, read_schema)
    parsed_record = from_csv("record", read_schema.toDDL(), options | {"header": False})
    return _validate_and_drop_headers(
        read_records(spark, path), header_schema.names
    ).select(inline(array(parsed_record)))


def _has_quoted_line_breaks(lines_df: DataFrame) -> bool:
    """Return whether any line ends inside quotes. Runs one job, in which each task stops at its first match."""
    line = col("value")
    return (
        lines_df.filter(line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN))
        .limit(1)
        .count()
        > 0
    )


def _validate_and_drop_headers(
    records_df: DataFrame, column_names: list[str]
) -> DataFrame:
    """Drop header rows. Like Spark's reader, fail if a header does not match ``column_names``, ignoring case."""
    expected_names = collection_literal(
        [name.lower() for name in column_names], "array<string>"
    )
    message = concat(
        lit(
            f"The CSV header does not conform to the schema {', '.join(column_names)}: "
        ),
        "record",
    )
    header_check = assert_true(
        split_fields(lower("record"), lit(",")) == expected_names, message
    )
    return records_df.filter(
        when(col("is_header"), header_check.cast("boolean")).otherwise(True)
    )
