"""Prepare numeric features from a table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from cityloom.functions.columns import all_of, column, measure_columns, string_columns
from cityloom.functions.numbers import is_finite
from cityloom.operators.ordering import with_row_number
from cityloom.operators.relational import (
    estimate_memory_bytes,
    with_join_hint,
    explode_entries,
)

MISSING_LABEL = "None"


class InsufficientDataError(ValueError):
    """Raised when a table has too few columns or rows for a model. ``size`` is the number of usable rows or points."""

    def __init__(self, message: str, size: int):
        super().__init__(message)
        self.size = size


class _Labels(NamedTuple):
    first_position: int = 0
    distinct: int = 0
    size: int = 0


@dataclass(frozen=True)
class LabelCodes:
    """Label encoder for string columns. Codes start at 0 in code-point order, and null is treated as ``"None"``.

    The mapping is kept in a DataFrame because the cardinality of columns such as street grows with the data.
    ``StringIndexer`` would hold every value in the model.
    """

    table: DataFrame
    columns: dict[str, _Labels]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "LabelCodes":
        """Index the distinct values of all ``columns`` in a single scan."""
        labels = df.select(
            explode_entries(
                {"column_no": i, "label": _label(name)}
                for i, name in enumerate(columns)
            )
        )
        lookup_df = with_row_number(
            labels.distinct(), ["column_no", "label"], "position"
        )
        stats_df = lookup_df.groupBy("column_no").agg(
            F.min("position"), count("*"), estimate_memory_bytes(lookup_df.schema)
        )
        stats_by_index = {i: _Labels(*stats) for i, *stats in stats_df.collect()}
        return cls(
            lookup_df,
            {name: stats_by_index.get(i, _Labels()) for i, name in enumerate(columns)},
        )

    def save(self, path: str) -> dict:
        """Write the mapping to a new Parquet directory and return the remaining arguments for ``load``."""
        self.table.write.parquet(path)
        return {"columns": self.columns}

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, columns: Mapping[str, Sequence[int]]
    ) -> "LabelCodes":
        """Load an encoder written by ``save``."""
        return cls(
            spark.read.parquet(path),
            {name: _Labels(*stats) for name, stats in columns.items()},
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``NAME_encoded`` for each column. All unseen values map to the next unused code."""
        for i, (name, stats) in enumerate(self.columns.items()):
            code = (col("position") - stats.first_position).alias("_code")
            lookup_df = self.table.filter(col("column_no") == i).select(
                col("label").alias("_label"), code
            )
            joined_df = df.join(
                with_join_hint(lookup_df, stats.size),
                _label(name) == col("_label"),
                "left",
            )
            encoded = coalesce("_code", lit(stats.distinct)).alias(f"{name}_encoded")
            df = joined_df.select(*map(column, df.columns), encoded)
        return df


def _label(name: str) -> Column:
    return coalesce(column(name), lit(MISSING_LABEL))


def filter_finite_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep only the rows where all ``columns`` are finite."""
    return df.filter(all_of(map(is_finite, columns)))


class Examples(NamedTuple):
    """Training examples with their id, numeric feature and target column names, and ``means`` if known."""

    rows: DataFrame
    row_id: str
    features: list[str]
    target: str
    means: list[float] | None = None


def prepare_examples(
    df: DataFrame, id_col: str | None = None, target: str | None = None
) -> Examples:
    """Build examples to predict one measure (default: the last) from the other measures and encoded string columns.

    Rows with a missing or non-finite measure are dropped, but are still used to fit the label encoder. Without an
    ``id_col``, rows are numbered in value order so that the holdout split is reproducible.
    """
    measures = [name for name in measure_columns(df) if name != id_col]
    string_cols = string_columns(df)
    if not measures:
        raise InsufficientDataError("A regression needs a numeric column", 0)
    if id_col is None:
        id_col, input_cols = "example_id", list(map(column, [*measures, *string_cols]))
        df = with_row_number(df.select(input_cols), input_cols, id_col)
    target = target or measures[-1]
    valid_df = filter_finite_rows(df, measures)
    if string_cols:
        valid_df = LabelCodes.fit(df, string_cols).encode(valid_df)
    features = [name for name in measures if name != target] + [
        f"{name}_encoded" for name in string_cols
    ]
    return Examples(
        valid_df.select(*map(column, [id_col, *features, target])),
        id_col,
        features,
        target,
    )
