"""Forecasting, clustering and model training on any table, with automatic table and column selection."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from cityloom.functions.columns import all_not_null, column, measure_columns
from cityloom.models.clusters import cluster_rows, default_features
from cityloom.models.features import InsufficientDataError, prepare_examples
from cityloom.models.table_series import METHODS, MIN_POINTS, TableSeries
from cityloom.models.tracking import ModelRun
from cityloom.operators.ordering import with_row_number
from cityloom.operators.relational import union_all
from cityloom.plans.inventory import data_columns
from cityloom.plans.price_models import train_model, split_train_test
from cityloom.plans.texts import train_sentiment_model, train_topic_model
from cityloom.runtime import run_concurrently, create_local_df
from cityloom.sources.run_log import JobFailedError, JobRun
from cityloom.sources.tables import read_table
from cityloom.sources.warehouse import InternalTableName, Warehouse

# Model types by family. Models in the same family share their data preparation.
MODEL_FAMILIES = {
    "supervised": ("linear_regression", "random_forest"),
    "unsupervised": ("kmeans",),
    "time_series": METHODS,
    "text": ("text_classifier", "sentiment"),
}
MODEL_TYPES = tuple(
    model_type for family in MODEL_FAMILIES.values() for model_type in family
)
# Automatic table selection skips tables with these prefixes.
EXCLUDED_TABLE_PREFIXES = ("model_", "api_", "pipeline_", "stream_")

_HISTORY_SCHEMA = """
    point_no bigint, period timestamp_ntz, actual double, sma_forecast double, smoothing_forecast double, trend double
"""


class NoSuitableTableError(LookupError):
    """Raised when no stored table meets a model type's requirements."""


@dataclass(frozen=True)
class Choices:
    """Columns and hyperparameters for a training run. Unspecified columns are inferred from the table."""

    row_id: str | None = None
    target: str | None = None
    features: Sequence[str] | None = None
    date_column: str | None = None
    date_format: str | None = None
    text_column: str = "text"
    topic_column: str = "topic"
    sentiment_column: str = "sentiment"
    window: int = 3
    alpha: float = 0.3


@dataclass
class TrainingResult:
    """The result of training one model. ``score`` is None if data was insufficient; ``rows`` is the model output."""

    score: float | None
    dataset_size: int
    rows: DataFrame | None = None
    details: dict = field(default_factory=dict)


class _TrainingSource:
    """A source table with a lazily cached train/test split and time series, shared within a model family."""

    def __init__(self, name: str, table: DataFrame, choices: Choices):
        self.name, self.table = name, table
        self.split = cache(
            lambda: split_train_test(
                prepare_examples(table, choices.row_id, choices.target)
            )
        )
        self.series = cache(
            lambda: TableSeries(
                table, choices.date_column, choices.target, choices.date_format
            )
        )


class Training:
    """Trains models on a stored table. Each model is a step of ``run``, so failures are logged and isolated.

    If ``name`` is omitted, each model type uses the first suitable data table in alphabetical order: a non-empty table
    with at least two numeric columns, three dated points for a forecast, or labelled texts for a classifier.

    Scores and reports go to the model history, clusters to ``NAME_clusters`` and forecasts to ``NAME_METHOD``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str | None = None,
        table: DataFrame | None = None,
        choices: Choices = Choices(),
    ):
        self.run = JobRun(warehouse, "training" if name is None else f"{name}_training")
        self.results: dict[str, TrainingResult] = {}
        self._choices = choices
        self._stored = cache(
            lambda table_name: _TrainingSource(
                table_name, data_columns(warehouse.read(table_name)), choices
            )
        )
        self._named = None
        if name is not None:
            self._named = (
                self._stored(name)
                if table is None
                else _TrainingSource(name, table, choices)
            )

    def train(self, model_types: Sequence[str] = MODEL_TYPES) -> "Training":
        """Train the given model types, running the families concurrently."""
        if unknown_types := sorted(set(model_types) - set(MODEL_TYPES)):
            raise ValueError(
                f"Unknown model types {unknown_types}; choose from {list(MODEL_TYPES)}"
            )

        def train_family(family: str) -> None:
            for model_type in (
                name for name in MODEL_FAMILIES[family] if name in model_types
            ):
                self.run.step(model_type, partial(self._train_one, family, model_type))

        run_concurrently(
            self.run.warehouse.spark,
            [partial(train_family, family) for family in MODEL_FAMILIES],
        )
        return self

    def check(self) -> "Training":
        """Raise ``JobFailedError`` if a model failed for a reason other than insufficient data or no suitable table."""
        failures = [
            f"{step}: {outcome.message}"
            for step, outcome in self.run.outcomes.items()
            if step not in self.results
        ]
        if failures:
            raise JobFailedError("\n".join(failures))
        return self

    def _train_one(self, family: str, model_type: str) -> int:
        trainers: dict[
            str, Callable[[_TrainingSource, ModelRun, str, dict], DataFrame]
        ] = {
            "supervised": self._regress,
            "unsupervised": self._cluster,
            "time_series": self._forecast,
            "text": self._classify,
        }
        if not (source := self._named or self._search(family, model_type)):
            self.results[model_type] = TrainingResult(None, 0)
            raise NoSuitableTableError(f"No stored table suits {model_type}")
        details = {"source_table": source.name}
        model_run = ModelRun(self.run.warehouse, model_type, family, details)
        try:
            output_df = trainers[family](source, model_run, model_type, details)
        except InsufficientDataError as error:
            self.results[model_type] = TrainingResult(None, error.size, details=details)
            raise
        self.results[model_type] = TrainingResult(
            next(iter(model_run.scores.values())),
            model_run.dataset_size,
            output_df,
            details,
        )
        if self.results[model_type].score is None:
            raise InsufficientDataError(
                "There are too few different rows for a score", model_run.dataset_size
            )
        return model_run.dataset_size

    def _search(self, family: str, model_type: str) -> _TrainingSource | None:
        table_names = sorted(self.run.warehouse.data_names(), key=str.lower)
        sources = (
            self._stored(name)
            for name in table_names
            if not name.lower().startswith(EXCLUDED_TABLE_PREFIXES)
        )
        return next(
            (source for source in sources if self._suits(source, family, model_type)),
            None,
        )

    def _suits(self, source: _TrainingSource, family: str, model_type: str) -> bool:
        config, df = self._choices, source.table
        columns_by_family = {
            "supervised": [config.row_id, config.target],
            "unsupervised": config.features or [],
            "time_series": [*(config.date_column or "").split("+"), config.target],
            "text": [config.row_id, config.text_column, self._label_column(model_type)],
        }
        required_columns = list(filter(None, columns_by_family[family]))
        if not set(required_columns) <= set(df.columns):
            return False
        if family == "text":
            return not df.filter(all_not_null(*required_columns)).isEmpty()
        if family != "time_series":
            return len(measure_columns(df)) >= 2 and not df.isEmpty()
        try:
            return source.series().size >= MIN_POINTS
        except InsufficientDataError:
            return False

    def _label_column(self, model_type: str) -> str:
        return (
            self._choices.topic_column
            if model_type == "text_classifier"
            else self._choices.sentiment_column
        )

    def _regress(
        self,
        source: _TrainingSource,
        model_run: ModelRun,
        model_type: str,
        details: dict,
    ) -> DataFrame:
        examples = source.split().examples
        details |= {"target_column": examples.target, "features": examples.features}
        return train_model(
            model_run,
            source.split(),
            "linear" if model_type == "linear_regression" else "forest",
        )

    def _cluster(
        self,
        source: _TrainingSource,
        model_run: ModelRun,
        model_type: str,
        details: dict,
    ) -> DataFrame:
        details["features"] = list(
            self._choices.features or default_features(source.table)
        )
        return cluster_rows(
            model_run, source.table, f"{source.name}_clusters", details["features"]
        )

    def _forecast(
        self, source: _TrainingSource, model_run: ModelRun, method: str, details: dict
    ) -> DataFrame:
        series = source.series()
        window = self._choices.window
        alpha = self._choices.alpha
        details |= {
            "date_column": series.date_column,
            "value_column": series.value_column,
        }
        forecast_df, mae, next_forecast = series.forecast(method, window, alpha)
        parameters = {
            "sma_forecast": {"window": window},
            "exp_smoothing": {"alpha": alpha},
        }.get(method, {})
        model_run.warehouse.replace(
            InternalTableName(f"{source.name}_{method}"), forecast_df
        )
        model_run.log_scores({"mae": mae}, parameters, series.size)
        details["next_forecast"] = next_forecast
        model_run.log_report(parameters)
        return forecast_df

    def _classify(
        self,
        source: _TrainingSource,
        model_run: ModelRun,
        model_type: str,
        details: dict,
    ) -> DataFrame:
        config = self._choices
        df = source.table
        is_topic_model = model_type == "text_classifier"
        label = column(self._label_column(model_type)).cast("string")
        columns = [
            column(config.text_column).alias("text"),
            label.alias("topic" if is_topic_model else "sentiment"),
        ]
        if config.row_id:
            texts_df = df.select(column(config.row_id).alias("text_id"), *columns)
        else:
            texts_df = with_row_number(
                df.select(columns), df.select(columns).columns, "text_id"
            )
        return (
            train_topic_model(model_run, texts_df)[0]
            if is_topic_model
            else train_sentiment_model(model_run, texts_df)
        )


def forecast_history(
    warehouse: Warehouse, name: str | None = None, choices: Choices = Choices()
) -> DataFrame:
    """Return a stored table's time series, numbered from 1, with each method's fitted values and next-step forecast.

    Smoothing is initialized with the first value. A method with too few points is logged as an error and its column is
    null. The result is empty if no method has enough points.
    """
    results = Training(warehouse, name, choices=choices).train(METHODS).check().results
    column_by_method = dict(
        zip(METHODS, ("sma_forecast", "smoothing_forecast", "trend"))
    )
    point_columns = (col("position") + 1).alias("point_no"), "period", "actual"
    dfs = [create_local_df(warehouse.spark, [], _HISTORY_SCHEMA)]
    for method, result in results.items():
        predicted = (
            coalesce("predicted", "actual")
            if method == "exp_smoothing"
            else col("predicted")
        )
        dfs += (
            []
            if result.rows is None
            else [
                result.rows.select(
                    *point_columns, predicted.alias(column_by_method[method])
                )
            ]
        )
    return (
        union_all(dfs)
        .groupBy("point_no")
        .agg(*(F.max(name).alias(name) for name in dfs[0].columns[1:]))
    )


def _train_on_inputs(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    plan: Mapping[str, tuple[Sequence[str], Choices]],
) -> dict[str, dict[str, TrainingResult]]:
    """Train the planned model types on each input table, processing the tables concurrently."""
    warehouse = warehouse or Warehouse.scratch(spark)

    def train(
        name: str, model_types: Sequence[str], choices: Choices
    ) -> dict[str, TrainingResult]:
        return (
            Training(warehouse, name, read_table(spark, data_dir, name), choices)
            .train(model_types)
            .check()
            .results
        )

    return dict(
        zip(
            plan,
            run_concurrently(
                spark, [partial(train, name, *spec) for name, spec in plan.items()]
            ),
        )
    )


def named_table_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    tables: Sequence[str] = (
        "resale_flats",
        "station_usage",
        "school_enrollment",
        "orders",
        "lineitem",
    ),
    window: int = 3,
    alpha: float = 0.3,
    date_format: str | None = "yyyy-MM",
) -> DataFrame:
    """Forecast each table by moving average, exponential smoothing and trend, inferring its date and value columns.

    String dates in the input tables are always year-months, so any other format is invalid and is skipped.
    """
    plan = dict.fromkeys(
        tables, (METHODS, Choices(date_format=date_format, window=window, alpha=alpha))
    )
    forecasts = [
        (
            name,
            method,
            *map(result.details.get, ("date_column", "value_column")),
            result.dataset_size,
            result.score,
        )
        + (result.details["next_forecast"],)
        for name, results in _train_on_inputs(spark, data_dir, warehouse, plan).items()
        for method, result in results.items()
        if result.score is not None
    ]
    base_schema = (
        "table_name string, method string, date_column string, value_column string"
    )
    return create_local_df(
        spark,
        forecasts,
        f"{base_schema}, points bigint, mae double, next_forecast double",
    )


def named_table_clusters(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    tables: Sequence[str] = ("station_usage", "school_enrollment"),
) -> DataFrame:
    """Cluster each table on its first measures. Return each complete row's cluster, keyed by its first column."""
    results_by_table = _train_on_inputs(
        spark, data_dir, warehouse, dict.fromkeys(tables, (["kmeans"], Choices()))
    )
    schema = "table_name string, row_id bigint, feature_names string, cluster int, cluster_size bigint"
    dfs = [create_local_df(spark, [], schema)]
    for name, results in results_by_table.items():
        if (clustered_df := results["kmeans"].rows) is not None:
            feature_names = "|".join(
                default_features(read_table(spark, data_dir, name))
            )
            assignments_df = clustered_df.select(
                lit(name),
                column(clustered_df.columns[0]),
                lit(feature_names),
                "cluster",
                "cluster_size",
            )
            dfs.append(assignments_df.toDF(*dfs[0].columns))
    return union_all(dfs)


def model_train_all(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    window: int = 3,
    alpha: float = 0.3,
) -> DataFrame:
    """Train and evaluate every model type: text models on ``city_texts`` and the others on ``energy_usage``."""
    numeric_model_types = [
        model_type
        for model_type in MODEL_TYPES
        if model_type not in MODEL_FAMILIES["text"]
    ]
    plan = {
        "energy_usage": (numeric_model_types, Choices(window=window, alpha=alpha)),
        "city_texts": (MODEL_FAMILIES["text"], Choices(row_id="text_id")),
    }
    table_results = _train_on_inputs(spark, data_dir, warehouse, plan).values()
    scores = [
        (name, result.score, result.dataset_size)
        for results in table_results
        for name, result in results.items()
    ]
    return create_local_df(
        spark, scores, "model_type string, score double, dataset_size bigint"
    )


def auto_table_train(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    tables: Sequence[str] = (
        "city_texts",
        "module_feedback",
        "school_enrollment",
        "station_usage",
    ),
) -> DataFrame:
    """Store the input tables, then train both regression models and k-means on the first suitable stored table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_concurrently(
        spark,
        [
            partial(warehouse.replace, name, read_table(spark, data_dir, name))
            for name in tables
        ],
    )
    results = (
        Training(warehouse)
        .train([*MODEL_FAMILIES["supervised"], *MODEL_FAMILIES["unsupervised"]])
        .check()
        .results
    )
    scores = [
        (
            model_type,
            result.details["source_table"],
            result.details.get("target_column"),
            result.dataset_size,
            result.score,
        )
        for model_type, result in results.items()
        if result.details
    ]
    schema = "model_type string, source_table string, target_column string, dataset_size bigint, score double"
    return create_local_df(spark, scores, schema)
