"""Training run tracking: metrics are logged to ``model_metrics`` and detailed reports to ``model_reports``.

Per-class classifier metrics are logged to ``model_class_scores``.
"""

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from cityloom.functions.dates import timestamp_literal
from cityloom.runtime import create_arrow_table
from cityloom.sources.run_log import utc_now
from cityloom.sources.warehouse import InternalTableName, Warehouse

METRICS, REPORTS, CLASS_REPORTS = map(
    InternalTableName, ("model_metrics", "model_reports", "model_class_scores")
)

_RUN_SCHEMA = (
    "run_id string, model_name string, model_type string, trained_at timestamp_ntz"
)
_METRIC_SCHEMA = f"{_RUN_SCHEMA}, metric_name string, metric_value double, parameters string, dataset_size bigint, notes string"


class ModelRun:
    """A single training or scoring run of a model. Logged results are appended to the run history.

    The contents of ``context`` at logging time, such as the input table and columns, are logged with the parameters.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        model_name: str,
        model_type: str,
        context: Mapping | None = None,
    ):
        self.warehouse = warehouse
        self._context = {} if context is None else context
        self.run_id = uuid.uuid4().hex
        self.scores: dict[str, float | None] = {}
        self.dataset_size: int | None = None
        self._identity = (self.run_id, model_name, model_type, utc_now())

    def log_scores(
        self, scores: Mapping[str, float | None], parameters: Mapping, dataset_size: int
    ) -> None:
        """Log the scores of one fitted model."""
        self.scores, self.dataset_size = dict(scores), dataset_size
        metadata = (json.dumps({**self._context, **parameters}), dataset_size, None)
        records = [
            (*self._identity, name, value, *metadata) for name, value in scores.items()
        ]
        self.warehouse.append(METRICS, create_arrow_table(records, _METRIC_SCHEMA))

    def log_each(
        self, metric_name: str, scores: DataFrame, parameters: Mapping
    ) -> None:
        """Log one score per series or image from rows of ``metric_value``, ``notes`` and ``dataset_size``."""
        run_id, model_name, model_type, trained_at = self._identity
        run_columns = {
            "run_id": lit(run_id),
            "model_name": lit(model_name),
            "model_type": lit(model_type),
            "trained_at": timestamp_literal(trained_at),
            "metric_name": lit(metric_name),
            "parameters": lit(json.dumps(parameters)),
        }
        self.warehouse.append(
            METRICS,
            scores.withColumns(run_columns).to(StructType.fromDDL(_METRIC_SCHEMA)),
        )

    def log_classes(self, class_scores: DataFrame) -> None:
        """Log per-class scores for any number of classes."""
        self.warehouse.append(
            CLASS_REPORTS, class_scores.select(lit(self.run_id).alias("run_id"), "*")
        )

    def log_report(self, report: Mapping) -> None:
        """Log a report on the fitted model as JSON."""
        record = (*self._identity, json.dumps({**self._context, **report}))
        self.warehouse.append(
            REPORTS, create_arrow_table([record], f"{_RUN_SCHEMA}, report string")
        )


def model_history(warehouse: Warehouse) -> DataFrame:
    """Return all logged metrics, newest first."""
    return warehouse.read(METRICS).orderBy(
        desc("trained_at"), "model_name", "metric_name"
    )
