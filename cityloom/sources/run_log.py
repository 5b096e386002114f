"""Run log that records the status, timing and row count of each job step."""

import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from cityloom.runtime import create_arrow_table
from cityloom.sources.warehouse import InternalTableName, Warehouse

RUN_LOG = InternalTableName("run_log")
COMPLETED = "completed"
ERROR = "error"
SKIPPED = "skipped"
PARTIAL_FAILURE = "partial_failure"

_RUN_LOG_SCHEMA = """
    run_id string, job_name string, step_name string, status string, started_at timestamp_ntz,
    completed_at timestamp_ntz, rows_processed bigint, error_message string
"""

logger = logging.getLogger(__name__)


class JobFailedError(RuntimeError):
    """Raised when at least one step of a job did not complete."""


class StepOutcome(NamedTuple):
    """The result of one job step."""

    status: str
    rows: int | None = None
    message: str | None = None


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


class JobRun:
    """One run of a job. Each step is logged as soon as it ends, so its entry survives an interruption."""

    def __init__(self, warehouse: Warehouse, job_name: str):
        self.warehouse = warehouse
        self.job_name = job_name
        self.run_id = uuid.uuid4().hex
        self.outcomes: dict[str, StepOutcome] = {}

    def step(
        self, name: str, write_fn: Callable[[], int], after: Sequence[str] = ()
    ) -> StepOutcome:
        """Run ``write_fn``, which returns its row count, or skip it if a dependency in ``after`` did not complete.

        Failures are recorded instead of raised, so independent steps still run.
        """
        started_at = utc_now()
        unmet_dependencies = [step for step in after if not self.completed(step)]
        if unmet_dependencies:
            outcome = StepOutcome(
                SKIPPED, message=f"Needs {', '.join(unmet_dependencies)}"
            )
        else:
            try:
                outcome = StepOutcome(COMPLETED, write_fn())
            except Exception as error:
                logger.debug("Step %s of %s failed", name, self.job_name, exc_info=True)
                outcome = StepOutcome(ERROR, message=f"{type(error).__name__}: {error}")
        self.outcomes[name] = outcome
        status, row_count, message = outcome
        entry = (
            self.run_id,
            self.job_name,
            name,
            status,
            started_at,
            utc_now(),
            row_count,
            message,
        )
        self.warehouse.append(RUN_LOG, create_arrow_table([entry], _RUN_LOG_SCHEMA))
        return outcome

    def completed(self, step: str) -> bool:
        """Return whether the step has run and succeeded."""
        return step in self.outcomes and self.outcomes[step].status == COMPLETED

    @property
    def status(self) -> str:
        """``completed`` if every step so far succeeded, else ``partial_failure``."""
        return COMPLETED if all(map(self.completed, self.outcomes)) else PARTIAL_FAILURE

    def check(self) -> "JobRun":
        """Raise ``JobFailedError`` unless every step succeeded."""
        errors = [
            f"{step}: {outcome.message}"
            for step, outcome in self.outcomes.items()
            if outcome.message
        ]
        if errors:
            raise JobFailedError(
                "\n".join([f"{self.job_name} ended in a partial failure", *errors])
            )
        return self


def read_run_history(
    warehouse: Warehouse, latest: int = 50, runs: Sequence[JobRun] | None = None
) -> DataFrame:
    """Return the ``latest`` log entries across all jobs, or every entry for the given runs, newest first."""
    log_df = warehouse.read(RUN_LOG).orderBy(desc("started_at"), "run_id", "step_name")
    return (
        log_df.limit(latest)
        if runs is None
        else log_df.filter(col("run_id").isin([run.run_id for run in runs]))
    )
