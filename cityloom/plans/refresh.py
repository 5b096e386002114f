"""Daily refresh jobs that reload a subject's raw table and rebuild its marts."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cityloom.plans import marts
from cityloom.plans.loading import land
from cityloom.plans.validation import validate_resales
from cityloom.runtime import run_concurrently
from cityloom.sources.run_log import JobRun, read_run_history
from cityloom.sources.warehouse import Warehouse

_QUALITY_STEP = "quality"


class RefreshSpec(NamedTuple):
    """A subject, the marts built from its raw table, and an optional data quality check to run afterwards."""

    subject: str
    marts: Mapping[str, Callable[[DataFrame], DataFrame]]
    check: Callable[[Warehouse], int] | None = None

    def rebuild(self, warehouse: Warehouse, mart: str) -> int:
        """Rebuild and overwrite ``mart_NAME`` from the subject's raw table."""
        return warehouse.replace(
            f"mart_{mart}", self.marts[mart](warehouse.read(f"raw_{self.subject}"))
        )


REFRESHES = {
    "housing": RefreshSpec(
        "resale",
        {"monthly": marts.monthly_price_stats, "towns": marts.town_summary},
        validate_resales,
    ),
    "transport": RefreshSpec(
        "ridership", {"lines": marts.line_summary, "rankings": marts.station_rankings}
    ),
    "energy": RefreshSpec("energy", {"yearly": marts.energy_yearly}),
}


def select_refreshes(name: str | None) -> list[str]:
    """Return the requested refresh name as a list, or all refresh names if ``name`` is None."""
    if name is not None and name not in REFRESHES:
        raise ValueError(f"Unknown refresh {name!r}; choose from {list(REFRESHES)}")
    return list(REFRESHES) if name is None else [name]


def refresh_marts(
    warehouse: Warehouse, paths: Mapping[str, str], name: str | None = None
) -> list[JobRun]:
    """Run the named refresh, or all refreshes concurrently. ``paths`` maps each subject to its CSV delivery.

    A step whose dependency failed is skipped, and its run reports a partial failure.
    """
    jobs = [
        partial(_run_refresh, warehouse, paths, job_name)
        for job_name in select_refreshes(name)
    ]
    return run_concurrently(warehouse.spark, jobs)


def _run_refresh(warehouse: Warehouse, paths: Mapping[str, str], name: str) -> JobRun:
    spec = REFRESHES[name]
    run = JobRun(warehouse, name)
    run.step("raw", lambda: land(warehouse, spec.subject, paths[spec.subject]))
    steps = [
        partial(run.step, mart, partial(spec.rebuild, warehouse, mart), ["raw"])
        for mart in spec.marts
    ]
    run_concurrently(warehouse.spark, steps)
    if spec.check:
        run.step(_QUALITY_STEP, partial(spec.check, warehouse), after=list(spec.marts))
    return run


def refresh_audit(warehouse: Warehouse, runs: Sequence[JobRun]) -> DataFrame:
    """Return the logged status, row count and timestamps of each raw load and mart rebuild in ``runs``."""
    log_entries = read_run_history(warehouse, runs=runs).filter(
        col("step_name") != _QUALITY_STEP
    )
    return log_entries.select(
        "job_name",
        "step_name",
        "status",
        "rows_processed",
        "started_at",
        "completed_at",
    )
