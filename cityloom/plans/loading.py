"""Load suppliers' CSV deliveries into the warehouse."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from cityloom.operators.profiling import row_counts
from cityloom.plans import star
from cityloom.plans.feedback import load_feedback
from cityloom.plans.validation import validate_warehouse
from cityloom.runtime import run_concurrently
from cityloom.sources.csv_files import read_csv_files
from cityloom.sources.run_log import JobRun
from cityloom.sources.schemas import DELIVERY_SCHEMAS
from cityloom.sources.warehouse import Warehouse

WAREHOUSE_TABLES = (
    *(
        "raw_resale",
        "dim_location",
        "dim_property_type",
        "dim_station",
        "dim_school",
        "dim_time",
    ),
    *(
        "fact_resale",
        "fact_ridership",
        "fact_enrollment",
        "fact_population",
        "fact_energy",
        "user_feedback",
    ),
)

_LOADERS = {
    "resale": star.load_resales,
    "ridership": star.load_ridership,
    "population": star.load_population,
    "schools": star.load_schools,
    "energy": star.load_energy,
    "feedback": load_feedback,
}


def land(warehouse: Warehouse, subject: str, path: str) -> int:
    """Overwrite ``raw_SUBJECT`` with a CSV delivery so that downstream steps do not parse the files again."""
    raw = read_csv_files(warehouse.spark, path, DELIVERY_SCHEMAS[subject])
    return warehouse.replace(f"raw_{subject}", raw)


def load_deliveries(warehouse: Warehouse, paths: Mapping[str, str]) -> JobRun:
    """Load the given subjects concurrently into their dimension and fact tables.

    ``paths`` maps each subject to a CSV file, directory or glob. A failed load does not stop the others.
    """
    unknown_subjects = sorted(paths.keys() - _LOADERS.keys())
    if unknown_subjects:
        raise ValueError(
            f"Unknown subjects {unknown_subjects}; choose from {list(_LOADERS)}"
        )

    def load_subject(subject: str) -> int:
        land(warehouse, subject, paths[subject])
        return _LOADERS[subject](warehouse, warehouse.read(f"raw_{subject}"))

    run = JobRun(warehouse, "warehouse_load")
    run_concurrently(
        warehouse.spark,
        [
            partial(run.step, subject, partial(load_subject, subject))
            for subject in paths
        ],
    )
    return run


def load_warehouse(warehouse: Warehouse, paths: Mapping[str, str]) -> JobRun:
    """Load all subjects, then validate the warehouse if all required loads succeeded. Only feedback is optional."""
    run = load_deliveries(warehouse, paths)
    required_subjects = [subject for subject in _LOADERS if subject != "feedback"]
    run.step(
        "validate", partial(validate_warehouse, warehouse), after=required_subjects
    )
    return run


def warehouse_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each existing table in ``WAREHOUSE_TABLES``."""
    return row_counts(
        {
            name: warehouse.read(name)
            for name in WAREHOUSE_TABLES
            if warehouse.exists(name)
        }
    )
