"""Check that every job with a reference SQL file matches DuckDB's result for that query."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from cityloom.catalog import discover_jobs
from tests.support import assert_matches_sql

JOBS = discover_jobs()
SQL_PATHS = {
    name: Path(inspect.getfile(job)).parent / "sql" / f"{name}.sql"
    for name, job in JOBS.items()
}
JOBS_WITH_SQL = [name for name, path in SQL_PATHS.items() if path.exists()]


def check(spark, name: str, data_dir: str) -> None:
    result_df = JOBS[name](spark, data_dir)
    if name in JOBS_WITH_SQL:
        assert_matches_sql(result_df, data_dir, SQL_PATHS[name].read_text())
    else:
        result_df.collect()


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, hostile_dir, empty_dir):
    """Yield futures for this module's selected checks, which run concurrently because each uses only a few cores."""
    data_dirs = {"sample": sample_dir, "hostile": hostile_dir, "empty": empty_dir}
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [
        (params["name"], params.get("tables", "empty")) for params in selected_params
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, tables): pool.submit(check, spark, name, data_dirs[tables])
            for name, tables in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "hostile"])
def test_job_matches_reference_sql(checks, tables, name):
    checks[name, tables].result()


@pytest.mark.parametrize("name", JOBS)
def test_job_accepts_empty_tables(checks, name):
    checks[name, "empty"].result()
