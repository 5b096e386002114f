"""Spark session setup and execution helpers shared by all jobs."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, arrow_udf, explode, lit
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from cityloom.sources import filesystem

MAX_CONCURRENT_ACTIONS = 8
# Maximum input converted to Python objects at a time. Parsed data can use 50x as much memory.
MAX_UNPACKED_BYTES = 2**18

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even when that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # JSON allows duplicate keys. The JSON readers require this setting and enable it if the session has not.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}

_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with the recommended settings. Jobs support either."""
    builder = SparkSession.builder.appName("cityloom").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (
        SparkSession.getActiveSession()
        or (builder.master(master) if master else builder).getOrCreate()
    )


def create_isolated_session(
    spark: SparkSession, defaults: Mapping[str, str]
) -> SparkSession:
    """Create a per-job session that copies the caller's config and uses ``defaults`` for unset keys."""
    session = spark.newSession()
    for name, value in {
        **defaults,
        **spark.conf.getAll,
    }.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def to_isolated_session(rows: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Rebind a DataFrame to a new isolated session, whose config does not affect the caller's other jobs."""
    session = create_isolated_session(rows.sparkSession, defaults)
    view_name = f"rows_{uuid.uuid4().hex}"
    # Without the no-op filter, dropping the view would also uncache the caller's DataFrame.
    rows.where(lit(True)).createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a directory shared by all executors, deleted when its ``scratch_scope`` or the application exits."""
    scratch_dir = f"{_get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    cleanup = filesystem.create_temp_dir(spark, scratch_dir)
    if scope := _SCRATCH_SCOPE.get():
        scope.callback(cleanup)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit. DataFrames that read them must not be used afterwards."""
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cityloom-"))
    return sc.getCheckpointDir()


def write_with_metrics(
    rows: DataFrame, write_fn: Callable[[DataFrame], object], /, **aggregates: Column
) -> dict:
    """Call ``write_fn`` on the DataFrame and return the aggregate metrics observed during the write."""
    observation = Observation()
    write_fn(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a shared scratch directory as Parquet and read it back.

    Unlike a cache, the copy survives executor loss, and downstream steps read only the columns they need.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'stage')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and return it with the aggregate metrics observed during the write."""
    materialized_dfs = []
    metrics = write_with_metrics(
        rows,
        lambda observed_df: materialized_dfs.append(materialize(observed_df)),
        **aggregates,
    )
    return materialized_dfs[0], metrics


def stores_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transform to materialize its result and clean up its intermediate scratch data."""

    @functools.wraps(job)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        path = f"{create_scratch_dir(rows.sparkSession, 'result')}/rows"
        with scratch_scope():
            result_df = job(rows, *args, **kwargs)
            result_df.write.parquet(path)
        return rows.sparkSession.read.schema(result_df.schema).parquet(path)

    return wrapper


def has_fewer_splits_than_cores(scan_df: DataFrame) -> bool:
    """Return whether a scan has fewer input splits than there are cores."""
    return (
        scan_df.rdd.getNumPartitions()
        < scan_df.sparkSession.sparkContext.defaultParallelism
    )


def spread(scan_df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    A large input already has enough splits and is returned unchanged, without a shuffle.
    """
    return (
        repartition_evenly(scan_df) if has_fewer_splits_than_cores(scan_df) else scan_df
    )


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Repartition evenly across all cores. Hashing a leading ID column, if any, avoids the round-robin sort."""
    partition_cols = [name for name in rows.columns[:1] if name.endswith("_id")]
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *partition_cols
    )


def get_compute_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a stage dominated by processing time rather than data size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def with_column_once(rows: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column without letting downstream filters re-evaluate its expression.

    Predicate pushdown through a projection inlines the expression into the filter. Spark cannot push the
    filter through a generator, and exploding a single-element array leaves the rows unchanged.
    """
    return rows.withColumn(name, explode(array(expression)))


def with_columns_once(rows: DataFrame, steps: Mapping[str, Column]) -> DataFrame:
    """Apply ``with_column_once`` to each column in order, so later columns can reference earlier ones."""
    for name, expression in steps.items():
        rows = with_column_once(rows, name, expression)
    return rows


def make_arrow_udf(row_fn: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``row_fn`` once per row; only data transfer is batched.

    Intended for whole files, pages and images, where call overhead is negligible. Arguments and results
    are held as Python objects for only a few rows at a time, regardless of batch size.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            map(row_fn, *(column.to_pylist() for column in chunk))
            for chunk in _iter_bounded_slices(columns)
        )
        return pa.concat_arrays(
            [pa.array(list(chunk), arrow_type) for chunk in results]
        )

    return arrow_udf(apply, spark_type)


def _iter_bounded_slices(columns: Sequence[pa.Array]) -> Iterator[Sequence[pa.Array]]:
    """Yield consecutive slices of the columns, each a single row or at most ``MAX_UNPACKED_BYTES``."""
    midpoint = len(columns[0]) // 2
    if not midpoint or sum(column.nbytes for column in columns) <= MAX_UNPACKED_BYTES:
        yield columns
    else:
        yield from _iter_bounded_slices([column[:midpoint] for column in columns])
        yield from _iter_bounded_slices([column[midpoint:] for column in columns])


def create_arrow_table(records: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from a few application-generated records, such as log entries or model parameters."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record)) for record in records], arrow_schema
    )


def create_local_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame via ``create_arrow_table``, so its size is known and reading it needs no Python worker."""
    return spark.createDataFrame(
        create_arrow_table(records, schema), DataType.fromDDL(schema)
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
