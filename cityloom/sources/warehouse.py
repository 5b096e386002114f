"""Named Parquet tables with atomic writes.

Plain Parquet cannot be overwritten safely: an interrupted write loses the old rows, and a table cannot be
rebuilt from itself. Each write therefore goes to a new subdirectory of its table and becomes visible only once a
numbered commit marker is written. The latest marker lists the table's directories and is found without a file listing.

Every 16th write compacts the last 16 into one directory, every 256th the last 256, and so on. A continuously
growing table is therefore read from a few dozen directories, and each row is rewritten only a few times.

No files are overwritten or deleted; ``obsolete_folders`` lists what a retention job may remove. Only one
application may write to a table at a time.
"""

import hashlib
import json
import re
import threading
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from cityloom.functions.text import ascii_lower_str
from cityloom.runtime import write_with_metrics, create_scratch_dir
from cityloom.sources import filesystem
from cityloom.sources.formats import BucketSpec, read_files, write_files
from cityloom.sources.tables import UnknownTable

_SQUASHED_AT_ONCE = 16
_SAFE_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]{0,99}")

_TABLE_LOCKS: dict[str, threading.RLock] = {}

Rows = DataFrame | pa.Table


class InternalTableName(str):
    """The name of a log, report or intermediate table. These are stored separately to avoid data table name clashes."""


class _WriteEntry(NamedTuple):
    folder: str
    number: int
    batch: int | None
    replaced_partitions: list


@dataclass(frozen=True)
class _TableMetadata:
    """Table metadata stored in a commit marker."""

    name: str
    schema: dict
    file_format: str = "parquet"
    partition_by: str | None = None
    buckets: BucketSpec | None = None
    size: int | None = 0
    writes: list[_WriteEntry] = field(default_factory=list)


class Warehouse:
    """Manages the tables under one root directory. Table names can be any string and are ASCII case-insensitive.

    Writes accept a DataFrame, or an Arrow table for small sets of application-generated records, and
    return the number of rows written. Batch IDs must increase: a write with a ``batch`` is skipped if the table
    has already committed that batch or a later one, which makes retries idempotent.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared directory for the lifetime of the application."""
        return cls(spark, create_scratch_dir(spark, "warehouse"))

    def names(self) -> list[str]:
        """Return the sorted names of all tables."""
        return sorted(
            [
                *self.data_names(),
                *map(InternalTableName, self._names_in(f"{self.root}/_bookkeeping")),
            ]
        )

    def data_names(self) -> list[str]:
        """Return the sorted names of the tables that were not written under an ``InternalTableName``."""
        return self._names_in(self.root)

    def exists(self, name: str) -> bool:
        """Return whether the table has at least one committed write."""
        return filesystem.is_file(self.spark, self._marker(name, 1))

    def folders(self, name: str) -> list[str]:
        """Return the directories that hold the table's current rows, oldest first."""
        name = self._found(name)
        return [f"{self._home(name)}/{write.folder}" for write in self._writes(name)]

    def obsolete_folders(self, name: str) -> list[str]:
        """Return the table's unreferenced directories, committed or not, that precede its latest write."""
        active_dirs = [write.folder for write in self._writes(name)]
        paths_by_dir = {
            path.rpartition("/")[2]: path
            for path in filesystem.glob(self.spark, f"{self._home(name)}/[0-9]*")
        }
        return [
            path
            for dir_name, path in paths_by_dir.items()
            if dir_name not in active_dirs and dir_name < max(active_dirs, default="")
        ]

    def size_in_memory(self, name: str) -> int | None:
        """Return the total ``size`` of the table's appends, or None if any write did not record one."""
        return self._latest(name).size

    def buckets(self, name: str) -> BucketSpec | None:
        """Return the table's bucket spec, or None if the table is missing or not bucketed."""
        return table.buckets if (table := self._latest(name)) else None

    def batches(self, name: str) -> list[int]:
        """Return the latest batch ID of each table directory that has one, oldest first."""
        return [write.batch for write in self._writes(name) if write.batch is not None]

    def checkpoint_folder(self, name: str) -> str:
        """Return the checkpoint location of the stream that writes to a table."""
        return f"{self.root}/_streams/{_folder_name(name)}"

    def lock(self, name: str) -> threading.RLock:
        """Return the table lock that a thread holds during a write or a read-modify-write."""
        return _TABLE_LOCKS.setdefault(self._home(name), threading.RLock())

    def read(self, name: str, in_buckets: bool = False) -> DataFrame:
        """Read a snapshot unaffected by later writes. Fall back to the internal table if no data table has this name.

        ``in_buckets`` exposes the table's bucketing to Spark. If the table was appended to, its bucket column must then
        be renamed before a join, because Spark only aligns buckets across directories through a projection.
        """
        name = self._found(name)
        if not (table := self._latest(name)):
            raise UnknownTable(f"{self.root} has no table {name!r}")
        return self._read(name, table if in_buckets else replace(table, buckets=None))

    def replace(
        self,
        name: str,
        rows: Rows,
        *,
        batch: int | None = None,
        partition_by: str | None = None,
        buckets: BucketSpec | None = None,
        file_format: str = "parquet",
    ) -> int:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        table = _TableMetadata(
            name, _get_schema(rows).jsonValue(), file_format, partition_by, buckets
        )
        return self._write(name, table, rows, batch)

    def append(
        self,
        name: str,
        rows: Rows,
        *,
        batch: int | None = None,
        add_columns: bool = False,
        partition_by: str | None = None,
        buckets: BucketSpec | None = None,
        size: Column | None = None,
    ) -> int:
        """Append rows, matching columns by name. Missing columns are null; new columns require ``add_columns``.

        ``partition_by`` and ``buckets`` apply only when this call creates the table. ``size`` is an aggregate metric
        collected during the write.
        """
        with self.lock(name):
            if table := self._latest(name):
                table, rows = _align_schema(table, rows, add_columns)
            else:
                table = _TableMetadata(
                    name,
                    _get_schema(rows).jsonValue(),
                    partition_by=partition_by,
                    buckets=buckets,
                )
            return self._write(name, table, rows, batch, size=size)

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        partitions: Sequence[str | int],
        *,
        batch: int | None = None,
    ) -> int:
        """Atomically overwrite the given partitions with their matching rows, leaving other partitions unchanged."""
        with self.lock(name):
            if not (table := self._latest(name)) or not table.partition_by:
                raise ValueError(f"Table {name!r} is not partitioned")
            table, rows = _align_schema(table, rows, add_columns=False)
            rows = rows.where(col(table.partition_by).isin(list(partitions)))
            return self._write(name, table, rows, batch, partitions)

    def _read(self, name: str, table: _TableMetadata) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        paths = [f"{self._home(name)}/{write.folder}" for write in table.writes]
        if not (table.partition_by or table.buckets):
            return read_files(self.spark, paths, table.file_format, schema)
        df, *later_dfs = (
            read_files(self.spark, path, table.file_format, schema, table.buckets)
            for path in paths
        )
        for write, added_df in zip(table.writes[1:], later_dfs):
            if write.replaced_partitions:
                df = df.where(
                    ~col(table.partition_by)
                    .isin(write.replaced_partitions)
                    .eqNullSafe(True)
                )
            df = df.unionByName(added_df)
        return df.select(*schema.names)

    def _write(
        self,
        name: str,
        table: _TableMetadata,
        rows: Rows,
        batch: int | None,
        partitions: Sequence[str | int] = (),
        size: Column | None = None,
    ) -> int:
        """Commit a new table version consisting of the writes in ``table`` plus ``rows``."""
        with self.lock(name):
            previous_writes = self._writes(name)
            if batch is not None and any(
                write.batch >= batch
                for write in previous_writes
                if write.batch is not None
            ):
                return 0
            number = previous_writes[-1].number + 1 if previous_writes else 1
            size_metric = (
                {}
                if size is None or table.size is None
                else {"size": size + table.size}
            )
            dir_name, metrics = self._fill_folder(
                name, table, number, rows, **size_metric
            )
            writes = [
                *table.writes,
                _WriteEntry(dir_name, number, batch, list(partitions)),
            ]
            new_metadata = replace(
                table,
                size=metrics.get("size"),
                writes=self._squashed(name, table, writes),
            )
            filesystem.write_bytes(
                self.spark,
                self._marker(name, number),
                json.dumps(asdict(new_metadata)).encode(),
            )
            return metrics["rows"]

    def _squashed(
        self, name: str, table: _TableMetadata, writes: list[_WriteEntry]
    ) -> list[_WriteEntry]:
        number, span = writes[-1].number, 1
        while number % (span * _SQUASHED_AT_ONCE) == 0:
            span *= _SQUASHED_AT_ONCE
        if (
            len(
                writes_to_compact := [
                    write for write in writes if write.number > number - span
                ]
            )
            == 1
        ):
            return writes
        df = self._read(name, replace(table, writes=writes_to_compact, buckets=None))
        if table.buckets:
            df = df.repartition(table.buckets.count, table.buckets.column)
        dir_name, _ = self._fill_folder(name, table, number, df)
        batch = max(
            (write.batch for write in writes_to_compact if write.batch is not None),
            default=None,
        )
        replaced_partitions = sorted(
            {
                partition
                for write in writes_to_compact
                for partition in write.replaced_partitions
            }
        )
        return [
            *writes[: -len(writes_to_compact)],
            _WriteEntry(dir_name, number, batch, replaced_partitions),
        ]

    def _fill_folder(
        self,
        name: str,
        table: _TableMetadata,
        number: int,
        rows: Rows,
        **metrics: Column,
    ) -> tuple[str, dict]:
        dir_name = f"{number:010d}-{uuid.uuid4().hex[:12]}"
        write_args = (
            f"{self._home(name)}/{dir_name}",
            table.file_format,
            table.partition_by,
            table.buckets,
        )
        if isinstance(rows, DataFrame):
            return dir_name, write_with_metrics(
                rows,
                lambda df: write_files(df, *write_args),
                rows=count("*"),
                **metrics,
            )
        filesystem.write_bytes(
            self.spark, f"{write_args[0]}/records.parquet", _to_parquet_bytes(rows)
        )
        return dir_name, {"rows": rows.num_rows}

    def _latest(self, name: str) -> _TableMetadata | None:
        """Return the latest metadata. Markers are numbered without gaps, so exponential search needs few probes."""

        def is_missing(number: int) -> bool:
            return not filesystem.is_file(self.spark, self._marker(name, number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            return None
        latest_number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return self._parsed(self._marker(name, latest_number))

    def _writes(self, name: str) -> list[_WriteEntry]:
        return table.writes if (table := self._latest(name)) else []

    def _parsed(self, marker_path: str) -> _TableMetadata:
        table = _TableMetadata(
            **json.loads(filesystem.read_bytes(self.spark, marker_path))
        )
        buckets = table.buckets and BucketSpec(*table.buckets)
        return replace(
            table,
            buckets=buckets,
            writes=[_WriteEntry(*write) for write in table.writes],
        )

    def _names_in(self, directory: str) -> list[str]:
        return sorted(
            self._parsed(path).name
            for path in filesystem.glob(self.spark, f"{directory}/*/_finished/1")
        )

    def _found(self, name: str) -> str:
        return name if self.exists(name) else InternalTableName(name)

    def _home(self, name: str) -> str:
        return f"{self.root}/{'_bookkeeping/' if isinstance(name, InternalTableName) else ''}{_folder_name(name)}"

    def _marker(self, name: str, number: int) -> str:
        return f"{self._home(name)}/_finished/{number}"


def _folder_name(name: str) -> str:
    """Return the lowercased name. Names that are not path-safe are sanitised and given a hash suffix to stay unique."""
    if _SAFE_NAME_PATTERN.fullmatch(lower_name := ascii_lower_str(name)):
        return lower_name
    return f"table-{re.sub('[^a-z0-9]', '_', lower_name)[:60]}-{hashlib.sha256(lower_name.encode()).hexdigest()[:32]}"


def _align_schema(
    table: _TableMetadata, rows: Rows, add_columns: bool
) -> tuple[_TableMetadata, Rows]:
    stored_schema = StructType.fromJson(table.schema)
    new_columns = [
        column for column in _get_schema(rows) if column.name not in stored_schema.names
    ]
    if new_columns and not add_columns:
        raise ValueError(
            f"Table {table.name!r} has no column {', '.join(column.name for column in new_columns)}"
        )
    schema = StructType([*stored_schema, *new_columns])
    return replace(table, schema=schema.jsonValue()), (
        rows.to(schema) if isinstance(rows, DataFrame) else rows
    )


def _get_schema(rows: Rows) -> StructType:
    if isinstance(rows, DataFrame):
        return rows.schema.toNullable()
    return from_arrow_schema(rows.schema, prefer_timestamp_ntz=True)


def _to_parquet_bytes(arrow_table: pa.Table) -> bytes:
    buffer = pa.BufferOutputStream()
    pq.write_table(arrow_table, buffer)
    return buffer.getvalue().to_pybytes()
