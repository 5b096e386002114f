"""Split CSV files into records in parallel, even when quoted fields contain line breaks.

A task that starts mid-file cannot tell whether it is inside quotes, so the first pass scans each input split from
both possible start states and reports the end state for each. A prefix scan over those reports, one per split, resolves
each split's actual state. The second pass then splits on line breaks outside quotes. Only fragments of records that
cross split boundaries are shuffled.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cityloom.runtime import (
    materialize,
    materialize_with_metrics,
    create_isolated_session,
)

_MAX_REPORTED_FILES = 20
_IS_FIELD_TERMINATOR = np.isin(np.arange(256), list(b",\r\n"))

_SPLIT_KEY_FIELDS = {"file": pa.int64(), "split": pa.int64()}
_QUOTE_STATE_TYPE = pa.struct(
    dict.fromkeys(("inside", "ends_record", "broken"), pa.bool_())
)
# `outcomes` holds a split's end state for each start state: outside quotes, then inside quotes.
_SPLIT_REPORT_SCHEMA = pa.schema(
    _SPLIT_KEY_FIELDS
    | {"has_text": pa.bool_(), "outcomes": pa.list_(_QUOTE_STATE_TYPE)}
)
# If a split starts mid-record, `continues` is the earlier split in which that record began.
_SPLIT_STATE_SCHEMA = pa.schema(
    _SPLIT_KEY_FIELDS
    | {"continues": pa.int64()}
    | dict.fromkeys(("has_header", "is_cut", "broken"), pa.bool_())
)
# `began` is set only on fragments of records that cross split boundaries.
_RECORD_FRAGMENT_SCHEMA = pa.schema(
    _SPLIT_KEY_FIELDS
    | {"began": pa.int64(), "is_header": pa.bool_(), "record": pa.binary()}
)
_CHUNK_SCHEMA = pa.schema(
    _SPLIT_KEY_FIELDS
    | {"began": pa.int64(), "offset": pa.int64(), "content": pa.binary()}
)


class UnclosedQuoteError(ValueError):
    """Raised when a quoted field is not closed, making later record boundaries ambiguous."""


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the text of each non-blank ``record``, with ``is_header`` marking the first in each file.

    Raises ``UnclosedQuoteError`` if a file ends inside quotes, or a multiline quoted value closes mid-field.
    """
    scan_df, lines_df = _scan_lines(spark, path)
    states_df = _entries(lines_df, _scan_quotes)
    states_df, metrics = materialize_with_metrics(
        states_df, broken=count_if("broken"), cut=count_if("is_cut")
    )
    if metrics["broken"]:
        malformed_file_keys = [
            state.file for state in states_df.where("broken").take(_MAX_REPORTED_FILES)
        ]
        path_rows = (
            scan_df.where(file_key().isin(malformed_file_keys))
            .select("_metadata.file_path")
            .distinct()
            .collect()
        )
        raise UnclosedQuoteError(
            f"A quoted field is not closed in {', '.join(sorted(row.file_path for row in path_rows))}"
        )

    # At most one row per split is broadcast, which costs less than planning the scan. The join preserves line order.
    annotated_df = lines_df.join(broadcast(states_df), list(_SPLIT_KEY_FIELDS), "left")
    annotated_df = annotated_df.withColumn(
        "has_header", coalesce("has_header", col("split") == 0)
    ).drop("broken")
    fragments_df = annotated_df.mapInArrow(
        _extract_record_fragments, from_arrow_schema(_RECORD_FRAGMENT_SCHEMA)
    )
    records_df = fragments_df.where(col("began").isNull()).select(
        "is_header", col("record").cast("string")
    )
    if not metrics["cut"]:
        return records_df
    cross_split_df = (
        annotated_df.where("is_cut")
        .mapInArrow(_extract_record_fragments, fragments_df.schema)
        .dropna(subset="began")
    )
    sorted_fragments = array_sort(collect_list(struct("split", "record")))[
        "record"
    ].cast("array<string>")
    reassembled_df = cross_split_df.groupBy("file", "began").agg(
        F.max("is_header"), array_join(sorted_fragments, "")
    )
    return records_df.union(reassembled_df.drop("file", "began"))


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read files as chunks of complete records, for parsers that treat only LF and CRLF as line endings.

    ``file`` is the ``file_key``; concatenating ``content`` in ``place`` order reproduces the file's lines. A file with
    an unclosed quote yields a single chunk with null content.
    """
    _, lines_df = _scan_lines(spark, path)
    states_df = materialize(_entries(lines_df, _scan_quotes_lf))
    malformed_df = states_df.where("broken").select("file")
    annotated_df = lines_df.join(
        broadcast(states_df), list(_SPLIT_KEY_FIELDS), "left"
    ).join(broadcast(malformed_df), "file", "anti")
    schema = from_arrow_schema(_CHUNK_SCHEMA)
    position = struct("split", "offset")
    within_split_df = annotated_df.mapInArrow(_extract_chunks, schema).where(
        col("began").isNull()
    )
    cross_split_df = (
        annotated_df.where("is_cut")
        .mapInArrow(_extract_chunks, schema)
        .dropna(subset="began")
    )
    sorted_fragments = array_sort(collect_list(struct("split", "content")))[
        "content"
    ].cast("array<string>")
    reassembled_df = cross_split_df.groupBy("file", "began").agg(
        F.min(position), array_join(sorted_fragments, "").cast("binary")
    )
    chunks_df = within_split_df.select(
        "file", position.alias("place"), "content"
    ).union(reassembled_df.drop("began"))
    start_position = struct(lit(0).alias("split"), lit(0).alias("offset"))
    return chunks_df.unionByName(
        malformed_df.distinct().withColumn("place", start_position),
        allowMissingColumns=True,
    )


def file_key() -> Column:
    """Return a hash of the file path that identifies each row's source file in a file scan."""
    return xxhash64("_metadata.file_path")


def _scan_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the text scan and a DataFrame of its lines as bytes, keyed by file and split."""
    # Both passes must get the same splits, even if the cluster or the caller's settings change in between.
    pinned_conf = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    scan_df = create_isolated_session(spark, pinned_conf).read.text(path, lineSep="\n")
    line = concat("value", lit("\n")).cast("binary")
    return scan_df, scan_df.select(file_key(), "_metadata.file_block_start", line).toDF(
        *_SPLIT_KEY_FIELDS, "line"
    )


def _entries(lines_df: DataFrame, scan_fn: Callable) -> DataFrame:
    reports_df = lines_df.mapInArrow(
        lambda batches: _build_split_reports(batches, scan_fn),
        from_arrow_schema(_SPLIT_REPORT_SCHEMA),
    )
    return reports_df.groupBy("file").applyInArrow(
        _resolve_split_states, from_arrow_schema(_SPLIT_STATE_SCHEMA)
    )


class _QuoteScanResult(NamedTuple):
    """Offsets just past each unquoted line break, the final quote state, and whether quoting is malformed."""

    record_ends: np.ndarray
    inside: bool
    broken: bool


def _scan_quotes(data: np.ndarray, inside: bool) -> _QuoteScanResult:
    """Scan complete lines for record boundaries, starting from the given quote state.

    An even-length run of quotes leaves the state unchanged. An odd-length run toggles it at the start of a field;
    elsewhere it either closes the field or is literal text, so the resulting state is outside quotes.
    """
    quote_offsets = np.flatnonzero(data == ord('"'))
    run_indices = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
    run_lengths = np.diff(run_indices, append=len(quote_offsets))
    run_starts = quote_offsets[run_indices[run_lengths % 2 == 1]]
    run_lengths = run_lengths[run_lengths % 2 == 1]
    is_toggle = _IS_FIELD_TERMINATOR[data[run_starts - 1]]
    toggle_counts = np.cumsum(is_toggle) + inside
    in_quotes = np.append(
        inside,
        (toggle_counts - np.maximum.accumulate(toggle_counts * ~is_toggle)) % 2 == 1,
    )

    line_breaks = np.flatnonzero((data == ord("\n")) | (data == ord("\r")))
    next_runs = np.searchsorted(run_starts, line_breaks)
    closing_runs = next_runs[in_quotes[next_runs] & (next_runs < len(run_starts))]
    is_malformed = not _IS_FIELD_TERMINATOR[
        data[run_starts[closing_runs] + run_lengths[closing_runs]]
    ].all()
    return _QuoteScanResult(
        line_breaks[~in_quotes[next_runs]] + 1, bool(in_quotes[-1]), is_malformed
    )


def _scan_quotes_lf(data: np.ndarray, inside: bool) -> _QuoteScanResult:
    """Run ``_scan_quotes``, treating a carriage return as literal text unless a line feed follows it."""
    is_bare_cr = (data == ord("\r")) & (np.roll(data, -1) != ord("\n"))
    record_ends, inside, is_malformed = _scan_quotes(
        np.where(is_bare_cr, np.uint8(ord(" ")), data), inside
    )
    return _QuoteScanResult(
        record_ends[data[record_ends - 1] == ord("\n")], inside, is_malformed
    )


def _iter_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[np.ndarray]]]:
    """Group a task's batches by split, yielding each split's metadata and its bytes in segments of complete lines."""

    def iter_segments() -> Iterator[tuple[dict, np.ndarray]]:
        for batch in filter(len, batches):
            key_changed = np.any(
                [np.diff(batch[name].to_numpy()) for name in _SPLIT_KEY_FIELDS], axis=0
            )
            lines = batch["line"].cast(pa.large_binary())
            _, offsets, data = lines.buffers()
            offsets = np.frombuffer(offsets, np.int64)[lines.offset :]
            data = np.frombuffer(data, np.uint8)
            for start, end in pairwise(
                [0, *(np.flatnonzero(key_changed) + 1), len(batch)]
            ):
                yield batch.drop_columns("line").slice(start, 1).to_pylist()[0], data[
                    offsets[start] : offsets[end]
                ]

    return (
        (split, map(itemgetter(1), group))
        for split, group in groupby(iter_segments(), itemgetter(0))
    )


def _build_split_reports(
    batches: Iterator[pa.RecordBatch], scan_fn: Callable
) -> Iterator[pa.RecordBatch]:
    for split, segments in _iter_splits(batches):
        has_text = False
        outcomes = [(False, False, False), (True, False, False)]
        for data in segments:
            has_text |= bool(data.max() > ord(" "))
            for start_state, (inside, ends_record, is_malformed) in enumerate(outcomes):
                record_ends, inside, is_segment_malformed = scan_fn(data, inside)
                outcomes[start_state] = (
                    inside,
                    ends_record or len(record_ends) > 0,
                    is_malformed or is_segment_malformed,
                )
        yield pa.RecordBatch.from_pylist(
            [split | {"has_text": has_text, "outcomes": outcomes}], _SPLIT_REPORT_SCHEMA
        )


def _resolve_split_states(reports: pa.Table) -> pa.Table:
    """Resolve one file's split states with a prefix scan, omitting splits that a plain line reader would handle."""
    states, start_split, seen_text = [], None, False
    for report in reports.sort_by("split").to_pylist():
        outcome = report["outcomes"][start_split is not None]
        has_header = report["has_text"] and not seen_text
        has_partial_record = start_split is not None or outcome["inside"]
        if (
            has_partial_record
            or outcome["broken"]
            or has_header != (report["split"] == 0)
        ):
            states.append(
                report
                | outcome
                | {
                    "continues": start_split,
                    "has_header": has_header,
                    "is_cut": has_partial_record,
                }
            )
        if start_split is None or outcome["ends_record"]:
            start_split = report["split"] if outcome["inside"] else None
        seen_text |= report["has_text"]
    if start_split is not None:
        states[-1]["broken"] = True
    return pa.Table.from_pylist(states, _SPLIT_STATE_SCHEMA)


def _extract_record_fragments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def build_batch(records: pa.Array, start_split: int | None) -> pa.RecordBatch:
        key_columns = (
            pa.repeat(pa.scalar(value, pa.int64()), len(records))
            for value in (*map(split.get, _SPLIT_KEY_FIELDS), start_split)
        )
        return pa.record_batch(
            [*key_columns, np.arange(len(records)) < header_pending, records],
            _RECORD_FRAGMENT_SCHEMA,
        )

    for split, segments in _iter_splits(batches):
        continued_from, header_pending, partial_record = (
            split["continues"],
            split["has_header"],
            [],
        )
        inside = continued_from is not None
        for data in segments:
            record_ends, inside, _ = _scan_quotes(data, inside)
            if len(record_ends):
                record_bytes = np.concatenate(
                    [*partial_record, data[: record_ends[-1]]]
                )
                records = _slice_records(
                    record_bytes,
                    np.append(0, record_ends + len(record_bytes) - record_ends[-1]),
                )
                if continued_from is not None:
                    yield build_batch(records[:1], continued_from)
                    records, continued_from = records[1:], None
                yield build_batch(records, None)
                header_pending, partial_record, data = (
                    header_pending and not len(records),
                    [],
                    data[record_ends[-1] :],
                )
            partial_record.append(data)
        if inside:
            yield build_batch(
                pa.array([b"".join(partial_record)]),
                split["split"] if continued_from is None else continued_from,
            )


def _extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield chunks with their byte offset in the split, which is independent of batch boundaries."""
    for split, segments in _iter_splits(batches):
        offset = 0
        for start_split, content in filter(
            itemgetter(1),
            _iter_split_chunks(segments, split["split"], split["continues"]),
        ):
            yield pa.RecordBatch.from_pylist(
                [split | {"began": start_split, "offset": offset, "content": content}],
                _CHUNK_SCHEMA,
            )
            offset += len(content)


def _iter_split_chunks(
    segments: Iterator[np.ndarray], split: int, continued_from: int | None
) -> Iterator[tuple[int | None, bytes]]:
    """Yield one chunk per segment. Fragments of cross-split records are yielded separately, with their starting split."""
    inside = continued_from is not None
    partial_record = []
    for data in segments:
        record_ends, inside, _ = _scan_quotes_lf(data, inside)
        boundaries = (
            [0, *record_ends[-1:]]
            if continued_from is None
            else [0, *record_ends[:1], *record_ends[-1:]]
        )
        for start, end in pairwise(boundaries):
            yield continued_from, b"".join([*partial_record, data[start:end]])
            continued_from, partial_record = None, []
        partial_record.append(data[boundaries[-1] :])
    if inside:
        yield split if continued_from is None else continued_from, b"".join(
            partial_record
        )


def _slice_records(data: np.ndarray, boundaries: np.ndarray) -> pa.Array:
    """Slice ``data`` into records at ``boundaries``, dropping blank records and trailing line breaks."""
    buffers = [None, pa.py_buffer(boundaries.astype(np.int32)), pa.py_buffer(data)]
    records = pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers)
    return pc.binary_slice(records, 0, -1).filter(
        np.maximum.reduceat(data, boundaries[:-1]) > ord(" ")
    )
