"""Remove long repeated substrings using run-length indexes over content-defined shards.

A window is ``min_length`` consecutive bytes. Its anchor (minimizer) is the smallest hash among its substrings of a
fixed, shorter length, so identical windows have the same anchor regardless of position. Texts are split into
overlapping chunks whose windows share an anchor, and chunks are sharded by anchor. Each shard's index therefore sees
every occurrence of its windows. Hashes are used only for partitioning; matching always compares bytes.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_sort,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    least,
    lit,
    octet_length,
    struct,
    substring,
    transform,
    zip_with,
)

from cityloom.functions.columns import column
from cityloom.llm.arrays import (
    chunk_slices,
    segment_indices,
    run_offsets,
    run_start_mask,
    find_true_runs,
)
from cityloom.llm.batches import flatten_bytes, map_groups, text_slices
from cityloom.llm.hashing import RollingHasher
from cityloom.llm.rows import row_key, with_sparse_lookup
from cityloom.llm.run_index import RunIndex
from cityloom.llm.sparse_joins import left_join_sparse
from cityloom.operators.relational import materialize_lookup
from cityloom.runtime import materialize, spread, stores_result

SHARD_BYTES = 2**18

_KEY_TYPE = "struct<id: bigint, hash: bigint>"


def with_repeats_removed(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    min_length: int = 400,
    max_anchor_bytes: int = 2**20,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and repeats within a document. Matches never cross document
    boundaries. Adds ``removed_spans`` (the maximal removed ranges, as end-exclusive UTF-8 byte offsets) and
    ``kept_bytes`` (the remaining content, as binary because a span may end inside a character).

    Null text is treated as empty, and text shorter than ``min_length`` is kept intact. Duplicate rows count as repeats;
    ids may be null or non-unique. An anchor whose distinct chunks exceed ``max_anchor_bytes`` is split using longer
    anchors. Empty input produces empty output. Existing columns with the output names are replaced.
    """
    if min_length < 2:
        raise ValueError(f"A repeat must be at least 2 bytes long, not {min_length}")
    content = coalesce(column(text_column), lit("")).cast("binary")
    key = row_key(id_column, content)
    texts = docs.select(key.alias("key"), content.alias("content"))
    spans = _find_repeated_spans(
        texts, Anchors(min_length, slack=min_length * 4 // 5), max_anchor_bytes
    )

    def build_columns(match: Column) -> dict[str, Column]:
        removed = coalesce(match["spans"], array())
        return {
            "removed_spans": removed,
            "kept_bytes": _bytes_outside(content, removed),
        }

    return with_sparse_lookup(docs, key, spans, build_columns)


@dataclass(frozen=True)
class Anchors:
    """Chunks text by anchors of ``window - slack`` bytes. Less slack gives shorter chunks and fewer per anchor."""

    window: int
    slack: int

    def longer(self) -> "Anchors":
        """Return longer anchors. At zero slack the anchor is the whole window, so only identical chunks share one."""
        return Anchors(self.window, self.slack // 8)

    def locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each chunk's offsets and anchor. A chunk whose anchor recurs within it counts as two ``copies``."""
        for texts, chunks in self._pieces(batches):
            locations = {name: chunks[name] for name in ("start", "end", "anchor")}
            copies = chunks["recurs"].astype(np.int64) + 1
            yield pa.record_batch(
                {"key": texts["key"].take(chunks["row"]), **locations, "copies": copies}
            )

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split spans into chunks with their content and digest. ``start`` is an offset into the source text."""
        for texts, chunks in self._pieces(batches):
            contents, source_rows = texts["content"].to_pylist(), texts.drop_columns(
                "content"
            ).take(chunks["row"])
            locations = zip(
                *(chunks[name].tolist() for name in ("row", "start", "end"))
            )
            chunk_bytes = [contents[row][start:end] for row, start, end in locations]
            yield pa.record_batch(
                {
                    "key": source_rows["key"],
                    "start": source_rows["start"].to_numpy() + chunks["start"],
                    "copies": source_rows["copies"],
                    "anchor": chunks["anchor"],
                    "digest": pa.array(
                        [hashlib.sha256(chunk).digest()[:16] for chunk in chunk_bytes],
                        pa.binary(),
                    ),
                    "content": pa.array(chunk_bytes, pa.binary()),
                }
            )

    def _pieces(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, dict[str, np.ndarray]]]:
        hasher = RollingHasher()
        for batch in batches:
            for rows in text_slices(batch["content"]):
                yield batch[rows], self._split(
                    *flatten_bytes(batch["content"][rows]), hasher
                )

    def _split(
        self, data: np.ndarray, offsets: np.ndarray, hasher: RollingHasher
    ) -> dict[str, np.ndarray]:
        """Split texts of at least one window at each anchor change, with at most ``window`` windows per chunk."""
        hashes = hasher.windows(data, self.window - self.slack).view(np.int64)
        anchors = _sliding_minimum(hashes, self.slack + 1)
        is_run_start = run_start_mask(anchors)
        past_last_window = offsets[1:] - self.window + 1
        is_run_start[offsets[:-1]] = is_run_start[past_last_window[:-1]] = True
        runs = run_offsets(is_run_start)
        rows = np.searchsorted(offsets, runs[:-1], side="right") - 1

        # Identical windows within a run imply periodic text, so the anchor persists after its first occurrence
        # leaves the window.
        repeat_positions = np.flatnonzero(
            (hashes[: len(anchors) - 1] == anchors[:-1]) & ~is_run_start[1:]
        )
        has_repeat = np.diff(np.searchsorted(repeat_positions, runs)) > 0

        run, part = segment_indices(
            np.where(
                runs[:-1] < past_last_window[rows], -(-np.diff(runs) // self.window), 0
            )
        )
        starts = runs[run] + part * self.window
        text_starts = offsets[rows[run]]
        ends = np.minimum(starts + self.window, runs[run + 1]) + self.window - 1
        locations = {
            "row": rows[run],
            "start": starts - text_starts,
            "end": ends - text_starts,
        }
        return locations | {"anchor": anchors[starts], "recurs": has_repeat[run]}


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


@stores_result
def _find_repeated_spans(
    texts: DataFrame, anchors: Anchors, max_anchor_bytes: int
) -> DataFrame:
    candidates = _find_candidate_spans(
        spread(texts).filter(octet_length("content") >= anchors.window), anchors
    )
    spans = _merged(_matches(candidates, anchors, max_anchor_bytes))
    return spans.groupBy("key").agg(
        array_sort(collect_list(struct("start", "end"))).alias("spans")
    )


@stores_result
def _find_candidate_spans(texts: DataFrame, anchors: Anchors) -> DataFrame:
    """Return the spans whose anchors occur more than once. Other windows cannot repeat, so they are not shuffled."""
    schema = f"key {_KEY_TYPE}, start bigint, end bigint, anchor bigint, copies bigint"
    chunks = materialize(texts.mapInArrow(anchors.locate, schema))
    repeated_anchors = (
        chunks.groupBy("anchor")
        .agg(F.sum("copies").alias("total"))
        .filter(col("total") > 1)
    )
    spans = _merged(
        chunks.join(
            materialize_lookup(repeated_anchors.select("anchor")), "anchor", "semi"
        )
    )
    spans_by_key = materialize(
        spans.groupBy("key").agg(collect_list(struct("start", "end")).alias("spans"))
    )
    joined = left_join_sparse(texts, "key", spans_by_key, "suspect").select(
        "key", "content", inline("suspect.spans")
    )
    content = _bytes_between(col("content"), col("start"), col("end"))
    return joined.select(
        "key", "start", lit(1).cast("bigint").alias("copies"), content.alias("content")
    )


def _matches(
    candidates: DataFrame, anchors: Anchors, max_anchor_bytes: int
) -> DataFrame:
    """Return the possibly overlapping spans (``key``, ``start``, ``end``) covered by repeated windows.

    Chunks are deduplicated before the shuffle and indexed at most twice, since two copies suffice to detect a repeat.
    """
    key_type = candidates.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, start bigint, copies bigint, anchor bigint, digest binary, content binary"
    chunks = materialize(candidates.mapInArrow(anchors.cut, schema))
    capped_copies = least(F.sum("copies"), lit(2)).alias("copies")
    distinct = materialize(
        chunks.groupBy("anchor", col("digest").alias("key"), "content").agg(
            capped_copies
        )
    )

    anchor_sizes = distinct.groupBy("anchor").agg(
        F.sum(octet_length("content") * col("copies")).alias("bytes")
    )
    skewed_anchors = materialize_lookup(
        anchor_sizes.filter(col("bytes") > max_anchor_bytes).select("anchor")
    )
    if anchors.slack == 0 or skewed_anchors.isEmpty():
        matches = _indexed_matches(distinct, anchors.window)
    else:
        skewed_chunks = (
            distinct.join(skewed_anchors, "anchor", "semi")
            .withColumn("start", lit(0))
            .drop("anchor")
        )
        matches = _indexed_matches(
            distinct.join(skewed_anchors, "anchor", "anti"), anchors.window
        )
        matches = matches.unionByName(
            _matches(skewed_chunks, anchors.longer(), max_anchor_bytes)
        )

    matches = materialize_lookup(matches.toDF("digest", "from", "to"))
    start = col("start") + col("from")
    end = col("start") + col("to")
    return chunks.join(matches, "digest").select(
        "key", start.alias("start"), end.alias("end")
    )


def _indexed_matches(chunks: DataFrame, min_length: int) -> DataFrame:
    def find_repeats(
        batch: pa.RecordBatch, anchors: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        sizes = (
            pc.binary_length(batch["content"]).to_numpy() * batch["copies"].to_numpy()
        )
        for anchor_slice in chunk_slices(
            np.add.reduceat(sizes, anchors[:-1]), SHARD_BYTES
        ):
            shard = batch[anchors[anchor_slice.start] : anchors[anchor_slice.stop]]
            copies = shard["copies"].to_numpy()
            rows, copy_ids = segment_indices(copies)
            data, offsets = flatten_bytes(shard["content"].take(rows))
            starts, ends = find_true_runs(
                RunIndex(data, offsets).matching_statistics() >= min_length
            )
            chunk_ids = np.searchsorted(offsets, starts, side="right") - 1
            spans = {
                "start": starts - offsets[chunk_ids],
                "end": ends - offsets[chunk_ids] + min_length - 1,
            }
            yield pa.record_batch(
                {"key": shard["key"].take(rows[chunk_ids]), **spans}
            ).filter(copy_ids[chunk_ids] == 0)

    return map_groups(
        chunks, ["anchor"], find_repeats, "key binary, start bigint, end bigint"
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = coalesce(col("start") > prev_max_end, lit(True))
    flagged = (
        spans.select("key", "start", "end").distinct().withColumn("opens", is_run_start)
    )
    runs = flagged.withColumn("run", count_if("opens").over(window_spec)).groupBy(
        "key", "run"
    )
    return runs.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "run"
    )


def _bytes_between(content: Column, start: Column, end: Column) -> Column:
    return substring(content, (start + 1).cast("int"), (end - start).cast("int"))


def _bytes_outside(content: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], lit(0).cast("bigint"))
    ends = array_append(spans["start"], octet_length(content).cast("bigint"))

    def extract_gaps(bound_content: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: _bytes_between(bound_content, start, end).cast("string"),
        )

    # Bind the content to a lambda argument so it is evaluated once instead of once per gap.
    return array_join(transform(array(content), extract_gaps)[0], "").cast("binary")
