"""Align the output of two tokenizers, A and B, on the same text by merging overlapping byte ranges.

Tokens from both are sorted by start offset while tracking the running maximum end offset. A token that starts at that
maximum begins a new group: the shortest runs of A tokens and B tokens that cover the same bytes. Every other token
overlaps the most recent token from the other tokenizer, so one linear sweep finds all links.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    inline,
    length,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from cityloom.llm.arrays import segment_indices, run_offsets, run_start_mask
from cityloom.llm.batches import (
    binary_array,
    flatten_bytes,
    list_array,
    struct_array,
    make_text_udf,
)
from cityloom.llm.rows import text_of, with_struct_fields, with_lookup
from cityloom.llm.token_streams import JointEncoder, Tokens, load_tokenizer
from cityloom.llm.vocabularies import read_vocabulary
from cityloom.operators.relational import with_join_hint
from cityloom.runtime import materialize, stores_result

ALIGN_SLICE_BYTES = 2**18
MAX_BROADCAST_PAIRS = 400_000

_SUMMARY_SCHEMA = """
    n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string,
    id_pairs array<struct<a_id: int, b_id: int, links: int>>
"""
_TOKENS_TYPE = "array<struct<id: int, start: int, end: int, group: int>>"
_SPANS_SCHEMA = f"a_tokens {_TOKENS_TYPE}, b_tokens {_TOKENS_TYPE}, links array<struct<a: int, b: int>>"
# Separator after an id in `groups`: within a side, after the A side, after the B side, and at the end of the text.
_SEPARATORS = (",", "|", ";", "")


def with_token_alignment(
    docs: DataFrame,
    path_a: str,
    path_b: str,
    text_column: str = "text",
    *,
    spans: bool = False,
) -> DataFrame:
    """Align each text's tokens from two byte-level JSON or SentencePiece tokenizer files, without a shuffle.

    Both tokenizers encode the full text with a leading space and no special tokens. Adds ``n_a``, ``n_b``,
    ``n_groups``, ``n_links`` (the number of overlapping A/B token pairs), ``groups`` (token ids formatted as
    ``a1,a2|b1;a3|b2,b3``) and ``id_pairs`` (distinct linked ``a_id``/``b_id`` pairs with their ``links`` count).
    ``spans=True`` also adds ``a_tokens`` and ``b_tokens`` (each token's group and byte offsets, counted from the
    leading space) and ``links`` (index pairs into those two lists).

    Texts that are null, empty or altered by either tokenizer produce no tokens: their counts are 0 and the other
    outputs are empty. Rows are aligned independently, so duplicate rows get identical results and empty input produces
    empty output. Existing columns with the output names are replaced.
    """
    vocab_files = [
        read_vocabulary(docs.sparkSession, path) for path in (path_a, path_b)
    ]

    def create_aligner() -> Callable[[pa.Array], pa.Array]:
        tokenizers = list(map(load_tokenizer, vocab_files))
        encoder = JointEncoder(tokenizers)
        vocab_size = max(len(tokenizer.surfaces) for tokenizer in tokenizers)
        id_strings = pa.array(
            [
                f"{token_id}{separator}"
                for token_id in range(vocab_size)
                for separator in _SEPARATORS
            ]
        )

        def align_batch(texts: pa.Array) -> pa.Array:
            alignment = Alignment.of(*encoder.encode(texts))
            fields = {
                "groups": alignment.notation(id_strings),
                "id_pairs": alignment.id_pairs(vocab_size),
            }
            return struct_array(
                **alignment.counts(), **fields, **(alignment.spans() if spans else {})
            )

        return align_batch

    align_udf = make_text_udf(
        create_aligner,
        f"{_SUMMARY_SCHEMA}, {_SPANS_SCHEMA}" if spans else _SUMMARY_SCHEMA,
        ALIGN_SLICE_BYTES,
    )
    return with_struct_fields(docs, align_udf(text_of(text_column)))


def id_pair_counts(aligned: DataFrame) -> DataFrame:
    """Build a translation table with the number of ``documents`` that link each ``a_id`` to each ``b_id``.

    ``is_best`` flags the most frequent pair for each A id, including ties.
    """
    counts = (
        aligned.select(inline("id_pairs"))
        .groupBy("a_id", "b_id")
        .agg(count("*").alias("documents"))
    )
    # Window partitions are bounded: each A id has at most one row per B id.
    return counts.withColumn(
        "is_best",
        col("documents") == F.max("documents").over(Window.partitionBy("a_id")),
    )


def with_corpus_agreement(aligned: DataFrame) -> DataFrame:
    """Score each aligned row's links against the corpus-wide ``id_pair_counts``.

    ``n_best`` counts the links whose pair is the most frequent for its A id, and ``count_sum`` sums the document
    counts of all links. Both are 0 for rows without links. Every row counts as a document regardless of its id. The
    input is materialized once, so select only the required columns first.
    """
    aliases = [
        f"column_{i}" if name != "id_pairs" else name
        for i, name in enumerate(aligned.columns)
    ]
    materialized = materialize(
        aligned.toDF(*aliases).withColumn("key", monotonically_increasing_id())
    )
    totals = _compute_agreement(materialized.select("key", "id_pairs"))
    metrics = ("n_best", "count_sum")

    def build_columns(match: Column) -> dict[str, Column]:
        return {name: zeroifnull(match[name]) for name in metrics}

    passthrough = [
        col(alias).alias(name)
        for alias, name in zip(aliases, aligned.columns)
        if name.lower() not in metrics
    ]
    return with_lookup(materialized, col("key"), totals, build_columns).select(
        *passthrough, *metrics
    )


@stores_result
def _compute_agreement(documents: DataFrame) -> DataFrame:
    """Compute agreement metrics per document. Frequent pairs are broadcast, so the shuffle join has no hot keys."""
    join_keys = ["a_id", "b_id"]
    links = col("links")
    doc_count = col("documents")
    counts = materialize(id_pair_counts(documents))
    is_common = doc_count >= _broadcast_count_threshold(counts)
    metrics = {"n_best": when(col("is_best"), links), "count_sum": links * doc_count}

    joined = documents.select("key", inline("id_pairs")).join(
        broadcast(counts.filter(is_common)), join_keys, "left"
    )
    unmatched = (
        when(doc_count.isNull(), col(name)).alias(name)
        for name in [*join_keys, "links"]
    )
    partial = materialize(
        joined.groupBy("key", *unmatched).agg(
            *(F.sum(v).alias(n) for n, v in metrics.items())
        )
    )
    rare = partial.join(
        with_join_hint(counts.filter(~is_common)), join_keys
    ).withColumns(metrics)
    combined = (
        partial.filter(links.isNull())
        .select("key", *metrics)
        .union(rare.select("key", *metrics))
    )
    return combined.groupBy("key").agg(*(F.sum(name).alias(name) for name in metrics))


def _broadcast_count_threshold(counts: DataFrame) -> int:
    """Return the smallest power-of-two count threshold that selects at most ``MAX_BROADCAST_PAIRS`` pairs."""
    total_pairs = 0
    for bit_length, pair_count in sorted(
        counts.groupBy(length(F.bin("documents"))).count().collect(), reverse=True
    ):
        if (total_pairs := total_pairs + pair_count) > MAX_BROADCAST_PAIRS:
            return 2**bit_length
    return 1


class Alignment(NamedTuple):
    """Groups and links for a batch of texts, stored as indices into the flattened A and B token arrays.

    Group ``g`` spans the tokens from ``a_groups[g]`` and ``b_groups[g]`` up to the start of the next group.
    """

    a: Tokens
    b: Tokens
    a_groups: np.ndarray
    b_groups: np.ndarray
    a_links: np.ndarray
    b_links: np.ndarray

    @classmethod
    def of(cls, a: Tokens, b: Tokens) -> "Alignment":
        """Align two token sequences that cover the same bytes."""
        starts = np.concatenate((a.edges[:-1], b.edges[:-1]))
        ends = np.concatenate((a.edges[1:], b.edges[1:]))
        is_b = np.repeat([False, True], [len(a.ids), len(b.ids)])
        order = np.lexsort((is_b, starts))
        is_group_start = np.ones(len(order), bool)
        is_group_start[1:] = starts.take(order[1:]) >= np.maximum.accumulate(
            ends.take(order[:-1])
        )

        b_running_count = np.cumsum(is_b.take(order))
        group_starts = np.flatnonzero(is_group_start)
        link_positions = np.flatnonzero(~is_group_start)
        b_groups = b_running_count.take(group_starts)
        b_links = b_running_count.take(link_positions) - 1
        groups = np.append(group_starts - b_groups, len(a.ids)), np.append(
            b_groups, len(b.ids)
        )
        return cls(a, b, *groups, link_positions - b_links - 1, b_links)

    def counts(self) -> dict[str, np.ndarray]:
        """Return the token, group and link counts for each text."""
        offsets = (
            self.a.bounds,
            self.b.bounds,
            self._group_bounds(),
            self._link_bounds(),
        )
        return dict(zip(("n_a", "n_b", "n_groups", "n_links"), map(np.diff, offsets)))

    def notation(self, id_strings: pa.Array) -> pa.Array:
        """Serialize each text's groups to a string. ``id_strings`` holds every combination of id and separator."""
        a = self.a.ids * len(_SEPARATORS)
        b = self.b.ids * len(_SEPARATORS)
        a[self.a_groups[1:] - 1] += _SEPARATORS.index("|")
        b[self.b_groups[1:] - 1] += _SEPARATORS.index(";")
        b[np.unique(self.b.bounds)[1:] - 1] += _SEPARATORS.index(
            ""
        ) - _SEPARATORS.index(";")
        string_indices = np.empty(len(a) + len(b), np.int32)
        string_indices[
            np.arange(len(a)) + np.repeat(self.b_groups[:-1], np.diff(self.a_groups))
        ] = a
        string_indices[
            np.arange(len(b)) + np.repeat(self.a_groups[1:], np.diff(self.b_groups))
        ] = b
        data, offsets = flatten_bytes(id_strings.take(string_indices))
        return binary_array(data, offsets[self.a.bounds + self.b.bounds]).view(
            pa.string()
        )

    def id_pairs(self, vocab_size: int) -> pa.Array:
        """Return each text's distinct linked id pairs and their link counts. Ids must be below ``vocab_size``."""
        bits = vocab_size.bit_length()
        text_ids = np.arange(len(self.a.bounds))
        link_text_ids = np.repeat(text_ids[:-1], np.diff(self._link_bounds()))
        keys = np.sort(
            (((link_text_ids << bits) | self.a.ids.take(self.a_links)) << bits)
            | self.b.ids.take(self.b_links)
        )
        runs = run_offsets(run_start_mask(keys))
        keys, mask = keys.take(runs[:-1]), (1 << bits) - 1
        pairs = struct_array(
            a_id=(keys >> bits) & mask, b_id=keys & mask, links=np.diff(runs)
        )
        return list_array(pairs, np.searchsorted(keys, text_ids << 2 * bits))

    def spans(self) -> dict[str, pa.Array]:
        """Return each text's tokens and links, with offsets and indices relative to the start of that text."""

        def to_relative(
            values: np.ndarray, bases: np.ndarray, offsets: np.ndarray
        ) -> np.ndarray:
            return values - np.repeat(bases[:-1], np.diff(offsets))

        def build_token_lists(side: Tokens, groups: np.ndarray) -> pa.Array:
            start = to_relative(side.edges[:-1], side.edges[side.bounds], side.bounds)
            group = to_relative(
                segment_indices(np.diff(groups))[0], self._group_bounds(), side.bounds
            )
            token_structs = struct_array(
                id=side.ids, start=start, end=start + np.diff(side.edges), group=group
            )
            return list_array(token_structs, side.bounds)

        offsets = self._link_bounds()
        a = to_relative(self.a_links, self.a.bounds, offsets)
        b = to_relative(self.b_links, self.b.bounds, offsets)
        return {
            "a_tokens": build_token_lists(self.a, self.a_groups),
            "b_tokens": build_token_lists(self.b, self.b_groups),
            "links": list_array(struct_array(a=a, b=b), offsets),
        }

    def _group_bounds(self) -> np.ndarray:
        return np.searchsorted(self.a_groups, self.a.bounds)

    def _link_bounds(self) -> np.ndarray:
        return np.searchsorted(self.a_links, self.a.bounds)
