"""Count tokens per document and per field or section, encoding each document once.

Encoding sections separately would give incorrect counts because tokens can cross section boundaries. Instead, each
token is mapped to its character span and joined to the section spans. Both sides of this interval join belong to the
same document, so it runs as a binary search within the task and needs no shuffle.
"""

import base64
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, concat_ws, length, lit, struct

from cityloom.llm.arrays import offsets_from_sizes
from cityloom.llm.batches import flatten_bytes, list_array, struct_array, text_slices
from cityloom.llm.rows import text_of, with_struct_fields
from cityloom.llm.vocabularies import read_vocabulary

# Pre-tokenization pattern for the public 50k byte-level BPE vocabularies. Consuming whitespace 256 characters at a
# time gives the same matches but prevents a regex stack overflow on very long runs.
BYTE_BPE_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|(?>\s{256})*\s+(?!\S)|\s+"""

# Section patterns that cover a text without gaps or overlaps. Each section includes its trailing whitespace.
LINE_PATTERN = r"(?P<line>[^\n]*\n+|[^\n]+)"
SENTENCE_PATTERN = r"(?P<sentence>(?=[\s\S])(?:[^.!?\n]++|[.!?]++(?=\S))*+[.!?]*\s*)"

# Each rule selects the character offset used to attribute a token to a section.
ATTRIBUTION_RULES = {
    "first": lambda starts, ends: starts,
    "middle": lambda starts, ends: (starts + ends) // 2,
    "last": lambda starts, ends: ends - 1,
}

_SPANS_TYPE = "array<struct<name: string, start: bigint, end: bigint>>"
_RESULT_SCHEMA = """
    n_tokens bigint, n_crossing bigint, n_unassigned bigint,
    sections array<struct<name: string, start: bigint, end: bigint, n_tokens: bigint>>
"""


def with_token_counts(
    docs: DataFrame,
    ranks_path: str,
    text: Column | str = "text",
    sections: Column | str = LINE_PATTERN,
    *,
    rule: str = "middle",
    split_pattern: str = BYTE_BPE_PATTERN,
) -> DataFrame:
    """Count each text's tokens using a byte-level BPE rank file and attribute them to sections.

    ``sections`` is either a regex whose matches define the sections, named after the matching group, or a column of
    (name, start, end) structs with end-exclusive code point offsets, as returned by ``concat_fields_with_spans``.
    Each token counts in full towards every section containing the character selected by ``rule``: first, last or
    middle. The middle rule favours the section holding most of the token; ties go to the later section.

    Adds ``n_tokens``, ``sections`` (each with its own ``n_tokens``), ``n_crossing`` (tokens that cross a section
    boundary) and ``n_unassigned`` (tokens attributed to no section). Sections may overlap; if they do not, the section
    counts and ``n_unassigned`` sum to the total. Null text has no tokens, a null list has no sections, and special
    token strings are encoded as plain text. Spans are clipped to the text, null offsets default to 0, and reversed
    spans are empty. Each text is encoded in full and independently, so duplicate rows get identical results and empty
    input produces empty output. Existing columns with the output names are replaced.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(
            f"The rule must be one of {', '.join(ATTRIBUTION_RULES)}, not {rule!r}"
        )
    rank_file = read_vocabulary(docs.sparkSession, ranks_path)
    pattern = re.compile(sections) if isinstance(sections, str) else None

    def count_tokens(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        tokenizer = OffsetTokenizer(rank_file, split_pattern)
        for texts, input_spans in batches:
            for rows in text_slices(texts):
                strings = texts[rows].to_pylist()
                spans = (
                    _matches(pattern, strings, input_spans.type)
                    if pattern
                    else input_spans[rows]
                )
                yield _attribute_tokens(
                    *tokenizer.token_spans(texts[rows]),
                    offsets_from_sizes(list(map(len, strings))),
                    spans,
                    rule,
                )

    spans = (lit(None) if pattern else sections).cast(_SPANS_TYPE)
    return with_struct_fields(
        docs, arrow_udf(count_tokens, _RESULT_SCHEMA)(text_of(text), spans)
    )


def concat_fields_with_spans(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate text columns and return the combined text and each field's span. Nulls are treated as empty."""
    spans, start = [], lit(0)
    for name in fields:
        end = start + length(text_of(name))
        spans.append(
            struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return concat_ws(separator, *map(text_of, fields)), array(*spans)


class OffsetTokenizer:
    """A byte-level BPE tokenizer that returns the character offsets of its tokens."""

    def __init__(self, rank_file: bytes, split_pattern: str):
        entries = (line.split() for line in rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._byte_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self._byte_lengths[list(ranks.values())] = list(map(len, ranks))

    def token_spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end character offsets in the concatenated texts, expanded to whole characters."""
        token_ids = [
            self._encoding.encode_to_numpy(text, disallowed_special=())
            for text in texts.to_pylist()
        ]
        byte_offsets = offsets_from_sizes(self._byte_lengths[np.concatenate(token_ids)])
        cumulative_chars = np.cumsum((flatten_bytes(texts)[0] & 0xC0) != 0x80)
        return (
            cumulative_chars[byte_offsets[:-1]] - 1,
            cumulative_chars[byte_offsets[1:] - 1],
        )


def _matches(pattern: re.Pattern, texts: list[str], list_type: pa.DataType) -> pa.Array:
    return pa.array(
        [[(m.lastgroup, *m.span()) for m in pattern.finditer(text)] for text in texts],
        list_type,
    )


def _attribute_tokens(
    starts: np.ndarray,
    ends: np.ndarray,
    text_offsets: np.ndarray,
    sections: pa.Array,
    rule: str,
) -> pa.Array:
    """Join token spans to sections and count tokens, for concatenated texts delimited by ``text_offsets``."""
    sizes = sections.value_lengths().fill_null(0).to_numpy()
    flat_sections = sections.flatten()
    names, *raw_offsets = flat_sections.flatten()
    text_starts = np.repeat(text_offsets[:-1], sizes)
    text_lengths = np.repeat(np.diff(text_offsets), sizes)
    section_starts = np.clip(raw_offsets[0].fill_null(0).to_numpy(), 0, text_lengths)
    section_ends = np.clip(
        raw_offsets[1].fill_null(0).to_numpy(), section_starts, text_lengths
    )
    bounds = np.stack((section_starts, section_ends)) + text_starts

    start_token, end_token = np.searchsorted(
        ATTRIBUTION_RULES[rule](starts, ends), bounds
    )
    crossing_ranges = np.searchsorted(
        ends, bounds.ravel(), side="right"
    ), np.searchsorted(starts, bounds.ravel())
    token_offsets = np.searchsorted(starts, text_offsets)

    def count_covered_tokens(
        range_starts: np.ndarray, range_ends: np.ndarray
    ) -> np.ndarray:
        size = len(starts) + 1
        coverage = np.cumsum(
            np.bincount(range_starts, minlength=size)
            - np.bincount(range_ends, minlength=size)
        )
        return np.diff(offsets_from_sizes(coverage > 0)[token_offsets])

    return struct_array(
        n_tokens=np.diff(token_offsets),
        n_crossing=count_covered_tokens(*crossing_ranges),
        n_unassigned=np.diff(token_offsets)
        - count_covered_tokens(start_token, end_token),
        sections=list_array(
            struct_array(
                name=names,
                start=section_starts,
                end=section_ends,
                n_tokens=end_token - start_token,
            ),
            offsets_from_sizes(sizes),
        ),
    )
