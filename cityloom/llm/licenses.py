"""Detect license texts, notices and names in documents using word-level template matching."""

import tomllib
from collections.abc import Sequence
from functools import partial
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cityloom.llm.arrays import offsets_from_sizes, find_true_runs
from cityloom.llm.batches import binary_array, flatten_bytes, make_text_udf
from cityloom.llm.rows import text_of, with_struct_fields
from cityloom.llm.template_automaton import WORD, TemplateAutomaton

SCAN_SLICE_BYTES = 2**20

_IS_WORD_BYTE = np.array([bool(WORD.match(bytes([byte]))) for byte in range(256)])
_RESULT_SCHEMA = """
    n_words bigint, licenses array<string>, license_share double,
    license_matches array<struct<
        label: string, form: string, first_word: bigint, words: bigint, start: bigint, end: bigint,
        regions: map<string, string>>>
"""


class Template(NamedTuple):
    """Template markup for one ``form`` of the license ``label``, such as its full text or a notice."""

    label: str
    form: str
    markup: str


def load_builtin_templates() -> list[Template]:
    """Load the license templates bundled with the package."""
    config = tomllib.loads(
        resources.files(__package__)
        .joinpath("license_templates.toml")
        .read_text("utf-8")
    )
    return [
        Template(label, form, markup)
        for label, forms in config.items()
        for form, markup in forms.items()
    ]


def with_licenses(
    docs: DataFrame,
    text_column: str = "text",
    *,
    templates: Sequence[Template] | None = None,
    region_words: int = 40
) -> DataFrame:
    """Scan the full text of each document for license template matches, without a shuffle.

    A template matches where all of its required words appear in order. Matching ignores ASCII case and any ASCII
    whitespace or punctuation between words. Adds ``n_words``, ``licenses`` (sorted distinct labels),
    ``license_share`` (the fraction of words covered by matches: 1 for a license file, near 0 for a notice in a long
    text) and ``license_matches``. Each match contains the template's ``label`` and ``form``, the zero-based
    ``first_word``, the number of ``words``, the ``start`` and exclusive ``end`` offsets in code points, and the text
    of each named replaceable region. A region spans at most ``region_words`` words.

    Matches of the same template are leftmost-longest and non-overlapping; matches of different templates may
    overlap. They are sorted by start offset, descending length, then template order. Null or empty text has zero
    words and a share of 0. Rows are scanned independently, so duplicate rows get the same result and empty input
    produces empty output. Existing columns with the output names are overwritten.
    """
    templates = load_builtin_templates() if templates is None else list(templates)
    automaton = TemplateAutomaton(
        [template.markup for template in templates], region_words
    )
    scan_udf = make_text_udf(
        lambda: partial(_scan, automaton, templates), _RESULT_SCHEMA, SCAN_SLICE_BYTES
    )
    return with_struct_fields(docs, scan_udf(text_of(text_column)))


def _scan(
    automaton: TemplateAutomaton, templates: list[Template], texts: pa.Array
) -> list[tuple]:
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    (raw_bytes, text_offsets), lowered = (
        flatten_bytes(padded),
        flatten_bytes(pc.ascii_lower(padded))[0],
    )
    word_mask = _IS_WORD_BYTE.take(lowered)
    starts, ends = find_true_runs(word_mask)
    word_offsets = np.searchsorted(starts, text_offsets)
    continuation_bytes = np.flatnonzero((raw_bytes & 0xC0) == 0x80)

    def to_char_offset(row: int, byte_offset: int) -> int:
        before_text, before_offset = np.searchsorted(
            continuation_bytes, (text_offsets[row], byte_offset)
        )
        return byte_offset - text_offsets[row] - (before_offset - before_text)

    def extract_text(first_word: int, end_word: int) -> str:
        return raw_bytes[starts[first_word] : ends[end_word - 1]].tobytes().decode()

    matches_by_row = [[] for _ in range(len(texts))]
    covered = np.zeros(len(starts), bool)
    for match in automaton.matches(
        binary_array(lowered[word_mask], offsets_from_sizes(ends - starts)),
        word_offsets,
    ):
        row = np.searchsorted(word_offsets, match.start, "right") - 1
        word_span = match.start - word_offsets[row], match.end - match.start
        char_span = to_char_offset(row, starts[match.start]), to_char_offset(
            row, ends[match.end - 1]
        )
        regions = [
            (name, extract_text(*region)) for name, region in match.regions.items()
        ]
        matches_by_row[row].append(
            (*templates[match.template][:2], *word_span, *char_span, regions)
        )
        covered[match.start : match.end] = True

    word_counts = np.diff(word_offsets)
    coverage = np.diff(offsets_from_sizes(covered)[word_offsets]) / np.maximum(
        word_counts, 1
    )
    labels = (sorted({label for label, *_ in matches}) for matches in matches_by_row)
    return list(zip(word_counts.tolist(), labels, coverage.tolist(), matches_by_row))
