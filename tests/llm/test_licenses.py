"""Tests for license scanning. All notices and copyright holders are synthetic."""

import random
import re
from importlib import resources

import numpy as np
import pyarrow as pa
import pytest

from cityloom.llm.licenses import Template, load_builtin_templates, with_licenses
from cityloom.llm.queries import license_scan
from cityloom.llm.template_automaton import TemplateAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)
from tests.support import assert_matches_sql, read_rows

PHRASES_SQL = resources.read_text("cityloom.llm", "sql/license_phrases.sql")
ISC_LICENSE_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
 * granted, provided that the above copyright notice and this permission notice appear in all copies.
 * THE SOFTWARE IS PROVIDED "AS IS" AND Zoë Example & Co DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
 * INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS"""


def test_sample_documents_match_sql_and_get_additional_labels(spark, sample_dir):
    result_df = license_scan(spark, sample_dir)
    assert_matches_sql(result_df.drop("labels", "score"), sample_dir, PHRASES_SQL)
    additional_phrases = {
        "gpl-3": "gnu general public license, version 3",
        "all-rights-reserved": "all rights reserved",
    }
    texts = {
        row["doc_id"]: row["text"].lower() for row in read_rows(sample_dir, "documents")
    }
    for row in result_df.collect():
        expected = {
            label
            for label, phrase in additional_phrases.items()
            if phrase in texts[row.doc_id]
        }
        assert row.labels == ",".join(
            sorted((expected | set(row.base_labels.split(","))) - {""})
        )
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_phrase_matching_on_edge_case_long_and_duplicate_texts(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            "under the",
            "MIT license",
            "UNDER_the\x00mit/License",
            "thunder the mit license",
            "cc by ncé",
            "cc by nc",
        ],
        *[
            "cc cc by nc by nc, CC-BY-NC; Apache License Version 2.0, apache license version 20"
        ]
        * 2,
        generate_text(1, 300_000) + " under the mit license",
        "cc by nc copyright " * 20_000,
    ]
    documents(spark, texts, [None, *range(len(texts) - 1)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_matches_sql(
        license_scan(spark, str(tmp_path)).drop("labels", "score"),
        str(tmp_path),
        PHRASES_SQL,
    )


def test_template_allows_variable_regions_but_rejects_changes_to_required_text(spark):
    texts = [
        ISC_LICENSE_TEXT,
        f"🙂 é\n/* {ISC_LICENSE_TEXT}. */",
        ISC_LICENSE_TEXT.replace("and/or", "and"),
        ISC_LICENSE_TEXT.replace("any purpose", "any lawful purpose"),
    ]
    rows = collect_sorted_by_id(
        with_licenses(
            documents(spark, texts).selectExpr(
                "*", "'mine' AS licenses", "1 AS _result_0"
            )
        )
    )
    assert [row["licenses"] for row in rows] == [["isc"]] * 3 + [[]]
    assert [row["license_share"] for row in rows] == [
        1,
        pytest.approx(1 - 2 / rows[1]["n_words"]),
        1,
        0,
    ]
    (match,) = rows[1]["license_matches"]
    assert texts[1][match["start"] : match["end"]] == ISC_LICENSE_TEXT
    assert (match["form"], match["first_word"], match["regions"]) == (
        "text",
        2,
        [("holder", "Zoë Example & Co")],
    )


@pytest.mark.parametrize("optional", [True, False])
def test_each_builtin_template_matches_its_rendered_text(spark, optional):
    def render_template(markup: str) -> str:
        markup = re.sub(r'<<var;[^>]*match="\.[^>]*>>', "someone", markup)
        markup = re.sub(r'<<var;[^>]*match="([^|"]*)[^>]*>>', r" \1 ", markup)
        innermost_optional = r"<<beginOptional>>([^<]*)<<endOptional>>"
        while re.search(innermost_optional, markup):
            markup = re.sub(innermost_optional, r" \1 " if optional else " ", markup)
        return markup

    templates = load_builtin_templates()
    rows = collect_sorted_by_id(
        with_licenses(
            documents(
                spark, [render_template(template.markup) for template in templates]
            )
        )
    )
    for template, row in zip(templates, rows):
        forms = [
            match["form"]
            for match in row["license_matches"]
            if match["words"] == row["n_words"]
        ]
        assert template.form in forms and row["licenses"] == [template.label]


def random_template(rng: random.Random, depth: int = 0) -> tuple[str, str]:
    """Return random template markup over the words a, b and c, and the equivalent regex over those letters."""
    parts = [("a", "a"), ("b", "b"), ("c", "c"), ('<<var;match="a b|c">>', "(ab|c)")]
    parts += [
        ('<<var;match=".{0,2}">>', ".{0,2}"),
        ('<<var;name="x";match=".+">>', ".{1,3}"),
    ]
    if depth < 2:
        markup, pattern = random_template(rng, depth + 1)
        parts += [(f"<<beginOptional>>{markup}<<endOptional>>", f"({pattern})?")] * 2
    markups, patterns = zip(*rng.choices(parts, k=rng.randint(1, 3)))
    return " ".join(markups), "".join(patterns)


def test_random_templates_match_reference_regexes():
    rng = random.Random(0)
    templates = [random_template(rng) for _ in range(40)]
    automaton = TemplateAutomaton(
        [f"a {markup} b" for markup, _ in templates], region_words=3
    )
    letters = "".join(rng.choices("abcd", k=300))
    offsets = [0, 100, 100, 103, 300]
    expected = []
    for template_index, (_, pattern) in enumerate(templates):
        start, fullmatch = 0, re.compile(f"a{pattern}b").fullmatch
        while start < len(letters):
            doc_end = min(offset for offset in offsets if offset > start)
            end = max(
                (
                    end
                    for end in range(start, doc_end + 1)
                    if fullmatch(letters, start, end)
                ),
                default=None,
            )
            expected += [(template_index, start, end)] if end else []
            start = end or start + 1
    matches = automaton.matches(pa.array(list(letters), pa.binary()), np.array(offsets))
    assert sorted(match[:3] for match in matches) == expected and len(expected) > 300


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "<<beginOptional>>a<<endOptional>>",
        "a <<beginOptional>>b",
        "a<<endOptional>>",
        "a <<var>>",
        "a <<bold>> b",
    ],
)
def test_rejects_invalid_templates(spark, markup):
    with pytest.raises(ValueError, match="optional region|wording|markup"):
        with_licenses(documents(spark, []), templates=[Template("own", "text", markup)])


def test_empty_input_and_empty_template_list(spark):
    assert with_licenses(documents(spark, [])).collect() == []
    assert tuple(with_licenses(documents(spark, ["cc by nc"]), templates=[]).first())[
        2:
    ] == (3, [], 0, [])
