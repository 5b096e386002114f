import re

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from cityloom.llm.queries import BYTE_BPE_RANKS, sentence_token_counts
from cityloom.llm.token_counts import (
    SENTENCE_PATTERN,
    concat_fields_with_spans,
    with_token_counts,
)
from cityloom.llm.vocabularies import tokenizer_file_path
from cityloom.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)
from tests.support import read_rows, get_sample_dir


@pytest.fixture(scope="module")
def ranks() -> str:
    return tokenizer_file_path(BYTE_BPE_RANKS)


@pytest.fixture(scope="module")
def offsets():
    """Return a function that computes reference token offsets with a Hugging Face tokenizer for the same vocabulary."""
    tokenizer = Tokenizer.from_file(tokenizer_file_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def counts(row: dict) -> list[int]:
    return [section["n_tokens"] for section in row["sections"]]


def assert_matches_brute_force(
    row: dict, text: str | None, token_spans: list[tuple]
) -> None:
    sentence_spans = [
        match.span() for match in re.finditer(SENTENCE_PATTERN, text or "")
    ]
    assert (row["n_tokens"], row["n_unassigned"]) == (len(token_spans), 0)
    assert counts(row) == [
        sum(low <= (start + end) // 2 < high for start, end in token_spans)
        for low, high in sentence_spans
    ]
    assert row["n_crossing"] == sum(
        any(start < boundary < end for _, boundary in sentence_spans)
        for start, end in token_spans
    )


@pytest.mark.parametrize(
    "rule, expected", [("first", [2, 0, 1]), ("middle", [1, 2, 0]), ("last", [1, 1, 1])]
)
def test_assigns_boundary_crossing_tokens_by_rule(spark, ranks, rule, expected):
    spans = [
        ("a", 0, 6),
        ("b", 6, 11 if rule == "first" else 15),
        ("c", 11 if rule == "first" else 15, 17),
    ]
    schema = "doc_id bigint, text string, spans array<struct<name: string, start: int, end: int>>"
    docs_df = create_local_df(spark, [(1, "Hello world again", spans)], schema)
    (row,) = collect_sorted_by_id(
        with_token_counts(docs_df, ranks, sections=col("spans"), rule=rule)
    )
    assert (row["n_tokens"], counts(row)) == (3, expected)


def test_counts_tokens_per_field_in_concatenated_document(spark, ranks):
    docs_df = create_local_df(
        spark,
        [(1, "A title", None, "The body text")],
        "doc_id bigint, a string, b string, c string",
    )
    (row,) = collect_sorted_by_id(
        with_token_counts(docs_df, ranks, *concat_fields_with_spans(["a", "b", "c"]))
    )
    assert [(section["name"], section["n_tokens"]) for section in row["sections"]] == [
        ("a", 2),
        ("b", 0),
        ("c", 3),
    ]
    assert (row["n_tokens"], row["n_unassigned"]) == (7, 2)


def test_handles_null_reversed_out_of_bounds_and_nested_spans(spark, ranks):
    spans = [("all", None, 99), ("inner", 4, 7), ("reversed", 7, 2), None]
    schema = "doc_id bigint, text string, sections array<struct<name: string, start: int, end: int>>"
    docs_df = create_local_df(
        spark,
        [(1, "one two three", spans), (2, "one two", None), (3, None, spans)],
        schema,
    ).coalesce(1)
    rows = collect_sorted_by_id(
        with_token_counts(docs_df, ranks, sections=col("sections"))
    )
    assert [(counts(row), row["n_unassigned"]) for row in rows] == [
        ([3, 1, 0, 0], 0),
        ([], 2),
        ([0] * 4, 0),
    ]


def test_edge_case_and_long_texts_match_brute_force(spark, ranks, offsets):
    texts = [
        *EDGE_CASE_TEXTS,
        "x",
        "𠮷. 𠮷!  It's 3.5?\n\n End",
        generate_text(1, 50_000),
        "\n" * 512 + "x",
        " " * 1_100_000 + "x",
    ]
    rows = collect_sorted_by_id(
        with_token_counts(
            documents(spark, texts).coalesce(1), ranks, sections=SENTENCE_PATTERN
        )
    )
    for row, text in zip(rows, texts, strict=True):
        assert_matches_brute_force(row, text, offsets(text))
    assert with_token_counts(documents(spark, []), ranks).collect() == []


def test_sample_documents_match_brute_force(spark, offsets):
    data_dir = get_sample_dir("sf0.001")
    texts = {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}
    rows = collect_sorted_by_id(sentence_token_counts(spark, data_dir))
    assert len(rows) == len(texts)
    for row in rows:
        assert_matches_brute_force(
            row, texts[row["doc_id"]], offsets(texts[row["doc_id"]])
        )


def test_handles_duplicate_rows_and_output_column_collisions(spark):
    output_columns = ["n_tokens", "sections", "n_crossing", "n_unassigned"]
    docs_df = documents(spark, ["one two\nthree"] * 2, [1, 1])
    baseline, actual = (
        with_token_counts(df, tokenizer_file_path(BYTE_BPE_RANKS))
        .select(output_columns)
        .collect()
        for df in (
            docs_df.limit(1),
            docs_df.selectExpr("*", *(f"'mine' AS {name}" for name in output_columns)),
        )
    )
    assert actual == baseline * 2
