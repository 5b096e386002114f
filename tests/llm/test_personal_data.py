"""Tests for PII detection and masking. All addresses, numbers and credentials are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cityloom.llm.personal_data import (
    SHAPED_KINDS,
    PersonalDataScanner,
    masked,
    with_personal_data,
)
from cityloom.llm.queries import personal_data_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents
from tests.support import assert_same_rows, read_rows

SCANNER = PersonalDataScanner()
FRAGMENTS = [
    *"@..-+ (_)aZé?𠮷019",
    "255",
    "256",
    "1.2",
    "0007",
    "x@y.z",
    "4111 1111 1111 1111",
    "+49 30 1234567",
]


def extract_digits(text: str) -> list[int]:
    return list(map(int, re.findall("[0-9]", text)))


def is_card(text: str) -> bool:
    doubled_digit_sum = sum(
        sum(divmod(2 * digit, 10)) for digit in extract_digits(text)[-2::-2]
    )
    return (
        13 <= len(extract_digits(text)) <= 19
        and (doubled_digit_sum + sum(extract_digits(text)[::-2])) % 10 == 0
    )


def reference_regex_scan(text: str) -> list[tuple]:
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, max_examples=2000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_scanner_spans_match_reference_regexes(text):
    assert [
        span for span in SCANNER.spans(text) if span[0] in SHAPED_KINDS
    ] == reference_regex_scan(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("𠮷 Ann.B@mail.example.org, 10.0.0.1.", "𠮷 [EMAIL], [IP]."),
        ("see https://ann:pw@db.example/x.", "see [URL]."),
        (
            "é http://h.example/p?user=ann and https://h.example/terms",
            "é [URL] and https://h.example/terms",
        ),
        ("IBAN: GB82 WEST 1234 5698 7654 32 is it", "IBAN: [IBAN] is it"),
        ("IBAN GB83WEST12345698765432", "IBAN GB83WEST12345698765432"),
        (
            "Account no.: 12-345678, passport X1234567",
            "Account no.: [ACCOUNT], passport [ACCOUNT]",
        ),
        (
            "accounts 1234567, an account of 1999",
            "accounts 1234567, an account of 1999",
        ),
        (
            'API_KEY = "abc123def456" password=hunter2hunter2.',
            'API_KEY = "[SECRET]" password=[SECRET].',
        ),
        (
            "the secret: patience, and a token of thanks",
            "the secret: patience, and a token of thanks",
        ),
    ],
)
def test_masking(text, expected):
    assert masked(text, SCANNER.spans(text)) == expected


@pytest.mark.parametrize(
    "unit", ["iban1", "ssn1", "token=", "http://", "a@", "1.", "+1 "]
)
def test_scans_one_megabyte_of_repeated_anchors_within_time_limit(unit):
    start_time = time.process_time()
    SCANNER.spans(unit * (2**20 // len(unit)))
    assert time.process_time() - start_time < 20


def test_duplicate_rows_are_masked_identically(spark):
    result_df = with_personal_data(
        documents(spark, ["to a@b.cd"] * 2, [1, 1]).selectExpr("*", "0 AS masked_text")
    )
    assert_same_rows(result_df.select("doc_id", "masked_text"), [(1, "to [EMAIL]")] * 2)


def test_handles_edge_case_rows_and_long_anchor_runs(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "@" * 50_000,
        "1." + "9" * 50_000 + ".1.1",
        "+1" * 25_000,
        "token " * 20_000 + "a@b.cd",
    ]
    rows = collect_sorted_by_id(
        with_personal_data(
            documents(spark, texts).selectExpr("*", "1 AS personal_spans")
        )
    )
    assert [len(row["personal_spans"]) for row in rows] == [0] * (len(texts) - 1) + [1]
    assert [row["masked_text"] for row in rows[:-1]] == [
        text or "" for text in texts[:-1]
    ]
    assert with_personal_data(documents(spark, [])).collect() == []


def test_sample_documents_match_reference_regexes(spark, sample_dir):
    expected = []
    for row in read_rows(sample_dir, "documents"):
        spans = reference_regex_scan(row["text"])
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                row["doc_id"],
                *(sum(span[0] == kind for span in spans) for kind in SHAPED_KINDS),
                digest,
            )
        )
    assert_same_rows(personal_data_spans(spark, sample_dir).drop("spans"), expected)
