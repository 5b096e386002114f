import hashlib
import itertools
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cityloom.llm.batches import flatten_bytes
from cityloom.llm.queries import repeated_substring_removal
from cityloom.llm.run_index import RunIndex
from cityloom.llm.substring_dedup import with_repeats_removed
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, read_rows, get_sample_dir


def brute_force_substring_dedup(
    texts: list[str | None], min_length: int
) -> list[tuple[list[dict], bytes]]:
    contents = [(text or "").encode() for text in texts]
    ngram_counts = Counter(
        content[i : i + min_length]
        for content in contents
        for i in range(len(content) - min_length + 1)
    )
    results = []
    for content in contents:
        removal_mask = bytearray(len(content))
        for i in range(len(content) - min_length + 1):
            if ngram_counts[content[i : i + min_length]] > 1:
                removal_mask[i : i + min_length] = b"\1" * min_length
        runs = [
            list(run)
            for is_removed, run in itertools.groupby(
                range(len(content)), removal_mask.__getitem__
            )
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        results.append(
            ([{"start": run[0], "end": run[-1] + 1} for run in runs], kept_bytes)
        )
    return results


def outcomes(df) -> list[tuple]:
    return [
        (row["removed_spans"], row["kept_bytes"]) for row in collect_sorted_by_id(df)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\0a\xff"), max_size=24).map(bytes),
        min_size=1,
        max_size=5,
    )
)
def test_matching_statistics_equal_brute_force_suffix_search(strings):
    suffixes = [text[start:] for text in strings for start in range(len(text))]
    expected = [
        max(
            size
            for size in range(len(suffix) + 1)
            if not size or sum(s.startswith(suffix[:size]) for s in suffixes) > 1
        )
        for suffix in suffixes
    ]
    assert (
        RunIndex(*flatten_bytes(pa.array(strings))).matching_statistics().tolist()
        == expected
    )


def test_duplicate_texts_add_at_most_two_runs():
    baseline_runs, duplicated_runs = (
        RunIndex(*flatten_bytes(pa.array([generate_text(1, 200)] * copies))).run_count
        for copies in (1, 50)
    )
    assert duplicated_runs <= baseline_runs + 2


def test_overlapping_periodic_and_frequent_repeats_match_brute_force(spark):
    passage = generate_text(0, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, 9)} {passage} {generate_text(-seed, 9)}"
            for seed in range(1, 60)
        ),
        *(
            "a" * 41,
            "b" * 40,
            "c" * 5000,
            "0123456" * 7,
            f"{generate_text(90, 20)} {'xy' * 21} {generate_text(91, 20)}",
        ),
        *(
            generate_text(92, 30)[:40] + "!",
            "?" + generate_text(92, 30)[:40],
            generate_text(93, 30)[:39] + "!",
            "?" + generate_text(93, 30)[:39],
        ),
        *(
            "é" + generate_text(94, 12),
            "ĩ" + generate_text(94, 12),
            generate_text(95, 30)[:25],
            generate_text(95, 30)[25:50],
            generate_text(95, 30)[:50],
        ),
        f"{generate_text(96, 40_000)} {generate_text(97, 20)} {generate_text(98, 300)} {generate_text(97, 20)}",
    ]
    result_df = with_repeats_removed(
        documents(spark, texts), min_length=40, max_anchor_bytes=300
    )
    assert outcomes(result_df) == brute_force_substring_dedup(texts, 40)


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    texts = [
        generate_text(1, 30),
        generate_text(1, 30),
        generate_text(2, 30),
        generate_text(3, 30) + generate_text(2, 10),
    ]
    docs_df = documents(spark, texts, [1, 1, 2, None]).selectExpr(
        "*", "0 AS key", "1 AS spans", "2 AS kept_bytes"
    )
    assert outcomes(
        with_repeats_removed(docs_df, min_length=30)
    ) == brute_force_substring_dedup(texts, 30)


def test_handles_empty_input(spark):
    assert outcomes(with_repeats_removed(documents(spark, []))) == []


def test_sample_documents_match_brute_force(spark):
    data_dir = get_sample_dir("sf0.001")
    rows = read_rows(data_dir, "documents")
    expected = []
    for row, (removed_spans, kept_bytes) in zip(
        rows, brute_force_substring_dedup([row["text"] for row in rows], 400)
    ):
        size = len(row["text"].encode())
        expected.append(
            (
                row["doc_id"],
                size,
                size - len(kept_bytes),
                len(removed_spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert any(row[2] for row in expected)
    assert_same_rows(repeated_substring_removal(spark, data_dir), expected)
