import itertools
import random
from collections import Counter

import numpy as np
import pytest

from cityloom.llm.bag_minhash import Bags, minhash_signatures
from cityloom.llm.near_dedup import with_near_duplicate_groups
from cityloom.llm.queries import minhash_near_dedup
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    reference_connected_components,
)
from tests.support import assert_same_rows, read_rows, get_sample_dir


def brute_force_clusters(texts: list[str | None]) -> list[int]:
    tokenized_texts = [(text or "").lower().split() for text in texts]
    shingle_counts = [
        Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        for words in tokenized_texts
    ]
    totals = [counts.total() for counts in shingle_counts]
    edges = []
    for left, right in itertools.combinations(range(len(shingle_counts)), 2):
        intersection = sum(
            min(shingle_counts[left][key], shingle_counts[right][key])
            for key in shingle_counts[left].keys() & shingle_counts[right].keys()
        )
        if intersection / (totals[left] + totals[right] - intersection) >= 0.8:
            edges.append((left, right))
    return reference_connected_components(len(texts), edges)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    "left, right",
    [
        ([1], [3]),
        ([5, 1, 700], [6, 1, 300]),
        ([1] * 300, [1] * 200 + [2] * 100),
        ([1_000_000], [900_001]),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(left, right):
    size = len(left)
    bags = Bags(
        np.tile(np.arange(size, dtype=np.uint64), 2),
        np.array(left + right),
        np.array([0, size, 2 * size]),
    )
    estimates = [
        np.mean(np.equal(*minhash_signatures(bags, 125, seed))) for seed in range(200)
    ]
    exact_jaccard = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert np.mean(estimates) == pytest.approx(exact_jaccard, abs=0.01)
    assert np.var(estimates) == pytest.approx(
        exact_jaccard * (1 - exact_jaccard) / 125, rel=0.35
    )


def test_near_threshold_clusters_chains_and_multisets_match_brute_force(spark):
    rng = random.Random(2)
    cluster = [
        apply_random_edits(generate_text(1, 150), rng.randint(1, 5), rng)
        for _ in range(90)
    ]
    chain = list(
        itertools.accumulate(
            range(25),
            lambda text, _: apply_random_edits(text, 3, rng),
            initial=generate_text(2, 150),
        )
    )
    repetitive_texts = [
        " ".join([generate_text(3, 10)] * num_repeats) for num_repeats in (10, 11, 30)
    ]
    threshold_texts = [
        generate_text(4, 104),
        generate_text(4, 84),
        generate_text(5, 104),
        generate_text(5, 83),
    ]
    long_texts = [
        generate_text(6, 60_000),
        generate_text(6, 55_000),
        generate_text(6, 30_000) + generate_text(7, 30_000),
    ]
    texts = [
        *cluster,
        *chain,
        *repetitive_texts,
        *threshold_texts,
        *long_texts,
        *EDGE_CASE_TEXTS,
        *cluster[:5],
        cluster[7].upper(),
    ]
    rng.shuffle(texts)
    rows = collect_sorted_by_id(
        with_near_duplicate_groups(documents(spark, texts), block_bytes=40_000)
    )
    expected = brute_force_clusters(texts)
    assert [row["group_id"] for row in rows] == expected
    assert [row["group_size"] for row in rows] == list(map(expected.count, expected))


def test_handles_duplicate_rows_null_ids_and_column_name_conflicts(spark):
    texts = [
        generate_text(1, 50),
        generate_text(1, 50),
        generate_text(1, 49),
        generate_text(2, 50),
        generate_text(3, 9),
    ]
    docs = documents(spark, texts, [4, 4, None, 4, None])
    result_df = with_near_duplicate_groups(
        docs.selectExpr("*", "'x' AS kept", "0 AS key", "1 AS node")
    )
    expected = [
        (4, 4, 3, True),
        (4, 4, 3, True),
        (None, 4, 3, False),
        (4, 4, 1, True),
        (None, None, 1, True),
    ]
    assert_same_rows(
        result_df.select("doc_id", "group_id", "group_size", "kept"), expected
    )


def test_word_hash_collisions_do_not_cause_false_duplicates(spark):
    # A Thue-Morse word and its complement have the same polynomial hash modulo 2^64.
    word, complement = (
        "".join(letters[i.bit_count() % 2] for i in range(1024))
        for letters in ("ab", "ba")
    )
    rows = collect_sorted_by_id(
        with_near_duplicate_groups(
            documents(spark, [word, complement, f" {word.upper()}\n"])
        )
    )
    assert [row["group_id"] for row in rows] == [0, 1, 0]


def test_empty_input(spark):
    assert with_near_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_documents_match_brute_force(spark):
    sample_dir = get_sample_dir("sf0.001")
    texts = [
        row["text"]
        for row in sorted(
            read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    assert [
        row["group_id"]
        for row in collect_sorted_by_id(minhash_near_dedup(spark, sample_dir))
    ] == brute_force_clusters(texts)
