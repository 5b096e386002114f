import math
import re
import string
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql.functions import col, lit

from cityloom.llm import relays
from cityloom.llm.lm_scoring import cross_entropy_differences
from cityloom.llm.queries import cross_entropy_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)
from tests.support import read_rows


def reference_losses(
    texts: list,
    target_mask: list[bool],
    order: int,
    min_count: int,
    smoothing: int = 20,
) -> list[tuple]:
    tokenized_texts = [
        re.findall(f"[^ \t-\r{re.escape(string.punctuation)}]+", (text or "").lower())
        for text in texts
    ]
    word_counts = Counter(
        word
        for words, is_target in zip(tokenized_texts, target_mask)
        if is_target
        for word in words
    )
    ngrams_by_doc = []
    for words in tokenized_texts:
        tokens = (
            ["$"] * (order - 1)
            + [word if word_counts[word] >= min_count else "?" for word in words]
            + ["$"]
        )
        ngrams_by_doc.append(
            [tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)]
        )
    num_target_tokens = sum(
        len(ngrams)
        for ngrams, is_target in zip(ngrams_by_doc, target_mask)
        if is_target
    )

    def compute_loss(doc_index: int, training_mask: list[bool]) -> float:
        training_ngrams = [
            ngram
            for i, ngrams in enumerate(ngrams_by_doc)
            if training_mask[i] and i != doc_index
            for ngram in ngrams
        ]
        ngram_counts = Counter(
            ngram[start:] for ngram in training_ngrams for start in range(order)
        )
        context_counts = Counter(
            ngram[start:-1] for ngram in training_ngrams for start in range(order)
        )
        prior = (
            smoothing
            * max(
                sum(
                    len(ngrams)
                    for ngrams, included in zip(ngrams_by_doc, training_mask)
                    if included
                ),
                1,
            )
            / max(num_target_tokens, 1)
        )
        token_losses = []
        for ngram in ngrams_by_doc[doc_index]:
            probability = 1 / (
                sum(count >= min_count for count in word_counts.values()) + 2
            )
            for start in reversed(range(order)):
                probability = (ngram_counts[ngram[start:]] + prior * probability) / (
                    context_counts[ngram[start:-1]] + prior
                )
            token_losses.append(-math.log2(probability))
        return mean(token_losses)

    return [
        (compute_loss(i, target_mask), compute_loss(i, [True] * len(texts)))
        for i in range(len(texts))
    ]


@pytest.mark.parametrize(
    "order, min_count, fan_out",
    [(1, 2, 999), (2, 60, 999), (3, 2, 999), (12, 1, 999), (2, 2, 3)],
)
def test_losses_match_reference_across_many_blocks(
    spark, monkeypatch, order, min_count, fan_out
):
    monkeypatch.setattr(relays, "MAX_FAN_OUT", fan_out)
    texts = (
        [generate_text(i, 40, 20 if i % 2 else 60) + ", W1." for i in range(30)]
        + EDGE_CASE_TEXTS
        + [generate_text(0, 3000, 80)]
    )
    target_mask = [i % 2 == 1 for i in range(len(texts))]
    options = {
        "order": order,
        "min_count": min_count,
        "smoothing": 20,
        "block_tokens": 300,
    }
    rows = collect_sorted_by_id(
        cross_entropy_differences(
            documents(spark, texts).repartition(5), col("doc_id") % 2 == 1, **options
        )
    )
    for row, (target, background) in zip(
        rows, reference_losses(texts, target_mask, order, min_count), strict=True
    ):
        assert (row["target_loss"], row["background_loss"]) == pytest.approx(
            (target, background)
        )
        assert row["score"] == pytest.approx(target - background)


def test_scores_match_reference_when_vocabulary_is_indexed_through_relays(
    spark, monkeypatch
):
    monkeypatch.setattr(relays, "MAX_FAN_OUT", 4)
    texts = [generate_text(i, 60, 900) for i in range(40)]
    rows = collect_sorted_by_id(
        cross_entropy_differences(
            documents(spark, texts), col("doc_id") < 25, block_tokens=50
        )
    )
    expected = reference_losses(texts, [i < 25 for i in range(40)], 2, 2, smoothing=500)
    assert [row["score"] for row in rows] == pytest.approx(
        [target - background for target, background in expected]
    )


def test_handles_null_and_duplicate_ids_empty_target_and_empty_input(spark):
    docs = documents(spark, ["a b", "a b", None], [1, 1, None]).selectExpr(
        "*", "'x' AS score", "0 AS id"
    )
    rows = collect_sorted_by_id(
        cross_entropy_differences(docs, lit(None).cast("boolean"))
    )
    actual = [(row["doc_id"], row["n_tokens"], row["target_loss"]) for row in rows]
    assert actual == [(1, 3, 1), (1, 3, 1), (None, 1, 1)]
    assert cross_entropy_differences(documents(spark, []), lit(True)).collect() == []


def test_words_with_colliding_polynomial_hashes_are_counted_separately(spark):
    word, complement = (
        "".join(letters[i.bit_count() % 2] for i in range(1024))
        for letters in ("ab", "ba")
    )
    texts = [word, word, word, complement]
    rows = collect_sorted_by_id(
        cross_entropy_differences(
            documents(spark, texts), col("doc_id") < 2, smoothing=20
        )
    )
    expected = reference_losses(texts, [True, True, False, False], 2, 2)
    assert [row["score"] for row in rows] == pytest.approx(
        [target - background for target, background in expected]
    )


def test_handles_block_without_words(spark):
    rows = collect_sorted_by_id(
        cross_entropy_differences(documents(spark, [None, "", " ?! "]), lit(True))
    )
    assert [(row["n_tokens"], row["score"]) for row in rows] == [(1, 0)] * 3


def test_word_counts_are_exact_for_large_vocabulary(spark):
    num_pairs, num_words = 24, 50_000
    text_expr = f"array_join(sequence(id % {num_pairs} * {num_words} + 1, (id % {num_pairs} + 1) * {num_words}), ' ') AS text"
    docs = spark.range(2 * num_pairs).selectExpr("id AS doc_id", text_expr)
    num_other_docs = 2 * num_pairs - 1
    word_loss, eos_loss = (
        math.log2(
            (num_other_docs * (num_words + 1) + 500)
            / (count + 500 / (num_pairs * num_words + 2))
        )
        for count in (1, num_other_docs)
    )
    losses = [
        row["target_loss"]
        for row in collect_sorted_by_id(
            cross_entropy_differences(docs, lit(True), order=1)
        )
    ]
    assert losses == pytest.approx(
        [(num_words * word_loss + eos_loss) / (num_words + 1)] * 2 * num_pairs,
        rel=1e-10,
    )


def test_held_out_in_domain_documents_score_lower(spark):
    texts = [generate_text(i, 200, 50 if i % 2 else 400) for i in range(80)]
    rows = collect_sorted_by_id(
        cross_entropy_differences(documents(spark, texts), col("doc_id") % 4 == 1)
    )
    assert max(row["score"] for row in rows[3::4]) < min(
        row["score"] for row in rows[::2]
    )


def test_every_sample_document_gets_a_finite_score(spark, sample_dir):
    rows = collect_sorted_by_id(cross_entropy_scores(spark, sample_dir))
    target_ids = {
        row["doc_id"]
        for row in read_rows(sample_dir, "labels")
        if row["quality"] and not row["toxic"]
    }
    assert len(rows) == len(read_rows(sample_dir, "documents"))
    assert {row["doc_id"] for row in rows if row["in_target"]} == target_ids
    assert all(math.isfinite(row["score"]) for row in rows)


def test_label_based_scores_match_reference(spark, sample_dir, tmp_path):
    texts = [
        row["text"] for row in read_rows(sample_dir, "documents")[:30]
    ] + EDGE_CASE_TEXTS
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = spark.range(24).selectExpr(
        "id AS doc_id", "id % 2 AS quality", "if(id = 1, 1, 0) AS toxic"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    losses = reference_losses(
        texts,
        [doc_id in range(3, 24, 2) for doc_id in range(len(texts))],
        2,
        2,
        smoothing=500,
    )
    scores = [
        row["score"]
        for row in collect_sorted_by_id(cross_entropy_scores(spark, str(tmp_path)))
    ]
    assert scores == pytest.approx(
        [target - background for target, background in losses]
    )
