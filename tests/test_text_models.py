"""Compare the text classifiers with dense reference implementations using the same train/test split."""

import json
import re
from collections import Counter

import numpy as np
import pytest

from cityloom.models import text_classifiers
from cityloom.models.tracking import REPORTS, model_history
from cityloom.plans import texts
from cityloom.runtime import create_local_df
from tests.support import as_tuples, assert_same_rows, read_rows, write_tables


def terms(text: str) -> Counter:
    stop_words = "the and of to in is for on with at".split()
    return Counter(
        word
        for word in re.sub(r"[^a-z\s]", "", text.lower()).split()
        if word[1:] and word not in stop_words
    )


def fit_tfidf(corpus: list[str], vocab_size: int):
    term_freq, doc_freq = Counter(), Counter()
    for term_counts in map(terms, corpus):
        term_freq.update(term_counts)
        doc_freq.update(set(term_counts))
    vocabulary = sorted(term_freq, key=lambda term: (-term_freq[term], term))[
        :vocab_size
    ]
    idf = (
        np.log(
            (1 + len(corpus)) / (1 + np.array([doc_freq[term] for term in vocabulary]))
        )
        + 1
    )

    def vectorize(documents: list[str]) -> np.ndarray:
        weights = (
            np.array(
                [
                    [term_counts[term] for term in vocabulary]
                    for term_counts in map(terms, documents)
                ]
            )
            * idf
        )
        return weights / np.maximum(
            np.linalg.norm(weights, axis=1, keepdims=True), 1e-30
        )

    return vectorize


def fit_logistic(features: np.ndarray, labels: np.ndarray):
    design = np.column_stack([features, np.ones(len(features))])
    penalty, weights = np.diag([1.0] * features.shape[1] + [0.0]), np.zeros(
        design.shape[1]
    )
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (probabilities * (1 - probabilities)) @ design + penalty
        weights -= np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + penalty @ weights
        )
    return lambda x: 1 / (1 + np.exp(-x @ weights[:-1] - weights[-1]))


def read_labelled_texts(data_dir: str, label_col: str) -> tuple[list[str], np.ndarray]:
    rows = sorted(read_rows(data_dir, "city_texts"), key=lambda row: row["text_id"])
    valid_rows = [
        r
        for r in rows
        if None not in (r["text"], r[label_col])
        and (label_col == "topic" or r[label_col] in ("positive", "negative"))
    ]
    return [row["text"] for row in valid_rows], np.array(
        [row[label_col] for row in valid_rows]
    )


def test_tfidf_weights_for_small_corpus(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        city_texts=[
            {"text_id": 1, "text": "red fox"},
            {"text_id": 2, "text": "Red hen"},
        ],
    )
    first_doc_df = texts.text_tfidf_weights(spark, input_dir).where("text_id = 1")
    assert_same_rows(
        first_doc_df, [(1, "red", 1, 0.5797), (1, "fox", 1, 0.8148)], tolerance=1e-4
    )


def test_topic_predictions_and_metrics_match_reference(spark, warehouse, data_dir):
    corpus, actual = read_labelled_texts(data_dir, "topic")
    result_pdf = (
        texts.topic_classifier_train(spark, data_dir, warehouse)
        .toPandas()
        .sort_values("text_id")
    )
    tfidf = fit_tfidf(corpus, 500)(corpus)
    is_test = result_pdf.is_test.to_numpy()
    topics, class_counts = np.unique(actual[~is_test], return_counts=True)
    term_totals = np.array(
        [tfidf[~is_test & (actual == topic)].sum(axis=0) + 0.1 for topic in topics]
    )
    predicted = topics[
        (
            tfidf @ np.log(term_totals / term_totals.sum(axis=1, keepdims=True)).T
            + np.log(class_counts)
        ).argmax(axis=1)
    ]
    assert result_pdf.predicted.tolist() == predicted.tolist()
    assert is_test.mean() == pytest.approx(0.3, abs=1.5 / len(corpus) ** 0.5)
    for topic, topic_pdf in result_pdf.groupby("actual"):
        is_actual = is_test & (actual == topic)
        is_predicted = is_test & (predicted == topic)
        denominators = np.array(
            [
                is_predicted.sum(),
                is_actual.sum(),
                (is_predicted.sum() + is_actual.sum()) / 2,
            ]
        )
        assert np.allclose(
            topic_pdf.iloc[:, -3:],
            (is_actual & is_predicted).sum() / np.maximum(denominators, 0.5),
        )
    report = json.loads(warehouse.read(REPORTS).first().report)
    accuracy = pytest.approx((predicted == actual)[is_test].mean())
    assert [
        report["accuracy"],
        report["weighted_recall"],
        model_history(warehouse).first().metric_value,
    ] == [accuracy] * 3


def test_sentiment_probabilities_match_reference_logistic_regression(spark, data_dir):
    corpus, actual = read_labelled_texts(data_dir, "sentiment")
    result_pdf = (
        texts.sentiment_classifier_train(spark, data_dir)
        .toPandas()
        .sort_values("text_id")
    )
    tfidf = fit_tfidf(corpus, 300)(corpus)
    is_train = ~result_pdf.is_test.to_numpy()
    np.testing.assert_allclose(
        result_pdf.p_positive,
        fit_logistic(tfidf[is_train], actual[is_train] == "positive")(tfidf),
        atol=2e-3,
    )
    assert ((result_pdf.predicted == "positive") == (result_pdf.p_positive > 0.5)).all()


def test_feedback_sentiment_and_ratings_are_aggregated_by_module(spark, sample_dir):
    corpus, actual = read_labelled_texts(sample_dir, "sentiment")
    vectorize = fit_tfidf(corpus, 300)
    predict_proba = fit_logistic(vectorize(corpus), actual == "positive")
    valid_rows = [
        r
        for r in read_rows(sample_dir, "module_feedback")
        if r["module_name"] and r["rating"] in (None, 1, 2, 3, 4, 5)
    ]
    expected = []
    for module in {row["module_name"] for row in valid_rows}:
        rows = [row for row in valid_rows if row["module_name"] == module]
        ratings, comments = np.array([row["rating"] or 3 for row in rows]), [
            row["comment"] or "" for row in rows
        ]
        has_text = np.array([bool(re.search("[A-Za-z]", text)) for text in comments])
        is_positive = predict_proba(vectorize(comments)) > 0.5
        ratings_by_class = [
            ratings[has_text & is_positive],
            ratings[has_text & ~is_positive],
        ]
        means = [group.mean() if len(group) else None for group in ratings_by_class]
        expected.append(
            (
                module,
                len(rows),
                ratings.mean(),
                int(has_text.sum()),
                *map(len, ratings_by_class),
                *means,
            )
        )
    assert_same_rows(texts.feedback_sentiment_by_module(spark, sample_dir), expected)


def test_classifiers_handle_empty_vocabulary_and_single_class(spark, tmp_path):
    rows = [
        {"text_id": i, "text": "1 2", "topic": "ba"[i % 2], "sentiment": "positive"}
        for i in range(12)
    ]
    input_dir = write_tables(
        tmp_path, city_texts=[*rows, {"text_id": 99, "text": "unheard words"}]
    )
    assert_same_rows(
        texts.topic_classify_texts(spark, input_dir),
        [(99, "a", 0.5, True), (99, "b", 0.5, False)],
    )
    assert {
        row.predicted
        for row in texts.sentiment_classifier_train(spark, input_dir).collect()
    } == {"positive"}
    assert texts.topic_top_terms(spark, input_dir).isEmpty()


def test_topic_classifier_supports_over_1000_classes(spark, tmp_path):
    def encode_as_letters(number: int) -> str:
        return "".join(chr(ord("a") + int(digit)) for digit in f"{number:03d}")

    rows = [
        {
            "text_id": i,
            "text": f"x{encode_as_letters(i % 250)} y{encode_as_letters(i // 250)}",
            "topic": f"t{i}",
        }
        for i in range(1001)
    ]
    input_dir = write_tables(
        tmp_path, city_texts=[*rows, {"text_id": 5000, "text": rows[777]["text"]}]
    )
    scored = texts.topic_classify_texts(spark, input_dir).collect()
    assert len(scored) == 1001 and sum(
        row.probability for row in scored
    ) == pytest.approx(1)
    assert [row.topic for row in scored if row.is_predicted] == ["t777"]
    assert texts.topic_top_terms(spark, input_dir).count() == 5005
    assert texts.topic_classifier_train(spark, input_dir).count() == 1001


def test_join_based_scoring_matches_inlined_weights(spark, hostile_dir, monkeypatch):
    inlined_scores = as_tuples(texts.topic_classify_texts(spark, hostile_dir))
    monkeypatch.setattr(text_classifiers, "MAX_INLINED_WEIGHTS", 0)
    assert_same_rows(texts.topic_classify_texts(spark, hostile_dir), inlined_scores)


def test_stored_model_classifies_another_table(spark, warehouse):
    examples = [
        (1, "bus", "transport"),
        (2, "bus", "transport"),
        (3, "flat", "housing"),
    ]
    texts.store_topic_model(
        warehouse,
        create_local_df(spark, examples, "text_id bigint, text string, topic string"),
    )
    df = create_local_df(
        spark,
        [("A flat!", 1), ("unheard", 2), ("", 3), (None, 4)],
        "note string, text int",
    )
    housing_score = 1 * 1.1 / 1.2
    transport_score = 2 * 0.1 / 2.2
    expected = [
        (1, "housing", housing_score / (housing_score + transport_score)),
        (2, "transport", 2 / 3),
    ]
    expected += [(3, None, None), (4, None, None)]
    assert_same_rows(
        texts.classify_with_stored_model(warehouse, df, "note").drop(
            "note", "probabilities"
        ),
        expected,
    )
