import math
import random
import zlib
from collections import Counter, defaultdict
from statistics import mean

import pytest

from cityloom.llm.language_id import fit_language_model
from cityloom.llm.queries import language_identification
from cityloom.runtime import create_local_df
from tests.llm.corpus import DOCUMENTS_SCHEMA, collect_sorted_by_id, documents
from tests.support import read_rows

# Synthetic languages. "hard" is written in two scripts, and "unknown" is excluded from training.
SYLLABLES = {
    "soft": "la li mo nu sa re vi an el",
    "hard": "krat tuk pog gri dak ost zur",
    "hard, other script": "крат тук пог гри дак ост зур",
    "unknown": "why she the jay bow fix quee ch",
}


def generate_language_text(language: str, seed: int, num_words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    training_examples = [
        (generate_language_text(language, seed), language[:4])
        for language in list(SYLLABLES)[:3]
        for seed in range(40)
    ]
    noisy_examples = [
        (generate_language_text("unknown", 1), None),
        (None, "mute"),
        ("123", "mute"),
        *[training_examples[0]] * 30,
    ]
    return create_local_df(
        spark,
        [
            (doc_id or None, *example, None)
            for doc_id, example in enumerate(training_examples + noisy_examples)
        ],
        DOCUMENTS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_identifies_short_long_and_alternate_script_texts(spark, model):
    cases = [
        (language, num_words)
        for language in list(SYLLABLES)[:3]
        for num_words in (2, 30, 50_000)
    ]
    rows = collect_sorted_by_id(
        model.with_language(
            documents(
                spark,
                [
                    generate_language_text(language, 99, num_words).upper()
                    for language, num_words in cases
                ],
            )
        )
    )
    assert [(row["lang_pred"], row["rejected"]) for row in rows] == [
        (language[:4], False) for language, _ in cases
    ]
    assert all(0.95 < row["score"] <= 1 for row in rows[2::3])
    assert set(model.languages) == {"soft", "hard"}


def test_prediction_uses_full_text(spark, model):
    docs = documents(
        spark,
        [
            generate_language_text("soft", 1, 300)
            + generate_language_text("hard", 2, 30_000)
        ],
    )
    assert model.with_language(docs).first().lang_pred == "hard"


def test_rejects_unknown_languages_and_texts_without_letters(spark, model):
    texts = [
        generate_language_text("unknown", 5),
        "日本語のテキストです" * 9,
        None,
        "",
        "12 + 3 🙂",
    ]
    rows = collect_sorted_by_id(
        model.with_language(documents(spark, texts).selectExpr("*", "'x' AS score"))
    )
    assert all(row["rejected"] for row in rows)
    assert [row["lang_pred"] in model.languages for row in rows] == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert [(row["lang_pred"], row["score"]) for row in rows[2:]] == [("und", 0)] * 3


def test_training_sample_is_bounded(labelled):
    assert fit_language_model(labelled, examples_per_language=10).centroids.count() == 2


def test_scores_many_languages_in_bounded_passes_and_breaks_ties_by_name(spark):
    texts_by_language = {
        f"l{i:03d}": "".join(
            chr(0x4E00 + 7 * (i % 299) + offset) for offset in range(7)
        )
        for i in range(300)
    }
    docs = create_local_df(
        spark,
        [
            (doc_id, text, language, None)
            for doc_id, (language, text) in enumerate(texts_by_language.items())
        ],
        DOCUMENTS_SCHEMA,
    )
    model = fit_language_model(docs)
    assert model.languages_per_pass < len(model.languages) == 300
    rows = collect_sorted_by_id(
        model.with_language(docs.selectExpr("*", "'mine' AS best", "'mine' AS score"))
    )
    assert [row["lang_pred"] for row in rows] == [*list(texts_by_language)[:-1], "l000"]
    assert all(
        row["score"] == pytest.approx(1, abs=1e-6) and row["best"] == "mine"
        for row in rows
    )


def test_learns_language_from_few_valid_texts_in_noisy_data(spark):
    text_expr = (
        f"if(id % 20000 = 7, '{generate_language_text('soft', 1)}', string(id)) AS text"
    )
    docs = spark.range(100_000).selectExpr("id AS doc_id", text_expr, "'soft' AS lang")
    assert fit_language_model(docs).languages == ["soft"]


def test_scores_match_reference_tfidf_cosine_similarity(spark, tmp_path):
    def count_ngrams(text: str) -> Counter:
        ngrams = (
            f" {text} "[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) + 3 - n)
        )
        return Counter(ngram for ngram in ngrams if ngram != " ")

    def l2_normalize(weights: dict) -> Counter:
        return Counter(
            {
                ngram: weight / math.hypot(*weights.values())
                for ngram, weight in weights.items()
            }
        )

    rows = [
        (doc_id, generate_language_text(language, doc_id, 4), language, None)
        for doc_id, language in enumerate(["soft", "hard"] * 8)
    ]
    training_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 4 != 2]
    doc_freqs = Counter(
        ngram for row in training_rows for ngram in count_ngrams(row[1])
    )
    idf = defaultdict(lambda: 1 + math.log(1 + len(training_rows)))
    idf |= {
        ngram: 1 + math.log((1 + len(training_rows)) / (1 + count))
        for ngram, count in doc_freqs.items()
    }
    vectors = [
        l2_normalize(
            {
                ngram: count**0.5 * idf[ngram]
                for ngram, count in count_ngrams(row[1]).items()
            }
        )
        for row in rows
    ]
    vector_sums = {
        language: sum(
            (vectors[row[0]] for row in training_rows if row[2] == language), Counter()
        )
        for language in ("soft", "hard")
    }
    centroids = {
        language: l2_normalize(vector_sum)
        for language, vector_sum in vector_sums.items()
    }
    create_local_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for prediction, vector in zip(
        collect_sorted_by_id(language_identification(spark, str(tmp_path))),
        vectors,
        strict=True,
    ):
        similarities = {
            language: sum(centroid[ngram] * vector[ngram] for ngram in vector)
            for language, centroid in centroids.items()
        }
        assert prediction["lang_pred"] == max(similarities, key=similarities.get)
        assert prediction["score"] == pytest.approx(
            max(similarities.values()), abs=0.02
        ), "beyond what hashing n-grams explains"


def test_empty_training_set_predicts_undetermined_language(spark):
    model = fit_language_model(create_local_df(spark, [], DOCUMENTS_SCHEMA))
    assert tuple(model.with_language(documents(spark, ["word"])).first())[2:] == (
        "und",
        0,
        True,
    )
    assert model.with_language(documents(spark, [])).collect() == []


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    rows = collect_sorted_by_id(language_identification(spark, sample_dir))
    assert [row["held_out"] for row in rows] == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in sorted(labels)
    ]
    eval_rows = [row for row in rows if row["held_out"] and row["lang_pred"] != "und"]
    assert mean(row["lang_pred"] == labels[row["doc_id"]] for row in eval_rows) > 0.95
    assert mean(row["rejected"] for row in eval_rows) < 0.02
