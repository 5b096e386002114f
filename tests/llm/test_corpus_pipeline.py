from collections import Counter

import pytest

import corpus_pipeline
from cityloom.llm.pieces import with_decoded_text
from cityloom.llm.queries import PIECE_MODEL
from cityloom.llm.vocabularies import tokenizer_file_path
from cityloom.runtime import materialize, create_local_df
from tests.llm.corpus import DOCUMENTS_SCHEMA
from tests.llm.test_language_id import generate_language_text
from tests.llm.test_near_dedup import brute_force_clusters
from tests.support import assert_same_rows, read_rows, get_sample_dir


def test_each_stage_returns_expected_documents(spark):
    rows = [
        (
            doc_id,
            generate_language_text("soft", doc_id, 100),
            "soft",
            "a" if doc_id < 20 else "b",
        )
        for doc_id in range(30)
    ]
    rows += [
        (30, None, "soft", "a"),
        (31, generate_language_text("unknown", 1), None, None),
        (32, rows[0][1].upper(), None, "a"),
        (33, rows[1][1] + " la", "soft", "a"),
        rows[2],
    ]
    docs = create_local_df(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "'mine' AS kept", "'mine' AS size", "1 AS original"
    )
    schema, id_counts = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema
        docs = materialize(stage(spark, docs, ""))
        id_counts.append(Counter(row.doc_id for row in docs.collect()))

    assert id_counts[0] == Counter([*range(30), 32, 33, 2])
    assert id_counts[1] == Counter([*range(1, 30), 32, 33])
    assert id_counts[2] == Counter([*range(1, 30), 32])
    assert [id_counts[3][doc_id] for doc_id in range(20, 30)] == [2] * 10 and id_counts[
        3
    ].total() == 30
    assert (
        id_counts[4] == id_counts[3]
        and docs.filter("NOT round_trip OR n_pieces = 0").isEmpty()
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_local_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_language_filter_warns_and_keeps_all_rows_for_unlabeled_corpus(spark):
    docs = create_local_df(
        spark,
        [
            (doc_id, generate_language_text("soft", doc_id), None, None)
            for doc_id in range(5)
        ],
        DOCUMENTS_SCHEMA,
    )
    with pytest.warns(UserWarning, match="No language"):
        assert_same_rows(corpus_pipeline.keep_known_languages(spark, docs, ""), docs)


def test_deduplicates_and_round_trips_sample_corpus_with_long_document(spark, tmp_path):
    rows = [
        tuple(row.values())[:4]
        for row in read_rows(get_sample_dir("sf0.001"), "documents")
    ]
    rows.append((10**12, generate_language_text("soft", 1, 150_000), "soft", None))
    create_local_df(
        spark, [(*row[:3], None) for row in rows], DOCUMENTS_SCHEMA
    ).write.parquet(str(tmp_path / "documents.parquet"))
    decoded = with_decoded_text(
        corpus_pipeline.run(spark, str(tmp_path)), tokenizer_file_path(PIECE_MODEL)
    )
    decoded_texts = dict(decoded.select("doc_id", "decoded_text").collect())
    input_texts = {row[0]: row[1] for row in rows}
    assert decoded_texts.items() <= input_texts.items() and 10**12 in decoded_texts
    cluster_by_id = dict(
        zip(input_texts, brute_force_clusters(list(input_texts.values())))
    )
    assert (
        len({cluster_by_id[doc_id] for doc_id in decoded_texts})
        == len(decoded_texts)
        > 0.97 * len(set(cluster_by_id.values()))
    )
