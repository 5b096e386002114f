from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2

from cityloom.llm.piece_model import PieceModel
from cityloom.llm.pieces import with_decoded_text, with_piece_ids
from cityloom.llm.queries import PIECE_MODEL, piece_encoding
from cityloom.llm.vocabularies import tokenizer_file_path
from cityloom.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)
from tests.support import read_rows

TEXTS_STRATEGY = st.lists(
    st.text(" \n▁aeinrst.-é日𠮷", max_size=80) | st.text(max_size=30), max_size=6
)


@pytest.fixture(scope="module")
def serialized() -> bytes:
    return Path(tokenizer_file_path(PIECE_MODEL)).read_bytes()


@pytest.fixture(scope="module")
def merge_models(serialized):
    return PieceModel(serialized), sentencepiece.SentencePieceProcessor(
        model_proto=serialized
    )


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_encoding_matches_sentencepiece_and_round_trips(merge_models, texts):
    model, reference = merge_models
    ids = model.encode(texts)
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert model.decode(ids) == [text.replace("▁", " ") for text in texts]


def test_unigram_encoding_finds_highest_scoring_path(serialized):
    model = sentencepiece_model_pb2.ModelProto.FromString(serialized)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    scores = {
        entry.piece: entry.score for entry in model.pieces if entry.type == entry.NORMAL
    }
    texts = ["internationalisation of tokenizers", "thestring" * 9, "a  b"]
    for text, ids in zip(
        texts, PieceModel(model.SerializeToString()).encode(texts).to_pylist()
    ):
        normalized, best_scores = "▁" + text.replace(" ", "▁"), [0.0]
        for end in range(1, len(normalized) + 1):
            best_scores.append(
                max(
                    best_scores[i] + scores[normalized[i:end]]
                    for i in range(end)
                    if normalized[i:end] in scores
                )
            )
        assert "".join(model.pieces[piece_id].piece for piece_id in ids) == normalized
        assert sum(model.pieces[piece_id].score for piece_id in ids) == best_scores[-1]


def test_best_path_breaks_ties_by_longest_trailing_pieces(serialized):
    model = sentencepiece_model_pb2.ModelProto.FromString(serialized)
    for entry in model.pieces:
        entry.score = -len(entry.piece)
    vocab = {entry.piece for entry in model.pieces}
    texts = ["internationalisation", "thestring" * 9]
    for text, ids in zip(
        texts,
        PieceModel(model.SerializeToString()).encode_both_ways(texts)[1].to_pylist(),
    ):
        remaining = f"▁{text}"
        for piece_id in reversed(ids):
            assert model.pieces[piece_id].piece == next(
                remaining[i:] for i in range(len(remaining)) if remaining[i:] in vocab
            )
            remaining = remaining.removesuffix(model.pieces[piece_id].piece)
        assert not remaining


def test_decode_handles_control_ids_unknown_ids_and_invalid_utf8(merge_models):
    model, reference = merge_models
    hello_ids = reference.encode("Hello")
    id_lists = pa.array(
        [None, [], [1, *hello_ids, 2], [*hello_ids, None, 99_999, -5], [3 + 0xC3]],
        pa.list_(pa.int32()),
    )
    assert model.decode(id_lists) == ["", "", "Hello", "Hello" + " ⁇ " * 3, "�"]


def test_edge_case_and_long_texts_round_trip_through_spark(spark, merge_models):
    texts = [*EDGE_CASE_TEXTS, "x", generate_text(1, 150_000), "a" * 20_000, " " * 3000]
    path = tokenizer_file_path(PIECE_MODEL)
    docs_df = documents(spark, texts).selectExpr(
        "*", "'x' AS piece_ids", "0 AS decoded_text"
    )
    rows = collect_sorted_by_id(
        with_decoded_text(with_piece_ids(docs_df, path), f"file://{path}")
    )
    assert [row["decoded_text"] for row in rows] == [text or "" for text in texts]
    assert [row["piece_ids"] for row in rows] == [
        merge_models[1].encode(text or "") for text in texts
    ]


def test_handles_empty_input(spark):
    path = tokenizer_file_path(PIECE_MODEL)
    assert with_piece_ids(documents(spark, []), path).collect() == []
    assert (
        with_decoded_text(
            create_local_df(spark, [], "piece_ids array<int>"), path
        ).collect()
        == []
    )


def test_sample_documents_match_sentencepiece(spark, sample_dir, merge_models):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    rows = collect_sorted_by_id(piece_encoding(spark, sample_dir))
    assert len(rows) == len(texts) and all(row["round_trip"] for row in rows)
    assert all(
        row["piece_ids"] == merge_models[1].encode(texts[row["doc_id"]]) for row in rows
    )

    reference = merge_models[1]
    scores = {
        reference.id_to_piece(piece_id): reference.get_score(piece_id)
        for piece_id in range(259, len(reference))
    }
    for row in rows[:100]:
        normalized, best_scores = "▁" + texts[row["doc_id"]].replace(" ", "▁"), [0.0]
        for end in range(1, len(normalized) + 1):
            starts = [
                i for i in range(max(end - 16, 0), end) if normalized[i:end] in scores
            ]
            best_scores.append(
                max(
                    (best_scores[i] + scores[normalized[i:end]] for i in starts),
                    default=best_scores[-1],
                )
            )
        assert (
            row["best_path_score"]
            == best_scores[-1]
            == sum(map(reference.get_score, row["best_path_ids"]))
        )
    assert any(row["best_path_ids"] != row["piece_ids"] for row in rows)
