"""Compare token alignments with a reference that encodes whole texts with both libraries and aligns byte by byte."""

import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from cityloom.llm import token_alignment, token_streams
from cityloom.llm.queries import BYTE_BPE, PIECE_MODEL, tokenizer_alignment
from cityloom.llm.token_alignment import (
    id_pair_counts,
    with_corpus_agreement,
    with_token_alignment,
)
from cityloom.llm.vocabularies import tokenizer_file_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, read_rows, get_sample_dir

TOKENIZER_PATHS = tokenizer_file_path(BYTE_BPE), tokenizer_file_path(PIECE_MODEL)
WHITESPACE_TEXTS = [
    "a ",
    "a  b",
    " a",
    "a\n\n b",
    "a \n b",
    "a\xa0 \u2003 b",
    "it 's it's",
    "a \u3000b ▁c",
    "x \x1f y",
]


@cache
def libraries():
    bpe_tokenizer = tokenizers.Tokenizer.from_file(TOKENIZER_PATHS[0])
    bpe_tokenizer.encode_special_tokens = True
    return bpe_tokenizer, sentencepiece.SentencePieceProcessor(
        model_file=TOKENIZER_PATHS[1]
    )


def plain_tokens(text: str | None) -> list[list[tuple[int, int, int]]]:
    """Return each tokenizer's tokens as (id, start, end) tuples with byte offsets."""
    bpe_tokenizer, sp_tokenizer = libraries()
    piece_ids = sp_tokenizer.encode(text or "")
    piece_bytes = [
        (
            bytes([int(piece[3:5], 16)])
            if sp_tokenizer.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )
        for piece_id, piece in zip(piece_ids, map(sp_tokenizer.id_to_piece, piece_ids))
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return [[], []]
    encoded = bpe_tokenizer.encode(f" {text}", add_special_tokens=False)
    return [
        [
            (token, *span)
            for token, span in zip(
                ids, pairwise(accumulate(map(len, surfaces), initial=0))
            )
        ]
        for ids, surfaces in ((encoded.ids, encoded.tokens), (piece_ids, piece_bytes))
    ]


def reference_links(sides) -> list[tuple[int, int]]:
    byte_to_token = (
        [index for index, (_, start, end) in enumerate(side) for _ in range(start, end)]
        for side in sides
    )
    return sorted(set(zip(*byte_to_token)))


def plain_groups(sides) -> str:
    shared_boundaries = set.intersection(
        *({end for _, _, end in side} for side in sides)
    )
    serialized = (
        "".join(
            f"{token}{';' if end in shared_boundaries else ','}"
            for token, _, end in side
        )
        for side in sides
    )
    return ";".join(map("|".join, zip(*(side.split(";")[:-1] for side in serialized))))


def reference_report(ids: list, texts: list) -> list[tuple]:
    tokens = list(map(plain_tokens, texts))
    pairs = [
        [(sides[0][i][0], sides[1][j][0]) for i, j in reference_links(sides)]
        for sides in tokens
    ]
    counts = Counter(pair for doc_pairs in pairs for pair in set(doc_pairs))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return [
        (doc_id, *map(len, sides), groups.count("|"), len(doc_pairs))
        + (
            sum(counts[pair] == max_counts[pair[0]] for pair in doc_pairs),
            sum(map(counts.get, doc_pairs)),
        )
        + (groups and hashlib.sha256(groups.encode()).hexdigest(),)
        for doc_id, sides, groups, doc_pairs in zip(
            ids, tokens, map(plain_groups, tokens), pairs
        )
    ]


def test_sample_documents_match_reference(spark):
    rows = read_rows(get_sample_dir("sf0.001"), "documents")
    expected = reference_report(
        [row["doc_id"] for row in rows], [row["text"] for row in rows]
    )
    assert_same_rows(tokenizer_alignment(spark, get_sample_dir("sf0.001")), expected)


@pytest.mark.parametrize("broadcast_pairs", [0, 40])
def test_handles_edge_case_long_and_duplicate_rows_with_most_pairs_shuffled(
    spark, tmp_path, monkeypatch, broadcast_pairs
):
    monkeypatch.setattr(token_alignment, "MAX_BROADCAST_PAIRS", broadcast_pairs)
    texts = [
        *EDGE_CASE_TEXTS,
        *WHITESPACE_TEXTS,
        generate_text(1, 60_000),
        "ab" * 20_000,
        *[generate_text(2, 30)] * 3,
    ]
    ids = [None, *range(len(texts) - 2), len(texts) - 3]
    documents(spark, texts, ids).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        tokenizer_alignment(spark, str(tmp_path)), reference_report(ids, texts)
    )


def test_word_splitting_and_caching_preserve_tokens(monkeypatch):
    monkeypatch.setattr(token_streams, "MAX_REMEMBERED_BYTES", 5000)
    encoder = token_streams.JointEncoder(
        [
            token_streams.load_tokenizer(Path(path).read_bytes())
            for path in TOKENIZER_PATHS
        ]
    )
    rng = random.Random(0)
    alphabet = [*"     \n\t\r\x1c\x85\xa0\u2003\u3000ab1.'sé日▁🙂", "the", "<s>"]
    for _ in range(10):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(400)
        ]
        for side, actual in enumerate(encoder.encode(pa.array(texts))):
            expected = [
                [token for token, _, _ in plain_tokens(text)[side]] for text in texts
            ]
            assert [
                actual.ids[start:end].tolist() for start, end in pairwise(actual.bounds)
            ] == expected


def test_computes_spans_links_and_tied_best_pairs_with_column_collisions(spark):
    texts = ["Unbelievably 🙂 12345", None, "tokenizers disagree"]
    docs_df = documents(spark, texts).selectExpr(
        "*", "'mine' AS key", "0 AS n_best", "1 AS links", "2 AS x", "3 AS x"
    )
    aligned_df = with_token_alignment(docs_df, *TOKENIZER_PATHS, spans=True)
    for row, sides in zip(
        collect_sorted_by_id(aligned_df.drop("x")), map(plain_tokens, texts)
    ):
        assert [
            [tuple(token.values())[:3] for token in row[name]]
            for name in ("a_tokens", "b_tokens")
        ] == sides
        assert [tuple(link.values()) for link in row["links"]] == reference_links(sides)
        assert all(
            row["a_tokens"][i]["group"] == row["b_tokens"][j]["group"]
            for i, j in reference_links(sides)
        )
        assert {token["group"] for token in row["a_tokens"]} == set(
            range(row["n_groups"])
        )
    assert {tuple(row)[2:] for row in id_pair_counts(aligned_df).collect()} == {
        (1, True)
    }
    agreement_rows = (
        with_corpus_agreement(aligned_df)
        .select("key", "n_best", "count_sum", "n_links")
        .collect()
    )
    assert all(
        row.key == "mine" and row.n_best == row.count_sum == row.n_links
        for row in agreement_rows
    )


def test_handles_empty_input(spark):
    assert (
        with_corpus_agreement(
            with_token_alignment(documents(spark, []), *TOKENIZER_PATHS)
        ).collect()
        == []
    )
