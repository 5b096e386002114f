"""SentencePiece encoding and decoding for DataFrames. Neither shuffles; each task builds its own automaton."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cityloom.functions.columns import column
from cityloom.llm.arrays import chunk_slices
from cityloom.llm.batches import struct_array, make_text_udf
from cityloom.llm.piece_model import PieceModel
from cityloom.llm.rows import text_of, with_struct_fields
from cityloom.llm.vocabularies import read_vocabulary

# Larger batches deduplicate more words, but each input byte needs about 40 bytes of memory.
ENCODE_SLICE_BYTES = 2**20
DECODE_SLICE_PIECES = 2**18


def with_piece_ids(
    docs: DataFrame,
    model_path: str,
    text_column: str = "text",
    *,
    verify: bool = False,
    best_path: bool = False
) -> DataFrame:
    """Add ``piece_ids`` and ``n_pieces`` by encoding each full text, matching the SentencePiece library's output.

    A null or empty text has no pieces. Out-of-vocabulary characters use byte fallback, or the unknown piece if the
    model has no byte pieces. With ``verify``, the ids are decoded and ``round_trip`` reports whether the result equals
    the input. It is false if normalization changes the text or the text contains the whitespace marker U+2581.

    ``best_path`` also adds ``best_path_ids`` and ``best_path_score``: the segmentation with the highest sum of piece
    scores, with ties broken by the longest trailing pieces. For a unigram model this equals ``piece_ids``.
    Duplicate rows get identical results, and empty input gives empty output. Existing output columns are replaced.
    """
    model_bytes = read_vocabulary(docs.sparkSession, model_path)

    def encode(model: PieceModel, batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        ids, *extra_paths = paths = (
            model.encode_both_ways(texts) if best_path else [model.encode(texts)]
        )
        fields = {"piece_ids": ids, "n_pieces": ids.value_lengths()}
        if verify:
            fields["round_trip"] = [
                len(set(versions)) == 1
                for versions in zip(texts, *map(model.decode, paths))
            ]
        for best_ids in extra_paths:
            fields |= {
                "best_path_ids": best_ids,
                "best_path_score": model.path_scores(best_ids),
            }
        return struct_array(**fields)

    schema = "piece_ids array<int>, n_pieces bigint" + (
        ", round_trip boolean" if verify else ""
    )
    schema += ", best_path_ids array<int>, best_path_score double" if best_path else ""
    encode_udf = make_text_udf(
        lambda: partial(encode, PieceModel(model_bytes)), schema, ENCODE_SLICE_BYTES
    )
    return with_struct_fields(docs, encode_udf(text_of(text_column)))


def with_decoded_text(
    df: DataFrame,
    model_path: str,
    ids_column: str = "piece_ids",
    text_column: str = "decoded_text",
) -> DataFrame:
    """Decode piece ids into a text column. A null or empty list decodes to an empty string.

    Control pieces are skipped, null or out-of-range ids decode as the unknown piece, and invalid UTF-8 as U+FFFD.
    """
    model_bytes = read_vocabulary(df.sparkSession, model_path)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = PieceModel(model_bytes)
        for id_lists in batches:
            for chunk in chunk_slices(
                id_lists.value_lengths().fill_null(0).to_numpy(), DECODE_SLICE_PIECES
            ):
                yield pa.array(model.decode(id_lists[chunk]), pa.string())

    return df.withColumn(text_column, arrow_udf(decode, "string")(column(ids_column)))
