"""Build a deduplicated, reweighted and tokenized training mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the columns of ``docs``, whatever their names. Every stage reads texts without truncation, treats null text
as empty, and returns an empty DataFrame for empty input.
"""

import warnings
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cityloom.llm.batches import with_small_batches
from cityloom.llm.exact_dedup import drop_exact_copies
from cityloom.llm.language_id import LanguageModel, fit_language_model
from cityloom.llm.mixing import assign_cyclic_weights, explode_copies, with_mix_copies
from cityloom.llm.near_dedup import with_near_duplicate_groups
from cityloom.llm.pieces import with_piece_ids
from cityloom.llm.queries import PIECE_MODEL, SOURCE_WEIGHT_CYCLE
from cityloom.llm.vocabularies import tokenizer_file_path
from cityloom.runtime import spread, stores_result
from cityloom.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop documents that contain no letters (including null and empty texts) or match no known language.

    If no ``model`` is given, one is fitted on the rows with a ``lang`` label. If the model has no languages, all rows
    are kept and a warning is issued. Duplicate rows are kept or dropped together.
    """
    model = model or fit_language_model(with_small_batches(docs))
    if not model.languages:
        warnings.warn(
            "No language was learned, so no document is dropped for its language",
            stacklevel=2,
        )
        return docs
    return _filter_original_rows(
        docs, lambda df: model.with_language(spread(df)).filter(~col("rejected"))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest ID.

    A null ID sorts lowest. Of identical rows, exactly one is kept.
    """
    return drop_exact_copies(with_small_batches(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Texts without words form one cluster. A null ID is kept only if its cluster has no other ID, and duplicate rows
    are kept or dropped together.
    """
    return _filter_original_rows(
        docs, lambda df: with_near_duplicate_groups(df).filter("kept")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to three times) to match cyclic source weights of 1, 2 and 3.

    A null source sorts last. Texts without words are dropped, and duplicate rows are sampled equally often.
    """
    return _filter_original_rows(
        docs,
        lambda df: explode_copies(
            with_mix_copies(df, assign_cyclic_weights(df, SOURCE_WEIGHT_CYCLE))
        ),
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece IDs and flag whether they decode back to the original text.

    Empty text yields no pieces, and every duplicate row is encoded. Only the ID, language and source pass through.
    """
    encoded = with_piece_ids(
        spread(with_small_batches(docs)), tokenizer_file_path(PIECE_MODEL), verify=True
    )
    return encoded.select(
        "doc_id", "lang", "source", "n_pieces", "round_trip", "piece_ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = _run_stored_stage(docs, stage, sf_dir)
    return docs


@stores_result
def _run_stored_stage(
    docs: DataFrame, stage: Callable[..., DataFrame], sf_dir: str
) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)


def _filter_original_rows(
    docs: DataFrame, select_rows: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``select_rows`` and return the original columns, even if an operator adds a column of the same name."""
    core_columns = ("doc_id", "text", "lang", "source")
    aliases = [
        name if name in core_columns else f"passenger_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return (
        select_rows(with_small_batches(docs.toDF(*aliases)))
        .select(aliases)
        .toDF(*docs.columns)
    )
