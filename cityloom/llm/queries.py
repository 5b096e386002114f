"""Jobs that run the corpus operators on a data directory with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from cityloom.llm.batches import DOCUMENT_BATCH_CONF
from cityloom.llm.embedding_dedup import with_embedding_groups
from cityloom.llm.exact_dedup import CopyTracker
from cityloom.llm.language_id import fit_language_model
from cityloom.llm.licenses import with_licenses
from cityloom.llm.list_digests import sorted_id_digests
from cityloom.llm.lm_scoring import cross_entropy_differences
from cityloom.llm.mixing import assign_cyclic_weights, with_mix_copies
from cityloom.llm.near_dedup import with_near_duplicate_groups
from cityloom.llm.personal_data import SHAPED_KINDS, with_personal_data
from cityloom.llm.pieces import with_piece_ids
from cityloom.llm.prefix_trie import PrefixTrie
from cityloom.llm.substring_dedup import with_repeats_removed
from cityloom.llm.token_alignment import with_corpus_agreement, with_token_alignment
from cityloom.llm.token_counts import SENTENCE_PATTERN, with_token_counts
from cityloom.llm.vocabularies import tokenizer_file_path
from cityloom.operators.relational import materialize_lookup
from cityloom.runtime import create_isolated_session, spread
from cityloom.sources.tables import read_table
from cityloom.sources.warehouse import Warehouse

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_BPE = "byte_bpe_50k.json"
SOURCE_WEIGHT_CYCLE = (1, 2, 3)


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.95, and keep the first of each group."""
    groups = with_embedding_groups(read_table(spark, data_dir, "embeddings"))
    return groups.select("vec_id", "n_links", "component_id", "kept")


def repeated_substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 400-byte substrings, and a digest of the rest."""
    n_bytes = zeroifnull(octet_length("text")).cast("bigint")
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return with_repeats_removed(_read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def piece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, its highest-scoring path, and whether both round-trip."""
    docs = spread(_read_documents(spark, data_dir))
    encoded = with_piece_ids(
        docs,
        tokenizer_file_path(PIECE_MODEL, tokenizer_dir),
        verify=True,
        best_path=True,
    )
    return encoded.select(
        "doc_id",
        "n_pieces",
        "round_trip",
        "piece_ids",
        "best_path_ids",
        "best_path_score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document copy counts that split the corpus word count across sources by cyclic weights 1, 2, 3."""
    docs = _read_documents(spark, data_dir)
    mix_plan = with_mix_copies(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE), ids_only=True
    )
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "rate"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, plus counts and a digest for the pattern-based kinds."""
    spans = col("personal_spans")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        return array_join(
            transform(
                span_array, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return with_personal_data(spread(_read_documents(spark, data_dir))).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SHAPED_KINDS
        ),
        sha2(format_spans(filter_by_kind(*SHAPED_KINDS)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference; lower is closer to those labelled high quality and not toxic."""
    labels = read_table(spark, data_dir, "labels")
    in_domain_ids = (
        labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1))
        .select("doc_id")
        .distinct()
    )
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    flagged = spread(docs).join(
        materialize_lookup(in_domain_ids.withColumn("good", lit(True))),
        "doc_id",
        "left",
    )
    return cross_entropy_differences(flagged, col("good"))


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with a five-word shingle similarity of at least 0.8, and keep the first of each group."""
    return with_near_duplicate_groups(_read_documents(spark, data_dir)).select(
        "doc_id", "group_id", "group_size", "kept"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group identical documents, ignoring ASCII case, and keep the last of each group."""
    warehouse = Warehouse.scratch(create_isolated_session(spark, DOCUMENT_BATCH_CONF))
    tracker = CopyTracker(warehouse, f"{data_dir}/documents.parquet").update()
    digest = lower(F.hex("digest")).alias("text_sha256")
    return tracker.decisions().select("doc_id", "keep_id", "group_size", "kept", digest)


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents, marked ``held_out``, are excluded from training."""
    docs = _read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = fit_language_model(docs.filter(~held_out)).with_language(spread(docs))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def sentence_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count byte-level BPE tokens per document and per sentence."""
    docs = spread(_read_documents(spark, data_dir))
    counts = with_token_counts(
        docs,
        tokenizer_file_path(BYTE_BPE_RANKS, tokenizer_dir),
        sections=SENTENCE_PATTERN,
    )
    return counts.select("doc_id", "n_tokens", "n_crossing", "n_unassigned", "sections")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Report each conversation prefix, its deduplication savings, and a digest of the conversation ids ending there.

    Each byte counts as one token. See ``PrefixTrie`` for the arguments.
    """
    trie = PrefixTrie(turns, conversations)
    return trie.nodes.join(
        materialize_lookup(sorted_id_digests(trie.ends, "node", "conv_id")),
        "node",
        "left",
    ).select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        col("saved_bytes").alias("saved_tokens"),
        coalesce("sha256", sha2(lit(""), 256)).alias("ends_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses in each document, reporting phrase match positions and the labels of all matched templates.

    ``score`` is the fraction of the document's words that are license text.
    """
    phrases = F.filter("license_matches", lambda match: match.form == "phrase")
    return with_licenses(spread(_read_documents(spark, data_dir))).select(
        "doc_id",
        "n_words",
        size(phrases).cast("bigint").alias("n_base"),
        array_min(phrases["first_word"]).alias("first_word"),
        array_max(phrases["first_word"]).alias("last_word"),
        array_join(sort_array(array_distinct(phrases["label"])), ",").alias(
            "base_labels"
        ),
        array_join("licenses", ",").alias("labels"),
        col("license_share").alias("score"),
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level BPE and SentencePiece tokens, and measure agreement with the whole corpus."""
    paths = (
        tokenizer_file_path(name, tokenizer_dir) for name in (BYTE_BPE, PIECE_MODEL)
    )
    count_columns = "n_a", "n_b", "n_groups", "n_links"
    digest = (
        when(col("n_groups") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    aligned = with_token_alignment(spread(_read_documents(spark, data_dir)), *paths)
    agreement = with_corpus_agreement(
        aligned.select("doc_id", *count_columns, digest, "id_pairs")
    )
    return agreement.select(
        "doc_id", *count_columns, "n_best", "count_sum", "groups_sha256"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        create_isolated_session(spark, DOCUMENT_BATCH_CONF), data_dir, "documents"
    )
