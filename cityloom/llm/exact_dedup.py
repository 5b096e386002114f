"""Incremental exact deduplication of a corpus, as a stateful stream over its Parquet files.

The stream's keyed state is stored in RocksDB and never expires. For each digest it holds the id and locator (file
and row) of the first document seen, but not its text. A later document with that digest is a candidate duplicate:
both texts are read back by locator and compared in full, so hash collisions never cause false positives.
"""

import hashlib
import string
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    lit,
    struct,
    translate,
    when,
)

from cityloom.functions.columns import column
from cityloom.llm.batches import make_text_udf
from cityloom.llm.rows import unused_column_name, with_sparse_lookup
from cityloom.llm.sparse_joins import left_join_sparse
from cityloom.operators.relational import with_join_hint, materialize_lookup
from cityloom.runtime import materialize, create_scratch_dir, scratch_scope
from cityloom.sources import filesystem
from cityloom.sources.tables import UNLIMITED_FILE_AGE_OPTIONS, FILES_PER_BATCH
from cityloom.sources.warehouse import Warehouse
from cityloom.streaming.sinks import process_available_batches


def folded_sha256(text: Column) -> Column:
    """Return the binary SHA-256 digest of the ASCII-lowercased text."""

    def compute_digests(texts: pa.Array) -> list[bytes]:
        return [
            hashlib.sha256(text).digest()
            for text in pc.ascii_lower(texts).cast(pa.binary()).to_pylist()
        ]

    return make_text_udf(lambda: compute_digests, "binary")(text)


class CopyTracker:
    """Tracks duplicate documents in the Parquet file or directory at ``corpus_path``.

    Texts are duplicates if they are identical after ASCII lowercasing; null is treated as empty. State and results
    are persisted in ``warehouse`` under ``table``, so a new tracker resumes where the previous one stopped.
    Files of any age may be added to the corpus, but must not be modified or moved. Texts are compared in full,
    regardless of length. An empty corpus produces no decisions and may have any column names.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        corpus_path: str,
        id_column: str = "doc_id",
        text_column: str = "text",
        *,
        table: str = "document_copies",
        digest: Callable[[Column], Column] = folded_sha256,
    ):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._table = table
        self._path = corpus_path.rstrip("/")
        self._digest = digest
        self._id = column(id_column).cast("bigint")
        self._text = coalesce(column(text_column), lit(""))

    def update(self, files_per_batch: int = FILES_PER_BATCH) -> "CopyTracker":
        """Ingest the files added since the last call, each exactly once."""
        stream = self._stream(files_per_batch)
        new_docs = stream.select(
            self._digest(self._text).alias("digest"),
            self._id.alias("doc_id"),
            _row_locator(stream).alias("locator"),
        )
        # Order by call before timestamp, so clock skew cannot displace a first occurrence from an earlier call.
        call_seq = lit(max(self._warehouse.batches(self._table), default=-1)).cast(
            "bigint"
        )
        arrival_order = struct(
            call_seq.alias("call"),
            current_timestamp().alias("time"),
            "doc_id",
            "locator",
        )
        by_digest = new_docs.withColumn("arrival", arrival_order).groupBy("digest")
        state = by_digest.agg(F.min("arrival").alias("first"), count("*").alias("seen"))
        duplicate_digests = state.filter(col("seen") > 1).drop("seen")
        combined = new_docs.unionByName(duplicate_digests, allowMissingColumns=True)
        process_available_batches(
            combined, self._warehouse, self._table, self._record, output_mode="update"
        )
        return self

    def decisions(self) -> DataFrame:
        """Return a keep or drop decision for each ingested document. Among duplicates, the largest id is kept.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``, ``locator`` and ``first_id``,
        a group identifier that stays stable as the group grows. Null ids rank lowest. Among rows with the same id
        and text, exactly one is kept.
        """
        members = self._warehouse.read(self._table)
        groups = members.groupBy("original").agg(
            F.max(struct("doc_id", "locator")).alias("keeper"),
            count("*").alias("group_size"),
        )
        return members.join(
            materialize_lookup(groups.filter(col("group_size") > 1)), "original", "left"
        ).select(
            "doc_id",
            coalesce("keeper.doc_id", "doc_id").alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            coalesce(col("keeper.locator") == col("locator"), lit(True)).alias("kept"),
            *("digest", "locator", "first_id"),
        )

    def survivors(self) -> DataFrame:
        """Return the corpus without the duplicates that ``decisions`` drops."""
        dropped_keys = materialize(
            self.decisions().filter(~col("kept")).select(col("locator").alias("key"))
        )
        corpus = self._spark.read.parquet(self._path)
        keep_flag = unused_column_name(corpus)
        flagged = with_sparse_lookup(
            corpus,
            _row_locator(corpus),
            dropped_keys,
            lambda match: {keep_flag: match.isNull()},
        )
        return flagged.filter(keep_flag).drop(keep_flag)

    def _stream(self, files_per_batch: int) -> DataFrame:
        reader = self._spark.readStream.schema(
            self._spark.read.parquet(self._path).schema
        )
        parent_dir, _, name = self._path.rpartition("/")
        # The streaming file source accepts directories and glob patterns, but not a plain file path.
        pattern = (
            f"{parent_dir}/{{{name}}}"
            if filesystem.is_file(self._spark, self._path)
            else self._path
        )
        return reader.options(
            **UNLIMITED_FILE_AGE_OPTIONS, maxFilesPerTrigger=files_per_batch
        ).parquet(pattern)

    def _record(self, batch_df: DataFrame, batch_id: int | None) -> None:
        """Store each document's group key (``original``): its digest's first locator, plus its text on a collision."""
        with scratch_scope():
            batch_df = materialize(batch_df)
            first_seen = materialize_lookup(
                batch_df.filter(col("first").isNotNull()).select("digest", "first")
            )
            new_docs = (
                batch_df.filter(col("first").isNull())
                .drop("first")
                .join(first_seen, "digest", "left")
            )
            new_docs = new_docs.select(
                *("doc_id", "digest", "locator"),
                coalesce("first.locator", "locator").alias("first"),
                when(col("first").isNull(), col("doc_id"))
                .otherwise(col("first.doc_id"))
                .alias("first_id"),
            )
            collisions = self._collisions(
                new_docs.filter(col("locator") != col("first"))
            )
            verified = new_docs.join(materialize_lookup(collisions), "locator", "left")
            members = verified.withColumn("original", struct("first", "own_text")).drop(
                "first", "own_text"
            )
            self._warehouse.append(self._table, members, batch=batch_id)

    def _collisions(self, candidates: DataFrame) -> DataFrame:
        """Return the locator and lowercased text of candidates that differ from their digest's first document."""
        candidates = materialize(candidates.select("locator", "first"))
        locators = materialize(
            candidates.select(
                explode(array("locator", "first")).alias("key")
            ).distinct()
        )
        # This collects at most the corpus's file names, which the driver lists anyway when planning the scan.
        files = [row.file for row in locators.select("key.file").distinct().collect()]
        corpus = candidates.sparkSession.read.parquet(self._path)
        corpus = corpus.filter(
            corpus.metadataColumn("_metadata")["file_path"].isin(files)
        )
        texts = corpus.select(
            _row_locator(corpus).alias("locator"), self._text.alias("text")
        )
        texts = materialize(
            left_join_sparse(texts, "locator", locators, "hit")
            .dropna(subset="hit")
            .drop("hit")
        )

        pairs = candidates.join(texts, "locator").join(
            with_join_hint(texts).toDF("first", "first_text"), "first"
        )
        is_collision = (col("text") != col("first_text")) & (
            _fold_case("text") != _fold_case("first_text")
        )
        return pairs.filter(is_collision).select(
            "locator", _fold_case("text").alias("own_text")
        )


def drop_exact_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Deduplicate a DataFrame by staging it as Parquet and running a ``CopyTracker``. All columns are preserved."""
    spark = docs.sparkSession
    path = f"{create_scratch_dir(spark, 'corpus')}/rows"
    staged_columns = [f"column_{i}" for i in range(len(docs.columns))]
    docs.toDF(*staged_columns).write.parquet(path)
    staged_id, staged_text = (
        staged_columns[docs.columns.index(name)] for name in (id_column, text_column)
    )
    return (
        CopyTracker(Warehouse.scratch(spark), path, staged_id, staged_text)
        .update()
        .survivors()
        .toDF(*docs.columns)
    )


def _row_locator(source_df: DataFrame) -> Column:
    metadata = source_df.metadataColumn("_metadata")
    return struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


def _fold_case(column_name: str) -> Column:
    return translate(column_name, string.ascii_uppercase, string.ascii_lowercase)
