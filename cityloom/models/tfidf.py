"""TF-IDF weighting of a ``text`` column. Fitting takes one aggregation, and transforming needs no shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    unwrap_udt,
)

from cityloom.functions.columns import collection_literal
from cityloom.functions.text import STOP_WORDS, word_bigrams, words
from cityloom.runtime import with_column_once


@dataclass(frozen=True)
class Tfidf:
    """A fitted TF-IDF model: the most frequent terms, sorted alphabetically, and their inverse document frequencies."""

    terms: list[str]
    idf: np.ndarray
    stop_words: Sequence[str]
    with_pairs: bool

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        vocab_size: int,
        stop_words: Sequence[str] = STOP_WORDS,
        with_pairs: bool = False,
    ) -> "Tfidf":
        """Fit on the ``vocab_size`` most frequent terms, breaking ties alphabetically.

        Terms are unigrams, plus bigrams if ``with_pairs`` is set.
        """
        # Compute all counts in one pass: each document emits an empty sentinel, its distinct terms, then all its terms.
        distinct_terms = array_prepend(array_distinct("_terms"), "")
        exploded_terms = posexplode(concat("once", "_terms")).alias("place", "term")
        is_distinct_term = col("place") < col("mentions")
        counts = (
            _with_terms(documents, stop_words, with_pairs)
            .withColumn("once", distinct_terms)
            .withColumn("mentions", size("once"))
            .select("mentions", exploded_terms)
            .groupBy("term")
            .agg(
                count_if(is_distinct_term).alias("texts"),
                count_if(~is_distinct_term).alias("uses"),
            )
        )
        most_frequent = counts.orderBy(col("term") != "", desc("uses"), "term").limit(
            vocab_size + 1
        )
        doc_freqs = dict(sorted(most_frequent.select("term", "texts").collect()))
        num_docs = doc_freqs.pop("", 0)
        idf = np.log((1 + num_docs) / (1 + np.array(list(doc_freqs.values())))) + 1
        return cls(list(doc_freqs), idf, stop_words, with_pairs)

    def vectorize(self, documents: DataFrame) -> DataFrame:
        """Add the sparse vector columns ``counts`` (term counts) and ``features`` (L2-normalized TF-IDF weights)."""
        # Vectors cannot be empty, so an empty vocabulary gets a placeholder term that never occurs.
        terms, idf = (self.terms, self.idf) if self.terms else ([""], [1.0])
        stages = (
            CountVectorizerModel.from_vocabulary(
                terms, inputCol="_terms", outputCol="counts"
            ),
            ElementwiseProduct(
                scalingVec=Vectors.dense(idf), inputCol="counts", outputCol="_weighted"
            ),
            Normalizer(inputCol="_weighted", outputCol="features"),
        )
        df = _with_terms(documents, self.stop_words, self.with_pairs)
        for stage in stages:
            df = stage.transform(df)
        return df.drop("_terms", "_weighted")

    def weights(self, documents: DataFrame, key: str) -> DataFrame:
        """Return one row per vocabulary ``term`` in each document, with its ``term_count`` and ``weight``."""
        return self._entries(documents).select(key, inline("entries"))

    def top_terms(self, documents: DataFrame, key: str, top_k: int) -> DataFrame:
        """Return each document's ``top_k`` terms by weight with their ``term_rank``, breaking ties alphabetically."""
        sortable_entries = transform(
            "entries",
            lambda entry: struct(
                (-entry["weight"]).alias("falling"), entry.alias("entry")
            ),
        )
        top_entries = posexplode(
            F.slice(sort_array(sortable_entries), 1, top_k)["entry"]
        ).alias("place", "entry")
        ranked = self._entries(documents).select(key, top_entries)
        return ranked.select(
            key, (col("place") + 1).alias("term_rank"), "entry.term", "entry.weight"
        )

    def _entries(self, documents: DataFrame) -> DataFrame:
        vectors = struct(
            *(unwrap_udt(name).alias(name) for name in ("counts", "features"))
        )
        df = with_column_once(self.vectorize(documents), "_sparse", vectors)
        vocabulary = collection_literal(self.terms, "array<string>")
        entries = arrays_zip(
            transform("_sparse.counts.indices", lambda index: vocabulary[index]).alias(
                "term"
            ),
            col("_sparse.counts.values").cast("array<bigint>").alias("term_count"),
            col("_sparse.features.values").alias("weight"),
        )
        return with_column_once(df, "entries", entries)


def _with_terms(
    documents: DataFrame, stop_words: Sequence[str], with_pairs: bool
) -> DataFrame:
    df = documents.withColumn("_terms", words(coalesce("text", lit("")), stop_words))
    return (
        df.withColumn("_terms", concat("_terms", word_bigrams("_terms")))
        if with_pairs
        else df
    )
