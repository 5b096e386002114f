"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a unit TF-IDF vector over its hashed letter n-grams. Spherical k-means fits a few centroids
per language to cover its registers and scripts. The centroid with the highest cosine similarity gives the prediction.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    shiftrightunsigned,
    when,
    xxhash64,
)

from cityloom.functions.columns import column
from cityloom.llm.arrays import offsets_from_sizes, run_offsets, run_start_mask
from cityloom.llm.batches import list_array, struct_array, make_text_udf
from cityloom.llm.rows import unused_column_name, text_of, with_struct_fields
from cityloom.operators.relational import materialize_lookup, top_per_key
from cityloom.runtime import materialize, materialize_with_metrics

UNDETERMINED = "und"
LONGEST_NGRAM = 3
FEATURE_BITS = 16
FEATURES = 2**FEATURE_BITS
MIN_EXAMPLES_PER_CENTROID = 10
MAX_CLUSTERING_STEPS = 20

# 2^32 divided by the golden ratio, the standard constant for multiplicative hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)
# Centroids are stored sparsely, with one entry per non-zero feature.
_ENTRY = np.dtype([("feature", "<u2"), ("weight", "<f4")])


class _Vectors(NamedTuple):
    """A CSR sparse matrix: row ``i`` has the ``features`` and ``values`` from ``bounds[i]`` to ``bounds[i + 1]``."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        return np.array(
            [values[start:end].sum() for start, end in pairwise(self.bounds.tolist())]
        )

    def unit_tfidf(self, idf: np.ndarray) -> "_Vectors":
        # Unlike a logarithm, the square root damps counts without making a vector's direction depend on text length.
        weights = np.sqrt(self.values.astype(np.float32)) * idf[self.features]
        return self._replace(
            values=weights
            / np.repeat(np.sqrt(self.row_sums(weights**2)), np.diff(self.bounds))
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        row_slices = map(slice, self.bounds[:-1].tolist(), self.bounds[1:].tolist())
        return np.array(
            [
                self.values[row] @ matrix.take(self.features[row], axis=0)
                for row in row_slices
            ]
        )

    def sums_by(self, group_ids: np.ndarray, n_groups: int) -> np.ndarray:
        flat_indices = self.features * n_groups + np.repeat(
            group_ids, np.diff(self.bounds)
        )
        return np.bincount(flat_indices, self.values, FEATURES * n_groups).reshape(
            FEATURES, n_groups
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier, with its sorted ``languages`` and a materialised table of their ``centroids``.

    Sampling noise makes short texts score low against every centroid. The expected cosine for ``n`` n-grams is
    therefore ``1 / sqrt(1 + noise / n)``, capped at the language's ``typical`` cosine. The table stores both values.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: DataFrame
    languages_per_pass: int

    def with_language(
        self, docs: DataFrame, text_column: str = "text", *, min_closeness: float = 0.5
    ) -> DataFrame:
        """Classify each full text, adding ``lang_pred``, ``score`` (cosine to the nearest centroid) and ``rejected``.

        A text is rejected as an unknown language if its score is below ``min_closeness`` times the expected score
        for its length; ``lang_pred`` still holds the nearest language. Ties are broken by ascending language name.
        Null texts, texts without letters, and all texts if the model is empty, get ``und``, score 0 and are rejected.
        Duplicate rows get the same result, and empty input gives empty output. Existing columns with the output
        names are replaced.
        """
        text = text_of(text_column)
        later_pass_starts = range(0, len(self.languages), self.languages_per_pass)[1:]
        if not later_pass_starts:
            return with_struct_fields(docs, self._classifier(0, min_closeness)(text))
        df = docs.select("*", text).toDF(
            *(f"column_{i}" for i in range(len(docs.columns))), "text"
        )
        df = df.withColumn("best", self._classifier(0, min_closeness)("text"))
        for start in later_pass_starts:
            df = materialize(df).withColumn(
                "rival", self._classifier(start, min_closeness)("text")
            )
            new_best = when(
                col("rival.score") > col("best.score"), col("rival")
            ).otherwise(col("best"))
            df = df.withColumn("best", new_best).drop("rival")
        pred_column = unused_column_name(docs)
        return with_struct_fields(
            df.drop("text").toDF(*docs.columns, pred_column), col(pred_column)
        ).drop(pred_column)

    def _classifier(
        self, start: int, min_closeness: float
    ) -> Callable[[Column | str], Column]:
        """Build the classifier UDF for the pass that begins at language index ``start``."""
        subset = self.centroids.filter(
            col("language").isin(
                self.languages[start : start + self.languages_per_pass]
            )
        )
        subset, idf = (
            subset.toArrow().sort_by(
                [("language", "ascending"), ("place", "ascending")]
            ),
            self.idf,
        )
        labels = pa.array([*subset["language"].to_pylist(), UNDETERMINED])
        typical_scores, noise = (
            subset[name].to_numpy() for name in ("typical", "noise")
        )
        sparse = [
            np.frombuffer(entries, _ENTRY) for entries in subset["centroid"].to_pylist()
        ]

        def make_kernel() -> Callable[[pa.Array], pa.Array | list]:
            centroids = np.zeros((FEATURES, len(sparse)), np.float32)
            for i, entries in enumerate(sparse):
                centroids[entries["feature"], i] = entries["weight"]
            return (
                partial(classify, centroids)
                if sparse
                else lambda texts: [(UNDETERMINED, 0.0, True)] * len(texts)
            )

        def classify(centroids: np.ndarray, texts: pa.Array) -> pa.Array:
            counts = _ngram_counts(texts)
            n_ngrams = counts.row_sums(counts.values)
            cosines = counts.unit_tfidf(idf).times(centroids)
            nearest = cosines.argmax(axis=1)
            scores = np.clip(cosines.max(axis=1), 0, 1).astype(np.float64)
            expected = np.minimum(
                typical_scores[nearest],
                1 / np.sqrt(1 + noise[nearest] / np.maximum(n_ngrams, 1)),
            )
            return struct_array(
                lang_pred=labels.take(np.where(n_ngrams > 0, nearest, len(labels) - 1)),
                score=scores,
                rejected=(scores == 0) | (scores < min_closeness * expected),
            )

        return make_text_udf(
            make_kernel, "lang_pred string, score double, rejected boolean"
        )


def fit_language_model(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
    *,
    examples_per_language: int = 1000,
    centroids_per_language: int = 4,
    max_model_bytes: int = 2**27,
) -> LanguageModel:
    """Fit a model on a deterministic sample of at most ``examples_per_language`` distinct texts per language.

    Rows with no label or no letters are ignored. Ids only affect which rows are sampled. Any number of languages is
    supported. Each centroid takes 256 KB per task, so a model larger than ``max_model_bytes`` is applied in
    multiple passes over the texts to keep each pass within that limit.
    """
    sample = _sample_per_language(
        labelled, id_column, text_column, label_column, examples_per_language
    )
    ngrams = make_text_udf(
        lambda: _ngram_counts_to_arrow, "features array<int>, counts array<int>"
    )(col("text"))
    examples, metrics = materialize_with_metrics(
        with_struct_fields(sample, ngrams).drop("text"), rows=count("*")
    )

    feature_counts = (
        examples.select(explode("features").alias("feature"))
        .groupBy("feature")
        .count()
        .toArrow()
    )
    doc_frequencies = np.zeros(FEATURES)
    doc_frequencies[feature_counts["feature"].to_numpy()] = feature_counts[
        "count"
    ].to_numpy()
    idf = (1 + np.log((1 + metrics["rows"]) / (1 + doc_frequencies))).astype(np.float32)

    def fit_centroids(language_examples: pa.Table) -> pa.Table:
        return _fit_language_centroids(
            language_examples.sort_by("lot"), idf, centroids_per_language
        )

    schema = (
        "language string, place bigint, centroid binary, typical double, noise double"
    )
    centroids = materialize(
        examples.groupBy("language").applyInArrow(fit_centroids, schema)
    )
    languages = sorted(
        row.language
        for row in centroids.filter(col("place") == 0).select("language").collect()
    )
    return LanguageModel(
        idf,
        languages,
        centroids,
        max(1, max_model_bytes // (centroids_per_language * FEATURES * 4)),
    )


def _sample_per_language(
    labelled: DataFrame, id_column: str, text_column: str, label_column: str, size: int
) -> DataFrame:
    """Sample up to ``size`` texts per language, pre-filtering in the scan so only slightly more rows are shuffled."""
    text = text_of(text_column)
    sample_key = shiftrightunsigned(xxhash64(column(id_column), text), 11) / 2**53
    df = labelled.select(
        column(label_column).cast("string").alias("language"),
        text.alias("text"),
        sample_key.alias("lot"),
    )
    df = df.filter(col("language").isNotNull() & col("text").rlike(r"\p{L}"))
    sampled = df.join(materialize_lookup(df.groupBy("language").count()), "language")
    sampled = sampled.filter(col("lot") * col("count") < 1.25 * size + 20)
    return top_per_key(
        sampled.groupBy("language", "text").agg(F.min("lot").alias("lot")),
        ["language"],
        ["lot"],
        size,
    )


def _ngram_counts(texts: pa.Array) -> _Vectors:
    """Count each text's hashed n-grams of lowercased letters, collapsing each run of non-letters into one separator."""
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    letter_codes = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(letter_codes).tolist():
        letter_codes[code_point] = (
            ord(chr(code_point).lower()[0]) if chr(code_point).isalpha() else 0
        )
    codes = letter_codes.take(code_points)

    text_offsets = offsets_from_sizes(list(map(len, padded)))
    keep_mask = (codes != 0) | run_start_mask(codes)
    keep_mask[text_offsets[:-1]] = True
    codes = codes[keep_mask]
    text_lengths = np.add.reduceat(keep_mask, text_offsets[:-1], dtype=np.int64)
    row_prefixes = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << FEATURE_BITS, text_lengths
    )

    keys = []
    hashes = np.zeros(len(codes) + 1, np.uint32)
    for shift in range(LONGEST_NGRAM):
        hashes = ((hashes ^ (hashes >> 15))[:-1] + codes[shift:] + 1) * _MULTIPLIER
        start_prefixes = row_prefixes[: len(hashes)]
        is_valid = start_prefixes == row_prefixes[shift:] if shift else codes != 0
        keys.append((start_prefixes | (hashes >> (32 - FEATURE_BITS)))[is_valid])
    keys = np.sort(np.concatenate(keys))
    key_offsets = run_offsets(run_start_mask(keys))
    distinct_keys = keys[key_offsets[:-1]].astype(np.int64)
    row_offsets = np.searchsorted(
        distinct_keys, np.arange(len(padded) + 1) << FEATURE_BITS
    )
    return _Vectors(distinct_keys & (FEATURES - 1), np.diff(key_offsets), row_offsets)


def _ngram_counts_to_arrow(texts: pa.Array) -> pa.Array:
    features, counts, offsets = _ngram_counts(texts)
    return struct_array(
        features=list_array(features, offsets), counts=list_array(counts, offsets)
    )


def _fit_language_centroids(
    examples: pa.Table, idf: np.ndarray, max_centroids: int
) -> pa.Table:
    """Fit spherical k-means on one language's examples and calibrate it with leave-one-out cosine similarities."""
    features, values = (
        examples[name].combine_chunks() for name in ("features", "counts")
    )
    offsets = offsets_from_sizes(features.value_lengths().to_numpy())
    counts = _Vectors(
        features.flatten().to_numpy(), values.flatten().to_numpy(), offsets
    )
    vectors = counts.unit_tfidf(idf)
    row_indices = np.arange(len(examples))

    n_clusters = max(1, min(max_centroids, len(examples) // MIN_EXAMPLES_PER_CENTROID))
    nearest = row_indices % n_clusters
    for _ in range(MAX_CLUSTERING_STEPS):
        cluster_ids = nearest
        cluster_sums = vectors.sums_by(cluster_ids, n_clusters)
        norms = np.maximum(np.linalg.norm(cluster_sums, axis=0), 1)
        dot_products = vectors.times(cluster_sums)
        nearest = (dot_products / norms).argmax(axis=1)
        if np.array_equal(nearest, cluster_ids):
            break

    cosines = dot_products / norms
    assigned_dots = dot_products[row_indices, cluster_ids]
    cosines[row_indices, cluster_ids] = (assigned_dots - 1) / np.sqrt(
        np.maximum(norms[cluster_ids] ** 2 - 2 * assigned_dots + 1, 1)
    )
    held_out_scores = np.clip(cosines.max(axis=1), 1e-6, 1)
    noise = np.median(counts.row_sums(counts.values) * (1 / held_out_scores**2 - 1))
    centroids = (cluster_sums / norms).T
    return pa.table(
        {
            "language": examples["language"][:n_clusters],
            "place": np.arange(n_clusters),
            "centroid": [
                np.rec.fromarrays((vec.nonzero()[0], vec[vec != 0]), _ENTRY).tobytes()
                for vec in centroids
            ],
            "typical": np.full(n_clusters, np.median(held_out_scores)),
            "noise": np.full(n_clusters, noise),
        }
    )
