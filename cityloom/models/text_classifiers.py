"""Classifiers over TF-IDF ``features``: naive Bayes for topics and logistic regression for binary sentiment."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_prepend,
    arrays_zip,
    col,
    collect_list,
    exp,
    get,
    inline,
    lit,
    log,
    map_from_arrays,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    unwrap_udt,
    when,
    zeroifnull,
    zip_with,
)

from cityloom.functions.columns import collection_literal
from cityloom.operators.relational import materialize_lookup
from cityloom.runtime import with_columns_once, with_column_once, materialize

SMOOTHING = 0.1
MAX_ITERATIONS = 200
# Models with up to this many weights are inlined as literals. Larger models use a join, with the same result.
MAX_INLINED_WEIGHTS = 100_000


@dataclass(frozen=True)
class TopicModel:
    """Multinomial naive Bayes, stored as one row per ``label`` with its ``examples`` count and ``log_likelihoods``.

    The priors are unsmoothed class frequencies, whereas Spark's ``NaiveBayes`` also smooths the priors.
    """

    classes: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, label: str) -> "TopicModel":
        """Fit on rows with ``features`` and a string label by summing the features of each class."""
        smoothed = transform(
            vector_to_array(Summarizer.sum(col("features"))), lambda x: x + SMOOTHING
        )
        sums_df = train_df.groupBy(col(label).alias("label")).agg(
            F.count("*").alias("examples"), smoothed.alias("masses")
        )
        log_probs = transform("masses", lambda x: log(x / col("total"))).alias(
            "log_likelihoods"
        )
        return cls(
            materialize(
                with_column_once(sums_df, "total", _total(col("masses"))).select(
                    "label", "examples", log_probs
                )
            )
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a map of class ``probabilities`` and the most probable class as ``predicted``, breaking ties by name."""
        num_weights = self.classes.agg(
            zeroifnull(F.sum(size("log_likelihoods")))
        ).first()[0]
        with_scores = (
            self._inlined_scores
            if num_weights <= MAX_INLINED_WEIGHTS
            else self._joined_scores
        )
        softmax_columns = {
            "_best": array_max("_scores"),
            "_odds": transform("_scores", lambda score: exp(score - col("_best"))),
            "_total": _total(col("_odds")),
        }
        output_columns = {
            "probabilities": map_from_arrays(
                "_labels", transform("_odds", lambda odds: odds / col("_total"))
            ),
            "predicted": get(
                "_labels", array_position("_scores", col("_best")).cast("int") - 1
            ),
        }
        scored_df = with_columns_once(
            with_scores(with_column_once(rows, "_sparse", unwrap_udt("features"))),
            softmax_columns,
        )
        return scored_df.withColumns(output_columns).drop(
            "_sparse", "_labels", "_scores", *softmax_columns
        )

    def top_terms(self, vocabulary: list[str], top_n: int) -> DataFrame:
        """Return the ``top_n`` most probable vocabulary terms per class, breaking ties alphabetically."""
        neg_log_probs = transform(
            F.slice("log_likelihoods", 1, len(vocabulary)), lambda x: -x
        ).alias("falling")
        ranked = sort_array(
            arrays_zip(
                neg_log_probs,
                collection_literal(vocabulary, "array<string>").alias("term"),
            )
        )
        top_terms_df = self.classes.select(
            "label", posexplode(F.slice(ranked, 1, top_n)).alias("place", "entry")
        )
        probability = exp(-col("entry.falling")).alias("probability")
        return top_terms_df.select(
            "label", (col("place") + 1).alias("term_rank"), "entry.term", probability
        )

    def _inlined_scores(self, rows: DataFrame) -> DataFrame:
        classes = sorted(self.classes.collect())
        log_probs = collection_literal(
            [row.log_likelihoods for row in classes], "array<array<double>>"
        )
        class_counts = collection_literal(
            [row.examples for row in classes], "array<bigint>"
        )
        scores = zip_with(
            log_probs,
            class_counts,
            lambda weights, count: _dot("_sparse", weights) + log(count),
        )
        labels = collection_literal([row.label for row in classes], "array<string>")
        return with_column_once(rows, "_scores", scores).withColumn("_labels", labels)

    def _joined_scores(self, rows: DataFrame) -> DataFrame:
        """Score documents by joining to class weights on term. The prior is a bias term with index -1 and value 1."""
        rows = materialize(rows.withColumn("_row", monotonically_increasing_id()))
        log_weights = posexplode(
            array_prepend("log_likelihoods", log("examples"))
        ).alias("place", "log")
        weights_df = (
            self.classes.select("label", log_weights)
            .withColumn("term", col("place") - 1)
            .drop("place")
        )
        entries = arrays_zip(
            array_prepend("_sparse.indices", -1), array_prepend("_sparse.values", 1.0)
        )
        terms_df = rows.select("_row", inline(entries)).toDF("_row", "term", "value")
        # Decimal sums are order-independent, so classes with equal weights stay tied.
        score = F.sum((col("value") * col("log")).cast("decimal(28, 20)")).cast(
            "double"
        )
        scores_df = (
            terms_df.join(materialize_lookup(weights_df), "term")
            .groupBy("_row", "label")
            .agg(score.alias("score"))
        )
        class_scores = sort_array(collect_list(struct("label", "score")))
        row_scores_df = scores_df.groupBy("_row").agg(
            class_scores["label"].alias("_labels"),
            class_scores["score"].alias("_scores"),
        )
        return rows.join(row_scores_df, "_row").drop("_row")


@dataclass(frozen=True)
class SentimentModel:
    """L2-regularised logistic regression that minimises total log loss plus half the sum of squared coefficients."""

    coefficients: list[float]
    intercept: float

    @classmethod
    def fit(cls, train_df: DataFrame, label: str) -> "SentimentModel":
        """Fit on rows with ``features`` and the label ``positive`` or ``negative``."""
        row_count = train_df.count()
        if not row_count:
            return cls([], 0.0)
        # Spark averages the loss, so divide the penalty by the row count.
        estimator = LogisticRegression(
            maxIter=MAX_ITERATIONS, regParam=1 / row_count, standardization=False
        )
        is_positive = (col(label) == "positive").cast("int")
        model = estimator.setTol(1e-8).fit(
            train_df.select("features", is_positive.alias("label"))
        )
        return cls(model.coefficients.toArray().tolist(), model.intercept)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``p_positive`` and the more probable class as ``predicted``."""
        margin = (
            _dot("_sparse", collection_literal(self.coefficients, "array<double>"))
            + self.intercept
        )
        rows = with_column_once(rows, "_sparse", unwrap_udt("features"))
        scored_df = rows.withColumn("p_positive", 1 / (1 + exp(-margin))).drop(
            "_sparse"
        )
        predicted = when(col("p_positive") > 0.5, "positive").otherwise("negative")
        return scored_df.withColumn("predicted", predicted)


def _dot(sparse_column: str, weights: Column) -> Column:
    """Return the dot product of an unwrapped sparse vector and a weight array, treating missing weights as 0."""
    indices = col(sparse_column)["indices"]
    values = col(sparse_column)["values"]
    return _total(
        zip_with(
            indices,
            values,
            lambda index, value: value * zeroifnull(get(weights, index)),
        )
    )


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
