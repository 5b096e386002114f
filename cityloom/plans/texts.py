"""TF-IDF, topic classification and sentiment analysis for the comments in ``city_texts``."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    explode,
    map_values,
    struct,
    when,
)

from cityloom.functions.columns import all_not_null, column
from cityloom.functions.text import STOP_WORDS
from cityloom.models.evaluation import (
    CLASS_SCORES,
    class_scores,
    overall_scores,
    split_sizes,
)
from cityloom.models.text_classifiers import (
    MAX_ITERATIONS,
    SMOOTHING,
    SentimentModel,
    TopicModel,
)
from cityloom.models.tfidf import Tfidf
from cityloom.models.tracking import ModelRun
from cityloom.operators.relational import materialize_lookup, union_all, union_labelled
from cityloom.operators.sampling import in_holdout
from cityloom.plans.feedback import validate_feedback
from cityloom.runtime import (
    materialize,
    materialize_with_metrics,
    create_local_df,
    spread,
)
from cityloom.sources.tables import read_table
from cityloom.sources.warehouse import InternalTableName, Warehouse

TOPIC_TERMS = 500
SENTIMENT_TERMS = 300
PHRASE_TERMS = 1000
TEST_FRACTION = 0.3
TOPIC_MODEL = InternalTableName("model_topics")

_ID_COLUMN = "text_id"


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "city_texts")).filter(
        col("text").isNotNull()
    )


def _vectorize_examples(
    labelled_df: DataFrame, label_column: str, vocabulary_size: int
) -> tuple[Tfidf, DataFrame]:
    tfidf = Tfidf.fit(labelled_df, vocabulary_size)
    id_columns = [name for name in labelled_df.columns if name == _ID_COLUMN]
    return tfidf, tfidf.vectorize(labelled_df).select(
        *id_columns, col(label_column).alias("actual"), "features"
    )


def _topic_examples(texts_df: DataFrame) -> tuple[Tfidf, DataFrame]:
    return _vectorize_examples(
        texts_df.filter(all_not_null("text", "topic")), "topic", TOPIC_TERMS
    )


def _sentiment_examples(texts_df: DataFrame) -> tuple[Tfidf, DataFrame]:
    labelled_df = texts_df.filter(
        all_not_null("text") & col("sentiment").isin("positive", "negative")
    )
    return _vectorize_examples(labelled_df, "sentiment", SENTIMENT_TERMS)


def _train_with_holdout(
    run: ModelRun,
    model_class: type,
    examples_df: DataFrame,
    parameters: dict,
    *output_columns: str,
) -> tuple[DataFrame, DataFrame]:
    """Fit on the training split and log holdout metrics. Return all predictions and the per-class scores."""
    split_df, sizes = materialize_with_metrics(
        examples_df.withColumn("is_test", in_holdout(_ID_COLUMN, TEST_FRACTION)),
        **split_sizes(),
    )
    model = model_class.fit(split_df.filter(~col("is_test")), "actual")
    predictions_df = materialize(
        model.predict(split_df).select(
            _ID_COLUMN, "is_test", "actual", "predicted", *output_columns
        )
    )
    class_scores_df = materialize_lookup(class_scores(predictions_df.filter("is_test")))
    overall_metrics = overall_scores(class_scores_df)
    accuracy = overall_metrics["accuracy"] if sizes["train_size"] else None
    run.log_scores({"accuracy": accuracy}, parameters, sum(sizes.values()))
    run.log_report(parameters | sizes | overall_metrics)
    run.log_classes(class_scores_df)
    return predictions_df, class_scores_df


def train_topic_model(
    run: ModelRun, texts_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Train naive Bayes on rows of ``text_id``, ``text`` and ``topic``. Return predictions and per-class scores."""
    tfidf, examples_df = _topic_examples(texts_df)
    return _train_with_holdout(
        run,
        TopicModel,
        examples_df,
        {"smoothing": SMOOTHING, "vocabulary_size": len(tfidf.terms)},
    )


def train_sentiment_model(run: ModelRun, texts_df: DataFrame) -> DataFrame:
    """Train logistic regression on rows of ``text_id``, ``text`` and ``sentiment``, and return its predictions."""
    tfidf, examples_df = _sentiment_examples(texts_df)
    parameters = {"max_iterations": MAX_ITERATIONS, "vocabulary_size": len(tfidf.terms)}
    return _train_with_holdout(
        run, SentimentModel, examples_df, parameters, "p_positive"
    )[0]


def store_topic_model(
    warehouse: Warehouse, texts_df: DataFrame, model_table: str = TOPIC_MODEL
) -> None:
    """Fit on all labelled rows and overwrite ``model_table`` in one write, with a row per term and a row per topic."""
    tfidf, examples_df = _topic_examples(texts_df)
    terms_df = create_local_df(
        warehouse.spark, zip(tfidf.terms, tfidf.idf.tolist()), "term string, idf double"
    )
    warehouse.replace(
        model_table,
        union_all([terms_df, TopicModel.fit(examples_df, "actual").classes]),
    )


def classify_with_stored_model(
    warehouse: Warehouse,
    df: DataFrame,
    text_column: str,
    model_table: str = TOPIC_MODEL,
) -> DataFrame:
    """Add ``topic``, ``confidence`` and ``probabilities`` from the stored model; all null for null or empty text."""
    model_df = warehouse.read(model_table)
    idf = dict(sorted(model_df.select("term", "idf").dropna().collect()))
    tfidf = Tfidf(list(idf), np.array(list(idf.values())), STOP_WORDS, with_pairs=False)
    model = TopicModel(model_df.drop("term", "idf").dropna(subset="label"))
    scored_df = model.predict(
        tfidf.vectorize(
            df.select(struct("*").alias("row"), column(text_column).alias("text"))
        )
    )
    probabilities = col("probabilities")
    prediction = struct(
        "predicted",
        array_max(map_values(probabilities)).alias("confidence"),
        probabilities,
    )
    classified_df = scored_df.select(
        "row.*", when(col("text") != "", prediction).alias("_outcome")
    )
    output_fields = {
        "topic": "predicted",
        "confidence": "confidence",
        "probabilities": "probabilities",
    }
    return classified_df.withColumns(
        {name: col("_outcome")[field] for name, field in output_fields.items()}
    ).drop("_outcome")


def text_tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sparse TF-IDF weights for the whole corpus, using its 500 most frequent words."""
    texts_df = _texts(spark, data_dir)
    return Tfidf.fit(texts_df, TOPIC_TERMS).weights(texts_df, _ID_COLUMN)


def text_top_terms(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return each text's top unigrams and bigrams by TF-IDF weight."""
    texts_df = _texts(spark, data_dir)
    return Tfidf.fit(texts_df, PHRASE_TERMS, with_pairs=True).top_terms(
        texts_df, _ID_COLUMN, top_n
    )


def topic_classifier_train(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train the topic model on 70% of the labelled texts. Return all predictions with per-topic holdout scores."""
    run = ModelRun(warehouse or Warehouse.scratch(spark), "topic_bayes", "text")
    predictions_df, class_scores_df = train_topic_model(run, _texts(spark, data_dir))
    topic_scores_df = class_scores_df.select(
        col("label").alias("actual"),
        *(col(name).alias(f"class_{name}") for name in CLASS_SCORES),
    )
    joined_df = predictions_df.join(topic_scores_df, "actual", "left").fillna(0.0)
    return joined_df.select(*predictions_df.columns, *topic_scores_df.columns[1:])


def topic_classify_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all labelled texts and return the topic probabilities for each unlabelled text."""
    tfidf, examples_df = _topic_examples(_texts(spark, data_dir))
    unlabelled_df = _texts(spark, data_dir).filter(
        col("topic").isNull() & (col("text") != "")
    )
    scored_df = TopicModel.fit(examples_df, "actual").predict(
        tfidf.vectorize(unlabelled_df)
    )
    topics_df = scored_df.select(
        _ID_COLUMN, explode("probabilities").alias("topic", "probability"), "predicted"
    )
    return topics_df.withColumn("is_predicted", col("topic") == col("predicted")).drop(
        "predicted"
    )


def stored_topic_model_scoring(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the topic model, then load it to classify the feedback comments and documents.

    The ``topic_scores`` table also includes the per-topic probabilities for each text.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    store_topic_model(warehouse, _texts(spark, data_dir))
    columns_by_table = {
        "module_feedback": ("feedback_id", "comment"),
        "documents": ("doc_id", "text"),
    }
    texts_by_table = {
        name: spread(read_table(spark, data_dir, name).select(*columns)).toDF(
            "row_id", "text"
        )
        for name, columns in columns_by_table.items()
    }
    scored_df = classify_with_stored_model(
        warehouse, union_labelled("table_name", texts_by_table), "text"
    )
    warehouse.replace("topic_scores", scored_df.drop("text"))
    return warehouse.read("topic_scores").drop("probabilities")


def topic_top_terms(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Return the topic model's most probable terms for each topic."""
    tfidf, examples_df = _topic_examples(_texts(spark, data_dir))
    return (
        TopicModel.fit(examples_df, "actual")
        .top_terms(tfidf.terms, top_n)
        .withColumnRenamed("label", "topic")
    )


def sentiment_classifier_train(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train the sentiment model on 70% of the labelled texts and return each text's positive-class probability."""
    run = ModelRun(warehouse or Warehouse.scratch(spark), "sentiment_logistic", "text")
    return train_sentiment_model(run, _texts(spark, data_dir))


def feedback_sentiment_by_module(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings and predicted comment sentiment by module. Ratings are not a model input."""
    tfidf, examples_df = _sentiment_examples(_texts(spark, data_dir))
    valid_df = validate_feedback(
        spread(read_table(spark, data_dir, "module_feedback"))
    ).accepted
    comments_df = tfidf.vectorize(valid_df.withColumnRenamed("comment", "text"))
    scored_df = SentimentModel.fit(materialize(examples_df), "actual").predict(
        comments_df
    )
    sentiment_df = scored_df.withColumn(
        "tone", when(col("text").rlike("[A-Za-z]"), col("predicted"))
    )

    def rating_for_sentiment(sentiment: str) -> Column:
        return when(col("tone") == sentiment, col("rating"))

    return sentiment_df.groupBy("module_name").agg(
        count("*").alias("feedback_count"),
        avg("rating").alias("avg_rating"),
        count("tone").alias("comment_count"),
        *(
            count(rating_for_sentiment(sentiment)).alias(f"{sentiment}_count")
            for sentiment in ("positive", "negative")
        ),
        *(
            avg(rating_for_sentiment(sentiment)).alias(f"{sentiment}_rating")
            for sentiment in ("positive", "negative")
        ),
    )
