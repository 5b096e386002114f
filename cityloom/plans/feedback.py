"""Course feedback: validate submissions, load the valid ones and normalize comment text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from cityloom.functions.text import expand_abbreviations, letters_only
from cityloom.operators.maintenance import ValidationResult, insert_if_absent
from cityloom.operators.ordering import with_row_number
from cityloom.operators.relational import union_all
from cityloom.plans.star import validate_batch
from cityloom.runtime import run_concurrently, spread
from cityloom.sources.csv_files import MALFORMED_COLUMN
from cityloom.sources.tables import read_table
from cityloom.sources.warehouse import InternalTableName, Warehouse

FEEDBACK = "user_feedback"
QUARANTINE = InternalTableName("quarantine_feedback")
DEFAULT_RATING = 3

# Course abbreviations, in expansion order.
ABBREVIATIONS = {
    "ml": "machine learning",
    "nlp": "natural language processing",
    "api": "application programming interface",
    "etl": "extract transform load",
    "eda": "exploratory data analysis",
    "cv": "computer vision",
    "dl": "deep learning",
    "sql": "structured query language",
}


def validate_feedback(submissions: DataFrame) -> ValidationResult:
    """Fill null ratings and comments with defaults, then require a module name and a rating from 1 to 5."""
    rejection_rules = {
        "module_required": col("module_name").isNull() | (col("module_name") == ""),
        "bad_rating": ~col("rating").between(1, 5),
    }
    return validate_batch(
        submissions.fillna({"rating": DEFAULT_RATING, "comment": ""}), rejection_rules
    )


def load_feedback(warehouse: Warehouse, submissions: DataFrame) -> int:
    """Append valid submissions and quarantine the rest, skipping any ``feedback_id`` already loaded."""
    valid_df, rejected_df = validate_feedback(submissions)
    inserted_count, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: insert_if_absent(warehouse, FEEDBACK, valid_df, ["feedback_id"]),
            lambda: insert_if_absent(
                warehouse, QUARANTINE, rejected_df, ["feedback_id", MALFORMED_COLUMN]
            ),
        ],
    )
    return inserted_count


def list_feedback(warehouse: Warehouse) -> DataFrame:
    """Return the stored feedback with a ``list_position`` row number, newest first."""
    newest_first = [desc("submitted_at"), desc("feedback_id")]
    return with_row_number(warehouse.read(FEEDBACK), newest_first, "list_position")


def feedback_intake(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest all submissions and return each with its list position or rejection reason."""
    warehouse = warehouse or Warehouse.scratch(spark)
    load_feedback(warehouse, read_table(spark, data_dir, "module_feedback"))
    is_accepted = col("reason").isNull().alias("accepted")
    return union_all([list_feedback(warehouse), warehouse.read(QUARANTINE)]).select(
        "feedback_id",
        "module_name",
        "rating",
        "comment",
        is_accepted,
        "reason",
        "list_position",
    )


def feedback_text_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two cleaned versions of each comment: one with letters only and one with abbreviations expanded."""
    return spread(read_table(spark, data_dir, "module_feedback")).select(
        "feedback_id",
        letters_only("comment").alias("normalized"),
        expand_abbreviations("comment", ABBREVIATIONS).alias("expanded"),
    )
