"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

from cityloom.runtime import create_local_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "日本語のテキスト",
    "𠮷 é 🙂\x00\t",
    "  two  spaces ",
    "<s> <|endoftext|>",
]


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    return create_local_df(
        spark, zip(ids or range(len(texts)), texts), "doc_id bigint, text string"
    )


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(),
        key=lambda row: (row[id_column] is None, row[id_column]),
    )


def reference_connected_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
