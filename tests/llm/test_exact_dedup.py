import hashlib
import os
import time
from collections import defaultdict
from importlib import resources

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from cityloom.llm.exact_dedup import CopyTracker, drop_exact_copies
from cityloom.llm.queries import exact_dedup
from cityloom.sources.warehouse import Warehouse
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_matches_sql, assert_same_rows, read_rows


def write_document_batch(spark, output_dir, texts_by_id: dict) -> str:
    documents(spark, list(texts_by_id.values()), list(texts_by_id)).coalesce(
        1
    ).write.parquet(str(output_dir), mode="append")
    return str(output_dir)


def test_sample_documents_match_sql(spark, sample_dir):
    sql = resources.read_text("cityloom.llm", "sql/exact_dedup.sql")
    assert_matches_sql(exact_dedup(spark, sample_dir), sample_dir, sql)


def test_sample_and_edge_case_documents_match_reference(spark, sample_dir, tmp_path):
    texts = [row["text"] for row in read_rows(sample_dir, "documents")]
    texts += [*EDGE_CASE_TEXTS, *(text.upper() for text in texts[:50])]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[(text or "").encode().lower()].append(doc_id)
    expected = [
        (
            doc_id,
            ids[-1],
            len(ids),
            doc_id == ids[-1],
            hashlib.sha256(normalized_text).hexdigest(),
        )
        for normalized_text, ids in groups.items()
        for doc_id in ids
    ]
    write_document_batch(spark, tmp_path / "documents.parquet", dict(enumerate(texts)))
    assert_same_rows(exact_dedup(spark, str(tmp_path)), expected)


def test_backdated_file_is_ingested_exactly_once(spark, warehouse, tmp_path):
    tracker = CopyTracker(
        warehouse, write_document_batch(spark, tmp_path / "corpus", {1: "a", 2: "b"})
    ).update()
    existing_files = set((tmp_path / "corpus").iterdir())
    write_document_batch(spark, tmp_path / "corpus", {3: "A", 4: "c"})
    for path in set((tmp_path / "corpus").iterdir()) - existing_files:
        os.utime(path, (time.time() - 30 * 86_400,) * 2)
    assert tracker.update().update().decisions().count() == 4
    assert_same_rows(tracker.survivors(), [(2, "b"), (3, "A"), (4, "c")])


def test_state_survives_restart_and_hash_collisions_do_not_merge_groups(
    spark, warehouse, tmp_path, monkeypatch
):
    def create_tracker() -> CopyTracker:
        return CopyTracker(
            warehouse,
            corpus_dir,
            digest=lambda text: length(text).cast("string").cast("binary"),
        )

    def append_then_fail(*args, **kwargs):
        original_append(*args, **kwargs)
        raise OSError("stopped before the batch was committed")

    corpus_dir = write_document_batch(
        spark, tmp_path / "a corpus", {5: "abc", 6: "xyz", 7: "long one"}
    )
    original_append = Warehouse.append
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "append", append_then_fail)
        create_tracker().update()
    write_document_batch(spark, corpus_dir, {1: "ABC", 9: "XYZ", 8: "qqq"})
    decisions_df = create_tracker().update().decisions()
    expected = [
        (1, 5, 2, 5),
        (5, 5, 2, 5),
        (6, 9, 2, 5),
        (9, 9, 2, 5),
        (8, 8, 1, 5),
        (7, 7, 1, 7),
    ]
    assert_same_rows(
        decisions_df.select("doc_id", "keep_id", "group_size", "first_id"), expected
    )


def test_handles_edge_case_rows_and_column_name_conflicts(spark):
    long_text = generate_text(1, 200_000)
    texts = [
        None,
        "",
        "É",
        "é",
        "Same",
        "sAME",
        "sAME",
        "lone",
        long_text + "a",
        long_text + "b",
        long_text.upper() + "A",
    ]
    docs = documents(spark, texts, [2, 1, 3, 4, None, 5, 5, None, 6, 7, 8])
    deduplicated_df = drop_exact_copies(
        docs.selectExpr("*", "1 AS _metadata", "2 AS locator", "3 AS twin", "4 AS twin")
    )
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "_metadata",
        "locator",
        "twin",
        "twin",
    ]
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(2,), (3,), (4,), (5,), (None,), (7,), (8,)]
    )


def test_tracker_preserves_source_columns_with_internal_names(
    spark, warehouse, tmp_path
):
    docs = documents(spark, ["a", "A"]).selectExpr(
        "*", "1 AS _metadata", "2 AS locator", "3 AS digest"
    )
    docs.write.parquet(str(tmp_path / "corpus"))
    assert_same_rows(
        CopyTracker(warehouse, str(tmp_path / "corpus")).update().survivors(),
        [(1, "A", 1, 2, 3)],
    )


def test_empty_input(spark):
    assert drop_exact_copies(documents(spark, [])).collect() == []
