"""Test that batch parsing keeps only a few pages in memory as Python objects at a time."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, concat, lit, repeat

from cityloom import runtime
from cityloom.operators import pages as operators
from tests.support import as_tuples, assert_same_rows, write_tables

# Synthetic HTML page.
PAGE = '<div id="content">' + '<p class="note">a <a href="/file.csv">note</a></p>' * 10


@pytest.fixture
def pages_dir(spark, tmp_path) -> str:
    base_response = {"kind": "page", "status_code": 200, "url": "https://site.example/"}
    rows = [
        base_response | {"response_id": i, "body": PAGE * (i % 5) or None}
        for i in range(100)
    ]
    return write_tables(tmp_path, web_responses=rows)


def assert_bounded_parse_memory(job, spark, data_dir: str, monkeypatch) -> None:
    baseline_rows = as_tuples(job(spark, data_dir))
    parsers = []
    original_arrow_udf = arrow_udf
    monkeypatch.setattr(runtime, "MAX_UNPACKED_BYTES", 2000)
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda parse, return_type: parsers.append(parse)
        or original_arrow_udf(parse, return_type),
    )
    assert baseline_rows
    assert_same_rows(job(spark, data_dir), baseline_rows)

    def measure_peak_bytes(page_count: int) -> int:
        batch = pa.array([PAGE] * page_count)
        tracemalloc.start()
        try:
            assert len(parsers[0](batch)) == page_count
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(400) < 3 * measure_peak_bytes(40)


@pytest.fixture
def long_pages(spark, monkeypatch):
    """Return 6 MB of pages in one partition and patch Arrow UDFs to reject batches over 2 MiB."""
    original_arrow_udf = arrow_udf

    def size_limited_udf(parse, return_type):
        def parse_with_size_check(bodies: pa.Array) -> pa.Array:
            if bodies.nbytes > 2**21:
                raise ValueError(f"{bodies.nbytes} bytes in one batch")
            return parse(bodies)

        return original_arrow_udf(parse_with_size_check, return_type)

    monkeypatch.setattr(F, "arrow_udf", size_limited_udf)
    body = concat(lit(f"{PAGE}<table><td>"), "id", repeat(lit(" "), 60_000))
    return spark.range(100, numPartitions=1).withColumns(
        {"url": lit("https://site.example/"), "body": body}
    )


def test_text_and_table_extraction_use_small_arrow_batches(spark, long_pages):
    original_conf = spark.conf.getAll
    assert len(operators.extract_text_blocks(long_pages, "id").collect()) == 1100
    assert (
        len(operators.extract_selected_text(long_pages, "id", "p.note").collect())
        == 1000
    )
    assert [row.records for row in operators.extract_tables(long_pages).collect()] == [
        [[str(n)]] for n in range(100)
    ]
    assert spark.conf.getAll == original_conf


def test_link_extraction_uses_small_arrow_batches(long_pages):
    expected = [(i, "https://site.example/file.csv", 1, "note", 1) for i in range(100)]
    assert_same_rows(operators.extract_links(long_pages, "id"), expected)
