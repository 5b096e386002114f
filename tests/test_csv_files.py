"""Tests for CSV ingestion, using synthetic files with edge-case and malformed quoting."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from cityloom.sources.csv_files import read_csv_files
from cityloom.sources.csv_records import UnclosedQuoteError
from tests.support import as_tuples, assert_same_rows


def write(path, *records: str) -> str:
    path.write_text("\n".join(["no,note", *records]))
    return str(path)


def test_reads_single_line_and_multiline_files_together(spark, tmp_path):
    write(tmp_path / "plain.csv", '1,"a, ""b"""', '2,5" pipe')
    write(
        tmp_path / "with breaks.csv",
        *(f"{i},x" for i in range(3, 3000)),
        '0,6" pipe',
        '"a\nb","c\n""d""\n"',
    )
    df = read_csv_files(spark, str(tmp_path)).filter("note != 'x'")
    assert_same_rows(
        df, [("1", 'a, "b"'), ("2", '5" pipe'), ("0", '6" pipe'), ("a\nb", 'c\n"d"\n')]
    )


@pytest.mark.parametrize("later", ["9,plain", '9,"also open', '9,"closed"'])
def test_unclosed_quote_raises_instead_of_dropping_records(spark, tmp_path, later):
    path = write(
        tmp_path / "broken.csv",
        "1,a",
        '2,"open',
        *(f"{i},x" for i in range(1000)),
        later,
        "3,z",
    )
    with pytest.raises(UnclosedQuoteError, match="broken.csv"):
        read_csv_files(spark, path, "no int, note string")


def random_records(seed: int, count: int) -> list[tuple[str, str, str]]:
    rng = random.Random(seed)
    tokens = [
        "\n",
        "\r\n",
        "\r",
        '"',
        '""',
        ",",
        '","',
        '\n"',
        "a",
        "é🙂",
        "1,x",
        " " * 30,
    ]
    return [
        (
            str(i),
            *("x" + "".join(rng.choices(tokens, k=rng.randrange(6))) for _ in "ab"),
        )
        for i in range(count)
    ]


def as_csv(records: list, line_terminator: str = "\n") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(
        [("no", "first", "last"), *records]
    )
    return buffer.getvalue().encode()


def test_large_multiline_file_is_parsed_across_partitions(spark, settings, tmp_path):
    settings({"files.maxPartitionBytes": "50k"})
    records = random_records(1, 20_000)
    (tmp_path / "large.csv").write_bytes(as_csv(records))
    df = read_csv_files(spark, str(tmp_path))
    settings({"files.maxPartitionBytes": "1g"})
    actual = df.withColumn("task", spark_partition_id()).toArrow()
    assert_same_rows(actual.drop_columns("task"), records)
    assert (
        max(actual["task"].value_counts().field("counts").to_pylist())
        < len(records) / 10
    )


@pytest.mark.parametrize("split_bytes", [7, 150])
def test_records_headers_and_blank_lines_can_span_multiple_splits(
    spark, settings, tmp_path, split_bytes
):
    settings(
        {
            "files.maxPartitionBytes": split_bytes,
            "execution.arrow.maxRecordsPerBatch": 3,
        }
    )
    long_records = [("long", "no,quote\nin,here\n" * (split_bytes // 5), '\n""\n\n')]
    records_per_file = [
        random_records(seed, split_bytes // 7) + long_records for seed in range(3)
    ]
    (tmp_path / "marked.csv").write_bytes(
        b"\xef\xbb\xbf" + as_csv(records_per_file[0], "\r\n")
    )
    (tmp_path / "late.csv").write_bytes(
        b"\n" * 20 + as_csv(records_per_file[1], "\n\n").rstrip(b"\n")
    )
    (tmp_path / "returns.csv").write_bytes(as_csv(records_per_file[2], "\r"))
    (tmp_path / "header only.csv").write_bytes(as_csv([]))
    df = read_csv_files(spark, str(tmp_path), "no string, first string, last string")
    assert_same_rows(
        df, [(*record, None) for records in records_per_file for record in records]
    )


def test_multiline_header_can_span_splits(spark, settings, tmp_path):
    settings({"files.maxPartitionBytes": 4})
    (tmp_path / "a.csv").write_text('no,"a\nlong\nname"\n1,x\n')
    assert read_csv_files(spark, str(tmp_path)).toArrow().to_pylist() == [
        {"no": "1", "a\nlong\nname": "x"}
    ]


def test_single_line_and_multiline_readers_match_on_types_nulls_and_malformed_records(
    spark, tmp_path
):
    records = [
        "1,",
        '2,""',
        "three,x",
        "4",
        "5,a,b",
        "  ",
        ' 6,"a"b',
        '7,5" pipe',
        "#8,\\",
        "nan,\x00",
    ]
    single_line_rows = as_tuples(
        read_csv_files(
            spark, write(tmp_path / "a.csv", *records), "no double, note string"
        )
    )
    multiline_df = read_csv_files(
        spark, write(tmp_path / "b.csv", *records, '9,"a\nb"'), "NO double, note string"
    )
    assert_same_rows(multiline_df, [*single_line_rows, (9.0, "a\nb", None)])
    with pytest.raises(Exception, match="header does not conform"):
        read_csv_files(spark, str(tmp_path / "b.csv"), "note string, no int").collect()


@pytest.mark.parametrize("later", ["9,plain", '9,"closed"'])
def test_detects_unclosed_quote_across_many_splits(spark, settings, tmp_path, later):
    settings({"files.maxPartitionBytes": 500})
    write(tmp_path / "sound.csv", '1,"a\nb"')
    write(
        tmp_path / "broken.csv",
        '2,"open',
        *(f"{i},x" for i in range(1000)),
        later,
        "3,z",
    )
    with pytest.raises(UnclosedQuoteError, match=r"closed in [^,]*broken.csv$"):
        read_csv_files(spark, str(tmp_path))
