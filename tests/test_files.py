"""Compare the file ingestion jobs with standard library parsers on sample and edge-case files."""

import csv
import io
import json
import math
import re
import zipfile
from urllib.parse import urlsplit

import pytest

from cityloom.plans import files
from tests.sample_files import build_workbook
from tests.support import assert_same_rows, extract_json_fields, read_rows, write_tables

RESALE_COLUMNS = [
    "month",
    "town",
    "flat_type",
    "street_name",
    "floor_area_sqm",
    "resale_price",
]

# Synthetic test data, including deliberately malformed files.
EDGE_CASE_CSV = [
    b'\xef\xbb\xbf\r\nresale_price,town\r\n\r\n1e3," a,""b""\r\n\r\nc"\r\n12 ,""\r\nNaN',
    b'town\n""\n \n5" pipe\n',
    b'town,month\n"open,2024-01\nx,y\n',
    b'town,month\n"closed" early,2024-01\n',
    b"town,town\na,b\n",
    b"Town\na\n",
    b"town,month\na,b,c\n",
    b"town;month|x\na;b\nc;d;e\n;\n",
    b'a\tb|c\n1\t"x\ty"\n',
    b"town|x\ncaf\xe9 \x80|1\n",
    b"town\n\x81\n",
    b"a,,c,d,e\n+1,1.,TRUE,,1\n-2,.5e1,false,,x\n",
    b"town,month\n",
    b"\n\r\n",
    b"",
    b'town\n"' + b'long ""x"" ' * 20_000 + b'"\n',
]
EDGE_CASE_JSON = [
    b'[{"a": 1, "a": "2", "A": null, "b": {"c": 1, "c": 2}, "d": [1], "e": false, "f": -1.5e2, "": "\\u00e9"}, {}]',
    b'{"a": 1}\r\n  \n{"a": 12345678901234567890123}',
    b'{"a": 1}\n{"a": ',
    b'{"a": 1} {"a": 2}',
    b'{\n"a": 1}',
    b'[{"a": 1}, 2]',
    b'[{"a": 1}] x',
    b'{"a": "\xe9"}',
    b"[]",
    b"",
]


@pytest.fixture(scope="module")
def folder(spark, sample_dir, tmp_path_factory) -> str:
    edge_cases = [
        (origin, "odd.csv", content)
        for content in EDGE_CASE_CSV
        for origin in ("upload", "url")
    ]
    edge_cases += [("url", "odd.json", content) for content in EDGE_CASE_JSON]
    rows = [
        {
            "file_id": -i,
            "origin": origin,
            "url": f"http://x.example/{name}",
            "file_name": name,
            "content": content,
        }
        | {"target_table": "resale" if origin == "upload" else "../Odd target"}
        for i, (origin, name, content) in enumerate(edge_cases)
    ]
    return write_tables(
        tmp_path_factory.mktemp("files"),
        data_files=read_rows(sample_dir, "data_files") + rows,
    )


def read_matching_files(
    data_dir: str, name_pattern: str = "", content_type: str | None = None, **filters
) -> list[dict]:
    return [
        row
        for row in read_rows(data_dir, "data_files")
        if re.search(name_pattern, row["file_name"] or "")
        or (content_type and content_type in (row["content_type"] or "").lower())
        if filters.items() <= row.items()
    ]


def records(text: str, delimiter: str = ",", strict: bool = True) -> list[list[str]]:
    csv.field_size_limit(2**30)
    return [
        row
        for row in csv.reader(
            io.StringIO(text, newline=""), delimiter=delimiter, strict=strict
        )
        if row
    ]


def parse_csv_strict(content: bytes | None) -> tuple[list, list]:
    try:
        header, *rows = records((content or b"").decode("utf-8-sig"))
    except (ValueError, csv.Error):
        return [], []
    return (header, rows) if all(len(row) <= len(header) for row in rows) else ([], [])


def decode(content: bytes) -> tuple[str, str]:
    for codec in ("utf-8-sig", "cp1252", "latin-1"):
        try:
            return codec.removesuffix("-sig"), content.decode(codec)
        except UnicodeDecodeError:
            continue


def parse_csv_permissive(content: bytes) -> tuple[list, list]:
    text = decode(content)[1]
    lines = [line for line in re.split(r"\r?\n", text) if line]
    # Append a sentinel line to detect an unclosed quote, which would consume it as part of the field.
    *rows, last_row = records(
        text + "\nEND", max(",;\t|", key="".join(lines[:1]).count), strict=False
    )
    valid_rows = [row for row in rows[1:] if len(row) <= len(rows[0])]
    return (
        (rows[0], valid_rows)
        if valid_rows and last_row == ["END"]
        else (["raw_text"], [[line] for line in lines])
    )


def parse_json_objects(content: bytes | None) -> list | None:
    try:
        text = content.decode("utf-8-sig")
        is_array = text.lstrip().startswith("[")
        parsed = (
            json.loads(text)
            if is_array
            else [json.loads(line) for line in text.split("\n") if line.strip()]
        )
    except (AttributeError, ValueError):
        return None
    return parsed if all(isinstance(value, dict) for value in parsed) else None


def count_sheet_rows(content: bytes) -> int | None:
    """Count the data rows in a sample workbook's first sheet; any other sheet holds only notes."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            rel_id = re.search(
                r'<sheet [^>]*r:id="(\w+)"', archive.read("xl/workbook.xml").decode()
            ).group(1)
            target_match = re.search(
                f'Id="{rel_id}"[^>]*Target="([^"]+)"',
                archive.read("xl/_rels/workbook.xml.rels").decode(),
            )
            rows = (
                archive.read("xl/" + target_match.group(1).removeprefix("/xl/"))
                .decode()
                .split("<row")[1:]
            )
    except zipfile.BadZipFile:
        return None
    return max(sum(bool(re.search(r"[^>]</[vt]>", row)) for row in rows) - 1, 0)


def number(text: str | None) -> float | None:
    is_decimal = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text or ""
    )
    return float(text) if is_decimal and math.isfinite(float(text)) else None


def test_csv_upload_load_is_idempotent_and_reports_every_file(spark, warehouse, folder):
    uploads = read_matching_files(folder, origin="upload", target_table="resale")
    expected = []
    for file in uploads:
        header, rows = parse_csv_strict(file["content"])
        if len(set(header)) == len(header) and set(header) <= set(RESALE_COLUMNS):
            for row_number, row in enumerate(rows, 1):
                values = [
                    dict(zip(header, row)).get(name) or None for name in RESALE_COLUMNS
                ]
                expected.append(
                    (file["file_id"], row_number, *values[:4], *map(number, values[4:]))
                )
    files.csv_upload_load(spark, folder, warehouse)
    assert_same_rows(files.csv_upload_load(spark, folder, warehouse), expected)
    report = warehouse.read("uploaded_resale_files").collect()
    assert (len(report), sum(row.row_count for row in report)) == (
        len(uploads),
        len(expected),
    )
    reasons = {
        "undecodable",
        "bad_quoting",
        "no_header",
        "record_too_long",
        "repeated_column",
        "unknown_column",
    }
    assert {row.refusal for row in report} >= reasons


def test_schema_discovery(spark, folder):
    expected = []
    for file in read_matching_files(folder, r"\.csv$", origin="upload"):
        header, rows = parse_csv_strict(file["content"])
        for index, name in enumerate(header):
            values = [row[index] for row in rows if row[index:] and row[index]]
            type_matches = {
                "integer": values
                and all(re.fullmatch("[+-]?[0-9]+", value) for value in values),
                "number": all(number(value) is not None for value in values),
                "boolean": all(value.lower() in ("true", "false") for value in values),
            }
            inferred_type = next(filter(type_matches.get, type_matches), "string")
            expected.append(
                (
                    file["file_id"],
                    index + 1,
                    file["file_name"][:-4],
                    name,
                    inferred_type,
                    len(rows) - len(values),
                )
            )
    assert_same_rows(files.schema_discovery(spark, folder), expected)


def test_permissive_csv_parsing(spark, warehouse, folder):
    downloads = [
        file
        for file in read_matching_files(folder, r"(?i)\.csv$", origin="url")
        if file["content"] is not None
    ]
    tables = {
        file["file_id"]: parse_csv_permissive(file["content"]) for file in downloads
    }
    expected = [
        (file_id, row_number, index + 1, name, "".join(row[index : index + 1]) or None)
        for file_id, (header, rows) in tables.items()
        for row_number, row in enumerate(rows, 1)
        for index, name in enumerate(header)
    ]
    assert_same_rows(files.csv_tolerant_read(spark, folder, warehouse), expected)
    empty_file_ids = [(file_id,) for file_id, (_, rows) in tables.items() if not rows]
    assert_same_rows(warehouse.read("csv_errors").select("file_id"), empty_file_ids)


def test_json_field_extraction(spark, warehouse, folder):
    objects_by_file = {
        file["file_id"]: parse_json_objects(file["content"])
        for file in read_matching_files(folder, r"(?i)\.json$", "json")
    }
    expected = [
        (file_id, *field)
        for file_id, objects in objects_by_file.items()
        for field in extract_json_fields(objects or [])
    ]
    assert_same_rows(files.json_file_read(spark, folder, warehouse), expected)
    unreadable_file_ids = [
        (file_id,) for file_id, objects in objects_by_file.items() if objects is None
    ]
    assert_same_rows(
        warehouse.read("json_errors").select("file_id"), unreadable_file_ids
    )


def test_encoding_fallback(spark, folder):
    expected = []
    for file in read_matching_files(folder, r"(?i)\.(csv|txt)$"):
        if file["content"] is not None:
            encoding, text = decode(file["content"])
            has_bom = encoding == "utf-8" and file["content"].startswith(
                b"\xef\xbb\xbf"
            )
            expected.append((file["file_id"], encoding, has_bom, len(text), text))
    assert_same_rows(files.file_encoding_fallback(spark, folder), expected)


def test_workbook_cell_extraction(spark, warehouse, tmp_path):
    sheet = [
        [],
        ["name", None, 2024],
        ["", None],
        [" a & b ", True, 1.5],
        [*[None] * 27, -2],
    ]
    contents = [
        build_workbook(sheet),
        build_workbook(sheet)[:200],
        None,
        build_workbook([]),
    ]
    rows = [
        {"file_id": i, "file_name": "a.XLS", "content": content}
        for i, content in enumerate(contents)
    ]
    cells_df = files.workbook_read(
        spark, write_tables(tmp_path, data_files=rows), warehouse
    )
    expected = [
        (1, 1, "name", " a & b ", None),
        (1, 2, None, "true", None),
        (1, 3, "2024", None, 1.5),
        (2, 28, None, None, -2.0),
    ]
    assert_same_rows(cells_df, [(0, *cell) for cell in expected])
    assert_same_rows(warehouse.read("workbook_errors").select("file_id"), [(1,), (2,)])


def test_downloads_are_routed_by_format_landed_and_loaded_idempotently(
    spark, warehouse, folder
):
    expected = []
    for file in read_matching_files(folder, origin="url"):
        parsed_url = urlsplit((file["url"] or "").lower())
        content = file["content"]
        content_type = (file["content_type"] or "").lower()
        if parsed_url.path.endswith(".json") or "json" in content_type:
            file_format = "json"
            row_count = (
                None
                if parse_json_objects(content) is None
                else len(parse_json_objects(content))
            )
        elif (
            parsed_url.path.endswith((".xlsx", ".xls")) or "spreadsheet" in content_type
        ):
            file_format = "excel"
            row_count = count_sheet_rows(content or b"")
        else:
            file_format = "csv"
            row_count = len(parse_csv_permissive(content or b"")[1])
        error_flags = {
            "bad_url": parsed_url.scheme not in ("http", "https"),
            "not_fetched": content is None,
        }
        error_flags |= {"unreadable": row_count is None, "empty": row_count == 0}
        status = next(filter(error_flags.get, error_flags), "loaded")
        expected.append(
            (
                file["file_id"],
                file["target_table"],
                file_format,
                status,
                row_count if status == "loaded" else 0,
            )
        )
    files.url_dataset_load(spark, folder, warehouse)
    assert_same_rows(files.url_dataset_load(spark, folder, warehouse), expected)
    target_dfs = [
        warehouse.read(name)
        for name in warehouse.names()
        if name.startswith("downloaded_")
    ]
    assert sum(df.count() for df in target_dfs) == sum(row[4] for row in expected)
    assert set(RESALE_COLUMNS) <= set(warehouse.read("downloaded_resale").columns)
    assert warehouse.read(files.LANDING).count() == sum(
        row[3] not in ("bad_url", "not_fetched") for row in expected
    )
