"""Read the first sheet of each XLSX workbook in a binary column."""

import io
import posixpath
import string
import zipfile
import zlib
from xml.etree import ElementTree

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    col,
    flatten,
    get,
    inline,
    map_from_arrays,
    size,
    transform,
    try_element_at,
    when,
)

from cityloom.functions.columns import ColumnOrName, column
from cityloom.operators.grids import explode_records
from cityloom.runtime import make_arrow_udf, with_column_once

_SHEET_SCHEMA = "array<array<struct<column_no: int, text: string, is_number: boolean>>>"
_ARCHIVE_ERRORS = (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError)
_PART_ERRORS = (ElementTree.ParseError, LookupError, ValueError)


def with_sheet(files_df: DataFrame, content: ColumnOrName = "content") -> DataFrame:
    """Add ``sheet``: the non-empty cells of each non-empty row, or null for an unreadable workbook."""
    return with_column_once(
        files_df,
        "sheet",
        make_arrow_udf(_parse_first_sheet, _SHEET_SCHEMA)(column(content)),
    )


def explode_sheet_cells(sheets_df: DataFrame, key: str) -> DataFrame:
    """Return one row per non-empty cell below the header, which is the first non-empty row."""
    records_df = sheets_df.select(
        key,
        _to_column_map(get("sheet", 0)).alias("header"),
        _data_rows().alias("records"),
    )
    cells_df = explode_records(records_df, [key, "header"]).select(
        key, "row_no", "header", inline("record")
    )
    return cells_df.select(
        key,
        "row_no",
        "column_no",
        try_element_at("header", col("column_no")).alias("column_name"),
        when(~col("is_number"), col("text")).alias("text_value"),
        when(col("is_number"), col("text").try_cast("double")).alias("number_value"),
    )


def with_sheet_grid(sheets_df: DataFrame) -> DataFrame:
    """Add the sheet as a grid (``header`` and ``records``), omitting empty columns."""

    def to_dense_row(row: Column) -> Column:
        return transform("_used", lambda column_no: try_element_at(row, column_no))

    used_columns = array_sort(array_distinct(flatten("sheet")["column_no"]))
    df = with_column_once(sheets_df, "_used", used_columns)
    df = with_column_once(
        df, "_table", transform(transform("sheet", _to_column_map), to_dense_row)
    )
    grid_columns = {"header": get("_table", 0), "records": _data_rows("_table")}
    return df.withColumns(grid_columns).drop("_used", "_table")


def _to_column_map(row: Column) -> Column:
    return map_from_arrays(row["column_no"], row["text"])


def _data_rows(rows_col: str = "sheet") -> Column:
    return F.slice(rows_col, 2, size(rows_col))


def _parse_first_sheet(content: bytes | None) -> list | None:
    if content is None:
        return None
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            workbook_path = _read_relationships(archive, "")["officeDocument"]
            part_paths = _read_relationships(archive, workbook_path)
            first_sheet = ElementTree.fromstring(archive.read(workbook_path)).findall(
                "{*}sheets/{*}sheet"
            )[0]
            (rel_id,) = (
                value for name, value in first_sheet.items() if name.endswith("}id")
            )
            shared_strings = []
            if "sharedStrings" in part_paths:
                shared_strings = [
                    _parse_rich_text(*item)
                    for item in _stream(archive, part_paths["sharedStrings"], "si")
                ]
            rows = (
                _parse_row_cells(*row, shared_strings)
                for row in _stream(archive, part_paths[rel_id], "row")
            )
            return [row for row in rows if row]
    except _ARCHIVE_ERRORS + _PART_ERRORS:
        return None


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both relationship ID and type."""
    directory, name = posixpath.split(part)
    paths = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(directory, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(
            posixpath.join("/", directory, rel.attrib["Target"])
        ).lstrip("/")
        paths[rel.attrib["Id"]] = paths[posixpath.basename(rel.attrib["Type"])] = path
    return paths


def _stream(archive: zipfile.ZipFile, part: str, tag: str):
    """Yield each ``tag`` element and its namespace, clearing it after use so a large sheet is never fully in memory."""
    with archive.open(part) as source:
        for _, element in ElementTree.iterparse(source):
            if element.tag.endswith("}" + tag):
                yield element, element.tag.removesuffix(tag)
                element.clear()


def _parse_rich_text(item: ElementTree.Element, namespace: str) -> str:
    return "".join(
        [
            run.findtext(namespace + "t", "")
            for run in (item, *item.findall(namespace + "r"))
        ]
    )


def _parse_row_cells(
    row: ElementTree.Element, namespace: str, shared_strings: list[str]
) -> list[tuple]:
    cells, column_no = {}, 0
    for cell in row.findall(namespace + "c"):
        column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
        cell_type = cell.get("t", "n")
        text = cell.findtext(namespace + "v")
        if cell_type == "inlineStr":
            text = "".join(
                [
                    _parse_rich_text(item, namespace)
                    for item in cell.findall(namespace + "is")
                ]
            )
        elif text and cell_type == "s":
            text = shared_strings[int(text)]
        elif text and cell_type == "b":
            text = "true" if text in ("1", "true") else "false"
        if text and cell_type != "e":
            cells[column_no] = (column_no, text, cell_type == "n")
    return list(cells.values())


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip(string.digits)[:3]:
        number = 26 * number + string.ascii_uppercase.index(letter) + 1
    return number
