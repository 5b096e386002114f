"""Builders for binary test input files."""

import io
import struct
import zipfile
import zlib
from xml.sax.saxutils import escape

_SPREADSHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_workbook(rows: list[list]) -> bytes:
    """Build an XLSX file with the rows in its first listed sheet, which is stored second in the archive.

    Text cells are written as shared strings, each split into two rich text runs.
    """
    shared_strings = []

    def render_cell(value, column: int, row: int) -> str:
        address = f"{'A' * (column // 26)}{chr(65 + column % 26)}{row}"
        if isinstance(value, str):
            shared_strings.append(
                f"<si><r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r></si>"
            )
            return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        return f'<c r="{address}" t="{"b" if isinstance(value, bool) else "n"}"><v>{value + 0}</v></c>'

    def render_relationships(**targets: str) -> str:
        elements = "".join(
            f'<Relationship Id="to_{k}" Type="{_RELATIONSHIPS_NAMESPACE}/{k}" Target="{v}"/>'
            for k, v in targets.items()
        )
        return f"<Relationships>{elements}</Relationships>"

    body = "".join(
        "<row>"
        + "".join(
            render_cell(value, column, row_no)
            for column, value in enumerate(row)
            if value is not None
        )
        + "</row>"
        for row_no, row in enumerate(rows, 1)
    )
    sheets = '<sheets><sheet r:id="to_worksheet"/><sheet r:id="to_other"/></sheets>'
    parts = {
        "_rels/.rels": render_relationships(officeDocument="xl/workbook.xml"),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">{sheets}</workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            other="sheet1.xml", worksheet="/xl/sheet2.xml", sharedStrings="text.xml"
        ),
        "xl/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NAMESPACE}"><sheetData/></worksheet>',
        "xl/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NAMESPACE}"><sheetData>{body}</sheetData></worksheet>',
        "xl/text.xml": f'<sst xmlns="{_SPREADSHEET_NAMESPACE}">{"".join(shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def build_png(pixels: bytes, channels: int) -> bytes:
    """Build a PNG file with a single row of greyscale, RGB or RGBA pixels."""

    def build_chunk(chunk_type: bytes, data: bytes) -> bytes:
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    header = struct.pack(
        ">IIBBBBB", len(pixels) // channels, 1, 8, {1: 0, 3: 2, 4: 6}[channels], 0, 0, 0
    )
    return (
        b"\x89PNG\r\n\x1a\n"
        + build_chunk(b"IHDR", header)
        + build_chunk(b"IDAT", zlib.compress(b"\0" + pixels))
        + build_chunk(b"IEND", b"")
    )
