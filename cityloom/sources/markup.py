"""Parse a column of HTML pages into flat arrays that Spark expressions can query.

The standard library tokenises the pages. This module only adds the rules for closing elements with omitted end tags.
"""

import re
from collections.abc import Collection
from functools import partial
from html import unescape
from html.parser import HTMLParser

from pyspark.sql import Column
from pyspark.sql.functions import when

from cityloom.runtime import make_arrow_udf

_OUTLINE_SCHEMA = """
    struct<pieces: array<string>, elements: array<struct<
        no: int, last: int, tag: string, id: string, class: string, href: string, first_piece: int, pieces: int>>>
"""
_TABLES_SCHEMA = "array<struct<headed: boolean, cells: array<array<string>>>>"

# HTML5 element categories.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "script",
    "style",
    "textarea",
    "title",
    "iframe",
    "noembed",
    "noframes",
    "xmp",
)
_INVISIBLE_TAGS = {"script", "style", "template", "title"}
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | set(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure
    footer form header hgroup hr li main menu nav ol p pre section summary table ul""".split()
)
_CELL_TAGS = {"td", "th"}
_TABLE_SECTION_TAGS = {"caption", "colgroup", "thead", "tbody", "tfoot"}
_TABLE_PART_TAGS = _TABLE_SECTION_TAGS | _CELL_TAGS | {"tr"}
_SCOPE_TAGS = _CELL_TAGS | {"caption", "object", "table", "template"}
_INLINE_SCOPE_TAGS = _SCOPE_TAGS | _BLOCK_TAGS
_ITEM_SCOPE_TAGS = _INLINE_SCOPE_TAGS - {"address", "div", "p"}
_MAX_COLSPAN = 1000

# Maps a start tag to the open tags it implicitly closes and the scope boundaries that stop the search for them.
_IMPLICIT_CLOSE_RULES = {
    "a": ({"a"}, _INLINE_SCOPE_TAGS),
    "table": ({"table"}, _SCOPE_TAGS),
    "li": ({"li"}, _ITEM_SCOPE_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _ITEM_SCOPE_TAGS)),
    **dict.fromkeys(_HEADING_TAGS, (_HEADING_TAGS, _INLINE_SCOPE_TAGS)),
}


def parse_page_outline(
    body: Column, excluded_tags: Collection[str] = (), only: Collection[str] = ()
) -> Column:
    """Parse a page into text ``pieces`` and ``elements`` in document order, optionally filtered to the ``only`` tags.

    ``excluded_tags`` are dropped with their content. The descendants of element ``no`` are numbered up to its ``last``.
    Its text is the slice of length ``pieces`` starting at the 1-based index ``first_piece``.
    """

    def parse_outline(text: str | None) -> tuple:
        page = _PageParser(text, excluded_tags)
        return page.pieces, [
            element for element in page.elements if not only or element["tag"] in only
        ]

    return make_arrow_udf(parse_outline, _OUTLINE_SCHEMA)(body)


def parse_page_tables(body: Column, index: int | None = None) -> Column:
    """Parse a page's tables, or only the one at ``index``, into rows of cell text. Cells repeat across their span."""
    return make_arrow_udf(partial(_parse_tables, index=index), _TABLES_SCHEMA)(
        when(body.rlike("(?i)<table"), body)
    )


class _PageParser(HTMLParser):
    """Parses an HTML page, stopping early once the table at index ``until_table`` is closed."""

    CDATA_CONTENT_ELEMENTS = _RAW_TEXT_TAGS

    def __init__(
        self,
        body: str | None,
        excluded_tags: Collection[str] = (),
        until_table: int | None = None,
    ):
        super().__init__()
        self.pieces = []
        self.elements = []
        self.tables = []
        self._open = []
        self._depths: dict[str, list[int]] = {}
        self._removed = _INVISIBLE_TAGS | set(excluded_tags)
        self._in_piece = False
        self._push("html")
        self._push("body")
        # The trailing comment flushes buffered text and terminates any truncated comment or tag.
        text = re.sub("\r\n?", "\n", body or "") + "<!---->"
        for chunk in (
            re.split("(?i)(?<=</table>)", text) if until_table is not None else [text]
        ):
            self.feed(chunk)
            if (
                until_table is not None
                and until_table < len(self.tables)
                and "last" in self.tables[until_table]
            ):
                break
        self._pop_to(0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            self._open[tag == "body"].update(_filter_known_attributes(attrs))
        elif tag in _TABLE_PART_TAGS:
            self._start_table_part(tag, attrs)
        elif tag != "head":
            if tag in _BLOCK_TAGS:
                self._close({"p"}, _SCOPE_TAGS)
            if tag in _IMPLICIT_CLOSE_RULES:
                self._close(*_IMPLICIT_CLOSE_RULES[tag])
            self._push(
                tag,
                (
                    _parse_link_attributes(self.get_starttag_text(), attrs)
                    if tag == "a"
                    else attrs
                ),
            )
            if tag in _VOID_TAGS:
                self._pop_to(len(self._open) - 1)

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag: str) -> None:
        if tag == "table" or tag in _TABLE_PART_TAGS:
            self._close({tag}, {"table"})
        elif tag in _BLOCK_TAGS or tag in ("a", "button", "object", "template"):
            self._close(
                _HEADING_TAGS if tag in _HEADING_TAGS else {tag},
                _SCOPE_TAGS | {"ol", "ul"} if tag == "li" else _SCOPE_TAGS,
            )
        else:
            self._close({tag}, _INLINE_SCOPE_TAGS)
        self._in_piece &= tag not in ("p", "br")

    def handle_data(self, data: str) -> None:
        if not self._open[-1]["hidden"]:
            data = unescape(data) if self._open[-1]["tag"] == "textarea" else data
            self.pieces.append(self.pieces.pop() + data if self._in_piece else data)
            self._in_piece = True

    def handle_comment(self, data: str) -> None:
        self._in_piece = False

    handle_pi = handle_comment

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as HTML5 does."""
        return self.parse_bogus_comment(start, report)

    def _start_table_part(self, tag: str, attrs: list) -> None:
        parent_tags = (
            {"table"}
            if tag in _TABLE_SECTION_TAGS
            else {"table", "thead", "tbody", "tfoot", "tr"} - {tag}
        )
        if depth := self._find(parent_tags, ()):
            self._pop_to(depth + 1)
            if tag not in _TABLE_SECTION_TAGS and self._open[-1]["tag"] == "table":
                self._push("tbody")
            if tag in _CELL_TAGS and self._open[-1]["tag"] != "tr":
                self._push("tr")
            self._push(tag, attrs)

    def _find(self, tags: Collection[str], boundaries: Collection[str]) -> int | None:
        """Return the depth of the innermost open element in ``tags``, unless a scope boundary is open inside it."""
        depth = self._innermost(tags)
        is_in_scope = depth > 1 and (
            depth == len(self._open) - 1 or depth >= self._innermost(boundaries)
        )
        return depth if is_in_scope else None

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _close(self, tags: Collection[str], boundaries: Collection[str]) -> None:
        if depth := self._find(tags, boundaries):
            self._pop_to(depth)

    def _push(self, tag: str, attrs: Collection = ()) -> None:
        is_hidden = (
            tag in self._removed or bool(self._open) and self._open[-1]["hidden"]
        )
        position = {"no": len(self.elements), "first_piece": len(self.pieces) + 1}
        element = {
            "tag": tag,
            "hidden": is_hidden,
            "children": [],
            **position,
            **_filter_known_attributes(attrs),
        }
        if not is_hidden:
            self.elements.append(element)
            if tag == "table":
                self.tables.append(element)
            elif tag in _TABLE_PART_TAGS:
                self._open[-1]["children"].append(element)
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(element)
        self._in_piece = False

    def _pop_to(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element["tag"]].pop()
            element.update(
                last=len(self.elements) - 1,
                pieces=len(self.pieces) + 1 - element["first_piece"],
            )
            self._in_piece = False


def _filter_known_attributes(attrs: Collection) -> dict[str, str]:
    return {
        name: value or ""
        for name, value in reversed(attrs)
        if name in ("id", "class", "href", "rowspan", "colspan")
    }


def _parse_link_attributes(start_tag: str, attrs: list) -> list:
    """Parse attributes, decoding only complete entities so that ``?a=1&region=2`` keeps its ``&reg``."""
    escaped_tag, bare_ampersand_count = re.subn(r"&(?!#|\w+;)", "&amp;", start_tag)
    if bare_ampersand_count:
        parser, attrs = HTMLParser(), []
        parser.handle_starttag = lambda _, parsed_attrs: attrs.extend(parsed_attrs)
        parser.feed(escaped_tag)
    return attrs


def _parse_tables(body: str | None, index: int | None) -> list[tuple]:
    if body is None:
        return []
    page = _PageParser(body, until_table=index)
    grids = []
    for table in page.tables if index is None else page.tables[index : index + 1]:
        sections = [
            [row["children"] for row in section["children"]]
            for section in table["children"]
        ]
        first_row = next((cells for rows in sections for cells in rows), None)
        has_header = first_row is not None and all(
            cell["tag"] == "th" for cell in first_row
        )
        grids.append(
            (
                has_header,
                [
                    row
                    for rows in sections
                    for row in _expand_cell_spans(rows, page.pieces)
                ],
            )
        )
    return grids


def _expand_cell_spans(
    rows: list[list[dict]], text_nodes: list[str]
) -> list[list[str | None]]:
    """Expand the rowspans and colspans of one row group into a grid of text. Spans are clipped to the group."""
    grid: list[dict[int, str]] = [{} for _ in rows]
    for row_idx, cells in enumerate(rows):
        col_idx = 0
        for cell in cells:
            while col_idx in grid[row_idx]:
                col_idx += 1
            text = "".join(
                text_nodes[
                    cell["first_piece"] - 1 : cell["first_piece"] - 1 + cell["pieces"]
                ]
            )
            for row in grid[
                row_idx : row_idx + (_parse_span(cell, "rowspan") or len(rows))
            ]:
                row.update(
                    dict.fromkeys(
                        range(
                            col_idx,
                            col_idx
                            + min(_parse_span(cell, "colspan") or 1, _MAX_COLSPAN),
                        ),
                        text,
                    )
                )
    return [list(map(row.get, range(max(row, default=-1) + 1))) for row in grid]


def _parse_span(cell: dict, attribute: str) -> int:
    digits = attribute in cell and re.match(r"\s*\+?([0-9]{1,9})", cell[attribute])
    return int(digits.group(1)) if digits else 1
