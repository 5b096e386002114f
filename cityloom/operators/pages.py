"""Extract tables, links and text from a DataFrame of HTML pages with ``url`` and ``body`` columns."""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    count,
    exists,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from cityloom.functions.columns import all_of
from cityloom.functions.text import collapse_space, empty_as_null, trim_space
from cityloom.functions.urls import with_resolved_url
from cityloom.operators.relational import first_per_key
from cityloom.runtime import with_columns_once, with_column_once, to_isolated_session
from cityloom.sources.markup import parse_page_outline, parse_page_tables

# Tags skipped as boilerplate, and tags extracted as text blocks.
BOILERPLATE_TAGS = ("script", "style", "nav", "footer", "header")
TEXT_BLOCK_TAGS = ("p", "li", "h1", "h2", "h3", "h4", "td", "th")

MAX_LINK_TEXT_LENGTH = 200

# Cap the Arrow batch size: a Python worker holds a whole batch of pages in memory along with their outlines, which
# are several times larger. By default, a batch grows with the table up to 10,000 pages.
PAGE_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**20)}

_COMPOUND_SELECTOR = re.compile(r"(\*|[A-Za-z][\w-]*)?((?:[.#][\w-]+)*)")


def extract_tables(pages_df: DataFrame, table_index: int | None = None) -> DataFrame:
    """Return one row per HTML table with its ``table_index`` and cleaned ``header`` and ``records``.

    Whitespace in cells is collapsed. Empty rows are dropped, then empty columns. A first row of ``th``
    cells supplies the column names; unnamed columns use their zero-based index.

    If ``table_index`` is given, return exactly one row per page, with null contents if that table is missing.
    """
    pages_df = to_isolated_session(pages_df, PAGE_BATCH_CONF)
    tables = parse_page_tables(col("body"), table_index)
    if table_index is None:
        df = pages_df.select("*", posexplode(tables).alias("table_index", "_table"))
    else:
        df = with_column_once(pages_df, "_table", get(tables, 0))
        df = df.withColumn("table_index", lit(table_index))

    def clean_row(row: Column) -> Column:
        return transform(row, lambda text: empty_as_null(collapse_space(text)))

    def is_data_row(row: Column, row_index: Column) -> Column:
        return ((row_index > 0) | ~col("_table.headed")) & exists(row, isnotnull)

    def get_non_null_indices(row: Column) -> Column:
        return transform(row, lambda text, index: when(text.isNotNull(), index))

    def get_column_name(index: Column) -> Column:
        return coalesce(
            when(col("_table.headed"), get(get("_cells", 0), index)),
            index.cast("string"),
        )

    column_exprs = {
        "_cells": transform("_table.cells", clean_row),
        "_data": F.filter("_cells", is_data_row),
        "_kept": sort_array(
            array_compact(
                array_distinct(flatten(transform("_data", get_non_null_indices)))
            )
        ),
        "header": transform("_kept", get_column_name),
        "records": transform(
            "_data", lambda row: transform("_kept", lambda index: get(row, index))
        ),
    }
    return with_columns_once(df, column_exprs).drop(
        "body", "_table", "_cells", "_data", "_kept"
    )


def extract_links(
    pages_df: DataFrame, key: str, pattern: str | None = None
) -> DataFrame:
    """Return each page's distinct absolute links in document order, with the text of their first occurrence.

    ``pattern`` filters links by a case-insensitive regex search on the resolved URL. If it is omitted, all
    links are kept.
    """

    def to_link_struct(anchor: Column) -> Column:
        text = substring(_element_text(anchor, ""), 1, MAX_LINK_TEXT_LENGTH)
        return struct(
            anchor["no"].alias("place"),
            trim_space(anchor["href"]).alias("href"),
            text.alias("link_text"),
        )

    parsed_df = with_column_once(
        to_isolated_session(pages_df, PAGE_BATCH_CONF),
        "_page",
        parse_page_outline(col("body"), only=["a"]),
    )
    anchors_df = parsed_df.select(
        key, "url", inline(transform("_page.elements", to_link_struct))
    )
    links_df = (
        with_resolved_url(anchors_df, "link_url", "url", "href")
        .drop("url", "href")
        .dropna(subset="link_url")
    )
    if pattern is not None:
        links_df = links_df.filter(col("link_url").rlike(f"(?i){pattern}"))
    page_window = Window.partitionBy(key)
    return first_per_key(links_df.repartition(key), [key, "link_url"], "place").select(
        key,
        "link_url",
        row_number().over(page_window.orderBy("place")).alias("link_no"),
        "link_text",
        count("*").over(page_window).cast("int").alias("total_links"),
    )


def extract_text_blocks(
    pages_df: DataFrame, key: str, separator: str = ""
) -> DataFrame:
    """Return the non-empty paragraphs, list items, headings and cells of each page's main content, in document order.

    The main content is the first ``main``, falling back to the first ``article``, then ``body``, excluding boilerplate.
    """

    def find_first(tag: str) -> Column:
        return get(F.filter("_page.elements", lambda element: element["tag"] == tag), 0)

    df = with_column_once(
        _with_page_outline(pages_df),
        "_root",
        coalesce(*map(find_first, ("main", "article", "body"))),
    )
    blocks = F.filter(
        "_page.elements",
        lambda element: element["tag"].isin(*TEXT_BLOCK_TAGS)
        & _is_descendant(element, col("_root")),
    )
    return _texts(df, key, blocks, separator).toDF(
        key, "block_no", "tag", "text", "block_count"
    )


def extract_selected_text(
    pages_df: DataFrame, key: str, selector: str, separator: str = ""
) -> DataFrame:
    """Return the non-empty text of elements matching a CSS selector, excluding boilerplate.

    Supports tag, ``.class``, ``#id`` and descendant selectors; anything else raises ``ValueError``.
    """
    if not selector.strip():
        raise ValueError("The selector is empty")
    root_predicate, *descendant_predicates = map(
        _compile_compound_selector, selector.split()
    )
    df = with_column_once(
        _with_page_outline(pages_df),
        "_matches",
        F.filter("_page.elements", root_predicate),
    )
    for predicate in descendant_predicates:
        candidates = F.filter("_page.elements", predicate)
        descendants = F.filter(
            candidates,
            lambda element: exists(
                "_matches", lambda ancestor: _is_descendant(element, ancestor)
            ),
        )
        df = with_column_once(df, "_matches", descendants)
    texts_df = _texts(df, key, col("_matches"), separator)
    return texts_df.select(key, col("number").alias("match_no"), "text")


def _compile_compound_selector(compound: str) -> Callable[[Column], Column]:
    match = _COMPOUND_SELECTOR.fullmatch(compound)
    if not match:
        raise ValueError(
            f"Only tag, class, id and descendant selectors are supported, not {compound!r}"
        )
    tag, qualifiers = match.groups()

    def matches_selector(element: Column) -> Column:
        conditions = [element["tag"] == tag.lower()] if tag and tag != "*" else []
        for prefix, name in re.findall(r"([.#])([\w-]+)", qualifiers):
            has_class = element["class"].rlike(rf"(?<!\S){name}(?!\S)")
            conditions.append(element["id"] == name if prefix == "#" else has_class)
        return all_of(conditions)

    return matches_selector


def _with_page_outline(pages_df: DataFrame) -> DataFrame:
    return with_column_once(
        to_isolated_session(pages_df, PAGE_BATCH_CONF),
        "_page",
        parse_page_outline(col("body"), BOILERPLATE_TAGS),
    )


def _is_descendant(element: Column, ancestor: Column) -> Column:
    return (element["no"] > ancestor["no"]) & (element["no"] <= ancestor["last"])


def _element_text(element: Column, separator: str) -> Column:
    text_nodes = F.slice("_page.pieces", element["first_piece"], element["pieces"])
    return array_join(array_remove(transform(text_nodes, trim_space), ""), separator)


def _texts(df: DataFrame, key: str, elements: Column, separator: str) -> DataFrame:
    def to_text_struct(element: Column) -> Column:
        return struct(
            element["tag"].alias("tag"), _element_text(element, separator).alias("text")
        )

    texts = F.filter(
        transform(elements, to_text_struct), lambda block: block["text"] != ""
    )
    counted_df = with_column_once(df, "_texts", texts).withColumn(
        "total", size("_texts")
    )
    exploded_df = counted_df.select(
        key, "total", posexplode("_texts").alias("index", "found")
    )
    return exploded_df.select(
        key, (col("index") + 1).alias("number"), "found.tag", "found.text", "total"
    )
