"""URL parsing and resolution. The patterns follow RFC 3986 and accept any string."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    when,
)

from cityloom.functions.columns import ColumnOrName, column
from cityloom.runtime import with_columns_once

_AUTHORITY_AND_PATH = r"\A(?:[A-Za-z][A-Za-z0-9+.-]*+:)?(?://([^/?#]*+))?([^?#]*+)"
# Each component retains its delimiter to distinguish an empty component from a missing one.
_PART_NAMES = ("scheme", "authority", "path", "query", "fragment")
_URL_PARTS_PATTERN = (
    r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*+:)?(//[^/?#]*+)?([^?#]*+)(\?[^#]*+)?(#.*)?"
)
_BALANCED_BRACKETS = r"\A[^\[\]]*+(?:\[[^\[\]]++\][^\[\]]*+)?\z"


def is_http_url(url: ColumnOrName) -> Column:
    """Return true if the scheme is http or https and false otherwise, including for null."""
    return coalesce(column(url).rlike(r"(?i)\Ahttps?:"), lit(False))


def url_domain(url: ColumnOrName) -> Column:
    """Return the lowercased URL authority, including the port, or an empty string if there is none."""
    return lower(regexp_extract(column(url), _AUTHORITY_AND_PATH, 1))


def infer_download_format(url: ColumnOrName, content_type: ColumnOrName) -> Column:
    """Infer ``json``, ``excel`` or ``csv`` (the default) from the URL's file extension or the content type."""
    path = regexp_extract(column(url), _AUTHORITY_AND_PATH, 2)
    mime_type = column(content_type)
    return (
        when(path.rlike(r"(?i)\.json\z") | mime_type.rlike("(?i)json"), "json")
        .when(
            path.rlike(r"(?i)\.xlsx?\z") | mime_type.rlike("(?i)spreadsheet"), "excel"
        )
        .otherwise("csv")
    )


def with_resolved_url(
    df: DataFrame, output_col: str, base_url: ColumnOrName, href: ColumnOrName
) -> DataFrame:
    """Add ``output_col`` with ``href`` resolved against ``base_url``, following RFC 3986 section 5.2.

    Only dot segments are normalized. The result is null if the scheme is missing or the host is malformed.
    """
    base, ref = col("_page_url"), col("_link_url")
    use_ref_authority = (ref["scheme"] != "") | (ref["authority"] != "")
    use_base_path = ~use_ref_authority & (ref["path"] == "")
    base_dir = regexp_extract(base["path"], r"(?s)\A.*/", 0)
    base_dir = when((base["authority"] != "") & (base_dir == ""), "/").otherwise(
        base_dir
    )
    merged_path = concat(
        when(use_ref_authority | ref["path"].startswith("/"), "").otherwise(base_dir),
        ref["path"],
    )

    scheme = when(ref["scheme"] != "", ref["scheme"]).otherwise(base["scheme"])
    authority = when(use_ref_authority, ref["authority"]).otherwise(base["authority"])
    path = when(use_base_path, base["path"]).otherwise(
        _remove_dot_segments(col("_segments"))
    )
    query = when(use_base_path & (ref["query"] == ""), base["query"]).otherwise(
        ref["query"]
    )
    temp_cols = {
        "_page_url": _parse_url(base_url),
        "_link_url": _parse_url(href),
        "_segments": split(
            regexp_replace(merged_path, r"\A(?:\.\.?(?:/|\z))++", ""), "/"
        ),
    }
    is_valid = (scheme != "") & authority.rlike(_BALANCED_BRACKETS)
    resolved_url = when(
        is_valid, concat(scheme, authority, path, query, ref["fragment"])
    )
    return with_columns_once(df, temp_cols | {output_col: resolved_url}).drop(
        *temp_cols
    )


def _parse_url(url: ColumnOrName) -> Column:
    return struct(
        *(
            regexp_extract(column(url), _URL_PARTS_PATTERN, group).alias(part)
            for group, part in enumerate(_PART_NAMES, 1)
        )
    )


def _remove_dot_segments(segments: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = when(size(acc) > 1, F.slice(acc, 1, size(acc) - 1)).otherwise(
            array(lit(""))
        )
        return (
            when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(array_append(acc, segment))
        )

    normalized = aggregate(segments, array().cast("array<string>"), apply_segment)
    return concat(
        array_join(normalized, "/"),
        when(element_at(segments, -1).isin(".", ".."), "/").otherwise(""),
    )
