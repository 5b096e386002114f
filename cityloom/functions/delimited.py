"""Expressions for parsing CSV text stored in a column.

Spark's CSV reader expects files that share a header and delimiter. An uploads table has a different
header in every row, so these expressions parse each row's text according to RFC 4180 instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_remove,
    concat,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    when,
)

from cityloom.functions.columns import ColumnOrName, column

DELIMITERS = (",", ";", "\t", "|")

# The patterns assume commas; `_substitute_delimiter` adapts them. All quantifiers are possessive, so
# matching takes linear time and constant stack space regardless of field length.
_LINE_END = r"\r?\n"
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_FIELD = r"(?:[^,\r\n]++|\r(?!\n))*+"
_STRICT_FIELD = rf'(?>"{_QUOTED_CONTENT}"|(?!"){_UNQUOTED_FIELD})'
_LENIENT_FIELD = rf'(?>"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED_FIELD}'


def non_empty_lines(text: ColumnOrName) -> Column:
    """Split text on LF or CRLF and drop empty lines."""
    return array_remove(split(column(text), _LINE_END), "")


def sniff_delimiter(text: ColumnOrName) -> Column:
    """Return the most frequent delimiter in the first non-empty line, breaking ties by ``DELIMITERS`` order."""
    first_line = regexp_extract(column(text), rf"\A(?:{_LINE_END})*+([^\n]*+)", 1)
    candidates = (
        struct(
            regexp_count(first_line, lit(f"[{delimiter}]")).alias("uses"),
            lit(-rank).alias("preference"),
            lit(delimiter).alias("delimiter"),
        )
        for rank, delimiter in enumerate(DELIMITERS)
    )
    return array_max(array(*candidates))["delimiter"]


def split_records(text: ColumnOrName, delimiter: Column, strict: bool) -> Column:
    """Split CSV text into raw records, skipping empty lines outside quotes.

    Malformed quoting ends the array with an empty string; see ``is_well_quoted``. An unclosed quote is
    always malformed; text after a closing quote is malformed only if ``strict`` is set.
    """
    field_pattern = _STRICT_FIELD if strict else _LENIENT_FIELD
    record_pattern = rf"({field_pattern}(?:[,]{field_pattern})*+)(?:{_LINE_END}|\z)"
    pattern = rf"(?s)\G(?:{_LINE_END})*+(?!\z)(?:{record_pattern}|.++)"
    return regexp_extract_all(
        column(text), _substitute_delimiter(pattern, delimiter), 1
    )


def is_well_quoted(records: ColumnOrName) -> Column:
    """Return true if ``split_records`` parsed the entire text without a quoting error."""
    return ~array_contains(column(records), "")


def split_fields(record: Column, delimiter: Column) -> Column:
    """Split a record into unquoted fields, preserving whitespace."""
    pattern = _substitute_delimiter(f"[,]({_LENIENT_FIELD})", delimiter)
    parsed_fields = transform(
        regexp_extract_all(concat(delimiter, record), pattern, 1), _unquote
    )
    plain_fields = split(record, concat(lit("\\"), delimiter))
    return when(record.contains('"'), parsed_fields).otherwise(plain_fields)


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT})"(.*+)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(unescaped, regexp_extract(field, pattern, 2))
    ).otherwise(field)


def _substitute_delimiter(pattern: str, delimiter: Column) -> Column:
    return replace(lit(pattern), lit(","), delimiter)
