"""Text normalization and tokenization expressions."""

import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    translate,
    trim,
    when,
    zip_with,
)

from cityloom.functions.columns import ColumnOrName, column

STOP_WORDS = ("the", "and", "of", "to", "in", "is", "for", "on", "with", "at")

_SPACE = r"\p{IsWhite_Space}"
_WORD = r"\p{L}\p{N}_"


def trim_space(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return regexp_replace(column(text), rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", "")


def collapse_space(text: ColumnOrName) -> Column:
    """Collapse consecutive Unicode whitespace into a single space and trim the result."""
    return trim(regexp_replace(column(text), f"{_SPACE}++", " "))


def empty_as_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return when(column(text) != "", column(text))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only."""
    return translate(column(text), string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower_str(name: str) -> str:
    """Lowercase the ASCII letters of a Python string, matching ``ascii_lower``."""
    return name.encode().lower().decode()


def letters_only(text: ColumnOrName) -> Column:
    """Normalize text to lowercase a-z words, removing digits and accented letters and joining hyphenated words."""
    return collapse_space(_keep_letters(text))


def expand_abbreviations(
    text: ColumnOrName, abbreviations: Mapping[str, str]
) -> Column:
    """Lowercase the text, expand whole-word abbreviations in order, and remove punctuation except ``$%-``."""
    expanded = lower(column(text))
    for abbreviation, expansion in abbreviations.items():
        # Capture the word boundary, because a lookbehind would see only half of a surrogate pair (above U+FFFF).
        pattern = rf"(?s)(?=.?\Q{abbreviation}\E)(\A|[^{_WORD}\p{{Cs}}])\Q{abbreviation}\E(?![{_WORD}])"
        expanded = regexp_replace(
            expanded, pattern, "$1" + re.sub(r"[\\$0-9]", r"\\\g<0>", expansion)
        )
    return collapse_space(_filter_characters(expanded, f"{_WORD}{_SPACE}$%-"))


def words(text: ColumnOrName, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return the tokens of ``letters_only`` in order, excluding single letters and stop words."""
    tokens = regexp_extract_all(_keep_letters(text), lit("[a-z]{2,}"), 0)
    return F.filter(tokens, lambda token: ~token.isin(list(stop_words)))


def word_bigrams(tokens: ColumnOrName) -> Column:
    """Return each pair of adjacent tokens, joined by a space."""
    tokens = column(tokens)
    num_bigrams = greatest(size(tokens) - 1, lit(0))
    return zip_with(
        F.slice(tokens, 1, num_bigrams),
        F.slice(tokens, 2, num_bigrams),
        lambda first, second: concat_ws(" ", first, second),
    )


def _keep_letters(text: ColumnOrName) -> Column:
    return _filter_characters(lower(column(text)), _SPACE)


def _filter_characters(text: Column, extra_chars: str) -> Column:
    """Keep only a-z, spaces and the ``extra_chars`` character class, which is tested last because it is slow.

    A regex search can start in the middle of a surrogate pair (above U+FFFF), so surrogates are also kept.
    """
    return regexp_replace(text, rf"[^a-z \p{{Cs}}{extra_chars}]", "")
