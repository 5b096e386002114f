"""Detect and mask personal data (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at-signs, digits, URL schemes and keywords (cues) that precede
an identifier. A small parser expands each anchor to the boundaries of the value and validates it. Parsers never
rescan text they have consumed, whether or not it was valid, so runtime is linear in the text length.
"""

import string
from collections import defaultdict
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cityloom.llm.batches import make_text_udf
from cityloom.llm.rows import text_of

# Kinds detected by format come first, followed by those detected by context. Output spans use this order.
SHAPED_KINDS = ("email", "ip", "card", "phone")
KINDS = (*SHAPED_KINDS, "url", "iban", "account", "secret")

SCHEMES = (
    "http://",
    "https://",
    "ftp://",
    "ssh://",
    "mysql://",
    "postgres://",
    "postgresql://",
    "mongodb://",
)
# URL substrings that indicate a user identifier or credentials.
PERSONAL_URL_PARTS = (
    "/~",
    "/user/",
    "/users/",
    "/profile/",
    "user=",
    "email=",
    "token=",
    "password=",
)
ACCOUNT_CUES = (
    "account",
    "acct",
    "customer",
    "passport",
    "ssn",
    "social security",
    "tax id",
)
SECRET_CUES = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "api-key",
    "apikey",
    "access_key",
    "secret_key",
)
# Words allowed between a keyword and its number.
NUMBER_WORDS = ("number", "no", "nr", "id")

_DIGITS = frozenset(string.digits)
_LETTERS = frozenset(string.ascii_lowercase)
_ALPHANUMERIC = _LETTERS | _DIGITS
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | frozenset("-")
_MAILBOX_CHARS = _ALPHANUMERIC | frozenset("._%+-")
_PHONE_CHARS = _DIGITS | frozenset(" ().-")
_URL_CHARS = _ALPHANUMERIC | frozenset("-._~:/?#@!$&*+,;=%")
_SECRET_CHARS = _ALPHANUMERIC | frozenset("-_.+/=!@#$%^&*~")
_SEPARATOR_CHARS = frozenset(" .:#=")
_QUOTES_AND_SPACES = frozenset(" \"'")
# An IBAN has at most 34 characters in 9 groups. One lookahead character checks that the last group ends there.
_IBAN_SCAN_LENGTH = 34 + 8 + 1

# Parsers take the normalized text, the anchor's start and end, and the offset where they last stopped (``floor``).
# They return (start, end, is_valid).
ParseResult = tuple[int, int, bool]
Span = tuple[str, int, int]


def with_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``personal_spans`` (kind, start and exclusive end in code points) and ``masked_text``.

    Detects email addresses, IPv4 addresses, card numbers that pass the Luhn check, international phone numbers, URLs
    with credentials or user identifiers, and IBANs, account numbers and secrets that follow a keyword. Spans of the
    same kind are leftmost-longest and non-overlapping; a candidate that fails validation is discarded entirely. Spans
    of different kinds may overlap. Masking replaces spans with ``[KIND]``, using the longest span's kind when several
    start at the same offset.

    Null text is treated as empty and has no spans. Each text is scanned independently and in full, so duplicate rows
    get the same result and empty input produces empty output. Existing columns with the output names are overwritten.
    """

    def make_scanner() -> Callable[[pa.Array], list]:
        scanner = PersonalDataScanner()
        return lambda texts: list(map(scanner.spans, texts.to_pylist()))

    def mask(texts: pa.Array, spans_by_row: pa.Array) -> pa.Array:
        spans = (
            [tuple(span.values()) for span in row_spans]
            for row_spans in spans_by_row.to_pylist()
        )
        return pa.array(map(masked, texts.to_pylist(), spans), pa.string())

    text = text_of(text_column)
    scan_udf = make_text_udf(
        make_scanner, "array<struct<kind: string, start: bigint, end: bigint>>"
    )
    scanned_df = docs.withColumn("personal_spans", scan_udf(text))
    return scanned_df.withColumn(
        "masked_text", arrow_udf(mask, "string")(text, "personal_spans")
    )


def masked(text: str, spans: list[Span]) -> str:
    """Replace each span with a ``[KIND]`` placeholder, merging overlapping spans."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


class PersonalDataScanner:
    """Finds anchors with an Aho-Corasick automaton and dispatches each one to its parser."""

    def __init__(self):
        anchors = {
            ("email", _parse_email): ["@"],
            ("ip", _parse_ip): [f"{digit}." for digit in string.digits],
            ("card", _parse_card): string.digits,
            ("phone", _parse_phone): [f"+{digit}" for digit in string.digits],
            ("url", _parse_url): SCHEMES,
            ("iban", _parse_iban): ["iban"],
            ("account", _parse_account): ACCOUNT_CUES,
            ("secret", _parse_secret): SECRET_CUES,
        }
        self._automaton = ahocorasick.Automaton()
        for (kind, parse), patterns in anchors.items():
            for pattern in patterns:
                self._automaton.add_word(pattern, (kind, parse, len(pattern)))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return all personal data spans in ``text``, sorted by kind and then by start offset."""
        normalized = _to_lower_ascii(text)
        cursors = defaultdict(int)
        matches = []
        for last_index, (kind, parse, length) in self._automaton.iter(normalized):
            if last_index + 1 - length >= cursors[kind]:
                start, cursors[kind], valid = parse(
                    normalized, last_index + 1 - length, last_index + 1, cursors[kind]
                )
                if valid:
                    matches.append((kind, start, cursors[kind]))
        return sorted(matches, key=lambda span: KINDS.index(span[0]))


def _to_lower_ascii(text: str) -> str:
    """Lowercase ``text`` and replace each non-ASCII character with a control character, preserving offsets."""
    if text.isascii():
        return text.lower()
    encoded = (
        text.replace("\x1a", "\x00").replace("?", "\x1a").encode("ascii", "replace")
    )
    return encoded.translate(bytes.maketrans(b"?\x1a", b"\x00?")).lower().decode()


def _run_end(text: str, position: int, allowed: frozenset) -> int:
    while position < len(text) and text[position] in allowed:
        position += 1
    return position


def _run_start(text: str, position: int, allowed: frozenset, floor: int) -> int:
    while position > floor and text[position - 1] in allowed:
        position -= 1
    return position


def _read_groups(
    text: str, start: int, allowed: frozenset, separators: str, most: int | None = None
) -> list[str]:
    """Read up to ``most`` runs of allowed characters from ``start``, delimited by single separator characters."""
    groups = []
    while len(groups) != most and (end := _run_end(text, start, allowed)) > start:
        groups.append(text[start:end])
        if end == len(text) or text[end] not in separators:
            break
        start = end + 1
    return groups


def _joined_length(groups: list[str]) -> int:
    return len(" ".join(groups))


def _parse_email(text: str, at: int, after: int, floor: int) -> ParseResult:
    start = _run_start(text, at, _MAILBOX_CHARS, floor)
    labels = _read_groups(text, after, _DOMAIN_LABEL_CHARS, ".")
    if start == at or len(labels) < 2:
        return at, after, False
    return start, after + _joined_length(labels), True


def _parse_ip(text: str, digit: int, after: int, floor: int) -> ParseResult:
    start = _run_start(text, digit, _DIGITS, floor)
    octets = _read_groups(text, start, _DIGITS, ".", most=4)
    if len(octets) < 4:
        return start, after, False
    return (
        start,
        start + _joined_length(octets),
        all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets),
    )


def _parse_card(text: str, start: int, after: int, floor: int) -> ParseResult:
    groups = _read_groups(text, start, _DIGITS, " -")
    digits = "".join(groups)
    return (
        start,
        start + _joined_length(groups),
        13 <= len(digits) <= 19 and _passes_luhn(digits),
    )


def _passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _parse_phone(text: str, plus: int, after: int, floor: int) -> ParseResult:
    end = _run_start(
        text, _run_end(text, after, _PHONE_CHARS), _PHONE_CHARS - _DIGITS, after
    )
    return (
        plus,
        end,
        9 <= sum(character in _DIGITS for character in text[plus:end]) <= 15,
    )


def _parse_url(text: str, scheme: int, after: int, floor: int) -> ParseResult:
    address = text[after : _run_end(text, after, _URL_CHARS)].rstrip(".,;:!?")
    is_personal = "@" in address.partition("/")[0] or any(
        part in address[:-1] for part in PERSONAL_URL_PARTS
    )
    return _run_start(text, scheme, _LETTERS, floor), after + len(address), is_personal


def _find_value_start(text: str, cue: int, after: int) -> int | None:
    """Return the offset of the value after a keyword, as in ``Account no.: 123``.

    Returns ``None`` if the keyword is part of a longer word.
    """
    if text[cue - 1 : cue] in _LETTERS or text[after : after + 1] in _LETTERS:
        return None
    start = _run_end(text, after, _SEPARATOR_CHARS)
    word_end = _run_end(text, start, _LETTERS)
    return (
        _run_end(text, word_end, _SEPARATOR_CHARS)
        if text[start:word_end] in NUMBER_WORDS
        else start
    )


def _parse_iban(text: str, cue: int, after: int, floor: int) -> ParseResult:
    start = _find_value_start(text, cue, after)
    groups = (
        []
        if start is None
        else _read_groups(
            text[start : start + _IBAN_SCAN_LENGTH], 0, _ALPHANUMERIC, " ", most=9
        )
    )
    while groups:
        iban = "".join(groups)
        if 15 <= len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit():
            if (
                int(
                    "".join(
                        str(int(character, 36)) for character in iban[4:] + iban[:4]
                    )
                )
                % 97
                == 1
            ):
                return start, start + _joined_length(groups), True
        groups.pop()
    return cue, after, False


def _parse_account(text: str, cue: int, after: int, floor: int) -> ParseResult:
    start = _find_value_start(text, cue, after)
    if start is None or (digits_start := _run_end(text, start, _LETTERS)) > start + 3:
        return cue, after, False
    groups = _read_groups(text, digits_start, _DIGITS, " -")
    return (
        start,
        digits_start + _joined_length(groups) if groups else after,
        6 <= len("".join(groups)) <= 20,
    )


def _parse_secret(text: str, cue: int, after: int, floor: int) -> ParseResult:
    separator_index = _run_end(text, after, _QUOTES_AND_SPACES)
    if text[separator_index : separator_index + 1] not in ("=", ":"):
        return cue, after, False
    start = _run_end(text, separator_index + 1, _QUOTES_AND_SPACES)
    value = text[start : _run_end(text, start, _SECRET_CHARS)].rstrip(".")
    return start, start + len(value), len(value) >= 8 and not _DIGITS.isdisjoint(value)
