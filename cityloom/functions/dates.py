"""Date and timestamp expressions that return null for invalid dates instead of raising."""

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    make_date,
    quarter,
    regexp_extract,
    timestamp_add,
    timestamp_seconds,
    try_to_timestamp,
    unix_micros,
    weekday,
    when,
)

from cityloom.functions.columns import ColumnOrName, column

_EPOCH = datetime(1970, 1, 1)
_YEAR_MONTH = r"\A(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])\z"
_ISO_TIME = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?\z"
)
_ISO_PERIOD = r"\A(?!0000)[0-9]{4}-[0-9]{2}(?:-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)?)?\z"


def is_year_month(text: ColumnOrName) -> Column:
    """Return true for a valid ``YYYY-MM`` string and false otherwise, including for null."""
    return coalesce(column(text).rlike(_YEAR_MONTH), lit(False))


def parse_year_month(text: ColumnOrName) -> Column:
    """Parse a ``YYYY-MM`` string as the first day of that month."""
    return when(is_year_month(text), column(text).try_cast("date"))


def month_from_parts(
    year: ColumnOrName = "year", month: ColumnOrName = "month"
) -> Column:
    """Return the first day of the month for a year (1-9999) and month number."""
    year, month = column(year), column(month)
    return when(
        year.between(1, 9999) & month.between(1, 12), make_date(year, month, lit(1))
    )


def parse_iso_time(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS``, with optional fractional seconds, as a ``timestamp_ntz``."""
    return regexp_extract(column(text), _ISO_TIME, 0).try_cast("timestamp_ntz")


def parse_period(text: ColumnOrName, date_format: str | None = None) -> Column:
    """Parse a month, date or timestamp in years 1-9999 and return its start as a ``timestamp_ntz``.

    The entire string must match. ``date_format`` is a Spark datetime pattern, such as ``dd/MM/yyyy``; values with a
    time zone are converted to UTC. The default formats are ``YYYY-MM``, ``YYYY-MM-DD``, and a date followed by ``T``
    or a space and ``HH:MM:SS`` with up to six fractional digits.
    """
    if date_format is None:
        return regexp_extract(column(text), _ISO_PERIOD, 0).try_cast("timestamp_ntz")
    if not re.search("[VzOXxZ]", re.sub("'[^']*'", "", date_format)):
        # Force UTC. Spark would otherwise parse in the session time zone, which may have DST gaps.
        text = concat(column(text), lit(" Z"))
        date_format = f"{date_format} X"
    timestamp = as_utc_time(try_to_timestamp(column(text), lit(date_format)))
    return when(F.year(timestamp).between(1, 9999), timestamp)


def month_key(date: ColumnOrName) -> Column:
    """Return the month as a ``YYYYMM`` integer key."""
    return (F.year(column(date)) * 100 + F.month(column(date))).cast("bigint")


def calendar_parts(date: ColumnOrName) -> dict[str, Column]:
    """Return the date dimension attributes used in reports."""
    date = column(date)
    return {
        "year": F.year(date),
        "quarter": quarter(date),
        "month": F.month(date),
        "month_name": F.date_format(date, "MMMM"),
        "day_of_week": F.date_format(date, "EEEE"),
        "is_weekend": (weekday(date) >= 5).cast("int"),
    }


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. Using ``lit`` directly would shift it by the system time zone."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def as_instant(utc_time: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a ``timestamp``, independent of the session time zone."""
    return timestamp_seconds(
        (column(utc_time) - timestamp_literal(_EPOCH)).cast("decimal(18,6)")
    )


def as_utc_time(instant: ColumnOrName) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``. This is the inverse of ``as_instant``."""
    return timestamp_add("MICROSECOND", unix_micros(instant), timestamp_literal(_EPOCH))
