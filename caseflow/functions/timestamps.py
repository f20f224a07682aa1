"""Parsing of raw timestamp text.

Accepted text: a valid calendar date ``YYYY-MM-DD``, then ``T`` or one space,
then ``HH:MM:SS`` with an optional decimal fraction, then optionally ``Z`` or
an offset ``+HH:MM`` / ``-HH:MM``.  No zone means UTC.  The value is that UTC
instant.  Anything else (empty text, ``N/A``, impossible dates such as
2024-02-30, day-first dates, a bare time) is unreadable.

The shape is checked with a regular expression and the calendar by Spark's
native cast, so an impossible date becomes null instead of rolling over.
The zone is always made explicit before parsing, so the result does not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an accepted timestamp: date, 'T' or space, time, optional fraction, optional zone.
TIMESTAMP_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_timestamp_text(text: Column | str) -> Column:
    """True when the text has the accepted shape (the calendar is checked by parsing)."""
    return _col(text).rlike(TIMESTAMP_PATTERN)


def parse_timestamp(text: Column | str) -> Column:
    """Lenient parse: the UTC instant of an accepted text, null for anything else.

    The regular expression admits only the accepted shape; Spark's native
    string-to-timestamp cast then checks the calendar (2024-02-30 and hour 24
    give null) and applies the offset.  Text without a zone gets an explicit
    ``Z`` first, so the session time zone never matters.
    """
    t = _col(text)
    # Once the shape matched, a zone is a final 'Z' or a '+HH:MM' / '-HH:MM' suffix.
    has_zone = t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(is_timestamp_text(t), zoned.try_cast("timestamp"))


def parse_timestamp_strict(text: Column | str, what: str = "timestamp") -> Column:
    """Strict parse: like :func:`parse_timestamp`, but unreadable non-null text fails the query."""
    t = _col(text)
    parsed = parse_timestamp(t)
    return F.when(
        t.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparsable {what}: "), t)).cast("timestamp"),
    ).otherwise(parsed)
