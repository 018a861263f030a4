"""Column expressions for the delimited-record grammar.

A record line is ``ts,key,val``: fields are separated by a literal comma with
no quoting, escaping or trimming, and empty fields are kept. Every helper here
returns a Spark ``Column`` built from built-in functions, so the parsing runs
inside whole-stage code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The field separator of a record line.
FIELD_SEPARATOR = ","

#: Default threshold: a line passes when its value is strictly above it.
DEFAULT_THRESHOLD = 50

#: Value grammar after stripping spaces and tabs: optional sign, ASCII digits.
VALUE_PATTERN = r"^[+-]?[0-9]+\z"

#: Event-time grammar: exactly ``yyyy-MM-dd HH:mm:ss`` with ASCII digits.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

#: Reasons a line is rejected, in the order they are tested.
REASON_EMPTY = "empty"
REASON_SHORT = "short"
REASON_BAD_VALUE = "bad_value"

_LEADING_BOM = "^\ufeff"  # one byte-order mark at the start


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_line(line: Column | str) -> Column:
    """All comma-separated fields of ``line``; ``n`` commas give ``n + 1`` fields."""
    return F.split(_col(line), FIELD_SEPARATOR, -1)


def field_at(fields: Column | str, pos: int) -> Column:
    """The field at 0-based ``pos``, or null when the line is shorter."""
    return F.get(_col(fields), pos)


def strip_blanks(text: Column | str) -> Column:
    """Remove leading and trailing spaces and tabs (and nothing else)."""
    return F.btrim(_col(text), F.lit(" \t"))


def parse_value(text: Column | str) -> Column:
    """Integer value of a value field, or null when the grammar rejects it.

    Accepted: optional ``+``/``-`` then ASCII digits (leading zeros allowed),
    after stripping spaces and tabs, within the signed 64-bit range.
    Rejected: empty text, decimals, ``5_1``, exponents, hex, ``NaN``,
    non-ASCII digits and out-of-range numbers.
    """
    s = strip_blanks(text)
    return F.when(s.rlike(VALUE_PATTERN), s.try_cast("bigint"))


def clean_event_time_text(text: Column | str) -> Column:
    """A time field without one leading byte-order mark and surrounding spaces."""
    return F.trim(F.regexp_replace(_col(text), _LEADING_BOM, ""))


def parse_clean_event_time(clean: Column | str) -> Column:
    """UTC ``TIMESTAMP`` of a cleaned time field, or null.

    The text must be exactly ``yyyy-MM-dd HH:mm:ss`` naming a real instant.
    The zone is given in the text itself, so the result does not depend on
    the session time zone.
    """
    s = _col(clean)
    return F.when(
        s.rlike(EVENT_TIME_PATTERN),
        F.try_to_timestamp(F.concat(s, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")),
    )


def parse_event_time(text: Column | str) -> Column:
    """Event time of a time field as a UTC ``TIMESTAMP``, or null.

    One leading byte-order mark and surrounding spaces are removed; the rest
    must be exactly ``yyyy-MM-dd HH:mm:ss`` naming a real instant.
    """
    return parse_clean_event_time(clean_event_time_text(text))


def line_reason(line: Column | str, fields: Column | str, val: Column | str) -> Column:
    """First reason that rejects a line, or null for a valid line."""
    line, fields, val = _col(line), _col(fields), _col(val)
    return (
        F.when(line == "", F.lit(REASON_EMPTY))
        .when(F.size(fields) < 3, F.lit(REASON_SHORT))
        .when(val.isNull(), F.lit(REASON_BAD_VALUE))
    )


def passes(val: Column | str, threshold: int = DEFAULT_THRESHOLD) -> Column:
    """True when a parsed value is strictly above ``threshold`` (null never passes)."""
    return F.coalesce(_col(val) > F.lit(threshold), F.lit(False))
