"""Column conversions used by fact specs.

Every function maps a ``Column`` to a ``Column`` built only from Spark's
built-in expressions, so conversions stay inside whole-stage codegen and give
the same answer in any session time zone and with ANSI mode on or off.

Times are always read as UTC instants: the zone is pinned inside the
expression instead of relying on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SECONDS_PER_HOUR = 3_600

# Decimal text with optional surrounding white space, sign, fraction and
# exponent: the accepted shape of numeric text in call records.
NUMERIC_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Text that a 64-bit cast turns into NaN.
NAN_TEXT = r"^\s*[Nn][Aa][Nn]\s*$"
_SURROUNDING_SPACE = r"^\s+|\s+$"

# Pattern letters that carry a zone or offset; a pattern holding one of them
# is parsed as is, any other pattern is pinned to UTC.
_ZONE_LETTERS = set("XxZzOVv")
# Pattern letters whose field is numeric.
_NUMERIC_LETTERS = set("yuMdDHhKkmsSn")


def _pattern_tokens(fmt: str) -> list[tuple[str, str]]:
    """Split a datetime pattern into ('field', letters) and ('text', literal) runs."""
    tokens: list[tuple[str, str]] = []
    i = 0
    while i < len(fmt):
        ch = fmt[i]
        if ch == "'":
            end = fmt.find("'", i + 1)
            end = len(fmt) if end < 0 else end
            tokens.append(("text", fmt[i + 1 : end] or "'"))
            i = end + 1
        elif ch.isalpha():
            j = i
            while j < len(fmt) and fmt[j] == ch:
                j += 1
            tokens.append(("field", fmt[i:j]))
            i = j
        else:
            tokens.append(("text", ch))
            i += 1
    return tokens


def pattern_regex(fmt: str) -> str:
    """A regular expression that text must match exactly to fit ``fmt``.

    Numeric fields need exactly as many digits as pattern letters (so ``dd``
    rejects ``1``); a fraction ``SSS`` takes one to that many digits; a
    four-letter year takes exactly four digits.
    """
    parts = []
    for kind, value in _pattern_tokens(fmt):
        if kind == "text":
            parts.append(re.escape(value))
            continue
        letter, width = value[0], len(value)
        if letter == "S":
            parts.append(rf"\d{{1,{width}}}")
        elif letter in _NUMERIC_LETTERS and not (letter == "M" and width >= 3):
            parts.append(rf"\d{{{width}}}" if width >= 2 else r"\d{1,2}")
        else:
            parts.append(r"\S+")
    return "^" + "".join(parts) + "$"


def has_zone(fmt: str) -> bool:
    return any(kind == "field" and value[0] in _ZONE_LETTERS for kind, value in _pattern_tokens(fmt))


def parse_instant(text: Column, fmt: str) -> Column:
    """Parse ``text`` with a Spark datetime pattern as an instant.

    Null when the text does not fit the pattern exactly, or names no real
    calendar instant (``31/02``). Patterns without a zone are read as UTC.
    """
    fits = text.rlike(pattern_regex(fmt))
    if has_zone(fmt):
        parsed = F.try_to_timestamp(text, F.lit(fmt))
    else:
        parsed = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(fmt + " Z"))
    return F.when(fits, parsed)


def parse_event_time(text: Column, fmt: str) -> Column:
    """The time dimension of a fact as a UTC instant."""
    return parse_instant(text, fmt)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_midnight(day: Column) -> Column:
    """Midnight UTC at the start of ``day`` as an instant."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def truncate_to_day(ts: Column) -> Column:
    """Floor an instant to the start of its UTC day."""
    return utc_midnight(utc_day(ts))


def truncate_to_hour(ts: Column) -> Column:
    """Floor an instant to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line ends)."""
    return F.regexp_replace(text, _SURROUNDING_SPACE, "")


def normalized_text(text: Column) -> Column:
    """Case- and padding-insensitive form of a label: stripped, lower case."""
    return F.lower(strip_space(text))


def cast_text(value: Column) -> Column:
    """Text as is; other values in Spark's display form."""
    return value.cast("string")


def is_numeric_text(text: Column) -> Column:
    """True when text is a finite decimal number with optional padding."""
    return text.rlike(NUMERIC_TEXT)


def finite_number(text: Column) -> Column:
    """Numeric text as a 64-bit float; null for anything else, NaN and numbers too large for it included."""
    number = strip_space(text).try_cast("double")
    return F.when(is_numeric_text(text) & (F.abs(number) < float("inf")), number)


def number_or_nan(text: Column, to: str = "double") -> Column:
    """Numeric text, or ``NaN``, as a floating-point number; null otherwise."""
    return (
        F.when(is_numeric_text(text), strip_space(text).try_cast(to))
        .when(text.rlike(NAN_TEXT), F.lit(float("nan")).cast(to))
    )


def cast_float(value: Column, source_type: str = "string") -> Column:
    """A 32-bit float; text that is not a number gives null."""
    if source_type == "string":
        return number_or_nan(value, "float")
    return value.try_cast("float")


def cast_double(value: Column, source_type: str = "string") -> Column:
    """A 64-bit float; text that is not a number gives null."""
    if source_type == "string":
        return number_or_nan(value, "double")
    return value.try_cast("double")


def cast_long(value: Column, source_type: str = "string") -> Column:
    """A 64-bit integer truncated toward zero; bad text or overflow gives null.

    Text is cut at the decimal point before the cast, so digits above 2**53
    survive exactly and ``.5`` gives 0.
    """
    if source_type == "string":
        whole = F.regexp_replace(value, r"^\s*([+-]?)(?=\.?\d)(\d*)\.\d*\s*$", r"$10$2")
        return whole.try_cast("long")
    if source_type in ("float", "double"):
        return F.when(~F.isnan(value), value.try_cast("long"))
    return value.try_cast("long")


def duration_seconds(text: Column, fmt: str) -> Column:
    """A clock-style duration as whole seconds, the fraction dropped.

    The text is parsed as a time of day on 1970-01-01 UTC, so fields out of
    range (hour 24, minute 61) give null.
    """
    return F.unix_seconds(parse_instant(text, fmt))


def duration_text(value: Column) -> Column:
    """A duration kept as unvalidated text."""
    return value.cast("string")
