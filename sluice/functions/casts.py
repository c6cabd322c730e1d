"""Strict, non-raising casts from text to typed values.

Spark's ``try_cast`` is lenient in ways a landing zone must not be: it reads
``1d`` and ``1.5f`` as numbers, accepts ``NaN`` and ``Infinity``, and
``to_timestamp`` accepts fewer fraction digits than the pattern has.  These
helpers only accept text that fully fits the declared type and return NULL
otherwise, so a NULL result from non-NULL text means "failed cast".
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Optionally signed integer, surrounding spaces allowed.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *$"
# Decimal number with optional exponent: 12, -0, 1.5, .5, 1e5.
DECIMAL_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$"

DEFAULT_DATE_FORMAT = "yyyy-MM-dd"
DEFAULT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def integer_or_null(text: Column, dtype: T.DataType = T.LongType()) -> Column:
    """Integer of the given width, NULL unless the text is an in-range integer."""
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast(dtype))


def double_or_null(text: Column) -> Column:
    """Finite double, NULL for anything that is not a plain decimal number."""
    value = F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast(T.DoubleType()))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def date_or_null(text: Column, fmt: str = DEFAULT_DATE_FORMAT) -> Column:
    """Date read with ``fmt``; the whole text must fit the pattern."""
    value = F.try_to_date(text, fmt)
    return F.when(F.date_format(value, fmt) == text, value)


# Parts of a date-time pattern: quoted text, a run of one letter, or other characters.
PATTERN_PART = re.compile(r"'([^']*)'|(([A-Za-z])\3*)|[^A-Za-z']+")


def _text_shape(fmt: str) -> str:
    """Regular expression of texts with as many digits as the pattern has letters; names and zones match anything."""
    def shape(part: re.Match) -> str:
        quoted, run, letter = part.groups()
        if run is None:
            return re.escape(part[0] if quoted is None else quoted or "'")
        if letter not in "yuMdHhmsS" or letter == "M" and len(run) > 2:
            return ".+"
        return f"[0-9]{{{len(run)}}}" if len(run) > 1 else "[0-9]+"
    return f"^{PATTERN_PART.sub(shape, fmt)}$"


def timestamp_or_null(text: Column, fmt: str = DEFAULT_TIMESTAMP_FORMAT) -> Column:
    """Timestamp read with ``fmt``, in UTC unless the pattern has a zone; the whole text must fit.

    The reader alone would accept fewer fraction digits than the pattern has.
    """
    zoned = any(run[0] in "VzOXxZ" for _, run, _ in PATTERN_PART.findall(fmt) if run)
    value = (F.try_to_timestamp(text, F.lit(fmt)) if zoned
             else F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(f"{fmt} xx")))
    return F.when(text.rlike(_text_shape(fmt)), value)


def utc_date(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def cast_text(text: Column, dtype: T.DataType, date_format: str | None = None,
              timestamp_format: str | None = None) -> Column:
    """Typed value of ``text`` for a declared column type, NULL when it does not fit."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return integer_or_null(text, dtype)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        value = double_or_null(text)
        return value if isinstance(dtype, T.DoubleType) else value.cast(dtype)
    if isinstance(dtype, T.DecimalType):
        return F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast(dtype))
    if isinstance(dtype, T.DateType):
        return date_or_null(text, date_format or DEFAULT_DATE_FORMAT)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        value = timestamp_or_null(text, timestamp_format or DEFAULT_TIMESTAMP_FORMAT)
        return value if isinstance(dtype, T.TimestampType) else F.convert_timezone(None, F.lit("UTC"), value.cast(dtype))
    if isinstance(dtype, T.BooleanType):
        low = F.lower(F.trim(text))
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    return text.try_cast(dtype)
