"""Splitting CSV lines into fields with built-in expressions.

A line is split on commas outside double quotes; inside quotes a doubled quote
stands for one quote.  The split keeps the exact field count, which the CSV
reader cannot report, so short and long rows can be told apart from rows with
empty fields.  Empty fields become NULL; all other text is kept exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after a leading comma: a quoted span (doubled quotes allowed, any
# trailing text up to the next comma kept) or unquoted text up to the next comma.
# Possessive quantifiers keep the Java regex engine from recursing on long fields.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'

BYTE_ORDER_MARK = "﻿"


def clean_line(line: Column, strip_bom: Column | bool = False) -> Column:
    """The line without a trailing carriage return and, if asked, a leading byte-order mark."""
    text = F.regexp_replace(line, r"\r$", "")
    if strip_bom is False:
        return text
    no_bom = F.regexp_replace(text, "^" + BYTE_ORDER_MARK, "")
    if strip_bom is True:
        return no_bom
    return F.when(strip_bom, no_bom).otherwise(text)


def is_blank(text: Column) -> Column:
    """True for empty and space-only lines, which carry no record."""
    return F.trim(text) == ""


def raw_fields(text: Column) -> Column:
    """The fields of a CSV line exactly as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Field value: quotes removed, doubled quotes halved, empty text as NULL."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value != "", value)


def split_fields(text: Column) -> Column:
    """Array of field values (NULL for empty ones), one element per field."""
    return F.transform(raw_fields(text), unquote)


def header_names(text: Column) -> Column:
    """Column names of a header line: fields split like data, byte-order mark removed."""
    return split_fields(clean_line(text, strip_bom=True))


def field_by_name(header: Column, fields: Column, name: str) -> Column:
    """Value of the field whose header name is ``name`` (case-sensitive), NULL if absent."""
    pos = F.array_position(header, F.lit(name))
    return F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))
