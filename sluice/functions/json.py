"""Reading JSON-lines records into declared columns without losing anything.

Each line is parsed once into a ``map<string,string>`` of its top-level
fields: strings by their content, other values as compact JSON text in written
order.  From that one parse the helpers derive whether the record is a
well-formed object, the typed value of each declared field, and the map of
fields that did not fit (unknown names and failed casts).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "record map<string,string>, mark bigint"


def whole_record(line: Column) -> Column:
    """A line read as the first member of an object whose second, a hash of the line, must follow.

    ``from_json`` ignores text after the value it reads; such text shows in a missing hash.
    """
    text = F.concat(F.lit('{"record":'), line, F.lit(',"mark":'), F.xxhash64(line).cast("string"), F.lit("}"))
    return F.from_json(text, WHOLE, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def fields_of(whole: Column, line: Column) -> Column:
    """The field map of a line that :func:`whole_record` read; for a column of its own, as it names ``whole`` twice."""
    return F.when(whole["mark"] == F.xxhash64(line), whole["record"])


def field_map(line: Column) -> Column:
    """Top-level fields of a JSON object line as text, NULL when the line is not exactly one object.

    Duplicate keys are kept, so :func:`is_clean_object` can reject them.
    """
    # The filter names the parsed value once, so it is parsed once.
    return F.get(F.filter(F.array(whole_record(line)), lambda w: w["mark"] == F.xxhash64(line)), F.lit(0))["record"]


def is_clean_object(fields: Column) -> Column:
    """True when ``fields``, as :func:`field_map` gives them, are those of an object with no repeated key."""
    keys = F.map_keys(fields)
    return fields.isNotNull() & (F.size(keys) == F.size(F.array_distinct(keys)))


def rescue_entries(fields: Column, declared: list[str], failed: list[tuple[str, Column, Column]]) -> Column:
    """Key-sorted map of unknown non-null fields plus failed casts; NULL when empty.

    ``failed`` lists ``(name, text, failed_flag)`` per declared field.
    """
    declared_arr = F.array(*[F.lit(n) for n in declared]) if declared else F.array().cast("array<string>")
    unknown = F.map_entries(F.map_filter(
        fields, lambda k, v: ~F.array_contains(declared_arr, k) & v.isNotNull()))
    failures = F.filter(
        F.array(*[F.when(flag, F.struct(F.lit(n).alias("key"), text.alias("value")))
                  for n, text, flag in failed]) if failed else F.array(),
        lambda e: e.isNotNull())
    entries = F.array_sort(F.concat(unknown, failures))
    return F.when(F.size(entries) > 0, F.map_from_entries(entries))


def sorted_map_json(m: Column) -> Column:
    """JSON object text of a string map with keys sorted by code point, no spaces."""
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(m))))
