"""Rescue parsing: typed columns plus everything that did not fit.

Every non-blank landed line gives exactly one output row:

* the declared columns, bound by field name (JSON, CSV with a header) or by
  position (CSV without header binding);
* ``_rescued``: a key-sorted ``map<string,string>`` of unknown fields with a
  value and of fields whose text failed the declared type; NULL when empty;
* ``_corrupt_record``: the line itself when the record is structurally broken
  (not one JSON object, a repeated key, a CSV field count that differs from
  the header).

A row is valid when both side columns are NULL, so valid plus invalid rows
always equal the input.  All parsing is built-in column expressions; a line
is parsed once.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import csv as csvf
from sluice.functions import json as jsonf
from sluice.functions.casts import cast_text

RESCUED = "_rescued"
CORRUPT = "_corrupt_record"


def _key_cols(df: DataFrame, keep: list[str] | None) -> list[str]:
    if keep is not None:
        return keep
    return [c for c in ("source_file", "line_no") if c in df.columns]


def rescue_json(lines: DataFrame, schema: T.StructType, date_format: str | None = None,
                timestamp_format: str | None = None, keep: list[str] | None = None,
                line_col: str = "line") -> DataFrame:
    """Parse JSON-lines text into the declared columns with ``_rescued`` and ``_corrupt_record``.

    Fields bind by name, case-sensitively.  Missing and null fields are NULL
    and never rescued.  Unknown fields and failed casts go to ``_rescued`` as
    text.  A line that is not a single JSON object, or repeats a key, keeps
    its text in ``_corrupt_record`` with every other column NULL.  Blank lines
    give no row.

    Each step stands in a projection of its own and is used more than once by
    the next, so the optimizer keeps them apart and nothing is computed twice.
    """
    keep = _key_cols(lines, keep)
    line, names = F.col(line_col), schema.names
    read = lines.filter(~csvf.is_blank(line)).select(*keep, line.alias("__line"), jsonf.whole_record(line).alias("__whole"))
    fields = read.select(*keep, "__line", jsonf.fields_of(F.col("__whole"), F.col("__line")).alias("__any"))
    clean = fields.select(*keep, "__line", F.when(jsonf.is_clean_object(F.col("__any")), F.col("__any")).alias("__m"))
    m = F.col("__m")
    texts = clean.select("*", *[F.try_element_at(m, F.lit(name)).alias(f"__text{i}") for i, name in enumerate(names)])
    typed = texts.select("*", *[cast_text(F.col(f"__text{i}"), f.dataType, date_format, timestamp_format).alias(f"__value{i}")
                                for i, f in enumerate(schema.fields)])
    failed = [(name, F.col(f"__text{i}"), F.col(f"__text{i}").isNotNull() & F.col(f"__value{i}").isNull()) for i, name in enumerate(names)]
    # Most records fit.  They have no fields but declared ones and no failed cast, which is quick to see.
    known = sum((F.map_contains_key(m, F.lit(name)).cast("int") for name in names), F.lit(0))
    drifted = (F.size(m) > known) | reduce(or_, [flag for *_, flag in failed], F.lit(False))
    rescued = F.when(drifted, jsonf.rescue_entries(m, names, failed))
    parsed = typed.select(*keep, *[F.col(f"__value{i}").alias(name) for i, name in enumerate(names)],
                          rescued.alias(RESCUED), F.when(m.isNull(), F.col("__line")).alias(CORRUPT))
    # A generator keeps later filters above the parse, which they would repeat below it.
    row = F.struct(*[F.col(f"`{c}`") for c in [*names, RESCUED, CORRUPT]])
    return parsed.select(*keep, F.inline(F.array(row)))


def read_json_permissive(lines: DataFrame, schema: T.StructType, corrupt_col: str = "_rescued_data",
                         date_format: str = "yyyy-MM-dd", keep: list[str] | None = None,
                         line_col: str = "line") -> DataFrame:
    """Plain permissive JSON read: unknown fields are dropped, a misfit keeps only the raw line.

    A line is corrupt when it is not one JSON object, repeats a key, or a
    declared field holds a value of the wrong JSON kind (a number field given
    a string, a date not in ``date_format``, a string field given a non-string).
    Corrupt rows keep the line in ``corrupt_col`` and NULL in every field.
    """
    keep = _key_cols(lines, keep)
    line = F.col(line_col)
    v = F.try_parse_json(line)
    parsed = (lines.filter(~csvf.is_blank(line))
              .select(*keep, line.alias("__line"), v.alias("__v"), jsonf.field_map(line).alias("__m")))
    v = F.col("__v")
    ok = v.isNotNull() & jsonf.is_clean_object(F.col("__m"))
    values = []
    for f in schema.fields:
        path = f"$.{f.name}"
        sub = F.try_variant_get(v, path, "variant")
        kind = F.schema_of_variant(sub)
        absent = sub.isNull() | (kind == "VOID")
        dt = f.dataType
        if isinstance(dt, T.StringType):
            fits = kind == "STRING"
            value = F.try_variant_get(v, path, "string")
        elif isinstance(dt, (T.DoubleType, T.FloatType, T.LongType, T.IntegerType, T.DecimalType)):
            numeric = kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
            value = F.try_variant_get(v, path, dt.simpleString())
            fits = numeric & value.isNotNull()
        elif isinstance(dt, T.DateType):
            text = F.try_variant_get(v, path, "string")
            value = cast_text(text, dt, date_format=date_format)
            fits = (kind == "STRING") & value.isNotNull()
        else:
            text = F.try_variant_get(v, path, "string")
            value = cast_text(text, dt)
            fits = value.isNotNull()
        values.append((f.name, F.when(absent, F.lit(None).cast(dt)).otherwise(value), absent | fits))
    all_fit = ok
    for _, _, fit in values:
        all_fit = all_fit & fit
    return parsed.select(
        *keep,
        *[F.when(all_fit, val).alias(name) for name, val, _ in values],
        F.when(~all_fit, F.col("__line")).alias(corrupt_col),
    )


def csv_headers(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Header names of each file: its first line, split like data, byte-order mark removed."""
    return (lines.filter(F.col("line_no") == 1)
            .select("source_file", csvf.header_names(F.col(line_col)).alias("__header")))


def csv_data_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Data lines of CSV files: not the header, not blank, carriage return removed."""
    text = csvf.clean_line(F.col(line_col))
    return (lines.filter(F.col("line_no") > 1)
            .withColumn("__text", text)
            .filter(~csvf.is_blank(F.col("__text"))))


def rescue_csv(lines: DataFrame, schema: T.StructType, date_format: str | None = None,
               timestamp_format: str | None = None, keep: list[str] | None = None,
               extra_columns: list[str] | None = None, corrupt_on_cast: bool = False,
               rescue_unknown: bool = True, line_col: str = "line", headers: DataFrame | None = None) -> DataFrame:
    """Parse CSV lines binding fields by each file's header names.

    Line 1 of each file is its header.  Declared columns take the field of the
    same name (case-sensitive) and are cast strictly.  Empty fields are NULL
    and never rescued.  With ``rescue_unknown`` a non-empty field under an
    unknown header name goes to ``_rescued``, as does every failed cast.
    ``extra_columns`` instead become STRING columns after the declared ones
    (schema merging).  ``_corrupt_record`` holds the line when its field count
    differs from its header, when two values to rescue have one header name,
    or also on a failed cast with ``corrupt_on_cast``; fields present are still bound.

    The header of each file is joined to its lines on ``source_file``: one
    small row per file, broadcast when its measured size allows.  ``headers``,
    as ``csv_headers`` gives them, saves looking for them again.  Lines read
    from files carry a ``first_line`` column instead, and need no join.
    """
    keep = _key_cols(lines, keep)
    if "first_line" in lines.columns:
        # Lines read from files already carry the first one: no join is needed,
        # which also lets this run on a stream.
        data = csv_data_lines(lines, line_col).withColumn(
            "__header", csvf.header_names(F.col("first_line")))
    else:
        headers = csv_headers(lines, line_col) if headers is None else headers
        data = csv_data_lines(lines, line_col).join(headers, "source_file", "left")
    # As for JSON, each step stands in a projection of its own, so nothing is computed twice.
    fields = data.select(*keep, "__text", "__header", csvf.split_fields(F.col("__text")).alias("__f"))
    header, names = F.col("__header"), schema.names
    extra_columns = list(extra_columns or [])
    texts = fields.select("*", *[csvf.field_by_name(header, F.col("__f"), name).alias(f"__text{i}") for i, name in enumerate(names + extra_columns)])
    typed = texts.select("*", *[cast_text(F.col(f"__text{i}"), f.dataType, date_format, timestamp_format).alias(f"__value{i}")
                                for i, f in enumerate(schema.fields)])
    failed = [(name, F.col(f"__text{i}"), F.col(f"__text{i}").isNotNull() & F.col(f"__value{i}").isNull()) for i, name in enumerate(names)]
    any_failed = reduce(or_, [flag for *_, flag in failed], F.lit(False))
    bad = F.coalesce(F.size("__f") != F.size(header), F.lit(True))
    out = [*[F.col(f"__value{i}").alias(name) for i, name in enumerate(names)],
           *[F.col(f"__text{i}").alias(name) for i, name in enumerate(extra_columns, start=len(names))]]
    if rescue_unknown:
        # Most files have declared columns only, and most fields fit.  Both are quick to see.
        known = sum(((F.array_position(header, F.lit(name)) > 0).cast("int") for name in dict.fromkeys(names + extra_columns)), F.lit(0))
        entries = F.when((F.size(header) > known) | any_failed, _csv_entries(header, F.col("__f"), names + extra_columns, failed))
        typed = typed.select("*", entries.alias("__entries"))
        keys = F.transform("__entries", lambda e: e["key"])
        repeated = F.col("__entries").isNotNull() & (F.size(F.array_distinct(keys)) < F.size(keys))
        out.append(F.when((F.size("__entries") > 0) & ~repeated, F.map_from_entries("__entries")).alias(RESCUED))
        bad = bad | repeated
    if corrupt_on_cast:
        bad = bad | any_failed
    out.append(F.when(bad, F.col("__text")).alias(CORRUPT))
    # A generator keeps later filters above the parse, which they would repeat below it.
    return typed.select(*keep, F.inline(F.array(F.struct(*out))))


def _csv_entries(header: Column, fields: Column, known: list[str], failed: list[tuple[str, Column, Column]]) -> Column:
    """Fields to rescue as sorted (key, value) pairs: those with a value under an unknown name, and failed casts."""
    names = F.array(*[F.lit(n) for n in known])
    pairs = F.filter(
        F.zip_with(header, fields, lambda h, v: F.struct(h.alias("key"), v.alias("value"))),
        lambda e: e["key"].isNotNull() & e["value"].isNotNull() & ~F.array_contains(names, e["key"]))
    failures = F.filter(
        F.array(*[F.when(flag, F.struct(F.lit(n).alias("key"), t.alias("value"))) for n, t, flag in failed]),
        lambda e: e.isNotNull())
    return F.array_sort(F.concat(pairs, failures))


def parse_csv_by_position(lines: DataFrame, schema: T.StructType, date_format: str | None = None,
                          timestamp_format: str | None = None, keep: list[str] | None = None,
                          line_col: str = "line") -> DataFrame:
    """Parse CSV data lines binding fields to the declared columns by position.

    Line 1 of each file is a header and gives no row.  ``_corrupt_record`` holds
    the line when its field count differs from the declared column count or a
    non-empty field fails its cast; fields that parse are kept.
    """
    keep = _key_cols(lines, keep)
    data = csv_data_lines(lines, line_col).select(
        *keep, "__text", csvf.split_fields(F.col("__text")).alias("__f"))
    fields = F.col("__f")
    out, bad = [], F.size(fields) != F.lit(len(schema.fields))
    for i, f in enumerate(schema.fields, start=1):
        text = F.try_element_at(fields, F.lit(i))
        value = cast_text(text, f.dataType, date_format, timestamp_format)
        out.append(value.alias(f.name))
        bad = bad | (text.isNotNull() & value.isNull())
    return data.select(*keep, *out, F.when(bad, F.col("__text")).alias(CORRUPT))


def bad_record_reasons(lines: DataFrame, schema: T.StructType, date_format: str | None = None,
                       timestamp_format: str | None = None, line_col: str = "line") -> DataFrame:
    """One descriptor per bad positional CSV line: ``source_file, line_no, record, reason``.

    The reason is ``field_count`` when the line does not have one field per
    declared column, else ``cast`` when a non-empty field fails its type.
    """
    data = csv_data_lines(lines, line_col).select(
        "source_file", "line_no", "__text", csvf.split_fields(F.col("__text")).alias("__f"))
    fields = F.col("__f")
    cast_bad = F.lit(False)
    for i, f in enumerate(schema.fields, start=1):
        text = F.try_element_at(fields, F.lit(i))
        cast_bad = cast_bad | (text.isNotNull() & cast_text(text, f.dataType, date_format,
                                                            timestamp_format).isNull())
    reason = (F.when(F.size(fields) != F.lit(len(schema.fields)), F.lit("field_count"))
              .when(cast_bad, F.lit("cast")))
    return (data.select("source_file", "line_no", F.col("__text").alias("record"), reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def split_valid(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, invalid) rows: valid when neither side column is set."""
    valid_flag = is_valid(parsed)
    return parsed.filter(valid_flag), parsed.filter(~valid_flag)


def is_valid(parsed: DataFrame) -> Column:
    """True when a rescue-parsed row has neither rescued fields nor a corrupt record."""
    cond = F.lit(True)
    if RESCUED in parsed.columns:
        cond = cond & F.col(RESCUED).isNull()
    if CORRUPT in parsed.columns:
        cond = cond & F.col(CORRUPT).isNull()
    return cond


def rescued_as_json(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Rows carrying rescued data, with the map shown as key-sorted JSON text."""
    return (parsed.filter(F.col(RESCUED).isNotNull())
            .select(*keep, jsonf.sorted_map_json(F.col(RESCUED)).alias("rescued_json")))


def parse_rescued_text(parsed: DataFrame, col: str, out: str = "rescued_fields") -> DataFrame:
    """Turn raw record text into a field map; NULL unless it is one clean JSON object."""
    m = jsonf.field_map(F.col(col))
    return parsed.withColumn(out, F.when(jsonf.is_clean_object(m), m))


def rescued_key_counts(parsed: DataFrame, declared: list[str]) -> DataFrame:
    """Per drifted key: rows and files carrying it, and whether it is a failed declared cast."""
    exploded = parsed.filter(F.col(RESCUED).isNotNull()).select(
        "source_file", F.explode(F.map_keys(F.col(RESCUED))).alias("rescued_key"))
    return (exploded.groupBy("rescued_key")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("source_file").alias("n_files"))
            .withColumn("failed_cast", F.col("rescued_key").isin(declared)))


def promote_rescued(parsed: DataFrame, fields: dict[str, T.DataType | str]) -> DataFrame:
    """Lift rescued keys into typed columns, keeping the map unchanged.

    A missing key, a NULL map or a failed cast gives NULL.
    """
    out = parsed
    for name, dtype in fields.items():
        dt = T.DataType.fromDDL(dtype) if isinstance(dtype, str) else dtype
        text = F.try_element_at(F.col(RESCUED), F.lit(name))
        out = out.withColumn(name, cast_text(text, dt))
    return out


def drop_rescued(parsed: DataFrame) -> DataFrame:
    """The table without its rescue column; every row is kept."""
    return parsed.drop(RESCUED)
