"""Incremental file loads: append only files not loaded before, and record them in a ledger.

A load lists the landed files of a feed, keeps those whose path matches the
feed pattern and that the ledger does not hold for the target table, parses
their lines, appends the rows, then appends one ledger row per file.

There is no transaction log, so a load is made restartable instead: it takes
the number ``max(ledger load_id) + 1``, writes its rows into the target's
``load_id=<n>`` partition folder with overwrite, and only then appends the
ledger rows.  A load that failed before its ledger write is simply run again:
it gets the same number and replaces the partial folder, so no file is
loaded twice.

Options:

* ``force`` loads files again even when the ledger holds them (rows repeat);
* ``validate`` is a dry run: it reports what a load would take and writes
  nothing;
* ``merge_schema`` adds header columns or JSON fields the target lacks as STRING columns;
  without it such files make the load raise before any write;
* ``recursive`` includes files in subfolders of the landing folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.json import field_map, is_clean_object
from sluice.operators import rescue, tables
from sluice.operators.quality import ts_literal
from sluice.sources.landed import Feed, lines_of, normalize_uri, select_files

LEDGER_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("target_table", T.StringType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])
UNDONE_SCHEMA = T.StructType([f for f in LEDGER_SCHEMA.fields if f.name in ("target_table", "load_id")])


class SchemaMismatchError(RuntimeError):
    """Files carry columns the target table lacks and schema merging is off."""


@dataclass
class Ledger:
    """The load history of one or more targets: a Parquet folder of ledger rows."""

    spark: SparkSession
    path: str

    def open(self, seed: DataFrame | None = None) -> "Ledger":
        """The ledger as earlier loads left it, or a new one with the rows of ``seed``."""
        return self if tables.data_files(self.spark, self.path) else self.create(seed)

    def create(self, seed: DataFrame | None = None) -> "Ledger":
        rows = seed.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields]) \
            if seed is not None else self.spark.createDataFrame([], LEDGER_SCHEMA)
        rows.coalesce(1).write.mode("errorifexists").parquet(self.path)
        return self

    def rows(self) -> DataFrame:
        """Entries of the loads that count."""
        entries = self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path)
        if not tables.data_files(self.spark, self.undone):
            return entries
        return entries.join(self.spark.read.schema(UNDONE_SCHEMA).parquet(self.undone), ["target_table", "load_id"], "left_anti").select(*entries.columns)

    @property
    def undone(self) -> str:
        """Where loads that were undone are noted; their entries count no more."""
        return f"{self.path}-undone"

    def undo(self, target_table: str, load_id: int) -> None:
        """Strike the entries of one load, in one small write."""
        self.spark.createDataFrame([(target_table, load_id)], UNDONE_SCHEMA).coalesce(1).write.mode("append").parquet(self.undone)

    def loaded_paths(self, target_table: str) -> DataFrame:
        """Plain paths already loaded into ``target_table``."""
        return (self.rows().filter(F.col("target_table") == target_table)
                .select(normalize_uri(F.col("file_path")).alias("file_path")).distinct())

    def pending(self, files: DataFrame, target_table: str) -> DataFrame:
        """Those of ``files`` (file_path) not loaded into the target yet, written down so that the list stays as it is."""
        new = files.select(normalize_uri(F.col("file_path")).alias("file_path")).distinct().join(
            self.loaded_paths(target_table), "file_path", "left_anti")
        path = f"{self.path}-pending/{uuid.uuid4().hex[:12]}"
        new.write.parquet(path)
        return self.spark.read.schema(new.schema).parquet(path)

    def next_load_id(self, target_table: str | None = None) -> int:
        """One more than the last load, of one target or of all; the number of an undone load is not used again."""
        entries = self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path)
        if target_table is not None:
            entries = entries.filter(F.col("target_table") == target_table)
        return int(entries.agg(F.max("load_id")).first()[0] or 0) + 1

    def append(self, files: DataFrame, target_table: str, load_id: int, now: dt.datetime) -> None:
        # One small file per load, written after the data.
        (files.select(F.col("file_path"), F.lit(target_table).alias("target_table"),
                      F.lit(load_id).cast("long").alias("load_id"), ts_literal(now).alias("loaded_at"))
         .coalesce(1).write.mode("append").parquet(self.path))


def candidate_files(listing: DataFrame, feed_config: DataFrame, feed: Feed, ledger: Ledger | None,
                    target_table: str, recursive: bool = False, force: bool = False) -> DataFrame:
    """Files a load would take: matching the feed pattern and, unless ``force``, not in the ledger."""
    files = select_files(listing, feed_config, recursive=recursive, feeds=[feed.feed_name])
    files = files.withColumn("file_path", normalize_uri(F.col("file_path")))
    if ledger is not None and not force:
        files = files.join(ledger.loaded_paths(target_table), "file_path", "left_anti")
    return files.select("file_path", "modified_at").distinct()


def parse_feed_lines(feed: Feed, lines: DataFrame, schema: T.StructType,
                     extra_columns: list[str] | None = None, headers: DataFrame | None = None) -> DataFrame:
    """Typed rows of landed lines; a bad line keeps its text in ``_corrupt_record``.  ``headers`` are those of the files, where they are known."""
    if feed.file_format == "json":
        wider = T.StructType(schema.fields + [T.StructField(c, T.StringType()) for c in extra_columns or []])
        parsed = rescue.rescue_json(lines, wider, feed.date_format, feed.timestamp_format, keep=["source_file", "line_no", "line"])
        bad = F.col(rescue.RESCUED).isNotNull() | F.col(rescue.CORRUPT).isNotNull()
        return parsed.withColumn(rescue.CORRUPT, F.when(bad, F.col("line"))).drop(rescue.RESCUED, "line")
    return rescue.rescue_csv(lines, schema, feed.date_format, feed.timestamp_format,
                             extra_columns=extra_columns, corrupt_on_cast=True, rescue_unknown=False, headers=headers)


def header_drift(lines: DataFrame, known: list[str]) -> DataFrame:
    """(source_file, column) for every header name outside ``known``."""
    return (rescue.csv_headers(lines)
            .select("source_file", F.explode("__header").alias("column"))
            .filter(F.col("column").isNotNull() & ~F.col("column").isin(known)))


def json_drift(lines: DataFrame, known: list[str]) -> DataFrame:
    """(source_file, column) for every field with a value whose name, ignoring case, is not in ``known``.

    Of names that differ only in case, the smallest stands for all.
    """
    fields = lines.select("source_file", field_map(F.col("line")).alias("fields")).filter(is_clean_object(F.col("fields")))
    named = (fields.select("source_file", F.explode("fields").alias("name", "value"))
             .filter(F.col("value").isNotNull() & ~F.lower("name").isin([k.lower() for k in known])).select("source_file", "name").distinct())
    first = named.groupBy(F.lower("name").alias("any_case")).agg(F.min("name").alias("column"))
    return named.withColumn("any_case", F.lower("name")).join(first, "any_case").select("source_file", "column").distinct()


def load_files(spark: SparkSession, feed: Feed, feed_config: DataFrame, listing: DataFrame,
               lines: DataFrame, target_table: str, target_root: str, ledger: Ledger,
               now: dt.datetime, force: bool = False, merge_schema: bool = False,
               recursive: bool = False, validate: bool = False, ledger_name: str | None = None) -> DataFrame:
    """Load the feed's new files into ``target_table``; one report row per file taken.

    The ledger knows the target as ``ledger_name``, by default ``target_table``.

    The report has ``source_file``, ``n_rows`` (rows appended) and ``n_bad``
    (rows with ``_corrupt_record``); a dry run adds ``would_raise``.
    """
    ledger_name = ledger_name or target_table
    if not validate:
        tables.require_location(spark, target_table, target_root)
    files = candidate_files(listing, feed_config, feed, ledger, ledger_name, recursive, force).dropDuplicates(["file_path"])
    if feed.file_format == "csv":
        first = lines.filter(F.col("line_no") == 1).select(F.col("source_file").alias("file_path"), F.col("line").alias("first_line"))
        files = files.join(first, "file_path", "left")
    # Written before anything else: the ledger rows added by this load must not change which files
    # the load (and its report) covers, and first lines are looked for only once.
    pending = f"{ledger.path}-pending/{uuid.uuid4().hex[:12]}"
    files.write.parquet(pending)
    files = spark.read.schema(files.schema).parquet(pending)
    chosen, heads, headers = lines_of(lines, files), None, None
    if feed.file_format == "csv":
        heads = files.select(F.col("file_path").alias("source_file"), F.lit(1).alias("line_no"), F.col("first_line").alias("line"))
        headers = rescue.csv_headers(heads)
    schema = feed.schema(spark)
    declared = [f.name for f in schema.fields]
    current = _target_columns(spark, target_table)
    known = declared + [c for c in current if c not in declared]
    extra_cols: list[str] = [c for c in current if c not in declared and c not in SYSTEM_COLUMNS]
    drift = json_drift(chosen, known) if heads is None else header_drift(heads, known)
    if validate:
        raising = drift.select("source_file").distinct().withColumn("would_raise", F.lit(not merge_schema))
        report = _report(parse_feed_lines(feed, chosen, schema, extra_cols, headers), files)
        return (report.join(raising, "source_file", "left")
                .withColumn("would_raise", F.coalesce("would_raise", F.lit(False))))
    found = drift.groupBy("column").agg(F.min("source_file").alias("file")).orderBy("file", "column").collect()
    new_cols = [r["column"] for r in found]
    if new_cols and not merge_schema:
        raise SchemaMismatchError(
            f"{target_table}: files carry columns the target lacks: "
            + ", ".join(f"{r['column']} ({r['file']})" for r in found))
    extra_cols += [c for c in dict.fromkeys(new_cols) if c not in extra_cols]
    parsed = parse_feed_lines(feed, chosen, schema, extra_cols, headers)
    if files.isEmpty():
        return _report(parsed.limit(0), files)
    load_id = ledger.next_load_id()
    out = f"{target_root.rstrip('/')}/load_id={load_id}"
    parsed.write.mode("overwrite").parquet(out)
    ledger.append(files, ledger_name, load_id, now)
    _register_target(spark, target_table, target_root, parsed.schema)
    return _report(spark.read.parquet(out), files)


SYSTEM_COLUMNS = ("source_file", "line_no", rescue.CORRUPT, rescue.RESCUED, "load_id")


def _target_columns(spark: SparkSession, target_table: str) -> list[str]:
    if not tables.table_exists(spark, target_table):
        return []
    return spark.read.table(target_table).columns


def _register_target(spark: SparkSession, target_table: str, target_root: str, loaded: T.StructType) -> None:
    """Define the target on its first load; later loads add their new columns and their partition."""
    tables.ensure_namespace(spark, target_table)
    name = tables.quote_name(target_table)
    if tables.table_exists(spark, target_table):
        present = _target_columns(spark, target_table)
        new = [f"`{f.name}` {f.dataType.simpleString()}" for f in loaded.fields if f.name not in present]
        if new:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(new)})")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet OPTIONS (mergeSchema 'true') LOCATION '{target_root}'")
    spark.catalog.recoverPartitions(target_table)
    spark.catalog.refreshTable(target_table)


def _report(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Rows and bad rows per file taken; files without data lines report zeros."""
    counts = parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(rescue.CORRUPT).isNotNull()).alias("n_bad"))
    return (files.select(F.col("file_path").alias("source_file")).distinct()
            .join(counts, "source_file", "left")
            .select("source_file", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                    F.coalesce("n_bad", F.lit(0)).alias("n_bad")))
