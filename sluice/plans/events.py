"""Event feed jobs: incremental loads with a ledger, schema drift, streams and layout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.functions import csv as csvf
from sluice.functions.casts import timestamp_or_null, utc_date
from sluice.operators import dimensions, incremental, layout, rescue, tables
from sluice.operators.rescue import CORRUPT
from sluice.operators.loads import LoadedTable
from sluice.plans.common import FIXED_RUN_TIME, arrivals, feed, feed_lines, own_table, place
from sluice.session import new_run_dir
from sluice.sources.landed import LINE_TABLES, lines_of, normalize_uri, read_table, select_files

TARGET = "bronze.events"
EVENT_COLUMNS = ["event_id", "event_time", "user_id", "event_type", "amount", "props"]


class EventLoader:
    """Incremental loads of the event feed into one target table, with its ledger.

    With a ``location`` they are ``bronze.events`` and the ledger kept there, which
    later calls go on with; without one they are the run's own.
    """

    def __init__(self, spark: SparkSession, base: str, job: str, seed_ledger: bool = False, location: str | None = None):
        self.spark, self.base = spark, base
        self.root, self.table = place(spark, job, TARGET, location)
        self.feed_config = read_table(spark, base, "feed_config")
        self.feed = feed(spark, base, "events")
        self.lines = read_table(spark, base, LINE_TABLES["events"])
        self.landed = read_table(spark, base, "landed_files")
        seed = read_table(spark, base, "load_ledger") if seed_ledger else None
        self.ledger = incremental.Ledger(spark, f"{self.root}/ledger").open(seed)
        self.target_root = f"{self.root}/bronze_events"

    def waves(self) -> list[int | None]:
        """Arrival waves of the feed's files in order; None, if some have no wave, comes last."""
        files = select_files(self.landed, self.feed_config, feeds=[self.feed.feed_name])
        return [r[0] for r in files.select("arrival_wave").distinct().orderBy(F.col("arrival_wave").asc_nulls_last()).collect()]

    def listing(self, wave: int | None) -> DataFrame:
        """Files landed up to a wave; all files without one."""
        return self.landed if wave is None else self.landed.filter(F.col("arrival_wave") <= wave)

    def load(self, wave: int | None = None, force: bool = False, merge_schema: bool = False,
             validate: bool = False, recursive: bool = False,
             now: dt.datetime = FIXED_RUN_TIME) -> DataFrame:
        report = incremental.load_files(
            self.spark, self.feed, self.feed_config, self.listing(wave), self.lines, self.table,
            self.target_root, self.ledger, now, force=force, merge_schema=merge_schema,
            recursive=recursive, validate=validate, ledger_name=TARGET)
        return report

    def target_rows(self) -> DataFrame:
        if not tables.table_exists(self.spark, self.table):
            return self.spark.createDataFrame([], "source_file STRING")
        return self.spark.read.table(self.table)


def events_incremental_file_load(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Append event files of waves 0-1 that the ledger does not hold; rows and bad rows per file."""
    return EventLoader(spark, base, "events_incremental_file_load", seed_ledger=True, location=location).load(wave=1)


def events_incremental_load_dry_run(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """What a wave-2 load would take, per file, without writing target or ledger."""
    loader = EventLoader(spark, base, "events_incremental_load_dry_run", seed_ledger=True, location=location)
    return loader.load(wave=2, validate=True)


def load_enforce_target_schema(spark: SparkSession, base: str) -> DataFrame:
    """A wave-2 load refused for its extra header column; the target keeps its rows."""
    loader = EventLoader(spark, base, "load_enforce_target_schema", seed_ledger=True)
    loader.load(wave=1)
    ledger_before = loader.ledger.rows().count()
    try:
        loader.load(wave=2)
    except incremental.SchemaMismatchError:
        pass
    else:
        raise AssertionError("a load with undeclared columns was not refused")
    if loader.ledger.rows().count() != ledger_before:
        raise AssertionError("the refused load changed the ledger")
    return loader.target_rows().select("source_file", *EVENT_COLUMNS, CORRUPT)


def load_merge_schema_evolution(spark: SparkSession, base: str) -> DataFrame:
    """All waves loaded in order with schema merging: ``session_id`` becomes a column."""
    loader = merged_bronze(spark, base, "load_merge_schema_evolution")
    return loader.target_rows().select("source_file", "line_no", *EVENT_COLUMNS, "session_id", CORRUPT)


def merged_bronze(spark: SparkSession, base: str, job: str) -> EventLoader:
    loader = EventLoader(spark, base, job)
    for wave in loader.waves():
        loader.load(wave=wave, merge_schema=True)
    return loader


def load_force_reload(spark: SparkSession, base: str) -> DataFrame:
    """All waves loaded, then loaded again with ``force``: every file twice, rows doubled."""
    loader = EventLoader(spark, base, "load_force_reload")
    loader.load(merge_schema=True)
    loader.load(merge_schema=True, force=True)
    ledger = (loader.ledger.rows().filter(F.col("target_table") == TARGET)
              .groupBy(F.col("file_path").alias("source_file"))
              .agg(F.count(F.lit(1)).cast("int").alias("times_loaded")))
    rows = loader.target_rows().groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_in_target"))
    return ledger.join(rows, "source_file", "left").select(
        "source_file", "times_loaded", F.coalesce("rows_in_target", F.lit(0)).alias("rows_in_target"))


def event_waves_replay(spark: SparkSession, base: str) -> DataFrame:
    """Load, rerun, dry run, load and forced load over three waves, with the target's size after each."""
    loader = EventLoader(spark, base, "event_waves_replay")
    steps = []

    def size() -> int:
        return loader.target_rows().count()

    r = loader.load(wave=1, merge_schema=True)
    steps.append((1, "load", r.count(), size()))
    r = loader.load(wave=1, merge_schema=True)
    steps.append((2, "rerun", r.count(), size()))
    r = loader.load(wave=2, merge_schema=True, validate=True)
    steps.append((3, "dry_run", r.count(), size()))
    r = loader.load(wave=2, merge_schema=True)
    steps.append((4, "load", r.count(), size()))
    r = loader.load(wave=2, merge_schema=True, force=True)
    steps.append((5, "force", r.count(), size()))
    return spark.createDataFrame(steps, "step INT, action STRING, files_taken BIGINT, rows_in_target BIGINT")


def load_pattern_filter(spark: SparkSession, base: str) -> DataFrame:
    """Files each feed would load: directly in its landing folder, whole relative path matching."""
    files = select_files(read_table(spark, base, "landed_files"), read_table(spark, base, "feed_config"))
    return files.select("feed_name", "file_path", "modified_at")


def load_recursive_subdirs(spark: SparkSession, base: str) -> DataFrame:
    """Files each feed would load with subfolders included, marking those from a subfolder."""
    files = select_files(read_table(spark, base, "landed_files"), read_table(spark, base, "feed_config"),
                         recursive=True)
    return files.select("feed_name", "file_path", "in_subdir")


def load_temporal_formats(spark: SparkSession, base: str) -> DataFrame:
    """Event times parsed by the feed's declared pattern, counting texts that do not fit."""
    f = feed(spark, base, "events")
    lines = feed_lines(spark, base, f)
    headers = rescue.csv_headers(lines)
    data = rescue.csv_data_lines(lines).join(headers, "source_file", "inner").filter(
        F.array_contains("__header", "event_time"))
    text = csvf.field_by_name(F.col("__header"), csvf.split_fields(F.col("__text")), "event_time")
    fmt = f.timestamp_format or "yyyy-MM-dd HH:mm:ss.SSSSSS"
    return (data.select("source_file", "line_no", text.alias("event_time_text"))
            .withColumn("event_time", timestamp_or_null(F.col("event_time_text"), fmt))
            .withColumn("parse_failed", F.col("event_time_text").isNotNull() & F.col("event_time").isNull()))


def events_late_by_wave(spark: SparkSession, base: str, threshold: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Per arrival wave: events, those older than their file by more than ``threshold``, and those of unknown age."""
    files = read_table(spark, base, "landed_files").select(F.col("file_path").alias("source_file"), "modified_at", "arrival_wave")
    age = F.unix_micros("modified_at") - F.unix_micros("event_time")
    return (load_temporal_formats(spark, base).join(files, "source_file", "left").groupBy("arrival_wave")
            .agg(F.count(F.lit(1)).alias("n_events"), F.count_if(age > threshold // dt.timedelta(microseconds=1)).alias("n_late"),
                 F.count_if(age.isNull()).alias("n_unknown")))


def ledger_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Ledger against landing area per target: missing, loaded once, repeated or orphaned files."""
    cfg = read_table(spark, base, "feed_config").filter(F.col("target_table").isNotNull())
    landed = read_table(spark, base, "landed_files")
    loadable = select_files(landed, cfg).join(
        cfg.select("feed_name", "target_table"), "feed_name").select("target_table", "file_path")
    ledger = (read_table(spark, base, "load_ledger")
              .select("target_table", normalize_uri(F.col("file_path")).alias("file_path"))
              .join(cfg.select("target_table").distinct(), "target_table", "left_semi")
              .groupBy("target_table", "file_path").agg(F.count(F.lit(1)).alias("times_loaded")))
    landed_paths = landed.select("file_path").withColumn("landed", F.lit(True))
    both = (loadable.join(ledger, ["target_table", "file_path"], "full_outer")
            .join(landed_paths, "file_path", "left"))
    times = F.coalesce("times_loaded", F.lit(0))
    landed_flag = F.coalesce("landed", F.lit(False))
    status = (F.when(~landed_flag, "orphan").when(times == 0, "missing")
              .when(times == 1, "loaded").otherwise("repeated"))
    return both.select("target_table", "file_path", times.alias("times_loaded"),
                       landed_flag.alias("landed"), status.alias("status"))


def schema_drift_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Per CSV file: header columns not declared, declared columns missing, and reordering."""
    out = None
    for name in ("passengers", "events"):
        f = feed(spark, base, name)
        declared = F.array(*[F.lit(c.name) for c in f.schema(spark).fields])
        heads = feed_lines(spark, base, f).filter(F.col("line_no") == 1).select(
            "source_file", F.split(csvf.clean_line(F.col("line"), strip_bom=True), ",").alias("h"))
        shared_h = F.filter("h", lambda x: F.array_contains(declared, x))
        shared_d = F.filter(declared, lambda x: F.array_contains(F.col("h"), x))
        rows = heads.select(
            F.lit(name).alias("feed_name"), "source_file",
            F.filter("h", lambda x: ~F.array_contains(declared, x)).alias("extra_columns"),
            F.filter(declared, lambda x: ~F.array_contains(F.col("h"), x)).alias("missing_columns"),
            (shared_h != shared_d).alias("reordered"))
        out = rows if out is None else out.unionByName(rows)
    return out


def clean_events(bronze: DataFrame) -> DataFrame:
    """Bronze event rows without a corrupt record, event type trimmed and lower-cased."""
    return (bronze.filter(F.col(CORRUPT).isNull())
            .withColumn("event_type", F.lower(F.trim(F.col("event_type")))))


def distinct_events(bronze: DataFrame) -> DataFrame:
    """Clean events with a time, each event id once: the row of the smallest (source_file, line_no).  Those without an id all stay."""
    rows = clean_events(bronze).filter(F.col("event_time").isNotNull())
    # min_by aggregates partially, so a hot user never lands in one task whole.
    first = rows.filter(F.col("event_id").isNotNull()).groupBy("event_id").agg(F.min_by(
        F.struct("event_time", "user_id", "event_type", "amount"),
        F.struct("source_file", "line_no")).alias("r")).select("event_id", "r.*")
    no_id = rows.filter(F.col("event_id").isNull()).select("event_id", "event_time", "user_id", "event_type", "amount")
    return first.unionByName(no_id)


def events_daily_gold(spark: SparkSession, base: str) -> DataFrame:
    """Clean events per UTC day and event type: events, users and amount; each event id once."""
    events = distinct_events(merged_bronze(spark, base, "events_daily_gold").target_rows())
    return (events.groupBy(utc_date(F.col("event_time")).alias("event_date"), "event_type")
            .agg(F.count(F.lit(1)).alias("n_events"), F.countDistinct("user_id").alias("n_users"),
                 F.sum("amount").alias("total_amount")))


def sessions(events: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Each user's events (user_id, event_time, amount) in sessions that pauses of more than ``gap`` part.

    Sessions are first made within each day, then joined across days, so not
    even the busiest user's events have to be sorted in one task.
    """
    pause = F.lit(gap // dt.timedelta(microseconds=1))

    def joined(parts: DataFrame, within: list[str]) -> DataFrame:
        along = Window.partitionBy(*within).orderBy("start", "end")
        before = F.max(F.unix_micros("end")).over(along.rowsBetween(Window.unboundedPreceding, -1))
        opens = F.coalesce(F.unix_micros("start") - before > pause, F.lit(True))
        return (parts.withColumn("opens", opens.cast("int")).withColumn("session", F.sum("opens").over(along)).groupBy(*within, "session")
                .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n"), F.sum("total").alias("total")))

    single = events.select("user_id", F.col("event_time").alias("start"), F.col("event_time").alias("end"), F.lit(1).alias("n"),
                           F.col("amount").alias("total"), utc_date(F.col("event_time")).alias("day"))
    return joined(joined(single, ["user_id", "day"]), ["user_id"]).select(
        "user_id", F.col("start").alias("session_start"), F.col("end").alias("session_end"), F.col("n").alias("n_events"),
        F.col("total").alias("total_amount"))


def events_user_sessions(spark: SparkSession, base: str, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Sessions of all users, parted by half an hour without an event."""
    events = distinct_events(merged_bronze(spark, base, "events_user_sessions").target_rows())
    return sessions(events.filter(F.col("event_id").isNotNull() & F.col("user_id").isNotNull()), gap)


def events_with_employee(events: DataFrame, history: DataFrame) -> DataFrame:
    """``events`` (event_id, event_time, emp_id) with their employee's name, city and country at that time, and since when these held."""
    known = {"name": "name", "city": "city", "country": "country", "start_date": "version_start"}
    return dimensions.with_version_at(events.select("event_id", "event_time", "emp_id"), history, "emp_id", "event_time", known, created="batch_id")


def events_load_rollback(spark: SparkSession, base: str) -> DataFrame:
    """Load events arrival by arrival, undo the first load, and load its files again: files and rows per load after each step."""
    root = new_run_dir(spark, "events_load_rollback")
    f, landed = feed(spark, base, "events"), read_table(spark, base, "landed_files")
    files = select_files(landed, read_table(spark, base, "feed_config"), recursive=True, feeds=["events"])
    target = LoadedTable(spark, own_table(TARGET, root), f"{root}/events", incremental.Ledger(spark, f"{root}/ledger").open())
    report = []

    def load(arrived) -> None:
        new = target.pending(files.filter(arrived))
        lines = lines_of(read_table(spark, base, LINE_TABLES["events"]), new)
        schema = f.schema(spark)
        extra = incremental.header_drift(lines, schema.names).select("column").distinct().orderBy("column").collect()
        target.add(incremental.parse_feed_lines(f, lines, schema, [r[0] for r in extra]), new, FIXED_RUN_TIME)

    def note() -> None:
        n_files = dict(target.ledger.rows().groupBy("load_id").count().collect())
        n_rows = dict(target.rows().groupBy("load_id").count().collect())
        step = max((r[0] for r in report), default=0) + 1
        report.extend((step, number, n, n_rows.get(number, 0)) for number, n in n_files.items())

    steps = arrivals(files)
    for arrived in steps:
        load(arrived)
        note()
    if steps:
        target.undo(1)
        note()
        load(F.lit(True))
        note()
    return spark.createDataFrame(report, "step INT, load_no INT, n_files BIGINT, n_rows BIGINT")


def compact_small_files(spark: SparkSession, base: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Bronze events written one file per source file, then compacted into few large files."""
    loader = merged_bronze(spark, base, "compact_small_files")
    rows = loader.target_rows().drop("load_id")
    small = f"{loader.root}/small_files/v-initial"
    # One data file per source file: each file's rows go to one task, and the
    # partitioned write gives each source file a file of its own.
    rows.repartition("source_file").write.partitionBy("source_file").parquet(small)
    tables.register_table(spark, "bronze.events_small", small)
    before_rows = spark.read.table("bronze.events_small").count()
    stats = layout.compact(spark, "bronze.events_small", f"{loader.root}/small_files", target_bytes)
    n_rows = spark.read.table("bronze.events_small").count()
    if n_rows != before_rows:
        raise AssertionError("compaction changed the row count")
    return spark.createDataFrame([(n_rows, stats["files_before"], stats["files_after"])],
                                 "n_rows BIGINT, files_before BIGINT, files_after BIGINT")


def zorder_cluster(spark: SparkSession, base: str, n_files: int = 16) -> DataFrame:
    """Bronze events rewritten into files clustered on user and event time together."""
    loader = merged_bronze(spark, base, "zorder_cluster")
    rows = loader.target_rows().drop("load_id")
    path = f"{loader.root}/events_zorder/v-1"
    layout.zorder_write(spark, rows, ["user_id", "event_time"], path, n_files)
    tables.register_table(spark, loader.table, path)
    ranges = layout.file_ranges(spark, path, ["user_id", "event_time"])
    # One row per written file: numbering them needs no partitioned window.
    return (ranges.withColumn("file_index", F.dense_rank().over(Window.orderBy("file")) - 1)
            .select(F.col("file_index").cast("int"), "n_rows", F.col("min_user_id"), F.col("max_user_id"),
                    F.col("min_event_time"), F.col("max_event_time")))


def feeds_funnel_union(spark: SparkSession, base: str) -> DataFrame:
    """Raw lines of all feeds in one table, tagged by feed, with file time and arrival wave."""
    landed = read_table(spark, base, "landed_files").select(
        F.col("file_path").alias("source_file"), "modified_at", "arrival_wave")
    out = None
    for name, table in LINE_TABLES.items():
        rows = read_table(spark, base, table).select(F.lit(name).alias("source_name"), "source_file",
                                                     "line_no", "line")
        out = rows if out is None else out.unionByName(rows)
    return out.join(landed, "source_file", "left").select(
        "source_name", "source_file", "line_no", "line", "modified_at", "arrival_wave")


# Reference SQL (DuckDB dialect) over the landing tables, used to check the jobs above.
_SELECTED_FILES = """
SELECT c.feed_name, l.file_path, l.modified_at,
       substr(l.file_path, length(rtrim(c.landing_dir, '/')) + 2) AS rel
FROM landed_files l JOIN feed_config c ON l.feed = c.feed_name
WHERE c.landing_dir IS NOT NULL AND c.file_pattern IS NOT NULL
  AND starts_with(l.file_path, rtrim(c.landing_dir, '/') || '/')
  AND regexp_full_match(substr(l.file_path, length(rtrim(c.landing_dir, '/')) + 2), c.file_pattern)
"""

LOAD_PATTERN_FILTER_SQL = f"""
SELECT feed_name, file_path, modified_at FROM ({_SELECTED_FILES}) WHERE strpos(rel, '/') = 0
"""

LOAD_RECURSIVE_SUBDIRS_SQL = f"""
SELECT feed_name, file_path, strpos(rel, '/') > 0 AS in_subdir FROM ({_SELECTED_FILES})
"""

FEEDS_FUNNEL_UNION_SQL = """
SELECT u.source_name, u.source_file, u.line_no, u.line, l.modified_at, l.arrival_wave FROM (
  SELECT 'orders' AS source_name, source_file, line_no, line FROM order_json_lines
  UNION ALL SELECT 'events', source_file, line_no, line FROM event_csv_lines
  UNION ALL SELECT 'passengers', source_file, line_no, line FROM passenger_csv_lines) u
LEFT JOIN landed_files l ON l.file_path = u.source_file
"""
