"""Passenger manifest jobs: CSV files typed by position or by header, staged, streamed and refined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.casts import cast_text
from sluice.operators import rescue, tables
from sluice.operators.editions import FileEditions
from sluice.operators.filetables import FILE, LINE, N_FIELDS, create_csv_table, read_csv_table
from sluice.operators.rescue import CORRUPT, RESCUED
from sluice.plans.common import feed, feed_lines, own_table, place
from sluice.session import new_run_dir
from sluice.sources.files import read_files_as_lines, write_landing_files
from sluice.sources.landed import full_match, lines_of, read_table, relative_path, select_files
from sluice.streaming.sinks import run_available_now


def _schema(spark: SparkSession, base: str) -> tuple:
    f = feed(spark, base, "passengers")
    return f, f.schema(spark)


def passengers_csv_ctas(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """All manifest lines typed by position into a new table; malformed lines keep their text.

    Fails when ``table`` exists already; without a name the run makes one of its own.
    """
    f, schema = _schema(spark, base)
    parsed = rescue.parse_csv_by_position(feed_lines(spark, base, f), schema)
    root, own = place(spark, "passengers_csv_ctas", "bronze.passengers_typed", None)
    tables.ctas(spark, table or own, parsed, f"{root}/passengers_typed")
    return spark.read.table(table or own)


def passengers_replace_from_staging(spark: SparkSession, base: str) -> DataFrame:
    """An all-text staging table over the manifest files, then the typed table replaced from it."""
    f, schema = _schema(spark, base)
    root = new_run_dir(spark, "passengers_replace_from_staging")
    land_feed_files(spark, base, "passengers", f"{root}/landing")
    create_csv_table(spark, "staging.passengers_raw", f"{root}/landing", schema.names)
    bad, typed = F.col(N_FIELDS) != len(schema.fields), []
    for fl in schema.fields:
        value = cast_text(F.col(fl.name), fl.dataType)
        typed.append(value.alias(fl.name))
        bad = bad | (F.col(fl.name).isNotNull() & value.isNull())
    rows = read_csv_table(spark, "staging.passengers_raw").select(*typed, F.when(bad, F.col(LINE)).alias(CORRUPT))
    tables.replace_table(spark, "silver.passengers_typed", rows, f"{root}/typed")
    return spark.read.table("silver.passengers_typed")


def passengers_query_files_in_place(spark: SparkSession, base: str) -> DataFrame:
    """What a table over the manifest files shows while files come and go: files, lines and malformed lines.

    The table is defined once.  It is queried after each arrival of files, and
    once more after those of the first arrival are gone.
    """
    _, schema = _schema(spark, base)
    root = new_run_dir(spark, "passengers_query_files_in_place")
    landing, table = f"{root}/landing", own_table("staging.passengers_in_place", root)
    files = select_files(read_table(spark, base, "landed_files"), read_table(spark, base, "feed_config"), recursive=True, feeds=["passengers"])
    tables.file_system(spark, root).mkdirs(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing))
    create_csv_table(spark, table, landing, schema.names)
    waves = [r[0] for r in files.select("arrival_wave").distinct().orderBy(F.col("arrival_wave").asc_nulls_last()).collect()]
    seen = []

    def look() -> None:
        seen.append((len(seen) + 1, *read_csv_table(spark, table).agg(
            F.countDistinct(FILE), F.count(F.lit(1)), F.count_if(F.col(N_FIELDS) != len(schema.fields))).first()))

    for k, wave in enumerate(waves):
        # Each arrival has a folder of its own.
        land_feed_files(spark, base, "passengers", f"{landing}/arrival-{k}", where=F.col("arrival_wave").eqNullSafe(F.lit(wave)))
        look()
    if waves:
        tables.file_system(spark, landing).delete(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{landing}/arrival-0"), True)
        look()
    return spark.createDataFrame(seen, "step INT, n_files BIGINT, n_rows BIGINT, n_malformed BIGINT")


def bad_records_descriptors(spark: SparkSession, base: str) -> DataFrame:
    """One JSON descriptor per bad manifest line (file, line, text, reason) under a bad-records folder."""
    f, schema = _schema(spark, base)
    bad = rescue.bad_record_reasons(feed_lines(spark, base, f), schema)
    root = new_run_dir(spark, "bad_records_descriptors")
    path = f"{root}/bad_records"
    bad.write.json(path)
    return spark.read.schema("source_file STRING, line_no INT, record STRING, reason STRING").json(path)


def rescue_csv_passengers(spark: SparkSession, base: str) -> DataFrame:
    """Manifest lines typed by header name with the rescue map and malformed-line text."""
    f, schema = _schema(spark, base)
    return rescue.rescue_csv(feed_lines(spark, base, f), schema, f.date_format, f.timestamp_format)


def passengers_edited_files_reload(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Manifest rows after all deliveries, in which files may come again: only new and edited files are loaded.

    With a ``location`` table and ledger last there, and a later call takes only what has changed since.
    """
    f, schema = _schema(spark, base)
    root, _ = place(spark, "passengers_edited_files_reload", f.target_table, location)
    deliveries, first = read_table(spark, base, "passenger_deliveries"), read_table(spark, base, "passenger_csv_lines")
    later = read_table(spark, base, "passenger_redelivered_lines")

    def parsed(lines: DataFrame) -> DataFrame:
        return rescue.rescue_csv(lines, schema, f.date_format, f.timestamp_format)

    manifest = FileEditions(spark, f"{root}/manifest", parsed(first).schema)
    files = select_files(deliveries.withColumn("feed", F.lit(f.feed_name)), read_table(spark, base, "feed_config"), recursive=True, feeds=[f.feed_name])
    done = manifest.ledger().agg(F.max("load_id")).first()[0] or 0
    for number in [r[0] for r in files.select("delivery_round").distinct().orderBy("delivery_round").collect() if r[0] > done]:
        new = manifest.edited(files.filter(F.col("delivery_round") == number))
        lines = first if number == 1 else later.filter(F.col("delivery_round") == number).drop("delivery_round")
        manifest.load(number, parsed(lines_of(lines, new)), new)
    return manifest.rows().withColumnRenamed("load_id", "loaded_round")


def land_feed_files(spark: SparkSession, base: str, feed_name: str, root: str,
                    recursive: bool = True, where=None) -> None:
    """Write the matching landed files of a feed to ``root`` with their modification times."""
    f = feed(spark, base, feed_name)
    lines = feed_lines(spark, base, f, recursive=recursive)
    landed = read_table(spark, base, "landed_files")
    if where is not None:
        keep = landed.filter(where).select(F.col("file_path").alias("source_file"))
        lines = lines.join(keep, "source_file", "left_semi")
    write_landing_files(spark, lines, root, landed)


def _matching(lines: DataFrame, landing_dir: str, pattern: str) -> DataFrame:
    rel = relative_path(F.col("source_file"), landing_dir)
    return lines.filter(rel.isNotNull() & full_match(rel, pattern))


def stream_passenger_bronze(spark: SparkSession, base: str, root: str) -> str:
    """Stream the manifest files into a bronze sink in two arrivals; returns the sink folder.

    The files that landed first are taken by one run; the stream then stops
    and a restart on the same checkpoint takes only the later files.
    """
    f, schema = _schema(spark, base)
    landing = f"{root}/landing"
    sink, checkpoint = f"{root}/bronze_passengers", f"{root}/_checkpoints/bronze_passengers"
    landed = read_table(spark, base, "landed_files").filter(F.col("feed") == "passengers")
    cut = landed.agg(F.percentile_approx(F.unix_micros("modified_at"), 0.5)).first()[0]
    early = F.unix_micros("modified_at") <= F.lit(cut)
    for arrival in (early, ~early):
        land_feed_files(spark, base, "passengers", landing, where=arrival)
        lines = read_files_as_lines(spark, f"{landing}{f.landing_dir}", landing, glob="*.csv",
                                    stream=True, max_bytes_per_trigger=256 << 20)
        parsed = rescue.rescue_csv(_matching(lines, f.landing_dir, f.file_pattern), schema,
                                   f.date_format, f.timestamp_format, keep=["source_file"])
        run_available_now(parsed, sink, checkpoint)
    tables.register_table(spark, "bronze.passengers_stream", sink)
    return sink


def passengers_file_stream_bronze(spark: SparkSession, base: str) -> DataFrame:
    """Manifest files streamed into bronze with rescued fields and corrupt lines, restarted once."""
    root = new_run_dir(spark, "passengers_file_stream_bronze")
    stream_passenger_bronze(spark, base, root)
    return spark.read.table("bronze.passengers_stream")


def passengers_bronze_to_silver(spark: SparkSession, base: str) -> DataFrame:
    """Silver passengers: every bronze row without the rescue column; the silver path is overwritten."""
    root = new_run_dir(spark, "passengers_bronze_to_silver")
    stream_passenger_bronze(spark, base, root)
    bronze = spark.read.table("bronze.passengers_stream")
    for _ in range(2):
        tables.replace_table(spark, "silver.passengers", rescue.drop_rescued(bronze), f"{root}/silver")
    return spark.read.table("silver.passengers")


def passengers_rescue_promote_extranote(spark: SparkSession, base: str) -> DataFrame:
    """Silver passengers rebuilt with ``ExtraNote`` promoted out of the rescue map; drift keys reported."""
    root = new_run_dir(spark, "passengers_rescue_promote_extranote")
    stream_passenger_bronze(spark, base, root)
    bronze = spark.read.table("bronze.passengers_stream")
    rescued_json = bronze.filter(F.col(RESCUED).isNotNull()).select(
        "source_file", "PassengerId", F.to_json(RESCUED).alias("rescued_json"))
    rescued_json.write.parquet(f"{root}/rescued_rows")
    drift = (bronze.select(F.explode(F.map_keys(RESCUED)).alias("rescued_key"))
             .groupBy("rescued_key").agg(F.count(F.lit(1)).alias("n_rows")))
    tables.replace_table(spark, "silver.passenger_drift_keys", drift, f"{root}/drift_keys")
    promoted = rescue.promote_rescued(bronze, {"ExtraNote": T.StringType()})
    tables.replace_table(spark, "silver.passengers_promoted", promoted, f"{root}/silver")
    return spark.read.table("silver.passengers_promoted")


def header_union(spark: SparkSession, lines: DataFrame, modified: DataFrame) -> list[str]:
    """Column names of all files' headers: the first file's order, later names appended.

    Only the distinct names reach the driver.
    """
    listed = modified.select(F.col("file_path").alias("source_file"), "modified_at")
    names = (rescue.csv_headers(lines).join(listed, "source_file", "left")
             .select("source_file", "modified_at", F.posexplode("__header").alias("at", "name")).filter(F.col("name").isNotNull()))
    first = F.min(F.struct(F.col("modified_at").isNull(), "modified_at", "source_file", "at")).alias("first")
    return [r["name"] for r in names.groupBy("name").agg(first).orderBy("first").collect()]


def passengers_streaming_table_refresh(spark: SparkSession, base: str) -> DataFrame:
    """A named table created and extended from manifest files, columns taken from the headers.

    The column list is read once from the files' headers; the table is then
    filled by an on-demand stream, and a second refresh with no new files
    adds nothing.
    """
    f = feed(spark, base, "passengers")
    root = new_run_dir(spark, "passengers_streaming_table_refresh")
    landing = f"{root}/landing"
    land_feed_files(spark, base, "passengers", landing)
    batch_lines = _matching(read_files_as_lines(spark, f"{landing}{f.landing_dir}", landing, glob="*.csv"),
                            f.landing_dir, f.file_pattern)
    landed = read_table(spark, base, "landed_files")
    names = header_union(spark, batch_lines, landed)
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    sink, checkpoint = f"{root}/passengers_raw", f"{root}/_checkpoints/passengers_raw"
    for _ in range(2):
        lines = _matching(read_files_as_lines(spark, f"{landing}{f.landing_dir}", landing, glob="*.csv",
                                              stream=True), f.landing_dir, f.file_pattern)
        parsed = rescue.rescue_csv(lines, schema, keep=["source_file"], rescue_unknown=False)
        run_available_now(parsed, sink, checkpoint)
    tables.register_table(spark, "bronze.passengers_raw", sink)
    return spark.read.table("bronze.passengers_raw")


def refresh_derived_table(spark: SparkSession, base: str) -> DataFrame:
    """Silver passengers recomputed from the rescue-parsed bronze and replaced in full, twice."""
    root = new_run_dir(spark, "refresh_derived_table")
    bronze = rescue_csv_passengers(spark, base)

    def transform(df: DataFrame) -> DataFrame:
        kept = df.filter(F.col(CORRUPT).isNull() & F.col("PassengerId").isNotNull())
        return rescue.promote_rescued(kept, {"ExtraNote": T.StringType()}).drop(RESCUED, CORRUPT)

    for _ in range(2):
        tables.replace_table(spark, "silver.passengers_refined", bronze.transform(transform),
                             f"{root}/silver")
    return spark.read.table("silver.passengers_refined")
