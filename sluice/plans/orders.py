"""Order feed jobs: JSON order exports parsed with rescue, quarantined, audited and summarized."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import json as jsonf
from sluice.functions.casts import date_or_null, double_or_null, utc_date
from sluice.operators import quality, rescue, tables
from sluice.operators.rescue import CORRUPT, RESCUED
from sluice.plans.common import FIXED_RUN_TIME, feed, feed_lines, own_table, place
from sluice.session import new_run_dir
from sluice.sources.landed import LINE_TABLES, read_table

ORDER_COLUMNS = ["orderid", "customer_id", "orderdate", "order_amount"]
#: Order lines that one task sorts when lines are compared.
LINES_PER_TASK = 250_000
VALID_ORDERS, INVALID_ORDERS = "bronze.orders_valid", "bronze.orders_invalid"


def rescued_orders(spark: SparkSession, base: str) -> DataFrame:
    """Order lines of every matching file (subfolders included) parsed with rescue."""
    f = feed(spark, base, "orders")
    return rescue.rescue_json(feed_lines(spark, base, f), f.schema(spark), date_format=f.date_format)


def rescue_json_orders(spark: SparkSession, base: str) -> DataFrame:
    """Typed order columns plus the rescue map and the text of broken records."""
    return rescued_orders(spark, base)


def quarantine_load(spark: SparkSession, base: str, now: dt.datetime = FIXED_RUN_TIME, valid: str = VALID_ORDERS, invalid: str = INVALID_ORDERS) -> DataFrame:
    """Append the order files' valid and invalid rows to their bronze tables; the rows of this load, with ``is_valid``.

    One pass parses the lines and writes them parted by validity; the files
    then move into the two tables, which may exist already with fewer columns.
    """
    f = feed(spark, base, "orders")
    rows = quality.add_audit_columns(rescued_orders(spark, base), f.pipeline_name, f.source_system, now)
    root = new_run_dir(spark, "quarantine")
    rows.withColumn("is_valid", rescue.is_valid(rows)).write.partitionBy("is_valid").parquet(f"{root}/parsed")
    loaded = spark.createDataFrame([], rows.schema).withColumn("is_valid", F.lit(True))
    for table, flag in ((valid, True), (invalid, False)):
        files = tables.adopt_files(spark, table, f"{root}/parsed/is_valid={str(flag).lower()}", rows.schema, f"{root}/{table.replace('.', '_')}")
        if files:
            loaded = loaded.unionByName(spark.read.schema(rows.schema).parquet(*files).withColumn("is_valid", F.lit(flag)))
    return loaded


def orders_json_quarantine_load(spark: SparkSession, base: str, now: dt.datetime = FIXED_RUN_TIME) -> DataFrame:
    """Rescue-parse the order files, add audit and lineage columns, append valid and invalid rows
    to ``bronze.orders_valid`` and ``bronze.orders_invalid``; return every row with ``is_valid``."""
    return quarantine_load(spark, base, now).select(
        "source_file", "line_no", *ORDER_COLUMNS, RESCUED, CORRUPT,
        "ingestion_ts", "pipeline_name", "source_system", "is_valid")


def quarantine_validity_counts(spark: SparkSession, base: str) -> DataFrame:
    """Valid and invalid row counts of one parse, written to two tables on the way."""
    return quarantine_load(spark, base).agg(
        F.count_if(F.col("is_valid")).alias("valid_count"),
        F.count_if(~F.col("is_valid")).alias("invalid_count"))


def load_audit_per_file(spark: SparkSession, base: str) -> DataFrame:
    """Per order file of one load: rows, valid rows, rescued rows, corrupt rows and the run time."""
    return quarantine_load(spark, base).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("is_valid")).alias("n_valid"),
        F.count_if(F.col(RESCUED).isNotNull()).alias("n_rescued"),
        F.count_if(F.col(CORRUPT).isNotNull()).alias("n_corrupt"),
        F.max("ingestion_ts").alias("ingestion_ts"))


def orders_fan_out_by_status(spark: SparkSession, base: str) -> DataFrame:
    """Route each parsed order row to exactly one of three tables from a single parse."""
    parsed = rescued_orders(spark, base)
    target = (F.when(F.col(CORRUPT).isNotNull(), F.lit("orders_malformed"))
              .when(F.col(RESCUED).isNotNull(), F.lit("orders_drifted"))
              .otherwise(F.lit("orders_valid")))
    root = new_run_dir(spark, "orders_fan_out_by_status")
    parsed.withColumn("target", target).write.partitionBy("target").parquet(f"{root}/routed")
    schema = parsed.schema
    for name in ("orders_malformed", "orders_drifted", "orders_valid"):
        tables.register_table(spark, f"routed.{name}", f"{root}/routed/target={name}", schema=schema)
    return spark.read.parquet(f"{root}/routed").select("source_file", "line_no", "target")


def rescued_rows_as_json(spark: SparkSession, base: str) -> DataFrame:
    """Order rows carrying rescued data, the map shown as key-sorted JSON text."""
    parsed = rescued_orders(spark, base)
    return rescue.rescued_as_json(parsed, ["source_file", "line_no", "orderid"])


def read_json_permissive_plain(spark: SparkSession, base: str) -> DataFrame:
    """Plain permissive read of the order lines with a declared schema."""
    f = feed(spark, base, "orders")
    lines = read_table(spark, base, "order_json_lines")
    return rescue.read_json_permissive(lines, f.schema(spark), corrupt_col="_rescued_data",
                                       date_format=f.date_format or "yyyy-MM-dd")


def parse_corrupt_record_map(spark: SparkSession, base: str) -> DataFrame:
    """Field maps recovered from the raw text of records the plain read marked corrupt."""
    plain = read_json_permissive_plain(spark, base).filter(F.col("_rescued_data").isNotNull())
    out = rescue.parse_rescued_text(plain, "_rescued_data")
    return out.select("source_file", "line_no", "orderid", "rescued_fields")


def rescued_key_drift_report(spark: SparkSession, base: str) -> DataFrame:
    """Per drifted field name: rows and files carrying it, and whether it is a failed cast."""
    return rescue.rescued_key_counts(rescued_orders(spark, base), ORDER_COLUMNS)


def promote_rescued_fields(spark: SparkSession, base: str) -> DataFrame:
    """Lift ``coupon`` and ``Order_Amount`` out of the rescue map into typed columns."""
    parsed = rescued_orders(spark, base)
    out = rescue.promote_rescued(parsed, {"coupon": T.StringType(), "Order_Amount": T.DoubleType()})
    return out.select("source_file", "line_no", "orderid", "coupon", "Order_Amount", RESCUED)


def quality_rules() -> dict:
    """Data-quality rules over parsed orders; a rule fails where its condition is false or unknown."""
    return {
        "parsed": F.col(CORRUPT).isNull(),
        "no_drift": F.col(RESCUED).isNull(),
        "orderid_present": F.col("orderid").isNotNull(),
        "amount_positive": F.col("order_amount") > 0,
        "customer_id_clean": F.col("customer_id") == F.upper(F.trim(F.col("customer_id"))),
        "date_present": F.col("orderdate").isNotNull(),
    }


def quality_rule_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Write the parsed orders and return the failures per data-quality rule, counted by that same write."""
    root = new_run_dir(spark, "quality_rule_metrics")
    rows, found = quality.observed(rescued_orders(spark, base), quality_rules())
    tables.replace_table(spark, own_table("bronze.orders_checked", root), rows, f"{root}/orders")
    return quality.rule_failures(spark, found)


def valid_orders(spark: SparkSession, base: str) -> DataFrame:
    """Valid parsed orders (both side columns NULL)."""
    parsed = rescued_orders(spark, base)
    return parsed.filter(rescue.is_valid(parsed))


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    """Per order file: valid dated rows, rows arriving more than a week late, and the worst lateness."""
    rows = valid_orders(spark, base).filter(F.col("orderdate").isNotNull())
    landed = read_table(spark, base, "landed_files").select(
        F.col("file_path").alias("source_file"), utc_date(F.col("modified_at")).alias("arrived"))
    lateness = F.datediff(F.col("arrived"), F.col("orderdate"))
    return (rows.join(landed, "source_file", "inner")
            .groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(lateness > 7).alias("n_late"),
                 F.max(lateness).cast("int").alias("max_lateness_days")))


def duplicate_record_detection(spark: SparkSession, base: str) -> DataFrame:
    """Order ids on more than one line, with copies, files and distinct line texts."""
    f = feed(spark, base, "orders")
    parsed = rescue.rescue_json(feed_lines(spark, base, f), f.schema(spark), date_format=f.date_format, keep=["source_file", "line"])
    rows = parsed.filter(F.col("orderid").isNotNull()).select("orderid", "source_file", "line")
    # Texts are moved once, to as many tasks as there are lines for, and a hot id is spread by its texts.
    # The first line of each text then stands for it, so only ids and files are grouped further.
    tasks = 1 + read_table(spark, base, LINE_TABLES["orders"]).count() // LINES_PER_TASK
    same_text = Window.partitionBy("orderid", "line").orderBy("source_file")
    marked = rows.repartition(tasks, "orderid", "line").select("orderid", "source_file", (F.row_number().over(same_text) == 1).alias("is_new"))
    return (marked.groupBy("orderid")
            .agg(F.count(F.lit(1)).alias("n_copies"),
                 F.countDistinct("source_file").alias("n_files"),
                 F.count_if("is_new").alias("n_versions"))
            .filter(F.col("n_copies") >= 2))


def column_profile_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct counts and amount quantiles of the valid orders, in one pass."""
    rows = valid_orders(spark, base)
    prof = rows.agg(
        F.approx_count_distinct("customer_id", 0.01).alias("distinct_customers"),
        F.approx_count_distinct("orderid", 0.01).alias("distinct_orders"),
        F.percentile_approx("order_amount", [0.5, 0.9, 0.99], 10000).alias("q"))
    return prof.select(F.expr(
        "stack(5, 'distinct_customers', cast(distinct_customers as double), "
        "'distinct_orders', cast(distinct_orders as double), "
        "'amount_p50', q[0], 'amount_p90', q[1], 'amount_p99', q[2]) as (metric, value)"))


def silver_orders(bronze: DataFrame) -> DataFrame:
    """Valid bronze orders with an id, one per orderid: the row of the smallest (source_file, line_no)."""
    valid = bronze.filter(F.col("is_valid") & F.col("orderid").isNotNull())
    # min_by picks the first (source_file, line_no) row per id with a partial
    # aggregate, so a hot id never gathers all of its rows in one task.
    others = [c for c in valid.columns if c != "orderid"]
    first = valid.groupBy("orderid").agg(
        F.min_by(F.struct(*others), F.struct("source_file", "line_no")).alias("r"))
    return first.select("orderid", "r.*")


def daily_gold(silver: DataFrame) -> DataFrame:
    return silver.groupBy("orderdate").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.countDistinct("customer_id").alias("n_customers"),
        F.sum("order_amount").alias("total_amount"))


def medallion_orders_daily_gold(spark: SparkSession, base: str) -> DataFrame:
    """Bronze (rescue-parsed), silver (valid, one per order id) and gold (per order date), each written."""
    root = new_run_dir(spark, "medallion_orders_daily_gold")
    tables.replace_table(spark, "silver.orders", silver_orders(quarantine_load(spark, base)), f"{root}/silver_orders")
    silver = spark.read.table("silver.orders")
    tables.replace_table(spark, "gold.orders_daily", daily_gold(silver), f"{root}/gold_orders_daily")
    return spark.read.table("gold.orders_daily")


def names_customer(customer: str) -> Column:
    """Whether an order row names ``customer``: in its id, in a rescued value or in the text of a broken record.

    Case does not count.  A longer id that holds this one is another customer's.
    """
    whole = rf"(?i)(?<![\p{{L}}\p{{Nd}}])\Q{customer}\E(?![\p{{L}}\p{{Nd}}])"
    texts = F.concat(F.array("customer_id", CORRUPT), F.coalesce(F.map_values(RESCUED), F.array().cast("array<string>")))
    return F.exists(texts, lambda text: F.coalesce(text.rlike(whole), F.lit(False)))


def orders_erase_customer(spark: SparkSession, base: str, customer: str = "CU0000000007") -> DataFrame:
    """Erase one customer from the valid, quarantined and silver orders: rows deleted and left per table.

    The run fills tables of its own.  Once a table shows the rows that stay,
    the files that held the others are removed.
    """
    root, silver = new_run_dir(spark, "orders_erase_customer"), "silver.orders"
    own = {table: own_table(table, root) for table in (VALID_ORDERS, INVALID_ORDERS, silver)}
    columns = quality.add_audit_columns(rescued_orders(spark, base), "", "", now=FIXED_RUN_TIME).schema
    made = {table: tables.create_empty_table(spark, own[table], columns, f"{root}/{table}") for table in (VALID_ORDERS, INVALID_ORDERS)}
    loaded = quarantine_load(spark, base, valid=own[VALID_ORDERS], invalid=own[INVALID_ORDERS])
    made[silver] = tables.replace_table(spark, own[silver], silver_orders(loaded), f"{root}/{silver}")
    report = []
    for table, folder in made.items():
        report.append((table, *tables.delete_rows(spark, own[table], names_customer(customer), f"{root}/{table}")))
        if report[-1][1]:
            tables.file_system(spark, folder).delete(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder), True)
    return spark.createDataFrame(report, "table_name STRING, n_deleted BIGINT, n_left BIGINT")


def customer_order_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per customer id as written: silver orders, amount total and first and last order date."""
    parsed = rescued_orders(spark, base)
    silver = silver_orders(parsed.withColumn("is_valid", rescue.is_valid(parsed)))
    # Partial aggregation runs before the shuffle, so the hot customer sends one
    # partial row per task rather than all of its orders.
    return silver.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("order_amount").alias("total_amount"),
        F.min("orderdate").alias("first_order"),
        F.max("orderdate").alias("last_order"))


def write_partitioned_by_date(spark: SparkSession, base: str) -> DataFrame:
    """Valid orders written as a table partitioned by order date; report rows per partition."""
    rows = valid_orders(spark, base).drop(RESCUED, CORRUPT)
    root = new_run_dir(spark, "write_partitioned_by_date")
    path = f"{root}/orders_by_date"
    # Clusters rows by date so that each task writes few partitions, but splits a date too large for one task.
    rows.hint("rebalance", "orderdate").write.partitionBy("orderdate").parquet(path)
    tables.register_table(spark, "silver.orders_by_date", path)
    return spark.read.table("silver.orders_by_date").groupBy("orderdate").agg(
        F.count(F.lit(1)).alias("n_rows"))


def write_without_small_files(spark: SparkSession, base: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Write the parsed orders without small files; report rows and data files written."""
    from sluice.operators.layout import write_compacted
    parsed = rescued_orders(spark, base)
    root = new_run_dir(spark, "write_without_small_files")
    path = f"{root}/orders_parsed"
    write_compacted(spark, parsed, path, target_bytes)
    tables.register_table(spark, "bronze.orders_parsed", path)
    n_files = len(tables.data_files(spark, path))
    return spark.read.table("bronze.orders_parsed").agg(F.count(F.lit(1)).alias("n_rows")) \
        .withColumn("n_files", F.lit(n_files).cast("bigint"))


def standardized_orders(lines: DataFrame) -> DataFrame:
    """Clean JSON objects with a present order id, renamed and typed for the enriched table.

    Other fields are ignored; an unreadable date or amount becomes NULL.
    """
    m = jsonf.field_map(F.col("line"))
    clean = F.when(jsonf.is_clean_object(m), m)
    fields = lines.filter(~F.col("line").rlike(r"^\s*$")).select(clean.alias("__m"))

    def text(key: str):
        return F.try_element_at(F.col("__m"), F.lit(key))

    return (fields.filter(text("orderid").isNotNull())
            .select(text("orderid").alias("order_id"),
                    date_or_null(text("orderdate")).alias("order_date"),
                    double_or_null(text("order_amount")).alias("order_amount")))


def enrich_orders(spark: SparkSession, lines: DataFrame, table: str, table_root: str,
                  now: dt.datetime, pipeline_name: str = "orders_bronze_ingestion",
                  source_system: str = "ERP") -> None:
    """Standardize, audit, refuse an empty result, then append to ``table``."""
    rows = quality.add_audit_columns(standardized_orders(lines), pipeline_name, source_system,
                                     now, load_date=True)
    quality.require_rows(rows, "standardized orders")
    tables.append_table(spark, table, rows, table_root)


def orders_audit_enrichment(spark: SparkSession, base: str, now: dt.datetime = FIXED_RUN_TIME,
                            location: str | None = None) -> DataFrame:
    """Standardized order records with audit columns, appended to the enriched table.

    That is ``bronze.orders_enriched`` at ``location``, or a table of the run's own.
    """
    root, table = place(spark, "orders_audit_enrichment", "bronze.orders_enriched", location)
    enrich_orders(spark, read_table(spark, base, "order_json_lines"), table, f"{root}/enriched", now)
    return spark.read.table(table)


def latest_order() -> list:
    """Newest ingestion first, then a fixed tiebreak on the row's values, NULLs last."""
    return [F.col("ingestion_ts").desc_nulls_last(), F.col("order_id").asc_nulls_last(),
            F.col("order_date").asc_nulls_last(), F.col("order_amount").asc_nulls_last()]


def latest_ingested_rows(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The newest ``n`` enriched order rows after two runs, with a fixed tiebreak."""
    root, table = place(spark, "latest_ingested_rows", "bronze.orders_enriched", None)
    lines = read_table(spark, base, "order_json_lines")
    for now in (dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)):
        enrich_orders(spark, lines, table, f"{root}/enriched", now)
    return quality.latest_rows(spark.read.table(table), n, latest_order())


def preview_rows(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Any ``n`` raw order lines, a quick look after a load."""
    return read_table(spark, base, "order_json_lines").limit(n)
