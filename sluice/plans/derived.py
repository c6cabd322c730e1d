"""Order tables that are kept up to date load by load: silver and daily gold, each customer's latest order, and repaired rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.casts import cast_text
from sluice.operators import rescue, tables
from sluice.operators.incremental import Ledger
from sluice.operators.loads import LoadedTable
from sluice.operators.moves import move_rows
from sluice.operators.rescue import CORRUPT, RESCUED
from sluice.plans.common import FIXED_RUN_TIME, arrivals, feed, own_table
from sluice.plans.orders import INVALID_ORDERS, ORDER_COLUMNS, VALID_ORDERS, quarantine_load, silver_orders
from sluice.session import new_run_dir
from sluice.sources.landed import LINE_TABLES, lines_of, read_table, select_files

#: Fields that the order schema gained after its first version.
GAINED_FIELDS = {"coupon": T.StringType(), "priority": T.StringType(), "channel": T.StringType()}


def order_files(spark: SparkSession, base: str) -> DataFrame:
    """Listed files of the order feed, subfolders included."""
    return select_files(read_table(spark, base, "landed_files"), read_table(spark, base, "feed_config"), recursive=True, feeds=["orders"])


def orders_of(spark: SparkSession, base: str, files: DataFrame) -> DataFrame:
    """Rescue-parsed orders of ``files`` (file_path), with ``is_valid``."""
    f = feed(spark, base, "orders")
    parsed = rescue.rescue_json(lines_of(read_table(spark, base, LINE_TABLES["orders"]), files), f.schema(spark), f.date_format)
    return parsed.withColumn("is_valid", rescue.is_valid(parsed))


class DailyOrders:
    """Silver orders, one row per order id, and their daily summary, of which only touched dates are replaced.

    Both last under ``root``.  The ledger also notes which silver loads the
    summary has, so a refresh that stopped is made up for by the next one.
    """

    GOLD = "gold.orders_daily"

    def __init__(self, spark: SparkSession, base: str, root: str):
        self.spark, self.base, self.root = spark, base, root
        self.ledger = Ledger(spark, f"{root}/ledger").open()
        self.silver = LoadedTable(spark, own_table("silver.orders", root), f"{root}/silver", self.ledger)
        self.gold = own_table(self.GOLD, root)

    def load(self, files: DataFrame, now: dt.datetime = FIXED_RUN_TIME) -> None:
        """Add the orders of new ``files`` that silver does not have yet."""
        files = self.silver.pending(files)
        if files.isEmpty():
            return
        new = silver_orders(orders_of(self.spark, self.base, files)).select("source_file", "line_no", *ORDER_COLUMNS)
        if self.silver.loads():
            new = new.join(self.silver.rows(), "orderid", "left_anti")
        self.silver.add(new, files, now)

    def refresh(self, now: dt.datetime = FIXED_RUN_TIME) -> DataFrame | None:
        """Summarize the dates that gained orders since the last refresh; these dates, with ``n_new``.

        Dates are small folders of the gold table, so others are not even read.
        """
        open_loads = sorted(set(self.silver.loads()) - {r[0] for r in self.ledger.rows().filter(
            F.col("target_table") == self.GOLD).select("load_id").collect()})
        if not open_loads:
            return None
        silver, is_new = self.silver.rows(), F.col("load_id").isin(open_loads)
        touched = silver.filter(is_new).select(F.col("orderdate").alias("touched")).distinct()
        path = f"{self.root}/refreshes/{open_loads[-1]}"
        (silver.join(touched, silver["orderdate"].eqNullSafe(touched["touched"]), "left_semi").groupBy("orderdate")
         .agg(F.count_if(is_new).alias("n_new"), F.count(F.lit(1)).alias("n_orders"), F.sum("order_amount").alias("total_amount"))
         .write.mode("overwrite").parquet(path))
        fresh = self.spark.read.parquet(path)
        gold = fresh.select("n_orders", "total_amount", "orderdate")
        (gold.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("orderdate").parquet(f"{self.root}/gold"))
        tables.register_table(self.spark, self.gold, f"{self.root}/gold", schema=gold.schema)
        done = self.spark.createDataFrame([(self.silver.name,)], "file_path STRING")
        for load_id in open_loads:
            self.ledger.append(done, self.GOLD, load_id, now)
        return fresh


def orders_gold_incremental_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Per order load and date that gained orders: new orders, all orders and their total.

    Silver takes only orders it does not have, and the stored daily summary is
    replaced for those dates alone.
    """
    days = DailyOrders(spark, base, new_run_dir(spark, "orders_gold_incremental_refresh"))
    files = order_files(spark, base)
    report = spark.createDataFrame([], "run INT, orderdate DATE, n_new BIGINT, n_orders BIGINT, total_amount DOUBLE")
    for run, landed in enumerate(arrivals(files), start=1):
        days.load(files.filter(landed))
        fresh = days.refresh()
        if fresh is not None:
            report = report.unionByName(fresh.withColumn("run", F.lit(run)))
    return report


def latest_orders(orders: DataFrame) -> DataFrame:
    """Per customer id the order of the greatest (orderdate, orderid, order_amount), NULL lowest each."""
    latest = F.max(F.struct("orderdate", "orderid", "order_amount")).alias("latest")
    return orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(latest)


def merge_latest(spark: SparkSession, table: str, orders: DataFrame, root: str, buckets: int = 16) -> None:
    """Merge ``orders`` into the stored latest order of each customer; the order of merges does not matter.

    The table is kept in buckets by customer, so only the new rows are shuffled.
    """
    new = latest_orders(orders)
    if tables.table_exists(spark, table):
        stored = spark.read.table(table).select("customer_id", F.struct("orderdate", "orderid", "order_amount").alias("stored"))
        new = stored.join(new, "customer_id", "full_outer").select("customer_id", F.greatest("stored", "latest").alias("latest"))
    else:
        new = new.repartition(buckets, "customer_id")
    tables.replace_bucketed(spark, table, new.select("customer_id", "latest.orderid", "latest.orderdate", "latest.order_amount"),
                            root, "customer_id", buckets)


def orders_scd1_customer_latest(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's latest valid order, merged from the order loads into one stored table."""
    root = new_run_dir(spark, "orders_scd1_customer_latest")
    table, ledger, files = own_table("silver.customer_latest", root), Ledger(spark, f"{root}/ledger").open(), order_files(spark, base)
    for landed in [F.lit(False), *arrivals(files)]:  # the first merge, of nothing, makes the table
        new = ledger.pending(files.filter(landed), table)
        if new.isEmpty() and tables.table_exists(spark, table):
            continue
        # A merge that is repeated changes nothing, so the ledger may follow it.
        merge_latest(spark, table, orders_of(spark, base, new).filter("is_valid"), f"{root}/latest")
        ledger.append(new, table, ledger.next_load_id(table), FIXED_RUN_TIME)
    return spark.read.table(table)


def reprocess_quarantine(spark: SparkSession, valid: str, invalid: str, fields: dict[str, T.DataType], journal: str) -> list[str]:
    """Move quarantined rows to ``valid`` that fit once ``fields`` are declared; names of the files that hold them there.

    A row fits when nothing but values of these fields was rescued from it.
    """
    gained = T.StructType([T.StructField(name, dtype) for name, dtype in fields.items()])
    for table in (valid, invalid):
        tables.add_columns(spark, table, gained)
    others = F.array_except(F.map_keys(RESCUED), F.array(*map(F.lit, fields)))
    fits = F.col(CORRUPT).isNull() & (F.size(others) == 0)
    for name, dtype in fields.items():  # a value that its type does not take keeps the row where it is
        text = F.try_element_at(RESCUED, F.lit(name))
        fits = fits & (text.isNull() | cast_text(text, dtype).isNotNull())

    def promote(rows: DataFrame) -> DataFrame:
        return rescue.promote_rescued(rows, fields).withColumn(RESCUED, F.lit(None).cast("map<string,string>"))

    return move_rows(spark, invalid, valid, fits, promote, journal)


def orders_quarantine_reprocess(spark: SparkSession, base: str) -> DataFrame:
    """Both order tables after the schema gained three fields and the rows that now fit have moved."""
    root = new_run_dir(spark, "orders_quarantine_reprocess")
    valid, invalid = own_table(VALID_ORDERS, root), own_table(INVALID_ORDERS, root)
    quarantine_load(spark, base, valid=valid, invalid=invalid)
    moved = reprocess_quarantine(spark, valid, invalid, GAINED_FIELDS, f"{root}/moves")
    columns = ["source_file", "line_no", *ORDER_COLUMNS, *GAINED_FIELDS, RESCUED, CORRUPT]
    return spark.read.table(valid).select(*columns, F.lit(True).alias("is_valid"), F.col("_metadata.file_name").isin(moved).alias("moved")).unionByName(
        spark.read.table(invalid).select(*columns, F.lit(False).alias("is_valid"), F.lit(False).alias("moved")))
