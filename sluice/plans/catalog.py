"""Catalog jobs: target tables for every configured feed, and row counts of the landing tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import tables
from sluice.session import new_run_dir
from sluice.sources.landed import ddl_schema, read_table

LANDING_TABLES = ["order_json_lines", "event_csv_lines", "passenger_csv_lines", "landed_files", "load_ledger",
                  "employee_dim", "employee_updates", "unit_history", "unit_updates", "feed_config"]


def create_target_tables(spark: SparkSession, base: str) -> DataFrame:
    """Namespaces and an empty typed table for every configured feed, replacing earlier ones.

    The configuration has one small row per feed, so it is read on the driver.
    """
    root = new_run_dir(spark, "create_target_tables")
    feeds = read_table(spark, base, "feed_config").select("target_table", "schema_ddl").collect()
    for _ in range(2):  # creating again must give the same result
        for r in feeds:
            schema = ddl_schema(spark, r["schema_ddl"])
            tables.ensure_namespace(spark, r["target_table"])
            tables.create_empty_table(spark, r["target_table"], schema,
                                      f"{root}/{r['target_table'].replace('.', '_')}")
    parts = [spark.read.table(r["target_table"]).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(r["target_table"]).alias("target_table"),
        F.lit(len(spark.read.table(r["target_table"]).columns)).alias("column_count"),
        F.array(*[F.lit(c) for c in spark.read.table(r["target_table"]).columns]).alias("column_names"),
        "n_rows") for r in feeds]
    return reduce(DataFrame.unionByName, parts)


def row_counts_per_table(spark: SparkSession, base: str) -> DataFrame:
    """Full row count of every raw and dimension table, in one job."""
    parts = [read_table(spark, base, t).agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(t).alias("table_name"), "n_rows") for t in LANDING_TABLES]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB dialect) over the landing tables, used to check the job above.
ROW_COUNTS_PER_TABLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}" for t in LANDING_TABLES)
