"""Tables filled by numbered loads, which can be repeated after a failure and undone one by one.

A load writes its rows to a folder of its own, then notes its files in a
ledger, and only then does the table show the folder.  What a load left that
stopped before its ledger entry is never seen, and the next load has the same
number and overwrites it.  One ledger may serve many tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import tables
from sluice.operators.incremental import Ledger


class LoadedTable:
    """A table of loads under ``root``; the ledger knows it as ``name``, by default the table's own."""

    def __init__(self, spark: SparkSession, table: str, root: str, ledger: Ledger, name: str | None = None):
        self.spark, self.table, self.root, self.ledger, self.name = spark, table, root.rstrip("/"), ledger, name or table
        tables.require_location(spark, table, self.root)
        self.publish()

    def pending(self, files: DataFrame) -> DataFrame:
        """Those of ``files`` (file_path) that no load has brought yet, written down so that the list stays as it is."""
        return self.ledger.pending(files, self.name)

    def add(self, rows: DataFrame, files: DataFrame, now: dt.datetime) -> int:
        """Load ``rows``, which come from ``files``; the load's number."""
        load_id = self.ledger.next_load_id(self.name)
        rows.write.mode("overwrite").parquet(self._folder(load_id))
        self.ledger.append(files, self.name, load_id, now)
        self.publish()
        return load_id

    def undo(self, load_id: int) -> None:
        """Take one load out of the ledger and the table; its files count as never loaded."""
        self.ledger.undo(self.name, load_id)
        self.publish()

    def load(self, load_id: int) -> DataFrame:
        """The rows of one load."""
        return self.spark.read.parquet(self._folder(load_id))

    def rows(self) -> DataFrame:
        """All rows, with the number of their load as ``load_id``; without a load, nothing but that column."""
        if not tables.table_exists(self.spark, self.table):
            return self.spark.createDataFrame([], "load_id BIGINT")
        return self.spark.read.table(self.table)

    def loads(self) -> list[int]:
        """Numbers of the loads that count."""
        found = self.ledger.rows().filter(F.col("target_table") == self.name).select("load_id").distinct().collect()
        return sorted(r[0] for r in found)

    def publish(self) -> None:
        """Let the table show the loads of the ledger, and no others."""
        spark, name, counted = self.spark, tables.quote_name(self.table), self.loads()
        if not tables.table_exists(spark, self.table):
            if not counted:
                return
            columns = spark.read.option("mergeSchema", True).parquet(*map(self._folder, counted)).schema
            tables.ensure_namespace(spark, self.table)
            spark.sql(f"CREATE TABLE {name} ({tables.column_list(columns)}, load_id BIGINT) USING parquet "
                      f"PARTITIONED BY (load_id) LOCATION '{self.root}'")
        shown = {int(r[0].split("=")[1]) for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
        for load_id in sorted(set(counted) - shown):
            tables.add_columns(spark, self.table, self.load(load_id).schema)
            spark.sql(f"ALTER TABLE {name} ADD PARTITION (load_id = {load_id}) LOCATION '{self._folder(load_id)}'")
        for load_id in shown - set(counted):
            spark.sql(f"ALTER TABLE {name} DROP PARTITION (load_id = {load_id})")
        spark.catalog.refreshTable(self.table)

    def _folder(self, load_id: int) -> str:
        return f"{self.root}/load_id={load_id}"
