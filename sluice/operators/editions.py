"""Tables of landed files that may be delivered again with other content.

Each load writes the rows of new and edited files to a folder of its own, then
notes these files with their checksums.  A file's rows are those of the last
load that notes it, so an edit replaces them without touching any others, and
what a stopped load left is never seen: its repetition overwrites it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators import tables


class FileEditions:
    """The rows (source_file and others) of files in their last loaded edition, kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def ledger(self) -> DataFrame:
        """Every edition that was loaded: file_path, checksum and the number of its load."""
        columns = "file_path STRING, checksum STRING, load_id INT"
        if not tables.data_files(self.spark, f"{self.root}/ledger"):
            return self.spark.createDataFrame([], columns)
        return self.spark.read.schema(columns).parquet(f"{self.root}/ledger")

    def current(self) -> DataFrame:
        """The last loaded edition of each file."""
        return self.ledger().groupBy("file_path").agg(F.max_by("checksum", "load_id").alias("checksum"), F.max("load_id").alias("load_id"))

    def edited(self, delivered: DataFrame) -> DataFrame:
        """Those of ``delivered`` (file_path, checksum) that are new or differ from the last loaded edition."""
        known = self.current().select("file_path", F.col("checksum").alias("known"), F.lit(True).alias("loaded"))
        return (delivered.select("file_path", "checksum").join(known, "file_path", "left")
                .filter(F.col("loaded").isNull() | ~F.col("checksum").eqNullSafe(F.col("known"))).select("file_path", "checksum"))

    def load(self, load_id: int, rows: DataFrame, files: DataFrame) -> None:
        """Let ``rows`` replace all rows of ``files`` (file_path, checksum), also of those that have none now.

        Loads are numbered upwards.  One that stopped is repeated under its number.
        """
        rows.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.root}/rows/load_id={load_id}")
        files.select("file_path", "checksum").coalesce(1).write.mode("overwrite").parquet(f"{self.root}/ledger/load_id={load_id}")

    def rows(self) -> DataFrame:
        """All rows as the files are now, with the ``load_id`` that brought them."""
        schema = T.StructType([*self.schema.fields, T.StructField("load_id", T.IntegerType())])
        if not tables.data_files(self.spark, f"{self.root}/rows"):
            return self.spark.createDataFrame([], schema)
        shown = self.current().select(F.col("file_path").alias("source_file"), "load_id")
        return self.spark.read.schema(schema).parquet(f"{self.root}/rows").join(shown, ["source_file", "load_id"], "left_semi").select(*schema.names)
