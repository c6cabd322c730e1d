"""A type-1 table that follows a stream of change batches.

The stream only appends what lands to a table of changes, one folder for each
batch.  After each run of the stream, the batches that are new there are merged
into the dimension in order.  Every merge is written to a folder named for its
batch, and pointing the table at that folder also records the batch as applied:
a run that stopped anywhere is simply run again.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators import tables
from sluice.streaming import sinks


class StreamedTable:
    """``table``, kept under ``root`` and starting as ``start``; ``merge`` makes its next rows from the current ones and a batch."""

    def __init__(self, spark: SparkSession, table: str, root: str, start: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]):
        self.spark, self.table, self.root, self.merge = spark, table, root.rstrip("/"), merge
        if not tables.table_exists(spark, table):
            self._publish(start, 0)

    def take(self, landing: str, schema: T.StructType, batch: str = "batch_id") -> None:
        """Stream the change files that landed since the last run, then merge their batches, each landed whole, in order."""
        spark, changes = self.spark, f"{self.root}/changes"
        stream = spark.readStream.schema(schema).parquet(landing)
        sinks.run_available_now(stream, changes, f"{self.root}/_checkpoints/changes", partition_by=[batch])
        rows = spark.read.schema(schema).parquet(changes)
        for (number,) in rows.filter(F.col(batch) > self.applied()).select(batch).distinct().orderBy(batch).collect():
            self._publish(self.merge(spark.read.table(self.table), rows.filter(F.col(batch) == number)), number)

    def applied(self) -> int:
        """The last batch that the table has, 0 before the first."""
        return int(re.search(r"/applied-(\d+)$", tables.table_location(self.spark, self.table))[1])

    def _publish(self, rows: DataFrame, number: int) -> None:
        path = f"{self.root}/table/applied-{number}"
        rows.write.mode("overwrite").parquet(path)
        tables.register_table(self.spark, self.table, path, schema=rows.schema)
