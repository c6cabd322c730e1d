"""Table layout: partitioned writes, writes without small files, compaction and z-order clustering.

These jobs change how rows sit in files, never which rows a table holds.
Each rewrite goes to a fresh folder and the table name is then repointed
(see :mod:`sluice.operators.tables`), so readers never see a half-rewritten
table.
"""

from __future__ import annotations

import math
from contextlib import contextmanager

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators import tables


@contextmanager
def _conf(spark: SparkSession, settings: dict):
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, str(v))
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def write_compacted(spark: SparkSession, df: DataFrame, path: str, target_bytes: int = 128 << 20,
                    mode: str = "errorifexists") -> None:
    """Write without small files.

    A rebalance step before the write lets adaptive execution size every
    write task near ``target_bytes`` of shuffled data, so each task writes one
    file of about that size and only the last task's file can be small.
    """
    with _conf(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": target_bytes,
                       "spark.sql.adaptive.coalescePartitions.minPartitionSize": max(1, target_bytes // 4),
                       "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
                       "spark.sql.files.maxRecordsPerFile": 0}):
        df.hint("rebalance").write.mode(mode).parquet(path)


def compact(spark: SparkSession, table: str, table_root: str, target_bytes: int = 128 << 20, partition_by: list[str] | None = None) -> dict:
    """Rewrite ``table`` into about ``ceil(bytes / target_bytes)`` files, never more than before.

    Only the file list and sizes reach the driver.  Partitions are merged
    without a shuffle (``coalesce``), which also keeps any existing clustering
    order; the new files replace the old ones in one catalog step.  With
    ``partition_by`` the table stays partitioned, and each partition has a file
    of its own at least.
    """
    location = tables.table_location(spark, table)
    before = tables.data_files(spark, location)
    total = sum(size for _, size in before)
    n_target = max(1, min(len(before) or 1, math.ceil(total / target_bytes)))
    rows = spark.read.table(table)
    rows = rows.hint("rebalance", *partition_by) if partition_by else rows.coalesce(n_target)
    new_path = tables.replace_table(spark, table, rows, table_root, partition_by)
    after = tables.data_files(spark, new_path)
    return {"files_before": len(before), "files_after": len(after), "bytes_before": total,
            "path": new_path}


def _numeric(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(col.cast(T.TimestampType())).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(col).cast("double")
    return col.cast("double")


def with_zorder_key(df: DataFrame, cols: list[str], name: str, bits: int = 10, rel_error: float = 0.001) -> DataFrame:
    """``df`` with a column ``name``: a z-order value that interleaves a range number of each of ``cols``.

    Each column is cut into up to ``2**bits - 1`` ranges at approximate quantiles
    (one distributed pass computes all bounds; only the bounds reach the
    driver), so skewed values still spread evenly.  NULL gets range 0.
    """
    most = (1 << bits) - 1
    types = {f.name: f.dataType for f in df.schema.fields}
    numbers = {c: f"{name}_{i}" for i, c in enumerate(cols)}
    keyed = df.withColumns({numbers[c]: _numeric(F.col(c), types[c]) for c in cols})
    bounds = [sorted(set(b)) for b in keyed.approxQuantile([*numbers.values()], [i / most for i in range(1, most)], rel_error)]
    ranges = []
    for number, cuts in zip(numbers.values(), bounds):
        # Finds the range by binary search; what is not a number gets one behind the last.
        splits = [-math.inf, *(x for x in cuts if math.isfinite(x)), math.inf]
        keyed = Bucketizer(splits=splits, inputCol=number, outputCol=f"{number}_range", handleInvalid="keep").transform(keyed)
        found = F.when(F.col(number).isNull(), 0).otherwise(F.least(F.col(f"{number}_range"), F.lit(len(splits) - 2.0)) + 1)
        # Stretch every column over the full bit width, so that one with few
        # distinct values still owns the high bits of the interleaved key.
        ranges.append(F.floor(found * (most / (len(splits) - 1))).cast("long"))
    key = F.lit(0).cast("long")
    for bit in range(bits):
        for j, value in enumerate(ranges):
            piece = F.shiftleft(F.shiftright(value, bit).bitwiseAND(F.lit(1)), bit * len(cols) + (len(cols) - 1 - j))
            key = key.bitwiseOR(piece)
    return keyed.select("*", key.alias(name)).drop(*numbers.values(), *[f"{n}_range" for n in numbers.values()])


def zorder_write(spark: SparkSession, df: DataFrame, cols: list[str], path: str, n_files: int) -> None:
    """Write ``df`` as ``n_files`` files clustered on ``cols`` jointly (z-order).

    Rows are range-partitioned on the z-value (Spark samples the bounds on the
    executors) and sorted within each file, so each file covers a compact box
    of the column space and its Parquet min/max statistics let filters on any
    of the columns skip it.
    """
    keyed = with_zorder_key(df, cols, "__z")
    with _conf(spark, {"spark.sql.files.maxRecordsPerFile": 0}):
        (keyed.repartitionByRange(n_files, "__z").sortWithinPartitions("__z", *cols)
         .drop("__z").write.mode("errorifexists").parquet(path))


def file_ranges(spark: SparkSession, path: str, cols: list[str]) -> DataFrame:
    """Per data file of a Parquet folder: row count and min/max of ``cols``."""
    rows = spark.read.parquet(path).select(*cols, F.col("_metadata.file_path").alias("file"))
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return rows.groupBy("file").agg(*aggs)
