"""Inputs shared by the jobs: feed settings and the landed lines of one feed."""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import new_run_dir
from sluice.sources.landed import LINE_TABLES, Feed, full_match, load_feed, read_table, relative_path

# Run time used by jobs whose result must not depend on the clock.
FIXED_RUN_TIME = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def feed(spark: SparkSession, base: str, name: str) -> Feed:
    return load_feed(spark, read_table(spark, base, "feed_config"), name)


def feed_lines(spark: SparkSession, base: str, f: Feed, recursive: bool = True) -> DataFrame:
    """Landed lines of the files of a feed whose relative path fully matches its pattern."""
    lines = read_table(spark, base, LINE_TABLES[f.feed_name])
    rel = relative_path(F.col("source_file"), f.landing_dir)
    cond = rel.isNotNull() & full_match(rel, f.file_pattern)
    if not recursive:
        cond = cond & ~rel.contains("/")
    return lines.filter(cond)


def arrivals(files: DataFrame) -> list[Column]:
    """For each arrival wave of ``files`` in order, None last: whether a file has landed by then."""
    waves = files.select("arrival_wave").distinct().orderBy(F.col("arrival_wave").asc_nulls_last()).collect()
    return [F.lit(True) if w is None else F.coalesce(F.col("arrival_wave") <= w, F.lit(False)) for (w,) in waves]


def own_table(table: str, root: str) -> str:
    """A name like ``table`` for the table that is kept under ``root`` alone."""
    return f"{table}_{zlib.crc32(root.encode()):08x}"


def place(spark: SparkSession, job: str, table: str, location: str | None) -> tuple[str, str]:
    """Folder and table name of a job that adds to ``table``.

    With a ``location`` both last: the next call goes on where this one stopped.
    Without one the run has a folder and a table of its own, and leaves others alone.
    """
    root = location.rstrip("/") if location else new_run_dir(spark, job)
    return root, table if location else own_table(table, root)
