"""Moving rows from one table to another in steps that can be repeated.

A move is planned first: the rows that go and those that stay are written
apart, and a small journal entry names both.  Then the moved files join the
target, and the source's name is pointed at the rows that stay.  A move that
stopped after its plan is finished by the next call, from where it stopped, so
no row is lost or doubled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import tables

PLAN = "moved STRING, moved_files ARRAY<STRING>, stays STRING, source_files ARRAY<STRING>"


def _names(spark: SparkSession, folder: str) -> list[str]:
    return [file.rsplit("/", 1)[1] for file, _ in tables.data_files(spark, folder)]


def move_rows(spark: SparkSession, source: str, target: str, moving: Column, change: Callable[[DataFrame], DataFrame], journal: str) -> list[str]:
    """Move the rows of ``source`` for which ``moving`` is true to ``target``, as ``change`` makes them.

    ``journal`` is a folder for the moves between these two tables.  Returns the
    names of the data files that hold the moved rows in ``target``.  Rows that
    join ``source`` while a move lies unfinished stay there.
    """
    number = 1
    while tables.data_files(spark, f"{journal}/{number}/done"):
        number += 1
    folder = f"{journal}/{number}"
    if not tables.data_files(spark, f"{folder}/plan"):
        rows, goes = spark.read.table(source), F.coalesce(moving, F.lit(False))
        files = _names(spark, tables.table_location(spark, source))
        moved, stays = tables.version_path(f"{folder}/moved"), tables.version_path(f"{folder}/stays")
        change(rows.filter(goes)).write.parquet(moved)
        rows.filter(~goes).write.parquet(stays)
        plan = spark.createDataFrame([(moved, _names(spark, moved), stays, files)], PLAN)
        plan.coalesce(1).write.mode("overwrite").parquet(f"{folder}/plan")
    plan = spark.read.schema(PLAN).parquet(f"{folder}/plan").first()
    if _names(spark, plan["moved"]):
        tables.adopt_files(spark, target, plan["moved"], spark.read.parquet(plan["moved"]).schema, f"{folder}/target")
    _switch(spark, source, plan)
    spark.createDataFrame([(number,)], "number INT").coalesce(1).write.mode("overwrite").parquet(f"{folder}/done")
    return plan["moved_files"]


def _switch(spark: SparkSession, source: str, plan) -> None:
    """Point ``source`` at the rows that stay, with files that it gained since the plan."""
    location = tables.table_location(spark, source)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    if path(location).toUri().getPath() == path(plan["stays"]).toUri().getPath():
        return
    fs = tables.file_system(spark, location)
    for file, _ in tables.data_files(spark, location):
        name = file.rsplit("/", 1)[1]
        if name not in plan["source_files"] and not fs.rename(path(file), path(plan["stays"], name)):
            raise OSError(f"{file} could not be moved to {plan['stays']}")
    tables.register_table(spark, source, plan["stays"], schema=spark.read.table(source).schema)
