"""Incremental loads, streams and layout jobs over the smallest landed tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.operators import layout, tables
from sluice.plans import events, passengers
from sluice.session import new_run_dir


def _multiset(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_event_wave_laws(spark, small):
    steps = {r["step"]: r for r in events.event_waves_replay(spark, small).collect()}
    assert steps[2]["files_taken"] == 0 and steps[2]["rows_in_target"] == steps[1]["rows_in_target"]
    assert steps[3]["rows_in_target"] == steps[2]["rows_in_target"]
    assert steps[5]["rows_in_target"] == 2 * steps[4]["rows_in_target"]


def test_schema_enforcement_leaves_target_unchanged(spark, small):
    rows = events.load_enforce_target_schema(spark, small)
    assert rows.count() > 0
    assert "session_id" not in rows.columns


def test_file_stream_equals_batch(spark, small):
    batch = passengers.rescue_csv_passengers(spark, small).drop("line_no")
    stream = passengers.passengers_file_stream_bronze(spark, small)
    assert _multiset(batch) == _multiset(stream.select(*batch.columns))


def test_compaction_and_zorder_keep_rows(spark):
    root = new_run_dir(spark, "layout-test")
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") % 97).alias("u"),
                                     F.timestamp_seconds(F.col("id") * 60).alias("t"))
    small_path = f"{root}/small/v-0"
    df.repartition(20).write.parquet(small_path)
    tables.register_table(spark, "test_db.small_table", small_path)
    stats = layout.compact(spark, "test_db.small_table", f"{root}/small", target_bytes=1 << 30)
    assert stats["files_before"] == 20 and stats["files_after"] == 1
    assert spark.read.table("test_db.small_table").count() == 5000
    zpath = f"{root}/z"
    layout.zorder_write(spark, df, ["u", "t"], zpath, 8)
    ranges = layout.file_ranges(spark, zpath, ["u", "t"]).collect()
    assert sum(r["n_rows"] for r in ranges) == 5000
    assert len(ranges) <= 8
    one_user = [r for r in ranges if r["min_u"] <= 5 <= r["max_u"]]
    assert len(one_user) < len(ranges)
