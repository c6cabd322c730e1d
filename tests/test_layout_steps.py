"""Layout jobs: one-step replacement, partitions that stay, ranges found by search, dates in any time zone."""

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sluice.operators import layout, tables
from sluice.plans import events, orders
from sluice.session import new_run_dir


def test_partitioned_tables_are_compacted_without_a_gap(spark, monkeypatch):
    root = new_run_dir(spark, "gapless")
    rows = spark.range(0, 4000, 1, 8).select("id", (F.col("id") % 3).alias("part"))
    tables.ctas(spark, "layout_db.parted", rows, f"{root}/t", partition_by=["part"])
    said, sql = [], SparkSession.sql
    monkeypatch.setattr(SparkSession, "sql", lambda self, text, *a, **k: said.append(text) or sql(self, text, *a, **k))
    kept = layout.compact(spark, "layout_db.parted", f"{root}/t", partition_by=["part"])
    assert not any("DROP" in text for text in said)
    assert kept["files_after"] == 3 < kept["files_before"] and "part=2" in "".join(f for f, _ in tables.data_files(spark, kept["path"]))
    assert sorted(map(tuple, spark.read.table("layout_db.parted").collect())) == sorted(map(tuple, rows.collect()))
    flat = layout.compact(spark, "layout_db.parted", f"{root}/t")
    assert not any("DROP" in text for text in said) and flat["files_after"] == 1
    assert spark.read.table("layout_db.parted").count() == 4000


def test_range_numbers_follow_the_values(spark):
    values = [None, float("nan"), float("inf"), -5.0, 0.0, *[float(i) for i in range(50)]]
    df = spark.createDataFrame([(v, 1) for v in values], "v double, same int")
    keyed = {str(r["v"]): r["z"] for r in layout.with_zorder_key(df, ["v"], "z", bits=4, rel_error=0.0).collect()}
    assert keyed["None"] == 0 and keyed["inf"] == keyed["nan"] == max(keyed.values()) == 15
    ordered = [keyed[str(float(i))] for i in range(50)]
    assert ordered == sorted(ordered) and len(set(ordered)) > 8 and keyed["-5.0"] <= keyed["0.0"]
    assert layout.with_zorder_key(df, ["v", "same"], "z").columns == ["v", "same", "z"]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_days_do_not_depend_on_the_time_zone(spark, small, zone):
    expected = {tuple(r)[:3] for r in events.events_daily_gold(spark, small).collect()} if zone != "UTC" else None
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        if expected is not None:
            assert {tuple(r)[:3] for r in events.events_daily_gold(spark, small).collect()} == expected
        times = spark.sql("select timestamp_micros(v) t from values (0L), (-1L), (86399999999L), (86400000000L) as x(v)")
        assert [str(r[0]) for r in times.select(orders.utc_date(F.col("t"))).collect()] == ["1970-01-01", "1969-12-31", "1970-01-01", "1970-01-02"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_rules_are_counted_by_the_write(spark, small):
    parsed = orders.rescue_json_orders(spark, small).cache()
    found = {r["rule"]: (r["n_checked"], r["n_failed"]) for r in orders.quality_rule_metrics(spark, small).collect()}
    assert found == {rule: (parsed.count(), parsed.filter(~F.coalesce(ok, F.lit(False))).count()) for rule, ok in orders.quality_rules().items()}
