"""Jobs that add to tables: what earlier runs wrote stays, and nothing is loaded twice."""

import os

import pytest
from pyspark.sql import functions as F

from sluice.operators import tables
from sluice.plans import events, orders, passengers


def _rows(df):
    return sorted(map(str, df.collect()))


def test_event_loads_continue_and_a_dry_run_changes_nothing(spark, small, tmp_path):
    place = str(tmp_path / "events")
    first = events.events_incremental_file_load(spark, small, location=place)
    taken = {r["source_file"] for r in first.collect()}
    rows = _rows(spark.read.table("bronze.events"))
    ledger = _rows(spark.read.parquet(f"{place}/ledger"))
    assert taken and rows
    dry = events.events_incremental_load_dry_run(spark, small, location=place).collect()
    assert dry and not taken & {r["source_file"] for r in dry}
    assert events.events_incremental_file_load(spark, small, location=place).count() == 0
    events.load_force_reload(spark, small)
    assert _rows(spark.read.table("bronze.events")) == rows
    assert _rows(spark.read.parquet(f"{place}/ledger")) == ledger
    with pytest.raises(ValueError, match="is kept in"):
        events.events_incremental_file_load(spark, small, location=str(tmp_path / "elsewhere"))


def test_quarantine_loads_add_up(spark, small):
    def sizes():
        return [spark.read.table(t).count() if tables.table_exists(spark, t) else 0 for t in (orders.VALID_ORDERS, orders.INVALID_ORDERS)]

    before = sizes()
    loads = [orders.orders_json_quarantine_load(spark, small) for _ in range(2)]
    assert _rows(loads[0]) == _rows(loads[1])
    valid = loads[0].filter("is_valid").count()
    assert sizes() == [before[0] + 2 * valid, before[1] + 2 * (loads[0].count() - valid)]


def test_typed_passengers_fail_on_an_existing_name_and_equal_the_replaced_table(spark, small):
    typed = passengers.passengers_csv_ctas(spark, small, table="bronze.manifest")
    with pytest.raises(RuntimeError, match="already exists"):
        passengers.passengers_csv_ctas(spark, small, table="bronze.manifest")
    for _ in range(2):
        replaced = passengers.passengers_replace_from_staging(spark, small)
        assert _rows(replaced) == _rows(typed.drop("source_file", "line_no"))


def test_new_and_missing_waves_are_loaded(spark, small, tmp_path):
    for name in os.listdir(small):
        if name != "landed_files.parquet":
            os.symlink(os.path.join(small, name), tmp_path / name)
    wave = F.when(F.col("arrival_wave") == 1, F.lit(3)).when(F.col("arrival_wave") < 1, F.col("arrival_wave"))
    spark.read.parquet(f"{small}/landed_files.parquet").withColumn("arrival_wave", wave).write.parquet(str(tmp_path / "landed_files.parquet"))
    changed = events.merged_bronze(spark, str(tmp_path), "waves")
    assert changed.waves() == [0, 3, None]
    usual = events.merged_bronze(spark, small, "waves").target_rows().drop("load_id")
    assert _rows(changed.target_rows().select(usual.columns)) == _rows(usual)


def test_daily_events_keep_those_without_an_id(spark, small):
    clean = events.clean_events(events.merged_bronze(spark, small, "gold").target_rows()).filter("event_time is not null")
    expected = clean.agg(F.countDistinct("event_id") + F.count_if(F.col("event_id").isNull())).first()[0]
    assert events.events_daily_gold(spark, small).agg(F.sum("n_events")).first()[0] == expected
