"""Order tables kept up to date load by load, also after loads that stopped halfway."""

import json

import pytest
from pyspark.sql import functions as F

from sluice.operators import incremental, moves, tables
from sluice.operators.loads import LoadedTable
from sluice.plans import catalog, derived, orders
from sluice.plans.common import FIXED_RUN_TIME, arrivals, own_table
from sluice.session import new_run_dir
from sluice.sources.landed import Feed


def rows(df):
    return sorted(str(tuple(r)) for r in df.collect())


class Stopped(Exception):
    pass


def stop(*_, **__):
    raise Stopped


@pytest.fixture(scope="module")
def valid(spark, data_root):
    return orders.valid_orders(spark, f"{data_root}/sf0.001").cache()


def test_daily_orders_equal_a_full_summary(spark, small, valid):
    report = derived.orders_gold_incremental_refresh(spark, small).cache()
    last = report.groupBy("orderdate").agg(F.max_by(F.struct("n_orders", F.round("total_amount", 4).alias("total")), "run").alias("r"))
    whole = (valid.filter("orderid is not null").withColumn("is_valid", F.lit(True)).transform(orders.silver_orders).groupBy("orderdate")
             .agg(F.count("*").alias("n_orders"), F.round(F.sum("order_amount"), 4).alias("total")))
    assert rows(last.select("orderdate", "r.*")) == rows(whole)
    assert report.agg(F.sum("n_new")).first()[0] == valid.select("orderid").dropna().distinct().count()


def test_a_stopped_refresh_is_made_up_for(spark, small, monkeypatch):
    days, files = derived.DailyOrders(spark, small, new_run_dir(spark, "stopped-days")), derived.order_files(spark, small)
    first, *_, last = arrivals(files)
    days.load(files.filter(first))
    with monkeypatch.context() as m:
        m.setattr(tables, "register_table", stop)
        with pytest.raises(Stopped):
            days.refresh()
    days.load(files.filter(last))
    days.refresh()
    assert days.refresh() is None
    whole = days.silver.rows().groupBy("orderdate").agg(F.count("*"), F.round(F.sum("order_amount"), 4))
    assert rows(spark.read.table(days.gold).select("orderdate", "n_orders", F.round("total_amount", 4))) == rows(whole)


def test_latest_orders_do_not_depend_on_the_order_of_loads(spark, small, valid):
    expected = rows(derived.latest_orders(valid).select("customer_id", "latest.orderid", "latest.orderdate", "latest.order_amount"))
    assert rows(derived.orders_scd1_customer_latest(spark, small)) == expected
    root = new_run_dir(spark, "latest")
    table, part = own_table("silver.customer_latest", root), F.pmod(F.xxhash64("source_file", "line_no"), F.lit(3))
    for k in (2, 0, 1, 0):
        derived.merge_latest(spark, table, valid.filter(part == k), root, buckets=4)
    assert rows(spark.read.table(table)) == expected


def test_repaired_orders_move_once(spark, small):
    both = derived.orders_quarantine_reprocess(spark, small).cache()
    before = orders.rescue_json_orders(spark, small)
    key = ["source_file", "line_no", *orders.ORDER_COLUMNS]
    assert rows(both.select(*key)) == rows(before.select(*key))
    fits = F.expr("_rescued is not null and _corrupt_record is null and forall(map_keys(_rescued), k -> k in ('coupon', 'priority', 'channel'))")
    expected = before.filter(fits).select("source_file", "line_no", *[F.try_element_at("_rescued", F.lit(c)) for c in derived.GAINED_FIELDS])
    assert expected.count() and rows(both.filter("moved").select("source_file", "line_no", *derived.GAINED_FIELDS)) == rows(
        expected.toDF("source_file", "line_no", *derived.GAINED_FIELDS))
    assert both.filter("is_valid and (_rescued is not null or _corrupt_record is not null)").count() == 0


@pytest.mark.parametrize("step", ["adopt_files", "register_table"])
def test_a_stopped_move_is_finished(spark, monkeypatch, step):
    root = new_run_dir(spark, "moves")
    source, target = own_table("moves.source", root), own_table("moves.target", root)
    for table, low, high in ((source, 0, 100), (target, 200, 210)):
        tables.append_table(spark, table, spark.range(low, high, 1, 4).withColumn("note", F.lit("old")), f"{root}/{table}")

    def move():
        return moves.move_rows(spark, source, target, F.col("id") % 10 == 0, lambda df: df.withColumn("note", F.lit("new")), f"{root}/journal")

    with monkeypatch.context() as m:
        m.setattr(tables, step, stop)
        with pytest.raises(Stopped):
            move()
    tables.append_table(spark, source, spark.range(300, 305).withColumn("note", F.lit("late")), root)
    move()
    assert sorted(r[0] for r in spark.read.table(target).select("id").collect()) == [*range(0, 100, 10), *range(200, 210)]
    stays = [i for i in range(100) if i % 10] + [*range(300, 305)]
    assert sorted(r[0] for r in spark.read.table(source).select("id").collect()) == stays
    move()
    assert spark.read.table(target).filter("note = 'new'").count() == 11


@pytest.mark.parametrize("step", [(incremental.Ledger, "append"), (LoadedTable, "publish")])
def test_a_stopped_load_is_repeated(spark, monkeypatch, step):
    root = new_run_dir(spark, "loads")
    ledger, name = incremental.Ledger(spark, f"{root}/ledger").open(), own_table("loads.some", root)

    def load(low, high):
        table = LoadedTable(spark, name, f"{root}/some", ledger)
        files = table.pending(spark.range(low, high).select(F.concat(F.lit("/made/up/"), "id").alias("file_path")))
        if not files.isEmpty():
            table.add(files.withColumn("n", F.length("file_path")), files, FIXED_RUN_TIME)
        return table

    load(0, 3)
    opened = LoadedTable(spark, name, f"{root}/some", ledger)
    with monkeypatch.context() as m:
        m.setattr(*step, stop)
        with pytest.raises(Stopped):
            opened.add(spark.range(3, 6).select(F.concat(F.lit("/made/up/"), "id").alias("file_path")).withColumn("n", F.lit(1)),
                       spark.range(3, 6).select(F.concat(F.lit("/made/up/"), "id").alias("file_path")), FIXED_RUN_TIME)
    table = load(0, 8)
    assert rows(table.rows().select("file_path")) == [f"('/made/up/{i}',)" for i in range(8)]
    spark.sql(f"DROP TABLE {name}")  # as in a new session without a lasting catalog
    assert load(0, 8).rows().count() == 8
    table.undo(1)
    assert table.rows().count() == 5 and 1 not in table.loads()
    assert load(0, 8).rows().count() == 8


def test_new_json_fields_are_refused_before_any_write(spark, tmp_path):
    feed = Feed("orders", "x", "/land", "json", r".*\.json", "id INT, Amount DOUBLE", "bronze.json_rules", "p")
    cfg = spark.createDataFrame([("orders", "/land", r".*\.json")], "feed_name string, landing_dir string, file_pattern string")
    # Made-up records: new names that differ in case, one that differs from a column in case, a null field, broken lines.
    texts = {"/land/a.json": ['{"id": 1, "Amount": 2.5}', '{"id": "x", "note": null}'],
             "/land/b.json": ['{"id": 2, "Colour": "red"}', '{"id": 3, "colour": {"r": 1}}', '{"id": 4, "amount": 1}', '{"id": 5, "other": 1', '[1]', ' ']}
    lines = spark.createDataFrame([(f, k, t) for f, ts in texts.items() for k, t in enumerate(ts, 1)], "source_file string, line_no int, line string")
    listing = spark.createDataFrame([(f, "orders", None) for f in texts], "file_path string, feed string, modified_at timestamp")
    ledger = incremental.Ledger(spark, f"{tmp_path}/ledger").open()

    def load(files, **options):
        return incremental.load_files(spark, feed, cfg, files, lines, "bronze.json_rules", f"{tmp_path}/target", ledger, FIXED_RUN_TIME, **options)

    assert [tuple(r) for r in load(listing.limit(1)).collect()] == [("/land/a.json", 2, 1)]
    before = rows(spark.read.table("bronze.json_rules")), rows(ledger.rows())
    with pytest.raises(incremental.SchemaMismatchError, match="Colour"):
        load(listing)
    assert (rows(spark.read.table("bronze.json_rules")), rows(ledger.rows())) == before
    assert [tuple(r) for r in load(listing, merge_schema=True).collect()] == [("/land/b.json", 5, 4)]
    table = {(r["source_file"][6], r["line_no"]): r for r in spark.read.table("bronze.json_rules").collect()}
    assert table["b", 1]["Colour"] == "red" and table["b", 1]["_corrupt_record"] is None and table["a", 1]["Colour"] is None
    assert [table["b", k]["_corrupt_record"] for k in (2, 3, 4, 5)] == texts["/land/b.json"][1:5]
    assert json.loads(table["b", 2]["_corrupt_record"])["id"] == table["b", 2]["id"] == 3


def test_quarantine_follows_newly_made_target_tables(spark, small):
    made = [r["target_table"] for r in catalog.create_target_tables(spark, small).collect()]
    loaded = orders.orders_json_quarantine_load(spark, small)
    assert spark.read.table(orders.VALID_ORDERS).count() == loaded.filter("is_valid").count() > 0
    for table in made:  # other tests keep tables of these names elsewhere
        spark.sql(f"DROP TABLE {table}")
