"""Facts against a changing history, files that come again, and rows that must go, each with a plain recount."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sluice.operators import tables
from sluice.operators.dimensions import OPEN_END, scd2_apply, with_version_at
from sluice.operators.editions import FileEditions
from sluice.plans import orders, passengers
from sluice.plans.common import own_table
from sluice.session import new_run_dir
from sluice.sources.landed import read_table

UTC = dt.timezone.utc


def day(n):
    return dt.datetime(2025, 1, 1, tzinfo=UTC) + dt.timedelta(days=n)


def test_facts_take_the_version_of_their_time(spark):
    rng, rows, plain = random.Random(3), [], {}
    for key in range(40):
        # Change times are not in order, so versions may overlap or be empty.
        starts = [0] + [rng.randrange(1, 30) for _ in range(rng.randrange(6))]
        ends = [*starts[1:], None]
        plain[key] = list(zip(starts, ends))
        rows += [(key, f"{key}-{i}", day(a), day(b) if b is not None else OPEN_END.replace(tzinfo=UTC), i or None) for i, (a, b) in enumerate(plain[key])]
    history = spark.createDataFrame(rows, "id int, city string, start_date timestamp, end_date timestamp, batch int")
    facts = [(n, rng.choice([*range(42), None, 7, 7, 7]), rng.choice([*range(-2, 32), None])) for n in range(800)]
    given = spark.createDataFrame([(n, key, None if at is None else day(at)) for n, key, at in facts], "n int, id int, at timestamp")
    found = with_version_at(given, history, "id", "at", {"city": "city"}, created="batch").select("n", "city").collect()
    expected = {}
    for n, key, at in facts:
        fits = [i for i, (a, b) in enumerate(plain.get(key, [])) if at is not None and a <= at and (b is None or at < b)]
        expected[n] = f"{key}-{fits[-1]}" if fits else None
    assert len(found) == len(facts) and dict(map(tuple, found)) == expected


def test_opened_versions_are_noted(spark):
    start = spark.createDataFrame([(1, "a", "Y", day(0), day(99), None), (2, "b", "Y", day(0), day(99), None)],
                                  "id int, city string, active_status string, start_date timestamp, end_date timestamp, batch int")
    changes = spark.createDataFrame([(1, "x", day(5)), (2, "b", day(5)), (3, "c", day(5))], "id int, city string, at timestamp")
    made = scd2_apply(start, changes, ["id"], ["city"], F.col("at"), noted={"batch": F.lit(4)})
    assert {(r["id"], r["city"], r["batch"]) for r in made.collect()} == {(1, "a", None), (1, "x", 4), (2, "b", None), (3, "c", 4)}


def test_manifest_follows_edited_files(spark, small):
    deliveries = sorted(read_table(spark, small, "passenger_deliveries").select("delivery_round", "file_path", "checksum").collect())
    last = {}
    for number, path, checksum in deliveries:
        if path not in last or last[path][1] != checksum:
            last[path] = (number, checksum)
    made = passengers.passengers_edited_files_reload(spark, small).cache()
    rounds = {r[0]: r[1] for r in made.groupBy("source_file").agg(F.collect_set("loaded_round")).collect()}
    assert rounds and all(found == [last[path][0]] for path, found in rounds.items())
    assert len({found[0] for found in rounds.values()}) > 1
    once = made.filter("loaded_round = 1").drop("loaded_round")
    first = passengers.rescue_csv_passengers(spark, small).join(once.select("source_file").distinct(), "source_file", "left_semi")
    as_text = lambda df: sorted(str(tuple(r)) for r in df.select(once.columns).collect())
    assert as_text(once) == as_text(first)


def test_a_stopped_reload_is_repeated(spark):
    def rows(*given):
        return spark.createDataFrame(list(given), "source_file string, n int")

    def files(*given):
        return spark.createDataFrame(list(given), "file_path string, checksum string")

    def shown():
        return sorted(map(tuple, table.rows().collect()))

    table = FileEditions(spark, new_run_dir(spark, "editions"), rows(("", 0)).schema)
    assert shown() == [] and table.edited(files(("a", "1"))).count() == 1
    table.load(1, rows(("a", 1), ("a", 2), ("b", 3)), files(("a", "1"), ("b", "1")))
    # A second load that stopped after its rows, before it noted the files.
    rows(("a", 8)).write.parquet(f"{table.root}/rows/load_id=2")
    assert shown() == [("a", 1, 1), ("a", 2, 1), ("b", 3, 1)]
    new = table.edited(files(("a", "2"), ("b", "1")))
    assert [r[0] for r in new.collect()] == ["a"]
    table.load(2, rows(("a", 9)), new)
    assert shown() == [("a", 9, 2), ("b", 3, 1)]
    table.load(3, rows(("a", 1)).filter("false"), files(("a", "0")))
    assert shown() == [("b", 3, 1)]
    assert table.edited(files(("a", "1"), ("b", "1"))).count() == 1  # back to the first content is a change too


def test_a_customer_is_erased_everywhere(spark, small):
    before = orders.rescue_json_orders(spark, small).withColumn("is_valid", F.expr("_rescued is null and _corrupt_record is null"))
    customer = "CU0000000007"

    def named(row):
        texts = [row["customer_id"], row["_corrupt_record"], *(row["_rescued"] or {}).values()]
        for text in filter(None, texts):
            at = text.upper().find(customer)
            while at >= 0:
                if not text[max(at - 1, 0):at].isalnum() and not text[at + len(customer):][:1].isalnum():
                    return True
                at = text.upper().find(customer, at + 1)
        return False

    rows = before.collect()
    report = {r["table_name"]: (r["n_deleted"], r["n_left"]) for r in orders.orders_erase_customer(spark, small, customer).collect()}
    for table, valid in (("bronze.orders_valid", True), ("bronze.orders_invalid", False)):
        gone = [named(r) for r in rows if r["is_valid"] == valid]
        assert report[table] == (sum(gone), len(gone) - sum(gone)) and sum(gone)
    assert sum(report["silver.orders"]) == len({r["orderid"] for r in rows if r["is_valid"]} - {None})


@pytest.mark.parametrize("doomed, expected", [("n % 2 = 0", (5, 6)), ("n > 100", (0, 11))])
def test_deleted_rows_are_counted(spark, doomed, expected):
    root = new_run_dir(spark, "deleted")
    table = own_table("deleted.rows", root)
    tables.replace_table(spark, table, spark.range(10).select(F.col("id").alias("n")).union(spark.sql("select cast(null as bigint)")), root)
    assert tables.delete_rows(spark, table, F.expr(doomed), root) == expected
    assert tables.delete_rows(spark, table, F.expr(doomed), root) == (0, expected[1])
