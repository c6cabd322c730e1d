"""Type 1, 2 and 3 dimensions on small hand-made tables, including the NULL and key edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from sluice.operators import dimensions as dims

EMP = "emp_id INT, name STRING, city STRING, country STRING, contact_no INT"
HIST = ("pk1 INT, pk2 STRING, dim1 INT, dim2 INT, dim3 INT, dim4 INT, active_status STRING, "
        "start_date TIMESTAMP, end_date TIMESTAMP")
T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 2, 1)
OPEN = dt.datetime(9999, 12, 31)
TRACKED = ["dim1", "dim2", "dim3", "dim4"]


def _ts(d):
    return F.to_timestamp(F.lit(d.strftime("%Y-%m-%dT%H:%M:%SZ")))


def test_scd1_two_batches(spark):
    empty = spark.createDataFrame([], EMP)
    b1 = spark.createDataFrame([(1000, "Michael", "Columbus", "USA", 657854324)], EMP)
    b2 = spark.createDataFrame([(1000, "Michael", "Chicago", "USA", 657854324),
                                (2000, "Nancy", "New York", "USA", 876534567)], EMP)
    out = dims.scd1_upsert(dims.scd1_upsert(empty, b1, ["emp_id"]), b2, ["emp_id"])
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, b2.collect()))


def test_scd1_null_key_rows_are_inserted_each_time(spark):
    target = spark.createDataFrame([(1, "a", "x", "c", 1)], EMP)
    src = spark.createDataFrame([(None, "n", "x", "c", 1), (None, "n", "x", "c", 1)], EMP)
    out = dims.scd1_upsert(target, src, ["emp_id"])
    assert out.filter(F.col("emp_id").isNull()).count() == 2
    assert out.count() == 3


def test_scd3_keeps_previous_city_only_on_change(spark):
    cols = "emp_id INT, name STRING, city STRING, prev_city STRING, country STRING, contact_no INT"
    target = spark.createDataFrame([(1000, "Michael", "Columbus", None, "USA", 1),
                                    (3000, "Ann", "Lyon", "Paris", "France", 3)], cols)
    src = spark.createDataFrame([(1000, "Michael", "Chicago", "USA", 1), (2000, "Nancy", "New York", "USA", 2),
                                 (3000, "Ann B", "Lyon", "France", 3)], EMP)
    out = {r["emp_id"]: r for r in dims.scd3_apply(target, src, ["emp_id"], "city", "prev_city").collect()}
    assert out[1000]["city"] == "Chicago" and out[1000]["prev_city"] == "Columbus"
    assert out[2000]["prev_city"] is None
    assert out[3000]["prev_city"] == "Paris" and out[3000]["name"] == "Ann B"


def _history(spark):
    rows = [(111, "Unit1", 200, 500, 800, 400, "Y", T0, OPEN),
            (222, "Unit2", 900, None, 700, 100, "Y", T0, OPEN),
            (333, "Unit3", 300, 900, 250, 650, "Y", T0, OPEN)]
    return spark.createDataFrame(rows, HIST)


def _source(spark, rows):
    return spark.createDataFrame(rows, "pk1 INT, pk2 STRING, dim1 INT, dim2 INT, dim3 INT, dim4 INT")


def test_scd2_golden(spark):
    src = _source(spark, [(111, "Unit1", 200, 500, 800, 400), (222, "Unit2", 800, 1300, 800, 500),
                          (444, "Unit4", 100, None, 700, 300)])
    out = dims.scd2_apply(_history(spark), src, ["pk1", "pk2"], TRACKED, _ts(T1))
    got = sorted(tuple(r) for r in out.collect())
    assert got == sorted([
        (111, "Unit1", 200, 500, 800, 400, "Y", T0, OPEN),
        (222, "Unit2", 900, None, 700, 100, "N", T0, T1),
        (222, "Unit2", 800, 1300, 800, 500, "Y", T1, OPEN),
        (333, "Unit3", 300, 900, 250, 650, "Y", T0, OPEN),
        (444, "Unit4", 100, None, 700, 300, "Y", T1, OPEN),
    ])
    again = dims.scd2_apply(out, src, ["pk1", "pk2"], TRACKED, _ts(T1))
    assert sorted(tuple(r) for r in again.collect()) == got


def test_scd2_null_moving_between_columns_is_a_change(spark):
    hist = spark.createDataFrame([(5, "k", 5, None, 1, 1, "Y", T0, OPEN)], HIST)
    src = _source(spark, [(5, "k", None, 5, 1, 1)])
    out = dims.scd2_apply(hist, src, ["pk1", "pk2"], TRACKED, _ts(T1))
    assert out.filter("active_status = 'Y'").first()["dim2"] == 5
    assert out.count() == 2


def test_scd2_keys_never_concatenated(spark):
    hist = spark.createDataFrame([(1, "23", 1, 1, 1, 1, "Y", T0, OPEN), (12, "3", 1, 1, 1, 1, "Y", T0, OPEN)], HIST)
    src = _source(spark, [(1, "23", 2, 1, 1, 1)])
    out = dims.scd2_apply(hist, src, ["pk1", "pk2"], TRACKED, _ts(T1))
    other = out.filter("pk1 = 12").collect()
    assert len(other) == 1 and other[0]["active_status"] == "Y"


def test_scd2_new_key_with_all_null_attributes(spark):
    src = _source(spark, [(9, "n", None, None, None, None)])
    out = dims.scd2_apply(_history(spark), src, ["pk1", "pk2"], TRACKED, _ts(T1))
    assert out.filter("pk1 = 9").count() == 1


def test_latest_per_key_tiebreak(spark):
    rows = [(1, 10, "b", dt.datetime(2025, 1, 1)), (1, 10, "a", dt.datetime(2025, 1, 1)),
            (1, 10, None, dt.datetime(2025, 1, 2)), (1, None, "z", dt.datetime(2025, 1, 3))]
    df = spark.createDataFrame(rows, "batch_id INT, k INT, city STRING, changed_at TIMESTAMP")
    out = dims.latest_per_key(df, ["batch_id", "k"], ["changed_at", "city"]).collect()
    assert len(out) == 1 and out[0]["changed_at"] == dt.datetime(2025, 1, 2) and out[0]["city"] is None


def test_keyed_merge_with_extra_condition(spark):
    target = spark.createDataFrame([(1, "a", "x", "UK", 1), (2, "b", "y", None, 2)], EMP)
    src = spark.createDataFrame([(1, "a2", "x2", "UK", 9), (2, "b2", "y2", None, 8),
                                 (1, "a3", "z", "FR", 7)], EMP)
    out = dims.keyed_merge(target, src, ["emp_id"], extra_match=["country"])
    got = sorted(tuple(r) for r in out.collect())
    assert (1, "a2", "x2", "UK", 9) in got          # matched and updated
    assert (2, "b", "y", None, 2) in got            # NULL country never matches
    assert (2, "b2", "y2", None, 8) in got and (1, "a3", "z", "FR", 7) in got
    assert len(got) == 4


def test_update_and_delete_keep_unknown_rows(spark):
    df = spark.createDataFrame([(1, "UK"), (2, None), (3, "FR")], "id INT, country STRING")
    up = dims.update_where(df, F.col("country") == "UK", {"country": F.lit("United Kingdom")})
    assert sorted(tuple(r) for r in up.collect()) == [(1, "United Kingdom"), (2, None), (3, "FR")]
    assert dims.delete_where(df, F.col("country") == "UK").count() == 2


def test_fingerprint_tells_null_positions_apart(spark):
    df = spark.createDataFrame([(5, None), (None, 5)], "a INT, b INT")
    fps = [r[0] for r in df.select(dims.row_fingerprint(["a", "b"])).collect()]
    assert fps[0] != fps[1]
