"""Input that must not pass as valid, and readings that must not depend on the session."""

import pytest
from pyspark.sql import functions as F

from sluice.functions.casts import timestamp_or_null
from sluice.functions.json import field_map
from sluice.operators import dimensions as dims
from sluice.operators import rescue
from sluice.sources.landed import ddl_schema

# Deliberately malformed lines, made up for the test.
BROKEN = ['{"orderid":"a"}{"orderid":"b"}', '{"orderid":"a"} x}', "{'orderid':'x'}", '{"amount":NaN}', '{"orderid":"a"', "[1]", "null",
          '{"orderid":"a","orderid":"b"}', '{"orderid":"a"},"mark":1}', '{"orderid":"a"},{"orderid":"b"}']


def test_broken_json_keeps_its_text(spark):
    lines = spark.createDataFrame([(x,) for x in [*BROKEN, ' {"orderid":"ok","amount":1.5} ', "  "]], "line string")
    schema = ddl_schema(spark, "orderid STRING, amount DOUBLE")
    for rows, corrupt in ((rescue.rescue_json(lines, schema), "_corrupt_record"), (rescue.read_json_permissive(lines, schema), "_rescued_data")):
        rows = rows.collect()
        assert sorted(r[corrupt] for r in rows if r[corrupt] is not None) == sorted(BROKEN)
        assert [(r["orderid"], r["amount"]) for r in rows if r[corrupt] is None] == [("ok", 1.5)]


def test_line_is_parsed_once_under_a_filter(spark):
    lines = spark.createDataFrame([('{"a":"1","b":"2"}',)], "line string")
    rows = rescue.rescue_json(lines, ddl_schema(spark, "a BIGINT")).filter("_rescued is not null")
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    assert lines.select(field_map(F.col("line")).alias("m")).first()["m"] == {"a": "1", "b": "2"}


def test_times_are_utc_in_any_session(spark):
    texts = ["2025-03-09 02:30:00.000000", "2025-07-01 00:00:00.5", "2025-02-30 00:00:00.000000", "2025-07-01 00:00:00.000000 x"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        micros = [r[0] for r in frame.select(F.unix_micros(timestamp_or_null(F.col("t")))).collect()]
        iso = frame.select(F.unix_micros(timestamp_or_null(F.lit("2025-01-01T01:00:00+0100"), "yyyy-MM-dd'T'HH:mm:ssxx"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert micros == [1741487400000000, None, None, None]
    assert iso == 1735689600000000


def test_repeated_unknown_header_name_marks_the_line(spark):
    lines = spark.createDataFrame([("f", 1, "a,x,x"), ("f", 2, "1,2,3"), ("f", 3, "1,2,")], "source_file string, line_no int, line string")
    rows = {r["line_no"]: r for r in rescue.rescue_csv(lines, ddl_schema(spark, "a BIGINT")).collect()}
    assert (rows[2]["a"], rows[2]["_rescued"], rows[2]["_corrupt_record"]) == (1, None, "1,2,3")
    assert (rows[3]["_rescued"], rows[3]["_corrupt_record"]) == ({"x": "2"}, None)


def test_merge_refuses_two_source_rows_for_one_target_row(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(1, "x"), (1, "y"), (None, "n"), (None, "n")], "k int, v string")
    with pytest.raises(Exception, match="several source rows"):
        dims.keyed_merge(target, source, ["k"]).collect()
    once = dims.keyed_merge(target, source.filter("v <> 'y'"), ["k"]).collect()
    assert sorted(map(tuple, once), key=str) == [(1, "x"), (2, "b"), (None, "n"), (None, "n")]
