"""JSON rescue: golden rows and a brute-force comparison with Python's json module."""

import json

import pytest
from pyspark.sql import types as T

from sluice.operators import rescue
from sluice.sources.landed import read_table

SCHEMA = T.StructType([
    T.StructField("orderid", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("orderdate", T.DateType()),
    T.StructField("order_amount", T.DoubleType()),
])

# Made-up order lines covering each kind of damage.
GOLDEN = [
    '{"orderid":"o1","customer_id":"c1","orderdate":"2024-01-05","order_amount":10.5}',
    '{"orderid":"o2","customer_id":"c2","orderdate":"2024-01-06","order_amount":"n/a"}',
    '{"orderid":"o3","customer_id":"c3","orderdate":"2024-01-07","order_amount":7.0,"coupon":"X"}',
    '{"orderid":"o4","customer_id":',
    '{"customer_id":"c5","orderdate":"2024-01-09","order_amount":1.0}',
    '{"orderid":"o6","customer_id":"c6","orderdate":"2024-01-10","order_amount":"7.5"}',
    '{"orderid":"o7","order_amount":1,"order_amount":2}',
    'null',
    '[1, 2]',
    '',
    '{"orderid":"o8","orderdate":"05/01/2024","shipping":{"city":"Séville","zip":"1"}}',
    '{"orderid":"o9"} trailing',
]


def _lines(spark, texts):
    return spark.createDataFrame([("f.json", i + 1, t) for i, t in enumerate(texts)],
                                 "source_file STRING, line_no INT, line STRING")


def test_golden_rows(spark):
    rows = {r["line_no"]: r for r in rescue.rescue_json(_lines(spark, GOLDEN), SCHEMA).collect()}
    assert 10 not in rows  # blank line gives no row
    assert rows[1]["_rescued"] is None and rows[1]["_corrupt_record"] is None
    assert rows[2]["_rescued"] == {"order_amount": "n/a"} and rows[2]["order_amount"] is None
    assert rows[3]["_rescued"] == {"coupon": "X"} and rows[3]["order_amount"] == 7.0
    assert rows[4]["_corrupt_record"] == GOLDEN[3] and rows[4]["orderid"] is None
    assert rows[5]["orderid"] is None and rows[5]["_rescued"] is None
    assert rows[6]["order_amount"] == 7.5 and rows[6]["_rescued"] is None
    for n in (7, 8, 9, 12):
        assert rows[n]["_corrupt_record"] is not None and rows[n]["_rescued"] is None
    assert rows[11]["_rescued"] == {"orderdate": "05/01/2024",
                                    "shipping": '{"city":"Séville","zip":"1"}'}


def _expected(line):
    """Straightforward reading of the rescue rules with Python's json module."""
    if not line.strip():
        return None
    try:
        pairs = json.loads(line, object_pairs_hook=lambda p: p)
    except ValueError:
        return ("corrupt",)
    if not isinstance(pairs, list) or not line.strip().startswith("{"):
        return ("corrupt",)
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        return ("corrupt",)
    obj = json.loads(line)
    rescued = {}
    for k, v in obj.items():
        if k in ("orderid", "customer_id", "orderdate", "order_amount") or v is None:
            continue
        rescued[k] = v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    amount = obj.get("order_amount")
    if amount is not None:
        ok = isinstance(amount, (int, float)) and not isinstance(amount, bool)
        if isinstance(amount, str):
            try:
                float(amount)
                ok = amount.strip() == amount and amount.replace(".", "", 1).lstrip("+-").isdigit()
            except ValueError:
                ok = False
        if not ok:
            rescued["order_amount"] = amount if isinstance(amount, str) else json.dumps(amount)
    date = obj.get("orderdate")
    if date is not None:
        import datetime
        try:
            ok = isinstance(date, str) and datetime.date.fromisoformat(date).isoformat() == date
        except ValueError:
            ok = False
        if not ok:
            rescued["orderdate"] = date if isinstance(date, str) else json.dumps(date)
    return ("ok", obj.get("orderid"), rescued or None)


def test_matches_brute_force_on_landed_orders(spark, small):
    lines = read_table(spark, small, "order_json_lines")
    got = {(r["source_file"], r["line_no"]): r for r in rescue.rescue_json(lines, SCHEMA).collect()}
    n = 0
    for r in lines.collect():
        exp = _expected(r["line"])
        key = (r["source_file"], r["line_no"])
        if exp is None:
            assert key not in got
            continue
        row = got[key]
        n += 1
        if exp[0] == "corrupt":
            assert row["_corrupt_record"] == r["line"], r["line"]
        else:
            assert row["_corrupt_record"] is None, r["line"]
            assert row["orderid"] == (exp[1] if exp[1] is None or isinstance(exp[1], str)
                                      else json.dumps(exp[1])), r["line"]
            assert (row["_rescued"] or None) == exp[2], r["line"]
    assert n > 1000


@pytest.mark.parametrize("line", ['{"a":1}', '{"orderid":"x","order_amount":1e309}'])
def test_odd_values_never_raise(spark, line):
    rescue.rescue_json(_lines(spark, [line]), SCHEMA).collect()


def test_invalid_json_is_corrupt(spark):
    # Made-up lines that lenient JSON readers accept.
    bad = ["{'orderid':'x'}", '{"orderid":"x","order_amount":NaN}']
    rows = rescue.rescue_json(_lines(spark, bad), SCHEMA).collect()
    assert sorted(r["_corrupt_record"] for r in rows) == sorted(bad)


def test_filter_does_not_repeat_the_parse(spark):
    parsed = rescue.rescue_json(_lines(spark, GOLDEN), SCHEMA).filter("_rescued IS NOT NULL")
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
