"""Order jobs over a small made-up landing area, against results worked out by hand."""

import datetime as dt

import pytest
from landing import LATE_ORDERS, ORDERS, write_landing_area

from sluice.plans import orders

JUNE_1 = dt.date(2025, 6, 1)


@pytest.fixture(scope="module")
def area(spark, small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("orders"))
    write_landing_area(spark, folder, small)
    return folder


EXPECTED = {
    "quarantine_validity_counts": ("*", {(4, 3)}),
    "load_audit_per_file": ("source_file, n_rows, n_valid, n_rescued, n_corrupt", {(ORDERS, 5, 2, 2, 1), (LATE_ORDERS, 2, 2, 0, 0)}),
    "orders_fan_out_by_status": ("source_file = '%s', line_no, target" % ORDERS, {
        (True, 1, "orders_valid"), (True, 2, "orders_valid"), (True, 3, "orders_drifted"), (True, 4, "orders_drifted"),
        (True, 5, "orders_malformed"), (False, 1, "orders_valid"), (False, 2, "orders_valid")}),
    "rescued_rows_as_json": ("*", {(ORDERS, 3, "O2", '{"coupon":"X"}'), (ORDERS, 4, "O3", '{"order_amount":"much"}')}),
    "rescued_key_drift_report": ("*", {("coupon", 1, 1, False), ("order_amount", 1, 1, True)}),
    "late_arrival_report": ("*", {(ORDERS, 2, 2, 19), (LATE_ORDERS, 1, 0, 4)}),
    "duplicate_record_detection": ("*", {("O1", 3, 2, 2)}),
    "medallion_orders_daily_gold": ("*", {(JUNE_1, 1, 1, 11.0), (None, 1, 1, None)}),
    "customer_order_totals": ("*", {("C1", 1, 11.0, JUNE_1, JUNE_1), ("C2", 1, None, None, None)}),
    "write_partitioned_by_date": ("*", {(JUNE_1, 3), (None, 1)}),
    "write_without_small_files": ("n_rows, n_files", {(7, 1)}),
    "column_profile_approx": ("*", {("distinct_customers", 2.0), ("distinct_orders", 2.0), ("amount_p50", 10.0), ("amount_p90", 11.0), ("amount_p99", 11.0)}),
    "promote_rescued_fields": ("line_no, orderid, coupon, _rescued['coupon']", {
        (1, "O1", None, None), (2, "O1", None, None), (3, "O2", "X", "X"), (4, "O3", None, None), (5, None, None, None), (2, "O5", None, None)}),
    "read_json_permissive_plain": ("line_no, orderid, order_amount, _rescued_data is not null", {
        (1, "O1", 10.0, False), (2, "O1", 10.0, False), (3, "O2", 5.5, False), (4, None, None, True), (5, None, None, True),
        (1, "O1", 11.0, False), (2, "O5", None, False)}),
    "parse_corrupt_record_map": ("line_no, rescued_fields['order_amount']", {(4, "much"), (5, None)}),
}


@pytest.mark.parametrize("job", EXPECTED)
def test_orders(spark, area, job):
    columns, expected = EXPECTED[job]
    made = getattr(orders, job)(spark, area)
    found = made.selectExpr(*columns.split(", ")).collect()
    assert set(map(tuple, found)) == expected


def test_enriched_orders_are_appended_and_shown_newest_first(spark, area, tmp_path):
    later = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    orders.orders_audit_enrichment(spark, area, location=str(tmp_path))
    both = orders.orders_audit_enrichment(spark, area, now=later, location=str(tmp_path))
    # The broken record has no order id; the unreadable amount is NULL.
    assert sorted(r[0] for r in both.filter("load_date = '2026-02-01'").select("order_id").collect()) == ["O1", "O1", "O1", "O2", "O3", "O5"]
    assert both.count() == 12 and both.filter("order_id = 'O3' and order_amount is null").count() == 2
    newest = orders.latest_ingested_rows(spark, area, 2).collect()
    assert [r["order_id"] for r in newest] == ["O1", "O1"]
    assert orders.preview_rows(spark, area, 3).count() == 3


def test_repeated_ids_are_found_without_copying_line_texts(spark, small):
    found = orders.duplicate_record_detection(spark, small)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan  # which would copy each text for every distinct count
    parsed = orders.rescue_json_orders(spark, small).filter("orderid IS NOT NULL").groupBy("orderid").count()
    assert {(r[0], r[1]) for r in found.collect()} == {tuple(r) for r in parsed.filter("count > 1").collect()}
