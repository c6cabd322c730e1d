"""A small landing area, made up for tests: a few orders, passengers, events, employees and units with one fault of each kind."""

import datetime as dt

from sluice.sources.landed import read_table

ORDERS, LATE_ORDERS = "/landing/erp/orders/orders_20250601_00000000.json", "/landing/erp/orders/late/orders_20250602_00000001.json"
PEOPLE, NOTED_PEOPLE = "/landing/ship/passengers/manifest_20250601_00000000.csv", "/landing/ship/passengers/manifest_20250602_00000001.csv"
EVENTS, LATER_EVENTS = "/landing/app/events/events_w0_00000000.csv", "/landing/app/events/events_w1_00000001.csv"
PASSENGER = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"

LINES = {
    "order_json_lines": {
        ORDERS: ['{"orderid":"O1","customer_id":"C1","orderdate":"2025-06-01","order_amount":10}',
                 '{"orderid":"O1","customer_id":"C1","orderdate":"2025-06-01","order_amount":10}',
                 '{"orderid":"O2","customer_id":"C1","orderdate":"2025-06-19","order_amount":5.5,"coupon":"X"}',
                 '{"orderid":"O3","customer_id":"C2","orderdate":"2025-06-19","order_amount":"much"}',
                 '{"orderid":"O4","custo'],
        LATE_ORDERS: ['{"orderid":"O1","customer_id":"C1","orderdate":"2025-06-01","order_amount":11}',
                      '{"orderid":"O5","customer_id":"C2","orderdate":null,"order_amount":null}']},
    "passenger_csv_lines": {
        PEOPLE: [PASSENGER, '1,1,1,"Ann, Ms",female,30,0,0,T1,7.5,,S', "2,0,x,Bob,male,,0,0,T2,8,,S", "3,0,1", ""],
        NOTED_PEOPLE: [PASSENGER + ",ExtraNote", "4,1,2,Cy,male,4,0,0,T3,9,C1,Q,hello"]},
    "event_csv_lines": {
        EVENTS: ["event_id,event_time,user_id,event_type,amount,props", "1,2025-06-01 10:00:00.000000,7,View ,1.5,",
                 "1,2025-06-01 10:00:00.000000,7,View ,1.5,", "x,2025-06-01 11:00:00.000000,7,view,1,"],
        LATER_EVENTS: ["event_id,user_id,event_time,event_type,amount,props,session_id", "2,7,2025-06-02 10:00:00.000000,buy,2,,S1"]},
}


def at(*date):
    return dt.datetime(*date, tzinfo=dt.timezone.utc)


OPEN = at(9999, 12, 31)
TABLES = {
    "landed_files": ("file_path STRING, feed STRING, byte_size BIGINT, modified_at TIMESTAMP, arrival_wave INT", [
        (ORDERS, "orders", 1, at(2025, 6, 20), 0), (LATE_ORDERS, "orders", 1, at(2025, 6, 5), 1),
        (PEOPLE, "passengers", 1, at(2025, 6, 1), 0), (NOTED_PEOPLE, "passengers", 1, at(2025, 6, 2), 1),
        (EVENTS, "events", 1, at(2025, 6, 1), 0), (LATER_EVENTS, "events", 1, at(2025, 6, 2), 1)]),
    "load_ledger": ("file_path STRING, target_table STRING, load_id BIGINT, loaded_at TIMESTAMP", [
        ("file:" + EVENTS, "bronze.events", 1, at(2025, 6, 3)), (EVENTS, "bronze.events", 2, at(2025, 6, 4)),
        ("file:///landing/app/events/gone.csv", "bronze.events", 3, at(2025, 6, 5))]),
    "employee_dim": ("emp_id BIGINT, name STRING, city STRING, country STRING, contact_no INT", [
        (1, "Ann", "Lyon", "France", 1), (2, "Bob", "Kyiv", "Ukraine", 2)]),
    "employee_updates": ("batch_id INT, emp_id BIGINT, name STRING, city STRING, country STRING, contact_no INT, changed_at TIMESTAMP", [
        (1, 1, "Ann", "Paris", "France", 1, at(2025, 3, 1)), (1, 3, "Cy", "Oslo", "Norway", 3, at(2025, 3, 1)),
        (1, None, "Nobody", "Rome", "Italy", 0, at(2025, 3, 1)), (2, 2, "Bob", "Kyiv", "Ukraine", 9, at(2025, 4, 1)),
        (2, 2, "Bob", "Kyiv", "Ukraine", 9, at(2025, 4, 1)), (2, 3, "Cy", "Oslo", "Norway", 3, at(2025, 4, 1)),
        (2, 3, "Cy", " Oslo", "Norway", 3, at(2025, 4, 1))]),
    "unit_history": ("pk1 BIGINT, pk2 STRING, dim1 INT, dim2 INT, dim3 INT, dim4 INT, active_status STRING, start_date TIMESTAMP, end_date TIMESTAMP", [
        (1, "U", 1, 1, 1, 1, "Y", at(2024, 1, 1), OPEN), (2, "U", 5, None, 5, 5, "Y", at(2024, 1, 1), OPEN),
        (7, "1A", 0, 0, 0, 0, "N", at(2020, 1, 1), at(2021, 1, 1)), (7, "1A", 1, 0, 0, 0, "N", at(2022, 1, 1), at(2022, 1, 1))]),
    "unit_updates": ("batch_id INT, pk1 STRING, pk2 STRING, dim1 INT, dim2 INT, dim3 INT, dim4 INT, extracted_at TIMESTAMP", [
        (1, "1", "U", 9, 1, 1, 1, at(2025, 5, 1)), (1, " 2 ", "U", 5, None, 5, 5, at(2025, 5, 2)), (1, "3", "U", 3, 3, 3, 3, at(2025, 5, 1)),
        (1, "x", "U", 0, 0, 0, 0, at(2025, 5, 1)), (1, None, "U", 0, 0, 0, 0, at(2025, 5, 1)), (1, "4", "U", 1, 0, 0, 0, at(2025, 5, 1)),
        (1, "4", "U", 2, 0, 0, 0, at(2025, 5, 1)), (2, "1", "U", 1, 1, 1, 1, at(2025, 6, 1)), (2, "71", "A", 0, 0, 0, 0, at(2025, 6, 1))]),
}


def write_landing_area(spark, folder, settings):
    """Write all tables to ``folder``; the feed settings are those of the folder ``settings``."""
    for name, files in LINES.items():
        rows = [(path, n, line) for path, lines in files.items() for n, line in enumerate(lines, start=1)]
        spark.createDataFrame(rows, "source_file STRING, line_no INT, line STRING").write.parquet(f"{folder}/{name}.parquet")
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    read_table(spark, settings, "feed_config").write.parquet(f"{folder}/feed_config.parquet")
