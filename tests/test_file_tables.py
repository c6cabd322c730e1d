"""Tables over CSV files: what they show, and that they follow the files.  File texts are made up."""

from sluice.functions.csv import split_fields
from sluice.operators import filetables
from sluice.plans import passengers
from pyspark.sql import functions as F


def test_table_follows_its_files(spark, tmp_path):
    def land(name, text):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())

    land("a.csv", "﻿x,y\r\n1,\"p, \"\"q\"\"\"\r\n\r\n  \n2\n3,a,b\n")
    filetables.create_csv_table(spark, "staging.followed", str(tmp_path), ["x", "y"])

    def rows():
        return sorted(tuple(r)[:4] for r in filetables.read_csv_table(spark, "staging.followed").fillna("-").collect())

    first = [("1", 'p, "q"', 2, '1,"p, ""q"""'), ("2", "-", 1, "2"), ("3", "a", 3, "3,a,b")]
    assert rows() == first
    land("sub/b.csv", "x,y\n7,\n")
    assert rows() == [*first, ("7", "-", 2, "7,")]
    (tmp_path / "a.csv").unlink()
    assert rows() == [("7", "-", 2, "7,")]
    (tmp_path / "sub/b.csv").unlink()
    assert rows() == []


def test_fields_are_cut_as_elsewhere(spark):
    lines = ['a,b', ',', '', '"a,b",c', '"a""b"x,c', 'a"b,"c', '"",""""', " a , b ", "é,\t,\\"]
    df = spark.createDataFrame([(x,) for x in lines], "record string")
    assert all(r[0] == r[1] for r in df.select(F.expr(filetables.FIELDS_SQL), split_fields(F.col("record"))).collect())


def test_passengers_are_queried_in_place(spark, small):
    steps = passengers.passengers_query_files_in_place(spark, small).orderBy("step").collect()
    typed = passengers.passengers_csv_ctas(spark, small)
    *_, last_arrival, left = steps
    assert last_arrival["n_files"] == typed.select("source_file").distinct().count() and last_arrival["n_rows"] == typed.count()
    assert last_arrival["n_malformed"] > 0
    assert tuple(left)[1:] == tuple(b - a for a, b in zip(steps[0][1:], last_arrival[1:]))
