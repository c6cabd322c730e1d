"""CSV field splitting against Python's csv module, on lines made up for the test."""

import csv

from pyspark.sql import functions as F

from sluice.functions import csv as csvf

LINES = [
    '1,0,3,"Vale, Mr. Tom",male,30,1,0,007,8.5,,S',
    '2,1,1,"Orr, Ms. ""Kit"", Jr",female,,0,0,T2,70.25,C1,C',
    "5,0,3,Reed",
    ",x",
    "a,",
    ",",
    '"",x',
    '7,x,{"k": 16, "src": "m"}',
    '8,"{""k"": 9}",z',
    "   ",
    "only",
    '"quoted only"',
]


def _python_fields(line):
    row = next(csv.reader([line]))
    return [v if v != "" else None for v in row] if row else [None]


def test_split_matches_python_csv(spark):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(LINES)], "i INT, line STRING")
    got = {r["i"]: r["f"] for r in df.select("i", csvf.split_fields(F.col("line")).alias("f")).collect()}
    for i, line in enumerate(LINES):
        assert got[i] == _python_fields(line), line


def test_long_quoted_field_does_not_overflow(spark):
    long_name = '"' + ("word, " * 20000) + '"'
    df = spark.createDataFrame([("1," + long_name + ",x",)], "line STRING")
    f = df.select(csvf.split_fields(F.col("line")).alias("f")).first()["f"]
    assert len(f) == 3 and f[2] == "x"


def test_clean_line_strips_cr_and_bom(spark):
    df = spark.createDataFrame([("﻿a,b\r",)], "line STRING")
    row = df.select(csvf.clean_line(F.col("line")).alias("c"),
                    csvf.header_names(F.col("line")).alias("h")).first()
    assert row["c"] == "﻿a,b"
    assert row["h"] == ["a", "b"]
