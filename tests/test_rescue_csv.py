"""CSV rescue by header name and positional parsing, on manifest lines made up for the test."""

from pyspark.sql import types as T

from sluice.operators import rescue

SCHEMA = T.StructType([
    T.StructField("PassengerId", T.LongType()), T.StructField("Survived", T.IntegerType()),
    T.StructField("Pclass", T.IntegerType()), T.StructField("Name", T.StringType()),
    T.StructField("Sex", T.StringType()), T.StructField("Age", T.DoubleType()),
    T.StructField("SibSp", T.IntegerType()), T.StructField("Parch", T.IntegerType()),
    T.StructField("Ticket", T.StringType()), T.StructField("Fare", T.DoubleType()),
    T.StructField("Cabin", T.StringType()), T.StructField("Embarked", T.StringType()),
])

A = ["﻿PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked\r",
     '1,0,3,"Vale, Mr. Tom",male,30,1,0,007,8.5,,S\r',
     '2,1,1,"Orr, Ms. ""Kit"", Jr",female,,0,0,T2,70.25,C1,C',
     "3,1,2,Lund,female,unknown,0,0,T3,13.0,,Q",
     "4,0,3,Moss,male,41,0,0,T4,7.75,,S,surplus",
     "5,0,3,Reed",
     "  "]
B = ["PassengerId,Pclass,Survived,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked,ExtraNote",
     "6,2,1,Shaw,female,19,0,1,T6,21.0,,S,late booking"]


def _lines(spark):
    rows = [("/in/a.csv", i + 1, t) for i, t in enumerate(A)] + [("/in/b.csv", i + 1, t) for i, t in enumerate(B)]
    return spark.createDataFrame(rows, "source_file STRING, line_no INT, line STRING")


def test_rescue_by_header(spark):
    rows = {r["PassengerId"]: r for r in rescue.rescue_csv(_lines(spark), SCHEMA).collect()}
    assert set(rows) == {1, 2, 3, 4, 5, 6}
    assert rows[1]["Ticket"] == "007" and rows[1]["_rescued"] is None and rows[1]["_corrupt_record"] is None
    assert rows[2]["Name"] == 'Orr, Ms. "Kit", Jr' and rows[2]["Age"] is None
    assert rows[3]["_rescued"] == {"Age": "unknown"} and rows[3]["Age"] is None
    assert rows[4]["_corrupt_record"] == A[4] and rows[4]["Embarked"] == "S"
    assert rows[5]["_corrupt_record"] == "5,0,3,Reed" and rows[5]["Name"] == "Reed"
    assert rows[6]["Survived"] == 1 and rows[6]["Pclass"] == 2
    assert rows[6]["_rescued"] == {"ExtraNote": "late booking"}


def test_positional_parse_marks_bad_lines(spark):
    rows = {r["line_no"]: r for r in rescue.parse_csv_by_position(
        _lines(spark).filter("source_file = '/in/a.csv'"), SCHEMA).collect()}
    assert set(rows) == {2, 3, 4, 5, 6}
    assert rows[2]["_corrupt_record"] is None and rows[3]["_corrupt_record"] is None
    assert rows[4]["_corrupt_record"] is not None and rows[4]["Age"] is None
    assert rows[5]["_corrupt_record"] is not None and rows[6]["_corrupt_record"] is not None
    reasons = {r["line_no"]: r["reason"] for r in rescue.bad_record_reasons(
        _lines(spark).filter("source_file = '/in/a.csv'"), SCHEMA).collect()}
    assert reasons == {4: "cast", 5: "field_count", 6: "field_count"}


def test_valid_plus_invalid_is_input(spark):
    parsed = rescue.rescue_csv(_lines(spark), SCHEMA)
    valid, invalid = rescue.split_valid(parsed)
    assert valid.count() + invalid.count() == parsed.count() == 6


def test_a_filter_does_not_parse_lines_again(spark):
    valid = rescue.rescue_csv(_lines(spark), SCHEMA).filter("_corrupt_record IS NULL AND PassengerId IS NOT NULL")
    plan = valid._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 2  # once for headers, once for data
    assert valid.count() == 4
