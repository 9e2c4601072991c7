"""Roster, sale and score operators on small hand-built lines."""

import re

import pytest

from kiln.operators import records as R
from kiln.operators.ordering import number_rows
from tests.conftest import rows_of
from pyspark.sql import functions as F


def lines(spark, values, with_path=None):
    if with_path:
        return spark.createDataFrame([(with_path(v), v) for v in values], "file_path string, line string")
    return spark.createDataFrame([(v,) for v in values], "line string")


def test_roster_join(spark):
    rows = [("/f/class.txt", "1,art"), ("/f/class.txt", "2,law"), ("/f/class.txt", "2,math"),
            ("/f/class.txt", "3,music"), ("/f/class.txt", "lonely"),
            ("/f/student.txt", "1,ana,1"), ("/f/student.txt", "2,bo,2"), ("/f/student.txt", "3,cy,9"),
            ("/f/student.txt", "4,di,01"), ("/f/student.txt", "5,ed, 1"), ("/f/student.txt", "6,fy"),
            ("/f/student.txt", ""), ("/f/student.txt", "1,ana,1"), ("/classes/x.txt", "7,z,1,extra")]
    roster = R.classify_roster(spark.createDataFrame(rows, "file_path string, line string"))
    assert rows_of(R.roster_join(roster)) == sorted([
        ("1", "ana", "art"), ("2", "bo", "math"), ("3", "cy", ""), ("4", "di", ""), ("5", "ed", ""),
        ("1", "ana", "art"), ("7", "z", "art")], key=repr)
    assert rows_of(R.roster_bad_lines(roster)) == sorted([
        ("/f/class.txt", "lonely", "class"), ("/f/student.txt", "6,fy", "student"),
        ("/f/student.txt", "", "student")], key=repr)
    lookup = {r.class_id: (r.class_name, r.n_names) for r in R.class_lookup(R.class_lines(roster)).collect()}
    assert lookup["2"] == ("math", 2)


def test_max_sale_with_ties(spark):
    df = lines(spark, ["2,Oslo,90", "10,Rome,90", "2,Oslo,90", "3,Oslo,90", "4,Lima,15", "5,X,n/a", "6,Y"])
    assert rows_of(R.max_sale_with_ties(df)) == [(90, "Rome,Oslo,Oslo")]
    assert rows_of(R.max_sale_with_ties(lines(spark, ["1,A,-5", "2,B,-2"]))) == [(-2, "B")]
    assert rows_of(R.max_sale_with_ties(lines(spark, ["bad"]))) == []
    per_city = rows_of(R.max_sale_per_city(df))
    assert per_city == [("Lima", 15, 1), ("Oslo", 90, 2), ("Rome", 90, 1)]


def test_score_ranking_order_and_bad_lines(spark):
    df = lines(spark, ["80,80,80", "90,80,70", "90,90,90", "90,70,80", "80,80,80", "1,2", "1,x,3",
                       "2147483647,1,0", " 5, 6 ,7,name"])
    ranked = sorted(R.score_ranking(df).collect(), key=lambda r: r.pos)
    assert [(r.chinese, r.math, r.english, r.total) for r in ranked] == [
        (2147483647, 1, 0, 2147483648), (90, 90, 90, 270), (90, 80, 70, 240), (90, 70, 80, 240),
        (80, 80, 80, 240), (80, 80, 80, 240), (5, 6, 7, 18)]
    assert [r.pos for r in ranked] == list(range(1, 8))
    assert rows_of(R.score_bad_lines(df)) == [("1,2", "too_few_fields"), ("1,x,3", "not_integer")]


def test_number_rows_splits_hot_values(spark):
    # Rows that repeat one value spread over several ranges.
    values = [("b",)] * 25 + [("a",)] * 3 + [("c",)]
    df = spark.createDataFrame(values, "v string")
    got = sorted((r.pos, r.v) for r in number_rows(df, [F.asc("v")], partitions=4).collect())
    assert got == [(i + 1, v) for i, v in enumerate(sorted(v for (v,) in values))]


def test_with_uuid(spark):
    df = R.with_uuid(lines(spark, ["1,2,3"] * 50))
    ids = [r.row_uuid for r in df.collect()]
    assert len(set(ids)) == 50
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", i)
               for i in ids)
