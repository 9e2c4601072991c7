"""Access-log and whitespace-record operators on hand-built lines."""

import datetime as dt

from pyspark.sql import functions as F

from kiln.operators import logs as L
from kiln.operators import pairs as P
from tests.conftest import rows_of

LOG = [
    '192.0.2.7 - - [27/Mar/2024:08:15:02 +0000] "GET /cart?id=4 HTTP/1.1" 200 512',
    '192.0.2.8 - - [27/Mar/2024:08:15:03 +0800] "POST /pay HTTP/1.1" 302 0 "-" "Agent/1.0 (X)"',
    '192.0.2.9 - - [27/Mar/2024:08:15:04 +0000] "-" 400 0',
    '192.0.2.9 - - [27/Mar/2024:08:15:05 +0000] "GET /old" 200 9',
    '192.0.2.9 - - [27/Mar/2024:08:15:06 +0000] "GET /a,b HTTP/1.1" - 0',
    'junk',
    ' 192.0.2.7 - - [27/Mar/2024:08:15:02 +0000] "GET / HTTP/1.1" 200 1',
]


def log_df(spark, values):
    return spark.createDataFrame([("/logs/h/a.log", v, dt.datetime(2024, 3, 27, 9)) for v in values],
                                 "log_file string, line string, received_at timestamp")


def test_parse_access_log(spark):
    got = rows_of(L.parse_access_log(log_df(spark, LOG)))
    assert sorted((g[0], g[2], g[3], g[4]) for g in got) == sorted([
        ("192.0.2.7", "200", "GET", "/cart?id=4"), ("192.0.2.8", "302", "POST", "/pay"),
        ("192.0.2.9", "-", "GET", "/a,b"), ("192.0.2.9", "200", "GET", "/old")])
    pay = [g for g in got if g[4] == "/pay"][0]
    assert pay[1] == "27/Mar/2024:08:15:03" and pay[5] == dt.datetime(2024, 3, 27, 0, 15, 3)


def test_dedupe_before_parse_and_bad_records(spark):
    first = LOG[0]
    bigger = first.replace(" 512", " 513")
    df = log_df(spark, [first, first, bigger, LOG[4], "junk"])
    assert L.to_text_records(df).count() == 4
    clean = rows_of(L.clean_records(df))
    assert [r[:5] for r in clean] == [("192.0.2.7", "27/Mar/2024:08:15:02", 200, "GET", "/cart?id=4")] * 2
    assert rows_of(L.bad_lines(df)) == [("/logs/h/a.log", LOG[4], "bad_status"), ("/logs/h/a.log", "junk", "no_match")]


def test_late_lines_and_duplicates(spark):
    df = spark.createDataFrame([
        ("/l/a", LOG[0], dt.datetime(2024, 3, 27, 9, 15, 2)),
        ("/l/a", LOG[0], dt.datetime(2024, 3, 27, 9, 15, 3)),
        ("/l/b", LOG[0], dt.datetime(2024, 3, 29, 8, 15, 2, 500000)),
    ], "log_file string, line string, received_at timestamp")
    late = sorted(r.lag_seconds for r in L.late_lines(df).collect())
    assert late == [3601, 172800]
    assert rows_of(L.duplicate_lines(df)) == [(LOG[0], 3, 2)]


def test_pairs(spark):
    # '2\t bo ' has a tab and trailing space; ' 5 cy' starts with whitespace.
    df = spark.createDataFrame([("/p/people_1.txt", v) for v in
                                ["1 ana", "2\t bo ", "3", "4 a b", " 5 cy", "", "99999999999 big", "7x z"]],
                               "file_path string, line string")
    assert [(r.f1, r.f2) for r in P.parse_pairs(df).collect()] == [
        ("1", "ana"), ("2", "bo"), ("99999999999", "big"), ("7x", "z")]
    assert rows_of(P.good_people(df)) == [(1, "ana"), (2, "bo")]
    nested = P.nested_records(df, seed=7)
    flat = P.project_nested(nested).collect()
    assert all(1 <= r.ttl <= 9 and r.ttl2 in {f"{i}_a" for i in range(9)} for r in flat)
    again = P.project_nested(P.nested_records(df.repartition(3), seed=7))
    assert rows_of(again) == rows_of(P.project_nested(nested))
    empty = df.sparkSession.createDataFrame([("c", "ip", [])], P.NESTED_SCHEMA)
    assert rows_of(P.project_nested(empty)) == [("c", "ip", None, None)]
