"""Generic operators: empty-token splitting, delimited parsing, puts and scans."""

import pytest
from pyspark.sql import functions as F

from kiln.operators import cells as C
from kiln.operators import records as R
from kiln.operators import text as T
from tests.conftest import rows_of


def test_keep_empty_tokens(spark):
    df = spark.createDataFrame([("a  b ",), (" a",), ("",), ("  ",), ("a\tb",)], "line string")
    got = [r.word for r in T.tokenize_lines(df, keep_empty=True).collect()]
    assert got == ["a", "", "b", "", "a", "", "a\tb"]
    assert [r.word for r in T.tokenize_lines(df).collect()] == ["a", "b", "a", "a\tb"]


def test_parse_delimited(spark):
    df = spark.createDataFrame([("90,80,70",), ("1,2",), ("1,x,3",), ("5,6,7,extra",)], "line string")
    fields = [("chinese", "int"), ("math", "int"), ("english", "int")]
    assert rows_of(R.parse_delimited(df, fields, on_error="drop")) == [(5, 6, 7), (90, 80, 70)]
    with pytest.raises(Exception):
        R.parse_delimited(df, fields).collect()
    pairs = spark.createDataFrame([("1 ana",), ("2\t bo ",), (" 5 cy",), ("3",)], "line string")
    assert rows_of(R.parse_fixed_arity(pairs, ["id", "name"])) == [("1", "ana"), ("2", "bo")]


def test_put_generate_and_filter(spark):
    fams = spark.createDataFrame([("people", "info", 3)], "table_name string, family string, max_versions int")
    rows = spark.createDataFrame([(1, "Ana", 30000), (2, None, -1)], "id int, name string, money int")
    puts = C.put_cells(rows, "people", "id", {("info", "name"): "name", ("info", "money"): "money"}, 5, 100)
    assert len({r.seq for r in puts.collect()}) == 3
    wide = C.people_wide(C.latest_cells(puts, fams))
    assert rows_of(wide) == [("1", "Ana", None, 30000, None), ("2", None, None, -1, None)]
    gen = C.generate_rows(spark, "people", "row", 0, 1000, {("info", "name"): "name", ("info", "age"): None}, 7, 1)
    cells = C.latest_cells(gen, fams)
    assert cells.count() == 2000
    picked = C.filter_all(cells, [C.compare_key("<=", "row10"), F.col("qualifier") == "age"])
    assert sorted(r.row_key for r in picked.collect()) == ["row0", "row1", "row10"]
