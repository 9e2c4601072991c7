"""Cell resolution on the hand-built change log of the fixtures, family
``info`` limited to 3 versions."""

import pytest
from pyspark.sql import functions as F
from kiln.operators import cells as C
from tests.conftest import rows_of

CHANGES = [
    (1, 1, "put", "row1", "name", "Ana"), (2, 1, "put", "row1", "age", "31"),
    (3, 2, "put", "row1", "age", "32"), (4, 3, "put", "row1", "age", "33"),
    (5, 4, "put", "row1", "age", "39"), (6, 4, "put", "row1", "age", "40"),
    (7, 5, "put", "row100", "age", "40"), (8, 6, "put", "row3", "age", "25"),
    (9, 6, "delete_row", "row3", None, None), (10, 7, "put", "row3", "name", "Dan"),
]


@pytest.fixture(scope="module")
def log(spark):
    rows = [(seq, "people", key, "info" if op == "put" else None, qual, ts, op,
             bytearray(val.encode()) if val is not None else None)
            for seq, ts, op, key, qual, val in CHANGES]
    # The change with seq 6 is delivered twice.
    rows.append(rows[5])
    return spark.createDataFrame(rows, C.CHANGE_SCHEMA)


@pytest.fixture(scope="module")
def fams(spark):
    return spark.createDataFrame([("people", "info", 3), ("people", "data", 1)],
                                 "table_name string, family string, max_versions int")


def seqs(df):
    return sorted(r.seq for r in df.collect())


def test_latest_and_versions(log, fams):
    assert seqs(C.latest_cells(log, fams)) == [1, 6, 7, 10]
    # row1 age keeps ts 4, 3 and 2 (seq 6 wins the tie at ts 4); row3's age is deleted.
    assert seqs(C.resolve_versions(log, fams)) == [1, 3, 4, 6, 7, 10]
    assert seqs(C.resolve_versions(log, fams, versions=1)) == [1, 6, 7, 10]
    five = fams.withColumn("max_versions", F.lit(5))
    assert seqs(C.resolve_versions(log, five)) == [1, 2, 3, 4, 6, 7, 10]


def test_key_and_value_predicates(log, fams):
    cells = C.latest_cells(log, fams)
    assert sorted({r.row_key for r in cells.where(C.key_range("row1", "row23")).collect()}) == ["row1", "row100"]
    assert sorted({r.row_key for r in cells.where(C.compare_key(">", "row23")).collect()}) == ["row3"]
    assert seqs(cells.where(C.value_contains("AN"))) == [1, 10]
    assert seqs(cells.where(C.value_contains("31"))) == []


def test_wide_page_batches_and_index(spark, log, fams):
    cells = C.latest_cells(log, fams)
    wide = rows_of(C.select_columns(cells, [("info", "name", "name"), ("info", "age", "age")]))
    assert wide == [("row1", "Ana", "40"), ("row100", None, "40"), ("row3", "Dan", None)]
    named = cells.where(C.column_filter([("info", "name")]))
    assert sorted({r.row_key for r in C.scan_page(named, "\x00\x00\x00\x01", 2).collect()}) == ["row1", "row3"]
    chunks = {(r.row_key, r.qualifier): r.chunk for r in C.scan_batched(cells, 1).collect()}
    assert chunks[("row1", "age")] == 0 and chunks[("row1", "name")] == 1
    index = C.secondary_index(cells, "info", "age")
    assert rows_of(index.select("index_key", "row_key")) == [("40", "row1"), ("40", "row100")]
    assert rows_of(C.latest_writer(index)) == [("40", "row100")]


def test_delete_then_revive(spark, log, fams):
    later = spark.createDataFrame(
        [(11, "people", "row1", None, None, 10, "delete_row", None),
         (12, "people", "row1", "info", "name", 11, "put", bytearray(b"Eve"))], C.CHANGE_SCHEMA)
    cells = C.latest_cells(log.unionByName(later), fams)
    assert rows_of(cells.where(F.col("row_key") == "row1").select("qualifier", "value")) == [("name", b"Eve")]


def test_bad_changes_and_ingest(spark, log, fams):
    bad = spark.createDataFrame([
        (20, "people", "r", "extra", "x", 1, "put", bytearray(b"v")),
        (21, "people", "r", "info", None, 1, "put", bytearray(b"v")),
        (22, "people", "r", None, None, 1, "truncate", None),
        (23, "people", "r", "Info", "x", 1, "put", bytearray(b"v")),
    ], C.CHANGE_SCHEMA)
    reasons = {r.seq: r.reason for r in C.rejected_changes(log.unionByName(bad), fams).collect()}
    assert reasons == {20: "undeclared_family", 21: "missing_field", 22: "bad_op", 23: "undeclared_family"}
    assert seqs(C.accepted_changes(log.unionByName(bad), fams)) == list(range(1, 11))
