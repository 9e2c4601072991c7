"""Periods of the people table and repairs of a stored index, against plain computations."""

import os
import struct

import pytest

from kiln.operators.cell_history import periods
from kiln.plans import cells
from kiln.session import workspace
from kiln.sinks.entry_index import read_entries, remove_stale, write_entries
from tests.cell_model import latest, load, text
from tests.conftest import rows_of

CHANGE = "seq bigint, table_name string, row_key string, family string, qualifier string, ts bigint, op string, value binary"


def state_at(changes, families, ts):
    """name, age and money of one person at a time, None if the person has no cell then."""
    found = {key[2:]: bytes(r.value) for key, r in latest(changes[changes.ts <= ts], families).items()}
    if found:
        name, age, money = (found.get(("info", q)) for q in ("name", "age", "money"))
        return (None if name is None else text(name), None if age is None else text(age),
                struct.unpack(">i", money)[0] if money and len(money) == 4 else None)


def plain_periods(changes, families):
    rows = []
    for key, theirs in changes[changes.table_name == "people"].groupby("row_key"):
        before, times = None, sorted(set(theirs.ts))
        for ts in times:
            state = state_at(theirs, families, ts)
            if state != before:
                if before is not None:
                    rows[-1][2] = ts
                if state is not None:
                    rows.append([key, ts, None, *state])
            before = state
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_periods_equal_the_states_at_every_change(spark, data_dir, table_set):
    folder = os.path.join(data_dir, table_set)
    want, out = plain_periods(*load(folder)), workspace(spark, "history")
    assert want
    for _ in range(2):  # the second output replaces the first
        assert rows_of(cells.people_history(spark, folder, out)) == want


@pytest.mark.parametrize("block_ms", [1, 3, 1000])
def test_periods_run_on_over_blocks(spark, block_ms):
    def put(seq, ts, qualifier, value, family="info"):
        return seq, "people", "r", family, qualifier, ts, "put", bytearray(value)

    log = spark.createDataFrame([
        put(1, 1, "name", b"Ann"), put(2, 2, "bio", b"x", "data"), put(3, 9, "name", b"Ann"), put(4, 10, "age", b"7"),
        put(4, 10, "age", b"7"), put(5, 20, "money", b"\0\0\0\1"), put(6, 20, "name", b"Bo"), (7, "people", "r", None, None, 20, "delete_row", None),
        (8, "people", "r", None, None, 25, "delete_row", None), put(9, 30, "bio", b"y", "data"), put(10, 31, "money", b"\0\0\0\2"),
        put(11, 32, "money", b"odd length"), put(12, 33, "x", b"?", "undeclared")], CHANGE)
    families = spark.createDataFrame([("people", "info", 1), ("people", "data", 1)], "table_name string, family string, max_versions int")
    assert rows_of(periods(log, families, cells.PERSON, block_ms)) == sorted([
        ("r", 1, 10, "Ann", None, None), ("r", 10, 20, "Ann", "7", None), ("r", 30, 31, None, None, None),
        ("r", 31, 32, None, None, 2), ("r", 32, None, None, None, None)], key=repr)
    assert periods(log.limit(0), families, cells.PERSON, block_ms).count() == 0


def test_a_repair_leaves_each_current_value_once(spark):
    pairs, folder = "index_key string, row_key string", workspace(spark, "entries")
    write_entries(spark.createDataFrame([("7", "a"), ("8", "a"), ("7", "b"), ("9", "gone")], pairs), folder)
    current = spark.createDataFrame([("8", "a"), ("7", "b")], pairs)
    assert rows_of(remove_stale(spark, folder, current)) == [("7", "a", "8"), ("9", "gone", None)]
    assert rows_of(read_entries(spark, folder)) == [("7", "b"), ("8", "a")]
    assert rows_of(remove_stale(spark, folder, current)) == []
    assert rows_of(read_entries(spark, folder)) == [("7", "b"), ("8", "a")]
