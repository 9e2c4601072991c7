"""One lasting store through loads, puts, deletes and compactions."""

import os

from kiln.operators import cells as C
from kiln.plans import cells
from kiln.session import workspace
from kiln.sinks.cell_store import CellStore
from kiln.sinks.versions import new_version
from tests.conftest import rows_of

FAMILIES = "table_name string, family string, max_versions int"


def put(seq, key, ts, value, family="info"):
    return (seq, "people", key, family, "name", ts, "put", bytearray(value.encode()))


def names(store, fams):
    return {r.row_key: bytes(r.value).decode() for r in C.latest_cells(store.changes(), fams).collect()}


def test_writes_add_up_and_survive_compaction(spark):
    fams = spark.createDataFrame([("people", "info", 1)], FAMILIES)
    store = CellStore(spark, workspace(spark, "store_test"))
    log = spark.createDataFrame([put(7, "a", 1, "Ann"), put(7, "a", 1, "Ann"), put(9, "b", 1, "Bob"), put(8, "c", 1, "x", "extra")],
                                C.CHANGE_SCHEMA)
    store.load(log, fams)
    store.load(log, fams)
    assert [r.seq for r in store.changes().orderBy("seq").collect()] == [7, 9]
    assert [tuple(r) for r in store.rejected().collect()] == [(8, "people", "c", "undeclared_family")]

    new = spark.createDataFrame([put(0, "a", 2, "Zoe"), put(0, "a", 2, "Ada"), put(0, "d", 2, "Dan")], C.CHANGE_SCHEMA).drop("seq")
    assert sorted(r.seq for r in store.add(new).collect()) == [10, 11, 12]
    store.add(C.row_deletes_for(spark, "people", ["b"], 5))
    want = {"a": "Zoe", "d": "Dan"}
    assert names(store, fams) == want and store.last_seq() == 13

    before = store.changes()
    store.compact(fams)
    assert names(store, fams) == want and store.changes().count() == 2 and before.count() == 6
    store.load(log, fams)  # known changes stay gone, though their cells were compacted away
    assert names(store, fams) == want and store.rejected().count() == 1
    assert [r.seq for r in store.add(new.limit(1)).collect()] == [14]
    store.compact(fams)
    assert store.last_seq() == 14


def test_an_unfinished_compaction_changes_nothing(spark):
    fams = spark.createDataFrame([("people", "info", 1)], FAMILIES)
    store = CellStore(spark, workspace(spark, "store_test"))
    store.load(spark.createDataFrame([put(1, "a", 1, "Ann")], C.CHANGE_SCHEMA), fams)
    spark.range(3).write.parquet(f"{new_version(store.folder)}/changes")
    assert names(store, fams) == {"a": "Ann"}


def test_maintenance_runs_again_on_the_same_store(spark, data_dir):
    folder, store = os.path.join(data_dir, "odd"), workspace(spark, "store_test")
    first = rows_of(cells.maintain_people_table(spark, folder, store=store))
    assert first and rows_of(cells.maintain_people_table(spark, folder, store=store)) == first
    stored = CellStore(spark, store).changes()
    assert stored.count() == stored.select("seq").distinct().count()


def test_changes_turn_one_state_into_the_other(spark, data_dir):
    folder, times = os.path.join(data_dir, "odd"), (1773000000000, 1774500000000)

    def state(time):
        found = C.latest_cells(cells.changes(spark, folder, "people").where(f"ts <= {time}"), cells.families(spark, folder))
        return {(r.row_key, r.family, r.qualifier): bytes(r.value) for r in found.collect()}

    rows, values = cells.people_changes_between(spark, folder, *times).collect(), state(times[0])
    assert {r.change for r in rows} == {"added", "changed", "removed"}
    for r in rows:
        key = (r.row_key, r.family, r.qualifier)
        assert values.pop(key, None) == (None if r.old_value is None else bytes(r.old_value))
        if r.new_value is not None:
            values[key] = bytes(r.new_value)
    assert values == state(times[1])
