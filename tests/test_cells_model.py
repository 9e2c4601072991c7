"""Cell jobs without SQL, checked against the direct model."""

import os
import struct

import pytest

from kiln.plans import cells
from tests.cell_model import latest, load, text
from tests.conftest import rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table_set(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    changes, families = load(folder)
    return folder, latest(changes, families)


def people(best):
    return {k: v for k, v in best.items() if k[0] == "people"}


def test_select_columns(spark, table_set):
    folder, best = table_set
    want = {}
    for (t, rk, f, q), r in people(best).items():
        if f == "info" and q in ("name", "age"):
            want.setdefault(rk, {})[q] = text(r.value)
    expected = sorted(((rk, d.get("name"), d.get("age")) for rk, d in want.items()), key=repr)
    assert rows_of(cells.select_columns(spark, folder)) == expected


def test_filter_value_contains(spark, table_set):
    folder, best = table_set
    expected = sorted(((rk, f, q, r.ts, bytes(r.value)) for (t, rk, f, q), r in best.items()
                       if t == "t1" and "an" in text(r.value).lower()), key=repr)
    assert rows_of(cells.filter_value_contains(spark, folder)) == expected


def test_secondary_index_and_latest_writer(spark, table_set):
    folder, best = table_set
    ages = {rk: r for (t, rk, f, q), r in people(best).items() if (f, q) == ("info", "age")}
    expected = sorted(((text(r.value), rk) for rk, r in ages.items()), key=repr)
    assert rows_of(cells.secondary_index(spark, folder)) == expected
    last = {}
    for rk, r in ages.items():
        key = text(r.value)
        if key not in last or (r.ts, r.seq) > last[key][0]:
            last[key] = ((r.ts, r.seq), rk)
    assert rows_of(cells.secondary_index_latest(spark, folder)) == sorted(
        ((k, v[1]) for k, v in last.items()), key=repr)


def test_rows_by_indexed_value(spark, table_set):
    folder, best = table_set
    p = people(best)
    expected = []
    for (t, rk, f, q), r in p.items():
        if (f, q) == ("info", "age") and text(r.value) in ("18", "42"):
            name = p.get((t, rk, "info", "name"))
            expected.append((rk, text(r.value), text(name.value) if name is not None else None))
    assert rows_of(cells.rows_by_indexed_value(spark, folder)) == sorted(expected, key=repr)


def test_people_wide_view(spark, table_set):
    folder, best = table_set
    rows = {}
    for (t, rk, f, q), r in people(best).items():
        rows.setdefault(rk, {})[(f, q)] = bytes(r.value)
    expected = []
    for rk, d in rows.items():
        age_text = text(d[("info", "age")]) if ("info", "age") in d else None
        age = None
        if age_text is not None and age_text.lstrip("-").isdigit() and age_text.lstrip("-").isascii():
            n = int(age_text)
            age = n if -2**31 <= n < 2**31 else None
        money = d.get(("info", "money"))
        money = struct.unpack(">i", money)[0] if money is not None and len(money) == 4 else None
        expected.append((rk, text(d[("info", "name")]) if ("info", "name") in d else None, age, money,
                         text(d[("data", "bio")]) if ("data", "bio") in d else None))
    assert rows_of(cells.people_wide_view(spark, folder)) == sorted(expected, key=repr)


def test_scan_cells_nested(spark, table_set):
    folder, best = table_set
    rows = {}
    for (t, rk, f, q), r in people(best).items():
        rows.setdefault(rk, {}).setdefault(f, {})[q] = {r.ts: bytes(r.value)}
    got = {r["row_key"]: {f: {q: {ts: bytes(v) for ts, v in m.items()} for q, m in qs.items()}
                          for f, qs in r["cells"].items()}
           for r in cells.scan_cells_nested(spark, folder).collect()}
    assert got == rows
