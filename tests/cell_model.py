"""A direct, single-machine model of the cell resolution rules, used to check
the Spark jobs that have no SQL statement."""

import pandas as pd


def load(folder):
    changes = pd.read_parquet(f"{folder}/cell_changes.parquet")
    families = pd.read_parquet(f"{folder}/cell_families.parquet")
    return changes, families


def latest(changes, families):
    declared = {(t, f) for t, f in zip(families.table_name, families.family)}
    once = {}
    for r in changes.itertuples(index=False):
        once[r.seq] = r
    deletes = {}
    puts = []
    for r in once.values():
        if r.op == "delete_row":
            key = (r.table_name, r.row_key)
            deletes[key] = max(deletes.get(key, r.ts), r.ts)
        elif (r.op == "put" and r.family is not None and r.qualifier is not None
              and r.value is not None and (r.table_name, r.family) in declared):
            puts.append(r)
    best = {}
    for r in puts:
        if (r.table_name, r.row_key) in deletes and deletes[(r.table_name, r.row_key)] >= r.ts:
            continue
        key = (r.table_name, r.row_key, r.family, r.qualifier)
        if key not in best or (r.ts, r.seq) > (best[key].ts, best[key].seq):
            best[key] = r
    return best


def text(value):
    return bytes(value).decode("utf-8", errors="replace")
