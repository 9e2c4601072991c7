"""Figures of whole groups beside each of their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def with_group_total(rows: DataFrame, key: str, total: Column, name: str, folder: str) -> DataFrame:
    """``rows`` with ``total`` over all rows that share their ``key``, as column ``name``.

    Rows and totals are first stored in the new folder ``folder``: adaptive execution
    can split a join of two stored tables where one key holds very many rows, which
    it cannot do for a window.
    """
    def stored(table: DataFrame, part: str) -> DataFrame:
        table.write.parquet(f"{folder}/{part}")
        return rows.sparkSession.read.schema(table.schema).parquet(f"{folder}/{part}")

    kept = stored(rows, "rows")
    return kept.join(stored(kept.groupBy(key).agg(total.alias(name)), "totals"), key)
