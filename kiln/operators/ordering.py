"""Global row positions without a single-task step.

Rows are range-partitioned and sorted once. Each row then knows its place in its
range, and each range learns its offset from the sizes of the ranges before it
(one small row per partition). A row id as the last sort column spreads rows
that are equal in every column over as many ranges as they need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.session import shared_root

#: monotonically_increasing_id() holds the partition above this bit and the row below it.
PARTITION_BIT = 33


def number_rows(df: DataFrame, order: list[Column], pos_col: str = "pos",
                partitions: int | None = None) -> DataFrame:
    """Rows of ``df`` with ``pos_col``: their 1-based position in ``order``.

    ``order`` is completed with all columns as tie-breakers; rows equal in
    every column are interchangeable, so the numbering is fully determined up
    to identical rows. The sorted rows are checkpointed to the session's
    checkpoint folder, so that recomputation after an executor loss sees the
    same ranges.
    """
    full = [*order, *(F.col(c).asc() for c in df.columns), F.col("_id").asc()]
    tagged = df.withColumn("_id", F.monotonically_increasing_id())
    # Without an explicit count, adaptive execution may merge adjacent ranges;
    # merged ranges keep their order, so partition ids stay in sort order.
    spread = tagged.repartitionByRange(partitions, *full) if partitions else tagged.repartitionByRange(*full)
    shared_root(df.sparkSession)
    place = F.monotonically_increasing_id()
    ranged = (spread.sortWithinPartitions(*full).drop("_id")
              .withColumn("_range", F.shiftright(place, PARTITION_BIT))
              .withColumn("_row", place.bitwiseAND((1 << PARTITION_BIT) - 1)).checkpoint())
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
               .select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    return (ranged.join(F.broadcast(offsets), "_range")
            .select(*df.columns, (F.col("_offset") + F.col("_row") + 1).alias(pos_col)))
