"""The states that the rows of a wide-column table went through over time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.cells import valid_puts

#: Column of the history -> family, qualifier and decoding of its cell.
Fields = dict[str, tuple[str, str, Callable[[Column], Column]]]
DAY_MS = 86_400_000


def moments(changes: DataFrame, families: DataFrame, fields: Fields) -> DataFrame:
    """``row_key, ts, alive`` and the fields, one row for each time at which a row changed.

    A field is a struct of its new ``value``, or NULL where that time left it as it
    was. A delete ends the row together with all that was put at the same time.
    """
    puts = valid_puts(changes, families).select("row_key", "ts", "family", "qualifier", "seq", "value", F.lit(False).alias("deletes"))
    deletes = changes.where(F.col("op") == "delete_row").select("row_key", "ts", F.lit(True).alias("deletes"))
    newest = [F.max(F.when((F.col("family") == family) & (F.col("qualifier") == qualifier), F.struct("seq", "value"))).alias(name)
              for name, (family, qualifier, _) in fields.items()]
    per_time = (puts.unionByName(deletes, allowMissingColumns=True)
                .groupBy("row_key", "ts").agg((~F.max("deletes")).alias("alive"), *newest))
    return per_time.select("row_key", "ts", "alive", *[
        F.when(~F.col("alive") | F.col(name).isNotNull(), F.struct(decode(F.when(F.col("alive"), F.col(name)["value"])).alias("value"))).alias(name)
        for name, (_, _, decode) in fields.items()])


def periods(changes: DataFrame, families: DataFrame, fields: Fields, block_ms: int = DAY_MS) -> DataFrame:
    """``row_key, valid_from, valid_to`` and the fields: each period in which a row was there and its fields stayed the same.

    ``changes`` are those of one table; ``valid_to`` is NULL for a period that lasts.
    Time is cut into blocks of ``block_ms``, and only one summary of each block
    passes on to the next, so a row that changes all the time is not left to one task.
    """
    times = moments(changes, families, fields).withColumn("block", F.floor(F.col("ts") / block_ms))
    in_block = Window.partitionBy("row_key", "block").orderBy("ts")
    blocks = Window.partitionBy("row_key").orderBy("block")

    parts, earlier = ["alive", *fields], blocks.rowsBetween(Window.unboundedPreceding, -1)
    ends = times.groupBy("row_key", "block").agg(
        *[F.max_by(part, F.when(F.col(part).isNotNull(), F.col("ts"))).alias(part) for part in parts])
    before = ends.select("row_key", "block", *[F.last(part, ignorenulls=True).over(earlier).alias(f"{part}_before") for part in parts])

    known = in_block.rowsBetween(Window.unboundedPreceding, 0)
    now = [F.coalesce(F.last(name, ignorenulls=True).over(known), f"{name}_before")["value"].alias(name) for name in fields]
    then = [F.col(f"{name}_before")["value"].alias(name) for name in fields]
    states = times.join(before, ["row_key", "block"]).select(
        "row_key", "block", "ts", F.struct("alive", *now).alias("state"),
        F.struct(F.col("alive_before").alias("alive"), *then).alias("state_before"))
    previous = F.coalesce(F.lag("state").over(in_block), "state_before")
    turns = states.withColumn("previous", previous).where(~F.col("state").eqNullSafe(F.col("previous")))

    first = turns.groupBy("row_key", "block").agg(F.min("ts").alias("first"))
    later = first.select("row_key", "block", F.lead("first").over(blocks).alias("later"))
    return (turns.join(later, ["row_key", "block"])
            .select("row_key", F.col("ts").alias("valid_from"), F.coalesce(F.lead("ts").over(in_block), "later").alias("valid_to"), "state.*")
            .where("alive").drop("alive"))
