"""A filter that spares most rows a join, so that their texts are never shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def may_be_in(ids: DataFrame, name: str, bits: int = 22) -> Column:
    """Whether a row's id can be among ``ids``: true for all that are, and for few others.

    Ids are hashed to one bit each of 2 ** ``bits``, which all tasks hold.
    """
    bit = F.shiftrightunsigned(F.xxhash64(name), 64 - bits)

    def in_word(of: Column) -> Column:
        return of.bitwiseAND(63).cast("int")

    words = (ids.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("id"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), in_word(F.col("bit")))).alias("word")))
    every = ids.sparkSession.range(1 << bits - 6).join(words, "id", "left").na.fill(0, ["word"])
    table = every.agg(F.sort_array(F.collect_list(F.struct("id", "word")))["word"]).scalar()
    return F.call_function("shiftright", F.get(table, F.shiftright(bit, 6)), in_word(bit)).bitwiseAND(1) == 1
