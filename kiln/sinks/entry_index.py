"""A stored index of the values of one column, which can be checked and repaired.

The index is a folder of versions, each sorted by value. A repair writes a new one
that keeps its stale entries apart; readers take it once it is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.sinks.versions import new_version, read_newest

STORED = "index_key string, row_key string, current_key string, stale boolean"


def _write(entries: DataFrame, folder: str) -> None:
    order = ("stale", "index_key", "row_key")
    (entries.repartitionByRange(*order).sortWithinPartitions(*order)
     .write.partitionBy("stale").parquet(new_version(folder)))


def write_entries(entries: DataFrame, folder: str) -> None:
    """Write ``index_key, row_key`` pairs as the newest version of the index in ``folder``."""
    _write(entries.select("index_key", "row_key", F.lit(None).cast("string").alias("current_key"), F.lit(False).alias("stale")), folder)


def read_entries(spark: SparkSession, folder: str) -> DataFrame:
    """``index_key, row_key`` of the newest complete version."""
    return read_newest(spark, folder, STORED).where("NOT stale").select("index_key", "row_key")


def remove_stale(spark: SparkSession, folder: str, current: DataFrame) -> DataFrame:
    """Take entries out of the index whose row has another value by now, or none, and return them.

    ``current`` holds each row's value as ``index_key, row_key``. Returns
    ``index_key, row_key, current_key``.
    """
    now = current.select("row_key", F.col("index_key").alias("current_key"))
    judged = (read_entries(spark, folder).join(now, "row_key", "left")
              .withColumn("stale", ~F.col("index_key").eqNullSafe(F.col("current_key"))))
    _write(judged.select("index_key", "row_key", F.when(F.col("stale"), F.col("current_key")).alias("current_key"), "stale"), folder)
    return read_newest(spark, folder, STORED).where("stale").drop("stale")
