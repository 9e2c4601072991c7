"""Streaming access-log ingest and traffic monitor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.logs import classify_lines, parse_access_log
from kiln.session import read_written
from kiln.sources.tables import SCHEMAS
from kiln.streaming.common import batch_partition_writer, file_stream, run_once, upsert_writer

HOURS = "window_start timestamp, hits bigint"


def _distinct_lines(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    """Arriving lines, each raw line once over the stream's whole life.

    The state remembers a digest of every line, so a repeat is dropped however
    late it comes.
    """
    lines = file_stream(spark, source, SCHEMAS["access_log_lines"], max_files_per_trigger)
    return lines.withColumn("digest", F.unhex(F.sha2("line", 256))).dropDuplicates(["digest"])


def run_log_ingest(spark: SparkSession, source: str, out: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Parse newly arrived lines, drop lines seen before, and write good
    records to ``out/records`` and bad ones to ``out/quarantine``."""
    distinct = _distinct_lines(spark, source, max_files_per_trigger)
    classified = classify_lines(distinct.select("line"))

    good_writer = batch_partition_writer(f"{out}/records")
    bad_writer = batch_partition_writer(f"{out}/quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            good_writer(batch.where(F.col("reason").isNull()).select(
                "ip", "date", F.col("status_int").alias("status"), "method", "url", "ts"), batch_id)
            bad_writer(batch.where(F.col("reason").isNotNull()).select("line", "reason"), batch_id)
        finally:
            batch.unpersist()

    query = (classified.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(write).trigger(availableNow=True).start())
    run_once(query)


def ingested_records(spark: SparkSession, out: str) -> DataFrame:
    return read_written(spark, f"{out}/records",
                        "ip string, date string, status int, method string, url string, ts timestamp")


def run_hourly_hits(spark: SparkSession, source: str, out: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Hits per event-time hour, updated as (late) lines arrive.

    Hour counts are kept in state without a watermark so lines arriving days
    late still correct their hour; each batch puts the changed hours in place of
    their earlier rows in the ``out`` table.
    """
    distinct = _distinct_lines(spark, source, max_files_per_trigger)
    parsed = parse_access_log(distinct.select("line")).where(F.col("ts").isNotNull())
    hourly = parsed.groupBy(F.window("ts", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("hits"))
    query = (hourly.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(upsert_writer(out, ["window_start"], HOURS))
             .trigger(availableNow=True).start())
    run_once(query)


def hourly_hits(spark: SparkSession, out: str) -> DataFrame:
    """``window_start, hits``: the current hour counts."""
    return read_written(spark, out, HOURS)
