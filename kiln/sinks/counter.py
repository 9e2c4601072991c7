"""Run-keyed counters in an external SQL table.

A counter table holds one ``(counter_id, run_id, delta)`` row per finished
run; a counter's value is the sum of its deltas. Publishing a run that is
already recorded adds nothing, so a retried job never counts twice (for a
single writer per counter). The table is either a catalog table or a JDBC
table; write errors propagate and fail the job.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import workspace

COUNTER_SCHEMA = "counter_id string, run_id string, delta bigint"


@dataclass
class CounterTable:
    """Where counters live: a catalog table name, or a JDBC url and table."""

    table: str
    jdbc_url: str | None = None
    jdbc_properties: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.jdbc_url:
            return spark.read.jdbc(self.jdbc_url, self.table, properties=self.jdbc_properties)
        return spark.table(self.table)

    def append(self, rows: DataFrame) -> None:
        if self.jdbc_url:
            rows.write.mode("append").jdbc(self.jdbc_url, self.table, properties=self.jdbc_properties)
        else:
            rows.write.insertInto(self.table)


def create_catalog_counter(spark: SparkSession, table: str, location: str) -> CounterTable:
    """Create (if missing) a Parquet-backed catalog counter table at ``location``."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({COUNTER_SCHEMA}) USING parquet "
              f"LOCATION '{location}'")
    return CounterTable(table)


def new_counter(spark: SparkSession) -> CounterTable:
    """An empty counter table in a new folder of the session's shared folder."""
    location = workspace(spark, "counters")
    return create_catalog_counter(spark, "kiln_counters_" + location.rsplit("-", 1)[-1], location)


def publish_runs(spark: SparkSession, counter: CounterTable, counter_id: str, deltas: DataFrame) -> None:
    """Record ``deltas`` (run_id, delta) of all runs that are not yet recorded."""
    seen = counter.read(spark).where(F.col("counter_id") == counter_id).select("run_id")
    counter.append(deltas.join(seen, "run_id", "left_anti").select(
        F.lit(counter_id).alias("counter_id"), "run_id", F.col("delta").cast("bigint").alias("delta")))


def publish(spark: SparkSession, counter: CounterTable, counter_id: str, run_id: str,
            value: DataFrame) -> DataFrame:
    """Record ``value`` (a one-row, one-column DataFrame) as the run's delta
    unless the run is already recorded; return ``counter_id, total``."""
    publish_runs(spark, counter, counter_id,
                 value.select(F.lit(run_id).alias("run_id"), F.col(value.columns[0]).alias("delta")))
    return total(spark, counter, counter_id)


def total(spark: SparkSession, counter: CounterTable, counter_id: str) -> DataFrame:
    rows = counter.read(spark).where(F.col("counter_id") == counter_id)
    return rows.groupBy("counter_id").agg(F.sum("delta").cast("bigint").alias("total"))
