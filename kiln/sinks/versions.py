"""Outputs that are replaced as a whole.

Every write makes a new folder under the output's own; readers take the newest
complete one. A failed write thus leaves the earlier output in place, and
nothing is removed while someone may still read it.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from kiln.session import read_written


def new_version(folder: str) -> str:
    """Where the output's next version goes. It counts once it holds the file _SUCCESS."""
    return f"{folder}/version-{time.time_ns():020d}"


def newest_version(spark: SparkSession, folder: str) -> str | None:
    """The newest complete version in ``folder``, None if there is none."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = [found.getPath() for found in fs.listStatus(path)] if fs.exists(path) else []
    return max((str(version) for version in versions if fs.exists(hadoop.Path(version, "_SUCCESS"))), default=None)


def write_version(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` as the newest version of the output in ``folder``."""
    rows.write.parquet(new_version(folder))


def read_newest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows of the newest complete version in ``folder``."""
    version = newest_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"{folder} holds no complete output")
    return read_written(spark, version, schema)
