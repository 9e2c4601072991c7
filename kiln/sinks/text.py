"""Text outputs, one record per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions.text import initial_bucket


def as_text(df: DataFrame, cols: list[str | Column], sep: str = "\t") -> DataFrame:
    """``value``: the columns rendered as text and joined by ``sep``."""
    rendered = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return df.select(F.concat_ws(sep, *rendered).alias("value"))


def write_text(df: DataFrame, path: str, cols: list[str | Column] | None = None,
               sep: str = "\t", mode: str = "errorifexists") -> None:
    """Write ``cols`` (default: all columns) as ``sep``-joined lines.

    ``mode='errorifexists'`` fails when the output exists, as a batch job's
    output folder must be new; ``'overwrite'`` replaces an earlier output.
    """
    as_text(df, cols or df.columns, sep).write.mode(mode).text(path)


def write_sorted_text(df: DataFrame, path: str, value: Column, order: list[Column],
                      mode: str = "errorifexists") -> None:
    """Write a globally sorted text output.

    The rows are range-partitioned on ``order`` and sorted within each part,
    so part files taken in name order form one sorted sequence without any
    single-task step.
    """
    (df.select(value.alias("value"), *[o.alias(f"_o{i}") for i, o in enumerate(order)])
       .repartitionByRange(*[F.col(f"_o{i}") for i in range(len(order))])
       .sortWithinPartitions(*[F.col(f"_o{i}") for i in range(len(order))])
       .select("value").write.mode(mode).text(path))


def write_by_initial(counts: DataFrame, path: str, key: str = "word", value: str = "cnt",
                     pivot: str = "m", mode: str = "errorifexists") -> None:
    """Write ``key TAB value`` lines split into ``bucket=0`` and ``bucket=1``
    outputs by the key's initial, each sorted by key in byte order."""
    out = counts.select(
        initial_bucket(key, pivot).alias("bucket"), F.col(key).alias("_k"),
        F.concat_ws("\t", F.col(key), F.col(value).cast("string")).alias("value"))
    (out.repartitionByRange("bucket", "_k").sortWithinPartitions("bucket", "_k")
        .select("bucket", "value").write.mode(mode).partitionBy("bucket").text(path))


def read_key_counts(spark, path: str, key: str = "word", value: str = "cnt"):
    """Read back a ``key TAB count`` text output (keys may hold tabs)."""
    df = spark.read.text(path)
    pattern = r"(?s)^(.*)\t(-?[0-9]+)$"
    cols = [F.regexp_extract("value", pattern, 1).alias(key),
            F.regexp_extract("value", pattern, 2).cast("bigint").alias(value)]
    if "bucket" in df.columns:
        cols.append(F.col("bucket").cast("int").alias("bucket"))
    return df.select(*cols)
