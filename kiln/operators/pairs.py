"""Whitespace-separated two-field records and their Parquet forms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.functions.fields import field, int32, whitespace_fields
from kiln.functions.text import base_name

PEOPLE_SCHEMA = "id int, name string"
NESTED_SCHEMA = "city string, ip string, time array<struct<ttl:int,ttl2:string>>"


def parse_pairs(lines: DataFrame, keep: tuple[str, ...] = ("file_path",)) -> DataFrame:
    """``*keep, f1, f2`` of lines with exactly two whitespace-separated fields."""
    df = lines.select(*keep, whitespace_fields("line").alias("_p"))
    return (df.where(F.size("_p") == 2)
            .select(*keep, field("_p", 0).alias("f1"), field("_p", 1).alias("f2")))


def lines_named(lines: DataFrame, prefix: str) -> DataFrame:
    """Rows of files whose base name starts with ``prefix``."""
    return lines.where(base_name("file_path").startswith(prefix))


def people_records(lines: DataFrame) -> DataFrame:
    """``file_path, line, f1, f2, id``: two-field 'id name' lines with the id read as int (or NULL)."""
    return parse_pairs(lines, keep=("file_path", "line")).withColumn("id", int32("f1"))


def good_people(lines: DataFrame) -> DataFrame:
    """``id, name`` of lines whose id is a 32-bit integer."""
    return people_records(lines).where(F.col("id").isNotNull()).select(
        "id", F.col("f2").alias("name"))


def bad_people(lines: DataFrame) -> DataFrame:
    """``file_path, line``: two-field lines, as they are, whose id is not a 32-bit integer."""
    return people_records(lines).where(F.col("id").isNull()).select("file_path", "line")


def seeded_int(seed: int, salt: str, modulus: int, *cols) -> F.Column:
    """A pseudo-random int in [0, modulus) derived from the row's values.

    It depends only on the seed and the row, never on partitioning or order.
    """
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), *cols), F.lit(modulus)).cast("int")


def nested_records(lines: DataFrame, seed: int = 42) -> DataFrame:
    """``city, ip, time``: 'city ip' lines with one ``time`` element holding a
    random ``ttl`` in 1..9 and ``ttl2`` in '0_a'..'8_a'."""
    pairs = parse_pairs(lines, keep=("file_path", "line"))
    ttl = seeded_int(seed, "ttl", 9, "file_path", "line") + 1
    ttl2 = F.concat(seeded_int(seed, "ttl2", 9, "file_path", "line").cast("string"), F.lit("_a"))
    return pairs.select(F.col("f1").alias("city"), F.col("f2").alias("ip"),
                        F.array(F.struct(ttl.cast("int").alias("ttl"),
                                         ttl2.alias("ttl2"))).alias("time"))


def project_nested(records: DataFrame) -> DataFrame:
    """``city, ip, ttl, ttl2`` from the first ``time`` element (NULL if empty)."""
    first = F.get(F.col("time"), 0)
    return records.select("city", "ip", first["ttl"].alias("ttl"), first["ttl2"].alias("ttl2"))
