"""Folders of text files.

Spark's text source splits lines at LF, CR LF and lone CR, adds no empty line
for a final line end and reads nothing from an empty file, which is exactly the
line model of the corpus jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SMALL_FILE_BYTES = 2 * 1024 * 1024


def _raw_name(escaped: Column) -> Column:
    """Undo percent-escapes; a plus sign in a path is a plus sign, not a space."""
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))


def hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths under ``folder`` that Spark's file readers pass over without a word.

    These are files whose name, or a folder's above them, starts with ``_`` or
    ``.``; markers and checksums of Spark's own writers are left out. Rename
    such files before a read that must be complete.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    top = len(str(fs.makeQualified(path)).rstrip("/")) + 1
    files, found = fs.listFiles(path, True), []
    while files.hasNext():
        name = str(files.next().getPath())
        parts = name[top:].split("/")
        if any(p.startswith(("_", ".")) for p in parts) and parts[-1] != "_SUCCESS" and not parts[-1].endswith(".crc"):
            found.append(name)
    return sorted(found)


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of every file under ``paths``: ``line``."""
    return spark.read.text(paths).withColumnRenamed("value", "line")


def read_lines_with_source(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines tagged with their file: ``file_path, file_name, line``.

    ``_metadata.file_path`` is a URI with percent-escapes, so the base name is
    decoded back to the raw name.
    """
    df = spark.read.text(paths)
    return df.select(
        _raw_name(F.col("_metadata.file_path")).alias("file_path"),
        _raw_name(F.col("_metadata.file_name")).alias("file_name"),
        F.col("value").alias("line"),
    )


def read_small_files(spark: SparkSession, root: str, max_bytes: int = SMALL_FILE_BYTES,
                     name_contains: str = "txt") -> DataFrame:
    """Small files of a folder tree with their size and whole text.

    Names and sizes are pruned from the file listing, so only the contents of
    selected files are read: ``file_path, file_name, size, text``.
    """
    df = (spark.read.format("binaryFile")
          .option("recursiveFileLookup", "true")
          .option("pathGlobFilter", f"*{name_contains}*")
          .load(root))
    df = df.where((F.col("length") > 0) & (F.col("length") < max_bytes))
    return df.select(
        F.col("path").alias("file_path"),
        F.substring_index(F.col("path"), "/", -1).alias("file_name"),
        F.col("length").alias("size"),
        F.col("content").cast("string").alias("text"),
    )
