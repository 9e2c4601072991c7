"""Cells stored in key order, so that a page is read from the files that hold it.

Beside the cells lies one row per file with its first and last key and its number
of table rows. All cells of a row are in one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.session import read_written

CELLS = "row_key string, family string, qualifier string, ts bigint, value binary"
FILES = "file string, first_key string, last_key string, num bigint"


def write_sorted_cells(cells: DataFrame, folder: str) -> None:
    """Write cells and the list of their files to the new folder ``folder``."""
    cells.repartitionByRange("row_key").sortWithinPartitions("row_key", "family", "qualifier").write.parquet(f"{folder}/cells")
    per_row = read_sorted_cells(cells.sparkSession, folder).groupBy(F.input_file_name().alias("file"), "row_key").count()
    (per_row.groupBy("file").agg(F.min("row_key").alias("first_key"), F.max("row_key").alias("last_key"),
                                 F.count(F.lit(1)).alias("num")).write.parquet(f"{folder}/files"))


def read_sorted_cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_written(spark, f"{folder}/cells", CELLS)


def read_page(spark: SparkSession, folder: str, first_key: str, size: int) -> DataFrame:
    """The cells of the first ``size`` table rows from ``first_key`` on; only files that hold them are opened."""
    before = F.coalesce(F.sum("num").over(Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = read_written(spark, f"{folder}/files", FILES).where(F.col("last_key") >= first_key)
    # The first file may hold rows before the page, so it counts for one row only.
    held = files.withColumn("num", F.when(F.col("first_key") < first_key, 1).otherwise(F.col("num"))).withColumn("before", before)
    names = [row.file for row in held.where(F.col("before") < size).select("file").collect()]
    if not names:
        return spark.createDataFrame([], CELLS)
    cells = spark.read.schema(CELLS).parquet(*names).where(F.col("row_key") >= first_key)
    return cells.join(cells.select("row_key").distinct().orderBy("row_key").limit(size), "row_key", "left_semi")
