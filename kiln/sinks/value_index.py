"""An index that finds cells by any text inside their values, ignoring case.

Every place in a value gives a gram: the three characters from there on, fewer at
the end. A text of three or more characters can only be in a cell that has all its
grams, a shorter one in a cell with a gram that starts with it. The cells found
this way are checked against their values, and no others are read.

Cells are numbered in order of their keys and stored in blocks of numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.cellbytes import text_value
from kiln.operators import cells as C
from kiln.operators.ordering import number_rows
from kiln.session import read_written

GRAM = 3
CELLS = "table_name string, row_key string, family string, qualifier string, ts bigint, value binary, cell bigint, block bigint"
GRAMS = "gram string, cell bigint, block bigint"


def grams_of(cells: DataFrame) -> DataFrame:
    """``gram, cell, block``: the distinct grams of every value."""
    letters = cells.select("cell", "block", F.split(F.lower(text_value("value")), "").alias("letters"))
    grams = F.col("letters")
    for further in range(2, GRAM + 1):
        grams = F.zip_with(grams, F.slice("letters", further, F.greatest(F.size("letters"), F.lit(1))),
                           lambda gram, letter: F.concat_ws("", gram, letter))
    return letters.select(F.explode(F.array_distinct(grams)).alias("gram"), "cell", "block").where("gram <> ''")


def write_value_index(cells: DataFrame, folder: str, cells_in_block: int = 1_000_000) -> None:
    """Write the index of latest cells to the new folder ``folder``."""
    numbered = number_rows(cells.select(*C.CELL_KEY, "ts", "value"), [F.asc(name) for name in C.CELL_KEY], "cell")
    (numbered.withColumn("block", F.floor(F.col("cell") / cells_in_block)).write.partitionBy("block").parquet(f"{folder}/cells"))
    (grams_of(read_written(cells.sparkSession, f"{folder}/cells", CELLS)).repartitionByRange("gram", "cell")
     .sortWithinPartitions("gram", "cell").write.parquet(f"{folder}/grams"))


def search_values(spark: SparkSession, folder: str, texts: tuple[str, ...]) -> DataFrame:
    """``text`` and the cells whose value contains it, ignoring case, for each of ``texts``."""
    lowered = {text: text.lower() for text in texts}
    if not all(lowered.values()):
        raise ValueError("a search text must not be empty")
    wanted, starts = [], F.lit(False)
    for text, letters in lowered.items():
        grams = {letters[at:at + GRAM] for at in range(max(1, len(letters) - GRAM + 1))}
        wanted += [(text, letters, gram, len(grams)) for gram in grams]
        starts = starts | (F.col("gram").startswith(letters) if len(letters) < GRAM else F.col("gram").isin(sorted(grams)))
    asked = spark.createDataFrame(wanted, "text string, lowered string, wanted string, n_grams int")
    # Grams are at most GRAM characters long, so a full one starts with itself only.
    found = (read_written(spark, f"{folder}/grams", GRAMS).where(starts)
             .join(F.broadcast(asked), F.col("gram").startswith(F.col("wanted")))  # one row per gram of the search
             .groupBy("text", "lowered", "n_grams", "block", "cell").agg(F.count_distinct("wanted").alias("held"))
             .where("held = n_grams"))
    cells = read_written(spark, f"{folder}/cells", CELLS)
    return (found.join(cells, ["block", "cell"]).where(F.lower(text_value("value")).contains(F.col("lowered")))
            .select("text", *C.CELL_KEY, "ts", "value"))
