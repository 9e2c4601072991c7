"""Mixing of whole documents to target weights by apportioned blocks of words.

The Sainte-Laguë method hands the mix's blocks of equally many words to the
sources by highest quotients, and each source's blocks to its shards in the same way.
A shard lays its documents end to end in a seeded order and takes those that lie
within its blocks. Where the blocks end inside a document, others of fitting sizes
fill the gap, so every document is taken whole. A source that must repeat takes all
its documents once or twice and the rest from that order.

Shards grow in number and in size with the square root of their source, so neither one
shard nor the list of them gets large. Choosing needs ids and sizes alone; texts are
read once more and never shuffled, unless there are too many shards to copy to all tasks.
Rows with equal id and size go in or stay out together. A null source is a source of its
own; a document without words takes nothing; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.sources.tables import read_table

WHITE = r"[\x20\x09-\x0D]+"
#: Weights of the sources in order of name, over and over; a null source comes last.
WEIGHTS = (5.0, 2.0, 1.0)
#: The most rows of a table that is copied to all tasks; a row takes at most about a kilobyte.
COPIED = 50_000


def word_count(text: Column) -> Column:
    """How many runs of other signs than ASCII white space the text has; null has none."""
    return F.coalesce(F.size(F.array_remove(F.split(text, WHITE), "")), F.lit(0)).cast("bigint")


def apportion(parties: DataFrame, key: str, votes: str, seats: str, within: list[str]) -> DataFrame:
    """Add ``quota``: the seats of each party by the Sainte-Laguë method.

    ``seats`` holds the number to give out in each group of ``within``. Seats go
    to the highest quotients votes / (2k + 1), ties to the smaller key. All but
    about two seats a party are certain beforehand, since rounding with a
    somewhat larger divisor gives too few and with a smaller one too many; only
    the quotients between these bounds are ranked.
    """
    whole = (Window.partitionBy(*within).orderBy(F.desc(votes), key)
             .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    share = F.col(votes) / F.nullif(F.sum(votes).over(whole), F.lit(0))
    half = F.count(F.lit(1)).over(whole) / 2

    def rounded(total: Column) -> Column:
        return F.coalesce(F.floor(share * F.greatest(total, F.lit(0)) + 0.5), F.lit(0)).cast("bigint")

    bounded = (parties.withColumn("_low", F.greatest(rounded(F.col(seats) - half) - 1, F.lit(0)))
               .withColumn("_high", F.when(F.col(seats) > 0, rounded(F.col(seats) + half) + 1).otherwise(0))
               .withColumn("_left", F.col(seats) - F.sum("_low").over(whole)))
    rivals = (bounded.where(F.col("_high") > F.col("_low"))
              .withColumn("_k", F.explode(F.sequence("_low", F.col("_high") - 1)))
              .withColumn("_place", F.row_number().over(
                  Window.partitionBy(*within).orderBy(F.desc(F.col(votes) / (2 * F.col("_k") + 1)), key, "_k")))
              .where((F.col("_place") <= F.col("_left")) & (F.col(votes) > 0))
              .groupBy(*within, key).agg(F.count(F.lit(1)).alias("_won")))
    return (bounded.join(rivals, [*within, key], "left")
            .withColumn("quota", F.col("_low") + F.coalesce("_won", F.lit(0)))
            .drop("_low", "_high", "_left", "_won"))


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``: words by weight, none above ``most`` times the source's size.

    What a source cannot take is shared again by weight. The result equals one
    common rate of words per weight, found where the sources that reach their
    limit first have been filled.
    """
    names = Window.partitionBy(F.lit(0)).orderBy("source_key")
    filled = Window.partitionBy(F.lit(0)).orderBy("_fill", "source_key")
    everything = filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    weights = F.array(*map(F.lit, WEIGHTS))
    rated = (sources
             .withColumn("weight", F.get(weights, (F.row_number().over(names) - 1) % len(WEIGHTS)))
             .withColumn("_most", F.col("source_size") * F.lit(most))
             .withColumn("_fill", F.col("_most") / F.col("weight"))
             .withColumn("_rate", (F.sum("source_size").over(everything) * F.lit(share)
                                   - F.coalesce(F.sum("_most").over(before), F.lit(0)))
                         / (F.sum("weight").over(everything)
                            - F.coalesce(F.sum("weight").over(before), F.lit(0))))
             # The first source not filled at the rate that is left sets it for all after it.
             .withColumn("_rate", F.min(F.when(F.col("_fill") >= F.col("_rate"),
                                               F.struct("_fill", "source_key", "_rate"))).over(everything)["_rate"]))
    return (rated.withColumn("target", F.least(F.col("_most"), F.coalesce(F.col("weight") * F.col("_rate"), "_most")))
            .drop("_most", "_fill", "_rate", "weight"))


def copied_if_small(table: DataFrame) -> DataFrame:
    """The table, marked for copying to all tasks if it has at most COPIED rows."""
    table = table.checkpoint()
    return F.broadcast(table) if table.count() <= COPIED else table


def source_quotas(sizes: DataFrame, share: float, most: float, block: int, shard_words: int) -> DataFrame:
    """Per source its size and target, how often the mix takes all of it, the words it takes beyond, and its shards."""
    total = Window.partitionBy(F.lit(0)).orderBy("source_key").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    words, size = F.col("quota") * block, F.col("source_size")
    sources = source_targets(sizes.groupBy("source_key").agg(F.sum("size").alias("source_size")), share, most)
    return (apportion(sources.withColumn("_seats", F.round(F.sum("target").over(total) / block).cast("bigint"))
                      .withColumn("_all", F.lit(0)), "source_key", "target", "_seats", ["_all"])
            .withColumn("_rounds", F.coalesce(F.least(F.floor(words / F.nullif(size, F.lit(0))), F.lit(int(most))), F.lit(0)))
            .withColumn("_more", F.when(F.col("_rounds") < int(most), words - F.col("_rounds") * size).otherwise(0))
            .withColumn("_shards", F.greatest(F.ceil(F.sqrt(size / shard_words)), F.lit(1)))
            .select("source_key", "source_size", "target", "_rounds", "_more", "_shards"))


def shard_quotas(placed: DataFrame, block: int) -> DataFrame:
    """Per source and shard its ``quota`` of the blocks that the source takes beyond whole rounds."""
    shards = placed.groupBy("source_key", "_shard", "_more").agg(F.sum("size").alias("words"))
    return (apportion(shards.withColumn("_seats", F.round(F.col("_more") / block).cast("bigint")),
                      "_shard", "words", "_seats", ["source_key"])
            .select("source_key", "_shard", "words", "quota"))


def chosen_in_shards(placed: DataFrame, quotas: DataFrame, block: int) -> DataFrame:
    """Per shard the place in the seeded order up to which documents are taken, and the places of gap fillers.

    A few documents of each order of magnitude stand for all that are left. The
    largest that fit go in first, then one more if that comes nearer.
    """
    in_shard = Window.partitionBy("source_key", "_shard").orderBy("_order")
    within = F.col("_end") <= F.col("quota") * block
    # Rows in the same place are one choice.
    laid = (placed.where("size > 0").select("source_key", "_shard", "_order", "size")
            .withColumn("_end", F.sum("size").over(in_shard.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("_here", F.sum("size").over(in_shard.rangeBetween(Window.currentRow, Window.currentRow)))
            .join(quotas, ["source_key", "_shard"]).where("quota > 0"))
    left = (laid.groupBy("source_key", "_shard", "quota", F.floor(F.log2("_here")), F.pmod("_order", F.lit(4)))
            .agg(F.sum(F.when(within, F.col("size")).otherwise(0)).alias("_whole"),
                 F.max(F.when(within, F.col("_order"))).alias("_upto"),
                 F.min(F.when(~within, F.struct(F.col("_here").alias("size"), "_order"))).alias("_spare"))
            .groupBy("source_key", "_shard")
            .agg((F.first("quota") * block - F.sum("_whole")).alias("gap"), F.max("_upto").alias("_upto"),
                 F.sort_array(F.collect_list("_spare"), asc=False).alias("spares")))
    nothing = F.struct(F.col("gap").alias("gap"), F.array().cast("array<bigint>").alias("places"))

    def put_in(done: Column, one: Column) -> Column:
        return F.when(one["size"] <= done["gap"], F.struct(
            (done["gap"] - one["size"]).alias("gap"),
            F.concat(done["places"], F.array(one["_order"])).alias("places"))).otherwise(done)

    filled = left.withColumn("_done", F.aggregate("spares", nothing, put_in))
    nearer = F.filter("spares", lambda one: (one["size"] < 2 * F.col("_done.gap"))
                      & ~F.array_contains(F.col("_done.places"), one["_order"]))
    return filled.select("source_key", "_shard", "_upto",
                         F.concat("_done.places", F.slice(nearer["_order"], -1, 1)).alias("_fillers"))


def mix_sources(docs: DataFrame, sizes: DataFrame | None = None, share: float = 1.5, most: float = 2.0, block: int = 32,
                shard_words: int = 1 << 16, seed: int = 17) -> DataFrame:
    """Add to every document how often the mix takes it.

    ``docs`` needs doc_id, source and size (its words); ``sizes`` holds these columns
    alone where they are stored already. Added are source_size, target (of the source),
    copies (of the whole document) and ``taken``, their words. The mix holds about
    ``share`` times the words of all documents. A source of n words has about the
    square root of n / ``shard_words`` shards.
    """
    def keyed(rows: DataFrame) -> DataFrame:
        return (rows.withColumn("source_key", F.coalesce(F.concat(F.lit("a"), "source"), F.lit("b")))
                .withColumn("_order", F.xxhash64(F.lit(seed), "doc_id", "size")))

    light = keyed(docs.select("doc_id", "source", "size") if sizes is None else sizes)
    sources = copied_if_small(source_quotas(light, share, most, block, shard_words))

    def placed(rows: DataFrame) -> DataFrame:
        # The order's upper bits choose the shard; its lower ones are used to tell spares apart.
        return rows.join(sources, "source_key").withColumn(
            "_shard", F.pmod(F.shiftright("_order", 20), F.col("_shards")))

    in_shards = placed(light)
    chosen = copied_if_small(chosen_in_shards(in_shards, shard_quotas(in_shards, block), block))
    once_more = F.coalesce((F.col("_order") <= F.col("_upto")), F.lit(False)) | F.coalesce(
        F.array_contains("_fillers", F.col("_order")), F.lit(False))
    return (placed(keyed(docs)).join(chosen, ["source_key", "_shard"], "left")
            .withColumn("copies", F.when(F.col("size") > 0, F.col("_rounds") + once_more.cast("int")).otherwise(0))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .drop("source_key", "_order", "_shard", "_shards", "_rounds", "_more", "_upto", "_fillers"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the standard mix, each as often as the mix takes it, with the columns of ``docs``."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("_row"))
    return (mix_sources(sized, sized.drop("_row").checkpoint()).where("copies > 0")
            .select("_row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("_row.*"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the standard mix takes of each document."""
    sizes = read_table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(sizes.checkpoint()).select("doc_id", "size", "source_size", "target", "taken")
