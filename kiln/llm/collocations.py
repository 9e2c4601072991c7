"""Phrases whose words occur together more often than their parts suggest.

Every word starts a window: itself and the words that follow it in its piece of
text, as lead columns padded at the piece's end. Equal windows are counted once,
at full length. A phrase's count is the sum over all windows that begin with it,
which ROLLUP gives for every length at once.

A phrase can only be frequent if each pair of neighbours in it is. Pairs are first
counted by hash; a window ends at the first pair whose bucket stays below the
threshold. Buckets hold whole counts, so no frequent phrase is ever cut: fewer or
fuller buckets cost time, never rows.

Texts without a language count under ``und``, null texts as empty. Repeated
documents count as often as they occur. Documents without words yield nothing.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.batches import map_rows, texts_of
from kiln.session import shared_root
from kiln.sources.tables import read_table

#: Signs at which a text falls into pieces; phrases never cross them.
BREAKS = ".,;:!?\n\x0b\x0c\r"
FOLDED = bytes.maketrans((ascii_uppercase + BREAKS + "\t").encode(), (ascii_lowercase + "\n" * len(BREAKS) + " ").encode())
SPACE, BREAK, TEXT_END = 0x20, 0x0A, 0xFF  # UTF-8 has no byte 0xFF

#: Buckets of the pair counts: one bit each is sent to the workers, 16 MB in all.
PAIR_BITS = 27
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def powers(base: int, count: int) -> np.ndarray:
    """The first powers of an odd number modulo 2 ** 64."""
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class Words:
    """The words of a batch of texts, as one array, and the buckets of neighbouring pairs."""

    def __init__(self, batch: pa.RecordBatch):
        data = np.frombuffer(bytes([TEXT_END]).join(text.encode() for text in texts_of(batch)).translate(FOLDED), np.uint8)
        is_end = data == TEXT_END
        is_break = (data == BREAK) | is_end
        is_letter = ~is_break & (data != SPACE)
        edges = np.flatnonzero(np.diff(is_letter, prepend=False, append=False))
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        ends = np.cumsum(lengths)
        letters = data[is_letter]
        self.texts = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append([0], ends).astype(np.int32)),
                                                 pa.py_buffer(letters))
        row = np.cumsum(is_end, dtype=np.int32)[starts]
        self.langs = pc.fill_null(batch.column("lang"), "und").take(pa.array(row))
        piece = np.cumsum(is_break, dtype=np.int32)[starts]
        self.is_followed = np.append(piece[1:] == piece[:-1], False)[:len(starts)]
        # A word's hash is a polynomial in its letters, taken from running sums over all letters.
        sums = np.append(np.uint64(0), np.cumsum(powers(BASE, len(letters)) * (letters + np.uint64(1))))
        hashes = (sums[ends] - sums[ends - lengths]) * powers(INVERSE, len(letters) + 1)[ends - lengths]
        of_lang = np.array([crc32((lang or "und").encode()) for lang in batch.column("lang").to_pylist()], np.uint64)[row]
        pairs = (hashes + of_lang) * np.uint64(BASE) ^ np.append(hashes[1:], np.uint64(0))[:len(hashes)]
        pairs = (pairs ^ (pairs >> np.uint64(29))) * np.uint64(BASE)
        self.buckets = (pairs >> np.uint64(64 - PAIR_BITS)).astype(np.int64)


def frequent_pairs(texts: DataFrame, min_count: int) -> np.ndarray:
    """One bit per bucket: whether its pairs occur ``min_count`` times together."""
    def buckets(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(batch)
        return pa.RecordBatch.from_arrays([pa.array(words.buckets[words.is_followed])], names=["bucket"])

    bucket = F.col("bucket")
    found = (map_rows(texts, buckets, "bucket bigint").groupBy("bucket").count().where(F.col("count") >= min_count)
             .groupBy(F.shiftright(bucket, 3).alias("at"))
             .agg(F.sum(F.call_function("shiftleft", F.lit(1), bucket.bitwiseAND(7).cast("int"))).alias("bits")).toArrow())
    bits = np.zeros(1 << PAIR_BITS - 3, np.uint8)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bits


def phrase_counts(docs: DataFrame, min_count: int, longest: int) -> DataFrame:
    """lang, words and count of all phrases that occur ``min_count`` times or more.

    A row without words holds the number of all words of its language.
    """
    texts = docs.select("text", "lang")
    columns = [f"w{i + 1}" for i in range(longest)]
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_pairs(texts, min_count))

    def windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(batch)
        goes_on = words.is_followed & (frequent.value[words.buckets >> 3] >> (words.buckets & 7).astype(np.uint8) & 1 > 0)
        leads, within = [words.texts], goes_on
        for lead in range(1, longest):
            later = pa.array(np.arange(lead, lead + len(within)), mask=~within)
            leads.append(pc.fill_null(words.texts.take(later), ""))
            within = within & np.append(goes_on[lead:], np.zeros(lead, bool))[:len(within)]
        return pa.RecordBatch.from_arrays([words.langs, *leads], names=["lang", *columns])

    sums = (map_rows(texts, windows, f"lang string, {', '.join(f'{column} string' for column in columns)}")
            .groupBy("lang", *columns).count()
            .rollup("lang", *columns).agg(F.sum("count").alias("n"), F.grouping_id().alias("rolled")))
    words = F.slice(F.array(*columns), 1, F.lit(longest) - F.bit_count("rolled"))
    is_total = F.col("rolled") == (1 << longest) - 1
    return (sums.where(F.col("rolled") < 1 << longest).select("lang", words.alias("words"), "n", is_total.alias("is_total"))
            .where(F.col("is_total") | ((F.col("n") >= min_count) & (F.get("words", F.size("words") - 1) != "")))
            .select("lang", "words", "n"))


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, covered_percent: int = 100,
                 top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words, best first.

    A phrase is cut in two where its parts explain it best: with counts ``l`` and
    ``r`` of the parts, ``a`` of the phrase and ``n`` words in the language, its
    score is the lowest floor(1000 * a * n / (l * r)) over all cuts. Phrases inside
    a longer frequent phrase that holds ``covered_percent`` of their occurrences
    are left out.
    """
    shared_root(docs.sparkSession)
    return best_phrases(phrase_counts(docs, min_count, longest).checkpoint(), covered_percent, top)


def best_phrases(counts: DataFrame, covered_percent: int = 100, top: int = 2000) -> DataFrame:
    """Score and rank the phrases of ``phrase_counts``."""
    size = F.size("words")
    totals = counts.where(size == 0).select("lang", "n")
    phrases = counts.where(size > 0).select("lang", F.array_join("words", " ").alias("phrase"), "words", F.col("n").alias("a"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda at: F.array_join(F.slice("words", at, length), " "))))
    holders = (phrases.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "a")
               .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (phrases.where(size > 1).join(holders, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True))))

    cut = F.col("k")
    halves = (kept.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
              .select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), cut), " ").alias("first"),
                      F.array_join(F.slice("words", cut + 1, size - cut), " ").alias("rest")))
    scored = (halves.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
              .join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
              .join(totals, "lang")
              .withColumn("score", F.expr("(cast(a as decimal(38, 0)) * n * 1000) div (cast(l as decimal(38, 0)) * r)"))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language of the documents."""
    return collocations(read_table(spark, root, "documents"))
