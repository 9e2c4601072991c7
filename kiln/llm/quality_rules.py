"""Quality rules: counts of each text and a log-likelihood ratio against trusted text.

Words, runs of signs and their neighbouring pairs are hashed into buckets. Two
multinomials over the buckets are counted: one over the trusted documents, one
over the whole corpus. A document's score is the log of the ratio of its
likelihoods under both, divided by its number of n-grams; it is kept when the
score reaches a fixed threshold and the basic counts don't rule it out.

A null text has no words and fails the basic rules. Without trusted documents
all ratios are zero, so that the basic rules alone decide. Repeated rows are
judged once each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.id_filter import may_be_in
from kiln.sources.tables import read_table

WHITE = r"[\x20\x09-\x0D]+"
WORD_SIGN = r"[^\x20\x09-\x0D]"
OTHER_THAN_SYMBOLS = r"[^#*$%&|<>]+"
SIGN_RUN = r"([^\p{L}\p{N}\x20\x09-\x0D]+)"

WINDOW = 5
BUCKETS = 10_000
PRIOR = 10.0
MIN_SCORE = -0.2


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def hash_pair(a: Column, b: Column) -> Column:
    return F.xxhash64(a, b)


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, WHITE), "")


def after(items: Column, n: int) -> Column:
    """The array without its first ``n`` items."""
    return F.slice(items, F.lit(n + 1), F.greatest(F.size(items) - n, F.lit(0)))


def repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_SIGN))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def repeated_words(words: Column) -> Column:
    """How many words stand in a window of five that the text holds more than once."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    pairs = let(hashes, lambda h: F.struct(h.alias("one"), F.zip_with(h, after(h, 1), hash_pair).alias("two")))
    windows = let(pairs, lambda p: F.slice(
        F.zip_with(F.zip_with(p["two"], after(p["two"], 2), hash_pair), after(p["one"], 4), hash_pair),
        F.lit(1), F.greatest(F.size(p["one"]) - (WINDOW - 1), F.lit(0))))

    def starts(found: Column) -> Column:
        """Places of the windows whose hash has an equal neighbour in order of hash."""
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        equal = let(placed, lambda p: F.flatten(F.zip_with(p, after(p, 1), lambda a, b: F.when(
            a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))))
        return F.sort_array(F.array_distinct(equal))

    def covered(at: Column) -> Column:
        steps = F.zip_with(at, after(at, 1), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0))
               .otherwise(let(starts(w), covered)))


def buckets_of(text: Column, buckets: int = BUCKETS) -> Column:
    """The buckets of a text's words, sign runs and neighbouring pairs of these."""
    tokens = words_of(F.regexp_replace(F.lower(text), SIGN_RUN, " $1 "))
    hashes = F.transform(tokens, lambda token: F.xxhash64(token))
    return let(hashes, lambda h: F.transform(
        F.concat(h, F.zip_with(F.slice(h, F.lit(1), F.greatest(F.size(h) - 1, F.lit(0))), after(h, 1), hash_pair)),
        lambda x: F.pmod(x, F.lit(buckets)).cast("int")))


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """The log of each bucket's share of trusted n-grams over its share of all n-grams.

    ``trusted`` names the trusted documents by doc_id. Both shares count every
    document. Each raw count gets PRIOR more, each trusted one as much in
    proportion, so that rare n-grams weigh little in a small corpus.
    """
    ids = trusted.select("doc_id", F.lit(1).alias("is_trusted")).distinct()
    # Only texts that may be trusted are shuffled to meet the ids.
    is_likely = may_be_in(ids, "doc_id")
    likely = docs.select("doc_id", "text").where(is_likely).join(ids, "doc_id", "left")
    flagged = (docs.where(~is_likely).select("text", F.lit(0).alias("is_trusted"))
               .union(likely.select("text", F.coalesce("is_trusted", F.lit(0)))))
    counts = (flagged.select("is_trusted", F.explode(buckets_of(F.col("text"), buckets)).alias("bucket"))
              .groupBy("bucket").agg(F.sum("is_trusted").alias("target"), F.count(F.lit(1)).alias("raw")))
    every = (docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
             .join(counts, "bucket", "left").na.fill(0))
    totals = every.agg(F.sum("target").alias("all_target"), F.sum("raw").alias("all_raw"))
    ratio = F.when(F.col("all_target") > 0, F.log(
        (F.col("target") * F.col("all_raw") / F.nullif("all_target", F.lit(0)) + PRIOR) / (F.col("raw") + PRIOR))).otherwise(0.0)
    return [row["ratio"] for row in every.join(F.broadcast(totals)).orderBy("bucket").select(ratio.alias("ratio")).collect()]


def verdict(text: Column, ratios: list[float], min_score: float = MIN_SCORE) -> Column:
    """A struct of the text's counts, its score and whether it is kept.

    ``ratios`` are the buckets' log-ratios from ``log_ratios``.
    """
    text = F.coalesce(text, F.lit(""))
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    score = let(buckets_of(text, len(ratios)), lambda found: F.aggregate(
        found, F.lit(0.0), lambda total, bucket: total + F.get(table, bucket)) / F.greatest(F.size(found), F.lit(1)))
    counts = let(words_of(text), lambda words: F.struct(
        F.size(words).cast("bigint").alias("n_words"), repeated_words(words).cast("bigint").alias("n_repeat_words"),
        score.alias("score")))

    def judged(found: Column) -> Column:
        failed = (found["n_words"] < 10) | (100 * found["n_repeat_words"] > 20 * found["n_words"])
        return F.struct(
            found["n_words"].alias("n_words"),
            F.length(F.regexp_replace(text, WHITE, "")).cast("bigint").alias("word_chars"),
            F.length(F.regexp_replace(text, OTHER_THAN_SYMBOLS, "")).cast("bigint").alias("n_symbols"),
            repeated_lines(text).cast("bigint").alias("n_dup_lines"),
            found["n_repeat_words"].alias("n_repeat_words"), failed.alias("base_failed"),
            (~failed & (found["score"] >= min_score)).alias("kept"), found["score"].alias("score"))

    return let(counts, judged)


def trusted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that people marked as good."""
    return read_table(spark, root, "labels").where("quality = 1").select("doc_id")


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """The counts and the verdict of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    ratios = log_ratios(docs, trusted_documents(spark, root))
    return docs.select("doc_id", verdict(F.col("text"), ratios).alias("verdict")).select("doc_id", "verdict.*")


def keep_good(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their columns as they are."""
    return docs.where(verdict(F.col("text"), log_ratios(docs, trusted))["kept"])
