"""Corpus statistics over files given as rows ``file_path, file_name, content``.

Counting jobs aggregate with partial (map-side) aggregation, so a handful of
very frequent words costs one buffered counter per task, not a hot shuffle
partition. Tokens are produced straight from each file's content with one
split, without first materialising line rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.text import (base_name, flatten_file, initial_bucket, lines_of,
                                 tokens_keep_empty, tokens_of)

SMALL_FILE_BYTES = 2 * 1024 * 1024


def file_lines(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per line of every file: ``*keep, line``."""
    return files.select(*keep, F.explode(lines_of("content")).alias("line"))


def tokenize(df: DataFrame, col: str = "content", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: ``*keep, word``."""
    return df.select(*keep, F.explode(tokens_of(col)).alias("word"))


def tokenize_lines(lines: DataFrame, col: str = "line", keep_empty: bool = False,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Tokens of single lines: ``*keep, word``; ``keep_empty`` keeps the empty
    tokens that double and leading spaces produce."""
    tokens = tokens_keep_empty(col) if keep_empty else tokens_of(col)
    return lines.select(*keep, F.explode(tokens).alias("word"))


def word_count(files: DataFrame, col: str = "content") -> DataFrame:
    """``word, cnt``: occurrences of every distinct token."""
    return (tokenize(files, col).groupBy("word")
            .agg(F.count(F.lit(1)).alias("cnt")))


def distinct_words(files: DataFrame, col: str = "content") -> DataFrame:
    """``word``: the vocabulary."""
    return tokenize(files, col).distinct()


def approx_distinct_words(files: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``approx_words``: HyperLogLog++ estimate of the vocabulary size."""
    return tokenize(files).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("approx_words"))


def word_file_counts(files: DataFrame) -> DataFrame:
    """Long-form inverted index ``word, file_path, cnt``; safe for hot words."""
    return (tokenize(files, keep=("file_path",)).groupBy("word", "file_path")
            .agg(F.count(F.lit(1)).alias("cnt")))


def search(postings: DataFrame, n_files: Column, words: tuple[str, ...]) -> DataFrame:
    """``file_path, matched, score`` of the files that hold any of ``words``.

    ``postings`` are rows of ``word_file_counts`` over ``n_files`` files. A word
    counts the more, the fewer files hold it.
    """
    found = postings.where(F.col("word").isin(sorted(set(words))))
    telling = (found.groupBy("word").agg(F.count(F.lit(1)).alias("_holders"))
               .select("word", F.ln(n_files / F.col("_holders")).alias("_weight")))
    weighed = found.join(F.broadcast(telling), "word")  # one row per search word
    return weighed.groupBy("file_path").agg(F.count(F.lit(1)).cast("int").alias("matched"),
                                            F.sum(F.col("cnt") * F.col("_weight")).alias("score"))


def keywords(counts: DataFrame, n_files: Column, k: int = 10) -> DataFrame:
    """``file_path, word, rank, score``: the ``k`` words of each file that tell it apart best.

    ``counts`` are rows of ``word_file_counts`` over ``n_files`` files, with ``holders``,
    the number of files that hold the word. Scores that agree in six decimals are
    ties, and go by word.
    """
    scored = counts.withColumn("score", F.col("cnt") * F.ln(n_files / F.col("holders")))
    best = Window.partitionBy("file_path").orderBy(F.round("score", 6).desc(), "word")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("file_path", "word", "rank", "score"))


def word_positions(files: DataFrame) -> DataFrame:
    """``word, file_path, word_no, line_no`` of every token, both counted from 1 through its file."""
    in_lines = F.transform(lines_of("content"), lambda line, number: F.transform(
        tokens_of(line), lambda word: F.struct(word.alias("word"), (number + 1).cast("bigint").alias("line_no"))))
    tokens = files.select("file_path", F.posexplode(F.flatten(in_lines)).alias("place", "token"))
    return tokens.select("token.word", "file_path", (F.col("place") + 1).cast("bigint").alias("word_no"), "token.line_no")


def find_phrases(positions: DataFrame, phrases: tuple[str, ...]) -> DataFrame:
    """``phrase, file_path, word_no, line_no`` of every place where a phrase's words follow each other.

    Each occurrence of a phrase's word names the place where the phrase would
    begin; a phrase is where all its words name the same place.
    """
    words = [(phrase, place, word) for phrase in sorted(set(phrases))
             for place, word in enumerate(filter(None, phrase.split(" ")))]
    wanted = positions.sparkSession.createDataFrame(words, "phrase string, place int, word string")
    sizes = F.create_map(*[F.lit(x) for phrase in sorted(set(phrases)) for x in (phrase, len(list(filter(None, phrase.split(" ")))))])
    found = (positions.where(F.col("word").isin(sorted({word for _, _, word in words})))
             .join(F.broadcast(wanted), "word")  # one row per word of the search
             .groupBy("phrase", "file_path", (F.col("word_no") - F.col("place")).alias("word_no"))
             .agg(F.count(F.lit(1)).alias("_named"), F.min("line_no").alias("line_no")))
    return found.where(F.col("_named") == sizes[F.col("phrase")]).select("phrase", "file_path", "word_no", "line_no")


def inverted_index(files: DataFrame, distinct: bool = False) -> DataFrame:
    """``word, postings``: the paths a word occurs in, sorted and comma-joined.

    With ``distinct=False`` a path repeats once per occurrence. Occurrences are
    first counted per (word, file), so the shuffle carries one row per pair,
    not one per token; the repeats are expanded only in the final value.
    With ``distinct=True`` the result also carries ``n_files``.
    """
    pairs = word_file_counts(files)
    collected = pairs.groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct("file_path", "cnt"))).alias("p"))
    if distinct:
        return collected.select(
            "word",
            F.array_join(F.transform("p", lambda x: x["file_path"]), ",").alias("postings"),
            F.size("p").cast("bigint").alias("n_files"))
    repeated = F.transform(
        "p", lambda x: F.array_join(F.array_repeat(x["file_path"], x["cnt"].cast("int")), ","))
    return collected.select("word", F.array_join(repeated, ",").alias("postings"))


def line_count(files: DataFrame) -> DataFrame:
    """``n``: number of lines over all files, blank lines included."""
    return files.agg(F.coalesce(F.sum(F.size(lines_of("content"))), F.lit(0))
                     .cast("bigint").alias("n"))


def file_line_counts(files: DataFrame) -> DataFrame:
    """``file_path, n_lines, n_words`` for every file, 0 and 0 when empty."""
    return files.select(
        "file_path",
        F.size(lines_of("content")).cast("bigint").alias("n_lines"),
        F.size(tokens_of("content")).cast("bigint").alias("n_words"))


def top_words(files: DataFrame, k: int = 100) -> DataFrame:
    """``word, cnt, rank`` of the ``k`` most frequent words (ties by word)."""
    return top_k(word_count(files), [F.desc("cnt"), F.asc("word")], k)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    The limit runs as a per-partition top-k followed by one merge of at most
    ``k`` rows per partition; numbering happens on those ``k`` rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def with_initial_bucket(counts: DataFrame, pivot: str = "m") -> DataFrame:
    """Adds ``bucket``: 0 for words whose lower-cased initial sorts above ``pivot``."""
    return counts.withColumn("bucket", initial_bucket("word", pivot))


def small_files(files: DataFrame, max_bytes: int = SMALL_FILE_BYTES,
                name_contains: str = "txt") -> DataFrame:
    """Files whose base name contains ``name_contains`` and whose UTF-8 size is
    between 1 and ``max_bytes - 1``: ``file_path, file_name, size, text``."""
    size = F.octet_length("content").cast("bigint")
    return (files.where(F.col("file_name").contains(name_contains))
            .select("file_path", "file_name", size.alias("size"),
                    F.col("content").alias("text"))
            .where((F.col("size") > 0) & (F.col("size") < max_bytes)))


def merge_by_path(small: DataFrame) -> DataFrame:
    """``file_path, content``: each small file flattened to one line."""
    return small.select("file_path", flatten_file("text").alias("content"))


def merged_parts(small: DataFrame) -> DataFrame:
    """``file_name, file_path, content``: the flattened parts of same-named files."""
    return small.select("file_name", "file_path", flatten_file("text").alias("content"))


def merge_by_name(small: DataFrame, key: str = "file_name") -> DataFrame:
    """``<key>, content``: files sharing ``key`` joined by one space in path order.

    Each file is bounded by the small-file limit; a name shared by very many
    files still builds one large value, for which ``merge_by_path`` keeps the
    files apart.
    """
    flat = small.select(key, "file_path", flatten_file("text").alias("flat"))
    grouped = flat.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("file_path", "flat"))).alias("parts"))
    return grouped.select(
        key, F.array_join(F.transform("parts", lambda p: p["flat"]), " ").alias("content"))


def lines_with_source(files: DataFrame) -> DataFrame:
    """``file_path, file_name, line`` for every line of every file."""
    return file_lines(files, keep=("file_path", "file_name"))
