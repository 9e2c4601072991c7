"""Corpus jobs over the ``text_files`` table (one row per file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import text as T
from kiln.operators.grouping import with_group_total
from kiln.session import read_written, workspace
from kiln.sinks.counter import CounterTable, new_counter, publish
from kiln.sinks.text import read_key_counts, write_by_initial, write_text
from kiln.sinks.versions import read_newest, write_version
from kiln.sources import files as source_files
from kiln.sources.tables import read_table


def corpus(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_files")


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file: ``line``."""
    return T.file_lines(corpus(spark, root).select("content"))


def read_lines_with_source(spark: SparkSession, root: str) -> DataFrame:
    """Every line tagged with its file: ``file_path, file_name, line``."""
    return T.lines_with_source(corpus(spark, root))


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per token occurrence: ``file_path, word``."""
    return T.tokenize(corpus(spark, root), keep=("file_path",))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """``word, cnt`` over all files."""
    return T.word_count(corpus(spark, root))


def distinct_words(spark: SparkSession, root: str) -> DataFrame:
    return T.distinct_words(corpus(spark, root))


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    return T.approx_distinct_words(corpus(spark, root))


def word_file_counts(spark: SparkSession, root: str) -> DataFrame:
    return T.word_file_counts(corpus(spark, root))


def top_words(spark: SparkSession, root: str) -> DataFrame:
    return T.top_words(corpus(spark, root), 100)


def file_line_counts(spark: SparkSession, root: str) -> DataFrame:
    return T.file_line_counts(corpus(spark, root))


def line_count(spark: SparkSession, root: str) -> DataFrame:
    return T.line_count(corpus(spark, root))


def inverted_index(spark: SparkSession, root: str, out: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """``word, postings``, written to the folder ``out`` as rows and as ``word TAB postings`` text.

    ``mode='overwrite'`` replaces an earlier output; otherwise one is an error.
    """
    return _rows_and_text(T.inverted_index(corpus(spark, root)), out or workspace(spark, "inverted_index"), mode)


def inverted_index_distinct(spark: SparkSession, root: str) -> DataFrame:
    return T.inverted_index(corpus(spark, root), distinct=True)


def word_count_to_text(spark: SparkSession, root: str) -> DataFrame:
    """Writes ``word TAB cnt`` lines, replacing an earlier output: ``value``."""
    out = workspace(spark, "word_count_text")
    write_text(T.word_count(corpus(spark, root)), out, mode="overwrite")
    return spark.read.text(out)


def word_count_of_folder(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Count the words of all text files under ``folder``, of whatever size.

    Writes ``word TAB cnt`` lines to the new folder ``out`` and returns them as
    ``word, cnt``. Fails if ``out`` exists, or if a file's name would make Spark
    pass over it.
    """
    skipped = source_files.hidden_files(spark, folder)
    if skipped:
        raise ValueError(f"{len(skipped)} files would be left out for their names, such as {skipped[0]}")
    write_text(T.word_count(source_files.read_lines(spark, folder), "line"), out)
    return read_key_counts(spark, out)


def write_search_index(files: DataFrame, out: str) -> None:
    """Write the words, files and counts of ``files``, in order of words, to the new folder ``out``."""
    (T.word_file_counts(files).repartitionByRange("word", "file_path").sortWithinPartitions("word", "file_path")
     .write.parquet(f"{out}/postings"))
    files.agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{out}/files")


def search_files(spark: SparkSession, root: str, words: tuple[str, ...] = ("stra\u00dfe", "e-mail", "9am"),
                 index: str | None = None) -> DataFrame:
    """Files that hold any of ``words``, scored, from the stored index in the folder ``index``.

    Without one the index is written first.
    """
    if index is None:
        index = workspace(spark, "search_index")
        write_search_index(corpus(spark, root), index)
    postings = read_written(spark, f"{index}/postings", "word string, file_path string, cnt bigint")
    return T.search(postings, spark.read.schema("n bigint").parquet(f"{index}/files").scalar(), words)


def file_keywords(spark: SparkSession, root: str, k: int = 10, out: str | None = None) -> DataFrame:
    """Whole keyword job: the ``k`` words of every file that tell it apart best from the others.

    Written to the folder ``out`` in place of an earlier output; without one to a new folder.
    """
    files, out = corpus(spark, root), out or workspace(spark, "file_keywords")
    counts = with_group_total(T.word_file_counts(files), "word", F.count(F.lit(1)), "holders", workspace(spark, "word_holders"))
    write_version(T.keywords(counts, files.agg(F.count(F.lit(1))).scalar(), k), out)
    return read_newest(spark, out, "file_path string, word string, rank int, score double")


def write_phrase_index(files: DataFrame, out: str) -> None:
    """Write every word's places in ``files``, in order of words, to the new folder ``out``."""
    order = ("word", "file_path", "word_no")
    T.word_positions(files).repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(out)


def phrase_search(spark: SparkSession, root: str,
                  phrases: tuple[str, ...] = ("hen hen", "zu ta", "ka hen ta", "C++ \u00c4rger"),
                  index: str | None = None) -> DataFrame:
    """Every place where one of ``phrases`` stands word for word, from the stored index in the folder ``index``.

    Without one the index is written first. Phrases run on over line ends.
    """
    if index is None:
        index = workspace(spark, "phrase_index")
        write_phrase_index(corpus(spark, root), index)
    places = read_written(spark, index, "word string, file_path string, word_no bigint, line_no bigint")
    return T.find_phrases(places, phrases)


def word_count_by_initial(spark: SparkSession, root: str, out: str | None = None,
                          mode: str = "errorifexists") -> DataFrame:
    """Counts written to ``out`` as two word-sorted ``word TAB cnt`` outputs by initial.

    Returns ``word, cnt, bucket`` read back from the outputs.
    """
    out = out or workspace(spark, "word_count_by_initial")
    write_by_initial(T.word_count(corpus(spark, root)), out, mode=mode)
    return read_key_counts(spark, out)


def read_small_files(spark: SparkSession, root: str) -> DataFrame:
    return T.small_files(corpus(spark, root))


def merge_small_files(spark: SparkSession, root: str, out: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Small files merged per base name, written like the inverted index: ``file_name, content``."""
    merged = T.merge_by_name(T.small_files(corpus(spark, root)))
    return _rows_and_text(merged, out or workspace(spark, "merge_small_files"), mode)


def merge_small_files_by_path(spark: SparkSession, root: str) -> DataFrame:
    return T.merge_by_path(T.small_files(corpus(spark, root)))


def merge_then_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Two dependent steps: merge small files by name (written as Parquet),
    then count the merged text's words into two outputs by initial.

    A merged file is stored as its parts in order of name and path, so a name
    that many folders share never becomes one row. The second step reads the
    parts' ``content``, so file names never mix into the counted text.
    """
    out = workspace(spark, "merge_then_word_count")
    merged_path, counts_path = f"{out}/merged", f"{out}/counts"
    (T.merged_parts(T.small_files(corpus(spark, root)))
     .repartitionByRange("file_name", "file_path").sortWithinPartitions("file_name", "file_path")
     .write.parquet(merged_path))
    merged = spark.read.parquet(merged_path)
    write_by_initial(T.word_count(merged), counts_path)
    return read_key_counts(spark, counts_path)


def line_count_publish(spark: SparkSession, root: str, counter_id: str = "corpus_lines",
                       run_id: str | None = None, counter: CounterTable | None = None) -> DataFrame:
    """Add the corpus line count to ``counter`` once for ``run_id``.

    Runs with other ids add up in the table. Without one the counter starts in a
    new Parquet-backed catalog table under the session's shared folder. Returns
    ``counter_id, total``.
    """
    return publish(spark, counter or new_counter(spark), counter_id, run_id or "run-1", T.line_count(corpus(spark, root)))


def _rows_and_text(rows: DataFrame, out: str, mode: str) -> DataFrame:
    """Write ``rows`` to ``out/rows`` and from there as text to ``out/text``; return them as written."""
    rows.write.mode(mode).parquet(f"{out}/rows")
    written = rows.sparkSession.read.schema(rows.schema).parquet(f"{out}/rows")
    write_text(written, f"{out}/text", mode=mode)
    return written


# Expected-result SQL for DuckDB over the same tables, one statement per job.
_LINES = ("unnest(CASE WHEN content = '' THEN []::VARCHAR[] ELSE regexp_split_to_array("
          "regexp_replace(content, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') END)")
_TOKENS = "unnest(regexp_split_to_array(content, '[ \\r\\n]'))"
_BUCKET = "CASE WHEN lower(substr(word, 1, 1)) > 'm' THEN 0 ELSE 1 END"
_SMALL = ("SELECT file_path, file_name, strlen(content)::BIGINT AS size, content AS text "
          "FROM text_files WHERE contains(file_name, 'txt') AND strlen(content) > 0 "
          "AND strlen(content) < 2097152")
_FLAT = ("regexp_replace(regexp_replace(text, '(\\r\\n|\\n)$', ''), '\\r\\n|\\r|\\n', ' ', 'g')")

TOKENS_SQL = f"SELECT file_path, word FROM (SELECT file_path, {_TOKENS} AS word FROM text_files) WHERE word <> ''"
WORD_COUNT_SQL = f"SELECT word, count(*)::BIGINT AS cnt FROM ({TOKENS_SQL}) GROUP BY word"
DISTINCT_WORDS_SQL = f"SELECT DISTINCT word FROM ({TOKENS_SQL})"
LINES_SQL = f"SELECT file_path, file_name, {_LINES} AS line FROM text_files"
READ_LINES_SQL = f"SELECT line FROM ({LINES_SQL})"
LINE_COUNT_SQL = f"SELECT count(*)::BIGINT AS n FROM ({LINES_SQL})"
WORD_FILE_COUNTS_SQL = (f"SELECT word, file_path, count(*)::BIGINT AS cnt FROM ({TOKENS_SQL}) "
                        "GROUP BY word, file_path")
INVERTED_INDEX_SQL = (f"SELECT word, string_agg(file_path, ',' ORDER BY file_path) AS postings "
                      f"FROM ({TOKENS_SQL}) GROUP BY word")
INVERTED_INDEX_DISTINCT_SQL = (
    "SELECT word, string_agg(file_path, ',' ORDER BY file_path) AS postings, "
    f"count(*)::BIGINT AS n_files FROM (SELECT DISTINCT word, file_path FROM ({TOKENS_SQL})) "
    "GROUP BY word")
SEARCH_FILES_SQL = (
    "SELECT file_path, count(*)::INTEGER AS matched, sum(cnt * ln((SELECT count(*) FROM text_files) / n_files)) AS score "
    f"FROM (SELECT *, count(*) OVER (PARTITION BY word) AS n_files FROM ({WORD_FILE_COUNTS_SQL}) "
    "WHERE word IN ('stra\u00dfe', 'e-mail', '9am')) GROUP BY file_path")
FILE_KEYWORDS_SQL = (
    "SELECT file_path, word, rank::INTEGER AS rank, score FROM (SELECT *, row_number() OVER (PARTITION BY file_path "
    "ORDER BY round(score, 6) DESC, word) AS rank FROM (SELECT file_path, word, cnt * ln((SELECT count(*) FROM text_files) "
    f"/ count(*) OVER (PARTITION BY word)) AS score FROM ({WORD_FILE_COUNTS_SQL}))) WHERE rank <= 10")
TOP_WORDS_SQL = (f"SELECT word, cnt, rank::INTEGER AS rank FROM (SELECT word, cnt, row_number() "
                 f"OVER (ORDER BY cnt DESC, word) AS rank FROM ({WORD_COUNT_SQL})) WHERE rank <= 100")
FILE_LINE_COUNTS_SQL = (
    "SELECT file_path, "
    "(CASE WHEN content = '' THEN 0 ELSE len(regexp_split_to_array(regexp_replace(content, "
    "'(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n')) END)::BIGINT AS n_lines, "
    "len(list_filter(regexp_split_to_array(content, '[ \\r\\n]'), lambda x: x <> ''))::BIGINT AS n_words "
    "FROM text_files")
WORD_COUNT_BY_INITIAL_SQL = f"SELECT word, cnt, {_BUCKET} AS bucket FROM ({WORD_COUNT_SQL})"
WORD_COUNT_TO_TEXT_SQL = f"SELECT word || chr(9) || cnt AS value FROM ({WORD_COUNT_SQL})"
READ_SMALL_FILES_SQL = _SMALL
MERGE_BY_PATH_SQL = f"SELECT file_path, {_FLAT} AS content FROM ({_SMALL})"
MERGE_BY_NAME_SQL = (f"SELECT file_name, string_agg({_FLAT}, ' ' ORDER BY file_path) AS content "
                     f"FROM ({_SMALL}) GROUP BY file_name")
LINE_COUNT_PUBLISH_SQL = f"SELECT 'corpus_lines' AS counter_id, n AS total FROM ({LINE_COUNT_SQL})"
MERGE_THEN_WORD_COUNT_SQL = (
    f"SELECT word, count(*)::BIGINT AS cnt, {_BUCKET} AS bucket FROM ("
    f"SELECT word FROM (SELECT unnest(regexp_split_to_array(text, '[ \\r\\n]')) AS word "
    f"FROM ({_SMALL})) WHERE word <> '') GROUP BY word")
