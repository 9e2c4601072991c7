"""Corpus operators on small hand-built files, including odd lines."""

import os

from pyspark.sql import functions as F

from kiln.operators import text as T
from kiln.sinks.text import read_key_counts, write_by_initial
from kiln.sources import files as FS
from tests.conftest import rows_of

FILES = [("/d/a.txt", "a.txt", "hello henan\nhello world"),
         ("/d/b.txt", "b.txt", "hello henan\r\nhello zhengzhou\n")]


def corpus(spark, rows=FILES):
    return spark.createDataFrame(rows, "file_path string, file_name string, content string")


def test_word_count_and_vocabulary(spark):
    files = corpus(spark)
    assert rows_of(T.word_count(files)) == [("hello", 4), ("henan", 2), ("world", 1), ("zhengzhou", 1)]
    assert rows_of(T.distinct_words(files)) == [("hello",), ("henan",), ("world",), ("zhengzhou",)]
    index = dict((w, p) for w, p in T.inverted_index(files).collect())
    assert index["hello"] == "/d/a.txt,/d/a.txt,/d/b.txt,/d/b.txt"
    assert index["world"] == "/d/a.txt"
    assert T.line_count(files).first()[0] == 4


def test_odd_lines_and_tokens(spark):
    # Lines with double, leading and trailing spaces, tabs, a blank line and an
    # all-space line; a lone CR also ends a line.
    content = "a  b \n a\n\n  \na\tb\rlast"
    files = corpus(spark, [("/x", "x", content)])
    assert [r.line for r in T.file_lines(files).collect()] == ["a  b ", " a", "", "  ", "a\tb", "last"]
    assert sorted(r.word for r in T.tokenize(files).collect()) == ["a", "a", "a\tb", "b", "last"]
    assert rows_of(T.file_line_counts(files)) == [("/x", 6, 5)]


def test_empty_content_and_final_line_end(spark):
    files = corpus(spark, [("/e", "e", ""), ("/n", "n", "\n"), ("/c", "c", "x\r\n")])
    assert rows_of(T.file_line_counts(files)) == [("/c", 1, 1), ("/e", 0, 0), ("/n", 1, 0)]
    assert T.line_count(files).first()[0] == 2


def test_initial_buckets(spark, tmp_path):
    counts = spark.createDataFrame(
        [("hello", 4), ("henan", 2), ("world", 1), ("zhengzhou", 1), ("Mango", 1), ("9am", 1),
         ("Nut", 1), ("été", 1), ("中文", 1), ("a\tb", 2)], "word string, cnt bigint")
    out = str(tmp_path / "by_initial")
    write_by_initial(counts, out)
    got = {r.word: (r.cnt, r.bucket) for r in read_key_counts(spark, out).collect()}
    assert got == {"hello": (4, 1), "henan": (2, 1), "world": (1, 0), "zhengzhou": (1, 0),
                   "Mango": (1, 1), "9am": (1, 1), "Nut": (1, 0), "été": (1, 0), "中文": (1, 0),
                   "a\tb": (2, 1)}
    for bucket in ("bucket=0", "bucket=1"):
        parts = sorted(p for p in os.listdir(tmp_path / "by_initial" / bucket) if p.startswith("part-"))
        words = [line.rsplit("\t", 1)[0]
                 for p in parts for line in (tmp_path / "by_initial" / bucket / p).read_text().splitlines()]
        assert [w.encode() for w in words] == sorted(w.encode() for w in words)


def test_small_files_and_merge(spark):
    limit = 2 * 1024 * 1024
    files = corpus(spark, [
        ("/r/sub/a.txt", "a.txt", "hello henan\nhello world\n"),
        ("/r/a.txt", "a.txt", "x\r\ny"),
        ("/r/txt_b.log", "txt_b.log", "b\n\nc"),
        ("/r/c.csv", "c.csv", "no"),
        ("/r/D.TXT", "D.TXT", "no"),
        ("/r/empty.txt", "empty.txt", ""),
        ("/r/big.txt", "big.txt", "é" * (limit // 2)),
    ])
    small = T.small_files(files)
    assert sorted(r.file_path for r in small.collect()) == ["/r/a.txt", "/r/sub/a.txt", "/r/txt_b.log"]
    merged = dict(T.merge_by_name(small).collect())
    assert merged == {"a.txt": "x y hello henan hello world", "txt_b.log": "b  c"}
    flat = dict(T.merge_by_path(small).collect())
    assert flat["/r/sub/a.txt"] == "hello henan hello world"


def test_top_words_ties_by_word(spark):
    files = corpus(spark, [("/t", "t", "b a c b a d")])
    assert rows_of(T.top_words(files, 3)) == [("a", 2, 1), ("b", 2, 2), ("c", 1, 3)]


def test_approx_distinct_words_within_bound(spark, data_dir):
    from kiln.plans import corpus as plan
    folder = os.path.join(data_dir, "sf0.01")
    exact = plan.distinct_words(spark, folder).count()
    approx = plan.approx_distinct_words(spark, folder).first()[0]
    assert abs(approx - exact) <= 0.05 * exact


def test_file_readers_on_real_files(spark, tmp_path):
    root = tmp_path / "corpus"
    (root / "sub").mkdir(parents=True)
    (root / "sub" / "a.txt").write_bytes(b"hello henan\r\nhello world\n")
    (root / "s p.txt").write_bytes(b"one\rtwo")
    (root / "txt_b.log").write_bytes(b"b")
    (root / "c.csv").write_bytes(b"c")
    (root / "exact.txt").write_bytes(b"12345")
    (root / "empty.txt").write_bytes(b"")
    lines = FS.read_lines_with_source(spark, [str(root / "sub"), str(root / "s p.txt")])
    got = sorted((r.file_name, r.line) for r in lines.collect())
    assert got == [("a.txt", "hello henan"), ("a.txt", "hello world"), ("s p.txt", "one"), ("s p.txt", "two")]
    small = FS.read_small_files(spark, str(root), max_bytes=5)
    assert sorted(r.file_name for r in small.collect()) == ["txt_b.log"]
    small = FS.read_small_files(spark, str(root), max_bytes=100)
    assert sorted(r.file_name for r in small.collect()) == ["a.txt", "exact.txt", "s p.txt", "txt_b.log"]
