"""Answers from stored indexes, summaries and layouts against plain computations."""

import os
import re
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from kiln.operators import cells as C
from kiln.operators import logs as L
from kiln.operators import text as T
from kiln.plans import cells, corpus, logs, records
from kiln.session import workspace
from kiln.sinks.counter import new_counter, total
from kiln.sinks.sorted_cells import read_page
from kiln.sinks.value_index import search_values, write_value_index
from kiln.sinks.versions import newest_version
from tests.conftest import rows_of


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_phrases_stand_where_a_plain_search_finds_them(spark, data_dir, table_set):
    folder, want = os.path.join(data_dir, table_set), []
    phrases = ("hen hen", "zu ta", "ka hen ta", "C++ Ärger", "ta")
    for file in corpus.corpus(spark, folder).select("file_path", "content").collect():
        lines = re.split("\r\n|\r|\n", file.content)
        words = [(word, number) for number, line in enumerate(lines, 1) for word in line.split(" ") if word]
        for phrase in phrases:
            parts = phrase.split(" ")
            want += [(phrase, file.file_path, at + 1, words[at][1]) for at in range(len(words) - len(parts) + 1)
                     if [word for word, _ in words[at:at + len(parts)]] == parts]
    assert want and rows_of(corpus.phrase_search(spark, folder, phrases)) == sorted(want, key=repr)


def test_phrases_overlap_and_run_over_lines(spark):
    files = spark.createDataFrame([("/a", "x hen hen\r\n\r\nhen  y"), ("/b", "hen"), ("/c", "hen")], "file_path string, content string")
    assert rows_of(T.find_phrases(T.word_positions(files), ("hen hen", "hen y", "y hen"))) == [
        ("hen hen", "/a", 2, 1), ("hen hen", "/a", 3, 1), ("hen y", "/a", 4, 3)]


def test_clients_of_any_span_of_days(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    days = defaultdict(set)
    for ip, day in L.parse_access_log(logs.log_lines(spark, folder)).where("ts is not null").select("ip", F.to_date("ts")).collect():
        days[day].add(ip)
    got = {row.day: row.clients for row in logs.weekly_active_clients(spark, folder).collect()}
    assert got.keys() == days.keys()
    for day, clients in got.items():
        exact = len(set().union(*(days[day - timedelta(n)] for n in range(7) if day - timedelta(n) in days)))
        assert abs(clients - exact) <= 0.05 * exact
    spans = spark.createDataFrame([(date(2026, 3, 1), date(2026, 3, 31)), (date(2020, 1, 1), date(2020, 1, 2))], "first_day date, last_day date")
    found = L.clients_of_spans(L.client_sketches(logs.log_lines(spark, folder)), spans).collect()
    exact = len(set().union(*days.values()))
    assert len(found) == 1 and abs(found[0].clients - exact) <= 0.05 * exact


def test_ranges_hold_equally_many_rows(spark, data_dir):
    folder, out = os.path.join(data_dir, "odd"), workspace(spark, "ranges")
    found = cells.resplit_people_table(spark, folder, out=out).orderBy("key_range").collect()
    keys = sorted({r.row_key for r in cells.latest(spark, folder, "people").collect()}, key=str.encode)
    assert [r.key_range for r in found] == list(range(8)) and max(r.num for r in found) - min(r.num for r in found) <= 1
    assert found[0].start_key is None and [r.start_key for r in found[1:]] + [None] == [r.end_key for r in found]
    stored = spark.read.parquet(newest_version(spark, out))
    assert rows_of(stored.groupBy("key_range").agg(F.countDistinct("row_key"))) == [(r.key_range, r.num) for r in found]
    assert sum(r.num for r in found) == len(keys)
    few = C.even_ranges(spark.createDataFrame([("b",), ("a",), ("a",)], "row_key string"), 8)
    assert rows_of(few) == [(0, None, "b", 1), (1, "b", None, 1)]


def test_a_page_opens_from_its_files_only(spark, data_dir):
    folder, out = os.path.join(data_dir, "odd"), workspace(spark, "pages")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pages = cells.browse_people_pages(spark, folder, out=out).orderBy("page_no").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(spark.read.parquet(f"{out}/files").collect()) > 3
    for page in (pages[0], pages[len(pages) // 2], pages[-1]):
        opened = read_page(spark, out, page.first_key, 10)
        keys = {r.row_key for r in opened.collect()}
        assert (min(keys), max(keys), len(keys), opened.count()) == (page.first_key, page.last_key, page.num, page.cells)
        assert len(opened.inputFiles()) <= 2
    assert read_page(spark, out, "\U0010ffff", 10).count() == 0


def test_names_with_tabs_stay_whole(spark):
    folder = workspace(spark, "tabs")
    (spark.createDataFrame([("/t/x\ty.txt", "x\ty.txt", "a b\tc\n", None)], "file_path string, file_name string, content string, modified timestamp")
     .write.parquet(f"{folder}/text_files.parquet"))
    assert rows_of(corpus.merge_small_files(spark, folder)) == [("x\ty.txt", "a b\tc")]
    assert rows_of(corpus.inverted_index(spark, folder)) == [("a", "/t/x\ty.txt"), ("b\tc", "/t/x\ty.txt")]


@pytest.mark.parametrize("job", [corpus.inverted_index, corpus.merge_small_files, corpus.word_count_by_initial,
                                 records.roster_join, records.max_sale_with_ties, records.score_ranking])
def test_an_output_is_replaced_only_when_asked(spark, data_dir, job):
    folder, out = os.path.join(data_dir, "sf0.001"), workspace(spark, "output")
    first = rows_of(job(spark, folder, out))
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        job(spark, folder, out)
    assert rows_of(job(spark, folder, out, mode="overwrite")) == first


@pytest.mark.parametrize("text", ["an", "A", "row", "zoë", "Straße", "nowhere", "\ufffd"])
def test_values_are_found_as_by_a_scan(spark, data_dir, text):
    folder = os.path.join(data_dir, "odd")
    found = rows_of(cells.search_cell_values(spark, folder, (text,)).drop("text"))
    assert found == rows_of(cells.latest(spark, folder).where(C.value_contains(text)).select("table_name", *cells.CELL_OUT))


def test_a_search_reads_only_blocks_with_a_find(spark):
    values = [("t", f"r{n:04}", "f", "q", 1, bytearray(f"value {n}".encode())) for n in range(900)]
    folder = workspace(spark, "values")
    write_value_index(spark.createDataFrame(values, "table_name string, row_key string, family string, qualifier string, ts bigint, value binary"),
                      folder, cells_in_block=100)
    found = search_values(spark, folder, ("e 777", "UE 1"))
    assert found.where("text = 'e 777'").count() == 1 and found.where("text = 'UE 1'").count() == 111
    assert "dynamicpruning" in found._jdf.queryExecution().optimizedPlan().toString()


def test_a_repeated_load_publishes_its_lines_once(spark, data_dir):
    folder, out, counter = os.path.join(data_dir, "odd"), workspace(spark, "audited"), new_counter(spark)
    for _ in range(2):
        counts = logs.audited_log_load(spark, folder, out, counter)
    loaded = counts.agg(F.sum("loaded")).first()[0]
    table = spark.read.parquet(newest_version(spark, out) + "/lines").where("outcome = 'loaded'")
    assert loaded == table.count() == total(spark, counter, "loaded_log_lines").first().total > 0
