"""What a job does when it runs again, and on tables without rows."""

import datetime
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from kiln.functions.fields import whole_number
from kiln.operators.pairs import bad_people
from kiln.plans import cells, corpus, logs, records
from kiln.session import workspace
from kiln.sinks.counter import create_catalog_counter, new_counter
from kiln.sources.files import hidden_files, read_lines_with_source
from kiln.sources.tables import SCHEMAS

DAY = datetime.date(2026, 3, 4)


def log_line(url):
    return f'203.0.113.9 - - [04/Mar/2026:10:00:00 +0000] "GET {url} HTTP/1.1" 200 5'


def test_a_repeated_day_adds_nothing_and_an_extended_day_its_new_lines(spark):
    target = workspace(spark, "repeated_day")

    def load(*lines):
        logs.load_log_batches(spark, spark.createDataFrame([(x, DAY) for x in lines], "line string, batch date"), target)
        return sorted(r.url for r in spark.read.parquet(f"{target}/data").collect())

    assert load(log_line("/a"), "junk") == ["/a"]
    assert load(log_line("/a"), "junk") == ["/a"]
    assert load(log_line("/a"), log_line("/b"), "junk", "more junk") == ["/a", "/b"]
    assert spark.read.parquet(f"{target}/_quarantine").count() == 2
    assert spark.read.parquet(f"{target}/_batches").count() == 1


def test_a_load_shuffles_its_own_lines_only(spark):
    target = workspace(spark, "bucketed")
    lines = spark.range(500).select(F.lit(log_line("/")).alias("line"), F.lit(DAY).alias("batch"), "id")
    lines = lines.select(F.expr("replace(line, 'GET /', concat('GET /', id))").alias("line"), "batch")
    logs.load_log_batches(spark, lines.limit(300), target)
    table = spark.table(logs.bucketed_log(spark, target))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = logs.lines_not_in(lines.select(F.unhex(F.sha2("line", 256)).alias("digest")), table)
        plan = new._jdf.queryExecution().executedPlan().toString()
        assert new.count() == 200 and plan.count("Exchange") == 1
        assert "Exchange" not in plan[plan.rindex("- Sort"):]  # the table's side comes last
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    logs.load_log_batches(spark, lines, target)
    assert table.sparkSession.read.parquet(f"{target}/data").count() == 500


def test_a_counter_adds_up_over_runs(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    location = workspace(spark, "counter")
    counter = create_catalog_counter(spark, "counter_" + location.rsplit("-", 1)[-1], location)
    totals = [corpus.line_count_publish(spark, folder, run_id=run, counter=counter).first().total for run in "aab"]
    assert totals[0] > 0 and totals == [totals[0], totals[0], 2 * totals[0]]


def test_a_dominant_day_spreads_over_files(spark):
    rows = spark.range(40000).select(F.lit(log_line("/")).alias("line"), "id")
    lines = rows.select(F.concat(F.expr("replace(line, 'GET /', concat('GET /', sha2(string(id), 512)))")).alias("line"))
    out = workspace(spark, "one_day")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    try:
        logs.write_log_by_day(spark, lines, out)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    written = spark.read.parquet(f"{out}/records")
    assert written.count() == 40000 and written.select("day").distinct().count() == 1
    assert written.select(F.input_file_name()).distinct().count() > 2


@pytest.mark.parametrize("job", [
    logs.access_log_incremental_load, logs.access_log_parquet_by_day, logs.access_log_to_parquet,
    logs.access_log_to_text, records.score_ranking, corpus.merge_then_word_count, cells.secondary_index])
def test_tables_without_rows(spark, data_dir, job):
    folder = workspace(spark, "empty_tables")
    for name in ("text_files", "access_log_lines", "score_lines", "cell_changes", "cell_families"):
        (spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet")).limit(0)
         .write.parquet(f"{folder}/{name}.parquet"))
    assert job(spark, folder).count() == 0


def test_numbers_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("100",), ("100\r",), ("100\n",), ("-7",)], "t string")
    assert [r[0] for r in df.select(whole_number("t")).collect()] == [100, None, None, -7]


def test_bad_people_keep_their_raw_line(spark):
    df = spark.createDataFrame([("/x/people_1.txt", "9a \t Ann"), ("/x/people_1.txt", "9 Bo")], "file_path string, line string")
    assert [tuple(r) for r in bad_people(df).collect()] == [("/x/people_1.txt", "9a \t Ann")]


def test_file_names_with_plus_and_hidden_files(spark, tmp_path):
    for name in ("a+b c%.txt", "_draft.txt", ".note", "_SUCCESS"):
        (tmp_path / name).write_text("x\n")
    assert [r.file_name for r in read_lines_with_source(spark, str(tmp_path)).collect()] == ["a+b c%.txt"]
    assert [name.rsplit("/", 1)[-1] for name in hidden_files(spark, str(tmp_path))] == [".note", "_draft.txt"]


def test_a_day_counts_once_in_a_lasting_counter(spark, data_dir):
    counter = new_counter(spark)
    first, second = (sorted(map(tuple, logs.publish_daily_line_counts(
        spark, os.path.join(data_dir, "sf0.001"), counter).collect())) for _ in range(2))
    assert first == second
    assert first[-1][2] == logs.log_lines(spark, os.path.join(data_dir, "sf0.001")).count()


def test_visits_end_after_a_long_pause_and_replace_earlier_ones(spark):
    # Made-up requests: a pause of 1,800 seconds goes on, one of 1,801 starts a new visit.
    def table(*requests):
        folder = workspace(spark, "visits_input")
        lines = [("a.log", f'203.0.113.9 - - [04/Mar/2026:{time} +0000] "GET {url} HTTP/1.1" 200 5', None)
                 for time, url in requests]
        spark.createDataFrame(lines, SCHEMAS["access_log_lines"]).write.parquet(f"{folder}/access_log_lines.parquet")
        return folder

    out = workspace(spark, "visits")
    one = table(("10:00:00", "/b"), ("10:00:00", "/a"), ("10:30:00", "/c"), ("11:00:01", "/d"), ("11:00:01", "/d"))
    got = logs.client_visits(spark, one, out).orderBy("started_at").select("hits", "entry_url").collect()
    assert [tuple(r) for r in got] == [(3, "/a"), (1, "/d")]
    assert logs.client_visits(spark, table(("10:00:00", "/z")), out).select("entry_url").collect() == [("/z",)]


def test_people_in_an_age_range(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    texts = {(r.row_key, r.qualifier): bytes(r.value).decode(errors="replace")
             for r in cells.latest_cells(spark, folder).where("table_name = 'people' AND family = 'info'").collect()}
    want = {(key, int(text), texts.get((key, "name"))) for (key, qualifier), text in texts.items()
            if qualifier == "age" and text in map(str, range(18, 30))}
    got = [tuple(r) for r in cells.index_lookup_by_range(spark, folder).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_a_folder_count_leaves_out_no_file(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a b+.txt").write_text("x y\r\nx\n")
    counts = corpus.word_count_of_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted(map(tuple, counts.collect())) == [("x", 2), ("y", 1)]
    with pytest.raises(AnalysisException):
        corpus.word_count_of_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    (tmp_path / "in" / "_c.txt").write_text("z\n")
    with pytest.raises(ValueError, match="_c.txt"):
        corpus.word_count_of_folder(spark, str(tmp_path / "in"), str(tmp_path / "other"))
