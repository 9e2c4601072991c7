"""Access-log jobs over the ``access_log_lines`` table."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions.logs import LOG_PATTERN, utc_date
from kiln.operators import logs as L
from kiln.operators.grouping import with_group_total
from kiln.session import exists, read_written, workspace, write_marker
from kiln.sinks.counter import CounterTable, new_counter, publish, publish_runs
from kiln.sinks.text import write_sorted_text
from kiln.sinks.versions import new_version, read_newest, write_version
from kiln.sources.tables import read_table

RECORD_COLS = ("ip", "date", "status", "method", "url")
RECORDS = "ip string, date string, status int, method string, url string"
DAY_RECORDS = f"{RECORDS}, ts timestamp, day date"
VISITS = "ip string, started_at timestamp, ended_at timestamp, hits bigint, entry_url string"
FLOW = "url string, next_url string, moves bigint, share double"
LINE_COUNTS = "log_file string, lines bigint, repeats bigint, unparsed bigint, bad_status bigint, loaded bigint"
LOADED = f"line string, {RECORDS}, ts timestamp, batch date"


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "access_log_lines")


def parse_access_log(spark: SparkSession, root: str) -> DataFrame:
    return L.parse_access_log(log_lines(spark, root))


def access_log_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    return L.bad_lines(log_lines(spark, root))


def access_log_to_text(spark: SparkSession, root: str) -> DataFrame:
    """Whole cleaning job: parsed records as comma-joined text sorted by bytes.

    The numbered records are written once; the sorted text output (replacing
    any earlier one) and the returned ``value, pos`` rows both come from it.
    """
    out = workspace(spark, "access_log_to_text")
    L.sorted_text_records(log_lines(spark, root)).write.parquet(f"{out}/numbered")
    numbered = spark.read.parquet(f"{out}/numbered")
    write_sorted_text(numbered, f"{out}/text", F.col("value"), [F.col("pos")], mode="overwrite")
    return numbered


def write_clean_log(spark: SparkSession, lines: DataFrame, out: str) -> None:
    """Distinct raw lines parsed once; good records overwrite ``out/records``
    (ip, date, status int, method, url) and failures go to ``out/quarantine``."""
    classified = L.classify_lines(L.distinct_lines(lines)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (classified.where(F.col("reason").isNull())
         .select("ip", "date", F.col("status_int").alias("status"), "method", "url")
         .write.mode("overwrite").parquet(f"{out}/records"))
        (classified.where(F.col("reason").isNotNull()).select("line", "reason")
         .write.mode("overwrite").parquet(f"{out}/quarantine"))
    finally:
        classified.unpersist()


def access_log_to_parquet(spark: SparkSession, root: str) -> DataFrame:
    out = workspace(spark, "access_log_to_parquet")
    write_clean_log(spark, log_lines(spark, root), out)
    return read_written(spark, f"{out}/records", RECORDS)


def write_log_by_day(spark: SparkSession, lines: DataFrame, out: str) -> None:
    """Clean records partitioned by UTC request day; only the days present in
    this run are replaced. Bad records go to ``out/_quarantine``."""
    classified = L.classify_lines(L.distinct_lines(lines)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = L.with_request_day(classified.where(F.col("reason").isNull()))
        (good.select("day", "ip", "date", F.col("status_int").alias("status"), "method", "url", "ts")
         .hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(f"{out}/records"))
        (classified.where(F.col("reason").isNotNull()).select("line", "reason")
         .write.mode("append").parquet(f"{out}/_quarantine"))
    finally:
        classified.unpersist()


def access_log_parquet_by_day(spark: SparkSession, root: str) -> DataFrame:
    out = workspace(spark, "access_log_by_day")
    write_log_by_day(spark, log_lines(spark, root), out)
    df = read_written(spark, f"{out}/records", DAY_RECORDS)
    return df.select("day", "ip", "date", "status", "method", "url", "ts")


def bucketed_log(spark: SparkSession, target: str) -> str:
    """The catalog name of the log table in ``target``, bucketed by the digest of its lines.

    A new table gets as many buckets as the session has shuffle partitions. The
    number is kept beside the table, which each session enters in its catalog anew.
    """
    if not exists(spark, f"{target}/buckets.txt"):
        write_marker(spark, f"{target}/buckets.txt", spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = int(spark.read.text(f"{target}/buckets.txt").first().value)
    name = f"kiln_log_{uuid.uuid5(uuid.NAMESPACE_URL, target).hex}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest binary, {LOADED}) USING parquet "
              f"CLUSTERED BY (digest) INTO {buckets} BUCKETS LOCATION '{target}/data'")
    spark.catalog.refreshTable(name)
    return name


def lines_not_in(lines: DataFrame, table: DataFrame) -> DataFrame:
    """Rows of ``lines`` whose digest the bucketed ``table`` lacks. Only ``lines`` are shuffled."""
    return lines.join(table.select("digest"), "digest", "left_anti")


def load_log_batches(spark: SparkSession, lines: DataFrame, target: str,
                     batch: str = "batch") -> DataFrame:
    """Merge batches of raw lines into a line-keyed Parquet log table.

    ``lines`` carries a ``batch`` date. Good lines not yet in the table are
    inserted, whether or not their batch was loaded before, so a repeated load
    adds nothing and a line that arrives later for an old batch is kept. A line
    belongs to the first batch holding it. Bad records go to
    ``target/_quarantine`` once per batch; ``target/_batches`` records which
    batches were loaded and is returned.
    """
    quarantine, manifest = f"{target}/_quarantine", f"{target}/_batches"
    table = bucketed_log(spark, target)
    digest = F.unhex(F.sha2("line", 256))
    first = (lines.groupBy(digest.alias("digest")).agg(F.min(F.struct(batch, "line")).alias("first"))
             .select("digest", "first.*"))
    classified = L.classify_lines(first, keep=("digest", "line", batch)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = classified.where(F.col("reason").isNull()).select(
            "digest", "line", "ip", "date", F.col("status_int").alias("status"), "method", "url", "ts", batch)
        lines_not_in(good, spark.table(table)).write.insertInto(table)
        bad = classified.where(F.col("reason").isNotNull()).select(batch, "line", "reason")
        known = read_written(spark, quarantine, f"{batch} date, line string, reason string")
        bad.join(known, [batch, "line"], "left_anti").write.mode("append").parquet(quarantine)
    finally:
        classified.unpersist()
    loaded = read_written(spark, manifest, f"{batch} date")
    lines.select(batch).distinct().join(loaded, batch, "left_anti").write.mode("append").parquet(manifest)
    return read_written(spark, manifest, f"{batch} date")


def access_log_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Daily arrival batches (UTC date of ``received_at``) merged into an empty
    target; returns the target's rows."""
    lines = log_lines(spark, root).select(
        "line", utc_date("received_at").alias("batch"))
    target = workspace(spark, "access_log_table")
    load_log_batches(spark, lines, target)
    return read_written(spark, f"{target}/data", LOADED).select(
        "line", "ip", "date", "status", "method", "url", "ts")


def hits_per_status(spark: SparkSession, root: str) -> DataFrame:
    return L.hits_per_status(log_lines(spark, root))


def hits_per_day(spark: SparkSession, root: str) -> DataFrame:
    return L.hits_per_day(log_lines(spark, root))


def approx_distinct_clients_per_day(spark: SparkSession, root: str) -> DataFrame:
    return L.approx_clients_per_day(log_lines(spark, root))


def weekly_active_clients(spark: SparkSession, root: str, days: int = 7, summaries: str | None = None) -> DataFrame:
    """``day, clients``: estimated clients of the ``days`` days up to each day with requests.

    They are counted from the daily summaries in the folder ``summaries``; without
    one these are written first.
    """
    if summaries is None:
        summaries = workspace(spark, "daily_clients")
        L.client_sketches(log_lines(spark, root)).write.parquet(summaries)
    stored = read_written(spark, summaries, "day date, sketch binary")
    spans = stored.select(F.date_sub("day", days - 1).alias("first_day"), F.col("day").alias("last_day"))
    return L.clients_of_spans(stored, spans).select(F.col("last_day").alias("day"), "clients")


def audited_log_load(spark: SparkSession, root: str, out: str | None = None, counter: CounterTable | None = None,
                     run_id: str = "run-1") -> DataFrame:
    """Load the clean log table and account for every shipped line, per log file.

    One pass writes the loaded lines with what became of all others as the newest
    version of the output in the folder ``out``; the counts per log file follow from it.
    The number of loaded lines is taken during that write and added to ``counter``
    once per ``run_id``.
    """
    target, loaded = new_version(out or workspace(spark, "audited_log")), Observation()
    (L.judge_copies(log_lines(spark, root)).observe(loaded, F.count_if(F.col("outcome") == "loaded").alias("n"))
     .write.partitionBy("outcome").parquet(f"{target}/lines"))
    written = read_written(spark, f"{target}/lines", "log_file string, copies bigint, outcome string")

    def first(outcome: str) -> Column:
        return F.count_if(F.col("outcome") == outcome)

    (written.groupBy("log_file").agg(F.sum("copies").alias("lines"), first("unparsed").alias("unparsed"),
                                     first("bad_status").alias("bad_status"), first("loaded").alias("loaded"))
     .withColumn("repeats", F.col("lines") - F.col("unparsed") - F.col("bad_status") - F.col("loaded"))
     .select("log_file", "lines", "repeats", "unparsed", "bad_status", "loaded").write.parquet(f"{target}/counts"))
    write_marker(spark, f"{target}/_SUCCESS")
    publish(spark, counter or new_counter(spark), "loaded_log_lines", run_id,
            spark.createDataFrame([(loaded.get["n"],)], "n bigint"))
    return read_written(spark, f"{target}/counts", LINE_COUNTS)


def top_urls(spark: SparkSession, root: str) -> DataFrame:
    return L.top_urls(log_lines(spark, root), 20)


def top_client_ips(spark: SparkSession, root: str) -> DataFrame:
    return L.top_client_ips(log_lines(spark, root), 10)


def error_rate_per_url(spark: SparkSession, root: str) -> DataFrame:
    return L.error_rate_per_url(log_lines(spark, root))


def client_visits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole job: every client's visits, written to the folder ``out`` in place
    of an earlier output. Without one they go to a new folder."""
    out = out or workspace(spark, "client_visits")
    write_version(L.visits(log_lines(spark, root)), out)
    return read_newest(spark, out, VISITS)


def page_flow(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole clickstream job: which page clients request next after each page, how often and in what share.

    Written like ``client_visits``.
    """
    out = out or workspace(spark, "page_flow")
    flow = with_group_total(L.page_moves(log_lines(spark, root)), "url", F.sum("moves"), "from_url", workspace(spark, "page_moves"))
    write_version(flow.select("url", "next_url", "moves", (F.col("moves") / F.col("from_url")).alias("share")), out)
    return read_newest(spark, out, FLOW)


def publish_daily_line_counts(spark: SparkSession, root: str, counter: CounterTable | None = None,
                              counter_id: str = "log_lines") -> DataFrame:
    """Add each day's shipped lines to ``counter``, once per day (UTC date of arrival).

    Days that the counter already holds add nothing. Returns ``run_id`` (the date),
    ``lines`` and ``total``, the counter after that day. Without a counter the days
    go to a new one.
    """
    counter = counter or new_counter(spark)
    per_day = (log_lines(spark, root).groupBy(utc_date("received_at").cast("string").alias("run_id"))
               .agg(F.count(F.lit(1)).alias("delta")))
    publish_runs(spark, counter, counter_id, per_day)
    runs = counter.read(spark).where(F.col("counter_id") == counter_id)  # one row per day
    return runs.select("run_id", F.col("delta").alias("lines"),
                       F.sum("delta").over(Window.orderBy("run_id")).alias("total"))


def duplicate_log_lines(spark: SparkSession, root: str) -> DataFrame:
    return L.duplicate_lines(log_lines(spark, root))


def late_log_lines(spark: SparkSession, root: str) -> DataFrame:
    return L.late_lines(log_lines(spark, root), 3600)


def sql_count(spark: SparkSession, root: str) -> DataFrame:
    """Row count of the log table through SQL on a session view."""
    log_lines(spark, root).createOrReplaceTempView("access_log_lines")
    return spark.sql("SELECT count(1) AS num FROM access_log_lines")


# Expected-result SQL for DuckDB over the same tables.
_RX = "'" + LOG_PATTERN.replace("'", "''") + "'"
_PARSED_COLS = (f"regexp_extract(line, {_RX}, 1) AS ip, regexp_extract(line, {_RX}, 2) AS date, "
                f"regexp_extract(line, {_RX}, 6) AS status, regexp_extract(line, {_RX}, 4) AS method, "
                f"regexp_extract(line, {_RX}, 5) AS url, try_strptime(regexp_extract(line, {_RX}, 2) "
                f"|| ' ' || regexp_extract(line, {_RX}, 3), '%d/%b/%Y:%H:%M:%S %z') AS ts")
PARSE_SQL = (f"SELECT {_PARSED_COLS} FROM access_log_lines WHERE regexp_matches(line, {_RX})")
_HITS = (f"SELECT line, {_PARSED_COLS} FROM (SELECT DISTINCT line FROM access_log_lines) "
         f"WHERE regexp_matches(line, {_RX})")
_INT_STATUS = ("CASE WHEN regexp_full_match(status, '-?[0-9]+') THEN TRY_CAST(status AS INTEGER) END")
_CLEAN = f"SELECT line, ip, date, {_INT_STATUS} AS status, method, url, ts FROM ({_HITS}) WHERE {_INT_STATUS} IS NOT NULL"
ACCESS_LOG_TO_TEXT_SQL = (
    "SELECT value, row_number() OVER (ORDER BY value)::BIGINT AS pos FROM (SELECT "
    "concat_ws(',', ip, date, status, method, url) AS value FROM (" + PARSE_SQL + "))")
ACCESS_LOG_TO_PARQUET_SQL = f"SELECT ip, date, status, method, url FROM ({_CLEAN})"
ACCESS_LOG_BAD_LINES_SQL = (
    "SELECT log_file, line, CASE WHEN NOT regexp_matches(line, " + _RX + ") THEN 'no_match' "
    "ELSE 'bad_status' END AS reason FROM access_log_lines WHERE NOT regexp_matches(line, " + _RX
    + ") OR (CASE WHEN regexp_full_match(regexp_extract(line, " + _RX + ", 6), '-?[0-9]+') THEN "
    "TRY_CAST(regexp_extract(line, " + _RX + ", 6) AS INTEGER) END) IS NULL")
ACCESS_LOG_INCREMENTAL_LOAD_SQL = f"SELECT line, ip, date, status, method, url, ts FROM ({_CLEAN})"
ACCESS_LOG_STREAM_SQL = f"SELECT ip, date, status, method, url, ts FROM ({_CLEAN})"
ACCESS_LOG_BY_DAY_SQL = (f"SELECT ts::DATE AS day, ip, date, status, method, url, ts FROM ({_CLEAN}) "
                         "WHERE ts IS NOT NULL")
HITS_PER_STATUS_SQL = f"SELECT status, count(*)::BIGINT AS hits FROM ({_HITS}) GROUP BY status"
HITS_PER_DAY_SQL = (f"SELECT ts::DATE AS day, count(*)::BIGINT AS hits, count(DISTINCT ip)::BIGINT AS clients "
                    f"FROM ({_HITS}) WHERE ts IS NOT NULL GROUP BY ts::DATE")
HOURLY_HITS_SQL = (f"SELECT date_trunc('hour', ts) AS window_start, count(*)::BIGINT AS hits "
                   f"FROM ({_HITS}) WHERE ts IS NOT NULL GROUP BY 1")
TOP_URLS_SQL = (f"SELECT url, hits, rank::INTEGER AS rank FROM (SELECT url, hits, row_number() OVER "
                f"(ORDER BY hits DESC, url) AS rank FROM (SELECT url, count(*)::BIGINT AS hits "
                f"FROM ({_HITS}) GROUP BY url)) WHERE rank <= 20")
TOP_CLIENT_IPS_SQL = (
    f"SELECT ip, hits, hits / (SELECT count(*) FROM ({_HITS})) AS share, rank::INTEGER AS rank FROM "
    f"(SELECT ip, hits, row_number() OVER (ORDER BY hits DESC, ip) AS rank FROM (SELECT ip, "
    f"count(*)::BIGINT AS hits FROM ({_HITS}) GROUP BY ip)) WHERE rank <= 10")
ERROR_RATE_PER_URL_SQL = (
    "SELECT url, hits, errors, errors / hits AS error_rate FROM (SELECT url, count(*)::BIGINT AS hits, "
    f"count(*) FILTER (WHERE {_INT_STATUS} BETWEEN 500 AND 599)::BIGINT AS errors "
    f"FROM ({_HITS}) GROUP BY url)")
DUPLICATE_LOG_LINES_SQL = ("SELECT line, count(*)::BIGINT AS copies, count(DISTINCT log_file)::BIGINT AS files "
                           "FROM access_log_lines GROUP BY line HAVING count(*) > 1")
LATE_LOG_LINES_SQL = (
    f"SELECT log_file, line, ts, received_at, floor((epoch_us(received_at) - epoch_us(ts)) / 1000000)::BIGINT "
    f"AS lag_seconds FROM (SELECT log_file, line, received_at, {_PARSED_COLS} FROM access_log_lines "
    f"WHERE regexp_matches(line, {_RX})) WHERE ts IS NOT NULL AND epoch_us(received_at) - epoch_us(ts) > 3600000000")
CLIENT_VISITS_SQL = (
    f"SELECT ip, min(ts) AS started_at, max(ts) AS ended_at, count(*)::BIGINT AS hits, first(url ORDER BY ts, url) "
    "AS entry_url FROM (SELECT *, sum(fresh) OVER (PARTITION BY ip ORDER BY ts, line) AS visit FROM (SELECT *, "
    "CASE WHEN epoch(ts) - epoch(lag(ts) OVER (PARTITION BY ip ORDER BY ts, line)) <= 1800 THEN 0 ELSE 1 END AS fresh "
    f"FROM ({_HITS}) WHERE ts IS NOT NULL)) GROUP BY ip, visit")
PAGE_FLOW_SQL = (
    "SELECT url, next_url, count(*)::BIGINT AS moves, count(*) / sum(count(*)) OVER (PARTITION BY url) AS share FROM (SELECT url, ts, "
    f"lead(url) OVER by_time AS next_url, lead(ts) OVER by_time AS next_ts FROM ({_HITS}) WHERE ts IS NOT NULL "
    "WINDOW by_time AS (PARTITION BY ip ORDER BY ts, url)) WHERE epoch(next_ts) - epoch(ts) <= 1800 GROUP BY url, next_url")
DAILY_LINE_COUNTS_SQL = (
    "SELECT run_id, lines, sum(lines) OVER (ORDER BY run_id)::BIGINT AS total FROM (SELECT "
    "strftime(received_at::DATE, '%Y-%m-%d') AS run_id, count(*)::BIGINT AS lines FROM access_log_lines GROUP BY 1)")
SQL_COUNT_SQL = "SELECT count(*)::BIGINT AS num FROM access_log_lines"
AUDITED_LOG_LOAD_SQL = (
    "SELECT log_file, count(*)::BIGINT AS lines, count(*) FILTER (WHERE copy > 1)::BIGINT AS repeats, "
    "count(*) FILTER (WHERE copy = 1 AND ip IS NULL)::BIGINT AS unparsed, "
    "count(*) FILTER (WHERE copy = 1 AND ip IS NOT NULL AND status IS NULL)::BIGINT AS bad_status, "
    "count(*) FILTER (WHERE copy = 1 AND status IS NOT NULL)::BIGINT AS loaded FROM (SELECT log_file, copy, "
    f"CASE WHEN regexp_matches(line, {_RX}) THEN ip END AS ip, CASE WHEN regexp_matches(line, {_RX}) THEN {_INT_STATUS} END AS status "
    f"FROM (SELECT log_file, line, {_PARSED_COLS}, row_number() OVER (PARTITION BY line ORDER BY received_at, log_file) AS copy "
    "FROM access_log_lines)) GROUP BY log_file")
