"""Web access-log cleaning and traffic statistics.

"Hits" are distinct raw lines (byte-exact) that parse: shipping can deliver a
line twice, so every traffic figure deduplicates on the raw line before
parsing, never after (lines that differ only in dropped fields such as size
or agent are different requests).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.logs import integer_status, log_instant, log_parts, part, utc_date
from kiln.operators.ordering import number_rows
from kiln.operators.text import top_k

PARSED = ("ip", "date", "status", "method", "url", "ts")


def parse_access_log(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``*keep, ip, date, status, method, url, ts`` of lines that match.

    ``status`` stays text ('-' allowed); ``ts`` is NULL when the bracketed
    time is not a valid date.
    """
    split = lines.select(*keep, log_parts("line").alias("_g")).where(F.col("_g").isNotNull())
    return split.select(
        *keep,
        part("_g", "ip").alias("ip"), part("_g", "date").alias("date"),
        part("_g", "status").alias("status"), part("_g", "method").alias("method"),
        part("_g", "url").alias("url"),
        log_instant(part("_g", "date"), part("_g", "zone")).alias("ts"),
    )


def classify_lines(lines: DataFrame, keep: tuple[str, ...] = ("line",)) -> DataFrame:
    """All lines with parsed fields, ``status_int`` and ``reason``.

    ``reason`` is NULL for good lines, 'no_match' for lines that do not parse
    and 'bad_status' for parsed lines whose status is not an integer.
    """
    df = lines.select(*keep, log_parts("line").alias("_g"))
    df = df.select(*keep, F.col("_g").isNotNull().alias("_ok"),
                   *[part("_g", n).alias(n) for n in ("ip", "date", "zone", "status", "method", "url")])
    status_int = integer_status("status")
    reason = (F.when(~F.col("_ok"), F.lit("no_match"))
              .when(status_int.isNull(), F.lit("bad_status")))
    return df.select(*keep, "ip", "date", "status", status_int.alias("status_int"),
                     "method", "url", log_instant("date", "zone").alias("ts"),
                     reason.alias("reason"))


def bad_lines(lines: DataFrame) -> DataFrame:
    """``log_file, line, reason`` of every line that fails, repeats kept."""
    return (classify_lines(lines, keep=("log_file", "line"))
            .where(F.col("reason").isNotNull()).select("log_file", "line", "reason"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Distinct raw lines; repeated lines collapse before the shuffle."""
    return lines.select("line").distinct()


def hits(lines: DataFrame, *fields: str) -> DataFrame:
    """``fields`` (of ip, date, status, method, url, ts) of every distinct raw line that parses.

    Lines are told apart by their digest, so that no whole line is shuffled.
    """
    digest = F.unhex(F.sha2("line", 256)).alias("_line")
    return parse_access_log(lines, keep=("line",)).select(digest, *fields).distinct().select(*fields)


def clean_records(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Distinct raw lines that parse with an integer status.

    ``ip, date, status (int), method, url, ts`` (and ``line`` if asked).
    """
    keep = ("line",)
    df = classify_lines(distinct_lines(lines), keep=keep).where(F.col("reason").isNull())
    cols = (["line"] if keep_line else []) + [
        "ip", "date", F.col("status_int").alias("status"), "method", "url", "ts"]
    return df.select(*cols)


def judge_copies(lines: DataFrame) -> DataFrame:
    """What became of every shipped line: ``log_file, copies, outcome`` and the parsed fields.

    Rows are per distinct line and log file. The first copy of a line, by arrival
    and log file, is 'loaded', 'unparsed' or 'bad_status'; ``copies`` counts it
    with its repeats in that file. In other files all are repeats.
    """
    per_file = (lines.groupBy(F.unhex(F.sha2("line", 256)).alias("digest"), "log_file")
                .agg(F.count(F.lit(1)).alias("copies"), F.min("received_at").alias("received_at"), F.any_value("line").alias("line")))
    arrival = Window.partitionBy("digest").orderBy("received_at", "log_file")  # at most one row per log file
    ranked = per_file.withColumn("is_first", F.row_number().over(arrival) == 1)
    judged = classify_lines(ranked.withColumn("line", F.when(F.col("is_first"), F.col("line"))), ("log_file", "copies", "is_first", "line"))
    outcome = (F.when(~F.col("is_first"), "repeat").when(F.col("reason") == "no_match", "unparsed")
               .otherwise(F.coalesce("reason", F.lit("loaded"))))
    return judged.select("log_file", "copies", "ip", "date", F.col("status_int").alias("status"), "method", "url", "ts",
                         outcome.alias("outcome"))


def to_text_records(lines: DataFrame) -> DataFrame:
    """``value``: 'ip,date,status,method,url' of every parsed line, repeats kept."""
    parsed = parse_access_log(lines)
    return parsed.select(F.concat_ws(",", "ip", "date", "status", "method", "url").alias("value"))


def sorted_text_records(lines: DataFrame) -> DataFrame:
    """``value, pos``: text records with their position in byte order."""
    return number_rows(to_text_records(lines), [F.asc("value")])


def hits_per_status(lines: DataFrame) -> DataFrame:
    return hits(lines, "status").groupBy("status").agg(F.count(F.lit(1)).alias("hits"))


def hits_per_day(lines: DataFrame) -> DataFrame:
    """``day, hits, clients`` per UTC day of the request time.

    Hits are first counted per (day, client), so distinct clients need no
    separate distinct aggregation.
    """
    per_client = (hits(lines, "ip", "ts").where(F.col("ts").isNotNull())
                  .groupBy(utc_date("ts").alias("day"), "ip").agg(F.count(F.lit(1)).alias("n")))
    return per_client.groupBy("day").agg(F.sum("n").cast("bigint").alias("hits"),
                                         F.count(F.lit(1)).alias("clients"))


def approx_clients_per_day(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``day, approx_clients``: HyperLogLog++ estimate of distinct clients."""
    return (hits(lines, "ip", "ts").where(F.col("ts").isNotNull())
            .groupBy(utc_date("ts").alias("day"))
            .agg(F.approx_count_distinct("ip", rsd).cast("double").alias("approx_clients")))


def client_sketches(lines: DataFrame, log2_size: int = 14) -> DataFrame:
    """``day, sketch``: a summary of each UTC day's clients, from which any days' clients can be counted.

    A sketch has a bounded size, and its estimates a standard error of about 1%.
    A repeated line adds nothing to it.
    """
    return (parse_access_log(lines).where(F.col("ts").isNotNull()).groupBy(utc_date("ts").alias("day"))
            .agg(F.hll_sketch_agg("ip", log2_size).alias("sketch")))


def clients_of_spans(sketches: DataFrame, spans: DataFrame) -> DataFrame:
    """``first_day, last_day, clients``: estimated distinct clients of each span of days in ``spans``.

    Each span is looked up day by day; spans without a request have no row.
    """
    days = spans.select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    return (days.distinct().join(sketches, "day").groupBy("first_day", "last_day")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("clients")))


def top_urls(lines: DataFrame, k: int = 20) -> DataFrame:
    counts = hits(lines, "url").groupBy("url").agg(F.count(F.lit(1)).alias("hits"))
    return top_k(counts, [F.desc("hits"), F.asc("url")], k)


def top_client_ips(lines: DataFrame, k: int = 10) -> DataFrame:
    """``ip, hits, share, rank`` of the ``k`` busiest clients.

    The grand total is a one-row aggregate used as a scalar subquery.
    """
    h = hits(lines, "ip")
    counts = h.groupBy("ip").agg(F.count(F.lit(1)).alias("hits"))
    top = top_k(counts, [F.desc("hits"), F.asc("ip")], k)
    total = h.agg(F.count(F.lit(1))).scalar()
    return top.select("ip", "hits", (F.col("hits") / total).alias("share"), "rank")


def error_rate_per_url(lines: DataFrame) -> DataFrame:
    """``url, hits, errors, error_rate``: errors are statuses 500 to 599."""
    status = integer_status("status")
    err = F.when(status.between(500, 599), 1).otherwise(0)
    agg = hits(lines, "url", "status").groupBy("url").agg(
        F.count(F.lit(1)).alias("hits"), F.sum(err).cast("bigint").alias("errors"))
    return agg.withColumn("error_rate", F.col("errors") / F.col("hits"))


def visits(lines: DataFrame, pause: int = 1800) -> DataFrame:
    """``ip, started_at, ended_at, hits, entry_url`` of every client's visits.

    A visit ends where its client pauses for more than ``pause`` seconds. Hits are
    first summed up in time slots of that length, in which no pause can end a
    visit, so that the busiest client costs one row per slot, not one per hit.
    """
    slots = (hits(lines, "ip", "ts", "url").where(F.col("ts").isNotNull())
             .groupBy("ip", F.floor(F.unix_seconds("ts") / pause).alias("slot"))
             .agg(F.min(F.struct("ts", "url")).alias("entry"), F.max("ts").alias("ended_at"),
                  F.count(F.lit(1)).alias("hits")))
    by_time = Window.partitionBy("ip").orderBy("slot")
    gap = F.unix_seconds("entry.ts") - F.unix_seconds(F.lag("ended_at").over(by_time))
    numbered = (slots.withColumn("fresh", F.when(gap <= pause, 0).otherwise(1))
                .withColumn("visit", F.sum("fresh").over(by_time)))
    return numbered.groupBy("ip", "visit").agg(
        F.min("entry").alias("entry"), F.max("ended_at").alias("ended_at"), F.sum("hits").alias("hits")).select(
        "ip", F.col("entry.ts").alias("started_at"), "ended_at", "hits", F.col("entry.url").alias("entry_url"))


def page_moves(lines: DataFrame, pause: int = 1800) -> DataFrame:
    """``url, next_url, moves``: how often clients requested one URL right after another.

    A move takes ``pause`` seconds at most. Hits are ordered within time slots of that
    length, each with the next slot's first hit at its end, so that the busiest
    client is spread over as many tasks as it has slots.
    """
    seen = (hits(lines, "ip", "ts", "url").where(F.col("ts").isNotNull())
            .select("ip", F.floor(F.unix_seconds("ts") / pause).alias("slot"), "ts", "url", F.lit(True).alias("starts")))
    firsts = seen.groupBy("ip", "slot").agg(F.min(F.struct("ts", "url")).alias("hit")).select(
        "ip", (F.col("slot") - 1).alias("slot"), "hit.ts", "hit.url", F.lit(False).alias("starts"))
    by_time = Window.partitionBy("ip", "slot").orderBy("ts", "url")
    followed = seen.unionByName(firsts).withColumn("next", F.lead(F.struct("ts", "url")).over(by_time))
    moved = followed.where(F.col("starts") & (F.unix_seconds("next.ts") - F.unix_seconds("ts") <= pause))
    return moved.groupBy("url", F.col("next.url").alias("next_url")).agg(F.count(F.lit(1)).alias("moves"))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """``line, copies, files`` for raw lines present in more than one row."""
    return (lines.groupBy("line")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("log_file").alias("files"))
            .where(F.col("copies") > 1))


def late_lines(lines: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Rows arriving more than ``max_lag_seconds`` after their request time."""
    parsed = parse_access_log(lines, keep=("log_file", "line", "received_at"))
    lag_us = F.unix_micros("received_at") - F.unix_micros("ts")
    return (parsed.where(F.col("ts").isNotNull() & (lag_us > max_lag_seconds * 1_000_000))
            .select("log_file", "line", "ts", "received_at",
                    F.floor(lag_us / 1_000_000).cast("bigint").alias("lag_seconds")))


def with_request_day(records: DataFrame) -> DataFrame:
    """Adds ``day``: UTC date of the request (NULL times are dropped)."""
    return records.where(F.col("ts").isNotNull()).withColumn("day", utc_date("ts"))
