"""Record jobs over delimited line tables: rosters, sales and exam scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.fields import comma_fields, field
from kiln.operators import records as R
from kiln.session import workspace
from kiln.sinks.text import write_sorted_text, write_text
from kiln.sources.tables import read_table


def _roster(spark: SparkSession, root: str) -> DataFrame:
    return R.classify_roster(read_table(spark, root, "roster_lines"))


def roster_join(spark: SparkSession, root: str, out: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Students with their class names, written as ``id,name,class_name`` text.

    Both that text and a quarantine of lines with too few fields go to the folder
    ``out``; ``mode='overwrite'`` replaces an earlier output.
    """
    roster = _roster(spark, root)
    out = out or workspace(spark, "roster_join")
    R.roster_bad_lines(roster).write.mode(mode).parquet(f"{out}/quarantine")
    write_text(R.roster_join(roster), f"{out}/joined", sep=",", mode=mode)
    parts = comma_fields("value")
    return spark.read.text(f"{out}/joined").select(
        field(parts, 0).alias("id"), field(parts, 1).alias("name"),
        field(parts, 2).alias("class_name"))


def class_lookup(spark: SparkSession, root: str) -> DataFrame:
    return R.class_lookup(R.class_lines(_roster(spark, root)))


def roster_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    return R.roster_bad_lines(_roster(spark, root))


def students_per_class(spark: SparkSession, root: str) -> DataFrame:
    return R.students_per_class(_roster(spark, root))


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "city_sale_lines")


def max_sale_with_ties(spark: SparkSession, root: str, out: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """The top sale and its cities, written to the folder ``out`` as ``max_sale TAB cities``."""
    result = R.max_sale_with_ties(_sales(spark, root))
    out = out or workspace(spark, "max_sale")
    write_text(result, out, mode=mode)
    text = spark.read.text(out)
    return text.select(F.substring_index("value", "\t", 1).cast("bigint").alias("max_sale"),
                       F.expr("substr(value, instr(value, '\t') + 1)").alias("cities"))


def max_sale_per_city(spark: SparkSession, root: str) -> DataFrame:
    return R.max_sale_per_city(_sales(spark, root))


def parse_sale_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed sale records; invalid lines are written to a quarantine folder."""
    lines = _sales(spark, root)
    out = workspace(spark, "parse_sale_lines")
    R.invalid_sales(lines).write.parquet(f"{out}/quarantine")
    return R.valid_sales(lines)


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "score_lines")


def score_ranking(spark: SparkSession, root: str, out: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Ranked score rows, also written as sorted text, both to the folder ``out``.

    Invalid lines go to a quarantine folder; the ranked rows are written once
    and read back, so the text output and the result come from one ranking.
    """
    lines = _scores(spark, root)
    out = out or workspace(spark, "score_ranking")
    R.score_bad_lines(lines).write.mode(mode).parquet(f"{out}/quarantine")
    R.score_ranking(lines).write.mode(mode).parquet(f"{out}/ranked")
    ranked = spark.read.parquet(f"{out}/ranked")
    value = F.concat_ws(",", "chinese", "math", "english", "total")
    write_sorted_text(ranked, f"{out}/text", value, [F.col("pos")], mode=mode)
    return ranked.select("chinese", "math", "english", "total", "pos")


def score_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    return R.score_bad_lines(_scores(spark, root))


def with_uuid(spark: SparkSession, root: str) -> DataFrame:
    """Score lines keyed by a random UUID, written once and read back."""
    out = workspace(spark, "with_uuid")
    R.with_uuid(_scores(spark, root).select("line")).write.parquet(out)
    return spark.read.parquet(out)


# Expected-result SQL for DuckDB over the same tables.
_ROSTER = ("SELECT file_path, line, string_split(line, ',') AS p, CASE WHEN contains("
           "regexp_extract(file_path, '[^/]*$'), 'class') THEN 'class' ELSE 'student' END AS role "
           "FROM roster_lines")
_CLASSES = f"SELECT p[1] AS class_id, p[2] AS class_name FROM ({_ROSTER}) WHERE role = 'class' AND len(p) >= 2"
_STUDENTS = (f"SELECT p[1] AS id, p[2] AS name, p[3] AS class_id FROM ({_ROSTER}) "
             "WHERE role = 'student' AND len(p) >= 3")
_LOOKUP = f"SELECT class_id, max(class_name) AS class_name FROM ({_CLASSES}) GROUP BY class_id"
ROSTER_JOIN_SQL = (f"SELECT s.id, s.name, coalesce(l.class_name, '') AS class_name FROM ({_STUDENTS}) s "
                   f"LEFT JOIN ({_LOOKUP}) l ON s.class_id = l.class_id")
CLASS_LOOKUP_SQL = (f"SELECT class_id, max(class_name) AS class_name, count(DISTINCT class_name)::BIGINT "
                    f"AS n_names FROM ({_CLASSES}) GROUP BY class_id")
ROSTER_BAD_LINES_SQL = (f"SELECT file_path, line, role FROM ({_ROSTER}) "
                        "WHERE len(p) < CASE WHEN role = 'class' THEN 2 ELSE 3 END")
STUDENTS_PER_CLASS_SQL = (
    f"SELECT s.class_id, coalesce(l.class_name, '') AS class_name, s.n AS n_students FROM "
    f"(SELECT class_id, count(*)::BIGINT AS n FROM ({_STUDENTS}) GROUP BY class_id) s "
    f"LEFT JOIN ({_LOOKUP}) l ON s.class_id = l.class_id")

_SALE_OK = "len(p) >= 3 AND regexp_full_match(p[3], '-?[0-9]+') AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL"
_SALES = (f"SELECT line, p[1] AS id, p[2] AS city, TRY_CAST(p[3] AS BIGINT) AS sale FROM "
          f"(SELECT line, string_split(line, ',') AS p FROM {{src}}) WHERE {_SALE_OK}")
_DISTINCT_SALES = _SALES.format(src="(SELECT DISTINCT line FROM city_sale_lines)")
PARSE_SALE_LINES_SQL = f"SELECT id, city, sale FROM ({_SALES.format(src='city_sale_lines')})"
MAX_SALE_WITH_TIES_SQL = (
    f"WITH v AS ({_DISTINCT_SALES}) SELECT sale AS max_sale, string_agg(city, ',' ORDER BY line) "
    "AS cities FROM v WHERE sale = (SELECT max(sale) FROM v) GROUP BY sale")
MAX_SALE_PER_CITY_SQL = (
    f"WITH v AS ({_DISTINCT_SALES}), m AS (SELECT city, max(sale) AS max_sale FROM v GROUP BY city) "
    "SELECT m.city, m.max_sale, count(*)::BIGINT AS n_lines FROM m JOIN v "
    "ON v.city = m.city AND v.sale = m.max_sale GROUP BY m.city, m.max_sale")

_SCORE_INT = "(regexp_full_match(trim(p[{i}]), '-?[0-9]+') AND TRY_CAST(trim(p[{i}]) AS INTEGER) IS NOT NULL)"
_SCORE_OK = " AND ".join(_SCORE_INT.format(i=i) for i in (1, 2, 3))
_SCORES = ("SELECT line, string_split(line, ',') AS p FROM score_lines")
SCORE_BAD_LINES_SQL = (
    f"SELECT line, CASE WHEN len(p) < 3 THEN 'too_few_fields' ELSE 'not_integer' END AS reason "
    f"FROM ({_SCORES}) WHERE NOT (len(p) >= 3 AND {_SCORE_OK})")
SCORE_RANKING_SQL = (
    "SELECT chinese, math, english, total, row_number() OVER (ORDER BY total DESC, chinese DESC, "
    "math DESC)::BIGINT AS pos FROM (SELECT c AS chinese, m AS math, e AS english, "
    "(c::BIGINT + m + e) AS total FROM (SELECT TRY_CAST(trim(p[1]) AS INTEGER) AS c, "
    "TRY_CAST(trim(p[2]) AS INTEGER) AS m, TRY_CAST(trim(p[3]) AS INTEGER) AS e "
    f"FROM ({_SCORES}) WHERE len(p) >= 3 AND {_SCORE_OK}))")
