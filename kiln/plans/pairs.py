"""Whitespace-separated record jobs and their Parquet outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.operators import pairs as P
from kiln.session import workspace
from kiln.sources.tables import read_table


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pair_lines")


def parse_pair_lines(spark: SparkSession, root: str) -> DataFrame:
    return P.parse_pairs(_pairs(spark, root))


def write_people_parquet(lines: DataFrame, out: str) -> None:
    """'id name' lines to Parquet ``id int32, name UTF-8``; bad ids to quarantine."""
    people = P.lines_named(lines, "people_")
    P.good_people(people).write.mode("overwrite").parquet(f"{out}/records")
    P.bad_people(people).write.mode("overwrite").parquet(f"{out}/quarantine")


def pairs_to_parquet(spark: SparkSession, root: str) -> DataFrame:
    out = workspace(spark, "pairs_to_parquet")
    write_people_parquet(_pairs(spark, root), out)
    return spark.read.schema(P.PEOPLE_SCHEMA).parquet(f"{out}/records")


def read_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Reads the people Parquet output back with its declared schema."""
    out = workspace(spark, "read_parquet")
    write_people_parquet(_pairs(spark, root), out)
    return spark.read.schema(P.PEOPLE_SCHEMA).parquet(f"{out}/records")


def write_nested_parquet(lines: DataFrame, out: str, seed: int = 42) -> None:
    P.nested_records(P.lines_named(lines, "city_ip_"), seed).write.mode("overwrite").parquet(out)


def pairs_to_nested_parquet(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    out = workspace(spark, "pairs_to_nested")
    write_nested_parquet(_pairs(spark, root), out, seed)
    return spark.read.schema(P.NESTED_SCHEMA).parquet(out)


def project_nested(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    out = workspace(spark, "project_nested")
    write_nested_parquet(_pairs(spark, root), out, seed)
    return P.project_nested(spark.read.schema(P.NESTED_SCHEMA).parquet(out))


# Expected-result SQL for DuckDB over the same tables.
_WS = "[ \\t\\n\\r\\x0B\\f]"
_SPLIT = (f"SELECT file_path, regexp_split_to_array(regexp_replace(line, '{_WS}+$', ''), '{_WS}+') "
          "AS p FROM pair_lines")
PARSE_PAIR_LINES_SQL = f"SELECT file_path, p[1] AS f1, p[2] AS f2 FROM ({_SPLIT}) WHERE len(p) = 2"
_PEOPLE = (f"SELECT CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS INTEGER) END AS id, "
           f"f2 AS name FROM ({PARSE_PAIR_LINES_SQL}) WHERE starts_with(regexp_extract(file_path, "
           "'[^/]*$'), 'people_')")
PAIRS_TO_PARQUET_SQL = f"SELECT id, name FROM ({_PEOPLE}) WHERE id IS NOT NULL"
