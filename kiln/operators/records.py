"""Delimited record jobs: rosters, sales, exam scores and surrogate keys.

Records are split at every comma with empty fields kept; fields are taken by
position and extra fields are ignored. Keys stay untrimmed text unless a job
says otherwise, so '01', ' 3' and '1' are different keys.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.functions.fields import (comma_fields, field, int32_trimmed, whitespace_fields,
                                   whole_number)
from kiln.functions.text import base_name
from kiln.operators.ordering import number_rows

# ---------------------------------------------------------------- generic


def parse_delimited(lines: DataFrame, fields: list[tuple[str, str]], sep: str = ",",
                    on_error: str = "fail", col: str = "line") -> DataFrame:
    """Typed columns taken by position from ``sep``-separated lines.

    ``fields`` lists ``(name, type)`` with type 'string', 'int' or 'bigint';
    extra fields are ignored. A short record or an unparsable number raises
    with ``on_error='fail'`` and drops the line with ``'drop'``.
    """
    parts = F.split(F.col(col), re.escape(sep), -1)
    df = lines.select(parts.alias("_p"))
    cols, ok = [], F.lit(True)
    for i, (name, kind) in enumerate(fields):
        raw = field("_p", i)
        value = raw if kind == "string" else F.when(raw.rlike(r"^-?[0-9]+\z"), raw.try_cast(kind))
        ok = ok & value.isNotNull()
        cols.append(value.alias(name))
    checked = df.select(*cols, ok.alias("_ok"))
    if on_error == "drop":
        return checked.where("_ok").drop("_ok")
    failure = F.raise_error(F.lit("malformed delimited record"))
    return checked.select(*[F.when(F.col("_ok"), F.col(n)).otherwise(failure).alias(n)
                            for n, _ in fields])


def parse_fixed_arity(lines: DataFrame, names: list[str], col: str = "line") -> DataFrame:
    """Whitespace-separated lines with exactly ``len(names)`` fields, as strings."""
    df = lines.select(whitespace_fields(col).alias("_p"))
    return (df.where(F.size("_p") == len(names))
            .select(*[field("_p", i).alias(n) for i, n in enumerate(names)]))


# ---------------------------------------------------------------- rosters


def classify_roster(lines: DataFrame, dim_marker: str = "class") -> DataFrame:
    """``file_path, line, role, parts, ok``: role by base name, validity by arity."""
    parts = comma_fields("line")
    role = F.when(base_name("file_path").contains(dim_marker), F.lit("class")) \
        .otherwise(F.lit("student"))
    df = lines.select("file_path", "line", role.alias("role"), parts.alias("parts"))
    need = F.when(F.col("role") == "class", 2).otherwise(3)
    return df.withColumn("ok", F.size("parts") >= need)


def class_lines(roster: DataFrame) -> DataFrame:
    """``class_id, class_name`` of valid class lines."""
    return (roster.where((F.col("role") == "class") & F.col("ok"))
            .select(field("parts", 0).alias("class_id"), field("parts", 1).alias("class_name")))


def student_lines(roster: DataFrame) -> DataFrame:
    """``id, name, class_id`` of valid student lines, repeats kept."""
    return (roster.where((F.col("role") == "student") & F.col("ok"))
            .select(field("parts", 0).alias("id"), field("parts", 1).alias("name"),
                    field("parts", 2).alias("class_id")))


def roster_bad_lines(roster: DataFrame) -> DataFrame:
    """``file_path, line, role`` of lines with too few fields for their role."""
    return roster.where(~F.col("ok")).select("file_path", "line", "role")


def class_lookup(classes: DataFrame) -> DataFrame:
    """``class_id, class_name, n_names``: the greatest name wins per class id."""
    return classes.groupBy("class_id").agg(
        F.max("class_name").alias("class_name"),
        F.count_distinct("class_name").alias("n_names"))


def lookup_join(facts: DataFrame, dim: DataFrame, on: str, value: str,
                default: str = "") -> DataFrame:
    """Left outer many-to-one join: every fact once, ``default`` when unmatched.

    ``dim`` is reduced to one row per key first, so facts are never multiplied.
    The reduced dimension is usually tiny, and adaptive execution turns the
    join into a broadcast join once its real size is known; a large one stays
    a sort-merge join whose hot keys are split by the skew-join rule.
    """
    one = dim.groupBy(on).agg(F.max(value).alias(value))
    joined = facts.join(one, on, "left")
    return joined.withColumn(value, F.coalesce(F.col(value), F.lit(default)))


def roster_join(roster: DataFrame) -> DataFrame:
    """``id, name, class_name`` for every valid student line."""
    students = student_lines(roster)
    return (lookup_join(students, class_lines(roster), "class_id", "class_name")
            .select("id", "name", "class_name"))


def students_per_class(roster: DataFrame) -> DataFrame:
    """``class_id, class_name, n_students`` over valid student lines."""
    counts = student_lines(roster).groupBy("class_id").agg(
        F.count(F.lit(1)).alias("n_students"))
    return (lookup_join(counts, class_lines(roster), "class_id", "class_name")
            .select("class_id", "class_name", "n_students"))


# ---------------------------------------------------------------- sales


def parse_sales(lines: DataFrame) -> DataFrame:
    """``line, id, city, sale, ok``: sale is a whole number in field 2."""
    parts = comma_fields("line")
    df = lines.select("line", parts.alias("_p"))
    return df.select(
        "line", field("_p", 0).alias("id"), field("_p", 1).alias("city"),
        whole_number(field("_p", 2)).alias("sale"),
    ).withColumn("ok", F.col("sale").isNotNull())


def valid_sales(lines: DataFrame) -> DataFrame:
    """``id, city, sale`` of valid lines, repeats kept."""
    return parse_sales(lines).where("ok").select("id", "city", "sale")


def invalid_sales(lines: DataFrame) -> DataFrame:
    return parse_sales(lines).where(~F.col("ok")).select("line")


def max_sale_with_ties(lines: DataFrame) -> DataFrame:
    """``max_sale, cities``: the top sale over distinct lines and every city
    reaching it, in whole-line byte order, comma-joined.

    The maximum is a one-row global aggregate used as a scalar subquery.
    """
    valid = parse_sales(lines.select("line").distinct()).where("ok")
    top = valid.agg(F.max("sale")).scalar()
    winners = valid.where(F.col("sale") == top)
    return winners.groupBy(F.col("sale").alias("max_sale")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line", "city"))),
                                 lambda x: x["city"]), ",").alias("cities"))


def max_sale_per_city(lines: DataFrame) -> DataFrame:
    """``city, max_sale, n_lines`` over distinct valid lines."""
    valid = parse_sales(lines.select("line").distinct()).where("ok")
    per_sale = valid.groupBy("city", "sale").agg(F.count(F.lit(1)).alias("n"))
    best = per_sale.groupBy("city").agg(F.max(F.struct("sale", "n")).alias("b"))
    return best.select("city", F.col("b.sale").alias("max_sale"),
                       F.col("b.n").alias("n_lines"))


# ---------------------------------------------------------------- scores

SCORE_FIELDS = ("chinese", "math", "english")


def parse_scores(lines: DataFrame) -> DataFrame:
    """``line, chinese, math, english, reason``; reason is NULL for valid lines."""
    parts = comma_fields("line")
    df = lines.select("line", parts.alias("_p"))
    typed = df.select("line", F.size("_p").alias("_k"),
                      *[int32_trimmed(field("_p", i)).alias(n) for i, n in enumerate(SCORE_FIELDS)])
    reason = (F.when(F.col("_k") < 3, F.lit("too_few_fields"))
              .when(F.col("chinese").isNull() | F.col("math").isNull()
                    | F.col("english").isNull(), F.lit("not_integer")))
    return typed.select("line", *SCORE_FIELDS, reason.alias("reason"))


def score_bad_lines(lines: DataFrame) -> DataFrame:
    return parse_scores(lines).where(F.col("reason").isNotNull()).select("line", "reason")


def scored(lines: DataFrame) -> DataFrame:
    """``chinese, math, english, total`` of valid lines; total is 64-bit."""
    valid = parse_scores(lines).where(F.col("reason").isNull())
    total = (F.col("chinese").cast("bigint") + F.col("math").cast("bigint")
             + F.col("english").cast("bigint"))
    return valid.select(*SCORE_FIELDS, total.alias("total"))


def score_ranking(lines: DataFrame) -> DataFrame:
    """Valid score rows with ``pos`` by total, chinese, math, all descending."""
    rows = scored(lines)
    return number_rows(rows, [F.desc("total"), F.desc("chinese"), F.desc("math")])


# ---------------------------------------------------------------- keys


def with_uuid(df: DataFrame, name: str = "row_uuid") -> DataFrame:
    """Adds a random version-4 UUID per row. Write the result before reusing
    the keys: recomputation would draw new ones."""
    return df.withColumn(name, F.uuid())
