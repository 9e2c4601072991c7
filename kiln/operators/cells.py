"""Versioned wide-column tables over an append-only log of cell changes.

A change is a row ``seq, table_name, row_key, family, qualifier, ts, op,
value``. ``op`` is 'put' or 'delete_row'; a row delete carries no column and
removes every cell of its row with a timestamp up to its own, so a later put
revives the row. ``seq`` is unique per change; a redelivered change repeats
its whole row. Families are declared per table with a version limit.

Reads resolve the log with aggregates rather than per-row windows wherever
possible:

* the newest live value of a cell is ``max(struct(ts, seq, value))`` per cell,
  a partially aggregated maximum, so a hot row or cell is reduced inside each
  map task before any shuffle;
* deletes reduce to one ``max(ts)`` per row key; a put dies when its row has a
  delete at or after its timestamp. The newest put of a cell is dead exactly
  when all its older puts are, so deletes apply after choosing the winner;
* the newest N versions use a row-number limit that Spark evaluates partially
  before the shuffle, and deletes again only cut a suffix of old versions.

Key predicates may be applied to the change log before resolution (a row's
cells and deletes share its key); value predicates only after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.cellbytes import bytes_int, int_bytes, text_bytes, text_value
from kiln.operators.ordering import number_rows

CHANGE_SCHEMA = ("seq bigint, table_name string, row_key string, family string, "
                 "qualifier string, ts bigint, op string, value binary")
CHANGE_COLS = ("seq", "table_name", "row_key", "family", "qualifier", "ts", "op", "value")
CELL_KEY = ("table_name", "row_key", "family", "qualifier")
ROW_KEY = ("table_name", "row_key")


def declared(families: DataFrame) -> DataFrame:
    """``table_name, family, max_versions``, one row per declared family."""
    return families.groupBy("table_name", "family").agg(
        F.max(F.greatest(F.col("max_versions"), F.lit(1))).alias("max_versions"))


def column_filter(columns: list[tuple[str, str]]) -> Column:
    """Cells in any of the ``(family, qualifier)`` pairs."""
    cond = F.lit(False)
    for fam, qual in columns:
        cond = cond | ((F.col("family") == fam) & (F.col("qualifier") == qual))
    return cond


def valid_puts(changes: DataFrame, families: DataFrame, put_filter: Column | None = None) -> DataFrame:
    """Puts with family, qualifier and value to a declared family.

    ``put_filter`` restricts the puts by column (family or qualifier); such a
    restriction is safe before resolution because deletes are kept apart.
    """
    puts = changes.where((F.col("op") == "put") & F.col("family").isNotNull()
                         & F.col("qualifier").isNotNull() & F.col("value").isNotNull())
    if put_filter is not None:
        puts = puts.where(put_filter)
    return puts.join(declared(families).select("table_name", "family"),
                     ["table_name", "family"], "left_semi")


def row_deletes(changes: DataFrame) -> DataFrame:
    """``table_name, row_key, del_ts``: the latest row delete of each row."""
    return (changes.where(F.col("op") == "delete_row")
            .groupBy(*ROW_KEY).agg(F.max("ts").alias("del_ts")))


def drop_deleted(cells: DataFrame, changes: DataFrame) -> DataFrame:
    """Remove cells whose row has a delete at or after the cell's timestamp."""
    dels = row_deletes(changes)
    cond = ((cells["table_name"] == dels["table_name"]) & (cells["row_key"] == dels["row_key"])
            & (cells["ts"] <= dels["del_ts"]))
    return cells.join(dels, cond, "left_anti")


def latest_cells(changes: DataFrame, families: DataFrame,
                 put_filter: Column | None = None) -> DataFrame:
    """The newest live value of every cell.

    ``table_name, row_key, family, qualifier, ts, seq, value``.
    """
    puts = valid_puts(changes, families, put_filter)
    newest = puts.groupBy(*CELL_KEY).agg(F.max(F.struct("ts", "seq", "value")).alias("_w"))
    cells = newest.select(*CELL_KEY, F.col("_w.ts").alias("ts"), F.col("_w.seq").alias("seq"),
                          F.col("_w.value").alias("value"))
    return drop_deleted(cells, changes)


def changes_between(changes: DataFrame, families: DataFrame, since: int, until: int) -> DataFrame:
    """Cells whose value at time ``until`` differs from that at ``since``.

    ``table_name, row_key, family, qualifier, change, old_value, new_value`` with
    change 'added', 'changed' or 'removed'. A state at a time follows from the
    changes up to that time alone, so both come from one pass over the log.
    """
    def newest(until_ts: int) -> Column:
        return F.max(F.when(F.col("ts") <= until_ts, F.struct("ts", "seq", "value")))

    def deleted(until_ts: int) -> Column:
        return F.max(F.when(F.col("ts") <= until_ts, F.col("ts")))

    def value(state: str, delete: str) -> Column:
        return F.when(F.col(delete).isNull() | (F.col(f"{state}.ts") > F.col(delete)), F.col(f"{state}.value"))

    seen = changes.where(F.col("ts") <= until)
    states = valid_puts(seen, families).groupBy(*CELL_KEY).agg(newest(since).alias("_old"), newest(until).alias("_new"))
    dels = (seen.where(F.col("op") == "delete_row").groupBy(*ROW_KEY)
            .agg(deleted(since).alias("_old_delete"), deleted(until).alias("_new_delete")))
    both = states.join(dels, list(ROW_KEY), "left").select(
        *CELL_KEY, value("_old", "_old_delete").alias("old_value"), value("_new", "_new_delete").alias("new_value"))
    change = (F.when(F.col("old_value").isNull(), "added").when(F.col("new_value").isNull(), "removed").otherwise("changed"))
    return (both.where(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select(*CELL_KEY, change.alias("change"), "old_value", "new_value"))


def version_cap(families: DataFrame) -> int:
    """The largest declared version limit (a read of the small family catalog)."""
    row = declared(families).agg(F.max("max_versions")).first()
    return int(row[0] or 1)


def resolve_versions(changes: DataFrame, families: DataFrame, versions: int | None = None,
                     put_filter: Column | None = None) -> DataFrame:
    """Stored versions: per cell the winning puts of its newest N timestamps.

    N is the family's ``max_versions`` (and at most ``versions`` if given).
    Among puts of one cell and timestamp the greatest ``seq`` wins. Output:
    ``table_name, row_key, family, qualifier, ts, seq, value, version`` with
    version 1 for the newest timestamp.
    """
    cap = versions if versions is not None else version_cap(families)
    puts = valid_puts(changes, families, put_filter).join(
        declared(families), ["table_name", "family"])
    per_ts = puts.groupBy(*CELL_KEY, "ts").agg(
        F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq"),
        F.max("max_versions").alias("max_versions"))
    w = Window.partitionBy(*CELL_KEY).orderBy(F.desc("ts"))
    ranked = per_ts.withColumn("version", F.row_number().over(w))
    kept = ranked.where((F.col("version") <= F.lit(cap))
                        & (F.col("version") <= F.col("max_versions")))
    kept = kept.select(*CELL_KEY, "ts", "seq", "value", F.col("version").cast("int"))
    return drop_deleted(kept, changes)


# ----------------------------------------------------------------- reads

def key_in(keys: list[str]) -> Column:
    return F.col("row_key").isin(list(keys))


def key_range(start: str | None = None, stop: str | None = None) -> Column:
    """``start <= row_key < stop`` in byte order (strings compare as UTF-8 bytes)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_key") >= F.lit(start))
    if stop is not None:
        cond = cond & (F.col("row_key") < F.lit(stop))
    return cond


def compare_key(op: str, key: str) -> Column:
    """Row-key comparison by one of =, !=, <, <=, >, >= in byte order."""
    c, k = F.col("row_key"), F.lit(key)
    return {"=": c == k, "!=": c != k, "<": c < k, "<=": c <= k, ">": c > k, ">=": c >= k}[op]


def value_contains(text: str) -> Column:
    """Decoded value, lower-cased, contains ``text`` lower-cased."""
    return F.lower(text_value("value")).contains(text.lower())


def with_positions(cells: DataFrame) -> DataFrame:
    """Adds ``pos``: 1-based rank by row key, family, qualifier (byte order).

    Cells are unique per key, so a rank over a range-partitioned sort is exact.
    """
    return number_rows(cells, [F.asc("row_key"), F.asc("family"), F.asc("qualifier")])


def nested_rows(cells: DataFrame) -> DataFrame:
    """``row_key, cells``: family -> qualifier -> {ts: value} per row."""
    per_family = cells.groupBy("row_key", "family").agg(
        F.map_from_entries(F.collect_list(F.struct(
            "qualifier", F.create_map(F.col("ts"), F.col("value"))))).alias("q"))
    return per_family.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("family", "q"))).alias("cells"))


def select_columns(cells: DataFrame, columns: list[tuple[str, str, str]]) -> DataFrame:
    """Wide projection: one row per row key having any of ``columns``.

    ``columns`` holds ``(family, qualifier, output_name)``; values decode as
    UTF-8 text and a missing cell is NULL.
    """
    cond = None
    for fam, qual, _ in columns:
        c = (F.col("family") == fam) & (F.col("qualifier") == qual)
        cond = c if cond is None else (cond | c)
    picked = cells.where(cond)
    return picked.groupBy("row_key").agg(*[
        F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == qual),
                     text_value("value"))).alias(name)
        for fam, qual, name in columns])


def scan_page(cells: DataFrame, start: str, size: int) -> DataFrame:
    """Cells of the first ``size`` row keys at or after ``start``.

    The page's keys come from a global top-``size`` (a per-partition limit
    and one merge of ``size`` keys); the cells are then semi-joined to them.
    """
    keys = (cells.where(F.col("row_key") >= F.lit(start)).select("row_key").distinct()
            .orderBy("row_key").limit(size))
    return cells.join(keys, "row_key", "left_semi")


def scan_batched(cells: DataFrame, batch: int) -> DataFrame:
    """Adds ``chunk``: each row's cells in family, qualifier order, ``batch`` at a time."""
    w = Window.partitionBy("row_key").orderBy("family", "qualifier")
    return cells.withColumn(
        "chunk", F.floor((F.row_number().over(w) - 1) / batch).cast("int"))


def keys_only(cells: DataFrame) -> DataFrame:
    """Cells with ``value_len`` in place of the value."""
    return cells.select("row_key", "family", "qualifier", "ts",
                        F.octet_length("value").cast("int").alias("value_len"))


def secondary_index(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """``index_key, row_key, ts, seq``: each row's latest value of one column."""
    return (cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
            .select(text_value("value").alias("index_key"), "row_key", "ts", "seq"))


def latest_writer(index: DataFrame) -> DataFrame:
    """``index_key, row_key``: per value, the row that wrote it last."""
    return index.groupBy("index_key").agg(
        F.max_by("row_key", F.struct("ts", "seq")).alias("row_key"))


def count_live_rows(cells: DataFrame) -> DataFrame:
    """``table_name, num``: distinct live row keys per table."""
    rows = cells.select("table_name", "row_key").distinct()
    return rows.groupBy("table_name").agg(F.count(F.lit(1)).alias("num"))


def range_of(boundaries: list, key: Column | None = None) -> Column:
    """Number of boundaries <= the key (strings or bytes, unsigned order)."""
    k = F.col("row_key") if key is None else key
    total = F.lit(0)
    for b in boundaries:
        total = total + F.when(k >= F.lit(b), 1).otherwise(0)
    return total.cast("int")


def rows_per_range(cells: DataFrame, boundaries: list[str]) -> DataFrame:
    rows = cells.select("row_key").distinct()
    return (rows.groupBy(range_of(boundaries).alias("key_range"))
            .agg(F.count(F.lit(1)).alias("num")))


def even_ranges(cells: DataFrame, ranges: int) -> DataFrame:
    """``key_range, start_key, end_key, num``: key ranges that hold equally many rows, within one.

    Ranges follow each other without gaps; the first has no start and the last no
    end. Fewer rows than ``ranges`` give one range each.
    """
    rows = number_rows(cells.select("row_key").distinct(), [F.asc("row_key")])
    total = rows.agg(F.count(F.lit(1))).scalar()
    place = F.floor((F.col("pos") - 1) * F.least(total, F.lit(ranges)) / total).cast("int")
    found = rows.groupBy(place.alias("key_range")).agg(F.min("row_key").alias("start_key"), F.count(F.lit(1)).alias("num"))
    in_order = Window.orderBy("key_range")  # at most ``ranges`` rows
    return found.select("key_range", F.when(F.col("key_range") > 0, F.col("start_key")).alias("start_key"),
                        F.lead("start_key").over(in_order).alias("end_key"), "num")


def pages(cells: DataFrame, size: int) -> DataFrame:
    """``page_no, first_key, last_key, num, cells``: the table's rows in key order, ``size`` to a page."""
    per_row = number_rows(cells.groupBy("row_key").agg(F.count(F.lit(1)).alias("cells")), [F.asc("row_key")])
    return (per_row.groupBy((F.floor((F.col("pos") - 1) / size) + 1).alias("page_no"))
            .agg(F.min("row_key").alias("first_key"), F.max("row_key").alias("last_key"),
                 F.count(F.lit(1)).cast("int").alias("num"), F.sum("cells").alias("cells")))


def cells_per_column(cells: DataFrame) -> DataFrame:
    return cells.groupBy("table_name", "family", "qualifier").agg(
        F.count(F.lit(1)).alias("cells"))


def people_wide(cells: DataFrame) -> DataFrame:
    """Typed wide view of people rows: name, age (int), money (int), bio."""
    def pick(fam: str, qual: str, expr: Column) -> Column:
        return F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == qual), expr))
    age_text = text_value("value")
    age = F.when(age_text.rlike(r"^-?[0-9]+\z"), age_text.try_cast("int"))
    return cells.groupBy("row_key").agg(
        pick("info", "name", text_value("value")).alias("name"),
        pick("info", "age", age).alias("age"),
        pick("info", "money", bytes_int("value")).alias("money"),
        pick("data", "bio", text_value("value")).alias("bio"))


# ----------------------------------------------------------------- writes

def classify_changes(changes: DataFrame, families: DataFrame) -> DataFrame:
    """Changes with ``reason``: NULL when good, else the first problem found.

    'bad_op', 'missing_field' (a put without family, qualifier or value) or
    'undeclared_family' (a put to a family its table does not declare).
    """
    fams = declared(families).select("table_name", "family", F.lit(True).alias("_declared"))
    joined = changes.join(fams, ["table_name", "family"], "left")
    is_put = F.col("op") == "put"
    reason = (F.when(~F.col("op").isin("put", "delete_row") | F.col("op").isNull(), F.lit("bad_op"))
              .when(is_put & (F.col("family").isNull() | F.col("qualifier").isNull()
                              | F.col("value").isNull()), F.lit("missing_field"))
              .when(is_put & F.col("_declared").isNull(), F.lit("undeclared_family")))
    return joined.select(*CHANGE_COLS, reason.alias("reason"))


def accepted_changes(changes: DataFrame, families: DataFrame) -> DataFrame:
    """Good changes, one row per seq."""
    good = classify_changes(changes, families).where(F.col("reason").isNull())
    return good.select(*CHANGE_COLS).dropDuplicates(["seq"])


def rejected_changes(changes: DataFrame, families: DataFrame) -> DataFrame:
    """``seq, table_name, row_key, reason`` per distinct seq of a bad change."""
    bad = classify_changes(changes, families).where(F.col("reason").isNotNull())
    return bad.select("seq", "table_name", "row_key", "reason").dropDuplicates(["seq"])


def row_deletes_for(spark, table: str, keys: list[str], ts: int) -> DataFrame:
    """Row-delete changes for ``keys``, still without seq."""
    none = F.lit(None)
    return spark.createDataFrame([(key,) for key in keys], "row_key string").select(
        F.lit(table).alias("table_name"), "row_key", none.cast("string").alias("family"),
        none.cast("string").alias("qualifier"), F.lit(ts).cast("bigint").alias("ts"),
        F.lit("delete_row").alias("op"), none.cast("binary").alias("value"))


def put_cells(rows: DataFrame, table: str, key: str, columns: dict[tuple[str, str], str],
              ts: int, first_seq: Column | int) -> DataFrame:
    """Upserts of some cells of each row: one put per non-NULL value.

    ``columns`` maps ``(family, qualifier)`` to a column of ``rows``; string
    columns are stored as UTF-8 and integer columns as 4-byte big-endian ints.
    Other cells of the rows are left alone. Each put gets a unique seq from
    ``first_seq`` upwards (unique, not dense).
    """
    types = dict(rows.dtypes)
    cells = []
    for (fam, qual), name in columns.items():
        value = int_bytes(name) if types[name] in ("int", "bigint", "smallint", "tinyint") \
            else text_bytes(F.col(name).cast("string"))
        cells.append(F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"),
                              value.alias("value")))
    exploded = rows.select(F.col(key).cast("string").alias("row_key"),
                           F.explode(F.array(*cells)).alias("_c")).where(F.col("_c.value").isNotNull())
    seq = F.lit(first_seq) if isinstance(first_seq, int) else first_seq
    return exploded.select(
        (seq + F.monotonically_increasing_id()).cast("bigint").alias("seq"),
        F.lit(table).alias("table_name"), "row_key", F.col("_c.family").alias("family"),
        F.col("_c.qualifier").alias("qualifier"), F.lit(ts).cast("bigint").alias("ts"),
        F.lit("put").alias("op"), F.col("_c.value").alias("value"))


def generate_rows(spark, table: str, prefix: str, start: int, end: int,
                  columns: dict[tuple[str, str], str | None], ts: int, first_seq: int) -> DataFrame:
    """Bulk-load puts for keys ``prefix + i``, ``i`` in ``[start, end)``.

    A column maps to a text prefix (value ``text + i``) or to None (value is
    the number ``i`` as text). Built on ``spark.range``, so the rows are
    generated in parallel.
    """
    ids = spark.range(start, end)
    values = {
        (fam, qual): (F.concat(F.lit(text), F.col("id").cast("string")) if text is not None
                      else F.col("id").cast("string"))
        for (fam, qual), text in columns.items()}
    names = {k: f"_v{i}" for i, k in enumerate(values)}
    rows = ids.select(F.concat(F.lit(prefix), F.col("id").cast("string")).alias("key"),
                      *[v.alias(names[k]) for k, v in values.items()])
    return put_cells(rows, table, "key", names, ts, first_seq)


def filter_all(cells: DataFrame, predicates: list[Column]) -> DataFrame:
    """Cells meeting every predicate (a filter list is a conjunction)."""
    cond = F.lit(True)
    for p in predicates:
        cond = cond & p
    return cells.where(cond)
