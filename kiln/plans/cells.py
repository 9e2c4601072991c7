"""Wide-column table jobs over the ``cell_changes`` log and ``cell_families``.

Reads of one table filter the log by table name (and by row key where the job
has key predicates) before resolution, so those predicates reach the Parquet
scan. Column restrictions apply to puts only; value predicates apply after
resolution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.cellbytes import bytes_int, text_value
from kiln.operators import cells as C
from kiln.operators.cell_history import periods
from kiln.operators.pairs import good_people, lines_named
from kiln.session import read_written, workspace
from kiln.sinks.cell_store import CellStore
from kiln.sinks.entry_index import remove_stale
from kiln.sinks.sorted_cells import read_sorted_cells, write_sorted_cells
from kiln.sinks.value_index import search_values, write_value_index
from kiln.sinks.versions import new_version, read_newest, write_version
from kiln.sources.tables import read_table

PEOPLE, T1, TEACHER = "people", "t1", "staff:teacher"
CELL_OUT = ("row_key", "family", "qualifier", "ts", "value")
PUT_TS = 1775001600000
PERSON = {"name": ("info", "name", text_value), "age": ("info", "age", text_value), "money": ("info", "money", bytes_int)}
HISTORY = "row_key string, valid_from bigint, valid_to bigint, name string, age string, money int"


def changes(spark: SparkSession, root: str, table: str | None = None,
            key_filter: Column | None = None) -> DataFrame:
    ch = read_table(spark, root, "cell_changes")
    if table is not None:
        ch = ch.where(F.col("table_name") == table)
    if key_filter is not None:
        ch = ch.where(key_filter)
    return ch


def families(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cell_families")


def latest(spark: SparkSession, root: str, table: str | None = None,
           key_filter: Column | None = None, put_filter: Column | None = None) -> DataFrame:
    return C.latest_cells(changes(spark, root, table, key_filter), families(spark, root), put_filter)


def latest_cells(spark: SparkSession, root: str) -> DataFrame:
    return latest(spark, root).select("table_name", *CELL_OUT)


def resolve_versions(spark: SparkSession, root: str) -> DataFrame:
    return C.resolve_versions(changes(spark, root), families(spark, root))


def loaded_store(spark: SparkSession, root: str, folder: str | None) -> CellStore:
    """The store in ``folder``, holding every change of the log; without a folder, a new one."""
    store = CellStore(spark, folder or workspace(spark, "cell_store"))
    store.load(changes(spark, root), families(spark, root))
    return store


def compact_cells(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load the log into ``store``, compact it and read all cell versions back."""
    compacted = loaded_store(spark, root, store)
    compacted.compact(families(spark, root))
    return compacted.changes().select(*C.CELL_KEY, "ts", "seq", "value")


def delete_rows(spark: SparkSession, root: str,
                keys: tuple[str, ...] = ("row1", "row23", "row100", "absent-key"),
                ts: int = PUT_TS, store: str | None = None) -> DataFrame:
    """Add row deletes for ``keys`` to ``store`` and read the table's latest cells from it."""
    deleted = loaded_store(spark, root, store)
    deleted.add(C.row_deletes_for(spark, PEOPLE, list(keys), ts))
    return people_in(deleted, families(spark, root))


def people_in(store: CellStore, fams: DataFrame) -> DataFrame:
    """The latest cells of the people table in a store."""
    return C.latest_cells(store.changes().where(F.col("table_name") == PEOPLE), fams).select(*CELL_OUT)


def maintain_people_table(spark: SparkSession, root: str, deleted: tuple[str, ...] = ("row1", "row2", "row100"),
                          ts: int = PUT_TS, store: str | None = None) -> DataFrame:
    """Whole maintenance job on one store, which may hold the changes of earlier runs.

    Loads the change log, puts the names of the pair files, deletes rows a
    millisecond later, compacts the store and reads the people table from it.
    """
    kept = loaded_store(spark, root, store)
    kept.add(name_puts(spark, root, ts))
    kept.add(C.row_deletes_for(spark, PEOPLE, list(deleted), ts + 1))
    kept.compact(families(spark, root))
    return people_in(kept, families(spark, root))


def people_changes_between(spark: SparkSession, root: str, since: int = 1773532800000,
                           until: int = 1774137600000) -> DataFrame:
    """Every cell of the people table that was added, changed or removed between two times."""
    return C.changes_between(changes(spark, root, PEOPLE), families(spark, root), since, until).drop("table_name")


def people_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole history job: one row per period in which a person's name, age and money stayed the same.

    Written to the folder ``out`` in place of an earlier output; without one to a new folder.
    """
    out = out or workspace(spark, "people_history")
    write_version(periods(changes(spark, root, PEOPLE), families(spark, root), PERSON), out)
    return read_newest(spark, out, HISTORY)


def get_rows(spark: SparkSession, root: str,
             keys: tuple[str, ...] = ("row1", "row23", "row100", "nope")) -> DataFrame:
    return latest(spark, root, PEOPLE, C.key_in(list(keys))).select(*CELL_OUT)


def get_cell(spark: SparkSession, root: str,
             keys: tuple[str, ...] = ("row1", "row2", "row3", "nope")) -> DataFrame:
    cells = latest(spark, root, PEOPLE, C.key_in(list(keys)), C.column_filter([("info", "name")]))
    return cells.select("row_key", "ts", "value")


def get_versions(spark: SparkSession, root: str,
                 keys: tuple[str, ...] = ("row1", "row2", "row3")) -> DataFrame:
    versions = C.resolve_versions(changes(spark, root, PEOPLE, C.key_in(list(keys))),
                                  families(spark, root),
                                  put_filter=C.column_filter([("info", "age")]))
    return versions.select("row_key", "ts", "value", "version")


def scan_cells(spark: SparkSession, root: str) -> DataFrame:
    cells = latest(spark, root, PEOPLE).select(*CELL_OUT)
    return C.with_positions(cells)


def scan_cells_nested(spark: SparkSession, root: str) -> DataFrame:
    return C.nested_rows(latest(spark, root, PEOPLE))


def scan_range(spark: SparkSession, root: str, start: str = "row1", stop: str = "row2") -> DataFrame:
    return latest(spark, root, PEOPLE, C.key_range(start, stop)).select(*CELL_OUT)


def select_columns(spark: SparkSession, root: str) -> DataFrame:
    cols = [("info", "name", "name"), ("info", "age", "age")]
    cells = latest(spark, root, PEOPLE, put_filter=C.column_filter([(f, q) for f, q, _ in cols]))
    return C.select_columns(cells, cols)


def filter_row_key(spark: SparkSession, root: str, op: str = ">", key: str = "row23") -> DataFrame:
    return latest(spark, root, T1, C.compare_key(op, key)).select(*CELL_OUT)


def filter_qualifier(spark: SparkSession, root: str, qualifier: str = "name") -> DataFrame:
    return latest(spark, root, T1, put_filter=F.col("qualifier") == qualifier).select(*CELL_OUT)


def filter_value_contains(spark: SparkSession, root: str, text: str = "an") -> DataFrame:
    return latest(spark, root, T1).where(C.value_contains(text)).select(*CELL_OUT)


def search_cell_values(spark: SparkSession, root: str, texts: tuple[str, ...] = ("anna", "zo\u00eb", "tutor77", "stra\u00dfe"),
                       index: str | None = None) -> DataFrame:
    """Latest cells of all tables that contain any of ``texts``, from the stored index in the folder ``index``.

    Without one the index is written first.
    """
    if index is None:
        index = workspace(spark, "value_index")
        write_value_index(latest(spark, root), index)
    return search_values(spark, index, texts)


def filter_all(spark: SparkSession, root: str) -> DataFrame:
    """Row key in [row2, row4) and qualifier 'a', as one conjunction."""
    cells = latest(spark, root, T1, C.key_range("row2", "row4"), F.col("qualifier") == "a")
    return cells.select(*CELL_OUT)


def scan_keys_only(spark: SparkSession, root: str) -> DataFrame:
    return C.keys_only(latest(spark, root, PEOPLE))


def scan_page(spark: SparkSession, root: str, start: str = "\x00\x00\x00\x01",
              size: int = 10) -> DataFrame:
    cells = latest(spark, root, PEOPLE, C.key_range(start, None),
                   C.column_filter([("info", "name")]))
    return C.scan_page(cells, start, size).select(*CELL_OUT)


def scan_batched(spark: SparkSession, root: str, batch: int = 2) -> DataFrame:
    return C.scan_batched(latest(spark, root, PEOPLE).select(*CELL_OUT), batch)


def _age_index(spark: SparkSession, root: str) -> DataFrame:
    cells = latest(spark, root, PEOPLE, put_filter=C.column_filter([("info", "age")]))
    return C.secondary_index(cells, "info", "age")


def secondary_index(spark: SparkSession, root: str) -> DataFrame:
    """The info:age index written as its own table, range-partitioned and
    sorted by index key so lookups by value skip unrelated files."""
    out = workspace(spark, "age_index")
    (_age_index(spark, root).select("index_key", "row_key")
     .repartitionByRange("index_key", "row_key").sortWithinPartitions("index_key", "row_key")
     .write.parquet(out))
    return spark.read.parquet(out)


def repair_age_index(spark: SparkSession, root: str, index: str) -> DataFrame:
    """Take stale entries out of the age index in the folder ``index``: ``index_key, row_key, current_age``.

    An entry is stale if its person has another age now, or none. The index is one that
    ``kiln.sinks.entry_index`` wrote; readers switch to the repaired one when it is complete.
    """
    return remove_stale(spark, index, _age_index(spark, root)).withColumnRenamed("current_key", "current_age")


def secondary_index_latest(spark: SparkSession, root: str) -> DataFrame:
    return C.latest_writer(_age_index(spark, root))


def _with_names(spark: SparkSession, root: str, people: DataFrame) -> DataFrame:
    """``people`` with their latest ``name``; only changes to these rows are resolved."""
    theirs = changes(spark, root, PEOPLE).join(people.select("row_key"), "row_key", "left_semi")
    names = C.latest_cells(theirs, families(spark, root), C.column_filter([("info", "name")]))
    return people.join(names.select("row_key", text_value("value").alias("name")), "row_key", "left")


def rows_by_indexed_value(spark: SparkSession, root: str,
                          ages: tuple[str, ...] = ("18", "42")) -> DataFrame:
    """``row_key, age, name`` of the people of these ages, found in the stored index."""
    people = secondary_index(spark, root).where(F.col("index_key").isin(list(ages)))
    return _with_names(spark, root, people.select("row_key", F.col("index_key").alias("age")))


def write_age_ranges(spark: SparkSession, root: str, out: str) -> None:
    """Write people's ages as numbers to the new folder ``out``, in ranges of age.

    Only ages in plain digits without a leading zero count as numbers.
    """
    age = F.when(F.col("index_key").rlike(r"^(?:0|[1-9][0-9]*)\z"), F.col("index_key").try_cast("int"))
    (_age_index(spark, root).select(age.alias("age"), "row_key").where("age IS NOT NULL")
     .repartitionByRange("age", "row_key").sortWithinPartitions("age", "row_key").write.parquet(out))


def index_lookup_by_range(spark: SparkSession, root: str, low: int = 18, high: int = 29,
                          index: str | None = None) -> DataFrame:
    """``row_key, age, name`` of the people aged ``low`` to ``high``.

    They are found in the folder ``index`` that ``write_age_ranges`` wrote; without
    one it is written first.
    """
    if index is None:
        index = workspace(spark, "age_ranges")
        write_age_ranges(spark, root, index)
    people = read_written(spark, index, "age int, row_key string").where(F.col("age").between(low, high))
    return _with_names(spark, root, people).select("row_key", "age", "name")


def count_live_rows(spark: SparkSession, root: str) -> DataFrame:
    return C.count_live_rows(latest(spark, root))


def rows_per_key_range(spark: SparkSession, root: str,
                       boundaries: tuple[str, ...] = ("row2", "row4", "row6", "row8")) -> DataFrame:
    return C.rows_per_range(latest(spark, root, PEOPLE), list(boundaries))


def resplit_people_table(spark: SparkSession, root: str, ranges: int = 8, out: str | None = None) -> DataFrame:
    """Store the people table's cell versions by key ranges of equal size, and return the ranges.

    The new layout becomes the newest version of the output in the folder ``out``,
    one subfolder per range and sorted by key there; readers see it when it is complete.
    """
    versions = C.resolve_versions(changes(spark, root, PEOPLE), families(spark, root)).drop("table_name")
    found = C.even_ranges(versions, ranges).checkpoint()
    bounds = [row.start_key for row in found.where("key_range > 0").orderBy("key_range").collect()]
    (versions.withColumn("key_range", C.range_of(bounds)).repartitionByRange("key_range", "row_key")
     .sortWithinPartitions("key_range", "row_key", "family", "qualifier", "version")
     .write.partitionBy("key_range").parquet(new_version(out or workspace(spark, "people_ranges"))))
    return found


def browse_people_pages(spark: SparkSession, root: str, size: int = 10, out: str | None = None) -> DataFrame:
    """Write the people table in key order to the new folder ``out`` and return its pages.

    ``kiln.sinks.sorted_cells.read_page`` opens any of them by its first key.
    """
    out = out or workspace(spark, "people_pages")
    write_sorted_cells(latest(spark, root, PEOPLE).select(*CELL_OUT), out)
    return C.pages(read_sorted_cells(spark, out), size)


def people_wide_view(spark: SparkSession, root: str) -> DataFrame:
    return C.people_wide(latest(spark, root, PEOPLE))


def cells_per_column(spark: SparkSession, root: str) -> DataFrame:
    return C.cells_per_column(latest(spark, root))


def split_points(start: bytes, end: bytes, ranges: int) -> list[bytes]:
    """``ranges - 1`` boundaries spread evenly from ``start`` to ``end``
    inclusive, reading keys as fixed-width unsigned big-endian numbers."""
    width = max(len(start), len(end))
    lo, hi = int.from_bytes(start.ljust(width, b"\0"), "big"), int.from_bytes(end.ljust(width, b"\0"), "big")
    steps = ranges - 2
    return [(lo + (hi - lo) * k // steps).to_bytes(width, "big") for k in range(steps + 1)]


def create_cell_table(spark: SparkSession, root: str, table: str = TEACHER,
                      start: str = "100000", end: str = "909090", ranges: int = 5) -> DataFrame:
    """Create ``namespace:table`` with its declared families and version limits
    and load its resolved cells partitioned by pre-split key range."""
    namespace, name = table.split(":", 1) if ":" in table else ("default", table)
    fams = families(spark, root).where(F.col("table_name") == table)
    limits = ",".join(f"{r['family']}:{r['max_versions']}"
                      for r in C.declared(fams).orderBy("family").collect())
    bounds = split_points(start.encode(), end.encode(), ranges)
    cells = C.resolve_versions(changes(spark, root, table), fams)
    keyed = cells.withColumn("key_range", C.range_of(bounds, F.encode("row_key", "UTF-8")))
    location = workspace(spark, f"table-{namespace}-{name}")
    (keyed.repartitionByRange("key_range", "row_key").sortWithinPartitions("key_range", "row_key")
     .write.partitionBy("key_range").parquet(location))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{name}`")
    spark.sql(f"CREATE TABLE `{namespace}`.`{name}` USING parquet LOCATION '{location}' "
              f"TBLPROPERTIES ('families' = '{limits}', 'split_points' = "
              f"'{','.join(b.hex() for b in bounds)}')")
    spark.sql(f"ALTER TABLE `{namespace}`.`{name}` RECOVER PARTITIONS")
    return (spark.table(f"`{namespace}`.`{name}`").select("row_key", F.col("key_range").cast("int"))
            .distinct())


def ingest_cell_changes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load the log into ``store``, bad changes apart, and return the store's changes."""
    return loaded_store(spark, root, store).changes()


def cell_bad_changes(spark: SparkSession, root: str) -> DataFrame:
    return C.rejected_changes(changes(spark, root), families(spark, root))


def name_puts(spark: SparkSession, root: str, ts: int) -> DataFrame:
    """Upserts of people ``info:name`` cells from 'id name' records, still without seq."""
    people = good_people(lines_named(read_table(spark, root, "pair_lines"), "people_"))
    keyed = people.select(F.concat(F.lit("row"), F.col("id").cast("string")).alias("key"), "name")
    return C.put_cells(keyed, PEOPLE, "key", {("info", "name"): "name"}, ts, 0).drop("seq")


def put_wide_rows(spark: SparkSession, root: str, ts: int = PUT_TS, store: str | None = None) -> DataFrame:
    """Add the names of the pair files to ``store`` and return the puts as stored."""
    target = CellStore(spark, store or workspace(spark, "cell_store"))
    return target.add(name_puts(spark, root, ts)).drop("seq")


# Expected-result SQL for DuckDB over the same tables. It follows the resolution
# rules literally: dead puts are removed first, then the winner is chosen.
_CH = "(SELECT DISTINCT * FROM cell_changes)"
_FAM = "(SELECT table_name, family, max(greatest(max_versions, 1)) AS max_versions FROM cell_families GROUP BY ALL)"
_LIVE = (f"(SELECT p.* FROM {_CH} p WHERE p.op = 'put' AND p.family IS NOT NULL AND p.qualifier IS NOT NULL "
         f"AND p.value IS NOT NULL AND EXISTS (SELECT 1 FROM {_FAM} f WHERE f.table_name = p.table_name "
         f"AND f.family = p.family) AND NOT EXISTS (SELECT 1 FROM {_CH} d WHERE d.op = 'delete_row' "
         "AND d.table_name = p.table_name AND d.row_key = p.row_key AND d.ts >= p.ts))")
_LATEST = (f"(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY table_name, row_key, "
           f"family, qualifier ORDER BY ts DESC, seq DESC) AS rn FROM {_LIVE}) WHERE rn = 1)")
_PEOPLE = f"(SELECT * FROM {_LATEST} WHERE table_name = 'people')"
_T1 = f"(SELECT * FROM {_LATEST} WHERE table_name = 't1')"
_OUT = "row_key, family, qualifier, ts, value"
_VERSIONS = (
    f"(SELECT v.* EXCLUDE (max_versions) FROM (SELECT l.*, f.max_versions, row_number() OVER (PARTITION BY "
    f"l.table_name, l.row_key, l.family, l.qualifier ORDER BY l.ts DESC)::INTEGER AS version FROM "
    f"(SELECT * EXCLUDE (r) FROM (SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, "
    f"qualifier, ts ORDER BY seq DESC) AS r FROM {_LIVE}) WHERE r = 1) l JOIN {_FAM} f "
    f"ON l.table_name = f.table_name AND l.family = f.family) v WHERE version <= max_versions)")

LATEST_CELLS_SQL = f"SELECT table_name, {_OUT} FROM {_LATEST}"
RESOLVE_VERSIONS_SQL = f"SELECT table_name, row_key, family, qualifier, ts, seq, value, version FROM {_VERSIONS}"
COMPACT_CELLS_SQL = f"SELECT table_name, row_key, family, qualifier, ts, seq, value FROM {_VERSIONS}"
DELETE_ROWS_SQL = (
    f"SELECT {_OUT} FROM {_PEOPLE} WHERE NOT (row_key IN ('row1', 'row23', 'row100', 'absent-key') "
    f"AND ts <= {PUT_TS})")
GET_ROWS_SQL = f"SELECT {_OUT} FROM {_PEOPLE} WHERE row_key IN ('row1', 'row23', 'row100', 'nope')"
GET_CELL_SQL = (f"SELECT row_key, ts, value FROM {_PEOPLE} WHERE family = 'info' AND qualifier = 'name' "
                "AND row_key IN ('row1', 'row2', 'row3', 'nope')")
GET_VERSIONS_SQL = (f"SELECT row_key, ts, value, version FROM {_VERSIONS} WHERE table_name = 'people' AND "
                    "family = 'info' AND qualifier = 'age' AND row_key IN ('row1', 'row2', 'row3')")
SCAN_CELLS_SQL = (f"SELECT {_OUT}, row_number() OVER (ORDER BY row_key, family, qualifier)::BIGINT AS pos "
                  f"FROM {_PEOPLE}")
SCAN_RANGE_SQL = f"SELECT {_OUT} FROM {_PEOPLE} WHERE row_key >= 'row1' AND row_key < 'row2'"
FILTER_ROW_KEY_SQL = f"SELECT {_OUT} FROM {_T1} WHERE row_key > 'row23'"
FILTER_QUALIFIER_SQL = f"SELECT {_OUT} FROM {_T1} WHERE qualifier = 'name'"
FILTER_ALL_SQL = f"SELECT {_OUT} FROM {_T1} WHERE row_key >= 'row2' AND row_key < 'row4' AND qualifier = 'a'"
SCAN_KEYS_ONLY_SQL = f"SELECT row_key, family, qualifier, ts, octet_length(value)::INTEGER AS value_len FROM {_PEOPLE}"
SCAN_PAGE_SQL = (
    f"SELECT {_OUT} FROM {_PEOPLE} WHERE family = 'info' AND qualifier = 'name' AND row_key IN "
    f"(SELECT row_key FROM {_PEOPLE} WHERE family = 'info' AND qualifier = 'name' AND "
    "row_key >= chr(0) || chr(0) || chr(0) || chr(1) ORDER BY row_key LIMIT 10)")
SCAN_BATCHED_SQL = (f"SELECT {_OUT}, ((row_number() OVER (PARTITION BY row_key ORDER BY family, qualifier) - 1) "
                    f"// 2)::INTEGER AS chunk FROM {_PEOPLE}")
COUNT_LIVE_ROWS_SQL = f"SELECT table_name, count(DISTINCT row_key)::BIGINT AS num FROM {_LATEST} GROUP BY table_name"
ROWS_PER_KEY_RANGE_SQL = (
    "SELECT ((row_key >= 'row2')::INTEGER + (row_key >= 'row4')::INTEGER + (row_key >= 'row6')::INTEGER "
    "+ (row_key >= 'row8')::INTEGER)::INTEGER AS key_range, count(*)::BIGINT AS num "
    f"FROM (SELECT DISTINCT row_key FROM {_PEOPLE}) GROUP BY 1")
CELLS_PER_COLUMN_SQL = (f"SELECT table_name, family, qualifier, count(*)::BIGINT AS cells FROM {_LATEST} "
                        "GROUP BY ALL")
_CLASSIFIED = (
    f"(SELECT c.*, CASE WHEN op IS NULL OR op NOT IN ('put', 'delete_row') THEN 'bad_op' "
    "WHEN op = 'put' AND (family IS NULL OR qualifier IS NULL OR value IS NULL) THEN 'missing_field' "
    f"WHEN op = 'put' AND NOT EXISTS (SELECT 1 FROM {_FAM} f WHERE f.table_name = c.table_name AND "
    f"f.family = c.family) THEN 'undeclared_family' END AS reason FROM {_CH} c)")
INGEST_CELL_CHANGES_SQL = (f"SELECT seq, table_name, row_key, family, qualifier, ts, op, value "
                           f"FROM {_CLASSIFIED} WHERE reason IS NULL")
CELL_BAD_CHANGES_SQL = f"SELECT seq, table_name, row_key, reason FROM {_CLASSIFIED} WHERE reason IS NOT NULL"
PUT_WIDE_ROWS_SQL = (
    "SELECT 'people' AS table_name, 'row' || id AS row_key, 'info' AS family, 'name' AS qualifier, "
    f"{PUT_TS}::BIGINT AS ts, 'put' AS op, encode(name) AS value FROM ("
    "SELECT CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS INTEGER) END AS id, "
    "p[2] AS name FROM (SELECT regexp_split_to_array(regexp_replace(line, '[ \\t\\n\\r\\x0B\\f]+$', ''), "
    "'[ \\t\\n\\r\\x0B\\f]+') AS p FROM pair_lines WHERE starts_with(regexp_extract(file_path, '[^/]*$'), "
    "'people_')) WHERE len(p) = 2) WHERE id IS NOT NULL")


def _blob(b: bytes) -> str:
    return "'" + "".join(f"\\x{x:02X}" for x in b) + "'::BLOB"


CREATE_CELL_TABLE_SQL = (
    "SELECT row_key, (" + " + ".join(
        f"(encode(row_key) >= {_blob(b)})::INTEGER" for b in split_points(b"100000", b"909090", 5))
    + f")::INTEGER AS key_range FROM (SELECT DISTINCT row_key FROM {_LATEST} "
    "WHERE table_name = 'staff:teacher')")


def _people_after(changes: str) -> str:
    """SQL for the people table's latest cells after other changes than the log alone."""
    return _PEOPLE.replace(_CH, f"({changes})")


MAINTAIN_PEOPLE_TABLE_SQL = f"SELECT {_OUT} FROM " + _people_after(
    f"SELECT * FROM {_CH} UNION ALL BY NAME SELECT *, 1000000000000000 + row_number() OVER (ORDER BY value) AS seq "
    f"FROM ({PUT_WIDE_ROWS_SQL}) UNION ALL BY NAME SELECT 2000000000000000 AS seq, 'people' AS table_name, "
    f"unnest(['row1', 'row2', 'row100']) AS row_key, {PUT_TS + 1} AS ts, 'delete_row' AS op")
PEOPLE_CHANGES_BETWEEN_SQL = (
    "SELECT row_key, family, qualifier, CASE WHEN o.value IS NULL THEN 'added' WHEN n.value IS NULL THEN 'removed' "
    "ELSE 'changed' END AS change, o.value AS old_value, n.value AS new_value FROM "
    f"{_people_after('SELECT DISTINCT * FROM cell_changes WHERE ts <= 1773532800000')} o FULL JOIN "
    f"{_people_after('SELECT DISTINCT * FROM cell_changes WHERE ts <= 1774137600000')} n "
    "USING (row_key, family, qualifier) WHERE o.value IS DISTINCT FROM n.value")
BROWSE_PEOPLE_PAGES_SQL = (
    "SELECT page_no, min(row_key) AS first_key, max(row_key) AS last_key, count(*)::INTEGER AS num, sum(cells)::BIGINT AS cells "
    "FROM (SELECT row_key, cells, (row_number() OVER (ORDER BY row_key) - 1) // 10 + 1 AS page_no FROM "
    f"(SELECT row_key, count(*) AS cells FROM {_PEOPLE} GROUP BY row_key)) GROUP BY page_no")
# A text cast from damaged UTF-8 fails in DuckDB, so bytes outside ASCII are compared through their escapes.
SEARCH_CELL_VALUES_SQL = (
    f"SELECT text, table_name, {_OUT} FROM {_LATEST}, (SELECT unnest(['anna', 'zo\u00eb', 'tutor77', 'stra\u00dfe']) AS text) "
    "WHERE contains(replace(lower(value::VARCHAR), '\\xc3\\x8b', '\\xc3\\xab'), lower(encode(text)::VARCHAR))")
