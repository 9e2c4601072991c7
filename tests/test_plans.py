"""Physical plan checks: no Python evaluation, pushed-down key predicates,
partial aggregation, partial version limits and no single-task sorts."""

import contextlib
import io
import os
import re

import pytest

from kiln.operators import cells as C
from kiln.operators import logs as L
from kiln.operators import records as R
from kiln.operators import text as T
from kiln.plans import cells, corpus, logs, records
from kiln.sources.tables import read_table


def plan(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def all_plans(spark, root):
    files = read_table(spark, root, "text_files")
    log = read_table(spark, root, "access_log_lines")
    ch, fam = read_table(spark, root, "cell_changes"), read_table(spark, root, "cell_families")
    return {
        "word_count": T.word_count(files),
        "inverted_index": T.inverted_index(files),
        "merge": T.merge_by_name(T.small_files(files)),
        "hits_per_day": L.hits_per_day(log),
        "top_client_ips": L.top_client_ips(log),
        "clean": L.clean_records(log),
        "roster": R.roster_join(R.classify_roster(read_table(spark, root, "roster_lines"))),
        "max_sale": R.max_sale_with_ties(read_table(spark, root, "city_sale_lines")),
        "latest": C.latest_cells(ch, fam),
        "versions": C.resolve_versions(ch, fam),
        "wide": C.people_wide(C.latest_cells(ch, fam)),
        "get_rows": cells.get_rows(spark, root),
        "scan_page": cells.scan_page(spark, root),
    }


def test_no_python_evaluation(spark, root):
    for name, df in all_plans(spark, root).items():
        text = plan(df)
        assert "EvalPython" not in text and "PythonUDF" not in text, name


def test_no_cross_joins_or_single_partition_exchanges(spark, root):
    for name, df in all_plans(spark, root).items():
        text = plan(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name
        if name not in ("top_client_ips", "scan_page"):
            # What one task gathers is a partial sum or a partial top list of each task.
            rows = plan(df, "simple").splitlines()
            for gathered in (below for row, below in zip(rows, rows[1:]) if "Exchange SinglePartition" in row):
                assert re.search(r"partial_|Limit", gathered), (name, gathered)


def test_key_predicates_reach_the_scan(spark, root):
    text = plan(cells.get_rows(spark, root))
    assert text.count("In(row_key") >= 2  # puts and deletes
    text = plan(cells.scan_range(spark, root))
    assert "GreaterThanOrEqual(row_key,row1)" in text and "LessThan(row_key,row2)" in text


def test_partial_aggregation_and_pruning(spark, root):
    text = plan(corpus.word_count(spark, root))
    assert "partial_count" in text
    assert "ReadSchema: struct<content:string>" in text
    text = plan(logs.hits_per_status(spark, root))
    assert "ReadSchema: struct<line:string>" in text


def test_version_limit_is_partial_before_shuffle(spark, root):
    text = plan(cells.resolve_versions(spark, root))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_global_numbering_has_no_unpartitioned_window(spark, root):
    lines = read_table(spark, root, "score_lines")
    text = plan(R.score_ranking(lines))
    # The sorted rows are range-partitioned and checkpointed first; the only
    # window adds up the sizes of the ranges.
    assert "row_number()" not in text
    assert text.count("windowspecdefinition(") == text.count("windowspecdefinition(_range") > 0


def test_days_do_not_depend_on_session_time_zone(spark, root):
    from kiln.plans import logs as plan
    utc = sorted(tuple(r) for r in plan.hits_per_day(spark, root).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = sorted(tuple(r) for r in plan.hits_per_day(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
