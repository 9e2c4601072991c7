"""Every job with an expected-result SQL statement returns exactly the SQL's rows
(as a multiset) on a generated table set and on its dirty copy."""

import os
from collections import Counter

import pytest

from kiln.plans import cells, corpus, logs, pairs, records
from tests.conftest import duck_for, normalize

CASES = {
    "word_count": (corpus.word_count, corpus.WORD_COUNT_SQL),
    "tokenize_lines": (corpus.tokenize_lines, corpus.TOKENS_SQL),
    "distinct_words": (corpus.distinct_words, corpus.DISTINCT_WORDS_SQL),
    "inverted_index": (corpus.inverted_index, corpus.INVERTED_INDEX_SQL),
    "inverted_index_distinct": (corpus.inverted_index_distinct, corpus.INVERTED_INDEX_DISTINCT_SQL),
    "line_count": (corpus.line_count, corpus.LINE_COUNT_SQL),
    "read_lines": (corpus.read_lines, corpus.READ_LINES_SQL),
    "read_lines_with_source": (corpus.read_lines_with_source, corpus.LINES_SQL),
    "word_file_counts": (corpus.word_file_counts, corpus.WORD_FILE_COUNTS_SQL),
    "top_words": (corpus.top_words, corpus.TOP_WORDS_SQL),
    "file_line_counts": (corpus.file_line_counts, corpus.FILE_LINE_COUNTS_SQL),
    "word_count_by_initial": (corpus.word_count_by_initial, corpus.WORD_COUNT_BY_INITIAL_SQL),
    "word_count_to_text": (corpus.word_count_to_text, corpus.WORD_COUNT_TO_TEXT_SQL),
    "read_small_files": (corpus.read_small_files, corpus.READ_SMALL_FILES_SQL),
    "merge_small_files": (corpus.merge_small_files, corpus.MERGE_BY_NAME_SQL),
    "merge_small_files_by_path": (corpus.merge_small_files_by_path, corpus.MERGE_BY_PATH_SQL),
    "merge_then_word_count": (corpus.merge_then_word_count, corpus.MERGE_THEN_WORD_COUNT_SQL),
    "line_count_publish": (corpus.line_count_publish, corpus.LINE_COUNT_PUBLISH_SQL),
    "roster_join": (records.roster_join, records.ROSTER_JOIN_SQL),
    "class_lookup": (records.class_lookup, records.CLASS_LOOKUP_SQL),
    "roster_bad_lines": (records.roster_bad_lines, records.ROSTER_BAD_LINES_SQL),
    "students_per_class": (records.students_per_class, records.STUDENTS_PER_CLASS_SQL),
    "max_sale_with_ties": (records.max_sale_with_ties, records.MAX_SALE_WITH_TIES_SQL),
    "max_sale_per_city": (records.max_sale_per_city, records.MAX_SALE_PER_CITY_SQL),
    "parse_sale_lines": (records.parse_sale_lines, records.PARSE_SALE_LINES_SQL),
    "score_ranking": (records.score_ranking, records.SCORE_RANKING_SQL),
    "score_bad_lines": (records.score_bad_lines, records.SCORE_BAD_LINES_SQL),
    "parse_access_log": (logs.parse_access_log, logs.PARSE_SQL),
    "access_log_to_text": (logs.access_log_to_text, logs.ACCESS_LOG_TO_TEXT_SQL),
    "access_log_to_parquet": (logs.access_log_to_parquet, logs.ACCESS_LOG_TO_PARQUET_SQL),
    "access_log_bad_lines": (logs.access_log_bad_lines, logs.ACCESS_LOG_BAD_LINES_SQL),
    "access_log_incremental_load": (logs.access_log_incremental_load, logs.ACCESS_LOG_INCREMENTAL_LOAD_SQL),
    "access_log_parquet_by_day": (logs.access_log_parquet_by_day, logs.ACCESS_LOG_BY_DAY_SQL),
    "hits_per_status": (logs.hits_per_status, logs.HITS_PER_STATUS_SQL),
    "hits_per_day": (logs.hits_per_day, logs.HITS_PER_DAY_SQL),
    "top_urls": (logs.top_urls, logs.TOP_URLS_SQL),
    "top_client_ips": (logs.top_client_ips, logs.TOP_CLIENT_IPS_SQL),
    "error_rate_per_url": (logs.error_rate_per_url, logs.ERROR_RATE_PER_URL_SQL),
    "duplicate_log_lines": (logs.duplicate_log_lines, logs.DUPLICATE_LOG_LINES_SQL),
    "late_log_lines": (logs.late_log_lines, logs.LATE_LOG_LINES_SQL),
    "client_visits": (logs.client_visits, logs.CLIENT_VISITS_SQL),
    "publish_daily_line_counts": (logs.publish_daily_line_counts, logs.DAILY_LINE_COUNTS_SQL),
    "page_flow": (logs.page_flow, logs.PAGE_FLOW_SQL),
    "file_keywords": (corpus.file_keywords, corpus.FILE_KEYWORDS_SQL),
    "search_files": (corpus.search_files, corpus.SEARCH_FILES_SQL),
    "sql_count": (logs.sql_count, logs.SQL_COUNT_SQL),
    "parse_pair_lines": (pairs.parse_pair_lines, pairs.PARSE_PAIR_LINES_SQL),
    "pairs_to_parquet": (pairs.pairs_to_parquet, pairs.PAIRS_TO_PARQUET_SQL),
    "read_parquet": (pairs.read_parquet, pairs.PAIRS_TO_PARQUET_SQL),
    "latest_cells": (cells.latest_cells, cells.LATEST_CELLS_SQL),
    "resolve_versions": (cells.resolve_versions, cells.RESOLVE_VERSIONS_SQL),
    "compact_cells": (cells.compact_cells, cells.COMPACT_CELLS_SQL),
    "delete_rows": (cells.delete_rows, cells.DELETE_ROWS_SQL),
    "get_rows": (cells.get_rows, cells.GET_ROWS_SQL),
    "get_cell": (cells.get_cell, cells.GET_CELL_SQL),
    "get_versions": (cells.get_versions, cells.GET_VERSIONS_SQL),
    "scan_cells": (cells.scan_cells, cells.SCAN_CELLS_SQL),
    "scan_range": (cells.scan_range, cells.SCAN_RANGE_SQL),
    "filter_row_key": (cells.filter_row_key, cells.FILTER_ROW_KEY_SQL),
    "filter_qualifier": (cells.filter_qualifier, cells.FILTER_QUALIFIER_SQL),
    "filter_all": (cells.filter_all, cells.FILTER_ALL_SQL),
    "scan_keys_only": (cells.scan_keys_only, cells.SCAN_KEYS_ONLY_SQL),
    "scan_page": (cells.scan_page, cells.SCAN_PAGE_SQL),
    "scan_batched": (cells.scan_batched, cells.SCAN_BATCHED_SQL),
    "count_live_rows": (cells.count_live_rows, cells.COUNT_LIVE_ROWS_SQL),
    "rows_per_key_range": (cells.rows_per_key_range, cells.ROWS_PER_KEY_RANGE_SQL),
    "cells_per_column": (cells.cells_per_column, cells.CELLS_PER_COLUMN_SQL),
    "create_cell_table": (cells.create_cell_table, cells.CREATE_CELL_TABLE_SQL),
    "ingest_cell_changes": (cells.ingest_cell_changes, cells.INGEST_CELL_CHANGES_SQL),
    "cell_bad_changes": (cells.cell_bad_changes, cells.CELL_BAD_CHANGES_SQL),
    "maintain_people_table": (cells.maintain_people_table, cells.MAINTAIN_PEOPLE_TABLE_SQL),
    "people_changes_between": (cells.people_changes_between, cells.PEOPLE_CHANGES_BETWEEN_SQL),
    "browse_people_pages": (cells.browse_people_pages, cells.BROWSE_PEOPLE_PAGES_SQL),
    "search_cell_values": (cells.search_cell_values, cells.SEARCH_CELL_VALUES_SQL),
    "audited_log_load": (logs.audited_log_load, logs.AUDITED_LOG_LOAD_SQL),
    "put_wide_rows": (cells.put_wide_rows, cells.PUT_WIDE_ROWS_SQL),
}

_DUCKS = {}


def _duck(folder):
    if folder not in _DUCKS:
        _DUCKS[folder] = duck_for(folder)
    return _DUCKS[folder]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, table_set, name):
    folder = os.path.join(data_dir, table_set)
    job, sql = CASES[name]
    got = Counter(tuple(normalize(v) for v in r) for r in job(spark, folder).collect())
    want = Counter(tuple(normalize(v) for v in r) for r in _duck(folder).sql(sql).fetchall())
    assert got == want, (name, list((got - want).items())[:3], list((want - got).items())[:3])
