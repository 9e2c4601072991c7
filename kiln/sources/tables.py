"""Input tables of the data shop, stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the shop's raw tables. Reading with a declared schema
# skips footer-based inference and keeps types stable across files.
SCHEMAS = {
    "text_files": "file_path string, file_name string, content string, modified timestamp",
    "access_log_lines": "log_file string, line string, received_at timestamp",
    "roster_lines": "file_path string, line string",
    "city_sale_lines": "line string",
    "score_lines": "line string",
    "pair_lines": "file_path string, line string",
    "cell_changes": ("seq bigint, table_name string, row_key string, family string, "
                     "qualifier string, ts bigint, op string, value binary"),
    "cell_families": "table_name string, family string, max_versions int",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root``."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
