"""Readers: input tables, folders of text files, Parquet and counters."""
