"""Whole jobs over a folder of input tables.

Each public job takes ``(spark, root)`` where ``root`` is the folder holding
the input tables as ``<name>.parquet``. Jobs that write outputs put them in a
fresh folder under the session's shared checkpoint folder and return the
result read back from what they wrote.
"""
