"""Structured Streaming jobs.

Every job reads a folder as a file stream, keeps its progress and state in a
checkpoint folder, and writes either to an exactly-once file sink or through
``foreachBatch`` into per-batch partitions that a replayed batch overwrites,
so a restart after a stop neither loses nor repeats rows. ``run_once``
processes everything available and stops, which makes scheduled runs
restartable by design.
"""
