"""Streaming jobs resume from their checkpoint without losing or repeating work."""

import datetime as dt
from kiln.operators.text import word_count
from kiln.streaming import logs as SL
from tests.conftest import rows_of

TEXT_SCHEMA = "file_path string, file_name string, content string, modified timestamp"


def test_log_stream_drops_late_repeats(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    line = '192.0.2.7 - - [27/Mar/2026:08:15:02 +0000] "GET / HTTP/1.1" 200 5'
    schema = "log_file string, line string, received_at timestamp"
    spark.createDataFrame([("/l", line, dt.datetime(2026, 3, 27, 9)), ("/l", "junk", dt.datetime(2026, 3, 27, 9))],
                          schema).coalesce(1).write.mode("append").parquet(src)
    SL.run_log_ingest(spark, src, out, ck)
    spark.createDataFrame([("/l", line, dt.datetime(2026, 3, 30, 9))], schema).write.mode("append").parquet(src)
    SL.run_log_ingest(spark, src, out, ck)
    assert SL.ingested_records(spark, out).count() == 1
    hours_out, hours_ck = str(tmp_path / "h"), str(tmp_path / "hck")
    SL.run_hourly_hits(spark, src, hours_out, hours_ck)
    assert rows_of(SL.hourly_hits(spark, hours_out)) == [(dt.datetime(2026, 3, 27, 8), 1)]
