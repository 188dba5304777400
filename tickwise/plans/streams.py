"""Streaming job: hourly bars from the minute feed with bounded lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.sources.sinks import output_location
from tickwise.streaming.stream_bars import StreamingHourlyBars, minute_stream

LATENESS_HOURS = 2.0
# Every micro-batch runs, and reports on, one task per state partition, however little it reads.
BATCH_BYTES = 1 << 30

# Bars over rows that arrived within two hours after their hour closed; late rows counted.
STREAM_HOURLY_BARS_SQL = """
WITH d AS (SELECT DISTINCT * FROM minute_bars),
u AS (SELECT *, make_timestamp(CAST(floor(ts / 3600) * 3600 AS BIGINT) * 1000000) AS hour,
             ingest_ts::TIMESTAMP <= make_timestamp(CAST(floor(ts / 3600) * 3600 AS BIGINT) * 1000000) + INTERVAL 3 HOUR AS ok
      FROM d
      WHERE ts IS NOT NULL AND NOT isnan(ts) AND open IS NOT NULL AND NOT isnan(open)
        AND high IS NOT NULL AND NOT isnan(high) AND low IS NOT NULL AND NOT isnan(low)
        AND close IS NOT NULL AND NOT isnan(close) AND volume IS NOT NULL AND NOT isnan(volume))
SELECT venue, symbol, hour AS ts,
       first(open ORDER BY ts, seq) FILTER (WHERE ok) AS open,
       max(high) FILTER (WHERE ok) AS high, min(low) FILTER (WHERE ok) AS low,
       last(close ORDER BY ts, seq) FILTER (WHERE ok) AS close,
       sum(volume) FILTER (WHERE ok) AS volume,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS late_rows
FROM u GROUP BY venue, symbol, hour
HAVING count(*) FILTER (WHERE ok) > 0
"""


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the streaming bar job over the feed and returns the final bars.

    The stream's checkpoint and state live under the shared output folder;
    a rerun resumes from them and returns the same table.
    """
    job = StreamingHourlyBars(spark, output_location(spark, "stream_bars", data_dir), LATENESS_HOURS)
    job.run(minute_stream(spark, data_dir, max_bytes=BATCH_BYTES))
    return job.bars()

