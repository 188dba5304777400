"""Jobs over the raw minute feed: timestamps, cleaning, de-duplication and
the hourly bar table every later job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import SERIES_KEYS
from tickwise.operators.bars import resample_ohlcv
from tickwise.operators.cleaning import drop_missing, epoch_to_timestamp, latest_minutes
from tickwise.sources import read_minute_bars
from tickwise.sources.sinks import output_location, write_and_read

KEYS = list(SERIES_KEYS)
BAR_TABLE_COLUMNS = [*KEYS, "ts", "open", "high", "low", "close", "volume"]

# Minute rows with every price field present (null and NaN both count as missing).
USABLE_MINUTES_SQL = """
SELECT * FROM minute_bars
WHERE ts IS NOT NULL AND NOT isnan(ts)
  AND open IS NOT NULL AND NOT isnan(open)
  AND high IS NOT NULL AND NOT isnan(high)
  AND low IS NOT NULL AND NOT isnan(low)
  AND close IS NOT NULL AND NOT isnan(close)
  AND volume IS NOT NULL AND NOT isnan(volume)
"""

# Hourly bars per series: first open and last close by (ts, seq).
HOURLY_BARS_SQL = f"""
SELECT venue, symbol,
       make_timestamp(CAST(floor(ts / 3600) * 3600 AS BIGINT) * 1000000) AS ts,
       first(open ORDER BY ts, seq) AS open,
       max(high) AS high,
       min(low) AS low,
       last(close ORDER BY ts, seq) AS close,
       sum(volume) AS volume
FROM ({USABLE_MINUTES_SQL}) u
GROUP BY ALL
"""

EPOCH_TO_TIMESTAMP_SQL = """
SELECT venue, symbol, seq, ts AS ts_epoch,
       make_timestamp(CAST(trunc(ts * 1000000) AS BIGINT)) AS ts
FROM minute_bars
"""

DROP_MISSING_ROWS_SQL = f"""
SELECT venue, symbol, seq, ts, open, high, low, close, volume, ingest_ts::TIMESTAMP AS ingest_ts, source
FROM ({USABLE_MINUTES_SQL}) u
"""

HOURLY_OHLCV_SQL = HOURLY_BARS_SQL

MINUTE_BARS_LATEST_SQL = """
SELECT venue, symbol, seq, ts, open, high, low, close, volume, ingest_ts::TIMESTAMP AS ingest_ts, source
FROM minute_bars WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY venue, symbol, ts ORDER BY seq DESC) = 1
"""


def hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bars per series from the usable minute rows (not written)."""
    return resample_ohlcv(read_minute_bars(spark, data_dir), KEYS).select(*BAR_TABLE_COLUMNS)


def epoch_to_timestamp_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every minute row with its epoch stamp and the matching UTC timestamp."""
    df = read_minute_bars(spark, data_dir).select("venue", "symbol", "seq", F.col("ts").alias("ts_epoch"))
    return epoch_to_timestamp(df, "ts_epoch", "ts")


def drop_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute rows with no missing price field, repeats and corrections kept."""
    df = read_minute_bars(spark, data_dir)
    return drop_missing(df).select("venue", "symbol", "seq", "ts", "open", "high", "low",
                                   "close", "volume", "ingest_ts", "source")


def hourly_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the hourly bar table partitioned by symbol and returns it as stored."""
    path = output_location(spark, "hourly_bars", data_dir)
    return write_and_read(hourly_bars(spark, data_dir), path, partition_by=["symbol"], replace="all")


def minute_bars_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the de-duplicated minute table (latest correction per stamp)."""
    df = latest_minutes(read_minute_bars(spark, data_dir), KEYS).select(
        "venue", "symbol", "seq", "ts", "open", "high", "low", "close", "volume", "ingest_ts", "source")
    return write_and_read(df, output_location(spark, "minute_bars_latest", data_dir),
                          partition_by=["symbol"], replace="all")
