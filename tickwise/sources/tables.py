"""Table readers.

Each reader takes the folder that holds the store's Parquet tables and
selects only the columns its callers use, so the scan prunes everything
else and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The six price fields of a minute bar, in the order of the CSV export header.
BAR_COLUMNS = ("ts", "open", "high", "low", "close", "volume")

MINUTE_BARS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("venue", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.DoubleType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("source", T.StringType()),
])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the store by name."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minute feed as delivered: dirty, repeated, in arrival order."""
    return read_table(spark, data_dir, "minute_bars")


def read_forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issued hourly forecasts, including re-issues."""
    return read_table(spark, data_dir, "forecast_log")


def read_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV export lines, one row per physical line."""
    return read_table(spark, data_dir, "price_files")


def csv_scan(spark: SparkSession, path: str, series: str | None = None) -> DataFrame:
    """Minute bars from CSV files with a ``Timestamp,Open,High,Low,Close,Volume`` header.

    Uses a fixed schema (no inference pass over the data); malformed values
    become null.  ``series`` names the instrument when a file holds one.
    """
    from pyspark.sql import functions as F

    schema = T.StructType([T.StructField(c.capitalize() if c != "ts" else "Timestamp", T.DoubleType())
                           for c in BAR_COLUMNS])
    df = (spark.read.option("header", True).option("mode", "PERMISSIVE")
          .schema(schema).csv(path))
    df = df.select([F.col(f.name).alias(c) for f, c in zip(schema.fields, BAR_COLUMNS)])
    if series is not None:
        df = df.withColumn("series", F.lit(series))
    return df
