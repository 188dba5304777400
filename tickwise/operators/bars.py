"""Time-bucket roll-up of minute rows into open/high/low/close/volume bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise import SERIES_KEYS
from tickwise.operators.cleaning import drop_missing

BAR_OUTPUT = ("ts", "open", "high", "low", "close", "volume")


# Stamps beyond this many seconds have no timestamp (about the year 287,000).
MOST_SECONDS = 9_000_000_000_000


def has_timestamp(ts_seconds):
    """True for an epoch stamp that a timestamp can hold; infinite ones, for example, have none."""
    return F.abs(ts_seconds) < MOST_SECONDS


def bucket_start(ts_seconds, every_seconds: int = 3600):
    """UTC timestamp of the bucket [start, start + every) holding an epoch stamp."""
    return F.timestamp_seconds((F.floor(ts_seconds / every_seconds) * every_seconds).cast("long"))


def resample_ohlcv(df: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                   every_seconds: int = 3600, order: str = "seq",
                   clean: bool = True) -> DataFrame:
    """Bars per series and bucket from minute rows with epoch-second ``ts``.

    open is the open of the earliest row and close the close of the latest,
    equal stamps ordered by the whole number ``order``; high is the largest high, low the
    smallest low and volume the sum over all rows, repeats included.  A
    bucket without usable rows gives no bar; a row whose stamp no timestamp
    can hold belongs to no bucket and is left out.  The grouping key holds the
    bucket, so a hot series is spread over many reducers, and the partial
    aggregate runs before the shuffle.
    """
    if clean:
        df = drop_missing(df)
    df = df.filter(has_timestamp(F.col("ts")))
    # One number that orders by stamp, then by ``order``: unlike a struct it lets Spark
    # aggregate by hash, without sorting.  Rows of a bucket differ only in the time since its start.
    since = F.col("ts") - F.floor(F.col("ts") / every_seconds) * every_seconds
    digits = 18 - len(str(every_seconds))
    stamp = F.round(since * 10.0 ** digits).cast("decimal(18,0)")
    first_last = (stamp * F.lit("1" + 19 * "0").cast("decimal(20,0)") + F.coalesce(F.col(order), F.lit(-1)).cast("decimal(19,0)"))
    return (df.groupBy(*keys, bucket_start(F.col("ts"), every_seconds).alias("ts"))
            .agg(F.min_by("open", first_last).alias("open"),
                 F.max("high").alias("high"),
                 F.min("low").alias("low"),
                 F.max_by("close", first_last).alias("close"),
                 F.sum("volume").alias("volume")))
