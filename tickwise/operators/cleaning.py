"""Cleaning of the raw minute feed: timestamps, missing values, copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise import SERIES_KEYS
from tickwise.functions import is_missing
from tickwise.sources.tables import BAR_COLUMNS


def epoch_to_timestamp(df: DataFrame, col: str = "ts", out: str = "ts") -> DataFrame:
    """Epoch seconds (double) to a UTC timestamp, truncated to the microsecond.

    A null stamp stays null; fractional seconds are kept.
    """
    return df.withColumn(out, F.timestamp_seconds(F.col(col)))


def usable(cols: Sequence[str] = BAR_COLUMNS):
    """Condition: none of ``cols`` is null or NaN."""
    cond = None
    for c in cols:
        ok = ~is_missing(c)
        cond = ok if cond is None else cond & ok
    return cond


def drop_missing(df: DataFrame, cols: Sequence[str] = BAR_COLUMNS) -> DataFrame:
    """Drops rows in which any of ``cols`` is null or NaN; repeats stay."""
    return df.filter(usable(cols))


def latest_minutes(df: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                   ts: str = "ts", order: str = "seq") -> DataFrame:
    """One row per series and stamp: the one with the highest ``order``.

    Redelivered copies share ``order`` and are identical, so they collapse.
    Rows with a null stamp are left out.  The window is partitioned by the
    stamp as well as the series, so a hot series spreads over many tasks.
    """
    w = Window.partitionBy(*keys, ts).orderBy(F.col(order).desc())
    return (df.filter(F.col(ts).isNotNull())
            .withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1)
            .drop("_rn"))
