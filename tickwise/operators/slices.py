"""First and last rows per series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise import SERIES_KEYS


def first_rows(df: DataFrame, n: int = 5, keys: Sequence[str] = SERIES_KEYS, ts: str = "ts") -> DataFrame:
    """The ``n`` earliest rows of each series (Spark plans a per-group limit)."""
    w = Window.partitionBy(*keys).orderBy(F.col(ts))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def last_rows(df: DataFrame, n: int = 500, keys: Sequence[str] = SERIES_KEYS, ts: str = "ts") -> DataFrame:
    """The ``n`` latest rows of each series."""
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")
