"""Profiles of the raw minute feed before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise import SERIES_KEYS
from tickwise.operators.profile import PRICE_FIELDS, describe, describe_approx, null_counts
from tickwise.sources import read_minute_bars
from tickwise.sources.tables import BAR_COLUMNS

KEYS = list(SERIES_KEYS)

# Missing (null or NaN) values per series and raw column.
NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT venue, symbol, '{f}' AS field, "
    f"CAST(count(*) FILTER (WHERE {f} IS NULL OR isnan({f})) AS BIGINT) AS missing, "
    f"CAST(count(*) AS BIGINT) AS rows FROM minute_bars GROUP BY venue, symbol"
    for f in BAR_COLUMNS)

# Summary statistics per series and price field, skipping null and NaN.
DESCRIBE_PRICES_SQL = " UNION ALL ".join(
    f"SELECT venue, symbol, '{f}' AS field, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, "
    f"stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, "
    f"quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max "
    f"FROM (SELECT venue, symbol, CASE WHEN isnan({f}) THEN NULL ELSE {f} END AS v FROM minute_bars) "
    f"GROUP BY venue, symbol"
    for f in PRICE_FIELDS)


def null_counts_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per series and raw column, before cleaning."""
    return null_counts(read_minute_bars(spark, data_dir), BAR_COLUMNS, KEYS)


def describe_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of raw prices and volume per series."""
    return describe(read_minute_bars(spark, data_dir), PRICE_FIELDS, KEYS)


def describe_prices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles of raw prices and volume per series."""
    return describe_approx(read_minute_bars(spark, data_dir), PRICE_FIELDS, KEYS)
