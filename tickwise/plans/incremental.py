"""Incremental jobs: the bar and feature tables kept current batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.sources import read_minute_bars
from tickwise.sources.sinks import output_location
from tickwise.streaming.incremental import HourlyBarMaintainer, run_batches

BATCHES = 6


def hourly_bars_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bars maintained by merging the feed in ingest-order batches.

    Resumes after the recorded progress of earlier runs, so a rerun applies
    nothing twice and returns the same table.
    """
    m = HourlyBarMaintainer(spark, output_location(spark, "incremental_bars", data_dir))
    run_batches(m, read_minute_bars(spark, data_dir), BATCHES)
    return m.bars()


def feature_table_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table kept current as batches of minute rows update the bars."""
    m = HourlyBarMaintainer(spark, output_location(spark, "incremental_features", data_dir), with_features=True)
    run_batches(m, read_minute_bars(spark, data_dir), BATCHES)
    return m.features()
