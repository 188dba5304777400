"""UTC results under other session time zones, replayed batches and reruns on smaller input."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickwise.operators.bars import resample_ohlcv
from tickwise.operators.indicators import calendar_parts
from tickwise.plans import models
from tickwise.sources.csv_lines import classify_lines
from tickwise.sources.tables import MINUTE_BARS_SCHEMA
from tickwise.streaming.stream_bars import StreamingHourlyBars, minute_stream


def test_calendar_is_utc_in_any_session(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = calendar_parts(spark.range(1).select(F.timestamp_seconds(F.lit(1704067200 + 3600)).alias("ts"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.hour, row.day_of_week) == (1, 0)  # Monday 2024-01-01 01:00


def test_hourly_bars_order_ties_and_fractions_without_sorting(spark):
    rows = [(2, "V", "S", 3600.0, 5.0), (1, "V", "S", 3600.0, 4.0), (3, "V", "S", 3600.5, 6.0), (9, "V", "S", 3600.4999998, 7.0)]
    df = spark.createDataFrame(rows, "seq long, venue string, symbol string, ts double, open double")
    df = df.withColumns({c: F.col("open") for c in ("high", "low", "close", "volume")})
    bars = resample_ohlcv(df)
    bar = bars.first()
    assert (bar.open, bar.close) == (4.0, 6.0)
    plan = bars._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_hourly_bars_hold_any_stamp(spark):
    """Made-up stamps in milliseconds, before 1970, very small and infinite; only the last kind has no hour."""
    stamps = [1.7e12, 1.7e12 + 1, -1.5, -2.0, 1e-9, 0.0, float("inf"), float("-inf"), 1e300]
    rows = [(i, "V", "S", ts, float(i)) for i, ts in enumerate(stamps)]
    df = spark.createDataFrame(rows, "seq long, venue string, symbol string, ts double, open double")
    df = df.withColumns({c: F.col("open") for c in ("high", "low", "close", "volume")})
    bars = resample_ohlcv(df).orderBy("ts").select(F.unix_seconds("ts").alias("s"), "open", "close").collect()
    assert [tuple(b) for b in bars] == [(-3600, 3.0, 2.0), (0, 5.0, 4.0), (1_700_000_000_000 // 3600 * 3600, 0.0, 1.0)]


def test_results_hold_only_series_of_this_run(spark, sf_small, tmp_path):
    feed = spark.read.parquet(f"{sf_small}/minute_bars.parquet")
    path = f"file://{tmp_path}"
    feed.write.parquet(f"{path}/minute_bars.parquet")
    before = models.write_results(spark, path).select("venue", "symbol").distinct().collect()
    feed.filter((F.col("venue") == before[0].venue) & (F.col("symbol") == before[0].symbol)).write.mode("overwrite").parquet(
        f"{path}/minute_bars.parquet")
    assert models.write_results(spark, path).select("venue", "symbol").distinct().collect() == before[:1] != before


def test_line_ends_are_exact(spark):
    # Deliberately odd line ends, made up for this test.
    lines = ["1,2,3,4,5,6\r", "1,2,3,4,5,6\r\r", "1,2,3,4,5,6\u0085"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert [r.kind for r in classify_lines(df).select("kind").collect()][::2] == ["valid", "invalid"]


def test_replayed_batch_counts_once(spark, tmp_path):
    at = "2024-01-01 00:10:00"
    rows = spark.sql(f"""select 1L seq, 'V' venue, 'S' symbol, double(unix_timestamp('{at}')) ts, 1d open, 1d high,
                         1d low, 1d close, 2d volume, timestamp'{at}' ingest_ts, 'x' source""")
    assert rows.columns == MINUTE_BARS_SCHEMA.fieldNames()
    job = StreamingHourlyBars(spark, f"file://{tmp_path}/bars")
    for batch_id in (0, 0, 1):
        job.merge_batch(rows, batch_id)
    assert [r.volume for r in job.bars().collect()] == [4.0]


def test_stream_reads_a_table_stored_as_a_folder(spark, sf_small, tmp_path):
    feed = spark.read.parquet(f"{sf_small}/minute_bars.parquet").limit(300)
    feed.repartition(3).write.parquet(f"file://{tmp_path}/minute_bars.parquet")
    job = StreamingHourlyBars(spark, f"file://{tmp_path}/bars", lateness_hours=1000)
    job.run(minute_stream(spark, f"file://{tmp_path}", max_files=10))
    assert job.bars().count() == resample_ohlcv(feed.dropDuplicates(["seq"])).count()
