"""CSV line validation, incremental maintenance and the streaming job."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import duck
from tests.compare import assert_same_rows
from tickwise.plans import streams
from tickwise.sources import read_minute_bars
from tickwise.sources.csv_lines import classify_lines, parse_price_lines
from tickwise.streaming.incremental import HourlyBarMaintainer, run_batches
from tickwise.streaming.stream_bars import StreamingHourlyBars, minute_stream


def test_csv_lines_are_classified(spark):
    # Export lines made up for the test: header variants, a blank line and malformed rows.
    lines = [
        "﻿Timestamp,Open,High,Low,Close,Volume",
        "timestamp, open, high, low, close, volume\r",
        "   ",
        " 1710343920 , 1.5 , 2 , 1 , 1.75 , 10 ",
        "1710343980.0,NaN,null,,1e2,-3.5E-1",
        ",1,2,3,4,5",
        "1710344040,1,2,3,4",
        "1710344100,1,2,3,4,5,6",
        "1710344160,#ERR!,2,3,4,5",
        "1710344220,1,2,3,4,1e400",
        "1710344280,١,2,3,4,5",
    ]
    df = spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate(lines)], "file_name string, line_no long, line string")
    kinds = {r.line_no: (r.kind, r.reason) for r in classify_lines(df).collect()}
    assert [kinds[i][0] for i in range(1, 12)] == ["skip", "skip", "skip", "valid", "valid", "invalid",
                                                   "invalid", "invalid", "invalid", "invalid", "invalid"]
    rows, bad = parse_price_lines(df)
    got = {r.line_no: r for r in rows.collect()}
    assert got[4].close == 1.75 and got[5].open is None and got[5].close == 100.0 and got[5].volume == -0.35
    assert bad.count() == 6 and all(r.reason for r in bad.collect())


def test_incremental_bars_restart_and_replay(spark, sf_small):
    feed = read_minute_bars(spark, sf_small)
    root = tempfile.mkdtemp(prefix="tickwise-incr-")
    first = HourlyBarMaintainer(spark, root)
    assert run_batches(first, feed, 5, stop_after=2) == 2
    resumed = HourlyBarMaintainer(spark, root)
    assert run_batches(resumed, feed, 5) == 3
    assert run_batches(resumed, feed, 5) == 0
    other = HourlyBarMaintainer(spark, tempfile.mkdtemp(prefix="tickwise-incr-"))
    run_batches(other, feed, 2)
    a = resumed.bars().toPandas().sort_values(["venue", "symbol", "ts"]).reset_index(drop=True)
    b = other.bars().toPandas().sort_values(["venue", "symbol", "ts"]).reset_index(drop=True)
    assert len(a) == len(b)
    assert np.allclose(a[["open", "high", "low", "close", "volume"]], b[["open", "high", "low", "close", "volume"]])


def test_stream_matches_sql_statement(spark, sf_small):
    got = streams.stream_hourly_bars(spark, sf_small).toPandas()
    want = duck(sf_small).execute(streams.STREAM_HOURLY_BARS_SQL).df()
    assert_same_rows(got, want, ["venue", "symbol", "ts"], rel=1e-9)
    again = streams.stream_hourly_bars(spark, sf_small).toPandas()
    assert len(again) == len(got)


def test_stream_keeps_all_parts_in_any_order(spark, sf_small, tmp_path):
    """Parts are read one by one, the newest rows first; some rows come again in a later part."""
    feed = pq.read_table(f"{sf_small}/minute_bars.parquet").sort_by("ingest_ts")
    third = feed.num_rows // 3
    parts = [feed.slice(2 * third), feed.slice(0, third), pa.concat_tables([feed.slice(third, third), feed.slice(0, 50)])]
    (tmp_path / "minute_bars.parquet").mkdir()
    for i, part in enumerate(parts):
        path = tmp_path / "minute_bars.parquet" / f"part-{i}.parquet"
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    job = StreamingHourlyBars(spark, f"file://{tmp_path}/bars", streams.LATENESS_HOURS)
    job.run(minute_stream(spark, f"file://{tmp_path}"))
    want = duck(sf_small).execute(streams.STREAM_HOURLY_BARS_SQL).df()
    assert_same_rows(job.bars().toPandas(), want, ["venue", "symbol", "ts"], rel=1e-9)


def test_small_parts_are_read_together(spark, sf_small, tmp_path):
    feed = pq.read_table(f"{sf_small}/minute_bars.parquet")
    (tmp_path / "minute_bars.parquet").mkdir()
    for i in range(3):
        pq.write_table(feed.slice(i * 700, 700), tmp_path / "minute_bars.parquet" / f"part-{i}.parquet")
    got = streams.stream_hourly_bars(spark, f"file://{tmp_path}")
    assert len({path.split("batch=")[1].split("/")[0] for path in got.inputFiles()}) == 1


def test_incremental_features_equal_full_recompute(spark, sf_small):
    from tickwise.operators.features import feature_table

    root = tempfile.mkdtemp(prefix="tickwise-incr-features-")
    m = HourlyBarMaintainer(spark, root, with_features=True)
    run_batches(m, read_minute_bars(spark, sf_small), 3)
    got = m.features().toPandas()
    want = feature_table(m.bars()).toPandas()
    assert_same_rows(got, want, ["venue", "symbol", "ts"], rel=1e-9, abs_=1e-12)
