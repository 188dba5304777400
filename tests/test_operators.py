"""Hand-computable cases for the operators, on small frames built here."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.functions import safe_div
from tickwise.models.linear import solve_normal
from tickwise.operators.bars import resample_ohlcv
from tickwise.operators.features import complete_rows, feature_table
from tickwise.operators.indicators import add_indicators
from tickwise.operators.metrics import r2_verdict, regression_metrics
from tickwise.operators.prepare import chrono_split, fold_of, kfold_assign, minmax_scale
from tickwise.operators.profile import describe
from tickwise.operators.sequence import add_ema, time_index

K = ["venue", "symbol"]
START = datetime(2024, 1, 1)  # a Monday


def epoch(dt: datetime) -> float:
    return (dt - datetime(1970, 1, 1)).total_seconds()


def bars_frame(spark, closes, symbol="RAMP-USD", venue="V1", start=START):
    rows = [(venue, symbol, start + timedelta(hours=i), float(c), float(c), float(c), float(c), 1.0)
            for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "venue string, symbol string, ts timestamp, open double, high double, "
                                       "low double, close double, volume double")


def collect_sorted(df, *cols):
    return [r.asDict() for r in df.orderBy("venue", "symbol", "ts").collect()]


def test_resample_drops_missing_and_orders_open_close(spark):
    t0 = epoch(START)
    rows = [
        (1, "V1", "A-USD", t0, 10.0, 12.0, 9.0, 11.0, 1.0),
        (2, "V1", "A-USD", t0 + 1800, 11.0, 99.0, 1.0, None, 5.0),
        (3, "V1", "A-USD", t0 + 3540, 11.0, 15.0, 10.0, 14.0, 2.0),
        (4, "V1", "A-USD", t0 + 3600, 14.0, 14.0, 13.0, 13.0, 4.0),
        (5, "V1", "A-USD", t0 + 3 * 3600 + 600, 20.0, 21.0, 19.0, 20.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "seq long, venue string, symbol string, ts double, open double, "
                                     "high double, low double, close double, volume double")
    bars = resample_ohlcv(df, K).orderBy("ts").collect()
    assert [b.ts.hour for b in bars] == [0, 1, 3]
    first = bars[0]
    assert (first.open, first.high, first.low, first.close, first.volume) == (10.0, 15.0, 9.0, 14.0, 3.0)
    feats = feature_table(resample_ohlcv(df, K), K).orderBy("ts").collect()
    assert feats[1].next_1h_price == 20.0


def test_equal_stamps_break_ties_by_sequence(spark):
    t0 = epoch(START)
    rows = [(7, "V1", "A-USD", t0, 1.0, 1.0, 1.0, 1.0, 1.0),
            (9, "V1", "A-USD", t0, 2.0, 2.0, 2.0, 2.0, 1.0),
            (8, "V1", "A-USD", t0, 3.0, 3.0, 3.0, 3.0, 1.0)]
    df = spark.createDataFrame(rows, "seq long, venue string, symbol string, ts double, open double, "
                                     "high double, low double, close double, volume double")
    bar = resample_ohlcv(df, K).first()
    assert bar.open == 1.0 and bar.close == 2.0 and bar.volume == 3.0


def test_nan_counts_as_missing(spark):
    t0 = epoch(START)
    rows = [(1, "V1", "A-USD", t0, float("nan"), 1.0, 1.0, 1.0, 1.0),
            (2, "V1", "A-USD", t0 + 60, 2.0, 2.0, 2.0, 2.0, 1.0)]
    df = spark.createDataFrame(rows, "seq long, venue string, symbol string, ts double, open double, "
                                     "high double, low double, close double, volume double")
    bar = resample_ohlcv(df, K).first()
    assert bar.open == 2.0 and bar.high == 2.0


def test_ramp_indicators(spark):
    ramp = bars_frame(spark, range(100, 160))
    out = collect_sorted(add_indicators(ramp, {"sma", "bollinger", "roc6", "momentum", "rsi", "macd_signal",
                                               "cyclical", "leads"}, K))
    assert out[4]["ma6"] is None and out[5]["ma6"] == pytest.approx(102.5)
    r20 = out[19]
    assert r20["ma20"] == pytest.approx(109.5)
    assert r20["bb_upper"] == pytest.approx(109.5 + 2 * math.sqrt(35))
    assert r20["bb_lower"] == pytest.approx(97.667840, abs=1e-6)
    assert out[18]["ma20"] is None
    assert out[6]["roc6"] == pytest.approx(6.0) and out[6]["momentum"] == pytest.approx(6.0)
    assert out[12]["rsi"] is None and out[13]["rsi"] == pytest.approx(100.0)
    assert out[0]["macd"] == 0.0
    assert out[1]["macd"] == pytest.approx(28 / 351)
    assert out[1]["macd_signal"] == pytest.approx(0.2 * 28 / 351)
    assert out[6]["hour"] == 6 and out[6]["day_of_week"] == 0
    assert out[6]["hour_sin"] == pytest.approx(1.0) and out[6]["day_cos"] == pytest.approx(1.0)
    assert out[58]["next_1h_price"] == 159.0 and out[59]["next_1h_price"] is None


def test_rsi_extremes(spark):
    down = collect_sorted(add_indicators(bars_frame(spark, range(159, 99, -1)), {"rsi"}, K))
    flat = collect_sorted(add_indicators(bars_frame(spark, [5.0] * 30), {"rsi"}, K))
    assert down[13]["rsi"] == pytest.approx(0.0)
    assert all(r["rsi"] is None for r in flat)


def test_ema_unadjusted(spark):
    df = time_index(bars_frame(spark, [10, 20, 30]), K)
    out = add_ema(df, [("close", 3, "e")], K).orderBy("ts").collect()
    assert [r.e for r in out] == pytest.approx([10.0, 15.0, 22.5])


def test_ema_exact_on_long_series(spark):
    rng = np.random.default_rng(7)
    closes = 1000 + np.cumsum(rng.normal(size=9000))
    df = time_index(bars_frame(spark, closes), K)
    got = [r.e for r in add_ema(df, [("close", 9, "e"), ("close", 26, "e26")], K).orderBy("ts").collect()]
    a = 2 / 10
    want = [closes[0]]
    for x in closes[1:]:
        want.append((1 - a) * want[-1] + a * x)
    assert np.allclose(got, want, rtol=1e-12)


def test_zero_price_gives_null_return(spark):
    out = collect_sorted(add_indicators(bars_frame(spark, [0.0, 5.0]), {"ret"}, K))
    assert out[0]["ret"] is None and out[1]["ret"] is None


def test_safe_div_never_raises(spark):
    row = spark.range(1).select(safe_div(F.lit(1.0), F.lit(0.0)).alias("a"),
                                safe_div(F.lit(0.0), F.lit(0.0)).alias("b")).first()
    assert row.a is None and row.b is None


def test_trim_and_split_on_ramp(spark):
    full = complete_rows(feature_table(bars_frame(spark, range(100, 160)), K))
    rows = full.orderBy("ts").collect()
    assert len(rows) == 25
    assert rows[0].ts == START + timedelta(hours=23) and rows[-1].ts == START + timedelta(hours=47)
    split = chrono_split(full.select(*K, "ts"), 0.2, K)
    counts = {r.split: r.n for r in split.groupBy("split").agg(F.count("*").alias("n")).collect()}
    assert counts == {"train": 20, "test": 5}


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([("V", "S", float(v)) for v in (1, 2, 3, 4)], "venue string, symbol string, close double")
    r = describe(df, ["close"], K).first()
    assert (r.q25, r.q50, r.q75) == pytest.approx((1.75, 2.5, 3.25))
    assert r["count"] == 4


def test_minmax_scaling(spark):
    df = spark.createDataFrame([("V", "S", 2.0, 3.0), ("V", "S", 4.0, 3.0), ("V", "S", 10.0, 3.0)],
                               "venue string, symbol string, a double, b double")
    out = minmax_scale(df, ["a", "b"], "a", K).orderBy("a").collect()
    assert [r.features[0] for r in out] == pytest.approx([0.0, 0.25, 1.0])
    assert [r.features[1] for r in out] == [0.0, 0.0, 0.0]


def test_singular_least_squares_is_minimum_norm():
    x = np.array([[0.0, 0.0], [1.0, 1.0], [2.0, 2.0]])
    y = np.array([0.0, 2.0, 4.0])
    sxx = np.array([x[:, 0] @ x[:, 0], x[:, 0] @ x[:, 1], x[:, 1] @ x[:, 1]])
    b, w = solve_normal(3.0, x.sum(0), sxx, y.sum(), x.T @ y, 2, 0.0)
    assert np.allclose(w, [1.0, 1.0]) and abs(b) < 1e-12
    assert np.allclose(x @ w + b, y)


def test_ridge_closed_form():
    x = np.array([[0.0], [0.5], [1.0]])
    y = np.array([0.0, 0.5, 1.0])
    b, w = solve_normal(3.0, x.sum(0), np.array([x[:, 0] @ x[:, 0]]), y.sum(), x.T @ y, 1, 1.0)
    assert w[0] == pytest.approx(1 / 3) and b == pytest.approx(1 / 3)


def test_metrics(spark):
    df = spark.createDataFrame([("m", 100.0, 110.0), ("m", 200.0, 190.0), ("m", 300.0, 330.0)],
                               "model string, actual double, prediction double")
    r = regression_metrics(df, ["model"]).first()
    assert r.rmse == pytest.approx(19.148542, abs=1e-6)
    assert r.mae == pytest.approx(16.666667, abs=1e-6)
    assert r.r2 == pytest.approx(0.945)
    assert r.mape == pytest.approx(8.333333, abs=1e-6)
    assert r.zero_actuals == 0


def test_metrics_constant_actuals_and_zero_actuals(spark):
    df = spark.createDataFrame([("a", 5.0, 5.0), ("a", 5.0, 5.0), ("b", 0.0, 1.0), ("b", 0.0, 1.0)],
                               "model string, actual double, prediction double")
    rows = {r.model: r for r in regression_metrics(df, ["model"]).collect()}
    assert rows["a"].r2 == 1.0 and rows["b"].r2 == 0.0
    assert rows["b"].mape is None and rows["b"].zero_actuals == 2


def test_folds(spark):
    df = spark.createDataFrame([("V", "S", START + timedelta(hours=i)) for i in range(11)],
                               "venue string, symbol string, ts timestamp")
    folds = [r.fold for r in kfold_assign(df, 3, K).orderBy("ts").collect()]
    assert folds == [0, 0, 0, 0, 1, 1, 1, 1, 2, 2, 2]
    n, k = 13, 5
    row = spark.range(n).select(fold_of(F.col("id"), F.lit(n), k).alias("f")).collect()
    assert [r.f for r in row] == [0, 0, 0, 1, 1, 1, 2, 2, 2, 3, 3, 4, 4]


def test_verdict(spark):
    df = spark.createDataFrame([(0.71,), (0.7,), (0.5,), (-3.0,)], "r2 double")
    assert [r.v for r in df.select(r2_verdict(F.col("r2")).alias("v")).collect()] == \
        ["good", "moderate", "poor", "poor"]


def test_series_are_independent(spark):
    a = bars_frame(spark, range(100, 160), symbol="A-USD")
    b = bars_frame(spark, [50 + (i % 7) for i in range(40)], symbol="B-USD")
    alone = collect_sorted(feature_table(a, K))
    together = [r for r in collect_sorted(feature_table(a.unionByName(b), K)) if r["symbol"] == "A-USD"]
    assert alone == together


def test_later_bar_does_not_change_earlier_indicators(spark):
    base = list(range(100, 160))
    changed = base[:-1] + [999]
    f1 = collect_sorted(feature_table(bars_frame(spark, base), K))
    f2 = collect_sorted(feature_table(bars_frame(spark, changed), K))
    drop = [c for c in f1[0] if c.startswith("next_")]
    for r1, r2 in zip(f1[:-1], f2[:-1]):
        assert {k: v for k, v in r1.items() if k not in drop} == {k: v for k, v in r2.items() if k not in drop}


def test_results_survive_repartitioning(spark):
    bars = bars_frame(spark, [100 + math.sin(i) * 5 for i in range(80)])
    a = collect_sorted(feature_table(bars, K))
    b = collect_sorted(feature_table(bars.repartition(7).orderBy(F.rand(3)), K))
    assert a == b
