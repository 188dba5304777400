"""Live forecasts, walk-forward backtests and forest searches against NumPy versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickwise.operators.features import MODEL_FEATURES, TARGETS
from tickwise.plans import backtest, features, live, models

K = ["venue", "symbol"]


@pytest.fixture(scope="module")
def table(spark, sf_small) -> pd.DataFrame:
    return features.feature_rows(spark, sf_small).toPandas().sort_values([*K, "ts"], ignore_index=True)


def scaled(x, rows):
    low, high = x[rows].min(0), x[rows].max(0)
    return np.divide(x - low, high - low, out=np.zeros(x.shape), where=high > low)


def fit_predict(model, x, y, asked):
    if model == "knn":
        return np.array([y[np.lexsort((np.arange(len(x)), np.sqrt(((x - q) ** 2).sum(1))))[:5]].mean() for q in asked])
    mx, my = x.mean(0), y.mean()
    if model == "ridge":
        w = np.linalg.solve((x - mx).T @ (x - mx) + np.eye(x.shape[1]), (x - mx).T @ (y - my))
    else:
        w = np.linalg.lstsq(x - mx, y - my, rcond=1e-6)[0]
    return my + (asked - mx) @ w


def test_live_forecast(spark, sf_small, table):
    won = {(r.venue, r.symbol): r.model for r in models.best_model(spark, sf_small).collect()}
    got = live.live_forecast(spark, sf_small).toPandas().set_index([*K, "step"])
    expected = 0
    for key, part in table.groupby(K):
        complete = part.dropna()
        if key not in won:
            continue
        origin = part.dropna(subset=MODEL_FEATURES).iloc[-1]
        assert origin.ts == part.ts.iloc[-1] > complete.ts.iloc[-1]
        x = complete[MODEL_FEATURES].to_numpy(float)
        both = scaled(np.vstack([x, origin[MODEL_FEATURES].to_numpy(float)]), slice(0, len(x)))
        train = int(0.8 * len(x))
        for step, target in enumerate(TARGETS, 1):
            y = complete[target].to_numpy()
            pred = fit_predict(won[key], both[:train], scaled(y[:, None], slice(None))[:train, 0], both[-1:])[0]
            row = got.loc[(*key, step)]
            assert row.predicted_close == pytest.approx(pred * (y.max() - y.min()) + y.min(), rel=1e-6)
            assert (row.model, row.origin_ts, row.target_ts) == (won[key], origin.ts, origin.ts + pd.Timedelta(hours=step))
            expected += 1
    assert len(got) == expected > 0


def test_walk_forward_backtest(spark, sf_small, table):
    got = backtest.walk_forward_backtest(spark, sf_small).toPandas().set_index([*K, "fold", "model"])
    expected = 0
    for key, part in table.dropna().groupby(K):
        x, y = part[MODEL_FEATURES].to_numpy(float), part.next_1h_price.to_numpy()
        blocks = np.array_split(np.arange(len(part)), 6)
        for fold in range(1, 6):
            if not len(blocks[fold]):
                continue
            fit, test = np.concatenate(blocks[:fold]), blocks[fold]
            z, low, width = scaled(x, fit), y[fit].min(), np.ptp(y[fit])
            label = (y - low) / width if width else np.zeros(len(y))
            for model in ("linear", "ridge", "knn", "last_close"):
                pred = part.close.to_numpy()[test] if model == "last_close" else fit_predict(model, z[fit], label[fit], z[test]) * width + low
                row = got.loc[(*key, fold, model)]
                assert (row.fit_rows, row.test_rows) == (len(fit), len(test))
                assert row.rmse == pytest.approx(np.sqrt(((pred - y[test]) ** 2).mean()), rel=1e-5)
                assert row.mape == pytest.approx(100 * (np.abs(pred - y[test]) / y[test]).mean(), rel=1e-5)
                expected += 1
    assert len(got) == expected > 0


def test_later_blocks_leave_earlier_folds_alone(spark):
    rng = np.random.default_rng(2)
    rows = [("V", "S", i, rng.random(20).tolist(), float(rng.random()), float(i)) for i in range(60)]
    frame = lambda data: spark.createDataFrame(data, "venue string, symbol string, s long, features array<double>, label double, close double"
                                               ).withColumn("ts", F.timestamp_seconds(F.col("s") * 3600)).drop("s")
    changed = [r if i < 50 else (*r[:3], [9.0] * 20, 99.0, 9.0) for i, r in enumerate(rows)]
    before, after = (backtest.walk_forward_scores(frame(data)).filter("fold < 5").orderBy("fold", "model").collect() for data in (rows, changed))
    assert before == after and len(before) == 16
