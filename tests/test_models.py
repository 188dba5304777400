"""Model laws on small frames built here, and on the smallest tables."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from tickwise.plans import models
from tickwise.plans.models import training_rows

from tests.exact_svr import gram, objective, smo

K = ["venue", "symbol"]
T0 = datetime(2024, 1, 1)


def rows_frame(spark, xs, ys, split=None):
    data = [("V", "S", T0 + timedelta(hours=i), [float(v) for v in x], float(y), split[i] if split else "train")
            for i, (x, y) in enumerate(zip(xs, ys))]
    return spark.createDataFrame(data, "venue string, symbol string, ts timestamp, features array<double>, "
                                       "label double, split string")


def tree_frame(spark, xs, ys, weights, tree=0):
    rows = [(tree, i, x.tolist(), float(y), float(w)) for i, (x, y, w) in enumerate(zip(xs, ys, weights))]
    return spark.createDataFrame(rows, "tree int, rid long, features array<double>, label double, w double")


def test_svr_dual_solution_is_optimal():
    rng = np.random.default_rng(11)
    x = rng.random((80, 3))
    y = x @ np.array([0.5, -0.2, 0.3]) + 0.05 * rng.normal(size=80)
    K_ = gram(x, x, "linear", 1.0)
    beta, b = smo(K_, y, 1.0, 0.1)
    w = x.T @ beta
    j0 = objective(K_, beta, b, y, 1.0, 0.1)
    J = lambda w_, b_: 0.5 * w_ @ w_ + np.maximum(np.abs(y - x @ w_ - b_) - 0.1, 0).sum()
    assert j0 == pytest.approx(J(w, b))
    for _ in range(2000):
        dw, db = rng.normal(size=3) * 1e-3, rng.normal() * 1e-3
        assert J(w + dw, b + db) >= j0 * (1 - 1e-9)


def test_linear_fit_matches_numpy_lstsq(spark, sf_small):
    prep = models.training_rows(spark, sf_small).toPandas()
    got = models.linear_family_predictions(models.training_rows(spark, sf_small), 0.0).toPandas()
    for (v, s), g in prep.groupby(K):
        x = np.stack(g.features.values)
        y = g.label.values
        tr = (g.split == "train").values
        xm, ym = x[tr].mean(0), y[tr].mean()
        w = np.linalg.lstsq(x[tr] - xm, y[tr] - ym, rcond=None)[0]
        pred = ((x[~tr] - xm) @ w + ym) * (g.hi.iloc[0] - g.lo.iloc[0]) + g.lo.iloc[0]
        mine = got[(got.venue == v) & (got.symbol == s)].set_index("ts").loc[g.ts[~tr]].prediction.values
        assert np.allclose(mine, pred, rtol=1e-7, atol=1e-9)


def test_forecasts(spark, sf_small):
    prep = models.training_rows(spark, sf_small)
    flat = models.flat_forecast(prep).toPandas()
    assert flat.groupby(K).prediction.nunique().eq(1).all()
    assert sorted(flat.step.unique()) == list(range(1, 13))
    noisy = models.perturbed_forecast(prep).toPandas()
    same = models.perturbed_forecast(prep, sigma=0.0).toPandas()
    m = flat.merge(noisy, on=[*K, "step"]).merge(same, on=[*K, "step"])
    assert np.allclose(m[m.step == 1].prediction_x, m[m.step == 1].prediction_y)
    assert np.allclose(m.prediction_x, m.prediction)
    direct = models.direct_multi_horizon_forecast(spark, sf_small).toPandas()
    d1 = direct[direct.step == 1].merge(flat[flat.step == 1], on=K)
    assert np.allclose(d1.prediction_x, d1.prediction_y)


def test_data_dir_is_named_by_environment():
    assert os.environ["TEST_DATA_DIR"]


def test_tuned_predictions_are_stored(spark, sf_small, capsys):
    """Each of three series is tuned in the family that won it, and reading the results plans no search."""
    prep = training_rows(spark, sf_small)
    series = sorted(tuple(r) for r in prep.select("venue", "symbol").distinct().collect())[:3]
    won = {s: m for s, m in zip(series, models.CANDIDATES)}
    win = spark.createDataFrame([(*s, m) for s, m in won.items()], "venue string, symbol string, model string")
    tuned, params = models.tuned_predictions(prep, win)
    tuned.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 3 and "Join" not in plan and "Exchange" not in plan
    assert {(r.venue, r.symbol): r.model for r in tuned.distinct().collect()} == won
    for r in params.collect():
        assert won[r.venue, r.symbol] == r.model
        assert (r.alpha is not None, r.k is not None, r.p is not None, r.weights is not None) == (r.model == "ridge", *[r.model == "knn"] * 3)
