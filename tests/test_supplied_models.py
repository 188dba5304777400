"""Models from outside the library, scored like its own."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression

from tickwise.plans import models, supplied

K = ["venue", "symbol"]
MEASURES = ["rmse", "mae", "r2", "mape"]


@pytest.fixture(scope="module")
def prep(spark, sf_small):
    return models.training_rows(spark, sf_small)


def test_least_squares_scores_like_the_linear_model(spark, sf_small, prep):
    got = supplied.evaluate_supplied_models(spark, sf_small).toPandas()
    assert got.groupby(K).model.apply(set).map(len).eq(3).all() and len(got) == 3 * prep.select(*K).distinct().count()
    own = models.evaluate_model(spark, sf_small).toPandas().set_index(K).sort_index()
    linear = got[got.model == "linear"].set_index(K).sort_index()
    assert np.allclose(linear[MEASURES], own[MEASURES], rtol=1e-6)
    rows = prep.toPandas()
    for series, part in rows.groupby(K):
        train, test = part[part.split == "train"], part[part.split == "test"]
        guess = train.label.mean() * (part.hi.iloc[0] - part.lo.iloc[0]) + part.lo.iloc[0]
        mean = got[got.model == "train_mean"].set_index(K).loc[series]
        assert (mean.train_rows, mean.test_rows) == (len(train), len(test))
        assert mean.rmse == pytest.approx(np.sqrt(np.mean((test.actual - guess) ** 2)))


def test_stock_spark_estimator_agrees_with_the_lasso(prep):
    few = prep.join(prep.select(*K).distinct().orderBy(*K).limit(1), K)
    n = few.filter("split = 'train'").count()
    # The stock model standardises by the population's deviation, which makes its penalty this much smaller.
    own = supplied.Lasso(0.01 * np.sqrt((n - 1) / n))
    stock = LinearRegression(regParam=0.01, elasticNetParam=1.0, maxIter=5000, tol=1e-12, solver="normal")
    got = supplied.evaluate_models(few, {"stock": stock, "own": own}).toPandas().set_index("model")
    assert len(got) == 2 and np.allclose(got.loc["stock", MEASURES].astype(float), got.loc["own", MEASURES].astype(float), rtol=1e-4)


def test_series_without_test_rows_gives_no_row(prep):
    assert supplied.evaluate_models(prep.filter("split = 'train'"), {"mean": supplied.TrainMean()}).count() == 0
