"""Hold-out metrics of any regression model a user brings along, per series.

A model is either an object with ``fit(x, y)`` and ``predict(x)`` on NumPy arrays,
the convention of most Python libraries, or a ``pyspark.ml`` estimator.  Models
are copied for every series, so none sees another series or model.
"""

from __future__ import annotations

import copy
from collections.abc import Mapping
from functools import reduce
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import SERIES_KEYS
from tickwise.operators.metrics import regression_metrics
from tickwise.operators.prepare import minmax_inverse
from tickwise.plans.models import training_rows

KEYS = list(SERIES_KEYS)
# Fits of pyspark.ml estimators that run at the same time.
FITS_AT_ONCE = 4


class TrainMean:
    """Always predicts the mean label it was fitted on."""

    def fit(self, x: np.ndarray, y: np.ndarray) -> None:
        self.mean = y.mean()

    def predict(self, x: np.ndarray) -> np.ndarray:
        return np.full(len(x), self.mean)


class LeastSquares:
    """Minimum-norm least squares with an intercept."""

    def fit(self, x: np.ndarray, y: np.ndarray) -> None:
        self.centre, self.mean = x.mean(0), y.mean()
        self.weights = np.linalg.lstsq(x - self.centre, y - self.mean, rcond=1e-6)[0]

    def predict(self, x: np.ndarray) -> np.ndarray:
        return (x - self.centre) @ self.weights + self.mean


class Lasso:
    """Least squares on standardised features plus ``penalty`` times the sum of absolute weights.

    Minimises Σ(y - b - w·z)² / (2n) + penalty·Σ|w|.  Features that do not vary are left out.
    """

    def __init__(self, penalty: float = 0.01, most_sweeps: int = 100_000):
        self.penalty, self.most_sweeps = penalty, most_sweeps

    def fit(self, x: np.ndarray, y: np.ndarray) -> None:
        self.centre, self.mean = x.mean(0), y.mean()
        deviation = x.std(0, ddof=1) if len(x) > 1 else np.zeros(x.shape[1])
        varies = deviation > 1e-12
        z = (x - self.centre)[:, varies] / deviation[varies]
        self.weights = np.zeros(x.shape[1])
        self.weights[varies] = self._solve(z.T @ z / len(x), z.T @ (y - self.mean) / len(x)) / deviation[varies]

    def _solve(self, gram: np.ndarray, pull: np.ndarray) -> np.ndarray:
        """Coordinate descent names the features in use and their signs; a linear system then gives exact weights."""
        w = np.zeros(len(pull))
        for _ in range(self.most_sweeps):
            for j in range(len(w)):
                rest = pull[j] - gram[j] @ w + gram[j, j] * w[j]
                w[j] = np.sign(rest) * max(abs(rest) - self.penalty, 0.0) / gram[j, j]
            used, exact = np.flatnonzero(w), np.zeros(len(w))
            exact[used] = np.linalg.lstsq(gram[np.ix_(used, used)], pull[used] - self.penalty * np.sign(w[used]), rcond=None)[0]
            if (np.sign(exact) == np.sign(w)).all() and (np.abs(pull - gram @ exact) <= self.penalty * (1 + 1e-7)).all():
                return exact
        raise ArithmeticError(f"the lasso did not settle in {self.most_sweeps} sweeps")

    def predict(self, x: np.ndarray) -> np.ndarray:
        return (x - self.centre) @ self.weights + self.mean


def array_model_predictions(prep: DataFrame, models: Mapping[str, object]) -> DataFrame:
    """Scaled test predictions of models with ``fit`` and ``predict``: one task fits all models of a series."""
    schema = ", ".join(f"{k} {prep.schema[k].dataType.simpleString()}" for k in KEYS)

    def evaluate(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ts")
        x, y, train = np.stack(rows["features"]).astype(float), rows["label"].to_numpy(float), (rows["split"] == "train").to_numpy()
        parts = []
        for name, model in models.items() if 0 < train.sum() < len(rows) else ():
            fitted = copy.deepcopy(model)
            fitted.fit(x[train], y[train])
            parts.append(rows.loc[~train, [*KEYS, "ts"]].assign(model=name, pred=np.asarray(fitted.predict(x[~train]), float)))
        return pd.concat(parts) if parts else pd.DataFrame(columns=[*KEYS, "ts", "model", "pred"])

    return (prep.select(*KEYS, "ts", "features", "label", "split").groupBy(*KEYS)
            .applyInPandas(evaluate, f"{schema}, ts timestamp, model string, pred double"))


def estimator_predictions(prep: DataFrame, name: str, estimator: Estimator, series: list) -> DataFrame:
    """Scaled test predictions of a ``pyspark.ml`` estimator that reads ``features`` and ``label`` and writes ``prediction``.

    Every series is a Spark fit of its own, which suits few, long series.
    """
    rows = prep.select(*KEYS, "ts", array_to_vector("features").alias("features"), "label", "split")

    def evaluate(key) -> DataFrame:
        own = rows.filter(reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(key[k]) for k in KEYS]))
        fitted = estimator.copy().fit(own.filter("split = 'train'"))
        return fitted.transform(own.filter("split = 'test'")).select(*KEYS, "ts", F.lit(name).alias("model"), F.col("prediction").alias("pred"))

    with ThreadPool(FITS_AT_ONCE) as pool:
        return reduce(DataFrame.unionByName, pool.map(evaluate, series))


def evaluate_models(prep: DataFrame, models: Mapping[str, object]) -> DataFrame:
    """Train and test rows, rmse, mae, r2 and mape in price units per series and model.

    ``prep`` is a stored training frame.  Series without train or test rows are left out.
    """
    sizes = prep.groupBy(*KEYS).agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                                    F.count_if(F.col("split") == "test").alias("test_rows")).filter("train_rows > 0 and test_rows > 0")
    scored = array_model_predictions(prep, {n: m for n, m in models.items() if not isinstance(m, Estimator)})
    estimators = {n: m for n, m in models.items() if isinstance(m, Estimator)}
    series = sizes.select(*KEYS).collect() if estimators else []
    for name, estimator in estimators.items() if series else ():
        scored = scored.unionByName(estimator_predictions(prep, name, estimator, series))
    prices = (prep.filter("split = 'test'").select(*KEYS, "ts", "actual", "lo", "hi").join(scored, [*KEYS, "ts"])
              .withColumn("prediction", minmax_inverse(F.col("pred"), F.col("lo"), F.col("hi"))))
    return (regression_metrics(prices, [*KEYS, "model"]).join(sizes, KEYS)
            .select(*KEYS, "model", "train_rows", "test_rows", "rmse", "mae", "r2", "mape"))


def evaluate_supplied_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three models by the same measure: the mean train label, least squares and a lasso."""
    return evaluate_models(training_rows(spark, data_dir), {"train_mean": TrainMean(), "linear": LeastSquares(), "lasso": Lasso()})
