"""Least squares and ridge regression with an intercept, per series.

A fit needs only the moments of its rows: the count, the sums of x and y,
and the sums of products x·xᵀ and x·y.  Spark computes them in one grouped
aggregation (partial sums before the shuffle, so a series of any size
costs one row per task), and Arrow-batched Python solves the small d×d
systems, one per series, fold or horizon.  Cross-validation reuses the
same moments: a fold's training moments are the totals minus the fold's.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise import SERIES_KEYS
from tickwise.functions import array_dot

# Relative eigenvalue cut-off below which a direction of the centred Gram
# matrix counts as exactly dependent (minimum-norm least squares).
RCOND = 1e-12


def moments(df: DataFrame, d: int, group: Sequence[str], labels: Sequence[str] = ("label",),
            features: str = "features") -> DataFrame:
    """Per-group n, Σx, Σxxᵀ (upper triangle, row-major), and Σy, Σxy, Σy² per label."""
    x = [F.col(features)[i] for i in range(d)]
    aggs = [F.count(F.lit(1)).alias("n"),
            F.array(*[F.sum(x[i]) for i in range(d)]).alias("sx"),
            F.array(*[F.sum(x[i] * x[j]) for i in range(d) for j in range(i, d)]).alias("sxx")]
    for k, lab in enumerate(labels):
        y = F.col(lab)
        aggs += [F.sum(y).alias(f"sy{k}"),
                 F.array(*[F.sum(x[i] * y) for i in range(d)]).alias(f"sxy{k}"),
                 F.sum(y * y).alias(f"syy{k}")]
    return df.groupBy(*group).agg(*aggs)


def subtract_moments(total: DataFrame, part: DataFrame, group: Sequence[str], part_key: str,
                     n_labels: int = 1) -> DataFrame:
    """Moments of a group's rows outside ``part_key`` = totals minus the part's."""
    group = list(group)
    t = total.select(*group, *[F.col(c).alias("t_" + c) for c in total.columns if c not in group])
    j = part.join(t, on=group, how="inner")
    sub_arr = lambda c: F.zip_with(F.col("t_" + c), F.col(c), lambda a, b: a - b)
    cols = [F.col("t_n") - F.col("n"), sub_arr("sx"), sub_arr("sxx")]
    names = ["n", "sx", "sxx"]
    for k in range(n_labels):
        cols += [F.col(f"t_sy{k}") - F.col(f"sy{k}"), sub_arr(f"sxy{k}"), F.col(f"t_syy{k}") - F.col(f"syy{k}")]
        names += [f"sy{k}", f"sxy{k}", f"syy{k}"]
    return j.select(*group, part_key, *[c.alias(nm) for c, nm in zip(cols, names)])


def solve_normal(n: float, sx: np.ndarray, sxx_upper: np.ndarray, sy: float, sxy: np.ndarray,
                 d: int, alpha: float) -> tuple[float, np.ndarray]:
    """(intercept, weights) from moments.

    alpha = 0: minimum-norm least squares (pseudo-inverse of the centred
    Gram matrix).  alpha > 0: ridge on the sum of squared errors with a
    free intercept, (Sxx + αI) w = Sxy.
    """
    if n <= 0:
        return float("nan"), np.full(d, np.nan)
    g = np.zeros((d, d))
    g[np.triu_indices(d)] = sxx_upper
    g = g + np.triu(g, 1).T
    mx = sx / n
    my = sy / n
    cxx = g - n * np.outer(mx, mx)
    cxy = sxy - n * mx * my
    if alpha > 0:
        w = np.linalg.solve(cxx + alpha * np.eye(d), cxy)
    else:
        vals, vecs = np.linalg.eigh(cxx)
        top = max(vals.max(), 0.0)
        keep = vals > RCOND * top if top > 0 else np.zeros_like(vals, dtype=bool)
        inv = np.zeros_like(vals)
        inv[keep] = 1.0 / vals[keep]
        w = vecs @ (inv * (vecs.T @ cxy))
    b = my - float(w @ mx)
    return float(b), w


def fit_from_moments(mom: DataFrame, d: int, group: Sequence[str], alphas: Sequence[float] = (0.0,),
                     n_labels: int = 1) -> DataFrame:
    """(group, label_index, alpha, intercept, weights) for every alpha and label."""
    group = list(group)
    in_schema = mom.schema
    out_schema = T.StructType(
        [in_schema[g] for g in group]
        + [T.StructField("label_index", T.IntegerType()), T.StructField("alpha", T.DoubleType()),
           T.StructField("intercept", T.DoubleType()),
           T.StructField("weights", T.ArrayType(T.DoubleType()))])
    alphas = [float(a) for a in alphas]

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rec in pdf.itertuples(index=False):
                r = rec._asdict()
                for k in range(n_labels):
                    for a in alphas:
                        b, w = solve_normal(float(r["n"]), np.asarray(r["sx"], float),
                                            np.asarray(r["sxx"], float), float(r[f"sy{k}"]),
                                            np.asarray(r[f"sxy{k}"], float), d, a)
                        rows.append({**{g: r[g] for g in group}, "label_index": k, "alpha": a,
                                     "intercept": b, "weights": w.tolist()})
            yield pd.DataFrame(rows, columns=out_schema.fieldNames())

    return mom.mapInPandas(solve, out_schema)


def predict(df: DataFrame, models: DataFrame, on: Sequence[str], features: str = "features",
            out: str = "pred") -> DataFrame:
    """Scores rows with the model of their group: intercept + w·x, in the JVM."""
    return (df.join(models, on=list(on), how="inner")
            .withColumn(out, F.col("intercept") + array_dot(features, "weights"))
            .drop("intercept", "weights"))


def fit_linear(train: DataFrame, d: int, keys: Sequence[str] = SERIES_KEYS, alpha: float = 0.0) -> DataFrame:
    """One linear (alpha = 0) or ridge model per series: (keys, intercept, weights)."""
    keys = list(keys)
    mom = moments(train, d, keys)
    return fit_from_moments(mom, d, keys, [alpha]).select(*keys, "intercept", "weights")
