"""Training-set preparation: min-max scaling, chronological split, folds.

Everything is per series and expressed as windows clustered by the series
keys, the partitioning the feature table already has, so scaling,
splitting and fold assignment add no exchange and no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise import SERIES_KEYS
from tickwise.operators.features import MODEL_FEATURES

def _scaled(v, lo, hi):
    """(v - lo) / (hi - lo); a constant column (hi = lo) scales to 0."""
    return F.when(hi > lo, (v - lo) / (hi - lo)).otherwise(F.lit(0.0))


def minmax_scale(df: DataFrame, columns: Sequence[str], target: str,
                 keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Adds ``features`` (scaled array in column order) and ``label`` (scaled
    target), plus ``lo``/``hi``: the target's per-series bounds, kept for
    returning predictions to price units.

    Bounds are whole-series window aggregates, fitted on every row given
    (train and test alike), clustered by the series keys like the feature
    windows before them, so no join and no extra exchange is needed.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys)
    feats = F.array(*[_scaled(F.col(c).cast("double"), F.min(c).over(w), F.max(c).over(w))
                      for c in columns])
    lo, hi = F.min(target).over(w), F.max(target).over(w)
    return df.withColumns({"features": feats, "label": _scaled(F.col(target), lo, hi),
                           "lo": lo, "hi": hi})


def minmax_inverse(scaled, lo, hi):
    """A scaled value in price units: v·(hi - lo) + lo, unclipped."""
    return scaled * (hi - lo) + lo


def chrono_split(df: DataFrame, test_size: float = 0.2, keys: Sequence[str] = SERIES_KEYS,
                 ts: str = "ts") -> DataFrame:
    """Adds ``split``: the first floor(n·(1 - test_size)) rows of a series
    by time are 'train', the rest 'test'.  Also adds ``pos`` (1-based)."""
    keys = list(keys)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    df = df.withColumns({"pos": F.row_number().over(Window.partitionBy(*keys).orderBy(ts)).cast("long"),
                         "_n": n})
    n_train = F.floor(F.col("_n") * (1.0 - test_size))
    return (df.withColumn("split", F.when(F.col("pos") <= n_train, F.lit("train")).otherwise(F.lit("test")))
            .drop("_n"))


def fold_of(r, n, k: int):
    """0-based fold of 0-based row ``r`` among ``n`` rows cut into ``k``
    contiguous folds, the first n mod k folds one row larger."""
    base = F.floor(n / k)
    extra = n - base * k
    big = extra * (base + 1)
    return F.when(r < big, F.floor(r / (base + 1))).otherwise(
        extra + F.floor(F.try_divide(r - big, base))).cast("int")


def kfold_assign(train: DataFrame, k: int = 5, keys: Sequence[str] = SERIES_KEYS,
                 ts: str = "ts") -> DataFrame:
    """Adds ``fold`` 0..k-1: contiguous folds in time order, unshuffled."""
    keys = list(keys)
    r = F.row_number().over(Window.partitionBy(*keys).orderBy(ts)) - 1
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return train.withColumns({"_r": r, "_n": n}).withColumn(
        "fold", fold_of(F.col("_r"), F.col("_n"), k)).drop("_r", "_n")


def training_frame(complete: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                   features: Sequence[str] = MODEL_FEATURES, target: str = "next_1h_price",
                   test_size: float = 0.2, extra: Sequence[str] = ("close",)) -> DataFrame:
    """Scaled features and label plus a chronological split, per series.

    Scalers are fitted on all of a series' complete rows before splitting.
    Rows keep ``actual`` (the unscaled label), ``lo``/``hi`` (the target's
    bounds), ``pos`` and the ``extra`` columns for later steps.
    """
    keys = list(keys)
    base = complete.select(*keys, "ts", *features, F.col(target).alias("actual"), *extra)
    scaled = minmax_scale(base, features, "actual", keys)
    split = chrono_split(scaled, test_size, keys)
    return split.select(*keys, "ts", "features", "label", "split", "actual", "lo", "hi", "pos", *extra)
