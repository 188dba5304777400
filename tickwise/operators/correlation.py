"""Pearson correlation matrix per series, computed in one aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise import SERIES_KEYS


def corr_matrix(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = SERIES_KEYS,
                lower_only: bool = False) -> DataFrame:
    """(keys, col_a, col_b, corr) for every ordered pair of ``cols``.

    Columns are centred on their series mean by a window (the rows are
    already clustered by series, so this adds no exchange); one grouped
    aggregation then sums the centred cross products, a plain sum per pair
    that runs in generated code with partial aggregation.  A constant
    column (min = max) or a series with fewer than two rows gives null.
    With ``lower_only`` only pairs whose ``col_a`` comes later than
    ``col_b`` are kept (each pair once, no diagonal).
    """
    keys = list(keys)
    cols = list(cols)
    w = Window.partitionBy(*keys)
    centred = df.select(*keys, *[(F.col(c) - F.avg(c).over(w)).alias(f"_c{i}") for i, c in enumerate(cols)],
                        *[F.col(c).alias(f"_x{i}") for i, c in enumerate(cols)])
    m = len(cols)
    tri = [(i, j) for i in range(m) for j in range(i, m)]
    stats = centred.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.array(*[F.max(f"_x{i}") > F.min(f"_x{i}") for i in range(m)]).alias("_v"),
        F.array(*[F.sum(F.col(f"_c{i}") * F.col(f"_c{j}")) for i, j in tri]).alias("_s"))
    # Cell idx = a·m + b of the m×m matrix; the upper-triangle position of
    # (lo, hi) in the sums array is lo·m - lo·(lo - 1)/2 + (hi - lo).
    names = F.array(*[F.lit(c) for c in cols])
    idx = F.col("_idx")
    a, b = F.floor(idx / m).cast("int"), (idx % m).cast("int")
    lo, hi = F.least(a, b), F.greatest(a, b)
    pos = lambda p, q: p * m - F.floor(p * (p - 1) / 2).cast("int") + (q - p)
    s_ab, s_aa, s_bb = F.get("_s", pos(lo, hi)), F.get("_s", pos(a, a)), F.get("_s", pos(b, b))
    ok = (F.col("_n") >= 2) & F.get("_v", a) & F.get("_v", b)
    r = F.when(a == b, F.lit(1.0)).otherwise(
        F.least(F.greatest(s_ab / F.sqrt(s_aa * s_bb), F.lit(-1.0)), F.lit(1.0)))
    cells = stats.withColumn("_idx", F.explode(F.sequence(F.lit(0), F.lit(m * m - 1))))
    if lower_only:
        cells = cells.filter(a > b)
    return cells.select(*keys, F.get(names, a).alias("col_a"), F.get(names, b).alias("col_b"),
                        F.when(ok, r).alias("corr"))


def corr_pairs(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Each pair once, below the diagonal: the cells a correlation heatmap shows."""
    return corr_matrix(df, cols, keys, lower_only=True)
