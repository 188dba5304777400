"""Row positions and exact exponential averages over ordered series.

Rolling indicators count rows (bars), not hours.  All windows here are
partitioned by the series keys, so after one exchange on the keys every
later window, whatever its frame, reuses the same partitioning and costs
only a local sort.  A series' bar count is bounded by its time span at
the bar width (2,160 hourly bars for 90 days, 8,760 a year), not by the
raw data volume, so a series partition stays small however many minute
rows feed it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise import SERIES_KEYS

# Largest exponent used when rescaling a running sum inside a block; keeps
# every intermediate value far inside double range.
MAX_EXPONENT = 500.0


def series_window(keys: Sequence[str] = SERIES_KEYS, ts: str = "ts") -> Window:
    return Window.partitionBy(*keys).orderBy(ts)


def time_index(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, ts: str = "ts",
               out: str = "pos") -> DataFrame:
    """Adds ``out``: 1 for a series' earliest row, counting up without gaps."""
    return df.withColumn(out, F.row_number().over(series_window(keys, ts)).cast("long"))


def _decay(span: float) -> float:
    return 1.0 - 2.0 / (span + 1.0)


def ema_columns(specs: Sequence[tuple[str, float, str]], keys: Sequence[str] = SERIES_KEYS,
                ts: str = "ts", pos: str = "pos") -> tuple[dict[str, Column], dict[str, Column]]:
    """Window expressions for unadjusted exponential averages, in two steps.

    e(1) = x(1) and e(r) = (1 - a)·e(r-1) + a·x(r), a = 2/(span + 1), over
    each series from its first row; ``pos`` is the row's 1-based position
    and ``x`` is never null.

    Unrolled, e(r) = Σ_j d^(r-j)·z(j) with d = 1 - a, z(1) = x(1) and
    z(j) = a·x(j).  Positions are cut into blocks of B rows; inside a block
    a running sum of z·d^(-offset), rescaled by d^offset, gives the block's
    own part P(r), and B is chosen so that d^(-B) stays within double range
    (MAX_EXPONENT).  The value carried in from earlier blocks is
    d^(offset+1)·P(end of previous block): the block before that one
    contributes with weight d^B < e^-500, far below double precision, so
    the result equals the sequential recurrence to rounding.

    Returns (first step, second step) column dicts: apply the first with
    ``withColumns``, then the second.
    """
    w_series = series_window(keys, ts)
    first: dict[str, Column] = {}
    second: dict[str, Column] = {}
    p = F.col(pos) - 1
    for src, span, out in specs:
        d = _decay(span)
        x = F.col(src).cast("double")
        if d <= 0.0:
            second[out] = x
            continue
        a = 1.0 - d
        block = max(1, int(MAX_EXPONENT / -math.log(d)))
        blk = F.floor(p / block)
        off = p - blk * block
        z = F.when(F.col(pos) == 1, x).otherwise(F.lit(a) * x)
        w_block = (Window.partitionBy(*keys, blk).orderBy(ts)
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        part = F.pow(F.lit(d), off) * F.sum(z * F.pow(F.lit(d), -off)).over(w_block)
        pcol = f"_ema_part_{out}"
        first[pcol] = part
        prev_end = F.last(F.when(off == block - 1, F.col(pcol)), ignorenulls=True).over(
            w_series.rowsBetween(Window.unboundedPreceding, -1))
        second[out] = F.col(pcol) + F.pow(F.lit(d), off + 1) * F.coalesce(prev_end, F.lit(0.0))
    return first, second


def add_ema(df: DataFrame, specs: Sequence[tuple[str, float, str]],
            keys: Sequence[str] = SERIES_KEYS, ts: str = "ts", pos: str = "pos") -> DataFrame:
    """Adds exact unadjusted exponential averages for (source, span, output) specs."""
    first, second = ema_columns(specs, keys, ts, pos)
    out = df.withColumns(first) if first else df
    out = out.withColumns(second)
    return out.drop(*first.keys())
