"""Technical indicators over hourly bars, per series, in row order.

Frames count rows (bars), not clock hours: after an empty hour the
previous bar is simply the one before the gap.  A rolling value needs a
full frame, so ``full`` nulls it until ``n`` rows with a value exist.
Divisions go through ``safe_div``: an undefined indicator is null, never
NaN, infinite or an error.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise import SERIES_KEYS
from tickwise.functions import safe_div
from tickwise.operators.sequence import ema_columns

# Indicator groups a caller can ask for.
ALL_GROUPS = frozenset({
    "sma", "std20", "diff", "ret", "gain_loss", "rsi", "ema", "macd", "macd_signal",
    "bollinger", "bb_width", "volatility", "roc6", "momentum", "leads", "candle",
    "calendar", "cyclical",
})
HORIZON = 12
SMA_LENGTHS = (6, 12, 20, 24)
LOOKBACK = 24  # rows behind the current one that any indicator reads (24-bar mean)


def _frame(w: Window, n: int) -> Window:
    return w.rowsBetween(-(n - 1), 0)


def full(w: Window, n: int, value: Column, probe: Column) -> Column:
    """``value`` when the n-row frame ending here has n non-null ``probe`` rows."""
    return F.when(F.count(probe).over(_frame(w, n)) == n, value)


def utc_hour(ts: str) -> Column:
    """Hour of day 0-23 in UTC, whatever the session's time zone."""
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("int")


def utc_weekday(ts: str) -> Column:
    """Day of week in UTC, Monday 0; the epoch began on a Thursday."""
    return F.pmod(F.floor(F.unix_seconds(ts) / 86400) + 3, F.lit(7)).cast("int")


def calendar_parts(df: DataFrame, ts: str = "ts") -> DataFrame:
    """hour 0-23 and day_of_week with Monday 0 and Sunday 6, in UTC."""
    return (df.withColumn("hour", utc_hour(ts))
            .withColumn("day_of_week", utc_weekday(ts)))


def cyclical_encoding(df: DataFrame) -> DataFrame:
    """Sine and cosine of 2π·hour/24 and 2π·day_of_week/7."""
    two_pi = 2.0 * math.pi
    return (df.withColumn("hour_sin", F.sin(F.lit(two_pi) * F.col("hour") / 24.0))
            .withColumn("hour_cos", F.cos(F.lit(two_pi) * F.col("hour") / 24.0))
            .withColumn("day_sin", F.sin(F.lit(two_pi) * F.col("day_of_week") / 7.0))
            .withColumn("day_cos", F.cos(F.lit(two_pi) * F.col("day_of_week") / 7.0)))


def candle_spreads(df: DataFrame) -> DataFrame:
    """Signed bar body (close - open) and range (high - low)."""
    return (df.withColumn("close_open_diff", F.col("close") - F.col("open"))
            .withColumn("high_low_diff", F.col("high") - F.col("low")))


def _expand(groups: Iterable[str]) -> set[str]:
    g = set(groups)
    unknown = g - ALL_GROUPS
    if unknown:
        raise ValueError(f"unknown indicator groups: {sorted(unknown)}")
    if "rsi" in g:
        g.add("gain_loss")
    if "macd_signal" in g:
        g.add("macd")
    if "macd" in g:
        g.add("ema")
    if "bb_width" in g:
        g.add("bollinger")
    if "cyclical" in g:
        g.add("calendar")
    return g


def add_indicators(bars: DataFrame, groups: Iterable[str] = ALL_GROUPS,
                   keys: Sequence[str] = SERIES_KEYS, close: str = "close",
                   ts: str = "ts") -> DataFrame:
    """Adds the requested indicator groups to bars unique per (series, ts).

    The bars are hash-partitioned by series once; every window below (all
    frames, the exponential averages' block sums and the lags and leads)
    is clustered by the series keys, so the plan has that single exchange
    and only local sorts after it.
    """
    keys = list(keys)
    g = _expand(groups)
    w = Window.partitionBy(*keys).orderBy(ts)
    x = F.col(close)
    # An explicit partition count keeps adaptive execution from merging the
    # series into a few tasks: the window work is CPU-bound, not I/O-bound.
    parts = int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = bars.repartition(parts, *keys).withColumn("_pos", F.row_number().over(w))
    pos = F.col("_pos")

    step1: dict[str, Column] = {}
    prev = F.lag(x, 1).over(w)
    if "sma" in g:
        for n in SMA_LENGTHS:
            step1[f"ma{n}"] = full(w, n, F.avg(x).over(_frame(w, n)), x)
    if "std20" in g or "bollinger" in g:
        step1["_sd20"] = full(w, 20, F.stddev_samp(x).over(_frame(w, 20)), x)
        step1["_ma20"] = full(w, 20, F.avg(x).over(_frame(w, 20)), x)
    if "diff" in g:
        step1["diff"] = x - prev
    if "ret" in g or "volatility" in g:
        step1["ret"] = safe_div(x, prev) - 1.0
    if "gain_loss" in g:
        step1["_d"] = F.when(pos == 1, F.lit(0.0)).otherwise(x - prev)
    if "roc6" in g or "momentum" in g:
        step1["_lag6"] = F.lag(x, 6).over(w)
    if "leads" in g:
        for k in range(1, HORIZON + 1):
            step1[f"next_{k}h_price"] = F.lead(x, k).over(w)
    ema_first: dict[str, Column] = {}
    ema_second: dict[str, Column] = {}
    if "ema" in g:
        ema_first, ema_second = ema_columns([(close, 12, "ema12"), (close, 26, "ema26")], keys, ts, "_pos")
        step1.update(ema_first)
    if step1:
        df = df.withColumns(step1)

    step2: dict[str, Column] = dict(ema_second)
    if "gain_loss" in g:
        d = F.col("_d")
        step2["gain"] = full(w, 14, F.avg(F.greatest(d, F.lit(0.0))).over(_frame(w, 14)), d)
        step2["loss"] = full(w, 14, F.avg(F.greatest(-d, F.lit(0.0))).over(_frame(w, 14)), d)
    if "volatility" in g:
        r = F.col("ret")
        step2["volatility"] = full(w, 12, 100.0 * F.stddev_samp(r).over(_frame(w, 12)), r)
    if step2:
        df = df.withColumns(step2)

    step3: dict[str, Column] = {}
    if "macd" in g:
        step3["macd"] = F.col("ema12") - F.col("ema26")
    if "std20" in g:
        step3["std20"] = F.col("_sd20")
    if "bollinger" in g:
        step3["ma20"] = F.col("_ma20")
        step3["bb_upper"] = F.col("_ma20") + 2.0 * F.col("_sd20")
        step3["bb_lower"] = F.col("_ma20") - 2.0 * F.col("_sd20")
    if "bb_width" in g:
        upper = F.col("_ma20") + 2.0 * F.col("_sd20")
        lower = F.col("_ma20") - 2.0 * F.col("_sd20")
        step3["bb_width"] = safe_div(upper - lower, F.col("_ma20"))
    if "rsi" in g:
        step3["rsi"] = 100.0 * safe_div(F.col("gain"), F.col("gain") + F.col("loss"))
    if "roc6" in g:
        step3["roc6"] = 100.0 * safe_div(x - F.col("_lag6"), F.col("_lag6"))
    if "momentum" in g:
        step3["momentum"] = x - F.col("_lag6")
    if "candle" in g:
        step3["close_open_diff"] = F.col("close") - F.col("open")
        step3["high_low_diff"] = F.col("high") - F.col("low")
    if "calendar" in g:
        step3["hour"] = utc_hour(ts)
        step3["day_of_week"] = utc_weekday(ts)
    if step3:
        df = df.withColumns(step3)
    if "cyclical" in g:
        two_pi = 2.0 * math.pi
        df = df.withColumns({
            "hour_sin": F.sin(F.lit(two_pi) * F.col("hour") / 24.0),
            "hour_cos": F.cos(F.lit(two_pi) * F.col("hour") / 24.0),
            "day_sin": F.sin(F.lit(two_pi) * F.col("day_of_week") / 7.0),
            "day_cos": F.cos(F.lit(two_pi) * F.col("day_of_week") / 7.0)})
    if "macd_signal" in g:
        sig_first, sig_second = ema_columns([("macd", 9, "macd_signal")], keys, ts, "_pos")
        df = df.withColumns(sig_first).withColumns(sig_second).drop(*sig_first.keys())
    return df.drop("_sd20", "_ma20", "_d", "_lag6", "_pos", *ema_first.keys())
