"""Jobs that derive indicators and the hourly feature table from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise import SERIES_KEYS
from tickwise.operators.features import (
    CORR_COLUMNS,
    FEATURE_TABLE_COLUMNS,
    MODEL_FEATURES,
    TARGETS,
    complete_rows,
    feature_table,
    select_features,
)
from tickwise.operators.indicators import add_indicators
from tickwise.operators.sequence import time_index
from tickwise.operators.slices import first_rows, last_rows
from tickwise.operators.correlation import corr_matrix, corr_pairs
from tickwise.plans.bars import HOURLY_BARS_SQL, hourly_bars
from tickwise.sources.sinks import output_location, write_and_read

KEYS = list(SERIES_KEYS)


def _windowed(frame_rows: int | None) -> str:
    base = "PARTITION BY venue, symbol ORDER BY pos"
    if frame_rows is None:
        return f"({base})"
    return f"({base} ROWS BETWEEN {frame_rows - 1} PRECEDING AND CURRENT ROW)"


def _full_avg(col: str, n: int) -> str:
    return f"CASE WHEN count({col}) OVER {_windowed(n)} = {n} THEN avg({col}) OVER {_windowed(n)} END"


# Every bar with all indicators, calendar features and targets.  The
# exponential averages come from a recursive scan over positions.
FEATURE_TABLE_SQL = f"""
WITH RECURSIVE bars AS ({HOURLY_BARS_SQL}),
idx AS (SELECT *, row_number() OVER (PARTITION BY venue, symbol ORDER BY ts) AS pos FROM bars),
ema(venue, symbol, pos, ema12, ema26, macd_signal) AS (
  SELECT venue, symbol, pos, close, close, CAST(0 AS DOUBLE) FROM idx WHERE pos = 1
  UNION ALL
  SELECT i.venue, i.symbol, i.pos,
         (1 - 2.0::DOUBLE / 13) * e.ema12 + (2.0::DOUBLE / 13) * i.close,
         (1 - 2.0::DOUBLE / 27) * e.ema26 + (2.0::DOUBLE / 27) * i.close,
         0.8 * e.macd_signal + 0.2 * (((1 - 2.0::DOUBLE / 13) * e.ema12 + (2.0::DOUBLE / 13) * i.close)
                                     - ((1 - 2.0::DOUBLE / 27) * e.ema26 + (2.0::DOUBLE / 27) * i.close))
  FROM ema e JOIN idx i ON i.venue = e.venue AND i.symbol = e.symbol AND i.pos = e.pos + 1
),
step1 AS (
  SELECT i.*, e.ema12, e.ema26, e.ema12 - e.ema26 AS macd, e.macd_signal,
         {_full_avg('close', 6)} AS ma6,
         {_full_avg('close', 12)} AS ma12,
         {_full_avg('close', 20)} AS ma20,
         {_full_avg('close', 24)} AS ma24,
         CASE WHEN count(close) OVER {_windowed(20)} = 20 THEN stddev_samp(close) OVER {_windowed(20)} END AS std20,
         close - lag(close) OVER {_windowed(None)} AS diff,
         close / NULLIF(lag(close) OVER {_windowed(None)}, 0) - 1 AS ret,
         CASE WHEN pos = 1 THEN 0.0 ELSE close - lag(close) OVER {_windowed(None)} END AS d,
         lag(close, 6) OVER {_windowed(None)} AS lag6,
         {", ".join(f"lead(close, {k}) OVER {_windowed(None)} AS next_{k}h_price" for k in range(1, 13))}
  FROM idx i JOIN ema e USING (venue, symbol, pos)
),
step2 AS (
  SELECT *,
         CASE WHEN count(d) OVER {_windowed(14)} = 14 THEN avg(greatest(d, 0)) OVER {_windowed(14)} END AS gain,
         CASE WHEN count(d) OVER {_windowed(14)} = 14 THEN avg(greatest(-d, 0)) OVER {_windowed(14)} END AS loss,
         CASE WHEN count(ret) OVER {_windowed(12)} = 12 THEN 100 * stddev_samp(ret) OVER {_windowed(12)} END AS volatility
  FROM step1
),
features AS (
  SELECT venue, symbol, ts, pos, open, high, low, close, volume, ma6, ma12, ma24, volatility,
         100 * (close - lag6) / NULLIF(lag6, 0) AS roc6,
         100 * gain / NULLIF(gain + loss, 0) AS rsi,
         macd, macd_signal, ma20,
         ma20 + 2 * std20 AS bb_upper, ma20 - 2 * std20 AS bb_lower,
         ((ma20 + 2 * std20) - (ma20 - 2 * std20)) / NULLIF(ma20, 0) AS bb_width,
         close - open AS close_open_diff, high - low AS high_low_diff,
         close - lag6 AS momentum,
         CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week,
         sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
         sin(2 * pi() * (isodow(ts) - 1) / 7) AS day_sin, cos(2 * pi() * (isodow(ts) - 1) / 7) AS day_cos,
         {", ".join(TARGETS)},
         std20, diff, ret, gain, loss, ema12, ema26
  FROM step2
)
"""


def _indicator_sql(columns: str) -> str:
    return FEATURE_TABLE_SQL + f"SELECT venue, symbol, ts, {columns} FROM features"


TIME_INDEX_SQL = _indicator_sql("close, pos")
SMA_CLOSE_SQL = _indicator_sql("close, ma6, ma12, ma20, ma24")
ROLLING_STD20_SQL = _indicator_sql("close, std20")
PRICE_DIFF_SQL = _indicator_sql("close, diff")
PCT_CHANGE_SQL = _indicator_sql("close, ret")
GAIN_LOSS14_SQL = _indicator_sql("close, gain, loss")
RSI14_SQL = _indicator_sql("close, rsi")
EMA_CLOSE_SQL = _indicator_sql("close, ema12, ema26")
MACD_LINE_SQL = _indicator_sql("close, macd")
MACD_SIGNAL_SQL = _indicator_sql("close, macd, macd_signal")
BOLLINGER_BANDS_SQL = _indicator_sql("close, ma20, bb_upper, bb_lower")
BOLLINGER_WIDTH_SQL = _indicator_sql("close, bb_width")
VOLATILITY12_SQL = _indicator_sql("close, volatility")
RATE_OF_CHANGE6_SQL = _indicator_sql("close, roc6")
MOMENTUM6_SQL = _indicator_sql("close, momentum")
LEAD_TARGETS_SQL = _indicator_sql("close, " + ", ".join(TARGETS))
CANDLE_SPREADS_SQL = _indicator_sql("close_open_diff, high_low_diff")
CALENDAR_PARTS_SQL = _indicator_sql("hour, day_of_week")
CYCLICAL_ENCODING_SQL = _indicator_sql("hour_sin, hour_cos, day_sin, day_cos")
FEATURE_TABLE_ROWS_SQL = FEATURE_TABLE_SQL + "SELECT venue, symbol, " + ", ".join(FEATURE_TABLE_COLUMNS) + " FROM features"

# Feature rows without any undefined value.
COMPLETE_ROWS_CTE = (
    ", complete AS (SELECT venue, symbol, " + ", ".join(FEATURE_TABLE_COLUMNS) + " FROM features WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in FEATURE_TABLE_COLUMNS) + ")\n")
COMPLETE_FEATURE_ROWS_SQL = FEATURE_TABLE_SQL + COMPLETE_ROWS_CTE + "SELECT * FROM complete"

SELECT_FEATURES_SQL = (FEATURE_TABLE_SQL + COMPLETE_ROWS_CTE
                       + "SELECT venue, symbol, ts, [" + ", ".join(MODEL_FEATURES)
                       + "] AS features, next_1h_price AS label FROM complete")

FIRST_ROWS_SQL = f"""
SELECT venue, symbol, ts, open, high, low, close, volume FROM ({HOURLY_BARS_SQL}) b
QUALIFY row_number() OVER (PARTITION BY venue, symbol ORDER BY ts) <= 5
"""

LAST_ROWS_SQL = (FEATURE_TABLE_SQL + COMPLETE_ROWS_CTE
                 + "SELECT venue, symbol, ts, close FROM complete "
                   "QUALIFY row_number() OVER (PARTITION BY venue, symbol ORDER BY ts DESC) <= 500")

# Pearson correlation of each ordered column pair per series; null when a column is constant.
CORR_MATRIX_SQL = (FEATURE_TABLE_SQL + COMPLETE_ROWS_CTE + ", pairs AS ("
                   + " UNION ALL ".join(
                       f"SELECT venue, symbol, '{a}' AS col_a, '{b}' AS col_b, {ia} AS ia, {ib} AS ib, "
                       f"CASE WHEN count(*) >= 2 AND stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 "
                       f"THEN covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})) END AS corr "
                       f"FROM complete GROUP BY venue, symbol"
                       for ia, a in enumerate(CORR_COLUMNS) for ib, b in enumerate(CORR_COLUMNS))
                   + ")\n")
CORR_MATRIX_SQL_FULL = CORR_MATRIX_SQL + "SELECT venue, symbol, col_a, col_b, corr FROM pairs"
CORR_PAIRS_SQL = CORR_MATRIX_SQL + "SELECT venue, symbol, col_a, col_b, corr FROM pairs WHERE ia > ib"


def _indicator_rows(spark: SparkSession, data_dir: str, groups, columns) -> DataFrame:
    df = add_indicators(hourly_bars(spark, data_dir), groups, KEYS)
    return df.select(*KEYS, "ts", *columns)


def time_index_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gapless 1-based position of each hourly bar within its series."""
    return time_index(hourly_bars(spark, data_dir), KEYS).select(*KEYS, "ts", "close", "pos")


def sma_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 6, 12, 20 and 24-bar means of close (full frames only)."""
    return _indicator_rows(spark, data_dir, {"sma"}, ["close", "ma6", "ma12", "ma20", "ma24"])


def rolling_std20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 20-bar sample standard deviation of close."""
    return _indicator_rows(spark, data_dir, {"std20"}, ["close", "std20"])


def price_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close minus the previous bar's close."""
    return _indicator_rows(spark, data_dir, {"diff"}, ["close", "diff"])


def pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-bar return as a fraction; null after a zero close."""
    return _indicator_rows(spark, data_dir, {"ret"}, ["close", "ret"])


def gain_loss14(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 14-bar mean rise and mean fall of close."""
    return _indicator_rows(spark, data_dir, {"gain_loss"}, ["close", "gain", "loss"])


def rsi14(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative strength index with 14-bar simple means."""
    return _indicator_rows(spark, data_dir, {"rsi"}, ["close", "rsi"])


def ema_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unadjusted 12 and 26-span exponential averages of close."""
    return _indicator_rows(spark, data_dir, {"ema"}, ["close", "ema12", "ema26"])


def macd_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fast minus slow exponential average of close."""
    return _indicator_rows(spark, data_dir, {"macd"}, ["close", "macd"])


def macd_signal_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The MACD line and its 9-span exponential average."""
    return _indicator_rows(spark, data_dir, {"macd_signal"}, ["close", "macd", "macd_signal"])


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bar mean plus and minus two sample standard deviations."""
    return _indicator_rows(spark, data_dir, {"bollinger"}, ["close", "ma20", "bb_upper", "bb_lower"])


def bollinger_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band width as a fraction of the 20-bar mean."""
    return _indicator_rows(spark, data_dir, {"bb_width"}, ["close", "bb_width"])


def volatility12(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample deviation of the last 12 one-bar returns, in percent."""
    return _indicator_rows(spark, data_dir, {"volatility"}, ["close", "volatility"])


def rate_of_change6(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-bar rate of change of close, in percent."""
    return _indicator_rows(spark, data_dir, {"roc6"}, ["close", "roc6"])


def momentum6(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of close over six bars."""
    return _indicator_rows(spark, data_dir, {"momentum"}, ["close", "momentum"])


def lead_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The close 1 to 12 bars ahead: the forecasting targets."""
    return _indicator_rows(spark, data_dir, {"leads"}, ["close", *TARGETS])


def candle_spreads_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar body and range of each hourly bar."""
    return _indicator_rows(spark, data_dir, {"candle"}, ["close_open_diff", "high_low_diff"])


def calendar_parts_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC hour and Monday-based weekday of each bar."""
    return _indicator_rows(spark, data_dir, {"calendar"}, ["hour", "day_of_week"])


def cyclical_encoding_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine and cosine of hour of day and day of week."""
    return _indicator_rows(spark, data_dir, {"cyclical"}, ["hour_sin", "hour_cos", "day_sin", "day_cos"])


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full feature table, every bar kept (not written)."""
    return feature_table(hourly_bars(spark, data_dir), KEYS)


def feature_table_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the feature table partitioned by symbol and returns it as stored."""
    path = output_location(spark, "feature_table", data_dir)
    return write_and_read(feature_rows(spark, data_dir), path, partition_by=["symbol"], replace="all")


def complete_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with every indicator and all twelve targets defined."""
    return complete_rows(feature_rows(spark, data_dir))


def select_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows as (features array, next-hour label), unscaled."""
    return select_features(complete_feature_rows(spark, data_dir), KEYS)


def first_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five earliest hourly bars of each series."""
    return first_rows(hourly_bars(spark, data_dir), 5, KEYS)


def last_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 500 latest closes of each series' complete feature rows."""
    rows = complete_feature_rows(spark, data_dir).select(*KEYS, "ts", "close")
    return last_rows(rows, 500, KEYS)


def corr_matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of the fourteen study columns per series, all ordered pairs."""
    return corr_matrix(complete_feature_rows(spark, data_dir), CORR_COLUMNS, KEYS)


def corr_pairs_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each study column pair once, below the diagonal."""
    return corr_pairs(complete_feature_rows(spark, data_dir), CORR_COLUMNS, KEYS)
