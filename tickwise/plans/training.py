"""Jobs that prepare the model-ready training set from the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import SERIES_KEYS
from tickwise.operators.features import MODEL_FEATURES
from tickwise.operators.prepare import kfold_assign, minmax_inverse, training_frame
from tickwise.plans.features import COMPLETE_ROWS_CTE, FEATURE_TABLE_SQL, complete_feature_rows
from tickwise.sources.sinks import output_location, write_and_read, write_table

KEYS = list(SERIES_KEYS)
TRAINING_SET_COLUMNS = [*KEYS, "ts", "features", "label", "split"]


def _scale_sql(c: str) -> str:
    return f"CASE WHEN max({c}) OVER s > min({c}) OVER s THEN ({c} - min({c}) OVER s) / (max({c}) OVER s - min({c}) OVER s) ELSE 0 END"


# Scaled features and label per series, with the chronological split.
TRAINING_CTE = (
    ", scaled AS (SELECT venue, symbol, ts, close, next_1h_price AS actual, ["
    + ", ".join(_scale_sql(c) for c in MODEL_FEATURES) + "] AS features, "
    + _scale_sql("next_1h_price") + " AS label, "
    "min(next_1h_price) OVER s AS lo, max(next_1h_price) OVER s AS hi, "
    "row_number() OVER (PARTITION BY venue, symbol ORDER BY ts) AS pos, count(*) OVER s AS n "
    "FROM complete WINDOW s AS (PARTITION BY venue, symbol)),\n"
    "training AS (SELECT *, CASE WHEN pos <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM scaled)\n")
TRAINING_BASE_SQL = FEATURE_TABLE_SQL + COMPLETE_ROWS_CTE + TRAINING_CTE

TRAINING_SET_SQL = TRAINING_BASE_SQL + "SELECT venue, symbol, ts, features, label, split FROM training"
MINMAX_SCALE_SQL = TRAINING_BASE_SQL + "SELECT venue, symbol, ts, features, label FROM training"
MINMAX_INVERSE_SQL = TRAINING_BASE_SQL + "SELECT venue, symbol, ts, label, label * (hi - lo) + lo AS price FROM training"
CHRONO_SPLIT_SQL = TRAINING_BASE_SQL + "SELECT venue, symbol, ts, split FROM training"
KFOLD_ASSIGN_SQL = TRAINING_BASE_SQL + """
, train_rows AS (SELECT venue, symbol, ts, row_number() OVER w - 1 AS r, count(*) OVER (PARTITION BY venue, symbol) AS n
                 FROM training WHERE split = 'train' WINDOW w AS (PARTITION BY venue, symbol ORDER BY ts))
SELECT venue, symbol, ts,
       CAST(CASE WHEN r < (n % 5) * (n // 5 + 1) THEN r // (n // 5 + 1)
                 ELSE (n % 5) + (r - (n % 5) * (n // 5 + 1)) // (n // 5) END AS INTEGER) AS fold
FROM train_rows
"""
LATEST_FEATURES_SQL = TRAINING_BASE_SQL + """
SELECT venue, symbol, ts AS origin_ts, features, close FROM training
QUALIFY row_number() OVER (PARTITION BY venue, symbol ORDER BY ts DESC) = 1
"""
HORIZON_TIMESTAMPS_SQL = TRAINING_BASE_SQL + """
, origin AS (SELECT venue, symbol, max(ts) AS origin_ts FROM training GROUP BY venue, symbol)
SELECT venue, symbol, origin_ts, CAST(step AS INTEGER) AS step, origin_ts + step * INTERVAL 1 HOUR AS ts
FROM origin, range(1, 13) t(step)
"""


def prepared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Internal training frame: scaled features and label, split, actual price,
    target bounds (lo, hi), position and close."""
    return training_frame(complete_feature_rows(spark, data_dir), KEYS, MODEL_FEATURES)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the training set and its per-series scaling bounds; returns the set as stored."""
    prep = prepared_rows(spark, data_dir)
    bounds = prep.groupBy(*KEYS).agg(F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    write_table(bounds, output_location(spark, "training_scale_bounds", data_dir), partition_by=["symbol"], replace="all")
    return write_and_read(prep.select(*TRAINING_SET_COLUMNS),
                          output_location(spark, "training_set", data_dir), partition_by=["symbol"], replace="all")


def minmax_scaled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows with per-series min-max scaled features and label."""
    return prepared_rows(spark, data_dir).select(*KEYS, "ts", "features", "label")


def minmax_inverse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled labels returned to price units with the series' bounds."""
    p = prepared_rows(spark, data_dir)
    return p.select(*KEYS, "ts", "label", minmax_inverse(F.col("label"), F.col("lo"), F.col("hi")).alias("price"))


def chrono_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 80% of each series' complete rows train, the rest test."""
    return prepared_rows(spark, data_dir).select(*KEYS, "ts", "split")


def kfold_assign_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five contiguous time-ordered folds over each series' train rows."""
    train = prepared_rows(spark, data_dir).filter(F.col("split") == "train").select(*KEYS, "ts")
    return kfold_assign(train, 5, KEYS).select(*KEYS, "ts", "fold")


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' forecast origin: its latest complete (labelled) row."""
    p = prepared_rows(spark, data_dir)
    latest = p.groupBy(*KEYS).agg(F.max_by(F.struct("ts", "features", "close"), "ts").alias("r"))
    return latest.select(*KEYS, F.col("r.ts").alias("origin_ts"), F.col("r.features").alias("features"),
                         F.col("r.close").alias("close"))


def horizon_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve clock hours after each series' forecast origin."""
    origins = prepared_rows(spark, data_dir).groupBy(*KEYS).agg(F.max("ts").alias("origin_ts"))
    return horizon_rows(origins)


def horizon_rows(origins: DataFrame, steps: int = 12) -> DataFrame:
    """(keys, origin_ts, step, ts = origin_ts + step hours) for step 1..steps."""
    return (origins.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps))))
            .withColumn("ts", F.col("origin_ts") + F.make_dt_interval(hours=F.col("step")))
            .select(*KEYS, "origin_ts", F.col("step").cast("int"), "ts"))
