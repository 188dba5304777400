"""Jobs over the log of issued forecasts: current issues and their errors
against the hourly closes that were later observed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise import SERIES_KEYS
from tickwise.functions import model_label, nan_to_null
from tickwise.operators.metrics import regression_metrics
from tickwise.plans.bars import HOURLY_BARS_SQL, hourly_bars
from tickwise.sources import read_forecast_log

KEYS = list(SERIES_KEYS)
LOG_COLUMNS = ["forecast_id", "venue", "symbol", "model", "origin_ts", "step", "target_ts",
               "predicted_close", "issued_at"]

# Current issue per series, model label, origin and step.
LATEST_LOG_SQL = """
SELECT forecast_id, venue, symbol, replace(lower(trim(model)), '_', '') AS model, origin_ts::TIMESTAMP AS origin_ts,
       step, target_ts::TIMESTAMP AS target_ts,
       CASE WHEN isnan(predicted_close) THEN NULL ELSE predicted_close END AS predicted_close,
       issued_at::TIMESTAMP AS issued_at
FROM forecast_log
QUALIFY row_number() OVER (PARTITION BY venue, symbol, replace(lower(trim(model)), '_', ''), origin_ts, step
                           ORDER BY issued_at DESC, forecast_id DESC) = 1
"""
FORECAST_LOG_LATEST_SQL = LATEST_LOG_SQL

SCORED_CTE = f"""
WITH latest AS ({LATEST_LOG_SQL}),
bars AS ({HOURLY_BARS_SQL}),
scored AS (
  SELECT l.model, l.step, b.close AS actual, l.predicted_close - b.close AS e
  FROM latest l JOIN bars b ON b.venue = l.venue AND b.symbol = l.symbol AND b.ts = l.target_ts::TIMESTAMP
  WHERE l.predicted_close IS NOT NULL
)
"""


def _metrics_sql(group: str, columns: str) -> str:
    return SCORED_CTE + f"""
SELECT {group}, CAST(count(*) AS BIGINT) AS n,
       sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       CASE WHEN max(actual) = min(actual) THEN CASE WHEN max(abs(e)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum(e * e) / (var_pop(actual) * count(*)) END AS r2,
       100 * avg(CASE WHEN actual <> 0 THEN abs(e) / abs(actual) END) AS mape,
       CAST(count(*) FILTER (WHERE actual = 0) AS BIGINT) AS zero_actuals
FROM scored GROUP BY {group}
""" if columns == "*" else (
        "SELECT " + columns + " FROM (" + _metrics_sql(group, "*") + ")")


FORECAST_LOG_SCORING_SQL = _metrics_sql("model, step", "*")
METRIC_RMSE_SQL = _metrics_sql("model", "model, n, rmse")
METRIC_MAE_SQL = _metrics_sql("model", "model, n, mae")
METRIC_R2_SQL = _metrics_sql("model", "model, n, r2")
METRIC_MAPE_SQL = _metrics_sql("model", "model, n, mape, zero_actuals")


def latest_forecasts(log: DataFrame) -> DataFrame:
    """One row per series, model label, origin and step: the latest issue.

    Ties in issued_at go to the higher forecast_id.  The window key holds
    origin and step, so a hot series spreads over many tasks.
    """
    labelled = log.withColumn("model", model_label("model"))
    w = (Window.partitionBy(*KEYS, "model", "origin_ts", "step")
         .orderBy(F.col("issued_at").desc(), F.col("forecast_id").desc()))
    return (labelled.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .withColumn("predicted_close", nan_to_null("predicted_close"))
            .select(*LOG_COLUMNS))


def scored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current issues with a usable value whose target hour has a bar:
    (model, step, actual close, prediction)."""
    latest = latest_forecasts(read_forecast_log(spark, data_dir)).filter(F.col("predicted_close").isNotNull())
    bars = hourly_bars(spark, data_dir).select(*KEYS, F.col("ts").alias("target_ts"), F.col("close").alias("actual"))
    return (latest.join(bars, on=[*KEYS, "target_ts"], how="inner")
            .select("model", "step", "actual", F.col("predicted_close").alias("prediction")))


def forecast_log_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast log without superseded issues; model labels normalised."""
    return latest_forecasts(read_forecast_log(spark, data_dir))


def forecast_log_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error metrics of issued forecasts per model and horizon step."""
    return regression_metrics(scored_forecasts(spark, data_dir), ["model", "step"])


def _per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression_metrics(scored_forecasts(spark, data_dir), ["model"])


def metric_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean squared error of issued forecasts per model, all steps."""
    return _per_model(spark, data_dir).select("model", "n", "rmse")


def metric_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error of issued forecasts per model, all steps."""
    return _per_model(spark, data_dir).select("model", "n", "mae")


def metric_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient of determination of issued forecasts per model, all steps."""
    return _per_model(spark, data_dir).select("model", "n", "r2")


def metric_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute percentage error of issued forecasts per model, skipping zero actuals."""
    return _per_model(spark, data_dir).select("model", "n", "mape", "zero_actuals")
