"""Hold-out error metrics as one grouped aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions import safe_div


def regression_metrics(df: DataFrame, group: Sequence[str], actual: str = "actual",
                       prediction: str = "prediction", count_name: str = "n") -> DataFrame:
    """n, rmse, mae, r2, mape and zero_actuals per group, with e = prediction - actual.

    r2 = 1 - Σe²/Σ(actual - mean)²; when every actual is equal it is 1 for
    a perfect fit and 0 otherwise.  mape = 100·mean(|e|/|actual|) over rows
    with a non-zero actual (null if none); zero_actuals counts the others.
    """
    y = F.col(actual)
    e = F.col(prediction) - y
    agg = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias(count_name),
        F.avg(e * e).alias("_mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(y) * F.count(y)).alias("_sst"),
        F.max(y).alias("_ymax"), F.min(y).alias("_ymin"),
        F.max(F.abs(e)).alias("_emax"),
        F.avg(F.when(y != 0, F.abs(e) / F.abs(y))).alias("_ape"),
        F.sum(F.when(y == 0, 1).otherwise(0)).cast("long").alias("zero_actuals"))
    r2 = (F.when(F.col("_ymax") == F.col("_ymin"),
                 F.when(F.col("_emax") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(1.0 - safe_div(F.col("_sse"), F.col("_sst"))))
    return agg.select(*group, F.col(count_name).cast("long"), F.sqrt("_mse").alias("rmse"), "mae",
                      r2.alias("r2"), (100.0 * F.col("_ape")).alias("mape"), "zero_actuals")


def r2_verdict(r2):
    """'good' above 0.7, 'moderate' above 0.5, otherwise 'poor'."""
    return (F.when(r2 > 0.7, F.lit("good")).when(r2 > 0.5, F.lit("moderate"))
            .otherwise(F.lit("poor")))
