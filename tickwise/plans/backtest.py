"""Walk-forward backtests: models see only what came before the rows they predict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import SERIES_KEYS
from tickwise.models.knn import knn_predictions, neighbours
from tickwise.models.linear import fit_from_moments, moments, predict
from tickwise.operators.features import MODEL_FEATURES
from tickwise.operators.metrics import regression_metrics
from tickwise.operators.prepare import kfold_assign, minmax_inverse
from tickwise.plans.features import complete_feature_rows
from tickwise.plans.live import scale_arrays
from tickwise.plans.models import D
from tickwise.session import cut_lineage

KEYS = list(SERIES_KEYS)
FOLD = [*KEYS, "fold"]
BLOCKS = 6


def walk_forward_rows(rows: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """Every fold's fitting and test rows, scaled by the fitting rows alone.

    ``rows`` has ``features`` (unscaled), ``label`` and ``close``.  A series is
    cut into ``blocks`` stretches of time; fold f is tested on stretch f and
    fitted on all before it.  ``fold`` is a string, as model keys are.
    """
    blocked = cut_lineage(kfold_assign(rows, blocks, KEYS).withColumnRenamed("fold", "block"), "blocks")
    folds = blocked.withColumn("f", F.explode(F.sequence(F.greatest("block", F.lit(1)), F.lit(blocks - 1)))).withColumn(
        "fits", F.col("block") < F.col("f")).filter(F.col("fits") | (F.col("block") == F.col("f")))
    folds = folds.withColumn("fold", F.col("f").cast("string")).drop("f", "block")
    edge = lambda pick: F.array(*[pick(F.col("features")[i]) for i in range(D)])
    bounds = folds.filter("fits").groupBy(*FOLD).agg(
        edge(F.min).alias("low"), edge(F.max).alias("high"), F.min("label").alias("lo"), F.max("label").alias("hi"), F.count("*").alias("fit_rows"))
    scaled = folds.join(bounds, on=FOLD).withColumns({
        "features": scale_arrays(F.col("features"), F.col("low"), F.col("high")), "actual": F.col("label"),
        "label": F.when(F.col("hi") > F.col("lo"), (F.col("label") - F.col("lo")) / (F.col("hi") - F.col("lo"))).otherwise(F.lit(0.0))})
    return scaled.drop("low", "high")


def walk_forward_scores(rows: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """Errors of linear, ridge, nearest-neighbour and last-close predictions per series and fold."""
    folds = cut_lineage(walk_forward_rows(rows, blocks), "walk_forward")
    fit, test = folds.filter("fits"), folds.filter("not fits").drop("label")
    fitted = fit_from_moments(moments(fit, D, FOLD), D, FOLD, [0.0, 1.0]).drop("label_index").withColumn(
        "model", F.when(F.col("alpha") == 0, "linear").otherwise("ridge"))
    near = knn_predictions(neighbours(test, fit, 5, D, (2,), FOLD), [5], FOLD).select(*FOLD, "ts", F.col("uniform").alias("pred"))
    price = minmax_inverse(F.col("pred"), F.col("lo"), F.col("hi")).alias("prediction")
    kept = [*FOLD, "fit_rows", "model", "actual"]
    scored = (predict(test, fitted, FOLD).select(*kept, price)
              .unionByName(test.join(near, on=[*FOLD, "ts"]).withColumn("model", F.lit("knn")).select(*kept, price))
              .unionByName(test.withColumn("model", F.lit("last_close")).select(*kept, F.col("close").alias("prediction"))))
    return regression_metrics(scored, [*FOLD, "model", "fit_rows"], count_name="test_rows").select(
        *KEYS, F.col("fold").cast("int").alias("fold"), "model", "fit_rows", "test_rows", "rmse", "mae", "r2", "mape")


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five refits per series, each on the past alone and tested on the stretch that follows."""
    rows = complete_feature_rows(spark, data_dir).select(
        *KEYS, "ts", F.array(*[F.col(c).cast("double") for c in MODEL_FEATURES]).alias("features"), F.col("next_1h_price").alias("label"), "close")
    return walk_forward_scores(rows)
