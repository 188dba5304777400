"""Forecasts that start from the newest bar of each series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import SERIES_KEYS
from tickwise.models.knn import neighbours
from tickwise.models.linear import fit_from_moments, moments, predict
from tickwise.operators.features import MODEL_FEATURES, TARGETS, complete_rows
from tickwise.operators.prepare import minmax_inverse, training_frame
from tickwise.plans.features import feature_rows
from tickwise.plans.models import D, leaderboard, winners
from tickwise.session import cut_lineage
from tickwise.sources.sinks import output_location, write_and_read

KEYS = list(SERIES_KEYS)
STEPS = len(TARGETS)


def scale_arrays(values: Column, low: Column, high: Column) -> Column:
    """Each value within its own bounds as 0 to 1, unclipped; a constant column scales to 0."""
    return F.transform(F.arrays_zip(values.alias("v"), low.alias("lo"), high.alias("hi")),
                       lambda x: F.when(x["hi"] > x["lo"], (x["v"] - x["lo"]) / (x["hi"] - x["lo"])).otherwise(F.lit(0.0)))


def newest_rows(features: DataFrame) -> DataFrame:
    """``origin_ts`` and the unscaled ``features`` of each series' latest bar that has all model features."""
    row = F.struct("ts", F.array(*[F.col(c).cast("double") for c in MODEL_FEATURES]).alias("x"))
    latest = features.dropna(subset=list(MODEL_FEATURES)).groupBy(*KEYS).agg(F.max_by(row, "ts").alias("r"))
    return latest.select(*KEYS, F.col("r.ts").alias("origin_ts"), F.col("r.x").alias("features"))


def newest_bar_forecast(features: DataFrame) -> DataFrame:
    """Twelve hourly closes after each series' newest bar, by the family that won its hold-out test.

    Each step has a model of its own, trained on the close that many bars ahead.
    One set of moments serves the linear models of all steps, and one search the
    neighbours.
    """
    features = cut_lineage(features, "live_features")
    complete = complete_rows(features)
    frame = cut_lineage(training_frame(complete, KEYS, extra=("close", *TARGETS)), "live_rows")
    edge = lambda pick, names: F.array(*[pick(F.col(c).cast("double")) for c in names])
    bounds = complete.groupBy(*KEYS).agg(edge(F.min, MODEL_FEATURES).alias("low"), edge(F.max, MODEL_FEATURES).alias("high"),
                                         edge(F.min, TARGETS).alias("low_price"), edge(F.max, TARGETS).alias("high_price"))
    train = frame.filter("split = 'train'").join(bounds, on=KEYS).withColumn(
        "labels", scale_arrays(F.array(*TARGETS), F.col("low_price"), F.col("high_price")))
    train = train.select(*KEYS, "ts", "features", "labels", *[F.col("labels")[k].alias(f"y{k}") for k in range(STEPS)])
    origins = newest_rows(features).join(bounds, on=KEYS).withColumn("features", scale_arrays(F.col("features"), F.col("low"), F.col("high")))
    origins = cut_lineage(origins.join(winners(leaderboard(frame)).select(*KEYS, "model"), on=KEYS), "live_origins")

    sums = moments(train, D, KEYS, [f"y{k}" for k in range(STEPS)])
    fitted = fit_from_moments(sums, D, KEYS, [0.0, 1.0], STEPS).withColumn("model", F.when(F.col("alpha") == 0, "linear").otherwise("ridge"))
    linear = predict(origins, fitted, [*KEYS, "model"]).select(*KEYS, F.col("label_index").alias("k"), "pred")

    asked = origins.filter("model = 'knn'").select(*KEYS, F.col("origin_ts").alias("ts"), "features")
    near = neighbours(asked, train.withColumn("label", F.col("y0")), 5, D, (2,), KEYS)
    labels = train.select(*KEYS, F.col("ts").alias("neighbor_ts"), F.posexplode("labels").alias("k", "label"))
    knn = near.join(labels, on=[*KEYS, "neighbor_ts"]).groupBy(*KEYS, "k").agg(F.avg("label").alias("pred"))

    step = F.col("k") + 1
    price = minmax_inverse(F.col("pred"), F.col("low_price")[F.col("k")], F.col("high_price")[F.col("k")])
    return origins.join(linear.unionByName(knn), on=KEYS).select(
        *KEYS, "model", "origin_ts", step.cast("int").alias("step"),
        (F.col("origin_ts") + F.make_dt_interval(hours=step)).alias("target_ts"), price.alias("predicted_close"))


def live_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns every series' coming twelve hours, forecast from its newest bar."""
    return write_and_read(newest_bar_forecast(feature_rows(spark, data_dir)), output_location(spark, "live_forecast", data_dir),
                          partition_by=["symbol"], replace="all")
