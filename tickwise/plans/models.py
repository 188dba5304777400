"""Model jobs: fit per series on the chronological split, score in price
units, compare, cross-validate and forecast."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise import SERIES_KEYS
from tickwise.functions.columns import utc_date
from tickwise.models.knn import approximate_neighbours, knn_predictions, neighbours
from tickwise.models.linear import fit_from_moments, fit_linear, moments, predict, solve_normal, subtract_moments
from tickwise.operators.cleaning import usable
from tickwise.operators.features import MODEL_FEATURES, TARGETS
from tickwise.operators.indicators import utc_hour
from tickwise.operators.metrics import r2_verdict, regression_metrics
from tickwise.operators.prepare import kfold_assign, minmax_inverse, minmax_scale, chrono_split
from tickwise.plans.bars import hourly_bars
from tickwise.plans.features import complete_feature_rows
from tickwise.plans.training import horizon_rows, prepared_rows
from tickwise.session import cut_lineage
from tickwise.sources import read_minute_bars
from tickwise.sources.sinks import output_location, write_and_read, write_table

KEYS = list(SERIES_KEYS)
D = len(MODEL_FEATURES)
PREDICTION_COLUMNS = [*KEYS, "ts", "actual", "prediction"]
RIDGE_ALPHAS = (0.01, 0.1, 1.0, 10.0, 100.0)


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared training frame, written once so every model reads it from files."""
    return cut_lineage(prepared_rows(spark, data_dir), "training")


def _scored(rows: DataFrame, models: DataFrame) -> DataFrame:
    p = predict(rows, models, KEYS)
    return p.withColumn("prediction", minmax_inverse(F.col("pred"), F.col("lo"), F.col("hi")))


def linear_family_predictions(prep: DataFrame, alpha: float = 0.0) -> DataFrame:
    """Test-row predictions in price units of a per-series linear (alpha 0) or ridge model."""
    models = fit_linear(prep.filter(F.col("split") == "train"), D, KEYS, alpha)
    return _scored(prep.filter(F.col("split") == "test"), models).select(*PREDICTION_COLUMNS)


def linear_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum-norm least squares per series, scored on its test rows in price units."""
    return linear_family_predictions(training_rows(spark, data_dir), 0.0)


def ridge_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge (alpha 1 on the sum of squared errors) per series, scored on test rows."""
    return linear_family_predictions(training_rows(spark, data_dir), 1.0)


def predict_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete row scored by its series' linear model, train and test."""
    prep = training_rows(spark, data_dir)
    models = fit_linear(prep.filter(F.col("split") == "train"), D, KEYS, 0.0)
    return _scored(prep, models).select(*KEYS, "ts", "split", "actual", "prediction")


def evaluate_predictions(pred: DataFrame) -> DataFrame:
    """Hold-out metrics per series from (keys, actual, prediction) rows."""
    return regression_metrics(pred, KEYS, count_name="test_rows")


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The linear model's hold-out rmse, mae, r2 and mape per series."""
    return evaluate_predictions(linear_regression_fit(spark, data_dir))


def r2_verdict_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """good / moderate / poor label of each series' linear hold-out R²."""
    m = evaluate_model(spark, data_dir)
    return m.select(*KEYS, "r2", r2_verdict(F.col("r2")).alias("verdict"))


def _fold_rows(prep: DataFrame, k: int = 5) -> DataFrame:
    train = prep.filter(F.col("split") == "train").select(*KEYS, "ts", "features", "label")
    return kfold_assign(train, k, KEYS)


def cv_ridge_scores(folded: DataFrame, alphas) -> DataFrame:
    """(keys, alpha, fold, fold_rows, neg_mse) for ridge candidates, in scaled units.

    Per-fold moments are aggregated once; each fold's training moments are
    the series totals minus that fold's, and every alpha reuses them.
    """
    per_fold = moments(folded, D, [*KEYS, "fold"])
    total = moments(folded, D, KEYS)
    outside = subtract_moments(total, per_fold, KEYS, "fold")
    models = fit_from_moments(outside, D, [*KEYS, "fold"], alphas).drop("label_index")
    scored = predict(folded, models, [*KEYS, "fold"])
    err = F.col("label") - F.col("pred")
    return (scored.groupBy(*KEYS, "alpha", "fold")
            .agg(F.count(F.lit(1)).alias("fold_rows"), (-F.avg(err * err)).alias("neg_mse")))


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated negative MSE of ridge (alpha 1) per series."""
    scores = cv_ridge_scores(_fold_rows(training_rows(spark, data_dir)), [1.0])
    w = Window.partitionBy(*KEYS)
    return scores.select(*KEYS, "fold", F.col("fold_rows").cast("long"), "neg_mse",
                         F.avg("neg_mse").over(w).alias("mean_neg_mse"))


def rank_candidates(scores: DataFrame, order_col: str) -> DataFrame:
    """rank 1 = highest mean_neg_mse, ties to the earlier candidate; best = rank 1."""
    w = Window.partitionBy(*KEYS).orderBy(F.col("mean_neg_mse").desc(), F.col(order_col).asc())
    return scores.withColumn("rank", F.row_number().over(w).cast("int")).withColumn("best", F.col("rank") == 1)


def grid_search_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge cross-validated over five penalties per series, ranked."""
    scores = cv_ridge_scores(_fold_rows(training_rows(spark, data_dir)), RIDGE_ALPHAS)
    mean = scores.groupBy(*KEYS, "alpha").agg(F.avg("neg_mse").alias("mean_neg_mse"))
    ranked = rank_candidates(mean.withColumn("_order", F.col("alpha")), "_order")
    return ranked.select(*KEYS, "alpha", "mean_neg_mse", "rank", "best")


def origins(prep: DataFrame) -> DataFrame:
    """Each series' latest complete row: (keys, origin_ts, features, close, lo, hi)."""
    latest = prep.groupBy(*KEYS).agg(F.max_by(F.struct("ts", "features", "close", "lo", "hi"), "ts").alias("r"))
    return latest.select(*KEYS, F.col("r.ts").alias("origin_ts"), F.col("r.features").alias("features"),
                         F.col("r.close").alias("close"), F.col("r.lo").alias("lo"), F.col("r.hi").alias("hi"))


def flat_forecast(prep: DataFrame, steps: int = 12) -> DataFrame:
    """The one-step linear prediction at each series' origin, repeated over the horizon."""
    models = fit_linear(prep.filter(F.col("split") == "train"), D, KEYS, 0.0)
    o = _scored(origins(prep), models).select(*KEYS, "origin_ts", "prediction")
    return (horizon_rows(o.select(*KEYS, "origin_ts"), steps)
            .join(o, on=[*KEYS, "origin_ts"], how="inner")
            .select(*KEYS, "origin_ts", "step", "ts", "prediction"))


def forecast_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-hour forecast per series repeating the linear model's one-step prediction."""
    return flat_forecast(training_rows(spark, data_dir))


def direct_multi_horizon_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One least-squares model per horizon k = 1..12, each on its own target."""
    complete = complete_feature_rows(spark, data_dir)
    base = complete.select(*KEYS, "ts", *MODEL_FEATURES, *TARGETS)
    w = Window.partitionBy(*KEYS)
    scaled_targets = {}
    for k, t in enumerate(TARGETS):
        lo, hi = F.min(t).over(w), F.max(t).over(w)
        scaled_targets[f"y{k}"] = F.when(hi > lo, (F.col(t) - lo) / (hi - lo)).otherwise(F.lit(0.0))
        scaled_targets[f"lo{k}"] = lo
        scaled_targets[f"hi{k}"] = hi
    framed = minmax_scale(base, MODEL_FEATURES, TARGETS[0], KEYS).withColumns(scaled_targets)
    framed = cut_lineage(chrono_split(framed, 0.2, KEYS), "multi_horizon")
    labels = [f"y{k}" for k in range(len(TARGETS))]
    mom = moments(framed.filter(F.col("split") == "train"), D, KEYS, labels)
    models = fit_from_moments(mom, D, KEYS, [0.0], len(labels)).drop("alpha")
    latest = framed.groupBy(*KEYS).agg(F.max_by(F.struct("ts", "features", *[f"lo{k}" for k in range(12)],
                                                         *[f"hi{k}" for k in range(12)]), "ts").alias("r"))
    bounds_lo = F.array(*[F.col(f"r.lo{k}") for k in range(12)])
    bounds_hi = F.array(*[F.col(f"r.hi{k}") for k in range(12)])
    o = latest.select(*KEYS, F.col("r.ts").alias("origin_ts"), F.col("r.features").alias("features"),
                      bounds_lo.alias("los"), bounds_hi.alias("his"))
    scored = predict(o, models, KEYS)
    k = F.col("label_index")
    price = minmax_inverse(F.col("pred"), F.col("los")[k], F.col("his")[k])
    return scored.select(*KEYS, "origin_ts", (k + 1).cast("int").alias("step"),
                         (F.col("origin_ts") + F.make_dt_interval(hours=k + 1)).alias("ts"),
                         price.alias("prediction"))


def format_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printable forecast labels: 'YYYY-MM-DD HH:MM: $price' with two decimals."""
    f = forecast_flat(spark, data_dir)
    label = F.concat(F.concat(utc_date(F.col("ts")).cast("string"), F.lit(" "), F.lpad(utc_hour("ts").cast("string"), 2, "0"), F.lit(":00")), F.lit(": $"),
                     F.format_string("%.2f", F.col("prediction")))
    return f.select(*KEYS, "step", label.alias("label"))


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 48 closes up to each origin, then the twelve forecast values."""
    prep = training_rows(spark, data_dir)
    w = Window.partitionBy(*KEYS).orderBy(F.col("ts").desc())
    history = (prep.select(*KEYS, "ts", "close").withColumn("_rn", F.row_number().over(w))
               .filter(F.col("_rn") <= 48)
               .select(*KEYS, F.lit("history").alias("kind"), "ts", F.col("close").alias("price")))
    fc = flat_forecast(prep).select(*KEYS, F.lit("forecast").alias("kind"), "ts",
                                    F.col("prediction").alias("price"))
    return history.unionByName(fc)


KNN_GRID_K = (3, 5, 7, 9, 11)


def _knn_frames(prep: DataFrame):
    train = prep.filter(F.col("split") == "train").select(*KEYS, "ts", "features", "label")
    test = prep.filter(F.col("split") == "test").select(*KEYS, "ts", "features", "actual", "lo", "hi")
    return train, test


def knn_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test row's five nearest train rows of its series (Euclidean, scaled features)."""
    train, test = _knn_frames(training_rows(spark, data_dir))
    n = neighbours(test, train, 5, D, (2,), KEYS)
    return n.select(*KEYS, "ts", "rank", "neighbor_ts", "distance")


def knn_family_predictions(prep: DataFrame, k: int = 5, p: int = 2, weights: str = "uniform") -> DataFrame:
    """Test-row predictions in price units of k-nearest-neighbour regression."""
    train, test = _knn_frames(prep)
    preds = knn_predictions(neighbours(test, train, k, D, (p,), KEYS), [k], KEYS)
    scaled = F.col("uniform") if weights == "uniform" else F.col("distance")
    return (test.join(preds.select(*KEYS, "ts", scaled.alias("pred")), on=[*KEYS, "ts"], how="inner")
            .select(*KEYS, "ts", "actual",
                    minmax_inverse(F.col("pred"), F.col("lo"), F.col("hi")).alias("prediction")))


def knn_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean label of the five nearest train rows, per series, in price units."""
    return knn_family_predictions(training_rows(spark, data_dir), 5, 2, "uniform")


def knn_weighted_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse-distance weighted mean of the five nearest train rows, in price units."""
    return knn_family_predictions(training_rows(spark, data_dir), 5, 2, "distance")


def ranked_knn_settings(folded: DataFrame) -> DataFrame:
    """Every k, distance and weighting of the neighbour grid, cross-validated per series and ranked.

    One search per fold and distance keeps the 11 nearest rows outside the
    query's fold; every k and weighting is scored from that same list.
    """
    nbrs = neighbours(folded, folded, max(KNN_GRID_K), D, (1, 2), KEYS, group="fold")
    preds = knn_predictions(nbrs, KNN_GRID_K, KEYS)
    long = preds.select(*KEYS, "ts", "p", "k", F.explode(F.array(
        F.struct(F.lit("uniform").alias("weights"), F.col("uniform").alias("pred")),
        F.struct(F.lit("distance").alias("weights"), F.col("distance").alias("pred")))).alias("c"))
    long = long.select(*KEYS, "ts", "p", "k", "c.weights", "c.pred")
    scored = long.join(folded.select(*KEYS, "ts", "fold", "label"), on=[*KEYS, "ts"], how="inner")
    err = F.col("label") - F.col("pred")
    per_fold = scored.groupBy(*KEYS, "k", "p", "weights", "fold").agg((-F.avg(err * err)).alias("neg_mse"))
    mean = per_fold.groupBy(*KEYS, "k", "p", "weights").agg(F.avg("neg_mse").alias("mean_neg_mse"))
    order = (F.col("k") * 4 + (F.col("p") - 1) * 2 + F.when(F.col("weights") == "uniform", 0).otherwise(1))
    return rank_candidates(mean.withColumn("_order", order), "_order")


def grid_search_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-neighbour regression cross-validated over k, distance and weighting."""
    ranked = ranked_knn_settings(_fold_rows(training_rows(spark, data_dir)))
    return ranked.select(*KEYS, "k", "p", "weights", "mean_neg_mse", "rank", "best")


CANDIDATES = ("linear", "ridge", "knn")


def candidate_predictions(prep: DataFrame) -> DataFrame:
    """Test predictions of linear, ridge (alpha 1) and knn (k 5) tagged with model and position."""
    parts = [linear_family_predictions(prep, 0.0).withColumn("model", F.lit("linear")).withColumn("position", F.lit(1)),
             linear_family_predictions(prep, 1.0).withColumn("model", F.lit("ridge")).withColumn("position", F.lit(2)),
             knn_family_predictions(prep, 5, 2, "uniform").withColumn("model", F.lit("knn")).withColumn("position", F.lit(3))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def leaderboard(prep: DataFrame) -> DataFrame:
    preds = candidate_predictions(prep)
    m = regression_metrics(preds, [*KEYS, "model", "position"], count_name="test_rows")
    return m.select(*KEYS, "model", F.col("position").cast("int"), "test_rows", "rmse", "mae", "r2",
                    "mape", "zero_actuals")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear, ridge and knn compared on each series' test rows with all four metrics."""
    return leaderboard(training_rows(spark, data_dir))


def winners(board: DataFrame) -> DataFrame:
    """Lowest test rmse per series; ties to the earlier candidate."""
    best = board.groupBy(*KEYS).agg(F.min_by(F.struct("model", "rmse"), F.struct("rmse", "position")).alias("b"))
    return best.select(*KEYS, F.col("b.model").alias("model"), F.col("b.rmse").alias("rmse"))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' winning candidate by test rmse."""
    return winners(leaderboard(training_rows(spark, data_dir)))


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 200 test rows per series beside the untuned winner's predictions."""
    prep = training_rows(spark, data_dir)
    preds = cut_lineage(candidate_predictions(prep), "candidates")
    win = winners(regression_metrics(preds, [*KEYS, "model", "position"], count_name="test_rows"))
    chosen = preds.join(win.select(*KEYS, "model"), on=[*KEYS, "model"], how="inner")
    w = Window.partitionBy(*KEYS).orderBy(F.col("ts").desc())
    return (chosen.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= 200)
            .select(*KEYS, "ts", "model", "actual", "prediction"))


def tuned_predictions(prep: DataFrame, win: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(predictions, parameters) of each series' tuned winner among linear,
    ridge and knn: ridge takes the cross-validated alpha, knn the
    cross-validated k, distance and weighting, linear is not tuned.  Each
    tuned model is refitted on all train rows and scores the test rows.

    Only the series that a family won go through its search.  Every search and
    every family's predictions are stored by themselves, which keeps plans small.
    """
    won = lambda model: prep.join(win.filter(F.col("model") == model).select(*KEYS), on=KEYS, how="left_semi")
    tagged = lambda scored, model: cut_lineage(scored.select(*KEYS, "ts", "actual", "prediction", F.lit(model).alias("model")), "tuned")

    linear = tagged(linear_family_predictions(won("linear"), 0.0), "linear")

    rows = won("ridge")
    scores = cv_ridge_scores(cut_lineage(_fold_rows(rows), "folds"), RIDGE_ALPHAS)
    mean = scores.groupBy(*KEYS, "alpha").agg(F.avg("neg_mse").alias("mean_neg_mse"))
    ridge_best = cut_lineage(rank_candidates(mean, "alpha").filter("best").select(*KEYS, "alpha"), "ridge_best")
    mom = moments(rows.filter(F.col("split") == "train"), D, KEYS).join(ridge_best, on=KEYS, how="inner")
    ridge = tagged(_scored(rows.filter(F.col("split") == "test"), _fit_with_alpha_column(mom)), "ridge")

    rows = won("knn")
    knn_best = cut_lineage(ranked_knn_settings(cut_lineage(_fold_rows(rows), "folds")).filter("best").select(*KEYS, "k", "p", "weights"), "knn_best")
    train, test = _knn_frames(rows)
    preds = knn_predictions(neighbours(test, train, max(KNN_GRID_K), D, (1, 2), KEYS), KNN_GRID_K, KEYS).join(knn_best, on=[*KEYS, "k", "p"], how="inner")
    scaled = F.when(F.col("weights") == "uniform", F.col("uniform")).otherwise(F.col("distance"))
    price = minmax_inverse(F.col("pred"), F.col("lo"), F.col("hi")).alias("prediction")
    knn = tagged(test.join(preds.select(*KEYS, "ts", scaled.alias("pred")), on=[*KEYS, "ts"], how="inner").select(*KEYS, "ts", "actual", price), "knn")

    params = (win.select(*KEYS, "model").join(ridge_best, on=KEYS, how="left").join(knn_best, on=KEYS, how="left")
              .select(*KEYS, "model", "alpha", F.col("k").cast("int"), F.col("p").cast("int"), "weights"))
    return linear.unionByName(ridge).unionByName(knn), params


def tune_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tunes each series' winning family by cross-validation, refits on all train
    rows and reports its hold-out metrics; linear winners are not tuned."""
    prep = training_rows(spark, data_dir)
    preds = cut_lineage(candidate_predictions(prep), "candidates")
    win = cut_lineage(winners(regression_metrics(preds, [*KEYS, "model", "position"], count_name="test_rows")), "winners")
    tuned, params = tuned_predictions(prep, win)
    metrics = regression_metrics(tuned, [*KEYS, "model"])
    return (params.join(metrics, on=[*KEYS, "model"], how="inner")
            .select(*KEYS, "model", "alpha", "k", "p", "weights", "rmse", "mae", "r2", "mape"))


def _fit_with_alpha_column(mom: DataFrame) -> DataFrame:
    """Solves each row's ridge system with the alpha stored on that row."""
    schema = T.StructType([mom.schema[k] for k in KEYS]
                          + [T.StructField("intercept", T.DoubleType()),
                             T.StructField("weights", T.ArrayType(T.DoubleType()))])

    def solve(batches):
        for pdf in batches:
            rows = []
            for r in pdf.to_dict("records"):
                b, w = solve_normal(float(r["n"]), np.asarray(r["sx"], float), np.asarray(r["sxx"], float),
                                    float(r["sy0"]), np.asarray(r["sxy0"], float), D, float(r["alpha"]))
                rows.append({**{k: r[k] for k in KEYS}, "intercept": b, "weights": w.tolist()})
            yield pd.DataFrame(rows, columns=schema.fieldNames())

    return mom.mapInPandas(solve, schema)


STAGES = ("loaded", "cleaned", "hourly", "features", "train", "test")


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per series after each stage, zero where a stage keeps nothing."""
    raw = read_minute_bars(spark, data_dir)
    raw_counts = raw.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("loaded"),
                                        F.sum(F.when(usable(), 1).otherwise(0)).alias("cleaned"))
    hourly = hourly_bars(spark, data_dir).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("hourly"))
    prep = prepared_rows(spark, data_dir)
    later = prep.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("features"),
                                    F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).alias("train"),
                                    F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).alias("test"))
    wide = raw_counts.join(hourly, on=KEYS, how="left").join(later, on=KEYS, how="left")
    cells = F.explode(F.array(*[F.struct(F.lit(s).alias("stage"),
                                         F.coalesce(F.col(s), F.lit(0)).cast("long").alias("rows"))
                                for s in STAGES]))
    return wide.select(*KEYS, cells.alias("c")).select(*KEYS, "c.stage", "c.rows")


def write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the flat forecasts (partitioned by series) and the hold-out metrics;
    returns the forecast table as stored.  A rerun replaces both tables, so series
    that have left the feed leave them too."""
    prep = training_rows(spark, data_dir)
    metrics = evaluate_predictions(linear_family_predictions(prep, 0.0))
    write_table(metrics, output_location(spark, "holdout_metrics", data_dir), partition_by=["venue", "symbol"], replace="all")
    forecast = flat_forecast(prep)
    return write_and_read(forecast, output_location(spark, "forecasts", data_dir), partition_by=["venue", "symbol"], replace="all")


def _uniform(*cols):
    """A deterministic uniform value in (0, 1) from a hash of the columns."""
    h = F.xxhash64(*cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") + 0.5) / float(1 << 53)


def gaussian_noise(seed: int, *cols):
    """A standard normal value from two hashed uniforms (Box–Muller)."""
    u1 = _uniform(F.lit(seed), F.lit(1), *cols)
    u2 = _uniform(F.lit(seed), F.lit(2), *cols)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * 3.141592653589793 * u2)


def perturbed_forecast(prep: DataFrame, steps: int = 12, sigma: float = 0.01, seed: int = 42) -> DataFrame:
    """Forecast whose scaled features are multiplied by cumulative noise between steps.

    Step 1 scores the origin row itself; before each later step s every
    feature j is multiplied by (1 + sigma·z(s, j)), so step k sees the
    product over s = 2..k.  z is a normal value derived from a hash of the
    seed, series, origin, step and feature, so the result does not depend
    on partitioning.  With sigma = 0 every step equals the flat forecast.
    """
    models = fit_linear(prep.filter(F.col("split") == "train"), D, KEYS, 0.0)
    o = origins(prep)
    stepped = o.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps))))

    def factor(j):
        return F.aggregate(
            F.sequence(F.lit(2), F.greatest(F.col("step"), F.lit(2))), F.lit(1.0),
            lambda acc, s: F.when(s <= F.col("step"), acc * (1.0 + sigma * gaussian_noise(
                seed, F.col("venue"), F.col("symbol"), F.unix_micros("origin_ts"), s, j))).otherwise(acc))

    mult = F.transform(F.sequence(F.lit(0), F.lit(D - 1)), factor)
    noisy = stepped.withColumn("features", F.zip_with("features", mult, lambda x, m: x * m))
    scored = _scored(noisy, models)
    return scored.select(*KEYS, "origin_ts", F.col("step").cast("int"),
                         (F.col("origin_ts") + F.make_dt_interval(hours=F.col("step"))).alias("ts"), "prediction")


def forecast_perturbed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-hour linear forecast with cumulative 1% feature noise between steps (seed 42)."""
    return perturbed_forecast(training_rows(spark, data_dir))


def knn_approx_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-nearest-neighbour regression per series with a cell-probing
    approximate search, in price units."""
    train, test = _knn_frames(training_rows(spark, data_dir))
    preds = knn_predictions(approximate_neighbours(test, train, 5, D, KEYS), [5], KEYS)
    return (test.join(preds.select(*KEYS, "ts", F.col("uniform").alias("pred")), on=[*KEYS, "ts"], how="inner")
            .select(*KEYS, "ts", "actual", minmax_inverse(F.col("pred"), F.col("lo"), F.col("hi")).alias("prediction")))
