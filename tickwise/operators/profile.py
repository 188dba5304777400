"""Data profiles of the raw feed: missing values and summary statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise import SERIES_KEYS
from tickwise.functions import is_missing, nan_to_null
from tickwise.session import cut_lineage

PRICE_FIELDS = ("open", "high", "low", "close", "volume")


def null_counts(df: DataFrame, fields: Sequence[str], keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """(keys, field, missing, rows): null-or-NaN count per series and column.

    One aggregation pass computes all counts; the result is unpivoted, so a
    series without missing values still gets a zero row per field.
    """
    keys = list(keys)
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(is_missing(f).cast("long")).alias(f"m_{f}") for f in fields])
    stacked = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"m_{f}").alias("missing"))
                                  for f in fields]))
    return (agg.select(*keys, "rows", stacked.alias("s"))
            .select(*keys, "s.field", F.col("s.missing").cast("long").alias("missing"),
                    F.col("rows").cast("long")))


def long_values(df: DataFrame, fields: Sequence[str], keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """(keys, field, value) with one row per non-missing value."""
    keys = list(keys)
    stacked = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), nan_to_null(f).alias("value"))
                                  for f in fields]))
    return df.select(*keys, stacked.alias("s")).select(*keys, "s.field", "s.value")


def exact_quantiles(values: DataFrame, group: Sequence[str], probs: Sequence[float],
                    partitions: int | None = None) -> DataFrame:
    """Exact quantiles, interpolated between closest ranks, without holding a
    group in one task.

    Values are range-partitioned and sorted on (group, value), so even a
    group holding a third of all rows spreads over many partitions.  Each
    row's global rank in its group is the number of its group's rows in
    earlier partitions (a running total over a small per-partition count
    table) plus its position inside the partition.  Only the two rows
    around each target rank are kept and interpolated: on 1, 2, 3, 4 the
    quartiles are 1.75, 2.5, 3.25.
    """
    group = list(group)
    spark = values.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (values.repartitionByRange(parts, *group, "value")
               .sortWithinPartitions(*group, "value")
               .withColumn("_id", F.monotonically_increasing_id())
               .withColumn("_pid", F.spark_partition_id()))
    ordered = cut_lineage(ordered, "quantile_ranks")
    per_part = ordered.groupBy(*group, "_pid").agg(F.count(F.lit(1)).alias("_c"), F.min("_id").alias("_first"))
    w = Window.partitionBy(*group).orderBy("_pid")
    offsets = per_part.select(*group, "_pid", "_first",
                              F.coalesce(F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                                         F.lit(0)).alias("_off"),
                              F.sum("_c").over(Window.partitionBy(*group)).alias("_n"))
    ranked = (ordered.join(offsets, on=[*group, "_pid"], how="inner")
              .withColumn("_rank", F.col("_off") + F.col("_id") - F.col("_first")))
    targets = []
    for i, q in enumerate(probs):
        h = (F.col("_n") - 1) * q
        targets.append(F.struct(F.lit(i).alias("qi"), F.floor(h).alias("r"), (h - F.floor(h)).alias("frac")))
    wanted = (offsets.select(*group, "_n").distinct()
              .withColumn("t", F.explode(F.array(*targets)))
              .select(*group, "_n", "t.qi", "t.r", "t.frac"))
    pick = F.explode(F.array(F.col("r"), F.least(F.col("r") + 1, F.col("_n") - 1))).alias("_rank")
    need = wanted.select(*group, "qi", "r", "frac", pick).distinct()
    hit = need.join(ranked.select(*group, "_rank", "value"), on=[*group, "_rank"], how="inner")
    lo_hi = hit.groupBy(*group, "qi", "frac").agg(
        F.min_by("value", F.col("_rank")).alias("lo"),
        F.max_by("value", F.col("_rank")).alias("hi"))
    q = lo_hi.select(*group, "qi", (F.col("lo") + F.col("frac") * (F.col("hi") - F.col("lo"))).alias("q"))
    return q.groupBy(*group).agg(F.sort_array(F.collect_list(F.struct("qi", "q"))).alias("_qs")).select(
        *group, *[F.col("_qs")[i]["q"].alias(f"q{i}") for i in range(len(probs))])


def describe(df: DataFrame, fields: Sequence[str] = PRICE_FIELDS,
             keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per series and field.

    The quartiles interpolate linearly between closest ranks (1, 2, 3, 4
    gives 1.75, 2.5, 3.25) and are computed by ``exact_quantiles``, which
    never gathers a group's values in one task.
    """
    keys = list(keys)
    v = F.col("value")
    longv = long_values(df, fields, keys).filter(v.isNotNull())
    base = (long_values(df, fields, keys).groupBy(*keys, "field")
            .agg(F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
                 F.min(v).alias("min"), F.max(v).alias("max")))
    qs = exact_quantiles(longv, [*keys, "field"], [0.25, 0.5, 0.75])
    out = base.join(qs, on=[*keys, "field"], how="left")
    return out.select(*keys, "field", F.col("count").cast("long"), "mean", "std", "min",
                      F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max")


def describe_approx(df: DataFrame, fields: Sequence[str] = PRICE_FIELDS,
                    keys: Sequence[str] = SERIES_KEYS, accuracy: int = 10_000) -> DataFrame:
    """Exact count, min and max with sketch-based quartiles per series and field.

    ``percentile_approx`` merges fixed-size sketches, so memory per group is
    bounded whatever the group size; its rank error is at most n/accuracy.
    """
    keys = list(keys)
    v = F.col("value")
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    out = (long_values(df, fields, keys).groupBy(*keys, "field")
           .agg(F.count(v).alias("count"), F.min(v).alias("min"), q.alias("_q"), F.max(v).alias("max")))
    return out.select(*keys, "field", F.col("count").cast("long"), "min",
                      F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                      F.col("_q")[2].alias("q75"), "max")
