"""Mixes document sources to target weights by exact word budgets.

Every source gets a target number of words.  Documents are counted by exact
length; whole passes over a source and an even share of every length are
taken first, then a bounded knapsack over the length counts spends what is
left of the budget.  Which documents of a length are taken again is decided
by a seeded hash of their ids, so reruns agree.

Words are runs of characters other than space and the control characters 9
to 13; null texts have none.  A null source is a source of its own.  Empty
documents take part with size 0 and are never taken.  Rows that repeat an id
and a size share one hash and are ranked next to each other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.stored import StageTables, join_small, read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
SEED = 17
KNAPSACK_WORDS = 1 << 15
# Seeded ranks are counted within this many hash ranges, so that no task ranks a whole length.
RANGES = 64


def measure(documents: DataFrame) -> DataFrame:
    """Adds ``size`` in words, a never-null ``source_key`` and the seeded hash ``pick`` with its ``pick_range``."""
    return (documents.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
            .withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
            .withColumn("pick", F.xxhash64(F.lit(SEED), "doc_id"))
            .withColumn("pick_range", F.pmod("pick", F.lit(RANGES)).cast("int")))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """``source_key``, ``source_size`` and ``target`` per source of measured documents.

    Weights repeat over the sources in code-point order, null last.  Targets
    share the total size; none exceeds ``most_copies`` times its source, and
    the excess goes to the others by weight.  That is the water level at which
    the sum of min(cap, level * weight) reaches the total.  The windows see one
    row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source", "source_key").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)),
                               ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
    everything = Window.partitionBy()
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    levels = (sources.withColumn("cap", most_copies * F.col("source_size"))
              .withColumn("full_at", F.col("cap") / F.col("weight"))
              .withColumn("total", F.sum("source_size").over(everything))
              .withColumn("spent", F.coalesce(F.sum("cap").over(filling), F.lit(0)))
              .withColumn("open_weight", F.sum("weight").over(everything)
                          - F.coalesce(F.sum("weight").over(filling), F.lit(0.0)))
              .withColumn("level", (F.col("total") - F.col("spent")) / F.col("open_weight"))
              # The level holds from the first source that it does not fill.
              .withColumn("final", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level")))
                          .over(everything)["level"]))
    return levels.select("source_key", "source_size", F.least(
        F.col("cap").cast("double"), F.coalesce(F.col("final") * F.col("weight"), F.col("cap"))).alias("target"))


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = SEED) -> np.ndarray:
    """How many documents of each length to take so that their words come closest to ``budget``.

    An even share of every length comes first; single documents of lengths in
    seeded order follow until at most ``KNAPSACK_WORDS`` are left, which a
    bounded-knapsack table fits exactly or as nearly as the lengths allow.
    """
    total = int((lengths * counts).sum())
    if budget <= 0 or not total:
        return np.zeros(len(lengths), np.int64)
    taken = np.minimum(counts, (counts * min(1.0, budget / total)).astype(np.int64))
    left = int(budget - (lengths * taken).sum())
    order = np.random.default_rng(seed).permutation(len(lengths))
    for i in order:
        if left <= KNAPSACK_WORDS:
            break
        more = min(int(counts[i] - taken[i]), (left - KNAPSACK_WORDS) // int(lengths[i]) + 1, left // int(lengths[i]))
        taken[i] += more
        left -= more * int(lengths[i])
    reached, steps = 1, []
    mask = (1 << (max(0, left) + 1)) - 1
    for i in order:
        spare, batch = min(int(counts[i] - taken[i]), left // int(lengths[i])), 1
        while spare > 0 and not reached >> left & 1:
            batch = min(batch, spare)
            steps.append((i, batch, reached))
            reached |= reached << batch * int(lengths[i]) & mask
            spare, batch = spare - batch, 2 * batch
        if reached >> left & 1:
            break
    at = reached.bit_length() - 1
    for i, batch, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += batch
            at -= batch * int(lengths[i])
    return taken


def _fit_source(group: pd.DataFrame) -> pd.DataFrame:
    size, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
    group = group.sort_values("size")
    passes = int(target // size)
    again = fit_budget(group["size"].to_numpy(), group["n"].to_numpy(), round(target - passes * size))
    return group[["source_key", "size"]].assign(passes=passes, again=again)


def copies_by_length(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """How often documents of each ``source_key`` and ``size`` are taken.

    All are taken ``passes`` times, and those whose ``pick_range`` and ``pick``
    do not lie beyond ``last_range`` and ``last_pick`` once more.  One task fits
    the length counts of a source, at most one row per distinct length.
    Documents are counted per hash range, and only the range in which the
    taken ones end is ranked row by row.
    """
    length = ["source_key", "size"]
    ranges = sizes.where("size > 0").groupBy(*length, "pick_range").agg(F.count("*").alias("in_range"))
    plan = (ranges.groupBy(*length).agg(F.sum("in_range").alias("n")).join(targets, "source_key")
            .groupBy("source_key").applyInPandas(_fit_source, "source_key string, size long, passes int, again long"))
    before = Window.partitionBy(*length).orderBy("pick_range").rowsBetween(Window.unboundedPreceding, -1)
    edges = (ranges.withColumn("before", F.coalesce(F.sum("in_range").over(before), F.lit(0)))
             .join(plan, length).where("again > before and again <= before + in_range")
             .select(*length, "pick_range", (F.col("again") - F.col("before")).alias("rank")))
    place = Window.partitionBy(*length, "pick_range").orderBy("pick")
    last = (sizes.select(*length, "pick_range", "pick").join(edges, [*length, "pick_range"])
            .withColumn("place", F.row_number().over(place)).where("place = rank")
            .select(*length, F.col("pick_range").alias("last_range"), F.col("pick").alias("last_pick")))
    return plan.join(last, length, "left").drop("again")


def mix_sources(measured: DataFrame, sizes: DataFrame, tables: StageTables) -> DataFrame:
    """``measured`` with ``source_size``, ``target`` and ``copies``, the times each document is taken.

    ``sizes`` is the stored form of the same rows without their texts.
    """
    targets = tables.cut(source_targets(sizes), "targets")
    copies = tables.cut(copies_by_length(sizes, targets), "copies")
    once_more = (F.col("pick_range") < F.col("last_range")) | (
        (F.col("pick_range") == F.col("last_range")) & (F.col("pick") <= F.col("last_pick")))
    joined = join_small(join_small(measured, targets, ["source_key"]), copies, ["source_key", "size"])
    return (joined.withColumn("copies", F.coalesce("passes", F.lit(0)) + F.coalesce(once_more, F.lit(False)).cast("int"))
            .drop("source_key", "pick", "pick_range", "passes", "last_range", "last_pick"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document of the corpus when its sources are mixed."""
    tables = StageTables(spark, "mixing")
    sizes = tables.cut(measure(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
                       .drop("text"), "sizes")
    return mix_sources(sizes, sizes, tables).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
