"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.stored import StageTables


def connected_components(links: DataFrame, tables: StageTables, name: str) -> DataFrame:
    """``node`` and ``label``, the smallest node reachable, for every node of ``links (a, b)``.

    Alternates two steps until nothing changes: every node hands the smallest
    of its neighbours to its larger ones, then to its smaller ones.  Chains
    shorten by half each time, and no step holds a node's neighbours together.
    """

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        around = edges.union(edges.select("b", "a")).toDF("node", "near") if larger else edges.toDF("node", "near")
        least = around.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
        known = around.join(least, "node")
        moved = known.where("near > node") if larger else known
        pairs = moved.select(F.col("near").alias("a"), F.col("least").alias("b"))
        if not larger:
            pairs = pairs.union(least.select("node", "least"))
        return pairs.where("a <> b").distinct()

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, before, turn = tables.cut(edges, f"{name}-0"), None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, turn = state, turn + 1
        edges = tables.cut(star(star(edges, True), False), f"{name}-{turn}")
        tables.drop(f"{name}-{turn - 1}")
    return edges.toDF("node", "label").union(edges.select("b", "b").distinct())
