"""Groups documents whose five-word shingle sets are alike (Jaccard join).

All shingles follow one global order: rare ones by hash, common ones last.  Two
sets that are alike share a shingle among the first fifth of either in that
order, so only those are shuffled to find candidates.  The order is cut into
fragments; the overlap of a candidate pair is counted in each fragment
separately and summed per pair.

Documents with equal sets form one class, and a shingle shared by many classes
does not pair them all: each is compared with one hub first, and after that
only classes that are not yet connected are compared with each other.  Only
where a shingle stands early enough in both sets can it be the first that alike
sets share; other places make no pair.  No pair of unconnected classes that
could be alike is left out.

Null and blank texts have an empty set and stand alone.  Texts of one to four
words form one shingle.  Rows without an id join their group but do not name it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components
from tickwise.llm.stored import StageTables, distinct_texts, read_table, text_key
from tickwise.llm.wordhash import mix, shingle_sets

FRAGMENTS = 4
# So many of the most common shingles are moved to the end of the global order.
COMMON_SHINGLES = 200_000


def _digest(shingles: np.ndarray) -> bytes:
    """128 bits that name a set of shingles."""
    with np.errstate(over="ignore"):
        return np.array([mix(shingles).sum(), (mix(shingles ^ np.uint64(0x5BD1E995)) * np.uint64(3)).sum() + np.uint64(len(shingles))],
                        np.uint64).tobytes()


def _describe(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``digest`` of every row; one row per batch also lists its repeated shingles."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for _, s in shingle_sets(batch.column(1))]
            if not sets:
                continue
            every = np.sort(np.concatenate(sets))
            first = np.flatnonzero(np.append(True, every[1:] != every[:-1])) if len(every) else np.zeros(0, np.int64)
            counts = np.diff(np.append(first, len(every)))
            common = [{"shingle": h, "n": n} for h, n in zip(every[first[counts > 2]].view(np.int64).tolist(), counts[counts > 2].tolist())]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_digest(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([common] + [None] * (len(sets) - 1), pa.list_(pa.struct([("shingle", pa.int64()), ("n", pa.int64())])))],
                ["doc_id", "n_shingles", "digest", "common"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, n_shingles long, digest binary, common array<struct<shingle: long, n: long>>")


def _first_fifth(documents: DataFrame, common: np.ndarray) -> DataFrame:
    """``text_key``, ``digest`` and ``first``, the shingles of which alike sets share one; ``rare`` of them are not common.

    ``common`` holds the common shingles, the most common last.
    """
    by_hash = np.argsort(common)
    table = documents.sparkSession.sparkContext.broadcast((common[by_hash], by_hash))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, place = table.value
        for batch in batches:
            at_row, digests, firsts, rare = [], [], [], []
            for row, shingles in shingle_sets(batch.column(1)):
                if len(shingles):
                    at_row.append(row)
                    wanted = len(shingles) - -(-4 * len(shingles) // 5) + 1
                    at = np.minimum(np.searchsorted(known, shingles), len(known) - 1) if len(known) else np.zeros(len(shingles), int)
                    late = known[at] == shingles if len(known) else np.zeros(len(shingles), bool)
                    first = shingles[~late][:wanted]
                    rare.append(len(first))
                    if len(first) < wanted:
                        ordered = shingles[late][np.argsort(place[at[late]])]
                        first = np.concatenate([first, ordered[:wanted - len(first)]])
                    digests.append(_digest(shingles))
                    firsts.append(first.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at_row, pa.int64())), pa.array(digests, pa.binary()),
                 pa.array(firsts, pa.list_(pa.int64())), pa.array(rare, pa.int32())], ["text_key", "digest", "first", "rare"])

    return documents.select(text_key("text").alias("text_key"), "text").mapInArrow(
        rows, "text_key binary, digest binary, first array<long>, rare int")


def _possible() -> F.Column:
    """Whether sets ``x`` and ``y`` can be alike when the shingle at ``x.at`` and ``y.at`` is the first they share.

    Nothing before that place is shared, so the overlap is at most what follows.
    Alike sets pass at their first shared shingle.
    """
    nx, ny = F.col("x.n"), F.col("y.n")
    return 9 * F.least(nx - F.col("x.at"), ny - F.col("y.at")) >= 4 * (nx + ny)


def _alike(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose sets overlap by four fifths of their union.

    Texts travel instead of their shingles, which take several times the space.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = ([s for _, s in shingle_sets(batch.column(c))] for c in ("text_a", "text_b"))
            cuts = np.arange(1, FRAGMENTS, dtype=np.uint64) * np.uint64((1 << 64) // FRAGMENTS)
            overlaps = [len(np.intersect1d(x, y, assume_unique=True)) for a, b in zip(left, right)
                        for x, y in zip(np.split(a, np.searchsorted(a, cuts)), np.split(b, np.searchsorted(b, cuts)))]
            each = pa.array(np.repeat(np.arange(batch.num_rows), FRAGMENTS))
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(each) for c in ("a", "b", "na", "nb")),
                                              pa.array(overlaps, pa.int64())], ["a", "b", "na", "nb", "overlap"])

    partial = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
               .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
               .select("a", "b", "na", "nb", "text_a", "text_b")
               .mapInArrow(rows, "a long, b long, na long, nb long, overlap long"))
    return (partial.groupBy("a", "b", "na", "nb").agg(F.sum("overlap").alias("overlap"))
            .where("5 * overlap >= 4 * (na + nb - overlap)").select("a", "b"))


def similar_groups(documents: DataFrame, tables: StageTables) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links, for every row."""
    spark = documents.sparkSession
    rows = tables.cut(_describe(documents), "rows")
    common = (rows.select(F.inline("common")).groupBy("shingle").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).collect())
    order = np.array([r.shingle for r in reversed(common)], np.int64).view(np.uint64)
    named = rows.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    firsts = _first_fifth(documents, order).groupBy("digest").agg(
        F.first("first").alias("first"), F.first("rare").alias("rare"), F.min("text_key").alias("text_key"))
    classes = tables.cut(named.join(firsts, "digest").withColumn("node", F.monotonically_increasing_id()), "classes", free_shuffles=True)
    posts = classes.select("node", "n", "rare", F.posexplode("first").alias("at", "shingle"))
    shared = posts.groupBy("shingle").count().where("count > 1").select("shingle")
    posts = tables.cut(posts.join(shared, "shingle", "left_semi"), "posts", free_shuffles=True)
    fetched = classes.select("node", "text_key").join(posts.select("node").distinct(), "node", "left_semi")
    texts = tables.cut(distinct_texts(documents).join(fetched, "text_key").select("node", "text"), "texts", free_shuffles=True)

    links = spark.createDataFrame([], "a long, b long")
    labels = spark.createDataFrame([], "node long, label long")
    for turn in ("hubs", "rest"):
        known = posts.join(labels, "node", "left").select(
            "shingle", "node", "rare", F.coalesce("label", "node").alias("label"), F.struct("node", "n", "at").alias("set"))
        # The text that others were copied from has the fewest shingles of its own.
        groups = known.groupBy("shingle").agg(
            F.min("label").alias("low"), F.max("label").alias("high"),
            F.min_by(F.struct("set", "label"), F.struct("rare", "node")).alias("hub")).where("low <> high")
        open_ = known.join(groups, "shingle")
        if turn == "hubs":
            pairs = open_.where(F.col("label") != F.col("hub.label")).select(
                F.col("set").alias("x"), F.col("hub.set").alias("y"))
        else:
            # The label most members have is not paired with itself.
            counts = open_.groupBy("shingle", "label").count()
            major = counts.groupBy("shingle").agg(F.max_by("label", F.struct("count", "label")).alias("major"))
            rest = open_.join(major, "shingle")
            minor = rest.where("label <> major").select("shingle", F.col("set").alias("x"), F.col("label").alias("lx"))
            others = rest.select("shingle", F.col("set").alias("y"), F.col("label").alias("ly"), "major")
            pairs = minor.join(others, "shingle").where(
                (F.col("lx") != F.col("ly")) & ((F.col("ly") == F.col("major")) | (F.col("x.node") > F.col("y.node"))))
        pairs = pairs.where(_possible()).select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y")).select(
            F.col("x.node").alias("a"), F.col("y.node").alias("b"), F.col("x.n").alias("na"), F.col("y.n").alias("nb")).distinct()
        links = tables.cut(links.union(_alike(pairs, texts)), f"links-{turn}", free_shuffles=True)
        labels = tables.cut(connected_components(links, tables, f"components-{turn}"), f"labels-{turn}")
    tables.drop("posts", "texts")
    placed = classes.select("digest", "doc_id", "node").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = placed.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    by_digest = placed.join(smallest, "label").select("digest", "component_id")
    return rows.join(by_digest, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of alike documents over the whole corpus."""
    return similar_groups(read_table(spark, data_dir, "documents"), StageTables(spark, "alike"))
