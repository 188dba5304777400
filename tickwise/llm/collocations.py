"""Phrases of two or three words that hold together, per language.

The words of each piece of text walk through a de Bruijn graph: its nodes are
pairs of neighbouring words, its edges the word triples that lead from one pair
to the next.  Only edges are counted.  What follows from them:

* the count of a pair is the flow out of its node, that is the sum of its edges
  plus the pieces that end there;
* the count of a word is the flow out of all nodes that begin with it plus the
  pieces that end with it as their last word;
* where a node passes all of its flow from one edge to one other, both edges
  belong to one unbranched path.  A path is compacted into one row; the pairs
  inside it never stand alone and leave the graph.

A phrase scores ``a² / (l · r)`` in millionths, where it is cut in two at its
weakest place; ``a``, ``l`` and ``r`` count the phrase and its parts.  A pair
that mostly occurs inside one longer phrase is left to that phrase.

Words are named by 64-bit hashes that include the language until the phrases
are spelled out.  Texts are lower-cased (A-Z) and never cut short.  Null or
blank texts have no words, a null language counts as ``und``, repeated rows
count as often as they occur, and other columns are not read.  An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickwise.llm.stored import StageTables, read_table
from tickwise.llm.wordhash import SpanHasher, mix, text_chunks, word_spans

LEAST_COUNT = 10
INSIDE_PERCENT = 50
TOP_PHRASES = 2000
RANK_SHARES = 512
# Edges counted together in one task, about.
BUCKET_EDGES = 1_000_000
# Words whose edges are sorted at once: their local numbers take 21 bits each.
SLICE_WORDS = 1 << 20

_ENDS = np.zeros(256, bool)
_ENDS[[*b".,;:!?\n\x0b\x0c\r"]] = True
_GAPS = _ENDS.copy()
_GAPS[[*b" \t"]] = True
NO_WORD = np.uint64(0)


def _with_language(documents: DataFrame) -> DataFrame:
    lang = F.coalesce("lang", F.lit("und"))
    return documents.select("text", lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"))


def _runs(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Per run of texts: its bytes, word starts and ends, word hashes, the word's text and piece number."""
    salts = batch.column(2).to_numpy().view(np.uint64)
    for first, data, bounds in text_chunks(batch.column(0)):
        if not len(data):
            continue
        start, stop = word_spans(data, bounds, _GAPS)
        owner = np.searchsorted(bounds, start, "right") - 1
        names = mix(SpanHasher(data)(start, stop) ^ salts[first + owner])
        pieces = np.cumsum(_ENDS[data])[start] + owner
        yield data, start, stop, np.maximum(names, np.uint64(1)), first + owner, pieces


def word_flows(documents: DataFrame) -> DataFrame:
    """``word_id``, ``lang``, ``word`` and ``n`` of every word; each run of texts adds up its own first."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, start, stop, names, owner, _ in _runs(batch):
                ids, at, counts = np.unique(names, return_index=True, return_counts=True)
                lower = data.tobytes().lower()
                words = [lower[a:b] for a, b in zip(start[at].tolist(), stop[at].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids.view(np.int64)), batch.column(1).take(pa.array(owner[at])), pa.array(words, pa.binary()).cast(pa.string()),
                     pa.array(counts, pa.int64())], ["word_id", "lang", "word", "n"])

    counted = _with_language(documents).mapInArrow(rows, "word_id long, lang string, word string, n long")
    return counted.groupBy("word_id").agg(F.first("lang").alias("lang"), F.first("word").alias("word"), F.sum("n").alias("n"))


def _edges(names: np.ndarray, pieces: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct edges out of each pair of neighbouring words, with counts; ``NO_WORD`` is the end of a piece."""
    found = []
    for i in range(0, len(names), SLICE_WORDS):
        piece = pieces[i:i + SLICE_WORDS + 2]
        width = min(SLICE_WORDS, len(piece))
        # NO_WORD is smaller than any name, so its local number is 0.
        local, number = np.unique(np.append(NO_WORD, names[i:i + SLICE_WORDS + 2]), return_inverse=True)
        number = number[1:].astype(np.uint64)
        code = number[:width]
        for k in (1, 2):
            after = np.zeros(width, np.uint64)
            reach = max(0, min(width, len(piece) - k))
            after[:reach] = np.where(piece[k:k + reach] == piece[:reach], number[k:k + reach], 0)
            code = code << np.uint64(21) | after
        mask = np.uint64((1 << 21) - 1)
        codes, counts = np.unique(code[code >> np.uint64(21) & mask != 0], return_counts=True)
        found.append((local[codes >> np.uint64(42)], local[codes >> np.uint64(21) & mask], local[codes & mask], counts))
    return tuple(np.concatenate(x) for x in zip(*found))


def _packed_edges(documents: DataFrame, buckets: int) -> DataFrame:
    """The edges of each run of texts as packed arrays, one row for each bucket of nodes."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, names, _, pieces in _runs(batch):
                if not len(names):
                    continue
                a, b, c, n = _edges(names, pieces)
                bucket = (mix(a ^ mix(b)) % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                ids, at = np.unique(bucket[order], return_index=True)
                cuts = np.append(at, len(order)).tolist()
                packed = [[x[i:j].tobytes() for i, j in zip(cuts, cuts[1:])] for x in (y[order] for y in (a, b, c, n.astype(np.uint32)))]
                yield pa.RecordBatch.from_arrays([pa.array(ids), *(pa.array(x, pa.binary()) for x in packed)],
                                                 ["bucket", "a", "b", "c", "n"])

    return _with_language(documents).mapInArrow(rows, "bucket int, a binary, b binary, c binary, n binary")


def _sum_bucket(a: np.ndarray, b: np.ndarray, c: np.ndarray, n: np.ndarray, least: int) -> Iterator[tuple]:
    """Nodes and edges of one bucket whose flow is at least ``least``."""
    node = mix(a ^ mix(b))
    _, number = np.unique(node, return_inverse=True)
    busy = (np.bincount(number, n) >= least)[number]
    a, b, c, n = a[busy], b[busy], c[busy], n[busy].astype(np.int64)
    if not len(a):
        return
    order = np.lexsort((c, b, a))
    a, b, c, n = a[order], b[order], c[order], n[order]
    new_node = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))
    new_edge = np.append(True, new_node[1:] | (c[1:] != c[:-1]))
    for starts, third in ((np.flatnonzero(new_node), False), (np.flatnonzero(new_edge), True)):
        flow = np.add.reduceat(n, starts)
        kept = (flow >= least) & ((c[starts] != NO_WORD) if third else True)
        at = starts[kept]
        yield a[at], b[at], c[at] if third else np.full(len(at), NO_WORD), flow[kept]


def graph_flows(documents: DataFrame, buckets: int, least: int = LEAST_COUNT) -> DataFrame:
    """``w1``, ``w2``, ``w3`` and ``f`` of all nodes (``w3`` is null) and edges that occur ``least`` times."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, []

        def total() -> Iterator[pa.RecordBatch]:
            parts = [np.concatenate([np.frombuffer(row[k], np.uint32 if k == 3 else np.uint64) for row in held]) for k in range(4)]
            held.clear()
            for a, b, c, f in _sum_bucket(*parts, least):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a.view(np.int64)), pa.array(b.view(np.int64)),
                     pa.array(c.view(np.int64), mask=c == NO_WORD), pa.array(f, pa.int64())], ["w1", "w2", "w3", "f"])

        for batch in batches:
            for i, number in enumerate(batch.column(0).to_pylist()):
                if number != bucket and held:
                    yield from total()
                bucket = number
                held.append([batch.column(k)[i].as_py() for k in range(1, 5)])
        if held:
            yield from total()

    spark = documents.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), buckets // 4)
    return _packed_edges(documents, buckets).repartition(parts, "bucket").sortWithinPartitions("bucket").mapInArrow(
        rows, "w1 long, w2 long, w3 long, f long")


def compact_paths(nodes: DataFrame, edges: DataFrame, tables: StageTables) -> tuple[DataFrame, DataFrame]:
    """The graph with one row per unbranched path, and the nodes between paths.

    Paths have ``words`` and the flow ``f`` that runs through all of them.
    """
    name = F.struct("w1", "w2", "w3")
    # Two edges join where each carries all the flow of the node between them.
    enters = edges.select(F.col("w2").alias("n1"), F.col("w3").alias("n2"), "f", name.alias("head"))
    leaves = edges.select(F.col("w1").alias("n1"), F.col("w2").alias("n2"), "f", name.alias("edge"))
    whole = nodes.select(F.col("w1").alias("n1"), F.col("w2").alias("n2"), "f")
    inner = tables.cut(whole.join(enters, ["n1", "n2", "f"]).join(leaves, ["n1", "n2", "f"]), "inner")
    # A closed ring cannot arise: a piece has to enter it somewhere, and there the flow differs.
    links, turn = inner.select("edge", "head", F.lit(1).alias("place"), F.lit(True).alias("moved")), 0
    while not links.where("moved").isEmpty():
        # Each round doubles the stretch of path that an edge looks back over.
        back = links.select(F.col("edge").alias("head"), F.col("head").alias("further"), F.col("place").alias("more"))
        links = tables.cut(links.join(back, "head", "left").select(
            "edge", F.coalesce("further", "head").alias("head"),
            (F.col("place") + F.coalesce("more", F.lit(0))).alias("place"), F.col("further").isNotNull().alias("moved")), f"links-{turn}")
        tables.drop(f"links-{turn - 1}")
        turn += 1
    steps = edges.select(name.alias("edge"), "f").join(links, "edge", "left").select(
        F.coalesce("head", "edge").alias("head"), F.struct(F.coalesce("place", F.lit(0)), "edge.w3").alias("step"), "f")
    paths = steps.groupBy("head").agg(F.sort_array(F.collect_list("step")).alias("steps"), F.first("f").alias("f")).select(
        F.concat(F.array("head.w1", "head.w2"), F.col("steps.w3")).alias("words"), "f")
    between = nodes.join(inner.select(F.col("n1").alias("w1"), F.col("n2").alias("w2")), ["w1", "w2"], "left_anti")
    return paths, between


def cut_score(whole: str, left: str, right: str) -> str:
    """Millionths of ``whole² / (left · right)``, rounded down; exact for counts of up to 15 digits."""
    a, l, r = (f"cast({x} as decimal(15,0))" for x in (whole, left, right))
    return f"(cast(1000000 as decimal(7,0)) * ({a} * {a})) div ({l} * {r})"


def score_phrases(documents: DataFrame, tables: StageTables, least: int = LEAST_COUNT) -> DataFrame:
    """``lang``, ``phrase``, ``a``, ``l``, ``r`` and ``score`` of every phrase that is not left to a longer one."""
    words = tables.cut(word_flows(documents), "words")
    total = words.agg(F.sum("n")).first()[0] or 0
    flows = tables.cut(graph_flows(documents, max(64, total // BUCKET_EDGES), least), "flows")
    nodes = flows.where("w3 is null").select("w1", "w2", "f")
    paths, between = compact_paths(nodes, flows.where("w3 is not null"), tables)
    triples = tables.cut(paths.select("f", F.explode(F.expr(
        "transform(sequence(2, size(words) - 1), i -> struct(words[i - 2] as w1, words[i - 1] as w2, words[i] as w3))")).alias("t"))
        .select("t.*", F.col("f").alias("a")), "triples")
    between = tables.cut(between, "between")
    longer = triples.select("w1", "w2", "a").union(triples.select("w2", "w3", "a")).groupBy("w1", "w2").agg(F.max("a").alias("most"))
    pairs = between.join(longer, ["w1", "w2"], "left").where(
        f"most is null or 100 * most < {INSIDE_PERCENT} * f").select("w1", "w2", F.lit(None).cast("long").alias("w3"), F.col("f").alias("a"))
    # Pairs inside a path are as frequent as the path.
    first = between.select("w1", "w2", F.col("f").alias("f12"))
    last = between.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("f").alias("f23"))
    phrases = triples.join(first, ["w1", "w2"], "left").join(last, ["w2", "w3"], "left").select(
        "w1", "w2", "w3", "a", F.coalesce("f12", "a").alias("f12"), F.coalesce("f23", "a").alias("f23")).unionByName(
        pairs, allowMissingColumns=True)
    spelled = words.where(F.col("n") >= least)
    for k in (1, 2, 3):
        phrases = phrases.join(spelled.select(F.col("word_id").alias(f"w{k}"), F.col("word").alias(f"t{k}"), F.col("n").alias(f"f{k}"),
                                              *(["lang"] if k == 1 else [])), f"w{k}", "left" if k == 3 else "inner")
    cuts = phrases.selectExpr("lang", "concat_ws(' ', t1, t2, t3) as phrase", "a", "f1 as l1", "coalesce(f23, f2) as r1", "f12 as l2", "f3 as r2")
    rated = cuts.selectExpr("*", f"{cut_score('a', 'l1', 'r1')} as s1", f"{cut_score('a', 'l2', 'r2')} as s2")
    return rated.selectExpr("lang", "phrase", "a", "if(s2 < s1, l2, l1) as l", "if(s2 < s1, r2, r1) as r", "least(s1, s2) as score")


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest-scoring phrases of every language, with the language's word count ``n``."""
    tables = StageTables(spark, "phrases")
    scored = score_phrases(read_table(spark, data_dir, "documents"), tables)
    best = (F.desc("score"), F.desc("a"), "phrase")
    # A language's phrases are ranked in shares first, so that no task sorts all of them.
    shares = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_SHARES))).orderBy(*best)
    leading = scored.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= TOP_PHRASES)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= TOP_PHRASES)
    sizes = spark.read.parquet(tables.path("words")).groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
