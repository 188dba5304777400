"""Groups spelling variants: words one edit apart, the rarer led to the more frequent.

A word is a run of Latin letters, A-Z in lower case.  Two words are near if one
inserted, deleted or replaced letter turns one into the other.

The vocabulary is stored as a trie, an edge table keyed by node.  States
``(word, position, node, edits)`` walk through it level by level, each level one
join with the edge table.  A state without an edit follows its own word, so it
starts at every fork on the word's path; there it spends its edit on another
edge, and from then on has to match exactly.  A state that reaches the end of a
word with its own letters used up has found a neighbour.

Two words one edit apart agree on at least the first or the last half of their
letters.  The trie holds each word forwards and backwards, and only forks beyond
the first half are tried, where few words are left below a node.  Edges span the
letters up to the next fork, so the number of levels follows the forks on a path
and not the length of the words.

A null text has no words.  Rows with equal ids and texts count each time; an id
that is missing reads as an empty string where sampling looks at it.  Equal
counts go to the smaller word.  An empty table gives an empty result.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.stored import StageTables, read_table
from tickwise.llm.wordhash import SpanHasher

LETTERS = re.compile("[a-zÀ-ÿ]+")
LEAST_CHARS = 6
LEAST_COUNT = 5
# A word leads to a near one that is at least so many times as frequent.
LEAD = 5
# One run in so many loses a letter, so that the corpus holds misspellings whose origin is known.
SLIP_EVERY = 199
# Distinct words that a task counts before it hands them on.
HELD_WORDS = 500_000
END = "\x00"


def slipped(word: str, seed: int, every: int) -> str:
    """The word, or for one in ``every`` words of a document the word with one letter missing."""
    h = zlib.crc32(word.encode(), seed)
    if h % every:
        return word
    at = h % len(word)
    return word[:at] + word[at + 1:]


def count_words(documents: DataFrame, slip_every: int | None = None) -> DataFrame:
    """``word`` and ``n`` over all texts; with ``slip_every`` some runs lose a letter first."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])
            held.clear()
            return out

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = Counter(LETTERS.findall((text.as_py() or "").encode().lower().decode()))
                if not slip_every:
                    held.update(found)
                    continue
                seed = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for word, n in found.items():
                    held[slipped(word, seed, slip_every)] += n
                if len(held) >= HELD_WORDS:
                    yield flush()
        yield flush()

    counted = documents.select(F.col("doc_id").cast("string"), "text").mapInArrow(rows, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _trie_paths(words: DataFrame) -> DataFrame:
    """Each word forwards and backwards with the nodes it passes beyond its first half.

    ``nodes[i]`` names the first ``half + i`` letters of ``path``, which ends with
    a mark of its own.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for backwards in (False, True):
                paths, nodes, halves = [], [], []
                for word in batch.column(0).to_pylist():
                    path = (word[::-1] if backwards else word) + END
                    half = len(word) // 2
                    data = np.frombuffer(path.encode("utf-32-le"), np.uint8)
                    ends = 4 * np.arange(half, len(path) + 1)
                    names = SpanHasher(data)(np.zeros(len(ends), np.int64), ends) ^ np.uint64(backwards)
                    paths.append(path)
                    halves.append(half)
                    nodes.append(names.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([backwards] * len(paths)), pa.array(paths, pa.string()), pa.array(halves, pa.int32()),
                     pa.array(nodes, pa.list_(pa.int64()))], ["word", "backwards", "path", "half", "nodes"])

    return words.select("word").mapInArrow(rows, "word string, backwards boolean, path string, half int, nodes array<long>")


def build_trie(words: DataFrame, tables: StageTables) -> tuple[DataFrame, DataFrame]:
    """Edges ``(node, letter, label, child, leaf)`` and the forks ``(word, path, position, node)`` of every word.

    ``leaf`` is the word that ends where the edge leads, if one does.
    """
    paths = tables.cut(_trie_paths(words), "paths")
    steps = paths.select("word", "backwards", "path", "half", F.posexplode("nodes").alias("i", "node")).withColumn(
        "position", F.col("half") + F.col("i"))
    letter = F.expr("substring(path, position + 1, 1)")
    forks = steps.groupBy("node").agg(F.min(letter).alias("low"), F.max(letter).alias("high")).where("low <> high").select("node")
    # The end of each path is a stop too.
    own = steps.join(forks, "node", "left_semi").groupBy("word", "backwards", "path").agg(
        F.sort_array(F.collect_list(F.struct("position", "node"))).alias("stops"))
    own = tables.cut(own.withColumn("stops", F.concat("stops", F.array(F.struct(
        F.length("path").alias("position"), F.xxhash64("path").alias("node"))))), "stops")
    spans = own.select("word", "path", F.explode(F.expr(
        "transform(sequence(0, size(stops) - 2), i -> struct(stops[i] as a, stops[i + 1] as b))")).alias("s")).select(
        "word", "path", "s.a.position", "s.a.node", F.col("s.b.node").alias("child"),
        F.expr("substring(path, s.a.position + 1, s.b.position - s.a.position)").alias("label"))
    edges = spans.groupBy("node", "label", "child").agg(F.min("word").alias("leaf")).select(
        "node", F.substring("label", 1, 1).alias("letter"), "label", "child",
        F.when(F.col("label").endswith(END), F.col("leaf")).alias("leaf"))
    tables.drop("paths")
    return tables.cut(edges, "edges"), spans.select("word", "path", "position", "node")


def near_words(words: DataFrame, tables: StageTables) -> DataFrame:
    """``word`` and ``near``: every ordered pair of words that are one edit apart."""
    edges, forks = build_trie(words, tables)
    own = F.expr("substring(path, position + 1, 1)")
    # The edit is spent where the word leaves its own path; from the longer word's side nothing has to be inserted.
    tried = forks.withColumn("own", own).join(edges, "node").where(f"letter <> own and own <> '{END}'")
    after = "substring(path, position + {0}, length(label) - {1})"
    replaced = tried.where(f"letter <> '{END}'").where(F.expr(f"{after.format(2, 1)} = substring(label, 2)")).select(
        "word", "path", (F.col("position") + F.length("label")).alias("position"), F.col("child").alias("node"), "leaf")
    deleted = tried.where(F.expr(f"{after.format(2, 0)} = label")).select(
        "word", "path", (F.col("position") + 1 + F.length("label")).alias("position"), F.col("child").alias("node"), "leaf")
    level, frontier, found = 0, tables.cut(replaced.union(deleted), "level-0"), []
    while True:
        found.append(frontier.where("leaf is not null").select("word", F.col("leaf").alias("near")))
        going = frontier.where("leaf is null").drop("leaf")
        if going.isEmpty():
            break
        level += 1
        frontier = tables.cut(going.withColumn("letter", own).join(edges, ["node", "letter"]).where(
            F.expr("substring(path, position + 1, length(label)) = label")).select(
            "word", "path", (F.col("position") + F.length("label")).alias("position"), F.col("child").alias("node"), "leaf"), f"level-{level}")
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    return pairs.union(pairs.select("near", "word")).distinct()


def group_variants(words: DataFrame, tables: StageTables, lead: int = LEAD) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word of ``words (word, n)``."""
    near = near_words(words, tables).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("least"), "near")).alias("best"))
    leads = F.expr(f"-best.least >= {lead} * n")
    forms = tables.cut(words.join(best, "word", "left").select(
        "word", F.when(leads, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, -F.col("best.least")).alias("form_n")), "forms")
    # Each step leads to a word several times as frequent, so chains are short and end.
    roots, turn = forms.select("word", F.col("form").alias("root")).where("root is not null"), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = tables.cut(roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), f"roots-{turn}")
        turn += 1
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return forms.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the longer words of the corpus, with slips of known origin added."""
    tables = StageTables(spark, "spelling")
    counts = count_words(read_table(spark, data_dir, "documents"), SLIP_EVERY)
    words = counts.where((F.length("word") >= LEAST_CHARS) & (F.col("n") >= LEAST_COUNT))
    return group_variants(tables.cut(words, "words"), tables)
