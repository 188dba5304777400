"""Finds benchmark items inside documents by MinHash over size classes of items.

Items are grouped by their number of five-word shingles into classes with
power-of-two bounds.  For each class a document is cut into overlapping
windows of matching size, so a short item makes up a good part of some window
however long the document is.  Windows and items that agree in one of
``HASHES`` minimum hashes are candidates; a candidate counts as a leak when at
least ``CONTAINED`` of the item's shingles occur in the document.

Items are taken in blocks of at most ``BLOCK_ITEMS``, each sent to the tasks
once, so memory does not grow with the benchmark.  Null and blank texts contain
nothing and are contained nowhere.  Texts of fewer than five words form one
shingle, which only texts of the same words share.  Repeated rows are judged
alike.  Input columns named ``leaks`` are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.llm.stored import read_table
from tickwise.llm.wordhash import shingle_hashes, shingle_sets, text_chunks, word_hashes

CONTAINED = 0.8
HASHES = 64
BLOCK_ITEMS = 20_000
SMALLEST_CLASS = 16
# Slots per item in the bitmap that is asked before the sorted minima; it grows with the items.
FILTER_SLOTS = 32

_MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
LEAKS = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("containment", T.DoubleType())]))
_LEAKS_ARROW = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))


class ItemIndex:
    """Minimum hashes of a block of items, by size class."""

    def __init__(self, items: list[tuple[int | None, np.ndarray]]):
        self.items = [(i, s) for i, s in items if len(s)]
        # A quarter more room than the item needs allows for inserted words.
        room = [max(SMALLEST_CLASS, 1 << int(np.ceil(np.log2(1.25 * len(s))))) for _, s in self.items]
        self.classes = {}
        for size in sorted(set(room)):
            members = np.array([k for k, r in enumerate(room) if r == size])
            minima = np.array([[(self.items[k][1] * m).min() for k in members] for m in _MULTIPLIERS])
            bits = max(10, int(np.ceil(np.log2(FILTER_SLOTS * len(members)))))
            shift = np.uint64(64 - bits)
            maybe = np.zeros((HASHES, 1 << bits), bool)
            maybe[np.arange(HASHES)[:, None], minima >> shift] = True
            order = np.argsort(minima, axis=1)
            self.classes[size] = (members[order].astype(np.int32), np.take_along_axis(minima, order, 1),
                                  np.packbits(maybe, axis=1), shift)

    def candidates(self, shingles: np.ndarray, starts: np.ndarray) -> set[tuple[int, int]]:
        """``(text, item)`` pairs that agree in a minimum hash of some window.

        ``shingles`` holds the texts one after the other, in reading order, from
        ``starts`` on; no text is empty.
        """
        found: set[tuple[int, int]] = set()
        if not self.classes or not len(shingles):
            return found
        lengths = np.diff(np.append(starts, len(shingles)))
        layout = {}
        for size in self.classes:
            blocks = -(-lengths // size)
            owner = np.repeat(np.arange(len(starts)), blocks)
            inside = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            layout[size] = owner, starts[owner] + inside * size
        for k, factor in enumerate(_MULTIPLIERS):
            hashed = shingles * factor
            for size, (members, minima, maybe, shift) in self.classes.items():
                owner, at = layout[size]
                least = np.minimum.reduceat(hashed, at)
                same = owner[1:] == owner[:-1]
                least[:-1] = np.where(same, np.minimum(least[:-1], least[1:]), least[:-1])
                slot = least >> shift
                hits = np.flatnonzero(maybe[k][slot >> np.uint64(3)] >> (np.uint64(7) - (slot & np.uint64(7))).astype(np.uint8) & 1)
                first = np.searchsorted(minima[k], least[hits], "left")
                last = np.searchsorted(minima[k], least[hits], "right")
                for hit, a, b in zip(hits[last > first], first[last > first], last[last > first]):
                    found.update((int(owner[hit]), int(x)) for x in members[k][a:b])
        return found

    def leaks(self, column: pa.Array, contained: float) -> list[list[dict]]:
        """For every text, the items that it contains and their share of shingles found."""
        out: list[list[dict]] = [[] for _ in range(len(column))]
        for first, data, bounds in text_chunks(column):
            words, at = word_hashes(data, bounds)
            texts = [(first + i, shingle_hashes(words[at[i]:at[i + 1]])) for i in range(len(at) - 1) if at[i + 1] > at[i]]
            if not texts:
                continue
            sizes = np.array([len(s) for _, s in texts])
            sets: dict[int, np.ndarray] = {}
            for text, item in sorted(self.candidates(np.concatenate([s for _, s in texts]), np.cumsum(sizes) - sizes)):
                if text not in sets:
                    sets = {text: np.unique(texts[text][1])}
                item_id, shingles = self.items[item]
                share = float(np.isin(shingles, sets[text], assume_unique=True).mean())
                if share >= contained:
                    out[texts[text][0]].append({"item_id": item_id, "containment": share})
        return out


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int | None, np.ndarray]]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for _, s in shingle_sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["item_id", "shingles"])

    items = benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(rows, "item_id long, shingles array<long>")
    block: list[tuple[int | None, np.ndarray]] = []
    for row in items.toLocalIterator():
        block.append((row.item_id, np.array(row.shingles, np.int64).view(np.uint64)))
        if len(block) == BLOCK_ITEMS:
            yield block
            block = []
    yield block


def flag_leaks(documents: DataFrame, benchmark: DataFrame, keep: Sequence[str] | None = None,
               contained: float = CONTAINED) -> DataFrame:
    """``documents`` with ``leaks``: the ``item_id`` and containment of every item found in ``text``.

    ``keep`` names the columns to return, by default all.
    """
    spark = documents.sparkSession
    kept = [c for c in (keep or documents.columns) if c != "leaks"]
    flagged = documents.select(*dict.fromkeys([*kept, "text"])).withColumn("leaks", F.array().cast(LEAKS))
    for block in _item_blocks(benchmark):
        index = spark.sparkContext.broadcast(ItemIndex(block))

        def rows(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                new = index.value.leaks(batch.column("text"), contained)
                old = batch.column("leaks").to_pylist()
                both = pa.array([a + b for a, b in zip(old, new)], _LEAKS_ARROW)
                yield batch.set_column(batch.schema.get_field_index("leaks"), "leaks", both)

        flagged = flagged.mapInArrow(rows, flagged.schema)
    return flagged.select(*kept, "leaks")


def without_leaks(documents: DataFrame, benchmark: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """The documents that contain no benchmark item, with the columns they came with."""

    def free_of(block: list[tuple]) -> Column:
        index = documents.sparkSession.sparkContext.broadcast(ItemIndex(block))

        @F.arrow_udf("boolean")
        def clean(texts: pa.Array) -> pa.Array:
            return pa.array([not found for found in index.value.leaks(texts, contained)], pa.bool_())

        return clean("text")

    for block in _item_blocks(benchmark):
        documents = documents.where(free_of(block))
    return documents


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for every benchmark item found in a document of the corpus."""
    flagged = flag_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), ["doc_id"])
    return flagged.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.containment")
