"""Drops lines that an earlier document already holds.

A line's key is the line without white space at its ends, A-Z in lower case.
Keys of at least ``LEAST_CHARS`` code points that two or more documents hold stay
only in the document with the smallest id, there at every place.

Digests of the keys are range-partitioned by key, document and line and sorted
within the partitions, so each key's first document streams past before all
others, and a line that a third of the documents hold still spreads over many
tasks.  A key that runs on from one partition into the next is settled by the
first and last keys of the partitions.  The result is one compressed bitmap of
kept lines per document; texts take no part in the sort.

A null text counts as one empty line.  Rows with equal ids count as one
document; rows without an id count as one that comes after all others.  Other
columns are not read.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.stored import StageTables, read_table, text_key

LEAST_CHARS = 10
BLANKS = b" \t\n\x0b\x0c\r"
ORDER = ("key_a", "key_b", "no_id", "doc_id", "text_key", "line")


def line_keys(documents: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """The 128-bit key, document and number of every line that is long enough to be compared."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, owners, numbers = [], [], []
            for row, text in enumerate(batch.column(2)):
                for number, line in enumerate((text.as_py() or "").encode().split(b"\n")):
                    key = line.strip(BLANKS).lower()
                    if len(key) >= least_chars and (len(key) >= 4 * least_chars or len(key.decode()) >= least_chars):
                        digests.append(hashlib.blake2b(key, digest_size=16).digest())
                        owners.append(row)
                        numbers.append(number)
            key = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            owner = pa.array(owners, pa.int64())
            ids = batch.column(0).take(owner)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[:, 0]), pa.array(key[:, 1]), ids.is_null(), ids, batch.column(1).take(owner), pa.array(numbers, pa.int32())],
                list(ORDER))

    return documents.select(F.col("doc_id").cast("long"), text_key("text"), "text").mapInArrow(
        rows, "key_a long, key_b long, no_id boolean, doc_id long, text_key binary, line int")


def _stream_firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of a sorted partition that are not in their key's first document.

    Lines of the partition's first key that stand in its first document here get
    ``state`` head: an earlier partition may hold the key too.  One row with
    ``state`` tail names the last key and its first document here.
    """
    opening, key, first = None, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = (batch.column(i).to_numpy() for i in (0, 1))
        missing = batch.column(2).to_numpy(zero_copy_only=False)
        doc = batch.column(3).fill_null(0).to_numpy()
        starts = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))
        starts[0] = (a[0], b[0]) != key
        group = np.cumsum(starts)
        at = np.flatnonzero(starts)
        # Group 0 goes on from the batch before.
        docs = np.append(first[0] if first else 0, doc[at])[group]
        absent = np.append(first[1] if first else False, missing[at])[group]
        if opening is None:
            opening = (a[0], b[0])
        later = (doc != docs) | (missing != absent)
        head = ~later & (a == opening[0]) & (b == opening[1])
        key, first = (a[-1], b[-1]), (docs[-1], absent[-1])
        keep = np.flatnonzero(later | head)
        state = pa.array(np.where(head[keep], "head", "drop").tolist(), pa.string())
        yield pa.RecordBatch.from_arrays([state, *(c.take(pa.array(keep)) for c in batch.columns)], ["state", *ORDER])
    if key:
        yield pa.RecordBatch.from_arrays(
            [pa.array(["tail"]), pa.array([key[0]]), pa.array([key[1]]), pa.array([bool(first[1])]),
             pa.array([None if first[1] else int(first[0])], pa.int64()), pa.array([None], pa.binary()), pa.array([None], pa.int32())],
            ["state", *ORDER])


def repeated_lines(documents: DataFrame, tables: StageTables, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``doc_id``, ``text_key`` and ``line`` of every line to drop."""
    spark = documents.sparkSession
    keys = tables.cut(line_keys(documents, least_chars), "keys")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = keys.repartitionByRange(parts, *ORDER).sortWithinPartitions(*ORDER)
    streamed = tables.cut(ordered.mapInArrow(_stream_firsts, "state string, key_a long, key_b long, no_id boolean, "
                                             "doc_id long, text_key binary, line int"), "streamed")
    tables.drop("keys")
    # At most one tail a partition.
    firsts = streamed.where("state = 'tail'").groupBy("key_a", "key_b").agg(
        F.min(F.struct("no_id", "doc_id")).alias("first"))
    late_heads = streamed.where("state = 'head'").join(F.broadcast(firsts), ["key_a", "key_b"]).where(
        F.struct("no_id", "doc_id") > F.col("first"))
    columns = ["doc_id", "text_key", "line"]
    return streamed.where("state = 'drop'").select(columns).unionByName(late_heads.select(columns))


def kept_line_bitmaps(documents: DataFrame, tables: StageTables, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_lines``, ``n_dropped`` and ``keep`` of every distinct document.

    ``keep`` is a zlib-compressed bitmap with a bit for each line, 1 for kept
    lines; it is null where all lines stay.
    """
    dropped = repeated_lines(documents, tables, least_chars).groupBy("doc_id", "text_key").agg(
        F.collect_set("line").alias("lines"))
    sizes = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_key("text").alias("text_key"), (
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit("\n")) + 1).cast("long").alias("n_lines")).distinct()
    known = sizes.alias("s").join(dropped.alias("d"), F.col("s.doc_id").eqNullSafe(F.col("d.doc_id"))
                                  & (F.col("s.text_key") == F.col("d.text_key")), "left").select("s.*", "lines")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, maps = [], []
            for size, lines in zip(batch.column(2).to_pylist(), batch.column(3)):
                counts.append(len(lines) if lines.is_valid else 0)
                if lines.is_valid:
                    keep = np.ones(size, bool)
                    keep[lines.values.to_numpy()] = False
                maps.append(zlib.compress(np.packbits(keep).tobytes()) if lines.is_valid else None)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(counts, pa.int64()), pa.array(maps, pa.binary())],
                                             ["doc_id", "text_key", "n_lines", "n_dropped", "keep"])

    return known.mapInArrow(pack, "doc_id long, text_key binary, n_lines long, n_dropped long, keep binary")


def keep_lines(text: str | None, keep: bytes | None) -> str:
    """The lines of a text that its bitmap keeps."""
    if keep is None:
        return text or ""
    lines = (text or "").split("\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines))
    return "\n".join(line for line, bit in zip(lines, bits.tolist()) if bit)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of every document and the digest of the lines that stay."""
    documents = read_table(spark, data_dir, "documents")
    maps = kept_line_bitmaps(documents, StageTables(spark, "lines"))
    texts = documents.select(F.col("doc_id").alias("id"), text_key("text").alias("name"), "text")
    joined = texts.join(maps, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("name") == F.col("text_key")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [hashlib.sha256(keep_lines(text.as_py(), keep.as_py()).encode()).hexdigest()
                    for text, keep in zip(batch.column(3), batch.column(4))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.string())],
                                             ["doc_id", "n_lines", "n_dropped", "kept_sha256"])

    return joined.select("id", "n_lines", "n_dropped", "text", "keep").mapInArrow(
        digest, "doc_id long, n_lines long, n_dropped long, kept_sha256 string")
