"""Removes every long byte string that occurs more than once in a corpus.

A byte goes when it lies in a string of ``length`` bytes that also starts
somewhere else, in the same text or another.  Strings are judged on the input
and never cross texts.

Every text is cut into segments whose strings share their least 64-byte hash, so
equal strings meet under one hash wherever they occur.  Hashes that occur once
end there.  Segments that occur twice as a whole are repeated throughout.  The
remaining segments are dealt to shards of bounded size; each shard is sorted
into a suffix array, whose common prefixes show the repeated strings.  A hash
with more than ``GROUP_SEGMENTS`` different segments is too large for one
shard, and its strings are counted one by one instead, which gives the same
result.

Null texts are empty.  Texts shorter than ``length`` are kept whole.  Rows with
the same text, repeated ids included, are copies of each other and lose all of it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.stored import StageTables, distinct_texts, read_table
from tickwise.llm.suffix_array import common_prefixes, suffix_array
from tickwise.llm.wordhash import SpanHasher, text_chunks

LENGTH = 400
ANCHOR_BYTES = 64
LONGEST_RUN = 1024
SHARD_BYTES = 1 << 20
GROUP_SEGMENTS = 500


def _repeats_inside(piece: bytes, starts: int, length: int) -> bool:
    """Whether a segment may hold one string twice.

    Such a segment is periodic around its middle, or longer than one least hash reaches.
    """
    middle = len(piece) // 2 - ANCHOR_BYTES // 2
    return starts > length - ANCHOR_BYTES + 1 or piece.find(piece[middle:middle + ANCHOR_BYTES], middle + 1) >= 0


def _segments(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(first start, number of starts, hash)`` of runs of strings with one least hash."""
    starts = len(data) - length + 1
    if starts < 1:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    least = SpanHasher(data)(at, at + ANCHOR_BYTES)
    width, wanted = 1, length - ANCHOR_BYTES + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:len(least) - step], least[step:])
        width += step
    begins = np.append(True, least[1:] != least[:-1])
    begins[bounds[bounds < starts]] = True
    # Strings that would run into the next text form runs that are left out below.
    outside = bounds[1:] - length + 1
    begins[outside[(outside > 0) & (outside < starts)]] = True
    first = np.flatnonzero(begins)
    run = np.diff(np.append(first, starts))
    pieces = -(-run // LONGEST_RUN)
    inside = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = np.repeat(first, pieces) + inside * LONGEST_RUN
    run = np.minimum(np.repeat(run, pieces) - inside * LONGEST_RUN, LONGEST_RUN)
    text = np.searchsorted(bounds, first, "right") - 1
    whole = first + length <= bounds[text + 1]
    return first[whole], run[whole], least[first[whole]]


TEXT_ROWS = ("text_key binary, n_bytes long, text_sha256 string,"
             " segments array<struct<anchor: long, digest: long, at: int, starts: int, inside: boolean>>")


def _describe(texts: DataFrame, length: int, kept: Sequence[str]) -> DataFrame:
    """Key, size and segments of every text, next to the columns ``kept``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_chunks(batch.column("text"), 1 << 20):
                raw, n = data.tobytes(), len(bounds) - 1
                at, run, anchor = _segments(data, bounds, length)
                pieces = [raw[a:b] for a, b in zip(at.tolist(), (at + run + length - 1).tolist())]
                digest = np.frombuffer(b"".join([blake2b(x, digest_size=8).digest() for x in pieces]), np.int64)
                twice = [_repeats_inside(x, k, length) for x, k in zip(pieces, run.tolist())]
                cuts = np.searchsorted(at, bounds).astype(np.int32)
                inside = at - np.repeat(bounds[:-1], np.diff(cuts))
                segments = pa.ListArray.from_arrays(pa.array(cuts), pa.StructArray.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(digest), pa.array(inside, pa.int32()), pa.array(run, pa.int32()),
                     pa.array(twice, pa.bool_())], ["anchor", "digest", "at", "starts", "inside"]))
                hashes = [sha256(raw[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, n) for c in kept), pa.array([x.digest()[:16] for x in hashes], pa.binary()),
                     pa.array(np.diff(bounds)), pa.array([x.hexdigest() for x in hashes]), segments],
                    [*kept, "text_key", "n_bytes", "text_sha256", "segments"])

    carried = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in texts.select(*kept).schema)
    return texts.mapInArrow(rows, carried + TEXT_ROWS)


def _repeated_in_shard(length: int):
    """Ranges of starts that occur twice among the segments of one shard."""

    def ranges(shard: pd.DataFrame) -> pd.DataFrame:
        pieces = shard["piece"].tolist()
        sizes = np.array([len(x) for x in pieces])
        offsets = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(pieces), np.uint8)
        order = suffix_array(data)
        group = np.cumsum(common_prefixes(data, order)[order] < length)
        valid = np.zeros(len(data) + 1, np.int64)
        valid[offsets] = 1
        np.subtract.at(valid, offsets + shard["starts"].to_numpy(), 1)
        valid = np.cumsum(valid)[:-1] > 0
        members = order[valid[order]]
        groups = group[valid[order]]
        again = np.zeros(len(data) + 2, bool)
        again[members[np.bincount(groups)[groups] > 1] + 1] = True
        edges = np.diff(again.astype(np.int8))
        # A run of starts may span two segments; both get their own part.
        edges_at = np.union1d(np.flatnonzero(edges), offsets)
        edges_at = np.append(edges_at, len(data))
        a, b = edges_at[:-1], edges_at[1:]
        found = again[a + 1] & (b > a)
        a, b = a[found], b[found]
        owner = np.searchsorted(offsets, a, "right") - 1
        return pd.DataFrame({"text_key": shard["text_key"].to_numpy()[owner],
                             "start": shard["at"].to_numpy()[owner] + a - offsets[owner],
                             "stop": shard["at"].to_numpy()[owner] + b - offsets[owner]})

    return ranges


def _strings(length: int):
    """Every string of the given length of a segment by its digest."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, at, starts, piece in zip(*(batch.column(c).to_pylist() for c in ("text_key", "at", "starts", "piece"))):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([blake2b(piece[i:i + length], digest_size=16).digest() for i in range(starts)], pa.binary()),
                     pa.array([key] * starts, pa.binary()), pa.array(range(at, at + starts), pa.int64())],
                    ["string", "text_key", "start"])

    return rows


RANGE_ROWS = "text_key binary, start long, stop long"


def _cut_text(raw: bytes, spans: list[dict], length: int) -> tuple[int, list[tuple[int, int]]]:
    """Bytes removed and the maximal removed runs of one text."""
    runs: list[list[int]] = []
    for a, b in sorted((s["start"], s["stop"] + length - 1) for s in spans):
        if runs and a <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], b)
        else:
            runs.append([a, b])
    return sum(b - a for a, b in runs), [(a, b) for a, b in runs]


def _cut_texts(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, raw, spans in zip(*(c.to_pylist() for c in batch.columns)):
                removed, runs = _cut_text(raw, spans, length)
                edges = [0, *(x for run in runs for x in run), len(raw)]
                kept = [raw[a:b] for a, b in zip(edges[::2], edges[1::2])]
                # A character cut in two cannot stay in a text column.
                out.append({"text_key": key, "n_removed": removed, "n_spans": len(runs),
                            "kept_sha256": sha256(b"".join(kept)).hexdigest(),
                            "kept_text": "".join(x.decode("utf-8", "ignore") for x in kept)})
            yield pa.RecordBatch.from_pylist(out, pa.schema([
                ("text_key", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                ("kept_sha256", pa.string()), ("kept_text", pa.string())]))

    return rows


def remove_repeats(documents: DataFrame, tables: StageTables, keep: Sequence[str] = ("doc_id",),
                   length: int = LENGTH, with_text: bool = False) -> tuple[DataFrame, DataFrame]:
    """Finds and cuts repeated strings.

    Returns every row's ``keep`` columns with ``text_key``, ``n_bytes`` and
    ``text_sha256``, and per ``text_key`` of a text that loses bytes:
    ``n_removed``, ``n_spans``, ``kept_sha256`` and, if asked for, ``kept_text``.
    """
    texts = documents.select(*dict.fromkeys([*keep, "text"])).withColumn("text", F.coalesce("text", F.lit("")))
    described = tables.cut(_describe(texts, length, list(keep)), "described")
    segments = described.select("text_key", F.inline("segments"))
    groups = tables.cut(segments.groupBy("anchor", "digest").agg(
        F.count("*").alias("n"), F.max("inside").alias("inside"),
        F.min(F.struct("text_key", "at", "starts")).alias("one")), "groups", free_shuffles=True)
    anchors = (groups.groupBy("anchor").agg(F.count("*").alias("variants"), F.max((F.col("n") > 1) | F.col("inside")).alias("again"))
               .where("variants > 1 or again").drop("again"))
    shared = tables.cut(groups.join(anchors, "anchor"), "shared", free_shuffles=True)
    whole = shared.where("n > 1").select("anchor", "digest")
    repeated = (segments.join(whole, ["anchor", "digest"], "left_semi")
                .select("text_key", F.col("at").cast("long").alias("start"), (F.col("at") + F.col("starts")).cast("long").alias("stop")))
    compared = shared.where("variants > 1 or inside").select("anchor", "variants", "one.*")
    # Texts that hold a shared segment are fetched once and serve both the comparison and the cut.
    wanted = compared.select("text_key").union(repeated.select("text_key")).distinct()
    fetched = tables.cut(distinct_texts(texts).join(wanted, "text_key", "left_semi")
                         .select("text_key", F.encode("text", "UTF-8").alias("raw")), "texts", free_shuffles=True)
    pieces = tables.cut(compared.join(fetched, "text_key").select(
        "text_key", "anchor", "variants", "at", "starts",
        F.substring("raw", F.col("at") + 1, F.col("starts") + (length - 1)).alias("piece")), "pieces", free_shuffles=True)
    total = pieces.agg(F.sum(F.octet_length("piece"))).first()[0] or 0
    sharded = (pieces.where(F.col("variants") <= GROUP_SEGMENTS)
               .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(total // SHARD_BYTES + 1)).alias("shard"))
               .applyInPandas(_repeated_in_shard(length), RANGE_ROWS))
    strings = pieces.where(F.col("variants") > GROUP_SEGMENTS).select("text_key", "at", "starts", "piece").mapInArrow(
        _strings(length), "string binary, text_key binary, start long")
    again = strings.groupBy("string").count().where("count > 1")
    single = strings.join(again, "string", "left_semi").select("text_key", "start", (F.col("start") + 1).alias("stop"))
    spans = (repeated.union(sharded).union(single).distinct().groupBy("text_key")
             .agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    cut = fetched.join(spans, "text_key").select("text_key", "raw", "spans").mapInArrow(
        _cut_texts(length), "text_key binary, n_removed long, n_spans long, kept_sha256 string, kept_text string")
    cut = tables.cut(cut if with_text else cut.drop("kept_text"), "cut", free_shuffles=True)
    tables.drop("groups", "shared", "texts", "pieces")
    return described.drop("segments"), cut


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document of the corpus loses when repeated strings go."""
    rows, cut = remove_repeats(read_table(spark, data_dir, "documents"), StageTables(spark, "repeats"))
    return rows.join(cut, "text_key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("kept_sha256", "text_sha256").alias("kept_sha256"))
