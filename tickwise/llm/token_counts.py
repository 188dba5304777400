"""Token counts of documents through a cache of text digests.

Each text is named by a digest, each tokenizer by the digest of its file.
Stored counts are joined by these two; only texts that the cache lacks are
encoded, once each, and appended to it.  A cache can be kept between runs: a
new tokenizer file starts new entries, and entries stored twice by concurrent
runs count once.

Null texts count as empty and have no tokens.  Special tokens written out in
a text count as that one token; none are added.  Texts are encoded whole.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.stored import StageTables, read_table

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
CACHE_COLUMNS = "text_digest binary, n_tokens long"
# White space this long overflows the stack of the faster library's pattern matcher, sooner or later.
LONG_GAP = re.compile(r"\s{10000}")
# How byte-level tokenizers cut a text before merging bytes.
BYTE_LEVEL_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def load_counter(path: str) -> Callable[[list[str]], list[int]]:
    """Token counts of a list of texts under the tokenizer file at ``path``.

    A byte-level BPE file whose ids follow its merges is run by ``tiktoken``,
    which gives the same tokens several times faster; other files, and texts with
    very long white space, are run by the file's own library.  Truncation and
    padding that a file asks for are switched off.
    """
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(x) for x in model.encode(texts, num_threads=1)]

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count(texts: list[str]) -> list[int]:
        return [len(x.ids) for x in tokenizer.encode_batch(texts, add_special_tokens=False)]

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocabulary, letters = spec["model"].get("vocab", {}), _byte_letters()
    special = {x["content"]: x["id"] for x in spec.get("added_tokens", ())}
    merged = [vocabulary.get("".join(x.split(" ") if isinstance(x, str) else x)) for x in spec["model"].get("merges", ())]
    plain = (spec["model"].get("type") == "BPE" and (spec.get("pre_tokenizer") or {}).get("type") == "ByteLevel"
             and not spec["pre_tokenizer"].get("add_prefix_space") and not spec.get("normalizer")
             and merged == list(range(256, 256 + len(merged))))
    if plain:
        import tiktoken

        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        encoding = tiktoken.Encoding("file", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        return lambda texts: [count([x])[0] if LONG_GAP.search(x) else len(encoding.encode(x, allowed_special="all")) for x in texts]
    return count


def _encode(texts: DataFrame, file_name: str) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = load_counter(SparkFiles.get(file_name))
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(count(batch.column(1).to_pylist()), pa.int64())], ["text_digest", "n_tokens"])

    return texts.select("text_digest", "text").mapInArrow(rows, CACHE_COLUMNS)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    try:
        rows = spark.read.schema(CACHE_COLUMNS).parquet(path)
    except AnalysisException:  # no entry has been stored yet
        rows = spark.createDataFrame([], CACHE_COLUMNS)
    return rows.groupBy("text_digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(documents: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row; adds missing texts to the cache."""
    spark = documents.sparkSession
    with open(tokenizer_path, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    spark.sparkContext.addFile(tokenizer_path)
    path = f"{cache_path.rstrip('/')}/{version}"
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "text_digest", F.unhex(F.sha2("text", 256)))
    # Copies meet in the map-side half of the aggregation, so none of them crowds a task.
    distinct = texts.groupBy("text_digest").agg(F.first("text").alias("text"))
    misses = distinct.join(_stored(spark, path), "text_digest", "left_anti")
    _encode(misses, os.path.basename(tokenizer_path)).write.mode("append").parquet(path)
    return texts.select("doc_id", "text_digest", F.octet_length("text").cast("long").alias("n_bytes")).join(
        _stored(spark, path), "text_digest", "left").drop("text_digest")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None,
                          cache_path: str | None = None) -> DataFrame:
    """Token counts of the corpus, with a flag for documents over ``TOKEN_LIMIT``.

    The tokenizer is by default the byte-level file in ``TOKENIZER_DIR``; without
    a ``cache_path`` the run fills a cache of its own.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    cache = cache_path or StageTables(spark, "token-counts").path("cache")
    return count_tokens(read_table(spark, data_dir, "documents"), path, cache).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT)
