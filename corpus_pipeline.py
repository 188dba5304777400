"""Prepares a corpus for language-model training in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that go
on, with the columns they came with; the last adds how often each document is
taken, in columns that replace any of their names.  Further columns may have any
name that does not begin with an underscore.  ``run`` writes every stage's result to the shared folder and reads it
back for the next one.

Rows without an id pass the stages like others, except that the grouping stage
compares them by exact text only.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import decontamination, ngram_join, source_mixing, suffix_dedup, toxicity
from tickwise.llm.stored import StageTables, read_table, text_key

# Shortest repeated string that is cut: fifty words of running text are longer.
REPEATED_BYTES = 200
# What the last stage adds.
MIX_COLUMNS = ["size", "source_size", "target", "copies"]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose clauses mark them as toxic."""
    labels = read_table(spark, data_dir, "labels").where(~toxicity.held_out())
    grammar = toxicity.learn_grammar(docs, labels, StageTables(spark, "toxicity"))
    return docs.where(toxicity.toxicity_of("text", grammar, spark) < toxicity.TOXIC_FROM)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of alike documents."""
    groups = ngram_join.similar_groups(docs, StageTables(spark, "alike"))
    first = groups.select(F.col("component_id").alias("doc_id")).dropna().distinct()
    once = docs.withColumn("_text", text_key("text"))
    named = once.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "_text"])
    unnamed = once.where("doc_id is null").dropDuplicates(["_text"])
    return named.unionByName(unnamed).select(*docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts strings of ``REPEATED_BYTES`` that occur more than once; documents that lose all their words go."""
    _, cut = suffix_dedup.remove_repeats(docs, StageTables(spark, "repeats"), length=REPEATED_BYTES, with_text=True)
    joined = docs.withColumn("_text", text_key("text")).join(
        cut.select(F.col("text_key").alias("_text"), F.col("kept_text").alias("_kept")), "_text", "left")
    rest = joined.where(F.col("_kept").isNull() | F.col("_kept").rlike(r"[^\x20\x09-\x0D]"))
    shorter = rest.withColumn("text", F.coalesce("_kept", "text"))
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.when(F.col("_kept").isNull(), F.col("n_chars"))
                                     .otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return shorter.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the documents that the source mix takes, with ``size``, ``source_size``, ``target`` and ``copies``."""
    tables = StageTables(spark, "mixing")
    sizes = tables.cut(source_mixing.measure(docs.select("doc_id", "source", "text")).drop("text"), "sizes")
    own = F.struct(*[c for c in docs.columns if c not in MIX_COLUMNS]).alias("document")
    measured = source_mixing.measure(docs.select("doc_id", "source", "text", own)).drop("text")
    return source_mixing.mix_sources(measured, sizes, tables).where("copies > 0").select("document.*", *MIX_COLUMNS)


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_each_group),
    ("repeated strings", cut_repeated_strings),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_targets),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    tables = StageTables(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = tables.cut(stage(spark, docs, data_dir), str(number), free_shuffles=True)
        tables.drop(str(number - 1))
    return docs
