"""The corpus pipeline on a small corpus with further columns, odd rows and an empty table."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from tickwise.llm import toxicity

CLASHES = ("score", "leaks", "kept_text", "pick", "n")


def test_stages_keep_columns_and_clean_documents(spark, sf_medium):
    documents = spark.read.parquet(f"{sf_medium}/documents.parquet")
    docs = documents.select("*", *[F.concat(F.lit(f"{c} of "), F.col("doc_id").cast("string")).alias(c) for c in CLASHES], F.lit("x").alias("target"))
    counts = [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        after = stage(spark, docs, sf_medium)
        kept = [c for c in docs.columns if c != "target"]
        last = number == len(corpus_pipeline.STAGES) - 1
        assert after.columns == ([*kept, *corpus_pipeline.MIX_COLUMNS] if last else docs.columns)
        docs = corpus_pipeline.StageTables(spark, "test-pipeline").cut(after, "docs")
        assert docs.where(" or ".join(f"{c} <> concat('{c} of ', doc_id)" for c in CLASHES)).isEmpty()
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] // 2


def test_toxicity_stage_follows_the_scores(spark, sf_medium):
    docs, labels = (spark.read.parquet(f"{sf_medium}/{name}.parquet") for name in ("documents", "labels"))
    grammar = toxicity.learn_grammar(docs, labels.where(~toxicity.held_out()), corpus_pipeline.StageTables(spark, "test-toxicity"))
    clean = toxicity.score_toxicity(docs, grammar).where(F.col("score") < toxicity.TOXIC_FROM)
    ids = lambda df: sorted(r.doc_id for r in df.select("doc_id").collect())
    kept = ids(corpus_pipeline.drop_toxic(spark, docs, sf_medium))
    assert kept == ids(clean)
    dropped = labels.where(~F.col("doc_id").isin(kept)).agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    assert dropped[0] > 10 * dropped[1]


def test_passages_of_over_fifty_words_are_cut(spark, sf_small):
    # Texts made up for the test; the shared passage has 51 words and 305 bytes.
    passage = " ".join(f"xy{i:03}" for i in range(51))
    own = lambda name: " ".join(f"{name}{i:03}{name}" for i in range(80))
    rows = [(0, f"{own('ab')} {passage} {own('ef')}"), (1, f"{own('cd')} {passage} {own('gh')}"), (2, own("ij"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    after = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_strings(spark, docs, sf_small).collect()}
    assert after == {k: text.replace(f" {passage} ", "") for k, text in rows}


def test_empty_corpus(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf_small)
    assert docs.count() == 0
