"""Corpus operators against plain Python versions on small rows, odd ones included.

All texts, labels and pages are made up for these tests.
"""

from __future__ import annotations

import datetime
import hashlib
import itertools
import os
import random
import re
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickwise.llm import (decontamination, ngram_join, quality_rules, source_mixing, suffix_array,
                          suffix_dedup, token_counts, toxicity, url_lists, warc_revisits)
from tickwise.llm.stored import StageTables

RNG = random.Random(3)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, leaks int"


def words(n: int) -> str:
    return " ".join(RNG.choice(("tha", "éon", "ing", "ber", "zu", "ción")) + str(RNG.randrange(300)) for _ in range(n))


LONG, ITEM = words(150), words(30)
TEXTS = [None, "", "  \n\t", "one", "One", "a b c", LONG, LONG, LONG.upper().replace("É", "é").replace("CIÓN", "ción"),
         LONG + " x1 x2", words(60) + " " + ITEM + " " + words(900), words(40) + LONG[:700] + words(40), "y" * 1300, "z " * 900,
         "# $\n# $\nplain words here\n", words(12), words(3000)]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns ``size`` and ``leaks`` clash with those that operators add; ids repeat and are missing."""
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, 1, "x", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, words(20), None, None, None, None, None), rows[6]], SCHEMA)


def shingles(text: str | None) -> frozenset:
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def test_quality_measures(docs):
    got = {r.doc_id: r for r in quality_rules.measure_quality(docs).collect()}
    for i, text in enumerate(TEXTS):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        again = {k + j for k in range(len(w) - 4) if seen[tuple(w[k:k + 5])] > 1 for j in range(5)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(w), sum(map(len, w)), len(again))
    assert got[14].n_dup_lines == 1 and got[14].n_symbols == 4 and got[15].kept and not got[0].kept


def test_archives_store_a_payload_once(spark):
    big = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 60
    rows = [(1, "http://a/1", big), (2, None, big), (2, None, big), (3, "http://a/3", None), (4, "x\ny", "s"), (5, "u", "s"), (None, "n", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    tables = StageTables(spark, "test")
    warc_revisits.write_archives(warc_revisits.with_record_types(pages, archive_bytes=2000), tables.path("a"))
    records = warc_revisits.resolve_revisits(warc_revisits.read_archives(spark, tables.path("a"))).collect()
    assert len(records) == len(rows)
    sha = lambda t: hashlib.sha1((t or "").encode()).hexdigest()
    html = {(r[0]): r[2] for r in rows}
    for r in records:
        assert r.payload_digest == sha(html[r.page_id]) and r.payload_bytes == len((html[r.page_id] or "").encode())
        assert (r.record_type, r.refers_to) == (("revisit", 2) if r.page_id == 1 else ("response", None))
    assert warc_revisits.with_record_types(pages.limit(0)).count() == 0


def test_toxic_clauses_are_learned(spark):
    rng = random.Random(1)
    text = lambda bad: " ".join([words(rng.randrange(5, 30)), *(["you grumblox" + rng.choice(("es", "", "ing"))] if bad else []), words(9)])
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = toxicity.learn_grammar(df, df.where("doc_id < 300").select("doc_id", "toxic"), StageTables(spark, "test"))
    scores = toxicity.score_toxicity(df.union(spark.createDataFrame([(None, None, None)], df.schema)), grammar).collect()
    assert all((r.score >= toxicity.TOXIC_FROM) == bool(r.toxic) for r in scores)
    assert toxicity.learn_grammar(df, df.limit(0).select("doc_id", "toxic"), StageTables(spark, "test")).stems.size == 0


def test_insults_of_a_language_with_few_toxic_labels_are_learned(spark):
    """The insults are made up; the second one stands in five labelled documents only."""
    insult = lambda i: "you grumblox" if i % 12 == 0 else "vous snarfelt" if i % 60 == 1 else ""
    rows = [(i, f"{words(12)} {insult(i)} {words(9)}", int(bool(insult(i)))) for i in range(360)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = toxicity.learn_grammar(df, df.where("doc_id < 300").select("doc_id", "toxic"), StageTables(spark, "test"))
    scores = toxicity.score_toxicity(df, grammar).collect()
    assert all((r.score >= toxicity.TOXIC_FROM) == bool(r.toxic) for r in scores)


def test_negated_insult_is_another_pattern():
    read = lambda *classes: toxicity.clause_pattern(__import__("functools").reduce(lambda s, c: toxicity.MACHINE[s, c], classes, 0))
    assert read(toxicity.TARGET, toxicity.INSULT) == 1 and read(toxicity.NEGATION, toxicity.INSULT) == 3
    assert read(toxicity.REPORT, toxicity.INSULT) == 4 and read(toxicity.THREAT) is None and read(toxicity.THREAT, toxicity.TARGET) == 2


def test_suffix_array_is_sorted():
    for n, letters in itertools.product((0, 1, 2, 7, 40), (b"a", b"ab", b"a\x00\xffz")):
        text = bytes(RNG.choice(letters) for _ in range(n))
        assert suffix_array.suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(range(n), key=lambda i: text[i:])


@pytest.mark.parametrize("largest_group", [500, 1])
def test_repeated_strings_go(spark, docs, monkeypatch, largest_group):
    monkeypatch.setattr(suffix_dedup, "GROUP_SEGMENTS", largest_group)
    rows, cut = suffix_dedup.remove_repeats(docs, StageTables(spark, "test"))
    got = sorted((r.n_bytes, r.n_removed or 0, r.kept_sha256 or r.text_sha256) for r in rows.join(cut, "text_key", "left").collect())
    raw = [(r.text or "").encode() for r in docs.collect()]
    seen = Counter(r[i:i + 400] for r in raw for i in range(len(r) - 399))
    want = []
    for r in raw:
        gone = {j for i in range(len(r) - 399) if seen[r[i:i + 400]] > 1 for j in range(i, i + 400)}
        want.append((len(r), len(gone), hashlib.sha256(bytes(b for i, b in enumerate(r) if i not in gone)).hexdigest()))
    assert got == sorted(want)


def test_mix_meets_targets(spark, docs):
    sizes = source_mixing.measure(docs.select("doc_id", "source", "text")).drop("text")
    mixed = source_mixing.mix_sources(sizes, sizes, StageTables(spark, "test")).toPandas()
    assert mixed["copies"].max() <= 3 and len(mixed) == docs.count()
    by_source = mixed.assign(taken=mixed["size"] * mixed["copies"]).groupby(mixed["source"].fillna("~"))
    assert abs(by_source["target"].first().sum() - mixed["size"].sum()) < 1e-6
    fit = source_mixing.fit_budget(np.array([3, 5, 100]), np.array([4, 4, 4]), 117)
    assert (fit * [3, 5, 100]).sum() == 117


def test_alike_documents_share_a_component(spark, docs):
    got = sorted((r.n_shingles, str(r.component_id)) for r in ngram_join.similar_groups(docs, StageTables(spark, "test")).collect())
    rows = [(r.doc_id, shingles(r.text)) for r in docs.collect()]
    label = list(range(len(rows)))
    for (i, (_, a)), (j, (_, b)) in itertools.combinations(enumerate(rows), 2):
        if a and b and 100 * len(a & b) >= 80 * len(a | b):
            label = [label[i] if x == label[j] else x for x in label]
    name = {x: min((d for (d, _), y in zip(rows, label) if y == x and d is not None), default=None) for x in label}
    assert got == sorted((len(s), str(name[x])) for (_, s), x in zip(rows, label))


def test_token_cache_encodes_each_text_once(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER)
    cache = StageTables(spark, "test").path("cache")
    first = token_counts.count_tokens(docs, path, cache).toPandas()
    again = token_counts.count_tokens(docs, path, cache).toPandas()
    stored = spark.read.option("recursiveFileLookup", True).parquet(cache)
    assert stored.count() == docs.fillna("", "text").select("text").distinct().count()
    assert sorted(first.n_tokens) == sorted(again.n_tokens)
    tokenizer, count = Tokenizer.from_file(path), token_counts.load_counter(path)
    odd = [*(t or "" for t in TEXTS), "a <|endoftext|> b", "\u0085 x　", "👩‍👩 １２"]
    odd += [" " * 1_000_000 + "x", "\n" * 1_000_000]
    assert count(odd) == [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in odd]


def test_items_are_found_in_long_documents(spark, docs):
    items = spark.createDataFrame([(1, ITEM), (2, words(30)), (3, None), (4, "one")], "item_id long, text string")
    flagged = decontamination.flag_leaks(docs, items)
    assert flagged.columns[-1] == "leaks" and flagged.count() == docs.count()
    found = {(r.doc_id, x.item_id) for r in flagged.collect() for x in r.leaks}
    assert found == {(10, 1), (3, 4), (4, 4)}


def test_lists_apply_as_of_the_fetch_date(spark):
    day = lambda d: datetime.date(2024, 1, d)
    changes = spark.createDataFrame([("spam", "b.org", "add", day(3)), ("spam", "b.org", "remove", day(5)), ("spam", "b.org", "add", day(5)),
                                     ("ads", "A.b.org", "add", day(4)), ("ads", None, "add", day(1))],
                                    "list_name string, domain string, action string, changed_on date")
    at = lambda d: datetime.datetime(2024, 1, d, 23)
    captures = spark.createDataFrame([(1, "http://a.b.org/x", at(2)), (2, "http://a.b.org", at(3)), (3, "https://u@A.B.org:80/", at(4)),
                                      (4, "http://ab.org", at(4)), (5, None, at(4)), (6, "http://a.b.org", None), (7, "http://a.b.org", at(5))],
                                     "page_id long, url string, fetched_at timestamp")
    expected = {1: [], 2: ["spam"], 3: ["ads", "spam"], 4: [], 5: [], 6: [], 7: ["ads"]}
    judged = url_lists.filter_captures(captures.withColumn("listed_by", F.lit("x")), changes)
    for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = {r.page_id: r.listed_by for r in judged.collect()}
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == expected


def test_no_words_at_all(spark):
    assert ngram_join.shingle_sets(pa.array([None, ""], pa.string())) is not None
    none = spark.createDataFrame([], SCHEMA)
    assert ngram_join.similar_groups(none, StageTables(spark, "test")).count() == 0
    assert suffix_dedup.remove_repeats(none, StageTables(spark, "test"))[1].count() == 0


def test_stored_tables_can_free_their_shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    kept = lambda: {f for d in folders for f in Path(d.getPath()).rglob("shuffle_*.data")}
    before = kept()
    table = StageTables(spark, "test").cut(spark.range(1000).repartition(3, "id"), "freed", free_shuffles=True)
    until = time.time() + 20
    while kept() - before and time.time() < until:
        time.sleep(0.2)
    assert not kept() - before
    assert table.count() == 1000
