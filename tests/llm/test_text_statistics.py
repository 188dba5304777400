"""Spelling variants, collocations and line dedup against plain Python versions.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from tickwise.llm import collocations, line_dedup, spelling_variants
from tickwise.llm.stored import StageTables

RNG = random.Random(11)
SCHEMA = "doc_id long, text string, lang string, word string, n int, keep string, score int"


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sentence(n: int, kinds: int) -> str:
    return "".join(RNG.choice(("tha", "Éon", "ing", "ber")) * (1 + i % 2) + str(i % 3) * (i % 5 == 0) + RNG.choice((" ", " ", " ", ", ", "\n"))
                   for i in (RNG.randrange(kinds) for _ in range(n)))


PASSAGE = " ".join(f"w{i}" for i in range(40))
TEXTS = [None, "", " \n\t\n", "A line that many hold\nshort\n  a LINE that many hold \t", "a line that many hold\nA line that many hold\nown line here",
         "éèàùâêîôûç\nÉèàùâêîôûç\néèàùâêîôûç", *[PASSAGE + f". tail {i}" for i in range(12)], "so so so so so so so so so so so so so",
         *[sentence(400, 12) for _ in range(6)], sentence(9000, 40), "x" * 3000 + " " + "x" * 2999 + "y",
         "x" * 3000 + " " + "x" * 2999 + "y"]


@pytest.fixture(scope="module")
def docs(spark):
    """Extra columns share names with those that operators add; ids and rows repeat, some ids are missing."""
    rows = [(i, t, ("en", "de", None)[i % 3], "x", 7, "x", 1) for i, t in enumerate(TEXTS)]
    rows += [rows[4], rows[20], (4, "own line here\nanother text under the same id", "en", None, None, None, None),
             (None, "own line here\na line without an id", None, None, None, None, None),
             (None, "a line without an id\nA Line that many hold", None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA), rows


def test_lines_stay_in_the_first_document(spark, docs):
    frame, rows = docs
    last, blanks, first = 1 << 60, b" \t\n\v\f\r", {}
    for i, text, *_ in rows:
        for line in (text or "").encode().split(b"\n"):
            key, owner = line.strip(blanks).lower(), last if i is None else i
            first[key] = min(first.get(key, last), owner)
    expected = Counter()
    for i, text in {(i, text or "") for i, text, *_ in rows}:
        lines = text.split("\n")
        kept = [x for x in lines if len((key := x.encode().strip(blanks).lower()).decode()) < 10 or first[key] == (last if i is None else i)]
        expected[(i, len(lines), len(lines) - len(kept), "\n".join(kept))] += 1
    maps = line_dedup.kept_line_bitmaps(frame, StageTables(spark, "test-lines")).collect()
    text_of = {(i, hashlib.sha256((t or "").encode()).digest()[:16]): t for i, t, *_ in rows}
    got = Counter((r.doc_id, r.n_lines, r.n_dropped, line_dedup.keep_lines(text_of[r.doc_id, bytes(r.text_key)], r.keep)) for r in maps)
    assert got == expected


def test_a_key_over_many_partitions(spark):
    rows = [(i, "the same line everywhere\n" * 3 + f"line number {i} is unlike others") for i in range(300)]
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        maps = line_dedup.kept_line_bitmaps(spark.createDataFrame(rows, "doc_id long, text string"), StageTables(spark, "test-hot")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert {r.doc_id: r.n_dropped for r in maps} == {i: 3 * (i > 0) for i in range(300)}


def test_collocations(spark, docs):
    frame, rows = docs
    counts, expected = defaultdict(Counter), {}
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        inside = {part for p, a in frequent.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]}
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                expected[lang, " ".join(p)] = (a, f[p[:k]], f[p[k:]], score)
    got = collocations.score_phrases(frame, StageTables(spark, "test-phrases")).collect()
    assert len(got) == len(expected) > 100
    assert {(r.lang, r.phrase): (r.a, r.l, r.r, r.score) for r in got} == expected


def test_scores_of_large_counts_are_exact(spark):
    a, l, r = 123_456_789_012_345, 223_456_789_012_347, 323_456_789_012_349
    frame = spark.createDataFrame([(a, l, r)], "a long, l long, r long")
    got = frame.selectExpr(f"{collocations.cut_score('a', 'l', 'r')} as score").first().score
    assert got == 1_000_000 * a * a // (l * r)


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k + 1:] == b[k:])


def test_near_words_forms_and_roots(spark):
    stems = ["".join(RNG.choice("abé") for _ in range(RNG.randrange(6, 10))) for _ in range(150)]
    counts = {w: RNG.choice((5, 5, 30, 200, 5000)) for w in stems + [w[::-1] for w in stems[:40]] + ["abccba", "abcba", "abcccba", "x" * 3000, "x" * 3001]}
    got = spelling_variants.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"), StageTables(spark, "test-trie"))
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(((-counts[v], v) for v in near[w]), default=(0, None)) for w in counts}
    form = {w: v if -n >= 5 * counts[w] else None for w, (n, v) in form.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    assert {tuple(r) for r in got.collect()} == {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_slips_are_counted_at_their_new_spelling(spark, docs):
    frame, rows = docs
    expected = Counter()
    for i, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            h = zlib.crc32(f"{'' if i is None else i}:{lower(run)}".encode())
            at = h % len(run) if h % 7 == 0 else None
            expected[lower(run) if at is None else lower(run)[:at] + lower(run)[at + 1:]] += 1
    assert {r.word: r.n for r in spelling_variants.count_words(frame, 7).collect()} == expected


def test_empty_tables(spark, docs):
    none = docs[0].limit(0)
    assert line_dedup.kept_line_bitmaps(none, StageTables(spark, "test-none")).count() == 0
    assert collocations.score_phrases(none, StageTables(spark, "test-none")).count() == 0
    words = spelling_variants.count_words(none)
    assert spelling_variants.group_variants(words, StageTables(spark, "test-none")).count() == 0
