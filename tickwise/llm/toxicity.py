"""Scores documents for toxicity with a weighted grammar over clauses.

Five small transducers read the words of a clause: one marks insults, one
threats, one a target of address, one negation and one reported speech.  They
are composed into a single machine whose state after the last word names the
pattern of the clause.  A document's score sums the weights of its patterns.

Insults are not a fixed list.  Word stems that occur far more often in
documents labelled toxic, and in too many different contexts for chance, are
learned from a sample of at most ``SAMPLE_ROWS`` labelled documents, as are the
weights of the patterns.  How many contexts that takes follows from the share of
toxic labels, so a language with few of them is learned too.  The scores of all
documents come from their texts alone.

Null, blank and harmless texts get the same low score.  Labels that are null or
name no document are ignored; of several labels of one document the highest
counts.  Without any toxic label only the built-in threats are recognised.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.stored import StageTables, read_table
from tickwise.llm.wordhash import SpanHasher, text_chunks, word_spans

SAMPLE_ROWS = 20_000
TOXIC_FROM = 0.3
STEM_BYTES = (4, 5, 6, 7, 8)
LEAST_ODDS = 50.0
# A harmless stem stands so one-sidedly in toxic documents at most this often.
MOST_CHANCE = 2e-4

# Word classes of the grammar in English, German, French and Spanish.
THREATS = "kill murder strangle töte umbringen erwürge tuer étrangler matar matarte"
TARGETS = "you your yourself du dich dir ihr euch tu toi vous te ti usted vosotros"
NEGATIONS = "not never isn't aren't don't nicht kein keine nie pas jamais nunca jamás"
REPORTS = "said says wrote called quoted sagte schrieb zitierte dit écrit dijo escribió citó"
LETTERS_PART = np.array([not (b >= 128 or b == 39 or chr(b).isalnum()) for b in range(256)])
CLAUSE_ENDS = np.isin(np.arange(256), list(b".!?;:\n"))

INSULT, THREAT, TARGET, NEGATION, REPORT = 1, 2, 4, 8, 16
NEGATED, REPORTED = 32, 64

# Each transducer: word class read -> (marks that must stand before it, mark it writes).
TRANSDUCERS = (
    {INSULT: (0, INSULT)},
    {THREAT: (0, THREAT)},
    {TARGET: (0, TARGET)},
    {NEGATION: (0, NEGATION), INSULT: (NEGATION, NEGATED), THREAT: (NEGATION, NEGATED)},
    {REPORT: (0, REPORT), INSULT: (REPORT, REPORTED), THREAT: (REPORT, REPORTED)},
)
PATTERNS = ("insult", "insult at a target", "threat at a target", "negated", "reported")
# Weights before any label is seen; the fit moves them as far as the labels warrant.
PRIOR = np.array([-3.0, 3.0, 3.0, 4.0, 0.5, 0.5])


def compose(transducers: Sequence[dict[int, tuple[int, int]]]) -> dict[tuple[int, int], int]:
    """One machine ``(state, word class) -> state`` that runs all transducers side by side."""
    machine, todo = {}, [0]
    while todo:
        state = todo.pop()
        for word in (INSULT, THREAT, TARGET, NEGATION, REPORT):
            if (state, word) not in machine:
                after = state
                for arcs in transducers:
                    needed, mark = arcs.get(word, (0, 0))
                    if state & needed == needed:
                        after |= mark
                machine[state, word] = after
                todo.append(after)
    return machine


def clause_pattern(state: int) -> int | None:
    """Index in ``PATTERNS`` of a clause that ends in ``state``; None if it matches nothing."""
    if not (state & INSULT or state & THREAT and state & TARGET):
        return None
    if state & NEGATED:
        return 3
    if state & REPORTED:
        return 4
    return 2 if state & THREAT and state & TARGET else 1 if state & TARGET else 0


MACHINE = compose(TRANSDUCERS)


def _hash_words(words: str) -> np.ndarray:
    data = np.frombuffer(words.encode(), np.uint8)
    return SpanHasher(data)(*word_spans(data, np.array([0, len(data)]), LETTERS_PART))


@dataclass
class ToxicGrammar:
    """Learned insult stems (hashes) and pattern weights, the first being the bias."""

    stems: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    weights: np.ndarray = field(default_factory=PRIOR.copy)

    def __post_init__(self) -> None:
        self.classes = {h: c for c, words in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS))
                        for h in _hash_words(words).tolist()}
        self.known = np.array(sorted(self.classes), np.uint64)
        self.threats = np.sort(_hash_words(THREATS))

    def patterns(self, column: pa.Array) -> np.ndarray:
        """How many clauses of each text match each pattern."""
        counts = np.zeros((len(column), len(PATTERNS)))
        for first, data, bounds in text_chunks(column):
            if not len(data):
                continue
            start, stop = word_spans(data, bounds, LETTERS_PART)
            hasher = SpanHasher(data)
            insult = np.zeros(len(start), bool)
            for size in STEM_BYTES:
                long = np.flatnonzero(stop - start >= size)
                insult[long[_among(hasher(start[long], start[long] + size), self.stems)]] = True
            words = hasher(start, stop)
            events = np.flatnonzero(insult | _among(words, self.threats))
            if not len(events):
                continue
            ends = CLAUSE_ENDS[data]
            ends[bounds[1:][bounds[1:] > bounds[:-1]] - 1] = True
            clause = np.cumsum(ends)[start]
            for number in np.unique(clause[events]).tolist():
                state, a = 0, int(np.searchsorted(clause, number))
                for i in range(a, int(np.searchsorted(clause, number, "right"))):
                    word = INSULT if insult[i] else self.classes.get(int(words[i]))
                    if word:
                        state = MACHINE[state, word]
                if (pattern := clause_pattern(state)) is not None:
                    counts[first + np.searchsorted(bounds, start[a], "right") - 1, pattern] += 1
        return counts

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Probability of the toxic label from pattern counts."""
        return 1 / (1 + np.exp(-(self.weights[0] + np.log1p(counts) @ self.weights[1:])))


def _among(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted table."""
    if not len(table):
        return np.zeros(len(values), bool)
    maybe = np.zeros(1 << 20, bool)
    maybe[table >> np.uint64(44)] = True
    out = maybe[values >> np.uint64(44)]
    some = np.flatnonzero(out)
    out[some] = table[np.minimum(np.searchsorted(table, values[some]), len(table) - 1)] == values[some]
    return out


def _stem_rows(sample: DataFrame) -> DataFrame:
    """``stem``, ``toxic`` and ``context`` of every word stem of the sample, once per text.

    ``context`` hashes the words on both sides, so that copies of one text count once.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.array(batch.column(1))
            for first, data, bounds in text_chunks(batch.column(0)):
                if not len(data):
                    continue
                start, stop = word_spans(data, bounds, LETTERS_PART)
                hasher = SpanHasher(data)
                words = np.concatenate([[0], hasher(start, stop), [0]]).astype(np.uint64)
                around = words[:-2] * np.uint64(3) + words[2:] * np.uint64(5)
                owner = first + np.searchsorted(bounds, start, "right") - 1
                for size in STEM_BYTES:
                    long = np.flatnonzero(stop - start >= size)
                    stems = hasher(start[long], start[long] + size)
                    _, at = np.unique(stems ^ (owner[long].astype(np.uint64) << np.uint64(40)), return_index=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(stems[at].view(np.int64)), pa.array(labels[owner[long[at]]], pa.int32()),
                         pa.array(around[long[at]].view(np.int64))], ["stem", "toxic", "context"])

    return sample.select("text", "toxic").mapInArrow(rows, "stem long, toxic int, context long")


def insult_stems(sample: DataFrame, n_toxic: int, n_clean: int) -> DataFrame:
    """``stem`` of every word stem that marks toxic documents of the sample.

    Its odds must be ``LEAST_ODDS`` times those of any document, and its split
    into toxic contexts and clean documents too uneven for ``MOST_CHANCE``, by
    the Chernoff bound on a draw at the sample's share of toxic documents.
    """
    tallies = _stem_rows(sample).groupBy("stem").agg(
        F.countDistinct(F.when(F.col("toxic") == 1, F.col("context"))).alias("toxic"),
        F.count(F.when(F.col("toxic") == 0, 1)).alias("clean")).where("toxic > 0")
    toxic, clean, share = F.col("toxic"), F.col("clean"), n_toxic / (n_toxic + n_clean)
    odds = (toxic + 0.5) * float(n_clean or 1) / ((clean + 0.5) * float(n_toxic))
    evidence = toxic * F.log(toxic / ((toxic + clean) * share)) + F.when(
        clean > 0, clean * F.log(clean / ((toxic + clean) * (1 - share)))).otherwise(0.0)
    return tallies.where((odds >= LEAST_ODDS) & (evidence >= -np.log(MOST_CHANCE))).select("stem")


def learn_grammar(documents: DataFrame, labels: DataFrame, tables: StageTables) -> ToxicGrammar:
    """Insult stems and pattern weights from labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); ``documents`` has ``doc_id`` and ``text``.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS))
    sample = tables.cut(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                        .select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int")), "sample")
    n_toxic, n_clean = sample.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not n_toxic:
        return ToxicGrammar()
    learned = [r.stem for r in insult_stems(sample, n_toxic, n_clean).collect()]
    grammar = ToxicGrammar(np.sort(np.array(learned, np.int64).view(np.uint64)))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = grammar.patterns(batch.column(0)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(list(counts), pa.list_(pa.int64()))], ["toxic", "counts"])

    seen = sample.mapInArrow(rows, "toxic int, counts array<long>").groupBy("toxic", "counts").count().collect()
    counts = np.array([r.counts for r in seen], float)
    grammar.weights = fit_weights(counts, np.array([r.toxic for r in seen]), np.array([r["count"] for r in seen]))
    return grammar


def fit_weights(counts: np.ndarray, toxic: np.ndarray, rows: np.ndarray, prior_rows: float = 2.0) -> np.ndarray:
    """Logistic weights of bias and patterns by Newton's method, drawn towards ``PRIOR``."""
    x = np.column_stack([np.ones(len(counts)), np.log1p(counts)])
    weights = PRIOR.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (rows * (toxic - p)) - prior_rows * (weights - PRIOR)
        step = np.linalg.solve((x * (rows * p * (1 - p))[:, None]).T @ x + prior_rows * np.eye(len(PRIOR)), slope)
        weights = weights + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return weights


def score_toxicity(documents: DataFrame, grammar: ToxicGrammar, keep: Sequence[str] | None = None) -> DataFrame:
    """``documents`` with ``score``; ``keep`` names the columns to return, by default all."""
    kept = [c for c in (keep or documents.columns) if c != "score"]
    source = documents.select(*dict.fromkeys([*kept, "text"]))
    shared = documents.sparkSession.sparkContext.broadcast(grammar)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(shared.value.patterns(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores)], [*kept, "score"])

    schema = source.select(*kept, F.lit(0.0).alias("score")).schema
    return source.mapInArrow(rows, schema)


def toxicity_of(text: str, grammar: ToxicGrammar, spark: SparkSession) -> Column:
    """The score of a text column as an expression, for filters that leave all columns as they are."""
    shared = spark.sparkContext.broadcast(grammar)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(shared.value.patterns(texts)))

    return score(text)


def held_out() -> F.Column:
    """Documents whose labels are never learned from: a quarter, by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    grammar = learn_grammar(documents, read_table(spark, data_dir, "labels").where(~held_out()), StageTables(spark, "toxicity"))
    return score_toxicity(documents, grammar, ["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
