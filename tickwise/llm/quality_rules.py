"""Document quality rules as one native Spark projection.

A rule bounds one measure of a text from below, above or both.  The table of
rules is compiled into a single boolean column next to the measures, so the
whole evaluation stays inside Spark's own expressions.

Texts are cut into words at runs of space and the control characters 9 to 13.
A null or blank text has no words, all its measures are 0 and it is not kept.
Repeated rows are judged alike; other columns of the input are not read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.stored import read_table

GAPS = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "is", "in", "a", "for",
    "der", "die", "das", "und", "in", "zu", "den", "von", "ist", "mit", "ein", "nicht",
    "le", "la", "les", "de", "des", "et", "un", "une", "est", "que", "pour", "dans",
    "el", "los", "las", "y", "en", "que", "del", "se", "por", "con", "no", "una",
)


@dataclass(frozen=True)
class Rule:
    """Keeps texts whose ``measure`` lies between the given bounds."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


# Bounds in common use for web text: length, word length, symbols, function words, lines.
RULES = (
    Rule("length", "n_words", 10, 100_000),
    Rule("word_length", "mean_word_chars", 2, 12),
    Rule("symbols", "symbol_ratio", None, 0.2),
    Rule("stop_words", "stop_word_ratio", 0.02, None),
    Rule("repeated_lines", "dup_line_ratio", None, 0.5),
    Rule("upper_case", "shout_ratio", None, 0.3),
)


def compile_rules(rules: tuple[Rule, ...]) -> Column:
    """One boolean column: every rule's measure lies within its bounds."""
    tests = [F.lit(True)]
    for rule in rules:
        if rule.least is not None:
            tests.append(F.col(rule.measure) >= rule.least)
        if rule.most is not None:
            tests.append(F.col(rule.measure) <= rule.most)
    verdict = tests[0]
    for test in tests[1:]:
        verdict = verdict & test
    return verdict


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur at least twice in the array of window hashes."""
    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(sorted_pairs: Column) -> Column:
        again = F.filter(sorted_pairs, lambda p, k: (
            F.get(sorted_pairs, k - 1)["h"].eqNullSafe(p["h"]) | F.get(sorted_pairs, k + 1)["h"].eqNullSafe(p["h"])))
        places = F.sort_array(F.transform(again, lambda p: p["i"]))
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(places, start, lambda a, i: F.struct(
            (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])

    return F.get(F.transform(F.array(pairs), covered), F.lit(0))


def measure_quality(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` with the measures of its text, ``base_failed`` and ``kept``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = documents.select("doc_id", text.alias("text")).select(
        "doc_id", "text",
        F.array_remove(F.split("text", GAPS), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    counted = words.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.regexp_count("text", F.lit(r"[A-ZÀ-Þ]{2}")).cast("long").alias("n_upper_pairs"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(*sorted(set(STOP_WORDS))))).cast("long").alias("n_stop_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windowed = counted.withColumn("windows", F.when(F.size("hashes") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("hashes") - WINDOW),
        lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]))))
    # Only texts with a repeated window pay for sorting their windows.
    repeats = windowed.drop("hashes").withColumn("n_repeat_words", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"), _repeated_words(F.col("windows")))
        .otherwise(F.lit(0)).cast("long"))

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    rated = repeats.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("word_chars", "n_words").alias("mean_word_chars"),
        share("n_symbols", "n_words").alias("symbol_ratio"),
        # One more than found, so that a short text without any still passes.
        F.coalesce(F.try_divide(F.col("n_stop_words") + 1, F.col("n_words")), F.lit(0.0)).alias("stop_word_ratio"),
        share("n_dup_lines", "n_lines").alias("dup_line_ratio"),
        (2 * share("n_upper_pairs", "word_chars")).alias("shout_ratio"),
        ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed"))
    return rated.withColumn("kept", ~F.col("base_failed") & compile_rules(rules))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document of the corpus."""
    return measure_quality(read_table(spark, data_dir, "documents"))
