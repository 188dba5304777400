"""Validating parser for raw CSV price export lines.

Each input row is one physical line of an export file with the header
``Timestamp,Open,High,Low,Close,Volume``.  Lines are parsed with built-in
string functions only (split, trim, regular expressions, casts), so the
parse runs inside whole-stage code generation on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.sources.tables import BAR_COLUMNS

# The export header, compared case-insensitively after removing spaces and a byte-order mark.
HEADER = "timestamp,open,high,low,close,volume"
# Spellings that mean "no value" in a field, compared case-insensitively.
MISSING_TOKENS = ("", "nan", "null", "na")
# An ASCII decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _missing(f: Column) -> Column:
    return F.lower(f).isin(*MISSING_TOKENS)


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``kind`` ('skip', 'valid' or 'invalid'), ``reason`` and the typed
    fields ``ts``, ``open`` … ``volume`` (null where missing or invalid)."""
    text = F.regexp_replace(F.col(line_col), r"\r\z", "")
    df = lines.withColumn("_text", text)
    t = F.col("_text")
    blank = F.regexp_like(t, F.lit(r"^\s*$"))
    header = F.lower(F.regexp_replace(F.regexp_replace(t, r"^\x{FEFF}", ""), " ", "")) == HEADER
    fields = F.transform(F.split(t, ",", -1), lambda f: F.trim(f))
    df = df.withColumns({"_blank": blank, "_header": header, "_f": fields})
    f = F.col("_f")
    n = F.size(f)
    field = lambda i: F.get(f, i)
    good = lambda x: _missing(x) | (F.regexp_like(x, F.lit(NUMBER_PATTERN))
                                    & (F.abs(x.try_cast("double")) < F.lit(float("inf"))))
    values = {c: F.when((n == 6) & ~_missing(field(i)) & good(field(i)), field(i).try_cast("double"))
              for i, c in enumerate(BAR_COLUMNS)}
    bad_field = F.filter(F.array(*[F.when(~good(field(i)), F.lit(c)) for i, c in enumerate(BAR_COLUMNS)]),
                         lambda x: x.isNotNull())
    reason = (F.when(n != 6, F.concat(F.lit("expected 6 fields, found "), n.cast("string")))
              .when(F.size(bad_field) > 0, F.concat(F.lit("malformed field: "), F.array_join(bad_field, ",")))
              .when(_missing(field(0)), F.lit("missing timestamp")))
    kind = (F.when(F.col("_blank") | F.col("_header"), F.lit("skip"))
            .when(reason.isNull(), F.lit("valid")).otherwise(F.lit("invalid")))
    return (df.withColumns({"kind": kind, "reason": F.when(kind == "invalid", reason)})
            .withColumns(values)
            .withColumn("ts", F.timestamp_seconds(F.col("ts")))
            .drop("_text", "_blank", "_header", "_f"))


def split_classified(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed minute rows, quarantined lines) from the output of ``classify_lines``."""
    rows = classified.filter(F.col("kind") == "valid").select("file_name", "line_no", *BAR_COLUMNS)
    quarantine = classified.filter(F.col("kind") == "invalid").select("file_name", "line_no", "line", "reason")
    return rows, quarantine


def parse_price_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed minute rows, quarantined lines) from raw export lines.

    Typed rows: file_name, line_no, ts, open, high, low, close, volume, one
    per valid line, repeats kept.  Quarantine: file_name, line_no, line and
    reason for every invalid line.  Blank and header lines are skipped.
    """
    return split_classified(classify_lines(lines))
