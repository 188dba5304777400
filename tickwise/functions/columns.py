"""Null-safe arithmetic and small column helpers.

Spark runs in ANSI mode, where ``/`` raises on a zero divisor.  Indicators
with a zero denominator are undefined, so they go through ``safe_div``,
which yields null instead, and NaN is folded to null so that "missing"
has a single representation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when a double value is null or NaN."""
    c = col_(c)
    return c.isNull() | F.isnan(c)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values pass through."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den, null when den is 0 or null; never NaN or infinite."""
    q = F.try_divide(col_(num), col_(den))
    return F.when(~F.isnan(q) & (F.abs(q) != F.lit(float("inf"))), q)


def model_label(c: str | Column) -> Column:
    """Canonical model family label: trimmed, lower case, without underscores."""
    return F.regexp_replace(F.lower(F.trim(col_(c))), "_", "")


def array_dot(a: str | Column, b: str | Column) -> Column:
    """Dot product of two equally long double arrays, evaluated in the JVM."""
    return F.aggregate(F.zip_with(col_(a), col_(b), lambda x, y: x * y),
                       F.lit(0.0), lambda acc, v: acc + v)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
