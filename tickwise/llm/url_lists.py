"""Checks page captures against dated URL lists as they stood at fetch time.

List changes (a host is added to or removed from a list on a date) become
validity intervals.  Each host and fetch date that occurs among the captures
is compared once with the intervals of the host and its parent domains; the
findings are then joined back to every capture.

An entry holds from its date until the day before the host's next change on
that list; of several changes on one date a removal wins.  Rows with a null in
any column of a list change are void.  Captures whose address has no host, or
whose fetch time is null, match nothing and are kept.  Repeated captures are
judged alike.  Dates are in UTC, whatever the session's time zone.  Further
columns are carried through, except that ``listed_by`` and ``kept`` are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import utc_date

HOST = r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:\s]+)"
LONGEST_HOST = 253


def url_host(url: Column) -> Column:
    """Host of an absolute address in lower case; null without a valid one."""
    host = F.lower(F.rtrim(F.regexp_extract(url, HOST, 1), F.lit(".")))
    return F.when(F.length(host).between(1, LONGEST_HOST), host)


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``list_name``, ``domain``, ``valid_from`` and ``valid_to`` (exclusive, null if open).

    ``changes`` has ``list_name``, ``domain``, ``action`` (add or remove) and ``changed_on``.
    """
    dated = (changes.select("list_name", F.lower("domain").alias("domain"), "action", "changed_on").dropna()
             .groupBy("list_name", "domain", "changed_on").agg(F.max("action").alias("action")))
    by_date = Window.partitionBy("list_name", "domain").orderBy("changed_on")
    return (dated.withColumn("valid_to", F.lead("changed_on").over(by_date)).where("action = 'add'")
            .select("list_name", "domain", F.col("changed_on").alias("valid_from"), "valid_to"))


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` with ``listed_by``, the sorted lists active at ``fetched_at``, and ``kept``."""
    placed = captures.drop("listed_by", "kept").withColumns({"_host": url_host(F.col("url")), "_day": utc_date(F.col("fetched_at"))})
    labels = F.split("_host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    visits = placed.select("_host", "_day").dropna().distinct().withColumn("domain", F.explode(domains))
    active = (F.col("_day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("_day") < F.col("valid_to")))
    findings = (visits.join(validity_intervals(changes), "domain").where(active)
                .groupBy("_host", "_day").agg(F.sort_array(F.collect_set("list_name")).alias("listed_by")))
    return (placed.join(findings, ["_host", "_day"], "left").drop("_host", "_day")
            .withColumn("listed_by", F.coalesce("listed_by", F.array().cast("array<string>")))
            .withColumn("kept", F.size("listed_by") == 0))
