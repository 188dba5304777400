"""Ingest of raw CSV price exports into typed minute rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.session import cut_lineage
from tickwise.sources import read_price_files
from tickwise.sources.csv_lines import classify_lines, split_classified
from tickwise.sources.sinks import output_location, write_and_read, write_table

_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _good(x: str) -> str:
    return (f"(lower({x}) IN ('', 'nan', 'null', 'na') OR "
            f"(regexp_matches({x}, {_NUM}) AND isfinite(TRY_CAST({x} AS DOUBLE))))")


def _val(i: int) -> str:
    x = f"f[{i + 1}]"
    return f"CASE WHEN lower({x}) IN ('', 'nan', 'null', 'na') THEN NULL ELSE CAST({x} AS DOUBLE) END"


# Valid export lines as typed minute rows.
CSV_PRICE_INGEST_SQL = f"""
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS t FROM price_files),
c AS (SELECT *, list_transform(string_split(t, ','), lambda x: trim(x, ' ')) AS f,
             regexp_matches(t, '^\\s*$') AS blank,
             lower(replace(regexp_replace(t, '^\\x{{FEFF}}', ''), ' ', '')) = 'timestamp,open,high,low,close,volume' AS hdr
      FROM l),
v AS (SELECT * FROM c
      WHERE NOT blank AND NOT hdr AND len(f) = 6
        AND {' AND '.join(_good(f'f[{i}]') for i in range(1, 7))}
        AND lower(f[1]) NOT IN ('', 'nan', 'null', 'na'))
SELECT file_name, line_no,
       make_timestamp(CAST(trunc(CAST(f[1] AS DOUBLE) * 1000000) AS BIGINT)) AS ts,
       {_val(1)} AS open, {_val(2)} AS high, {_val(3)} AS low, {_val(4)} AS close, {_val(5)} AS volume
FROM v
"""


def csv_price_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parses every export line; writes typed rows and the quarantine; returns the typed rows."""
    lines = read_price_files(spark, data_dir)
    classified = cut_lineage(classify_lines(lines), "price_lines")
    rows, quarantine = split_classified(classified)
    write_table(quarantine, output_location(spark, "price_quarantine", data_dir), replace="all")
    return write_and_read(rows, output_location(spark, "price_minutes", data_dir), replace="all")
