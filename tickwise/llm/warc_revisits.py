"""WARC archives in which a payload is stored once and later copies refer to it.

Payload digests are shuffled without the payloads; the capture with the
largest id of each digest stays a ``response`` and the others become
``revisit`` records that name it.  Archives are written by Spark's own writer,
so a lost executor costs one part file, and are read back by following each
record's Content-Length.

Null payloads are empty.  Payloads under ``least_bytes`` are always stored.
Rows that repeat both the id and the payload of a response are responses too,
and a row without an id is never replaced by a reference.  An empty table
gives archives without records.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.stored import StageTables, read_table

LEAST_BYTES = 1000
GZIP = b"\x1f\x8b"
ARCHIVE_BYTES = 16 << 20
RECORD_TYPES = ("page_id long, url string, record_type string, payload_digest string,"
                " payload_bytes long, refers_to long, payload binary")


def find_revisits(captures: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``page_id``, ``payload_digest`` and ``refers_to`` of every capture stored elsewhere.

    ``captures`` has ``page_id``, ``payload_digest`` and ``payload_bytes``.
    """
    headers = captures.where(F.col("payload_bytes") >= least_bytes).select("page_id", "payload_digest")
    originals = (headers.groupBy("payload_digest")
                 .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
                 .where("n > 1").drop("n"))
    return (headers.join(originals, "payload_digest").where("page_id < refers_to")
            .groupBy("page_id", "payload_digest").agg(F.max("refers_to").alias("refers_to")))


def with_record_types(pages: DataFrame, least_bytes: int = LEAST_BYTES, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Each page with its record type; revisits carry no payload.

    The payloads are joined by page id, not by digest alone, so a group of copies
    spreads over all tasks.  They are shuffled once, into partitions of about
    ``archive_bytes`` that can be written as they are.
    """
    total = pages.agg(F.sum(F.octet_length("html") + 500)).first()[0] or 0
    parts = total // archive_bytes + 1
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    captures = pages.select("page_id", "url", payload.alias("payload")).select(
        "page_id", "url", "payload", F.sha1("payload").alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"))
    revisits = find_revisits(captures.drop("payload"), least_bytes)
    dealt = lambda df: df.repartition(parts, "page_id", "payload_digest")
    return dealt(captures).join(dealt(revisits), ["page_id", "payload_digest"], "left").select(
        "page_id", "url", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit").alias("record_type"),
        "payload_digest", "payload_bytes", "refers_to",
        F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"))


def _record_text() -> F.Column:
    """One WARC record without its final line break, which the writer adds."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record_urn = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    sha1 = F.concat(F.lit("sha1:"), F.col("payload_digest"))
    optional = lambda name, value: F.coalesce(line(name, value), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.col("record_type")),
        optional("WARC-Record-ID", record_urn(F.col("page_id"))),
        # A line break inside an address would end the header early.
        optional("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", " ")),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                        "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Payload-Digest", sha1),
        optional("WARC-Refers-To", record_urn(F.col("refers_to"))),
        F.when(F.col("record_type") == "revisit", line("WARC-Profile", F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(F.lit("")),
        line("Content-Length", F.coalesce(F.octet_length("payload"), F.lit(0)).cast("string")))
    return F.concat(head, F.lit("\r\n"), F.coalesce(F.col("payload").cast("string"), F.lit("")), F.lit("\r\n"))


def write_archives(records: DataFrame, path: str) -> None:
    """Writes each partition of records as one WARC file, compressed as a whole."""
    records.select(_record_text().alias("value")).write.option("lineSep", "\r\n").text(path, compression="gzip")


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, names in lower case, and payload of every record of one archive."""
    at = 0
    while (at := archive.find(b"WARC/", at)) >= 0:
        end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        begin = end + 4
        at = begin + int(fields["content-length"])
        yield fields, archive[begin:at]


def _page(urn: str | None) -> int | None:
    return int(urn.removeprefix("<urn:page:").removesuffix(">")) if urn else None


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record; the digest and length of stored payloads are taken from their bytes."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                out = {k: [] for k in ("page_id", "url", "record_type", "payload_digest", "payload_bytes",
                                       "refers_to", "payload")}
                archive = content.as_py()
                if archive.startswith(GZIP):
                    archive = gzip.decompress(archive)
                for fields, payload in parse_records(archive):
                    stored = fields["warc-type"] == "response"
                    out["page_id"].append(_page(fields.get("warc-record-id")))
                    out["url"].append(fields.get("warc-target-uri"))
                    out["record_type"].append(fields["warc-type"])
                    out["payload_digest"].append(hashlib.sha1(payload).hexdigest() if stored else
                                                 fields["warc-payload-digest"].removeprefix("sha1:"))
                    out["payload_bytes"].append(len(payload) if stored else None)
                    out["refers_to"].append(_page(fields.get("warc-refers-to")))
                    out["payload"].append(payload if stored and with_payload else None)
                yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.int64()),
                    ("payload", pa.binary())]))

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(rows, RECORD_TYPES)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Gives each revisit the payload length of the response that it names."""
    originals = (records.where("record_type = 'response' and page_id is not null")
                 .groupBy(F.col("page_id").alias("refers_to"), "payload_digest")
                 .agg(F.max("payload_bytes").alias("original_bytes")))
    return (records.join(originals, ["refers_to", "payload_digest"], "left")
            .withColumn("payload_bytes", F.coalesce("payload_bytes", "original_bytes")).drop("original_bytes"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page of the corpus and reports the records read back."""
    tables = StageTables(spark, "warc")
    write_archives(with_record_types(read_table(spark, data_dir, "pages")), tables.path("archives"))
    return resolve_revisits(read_archives(spark, tables.path("archives"), with_payload=False)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
