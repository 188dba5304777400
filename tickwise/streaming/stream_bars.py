"""Hourly bars from the minute feed read as a stream.

A usable row is accepted when it arrives (``ingest_ts``) no later than
its hour's end plus the allowed lateness; later rows are counted as late
for their hour instead.  Redelivered copies share ``seq`` and count once,
however far apart they are read; no row is dropped for the order in which the
parts of the feed are read.

Each micro-batch is reduced to per-hour partial aggregates (first and
last price as (ts, seq, value) structs, high, low, volume, accepted and
late counts) and stored under its batch id.  A micro-batch replayed after a
failure overwrites its own partials, so nothing counts twice; the bars merge
the partials of all batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import SERIES_KEYS
from tickwise.functions.columns import utc_date
from tickwise.operators.bars import bucket_start, has_timestamp
from tickwise.operators.cleaning import usable
from tickwise.sources.tables import MINUTE_BARS_SCHEMA

KEYS = list(SERIES_KEYS)
# Keeps the numbers of all rows seen on disk instead of in the executors' memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_COLUMNS = [*KEYS, "ts", "first", "last", "high", "low", "volume", "accepted", "late_rows", "day"]


def hour_partials(rows: DataFrame, lateness_hours: float, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Per (series, hour) partial aggregates of usable rows, split into
    accepted and late by arrival time."""
    keys = list(keys)
    hour = bucket_start(F.col("ts"))
    deadline = hour + F.make_dt_interval(secs=F.lit(3600.0 + lateness_hours * 3600.0))
    r = rows.filter(usable() & has_timestamp(F.col("ts"))).withColumns({"_hour": hour, "_ok": F.col("ingest_ts") <= deadline})
    ok = F.col("_ok")
    return (r.groupBy(*keys, F.col("_hour").alias("ts"))
            .agg(F.min(F.when(ok, F.struct("ts", "seq", "open"))).alias("first"),
                 F.max(F.when(ok, F.struct("ts", "seq", "close"))).alias("last"),
                 F.max(F.when(ok, F.col("high"))).alias("high"),
                 F.min(F.when(ok, F.col("low"))).alias("low"),
                 F.sum(F.when(ok, F.col("volume"))).alias("volume"),
                 F.count(F.when(ok, 1)).alias("accepted"),
                 F.count(F.when(~ok, 1)).alias("late_rows"))
            .withColumn("day", utc_date(F.col("ts"))))


def merge_partials(a: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Combines partial rows of the same (series, hour)."""
    keys = list(keys)
    return (a.groupBy(*keys, "ts", "day")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"),
                 F.max("high").alias("high"), F.min("low").alias("low"),
                 F.sum("volume").alias("volume"),
                 F.sum("accepted").alias("accepted"), F.sum("late_rows").alias("late_rows"))
            .select(*STATE_COLUMNS))


class StreamingHourlyBars:
    """State and sink of the streaming bar job, rooted in a shared folder."""

    def __init__(self, spark: SparkSession, root: str, lateness_hours: float = 2.0):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lateness_hours = lateness_hours
        self.state_path = f"{self.root}/hours"
        self.checkpoint = f"{self.root}/progress"

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Stores the batch's partial hours under its id; a replay overwrites them."""
        (hour_partials(batch, self.lateness_hours).select(*STATE_COLUMNS)
         .write.mode("overwrite").parquet(f"{self.state_path}/batch={batch_id}"))

    def run(self, source: DataFrame) -> None:
        """Consumes everything the streaming ``source`` has, then stops."""
        name = "spark.sql.streaming.stateStore.providerClass"
        before = self.spark.conf.get(name)
        self.spark.conf.set(name, STATE_STORE)
        try:
            query = (source.dropDuplicates(["seq"]).writeStream.foreachBatch(self.merge_batch)
                     .option("checkpointLocation", self.checkpoint)
                     .trigger(availableNow=True).start())
        finally:
            self.spark.conf.set(name, before)
        query.awaitTermination()

    def bars(self) -> DataFrame:
        """Hours with at least one accepted row, with their late-row counts."""
        s = merge_partials(self.spark.read.parquet(self.state_path))
        return (s.filter(F.col("accepted") > 0)
                .select(*KEYS, "ts", F.col("first.open").alias("open"), "high", "low",
                        F.col("last.close").alias("close"), "volume",
                        F.col("late_rows").cast("long").alias("late_rows")))


def minute_stream(spark: SparkSession, data_dir: str, max_files: int = 1, max_bytes: int | None = None) -> DataFrame:
    """The minute feed of ``data_dir`` as a streaming source.

    A micro-batch takes up to ``max_files`` files, or ``max_bytes`` of them where given.
    The braces make the path a pattern, which may name a single file as well as a folder of parts.
    """
    return (spark.readStream.schema(MINUTE_BARS_SCHEMA)
            .option(*(("maxBytesPerTrigger", max_bytes) if max_bytes else ("maxFilesPerTrigger", max_files)))
            .parquet(f"{data_dir.rstrip('/')}/{{minute_bars}}.parquet"))
