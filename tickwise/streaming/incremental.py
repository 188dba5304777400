"""Batch-by-batch maintenance of the hourly bar and feature tables.

Minute rows arrive in batches ordered by ``ingest_ts``.  Each batch:

1. folds its rows into a de-duplicated minute state (latest ``seq`` per
   series and stamp), rewriting only the days the batch touches;
2. recomputes the hourly bars of those days from the minute state and
   replaces their partitions; an hour whose rows all became unusable is
   kept as a tombstone (``present`` false) so its old bar is replaced;
3. optionally recomputes the feature table of the symbols it touched;
4. records the batch's last ``ingest_ts`` as progress.

A restart resumes after the recorded progress; replaying a batch repeats
the same idempotent merges, so it changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import SERIES_KEYS
from tickwise.functions.columns import utc_date
from tickwise.operators.bars import bucket_start, has_timestamp
from tickwise.operators.cleaning import latest_minutes, usable
from tickwise.operators.features import FEATURE_TABLE_COLUMNS, feature_table
from tickwise.streaming.tables import read_or_empty, read_progress, replace_partitions, write_progress

KEYS = list(SERIES_KEYS)
MINUTE_COLUMNS = ["seq", "venue", "symbol", "ts", "open", "high", "low", "close", "volume", "ingest_ts"]
BAR_COLUMNS_OUT = [*KEYS, "ts", "open", "high", "low", "close", "volume"]


def _day_of_epoch(ts_col):
    return utc_date(F.timestamp_seconds(ts_col))


def bars_with_tombstones(minutes: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Hourly bars over usable minute rows, plus a ``present`` false row for
    hours that have minute rows but none usable."""
    keys = list(keys)
    u = usable()
    order = F.when(u, F.struct("ts", "seq"))
    return (minutes.groupBy(*keys, bucket_start(F.col("ts")).alias("ts"))
            .agg(F.min_by(F.when(u, F.col("open")), order).alias("open"),
                 F.max(F.when(u, F.col("high"))).alias("high"),
                 F.min(F.when(u, F.col("low"))).alias("low"),
                 F.max_by(F.when(u, F.col("close")), order).alias("close"),
                 F.sum(F.when(u, F.col("volume"))).alias("volume"),
                 (F.count(F.when(u, 1)) > 0).alias("present"))
            .withColumn("day", utc_date(F.col("ts"))))


class HourlyBarMaintainer:
    """Keeps an hourly bar table current from batches of minute rows.

    ``root`` is a folder shared by all executors holding the job's state:
    ``minutes`` (de-duplicated rows by day), ``bars`` (hourly bars by day),
    ``features`` (feature table by symbol, when maintained) and
    ``progress``.
    """

    def __init__(self, spark: SparkSession, root: str, with_features: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.with_features = with_features
        self.minutes_path = f"{self.root}/minutes"
        self.bars_path = f"{self.root}/bars"
        self.features_path = f"{self.root}/features"
        self.progress_path = f"{self.root}/progress"
        self.staging = f"{self.root}/_staging"

    def progress(self) -> int | None:
        """Epoch microseconds of ``ingest_ts`` up to which batches are applied
        (None before the first batch)."""
        rec = read_progress(self.spark, self.progress_path)
        return rec.get("ingest_us")

    def pending(self, feed: DataFrame) -> DataFrame:
        """Rows of ``feed`` not yet applied."""
        last = self.progress()
        return feed if last is None else feed.filter(F.col("ingest_ts") > F.timestamp_micros(F.lit(last)))

    def apply(self, batch: DataFrame, upto: int) -> None:
        """Applies one batch (rows with ingest_ts up to ``upto`` epoch
        microseconds) and records progress."""
        spark = self.spark
        rows = batch.filter(has_timestamp(F.col("ts")) | F.isnan("ts")).select(*MINUTE_COLUMNS)
        new = latest_minutes(rows, KEYS).withColumn("day", _day_of_epoch(F.col("ts")))
        days = new.select("day").distinct()
        state_schema = new.schema
        existing = read_or_empty(spark, self.minutes_path, state_schema).join(F.broadcast(days), "day", "left_semi")
        merged = latest_minutes(existing.unionByName(new), KEYS)
        replace_partitions(merged, self.minutes_path, self.staging, "day")

        touched = spark.read.schema(state_schema).parquet(self.minutes_path).join(F.broadcast(days), "day", "left_semi")
        bars = bars_with_tombstones(touched, KEYS)
        replace_partitions(bars, self.bars_path, self.staging, "day")

        if self.with_features:
            symbols = new.select("symbol").distinct()
            current = self.bars().join(F.broadcast(symbols), "symbol", "left_semi")
            feats = feature_table(current, KEYS).withColumn("present", F.lit(True))
            placeholders = (symbols.join(current.select("symbol").distinct(), "symbol", "left_anti")
                            .select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in feats.schema
                                      if f.name not in ("symbol", "present")], "symbol",
                                    F.lit(False).alias("present")))
            replace_partitions(feats.unionByName(placeholders), self.features_path, self.staging, "symbol")
        write_progress(spark, self.progress_path, {"ingest_us": int(upto)})

    def bars(self) -> DataFrame:
        """The current hourly bar table."""
        b = self.spark.read.parquet(self.bars_path)
        return b.filter(F.col("present")).select(*BAR_COLUMNS_OUT)

    def features(self) -> DataFrame:
        """The current feature table (when maintained)."""
        f = self.spark.read.parquet(self.features_path)
        return f.filter(F.col("present")).select(*KEYS, *FEATURE_TABLE_COLUMNS)


def batch_bounds(feed: DataFrame, batches: int) -> list[int]:
    """Upper ingest_ts bounds (epoch microseconds) cutting the feed into
    ``batches`` equal time ranges.  Only the feed's first and last
    ``ingest_ts`` reach the driver."""
    lo, hi = feed.agg(F.min(F.unix_micros("ingest_ts")), F.max(F.unix_micros("ingest_ts"))).first()
    if lo is None:
        return []
    step = (hi - lo) // batches
    return [lo + step * (i + 1) for i in range(batches - 1)] + [hi]


def run_batches(maintainer: HourlyBarMaintainer, feed: DataFrame, batches: int = 6,
                stop_after: int | None = None) -> int:
    """Feeds ``feed`` to ``maintainer`` in ingest order, resuming after its progress.

    ``stop_after`` stops after that many applied batches (a simulated stop).
    Returns the number of batches applied.
    """
    applied = 0
    for bound in batch_bounds(feed, batches):
        last = maintainer.progress()
        if last is not None and bound <= last:
            continue
        pending = maintainer.pending(feed).filter(F.col("ingest_ts") <= F.timestamp_micros(F.lit(bound)))
        maintainer.apply(pending, bound)
        applied += 1
        if stop_after is not None and applied >= stop_after:
            break
    return applied

