"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.session import ensure_checkpoint_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the corpus by name."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_key(text: str) -> Column:
    """Names a text by half of its SHA-256; a null text counts as empty."""
    return F.substring(F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)), 1, 16)


def distinct_texts(documents: DataFrame) -> DataFrame:
    """``text_key`` and ``text`` of every distinct text; copies are combined before they are shuffled."""
    return (documents.select(text_key("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
            .groupBy("text_key").agg(F.first("text").alias("text")))


class StageTables:
    """Tables written during one job and read again by its later steps.

    A written table cuts the lineage: a lost executor costs a re-read.  Each
    instance owns a new, uniquely named folder; ``drop`` deletes a table that
    this instance wrote and that no later step reads.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"
        self.written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def cut(self, df: DataFrame, name: str, free_shuffles: bool = False) -> DataFrame:
        """Writes ``df`` under ``name`` and returns the stored table.

        With ``free_shuffles``, Spark deletes the shuffle files of this write as
        soon as it ends, which a job of many passes needs to stay small on disk.
        """
        before = self.spark.conf.get(FREE_SHUFFLES, "false")
        self.spark.conf.set(FREE_SHUFFLES, str(free_shuffles or before == "true").lower())
        try:
            df.write.mode("errorifexists").parquet(self.path(name))
        finally:
            self.spark.conf.set(FREE_SHUFFLES, before)
        self.written.add(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        """Deletes tables written by this instance."""
        jvm = self.spark._jvm
        conf = self.spark._jsc.hadoopConfiguration()
        for name in names:
            if name in self.written:
                path = jvm.org.apache.hadoop.fs.Path(self.path(name))
                path.getFileSystem(conf).delete(path, True)
                self.written.discard(name)


def join_small(big: DataFrame, small: DataFrame, keys: list[str], how: str = "left",
               max_rows: int = 100_000) -> DataFrame:
    """Joins a stored table of few, narrow rows to a large one.

    ``small`` is broadcast only when its counted rows are at most
    ``max_rows``; beyond that Spark shuffles both sides and splits hot keys.
    """
    return big.join(F.broadcast(small) if small.count() <= max_rows else small, keys, how)
