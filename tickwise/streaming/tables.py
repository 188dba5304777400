"""Partition-wise upserts of state tables kept as Parquet folders.

A table is a folder of Parquet files partitioned by a column (a day or a
symbol).  An upsert computes the new content of just the partitions a
batch touches, writes it to a fresh staging folder (so the job never
overwrites a folder it is reading), then replaces those partitions with
dynamic partition overwrite.  Replaying the same batch recomputes the
same partitions, so every step is idempotent.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def exists(spark: SparkSession, path: str) -> bool:
    """True when a folder holds a written table (its success marker)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs.exists(p) and any(
        not s.getPath().getName().startswith("_") for s in fs.listStatus(p))


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def replace_partitions(new_content: DataFrame, path: str, staging_root: str,
                       partition_by: str) -> None:
    """Replaces the partitions present in ``new_content`` with its rows."""
    spark = new_content.sparkSession
    stage = f"{staging_root}/{uuid.uuid4().hex}"
    new_content.write.mode("errorifexists").partitionBy(partition_by).parquet(stage)
    staged = spark.read.schema(new_content.schema).parquet(stage)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).parquet(path))


def read_progress(spark: SparkSession, path: str) -> dict:
    """The progress record of an incremental job ({} before its first batch)."""
    if not exists(spark, path):
        return {}
    rows = spark.read.json(path).collect()
    return json.loads(rows[0]["record"]) if rows else {}


def write_progress(spark: SparkSession, path: str, record: dict) -> None:
    """Overwrites the progress record with one JSON row."""
    spark.createDataFrame([(json.dumps(record),)], "record string").coalesce(1) \
        .write.mode("overwrite").json(path)
