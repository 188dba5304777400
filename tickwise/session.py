"""Spark session settings and shared storage locations.

Jobs that write tables or cut lineage need a folder every executor can
reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``
(or ``tickwise.output.dir``); only a local-mode session without either
setting gets a private scratch folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "tickwise.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"
MOST_TASKS = 4000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tickwise") -> SparkSession:
    """A session configured the way the library expects (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def prepare_session(spark: SparkSession) -> None:
    """Settings every job relies on: UTC wall clock and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def shared_dir(spark: SparkSession) -> str:
    """Root folder for written tables and lineage cuts.

    Prefers ``tickwise.output.dir``, then the cluster's checkpoint folder.  A
    local-mode session with neither gets a fresh folder under the system
    temporary directory, which it also registers as its checkpoint folder.
    """
    conf = spark.conf.get(OUTPUT_CONF, None)
    if conf:
        return conf.rstrip("/")
    # The configured folder itself: Spark's own checkpoint folder is new in every session.
    ckpt = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or tickwise.output.dir) to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="tickwise-")
    spark.sparkContext.setCheckpointDir(os.path.join(path, "checkpoints"))
    spark.conf.set(OUTPUT_CONF, path)
    return path


def table_path(spark: SparkSession, name: str) -> str:
    """Location of a named output table under the shared folder."""
    return f"{shared_dir(spark)}/tables/{name}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, registering one if unset.

    ``spark.checkpoint.dir`` from the session wins; otherwise a folder under
    the shared output root is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get(CHECKPOINT_CONF, None)
    path = conf or f"{shared_dir(spark)}/checkpoints"
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Writes ``df`` as Parquet under the shared checkpoint folder and reads it back.

    Later branches that read the result start from these files instead of
    recomputing the plan, a lost executor costs a re-read rather than a
    rerun from the raw input, and adaptive execution sees the true size of
    the result when it plans joins against it.  Each call writes a new,
    uniquely named folder.
    """
    spark = df.sparkSession
    root = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{root}/tables/{name}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def one_task_each(rows: DataFrame, group: list[str], groups: int) -> DataFrame:
    """``rows`` dealt out by ``group`` over about as many tasks as there are groups.

    For work that takes long on few rows: Spark would join such small partitions
    by their bytes and leave most cores idle.
    """
    return rows.repartition(max(1, min(groups, MOST_TASKS)), *group)
