"""Spark session settings and shared storage locations for the jobs."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session time, adaptive execution with skew handling.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "trailsight", **conf: str) -> SparkSession:
    """Create or get a session with the job defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Jobs report UTC times; pin the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory). Only a local-mode
    session without the setting gets a fresh private folder, as tests and single-machine runs do.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="trailsight-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(os.path.join(local, "checkpoints"))
    return local


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A location for a job's tables under the shared folder."""
    return "/".join([shared_dir(spark), *parts])


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The stable location of one job's tables for one input folder.

    Reruns on the same input land in the same place (and replace what they wrote before);
    different inputs never share tables.
    """
    key = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return output_dir(spark, job, key)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder."""
    return output_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder and return it read back.

    Later reads of the table get column pruning and filter pushdown, and the lineage behind it
    is never recomputed, even when executors are lost. The table goes when the session's process ends.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    jvm, hadoop = df.sparkSession._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    table = jvm.org.apache.hadoop.fs.Path(path)
    table.getFileSystem(hadoop).deleteOnExit(table)
    return df.sparkSession.read.schema(df.schema).parquet(path)
