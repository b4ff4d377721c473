"""Spark session helpers: a configured session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "lossrank", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Timestamps are compared in UTC; adaptive execution re-plans joins and
    coalesces shuffle partitions at run time; the web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder the cluster names for checkpoints.

    On a cluster this must be set (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``) to a shared file system.  Only a
    local-mode session without one gets a fresh local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running lossrank jobs")
    local = tempfile.mkdtemp(prefix="lossrank-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def output_root(spark: SparkSession) -> str:
    """Where jobs write tables and files when the caller names no folder.

    ``spark.lossrank.outputDir`` wins; otherwise a sub-folder of the shared
    checkpoint folder is used.
    """
    configured = spark.conf.get("spark.lossrank.outputDir", None)
    if configured:
        return configured
    return _join(checkpoint_dir(spark), "lossrank-output")


def fresh_dir(spark: SparkSession, label: str, parent: str | None = None) -> str:
    """A new, unique folder path for one run of one job."""
    base = parent or output_root(spark)
    return _join(base, f"{label}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    This cuts the lineage, survives lost executors and tells the planner the table's size.
    """
    path = fresh_dir(df.sparkSession, label, parent=checkpoint_dir(df.sparkSession))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _join(base: str, name: str) -> str:
    if "://" in base:
        return base.rstrip("/") + "/" + name
    return os.path.join(base, name)
