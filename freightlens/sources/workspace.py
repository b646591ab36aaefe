"""Output folders of jobs that write files, under the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (the cluster's setting).

    A session in local mode that names none gets a temporary folder; on a cluster, where a
    local folder would be out of the executors' reach, the setting is required.
    """
    context = spark.sparkContext
    base = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        base = tempfile.mkdtemp(prefix="freightlens-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(base)
    return base.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """The folder that all runs of ``job`` share."""
    return f"{shared_root(spark)}/freightlens/{job}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; runs never share or overwrite each other's folders."""
    return f"{job_folder(spark, job)}/{uuid.uuid4().hex}"


def store(spark: SparkSession, job: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write each table to a folder of its name in a new run folder of ``job``; return them read back.

    What follows starts at the stored rows, so they are computed once and survive lost executors.
    """
    folder = run_folder(spark, job)
    stored = {}
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")
        stored[name] = spark.read.parquet(f"{folder}/{name}")
    return stored
