"""Where jobs keep state and output: the cluster's shared checkpoint folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session.  Only a local-mode session without
    the setting gets a fresh private folder, set as its checkpoint folder; a
    cluster session without it is an error, because a machine-local folder
    is not visible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="flowprofiler-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's output below the shared root."""
    return "/".join([shared_root(spark), "flowprofiler", *parts])


def output_folder(spark: SparkSession, job: str, source: str) -> str:
    """Where a job keeps its output for one input folder: a rerun replaces it, other inputs do not touch it."""
    return job_folder(spark, job, hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16])


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder below the shared root, for one run's scratch data."""
    return job_folder(spark, *parts, uuid.uuid4().hex)


def stored(table: DataFrame) -> DataFrame:
    """The table's rows written to the shared checkpoint folder, free of their lineage.

    For small tables that are read several times: nothing stays in executors'
    memory, and a lost executor loses nothing.
    """
    shared_root(table.sparkSession)
    return table.checkpoint()
