"""Session helpers: the shared work folder and a session for command-line use."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach.  Only when the setting is absent (a local
    session, as in tests) is a fresh local folder created and registered.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder when running on a cluster"
            )
        base = tempfile.mkdtemp(prefix="entitrail-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base.rstrip("/") + "/checkpoints")
    return base.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the work root for one run of a job."""
    return f"{work_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, job: str) -> DataFrame:
    """The rows of ``df``, written once to a new run folder and read from there.

    Cuts the lineage like a checkpoint, but keeps columns apart and compressed.
    Shuffle files of the write are dropped as soon as it is done.
    """
    spark = df.sparkSession
    folder = run_folder(spark, job)
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(folder)


def get_session(app: str = "entitrail", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE and no UI."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
