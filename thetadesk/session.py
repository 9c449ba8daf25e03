"""Spark session helpers."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "thetadesk", shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured for these jobs: adaptive execution with skew-join splitting and
    partition coalescing, and the Spark UI off."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The session's checkpoint folder; where none is set, ``fallback`` or a new one.

    A new folder lies in the temporary folder of a local session, else in ``/tmp`` of the default
    file system. On a cluster whose default is each machine's own disk, none would be shared,
    so the setting ``spark.checkpoint.dir`` is asked for.
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    context = spark.sparkContext
    if not fallback and context.master.split("[")[0] == "local":
        fallback = tempfile.mkdtemp(prefix="checkpoints-")
    elif not fallback:
        store = context._jvm.org.apache.hadoop.fs.FileSystem.get(context._jsc.hadoopConfiguration()).getUri().toString()
        if store.startswith("file:"):
            raise RuntimeError("this job needs a shared checkpoint folder: set spark.checkpoint.dir")
        fallback = f"{store.rstrip('/')}/tmp/checkpoints-{context.applicationId}"
    context.setCheckpointDir(fallback)
    return context.getCheckpointDir() or fallback
