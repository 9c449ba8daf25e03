"""Writers: partitioned overwrites, idempotent appends and dated snapshots.

All sinks are idempotent, so a retried task, a re-run job or a restarted stream never
duplicates rows: appends anti-join on a key first, and overwrites replace whole
partitions (dynamic partition overwrite) or whole snapshot folders.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from thetadesk.session import checkpoint_dir, ensure_checkpoint_dir


def read_if_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException:
        return None


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet", **options) -> None:
    """Replace only the partitions present in ``df``; others keep their content.
    An empty ``df`` writes nothing."""
    if df.isEmpty():
        return
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols)
    for k, v in options.items():
        w = w.option(k, v)
    w.format(fmt).save(path)


def clustered(df: DataFrame, cols: list[str], files: int | None = None) -> DataFrame:
    """The rows in the order of ``cols``, each task with a range of its own, so that a written file
    covers few values of each column and readers skip the others by their Parquet statistics.

    ``files`` sets the number of ranges; without it, adaptive execution picks it by size. ``df``
    is read twice, once to find the ranges.
    """
    ranged = df.repartitionByRange(files, *cols) if files else df.repartitionByRange(*cols)
    return ranged.sortWithinPartitions(*cols)


def same_key(alias: str, keys: list[str], rows: DataFrame) -> Column:
    """Whether ``rows`` and the frame named ``alias`` agree in all keys; NULL equals NULL."""
    return reduce(lambda a, b: a & b, [rows[k].eqNullSafe(F.col(f"{alias}.{k}")) for k in keys])


def append_new_keys(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append rows whose key is not yet stored at ``path``; return the rows appended.

    The batch is de-duplicated on the key and anti-joined against the stored keys, so the
    same batch appended twice adds nothing.
    """
    spark = df.sparkSession
    batch = df.dropDuplicates(keys)
    existing = read_if_exists(spark, path)
    new = batch if existing is None else batch.join(existing.select(*keys).distinct().alias("have"), same_key("have", keys, batch), "left_anti")
    new = checkpointed(new)
    if not new.isEmpty():
        new.write.mode("append").parquet(path)
    return new


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of the ``column=value`` sub-folders of ``path`` (none when it does not
    exist), read from the file system listing: no table scan, only folder names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    prefix = f"{column}="
    names = [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]
    return [n[len(prefix):] for n in names if n.startswith(prefix)]


def checkpointed(df: DataFrame, required: bool = False) -> DataFrame:
    """Cut the lineage of ``df``: write it once as a Parquet table in a fresh folder under
    the session's shared checkpoint folder (``spark.checkpoint.dir``) and return the table
    read back. Without a checkpoint folder ``df`` is returned unchanged, unless it is
    ``required``: then the session gets a folder (see ``ensure_checkpoint_dir``).

    Unlike ``DataFrame.checkpoint``, which computes an unpersisted plan twice (once for
    the action, once for the checkpoint files), the plan runs once. Needed before writing
    to a path the same plan reads from, and used to stop a small intermediate result from
    being recomputed in every branch of a plan. Survives executor loss: the table lives
    in shared storage, not on executors.
    """
    spark = df.sparkSession
    folder = ensure_checkpoint_dir(spark) if required else checkpoint_dir(spark)
    if not folder:
        return df
    path = f"{folder.rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def snapshot_path(root: str, stamp) -> str:
    """Folder of the snapshot stamped ``stamp`` (a datetime or text) under ``root``."""
    text = stamp if isinstance(stamp, str) else stamp.strftime("%Y-%m-%dT%H-%M-%S")
    return f"{root.rstrip('/')}/as_of={text}"


def _norm_path(path: str) -> str:
    """Comparable form of a folder path: local paths made absolute and normalised, URIs
    (``scheme://...``) kept as written."""
    if "://" not in path and not path.startswith("file:"):
        path = os.path.normpath(os.path.abspath(path))
    return path.rstrip("/") + "/"


def guard_not_reading(target: str, sources: list[str]) -> None:
    """Refuse to write ``target`` when it is, holds or lies inside a path the same job
    reads: Spark reads lazily, so overwriting an input while it is read loses data."""
    t = _norm_path(target)
    for src in sources:
        s = _norm_path(src)
        if t.startswith(s) or s.startswith(t):
            raise ValueError(f"refusing to write {target}: the job reads {src}")


def write_snapshot(df: DataFrame, root: str, stamp, name: str) -> str:
    """Write ``df`` as table ``name`` of the snapshot for ``stamp``. A rerun with the same
    stamp replaces that snapshot's table only."""
    path = f"{snapshot_path(root, stamp)}/{name}"
    df.write.mode("overwrite").parquet(path)
    return path
