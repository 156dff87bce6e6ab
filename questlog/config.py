"""Session-level settings the jobs read: where to keep checkpoints and intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 8


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (`spark.checkpoint.dir`).

    On a cluster it must be set, since every executor has to see it. A local session without one
    gets a fresh folder of its own, which is then registered as the session's checkpoint folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="questlog-checkpoints-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder below the checkpoint root for one run of a job."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    local = path.removeprefix("file:")
    if "://" not in local:
        os.makedirs(local, exist_ok=True)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make `DataFrame.checkpoint()` usable by registering the shared folder with the context."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def store_bucketed(rows: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    """Write rows as Parquet below the checkpoint root, in hash buckets by `keys`, and read them back.

    Plans that go on from there read only the columns they need, and joins and windows by the same keys
    don't shuffle the rows again. `rows` should already be partitioned by `keys`, so that each task has
    few buckets to write; up to `OPEN_FILES` are written side by side, so that no rows are sorted for it.
    The table's name lasts only until its files have been found.
    """
    spark = rows.sparkSession
    name = f"stored_{uuid.uuid4().hex}"
    path = fresh_work_dir(spark, "events")
    before = spark.conf.get(WRITERS_CONF)
    spark.conf.set(WRITERS_CONF, str(OPEN_FILES))
    try:
        rows.write.bucketBy(buckets, *keys).option("path", path).saveAsTable(name)
    finally:
        spark.conf.set(WRITERS_CONF, before)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # of an external table this leaves the files
    return stored
