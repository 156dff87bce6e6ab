"""Small file-system steps taken through Spark, so that shared storage works like a local disk."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """The path and its file system, as Hadoop objects."""
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located, located.getFileSystem(spark._jsc.hadoopConfiguration())


def is_file(spark: SparkSession, path: str) -> bool:
    located, system = _located(spark, path)
    return system.exists(located) and system.getFileStatus(located).isFile()


def exists(spark: SparkSession, path: str) -> bool:
    located, system = _located(spark, path)
    return system.exists(located)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in `folder`, in order; none if it does not exist."""
    located, system = _located(spark, folder)
    if not system.exists(located):
        return []
    return sorted(entry.getPath().getName() for entry in system.listStatus(located))


_made: set[str] = set()  # tables written where there was nothing before, by this process


def note_made(spark: SparkSession, path: str) -> None:
    """Call before writing to `path`: if nothing is there yet, `drop_made` may remove it later."""
    if not exists(spark, path):
        _made.add(path)


def drop_made(spark: SparkSession, path: str) -> bool:
    """Remove a table that this process has written itself; leave any other and return False."""
    if path not in _made:
        return False
    located, system = _located(spark, path)
    _made.discard(path)
    return system.delete(located, True)


def put_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file in one step; fails if it exists."""
    located, system = _located(spark, path)
    system.create(located, False).close()
