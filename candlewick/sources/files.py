"""Folders and small text files on whatever file system Spark stores its tables."""

from __future__ import annotations

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

#: Spark's folder name for rows whose partition column is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@lru_cache(1)
def _path_class(context: SparkContext):
    return context._jvm.org.apache.hadoop.fs.Path


def _fs(spark: SparkSession, path: str):
    p = _path_class(spark.sparkContext)(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly under ``path`` that Spark reads as data."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    # One text for all names, as a day can hold thousands. Spark escapes line ends in them.
    jvm = spark.sparkContext._jvm
    paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(p))
    found = jvm.scala.runtime.ScalaRunTime.genericWrapArray(paths).mkString("\n")
    names = [line.rpartition("/")[2] for line in found.split("\n")]
    return sorted(n for n in names if n and not n.startswith((".", "_")))


def count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Number of all files under ``path``, and their bytes."""
    fs, p = _fs(spark, path)
    summary = fs.getContentSummary(p)
    return int(summary.getFileCount()), int(summary.getLength())


def list_partitions(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of the ``column=value`` folders directly under ``path``, but for NULL's."""
    start = f"{column}="
    return [n[len(start):] for n in children(spark, path) if n.startswith(start) and n != start + NULL_PARTITION]


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this store manages (a partition or a staging folder)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, making the target's parent folder if need be."""
    fs, p = _fs(spark, source)
    to = _fs(spark, target)[1]
    fs.mkdirs(to.getParent())
    if not fs.rename(p, to):
        raise OSError(f"could not rename {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that is either there as a whole or not at all."""
    draft = f"{path}.draft"
    fs, p = _fs(spark, draft)
    out = fs.create(p, True)
    out.write(bytearray(text.encode()))
    out.close()
    delete_path(spark, path)
    move(spark, draft, path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
