"""Partitioned Parquet stores for raw and history tables.

Raw tables are laid out ``dt=<UTC date>/batch_id=<load>/``: each load writes its own
partitions, and dynamic partition overwrite makes a repeated load replace exactly what
it wrote before, so replays never duplicate rows. History tables are laid out
``dt=<date of the bucket start>/``; a rollup replaces whole days.

Retention drops whole expired ``dt`` folders and rewrites only the boundary day.
``compact`` merges the files of many small loads. Both replace files through
``candlewick.sources.switch``, so readers never see a day in part.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from candlewick.functions.time import utc_date
from candlewick.schemas import struct_type
from candlewick.session import settings
from candlewick.sources import switch
from candlewick.sources.files import NULL_PARTITION, children, count_and_size, delete_path, exists, list_partitions

#: In files that hold several loads, the load of each row; elsewhere the folder says it.
LOADED_AS, MERGED = "loaded_as", "merged-"
#: Days whose files are larger than this on average are not worth merging.
SMALL_FILE = 8 << 20
#: Tasks a core for work that grows with the number of files, so that all cores end together.
TASKS_PER_CORE = 4
#: Parts that rows are dealt into before loads are written. Spark cuts parts that are too large for
#: a task, and each piece then writes a file for every load in it: with few parts, files multiply.
PARTS = 2000


def _laid_out(df: DataFrame, partitions: list[str], order: list[str]) -> DataFrame:
    """Bring each partition's rows together, in few files, and sort them within.

    The rebalancing shuffle splits partitions that are too large for one task."""
    order = [c for c in order if c in df.columns]
    return df.hint("rebalance", *(F.col(c) for c in partitions)).sortWithinPartitions(*partitions, *order)


def _tasks(spark: SparkSession) -> int:
    return TASKS_PER_CORE * spark.sparkContext.defaultParallelism


def _many_loads(spark: SparkSession) -> dict[str, object]:
    """Settings for writing many small loads, which cost by the file, not by the byte."""
    return {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": max(PARTS, int(spark.conf.get("spark.sql.shuffle.partitions"))),
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": _tasks(spark),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    }


def _together(rows: DataFrame, name: str) -> DataFrame:
    """Rows of several loads to be stored in one folder of that name."""
    return rows.withColumn(LOADED_AS, F.col("batch_id")).withColumn("batch_id", F.lit(MERGED + name))


def append_raw(df: DataFrame, path: str, ts_col: str, by_batch: bool = True) -> None:
    """Write raw rows partitioned by UTC date of ``ts_col`` and, when ``by_batch``, by
    ``batch_id``: a batch written again replaces its own partitions. Without
    ``by_batch`` all batches of a day are stored together, and replace what was stored so
    before."""
    out = df.withColumn("dt", utc_date(ts_col))
    if not by_batch and "batch_id" in df.columns:
        out = _together(out, "days")
    parts = ["dt", "batch_id"] if "batch_id" in df.columns else ["dt"]
    with settings(df.sparkSession, _many_loads(df.sparkSession)):
        (
            _laid_out(out, parts, ["currency" if "currency" in df.columns else "symbol", ts_col])
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*parts)
            .parquet(path)
        )


def _read(spark: SparkSession, path: str, ddl: str, paths: list[str]) -> DataFrame:
    """Files of a store with their partition columns and, in case several loads were merged
    into them, ``LOADED_AS``."""
    schema = struct_type(ddl)
    if "batch_id" in schema.names:
        schema = schema.add(LOADED_AS, StringType())
    # Spark would list each load's folder in a task of its own.
    with settings(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": _tasks(spark)}):
        return spark.read.option("basePath", path).schema(schema).parquet(*paths)


def _by_load(rows: DataFrame) -> DataFrame:
    """Rows with the id of the load that brought them, wherever they are stored now."""
    if LOADED_AS not in rows.columns:
        return rows
    load = F.when(F.col("batch_id").startswith(MERGED), F.col(LOADED_AS)).otherwise(F.col("batch_id"))
    return rows.withColumn("batch_id", load).drop(LOADED_AS)


def read_store(spark: SparkSession, path: str, ddl: str | None = None) -> DataFrame:
    """Read a partitioned store; partition columns come back as columns. With ``ddl``, a
    store that nothing was written to yet has no rows."""
    path = path.rstrip("/")
    if ddl is None:
        return spark.read.option("basePath", path).parquet(path)
    if switch.pending(spark, path):
        return read_days(spark, path, ddl, [*list_partitions(spark, path, "dt"), NULL_PARTITION])
    if not children(spark, path):
        return spark.createDataFrame([], ddl)
    return _by_load(_read(spark, path, ddl, [path]))


def read_days(spark: SparkSession, path: str, ddl: str, days: list[str]) -> DataFrame:
    """Read only the listed ``dt`` folders of a store, so neither listing nor scan touches
    other days."""
    path = path.rstrip("/")
    switched = {day.day: day for day in switch.pending(spark, path)}
    paths, staged = [], []
    for day in dict.fromkeys([*days, *(switched if NULL_PARTITION in days else [])]):
        folder = f"{path}/dt={day}"
        if day in switched:
            paths += [f"{folder}/{name}" for name in switched[day].current(children(spark, folder))]
            staged += [f"{path}/{switch.STAGED}/dt={day}/{name}" for name in switched[day].staged]
        elif exists(spark, folder):
            paths.append(folder)
    found = [_read(spark, base, ddl, own) for base, own in ((path, paths), (f"{path}/{switch.STAGED}", staged)) if own]
    return _by_load(reduce(DataFrame.unionByName, found)) if found else spark.createDataFrame([], ddl)


def write_days(df: DataFrame, path: str, *partitions: str) -> None:
    """Replace the partitions (``dt`` unless named) that ``df`` holds rows for; others stay.

    Within a partition, rows are in history order: hour, name, symbol."""
    parts = list(partitions) or ["dt"]
    (
        _laid_out(df, parts, ["record_datetime", "name", "symbol"])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def replace_days(spark: SparkSession, path: str, rows: DataFrame, days: list[str]) -> None:
    """Put ``rows`` in place of all that the listed days hold; readers see each day as before or after."""
    path = path.rstrip("/")
    switch.settle(spark, path)
    laid = _laid_out(rows, ["dt"], ["record_datetime", "name", "symbol"])
    switch.replace(spark, path, laid, ["dt"], {day: children(spark, f"{path}/dt={day}") for day in days})


def _older(names: list[str], before: str | None) -> list[str]:
    """The folders of loads before the one named ``before``, and of merged loads."""
    return [n for n in names if before is None or n < f"batch_id={before}" or n.startswith(f"batch_id={MERGED}")]


def _rewrite(spark: SparkSession, path: str, ddl: str, days: list[str], change, before: str | None = None) -> None:
    """Replace the files of some days by those of ``change(rows)``, which keeps the partition columns.

    With ``before``, loads whose ids are not before it are left alone."""
    old = {day: _older(children(spark, f"{path}/dt={day}"), before) for day in days}
    by_load = any(n.startswith("batch_id=") for names in old.values() for n in names)
    rows = _read(spark, path, ddl, [f"{path}/dt={day}/{name}" for day, names in old.items() for name in names])
    switch.replace(spark, path, change(rows), ["dt", "batch_id"] if by_load else ["dt"], old)


def correct(spark: SparkSession, path: str, ddl: str, rows: DataFrame, keys: list[str], days: list[str]) -> None:
    """Give the stored rows of some days the values of those in ``rows`` with equal ``keys``.

    ``rows`` has each key once. All other stored rows and columns stay as they are, and readers
    see each day as before or after."""
    path = path.rstrip("/")
    switch.settle(spark, path)
    values = [c for c in rows.columns if c not in keys]
    new = rows.select(*keys, F.struct(*values).alias("_new"))

    def change(stored: DataFrame) -> DataFrame:
        joined = stored.join(new, keys, "left")
        put = {c: F.when(F.col("_new").isNull(), F.col(c)).otherwise(F.col(f"_new.{c}")).alias(c) for c in values}
        parts = [c for c in ("dt", "batch_id") if c in stored.columns]
        return _laid_out(joined.select(*[put.get(c, F.col(c)) for c in stored.columns]), parts, keys)

    held = set(list_partitions(spark, path, "dt"))
    days = [d for d in days if d in held]
    if days:
        with settings(spark, _many_loads(spark)):
            _rewrite(spark, path, ddl, days, change)


def expire(spark: SparkSession, path: str, ddl: str, ts_col: str, cutoff: dt.datetime) -> int:
    """Remove rows with ``ts_col < cutoff`` from a raw store and return how many.

    Whole days before the cutoff's day are deleted as folders. In the cutoff's own day,
    the files are replaced by such without the expired rows. A run interrupted at any point
    leaves no kept row missing, and running it again finishes the purge; on a purged store
    it removes nothing.
    """
    path = path.rstrip("/")
    switch.settle(spark, path)
    boundary = cutoff.date().isoformat()
    days = [d for d in list_partitions(spark, path, "dt") if d <= boundary]
    cut = F.to_timestamp(F.lit(cutoff.isoformat(sep=" ")))
    # Whole days before the cutoff's day expire entirely: a row count needs no column
    # data. Only the boundary day is filtered on time.
    whole = [d for d in days if d != boundary]
    expired = read_days(spark, path, ddl, whole).count() if whole else 0
    if boundary in days:
        on_boundary = read_days(spark, path, ddl, [boundary]).filter(F.col(ts_col) < cut).count()
        if on_boundary:
            _rewrite(spark, path, ddl, [boundary], lambda rows: rows.filter(F.col(ts_col) >= cut))
        expired += on_boundary
    for d in whole:
        delete_path(spark, f"{path}/dt={d}")
    return int(expired)


def _days(spark: SparkSession, path: str) -> dict[str, tuple[int, int]]:
    """How many data files hold each day, and their bytes."""
    days = [name.removeprefix("dt=") for name in children(spark, path) if name.startswith("dt=")]
    found = {day: count_and_size(spark, f"{path}/dt={day}") for day in days}
    return {day: (files, size) for day, (files, size) in found.items() if files}


def data_files(spark: SparkSession, path: str) -> Counter[str]:
    """How many data files hold each day."""
    return Counter({day: files for day, (files, _) in _days(spark, path).items()})


def compact(spark: SparkSession, path: str, ddl: str, order: list[str], before: str | None = None) -> Counter[str]:
    """Merge the files of each day that has more than one load, sorted by ``order``; returns
    how many files each day had.

    All rows stay as they are, the id of their load included. How many files a day gets
    follows from its size. A stream that is running may write its last micro-batch again,
    so give the id of that one as ``before``: loads from it on are left alone.
    """
    path = path.rstrip("/")
    switch.settle(spark, path)
    days = _days(spark, path)
    files = Counter({day: n for day, (n, _) in days.items()})
    many = [day for day, (n, size) in days.items() if n > 1 and day != NULL_PARTITION and size < n * SMALL_FILE]
    if before is not None:
        many = [day for day in many if len(_older(children(spark, f"{path}/dt={day}"), before)) > 1]
    if not many:
        return files
    name = uuid.uuid4().hex[:12]
    _rewrite(spark, path, ddl, many, lambda rows: _laid_out(_together(_by_load(rows), name), ["dt"], order), before)
    return files
