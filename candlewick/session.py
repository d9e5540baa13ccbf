"""Session settings the pipeline relies on, and where jobs keep their working files.

All bucketing, date partitioning and ISO text in this library is defined in UTC, so
every job pins the session time zone to UTC before it builds a plan. Jobs that need
durable intermediate storage (streaming checkpoints, staged partitions, lineage cuts)
put it under the folder that the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Prepare a session for the pipeline's jobs: pin the time zone to UTC, keep
    adaptive execution (and its skew-join handling) on, and make sure checkpoints have
    a folder (see ``checkpoint_root``)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint directory). Only
    when neither is set and the session is local, as in tests, a private folder is created
    and registered as the checkpoint directory; executors on other machines could not see
    it, so a cluster session must name a shared one.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="candlewick-checkpoints-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Change session settings for a while."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
