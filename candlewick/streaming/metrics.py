"""Per-source, per-hour ingestion metrics maintained from the poll log as a stream.

A poll logged twice must count once even when its copies arrive in different
micro-batches. Each batch therefore stores its polls under
``dt=<day>/batch_id=<micro-batch>``, touching no other batch's files, and readers drop the
copies before they add up the hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.time import hour_start, utc_date
from candlewick.session import ensure_utc, run_dir
from candlewick.sources import store
from candlewick.sources.tables import stream_table
from candlewick.streaming.runner import drain

POLL_PARTS_DDL = (
    "poll_id bigint, source string, polled_at timestamp, requests bigint, failed_requests bigint, "
    "items bigint, payload_bytes bigint, dt date, batch_id string"
)


def add_polls(batch: DataFrame, path: str, batch_id: int) -> None:
    """Store one batch of the poll log, replacing only what the same batch stored before."""
    polls = batch.dropDuplicates(["source", "poll_id"]).select(
        "poll_id", "source", "polled_at", "requests", "failed_requests", "items", "payload_bytes",
        utc_date("polled_at").alias("dt"), F.lit(f"b{batch_id:010d}").alias("batch_id"),
    )
    store.write_days(polls, path, "dt", "batch_id")


def hourly_metrics(polls: DataFrame) -> DataFrame:
    """Counters per source and hour from stored polls, copies counted once."""
    once = polls.dropDuplicates(["source", "poll_id"])
    return once.groupBy("source", hour_start("polled_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("polls"),
        *[F.sum(c).alias(c) for c in ("requests", "failed_requests", "items", "payload_bytes")],
    )


def poll_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-source, per-hour metrics from the poll log read as a stream; resumable."""
    root = run_dir(ensure_utc(spark), "poll-metrics-stream")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        add_polls(batch, f"{root}/polls", batch_id)

    for _ in range(2):  # the second run resumes from the checkpoint and finds nothing new
        drain(stream_table(spark, data_dir, "poll_log"), f"{root}/checkpoint", on_batch)
    return hourly_metrics(store.read_store(spark, f"{root}/polls", POLL_PARTS_DDL))


# DuckDB reference for the drained per-hour metrics over a view named poll_log.
POLL_METRICS_BY_HOUR_SQL = """
WITH p AS (SELECT DISTINCT ON (poll_id) * FROM poll_log)
SELECT source, time_bucket(INTERVAL 1 HOUR, polled_at) AS hour_start, count(*) AS polls,
       sum(requests) AS requests, sum(failed_requests) AS failed_requests, sum(items) AS items,
       sum(payload_bytes) AS payload_bytes
FROM p GROUP BY ALL
"""
