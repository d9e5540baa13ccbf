"""Ingestion metrics from the poll log: counters, a summary and a histogram per source.

The log holds one row per poll, sometimes logged twice; copies share ``poll_id`` and
count once. Every metric is a partial aggregate followed by one small shuffle per
source. Second totals are summed as decimals, so the order of addition across tasks
cannot change the result.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Histogram bucket upper bounds in seconds, as a default client library sets them.
DURATION_BUCKETS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, math.inf]

# Quantiles reported for whole-task durations.
DURATION_QUANTILES = [0.5, 0.9, 0.99]

_SUM_DECIMAL = "decimal(38,12)"


def distinct_polls(poll_log: DataFrame) -> DataFrame:
    """One row per source and poll_id (a poll logged again counts once). The metric functions below
    take this frame, so a plain row count is the number of distinct polls."""
    return poll_log.dropDuplicates(["source", "poll_id"])


def logged_polls(
    responses: DataFrame, items: DataFrame, messages: DataFrame, fetch_seconds: float, total_seconds: float
) -> DataFrame:
    """The poll log of one run: a row per landed poll, those that failed included.

    ``items`` has the number of items per poll_id, ``messages`` the published envelopes;
    polls in neither have 0. Every poll of the run took part in all its ``total_seconds``, of
    which ``fetch_seconds`` went into reading responses.
    """
    landed = responses.select("source", "poll_id", "pair", "polled_at", "status").dropDuplicates(
        ["source", "poll_id", "pair"]
    )
    polls = landed.groupBy("source", "poll_id").agg(
        F.min("polled_at").alias("polled_at"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.col("status").eqNullSafe(200)).alias("failed_requests"),
    )
    sizes = messages.select("poll_id", F.octet_length("value").cast("bigint").alias("payload_bytes"))
    return polls.join(items, "poll_id", "left").join(sizes, "poll_id", "left").select(
        "poll_id", "source", "polled_at", "requests", "failed_requests",
        F.coalesce(F.col("items").cast("bigint"), F.lit(0)).alias("items"),
        F.coalesce("payload_bytes", F.lit(0)).alias("payload_bytes"),
        F.lit(fetch_seconds).alias("fetch_seconds"), F.lit(total_seconds).alias("total_seconds"),
    )


def exact_sum(col: str):
    """Sum of a double column, added as decimals so the order of addition cannot matter."""
    return F.sum(F.col(col).cast(_SUM_DECIMAL)).cast("double")


def request_counts(polls: DataFrame) -> DataFrame:
    return polls.groupBy("source").agg(
        F.count(F.lit(1)).alias("polls"),
        F.sum("requests").alias("requests"),
        F.sum("failed_requests").alias("failed_requests"),
    )


def volume_totals(polls: DataFrame) -> DataFrame:
    return polls.groupBy("source").agg(
        F.count(F.lit(1)).alias("polls"),
        F.sum("items").alias("items"),
        F.sum("payload_bytes").alias("payload_bytes"),
    )


def duration_summary(polls: DataFrame) -> DataFrame:
    """Count and sum of non-NULL fetch durations per source."""
    return polls.groupBy("source").agg(
        F.count("fetch_seconds").alias("fetch_count"),
        exact_sum("fetch_seconds").alias("fetch_sum_seconds"),
    )


def duration_histogram(polls: DataFrame, bounds: list[float] = DURATION_BUCKETS) -> DataFrame:
    """Cumulative counts of ``total_seconds <= le`` per source for every bound, with the
    source's total; every source gets a row for every bound."""
    counts = [F.count_if(F.col("total_seconds") <= F.lit(b)).alias(f"b{i}") for i, b in enumerate(bounds)]
    agg = polls.groupBy("source").agg(*counts, exact_sum("total_seconds").alias("sum_seconds"))
    pairs = F.array(*[F.struct(F.lit(b).cast("double").alias("le"), F.col(f"b{i}").alias("bucket_count"))
                      for i, b in enumerate(bounds)])
    return agg.select("source", F.inline(pairs), "sum_seconds").select("source", "le", "bucket_count", "sum_seconds")


def duration_quantiles(polls: DataFrame, qs: list[float] = DURATION_QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of whole-task duration per source (rank error ~ n/accuracy)."""
    agg = polls.groupBy("source").agg(
        F.percentile_approx("total_seconds", F.array(*[F.lit(q) for q in qs]), accuracy).alias("v")
    )
    return agg.select(
        "source",
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("seconds"))),
    )


def poll_metrics(polls: DataFrame) -> DataFrame:
    """Every counter and summary per source in one aggregation."""
    return polls.groupBy("source").agg(
        F.count(F.lit(1)).alias("polls"),
        F.sum("requests").alias("requests"),
        F.sum("failed_requests").alias("failed_requests"),
        F.sum("items").alias("items"),
        F.sum("payload_bytes").alias("payload_bytes"),
        F.count("fetch_seconds").alias("fetch_count"),
        exact_sum("fetch_seconds").alias("fetch_sum_seconds"),
        F.count("total_seconds").alias("total_count"),
        exact_sum("total_seconds").alias("total_sum_seconds"),
    )


# DuckDB reference for poll_metrics_job over a view named poll_log.
POLL_METRICS_SQL = """
WITH p AS (SELECT DISTINCT ON (poll_id) * FROM poll_log)
SELECT source, count(DISTINCT poll_id) AS polls, sum(requests) AS requests,
       sum(failed_requests) AS failed_requests, sum(items) AS items, sum(payload_bytes) AS payload_bytes,
       count(fetch_seconds) AS fetch_count, CAST(sum(CAST(fetch_seconds AS DECIMAL(38,12))) AS DOUBLE) AS fetch_sum_seconds,
       count(total_seconds) AS total_count, CAST(sum(CAST(total_seconds AS DECIMAL(38,12))) AS DOUBLE) AS total_sum_seconds
FROM p GROUP BY source
"""

# DuckDB reference for poll_request_counts.
POLL_REQUEST_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT ON (poll_id) * FROM poll_log)
SELECT source, count(DISTINCT poll_id) AS polls, sum(requests) AS requests, sum(failed_requests) AS failed_requests
FROM p GROUP BY source
"""

# DuckDB reference for poll_volume_totals.
POLL_VOLUME_TOTALS_SQL = """
WITH p AS (SELECT DISTINCT ON (poll_id) * FROM poll_log)
SELECT source, count(DISTINCT poll_id) AS polls, sum(items) AS items, sum(payload_bytes) AS payload_bytes
FROM p GROUP BY source
"""

# DuckDB reference for poll_duration_summary.
POLL_DURATION_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT ON (poll_id) * FROM poll_log)
SELECT source, count(fetch_seconds) AS fetch_count,
       CAST(sum(CAST(fetch_seconds AS DECIMAL(38,12))) AS DOUBLE) AS fetch_sum_seconds
FROM p GROUP BY source
"""

# DuckDB reference for poll_duration_histogram.
POLL_DURATION_HISTOGRAM_SQL = """
WITH p AS (SELECT DISTINCT ON (poll_id) * FROM poll_log),
b AS (SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0,
                     'infinity'::DOUBLE]) AS le)
SELECT p.source, b.le, count_if(p.total_seconds <= b.le) AS bucket_count,
       CAST(sum(CAST(p.total_seconds AS DECIMAL(38,12))) AS DOUBLE) AS sum_seconds
FROM p CROSS JOIN b GROUP BY p.source, b.le
"""
