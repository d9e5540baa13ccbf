"""Ingestion metrics of both pollers, from the poll log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import metrics
from candlewick.session import ensure_utc
from candlewick.sources.tables import read_table


def _polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.distinct_polls(read_table(ensure_utc(spark), data_dir, "poll_log"))


def poll_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, failures, items, bytes and durations per source."""
    return metrics.poll_metrics(_polls(spark, data_dir))


def poll_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and failed requests per source."""
    return metrics.request_counts(_polls(spark, data_dir))


def poll_volume_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items collected and payload bytes per source."""
    return metrics.volume_totals(_polls(spark, data_dir))


def poll_duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum of fetch durations per source."""
    return metrics.duration_summary(_polls(spark, data_dir))


def poll_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative whole-task duration histogram per source."""
    return metrics.duration_histogram(_polls(spark, data_dir))


def poll_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of whole-task duration per source."""
    return metrics.duration_quantiles(_polls(spark, data_dir))
