"""Poll jobs: landed responses of one poll become one validated envelope on the
provider's topic, with rejects saved, empty polls reported, failed requests counted and
the polls logged.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import schemas as S
from candlewick.functions.time import iso_text
from candlewick.operators import candles, envelopes, listings, metrics, symbols
from candlewick.session import ensure_utc, run_dir
from candlewick.sources.tables import read_table
from candlewick.sources.topics import read_topic, write_topic


@dataclass(frozen=True)
class PollOutputs:
    """Where a poll job writes: the topic target and its report folders."""

    topic: str
    rejected: str
    empty_polls: str
    failed_requests: str
    poll_log: str

    @classmethod
    def under(cls, root: str) -> "PollOutputs":
        return cls(f"{root}/topics", f"{root}/rejected", f"{root}/empty_polls", f"{root}/failed_requests",
                   f"{root}/poll_log.parquet")


def listing_messages(accepted: DataFrame, key_by_poll: bool = False) -> DataFrame:
    """Accepted listing polls as topic messages; the key is NULL unless ``key_by_poll``."""
    msgs = envelopes.encode(listings.envelopes(accepted), S.LISTING_TOPIC)
    if key_by_poll:
        msgs = msgs.withColumn("key", F.col("poll_id").cast("string").cast("binary"))
    return msgs


def candle_messages(scanned: DataFrame, key_by_poll: bool = False) -> DataFrame:
    """One candle envelope per poll as a topic message."""
    env = candles.poll_envelopes(scanned).select(
        "poll_id",
        "envelope_time",
        F.lit(S.CANDLE_SOURCE).alias("source"),
        iso_text("envelope_time").alias("timestamp"),
        F.transform(
            "records",
            lambda r: F.struct(
                r["name"].alias("name"), r["symbol"].alias("symbol"), r["open"].alias("open"),
                r["high"].alias("high"), r["low"].alias("low"), r["close"].alias("close"),
                iso_text(r["record_datetime"]).alias("record_datetime"),
            ),
        ).alias("data"),
    )
    msgs = envelopes.encode(env, S.CANDLE_TOPIC)
    if key_by_poll:
        msgs = msgs.withColumn("key", F.col("poll_id").cast("string").cast("binary"))
    return msgs


def _append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def _fetch(responses: DataFrame) -> float:
    """Read all responses without parsing them; returns the seconds it took."""
    began = time.monotonic()
    responses.agg(F.sum(F.octet_length("body"))).first()
    return time.monotonic() - began


def run_listing_poll(responses: DataFrame, out: PollOutputs) -> DataFrame:
    """Publish accepted listing polls and write the side reports; returns the accepted
    poll summaries."""
    began, fetched = time.monotonic(), _fetch(responses)
    judged = listings.judged_polls(responses).checkpoint()
    accepted = listings.accepted_from(judged)
    messages = listing_messages(accepted)
    write_topic(messages.select("key", "value", "topic"), out.topic)
    rejected = listings.rejected_from(judged, responses).withColumn("source", F.lit(S.LISTING_SOURCE))
    _append(rejected, out.rejected)
    empty = judged.filter(F.col("reject_reason") == "empty_poll").select("poll_id", "polled_at")
    _append(empty.withColumn("source", F.lit(S.LISTING_SOURCE)), out.empty_polls)
    failed = (
        responses.select("poll_id", "status").dropDuplicates(["poll_id"]).groupBy("poll_id")
        .agg(F.count_if(F.col("status") != 200).alias("failed_requests"))
        .withColumn("source", F.lit(S.LISTING_SOURCE))
    )
    _append(failed, out.failed_requests)
    items = judged.select("poll_id", F.size("parsed").alias("items")).filter(F.col("items") > 0)
    _append(metrics.logged_polls(responses, items, messages, fetched, time.monotonic() - began), out.poll_log)
    return listings.poll_summaries(accepted)


def run_candle_poll(responses: DataFrame, pairs: DataFrame, out: PollOutputs) -> DataFrame:
    """Publish one candle envelope per poll and write the side reports; returns the
    poll summaries."""
    began, fetched = time.monotonic(), _fetch(responses)
    judged = candles.judged_responses(responses).checkpoint()
    scanned = candles.scanned_from(judged, pairs)
    messages = candle_messages(scanned)
    write_topic(messages.select("key", "value", "topic"), out.topic)
    _append(candles.rejected_from(judged, pairs).withColumn("source", F.lit(S.CANDLE_SOURCE)), out.rejected)
    labelled = judged.join(pairs.select("pair"), "pair", "left_semi")
    failed = labelled.groupBy("poll_id").agg(F.count_if(F.col("status") != 200).alias("failed_requests")).withColumn(
        "source", F.lit(S.CANDLE_SOURCE)
    )
    _append(failed, out.failed_requests)
    items = scanned.groupBy("poll_id").agg(F.count(F.lit(1)).alias("items"))
    _append(metrics.logged_polls(responses, items, messages, fetched, time.monotonic() - began), out.poll_log)
    return candles.poll_envelopes(scanned).select("poll_id", "envelope_time", "record_count", "symbols")


def listing_poll_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the listing poll job over the landed listing responses; returns one row per
    published envelope."""
    ensure_utc(spark)
    out = PollOutputs.under(run_dir(spark, "listing-poll"))
    summary = run_listing_poll(read_table(spark, data_dir, "listing_responses"), out)
    return summary.checkpoint()


def candle_poll_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the candle poll job for the currencies known from stored ticks."""
    ensure_utc(spark)
    out = PollOutputs.under(run_dir(spark, "candle-poll"))
    pairs = symbols.known_pairs(read_table(spark, data_dir, "raw_ticks"))
    return run_candle_poll(read_table(spark, data_dir, "candle_responses"), pairs, out).checkpoint()


def poll_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both poll jobs and return the log they wrote, one row per landed poll; the
    metrics of that log are stored beside it."""
    root = run_dir(ensure_utc(spark), "poll-log")
    out = PollOutputs.under(root)
    run_listing_poll(read_table(spark, data_dir, "listing_responses"), out)
    pairs = symbols.known_pairs(read_table(spark, data_dir, "raw_ticks"))
    run_candle_poll(read_table(spark, data_dir, "candle_responses"), pairs, out)
    log = read_table(spark, root, "poll_log")
    metrics.poll_metrics(metrics.distinct_polls(log)).write.parquet(f"{root}/poll_metrics")
    return log


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish accepted listing envelopes to the listing topic and read them back."""
    ensure_utc(spark)
    out = PollOutputs.under(run_dir(spark, "topic-publish"))
    run_listing_poll(read_table(spark, data_dir, "listing_responses"), out)
    back = envelopes.decode(read_topic(spark, out.topic, S.LISTING_TOPIC))
    return back.select("topic", "envelope_time", "record_count")
