"""Both pollers' publishing as streams over landed responses.

Each micro-batch's polls become envelopes on their provider's topic. A registry of
published polls (per topic) keeps a copy of a poll that lands in a later micro-batch
from being published twice. All responses of a poll have to land together, in one file:
those that come in a later micro-batch than the poll's first ones are not published.
Messages carry the poll id as their key so the topic can be tied back to polls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.time import utc_date
from candlewick.operators import candles, envelopes, listings, symbols
from candlewick.plans.poll_jobs import candle_messages, listing_messages
from candlewick.session import ensure_utc, run_dir
from candlewick.sources import store
from candlewick.sources.tables import stream_table
from candlewick.sources.topics import read_topic, write_topic
from candlewick.streaming.runner import drain

REGISTRY_DDL = "poll_id bigint, topic string, dt date"
NAMES_DDL = "currency string, name string, named_at timestamp, batch_id string"


def _publish(msgs: DataFrame, topics: str, registry: str, load: str) -> None:
    """Publish the polls of ``msgs`` not published before. The registry is partitioned
    by poll day, and copies of a poll share its time, so only the days in the batch are
    read. Messages are written under ``load`` (the micro-batch), so a replayed
    micro-batch replaces its own messages: on topic files publishing is effectively
    once."""
    spark = msgs.sparkSession
    keyed = msgs.withColumn("dt", utc_date("envelope_time")).checkpoint()
    days = [r[0].isoformat() for r in keyed.select("dt").distinct().collect() if r[0] is not None]
    done = store.read_days(spark, registry, REGISTRY_DDL, days)
    new = keyed.join(done, ["poll_id", "topic", "dt"], "left_anti").checkpoint()
    write_topic(new.select("key", "value", "topic"), topics, load=load)
    new.select("poll_id", "topic", "dt").write.mode("append").partitionBy("dt").parquet(registry)


def listing_publisher(topics: str, registry: str, empty_report: str):
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        accepted = listings.accepted_polls(batch)
        _publish(listing_messages(accepted, key_by_poll=True), topics, registry, f"listings-{batch_id:010d}")
        listings.empty_polls(batch).write.mode("append").parquet(empty_report)

    return on_batch


def name_recorder(names: str):
    """Keeps the small table of currencies and their names up to date with new raw ticks."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        found = symbols.latest_names(batch).withColumn("batch_id", F.lit(f"b{batch_id:010d}"))
        store.write_days(found, names, "batch_id")

    return on_batch


def candle_publisher(spark: SparkSession, names: str, topics: str, registry: str):
    """Publishes candles of the currencies that ``names`` (see ``name_recorder``) holds by then."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        pairs = symbols.request_pairs(symbols.joined_names(store.read_store(spark, names, NAMES_DDL)))
        msgs = candle_messages(candles.scanned_candles(batch, pairs), key_by_poll=True)
        _publish(msgs, topics, registry, f"candles-{batch_id:010d}")

    return on_batch


def publish_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both response tables as streams; returns the topics' contents."""
    ensure_utc(spark)
    root = run_dir(spark, "publish-stream")
    topics, registry = f"{root}/topics", f"{root}/published"
    for _ in range(2):
        drain(stream_table(spark, data_dir, "listing_responses"), f"{root}/ckpt-listings",
              listing_publisher(topics, registry, f"{root}/empty_polls"))
        drain(stream_table(spark, data_dir, "raw_ticks"), f"{root}/ckpt-names", name_recorder(f"{root}/names"))
        drain(stream_table(spark, data_dir, "candle_responses"), f"{root}/ckpt-candles",
              candle_publisher(spark, f"{root}/names", topics, registry))
    msgs = read_topic(spark, topics)
    d = envelopes.decode(msgs).join(msgs.select("topic", "partition", "offset", "key"), ["topic", "partition", "offset"])
    return d.select(
        "topic", F.col("key").cast("string").cast("bigint").alias("poll_id"), "envelope_time", "record_count"
    )
