"""Landing a topic unchanged, from its earliest message on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick import schemas as S
from candlewick.session import ensure_utc, run_dir
from candlewick.sources.tables import table_path
from candlewick.sources.topics import read_topic_stream
from candlewick.streaming.runner import drain_to_files


def land_topic(spark: SparkSession, source: str, topic: str, sink: str, checkpoint: str) -> None:
    """Copy every message of ``topic`` into a Parquet sink; resumable."""
    stream = read_topic_stream(spark, source, topic).select("partition", "offset", "timestamp", "value")
    drain_to_files(stream, checkpoint, sink)


def topic_subscribe(spark: SparkSession, data_dir: str, topic: str = S.CANDLE_TOPIC) -> DataFrame:
    """Land the candle topic, stop, resume from the checkpoint (nothing is read twice),
    and return what landed."""
    ensure_utc(spark)
    root = run_dir(spark, "subscribe")
    source = table_path(data_dir, "topic_messages")
    land_topic(spark, source, topic, f"{root}/landed", f"{root}/checkpoint")
    land_topic(spark, source, topic, f"{root}/landed", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/landed")


# DuckDB reference for the landed candle topic over a view named topic_messages.
LANDED_CANDLE_TOPIC_SQL = """
SELECT "partition", "offset", "timestamp", value FROM topic_messages WHERE topic = 'mkt.candles.raw'
"""
