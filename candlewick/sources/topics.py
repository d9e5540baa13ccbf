"""Topics: Kafka when a broker is named, otherwise topic-partitioned Parquet files with
the same columns as Spark's Kafka source (key, value, topic, partition, offset,
timestamp), so the same readers and writers serve both."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from candlewick import schemas as S
from candlewick.sources.store import exists

KAFKA_PREFIX = "kafka://"


def _is_kafka(target: str) -> bool:
    return target.startswith(KAFKA_PREFIX)


def _servers(target: str) -> str:
    return target[len(KAFKA_PREFIX):]


def write_topic(messages: DataFrame, target: str, load: str | None = None) -> None:
    """Append messages (``key``, ``value``, ``topic``) to Kafka or to files by topic.

    On files, each Spark task writes one topic partition and numbers its rows without
    a shuffle; offsets start above everything written before, as recorded in a small
    ``_next_offset`` marker that each write updates with the largest offset it used
    (counted during the write), so no write has to scan the topic. With ``load`` (for
    example a micro-batch id) the messages go to their own ``load=`` folder with
    dynamic overwrite, so writing the same load again replaces it instead of adding
    duplicates. Keep one layout per topic folder: always with ``load`` or never."""
    if _is_kafka(target):
        messages.select("key", "value", "topic").write.format("kafka").option(
            "kafka.bootstrap.servers", _servers(target)
        ).save()
        return
    spark = messages.sparkSession
    start = _next_offset(spark, target)
    out = messages.select(
        "key", "value", "topic",
        F.spark_partition_id().alias("partition"),
        (F.monotonically_increasing_id() + F.lit(start)).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    obs = Observation("topic-write")
    observed = out.observe(obs, F.max("offset").alias("last"))
    if load is None:
        observed.write.mode("append").partitionBy("topic").parquet(target)
    else:
        (
            observed.withColumn("load", F.lit(load))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("topic", "load")
            .parquet(target)
        )
    last = obs.get["last"]
    if last is not None:
        spark.createDataFrame([(int(last) + 1,)], "next bigint").coalesce(1).write.mode("overwrite").parquet(
            _marker(target)
        )


def _marker(target: str) -> str:
    return f"{target.rstrip('/')}/_next_offset"


def _next_offset(spark: SparkSession, target: str) -> int:
    if not exists(spark, _marker(target)):
        return 0
    row = spark.read.parquet(_marker(target)).first()
    return 0 if row is None or row[0] is None else int(row[0])


def read_topic(spark: SparkSession, target: str, topic: str | None = None) -> DataFrame:
    """Every message of a topic (or of all topics) as a batch DataFrame."""
    if _is_kafka(target):
        df = (
            spark.read.format("kafka").option("kafka.bootstrap.servers", _servers(target))
            .option("subscribe", topic).option("startingOffsets", "earliest").load()
        )
    else:
        df = spark.read.schema(S.struct_type(S.TOPIC_MESSAGE_DDL)).parquet(target)
        if topic is not None:
            df = df.filter(F.col("topic") == topic)
    return df.select("key", "value", "topic", "partition", "offset", "timestamp")


def read_topic_stream(spark: SparkSession, target: str, topic: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic as an unbounded stream from the earliest message on.

    ``target`` is ``kafka://servers`` or a folder (or file) of Parquet messages in the
    Kafka source's columns."""
    if _is_kafka(target):
        df = (
            spark.readStream.format("kafka").option("kafka.bootstrap.servers", _servers(target))
            .option("subscribe", topic).option("startingOffsets", "earliest").load()
        )
    else:
        reader = spark.readStream.schema(S.struct_type(S.TOPIC_MESSAGE_DDL))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        from candlewick.sources.tables import stream_source_path

        df = reader.parquet(stream_source_path(spark, target)).filter(F.col("topic") == topic)
    return df.select("key", "value", "topic", "partition", "offset", "timestamp")
