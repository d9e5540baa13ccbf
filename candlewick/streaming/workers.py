"""Topic consumers that validate whole messages and append raw rows.

Each micro-batch is judged message by message; an accepted message's records are
written to the raw store under ``dt=<day>/batch_id=<load>-<micro-batch>``, with
dynamic partition overwrite, so a micro-batch replayed after a failure replaces its
own partitions instead of duplicating rows. Rejected messages go to a quarantine
table with their reason. The listing consumer also checks tick keys against what is
already stored, reading only the days the batch touches and leaving out the batch's
own partitions (which a replay may already have written).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import schemas as S
from candlewick.functions.time import utc_date
from candlewick.operators import envelopes, quality
from candlewick.operators.listings import ticks_from_records
from candlewick.session import ensure_utc, run_dir
from candlewick.sources import store
from candlewick.sources.tables import table_path
from candlewick.sources.topics import read_topic_stream
from candlewick.streaming.runner import drain, start

log = logging.getLogger(__name__)

#: How often a micro-batch is tried before its messages are quarantined.
ATTEMPTS = 3
BATCH_FAILED, RELOADED = "batch_failed", "reloaded"

TICK_STORE_DDL = S.RAW_TICK_DDL + ", batch_id string, dt date"
CANDLE_STORE_DDL = S.RAW_CANDLE_DDL + ", batch_id string, dt date"


def _load_id(load: str, batch_id: int) -> str:
    return f"{load}-{batch_id:010d}"


def _quarantine(rejected: DataFrame, path: str, load_id: str) -> None:
    out = rejected.select("topic", "partition", "offset", "timestamp", "value", "reject_reason").withColumn(
        "batch_id", F.lit(load_id)
    )
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def _decoded(batch: DataFrame, record_ddl: str) -> DataFrame:
    return envelopes.with_envelope(batch, record_ddl)


def decode_listing_batch(batch: DataFrame) -> DataFrame:
    """A listing micro-batch with ``decoded``, ``source``, ``envelope_time`` and parsed
    ``records``."""
    return _decoded(batch, S.COIN_RECORD_DDL)


def judge_listing_messages(d: DataFrame, stored: DataFrame) -> DataFrame:
    """Every decoded listing message (see ``decode_listing_batch``) with
    ``reject_reason`` (NULL when accepted): bad_json, empty_poll, null_column,
    too_long or duplicate_key."""
    first = (
        F.when(~F.col("decoded"), F.lit("bad_json"))
        .when(F.size("records") == 0, F.lit("empty_poll"))
        .when(F.col("envelope_time").isNull(), F.lit("null_column"))
        .otherwise(envelopes.listing_constraint_reason(d, source_stored=False))
    )
    d = d.withColumn("reject_reason", first)
    candidates = d.filter(F.col("reject_reason").isNull()).withColumn(
        "symbols", F.transform("records", lambda r: r.getField("symbol"))
    )
    keyed = quality.resolve_key_conflicts(candidates, stored).withColumnRenamed("reject_reason", "key_reason")
    judged = d.join(keyed, ["topic", "partition", "offset"], "left")
    return judged.withColumn("reject_reason", F.coalesce("reject_reason", "key_reason")).drop("key_reason")


def judge_candle_messages(batch: DataFrame) -> DataFrame:
    """Every candle message of a batch with ``reject_reason``: bad_json, empty_poll,
    null_column, or NULL when accepted."""
    d = _decoded(batch, S.CANDLE_RECORD_DDL)
    reason = (
        F.when(~F.col("decoded"), F.lit("bad_json"))
        .when(F.size("records") == 0, F.lit("empty_poll"))
        .otherwise(envelopes.candle_constraint_reason(d))
    )
    return d.withColumn("reject_reason", reason)


def _stored_ticks(spark: SparkSession, sink: str, days: list[str], exclude_batch: str) -> DataFrame:
    stored = store.read_days(spark, sink, TICK_STORE_DDL, days)
    return stored.filter(F.col("batch_id") != F.lit(exclude_batch)).select("currency", "timestamp")


def store_listing_batch(batch: DataFrame, sink: str, load_id: str) -> DataFrame:
    """Append a listing micro-batch's accepted ticks; returns all its messages, judged."""
    decoded = decode_listing_batch(batch)
    found = decoded.select(utc_date("envelope_time").alias("day")).distinct().collect()
    days = [r["day"].isoformat() for r in found if r["day"] is not None]
    judged = judge_listing_messages(decoded, _stored_ticks(batch.sparkSession, sink, days, load_id)).persist()
    ticks = ticks_from_records(judged.filter(F.col("reject_reason").isNull()), "envelope_time", "records")
    store.append_raw(ticks.withColumn("batch_id", F.lit(load_id)), sink, "timestamp")
    return judged


def store_candle_batch(batch: DataFrame, sink: str, load_id: str) -> DataFrame:
    """Append a candle micro-batch's valid candles; returns all its messages, judged. There
    is no key check: a candle sent again is stored again."""
    judged = judge_candle_messages(batch).persist()
    rows = envelopes.flatten_candles(judged.filter(F.col("reject_reason").isNull()))
    store.append_raw(rows.withColumn("batch_id", F.lit(load_id)), sink, "record_datetime")
    return judged


def _batch_writer(store_batch, sink: str, quarantine: str, load: str, attempts: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        load_id = _load_id(load, batch_id)
        batch = batch.persist()
        try:
            for attempt in range(1, attempts + 1):
                try:
                    judged = store_batch(batch, sink, load_id)
                    _quarantine(judged.filter(F.col("reject_reason").isNotNull()), quarantine, load_id)
                    judged.unpersist()
                    return
                except Exception:
                    log.exception("micro-batch %s failed, attempt %s of %s", load_id, attempt, attempts)
            _quarantine(batch.withColumn("reject_reason", F.lit(BATCH_FAILED)), quarantine, load_id)
        finally:
            batch.unpersist()

    return write


def listing_batch_writer(sink: str, quarantine: str, load: str, attempts: int = ATTEMPTS):
    """A ``foreachBatch`` function for the listing topic. A micro-batch that fails is tried
    again; after ``attempts`` its messages are quarantined, from where ``reload_failed``
    can store them."""
    return _batch_writer(store_listing_batch, sink, quarantine, load, attempts)


def candle_batch_writer(sink: str, quarantine: str, load: str, attempts: int = ATTEMPTS):
    """As ``listing_batch_writer``, for the candle topic."""
    return _batch_writer(store_candle_batch, sink, quarantine, load, attempts)


def reload_failed(spark: SparkSession, topic: str, sink: str, quarantine: str) -> list[str]:
    """Store the messages of micro-batches that were quarantined as a whole; returns their ids.

    A batch keeps its id, so whatever the failed attempts had stored is replaced. In the
    quarantine its accepted messages are then marked ``reloaded``."""
    store_batch = store_listing_batch if topic == S.LISTING_TOPIC else store_candle_batch
    held = spark.read.parquet(quarantine).filter((F.col("topic") == topic) & (F.col("reject_reason") == BATCH_FAILED))
    held = held.withColumn("key", F.lit(None).cast("binary")).drop("reject_reason").checkpoint()
    load_ids = sorted(r["batch_id"] for r in held.select("batch_id").distinct().collect())
    for load_id in load_ids:
        judged = store_batch(held.filter(F.col("batch_id") == load_id).drop("batch_id"), sink, load_id)
        _quarantine(judged.fillna({"reject_reason": RELOADED}), quarantine, load_id)
        judged.unpersist()
    return load_ids


def _record_reason(record, decoded_time) -> F.Column:
    """Why a single record of a rejected message can't become a tick, or NULL."""
    too_long = (F.length(record["symbol"]) > S.MAX_CURRENCY_LEN) | (F.length(record["name"]) > S.MAX_NAME_LEN)
    return (
        F.when(decoded_time.isNull() | record["symbol"].isNull(), F.lit("null_column"))
        .when(too_long, F.lit("too_long"))
        .when(F.get(record["quotes"], 0).isNull(), F.lit("no_quotes"))
    )


def recover_ticks(spark: SparkSession, sink: str, quarantine: str, rejected: str, load_id: str) -> DataFrame:
    """Store the good ticks of listing messages that were rejected as a whole; returns them.

    A record is good if its symbol, name and quotes can be stored and nothing stored has its
    key (symbol and envelope time). Of several with one key, the earliest message counts,
    and in it the first record. The others go to ``rejected`` with a reason, ``duplicate_key``
    if the key was taken. A second run finds nothing to store. Messages that do not parse
    are left in the quarantine, as are failed micro-batches, which ``reload_failed`` stores."""
    if not store.exists(spark, quarantine):
        return spark.createDataFrame([], S.RAW_TICK_DDL)
    held = spark.read.parquet(quarantine).filter(
        (F.col("topic") == S.LISTING_TOPIC) & ~F.col("reject_reason").isin(BATCH_FAILED, RELOADED)
    )
    records = decode_listing_batch(held.select("topic", "partition", "offset", "timestamp", "value")).filter("decoded")
    records = records.select(
        "topic", "partition", "offset", "timestamp", "envelope_time", F.posexplode("records").alias("position", "record")
    )
    records = records.withColumn("reject_reason", _record_reason(F.col("record"), F.col("envelope_time"))).checkpoint()
    days = [r[0].isoformat() for r in records.select(utc_date("envelope_time")).distinct().collect() if r[0]]
    stored = store.read_days(spark, sink, TICK_STORE_DDL, days)
    stored = stored.select(F.col("currency").alias("symbol"), F.col("timestamp").alias("envelope_time"), F.lit(True).alias("taken"))
    order = F.struct("timestamp", "partition", "offset", "position")
    good = records.filter("reject_reason IS NULL").withColumn("symbol", F.col("record.symbol"))
    first = good.groupBy("symbol", "envelope_time").agg(F.min(order).alias("first"))
    judged = good.join(first, ["symbol", "envelope_time"]).join(stored, ["symbol", "envelope_time"], "left")
    taken = F.col("taken").isNotNull() | (F.col("first") != order)
    judged = judged.withColumn("reject_reason", F.when(taken, F.lit("duplicate_key"))).checkpoint()
    # A message landed twice under one offset is one message.
    new = judged.filter("reject_reason IS NULL").dropDuplicates(["symbol", "envelope_time"])
    ticks = ticks_from_records(new.withColumn("records", F.array("record")), "envelope_time").checkpoint()
    store.append_raw(ticks.withColumn("batch_id", F.lit(load_id)), sink, "timestamp")
    left = records.filter("reject_reason IS NOT NULL").unionByName(
        judged.filter("reject_reason IS NOT NULL").select(*records.columns)
    )
    left.withColumn("batch_id", F.lit(load_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id").parquet(rejected)
    return ticks


def consume(spark: SparkSession, source: str, topic: str, sink: str, quarantine: str, checkpoint: str,
            load: str, max_files_per_trigger: int | None = None, every: str | None = None):
    """Consume a topic into its raw store, resumable from ``checkpoint``.

    Without ``every`` it drains what is available and returns; with ``every`` (for
    example ``"2 minutes"``) it starts a long-running query and returns its handle."""
    writer = (listing_batch_writer if topic == S.LISTING_TOPIC else candle_batch_writer)(sink, quarantine, load)
    stream = read_topic_stream(spark, source, topic, max_files_per_trigger)
    if every:
        return start(stream, checkpoint, writer, every)
    drain(stream, checkpoint, writer)
    return None


def tick_worker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the listing topic into a raw tick store, stop, resume (nothing is stored
    twice) and return the stored ticks."""
    ensure_utc(spark)
    root = run_dir(spark, "tick-worker")
    src = table_path(data_dir, "topic_messages")
    for _ in range(2):
        consume(spark, src, S.LISTING_TOPIC, f"{root}/raw_ticks", f"{root}/quarantine", f"{root}/checkpoint", "ticks")
    if not store.exists(spark, f"{root}/raw_ticks"):
        return spark.createDataFrame([], S.RAW_TICK_DDL)
    return store.read_store(spark, f"{root}/raw_ticks", TICK_STORE_DDL).select(*S.RAW_TICK_COLUMNS)


def rejected_tick_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the listing topic, then recover the good ticks of the messages it rejected."""
    root, src = run_dir(ensure_utc(spark), "tick-recovery"), table_path(data_dir, "topic_messages")
    consume(spark, src, S.LISTING_TOPIC, f"{root}/raw_ticks", f"{root}/quarantine", f"{root}/checkpoint", "ticks")
    return recover_ticks(spark, f"{root}/raw_ticks", f"{root}/quarantine", f"{root}/rejected_records", "recovered")


def candle_worker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the candle topic into a raw candle store, stop, resume and return the
    stored candles, repeats included."""
    ensure_utc(spark)
    root = run_dir(spark, "candle-worker")
    src = table_path(data_dir, "topic_messages")
    for _ in range(2):
        consume(spark, src, S.CANDLE_TOPIC, f"{root}/raw_candles", f"{root}/quarantine", f"{root}/checkpoint", "candles")
    if not store.exists(spark, f"{root}/raw_candles"):
        return spark.createDataFrame([], S.RAW_CANDLE_DDL)
    return store.read_store(spark, f"{root}/raw_candles", CANDLE_STORE_DDL).select(*S.RAW_CANDLE_COLUMNS)
