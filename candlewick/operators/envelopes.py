"""Topic messages: encoding, decoding, flattening and whole-message validation.

A message value is a UTF-8 JSON envelope ``{source, timestamp, data: [...]}``. The
envelope time is ISO text without a zone, read as UTC. Each message is judged whole:
one bad record condemns every record of its message, so checks are ``exists`` over the
record array before anything is exploded, and need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick import schemas as S
from candlewick.functions import payloads as P
from candlewick.functions.candles import candle_id
from candlewick.functions.time import parse_iso_utc

ENVELOPE_DDL = "source string, timestamp string, data array<string>"


def encode(envelopes: DataFrame, topic: str) -> DataFrame:
    """Envelopes (``source``, ``timestamp`` text, ``data``) as Kafka-shaped messages:
    NULL key, the JSON value with nulls kept, and the topic."""
    value = F.to_json(F.struct("source", "timestamp", "data"), {"ignoreNullFields": "false"})
    keep = [c for c in envelopes.columns if c not in ("source", "timestamp", "data")]
    return envelopes.select(
        *keep,
        F.lit(None).cast("binary").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
    )


def _parsed(messages: DataFrame) -> DataFrame:
    """Messages with their envelope parsed (``__env``) and ``decoded``.

    The parse is the output of a one-row generator (``inline`` of a single struct):
    filters on ``decoded`` cannot be pushed beneath a generator, so each message is
    parsed once however many fields the filter reads."""
    text = F.col("value").cast("string")
    parse = F.struct(F.from_json(text, ENVELOPE_DDL).alias("__env"), F.json_object_keys(text).alias("__keys"))
    p = messages.select("*", F.inline(F.array(parse)))
    env = F.col("__env")
    decoded = (
        F.col("__keys").isNotNull()
        & env.getField("data").isNotNull()
        & env.getField("source").isNotNull()
        & env.getField("timestamp").isNotNull()
    )
    return p.withColumn("decoded", decoded).drop("__keys")


def decode(messages: DataFrame) -> DataFrame:
    """Every message with ``decoded`` and, when decoded, source, envelope time (UTC)
    and record count."""
    p = _parsed(messages)
    d = F.col("decoded")
    return p.select(
        "topic", "partition", "offset", "decoded",
        F.when(d, F.col("__env.source")).alias("source"),
        F.when(d, parse_iso_utc(F.col("__env.timestamp"))).alias("envelope_time"),
        F.when(d, F.size("__env.data").cast("bigint")).alias("record_count"),
    )


def with_envelope(messages: DataFrame, record_ddl: str) -> DataFrame:
    """Messages (all columns kept) with ``decoded``, ``source``, ``envelope_time`` and
    ``records`` parsed by ``record_ddl``; the envelope fields are NULL when not decoded."""
    p = _parsed(messages)
    return p.select(
        *messages.columns, "decoded",
        F.col("__env.source").alias("source"),
        parse_iso_utc(F.col("__env.timestamp")).alias("envelope_time"),
        F.transform("__env.data", lambda r: F.from_json(r, record_ddl)).alias("records"),
    )


def decoded_envelopes(messages: DataFrame, topic: str, record_ddl: str) -> DataFrame:
    """Messages of ``topic`` that decode, with their records parsed by ``record_ddl``.

    Keeps the Kafka coordinates and adds ``source``, ``envelope_time`` and ``records``.
    """
    p = _parsed(messages.filter(F.col("topic") == topic)).filter("decoded")
    return p.select(
        "topic", "partition", "offset", "timestamp",
        F.col("__env.source").alias("source"),
        parse_iso_utc(F.col("__env.timestamp")).alias("envelope_time"),
        F.transform("__env.data", lambda r: F.from_json(r, record_ddl)).alias("records"),
    )


def listing_envelopes(messages: DataFrame) -> DataFrame:
    return decoded_envelopes(messages, S.LISTING_TOPIC, S.COIN_RECORD_DDL)


def candle_envelopes(messages: DataFrame) -> DataFrame:
    return decoded_envelopes(messages, S.CANDLE_TOPIC, S.CANDLE_RECORD_DDL)


def flatten_ticks(listing_env: DataFrame) -> DataFrame:
    """One tick per record that has quotes: currency = symbol, the envelope time, the
    listing source tag, and the first quote's measures whatever its name. A message
    sent twice gives its rows twice."""
    from candlewick.operators.listings import ticks_from_records

    kept = listing_env.select(
        "envelope_time", F.filter("records", lambda r: F.size(r.getField("quotes")) > 0).alias("records")
    )
    return ticks_from_records(kept, "envelope_time")


def flatten_candles(candle_env: DataFrame) -> DataFrame:
    """One candle row per record, timed by the record's own ISO time (UTC); the
    envelope's time and source are dropped."""
    rows = candle_env.select(F.explode("records").alias("r"))
    t = parse_iso_utc(F.col("r.record_datetime"))
    return rows.select(
        candle_id(F.col("r.symbol"), t).alias("id"),
        F.col("r.name").alias("name"), F.col("r.symbol").alias("symbol"),
        F.col("r.open").alias("open"), F.col("r.high").alias("high"),
        F.col("r.low").alias("low"), F.col("r.close").alias("close"),
        t.alias("record_datetime"),
    )


def listing_constraint_reason(env: DataFrame, source_stored: bool = True):
    """``null_column`` if a record's symbol is NULL, else ``too_long`` if a symbol is over
    10 characters, a name over 255 or the source over 50; lengths in characters. The source
    counts only where the envelope's own one is stored (``source_stored``)."""
    recs = F.col("records")
    too_long = F.exists(
        recs,
        lambda r: F.coalesce(F.length(r.getField("symbol")) > S.MAX_CURRENCY_LEN, F.lit(False))
        | F.coalesce(F.length(r.getField("name")) > S.MAX_NAME_LEN, F.lit(False)),
    )
    if source_stored:
        too_long = too_long | F.coalesce(F.length("source") > S.MAX_SOURCE_LEN, F.lit(False))
    return F.when(F.exists(recs, lambda r: r.isNull() | r.getField("symbol").isNull()), F.lit("null_column")).when(
        too_long, F.lit("too_long")
    )


_CANDLE_FIELDS = ["name", "symbol", "open", "high", "low", "close", "record_datetime"]


def candle_constraint_reason(env: DataFrame):
    """``null_column`` if any record has a NULL field (an unparsable time counts)."""
    def has_null(r):
        cond = r.isNull()
        for f in _CANDLE_FIELDS:
            cond = cond | r.getField(f).isNull()
        return cond | parse_iso_utc(r.getField("record_datetime")).isNull()

    return F.when(F.exists("records", has_null), F.lit("null_column"))


def constraint_reasons(messages: DataFrame) -> DataFrame:
    """Per decodable message of either topic: the stored-column constraint it breaks, or NULL."""
    lst = listing_envelopes(messages)
    cnd = candle_envelopes(messages)
    return lst.select("topic", "partition", "offset", listing_constraint_reason(lst).alias("reject_reason")).unionByName(
        cnd.select("topic", "partition", "offset", candle_constraint_reason(cnd).alias("reject_reason"))
    )


def dedup_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct (topic, value): the earliest copy by broker time, partition,
    offset, and the number of copies. Messages are told apart by a digest, so no body is
    sorted or shuffled."""
    g = messages.groupBy("topic", F.sha2("value", 256).alias("digest")).agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
    )
    return g.select("topic", "first.partition", "first.offset", "first.timestamp", "copies")


def lag_report(messages: DataFrame, late_after_seconds: float = 3600.0) -> DataFrame:
    """Per topic: decodable messages, those whose broker time trails the envelope time by
    more than ``late_after_seconds``, and the largest lag in seconds."""
    p = _parsed(messages).filter("decoded").select(
        "topic",
        ((F.unix_micros("timestamp") - F.unix_micros(parse_iso_utc(F.col("__env.timestamp")))) / 1e6).alias("lag"),
    )
    return p.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("lag") > late_after_seconds).alias("late_messages"),
        F.max("lag").cast("double").alias("max_lag_seconds"),
    )


# DuckDB reference for dedup_messages over a view named topic_messages.
MESSAGE_DEDUP_SQL = """
SELECT topic, arg_min("partition", ("timestamp", "partition", "offset")) AS "partition",
       arg_min("offset", ("timestamp", "partition", "offset")) AS "offset",
       min("timestamp") AS "timestamp", count(*) AS copies
FROM topic_messages GROUP BY topic, value
"""


# DuckDB reference for lag_report over a view named topic_messages.
MESSAGE_LAG_SQL = """
WITH m AS (
  SELECT topic, "timestamp" AS broker, decode(value) AS v FROM topic_messages
), d AS (
  SELECT topic, broker, v FROM m
  WHERE json_valid(v) AND json_type(v::JSON) = 'OBJECT'
    AND json_type(v::JSON, '$.data') = 'ARRAY'
    AND json_extract_string(v, '$.source') IS NOT NULL
    AND json_extract_string(v, '$.timestamp') IS NOT NULL
), l AS (
  SELECT topic, (epoch_us(broker)
                 - epoch_us(TRY_CAST(json_extract_string(v, '$.timestamp') AS TIMESTAMP) AT TIME ZONE 'UTC')) / 1e6 AS lag
  FROM d
)
SELECT topic, count(*) AS messages, count_if(lag > 3600) AS late_messages, CAST(max(lag) AS DOUBLE) AS max_lag_seconds
FROM l GROUP BY topic
"""
