"""Batch reports over landed provider responses and topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import schemas as S
from candlewick.functions.time import iso_text
from candlewick.operators import candles, envelopes, listings, quality, symbols
from candlewick.session import ensure_utc
from candlewick.sources.tables import read_table


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(ensure_utc(spark), data_dir, name)


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return symbols.known_pairs(_read(spark, data_dir, "raw_ticks"))


# Listing responses ---------------------------------------------------------------

def listing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed coin of every answered listing poll, with its list position."""
    return listings.listing_scan(_read(spark, data_dir, "listing_responses"))


def top_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 25 coins of each listing poll in the provider's order."""
    return listings.top_listings(_read(spark, data_dir, "listing_responses"))


def normalize_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed coins with every required key, in snake case."""
    return listings.normalize_coins(_read(spark, data_dir, "listing_responses"))


def normalize_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete quote of every listed coin, in snake case and list order."""
    return listings.normalize_quotes(_read(spark, data_dir, "listing_responses"))


def empty_poll_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing polls that returned an empty coin list."""
    return listings.empty_polls(_read(spark, data_dir, "listing_responses"))


def accepted_listing_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing polls accepted whole: envelope time, record count and symbols."""
    return listings.poll_summaries(listings.accepted_polls(_read(spark, data_dir, "listing_responses")))


def build_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One listing envelope per accepted poll: ISO time text and symbols in order."""
    acc = listings.accepted_polls(_read(spark, data_dir, "listing_responses"))
    return acc.select(
        "poll_id",
        F.lit(S.LISTING_SOURCE).alias("source"),
        iso_text("polled_at").alias("timestamp"),
        F.transform("records", lambda r: r.getField("symbol")).alias("symbols"),
        F.size("records").cast("bigint").alias("record_count"),
    )


def encode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted listing envelopes serialized to JSON text, nulls kept."""
    acc = listings.accepted_polls(_read(spark, data_dir, "listing_responses"))
    env = listings.envelopes(acc)
    msgs = envelopes.encode(env, S.LISTING_TOPIC)
    return msgs.select(
        "poll_id",
        F.size(F.from_json(F.col("value").cast("string"), "data array<string>").getField("data")).cast("bigint")
        .alias("record_count"),
        F.col("value").cast("string").alias("value"),
    )


def listings_to_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tick rows straight from landed listing responses."""
    return listings.listings_to_ticks(_read(spark, data_dir, "listing_responses"))


def hourly_prices_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed listing responses through validation to hourly closing prices."""
    from candlewick.operators.rollups import hourly_prices

    return hourly_prices(listings_to_ticks(spark, data_dir))


# Candle responses ----------------------------------------------------------------

def filter_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed response of both pollers as failed, skipped or usable."""
    lst = _read(spark, data_dir, "listing_responses")
    lst_out = lst.select("source", "poll_id", "pair", "status").dropDuplicates(["poll_id"]).select(
        "source", "poll_id", F.lit(None).cast("string").alias("pair"), "status",
        F.when(F.col("status") != 200, F.lit("failed")).otherwise(F.lit("usable")).alias("outcome"),
    )
    return lst_out.unionByName(candles.classify(_read(spark, data_dir, "candle_responses")))


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reject reason, or NULL, for every kept coin and every usable candle response."""
    coins = listings.coin_reject_reasons(_read(spark, data_dir, "listing_responses"))
    cnd = candles.reject_reasons(_read(spark, data_dir, "candle_responses"))
    return coins.unionByName(cnd)


def ingest_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many coins and candle responses ingestion accepts or rejects, by reason."""
    return validate_payloads(spark, data_dir).groupBy("source", "reject_reason").agg(
        F.count(F.lit(1)).alias("items")
    )


def pair_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pair key of each usable candle response."""
    return candles.pair_keys(_read(spark, data_dir, "candle_responses"))


def cursor_candle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entry each candle response's cursor names."""
    return candles.cursor_entries(_read(spark, data_dir, "candle_responses"))


def decode_candle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cursor entries decoded to time and prices."""
    return candles.decoded_entries(_read(spark, data_dir, "candle_responses"))


def attach_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candle responses labelled with the requested pair's currency and name."""
    return candles.attach_symbols(_read(spark, data_dir, "candle_responses"), _pairs(spark, data_dir))


def candle_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One candle per usable response of a known pair."""
    s = candles.scanned_candles(_read(spark, data_dir, "candle_responses"), _pairs(spark, data_dir))
    return s.select("poll_id", "pair", "name", "symbol", "open", "high", "low", "close", "record_datetime")


def candles_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw candle rows straight from landed candle responses."""
    s = candles.scanned_candles(_read(spark, data_dir, "candle_responses"), _pairs(spark, data_dir))
    return candles.candle_rows(s)



def hourly_ohlc_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed candle responses of known symbols to hourly bars, close from the first candle."""
    from candlewick.operators.rollups import hourly_ohlc

    return hourly_ohlc(candles_to_raw(spark, data_dir), close_from="first")


# Topic messages ------------------------------------------------------------------

def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic message decoded as an envelope, or marked as not decodable."""
    return envelopes.decode(_read(spark, data_dir, "topic_messages"))


def flatten_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing envelopes from the topic flattened to tick rows, unvalidated."""
    return envelopes.flatten_ticks(envelopes.listing_envelopes(_read(spark, data_dir, "topic_messages")))


def flatten_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candle envelopes from the topic flattened to candle rows, unvalidated."""
    return envelopes.flatten_candles(envelopes.candle_envelopes(_read(spark, data_dir, "topic_messages")))


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored-column constraint each decodable message breaks, or NULL."""
    return envelopes.constraint_reasons(_read(spark, data_dir, "topic_messages"))


def message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One message per identical payload on a topic, the earliest, with its copy count."""
    return envelopes.dedup_messages(_read(spark, data_dir, "topic_messages"))


def message_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late messages reach each topic relative to their envelope time."""
    return envelopes.lag_report(_read(spark, data_dir, "topic_messages"))


def listing_message_keys(messages: DataFrame) -> DataFrame:
    """Decodable listing messages with records, and the symbols they claim."""
    env = envelopes.listing_envelopes(messages).filter(F.size("records") > 0)
    return env.select(
        "topic", "partition", "offset", "timestamp", "envelope_time",
        F.transform("records", lambda r: r.getField("symbol")).alias("symbols"),
    )


def reject_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing messages judged for (currency, timestamp) key conflicts."""
    msgs = listing_message_keys(_read(spark, data_dir, "topic_messages"))
    stored = _read(spark, data_dir, "raw_ticks")
    return quality.resolve_key_conflicts(msgs, stored)
