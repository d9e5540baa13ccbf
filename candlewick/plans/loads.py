"""Batch loads from landed responses straight into the raw tables.

A load judges every landed response once, appends the accepted rows to the raw store
under its own ``batch_id`` (so running the same load again replaces what it wrote) and
saves the rejected responses with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import schemas as S
from candlewick.functions.time import utc_date
from candlewick.operators import candles, listings, rollups, symbols
from candlewick.plans import maintenance
from candlewick.plans.maintenance import RAW_CANDLE_STORE_DDL, RAW_TICK_STORE_DDL
from candlewick.session import ensure_utc, run_dir
from candlewick.sources import store
from candlewick.sources.tables import read_table


def _save_rejects(rejects: DataFrame, path: str, load_id: str) -> None:
    out = rejects.withColumn("batch_id", F.lit(load_id))
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def load_listing_ticks(responses: DataFrame, raw_path: str, rejects_path: str, load_id: str) -> None:
    """Append the ticks of accepted listing polls and save rejected polls."""
    judged = listings.judged_polls(responses).checkpoint()
    ticks = listings.ticks_from_records(listings.accepted_from(judged), "polled_at")
    store.append_raw(ticks.withColumn("batch_id", F.lit(load_id)), raw_path, "timestamp")
    rejected = listings.rejected_from(judged, responses).withColumn("source", F.lit(S.LISTING_SOURCE))
    _save_rejects(rejected, rejects_path, load_id)


def load_candles(responses: DataFrame, pairs: DataFrame, raw_path: str, rejects_path: str, load_id: str) -> None:
    """Append one candle per usable response of a known pair and save the rejects."""
    judged = candles.judged_responses(responses).checkpoint()
    rows = candles.candle_rows(candles.scanned_from(judged, pairs))
    store.append_raw(rows.withColumn("batch_id", F.lit(load_id)), raw_path, "record_datetime")
    rejected = candles.rejected_from(judged, pairs).withColumn("source", F.lit(S.CANDLE_SOURCE))
    _save_rejects(rejected, rejects_path, load_id)


def backfill_candles(responses: DataFrame, pairs: DataFrame, raw_path: str, load_id: str) -> DataFrame:
    """Append the finished candles of landed responses whose ids the raw store lacks; returns them.

    A second run finds nothing to add. Only the days that the responses cover are read."""
    spark = responses.sparkSession
    found = candles.finished_candles(responses, pairs).withColumn("dt", utc_date("record_datetime")).checkpoint()
    days = [r.dt.isoformat() for r in found.select("dt").distinct().collect()]
    known = store.read_days(spark, raw_path, RAW_CANDLE_STORE_DDL, days).select("id")
    new = found.drop("dt").join(known, "id", "left_anti").checkpoint()
    store.append_raw(new.withColumn("batch_id", F.lit(load_id)), raw_path, "record_datetime")
    return new.select(*S.RAW_CANDLE_COLUMNS)


def candle_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in the raw candles from the landed responses, and return what was added."""
    path = run_dir(ensure_utc(spark), "candle-backfill") + "/raw_candles"
    store.append_raw(read_table(spark, data_dir, "raw_candles"), path, "record_datetime", by_batch=False)
    pairs = symbols.known_pairs(read_table(spark, data_dir, "raw_ticks"))
    return backfill_candles(read_table(spark, data_dir, "candle_responses"), pairs, path, "backfill")


def listings_to_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed listing responses into a raw tick table and return the stored ticks."""
    ensure_utc(spark)
    root = run_dir(spark, "listing-load")
    load_listing_ticks(read_table(spark, data_dir, "listing_responses"), f"{root}/raw_ticks", f"{root}/rejected", "listings")
    if not store.exists(spark, f"{root}/raw_ticks"):
        return spark.createDataFrame([], S.RAW_TICK_DDL)
    return store.read_store(spark, f"{root}/raw_ticks", RAW_TICK_STORE_DDL).select(*S.RAW_TICK_COLUMNS)


def candles_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed candle responses of known symbols into a raw candle table and return
    the stored candles."""
    ensure_utc(spark)
    root = run_dir(spark, "candle-load")
    pairs = symbols.known_pairs(read_table(spark, data_dir, "raw_ticks"))
    load_candles(read_table(spark, data_dir, "candle_responses"), pairs, f"{root}/raw_candles", f"{root}/rejected", "candles")
    if not store.exists(spark, f"{root}/raw_candles"):
        return spark.createDataFrame([], S.RAW_CANDLE_DDL)
    return store.read_store(spark, f"{root}/raw_candles", RAW_CANDLE_STORE_DDL).select(*S.RAW_CANDLE_COLUMNS)


def usd_tick_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ticks from landed listing responses and roll them up, then correct those that were
    priced in another currency than USD; returns the corrections."""
    stores = maintenance.Stores.under(run_dir(ensure_utc(spark), "usd-repair"))
    responses = read_table(spark, data_dir, "listing_responses")
    load_listing_ticks(responses, stores.raw_ticks, f"{stores.raw_ticks}_rejected", "listings")
    ticks = store.read_store(spark, stores.raw_ticks, RAW_TICK_STORE_DDL)
    store.write_days(maintenance.with_history_date(rollups.hourly_prices(ticks)), stores.price_history)
    wrong = listings.ticks_not_in_usd(listings.accepted_polls(responses)).checkpoint()
    maintenance.repair_quotes(spark, stores, wrong)
    return wrong
