"""Streaming rollups over several micro-batches equal the batch rollups, late rows
included, and a restart adds nothing."""

import os
import tempfile
import time

from pyspark.sql import functions as F

from candlewick import schemas as S
from candlewick.operators import rollups
from candlewick.session import ensure_utc
from candlewick.sources import store
from candlewick.sources.tables import read_table
from candlewick.streaming import hourly


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _land_in_batches(spark, df, order_col, n, folder):
    """Write ``df`` as ``n`` files in arrival order (one micro-batch each)."""
    batches = sorted(r[0] for r in df.select(order_col).distinct().collect())
    size = max(1, len(batches) // n)
    for i in range(0, len(batches), size):
        part = df.filter(df[order_col].isin(batches[i:i + size]))
        part.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)


def test_price_stream_over_many_batches_equals_batch(spark, sf0001):
    ensure_utc(spark)
    ticks = read_table(spark, sf0001, "raw_ticks")
    root = tempfile.mkdtemp(prefix="stream-test-")
    _land_in_batches(spark, ticks, "batch_id", 6, f"{root}/landed")
    stream = spark.readStream.schema(ticks.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/landed")
    for _ in range(2):
        hourly.maintain(stream, hourly.add_prices, f"{root}/hist", f"{root}/ckpt")
    got = sorted(map(tuple, hourly.stored_prices(spark, f"{root}/hist").collect()),
                 key=str)
    want = sorted(map(tuple, rollups.hourly_prices(ticks).select(*S.PRICE_HISTORY_COLUMNS).collect()), key=str)
    assert len(os.listdir(f"{root}/landed")) > 2
    assert got == want


def test_ohlc_stream_over_many_batches_equals_batch(spark, sf0001):
    ensure_utc(spark)
    candles = read_table(spark, sf0001, "raw_candles")
    root = tempfile.mkdtemp(prefix="stream-test-")
    _land_in_batches(spark, candles, "batch_id", 6, f"{root}/landed")
    stream = spark.readStream.schema(candles.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/landed")
    hourly.maintain(stream, hourly.add_ohlc, f"{root}/hist", f"{root}/ckpt")
    got = sorted(map(tuple, hourly.stored_ohlc(spark, f"{root}/hist").collect()),
                 key=str)
    want = sorted(map(tuple, rollups.hourly_ohlc(candles, close_from="first").collect()), key=str)
    assert got == want


def test_windowed_prices_with_a_covering_watermark_equal_batch(spark, sf0001):
    ensure_utc(spark)
    ticks = read_table(spark, sf0001, "raw_ticks")
    root = tempfile.mkdtemp(prefix="stream-test-")
    _land_in_batches(spark, ticks, "batch_id", 4, f"{root}/landed")
    stream = spark.readStream.schema(ticks.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/landed")
    q = (
        hourly.windowed_hourly_prices(stream, "60 days")
        .writeStream.outputMode("complete").format("memory").queryName("windowed_prices")
        .option("checkpointLocation", f"{root}/ckpt").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    got = sorted(map(tuple, spark.table("windowed_prices").collect()), key=str)
    want = sorted(map(tuple, rollups.hourly_prices(ticks).collect()), key=str)
    assert got == want


def test_long_running_merge_processes_new_files(spark, sf0001):
    ensure_utc(spark)
    ticks = read_table(spark, sf0001, "raw_ticks")
    root = tempfile.mkdtemp(prefix="stream-test-")
    _land_in_batches(spark, ticks, "batch_id", 2, f"{root}/landed")
    stream = spark.readStream.schema(ticks.schema).parquet(f"{root}/landed")
    q = hourly.maintain(stream, hourly.add_prices, f"{root}/hist", f"{root}/ckpt", every="1 second")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    got = hourly.stored_prices(spark, f"{root}/hist").count()
    assert got == rollups.hourly_prices(ticks).count()


def test_tick_worker_over_many_batches_equals_one_batch(spark, sf001):
    from candlewick.streaming import workers

    ensure_utc(spark)
    msgs = read_table(spark, sf001, "topic_messages").filter(F.col("topic") == S.LISTING_TOPIC)
    root = tempfile.mkdtemp(prefix="stream-test-")
    times = sorted(r[0] for r in msgs.select("timestamp").collect())
    cuts = [times[len(times) // 3], times[2 * len(times) // 3]]
    parts = [msgs.filter(F.col("timestamp") < cuts[0]),
             msgs.filter((F.col("timestamp") >= cuts[0]) & (F.col("timestamp") < cuts[1])),
             msgs.filter(F.col("timestamp") >= cuts[1])]
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{root}/landed")
        time.sleep(0.05)
    workers.consume(spark, f"{root}/landed", S.LISTING_TOPIC, f"{root}/many", f"{root}/q1", f"{root}/c1",
                    "many", max_files_per_trigger=1)
    workers.listing_batch_writer(f"{root}/one", f"{root}/q2", "one")(msgs, 0)
    cols = ["currency", "timestamp", "price"]
    many = store.read_store(spark, f"{root}/many", workers.TICK_STORE_DDL)
    one = store.read_store(spark, f"{root}/one", workers.TICK_STORE_DDL)
    assert many.select("batch_id").distinct().count() == 3
    assert _rows(many.select(*cols)) == _rows(one.select(*cols))
