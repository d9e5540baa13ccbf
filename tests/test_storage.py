"""Partitioned stores: replays replace their partitions, retention deletes from storage
and is idempotent. All rows are made up for the tests."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from candlewick import schemas as S
from candlewick.plans import maintenance
from candlewick.session import ensure_utc
from candlewick.sources import store


def _ticks(spark, rows):
    ensure_utc(spark)
    full = [(c, dt.datetime.fromisoformat(t), "COIN_MARKET_CAP_API", "n", *[1.0] * 13, b) for c, t, b in rows]
    return spark.createDataFrame(full, S.RAW_TICK_DDL + ", batch_id string")


ROWS = [
    ("AAA", "2024-01-15 23:00:00", "b1"),
    ("AAA", "2024-01-16 00:04:59.999999", "b1"),
    ("AAA", "2024-01-16 00:05:00", "b2"),
    ("BBB", "2024-01-16 12:00:00", "b2"),
    ("AAA", "2024-01-29 00:05:00", "b3"),
]


def test_replayed_batch_replaces_its_partition(spark):
    path = tempfile.mkdtemp(prefix="store-") + "/raw"
    df = _ticks(spark, ROWS)
    store.append_raw(df, path, "timestamp")
    store.append_raw(df.filter(F.col("batch_id") == "b2"), path, "timestamp")
    back = store.read_store(spark, path, maintenance.RAW_TICK_STORE_DDL)
    assert back.count() == len(ROWS)
    assert sorted(store.list_partitions(spark, path, "dt")) == ["2024-01-15", "2024-01-16", "2024-01-29"]


def test_retention_deletes_old_days_and_is_idempotent(spark):
    path = tempfile.mkdtemp(prefix="store-") + "/raw"
    store.append_raw(_ticks(spark, ROWS), path, "timestamp", by_batch=False)
    cutoff = dt.datetime(2024, 1, 30, 0, 5) - dt.timedelta(days=14)
    assert store.expire(spark, path, maintenance.RAW_TICK_STORE_DDL, "timestamp", cutoff) == 2
    assert store.expire(spark, path, maintenance.RAW_TICK_STORE_DDL, "timestamp", cutoff) == 0
    assert not os.path.exists(f"{path}/dt=2024-01-15")
    left = sorted(r.timestamp for r in store.read_store(spark, path, maintenance.RAW_TICK_STORE_DDL).collect())
    assert left == [dt.datetime(2024, 1, 16, 0, 5), dt.datetime(2024, 1, 16, 12), dt.datetime(2024, 1, 29, 0, 5)]


def test_nightly_run_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="nightly-")
    stores = maintenance.Stores.under(root)
    store.append_raw(_ticks(spark, ROWS), stores.raw_ticks, "timestamp", by_batch=False)
    candles = spark.createDataFrame(
        [("x", "n", "AAA", 1.0, 2.0, 0.5, 1.5, dt.datetime(2024, 1, 29, 10, 0), "c1")],
        S.RAW_CANDLE_DDL + ", batch_id string",
    )
    store.append_raw(candles, stores.raw_candles, "record_datetime", by_batch=False)
    as_of = dt.datetime(2024, 1, 30, 0, 5)
    first = maintenance.run_daily(spark, stores, as_of)
    second = maintenance.run_daily(spark, stores, as_of)
    assert first["price_history"] == (1, 0) and first["ohlc_history"] == (1, 0)
    assert first["raw_ticks"] == (0, 2)
    assert second["raw_ticks"] == (0, 0) and second["price_history"] == (1, 0)
    hist = store.read_store(spark, stores.price_history, maintenance.PRICE_HISTORY_DDL)
    assert hist.count() == 1


def test_retention_on_batch_partitions_keeps_every_later_row(spark):
    path = tempfile.mkdtemp(prefix="store-") + "/raw"
    rows = [
        ("AAA", "2024-01-16 00:01:00", "b1"),
        ("BBB", "2024-01-16 00:02:00", "b1"),
        ("AAA", "2024-01-16 00:03:00", "b2"),
        ("AAA", "2024-01-16 09:00:00", "b2"),
        ("CCC", "2024-01-16 10:00:00", "b3"),
    ]
    store.append_raw(_ticks(spark, rows), path, "timestamp")
    cutoff = dt.datetime(2024, 1, 16, 0, 5)
    assert store.expire(spark, path, maintenance.RAW_TICK_STORE_DDL, "timestamp", cutoff) == 3
    assert store.list_partitions(spark, f"{path}/dt=2024-01-16", "batch_id") == ["b2", "b3"]
    left = sorted((r.currency, r.batch_id) for r in store.read_store(spark, path, maintenance.RAW_TICK_STORE_DDL).collect())
    assert left == [("AAA", "b2"), ("CCC", "b3")]
    assert store.expire(spark, path, maintenance.RAW_TICK_STORE_DDL, "timestamp", cutoff) == 0


def test_topic_offsets_rise_across_writes(spark):
    from candlewick.sources.topics import read_topic, write_topic

    target = tempfile.mkdtemp(prefix="topic-") + "/topics"
    msgs = spark.range(50).select(
        F.lit(None).cast("binary").alias("key"), F.col("id").cast("string").cast("binary").alias("value"),
        F.lit("t.raw").alias("topic"),
    ).repartition(3)
    write_topic(msgs, target)
    first = read_topic(spark, target, "t.raw").collect()
    write_topic(msgs, target)
    both = read_topic(spark, target, "t.raw").collect()
    assert len(both) == 100 and len({(r.partition, r.offset) for r in both}) == 100
    assert min(r.offset for r in both if r not in first) > max(r.offset for r in first)


def test_rewriting_a_topic_load_replaces_it(spark):
    from candlewick.sources.topics import read_topic, write_topic

    target = tempfile.mkdtemp(prefix="topic-") + "/topics"
    msgs = spark.range(20).select(
        F.lit(None).cast("binary").alias("key"), F.col("id").cast("string").cast("binary").alias("value"),
        F.lit("t.raw").alias("topic"),
    )
    write_topic(msgs, target, load="batch-1")
    write_topic(msgs, target, load="batch-1")
    assert read_topic(spark, target, "t.raw").count() == 20
    write_topic(msgs, target, load="batch-2")
    assert read_topic(spark, target, "t.raw").count() == 40
