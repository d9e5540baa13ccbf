"""One malformed record must cost only itself. All rows here are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from candlewick import schemas as S
from candlewick.operators import candles, quality
from candlewick.sources import store
from candlewick.streaming import workers

T = dt.datetime(2025, 5, 1, 12)


def candle_response(poll_id, result):
    return (poll_id, S.CANDLE_SOURCE, T, "AUSD", 200, json.dumps({"error": [], "result": result}))


def test_oversized_cursor_and_epoch_reject_only_their_response(spark):
    good = [1746100800, "1", "2", "0.5", "1.5", "1", "1", 1]
    rows = [
        candle_response(1, {"AUSD": [good], "last": 1746100800}),
        candle_response(2, {"AUSD": [good], "last": 10**19 + 5}),
        candle_response(3, {"AUSD": [[1746100800 * 10**6, *good[1:]]], "last": 1746100800 * 10**6}),
        candle_response(4, None),
    ]
    responses = spark.createDataFrame(rows, S.RESPONSE_DDL)
    reasons = {r.poll_id: r.reason for r in candles.judged_responses(responses).collect()}
    assert reasons == {1: None, 2: "no_cursor_entry", 3: "bad_number", 4: "no_pair_key"}
    assert {r.poll_id for r in candles.pair_keys(responses).collect()} == {1, 2, 3}
    times = {r.poll_id: r.record_datetime for r in candles.decoded_entries(responses).collect()}
    assert times[3] is None and times[1] is not None


def test_messages_without_keys_are_judged(spark):
    ddl = "topic string, partition int, offset bigint, timestamp timestamp, envelope_time timestamp, symbols array<string>"
    rows = [("t", 0, 1, T, None, ["A"]), ("t", 0, 2, T, T, [None, None]), ("t", 0, 3, T, T, ["A"]),
            ("t", 0, 4, T, T, ["A", "B"]), ("t", 0, 5, T, T, ["B"]), ("t", 0, 6, T, None, ["C", "C"])]
    stored = spark.createDataFrame([], "currency string, timestamp timestamp")
    judged = quality.resolve_key_conflicts(spark.createDataFrame(rows, ddl), stored)
    got = {r.offset: r.reject_reason for r in judged.collect()}
    assert got == {1: None, 2: None, 3: None, 4: "duplicate_key", 5: None, 6: "duplicate_key"}


def listing(offset, time, symbol, source="x"):
    coin = {"symbol": symbol, "name": symbol, "quotes": [{"name": "USD", "price": 1.0}]}
    value = json.dumps({"source": source, "timestamp": time, "data": [coin]}).encode()
    return (None, bytearray(value), S.LISTING_TOPIC, 0, offset, T)


def test_a_bad_time_costs_only_its_own_message(spark, tmp_path):
    rows = [listing(1, "2025-05-01T12:00:00", "A"), listing(2, "soon", "B"), listing(3, "2025-05-01T12:00:00", "C", "s" * 60)]
    batch = spark.createDataFrame(rows, S.TOPIC_MESSAGE_DDL)
    workers.listing_batch_writer(f"{tmp_path}/ticks", f"{tmp_path}/bad", "load")(batch, 0)
    assert {r.currency for r in spark.read.parquet(f"{tmp_path}/ticks").collect()} == {"A", "C"}
    bad = spark.read.parquet(f"{tmp_path}/bad").collect()
    assert [(r.offset, r.reject_reason) for r in bad] == [(2, "null_column")]


def test_candle_without_a_time_is_quarantined(spark, tmp_path):
    def message(offset, time):
        candle = {"name": "A", "symbol": "A", "open": 1.0, "high": 1.0, "low": 1.0, "close": 1.0, "record_datetime": time}
        value = json.dumps({"source": "x", "timestamp": "2025-05-01T12:00:00", "data": [candle]}).encode()
        return (None, bytearray(value), S.CANDLE_TOPIC, 0, offset, T)

    batch = spark.createDataFrame([message(1, "2025-05-01T12:00:00"), message(2, "soon")], S.TOPIC_MESSAGE_DDL)
    workers.candle_batch_writer(f"{tmp_path}/candles", f"{tmp_path}/bad", "load")(batch, 0)
    assert spark.read.parquet(f"{tmp_path}/candles").count() == 1
    assert [r.reject_reason for r in spark.read.parquet(f"{tmp_path}/bad").collect()] == ["null_column"]


def test_expiry_leaves_rows_without_a_time(spark, tmp_path):
    ddl = "symbol string, timestamp timestamp, dt date"
    rows = spark.createDataFrame([("A", T), ("B", None), ("C", T + dt.timedelta(days=9))], "symbol string, timestamp timestamp")
    store.append_raw(rows, f"{tmp_path}/raw", "timestamp", by_batch=False)
    assert store.expire(spark, f"{tmp_path}/raw", ddl, "timestamp", T + dt.timedelta(days=5)) == 1
    left = store.read_store(spark, f"{tmp_path}/raw", ddl).select(F.sort_array(F.collect_list("symbol"))).first()[0]
    assert left == ["B", "C"]


def test_a_day_is_written_to_few_files(spark, tmp_path):
    rows = spark.range(20_000).repartition(16).select(
        F.col("id").cast("string").alias("symbol"),
        F.timestamp_seconds(F.lit(1746100800) + F.col("id") % 5 * 86400).alias("timestamp"),
    )
    store.append_raw(rows, f"{tmp_path}/raw", "timestamp", by_batch=False)
    assert len(list(tmp_path.glob("raw/dt=*/*.parquet"))) <= 10


def test_a_passing_failure_loses_and_doubles_nothing(spark, tmp_path, monkeypatch):
    sink, quarantine = f"{tmp_path}/ticks", f"{tmp_path}/bad"
    rows = [listing(1, "2025-05-01T12:00:00", "A"), listing(2, "soon", "B")]
    batch, append, calls = spark.createDataFrame(rows, S.TOPIC_MESSAGE_DDL), store.append_raw, []

    def failing(*args, times, **kwargs):
        calls.append(1)
        if len(calls) <= times:
            raise OSError("storage is away")
        append(*args, **kwargs)

    monkeypatch.setattr(store, "append_raw", lambda *a, **k: failing(*a, times=1, **k))
    workers.listing_batch_writer(sink, quarantine, "first")(batch, 0)
    assert [r.currency for r in spark.read.parquet(sink).collect()] == ["A"]

    calls.clear()
    later = spark.createDataFrame([listing(3, "2025-05-01T13:00:00", "C"), listing(4, "soon", "D")], S.TOPIC_MESSAGE_DDL)
    monkeypatch.setattr(store, "append_raw", lambda *a, **k: failing(*a, times=9, **k))
    workers.listing_batch_writer(sink, quarantine, "second")(later, 0)
    monkeypatch.setattr(store, "append_raw", append)
    assert workers.reload_failed(spark, S.LISTING_TOPIC, sink, quarantine) == ["second-0000000000"]
    assert workers.reload_failed(spark, S.LISTING_TOPIC, sink, quarantine) == []
    assert sorted(r.currency for r in spark.read.parquet(sink).collect()) == ["A", "C"]
    reasons = {r.offset: r.reject_reason for r in spark.read.parquet(quarantine).collect()}
    assert reasons == {2: "null_column", 3: "reloaded", 4: "null_column"}
