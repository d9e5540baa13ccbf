"""Rows that ingestion left out and that later jobs add: candles between polls, and good ticks
of rejected messages. Compared with plain Python over the same tables."""

import datetime as dt
import hashlib
import json
import os
import re

import duckdb

from candlewick import schemas as S
from candlewick.operators import symbols
from candlewick.plans import loads
from candlewick.session import ensure_utc, run_dir
from candlewick.sources import store
from candlewick.sources.tables import read_table, table_path
from candlewick.streaming import workers


def rows_of(data_dir, table, columns="*"):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(f"SELECT {columns} FROM '{os.path.join(data_dir, table)}.parquet'").fetchall()


def is_number(text):
    return isinstance(text, str) and re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text) is not None


def missing_candles(data_dir):
    names = {}
    for currency, time, name in rows_of(data_dir, "raw_ticks", 'currency, "timestamp", name'):
        if name is not None and (currency not in names or names[currency][0] < time):
            names[currency] = time, name
    known = {r[0] for r in rows_of(data_dir, "raw_candles", "id")}
    found = {}
    for poll, polled, pair, status, body in rows_of(data_dir, "candle_responses", "poll_id, polled_at, pair, status, body"):
        symbol = pair.removesuffix("USD")
        result = json.loads(body).get("result") if status == 200 else None
        if symbol + "USD" != pair or symbol not in names or result is None or not set(result) - {"last"}:
            continue
        for place, entry in enumerate(result[min(set(result) - {"last"})]):
            if entry[0] <= result["last"] and all(map(is_number, entry[1:5])):
                key = hashlib.sha256(f"{symbol}|{entry[0]}".encode()).hexdigest()
                seen = (polled, poll, -place, symbol, *map(float, entry[1:5]), entry[0])
                found[key] = max(found.get(key, seen), seen)
    return {k: (names[v[3]][1], *v[3:]) for k, v in found.items() if k not in known}


def test_backfill_adds_each_missing_candle_once(spark, sf001):
    path = run_dir(ensure_utc(spark), "backfill-test") + "/raw_candles"
    raw = read_table(spark, sf001, "raw_candles")
    store.append_raw(raw, path, "record_datetime", by_batch=False)
    pairs = symbols.known_pairs(read_table(spark, sf001, "raw_ticks"))
    responses = read_table(spark, sf001, "candle_responses")
    added = loads.backfill_candles(responses, pairs, path, "backfill-1").collect()
    want = missing_candles(sf001)
    epoch = dt.datetime(1970, 1, 1)
    got = {
        r.id: (r.name, r.symbol, r.open, r.high, r.low, r.close, int((r.record_datetime - epoch).total_seconds())) for r in added
    }
    assert len(got) == len(added) > 0 and got == want
    assert loads.backfill_candles(responses, pairs, path, "backfill-2").count() == 0
    assert store.read_store(spark, path, loads.RAW_CANDLE_STORE_DDL).count() == raw.count() + len(added)


def sound(record):
    symbol, name = record.get("symbol"), record.get("name")
    return symbol is not None and len(symbol) <= 10 and len(name or "") <= 255 and bool(record.get("quotes"))


def test_recovery_stores_good_ticks_of_rejected_messages(spark, sf001):
    root = run_dir(ensure_utc(spark), "recovery-test")
    paths = [f"{root}/{x}" for x in ("raw_ticks", "quarantine")]
    workers.consume(spark, table_path(sf001, "topic_messages"), S.LISTING_TOPIC, *paths, f"{root}/checkpoint", "ticks")

    def keys():
        return [(r.currency, r.timestamp, r.price) for r in store.read_store(spark, paths[0], workers.TICK_STORE_DDL).collect()]

    before = keys()
    taken, want, messages = {k[:2] for k in before}, {}, rows_of(sf001, "topic_messages", '"timestamp", "partition", "offset", topic, value')
    for *_, topic, value in sorted(messages, key=lambda m: m[:3]):
        try:
            envelope = json.loads(value)
            time = dt.datetime.fromisoformat(envelope["timestamp"])
        except (ValueError, KeyError, TypeError):
            continue
        for record in envelope["data"] if topic == S.LISTING_TOPIC else []:
            if sound(record) and (record["symbol"], time) not in taken:
                want.setdefault((record["symbol"], time), record["quotes"][0]["price"])
    found = workers.recover_ticks(spark, *paths, f"{root}/rejected", "recovered").collect()
    assert {(r.currency, r.timestamp): r.price for r in found} == want and len(found) == len(want) > 0
    assert sorted(keys(), key=str) == sorted(before + [(*k, p) for k, p in want.items()], key=str)
    reasons = {r.reject_reason for r in spark.read.parquet(f"{root}/rejected").collect()}
    assert reasons <= {"null_column", "too_long", "no_quotes", "duplicate_key"}
    assert workers.recover_ticks(spark, *paths, f"{root}/rejected", "recovered-2").count() == 0


def test_recovered_keys_are_stored_once(spark, tmp_path):
    """All messages are made up: AAA is stored, then comes twice in a message that is sent twice."""
    def message(offset, *coins):
        data = [{"symbol": s, "name": "n", "quotes": [{"name": "USD", "price": p}] if p else []} for s, p in coins]
        value = json.dumps({"source": S.LISTING_SOURCE, "timestamp": "2025-05-01T12:00:00", "data": data})
        return None, value.encode(), S.LISTING_TOPIC, 0, offset, dt.datetime(2025, 5, 1, 13)

    bad = ("AAA", 2.0), ("BBB", 3.0), ("BBB", 4.0), (None, 5.0), ("C" * 11, 6.0), ("DDD", None)
    paths = [str(tmp_path / x) for x in ("raw", "quarantine")]
    batch = spark.createDataFrame([message(1, ("AAA", 1.0)), message(3, *bad), message(2, *bad)], S.TOPIC_MESSAGE_DDL)
    workers.listing_batch_writer(*paths, "load")(batch, 0)
    assert [(r.currency, r.price) for r in workers.recover_ticks(spark, *paths, f"{tmp_path}/left", "again").collect()] == [("BBB", 3.0)]
    left = {(r.offset, r.position, r.reject_reason) for r in spark.read.parquet(f"{tmp_path}/left").collect()}
    other = {(3, "null_column"), (4, "too_long"), (5, "no_quotes")}
    assert left == {(2, 0, "duplicate_key"), (2, 2, "duplicate_key"), (3, 0, "duplicate_key"), (3, 1, "duplicate_key"),
                    (3, 2, "duplicate_key"), *((o, *x) for o in (2, 3) for x in other)}
