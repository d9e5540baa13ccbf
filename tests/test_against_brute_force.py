"""Spark jobs over landed responses and topic messages equal plain-Python versions."""

import pytest

from candlewick.plans import ingest_jobs, loads, poll_jobs
from candlewick.streaming import workers
from tests import brute
from tests.conftest import data_root

SCALES = ["sf0.01", "odd"]


def _dir(scale):
    import os

    return os.path.join(data_root(), scale)


def _norm(v):
    if isinstance(v, float) and v != v:
        return "NaN"
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple(str(x) for x in r))


@pytest.mark.parametrize("scale", SCALES)
def test_listing_scan(spark, scale):
    got = [tuple(r) for r in ingest_jobs.listing_scan(spark, _dir(scale)).select(
        "poll_id", "position", "id", "symbol", "name").collect()]
    assert _sorted(got) == _sorted(brute.listing_scan(_dir(scale)))


@pytest.mark.parametrize("scale", SCALES)
def test_listing_poll_job(spark, scale):
    got = {r.poll_id: (r.record_count, list(r.symbols)) for r in poll_jobs.listing_poll_job(spark, _dir(scale)).collect()}
    want = {p: (len(c), [x["symbol"] for x in c]) for p, (_, c) in brute.accepted_listing_polls(_dir(scale)).items()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_coin_reasons(spark, scale):
    v = ingest_jobs.validate_payloads(spark, _dir(scale)).filter("source = 'COIN_MARKET_CAP_API'")
    got = [tuple(r) for r in v.select("source", "poll_id", "pair", "position", "reject_reason").collect()]
    assert _sorted(got) == _sorted(brute.coin_reasons(_dir(scale)))


@pytest.mark.parametrize("scale", SCALES)
def test_candles_to_raw(spark, scale):
    want = _sorted(brute.candles_to_raw(_dir(scale)))
    assert _sorted(tuple(r) for r in ingest_jobs.candles_to_raw(spark, _dir(scale)).collect()) == want
    assert _sorted(tuple(r) for r in loads.candles_to_raw(spark, _dir(scale)).collect()) == want


@pytest.mark.parametrize("scale", SCALES)
def test_listings_to_ticks_load(spark, scale):
    want = sorted(
        (c["symbol"], polled_at.tz_convert("UTC").tz_localize(None).to_pydatetime(), c["quotes"][0].get("price"))
        for polled_at, coins in brute.accepted_listing_polls(_dir(scale)).values() for c in coins
    )
    got = sorted((r.currency, r.timestamp, r.price) for r in loads.listings_to_ticks(spark, _dir(scale)).collect())
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_reject_key_conflicts(spark, scale):
    ticks = brute.load(_dir(scale), "raw_ticks")
    stored = {(r.currency, r.timestamp.tz_convert("UTC").tz_localize(None).to_pydatetime()) for r in ticks.itertuples()}
    want = brute.key_conflicts(brute.listing_messages(_dir(scale)), stored)
    got = {(r.partition, r.offset): r.reject_reason for r in ingest_jobs.reject_key_conflicts(spark, _dir(scale)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_tick_worker_stores_each_key_once(spark, scale):
    msgs = brute.listing_messages(_dir(scale))
    ok = []
    for m in msgs:
        recs = m["records"]
        if any(r.get("symbol") is None for r in recs):
            continue
        if any(len(r["symbol"]) > 10 or (r.get("name") is not None and len(r["name"]) > 255) for r in recs):
            continue
        ok.append(m)
    verdict = brute.key_conflicts(ok, set())
    want = sorted(
        (r["symbol"], m["time"]) for m in ok if verdict[(m["partition"], m["offset"])] is None
        for r in m["records"]
    )
    got_df = workers.tick_worker(spark, _dir(scale))
    got = sorted((r.currency, r.timestamp) for r in got_df.select("currency", "timestamp").collect())
    assert got == want
    assert got_df.count() == got_df.select("currency", "timestamp").distinct().count()
