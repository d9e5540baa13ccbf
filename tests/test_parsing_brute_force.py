"""More parsing jobs checked row by row against plain-Python versions."""

import datetime as dt
import decimal
import json
import os

import pytest

from candlewick.plans import ingest_jobs, rollup_jobs
from tests import brute
from tests.conftest import data_root

SCALES = ["sf0.01", "odd"]


def _dir(scale):
    return os.path.join(data_root(), scale)


def _nan(v):
    return "NaN" if isinstance(v, float) and v != v else v


def _rows(df, cols):
    return sorted((tuple(_nan(getattr(r, c)) for c in cols) for r in df.collect()), key=str)


def _listing_coins(scale):
    for r in brute.listing_responses(_dir(scale)).itertuples():
        if r.status == 200:
            for i, c in enumerate(brute.coin_list(r.body) or []):
                yield r, i + 1, c


@pytest.mark.parametrize("scale", SCALES)
def test_normalize_quotes(spark, scale):
    want = []
    for r, pos, c in _listing_coins(scale):
        quotes = c.get("quotes") if isinstance(c, dict) else None
        for j, q in enumerate(quotes or []):
            if isinstance(q, dict) and all(k in q for k in brute.REQ_QUOTE):
                want.append((r.poll_id, pos, j + 1, q.get("name"), q.get("price"), q.get("fullyDilluttedMarketCap")))
    cols = ["poll_id", "position", "quote_position", "name", "price", "fully_diluted_market_cap"]
    got = _rows(ingest_jobs.normalize_quotes(spark, _dir(scale)), cols)
    assert got == sorted(((a, b, c, d, _nan(e), _nan(f)) for a, b, c, d, e, f in want), key=str)


@pytest.mark.parametrize("scale", SCALES)
def test_normalize_coins(spark, scale):
    want = []
    for r, pos, c in _listing_coins(scale):
        if isinstance(c, dict) and all(k in c for k in brute.REQ_COIN):
            q = c["quotes"]
            want.append((r.poll_id, pos, c["symbol"], c.get("maxSupply"), c["dateAdded"],
                         len(q) if isinstance(q, list) else None))
    cols = ["poll_id", "position", "symbol", "max_supply", "date_added", "quote_count"]
    assert _rows(ingest_jobs.normalize_coins(spark, _dir(scale)), cols) == sorted(want, key=str)


@pytest.mark.parametrize("scale", SCALES)
def test_filter_and_candle_reasons(spark, scale):
    cr = brute.load(_dir(scale), "candle_responses").drop_duplicates(["poll_id", "pair"])
    want_outcome, want_reason, want_keys = [], [], []
    for r in cr.itertuples():
        outcome = "failed" if r.status != 200 else ("usable" if brute.has_result(r.body) else "skipped")
        want_outcome.append((r.poll_id, r.pair, outcome))
        if outcome == "usable":
            want_reason.append((r.poll_id, r.pair, brute.candle_pick(r.body)[0]))
            res = json.loads(r.body)["result"]
            keys = sorted(k for k in (res if isinstance(res, dict) else {}) if k != "last")
            want_keys.append((r.poll_id, r.pair, len(keys), keys[0] if keys else None))
    fr = ingest_jobs.filter_responses(spark, _dir(scale)).filter("source = 'KRAKEN_API'")
    assert _rows(fr, ["poll_id", "pair", "outcome"]) == sorted(want_outcome, key=str)
    vp = ingest_jobs.validate_payloads(spark, _dir(scale)).filter("source = 'KRAKEN_API'")
    assert _rows(vp, ["poll_id", "pair", "reject_reason"]) == sorted(want_reason, key=str)
    assert _rows(ingest_jobs.pair_key(spark, _dir(scale)), ["poll_id", "pair", "key_count", "pair_key"]) == sorted(
        want_keys, key=str)


@pytest.mark.parametrize("scale", SCALES)
def test_decode_envelopes_and_lag(spark, scale):
    t = brute.load(_dir(scale), "topic_messages")
    want = []
    for r in t.itertuples():
        env = brute.envelope(r.value)
        if env is None:
            want.append((r.topic, r.partition, r.offset, False, None, None))
        else:
            want.append((r.topic, r.partition, r.offset, True, brute.parse_time(env["timestamp"]), len(env["data"])))
    cols = ["topic", "partition", "offset", "decoded", "envelope_time", "record_count"]
    assert _rows(ingest_jobs.decode_envelopes(spark, _dir(scale)), cols) == sorted(want, key=str)


@pytest.mark.parametrize("scale", SCALES)
def test_enforce_constraints(spark, scale):
    t = brute.load(_dir(scale), "topic_messages")
    want = []
    for r in t.itertuples():
        env = brute.envelope(r.value)
        if env is None:
            continue
        recs = env["data"]
        if r.topic == "mkt.listings.raw":
            if any(not isinstance(x, dict) or x.get("symbol") is None for x in recs):
                reason = "null_column"
            elif any(len(x["symbol"]) > 10 or len(x.get("name") or "") > 255 for x in recs) or len(env["source"]) > 50:
                reason = "too_long"
            else:
                reason = None
        else:
            fields = ["name", "symbol", "open", "high", "low", "close", "record_datetime"]
            bad = any(not isinstance(x, dict) or any(x.get(f) is None for f in fields) for x in recs)
            reason = "null_column" if bad else None
        want.append((r.topic, r.partition, r.offset, reason))
    cols = ["topic", "partition", "offset", "reject_reason"]
    assert _rows(ingest_jobs.enforce_constraints(spark, _dir(scale)), cols) == sorted(want, key=str)


def test_encoded_envelopes_decode_back(spark, sf001):
    accepted = brute.accepted_listing_polls(sf001)
    for r in ingest_jobs.encode_envelopes(spark, sf001).collect():
        polled_at, coins = accepted[r.poll_id]
        env = json.loads(r.value)
        assert env["source"] == "COIN_MARKET_CAP_API"
        assert dt.datetime.fromisoformat(env["timestamp"]) == polled_at.tz_convert("UTC").tz_localize(None)
        assert [c["symbol"] for c in env["data"]] == [c["symbol"] for c in coins]
        assert all("max_supply" in c and len(c["quotes"][0]) == 17 for c in env["data"])
        assert r.record_count == len(coins)


def test_history_decimals(spark, sf001):
    prices = {(r.record_datetime, r.symbol): r for r in rollup_jobs.hourly_prices(spark, sf001).collect()}
    for r in rollup_jobs.history_decimals(spark, sf001).collect():
        p = prices[(r.record_datetime, r.symbol)]
        for col in ("price", "volume", "market_cap"):
            v = getattr(p, col)
            if v is None or v != v or abs(v) >= 1e20:
                assert getattr(r, col) is None
            else:
                ctx = decimal.Context(prec=60, rounding=decimal.ROUND_HALF_UP)
                want = decimal.Decimal(repr(v)).quantize(decimal.Decimal("1e-18"), context=ctx)
                assert getattr(r, col) == want
