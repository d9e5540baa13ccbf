"""Remaining parsing and reporting jobs checked against plain-Python versions."""

import collections
import datetime as dt
import hashlib
import os

import pytest

from candlewick.plans import ingest_jobs
from tests import brute
from tests.conftest import data_root

SCALES = ["sf0.01", "odd"]


def _dir(scale):
    return os.path.join(data_root(), scale)


def _key(r):
    return tuple(str(x) for x in r)


def _nan(v):
    return "NaN" if isinstance(v, float) and v != v else v


@pytest.mark.parametrize("scale", SCALES)
def test_top_listings(spark, scale):
    want = []
    for r in brute.listing_responses(_dir(scale)).itertuples():
        if r.status != 200:
            continue
        for i, c in enumerate((brute.coin_list(r.body) or [])[:25]):
            c = c if isinstance(c, dict) else {}
            want.append((r.poll_id, i + 1, c.get("symbol"), c.get("cmcRank")))
    got = [tuple(r) for r in ingest_jobs.top_listings(spark, _dir(scale)).collect()]
    assert sorted(got, key=_key) == sorted(want, key=_key)


@pytest.mark.parametrize("scale", SCALES)
def test_build_envelopes_and_empty_polls(spark, scale):
    acc = brute.accepted_listing_polls(_dir(scale))
    want = {}
    for p, (polled_at, coins) in acc.items():
        t = polled_at.tz_convert("UTC").tz_localize(None).to_pydatetime()
        text = t.strftime("%Y-%m-%dT%H:%M:%S") + (f".{t.microsecond:06d}" if t.microsecond else "")
        want[p] = (text, [c["symbol"] for c in coins], len(coins))
    got = {r.poll_id: (r.timestamp, list(r.symbols), r.record_count)
           for r in ingest_jobs.build_envelopes(spark, _dir(scale)).collect()}
    assert got == want
    empty = {r.poll_id for r in brute.listing_responses(_dir(scale)).itertuples()
             if r.status == 200 and brute.coin_list(r.body) == []}
    assert {r.poll_id for r in ingest_jobs.empty_poll_guard(spark, _dir(scale)).collect()} == empty


def _usable_candles(scale):
    cr = brute.load(_dir(scale), "candle_responses").drop_duplicates(["poll_id", "pair"])
    for r in cr.itertuples():
        if r.status == 200 and brute.has_result(r.body):
            yield r


@pytest.mark.parametrize("scale", SCALES)
def test_cursor_and_decoded_candles(spark, scale):
    import json

    want_cursor, want_decoded = [], []
    for r in _usable_candles(scale):
        res = json.loads(r.body)["result"]
        keys = sorted(k for k in res if k != "last")
        if not keys:
            continue
        last = brute._epoch(res.get("last"))
        entry = next((e for e in res[keys[0]] if isinstance(e, list) and e and brute._epoch(e[0]) == last
                      and last is not None), None)
        text = None if entry is None else [json.dumps(x) if not isinstance(x, str) else x for x in entry]
        want_cursor.append((r.poll_id, r.pair, last, text))
        if entry is not None:
            nums = [float(x) if isinstance(x, (int, float)) or (isinstance(x, str) and brute.NUM.match(x)) else None
                    for x in (entry[1:5] + [None] * 4)[:4]]
            when = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=brute._epoch(entry[0]))
            want_decoded.append((r.poll_id, r.pair, when, *nums, any(n is None for n in nums)))
    got_cursor = [(r.poll_id, r.pair, r.last_epoch, None if r.entry is None else list(r.entry))
                  for r in ingest_jobs.cursor_candle(spark, _dir(scale)).collect()]
    assert sorted(got_cursor, key=_key) == sorted(want_cursor, key=_key)
    got_decoded = [tuple(r) for r in ingest_jobs.decode_candle(spark, _dir(scale)).collect()]
    assert sorted(got_decoded, key=_key) == sorted(want_decoded, key=_key)


@pytest.mark.parametrize("scale", SCALES)
def test_attach_symbols(spark, scale):
    pairs = brute.known_pairs(_dir(scale))
    cr = brute.load(_dir(scale), "candle_responses").drop_duplicates(["poll_id", "pair"])
    want = [(r.poll_id, r.pair, *pairs[r.pair], r.status) for r in cr.itertuples() if r.pair in pairs]
    got = [tuple(r) for r in ingest_jobs.attach_symbols(spark, _dir(scale)).collect()]
    assert sorted(got, key=_key) == sorted(want, key=_key)


@pytest.mark.parametrize("scale", SCALES)
def test_flatten_ticks_and_candles(spark, scale):
    t = brute.load(_dir(scale), "topic_messages")
    want_ticks, want_candles = [], []
    for r in t.itertuples():
        env = brute.envelope(r.value)
        if env is None:
            continue
        for x in env["data"]:
            x = x if isinstance(x, dict) else {}
            if r.topic == "mkt.listings.raw":
                q = x.get("quotes")
                if isinstance(q, list) and q:
                    want_ticks.append((x.get("symbol"), brute.parse_time(env["timestamp"]), _nan(q[0].get("price"))))
            else:
                when = dt.datetime.fromisoformat(x["record_datetime"]) if x.get("record_datetime") else None
                cid = None
                if x.get("symbol") is not None and when is not None:
                    epoch = int((when - dt.datetime(1970, 1, 1)).total_seconds())
                    cid = hashlib.sha256(f"{x['symbol']}|{epoch}".encode()).hexdigest()
                want_candles.append((cid, x.get("symbol"), when))
    got_ticks = [(r.currency, r.timestamp, _nan(r.price)) for r in ingest_jobs.flatten_ticks(spark, _dir(scale)).collect()]
    assert sorted(got_ticks, key=_key) == sorted(want_ticks, key=_key)
    got_candles = [(r.id, r.symbol, r.record_datetime) for r in ingest_jobs.flatten_candles(spark, _dir(scale)).collect()]
    assert sorted(got_candles, key=_key) == sorted(want_candles, key=_key)


@pytest.mark.parametrize("scale", SCALES)
def test_message_lag_report(spark, scale):
    t = brute.load(_dir(scale), "topic_messages")
    lags = collections.defaultdict(list)
    for r in t.itertuples():
        env = brute.envelope(r.value)
        if env is None:
            continue
        broker = r.timestamp.tz_convert("UTC").tz_localize(None).to_pydatetime()
        lags[r.topic].append((broker - brute.parse_time(env["timestamp"])).total_seconds())
    got = {r.topic: (r.messages, r.late_messages, r.max_lag_seconds)
           for r in ingest_jobs.message_lag_report(spark, _dir(scale)).collect()}
    assert set(got) == set(lags)
    for topic, values in lags.items():
        n, late, mx = got[topic]
        assert (n, late) == (len(values), sum(v > 3600 for v in values))
        assert abs(mx - max(values)) < 1e-6


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_reject_report(spark, scale):
    counts = collections.Counter((s, reason) for s, _, _, _, reason in brute.coin_reasons(_dir(scale)))
    for r in _usable_candles(scale):
        counts[("KRAKEN_API", brute.candle_pick(r.body)[0])] += 1
    got = {(r.source, r.reject_reason): r.items for r in ingest_jobs.ingest_reject_report(spark, _dir(scale)).collect()}
    assert got == dict(counts)
