"""Jobs that compute the same thing by different routes agree, and approximate
figures stay inside their error bounds."""

import datetime as dt
import hashlib
import os

import pytest

from candlewick.plans import metrics_jobs, poll_jobs
from candlewick.streaming import publish, workers
from tests import brute
from tests.conftest import data_root


def _dir(scale):
    return os.path.join(data_root(), scale)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_candle_worker_matches_plain_python(spark, scale):
    t = brute.load(_dir(scale), "topic_messages")
    want = []
    for r in t[t.topic == "mkt.candles.raw"].itertuples():
        env = brute.envelope(r.value)
        if env is None or not env["data"]:
            continue
        recs = env["data"]
        fields = ["name", "symbol", "open", "high", "low", "close", "record_datetime"]
        if any(not isinstance(x, dict) or any(x.get(f) is None for f in fields) for x in recs):
            continue
        for x in recs:
            when = dt.datetime.fromisoformat(x["record_datetime"])
            epoch = int((when - dt.datetime(1970, 1, 1)).total_seconds())
            cid = hashlib.sha256(f"{x['symbol']}|{epoch}".encode()).hexdigest()
            want.append((cid, x["name"], x["symbol"], float(x["open"]), float(x["close"]), when))
    got = [(r.id, r.name, r.symbol, r.open, r.close, r.record_datetime)
           for r in workers.candle_worker(spark, _dir(scale)).collect()]
    assert sorted(got) == sorted(want)


def test_publish_stream_equals_the_poll_jobs(spark, sf001):
    lst = {("mkt.listings.raw", r.poll_id, r.envelope_time, r.record_count)
           for r in poll_jobs.listing_poll_job(spark, sf001).collect()}
    cnd = {("mkt.candles.raw", r.poll_id, r.envelope_time, r.record_count)
           for r in poll_jobs.candle_poll_job(spark, sf001).collect()}
    got = [tuple(r) for r in publish.publish_stream(spark, sf001).collect()]
    assert len(got) == len(set(got))
    assert set(got) == lst | cnd


def test_topic_publish_reads_back_every_envelope(spark, sf001):
    want = sorted((r.envelope_time, r.record_count) for r in poll_jobs.listing_poll_job(spark, sf001).collect())
    back = poll_jobs.topic_publish(spark, sf001).collect()
    assert {r.topic for r in back} == {"mkt.listings.raw"}
    assert sorted((r.envelope_time, r.record_count) for r in back) == want


def test_quantiles_fall_inside_the_rank_band(spark, sf001):
    polls = brute.load(sf001, "poll_log").drop_duplicates("poll_id")
    for r in metrics_jobs.poll_duration_quantiles(spark, sf001).collect():
        values = sorted(polls[polls.source == r.source].total_seconds)
        n = len(values)
        lo = values.index(r.seconds) + 1
        hi = n - values[::-1].index(r.seconds)
        assert lo - 0.01 * n - 1 <= r.q * n <= hi + 0.01 * n + 1
