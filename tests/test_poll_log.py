"""The poll log that the poll jobs write, and the metrics that are read from it."""

import json
import os

import duckdb
from pyspark.sql import functions as F

from candlewick import schemas as S
from candlewick.operators import symbols
from candlewick.plans import metrics_jobs, poll_jobs
from candlewick.session import ensure_utc, run_dir
from candlewick.sources.tables import read_table
from candlewick.sources.topics import read_topic


def _landed(data_dir, table):
    """(source, poll_id) -> distinct (pair, status, body) of the landed responses."""
    polls = {}
    path = os.path.join(data_dir, f"{table}.parquet")
    for source, poll, *response in duckdb.sql(f"SELECT source, poll_id, pair, status, body FROM '{path}'").fetchall():
        polls.setdefault((source, poll), set()).add(tuple(response))
    return polls


def _listed(status, body):
    """Coins that a listing response holds among its first 25."""
    if status != 200:
        return 0
    try:
        return len(json.loads(body)["data"]["cryptoCurrencyList"][:25])
    except (KeyError, TypeError, ValueError):
        return 0


def test_poll_log_holds_every_landed_poll(spark, sf001):
    ensure_utc(spark)
    root = run_dir(spark, "poll-log-test")
    out = poll_jobs.PollOutputs.under(root)
    pairs = symbols.known_pairs(read_table(spark, sf001, "raw_ticks"))
    poll_jobs.run_listing_poll(read_table(spark, sf001, "listing_responses"), out)
    candles = poll_jobs.run_candle_poll(read_table(spark, sf001, "candle_responses"), pairs, out)
    log = {(r.source, r.poll_id): r for r in read_table(spark, root, "poll_log").collect()}

    listings, responses = _landed(sf001, "listing_responses"), _landed(sf001, "candle_responses")
    assert set(log) == set(listings) | set(responses)
    for key, landed in (listings | responses).items():
        assert log[key].requests == len(landed)
        assert log[key].failed_requests == sum(status != 200 for _, status, _ in landed)
        assert 0 < log[key].fetch_seconds < log[key].total_seconds
    for key, landed in listings.items():
        assert log[key].items == sum(_listed(status, body) for _, status, body in landed)
    accepted = {r.poll_id: r.record_count for r in candles.collect()}
    assert {poll: log[source, poll].items for source, poll in responses} == {
        poll: accepted.get(poll, 0) for _, poll in responses
    }
    for topic, polls in ((S.LISTING_TOPIC, listings), (S.CANDLE_TOPIC, responses)):
        published = read_topic(spark, out.topic, topic).select(F.octet_length("value")).collect()
        assert sorted(r[0] for r in published) == sorted(n for k in polls if (n := log[k].payload_bytes))

    durations = {r.source: r.asDict() for r in metrics_jobs.poll_duration_summary(spark, root).collect()}
    assert all(min(v for k, v in r.items() if k != "source") > 0 for r in durations.values()) and len(durations) == 2

    counts = {r.source: r.requests for r in metrics_jobs.poll_request_counts(spark, root).collect()}
    assert sum(counts.values()) == sum(map(len, (listings | responses).values()))
