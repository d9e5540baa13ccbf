"""Each query with reference SQL equals that SQL run by DuckDB over the same tables."""

import inspect

import pytest

from candlewick.operators import candles, envelopes, listings, metrics, reports, rollups, symbols
from candlewick.plans import ingest_jobs, maintenance, metrics_jobs, rollup_jobs
from candlewick.streaming import hourly, subscribe
from candlewick.streaming import metrics as stream_metrics
from tests.compare import assert_same

# The run time that the reference SQL is written for.
AS_OF = "2025-05-29 00:05:00"

CASES = [
    (rollup_jobs.price_risk_report, reports.PRICE_RISK_SQL),
    (rollup_jobs.market_cap_history, reports.MARKET_CAP_HISTORY_SQL),
    (maintenance.ohlc_history_write, maintenance.OHLC_HISTORY_WRITE_SQL),
    (rollup_jobs.hourly_prices, rollups.HOURLY_PRICES_SQL),
    (rollup_jobs.hour_end, rollups.HOUR_END_SQL),
    (rollup_jobs.hourly_extremes, rollups.HOURLY_EXTREMES_SQL),
    (rollup_jobs.hourly_first_candle, rollups.HOURLY_FIRST_CANDLE_SQL),
    (rollup_jobs.hourly_ohlc, rollups.HOURLY_OHLC_SQL),
    (rollup_jobs.hourly_ohlc_last_close, rollups.HOURLY_OHLC_LAST_CLOSE_SQL),
    (rollup_jobs.join_bucket_edges, rollups.JOIN_BUCKET_EDGES_SQL),
    (rollup_jobs.default_open_close, rollups.HOURLY_OHLC_SQL),
    (rollup_jobs.daily_last_tick, rollups.DAILY_LAST_TICK_SQL),
    (rollup_jobs.symbol_universe, symbols.SYMBOL_UNIVERSE_SQL),
    (rollup_jobs.request_pairs, symbols.REQUEST_PAIRS_SQL),
    (rollup_jobs.symbol_renames, symbols.SYMBOL_RENAMES_SQL),
    (rollup_jobs.candle_latest_revision, symbols.CANDLE_LATEST_REVISION_SQL),
    (metrics_jobs.poll_metrics_job, metrics.POLL_METRICS_SQL),
    (metrics_jobs.poll_request_counts, metrics.POLL_REQUEST_COUNTS_SQL),
    (metrics_jobs.poll_volume_totals, metrics.POLL_VOLUME_TOTALS_SQL),
    (metrics_jobs.poll_duration_summary, metrics.POLL_DURATION_SUMMARY_SQL),
    (metrics_jobs.poll_duration_histogram, metrics.POLL_DURATION_HISTOGRAM_SQL),
    (rollup_jobs.lookback_filter, rollup_jobs.LOOKBACK_TICKS_SQL),
    (maintenance.nightly_price_rollup_as_written, rollup_jobs.NIGHTLY_PRICE_ROLLUP_SQL),
    (maintenance.nightly_ohlc_rollup_as_written, rollup_jobs.NIGHTLY_OHLC_ROLLUP_SQL),
    (rollup_jobs.expired_row_counts, rollup_jobs.EXPIRED_ROW_COUNTS_SQL),
    (rollup_jobs.latest_tick_per_currency, rollup_jobs.LATEST_TICK_SQL),
    (ingest_jobs.message_dedup, envelopes.MESSAGE_DEDUP_SQL),
    (maintenance.retain_ticks, maintenance.RETAINED_TICKS_SQL),
    (maintenance.retain_candles, maintenance.RETAINED_CANDLES_SQL),
    (maintenance.raw_append, maintenance.RAW_APPEND_SQL),
    (maintenance.history_write, maintenance.HISTORY_WRITE_SQL),
    (maintenance.daily_maintenance, maintenance.DAILY_MAINTENANCE_SQL),
    (maintenance.maintenance_catch_up, maintenance.CATCH_UP_SQL),
    (hourly.hourly_prices_stream, rollups.HOURLY_PRICES_SQL),
    (hourly.hourly_ohlc_stream, rollups.HOURLY_OHLC_SQL),
    (stream_metrics.poll_metrics_stream, stream_metrics.POLL_METRICS_BY_HOUR_SQL),
    (subscribe.topic_subscribe, subscribe.LANDED_CANDLE_TOPIC_SQL),
    (rollup_jobs.daily_ohlc, reports.DAILY_OHLC_SQL),
    (rollup_jobs.tick_coverage_gaps, reports.TICK_COVERAGE_GAPS_SQL),
    (rollup_jobs.tick_candle_divergence, reports.TICK_CANDLE_DIVERGENCE_SQL),
    (ingest_jobs.empty_poll_guard, listings.EMPTY_POLLS_SQL),
    (ingest_jobs.filter_responses, candles.RESPONSE_OUTCOMES_SQL),
    (ingest_jobs.pair_key, candles.PAIR_KEYS_SQL),
    (ingest_jobs.message_lag_report, envelopes.MESSAGE_LAG_SQL),
    (rollup_jobs.ordered_ohlc_history, rollup_jobs.ORDERED_OHLC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    at = {"as_of": AS_OF} if "as_of" in inspect.signature(job).parameters else {}
    assert_same(job(spark, sf001, **at), sql, sf001)
