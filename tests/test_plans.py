"""Physical plan checks: no Python evaluation, one shuffle per rollup, and time filters
pushed into the Parquet scan."""

import re

import pytest

from candlewick.plans import ingest_jobs, metrics_jobs, rollup_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    """The adaptive plan after execution, without its initial-plan section."""
    df.collect()
    return _plan(df).split("== Initial Plan ==")[0]


BATCH_JOBS = [
    rollup_jobs.hourly_prices, rollup_jobs.hourly_ohlc, rollup_jobs.hourly_ohlc_last_close,
    rollup_jobs.join_bucket_edges, rollup_jobs.daily_last_tick, rollup_jobs.latest_tick_per_currency,
    rollup_jobs.symbol_renames, rollup_jobs.tick_coverage_gaps, rollup_jobs.tick_candle_divergence,
    ingest_jobs.listing_scan, ingest_jobs.normalize_quotes, ingest_jobs.validate_payloads,
    ingest_jobs.candles_to_raw, ingest_jobs.listings_to_ticks, ingest_jobs.encode_envelopes,
    ingest_jobs.flatten_ticks, ingest_jobs.flatten_candles, ingest_jobs.enforce_constraints,
    ingest_jobs.message_dedup, metrics_jobs.poll_metrics_job, metrics_jobs.poll_duration_quantiles,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_evaluation(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF", plan)


@pytest.mark.parametrize("job", [rollup_jobs.hourly_prices, rollup_jobs.hourly_ohlc, rollup_jobs.hourly_extremes,
                                 rollup_jobs.symbol_universe, rollup_jobs.daily_last_tick])
def test_rollups_shuffle_once(spark, sf0001, job):
    plan = _final_plan(job(spark, sf0001))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_one_pass_bars_scan_candles_once(spark, sf0001):
    plan = _plan(rollup_jobs.hourly_ohlc(spark, sf0001))
    assert plan.count("FileScan parquet") == 1


@pytest.mark.parametrize("job,column", [
    (rollup_jobs.lookback_filter, "timestamp"),
    (rollup_jobs.nightly_ohlc_rollup_as_written, "record_datetime"),
    (rollup_jobs.expired_row_counts, "timestamp"),
])
def test_time_filters_reach_the_scan(spark, sf0001, job, column):
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", _plan(job(spark, sf0001)))
    assert any(column in p and ("GreaterThanOrEqual" in p or "LessThan" in p) for p in pushed)


def test_scans_read_only_needed_columns(spark, sf0001):
    df = rollup_jobs.hourly_prices(spark, sf0001)
    formatted = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    schema = re.search(r"ReadSchema: struct<([^>]*)>", formatted).group(1)
    assert "percent_change" not in schema and "batch_id" not in schema
