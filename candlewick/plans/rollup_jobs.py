"""Batch reports over the stored raw tick and candle tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import schemas as S
from candlewick.functions.decimals import history_decimal
from candlewick.functions.time import hour_end as hour_end_of, utc_date
from candlewick.operators import reports, retention, rollups, symbols
from candlewick.plans.schedule import LOOKBACK, as_timestamp, sql_literal
from candlewick.session import ensure_utc
from candlewick.sources.tables import read_table


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(ensure_utc(spark), data_dir, "raw_ticks")


def _candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(ensure_utc(spark), data_dir, "raw_candles")


def hourly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each currency's closing tick of every UTC hour: price, 24-hour volume, market cap."""
    return rollups.hourly_prices(_ticks(spark, data_dir))


def hour_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw tick with the label of its hour bucket."""
    return _ticks(spark, data_dir).select("currency", "timestamp", hour_end_of("timestamp").alias("hour_end"))


def hourly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last candle time, highest high and lowest low per hour, name and symbol."""
    return rollups.hourly_extremes(_candles(spark, data_dir))


def hourly_first_candle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest candle per hour, name and symbol."""
    return rollups.hourly_first_candle(_candles(spark, data_dir))


def hourly_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bars with open and close both from the hour's first candle."""
    return rollups.hourly_ohlc(_candles(spark, data_dir), close_from="first")


def hourly_ohlc_last_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conventional hourly bars, closing on the hour's last candle."""
    return rollups.hourly_ohlc(_candles(spark, data_dir), close_from="last")


def join_bucket_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly candle groups left-joined to their first candle on the group's edge times."""
    c = _candles(spark, data_dir)
    return rollups.join_bucket_edges(rollups.hourly_extremes(c), rollups.hourly_first_candle(c))


def default_open_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined hourly groups with a missing open or close set to 0."""
    return rollups.hourly_ohlc_by_join(_candles(spark, data_dir))


def daily_last_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each currency's last raw tick of every UTC day, whole (``DISTINCT ON``)."""
    t = _ticks(spark, data_dir).withColumn("day", utc_date("timestamp"))
    return rollups.distinct_on(t, ["day", "currency"], [F.col("timestamp").desc()])


def ordered_ohlc_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly OHLC bars in history order: hour, name, symbol."""
    return rollups.order_history(hourly_ohlc(spark, data_dir))


def history_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly prices with price, volume and market cap as decimal(38,18)."""
    return decimal_prices(hourly_prices(spark, data_dir))


def decimal_prices(prices: DataFrame) -> DataFrame:
    return prices.select(
        "record_datetime", "name", "symbol",
        *[history_decimal(F.col(c)).alias(c) for c in ("price", "volume", "market_cap")],
        "source",
    )


def latest_tick_per_currency(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Each currency's most recent tick at ``as_of``: the current-price view."""
    return symbols.latest_ticks(_ticks(spark, data_dir), sql_literal(as_timestamp(as_of)))


def candle_latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per candle id, the latest stored revision."""
    return symbols.candle_latest_revision(_candles(spark, data_dir))


def symbol_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name per currency over all stored ticks."""
    return symbols.symbol_universe(_ticks(spark, data_dir))


def request_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pairs the candle poller requests."""
    return symbols.request_pairs(symbols.symbol_universe(_ticks(spark, data_dir)))


def symbol_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currencies whose ticks carry more than one name."""
    return symbols.symbol_renames(_ticks(spark, data_dir))


def lookback_filter(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Raw ticks inside the nightly one-day lookback (no upper bound)."""
    cutoff = as_timestamp(as_of) - LOOKBACK
    return retention.since(_ticks(spark, data_dir), "timestamp", cutoff)


def nightly_price_rollup_as_written(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Hourly prices over the one-day lookback from the run time, as the nightly job
    appends them: the first bucket is partial and buckets after the run appear."""
    return rollups.hourly_prices(lookback_filter(spark, data_dir, as_of))


def nightly_ohlc_rollup_as_written(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Hourly bars over the one-day lookback from the run time, close from the first candle."""
    cutoff = as_timestamp(as_of) - LOOKBACK
    c = retention.since(_candles(spark, data_dir), "record_datetime", cutoff)
    return rollups.hourly_ohlc(c, close_from="first")


def expired_row_counts(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Rows per raw table that 14-day retention removes at ``as_of``."""
    cutoff = as_timestamp(as_of) - dt.timedelta(days=S.RETENTION_DAYS)
    t = retention.expired_rows(_ticks(spark, data_dir), "timestamp", cutoff)
    c = retention.expired_rows(_candles(spark, data_dir), "record_datetime", cutoff)
    return t.select(F.lit("raw_ticks").alias("table_name"), "expired_rows").unionByName(
        c.select(F.lit("raw_candles").alias("table_name"), "expired_rows")
    )


# DuckDB reference SQL over views named after the tables, for a run at 2025-05-29 00:05 UTC.
_AS_OF_SQL = "TIMESTAMPTZ '2025-05-29 00:05:00+00'"

# Raw ticks in the one-day lookback.
LOOKBACK_TICKS_SQL = f"""
SELECT * FROM raw_ticks WHERE "timestamp" >= {_AS_OF_SQL} - INTERVAL 1 DAY
"""

# Hourly prices over the one-day lookback.
NIGHTLY_PRICE_ROLLUP_SQL = rollups.HOURLY_PRICES_SQL.replace(
    "FROM raw_ticks", f'FROM raw_ticks WHERE "timestamp" >= {_AS_OF_SQL} - INTERVAL 1 DAY'
)

# Hourly bars over the one-day lookback, close from the first candle.
NIGHTLY_OHLC_ROLLUP_SQL = rollups.HOURLY_OHLC_SQL.replace(
    "FROM raw_candles", f"FROM raw_candles WHERE record_datetime >= {_AS_OF_SQL} - INTERVAL 1 DAY"
)

# Rows per raw table that 14-day retention removes.
EXPIRED_ROW_COUNTS_SQL = f"""
SELECT 'raw_ticks' AS table_name, count(*) AS expired_rows FROM raw_ticks
 WHERE "timestamp" < {_AS_OF_SQL} - INTERVAL 14 DAY
UNION ALL
SELECT 'raw_candles', count(*) FROM raw_candles WHERE record_datetime < {_AS_OF_SQL} - INTERVAL 14 DAY
"""

# Each currency's latest tick at or before as_of.
LATEST_TICK_SQL = f"""
SELECT * EXCLUDE (rn, batch_id) FROM (
  SELECT *, row_number() OVER (PARTITION BY currency ORDER BY "timestamp" DESC) AS rn
  FROM raw_ticks WHERE "timestamp" <= {_AS_OF_SQL}
) WHERE rn = 1
"""


def daily_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars per name and symbol from the raw candles."""
    return reports.daily_ohlc(_candles(spark, data_dir))


def price_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, volatility and deepest fall of every currency's hourly prices."""
    return reports.price_risk(_ticks(spark, data_dir))


def market_cap_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly market capitalisation of all currencies, with the largest one and its share."""
    return reports.market_cap_history(_ticks(spark, data_dir))


def tick_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with no tick inside each currency's observed span."""
    return reports.tick_coverage_gaps(_ticks(spark, data_dir))


def tick_candle_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly closing price by ticks versus by candles, per symbol."""
    return reports.tick_candle_divergence(_ticks(spark, data_dir), _candles(spark, data_dir))

# Hourly bars in history order.
ORDERED_OHLC_SQL = rollups.HOURLY_OHLC_SQL + "\nORDER BY record_datetime, name, symbol\n"
