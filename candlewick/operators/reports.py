"""Market-data reports built on the rollups: daily bars, feed coverage and agreement
between the two providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.time import hour_end, hour_start, utc_date
from candlewick.operators.rollups import HOURLY_PRICES_SQL, hourly_prices, pick_earliest, pick_latest


def daily_ohlc(candles: DataFrame) -> DataFrame:
    """Daily bars per UTC day, name and symbol: open from the day's first candle, close
    from its last, high and low over the day; ties broken as in the hourly bars."""
    g = candles.groupBy(utc_date("record_datetime").alias("day"), "name", "symbol").agg(
        pick_earliest(["record_datetime", "open", "close"], []).alias("f"),
        pick_latest(["record_datetime", "open", "close"], []).alias("l"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.count(F.lit(1)).alias("candles"),
    )
    return g.select("day", "name", "symbol", F.col("f.open").alias("open"), "high", "low",
                    F.col("l.close").alias("close"), "candles")


def tick_coverage_gaps(ticks: DataFrame) -> DataFrame:
    """Hours inside each currency's observed span (first to last tick) that hold no
    tick: one row per (currency, missing hour start). Each currency's span is expanded
    to its hours, so the work is bounded by span length, not by tick count."""
    seen = ticks.select("currency", hour_start("timestamp").alias("hour_start")).distinct()
    spans = seen.groupBy("currency").agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    hours = spans.select(
        "currency", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    return hours.join(seen, ["currency", "hour_start"], "left_anti")


def tick_candle_divergence(ticks: DataFrame, candles: DataFrame) -> DataFrame:
    """Per hour and symbol seen by both providers: the listing provider's closing price
    (last tick), the candle provider's closing price (last candle of the hour, any
    name) and their relative difference against the tick price."""
    prices = hourly_prices(ticks).select("record_datetime", "symbol", F.col("price").alias("tick_price"))
    closes = candles.groupBy(hour_end("record_datetime").alias("record_datetime"), "symbol").agg(
        pick_latest(["record_datetime", "open", "close"], []).alias("l")
    ).select("record_datetime", "symbol", F.col("l.close").alias("candle_close"))
    j = prices.join(closes, ["record_datetime", "symbol"], "inner")
    return j.select(
        "record_datetime", "symbol", "tick_price", "candle_close",
        F.try_divide(F.col("candle_close") - F.col("tick_price"), F.col("tick_price")).alias("relative_diff"),
    )


def price_risk(ticks: DataFrame) -> DataFrame:
    """Per currency, over its hourly prices: their number, the total return, the deepest fall
    from an earlier peak, and the volatility of the logarithmic returns between hours that
    follow each other. Prices that are missing, infinite or not positive are left out."""
    prices = hourly_prices(ticks).filter((F.col("price") > 0) & (F.col("price") < F.lit(float("inf"))))
    so_far = Window.partitionBy("symbol").orderBy("record_datetime")
    hour_before = F.lag("record_datetime").over(so_far) == F.col("record_datetime") - F.expr("INTERVAL 1 HOUR")
    moves = prices.select(
        "symbol", "record_datetime", "price",
        (1 - F.col("price") / F.max("price").over(so_far)).alias("fall"),
        F.when(hour_before, F.log(F.col("price") / F.lag("price").over(so_far))).alias("log_return"),
    )
    return moves.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("hours"),
        (F.max_by("price", "record_datetime") / F.min_by("price", "record_datetime") - 1).alias("total_return"),
        F.max("fall").alias("max_drawdown"),
        F.stddev_samp("log_return").alias("volatility"),
    )


def market_cap_history(ticks: DataFrame) -> DataFrame:
    """Per hour with a tick: the market capitalisation of all currencies seen so far, the
    largest one and its share. A currency without a tick in the hour keeps its last value.

    Each value is repeated for the hours until the currency's next one, so no task has to
    hold more than one currency's hours."""
    usable = ticks.filter(F.abs("market_cap") < F.lit(float("inf")))
    values = usable.groupBy(hour_end("timestamp").alias("hour"), "currency").agg(
        F.max(F.struct("timestamp", "market_cap")).getField("market_cap").alias("value")
    )
    one_hour = F.expr("INTERVAL 1 HOUR")
    following = F.lead("hour").over(Window.partitionBy("currency").orderBy("hour"))
    newest = usable.agg(F.max(hour_end("timestamp"))).scalar()
    carried = values.withColumn("until", F.coalesce(following - one_hour, newest)).select(
        "currency", "value", F.explode(F.sequence("hour", "until", one_hour)).alias("record_datetime")
    )
    seen = usable.select(hour_end("timestamp").alias("record_datetime")).distinct()
    totals = carried.join(seen, "record_datetime", "left_semi").groupBy("record_datetime").agg(
        F.count(F.lit(1)).alias("currencies"),
        F.sum("value").alias("market_cap"),
        F.min(F.struct((-F.col("value")).alias("negated"), "currency")).alias("top"),
    )
    return totals.select(
        "record_datetime", "currencies", "market_cap", F.col("top.currency").alias("top_symbol"),
        F.try_divide(-F.col("top.negated"), F.col("market_cap")).alias("top_share"),
    )


# DuckDB reference for price_risk over a view named raw_ticks.
PRICE_RISK_SQL = f"""
WITH p AS (SELECT * FROM ({HOURLY_PRICES_SQL}) WHERE price > 0 AND isfinite(price)),
m AS (
  SELECT symbol, record_datetime, price, max(price) OVER w AS peak,
         CASE WHEN lag(record_datetime) OVER w = record_datetime - INTERVAL 1 HOUR
              THEN ln(price / lag(price) OVER w) END AS log_return
  FROM p WINDOW w AS (PARTITION BY symbol ORDER BY record_datetime)
)
SELECT symbol, count(*) AS hours, arg_max(price, record_datetime) / arg_min(price, record_datetime) - 1 AS total_return,
       max(1 - price / peak) AS max_drawdown, stddev_samp(log_return) AS volatility
FROM m GROUP BY symbol
"""

# DuckDB reference for market_cap_history over a view named raw_ticks.
MARKET_CAP_HISTORY_SQL = """
WITH t AS (
  SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 1 HOUR AS h, currency, "timestamp" AS at, market_cap
  FROM raw_ticks WHERE isfinite(market_cap)
),
v AS (
  SELECT hours.h, t.currency, arg_max(t.market_cap, t.at) AS value
  FROM (SELECT DISTINCT h FROM t) hours JOIN t ON t.h <= hours.h GROUP BY ALL
)
SELECT h AS record_datetime, count(*) AS currencies, sum(value) AS market_cap,
       first(currency ORDER BY value DESC, currency) AS top_symbol,
       CASE WHEN sum(value) <> 0 THEN max(value) / sum(value) END AS top_share
FROM v GROUP BY h
"""

# DuckDB reference for daily_ohlc over a view named raw_candles.
DAILY_OHLC_SQL = """
SELECT CAST(timezone('UTC', record_datetime) AS DATE) AS day, name, symbol,
       arg_min(open, (record_datetime, open, close)) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, (record_datetime, open, close)) AS close, count(*) AS candles
FROM raw_candles GROUP BY ALL
"""

# DuckDB reference for tick_coverage_gaps over a view named raw_ticks.
TICK_COVERAGE_GAPS_SQL = """
WITH seen AS (SELECT DISTINCT currency, time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour_start FROM raw_ticks),
spans AS (SELECT currency, min(hour_start) AS lo, max(hour_start) AS hi FROM seen GROUP BY currency),
hours AS (SELECT currency, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM spans)
SELECT h.currency, h.hour_start FROM hours h
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.currency = h.currency AND s.hour_start = h.hour_start)
"""

# DuckDB reference for tick_candle_divergence over raw_ticks and raw_candles.
TICK_CANDLE_DIVERGENCE_SQL = """
WITH pl AS (
  SELECT record_datetime, symbol, tick_price FROM (
    SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 1 HOUR AS record_datetime, currency AS symbol,
           price AS tick_price,
           row_number() OVER (PARTITION BY currency, time_bucket(INTERVAL 1 HOUR, "timestamp")
                              ORDER BY "timestamp" DESC) AS rn
    FROM raw_ticks) WHERE rn = 1
), c AS (
  SELECT time_bucket(INTERVAL 1 HOUR, record_datetime) + INTERVAL 1 HOUR AS record_datetime, symbol,
         arg_max(close, (record_datetime, open, close)) AS candle_close
  FROM raw_candles GROUP BY ALL
)
SELECT pl.record_datetime, pl.symbol, pl.tick_price, c.candle_close,
       CASE WHEN pl.tick_price <> 0 THEN (c.candle_close - pl.tick_price) / pl.tick_price END AS relative_diff
FROM pl JOIN c USING (record_datetime, symbol)
"""
