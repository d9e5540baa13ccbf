"""Hourly rollups of raw ticks and candles, and the row pickers they are built from.

Every rollup is a single ``groupBy`` on (hour label, key): Spark aggregates partially
on the map side, so each task ships at most one row per hour and key through the one
shuffle, however skewed the key (one coin may hold a large share of all ticks).
Whole-row picks use ``max``/``min`` of a struct whose first field is the ordering, so
every value of the chosen row, NULLs and NaN included, comes from that single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.time import hour_end


def pick_latest(order: Sequence[str | Column], values: Sequence[str]) -> Column:
    """Aggregate: the struct of ``values`` from the row with the greatest ``order``
    (later order columns break ties)."""
    return F.max(F.struct(*_cols(order), *[F.col(v) for v in values]))


def pick_earliest(order: Sequence[str | Column], values: Sequence[str]) -> Column:
    """Aggregate: the struct of ``values`` from the row with the smallest ``order``."""
    return F.min(F.struct(*_cols(order), *[F.col(v) for v in values]))


def _cols(cs):
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def distinct_on(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """The first whole row per key under ``order`` (SQL ``DISTINCT ON``).

    Planned as a window with a group limit, which Spark applies before the shuffle as
    well as after it, so at most one row per key leaves each map task.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") == 1).drop("__rank")


def hourly_prices(ticks: DataFrame) -> DataFrame:
    """Each currency's last tick in every UTC hour, labelled with the hour's end.

    ``volume`` is the chosen tick's 24-hour volume, not a sum. Empty hours give no
    row; a renamed coin keeps one row per hour (grouping is by currency alone).
    """
    picked = (
        ticks.groupBy(hour_end("timestamp").alias("record_datetime"), F.col("currency").alias("symbol"))
        .agg(pick_latest(["timestamp"], ["name", "price", "volume_24", "market_cap", "source"]).alias("t"))
    )
    return picked.select(
        "record_datetime",
        F.col("t.name").alias("name"),
        "symbol",
        F.col("t.price").alias("price"),
        F.col("t.volume_24").alias("volume"),
        F.col("t.market_cap").alias("market_cap"),
        F.col("t.source").alias("source"),
    )


def hourly_prices_with_time(ticks: DataFrame) -> DataFrame:
    """``hourly_prices`` plus ``tick_time``, the chosen tick's time, which lets later
    micro-batches merge into stored hours."""
    picked = (
        ticks.groupBy(hour_end("timestamp").alias("record_datetime"), F.col("currency").alias("symbol"))
        .agg(pick_latest(["timestamp"], ["name", "price", "volume_24", "market_cap", "source"]).alias("t"))
    )
    return picked.select(
        "record_datetime",
        F.col("t.name").alias("name"),
        "symbol",
        F.col("t.price").alias("price"),
        F.col("t.volume_24").alias("volume"),
        F.col("t.market_cap").alias("market_cap"),
        F.col("t.source").alias("source"),
        F.col("t.timestamp").alias("tick_time"),
    )


_BAR_KEYS = ["record_datetime", "name", "symbol"]


def _bar_groups(candles: DataFrame):
    return candles.groupBy(hour_end("record_datetime").alias("record_datetime"), "name", "symbol")


def hourly_extremes(candles: DataFrame) -> DataFrame:
    """Per UTC hour, name and symbol: first and last candle time, highest high, lowest low."""
    return _bar_groups(candles).agg(
        F.min("record_datetime").alias("first_time"),
        F.max("record_datetime").alias("last_time"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
    )


def hourly_first_candle(candles: DataFrame) -> DataFrame:
    """The earliest candle per UTC hour, name and symbol; ties on time go to the
    smallest open, then the smallest close."""
    first = pick_earliest(["record_datetime", "open", "close"], [])
    return _bar_groups(candles).agg(first.alias("f")).select(
        *_BAR_KEYS,
        F.col("f.record_datetime").alias("candle_time"),
        F.col("f.open").alias("open"),
        F.col("f.close").alias("close"),
    )


def join_bucket_edges(extremes: DataFrame, first_candles: DataFrame) -> DataFrame:
    """Left-join each hourly group to its first candle on name, symbol and hour, where
    the candle's time equals the group's first **or** last time. Both inputs are
    partitioned on the same keys, so the join adds no shuffle of its own."""
    f = first_candles.select(
        *[F.col(k).alias(f"f_{k}") for k in _BAR_KEYS], "candle_time",
        F.col("open").alias("f_open"), F.col("close").alias("f_close"),
    )
    cond = (
        (extremes["record_datetime"] == f["f_record_datetime"])
        & (extremes["name"] == f["f_name"])
        & (extremes["symbol"] == f["f_symbol"])
        & ((f["candle_time"] == extremes["first_time"]) | (f["candle_time"] == extremes["last_time"]))
    )
    return extremes.join(f, cond, "left").select(
        *[extremes[k] for k in _BAR_KEYS],
        "first_time", "last_time", "high", "low",
        F.col("f_open").alias("open"), F.col("f_close").alias("close"),
    )


def default_open_close(bars: DataFrame) -> DataFrame:
    """A missing open or close becomes 0; high and low keep their NULLs."""
    return bars.select(
        *_BAR_KEYS,
        F.coalesce("open", F.lit(0.0)).alias("open"),
        "high",
        "low",
        F.coalesce("close", F.lit(0.0)).alias("close"),
    )


CLOSE_FROM = ("first", "last")


def hourly_ohlc(candles: DataFrame, *, close_from: str) -> DataFrame:
    """Hourly open/high/low/close bars per name and symbol in one aggregation.

    ``open`` comes from the hour's earliest candle (ties: smallest open, then smallest
    close). ``close_from='first'`` takes the close from that same first candle, which
    is how the nightly job has always computed it; ``'last'`` gives the conventional
    bar, closing on the latest candle (ties: largest open, then largest close). High is
    the largest high and low the smallest low. A missing open or close becomes 0.
    """
    if close_from not in CLOSE_FROM:
        raise ValueError(f"close_from must be one of {CLOSE_FROM}")
    first = pick_earliest(["record_datetime", "open", "close"], [])
    aggs = [first.alias("f"), F.max("high").alias("high"), F.min("low").alias("low")]
    if close_from == "last":
        aggs.append(pick_latest(["record_datetime", "open", "close"], []).alias("l"))
    close = F.col("f.close") if close_from == "first" else F.col("l.close")
    return _bar_groups(candles).agg(*aggs).select(
        *_BAR_KEYS,
        F.coalesce(F.col("f.open"), F.lit(0.0)).alias("open"),
        "high",
        "low",
        F.coalesce(close, F.lit(0.0)).alias("close"),
    )


def hourly_ohlc_by_join(candles: DataFrame) -> DataFrame:
    """The bar as two grouped scans joined on the group's edge times, then defaulted:
    the composition that ``hourly_ohlc(close_from='first')`` computes in one pass."""
    edges = join_bucket_edges(hourly_extremes(candles), hourly_first_candle(candles))
    return default_open_close(edges)


def order_history(bars: DataFrame) -> DataFrame:
    """History order: hour, then name, then symbol (text by code point)."""
    return bars.orderBy("record_datetime", "name", "symbol")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` per key, as one partial aggregate."""
    rest = [c for c in columns if c != order and c not in keys]
    picked = df.groupBy(*keys).agg(pick_latest([order], rest).alias("r"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"r.{c}").alias(c) for c in columns])


# DuckDB reference for hourly_prices over a view named raw_ticks.
HOURLY_PRICES_SQL = """
SELECT record_datetime, name, currency AS symbol, price, volume_24 AS volume, market_cap, source
FROM (
  SELECT *, time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 1 HOUR AS record_datetime,
         row_number() OVER (PARTITION BY currency, time_bucket(INTERVAL 1 HOUR, "timestamp")
                            ORDER BY "timestamp" DESC) AS rn
  FROM raw_ticks
) WHERE rn = 1
"""

# DuckDB reference for hourly_extremes over a view named raw_candles.
HOURLY_EXTREMES_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, record_datetime) + INTERVAL 1 HOUR AS record_datetime,
       name, symbol, min(record_datetime) AS first_time, max(record_datetime) AS last_time,
       max(high) AS high, min(low) AS low
FROM raw_candles GROUP BY ALL
"""

_FIRST_CANDLE_CTE = """
  SELECT time_bucket(INTERVAL 1 HOUR, record_datetime) + INTERVAL 1 HOUR AS record_datetime,
         name, symbol, record_datetime AS candle_time, open, close,
         row_number() OVER (PARTITION BY time_bucket(INTERVAL 1 HOUR, record_datetime), name, symbol
                            ORDER BY record_datetime, open, close) AS rn_first,
         row_number() OVER (PARTITION BY time_bucket(INTERVAL 1 HOUR, record_datetime), name, symbol
                            ORDER BY record_datetime DESC, open DESC, close DESC) AS rn_last,
         high, low
  FROM raw_candles
"""

# DuckDB reference for hourly_first_candle over a view named raw_candles.
HOURLY_FIRST_CANDLE_SQL = f"""
SELECT record_datetime, name, symbol, candle_time, open, close
FROM ({_FIRST_CANDLE_CTE}) WHERE rn_first = 1
"""

# DuckDB reference for hourly_ohlc (close from the first candle) over raw_candles.
HOURLY_OHLC_SQL = f"""
WITH c AS ({_FIRST_CANDLE_CTE}),
agg AS (SELECT record_datetime, name, symbol, max(high) AS high, min(low) AS low FROM c GROUP BY ALL)
SELECT a.record_datetime, a.name, a.symbol, coalesce(f.open, 0) AS open, a.high, a.low,
       coalesce(f.close, 0) AS close
FROM agg a LEFT JOIN (SELECT * FROM c WHERE rn_first = 1) f
  ON a.record_datetime = f.record_datetime AND a.name = f.name AND a.symbol = f.symbol
"""

# DuckDB reference for hourly_ohlc with the close from the hour's last candle.
HOURLY_OHLC_LAST_CLOSE_SQL = f"""
WITH c AS ({_FIRST_CANDLE_CTE}),
agg AS (SELECT record_datetime, name, symbol, max(high) AS high, min(low) AS low FROM c GROUP BY ALL)
SELECT a.record_datetime, a.name, a.symbol, f.open, a.high, a.low, l.close
FROM agg a
JOIN (SELECT * FROM c WHERE rn_first = 1) f USING (record_datetime, name, symbol)
JOIN (SELECT * FROM c WHERE rn_last = 1) l USING (record_datetime, name, symbol)
"""

# DuckDB reference for join_bucket_edges over raw_candles.
JOIN_BUCKET_EDGES_SQL = f"""
WITH c AS ({_FIRST_CANDLE_CTE}),
agg AS (SELECT record_datetime, name, symbol, min(candle_time) AS first_time,
               max(candle_time) AS last_time, max(high) AS high, min(low) AS low FROM c GROUP BY ALL)
SELECT a.record_datetime, a.name, a.symbol, a.first_time, a.last_time, a.high, a.low, f.open, f.close
FROM agg a LEFT JOIN (SELECT * FROM c WHERE rn_first = 1) f
  ON a.record_datetime = f.record_datetime AND a.name = f.name AND a.symbol = f.symbol
 AND (f.candle_time = a.first_time OR f.candle_time = a.last_time)
"""

# DuckDB reference for each currency's last raw tick of every UTC day.
DAILY_LAST_TICK_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
         row_number() OVER (PARTITION BY currency, CAST(timezone('UTC', "timestamp") AS DATE)
                            ORDER BY "timestamp" DESC) AS rn
  FROM raw_ticks
) WHERE rn = 1
"""

# DuckDB reference for mapping each raw tick to its hour label.
HOUR_END_SQL = """
SELECT currency, "timestamp", time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 1 HOUR AS hour_end
FROM raw_ticks
"""
