"""Reference data derived from stored ticks: the symbol universe, the pairs the
candle poller requests, renames, and current snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick import schemas as S
from candlewick.operators.rollups import latest_per_key


def symbol_universe(ticks: DataFrame) -> DataFrame:
    """One row per currency with the name of its latest tick that has a name (NULL if
    it never has one). ``max_by`` skips rows whose ordering is NULL, so unnamed ticks
    never win; it aggregates partially before its one shuffle."""
    named_time = F.when(F.col("name").isNotNull(), F.col("timestamp"))
    return ticks.groupBy("currency").agg(F.max_by("name", named_time).alias("name"))


def latest_names(ticks: DataFrame) -> DataFrame:
    """``symbol_universe`` with the time of the tick that gave the name, so that
    ``joined_names`` can combine the tables of several batches."""
    named_time = F.when(F.col("name").isNotNull(), F.col("timestamp"))
    return ticks.groupBy("currency").agg(F.max_by("name", named_time).alias("name"), F.max(named_time).alias("named_at"))


def joined_names(tables: DataFrame) -> DataFrame:
    """One row per currency from ``latest_names`` tables of several batches."""
    return tables.groupBy("currency").agg(F.max_by("name", "named_at").alias("name"))


def request_pairs(universe: DataFrame, quote: str = S.QUOTE_CURRENCY) -> DataFrame:
    """The pairs to request: each currency followed by the quote currency, exactly."""
    return universe.select("currency", "name", F.concat("currency", F.lit(quote)).alias("pair"))


def known_pairs(ticks: DataFrame) -> DataFrame:
    """The pairs table, one row per currency. Adaptive execution knows its size once it is
    computed, and broadcasts it if it is small enough."""
    return request_pairs(symbol_universe(ticks))


def symbol_renames(ticks: DataFrame) -> DataFrame:
    """Currencies seen under two or more non-NULL names, one row per (currency, name)
    with first and last sighting and tick count. Names compare exactly."""
    per_name = (
        ticks.filter(F.col("name").isNotNull())
        .groupBy("currency", "name")
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.count(F.lit(1)).alias("ticks"),
        )
    )
    # The window runs over the aggregated (currency, name) rows, a handful per currency,
    # so the raw table is scanned once and no currency's ticks meet in one task.
    names = F.count(F.lit(1)).over(Window.partitionBy("currency"))
    return per_name.withColumn("__names", names).filter("__names >= 2").drop("__names")


def latest_ticks(ticks: DataFrame, as_of_literal: str) -> DataFrame:
    """Each currency's latest tick at or before ``as_of`` with all tick columns."""
    upto = ticks.filter(F.col("timestamp") <= F.expr(as_of_literal))
    return latest_per_key(upto, ["currency"], "timestamp", S.RAW_TICK_COLUMNS)


def candle_latest_revision(candles: DataFrame) -> DataFrame:
    """One row per candle id: from the latest batch, then the largest close, largest
    high and smallest low."""
    cols = S.RAW_CANDLE_COLUMNS + ["batch_id"]
    rest = [c for c in cols if c not in ("id",)]
    picked = candles.groupBy("id").agg(
        F.max(F.struct(F.col("batch_id").alias("k_batch"), F.col("close").alias("k_close"),
                       F.col("high").alias("k_high"), (-F.col("low")).alias("k_low"),
                       *[F.col(c) for c in rest])).alias("r")
    )
    return picked.select("id", *[F.col(f"r.{c}").alias(c) for c in rest]).select(*cols)


# DuckDB reference for symbol_universe over raw_ticks.
SYMBOL_UNIVERSE_SQL = """
SELECT currency, arg_max(name, "timestamp") FILTER (WHERE name IS NOT NULL) AS name
FROM raw_ticks GROUP BY currency
"""

# DuckDB reference for request_pairs over raw_ticks.
REQUEST_PAIRS_SQL = """
SELECT currency, arg_max(name, "timestamp") FILTER (WHERE name IS NOT NULL) AS name,
       currency || 'USD' AS pair
FROM raw_ticks GROUP BY currency
"""

# DuckDB reference for symbol_renames over raw_ticks.
SYMBOL_RENAMES_SQL = """
WITH n AS (
  SELECT currency, name, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
         count(*) AS ticks
  FROM raw_ticks WHERE name IS NOT NULL GROUP BY currency, name
)
SELECT * FROM n WHERE currency IN (SELECT currency FROM n GROUP BY currency HAVING count(*) >= 2)
"""

# DuckDB reference for candle_latest_revision over raw_candles.
CANDLE_LATEST_REVISION_SQL = """
SELECT id, name, symbol, open, high, low, close, record_datetime, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, close DESC, high DESC,
                               low ASC, name DESC, symbol DESC, open DESC) AS rn
  FROM raw_candles
) WHERE rn = 1
"""
