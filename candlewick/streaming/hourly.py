"""Hourly rollups kept up to date from raw tables read as streams.

Each micro-batch rolls up its own rows and stores them as partial hours under
``dt=<day>/batch_id=<micro-batch>``. Readers combine the partial hours of all batches
with the same pick that made them (latest tick; earliest candle, max high, min low), so
a row that arrives days late still updates its hour. No batch reads or replaces what
another one stored: a crash can cost only the partitions of the running batch, and its
replay writes exactly those again. The partial hours carry the ordering fields of the
chosen rows (``tick_time``; ``first_time``, ``first_open``, ``first_close``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import schemas as S
from candlewick.functions.time import bucket_date, hour_end
from candlewick.operators.rollups import hourly_prices_with_time
from candlewick.session import ensure_utc, run_dir
from candlewick.sources import store
from candlewick.sources.tables import stream_table
from candlewick.streaming.runner import drain, start

PRICE_PARTS_DDL = (
    "record_datetime timestamp, name string, symbol string, price double, volume double, "
    "market_cap double, source string, tick_time timestamp, dt date, batch_id string"
)
OHLC_PARTS_DDL = (
    "record_datetime timestamp, name string, symbol string, first_time timestamp, first_open double, "
    "first_close double, high double, low double, dt date, batch_id string"
)


def _write_parts(parts: DataFrame, path: str, batch_id: int) -> None:
    """Store a batch's partial hours, replacing only what the same batch stored before."""
    rows = parts.withColumn("dt", bucket_date("record_datetime")).withColumn("batch_id", F.lit(f"b{batch_id:010d}"))
    store.write_days(rows, path, "dt", "batch_id")


def add_prices(ticks: DataFrame, path: str, batch_id: int) -> None:
    """Store the partial hourly prices of one batch of raw ticks."""
    _write_parts(hourly_prices_with_time(ticks), path, batch_id)


def add_ohlc(candles: DataFrame, path: str, batch_id: int) -> None:
    """Store the partial hourly bars of one batch of raw candles."""
    bars = candles.groupBy(hour_end("record_datetime").alias("record_datetime"), "name", "symbol").agg(
        F.min(F.struct("record_datetime", "open", "close")).alias("f"),
        F.max("high").alias("high"), F.min("low").alias("low"),
    )
    parts = bars.select(
        "record_datetime", "name", "symbol",
        F.col("f.record_datetime").alias("first_time"), F.col("f.open").alias("first_open"),
        F.col("f.close").alias("first_close"), "high", "low",
    )
    _write_parts(parts, path, batch_id)


def combined_prices(parts: DataFrame) -> DataFrame:
    """Hourly prices from the partial hours of all batches."""
    cols = ["name", "price", "volume", "market_cap", "source"]
    picked = parts.groupBy("record_datetime", "symbol").agg(F.max(F.struct("tick_time", *cols)).alias("t"))
    return picked.select("record_datetime", "symbol", *[F.col(f"t.{c}").alias(c) for c in cols]).select(
        *S.PRICE_HISTORY_COLUMNS
    )


def combined_ohlc(parts: DataFrame) -> DataFrame:
    """Hourly bars from the partial hours of all batches; a missing open or close is 0."""
    bars = parts.groupBy("record_datetime", "name", "symbol").agg(
        F.min(F.struct("first_time", "first_open", "first_close")).alias("f"),
        F.max("high").alias("high"), F.min("low").alias("low"),
    )
    return bars.select(
        "record_datetime", "name", "symbol",
        F.coalesce("f.first_open", F.lit(0.0)).alias("open"), "high", "low",
        F.coalesce("f.first_close", F.lit(0.0)).alias("close"),
    )


def stored_prices(spark: SparkSession, path: str) -> DataFrame:
    """The hourly prices that ``add_prices`` has stored under ``path`` so far."""
    return combined_prices(store.read_store(spark, path, PRICE_PARTS_DDL))


def stored_ohlc(spark: SparkSession, path: str) -> DataFrame:
    """The hourly bars that ``add_ohlc`` has stored under ``path`` so far."""
    return combined_ohlc(store.read_store(spark, path, OHLC_PARTS_DDL))


def maintain(stream: DataFrame, add, history: str, checkpoint: str, every: str | None = None):
    """Add ``stream`` to ``history`` with ``add`` (``add_prices`` or ``add_ohlc``),
    resumable from ``checkpoint``: drained now, or with ``every`` as a long-running query
    whose handle is returned."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        add(batch, history, batch_id)

    if every:
        return start(stream, checkpoint, on_batch, every)
    drain(stream, checkpoint, on_batch)
    return None


def _run(spark: SparkSession, data_dir: str, table: str, add, label: str) -> str:
    """Drain a raw table into partial hours; returns their folder."""
    root = run_dir(ensure_utc(spark), label)
    for _ in range(2):  # the second run resumes from the checkpoint and finds nothing new
        maintain(stream_table(spark, data_dir, table), add, f"{root}/history", f"{root}/checkpoint")
    return f"{root}/history"


def hourly_prices_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly closing prices maintained from the raw tick table read as a stream."""
    return stored_prices(spark, _run(spark, data_dir, "raw_ticks", add_prices, "hourly-prices-stream"))


def hourly_ohlc_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bars maintained from the raw candle table read as a stream."""
    return stored_ohlc(spark, _run(spark, data_dir, "raw_candles", add_ohlc, "hourly-ohlc-stream"))


def windowed_hourly_prices(ticks: DataFrame, delay: str) -> DataFrame:
    """Hourly closing prices as a stateful streaming aggregation with a watermark.

    The alternative to ``add_prices`` when bounded lateness is acceptable: state is
    one row per open hour and currency in the state store, and hours older than the
    watermark (newest tick time minus ``delay``, e.g. ``"2 hours"``) are finalized and
    dropped, so ticks later than that are ignored. ``message_lag_report`` shows how
    late messages arrive, to choose ``delay``."""
    g = ticks.withWatermark("timestamp", delay).groupBy(
        F.window("timestamp", "1 hour").alias("w"), F.col("currency").alias("symbol")
    ).agg(F.max(F.struct("timestamp", "name", "price", "volume_24", "market_cap", "source")).alias("t"))
    return g.select(
        F.col("w.end").alias("record_datetime"), F.col("t.name").alias("name"), "symbol",
        F.col("t.price").alias("price"), F.col("t.volume_24").alias("volume"),
        F.col("t.market_cap").alias("market_cap"), F.col("t.source").alias("source"),
    )
