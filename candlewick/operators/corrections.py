"""Corrections of hourly history for raw rows that were loaded after their day's rollup.

Load ids sort in the order in which loads arrived, so a row is late if its ``batch_id`` is
greater than the last one its day's rollup saw, whatever its own time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.time import hour_end, utc_date
from candlewick.operators.rollups import hourly_ohlc, pick_latest

#: How long after midnight UTC the nightly rollup runs.
ROLLUP_DELAY = "INTERVAL 5 MINUTES"


def rollup_batches(rows: DataFrame, ts_col: str) -> DataFrame:
    """dt and last_batch, the load at which a nightly rollup ran, for each day that had one.

    That is the first load with a row from after the rollup's time. One row for each day."""
    day, after = utc_date(ts_col), F.date_sub(utc_date(F.col(ts_col) - F.expr(ROLLUP_DELAY)), 1)
    none = F.lit(None).cast("string")
    seen = F.array(F.struct(day.alias("dt"), none.alias("batch")), F.struct(after.alias("dt"), F.col("batch_id").alias("batch")))
    by_day = rows.select(F.inline(seen)).groupBy("dt").agg(F.min("batch").alias("batch"))
    # A load with rows of a later day has seen this one's end too.
    later = Window.orderBy(F.desc("dt")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return by_day.select("dt", F.min("batch").over(later).alias("last_batch")).where("last_batch IS NOT NULL")


def marked_late(rows: DataFrame, ts_col: str, rolled_up: DataFrame) -> DataFrame:
    """Rows of the days in ``rolled_up`` (dt, last_batch) with ``late``."""
    # One row for each day.
    days = F.broadcast(rolled_up.select("dt", "last_batch"))
    dated = rows.drop("dt").withColumn("dt", utc_date(ts_col)).join(days, "dt")
    return dated.withColumn("late", F.col("batch_id") > F.col("last_batch")).drop("dt", "last_batch")


def _change(all_late: str) -> Column:
    return F.when(F.col(all_late), F.lit("added")).otherwise(F.lit("changed")).alias("change")


def late_prices(ticks: DataFrame) -> DataFrame:
    """Hourly prices that late ticks set, from ticks ``marked_late``.

    An hour is in the result if its latest tick is late; ``change`` says whether it is new
    to the history (``added``) or not (``changed``)."""
    values = ["name", "price", "volume_24", "market_cap", "source", "late"]
    picked = ticks.groupBy(hour_end("timestamp").alias("record_datetime"), F.col("currency").alias("symbol")).agg(
        pick_latest(["timestamp"], values).alias("t"), F.bool_and("late").alias("all_late")
    )
    return picked.where("t.late").select(
        "record_datetime", "t.name", "symbol", "t.price", F.col("t.volume_24").alias("volume"), "t.market_cap",
        "t.source", _change("all_late"),
    )


def late_bars(candles: DataFrame) -> DataFrame:
    """Hourly bars that late candles change or add, from candles ``marked_late``.

    Bars that come out as before are left out."""
    keys = ["record_datetime", "name", "symbol"]
    every = hourly_ohlc(candles, close_from="first")
    before = hourly_ohlc(candles.where("NOT late"), close_from="first")
    before = before.select(*keys, F.struct("open", "high", "low", "close").alias("before"))
    joined = every.join(before, keys, "left").withColumn("new", F.col("before").isNull())
    now = F.struct("open", "high", "low", "close")
    return joined.where(F.col("new") | (F.col("before") != now)).select(*every.columns, _change("new"))
