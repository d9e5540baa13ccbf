"""Alerts on currencies whose price has moved, raised while ticks arrive.

Whether a tick raises an alert depends on the price at the currency's last one, so the ticks of
a currency are followed in order. Between micro-batches, Spark's state store keeps two values
for each currency: the time of its newest tick and its reference price.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from candlewick.session import ensure_utc, run_dir
from candlewick.sources.tables import stream_table
from candlewick.streaming.runner import drain_to_files

#: A price that moved by this share of the reference price, up or down, raises an alert.
THRESHOLD = 0.05
ALERTS_DDL = "currency string, timestamp timestamp, price double, reference_price double, change double"


def moves(prices: np.ndarray, reference: float | None, threshold: float) -> Iterator[tuple[int, float, float]]:
    """Place, reference price and change of each price that raises an alert and so becomes the
    reference; without a reference, the first price is it."""
    for at, price in enumerate(prices.tolist()):
        if reference is None:
            reference = price
            continue
        change = price / reference - 1
        if abs(change) >= threshold:
            yield at, reference, change
            reference = price


def price_moves(ticks: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Alerts from a stream of raw ticks.

    Ticks count in order of ``batch_id``, then time. Those without a finite, positive price are
    left out, and so are ticks older than one of their currency that was read before. A task
    holds time and price of one currency's ticks in a micro-batch, so the size of micro-batches
    sets how much memory it takes.
    """
    usable = ticks.where((F.col("price") > 0) & (F.col("price") < float("inf")) & F.col("timestamp").isNotNull())
    rows = usable.select("currency", "batch_id", F.unix_micros("timestamp").alias("time"), "price")

    def follow(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        newest, reference = state.get if state.exists else (None, None)
        found = pd.concat(parts).sort_values(["batch_id", "time", "price"], na_position="first")
        times, prices = found["time"].to_numpy(), found["price"].to_numpy()
        latest = np.maximum.accumulate(times if newest is None else np.maximum(times, newest))
        times, prices = times[times == latest], prices[times == latest]
        alerts = [(key[0], int(times[at]), float(prices[at]), old, change) for at, old, change in moves(prices, reference, threshold)]
        if alerts:
            reference = alerts[-1][2]
        elif reference is None:
            reference = float(prices[0])
        state.update((int(latest[-1]), reference))
        if alerts:
            yield pd.DataFrame(alerts, columns=["currency", "time", "price", "reference_price", "change"])

    found = rows.groupBy("currency").applyInPandasWithState(
        follow, "currency string, time bigint, price double, reference_price double, change double",
        "newest bigint, reference double", "append", GroupStateTimeout.NoTimeout,
    )
    return found.select("currency", F.timestamp_micros("time").alias("timestamp"), "price", "reference_price", "change")


def price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ticks as a stream and append alerts to a table; returns that table."""
    root = run_dir(ensure_utc(spark), "price-alerts")
    for _ in range(2):  # the second run resumes from the checkpoint and finds nothing new
        drain_to_files(price_moves(stream_table(spark, data_dir, "raw_ticks")), f"{root}/checkpoint", f"{root}/alerts")
    return spark.read.schema(ALERTS_DDL).parquet(f"{root}/alerts")
