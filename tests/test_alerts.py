"""Price alerts equal a plain walk over the ticks, however they are dealt into micro-batches."""

import datetime as dt
import math
import random

import pytest

from candlewick import schemas as S
from candlewick.session import ensure_utc
from candlewick.sources.tables import read_table
from candlewick.streaming.alerts import ALERTS_DDL, price_alerts, price_moves
from candlewick.streaming.runner import drain_to_files

DDL = "currency string, timestamp timestamp, price double, batch_id string"


def walked(rows):
    """Alerts of (currency, timestamp, price, batch_id) rows."""
    newest, reference, alerts = {}, {}, []
    for currency, time, price, _ in sorted(rows, key=lambda r: (r[3], r[1])):
        if price is None or not math.isfinite(price) or price <= 0 or time < newest.get(currency, time):
            continue
        newest[currency] = time
        old = reference.setdefault(currency, price)
        if abs(price / old - 1) >= 0.05:
            alerts.append((currency, time, price, old, price / old - 1))
            reference[currency] = price
    return sorted(alerts)


def made_up_ticks():
    """Ticks of twelve loads, made up for the test: a few late, some without a usable price."""
    rng, start, rows = random.Random(5), dt.datetime(2024, 5, 1), []
    for currency in ("AAA", "aaa", "B"):
        price, minutes = 100.0, rng.sample(range(1000), 120)
        for k, minute in enumerate(sorted(minutes)):
            price *= rng.choice([0.94, 0.98, 1.0, 1.02, 1.05])
            odd = rng.choice([None, math.nan, math.inf, 0.0, -1.0])
            late = dt.timedelta(minutes=300 if rng.random() < 0.1 else 0)
            time = start + dt.timedelta(minutes=minute, seconds=k) - late
            rows.append((currency, time, odd if rng.random() < 0.1 else price, f"b{k // 10:02d}"))
    return rows


@pytest.mark.parametrize("loads_per_file", [1, 5, 12])
def test_alerts_do_not_depend_on_micro_batches(spark, tmp_path, loads_per_file):
    ensure_utc(spark)
    rows = made_up_ticks()
    for first in range(0, 12, loads_per_file):
        loads = {f"b{k:02d}" for k in range(first, first + loads_per_file)}
        part = spark.createDataFrame([r for r in rows if r[3] in loads], DDL)
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/landed")
        # Each run is a micro-batch of its own, and resumes from the state that the last one left.
        stream = spark.readStream.schema(DDL).parquet(f"{tmp_path}/landed")
        drain_to_files(price_moves(stream), f"{tmp_path}/checkpoint", f"{tmp_path}/alerts")
    found = sorted(map(tuple, spark.read.schema(ALERTS_DDL).parquet(f"{tmp_path}/alerts").collect()))
    assert found == walked(rows) and len(found) > 20


def test_alerts_of_the_raw_tick_table(spark, sf0001):
    ensure_utc(spark)
    rows = read_table(spark, sf0001, "raw_ticks").select(*S.struct_type(DDL).names).collect()
    assert sorted(map(tuple, price_alerts(spark, sf0001).collect())) == walked(rows)
