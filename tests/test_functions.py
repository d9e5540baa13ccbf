"""Column functions at their edges. All values are made up for the tests."""

import datetime as dt
import decimal
import hashlib

from pyspark.sql import functions as F

from candlewick.functions import candles as C
from candlewick.functions.decimals import history_decimal
from candlewick.functions.time import bucket_date, hour_end, hour_start, iso_text, parse_iso_utc, utc_date
from candlewick.session import ensure_utc


def test_time_buckets(spark):
    ensure_utc(spark)
    rows = [(dt.datetime(2024, 1, 1, 10, 0),), (dt.datetime(2024, 1, 1, 10, 59, 59, 999999),),
            (dt.datetime(2024, 1, 1, 23, 30),), (dt.datetime(1969, 12, 31, 23, 30),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    got = df.select(hour_start("ts").alias("s"), hour_end("ts").alias("e"), utc_date("ts").alias("d"),
                    bucket_date(hour_end("ts")).alias("b")).collect()
    assert [(r.s, r.e) for r in got] == [
        (dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 11)),
        (dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 11)),
        (dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 0)),
        (dt.datetime(1969, 12, 31, 23), dt.datetime(1970, 1, 1, 0)),
    ]
    assert [r.d for r in got] == [dt.date(2024, 1, 1)] * 3 + [dt.date(1969, 12, 31)]
    assert got[2].b == dt.date(2024, 1, 1) and got[3].b == dt.date(1969, 12, 31)


def test_iso_text_round_trip(spark):
    ensure_utc(spark)
    rows = [(dt.datetime(2025, 5, 2, 18, 11, 52, 539200),), (dt.datetime(2025, 5, 2, 18, 11, 52),),
            (dt.datetime(2025, 5, 2, 18, 11, 52, 7),)]
    df = spark.createDataFrame(rows, "ts timestamp").select("ts", iso_text("ts").alias("t"))
    df = df.select("ts", "t", parse_iso_utc(F.col("t")).alias("back"))
    got = df.collect()
    assert [r.t for r in got] == ["2025-05-02T18:11:52.539200", "2025-05-02T18:11:52", "2025-05-02T18:11:52.000007"]
    assert all(r.back == r.ts for r in got)
    bad = spark.createDataFrame([("not a time",)], "t string").select(parse_iso_utc(F.col("t")).alias("x"))
    assert bad.first().x is None


def test_history_decimals_at_the_limits(spark):
    values = [22599.57, float("nan"), float("inf"), 1e20, -1e20 + 1e5, 1e-25, 0.1 + 0.2, None]
    df = spark.createDataFrame([(v,) for v in values], "x double").select(history_decimal(F.col("x")).alias("d"))
    got = [r.d for r in df.collect()]
    q = decimal.Decimal("1e-18")
    decimal.getcontext().prec = 60
    assert got[0] == decimal.Decimal("22599.57").quantize(q)
    assert got[1] is None and got[2] is None and got[3] is None and got[7] is None
    assert got[4] == decimal.Decimal(repr(-1e20 + 1e5)).quantize(q)
    assert got[5] == decimal.Decimal(0).quantize(q)
    assert got[6] == decimal.Decimal(repr(0.1 + 0.2)).quantize(q)


def test_numbers_and_candle_ids(spark):
    ensure_utc(spark)
    texts = ["1", "-2.5", "+.5", "1e-5", "3.", "n/a", "", "NaN", "1,5", " 1"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(C.number(F.col("t")).alias("n"))
    assert [r.n for r in df.collect()] == [1.0, -2.5, 0.5, 1e-5, 3.0, None, None, None, None, None]
    ids = spark.createDataFrame([("AAA", dt.datetime(2024, 1, 1, 10, 1)), (None, dt.datetime(2024, 1, 1))],
                                "s string, t timestamp").select(C.candle_id(F.col("s"), F.col("t")).alias("id"))
    got = [r.id for r in ids.collect()]
    assert got == [hashlib.sha256(b"AAA|1704103260").hexdigest(), None]
