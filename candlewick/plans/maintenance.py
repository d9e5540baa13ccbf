"""Storage jobs: raw loads, history writes, retention and the nightly maintenance.

The nightly run at 00:05 UTC rolls up the last complete UTC day into both history
tables, replacing those days, and only after both writes succeed purges raw rows older
than the retention period. Each day's rollup reads only that day's ``dt`` partition
of the raw stores, so a run costs one day of data however long the history grows.

A note is kept of every finished day, with the last load that its rollup saw, and of how far
raw rows have been purged. A finished day whose raw rows are partly gone is never rolled up
again; ``repair_late`` corrects single hours for rows that were loaded too late.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from candlewick import schemas as S
from candlewick.functions.time import bucket_date, hour_end, utc_date
from candlewick.operators import corrections, rollups
from candlewick.plans.schedule import RUN_TIME_OF_DAY, as_timestamp
from candlewick.session import ensure_utc, run_dir
from candlewick.sources import files, store
from candlewick.sources.tables import read_table

RAW_TICK_STORE_DDL = S.RAW_TICK_DDL + ", batch_id string, dt date"
RAW_CANDLE_STORE_DDL = S.RAW_CANDLE_DDL + ", batch_id string, dt date"
PRICE_HISTORY_DDL = (
    "record_datetime timestamp, name string, symbol string, price double, volume double, "
    "market_cap double, source string, dt date"
)
OHLC_HISTORY_DDL = (
    "record_datetime timestamp, name string, symbol string, open double, high double, "
    "low double, close double, dt date"
)


@dataclass(frozen=True)
class Stores:
    """Locations of the four tables the nightly job reads and writes, and of its notes."""

    raw_ticks: str
    raw_candles: str
    price_history: str
    ohlc_history: str
    notes: str

    @classmethod
    def under(cls, root: str) -> "Stores":
        return cls(f"{root}/raw_ticks", f"{root}/raw_candles", f"{root}/price_history", f"{root}/ohlc_history", f"{root}/notes")


def load_raw(spark: SparkSession, data_dir: str, stores: Stores) -> None:
    """Load the landed raw tables into raw stores partitioned by UTC date."""
    store.append_raw(read_table(spark, data_dir, "raw_ticks"), stores.raw_ticks, "timestamp", by_batch=False)
    store.append_raw(
        read_table(spark, data_dir, "raw_candles"), stores.raw_candles, "record_datetime", by_batch=False
    )


def with_history_date(df: DataFrame) -> DataFrame:
    """History rows carry ``dt``, the date of the bucket's start, so the bucket
    labelled 00:00 stays on the day it covers."""
    return df.withColumn("dt", bucket_date("record_datetime"))


def finished_days(spark: SparkSession, stores: Stores) -> set[dt.date]:
    """Days whose rollup is complete in both history tables."""
    return {dt.date.fromisoformat(d) for d in files.list_partitions(spark, stores.notes, "dt")}


def _finish(spark: SparkSession, stores: Stores, day: dt.date, ticks: str | None, candles: str | None) -> None:
    """Note that a day is rolled up, and the last load of each raw table that went into it."""
    text = json.dumps({"ticks": ticks or "", "candles": candles or ""})
    files.write_text(spark, f"{stores.notes}/dt={day.isoformat()}", text)


def purged_to(spark: SparkSession, stores: Stores) -> dt.datetime:
    """Raw rows from before this time may be gone."""
    path = f"{stores.notes}/purged_to"
    return dt.datetime.fromisoformat(files.read_text(spark, path)) if files.exists(spark, path) else dt.datetime.min


def _start_notes(spark: SparkSession, stores: Stores) -> None:
    """Begin the notes of stores that have none. Days that their histories hold count as
    finished, and all raw days but the oldest as complete."""
    if files.exists(spark, f"{stores.notes}/purged_to"):
        return
    known = {d for path in (stores.price_history, stores.ohlc_history) for d in store.list_partitions(spark, path, "dt")}
    raw = {d for path in (stores.raw_ticks, stores.raw_candles) for d in store.list_partitions(spark, path, "dt")}
    for day in known:
        _finish(spark, stores, dt.date.fromisoformat(day), None, None)
    limit = dt.datetime.min
    if known and raw:
        limit = dt.datetime.fromisoformat(min(raw)) + dt.timedelta(days=1)
    files.write_text(spark, f"{stores.notes}/purged_to", limit.isoformat())


def rollup_day(spark: SparkSession, stores: Stores, day: dt.date) -> dict[str, int]:
    """Roll up one UTC day (buckets starting in it) into both history tables, replacing
    those days. Returns the rows written per history table.

    A finished day stays as it is once any of its raw rows may have been purged."""
    start = dt.datetime.combine(day, dt.time())
    if purged_to(spark, stores) > start and day in finished_days(spark, stores):
        return {"price_history": 0, "ohlc_history": 0}
    ticks = store.read_days(spark, stores.raw_ticks, RAW_TICK_STORE_DDL, [day.isoformat()])
    candles = store.read_days(spark, stores.raw_candles, RAW_CANDLE_STORE_DDL, [day.isoformat()])
    seen = Observation("ticks"), Observation("candles")
    ticks, candles = (df.observe(obs, F.max("batch_id").alias("last")) for df, obs in zip((ticks, candles), seen))
    prices = with_history_date(rollups.hourly_prices(ticks)).filter(F.col("dt") == F.lit(day))
    bars = with_history_date(rollups.hourly_ohlc(candles, close_from="first")).filter(F.col("dt") == F.lit(day))
    written = {}
    for name, df, path in (("price_history", prices, stores.price_history), ("ohlc_history", bars, stores.ohlc_history)):
        # Rows are counted while they are written, in the same job.
        obs = Observation(name)
        store.write_days(df.observe(obs, F.count(F.lit(1)).alias("rows")), path)
        written[name] = int(obs.get["rows"])
        if not written[name] and store.exists(spark, f"{path}/dt={day.isoformat()}"):
            store.delete_path(spark, f"{path}/dt={day.isoformat()}")
    _finish(spark, stores, day, *(obs.get["last"] for obs in seen))
    return written


def purge(spark: SparkSession, stores: Stores, cutoff: dt.datetime) -> dict[str, int]:
    """Remove raw rows older than ``cutoff`` from both raw stores."""
    if cutoff > purged_to(spark, stores):
        files.write_text(spark, f"{stores.notes}/purged_to", cutoff.isoformat())
    return {
        "raw_ticks": store.expire(spark, stores.raw_ticks, RAW_TICK_STORE_DDL, "timestamp", cutoff),
        "raw_candles": store.expire(spark, stores.raw_candles, RAW_CANDLE_STORE_DDL, "record_datetime", cutoff),
    }


def run_daily(spark: SparkSession, stores: Stores, as_of: dt.datetime) -> dict[str, tuple[int, int]]:
    """The nightly job at ``as_of``: roll up the previous UTC day, then purge.

    A failing rollup raises before anything is purged. Returns, per table,
    (rows written, rows expired)."""
    _start_notes(spark, stores)
    day = as_of.date() - dt.timedelta(days=1)
    written = rollup_day(spark, stores, day)
    expired = purge(spark, stores, as_of - dt.timedelta(days=S.RETENTION_DAYS))
    return {
        "price_history": (written["price_history"], 0),
        "ohlc_history": (written["ohlc_history"], 0),
        "raw_ticks": (0, expired["raw_ticks"]),
        "raw_candles": (0, expired["raw_candles"]),
    }


def catch_up(spark: SparkSession, stores: Stores, as_of: dt.datetime, first_day: dt.date = dt.date.min) -> list[dict]:
    """Run the missed nightly jobs from ``first_day`` to the day before ``as_of``, in order,
    each at its own run time.

    Days that were finished before are left alone. Only days that hold raw rows need a run,
    and the last one, which purges: a stray row from long ago costs one run, not one for
    every day since."""
    _start_notes(spark, stores)
    last = as_of.date() - dt.timedelta(days=1)
    found = {d for path in (stores.raw_ticks, stores.raw_candles) for d in store.list_partitions(spark, path, "dt")}
    missed = {d for d in map(dt.date.fromisoformat, found) if first_day <= d <= last} - finished_days(spark, stores)
    return [
        run_daily(spark, stores, dt.datetime.combine(day + dt.timedelta(days=1), RUN_TIME_OF_DAY))
        for day in sorted(missed | {last})
    ]


def _put_hours(spark: SparkSession, path: str, ddl: str, rows: DataFrame, keys: list[str]) -> None:
    """Put single rows into stored history, in place of those with equal keys."""
    rows = with_history_date(rows).checkpoint()
    days = [r.dt.isoformat() for r in rows.select("dt").distinct().collect()]
    if not days:
        return
    same = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys]
    stored = store.read_days(spark, path, ddl, days)
    kept = stored.alias("old").join(rows.select(*keys).alias("new"), same, "left_anti")
    store.replace_days(spark, path, kept.unionByName(rows.select(*kept.columns)), days)


def repair_late(spark: SparkSession, stores: Stores) -> tuple[DataFrame, DataFrame]:
    """Correct both histories for raw rows that were loaded after their day's rollup.

    Returns the hourly prices and bars that were put in, with ``change`` (added or changed).
    All other rows stay as they are. Run it before the nightly purge: hours whose raw rows
    may be partly gone are left alone."""
    limit = purged_to(spark, stores)
    whole = dt.datetime.min if limit == dt.datetime.min else limit + dt.timedelta(hours=1)
    days = sorted(d for d in finished_days(spark, stores) if d >= limit.date())
    notes = [(d, json.loads(files.read_text(spark, f"{stores.notes}/dt={d.isoformat()}"))) for d in days]
    names = [d.isoformat() for d in days]
    fixed, last = [], []
    for kind, path, ddl, ts_col, late in (
        ("ticks", stores.raw_ticks, RAW_TICK_STORE_DDL, "timestamp", corrections.late_prices),
        ("candles", stores.raw_candles, RAW_CANDLE_STORE_DDL, "record_datetime", corrections.late_bars),
    ):
        rolled_up = spark.createDataFrame([(d, note[kind]) for d, note in notes], "dt date, last_batch string")
        rows = store.read_days(spark, path, ddl, names)
        if limit > dt.datetime.min:
            rows = rows.where(F.col(ts_col) >= F.date_trunc("hour", F.lit(whole)))
        fixed.append(late(corrections.marked_late(rows, ts_col, rolled_up)).checkpoint())
        last.append(dict(rows.groupBy(F.col("dt")).agg(F.max("batch_id")).collect()))
    _put_hours(spark, stores.price_history, PRICE_HISTORY_DDL, fixed[0].drop("change"), ["record_datetime", "symbol"])
    _put_hours(spark, stores.ohlc_history, OHLC_HISTORY_DDL, fixed[1].drop("change"), ["record_datetime", "name", "symbol"])
    for day, note in notes:
        seen = [max(found.get(day) or "", note[kind]) for found, kind in zip(last, ("ticks", "candles"))]
        if seen != [note["ticks"], note["candles"]]:
            _finish(spark, stores, day, *seen)
    return fixed[0], fixed[1]


def repair_quotes(spark: SparkSession, stores: Stores, wrong: DataFrame) -> None:
    """Correct stored ticks that were priced in another currency than USD, and the price history.

    ``wrong`` is as ``listings.ticks_not_in_usd`` gives it. History is corrected in the
    hours that it holds; those whose raw ticks are purged stay as they are. A second run changes
    nothing."""
    keys = ["currency", "timestamp"]
    fixes = wrong.drop("quote_name", "repaired").dropDuplicates(keys).checkpoint()
    days = [r.dt.isoformat() for r in fixes.select(utc_date("timestamp").alias("dt")).distinct().collect()]
    store.correct(spark, stores.raw_ticks, RAW_TICK_STORE_DDL, fixes, keys, days)
    held = set(files.list_partitions(spark, stores.price_history, "dt"))
    ticks = store.read_days(spark, stores.raw_ticks, RAW_TICK_STORE_DDL, [d for d in days if d in held])
    touched = fixes.select(hour_end("timestamp").alias("record_datetime"), F.col("currency").alias("symbol")).distinct()
    prices = rollups.hourly_prices(ticks).join(touched, ["record_datetime", "symbol"], "left_semi")
    _put_hours(spark, stores.price_history, PRICE_HISTORY_DDL, prices, ["record_datetime", "symbol"])


def _report(spark: SparkSession, counts: dict[str, tuple[int, int]]) -> DataFrame:
    rows = [(k, int(w), int(e)) for k, (w, e) in counts.items()]
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, rows_expired bigint")


# Jobs over a data folder -----------------------------------------------------------

def daily_maintenance(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Load the raw tables into stores and run the nightly job at ``as_of`` (a rerun at
    the same time changes nothing). Returns rows written and expired per table."""
    ensure_utc(spark)
    stores = Stores.under(run_dir(spark, "daily-maintenance"))
    load_raw(spark, data_dir, stores)
    return _report(spark, run_daily(spark, stores, as_timestamp(as_of)))


def maintenance_catch_up(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Run every missed nightly job up to ``as_of`` in order and return the price history."""
    ensure_utc(spark)
    stores = Stores.under(run_dir(spark, "catch-up"))
    load_raw(spark, data_dir, stores)
    catch_up(spark, stores, as_timestamp(as_of))
    return store.read_store(spark, stores.price_history, PRICE_HISTORY_DDL).select(*S.PRICE_HISTORY_COLUMNS)


def history_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the histories that the nightly runs left, correct them for rows loaded too late
    for those runs, and return the hourly prices that were corrected."""
    ensure_utc(spark)
    stores = Stores.under(run_dir(spark, "late-repair"))
    load_raw(spark, data_dir, stores)
    ticks = store.read_store(spark, stores.raw_ticks, RAW_TICK_STORE_DDL)
    candles = store.read_store(spark, stores.raw_candles, RAW_CANDLE_STORE_DDL)
    seen = []
    for rows, ts_col, rollup, path in (
        (ticks, "timestamp", rollups.hourly_prices, stores.price_history),
        (candles, "record_datetime", lambda c: rollups.hourly_ohlc(c, close_from="first"), stores.ohlc_history),
    ):
        rolled_up = corrections.rollup_batches(rows, ts_col).checkpoint()
        on_time = corrections.marked_late(rows, ts_col, rolled_up).where("NOT late")
        store.write_days(with_history_date(rollup(on_time)), path)
        seen.append(dict(rolled_up.collect()))
    for day in seen[0].keys() | seen[1].keys():
        _finish(spark, stores, day, *(days.get(day) for days in seen))
    return repair_late(spark, stores)[0]


def compact_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both raw tables by day and load, merge each day's files, and count them."""
    stores = Stores.under(run_dir(ensure_utc(spark), "compact"))
    counted = []
    for table, path, ddl, order in (
        ("raw_ticks", stores.raw_ticks, RAW_TICK_STORE_DDL, ["currency", "timestamp"]),
        ("raw_candles", stores.raw_candles, RAW_CANDLE_STORE_DDL, ["symbol", "record_datetime"]),
    ):
        store.append_raw(read_table(spark, data_dir, table), path, order[1])
        before = store.compact(spark, path, ddl, order)
        after = store.data_files(spark, path)
        files_ = spark.createDataFrame(
            [(table, dt.date.fromisoformat(day), n, after[day]) for day, n in before.items()],
            "table_name string, dt date, files_before bigint, files_after bigint",
        )
        days = store.read_store(spark, path, ddl).groupBy("dt").agg(
            F.count("*").alias("rows"), F.count_distinct("batch_id").alias("batches")
        )
        counted.append(files_.join(days, "dt").select("table_name", "dt", "rows", "batches", "files_before", "files_after"))
    return counted[0].unionAll(counted[1])


def retain_ticks(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Expire raw ticks older than 14 days before ``as_of`` from storage (twice, to show
    it is idempotent) and return what remains."""
    ensure_utc(spark)
    path = run_dir(spark, "retain-ticks") + "/raw_ticks"
    store.append_raw(read_table(spark, data_dir, "raw_ticks"), path, "timestamp", by_batch=False)
    cutoff = as_timestamp(as_of) - dt.timedelta(days=S.RETENTION_DAYS)
    store.expire(spark, path, RAW_TICK_STORE_DDL, "timestamp", cutoff)
    store.expire(spark, path, RAW_TICK_STORE_DDL, "timestamp", cutoff)
    return store.read_store(spark, path, RAW_TICK_STORE_DDL).drop("dt")


def retain_candles(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Expire raw candles older than 14 days before ``as_of`` from storage and return
    what remains, repeats included."""
    ensure_utc(spark)
    path = run_dir(spark, "retain-candles") + "/raw_candles"
    store.append_raw(read_table(spark, data_dir, "raw_candles"), path, "record_datetime", by_batch=False)
    cutoff = as_timestamp(as_of) - dt.timedelta(days=S.RETENTION_DAYS)
    store.expire(spark, path, RAW_CANDLE_STORE_DDL, "record_datetime", cutoff)
    store.expire(spark, path, RAW_CANDLE_STORE_DDL, "record_datetime", cutoff)
    return store.read_store(spark, path, RAW_CANDLE_STORE_DDL).drop("dt")


def raw_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw tick table to a store partitioned by UTC date and batch, write it
    again (each batch replaces its own partition) and read it back."""
    ensure_utc(spark)
    path = run_dir(spark, "raw-append") + "/raw_ticks"
    ticks = read_table(spark, data_dir, "raw_ticks")
    store.append_raw(ticks, path, "timestamp")
    store.append_raw(ticks, path, "timestamp")
    return store.read_store(spark, path, RAW_TICK_STORE_DDL).select(*S.RAW_TICK_COLUMNS, "batch_id", "dt")


def history_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly prices by bucket day, twice (whole days are replaced), and read back."""
    ensure_utc(spark)
    path = run_dir(spark, "history-write") + "/price_history"
    prices = with_history_date(rollups.hourly_prices(read_table(spark, data_dir, "raw_ticks")))
    store.write_days(prices, path)
    store.write_days(prices, path)
    return store.read_store(spark, path, PRICE_HISTORY_DDL)


def ohlc_history_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly bars and hourly prices by bucket day, twice (whole days are replaced).

    Returns the stored bars with their ``position``, from 1, in the day's order: hour,
    name, symbol. It is stored with them, as a large day may lie in several files."""
    stores = Stores.under(run_dir(ensure_utc(spark), "ohlc-history-write"))
    bars = with_history_date(rollups.hourly_ohlc(read_table(spark, data_dir, "raw_candles"), close_from="first"))
    order = Window.partitionBy("dt").orderBy("record_datetime", "name", "symbol")
    bars = bars.withColumn("position", F.row_number().over(order).cast("bigint"))
    prices = with_history_date(rollups.hourly_prices(read_table(spark, data_dir, "raw_ticks")))
    for _ in range(2):
        store.write_days(bars, stores.ohlc_history)
        store.write_days(prices, stores.price_history)
    back = store.read_store(spark, stores.ohlc_history, OHLC_HISTORY_DDL + ", position bigint")
    return back.select(*S.OHLC_HISTORY_COLUMNS, "dt", "position")


def append_history(rows: DataFrame, path: str) -> None:
    """Append rollup rows to a history table by bucket day, as the nightly job always
    has: a rerun appends the same rows again."""
    with_history_date(rows).write.mode("append").partitionBy("dt").parquet(path)


def nightly_price_rollup_as_written(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """The nightly price rollup as it has always run: hourly prices over a one-day
    lookback from the run time (not hour-aligned, no upper bound), appended to the
    price history. Returns the appended rows."""
    from candlewick.plans.rollup_jobs import nightly_price_rollup_as_written as rollup

    path = run_dir(ensure_utc(spark), "nightly-prices") + "/price_history"
    append_history(rollup(spark, data_dir, as_of), path)
    return store.read_store(spark, path, PRICE_HISTORY_DDL).select(*S.PRICE_HISTORY_COLUMNS)


def nightly_ohlc_rollup_as_written(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """The nightly OHLC rollup as it has always run (close from the first candle),
    appended to the OHLC history. Returns the appended rows."""
    from candlewick.plans.rollup_jobs import nightly_ohlc_rollup_as_written as rollup

    path = run_dir(ensure_utc(spark), "nightly-ohlc") + "/ohlc_history"
    append_history(rollup(spark, data_dir, as_of), path)
    return store.read_store(spark, path, OHLC_HISTORY_DDL).select(*S.OHLC_HISTORY_COLUMNS)


# DuckDB reference SQL over views named after the tables, for a run at 2025-05-29 00:05 UTC.
_AS_OF_SQL = "TIMESTAMPTZ '2025-05-29 00:05:00+00'"

# Raw ticks left after 14-day retention.
RETAINED_TICKS_SQL = f"""
SELECT * FROM raw_ticks WHERE "timestamp" >= {_AS_OF_SQL} - INTERVAL 14 DAY
"""

# Raw candles left after 14-day retention, repeats kept.
RETAINED_CANDLES_SQL = f"""
SELECT * FROM raw_candles WHERE record_datetime >= {_AS_OF_SQL} - INTERVAL 14 DAY
"""

# Raw ticks as the partitioned store returns them.
RAW_APPEND_SQL = """
SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS dt FROM raw_ticks
"""

# Price history rows with the date of the bucket start.
HISTORY_WRITE_SQL = f"""
SELECT *, CAST(timezone('UTC', record_datetime - INTERVAL 1 HOUR) AS DATE) AS dt
FROM ({rollups.HOURLY_PRICES_SQL})
"""

# Hourly bars with the date of the bucket start and their place in that day.
OHLC_HISTORY_WRITE_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY dt ORDER BY record_datetime, name NULLS FIRST, symbol NULLS FIRST) AS position
FROM (SELECT *, CAST(timezone('UTC', record_datetime - INTERVAL 1 HOUR) AS DATE) AS dt FROM ({rollups.HOURLY_OHLC_SQL}))
"""

# Price history after catching up every day before as_of.
CATCH_UP_SQL = f"""
SELECT * FROM ({rollups.HOURLY_PRICES_SQL})
WHERE record_datetime - INTERVAL 1 HOUR < CAST(CAST(timezone('UTC', {_AS_OF_SQL}) AS DATE) AS TIMESTAMPTZ)
"""

# Rows written and expired by the nightly run at as_of.
DAILY_MAINTENANCE_SQL = f"""
WITH day AS (SELECT CAST(timezone('UTC', {_AS_OF_SQL}) AS DATE) - 1 AS d)
SELECT 'price_history' AS table_name, count(*) AS rows_written, 0 AS rows_expired
FROM ({rollups.HOURLY_PRICES_SQL}) p, day
WHERE CAST(timezone('UTC', p.record_datetime - INTERVAL 1 HOUR) AS DATE) = day.d
UNION ALL
SELECT 'ohlc_history', count(*), 0 FROM ({rollups.HOURLY_OHLC_SQL}) o, day
WHERE CAST(timezone('UTC', o.record_datetime - INTERVAL 1 HOUR) AS DATE) = day.d
UNION ALL
SELECT 'raw_ticks', 0, count(*) FROM raw_ticks WHERE "timestamp" < {_AS_OF_SQL} - INTERVAL 14 DAY
UNION ALL
SELECT 'raw_candles', 0, count(*) FROM raw_candles WHERE record_datetime < {_AS_OF_SQL} - INTERVAL 14 DAY
"""
