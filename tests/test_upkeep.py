"""Raw stores and histories that maintenance rewrites: repeated runs, late rows, merged files
and runs that stop half way. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candlewick import schemas as S
from candlewick.operators import corrections, rollups
from candlewick.plans import maintenance
from candlewick.plans.maintenance import OHLC_HISTORY_DDL, PRICE_HISTORY_DDL, RAW_CANDLE_STORE_DDL, RAW_TICK_STORE_DDL
from candlewick.session import ensure_utc, settings
from candlewick.sources import store, switch
from candlewick.sources.tables import read_table
from candlewick.streaming import hourly


def at(text):
    return dt.datetime.fromisoformat(f"2024-05-{text}")


def ticks(spark, rows):
    """currency, time, price and batch."""
    ensure_utc(spark)
    full = [(c, at(t), "s", "n", 1.0, 1.0, 1.0, p, *[1.0] * 9, b) for c, t, p, b in rows]
    return spark.createDataFrame(full, S.RAW_TICK_DDL + ", batch_id string")


def candles(spark, rows):
    """time, open, high and batch."""
    full = [(f"{t}", "n", "AAA", o, h, 0.5, o, at(t), b) for t, o, h, b in rows]
    return spark.createDataFrame(full, S.RAW_CANDLE_DDL + ", batch_id string")


def stored(spark, path, ddl):
    return sorted(map(str, store.read_store(spark, path, ddl).collect()))


@pytest.fixture
def stores(tmp_path):
    return maintenance.Stores.under(str(tmp_path))


def histories(spark, stores):
    return stored(spark, stores.price_history, PRICE_HISTORY_DDL), stored(spark, stores.ohlc_history, OHLC_HISTORY_DDL)


def test_catching_up_twice_keeps_history_whose_raw_rows_are_purged(spark, stores):
    store.append_raw(ticks(spark, [("AAA", "15 00:01:00", 7.0, "b1"), ("AAA", "27 10:00:00", 8.0, "b2")]), stores.raw_ticks, "timestamp")
    raw = candles(spark, [("15 00:02:00", 1.0, 9.0, "b1"), ("15 00:30:00", 2.0, 3.0, "b1")])
    store.append_raw(raw, stores.raw_candles, "record_datetime")
    maintenance.catch_up(spark, stores, at("29 00:05:00"))
    first = histories(spark, stores)
    assert len(first[0]) == 2 and "open=1.0, high=9.0" in first[1][0]
    assert store.read_store(spark, stores.raw_ticks, RAW_TICK_STORE_DDL).count() == 1
    assert store.read_store(spark, stores.raw_candles, RAW_CANDLE_STORE_DDL).count() == 1
    maintenance.catch_up(spark, stores, at("29 00:05:00"))
    maintenance.run_daily(spark, stores, at("16 00:05:00"))
    assert histories(spark, stores) == first
    store.delete_path(spark, stores.notes)  # as in stores from before notes were kept
    maintenance.catch_up(spark, stores, at("29 00:05:00"))
    assert histories(spark, stores) == first


def test_late_rows_correct_single_hours(spark, stores):
    on_time = [("AAA", "20 10:10:00", 1.0, "b1"), ("AAA", "20 10:40:00", 2.0, "b1"), ("BBB", "20 10:00:00", 3.0, "b1"), ("AAA", "21 09:00:00", 4.0, "b3")]
    late = [("AAA", "20 10:50:00", 5.0, "b2"), ("BBB", "20 09:59:00", 6.0, "b2"), ("AAA", "20 10:20:00", 7.0, "b2"), ("BBB", "20 10:00:00.5", None, "b2")]
    bars, late_bars = [("20 10:10:00", 1.0, 2.0, "b1"), ("20 12:00:00", 1.0, 2.0, "b1")], [("20 10:05:00", 3.0, 1.0, "b2"), ("20 12:30:00", 9.0, 1.0, "b2")]
    store.append_raw(ticks(spark, on_time), stores.raw_ticks, "timestamp")
    store.append_raw(candles(spark, bars), stores.raw_candles, "record_datetime")
    maintenance.run_daily(spark, stores, at("21 00:05:00"))
    assert [df.count() for df in maintenance.repair_late(spark, stores)] == [0, 0]
    store.append_raw(ticks(spark, late), stores.raw_ticks, "timestamp")
    store.append_raw(candles(spark, late_bars), stores.raw_candles, "record_datetime")
    prices, ohlc = maintenance.repair_late(spark, stores)
    found = {(r.symbol, r.record_datetime.hour, r.price, r.change) for r in prices.collect()}
    assert found == {("AAA", 11, 5.0, "changed"), ("BBB", 10, 6.0, "added"), ("BBB", 11, None, "changed")}
    assert [(r.record_datetime.hour, r.open, r.high, r.change) for r in ohlc.collect()] == [(11, 3.0, 2.0, "changed")]
    want = rollups.hourly_prices(ticks(spark, on_time[:3] + late))
    assert stored(spark, stores.price_history, PRICE_HISTORY_DDL) == sorted(map(str, maintenance.with_history_date(want).collect()))
    assert len(stored(spark, stores.ohlc_history, OHLC_HISTORY_DDL)) == 2
    assert [df.count() for df in maintenance.repair_late(spark, stores)] == [0, 0]


def test_history_without_late_rows_and_corrections_make_the_whole_history(spark, sf0001):
    raw = read_table(ensure_utc(spark), sf0001, "raw_ticks")
    fixed = maintenance.history_late_repair(spark, sf0001).drop("change")
    rolled_up = corrections.rollup_batches(raw, "timestamp")
    marked = corrections.marked_late(raw, "timestamp", rolled_up).cache()
    assert marked.where("late").count() > 0 and fixed.count() > 0
    before = rollups.hourly_prices(marked.where("NOT late")).join(fixed, ["record_datetime", "symbol"], "left_anti")
    every = before.select(*fixed.columns).unionAll(fixed)
    assert sorted(map(str, every.collect())) == sorted(map(str, rollups.hourly_prices(marked).collect()))


ROWS = [("AAA", f"{day} {hour:02}:00:00", float(hour), f"b{hour}") for day in (16, 17) for hour in range(6)]


def test_merging_loads_keeps_all_rows(spark, tmp_path):
    path = str(tmp_path / "raw")
    rows = ticks(spark, ROWS)
    store.append_raw(rows.unionAll(rows.limit(1)), path, "timestamp")
    before = stored(spark, path, RAW_TICK_STORE_DDL)
    assert set(store.compact(spark, path, RAW_TICK_STORE_DDL, ["currency"], before="b4").values()) == {6}
    assert set(store.data_files(spark, path).values()) == {3}  # b4 and b5 may still be written again
    assert stored(spark, path, RAW_TICK_STORE_DDL) == before
    store.append_raw(ticks(spark, [("BBB", "17 09:00:00", 1.0, "b9")]), path, "timestamp")
    store.compact(spark, path, RAW_TICK_STORE_DDL, ["currency"])
    assert set(store.data_files(spark, path).values()) == {1}
    assert len(stored(spark, path, RAW_TICK_STORE_DDL)) == len(before) + 1
    assert set(store.compact(spark, path, RAW_TICK_STORE_DDL, ["currency"]).values()) == {1}


def stop_after(monkeypatch, name, calls):
    """Make a step of the switch fail from its ``calls``-th use on."""
    real, used = getattr(switch, name), []

    def step(*args):
        used.append(args)
        if len(used) > calls:
            raise OSError("stopped")
        return real(*args)

    monkeypatch.setattr(switch, name, step)


@pytest.mark.parametrize("by_batch", [True, False])
@pytest.mark.parametrize("step, calls", [("write_text", 0), ("write_text", 1), ("delete_path", 1), ("delete_path", 2), ("move", 0), ("move", 1)])
def test_readers_see_whole_days_when_a_rewrite_stops(spark, tmp_path, step, calls, by_batch):
    path, cutoff = str(tmp_path / "raw"), at("17 02:30:00")
    store.append_raw(ticks(spark, ROWS), path, "timestamp", by_batch=by_batch)
    every = stored(spark, path, RAW_TICK_STORE_DDL)
    for job in ("merge", "expire"):
        with pytest.MonkeyPatch.context() as patch:
            stop_after(patch, step, calls)
            try:
                if job == "merge":
                    store.compact(spark, path, RAW_TICK_STORE_DDL, ["currency"])
                else:
                    store.expire(spark, path, RAW_TICK_STORE_DDL, "timestamp", cutoff)
            except OSError:
                pass
        left = stored(spark, path, RAW_TICK_STORE_DDL)
        kept = [r for r in every if "17, 0, 0" not in r and "16," not in r and "17, 1, 0" not in r and "17, 2, 0" not in r]
        assert set(kept) <= set(left) <= set(every) and len(left) == len(set(left))
        assert job == "expire" or left == every
        late = store.read_days(spark, path, RAW_TICK_STORE_DDL, ["2024-05-17"])
        assert sorted(map(str, late.collect())) == [r for r in left if "dt=datetime.date(2024, 5, 17)" in r]
    store.expire(spark, path, RAW_TICK_STORE_DDL, "timestamp", cutoff)
    assert stored(spark, path, RAW_TICK_STORE_DDL) == kept and len(kept) == 3


def test_merged_partial_hours_give_the_same_history(spark, tmp_path):
    path = str(tmp_path / "parts")
    for k, row in enumerate(ROWS + [("AAA", "16 00:30:00", 9.0, "b")]):
        hourly.add_prices(ticks(spark, [row]), path, k)
    before = sorted(map(str, hourly.stored_prices(spark, path).collect()))
    store.compact(spark, path, hourly.PRICE_PARTS_DDL, ["record_datetime", "symbol"])
    assert set(store.data_files(spark, path).values()) == {1}
    assert sorted(map(str, hourly.stored_prices(spark, path).collect())) == before


def test_compaction_report(spark, sf0001):
    report = maintenance.compact_raw_tables(spark, sf0001)
    days = F.to_date("timestamp")
    want = read_table(spark, sf0001, "raw_ticks").groupBy(days).agg(F.count("*"), F.count_distinct("batch_id"))
    got = report.where("table_name = 'raw_ticks'").select("dt", "rows", "batches")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert all(r.files_after == 1 <= r.files_before for r in report.collect())


def tasks_of(spark, group, step):
    """What ``step`` returns, and the tasks of each Spark job that it ran."""
    spark.sparkContext.setJobGroup(group, group)
    try:
        result = step()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    return result, [tracker.getStageInfo(s).numTasks for s in stages]


def test_many_loads_are_counted_and_listed_in_few_tasks(spark, tmp_path):
    path, loads = str(tmp_path / "raw"), 80
    store.append_raw(ticks(spark, [("AAA", "16 10:00:00", float(k), f"b{k}") for k in range(loads)]), path, "timestamp")
    files, tasks = tasks_of(spark, "count", lambda: store.data_files(spark, path))
    assert dict(files) == {"2024-05-16": loads} and tasks == []
    back, tasks = tasks_of(spark, "list", lambda: store.read_store(spark, path, RAW_TICK_STORE_DDL))
    assert max(tasks) <= store.TASKS_PER_CORE * spark.sparkContext.defaultParallelism < loads
    assert back.count() == back.select("batch_id").distinct().count() == loads


def test_each_load_is_one_file_however_large_the_table(spark, tmp_path):
    path, loads = str(tmp_path / "raw"), 40
    ensure_utc(spark)
    fields = enumerate(S.struct_type(S.RAW_TICK_DDL))
    made = {f.name: F.rand(k) if f.dataType.typeName() == "double" else F.lit("x") for k, f in fields}
    made |= {"timestamp": F.lit(at("16 10:00:00")), "batch_id": F.concat(F.lit("b"), F.col("id") % loads)}
    rows = spark.range(0, 40_000, 1, 8).select(*[c.alias(name) for name, c in made.items()])
    # Several times what a task should take, but no single load is.
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "400k"}):
        store.append_raw(rows, path, "timestamp")
    assert dict(store.data_files(spark, path)) == {"2024-05-16": loads}
    assert store.read_store(spark, path, RAW_TICK_STORE_DDL).count() == 40_000
