"""Properties: replayed micro-batches change nothing, and rollups do not depend on the
order or partitioning of their input."""

import glob
import shutil
import tempfile

from pyspark.sql import functions as F

from candlewick import schemas as S
from candlewick.operators import rollups
from candlewick.session import ensure_utc
from candlewick.sources import store
from candlewick.sources.tables import read_table
from candlewick.streaming import hourly, workers


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_rollups_ignore_order_and_partitioning(spark, sf0001):
    ensure_utc(spark)
    ticks = read_table(spark, sf0001, "raw_ticks")
    candles = read_table(spark, sf0001, "raw_candles")
    shuffled_t = ticks.repartition(7).orderBy(F.rand(3))
    shuffled_c = candles.repartition(5, "batch_id").orderBy(F.rand(5))
    assert _rows(rollups.hourly_prices(ticks)) == _rows(rollups.hourly_prices(shuffled_t))
    for close_from in ("first", "last"):
        assert _rows(rollups.hourly_ohlc(candles, close_from=close_from)) == _rows(
            rollups.hourly_ohlc(shuffled_c, close_from=close_from))


def test_lost_and_replayed_price_batches_change_nothing(spark, sf0001):
    ensure_utc(spark)
    ticks = read_table(spark, sf0001, "raw_ticks")
    hist = tempfile.mkdtemp(prefix="replay-") + "/hist"
    first, second = ticks.filter("batch_id < '000100'"), ticks.filter("batch_id >= '000100'")
    want = _rows(rollups.hourly_prices(ticks).select(*S.PRICE_HISTORY_COLUMNS))
    hourly.add_prices(first, hist, 0)
    hourly.add_prices(second, hist, 1)
    assert _rows(hourly.stored_prices(spark, hist)) == want
    # As after a crash while the second batch was being written: some of its days are missing.
    written = sorted(glob.glob(f"{hist}/dt=*/batch_id=b0000000001"))
    for folder in written[::2]:
        shutil.rmtree(folder)
    hourly.add_prices(second, hist, 1)
    assert written and _rows(hourly.stored_prices(spark, hist)) == want


def test_replayed_listing_batch_stores_nothing_twice(spark, sf001):
    ensure_utc(spark)
    msgs = read_table(spark, sf001, "topic_messages").filter(F.col("topic") == S.LISTING_TOPIC)
    root = tempfile.mkdtemp(prefix="replay-")
    write = workers.listing_batch_writer(f"{root}/raw", f"{root}/quarantine", "replay")
    write(msgs, 0)
    once = _rows(store.read_store(spark, f"{root}/raw", workers.TICK_STORE_DDL))
    write(msgs, 0)
    assert _rows(store.read_store(spark, f"{root}/raw", workers.TICK_STORE_DDL)) == once
    write(msgs, 1)
    again = store.read_store(spark, f"{root}/raw", workers.TICK_STORE_DDL)
    assert again.count() == len(once)
    quarantined = spark.read.parquet(f"{root}/quarantine").filter("batch_id = 'replay-0000000001'")
    assert quarantined.filter("reject_reason = 'duplicate_key'").count() > 0


def test_failed_listing_batch_is_quarantined_not_raised(spark, sf001):
    ensure_utc(spark)
    msgs = read_table(spark, sf001, "topic_messages").filter(F.col("topic") == S.LISTING_TOPIC)
    root = tempfile.mkdtemp(prefix="failing-")
    blocked = f"{root}/raw"
    with open(blocked, "w") as fh:  # a plain file where the sink folder should be
        fh.write("not a folder")
    write = workers.listing_batch_writer(blocked, f"{root}/quarantine", "failing")
    write(msgs, 0)
    q = spark.read.parquet(f"{root}/quarantine")
    assert q.filter("reject_reason = 'batch_failed'").count() == msgs.count()


def test_replayed_publish_batch_publishes_once(spark, sf001):
    from candlewick.sources.topics import read_topic
    from candlewick.streaming import publish

    ensure_utc(spark)
    responses = read_table(spark, sf001, "listing_responses")
    root = tempfile.mkdtemp(prefix="replay-")
    on_batch = publish.listing_publisher(f"{root}/topics", f"{root}/published", f"{root}/empty")
    on_batch(responses, 0)
    once = read_topic(spark, f"{root}/topics").count()
    on_batch(responses, 0)
    on_batch(responses, 1)
    assert once > 0 and read_topic(spark, f"{root}/topics").count() == once
