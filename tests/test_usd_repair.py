"""Ticks priced in another currency than USD are corrected where they are stored."""

from pyspark.sql import functions as F

from candlewick import schemas as S
from candlewick.operators import listings, rollups
from candlewick.plans import loads, maintenance
from candlewick.plans.maintenance import PRICE_HISTORY_DDL, RAW_TICK_STORE_DDL
from candlewick.session import ensure_utc
from candlewick.sources import store
from candlewick.sources.tables import read_table


def _rows(df):
    return sorted(map(str, df.collect()))


def test_repaired_ticks_and_history_equal_those_of_usd_quotes_alone(spark, sf001, tmp_path):
    ensure_utc(spark)
    stores = maintenance.Stores.under(str(tmp_path))
    responses = read_table(spark, sf001, "listing_responses")
    loads.load_listing_ticks(responses, stores.raw_ticks, f"{tmp_path}/rejected", "load")
    ticks = store.read_store(spark, stores.raw_ticks, RAW_TICK_STORE_DDL)
    store.write_days(maintenance.with_history_date(rollups.hourly_prices(ticks)), stores.price_history)
    accepted = listings.accepted_polls(responses).checkpoint()
    wrong = listings.ticks_not_in_usd(accepted).checkpoint()
    assert wrong.count() > 0

    in_usd = lambda r: r.withField("quotes", F.filter(r["quotes"], lambda q: q["name"] == "USD"))
    wanted = listings.ticks_from_records(accepted.withColumn("records", F.transform("records", in_usd)), "polled_at").checkpoint()
    for _ in range(2):
        maintenance.repair_quotes(spark, stores, wrong)
        repaired = store.read_store(spark, stores.raw_ticks, RAW_TICK_STORE_DDL)
        assert _rows(repaired.select(*S.RAW_TICK_COLUMNS)) == _rows(wanted.select(*S.RAW_TICK_COLUMNS))
        assert repaired.where("batch_id <> 'load'").count() == 0
        history = store.read_store(spark, stores.price_history, PRICE_HISTORY_DDL).select(*S.PRICE_HISTORY_COLUMNS)
        assert _rows(history) == _rows(rollups.hourly_prices(wanted).select(*S.PRICE_HISTORY_COLUMNS))


def test_coins_without_a_usd_quote_keep_no_price(spark):
    quote = lambda name, price: f"named_struct('name', {name}, " + ", ".join(
        f"'{field}', {price}d" for _, field, kind in S.QUOTE_FIELDS if kind == "double") + ")"
    coins = {
        "RIGHT": [quote("'USD'", 1), quote("'EUR'", 2)],
        "WRONG": [quote("'EUR'", 3), quote("'USD'", 4), quote("'USD'", 5)],
        "NAMELESS": [quote("CAST(NULL AS STRING)", 6), quote("'usd'", 7)],
    }
    records = ", ".join(f"named_struct('symbol', '{s}', 'quotes', array({', '.join(q)}))" for s, q in coins.items())
    polls = spark.sql(f"SELECT TIMESTAMP '2024-05-01 00:00:00' AS polled_at, array({records}) AS records")
    found = listings.ticks_not_in_usd(polls).select("currency", "quote_name", "repaired", "price", "percent_change_1y")
    assert sorted(map(tuple, found.collect())) == [("NAMELESS", None, False, None, None), ("WRONG", "EUR", True, 4.0, 4.0)]
