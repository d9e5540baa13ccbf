"""Hand-built rows for the edges of each rule. All rows are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from candlewick import schemas as S
from candlewick.operators import candles, envelopes, listings, quality, retention, rollups, symbols
from candlewick.session import ensure_utc


def T(s):
    return dt.datetime.fromisoformat("2024-01-01 " + s if len(s) <= 15 else s)


def tick_df(spark, rows):
    ensure_utc(spark)
    full = [(c, T(t), "COIN_MARKET_CAP_API", n, None, None, None, p, v, None, *[None] * 7) for c, t, n, p, v in rows]
    return spark.createDataFrame(full, S.RAW_TICK_DDL)


def test_hourly_prices_take_the_last_tick_of_each_hour(spark):
    df = tick_df(spark, [
        ("AAA", "10:00:00", "Alpha", 10.0, 100.0),
        ("AAA", "10:59:59.999999", "Alpha2", 12.0, 90.0),
        ("AAA", "11:00:00", "Alpha2", 13.0, 95.0),
        ("BBB", "10:10:00", "Beta", 5.0, 50.0),
        ("BBB", "10:20:00", "Beta", None, 55.0),
        ("CCC", "10:30:00", "Gamma", float("nan"), 1.0),
    ])
    got = {(r.record_datetime, r.symbol): (r.name, r.price, r.volume) for r in rollups.hourly_prices(df).collect()}
    assert got[(T("11:00:00"), "AAA")] == ("Alpha2", 12.0, 90.0)
    assert got[(T("11:00:00"), "BBB")] == ("Beta", None, 55.0)
    assert got[(T("12:00:00"), "AAA")] == ("Alpha2", 13.0, 95.0)
    assert got[(T("11:00:00"), "CCC")][1] != got[(T("11:00:00"), "CCC")][1]  # NaN kept
    assert len(got) == 4


def candle_df(spark, rows):
    ensure_utc(spark)
    return spark.createDataFrame(
        [("id", n, s, o, h, lo, c, T(t)) for s, t, n, o, h, lo, c in rows], S.RAW_CANDLE_DDL
    )


OHLC_ROWS = [
    ("AAA", "10:00:00", "Alpha", 10.0, 12.0, 9.0, 11.0),
    ("AAA", "10:30:00", "Alpha", 11.0, 15.0, 10.0, 14.0),
    ("AAA", "10:58:00", "Alpha", 14.0, 14.0, 8.0, 13.0),
    ("AAA", "10:59:00", "Alpha2", 13.0, 14.0, 12.0, 12.0),
    ("BBB", "11:00:00", "Beta", 6.0, 9.0, 5.0, 8.0),
    ("BBB", "11:00:00", "Beta", 5.0, 7.0, 4.0, 6.0),
    ("BBB", "11:00:00", "Beta", 5.0, 7.0, 4.0, 6.0),  # exact repeat
]


@pytest.mark.parametrize("close_from,closes", [("first", (11.0, 12.0, 6.0)), ("last", (13.0, 12.0, 8.0))])
def test_hourly_ohlc_bars(spark, close_from, closes):
    bars = rollups.hourly_ohlc(candle_df(spark, OHLC_ROWS), close_from=close_from)
    got = {(r.record_datetime, r.name): (r.open, r.high, r.low, r.close) for r in bars.collect()}
    assert got == {
        (T("11:00:00"), "Alpha"): (10.0, 15.0, 8.0, closes[0]),
        (T("11:00:00"), "Alpha2"): (13.0, 14.0, 12.0, closes[1]),
        (T("12:00:00"), "Beta"): (5.0, 9.0, 4.0, closes[2]),
    }


def test_one_pass_bars_equal_the_joined_composition(spark):
    df = candle_df(spark, OHLC_ROWS)
    one = sorted(map(tuple, rollups.hourly_ohlc(df, close_from="first").collect()))
    joined = sorted(map(tuple, rollups.hourly_ohlc_by_join(df).collect()))
    assert one == joined


CANDLE_BODY = {"result": {"XAAAZUSD": [[1704103200, "10", "12", "9", "11"],
                                       [1704103260, "11", "13", "10.5", "12.5"],
                                       [1704103320, "12.5", "12.5", "12", "12"]],
                          "last": 1704103260}}


def test_candle_responses(spark):
    ensure_utc(spark)
    na = json.loads(json.dumps(CANDLE_BODY))
    na["result"]["XAAAZUSD"][1][2] = "n/a"
    nolast = json.loads(json.dumps(CANDLE_BODY))
    nolast["result"]["last"] = 5
    bodies = [
        (1, 200, json.dumps(CANDLE_BODY)),
        (2, 500, "<html>down</html>"),
        (3, 200, json.dumps({"error": ["x"]})),
        (4, 200, json.dumps({"result": {"last": 1}})),
        (5, 200, json.dumps(nolast)),
        (6, 200, json.dumps(na)),
    ]
    resp = spark.createDataFrame(
        [(p, "KRAKEN_API", T("10:02:00"), "AAAUSD", s, b) for p, s, b in bodies], S.RESPONSE_DDL
    )
    pairs = spark.createDataFrame([("AAA", "Alpha", "AAAUSD")], "currency string, name string, pair string")
    got = candles.scanned_candles(resp, pairs).collect()
    assert [(r.poll_id, r.symbol, r.record_datetime, r.open, r.high, r.low, r.close) for r in got] == [
        (1, "AAA", T("10:01:00"), 11.0, 13.0, 10.5, 12.5)
    ]
    reasons = {r.poll_id: r.reject_reason for r in candles.reject_reasons(resp).collect()}
    assert reasons == {1: None, 4: "no_pair_key", 5: "no_cursor_entry", 6: "bad_number"}
    outcomes = {r.poll_id: r.outcome for r in candles.classify(resp).collect()}
    assert outcomes[2] == "failed" and outcomes[3] == "skipped" and outcomes[1] == "usable"


def coin(symbol="AAA", name="Alpha", **quote):
    q = {"name": "USD", "price": 10.0, "volume24h": 100.0, "marketCap": 10000.0, "percentChange1h": 0.1,
         "percentChange24h": -1.0, "percentChange7d": 2.0, "lastUpdated": "2024-01-01T09:58:00Z"}
    q.update(quote)
    q = {k: v for k, v in q.items() if v != "ABSENT"}
    return {"id": 1, "name": name, "symbol": symbol, "cmcRank": 1, "marketPairCount": 7,
            "circulatingSupply": 1000, "totalSupply": 2000, "isActive": 1,
            "lastUpdated": "2024-01-01T09:58:00Z", "dateAdded": "2020-01-01T00:00:00Z", "quotes": [q]}


def listing(spark, polls):
    ensure_utc(spark)
    rows = [(p, "COIN_MARKET_CAP_API", T("10:00:00"), None, 200, json.dumps({"data": {"cryptoCurrencyList": c}}))
            for p, c in polls]
    return spark.createDataFrame(rows, S.RESPONSE_DDL)


def test_listing_polls_are_judged_whole(spark):
    eur = coin()
    eur["quotes"].insert(0, dict(eur["quotes"][0], name="EUR", price=9.0))
    polls = [
        (1, [coin()]),
        (2, [eur]),
        (3, [coin(price=None)]),
        (4, [coin(price="ABSENT")]),
        (5, [dict(coin(), quotes=[])]),
        (6, []),
        (7, [coin(), coin(symbol="ABCDEFGHIJK")]),
        (8, [coin(), coin(symbol=None)]),
        (9, [coin(), coin(name="Other")]),
    ]
    resp = listing(spark, polls)
    rejected = {r.poll_id: r.reject_reason for r in listings.rejected_polls(resp).collect()}
    assert rejected == {4: "missing_key", 5: "no_quotes", 6: "empty_poll", 7: "too_long", 8: "null_column",
                        9: "duplicate_key"}
    ticks = {r.currency + str(r.price): r for r in listings.listings_to_ticks(resp).collect()}
    assert set(ticks) == {"AAA10.0", "AAA9.0", "AAANone"}
    t = ticks["AAA10.0"]
    assert t.timestamp == T("10:00:00") and t.max_supply is None and t.percent_change_30d is None
    assert [r.poll_id for r in listings.empty_polls(resp).collect()] == [6]


def test_repeated_message_loses_to_the_first(spark):
    ensure_utc(spark)
    env = json.dumps({"source": "COIN_MARKET_CAP_API", "timestamp": "2024-01-01T10:00:00", "data": [
        {"symbol": "AAA", "name": "Alpha", "quotes": [{"price": 1.0}]}]}).encode()
    msgs = spark.createDataFrame(
        [(None, env, S.LISTING_TOPIC, 0, 1, T("10:00:01")), (None, env, S.LISTING_TOPIC, 0, 2, T("10:00:02")),
         (None, env, S.LISTING_TOPIC, 1, 0, T("10:00:00"))],
        S.TOPIC_MESSAGE_DDL,
    )
    env_df = envelopes.listing_envelopes(msgs).select(
        "topic", "partition", "offset", "timestamp", "envelope_time",
        F.transform("records", lambda r: r.getField("symbol")).alias("symbols"),
    )
    stored = spark.createDataFrame([], "currency string, timestamp timestamp")
    got = {(r.partition, r.offset): r.reject_reason for r in quality.resolve_key_conflicts(env_df, stored).collect()}
    assert got == {(1, 0): None, (0, 1): "duplicate_key", (0, 2): "duplicate_key"}


@pytest.mark.parametrize("t,in_lookback,retained", [
    ("2024-01-16 00:04:59.999999", False, False),
    ("2024-01-16 00:05:00", False, True),
    ("2024-01-29 00:04:59.999999", False, True),
    ("2024-01-29 00:05:00", True, True),
    ("2024-01-30 00:06:00", True, True),
])
def test_time_boundaries(spark, t, in_lookback, retained):
    df = tick_df(spark, [("AAA", t, "Alpha", 1.0, 1.0)])
    as_of = dt.datetime(2024, 1, 30, 0, 5)
    assert retention.since(df, "timestamp", as_of - dt.timedelta(days=1)).count() == int(in_lookback)
    assert retention.since(df, "timestamp", as_of - dt.timedelta(days=14)).count() == int(retained)


def test_symbol_universe_keeps_the_latest_name(spark):
    df = tick_df(spark, [("AAA", "10:00:00", "Old", 1.0, 1.0), ("AAA", "11:00:00", "New", 1.0, 1.0),
                         ("AAA", "12:00:00", None, 1.0, 1.0), ("BBB", "10:00:00", None, 1.0, 1.0)])
    got = {r.currency: (r.name, r.pair) for r in symbols.request_pairs(symbols.symbol_universe(df)).collect()}
    assert got == {"AAA": ("New", "AAAUSD"), "BBB": (None, "BBBUSD")}


def test_non_object_coins_keep_their_positions(spark):
    ensure_utc(spark)
    # A made-up body whose list holds a string, a null and a number besides one coin.
    body = json.dumps({"data": {"cryptoCurrencyList": ["x", None, 5, coin()]}})
    resp = spark.createDataFrame([(1, "COIN_MARKET_CAP_API", T("10:00:00"), None, 200, body)], S.RESPONSE_DDL)
    got = sorted((r.position, r.symbol) for r in listings.listing_scan(resp).collect())
    assert got == [(1, None), (2, None), (3, None), (4, "AAA")]
    rejected = {r.poll_id: r.reject_reason for r in listings.rejected_polls(resp).collect()}
    assert rejected == {1: "missing_key"}
