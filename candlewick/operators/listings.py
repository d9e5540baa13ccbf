"""Listing responses: unnesting, normalization, validation and tick building.

A listing response is one landed HTTP response of the listing poller; its body holds
``data.cryptoCurrencyList``, the provider's coins in rank order. All per-response work
is a narrow projection with higher-order functions over the coin array, so nothing is
shuffled except the removal of landed copies (rows equal in ``poll_id``), which runs
after the projection has shrunk each response to the fields a job needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick import schemas as S
from candlewick.functions import payloads as P
from candlewick.functions.time import iso_text


def _ok(responses: DataFrame) -> DataFrame:
    return responses.filter(F.col("status") == 200)


def _coin_fields(coins: Column, fields: list[tuple[str, str, str]]) -> Column:
    """Some fields of each coin text. Coins are parsed in a pass of their own, so that no
    field parses its text again."""
    return F.transform(
        F.transform(coins, P.parse_coin), lambda c: F.struct(*[c.getField(src).alias(dst) for src, dst, _ in fields])
    )


def _explode_coins(df: DataFrame, coins: str = "coins") -> DataFrame:
    """One row per coin with its 1-based list ``position``."""
    cols = [c for c in df.columns if c != coins]
    return df.select(*cols, F.posexplode(coins).alias("position", "coin")).withColumn(
        "position", (F.col("position") + 1).cast("int")
    )


def listing_scan(responses: DataFrame) -> DataFrame:
    """One row per listed coin of every 200 response whose body holds a coin list, with
    its position and the coin's id, symbol and name as given. No validation."""
    fields = [f for f in S.COIN_FIELDS if f[1] in ("id", "symbol", "name")]
    per_poll = _ok(responses).select(
        "poll_id", "polled_at",
        _coin_fields(P.listing_coins(F.col("body")), fields).alias("coins"),
    ).dropDuplicates(["poll_id"])
    return _explode_coins(per_poll).select(
        "poll_id", "polled_at", "position",
        F.col("coin.id").alias("id"), F.col("coin.symbol").alias("symbol"), F.col("coin.name").alias("name"),
    )


def top_listings(responses: DataFrame, limit: int = S.LISTING_LIMIT) -> DataFrame:
    """The first ``limit`` coins of each poll in the provider's own order."""
    fields = [f for f in S.COIN_FIELDS if f[1] in ("symbol", "cmc_rank")]
    per_poll = _ok(responses).select(
        "poll_id",
        _coin_fields(F.slice(P.listing_coins(F.col("body")), 1, limit), fields).alias("coins"),
    ).dropDuplicates(["poll_id"])
    return _explode_coins(per_poll).select(
        "poll_id", "position", F.col("coin.symbol").alias("symbol"), F.col("coin.cmc_rank").alias("cmc_rank")
    )


def normalize_coins(responses: DataFrame) -> DataFrame:
    """Every listed coin that has all required keys, renamed to snake case, with the
    number of its quotes. Extra keys are dropped; JSON null gives NULL."""
    def norm(p):
        coin = p.getField("coin")
        return F.struct(
            (~P.lacks(p.getField("keys"), S.REQUIRED_COIN_KEYS)).alias("complete"),
            F.struct(*[coin.getField(src).alias(dst) for src, dst, _ in S.COIN_FIELDS]).alias("f"),
            F.size(coin.getField("quotes")).alias("quote_count"),
        )

    per_poll = _ok(responses).select(
        "poll_id", F.transform(P.coins_with_keys(P.listing_coins(F.col("body"))), norm).alias("coins")
    ).dropDuplicates(["poll_id"])
    return _explode_coins(per_poll).filter("coin.complete").select(
        "poll_id", "position", *[F.col(f"coin.f.{dst}").alias(dst) for _, dst, _ in S.COIN_FIELDS],
        F.col("coin.quote_count").alias("quote_count"),
    )


def normalize_quotes(responses: DataFrame) -> DataFrame:
    """Every quote of every listed coin, renamed to snake case in list order; a quote
    lacking a required key is left out and optional keys default to NULL."""
    def quotes(p):
        return F.transform(
            p.getField("quotes"),
            lambda q: F.struct(
                (~P.lacks(q.getField("keys"), S.REQUIRED_QUOTE_KEYS)).alias("complete"),
                P.normalized_quote(q.getField("q")).alias("q"),
            ),
        )

    per_poll = _ok(responses).select(
        "poll_id", F.transform(P.parse_coins(P.listing_coins(F.col("body"))), quotes).alias("coins")
    ).dropDuplicates(["poll_id"])
    coins = _explode_coins(per_poll)
    q = coins.select("poll_id", "position", F.posexplode("coin").alias("quote_position", "quote"))
    return q.filter("quote.complete").select(
        "poll_id", "position", (F.col("quote_position") + 1).cast("int").alias("quote_position"),
        *[F.col(f"quote.q.{dst}").alias(dst) for _, dst, _ in S.QUOTE_FIELDS],
    )


def coin_reject_reasons(responses: DataFrame, limit: int = S.LISTING_LIMIT) -> DataFrame:
    """Per kept coin of each usable listing response: ``missing_key``, ``no_quotes`` or NULL."""
    parsed = _ok(responses).select(
        "poll_id", P.parse_coins(F.slice(P.listing_coins(F.col("body")), 1, limit)).alias("parsed")
    )
    per_poll = parsed.select("poll_id", F.transform("parsed", P.parsed_coin_reason).alias("coins")).dropDuplicates(
        ["poll_id"]
    )
    return _explode_coins(per_poll).select(
        F.lit(S.LISTING_SOURCE).alias("source"), "poll_id", F.lit(None).cast("string").alias("pair"),
        "position", F.col("coin").alias("reject_reason"),
    )


def judged_polls(responses: DataFrame, limit: int = S.LISTING_LIMIT) -> DataFrame:
    """One row per landed listing poll that answered 200 with a JSON body: its kept
    coins (the first ``limit``), parsed once, and the reason the poll is rejected whole,
    or NULL."""
    base = _ok(responses).filter(P.parses_as_object(F.col("body")))
    coins = F.slice(P.listing_coins(F.col("body")), 1, limit)
    parsed = base.select("poll_id", "polled_at", P.parse_coins(coins).alias("parsed"))
    # Copies are dropped (an aggregate) before callers filter on the reason, so the
    # filter cannot be pushed below the parse and repeat it.
    return parsed.withColumn("reject_reason", P.parsed_poll_reason(F.col("parsed"))).dropDuplicates(["poll_id"])


def accepted_polls(responses: DataFrame, limit: int = S.LISTING_LIMIT) -> DataFrame:
    """Listing polls accepted for publishing, one row per poll_id, with their kept coins
    as normalized records (the envelope's ``data``) in list order."""
    return accepted_from(judged_polls(responses, limit))


def accepted_from(judged: DataFrame) -> DataFrame:
    """Accepted polls of a ``judged_polls`` frame, as normalized records."""
    j = judged.filter(F.col("reject_reason").isNull())
    return j.select("poll_id", "polled_at", F.transform("parsed", P.parsed_record).alias("records"))


def rejected_from(judged: DataFrame, responses: DataFrame) -> DataFrame:
    """Rejected polls of a ``judged_polls`` frame, plus 200 responses whose body is not
    JSON (``bad_body``), one row per poll."""
    bad_json = _ok(responses).filter(~P.parses_as_object(F.col("body"))).select(
        "poll_id", "polled_at", F.lit("bad_body").alias("reject_reason")
    ).dropDuplicates(["poll_id"])
    return judged.filter(F.col("reject_reason").isNotNull()).select("poll_id", "polled_at", "reject_reason").unionByName(
        bad_json
    )


def rejected_polls(responses: DataFrame, limit: int = S.LISTING_LIMIT) -> DataFrame:
    """Listing polls rejected whole, with the reason (copies once)."""
    return rejected_from(judged_polls(responses, limit), responses)


def empty_polls(responses: DataFrame) -> DataFrame:
    """Listing polls that answered 200 with an empty coin list: reported, never published."""
    return (
        _ok(responses)
        .filter(F.size(P.listing_coins(F.col("body"))) == 0)
        .select("poll_id", "polled_at")
        .dropDuplicates(["poll_id"])
    )


def poll_summaries(accepted: DataFrame) -> DataFrame:
    """Accepted polls as published envelopes: time, record count and symbols in order."""
    return accepted.select(
        "poll_id",
        F.lit(S.LISTING_SOURCE).alias("source"),
        F.col("polled_at").alias("envelope_time"),
        F.size("records").cast("bigint").alias("record_count"),
        F.transform("records", lambda r: r.getField("symbol")).alias("symbols"),
    )


def envelopes(accepted: DataFrame) -> DataFrame:
    """One envelope per accepted poll: ``source``, ``timestamp`` (ISO text) and ``data``,
    with the poll's ``envelope_time``."""
    return accepted.select(
        "poll_id",
        F.col("polled_at").alias("envelope_time"),
        F.lit(S.LISTING_SOURCE).alias("source"),
        iso_text("polled_at").alias("timestamp"),
        F.col("records").alias("data"),
    )


def _measures(quote: Column) -> list[Column]:
    """A tick's measures, as its coin's ``quote`` gives them."""
    same = [
        "percent_change_1h", "percent_change_24h", "percent_change_7d", "percent_change_30d",
        "percent_change_60d", "percent_change_90d", "percent_change_1y",
    ]
    return [
        quote.getField("price").alias("price"),
        quote.getField("volume_24h").alias("volume_24"),
        quote.getField("market_cap").alias("market_cap"),
        *[quote.getField(c).alias(c) for c in same],
    ]


def ticks_from_records(df: DataFrame, time_col: str, records: str = "records") -> DataFrame:
    """One tick per record: currency = symbol, the given time, the listing source tag,
    name and supplies, and the measures of the record's first quote whatever its name."""
    rows = df.select(F.col(time_col).alias("__time"), F.explode(records).alias("r"))
    q = F.get(F.col("r.quotes"), 0)
    return rows.select(
        F.col("r.symbol").alias("currency"),
        F.col("__time").alias("timestamp"),
        F.lit(S.LISTING_SOURCE).alias("source"),
        F.col("r.name").alias("name"),
        F.col("r.circulating_supply").alias("circulating_supply"),
        F.col("r.total_supply").alias("total_supply"),
        F.col("r.max_supply").alias("max_supply"),
        *_measures(q),
    )


def ticks_not_in_usd(accepted: DataFrame) -> DataFrame:
    """The ticks of accepted polls whose measures are in another currency than USD, as they come
    from the coin's first quote: that quote's name, and the measures of the coin's first USD
    quote. Without one, ``repaired`` is false and the measures are NULL."""
    rows = accepted.select("polled_at", F.explode("records").alias("r"))
    in_usd = lambda quote: quote.getField("name").eqNullSafe(F.lit("USD"))
    first, usd = F.get("r.quotes", F.lit(0)), F.get(F.filter("r.quotes", in_usd), F.lit(0))
    return rows.where(~in_usd(first)).select(
        F.col("r.symbol").alias("currency"),
        F.col("polled_at").alias("timestamp"),
        first.getField("name").alias("quote_name"),
        usd.isNotNull().alias("repaired"),
        *_measures(usd),
    )


def listings_to_ticks(responses: DataFrame, limit: int = S.LISTING_LIMIT) -> DataFrame:
    """Raw tick rows from landed listing responses: accepted polls only, stamped with
    the poll time (not the quote's own update time)."""
    return ticks_from_records(accepted_polls(responses, limit), "polled_at")


# DuckDB reference for empty_polls over a view named listing_responses.
EMPTY_POLLS_SQL = """
SELECT DISTINCT poll_id, polled_at FROM listing_responses
WHERE status = 200 AND json_valid(body)
  AND json_type(json_extract(body, '$.data.cryptoCurrencyList')) = 'ARRAY'
  AND json_array_length(json_extract(body, '$.data.cryptoCurrencyList')) = 0
"""
