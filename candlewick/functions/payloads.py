"""Expressions over JSON text: key presence, parsing and validation reasons.

Spark's ``from_json`` cannot tell an absent key from an explicit null, so required
keys are checked with ``json_object_keys`` on the raw text, and nested objects are
parsed as JSON text (``array<string>``) until their keys have been checked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlewick import schemas as S


def parses_as_object(text: Column) -> Column:
    """True when ``text`` is a JSON object (``json_object_keys`` is NULL otherwise)."""
    return F.json_object_keys(text).isNotNull()


def has_key(text: Column, key: str) -> Column:
    """True when the JSON object ``text`` has top-level ``key`` (even if its value is null)."""
    return F.coalesce(F.array_contains(F.json_object_keys(text), F.lit(key)), F.lit(False))


def listing_coins(body: Column) -> Column:
    """The coin list of a listing body as an array of JSON texts (NULL if absent)."""
    return F.from_json(body, "data struct<cryptoCurrencyList: array<string>>").getField("data").getField(
        "cryptoCurrencyList"
    )


def parse_coin(coin_text: Column) -> Column:
    """A payload coin parsed with camel-case keys; quotes kept as JSON texts."""
    return F.from_json(coin_text, S.PAYLOAD_COIN_DDL)


def parse_quote(quote_text: Column) -> Column:
    """A payload quote parsed with camel-case keys."""
    return F.from_json(quote_text, S.PAYLOAD_QUOTE_DDL)


def normalized_quote(q: Column) -> Column:
    """Snake-case quote struct from a parsed payload quote."""
    return F.struct(*[q.getField(src).alias(dst) for src, dst, _ in S.QUOTE_FIELDS])


def coins_with_keys(coins: Column) -> Column:
    """Each coin text parsed once: its top-level ``keys`` and the ``coin``."""
    return F.transform(coins, lambda c: F.struct(_keys(c).alias("keys"), parse_coin(c).alias("coin")))


def _keys(text: Column) -> Column:
    return F.coalesce(F.json_object_keys(text), F.array().cast("array<string>"))


def parse_coins(coins: Column) -> Column:
    """Parse each coin text once: its top-level keys, the coin, and each quote's keys
    and fields. Later expressions read this struct instead of re-parsing the text.

    Two passes: the first parses each coin; the second walks the parsed coins (lambda
    arguments, evaluated once) to parse their quotes, so no text is parsed twice."""
    def with_quotes(p):
        quotes = F.transform(
            p.getField("coin").getField("quotes"),
            lambda q: F.struct(_keys(q).alias("keys"), parse_quote(q).alias("q")),
        )
        return F.struct(p.getField("keys").alias("keys"), p.getField("coin").alias("coin"), quotes.alias("quotes"))

    return F.transform(coins_with_keys(coins), with_quotes)


def lacks(keys: Column, required: list[str]) -> Column:
    """True if any of ``required`` is not among ``keys``."""
    return F.size(F.array_except(F.array(*[F.lit(k) for k in required]), keys)) > 0


def parsed_coin_reason(p: Column) -> Column:
    """``missing_key``, ``no_quotes`` or NULL for one parsed coin (see ``parse_coins``)."""
    quote_gap = F.coalesce(F.exists(p.getField("quotes"), lambda q: lacks(q.getField("keys"), S.REQUIRED_QUOTE_KEYS)), F.lit(False))
    return F.when(lacks(p.getField("keys"), S.REQUIRED_COIN_KEYS) | quote_gap, F.lit("missing_key")).when(
        F.coalesce(F.size(p.getField("quotes")), F.lit(0)) == 0, F.lit("no_quotes")
    )


def parsed_poll_reason(parsed: Column) -> Column:
    """Why a listing poll is rejected whole, or NULL, from its parsed kept coins.

    Checks run in this order: no coin list, empty list, a missing required key, empty
    quotes, a NULL symbol, a symbol or name over its stored length, two coins sharing a
    symbol (compared exactly)."""
    reasons = F.transform(parsed, parsed_coin_reason)
    symbols = F.transform(parsed, lambda p: p.getField("coin").getField("symbol"))
    return (
        F.when(parsed.isNull(), F.lit("bad_body"))
        .when(F.size(parsed) == 0, F.lit("empty_poll"))
        .when(F.array_contains(reasons, "missing_key"), F.lit("missing_key"))
        .when(F.array_contains(reasons, "no_quotes"), F.lit("no_quotes"))
        .when(F.exists(symbols, lambda s: s.isNull()), F.lit("null_column"))
        .when(
            F.exists(
                parsed,
                lambda p: (F.length(p.getField("coin").getField("symbol")) > S.MAX_CURRENCY_LEN)
                | F.coalesce(F.length(p.getField("coin").getField("name")) > S.MAX_NAME_LEN, F.lit(False)),
            ),
            F.lit("too_long"),
        )
        .when(F.size(F.array_distinct(symbols)) < F.size(symbols), F.lit("duplicate_key"))
    )


def parsed_record(p: Column) -> Column:
    """The snake-case envelope record of one parsed coin."""
    c = p.getField("coin")
    fields = [c.getField(src).alias(dst) for src, dst, _ in S.COIN_FIELDS]
    quotes = F.transform(p.getField("quotes"), lambda q: normalized_quote(q.getField("q")))
    return F.struct(*fields, quotes.alias("quotes"))
