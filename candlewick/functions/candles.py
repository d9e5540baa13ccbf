"""Expressions over candle response bodies and candle records.

A candle body is ``{"error": [...], "result": {PAIRKEY: [[epoch, open, high, low,
close, ...], ...], "last": epoch}}``. The pair key's name is not known in advance, so
``result`` is read as ``map<string,string>`` and the entry list re-parsed from text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlewick.functions.payloads import has_key

# A plain decimal number as a price string may hold it: optional sign, digits with an
# optional fraction, optional exponent. Anything else ("n/a", "NaN", "") is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# 9999-12-31 23:59:59 UTC. Larger epochs are in a finer unit than seconds, or damaged.
MAX_EPOCH = 253_402_300_799


def has_result(body: Column) -> Column:
    """True when the body is a JSON object with a top-level ``result`` key."""
    return has_key(body, "result")


def result_map(body: Column) -> Column:
    """The ``result`` object as a map from key to JSON text."""
    return F.from_json(body, "result map<string,string>").getField("result")


def pair_keys(result: Column) -> Column:
    """Keys of the result object other than ``last``."""
    return F.array_except(F.map_keys(result), F.array(F.lit("last")))


def pair_key(result: Column) -> Column:
    """The smallest non-``last`` key by code point order, NULL when there is none."""
    return F.array_min(pair_keys(result))


def last_epoch(result: Column) -> Column:
    """The ``last`` cursor as epoch seconds."""
    return _to_bigint(result["last"])


def _to_bigint(text: Column) -> Column:
    """Whole numbers; NULL for any other text and for numbers that are too large."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


def entries(result: Column, key: Column) -> Column:
    """The pair key's entry list, each entry a list of its elements' JSON text."""
    return F.from_json(result[key], "array<array<string>>")


def cursor_entry(entry_list: Column, last: Column) -> Column:
    """The first entry whose element 0 equals ``last`` (NULL when none does).

    The entries' epochs are listed first and searched with ``array_position``, so
    ``last`` is evaluated once per response rather than once per entry."""
    epochs = F.transform(entry_list, lambda e: _to_bigint(F.get(e, 0)))
    pos = F.array_position(epochs, last)
    return F.when(last.isNotNull() & (pos > 0), F.get(entry_list, (pos - 1).cast("int")))


def number(text: Column) -> Column:
    """A price string read as a number, NULL when it is not a plain decimal number."""
    return F.when(text.rlike(NUMBER_PATTERN), text.cast("double"))


def decoded_entry(entry: Column) -> Column:
    """Decode a cursor entry: element 0 is epoch seconds, elements 1-4 open, high, low,
    close; later elements are ignored. An epoch beyond the year 9999 gives a NULL time."""
    epoch = _to_bigint(F.get(entry, 0))
    return F.struct(
        epoch.alias("epoch"),
        F.timestamp_seconds(F.when(F.abs(epoch) <= MAX_EPOCH, epoch)).alias("record_datetime"),
        number(F.get(entry, 1)).alias("open"),
        number(F.get(entry, 2)).alias("high"),
        number(F.get(entry, 3)).alias("low"),
        number(F.get(entry, 4)).alias("close"),
    )


def candle_id(symbol: Column, record_datetime: Column) -> Column:
    """Lower-case hex SHA-256 of ``symbol|epoch_seconds``; NULL if either is NULL."""
    return F.sha2(F.concat(symbol, F.lit("|"), F.unix_seconds(record_datetime).cast("string")), 256)
