"""Message-level key checks for listing messages.

A listing message claims the tick keys (symbol, envelope time) of its records. It is
rejected as ``duplicate_key`` when two of its records share a symbol, when a key is
already stored, or when a key belongs to an earlier *accepted* message (messages are
ordered by broker time, partition, offset). Rejected messages claim nothing, so the
rule is a greedy pass in message order.

Most messages share no key with another one and are judged at once. For the rest the
pass is computed in rounds of joins instead of a sequential loop: in each round a
message is accepted when it is the earliest undecided holder of every one of its keys
(nothing before it can still claim them), and every undecided message that shares a
key with a newly accepted one is rejected. The earliest undecided message always
qualifies, so each round settles at least one message and the rounds end. A NULL symbol
or time makes no key: a message without keys claims nothing and clashes with nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.session import checkpoint_root


def _order():
    return F.struct("timestamp", "partition", "offset")


def message_keys(messages: DataFrame) -> DataFrame:
    """One row per (message, distinct symbol) with the message's order and envelope time."""
    keys = messages.where(F.col("envelope_time").isNotNull()).select(
        _order().alias("ord"), "envelope_time", F.explode(F.array_distinct("symbols")).alias("symbol")
    )
    return keys.where(F.col("symbol").isNotNull())


def has_inner_duplicate(symbols) -> F.Column:
    known = F.array_compact(symbols)
    return F.size(F.array_distinct(known)) < F.size(known)


def resolve_key_conflicts(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Judge listing messages against each other and against stored ticks.

    ``messages`` needs ``topic, partition, offset, timestamp, envelope_time, symbols``;
    ``stored`` needs ``currency, timestamp``. Returns one row per message with
    ``reject_reason`` = ``duplicate_key`` or NULL (accepted).
    """
    checkpoint_root(messages.sparkSession)
    key = ["symbol", "envelope_time"]
    # Decode once: every later step reads this checkpoint, not the raw messages.
    msgs = messages.select(
        "topic", "partition", "offset", "timestamp", "envelope_time", "symbols",
        _order().alias("ord"), has_inner_duplicate(F.col("symbols")).alias("inner_dup"),
    ).checkpoint()
    keys = message_keys(msgs)
    stored_keys = stored.select(F.col("currency").alias("symbol"), F.col("timestamp").alias("envelope_time"))
    stored_hit = keys.join(stored_keys, key, "left_semi").select("ord")
    rejected = [stored_hit.unionByName(msgs.filter("inner_dup").select("ord")).distinct().checkpoint()]

    open_keys = keys.join(rejected[0], "ord", "left_anti")
    shared = open_keys.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(key)
    clashing = open_keys.join(shared, key, "left_semi").select("ord").distinct()
    undecided = open_keys.join(clashing, "ord", "left_semi").checkpoint()
    while not undecided.isEmpty():
        first = undecided.groupBy(key).agg(F.min("ord").alias("first"))
        free = (
            undecided.join(first, key)
            .groupBy("ord")
            .agg(F.bool_and(F.col("ord") == F.col("first")).alias("free"))
            .filter("free")
            .select("ord")
            .checkpoint()
        )
        taken = undecided.join(free, "ord", "left_semi").select(key)
        undecided = undecided.join(free, "ord", "left_anti")
        rejected.append(undecided.join(taken, key, "left_semi").select("ord").distinct().checkpoint())
        undecided = undecided.join(rejected[-1], "ord", "left_anti").checkpoint()

    judged = msgs.join(reduce(DataFrame.unionByName, rejected).withColumn("__no", F.lit(True)), "ord", "left")
    return judged.select(
        "topic", "partition", "offset", F.when(F.col("__no"), F.lit("duplicate_key")).alias("reject_reason")
    )
