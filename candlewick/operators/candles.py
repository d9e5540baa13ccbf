"""Candle responses: classification, the cursor candle, labelling and candle rows.

The candle poller requests one pair per known currency. Each landed response is
labelled by the pair that was *requested* (an equi-join with the known-pairs table,
one row per currency), never by the key inside the body. Callers pass the pairs table
from ``symbols.known_pairs``; adaptive execution broadcasts it if it is small enough, and
splits hot pairs otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick import schemas as S
from candlewick.functions import candles as C


def _one_per_pair(responses: DataFrame) -> DataFrame:
    return responses.dropDuplicates(["poll_id", "pair"])


def outcome(status, body):
    """``failed`` for a non-200 status, ``skipped`` for a 200 candle body without
    ``result``, else ``usable``."""
    return F.when(status != 200, F.lit("failed")).when(~C.has_result(body), F.lit("skipped")).otherwise(F.lit("usable"))


def classify(responses: DataFrame) -> DataFrame:
    """Every landed candle response (copies once) with its outcome. The outcome is
    computed before copies are dropped, so bodies never cross the shuffle."""
    return _one_per_pair(
        responses.select(
            "source", "poll_id", "pair", "status", outcome(F.col("status"), F.col("body")).alias("outcome")
        )
    )


def usable(responses: DataFrame) -> DataFrame:
    return responses.filter((F.col("status") == 200) & C.has_result(F.col("body")))


def pair_keys(responses: DataFrame) -> DataFrame:
    """Per usable response: how many result keys are not ``last``, and the smallest."""
    r = F.col("r")
    parsed = usable(responses).select("poll_id", "pair", C.result_map(F.col("body")).alias("r"))
    return _one_per_pair(
        parsed.filter(r.isNotNull()).select(
            "poll_id", "pair",
            F.size(C.pair_keys(r)).cast("int").alias("key_count"),
            C.pair_key(r).alias("pair_key"),
        )
    )


def cursor_entries(responses: DataFrame) -> DataFrame:
    """Per usable response with a pair key: the ``last`` cursor and the first entry whose
    element 0 equals it (NULL when none does)."""
    r = C.result_map(F.col("body"))
    with_key = usable(responses).select("poll_id", "pair", r.alias("r")).withColumn("k", C.pair_key(F.col("r")))
    last = C.last_epoch(F.col("r"))
    return _one_per_pair(
        with_key.filter(F.col("k").isNotNull()).select(
            "poll_id", "pair",
            last.alias("last_epoch"),
            C.cursor_entry(C.entries(F.col("r"), F.col("k")), last).alias("entry"),
        )
    )


def decoded_entries(responses: DataFrame) -> DataFrame:
    """Cursor entries decoded to a UTC time and four numbers, with a ``bad_number`` flag."""
    e = cursor_entries(responses).filter(F.col("entry").isNotNull())
    d = e.select("poll_id", "pair", C.decoded_entry(F.col("entry")).alias("d"))
    return d.select(
        "poll_id", "pair", "d.record_datetime", "d.open", "d.high", "d.low", "d.close",
        (F.col("d.open").isNull() | F.col("d.high").isNull() | F.col("d.low").isNull() | F.col("d.close").isNull())
        .alias("bad_number"),
    )


def reject_reasons(responses: DataFrame) -> DataFrame:
    """Per usable response: ``no_pair_key``, ``no_cursor_entry``, ``bad_number`` or NULL."""
    p = parse_stages(responses.filter(F.col("status") == 200).select("poll_id", "pair", "body"))
    return _one_per_pair(
        p.filter("has_result").select(
            F.lit(S.CANDLE_SOURCE).alias("source"), "poll_id", "pair",
            F.lit(None).cast("int").alias("position"), F.col("check").alias("reject_reason"),
        )
    )


def attach_symbols(responses: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each distinct (poll_id, pair) response whose requested pair is known, any status,
    labelled with that currency's symbol and name. Matching is exact."""
    known = pairs.select("pair", F.col("currency").alias("symbol"), "name")
    return _one_per_pair(responses.select("poll_id", "pair", "status")).join(known, "pair", "inner").select(
        "poll_id", "pair", "symbol", "name", "status"
    )


def parse_stages(responses: DataFrame) -> DataFrame:
    """Parse each response body once, in stages: ``has_result``, the ``result`` map,
    its pair key and cursor, the cursor ``entry``, the decoded candle ``d`` and the
    payload ``check`` that fails (NULL when the candle is good).

    Each stage is its own projection and is read several times by the next, so
    Catalyst keeps the stages instead of inlining the JSON parse into every use."""
    s1 = responses.select("*", C.has_result(F.col("body")).alias("has_result"), C.result_map(F.col("body")).alias("r"))
    s2 = s1.select("*", C.pair_key(F.col("r")).alias("k"), C.last_epoch(F.col("r")).alias("last"))
    s3 = s2.select("*", C.cursor_entry(C.entries(F.col("r"), F.col("k")), F.col("last")).alias("entry"))
    s4 = s3.select("*", C.decoded_entry(F.col("entry")).alias("d"))
    d = F.col("d")
    bad = d["record_datetime"].isNull() | d["open"].isNull() | d["high"].isNull() | d["low"].isNull() | d["close"].isNull()
    check = (
        F.when(F.col("k").isNull(), F.lit("no_pair_key"))
        .when(F.col("entry").isNull(), F.lit("no_cursor_entry"))
        .when(bad, F.lit("bad_number"))
    )
    return s4.select("*", check.alias("check")).drop("body", "r")


def judged_responses(responses: DataFrame) -> DataFrame:
    """Every landed candle response (copies once), parsed once: ``reason`` is
    ``failed`` (non-200), ``skipped`` (no ``result``), a payload check that failed, or
    NULL for a usable candle, whose decoded fields are in ``d``."""
    p = parse_stages(responses.select("poll_id", "pair", "polled_at", "status", "body"))
    reason = (
        F.when(F.col("status") != 200, F.lit("failed"))
        .when(~F.col("has_result"), F.lit("skipped"))
        .otherwise(F.col("check"))
    )
    return _one_per_pair(p.select("poll_id", "pair", "polled_at", "status", reason.alias("reason"), "d"))


def scanned_from(judged: DataFrame, pairs: DataFrame) -> DataFrame:
    """Candles of a ``judged_responses`` frame whose requested pair is known, labelled
    with the pair's symbol and name."""
    good = judged.filter(F.col("reason").isNull())
    known = pairs.select("pair", F.col("currency").alias("symbol"), "name")
    return good.join(known, "pair", "inner").select(
        "poll_id", "pair", "polled_at", "name", "symbol",
        F.col("d.open").alias("open"), F.col("d.high").alias("high"),
        F.col("d.low").alias("low"), F.col("d.close").alias("close"),
        F.col("d.record_datetime").alias("record_datetime"),
    )


def rejected_from(judged: DataFrame, pairs: DataFrame) -> DataFrame:
    """Responses of known pairs that yield no candle, with the reason (skipped bodies
    are not listed)."""
    bad = judged.filter(F.col("reason").isNotNull() & (F.col("reason") != "skipped"))
    return bad.join(pairs.select("pair"), "pair", "left_semi").select(
        "poll_id", "pair", "polled_at", F.col("reason").alias("reject_reason")
    )


def scanned_candles(responses: DataFrame, pairs: DataFrame) -> DataFrame:
    """One candle per usable response of a known pair that passes every check: the
    requested pair's symbol and name, the cursor entry's time and prices."""
    return scanned_from(judged_responses(responses), pairs)


def rejected_responses(responses: DataFrame, pairs: DataFrame) -> DataFrame:
    """Responses of known pairs that yield no candle, with the reason: ``failed`` for a
    non-200 status, else the payload check that failed. Skipped bodies are not listed."""
    return rejected_from(judged_responses(responses), pairs)


def candle_rows(scanned: DataFrame) -> DataFrame:
    """Raw candle rows with ``id`` = SHA-256 of ``symbol|epoch_seconds``."""
    return scanned.select(
        C.candle_id(F.col("symbol"), F.col("record_datetime")).alias("id"),
        "name", "symbol", "open", "high", "low", "close", "record_datetime",
    )


def poll_envelopes(scanned: DataFrame) -> DataFrame:
    """One candle envelope per poll with at least one candle: poll time, record count and
    the polled currencies sorted. A poll's records are bounded by the known pairs."""
    return scanned.groupBy("poll_id").agg(
        F.min("polled_at").alias("envelope_time"),
        F.count(F.lit(1)).alias("record_count"),
        F.array_sort(F.collect_list("symbol")).alias("symbols"),
        F.array_sort(
            F.collect_list(F.struct("symbol", "name", "open", "high", "low", "close", "record_datetime"))
        ).alias("records"),
    )


def finished_candles(responses: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every finished candle in the landed responses of known, named pairs: one row per id.

    Entries after ``last`` may still change, so they are left out, as are entries whose time
    or prices are not numbers. Of several responses with a candle, the latest poll counts
    (then the greatest ``poll_id``), and within it the first entry."""
    s1 = usable(responses).select("poll_id", "pair", "polled_at", C.result_map(F.col("body")).alias("r"))
    s2 = s1.select("*", C.pair_key(F.col("r")).alias("k"), C.last_epoch(F.col("r")).alias("last"))
    s3 = s2.select("poll_id", "pair", "polled_at", "last", F.posexplode(C.entries(F.col("r"), F.col("k"))).alias("pos", "entry"))
    s4 = s3.select("*", C.decoded_entry(F.col("entry")).alias("d")).where("d.epoch <= last")
    for value in ("record_datetime", "open", "high", "low", "close"):
        s4 = s4.where(F.col(f"d.{value}").isNotNull())
    known = pairs.where("name IS NOT NULL").select("pair", F.col("currency").alias("symbol"), "name")
    rows = s4.join(known, "pair").select(
        "symbol", "name", "d.record_datetime", F.struct("polled_at", "poll_id", (-F.col("pos")).alias("pos"), "d").alias("seen")
    )
    latest = rows.groupBy("symbol", "name", "record_datetime").agg(F.max("seen").alias("seen"))
    return candle_rows(latest.select("symbol", "name", "record_datetime", *(f"seen.d.{c}" for c in ("open", "high", "low", "close"))))


# DuckDB reference for classifying both pollers' landed responses (copies once).
RESPONSE_OUTCOMES_SQL = """
SELECT DISTINCT source, poll_id, CAST(NULL AS VARCHAR) AS pair, status,
       CASE WHEN status <> 200 THEN 'failed' ELSE 'usable' END AS outcome
FROM listing_responses
UNION ALL
SELECT DISTINCT source, poll_id, pair, status,
       CASE WHEN status <> 200 THEN 'failed'
            WHEN coalesce(list_contains(json_keys(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                                                       THEN body END), 'result'), false) THEN 'usable'
            ELSE 'skipped' END AS outcome
FROM candle_responses
"""


# DuckDB reference for pair_keys over a view named candle_responses.
PAIR_KEYS_SQL = """
WITH u AS (
  SELECT DISTINCT poll_id, pair, body FROM candle_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND list_contains(json_keys(body), 'result')
), k AS (
  SELECT poll_id, pair, list_filter(json_keys(json_extract(body, '$.result')), lambda x: x <> 'last') AS ks FROM u
)
SELECT poll_id, pair, CAST(len(ks) AS INTEGER) AS key_count, list_min(ks) AS pair_key FROM k
"""
