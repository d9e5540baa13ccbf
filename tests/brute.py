"""Plain-Python versions of the parsing and validation rules, used to check the Spark
jobs row by row on small tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import re

import pandas as pd

REQ_COIN = ["id", "name", "symbol", "cmcRank", "marketPairCount", "circulatingSupply", "totalSupply",
            "isActive", "lastUpdated", "dateAdded", "quotes"]
REQ_QUOTE = ["name", "price", "volume24h", "marketCap", "percentChange1h", "percentChange24h",
             "percentChange7d", "lastUpdated"]
NUM = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")


def load(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def _json(text):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return None
    return v


def listing_responses(data_dir):
    df = load(data_dir, "listing_responses").drop_duplicates("poll_id")
    return df


def coin_list(body):
    b = _json(body)
    if not isinstance(b, dict):
        return None
    d = b.get("data")
    if not isinstance(d, dict):
        return None
    lst = d.get("cryptoCurrencyList")
    return lst if isinstance(lst, list) else None


def listing_scan(data_dir):
    out = []
    for r in listing_responses(data_dir).itertuples():
        if r.status != 200:
            continue
        coins = coin_list(r.body)
        for i, c in enumerate(coins or []):
            c = c if isinstance(c, dict) else {}
            out.append((r.poll_id, i + 1, c.get("id"), c.get("symbol"), c.get("name")))
    return out


def coin_reason(c):
    if not isinstance(c, dict) or any(k not in c for k in REQ_COIN):
        return "missing_key"
    quotes = c.get("quotes") or []
    if any(not isinstance(q, dict) or any(k not in q for k in REQ_QUOTE) for q in quotes):
        return "missing_key"
    if not quotes:
        return "no_quotes"
    return None


def poll_reason(coins):
    if len(coins) == 0:
        return "empty_poll"
    for c in coins:
        if coin_reason(c) == "missing_key":
            return "missing_key"
    for c in coins:
        if coin_reason(c) == "no_quotes":
            return "no_quotes"
    syms = [c.get("symbol") for c in coins]
    if any(s is None for s in syms):
        return "null_column"
    if any(len(s) > 10 for s in syms) or any(c.get("name") is not None and len(c["name"]) > 255 for c in coins):
        return "too_long"
    if len(set(syms)) < len(syms):
        return "duplicate_key"
    return None


def accepted_listing_polls(data_dir):
    out = {}
    for r in listing_responses(data_dir).itertuples():
        if r.status != 200:
            continue
        coins = coin_list(r.body)
        if coins is None:
            continue
        coins = coins[:25]
        if poll_reason(coins) is None:
            out[r.poll_id] = (r.polled_at, coins)
    return out


def coin_reasons(data_dir):
    out = []
    for r in listing_responses(data_dir).itertuples():
        if r.status != 200:
            continue
        for i, c in enumerate((coin_list(r.body) or [])[:25]):
            out.append(("COIN_MARKET_CAP_API", r.poll_id, None, i + 1, coin_reason(c)))
    return out


def _epoch(v):
    try:
        s = str(v)
        return int(s) if re.fullmatch(r"[+-]?[0-9]+", s) else None
    except (TypeError, ValueError):
        return None


def candle_pick(body):
    """(reason, entry) for a usable candle body."""
    b = _json(body)
    res = b.get("result") if isinstance(b, dict) else None
    res = res if isinstance(res, dict) else {}
    keys = sorted(k for k in res if k != "last")
    if not keys:
        return "no_pair_key", None
    last = _epoch(res.get("last"))
    entries = res[keys[0]] if isinstance(res[keys[0]], list) else []
    hit = next((e for e in entries if isinstance(e, list) and e and _epoch(e[0]) == last and last is not None), None)
    if hit is None:
        return "no_cursor_entry", None
    nums = [float(x) if isinstance(x, (int, float)) or (isinstance(x, str) and NUM.match(x)) else None
            for x in (hit[1:5] + [None] * 4)[:4]]
    if any(n is None for n in nums):
        return "bad_number", None
    return None, (_epoch(hit[0]), nums)


def has_result(body):
    b = _json(body)
    return isinstance(b, dict) and "result" in b


def known_pairs(data_dir):
    t = load(data_dir, "raw_ticks")
    names = {}
    for r in t.sort_values("timestamp").itertuples():
        names.setdefault(r.currency, None)
        if r.name is not None:
            names[r.currency] = r.name
    return {c + "USD": (c, n) for c, n in names.items()}


def candles_to_raw(data_dir):
    pairs = known_pairs(data_dir)
    df = load(data_dir, "candle_responses").drop_duplicates(["poll_id", "pair"])
    out = []
    for r in df.itertuples():
        if r.status != 200 or r.pair not in pairs or not has_result(r.body):
            continue
        reason, got = candle_pick(r.body)
        if reason:
            continue
        sym, name = pairs[r.pair]
        epoch, (o, h, lo, c) = got
        cid = hashlib.sha256(f"{sym}|{epoch}".encode()).hexdigest()
        out.append((cid, name, sym, o, h, lo, c, dt.datetime(1970, 1, 1) + dt.timedelta(seconds=epoch)))
    return out


def envelope(value):
    try:
        text = bytes(value).decode("utf-8")
    except (TypeError, UnicodeDecodeError):
        return None
    v = _json(text)
    if not isinstance(v, dict) or not isinstance(v.get("data"), list):
        return None
    if v.get("source") is None or v.get("timestamp") is None:
        return None
    return v


def parse_time(text):
    return dt.datetime.fromisoformat(text)


def key_conflicts(messages, stored_keys):
    """Greedy pass in (timestamp, partition, offset) order; returns {(partition, offset): reason}."""
    taken = set(stored_keys)
    out = {}
    for m in sorted(messages, key=lambda m: (m["timestamp"], m["partition"], m["offset"])):
        keys = [(s, m["time"]) for s in m["symbols"]]
        if len(set(m["symbols"])) < len(m["symbols"]) or any(k in taken for k in keys):
            out[(m["partition"], m["offset"])] = "duplicate_key"
        else:
            out[(m["partition"], m["offset"])] = None
            taken.update(keys)
    return out


def listing_messages(data_dir):
    t = load(data_dir, "topic_messages")
    out = []
    for r in t[t.topic == "mkt.listings.raw"].itertuples():
        env = envelope(r.value)
        if env is None or not env["data"]:
            continue
        recs = [x if isinstance(x, dict) else {} for x in env["data"]]
        out.append({
            "partition": r.partition, "offset": r.offset,
            "timestamp": pd.Timestamp(r.timestamp).tz_convert("UTC").tz_localize(None),
            "time": parse_time(env["timestamp"]), "symbols": [x.get("symbol") for x in recs], "records": recs,
        })
    return out
