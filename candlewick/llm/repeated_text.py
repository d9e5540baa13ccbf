"""Remove byte strings that occur more than once anywhere in a corpus.

A byte goes if any string of ``length`` bytes that covers it also starts elsewhere, in the
same text or another. Sorting all suffixes of a large corpus would move each of them with
its following bytes, so only places that can repeat are sorted:

1. Every string contains the short gram with the smallest hash among its grams, its anchor.
   Equal strings have equal anchors. Anchors are some six in a thousand bytes.
2. Around an anchor lies a window with all strings that it can stand for. Equal windows
   repeat each other as a whole, and only one of them goes on.
3. Different windows with the same anchor share a shard. There a suffix array (refined by
   doubling, after Larsson and Sadakane) and the common prefixes of its neighbours (after
   Kasai) tell which of their strings repeat.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.words import mixed, text_blocks
from candlewick.session import checkpoint_root

LENGTH = 400
GRAM = 64
#: Bytes of windows in one suffix array.
SHARD_BYTES = 2_000_000
#: Anchors with more different windows than this have their strings counted by hash instead.
SHARD_WINDOWS = 20_000

#: Size of the table that tells which texts may be concerned. Others are not shuffled.
MARKS = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def rolling(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive bytes."""
    room = 1 << max(16, len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _powers(_BASE, room)[: len(data)], out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * _powers(_INVERSE, room)[: len(data) - size + 1])


def _sliding(values: np.ndarray, width: int, best: np.ufunc, worst: int) -> np.ndarray:
    """The smallest or largest of each ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, worst, np.uint64)
    padded[: len(values)] = values
    cells = padded.reshape(-1, width)
    ahead = best.accumulate(cells, axis=1).ravel()
    behind = best.accumulate(cells[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(behind[:n], ahead[width - 1 : width - 1 + n])


def anchors(data: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of grams such that every string of ``length`` bytes has one.

    It is a gram with the string's smallest hash. Of equal grams that a periodic text
    repeats, only as many are taken as that needs.
    """
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams, width = rolling(data, gram), length - gram + 1
    least = _sliding(grams, width, np.minimum, (1 << 64) - 1)
    margin = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([margin, least, margin]), width, np.maximum, 0) == grams)
    found = grams[at]
    if (found[1:] == found[:-1]).any():
        kept, places, hashes = [], at.tolist(), found.tolist()
        for k, place in enumerate(places):
            after = k + 1 < len(places) and hashes[k + 1] == hashes[k]
            if not (after and kept and hashes[kept[-1]] == hashes[k] and places[k + 1] - places[kept[-1]] <= width):
                kept.append(k)
        at, found = at[kept], found[kept]
    return at, found


def suffix_array(text: np.ndarray) -> np.ndarray:
    """All positions of ``text``, in the order of the suffixes that start there.

    Suffixes are sorted by eight bytes, and those still equal by the ranks of what follows,
    which multiplies the bytes compared each time. As many ranks as fit make one key.
    """
    n = len(text)
    bits = np.uint64((n + 1).bit_length())
    ranks = 64 // int(bits)
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k : k + n]
    rank = np.zeros(n + 1, np.int64)  # from 1 on; 0 is for what follows the text's end
    at, groups, size = np.arange(n), np.zeros(n, np.int64), 8
    while True:
        order = np.argsort(key)
        at, key, groups = at[order], key[order], groups[order]
        start = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        old = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
        within = start - old[np.searchsorted(old, start, "right") - 1]
        sizes = np.diff(np.append(start, len(at)))
        groups = np.repeat(groups[start] + within, sizes)
        rank[at] = groups + 1
        equal = np.repeat(sizes > 1, sizes)
        if not equal.any():
            order = np.empty(n, np.int64)
            order[rank[:n] - 1] = np.arange(n)
            return order
        at, groups = at[equal], groups[equal]
        key = groups.astype(np.uint64)
        if size > n:  # they differ only in where the text ends, and the shorter comes first
            key = (key << bits) | (n - at).astype(np.uint64)
            continue
        for k in range(1, ranks):
            key = (key << bits) | rank[np.minimum(at + k * size, n)].astype(np.uint64)
        size *= ranks


def common_prefixes(text: np.ndarray, order: np.ndarray, first: np.ndarray, limit: int) -> np.ndarray:
    """How many bytes, up to ``limit``, each suffix shares with the one before it in ``order``.

    Going on by one byte in the text loses one common byte at most. The text's parts, which
    begin at ``first``, are followed side by side.
    """
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([text, np.zeros(limit + 1, np.uint8)])
    shared = np.zeros(len(text), np.int32)
    at, ends = first.copy(), np.append(first[1:], len(text))
    have = np.zeros(len(at), np.int64)
    while len(at):
        other = before[at]
        more = (have < limit) & (other >= 0) & (np.maximum(at, other) + have < len(text))
        more &= padded[at + have] == padded[other + have]
        have += more
        done = ~more
        shared[at[done]] = have[done]
        have[done] = np.maximum(have[done] - 1, 0)
        at += done
        going = at < ends
        if not going.all():
            at, ends, have = at[going], ends[going], have[going]
    return shared


def repeated_starts(windows: list[bytes], origins: np.ndarray, length: int = LENGTH) -> list[np.ndarray]:
    """Where in each window a string starts that also starts at another origin.

    ``origins`` tells where in the corpus each window begins: windows of one text may
    overlap, and a string does not repeat itself.
    """
    text = np.frombuffer(b"".join(windows), np.uint8)
    sizes = np.fromiter(map(len, windows), np.int64, len(windows))
    first = np.cumsum(sizes) - sizes
    within = np.arange(len(text)) - np.repeat(first, sizes)
    order = suffix_array(text)
    run = np.cumsum(common_prefixes(text, order, first, length)[order] < length)
    whole = (within <= np.repeat(sizes - length, sizes))[order]
    run, order = run[whole], order[whole]
    origin = (within + np.repeat(origins, sizes))[order]
    heads = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]]))
    differ = np.maximum.reduceat(origin, heads) != np.minimum.reduceat(origin, heads)
    repeated = np.zeros(len(text), bool)
    repeated[order] = np.repeat(differ, np.diff(np.append(heads, len(order))))
    return [np.flatnonzero(part) for part in np.split(repeated, first[1:])]


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs covered by the spans, given in order of their starts."""
    reach = np.maximum.accumulate(ends)
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1]]))
    return starts[new], reach[np.append(new[1:], len(starts)) - 1]


def _spans(document: list[int], starts: list[np.ndarray], length: int) -> pa.RecordBatch:
    """Spans covered by strings that start at the given positions of each document."""
    rows = [(d, *_merged(s, s + length)) for d, s in zip(document, starts) if len(s)]
    documents = [d for d, low, _ in rows for _ in low]
    low, high = (np.concatenate([np.zeros(0, np.int64), *(r[k] for r in rows)]) for k in (1, 2))
    return pa.RecordBatch.from_arrays([pa.array(documents, pa.int64()), pa.array(low), pa.array(high)], ["document", "low", "high"])


SPANS = "document bigint, low bigint, high bigint"


def _concerned(texts: DataFrame, by: DataFrame, how: str = "left_semi") -> DataFrame:
    """The texts whose documents' marks are among those of ``by``; with ``left_anti``, the others.

    Some texts that ``by`` does not have share a mark with one that it has."""
    mark = F.pmod("document", F.lit(MARKS)).cast("int").alias("mark")
    # At most MARKS rows.
    return texts.withColumn("mark", mark).join(F.broadcast(by.select(mark).distinct()), "mark", how).drop("mark")


def repeated_spans(spark: SparkSession, texts: DataFrame, length: int = LENGTH, shard_windows: int = SHARD_WINDOWS) -> DataFrame:
    """Spans (document, low, high) of repeated text; they may overlap.

    ``texts`` has document, a bigint that stands for the row's id and text, and text. Rows
    with the same document are exact copies.
    """
    gram = min(GRAM, max(1, length // 4))

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in text_blocks(batches):
            rows = [[] for _ in range(5)]
            for document, text in zip(batch.column("document").to_pylist(), block):
                at, keys = anchors(np.frombuffer(text, np.uint8), length, gram)
                low = np.maximum(at + gram - length, 0).tolist()
                high = np.minimum(at + length, len(text)).tolist()
                rows[0] += keys.view(np.int64).tolist()
                rows[1] += [xxhash.xxh3_64_intdigest(text[a:b], p - a) - (1 << 63) for a, b, p in zip(low, high, at.tolist())]
                rows[2] += [document] * len(low)
                rows[3] += low
                rows[4] += high
            yield pa.RecordBatch.from_arrays([pa.array(r, pa.int64()) for r in rows], ["anchor", "window", "document", "low", "high"])

    marks = texts.mapInArrow(mark, f"anchor bigint, window bigint, {SPANS}").checkpoint()
    windows = marks.groupBy("anchor", "window").agg(
        F.count("*").alias("copies"), F.min(F.struct("document", "low", "high")).alias("first")
    )
    shared = windows.groupBy("anchor").agg(F.count("*").alias("windows"), F.sum("copies").alias("all")).where("all > 1")
    windows = windows.join(shared.drop("all"), "anchor").checkpoint()
    # Equal windows: all of each is repeated.
    copied = windows.where("copies > 1").select("anchor", "window")
    spans = [marks.join(copied, ["anchor", "window"]).select("document", "low", "high")]

    wanted = windows.where("windows > 1").select("anchor", "first.*", (F.col("windows") > shard_windows).alias("many"))
    wanted = wanted.groupBy("document").agg(F.collect_list(F.struct("anchor", "low", "high", "many")).alias("wanted")).checkpoint()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in text_blocks(batches):
            found = [
                (w["anchor"], document, w["low"], text[w["low"] : w["high"]], w["many"])
                for document, text, own in zip(batch.column("document").to_pylist(), block, batch.column("wanted").to_pylist())
                for w in own
            ]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[k] for f in found], t) for k, t in enumerate(kinds)], ["anchor", "document", "low", "bytes", "many"]
            )

    parts = _concerned(texts, wanted).join(wanted, "document").mapInArrow(cut, "anchor bigint, document bigint, low bigint, bytes binary, many boolean")
    if windows.where(F.col("windows") > shard_windows).isEmpty():
        few = parts
    else:
        parts = parts.checkpoint()
        few = parts.where(~F.col("many"))
        spans.append(_counted(parts.where("many"), length))

    def sort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def sorted_(rows: list[tuple]) -> pa.RecordBatch:
            _, documents, lows, windows = zip(*rows)
            origins = mixed(np.array(documents, np.int64).view(np.uint64)).view(np.int64) // 4 + np.array(lows)
            starts = repeated_starts(list(windows), origins, length)
            return _spans(list(documents), [s + low for s, low in zip(starts, lows)], length)

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "document", "low", "bytes"))):
                if size > SHARD_BYTES and row[0] != held[-1][0]:
                    yield sorted_(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield sorted_(held)

    spans.append(few.drop("many").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(sort, SPANS))
    found = spans[0]
    for more in spans[1:]:
        found = found.unionAll(more)
    return found


def _counted(windows: DataFrame, length: int) -> DataFrame:
    """Repeated spans of windows of very common anchors: counts of their strings' hashes,
    which Spark sums before it shuffles them."""

    def strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for document, low, window in zip(*(batch.column(c).to_pylist() for c in ("document", "low", "bytes"))):
                keys = rolling(np.frombuffer(window, np.uint8), length).view(np.int64)
                at = low + np.arange(len(keys))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(np.full(len(keys), document)), pa.array(at)], ["string", "document", "low"]
                )

    found = windows.mapInArrow(strings, "string bigint, document bigint, low bigint")
    place = F.struct("document", "low")
    repeated = found.groupBy("string").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b")
    return found.join(repeated.select("string"), "string").select("document", "low", (F.col("low") + length).alias("high"))


def without_repeats(spark: SparkSession, documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, the bytes kept of its text, n_bytes, n_removed and n_spans (maximal runs removed).

    Null and empty texts keep no bytes and lose none; so does any text shorter than
    ``length`` lose none. Repeated rows repeat each other. Cuts may split a character, so
    ``kept`` is binary.
    """
    checkpoint_root(spark)
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).withColumn("document", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(spark, texts.select("document", "text"), length).distinct()
    spans = spans.groupBy("document").agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("spans")).checkpoint()

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in text_blocks(batches):
            kept, removed, runs = [], [], []
            for text, found in zip(block, batch.column("spans").to_pylist()):
                at, parts, gone = 0, [], 0
                merged = _merged(*(np.array([s[k] for s in found]) for k in ("low", "high"))) if found else ((), ())
                for low, high in zip(*merged):
                    parts.append(text[at:low])
                    at, gone = high, gone + high - low
                kept.append(b"".join([*parts, text[at:]]))
                removed.append(gone)
                runs.append(len(merged[0]))
            sizes = pa.array([len(t) for t in block], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()), sizes, pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    whole = _concerned(texts, spans, "left_anti").withColumn("spans", F.lit(None).cast("array<struct<low:bigint,high:bigint>>"))
    cut = _concerned(texts, spans).join(spans, "document", "left")
    return cut.unionByName(whole).mapInArrow(
        remove, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without repeated text, as counts and a digest of the bytes kept."""
    kept = without_repeats(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
