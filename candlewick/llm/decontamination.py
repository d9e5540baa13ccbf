"""Find and remove benchmark passages in training documents.

Benchmark items are cut into windows of ten normalised words. The windows' hashes are sent
to every task, a bounded number at a time; documents are scanned window by window, and a
hit counts only when the words themselves agree.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.words import ALPHANUMERIC, mixed, text_blocks, words_of
from candlewick.session import checkpoint_root

WINDOW = 10
#: Bytes of benchmark text that are sent to the tasks at once.
BLOCK_BYTES = 8_000_000

_STEP = np.uint64(0xD6E8FEB86659FD93)
SCANNED = "doc_id bigint, text string, n_words bigint, hits array<struct<item_id: string, word: int, words: int>>"


def _windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _STEP + hashes[k : k + n]
    return mixed(total)


class Passages:
    """The windows of some benchmark items, looked up by the hash of their words."""

    def __init__(self, items: list[tuple[str | None, str]]):
        self.by_size: dict[int, dict[int, list[tuple[bytes, set[str | None]]]]] = defaultdict(dict)
        for item_id, text in items:
            found = words_of([text.encode()], ALPHANUMERIC)
            size = min(WINDOW, len(found.starts))
            if not size:
                continue
            words = [found.data[a:b] for a, b in zip(found.starts, found.ends)]
            for k, key in enumerate(_windows(found.hashes(), size).tolist()):
                same, joined = self.by_size[size].setdefault(key, []), b" ".join(words[k : k + size])
                if ids := next((ids for known, ids in same if known == joined), None):
                    ids.add(item_id)
                else:
                    same.append((joined, {item_id}))
        self.keys = {size: np.array(sorted(x), np.uint64) for size, x in self.by_size.items()}
        self.marks = {}
        for size, keys in self.keys.items():
            self.marks[size] = np.zeros(1 << 22, bool)
            self.marks[size][keys >> np.uint64(42)] = True

    def hits(self, texts: list[bytes]) -> tuple[np.ndarray, list[list[tuple[str | None, int, int]]]]:
        """Word counts, and each text's verified hits: item, first word, number of words."""
        found = words_of(texts, ALPHANUMERIC)
        hashes, hits = found.hashes(), [[] for _ in texts]
        for size, keys in self.keys.items():
            windows = _windows(hashes, size)
            at = np.flatnonzero(self.marks[size][windows >> np.uint64(42)])
            at = at[keys[np.minimum(np.searchsorted(keys, windows[at]), len(keys) - 1)] == windows[at]]
            owner = np.searchsorted(found.bounds, at, "right") - 1
            inside = at + size <= found.bounds[owner + 1]
            for word, text in zip(at[inside].tolist(), owner[inside].tolist()):
                joined = b" ".join(found.data[found.starts[k] : found.ends[k]] for k in range(word, word + size))
                for known, ids in self.by_size[size][int(windows[word])]:
                    if known == joined:
                        hits[text] += [(i, word - int(found.bounds[text]), size) for i in ids]
        return found.counts, hits


def _item_blocks(spark: SparkSession, benchmark: DataFrame) -> Iterator[list[tuple[str | None, str]]]:
    """The benchmark's items in blocks of a bounded size; always at least one, perhaps empty."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    ).distinct()
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k) if blocks > 1 else items
        yield [tuple(row) for row in part.collect()]


def benchmark_hits(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document with its word count and its benchmark hits.

    ``hits`` lists item_id, the first word's position and the number of words of every
    benchmark window found. A window is ten consecutive words of an item, or all words of a
    shorter one; case and punctuation do not count. An item without words, or a null text,
    has no window. A document without hits has an empty list, a null text no words. Items
    with a null item_id are found as well.
    """
    checkpoint_root(spark)
    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))

    def scan(items: list[tuple[str | None, str]]) -> DataFrame:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = Passages(items)
            kinds = pa.list_(pa.struct([("item_id", pa.string()), ("word", pa.int32()), ("words", pa.int32())]))
            for batch, texts in text_blocks(batches):
                counts, hits = passages.hits(texts)
                found = [[dict(zip(("item_id", "word", "words"), h)) for h in x] for x in hits]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text"), pa.array(counts, pa.int64()), pa.array(found, kinds)],
                    ["doc_id", "text", "n_words", "hits"],
                )

        return rows.mapInArrow(run, SCANNED)

    scans = [scan(items) for items in _item_blocks(spark, benchmark)]
    if len(scans) == 1:
        return scans[0]
    # One more pass over the documents for each further block; repeated rows stay as many.
    key = [F.col("doc_id"), F.xxhash64("text").alias("_text")]
    more = reduce(DataFrame.unionAll, [s.where(F.size("hits") > 0).select(*key, "hits") for s in scans[1:]])
    more = more.groupBy("doc_id", "_text").agg(F.array_distinct(F.flatten(F.collect_list("hits"))).alias("_more"))
    first = scans[0].withColumn("_text", F.xxhash64("text"))
    same = F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("a._text") == F.col("b._text"))
    return first.alias("a").join(more.alias("b"), same, "left").select(
        "a.doc_id", "a.text", "a.n_words", F.concat("a.hits", F.coalesce("b._more", F.array())).alias("hits")
    )


def without_passages(text: str, hits: list[tuple[int, int]]) -> str:
    """``text`` without the words hit, given as (first word, number of words), and what lies between them."""
    data = text.encode()
    found = words_of([data], ALPHANUMERIC)
    keep = np.ones(len(data), bool)
    for word, words in hits:
        keep[found.starts[word] : found.ends[word + words - 1]] = False
    return np.frombuffer(data, np.uint8)[keep].tobytes().decode()


def without_contaminated(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents``, with all their columns, without those that hold a benchmark window."""

    def clean(items: list[tuple[str | None, str]], rows: DataFrame) -> DataFrame:
        def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = Passages(items)
            for batch, texts in text_blocks(batches):
                yield batch.filter(pa.array([not hits for hits in passages.hits(texts)[1]], pa.bool_()))

        return rows.mapInArrow(keep, rows.schema)

    for items in _item_blocks(spark, benchmark):
        documents = clean(items, documents)
    return documents


def without_spans(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id and text of all documents, with the benchmark passages cut out of the texts."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[(h["word"], h["words"]) for h in x] for x in batch.column("hits").to_pylist()]
            texts = [without_passages(t, s) if s else t for t, s in zip(batch.column("text").to_pylist(), spans)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return benchmark_hits(spark, documents, benchmark).mapInArrow(cut, "doc_id bigint, text string")


def contamination_report(scanned: DataFrame) -> DataFrame:
    """Per document: words, words hit by any window, items found and whether it is contaminated.

    Items are listed once each; ``items_sha256`` is the digest of their ids, sorted as text
    and joined by commas. An item with a null id hits words but is not listed.
    """

    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit, items, digests = [], [], []
            for hits in batch.column("hits").to_pylist():
                hit.append(len({k for h in hits for k in range(h["word"], h["word"] + h["words"])}))
                ids = sorted({h["item_id"] for h in hits if h["item_id"] is not None})
                items.append(len(ids))
                digests.append(hashlib.sha256(",".join(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(hit, pa.int64()), pa.array(items, pa.int64()),
                 pa.array(digests, pa.string()), pa.array([n > 0 for n in hit], pa.bool_())],
                ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"],
            )

    return scanned.drop("text").mapInArrow(
        report, "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document's text is found in the ``benchmark`` table."""
    documents, benchmark = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return contamination_report(benchmark_hits(spark, documents, benchmark))
