"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Equal fingerprints are one point. Points are dealt out to shards, and in each shard a
vantage-point tree finds all pairs within the distance. Shards follow from the triangle
bound: cut the 64 bits into one part more than bits may differ, and a close pair agrees on a
whole part, so it has distance zero there and the same distance, give or take the bits that
differ, from any vantage point. Each part's shards are rings of distance around a vantage
point, and points near a ring's edge are in both rings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.components import connected_components
from candlewick.llm.words import SPACED, text_blocks, words_of
from candlewick.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

_VANTAGE = 0x5555_5555_5555_5555
_LEAF = 512


def fingerprints(texts: list[bytes], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The SimHash of each text's word shingles, repeats included.

    A bit is set if more than half of the shingles' hashes have it. A text with fewer words
    is a single shingle; one without words gets zero.
    """
    result = np.zeros(len(texts), np.uint64)
    for k, text in enumerate(texts):
        words = text.lower().split()
        if not words:
            continue
        joined, width = b" ".join(words), min(shingle_words, len(words))
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = np.concatenate([[0], ends[:-1]])[: len(words) - width + 1].tolist()
        stops = (ends[width - 1 :] - 1).tolist()
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, stops)), np.uint64, len(starts))
        bits = np.zeros(64, np.int64)
        for at in range(0, len(hashes), 1 << 16):
            part = hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
            bits += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
        result[k] = np.packbits(2 * bits > len(hashes)).view(">u8")[0]
    return result


def fingerprinted(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, document (a hash of the id and text) and fingerprint (a bigint of its 64 bits) of every row.

    A null text has no words.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            bits = pa.array(fingerprints(texts, shingle_words).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("document"), bits], ["doc_id", "document", "fingerprint"]
            )

    rows = documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.xxhash64("doc_id", "text").alias("document")
    )
    return rows.mapInArrow(run, "doc_id bigint, document bigint, fingerprint bigint")


def tree_links(points: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links (as positions) that join all points within ``distance`` of each other, directly or over others.

    Each node of the tree is split at the median distance from a vantage point. Points whose
    distance is within ``distance`` of the border go to both sides, as the triangle bound
    lets only those have partners across it. Where most points would go to both, the node is
    a leaf and compares its points block by block.
    """
    stack = [np.arange(len(points))]
    while stack:
        at = stack.pop()
        if len(at) > _LEAF:
            away = np.bitwise_count(points[at] ^ points[at[0]]).astype(np.int64)
            near = away <= distance
            yield at[near][1:], np.full(near.sum() - 1, at[0])
            border = int(np.median(away))
            inner, outer = at[away <= border + distance], at[away > border]
            if len(inner) + len(outer) <= 1.3 * len(at) and max(len(inner), len(outer)) < len(at):
                stack += [inner, outer]
                continue
        for k in range(0, len(at), _LEAF):
            block = at[k : k + _LEAF]
            for m in range(k, len(at), 8 * _LEAF):
                others = at[m : m + 8 * _LEAF]
                left, right = np.nonzero(np.bitwise_count(points[block][:, None] ^ points[others]) <= distance)
                later = left + k < right + m
                yield block[left[later]], others[right[later]]


def _forest(size: int, links: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``size`` points, the first point of its group."""
    root = np.arange(size)
    for a, b in links:
        while len(a):
            a, b = root[a], root[b]
            apart = a != b
            a, b = np.maximum(a[apart], b[apart]), np.minimum(a[apart], b[apart])
            np.minimum.at(root, a, b)
            while (root != (root := root[root])).any():
                pass
    return root


def close_pairs(points: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links between distinct fingerprints that connect exactly those within ``distance`` bits.

    ``points`` has one column, fingerprint, without repeats or nulls. Points of a group that
    meet in one shard are linked to its first point, not all to each other.
    """
    edges = [round(64 * k / (distance + 1)) for k in range(distance + 2)]
    ring = 2 * (distance + 1)
    bits = F.col("fingerprint")
    parts = [
        F.struct(
            F.lit(k).alias("part"),
            F.shiftrightunsigned(bits, low).bitwiseAND((1 << (high - low)) - 1).alias("value"),
        )
        for k, (low, high) in enumerate(zip(edges, edges[1:]))
    ]
    away = F.bit_count(bits.bitwiseXOR(_VANTAGE))
    own = F.floor(away / ring).cast("int")
    rings = F.when(away % ring < distance, F.array(own, own - 1)).otherwise(F.array(own))
    shards = (
        points.select("fingerprint", F.explode(F.array(*parts)).alias("shard"), rings.alias("rings"))
        .select("fingerprint", "shard", F.explode("rings").alias("ring"))
        .select("fingerprint", F.xxhash64("shard.part", "shard.value", "ring").alias("shard"))
    )

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(shard: np.ndarray, point: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1]]))
            sizes = np.diff(np.append(starts, len(shard)))
            found = [(np.zeros(0, np.int64),) * 2]
            # Pairs k apart in small shards, for all of them at once; a tree for each larger one.
            small = np.repeat(sizes <= 32, sizes)
            for k in range(1, int(sizes[sizes <= 32].max(initial=1))):
                same = (shard[k:] == shard[:-k]) & small[k:]
                left = np.flatnonzero(same & (np.bitwise_count(point[k:] ^ point[:-k]) <= distance))
                found.append((left + k, left))
            for at in np.flatnonzero(sizes > 32):
                group = point[starts[at] : starts[at] + sizes[at]]
                root = _forest(len(group), tree_links(group, distance))
                member = np.flatnonzero(root != np.arange(len(root)))
                found.append((starts[at] + member, starts[at] + root[member]))
            a, b = (np.concatenate(x) for x in zip(*found))
            return pa.RecordBatch.from_arrays([pa.array(point[x].view(np.int64)) for x in (a, b)], ["a", "b"])

        held = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for batch in batches:  # a shard may go on in the next batch
            if not batch.num_rows:
                continue
            for column, new in zip(held, (batch.column("shard"), batch.column("fingerprint"))):
                column.append(new.to_numpy().view(column[0].dtype))
            if held[0][-1][0] == held[0][-1][-1]:
                continue
            shard, point = (np.concatenate(x) for x in held)
            last = np.searchsorted(shard, shard[-1])
            yield linked(shard[:last], point[:last])
            held = [shard[last:]], [point[last:]]
        shard, point = (np.concatenate(x) for x in held)
        if len(shard):
            yield linked(shard, point)

    dealt = shards.repartition("shard").sortWithinPartitions("shard", "fingerprint")
    return dealt.mapInArrow(search, "a bigint, b bigint").distinct()


def _grouped(marked: DataFrame, distance: int) -> DataFrame:
    """fingerprint and first, the doc_id and document that come first among all that links lead to."""
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "document")
    points = marked.groupBy("fingerprint").agg(F.min(order).alias("first")).checkpoint()
    groups = connected_components(close_pairs(points.select("fingerprint"), distance)).toDF("fingerprint", "group")
    grouped = points.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    firsts = grouped.groupBy("group").agg(F.min("first").alias("first"))
    return grouped.drop("first").join(firsts, "group").select("fingerprint", "first")


def near_duplicates(
    spark: SparkSession, documents: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """Every document's fingerprint (16 hexadecimal digits) and component_id.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    component_id is the smallest doc_id that links lead to, the document's own included.
    Texts without words share the fingerprint zero and so are linked. Repeated rows are in
    one component. A component_id is null only if all doc_ids of the component are.
    """
    checkpoint_root(spark)
    marked = fingerprinted(documents, shingle_words).checkpoint()
    return marked.join(_grouped(marked, distance), "fingerprint").select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def without_near_duplicates(
    spark: SparkSession, documents: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """One document of each component of ``near_duplicates``, the first by doc_id, with all its columns."""
    checkpoint_root(spark)
    marked = fingerprinted(documents, shingle_words).checkpoint()
    first = _grouped(marked, distance).select(F.col("first.document").alias("_document")).distinct()
    kept = documents.withColumn("_document", F.xxhash64("doc_id", "text")).join(first, "_document", "left_semi")
    return kept.dropDuplicates(["_document"]).drop("_document")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document of the ``documents`` table."""
    return near_duplicates(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
