"""Exact search for the vectors with the greatest inner products, with M-trees.

An M-tree keeps its points in pages. Each page has a centre and a covering radius, and knows
how far its entries are from that centre. No point of a page can score more against a query
than the centre does, plus the query's length times the radius: that is the triangle bound,
in terms of inner products. A search opens the page with the highest bound first, skips
entries by their stored distances without computing anything from their vectors, and ends
when no page can beat what it has found.

Regions around some of the vectors are the trees' top level. They are spread over the
cluster, large ones in parts, and a query goes only to regions whose bound beats what it
already has from a sample.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.vectors import exact_type, integer_vectors, matrix
from candlewick.session import checkpoint_root

RANKS = 5
#: Vectors a region should hold, and most regions.
REGION_ROWS, REGIONS = 4096, 1024
#: Most numbers in one part of a region, and most queries that meet it in one task.
PART_NUMBERS, QUERIES = 1 << 22, 1 << 18
#: Vectors of the sample that gives each query its first results.
SAMPLE = 2048
#: Less than any score.
NOTHING = -(1 << 62)
#: Most entries of a page, and pages that a full one is split into.
PAGE, SPLIT = 256, 16


def _away(rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Distances, rounded up so that bounds hold whatever the rounding."""
    return np.sqrt(((rows - centre).astype(float) ** 2).sum(1)) * (1 + 1e-9) + 1e-6


@dataclass
class Page:
    """A node of the tree: entries with their distances from its centre.

    In a leaf the entries are vectors; elsewhere they are centres of pages with radii.
    """

    entries: np.ndarray
    away: np.ndarray
    ids: np.ndarray
    pages: list[Page] = field(default_factory=list)
    radii: np.ndarray | float = 0.0


def build(rows: np.ndarray, ids: np.ndarray, centre: np.ndarray) -> Page:
    """A tree over the rows. A page is split around some of its own entries.

    Where a split would leave nearly all entries together, as with equal vectors, the page
    is cut by position instead.
    """
    if len(rows) <= PAGE:
        return Page(rows, _away(rows, centre), ids)
    picked = np.unique(rows[np.linspace(0, len(rows) - 1, SPLIT).astype(int)], axis=0)
    lengths = (picked.astype(float) ** 2).sum(1)
    group = (lengths - 2.0 * (rows @ picked.T)).argmin(1)
    if np.bincount(group).max() > 0.9 * len(rows):
        group = np.arange(len(rows)) * SPLIT // len(rows)
        picked = rows[np.searchsorted(group, np.arange(SPLIT))]
    kept = np.flatnonzero(np.bincount(group, minlength=len(picked)))
    parts = [np.flatnonzero(group == k) for k in kept]
    radii = np.array([_away(rows[at], picked[k]).max() for k, at in zip(kept, parts)])
    pages = [build(rows[at], ids[at], picked[k]) for k, at in zip(kept, parts)]
    return Page(picked[kept], _away(picked[kept], centre), np.zeros(0, np.int64), pages, radii)


def search(
    root: Page, centre: np.ndarray, queries: np.ndarray, own: np.ndarray, ranks: int, least: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids, ``ranks`` for each query, of the best entries that score ``least`` or more.

    Of equal scores, smaller ids come first. An entry with the query's ``own`` id is not
    taken; missing results have the score NOTHING. Queries that need a page open it
    together, the page with the highest bound of any of them first.
    """
    lengths = np.sqrt((queries.astype(float) ** 2).sum(1)) * (1 + 1e-9)
    best, ids = np.full((len(queries), ranks), NOTHING), np.zeros((len(queries), ranks), np.int64)
    least = least.copy()
    queue, pushed = [(-np.inf, 0, root, np.arange(len(queries)), np.full(len(queries), np.inf), queries @ centre)], 0
    while queue:
        _, _, page, who, bounds, scores = heapq.heappop(queue)
        cut = least[who] - np.abs(least[who]) * 1e-12
        who, scores, cut = (x[bounds >= cut] for x in (who, scores, cut))
        # What an entry can reach at most, by its stored distance alone.
        open_ = scores[:, None] + lengths[who, None] * (page.away + page.radii) >= cut[:, None]
        near = np.flatnonzero(open_.any(0))
        scores = queries[who] @ page.entries[near].T
        if page.pages:
            bounds = scores + lengths[who, None] * page.radii[near]
            open_ = bounds >= cut[:, None]
            for k in np.flatnonzero(open_.any(0)).tolist():
                at, pushed = open_[:, k], pushed + 1
                item = pushed, page.pages[near[k]], who[at], bounds[at, k], scores[at, k]
                heapq.heappush(queue, (-item[3].max(), *item))
            continue
        asks, entry = np.nonzero((scores >= least[who, None]) & (page.ids[near] != own[who, None]))
        found, which, asks = scores[asks, entry].astype(np.int64), page.ids[near[entry]], who[asks]
        order = np.lexsort((which, -found, asks))
        found, which, asks = found[order], which[order], asks[order]
        changed, starts, sizes = np.unique(asks, return_index=True, return_counts=True)
        place = np.arange(len(asks)) - np.repeat(starts, sizes)
        row, first = np.repeat(np.arange(len(changed)), sizes), place < ranks
        both, both_ids = np.full((len(changed), 2 * ranks), NOTHING), np.zeros((len(changed), 2 * ranks), np.int64)
        both[:, :ranks], both_ids[:, :ranks] = best[changed], ids[changed]
        both[row[first], ranks + place[first]], both_ids[row[first], ranks + place[first]] = found[first], which[first]
        order = np.lexsort((both_ids, -both), axis=1)[:, :ranks]
        best[changed], ids[changed] = (np.take_along_axis(x, order, 1) for x in (both, both_ids))
        least[changed] = np.maximum(least[changed], best[changed, -1])
    return best, ids


def _searched(dealt: DataFrame, width: int, kind: type, ranks: int) -> DataFrame:
    """Each query's best vectors of each part it was sent to.

    ``dealt`` has the parts' vectors before their queries; only one part's tree is held.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, tree = None, [], None
        for batch in batches:
            parts, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("part", "asks"))
            edges = np.flatnonzero((parts[1:] != parts[:-1]) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *edges], [*edges, len(parts)]):
                if a == b:
                    continue
                if parts[a] != part:
                    part, held, tree = parts[a], [], None
                run_ = batch.slice(a, b - a)
                ids, least, query = (run_.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "least", "query"))
                rows = matrix(run_.column("vector"), width).astype(kind)
                if not asks[a]:
                    held.append((ids, rows))
                    continue
                if tree is None and held:
                    # Of equal vectors, only the first ids can be among the best.
                    ids_held, rows_held = (np.concatenate(x) for x in zip(*held))
                    order = np.lexsort((ids_held, *rows_held.T))
                    ids_held, rows_held = ids_held[order], rows_held[order]
                    new = np.r_[True, (rows_held[1:] != rows_held[:-1]).any(1) | (ids_held[1:] != ids_held[:-1])]
                    ids_held, rows_held = ids_held[new], rows_held[new]
                    first = np.flatnonzero(np.r_[True, (rows_held[1:] != rows_held[:-1]).any(1)])
                    place = np.arange(len(rows_held)) - np.repeat(first, np.diff(np.r_[first, len(rows_held)]))
                    rows_held, ids_held = rows_held[place <= ranks], ids_held[place <= ranks]
                    tree, held = (build(rows_held, ids_held, rows_held[0]), rows_held[0]), []
                if tree:
                    scores, found = search(*tree, rows, ids, ranks, least)
                    asked, place = np.nonzero(scores > NOTHING)
                    columns = query[asked], ids[asked], scores[asked, place], found[asked, place]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in columns], ["query", "query_id", "score", "vec_id"]
                    )

    return dealt.mapInArrow(run, "query bigint, query_id bigint, score bigint, vec_id bigint")


def most_similar(
    spark: SparkSession, vectors: DataFrame, queries: DataFrame, ranks: int = RANKS, region_rows: int = REGION_ROWS
) -> DataFrame:
    """The ``ranks`` vectors with the greatest inner products with each query, all if there are fewer.

    Both tables have vec_id and embedding, and are compared as whole numbers (see
    ``integer_vectors``). Returns query_id, rank (from 1), vec_id and score; of equal scores
    the smaller vec_id comes first. A query's own id is not among its results. Rows without
    an id, and vectors that are null or hold something else than finite numbers, take no
    part. A row that is there twice counts once. If vectors differ in length, shorter ones
    count as ending in zeros.
    """
    checkpoint_root(spark)
    points = integer_vectors(vectors).where("vec_id IS NOT NULL").checkpoint()
    asked = integer_vectors(queries).where("vec_id IS NOT NULL").distinct().checkpoint()
    size = F.coalesce(F.max(F.size("vector")), F.lit(0))
    largest = F.coalesce(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector"))), F.lit(0))
    count, *both = points.agg(F.count("*"), size, largest).first()
    n_queries, *other = asked.agg(F.count("*"), size, largest).first()
    width, peak = (max(x) for x in zip(both, other))
    kind = exact_type(width, peak)

    sample = points.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(SAMPLE).collect()
    known = np.zeros((len(sample), width), kind)
    for k, row in enumerate(sample):
        known[k, : len(row.vector)] = row.vector
    known_ids = np.array([row.vec_id for row in sample], np.int64)
    centres = np.unique(known[: min(REGIONS, ceil(count / region_rows))], axis=0)
    lengths = (centres.astype(float) ** 2).sum(1)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("vector"), width).astype(kind)
            region = (lengths - 2.0 * (rows @ centres.T)).argmin(1)
            columns = [*batch.columns, pa.array(region), pa.array(_away(rows, centres[region]))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "region", "away"])

    placed = points.mapInArrow(place, "vec_id bigint, vector array<int>, region bigint, away double")
    radii, parts = np.zeros(len(centres)), np.zeros(len(centres), np.int64)
    for region, n, away in placed.groupBy("region").agg(F.count("*"), F.max("away")).collect():
        radii[region], parts[region] = away, ceil(n * width / PART_NUMBERS) or 1
    firsts, blocks = np.cumsum(parts) - parts, ceil(n_queries / QUERIES)

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query with the parts to search, and the score it has to reach."""
        for batch in batches:
            rows, ids = matrix(batch.column("vector"), width).astype(kind), batch.column("vec_id").to_numpy()
            scores = np.where(ids[:, None] == known_ids, NOTHING, rows @ known.T).astype(np.int64)
            least = np.full(len(rows), NOTHING)
            if len(known) > ranks:
                least = np.partition(scores, -ranks, axis=1)[:, -ranks]
            reach = np.sqrt((rows.astype(float) ** 2).sum(1))[:, None] * radii * (1 + 1e-9)
            routes = [
                np.concatenate([firsts[k] + np.arange(parts[k]) for k in np.flatnonzero(open_)] or [firsts[:0]])
                for open_ in (rows @ centres.T + reach >= least[:, None]) & (parts > 0)
            ]
            columns = [*batch.columns, pa.array(least), pa.array(routes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "least", "parts"])

    if not count or not n_queries:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    first = F.element_at(F.array(*map(F.lit, firsts.tolist())), F.col("region").cast("int") + 1)
    n_parts = F.element_at(F.array(*map(F.lit, parts.tolist())), F.col("region").cast("int") + 1)
    part = first + F.pmod(F.xxhash64("vec_id"), n_parts)
    key = F.xxhash64("vec_id", "vector")
    zero = F.lit(0).cast("bigint")
    held = placed.select(
        (part * blocks).alias("part"), F.lit(False).alias("asks"), "vec_id", "vector", zero.alias("least"), zero.alias("query"),
    )
    if blocks > 1:
        held = held.withColumn("part", F.explode(F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda b: F.col("part") + b)))
    sent = asked.mapInArrow(route, "vec_id bigint, vector array<int>, least bigint, parts array<bigint>").select(
        F.explode("parts").alias("part"), F.lit(True).alias("asks"), "vec_id", "vector", "least", key.alias("query")
    ).withColumn("part", F.col("part") * blocks + F.pmod("query", F.lit(blocks)))
    dealt = held.unionByName(sent).repartition(int(parts.sum()) * blocks, "part").sortWithinPartitions("part", "asks")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = _searched(dealt, width, kind, ranks).withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= ranks).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar vectors for every 50th id of the ``embeddings`` table."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return most_similar(spark, vectors, vectors.where(F.col("vec_id") % 50 == 0))
