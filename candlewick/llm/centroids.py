"""Clusters of vectors around centroids, found with a vector-approximation file.

Each component is stored as the number of its cell, a few bits that say between which two
borders it lies. With a table of what each cell adds at least and at most, a row's cells give
an interval for its distance to each centroid. Only where the intervals of several centroids
overlap are distances computed from the full vector.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.vectors import exact_type, integer_vectors, matrix
from candlewick.session import checkpoint_root

CENTROIDS = 40
ROUNDS = 5
DIMENSIONS = 64
BITS = 6


@dataclass
class Cells:
    """The borders of each component's cells: cell c holds the values from lows[:, c] to highs[:, c]."""

    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame, width: int, bits: int) -> Cells:
        """Cells that hold about equally many of the vectors' values, for each component."""
        steps = [k / 2**bits for k in range(1, 2**bits)]
        component = vectors.select(F.posexplode("vector")).groupBy("pos")
        found = component.agg(F.min("col"), F.max("col"), F.percentile_approx("col", steps, 1000)).collect()
        lows, highs = np.zeros((2, width, 2**bits), np.int64)
        for at, least, most, borders in found:
            lows[at] = [least, *(b + 1 for b in borders)]
            highs[at] = [*borders, most]
        return cls(lows, highs)

    def encode(self, rows: np.ndarray) -> np.ndarray:
        """Each row's cells, packed."""
        cells = np.stack([np.searchsorted(high[:-1], x) for high, x in zip(self.highs, rows.T)], 1).astype(np.uint8)
        bits = int(self.lows.shape[1] - 1).bit_length()
        return np.packbits(np.unpackbits(cells[:, :, None], axis=2)[:, :, 8 - bits :].reshape(len(rows), -1), axis=1)

    def decode(self, packed: np.ndarray) -> np.ndarray:
        width, bits = len(self.lows), int(self.lows.shape[1] - 1).bit_length()
        one = np.unpackbits(packed, axis=1, count=width * bits).reshape(len(packed), width, bits)
        return one @ (1 << np.arange(bits)[::-1])


@dataclass
class Nearest:
    """Finds the nearest of some centroids.

    Distances are compared after taking off the distance to the middle of all centroids, which
    does not change their order. That leaves c * c - m * m - 2 * (c - m) * x for each component:
    narrow intervals where a centroid is near the middle.
    """

    centroids: np.ndarray
    cells: Cells

    def __post_init__(self) -> None:
        c, m = self.centroids.T[:, None], self.centroids.sum(0)[:, None, None] // max(len(self.centroids), 1)
        ends = np.stack([c * c - m * m - 2 * (c - m) * x[:, :, None] for x in (self.cells.lows, self.cells.highs)])
        self.least, self.most = ends.min(0), ends.max(0)
        largest = max(np.abs(x).max(initial=0) for x in (self.centroids, self.cells.lows, self.cells.highs))
        self.type = exact_type(self.centroids.shape[1], int(largest))

    def __call__(self, cells: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's nearest centroid, the first of equally near ones, and which full vectors it took."""
        least, most = np.zeros((2, len(cells), len(self.centroids)), np.int64)
        for at, cell in enumerate(cells.T):
            least += self.least[at, cell]
            most += self.most[at, cell]
        possible = least <= most.min(1, keepdims=True)
        nearest = possible.argmax(1)
        open_ = np.flatnonzero(possible.sum(1) > 1)
        products = rows[open_].astype(self.type) @ self.centroids.T.astype(self.type)
        nearest[open_] = ((self.centroids**2).sum(1) - 2 * products).argmin(1)
        return nearest, open_


def _sums(filed: DataFrame, nearest: Nearest) -> tuple[np.ndarray, np.ndarray]:
    """For each centroid, the sum of the vectors nearest to it and their number."""
    count, width = nearest.centroids.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, width + 1), np.int64)
        for rows, cells in _read(batches, nearest.cells):
            cluster, _ = nearest(cells, rows)
            order = np.argsort(cluster, kind="stable")
            found, starts = np.unique(cluster[order], return_index=True)
            if len(found):
                sums[found, :width] += np.add.reduceat(rows[order], starts)
                sums[found, width] += np.diff([*starts, len(order)])
        at = np.flatnonzero(sums[:, width].repeat(width + 1))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at])], ["at", "total"])

    totals = np.zeros(count * (width + 1), np.int64)
    for at, total in filed.mapInArrow(run, "at bigint, total bigint").groupBy("at").agg(F.sum("total")).collect():
        totals[at] = total
    return totals.reshape(count, -1)[:, :width], totals.reshape(count, -1)[:, width]


def _read(batches: Iterable[pa.RecordBatch], cells: Cells) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        packed = np.frombuffer(b"".join(batch.column("cells").to_pylist()), np.uint8)
        yield matrix(batch.column("vector"), len(cells.lows)), cells.decode(packed.reshape(batch.num_rows, -1))


def clusters(
    spark: SparkSession,
    vectors: DataFrame,
    centroids: int = CENTROIDS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    bits: int = BITS,
) -> tuple[DataFrame, DataFrame]:
    """Cluster the vectors; returns the members and the centroids.

    Members: vec_id, cluster and distance (squared) of each vector with exactly
    ``dimensions`` components, all finite numbers; others are left out, and repeated rows
    each count. Centroids: cluster, centroid, and the inertia (summed distance) of its
    members. The first centroids are the vectors whose ids have the smallest hashes, fewer
    than asked for if there are fewer vectors; rows without an id come last. A centroid
    without members stays where it is. Equally near centroids: the first is taken.

    Each round reads the table of cells and vectors once and sends a sum per task and
    centroid.
    """
    checkpoint_root(spark)
    kept = integer_vectors(vectors).where(F.size("vector") == dimensions)
    hashed = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(hashed.asc_nulls_last(), "vector").limit(centroids).collect()
    at = np.array([row.vector for row in first], np.int64).reshape(-1, dimensions)
    cells = Cells.of(kept, dimensions, bits)

    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = cells.encode(matrix(batch.column("vector"), dimensions))
            yield batch.append_column("cells", pa.array([row.tobytes() for row in packed], pa.binary()))

    filed = kept.mapInArrow(file, "vec_id bigint, vector array<int>, cells binary").checkpoint()
    for _ in range(rounds if len(at) else 0):
        sums, sizes = _sums(filed, Nearest(at, cells))
        at = np.where(sizes[:, None] > 0, sums // np.maximum(sizes, 1)[:, None], at)
    nearest = Nearest(at, cells)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, own in _read([batch], cells):
                cluster, _ = nearest(own, rows)
                away = ((rows - at[cluster]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(away)],
                    ["vec_id", "cluster", "distance"],
                )

    members = filed.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint").checkpoint()
    inertia = dict(members.groupBy("cluster").agg(F.sum("distance")).collect())
    found = [(k, row, inertia.get(k, 0)) for k, row in enumerate(at.tolist())]
    return members, spark.createDataFrame(found, "cluster int, centroid array<bigint>, inertia bigint")


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector of the ``embeddings`` table, with its distance and the cluster's figures."""
    members, centroids = clusters(spark, spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    total = centroids.agg(F.coalesce(F.sum("inertia"), F.lit(0))).first()[0]
    figures = centroids.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(total).cast("bigint").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )
    # One row for each centroid.
    return members.join(F.broadcast(figures), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
