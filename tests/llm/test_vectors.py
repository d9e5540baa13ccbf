"""Clustering and similarity search against brute force. All vectors are made up for the tests."""

import hashlib

import numpy as np
import pytest

from candlewick.llm import centroids, nearest

DDL = "vec_id bigint, embedding array<double>, label int, vector string, part string, cluster string"


def table(spark, rows):
    """Rows with columns whose names operators use themselves."""
    return spark.createDataFrame([(i, v, 1, "x", "x", "x") for i, v in rows], DDL)


def made(seed, count, width, spread=1.0):
    random = np.random.default_rng(seed)
    middles = random.normal(0, 3, (5, width))
    return (middles[random.integers(0, 5, count)] + random.normal(0, spread, (count, width))).tolist()


ODD = [
    (900, None), (901, []), (902, [1.0, None, 2.0, 0.0]), (903, [float("nan")] * 4), (904, [float("inf"), 0.0, 0.0, 0.0]),
    (905, [1.0, 2.0]), (None, [0.5, 0.5, 0.5, 0.5]), (906, [1e300, -1e300, 0.0, 0.0]), (907, [0.0] * 4), (907, [0.0] * 4),
]


def whole(vector):
    """Components times 256, rounded down; None if the vector is not usable."""
    if vector is None or any(x is None or not np.isfinite(x) for x in vector):
        return None
    return [int(max(-(2**27), min(2**27, np.floor(min(max(256 * x, -1e9), 1e9))))) for x in vector]


def plain_clusters(rows, width, count, rounds):
    kept = [(i, w) for i, v in rows if (w := whole(v)) is not None and len(w) == width]
    first = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    at = [w for _, w in first[:count]]

    def nearest_of(w):
        return min((sum((x - y) ** 2 for x, y in zip(w, c)), k) for k, c in enumerate(at))

    for _ in range(rounds):
        found = [nearest_of(w)[1] for _, w in kept]
        groups = [[w for (_, w), k in zip(kept, found) if k == n] for n in range(len(at))]
        at = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, at)]
    return sorted(((i, *nearest_of(w)[::-1]) for i, w in kept), key=str), at


@pytest.mark.parametrize("bits", [2, 6])
def test_clusters(spark, bits):
    vectors = made(1, 300, 4)
    rows = [*enumerate(vectors), *((400 + k, vectors[0]) for k in range(40)), *ODD]
    members, found = centroids.clusters(spark, table(spark, rows), 12, 3, 4, bits)
    want, at = plain_clusters(rows, 4, 12, 3)
    assert sorted(map(tuple, members.collect()), key=str) == want
    assert [r.centroid for r in found.orderBy("cluster").collect()] == at
    assert sum(r.inertia for r in found.collect()) == sum(w[2] for w in want)


def test_clusters_of_few_or_no_vectors(spark):
    members, found = centroids.clusters(spark, table(spark, [(1, [0.5, 1.0]), (2, [0.5])]), dimensions=2)
    assert [tuple(r) for r in members.collect()] == [(1, 0, 0)] and found.count() == 1
    members, found = centroids.clusters(spark, table(spark, ODD[:1]), dimensions=2)
    assert members.count() == found.count() == 0


def test_cells_leave_few_vectors_open():
    """Where vectors lie in groups, most are settled by their cells alone."""
    rows = np.floor(256 * np.array(made(2, 4000, 16, 0.2))).astype(np.int64)
    borders = np.quantile(rows, np.arange(1, 64) / 64, axis=0, method="lower").astype(np.int64).T
    cells = centroids.Cells(np.c_[rows.min(0), borders + 1], np.c_[borders, rows.max(0)])
    middles = rows[[0, ((rows - rows[0]) ** 2).sum(1).argmax()]]  # of two groups
    cluster, open_ = centroids.Nearest(middles, cells)(cells.decode(cells.encode(rows)), rows)
    assert (cluster == ((rows[:, None] - middles) ** 2).sum(2).argmin(1)).all()
    assert len(open_) < 400


def plain_search(rows, asked, ranks):
    points = {(i, tuple(w)) for i, v in rows if i is not None and (w := whole(v)) is not None}
    out = []
    for q, query in {(i, tuple(w)) for i, v in asked if i is not None and (w := whole(v)) is not None}:
        scores = sorted((-sum(x * y for x, y in zip(query, w)), i) for i, w in points if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:ranks], 1)]
    return sorted(out)


@pytest.mark.parametrize("region_rows", [50, 100_000])
def test_most_similar(spark, monkeypatch, region_rows):
    """Small pages and parts, so that trees have several levels and regions several parts."""
    monkeypatch.setattr(nearest, "PART_NUMBERS", 500)
    monkeypatch.setattr(nearest, "QUERIES", 30)
    monkeypatch.setattr(nearest, "SAMPLE", 60)
    vectors = made(3, 900, 4, 0.1)
    rows = [*enumerate(vectors), *((2000 + k, vectors[7]) for k in range(400)), *ODD]
    asked = [*rows[:1300:19], *ODD, (5000, vectors[7])]
    found = nearest.most_similar(spark, table(spark, rows), table(spark, asked), 3, region_rows)
    assert sorted(map(tuple, found.collect())) == plain_search(rows, asked, 3)


def test_most_similar_of_few_or_no_vectors(spark):
    few = table(spark, [(1, [1.0]), (2, [2.0])])
    assert [tuple(r) for r in nearest.most_similar(spark, few, few.where("vec_id = 1")).collect()] == [(1, 1, 2, 131072)]
    for points, asked in ((few, few.limit(0)), (few.limit(0), few), (few.limit(0), few.limit(0))):
        assert nearest.most_similar(spark, points, asked).count() == 0


def test_tree_opens_few_pages():
    """Pages that can't hold a good entry are not read."""
    rows = np.floor(256 * np.array(made(4, 20_000, 8, 0.05))).astype(float)
    root = nearest.build(rows, np.arange(len(rows)), rows[0])
    read = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            read.append(len(other.T))
            return np.asarray(self) @ other

    scores, ids = nearest.search(
        root, rows[0], rows[5:6].view(Counted), np.array([5]), 3, np.full(1, nearest.NOTHING)
    )
    want = np.lexsort((np.arange(len(rows)), -(rows @ rows[5])))
    assert ids[0].tolist() == [k for k in want if k != 5][:3] and scores[0, 0] == rows[5] @ rows[ids[0, 0]]
    assert sum(read) < len(rows) / 2
