"""Hashed terms of texts, and the choice of those that tell graded documents apart."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.words import text_blocks

BUCKETS = 1 << 20
#: Rows behind one gradient step.
BATCH_ROWS = 2048

#: Turns texts into (text number, bucket) arrays, a pair for every term, repeats included.
Terms = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


def labelled_sample(documents: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """text and label (double) of at most ``max_rows`` labelled documents, evenly chosen by hash.

    ``labels`` has doc_id and label; null labels are left out. The sample's ids are few
    enough to send to every task, so no text is shuffled.
    """
    known = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "label").distinct()
    # By hash, few more than wanted are left to be sorted, however many there are.
    share = min(1.0, 1.2 * max_rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)
    return (
        documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
        .join(F.broadcast(chosen), "doc_id")
        .select("text", F.col("label").cast("double"))
    )


def _present(terms: Terms, texts: list[bytes], column: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct buckets, or with ``column`` the columns that it gives them (-1: none)."""
    owner, bucket = terms(texts)
    if column is not None:
        bucket = column[bucket]
        owner, bucket = owner[bucket >= 0], bucket[bucket >= 0]
    pairs = np.unique(owner.astype(np.int64) * BUCKETS + bucket)
    return pairs // BUCKETS, pairs % BUCKETS


def telling_terms(sample: DataFrame, terms: Terms, count: int) -> np.ndarray:
    """The ``count`` buckets whose presence moves the mean label most, for their frequency.

    Returns a table from bucket to column number, -1 for buckets that were not chosen.
    """

    def totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, labels = np.zeros(BUCKETS), np.zeros(BUCKETS)
        rows = total = 0.0
        for batch, texts in text_blocks(batches):
            label = batch.column("label").to_numpy()
            owner, bucket = _present(terms, texts)
            documents += np.bincount(bucket, minlength=BUCKETS)
            labels += np.bincount(bucket, label[owner], BUCKETS)
            rows, total = rows + len(label), total + label.sum()
        found = np.flatnonzero(documents)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, *found], pa.int32()), pa.array([rows, *documents[found]]), pa.array([total, *labels[found]])],
            ["bucket", "n", "labels"],
        )

    sums = sample.mapInArrow(totals, "bucket int, n double, labels double").groupBy("bucket")
    # Both the mean and the choice read the sums: kept, so that the texts are cut into terms once.
    sums = sums.agg(F.sum("n").alias("n"), F.sum("labels").alias("labels")).persist()
    mean = F.first(F.when(F.col("bucket") < 0, F.col("labels") / F.greatest("n", F.lit(1.0))), ignorenulls=True)
    average = sums.agg(mean).first()[0] or 0.0
    moved = F.pow(F.col("labels") - F.col("n") * average, 2) / (F.col("n") + 5)
    best = sums.where((F.col("bucket") >= 0) & (F.col("n") > 2)).orderBy(moved.desc(), "bucket").limit(count)
    column = np.full(BUCKETS, -1, np.int32)
    for k, row in enumerate(best.select("bucket").collect()):
        column[row[0]] = k
    sums.unpersist()
    return column


class Presence:
    """Which chosen terms each of some texts has, as sorted (row, column) pairs."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, n_rows: int):
        self.rows, self.columns, self.n_rows = rows, columns, n_rows
        self._order = np.argsort(columns, kind="stable")

    @classmethod
    def of(cls, texts: list[bytes], terms: Terms, column: np.ndarray) -> Presence:
        return cls(*_present(terms, texts, column), len(texts))

    def by_row(self, values: np.ndarray) -> np.ndarray:
        """Sum a column-indexed array over each row's terms."""
        return _summed(values[self.columns], self.rows, self.n_rows)

    def by_column(self, values: np.ndarray, n_columns: int) -> np.ndarray:
        """Sum a row-indexed array over each column's rows."""
        return _summed(values[self.rows[self._order]], self.columns[self._order], n_columns)


def batches(x: Presence, labels: np.ndarray, size: int = BATCH_ROWS) -> Iterator[tuple[Presence, np.ndarray]]:
    """Deal the rows at random into equal batches of at most ``size``, and go round them without end."""
    place = np.random.default_rng(0).permutation(x.n_rows)
    rows = place[x.rows]
    order = np.argsort(rows, kind="stable")
    rows, columns, dealt = rows[order], x.columns[order], labels[np.argsort(place)]
    bounds = np.linspace(0, x.n_rows, -(-x.n_rows // size) + 1).astype(np.int64)
    cuts = np.searchsorted(rows, bounds)
    return cycle([
        (Presence(rows[a:b] - low, columns[a:b], high - low), dealt[low:high])
        for low, high, a, b in zip(bounds[:-1], bounds[1:], cuts[:-1], cuts[1:])
    ])


def _summed(values: np.ndarray, keys: np.ndarray, size: int) -> np.ndarray:
    total = np.zeros((size, *values.shape[1:]))
    if len(keys):
        at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        total[keys[at]] = np.add.reduceat(values, at)
    return total


def sample_presence(sample: DataFrame, terms: Terms, column: np.ndarray) -> tuple[Presence, np.ndarray]:
    """The chosen terms and the labels of a bounded sample, brought to one place for training."""

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            rows, columns = _present(terms, texts, column)
            parts = np.split(columns.astype(np.int32), np.searchsorted(rows, np.arange(1, len(texts))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts, pa.list_(pa.int32())), batch.column("label")], ["columns", "label"]
            )

    table = sample.mapInArrow(found, "columns array<int>, label double").toArrow()
    lists = table.column("columns").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy()) if len(lists) else np.zeros(0, np.int64)
    columns = lists.flatten().to_numpy() if len(lists) else np.zeros(0, np.int32)
    return Presence(np.repeat(np.arange(len(sizes)), sizes), columns, len(sizes)), table.column("label").to_numpy()


class Adam:
    """Adaptive gradient steps for a list of arrays, changed in place."""

    def __init__(self, arrays: list[np.ndarray], rate: float):
        self.arrays, self.rate, self.step = arrays, rate, 0
        self._mean, self._square = ([np.zeros_like(a) for a in arrays] for _ in range(2))

    def __call__(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        for a, g, m, s in zip(self.arrays, gradients, self._mean, self._square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            a -= self.rate * (m / (1 - 0.9**self.step)) / (np.sqrt(s / (1 - 0.99**self.step)) + 1e-8)


def scored(documents: DataFrame, score: Callable[[list[bytes]], list[np.ndarray]], columns: str) -> DataFrame:
    """doc_id and what ``score`` returns for the texts, one array per column; null texts are empty."""
    names = [c.split()[0] for c in columns.split(",")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            values = [pa.array(v) for v in score(texts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *values], ["doc_id", *names])

    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(run, f"doc_id bigint, {columns}")


def tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The ``documents`` and ``labels`` tables of a folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet")
