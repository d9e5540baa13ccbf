"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up what single terms say. The factorization machine also learns a short
vector for each term, and adds the products of all pairs of terms in a text, so that an
insult together with a mention of a group can weigh more than either alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.terms import (
    BUCKETS, Adam, Presence, batches, labelled_sample, sample_presence, scored, tables, telling_terms,
)
from candlewick.llm.words import ALPHANUMERIC, mixed, text_blocks, words_of

#: Most labelled documents that a model learns from.
TRAINING_ROWS = 30_000
TERMS = 4096
FACTORS = 4
STEPS = 600


def word_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words and their first four and five bytes, which inflected forms share."""
    found = words_of(texts, ALPHANUMERIC)
    owner = np.repeat(np.arange(len(texts)), found.counts)
    kinds = [found.hashes(), *(mixed(found.hashes(first=n) + np.uint64(n)) for n in (4, 5))]
    return np.tile(owner, 3), (np.concatenate(kinds) % np.uint64(BUCKETS)).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class FactorizationMachine:
    """Bias, a weight and a vector for each chosen term, and the table of chosen terms."""

    column: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def _logit(self, x: Presence) -> tuple[np.ndarray, np.ndarray]:
        summed = x.by_row(self.vectors)
        pairs = (summed**2).sum(1) - x.by_row((self.vectors**2).sum(1))
        return self.bias + x.by_row(self.weights) + pairs / 2, summed

    def fit(self, x: Presence, labels: np.ndarray, steps: int, decay: float = 1e-4) -> None:
        adam = Adam([self.bias, self.weights, self.vectors], rate=0.05)
        n = len(self.weights)
        for x, labels in islice(batches(x, labels), steps):
            logit, summed = self._logit(x)
            error = (_sigmoid(logit) - labels) / len(labels)
            alone = x.by_column(error, n)
            crossed = x.by_column(error[:, None] * summed, n) - alone[:, None] * self.vectors
            adam([error.sum(keepdims=True), alone + decay * self.weights, crossed + decay * self.vectors])

    def score(self, texts: list[bytes]) -> np.ndarray:
        return _sigmoid(self._logit(Presence.of(texts, word_terms, self.column))[0])


def train(sample: DataFrame, n_terms: int = TERMS, factors: int = FACTORS, steps: int = STEPS) -> FactorizationMachine:
    """Fit on a bounded sample: text and label (1: toxic). With an empty sample, no text is taken for toxic."""
    column = telling_terms(sample, word_terms, n_terms)
    x, labels = sample_presence(sample, word_terms, column)
    vectors = np.random.default_rng(0).normal(0, 0.01, (n_terms, factors))
    model = FactorizationMachine(column, np.zeros(1), np.zeros(n_terms), vectors)
    if len(labels):
        model.fit(x, labels, steps)
    else:
        model.bias -= 30
    return model


def toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every document: doc_id, score (0 to 1) and predicted (1 from 0.5 on).

    ``labels`` has doc_id and label (1: toxic); at most ``max_rows`` of them are used. Null
    and empty texts get the score of a text without any known term; repeated rows each
    get their own, equal score. Without labels, nothing is taken for toxic.
    """
    model = train(labelled_sample(documents, labels, max_rows))
    rows = scored(documents, lambda texts: [model.score(texts)], "score double")
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """``documents``, with all their columns, without those predicted toxic as in ``toxicity``.

    Without labels, all stay."""
    model = train(labelled_sample(documents, labels, max_rows))

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            yield batch.filter(pa.array(model.score(texts) < 0.5))

    return documents.mapInArrow(keep, documents.schema)


def held_out() -> Column:
    """True for the fifth of all documents, by a checksum of the id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the ``labels`` table without the held-out fifth."""
    documents, labels = tables(spark, data_dir)
    known = labels.where(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    return toxicity(documents, known).select("doc_id", held_out().alias("held_out"), "score", "predicted")
