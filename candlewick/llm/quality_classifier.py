"""Document quality on an ordered scale, by ordinal regression over hashed text.

One set of term weights gives each text a position; ordered thresholds cut the positions
into grades. The model yields the expected grade and the probability of reaching at least a
given grade, which selects documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.terms import (
    BUCKETS, Adam, Presence, batches, labelled_sample, sample_presence, scored, telling_terms,
)
from candlewick.llm.words import SPACED, mixed, words_of

#: Most graded documents that a model learns from.
TRAINING_ROWS = 30_000
TERMS = 4096
STEPS = 600
#: A document is selected if it probably reaches this grade.
SELECTED_GRADE = 1


def style_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words, their last two and three bytes, and how long and how repetitive the text is."""
    found = words_of(texts, SPACED)
    words, counts = found.hashes(), found.counts
    owner = np.repeat(np.arange(len(texts)), counts)
    kinds = [words, *(mixed(found.hashes(last=n) + np.uint64(n)) for n in (2, 3))]
    again = np.zeros(len(words))
    for back in (1, 2, 3):
        again[back:] += words[back:] == words[:-back]
    repeated = np.bincount(owner, again > 0, len(texts)) / np.maximum(counts, 1)
    length = np.bincount(owner, found.ends - found.starts, len(texts)) / np.maximum(counts, 1)
    shapes = [np.minimum(np.log2(counts + 1), 20), np.minimum(repeated * 20, 20), np.minimum(length, 30)]
    kinds += [mixed(s.astype(np.uint64) + np.uint64(1000 * (k + 1))) for k, s in enumerate(shapes)]
    owners = [owner] * 3 + [np.arange(len(texts))] * len(shapes)
    return np.concatenate(owners), (np.concatenate(kinds) % np.uint64(BUCKETS)).astype(np.int64)


@dataclass
class OrdinalModel:
    """P(grade > k) = sigmoid(position - threshold k), with thresholds in rising order.

    ``steps`` holds the first threshold and the logarithms of the gaps between the others.
    """

    column: np.ndarray
    weights: np.ndarray
    steps: np.ndarray

    def thresholds(self) -> np.ndarray:
        return np.cumsum(np.concatenate([self.steps[:1], np.exp(self.steps[1:])]))

    def above(self, x: Presence) -> np.ndarray:
        """P(grade > k) for every text and k."""
        positions = x.by_row(self.weights)[:, None] - self.thresholds()
        return 1 / (1 + np.exp(-np.clip(positions, -30, 30)))

    def fit(self, x: Presence, grades: np.ndarray, steps: int, decay: float = 1e-4) -> None:
        adam = Adam([self.weights, self.steps], rate=0.05)
        for x, grades in islice(batches(x, grades), steps):
            rows = np.arange(len(grades))
            p = np.column_stack([np.ones(len(grades)), self.above(x), np.zeros(len(grades))])
            slope = p * (1 - p)
            here = np.maximum(p[rows, grades] - p[rows, grades + 1], 1e-12)
            # d(-log likelihood) / d(position - threshold), for the grade's lower and upper threshold
            low, high = -slope[rows, grades] / here, slope[rows, grades + 1] / here
            by_threshold = -(
                np.bincount(grades, low, p.shape[1])[1:-1] + np.bincount(grades + 1, high, p.shape[1])[1:-1]
            ) / len(grades)
            later = np.cumsum(by_threshold[::-1])[::-1]
            later[1:] *= np.exp(self.steps[1:])
            adam([x.by_column((low + high) / len(grades), len(self.weights)) + decay * self.weights, later])


def train(sample: DataFrame, grades: int, n_terms: int = TERMS, steps: int = STEPS) -> OrdinalModel:
    """Fit on a bounded sample: text and label, a grade from 0 to ``grades`` - 1."""
    column = telling_terms(sample, style_terms, n_terms)
    x, labels = sample_presence(sample, style_terms, column)
    model = OrdinalModel(column, np.zeros(n_terms), np.zeros(grades - 1))
    if len(labels):
        model.fit(x, labels.astype(np.int64), steps)
    return model


def graded(
    documents: DataFrame, ratings: DataFrame, grades: int, selected: int = SELECTED_GRADE, max_rows: int = TRAINING_ROWS
) -> DataFrame:
    """Every document's expected_grade, tail_probability P(grade >= ``selected``) and kept (0.5 or more).

    ``ratings`` has doc_id and label, the grade; at most ``max_rows`` are used. Null and
    empty texts are graded as texts without words; repeated rows get equal grades.
    """
    model = train(labelled_sample(documents, ratings, max_rows), grades)

    def score(texts: list[bytes]) -> list[np.ndarray]:
        above = model.above(Presence.of(texts, style_terms, model.column))
        return [above.sum(1), above[:, selected - 1]]

    rows = scored(documents, score, "expected_grade double, tail_probability double")
    return rows.withColumn("kept", F.col("tail_probability") >= 0.5)
