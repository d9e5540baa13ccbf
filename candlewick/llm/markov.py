"""A hidden Markov language model: exact likelihoods of whole texts.

Latent states follow each other by a transition matrix and emit word classes. Each of the
most frequent words is a class of its own; rarer and unknown words share classes by their
ending, within which a word has its smoothed share of the training counts. That keeps the
states' tables at a fixed size, while the counts of all words stay a distributed table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.words import SPACED, text_blocks, words_of
from candlewick.session import checkpoint_root

STATES = 8
#: Words with a class of their own, and classes for all others.
HEAD_WORDS = 65_536
ENDINGS = 4096
#: First steps, which only find a good start; each reads its own part of the training texts, twice
#: as large as the last: 1, 2, 4... of PARTS.
FIRST_STEPS, PARTS = 6, 255
#: Steps after those, each over all training texts.
STEPS = 2
#: Training follows pieces of so many words side by side; the size changes its speed, not its results.
PIECE = 512

_END = np.array([1], np.uint64)


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and ending classes of each text's words and its end mark, and the texts' bounds."""
    found = words_of(texts, SPACED)
    at = found.bounds[1:]
    hashes = np.insert(found.hashes(), at, _END)
    endings = np.insert(found.hashes(last=3) % np.uint64(ENDINGS), at, 0).astype(np.int32)
    return hashes, endings, found.bounds + np.arange(len(found.bounds))


def token_counts(texts: DataFrame) -> DataFrame:
    """token (a hash), ending (its class) and n, for every token of all texts."""

    def merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        token, ending, n = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(token)
        token = token[order]
        first = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
        return token[first], ending[order][first], np.add.reduceat(n[order], first)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, rows = [], 0

        def flushed() -> pa.RecordBatch:
            token, ending, n = merged(parts)
            return pa.RecordBatch.from_arrays(
                [pa.array(token.view(np.int64)), pa.array(ending), pa.array(n)], ["token", "ending", "n"]
            )

        for _, block in text_blocks(batches):
            hashes, endings, _ = _tokens(block)
            parts.append(merged([(hashes, endings, np.ones(len(hashes), np.int64))]))
            rows += len(parts[-1][0])
            if rows > 2_000_000:
                yield flushed()
                parts, rows = [], 0
        if parts:
            yield flushed()

    found = texts.select("text").mapInArrow(count, "token bigint, ending int, n bigint")
    return found.groupBy("token", "ending").agg(F.sum("n").alias("n"))


@dataclass
class HiddenMarkovModel:
    """Transition and emission probabilities, and the words that have classes of their own."""

    head: np.ndarray
    head_counts: np.ndarray
    ending_totals: np.ndarray
    start: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray

    def classes(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """Each token's class: its place in ``head``, or its ending's class after those."""
        if not len(self.head):
            return endings
        at = np.minimum(np.searchsorted(self.head, hashes), len(self.head) - 1)
        return np.where(self.head[at] == hashes, at, endings + len(self.head)).astype(np.int32)

    def log_likelihoods(self, classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """log10 of each sequence's probability, by the scaled forward recursion."""
        sizes = np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = bounds[:-1][order], sizes[order]
        total, active = np.zeros(len(sizes)), len(sizes)
        state = np.tile(self.start, (len(sizes), 1))
        for step in range(sizes[0] if len(sizes) else 0):
            while sizes[active - 1] <= step:
                active -= 1
            state = (state[:active] @ self.moves if step else state) * self.emissions[classes[starts[:active] + step]]
            scale = state.sum(1)
            state /= scale[:, None]
            total[:active] += np.log10(scale)
        return total[np.argsort(order)]

    def _through(self, classes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Per piece, how likely its words are between each state at its first and last word, up to a factor."""
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        states = len(self.start)
        # By first state, so that each product is too small for threads of its own.
        found = np.repeat(np.eye(states)[:, None], len(sizes), 1)
        for step, n in enumerate(np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), "right")):
            now = found[:, :n] @ self.moves if step else found[:, :n]
            now = now * self.emissions[classes[starts[:n] + step]]
            if step % 8 == 0:
                now /= now.sum((0, 2))[:, None]
            found[:, :n] = now
        found /= found.sum((0, 2))[:, None]
        return found.swapaxes(0, 1)[np.argsort(order)]

    def _around(
        self, classes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, nth: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """What the rest of its text says of each piece: the state at the word before it (zeros at a
        text's start), and how likely the words after it are by the state at its last word."""
        before, after = np.zeros((len(nth), len(self.start))), np.ones((len(nth), len(self.start)))
        last = np.append(nth[1:] == 0, True)
        split = np.flatnonzero((nth > 0) | ~last)
        if len(split):
            through = self._through(classes, starts[split], sizes[split])
            for k, piece in zip(split, through):
                state = (before[k] @ self.moves if nth[k] else self.start) @ piece
                if not last[k]:
                    before[k + 1] = state / state.sum()
            for k, piece in zip(split[::-1], through[::-1]):
                if nth[k]:
                    likely = self.moves @ (piece @ after[k])
                    after[k - 1] = likely / likely.sum()
        return before, after

    def expected(self, classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions of the states, by forward and backward recursions.

        Pieces of long texts are followed side by side, each with what the rest of its text says
        of it, so the counts are those of whole texts."""
        pieces = -(-np.diff(bounds) // PIECE)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(bounds[:-1], pieces) + nth * PIECE
        sizes = np.minimum(np.repeat(bounds[1:], pieces) - starts, PIECE)
        before, after = self._around(classes, starts, sizes, nth)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes, first, before, after = (x[order] for x in (starts, sizes, nth == 0, before, after))
        active = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), "right")
        forward, emitted = [], []
        for step, n in enumerate(active):
            b = self.emissions[classes[starts[:n] + step]]
            state = (forward[-1][:n] @ self.moves if step else before @ self.moves + first[:, None] * self.start) * b
            scale = state.sum(1, keepdims=True)
            forward.append(state / scale)
            emitted.append(b / scale)
        moved, later = np.zeros_like(self.moves), np.ones((0, len(self.start)))
        counts = np.zeros((self.emissions.shape[0], len(self.start)))
        seen, owned = [], []
        for step in range(len(active) - 1, -1, -1):
            n = active[step]
            if len(later) < n:
                ending = after[len(later) : n]
                ending = ending / (forward[step][len(later) :] * ending).sum(1, keepdims=True)
                later = np.concatenate([later, ending])
            seen.append(forward[step] * later)
            owned.append(classes[starts[:n] + step])
            weighted = emitted[step] * later
            moved += self.moves * ((forward[step - 1][:n] if step else before).T @ weighted)
            later = weighted @ self.moves.T
        weights, kinds = np.concatenate(seen), np.concatenate(owned)
        for k in range(len(self.start)):
            counts[:, k] = np.bincount(kinds, weights[:, k], len(counts))
        return seen[-1][first].sum(0), moved, counts

    def updated(self, starts: np.ndarray, moves: np.ndarray, emissions: np.ndarray) -> HiddenMarkovModel:
        """The model that makes these expected counts likeliest, with a little smoothing."""
        frequency = emissions.sum(1, keepdims=True) + 0.5
        emissions = emissions + 2 * frequency / frequency.sum() + 0.01
        return HiddenMarkovModel(
            self.head, self.head_counts, self.ending_totals,
            (starts + 1) / (starts + 1).sum(), (moves + 1) / (moves + 1).sum(1, keepdims=True),
            emissions / emissions.sum(0),
        )


def _most_frequent(counts: DataFrame) -> DataFrame:
    """The words from the lowest frequency on that at most HEAD_WORDS words reach.

    Only a count of words per frequency range, a table of fixed size, decides that."""
    frequency = F.floor(F.log2("n") * 32)
    ranges = counts.groupBy(frequency.alias("range")).agg(F.count("*").alias("words")).collect()
    words, lowest = 0, float("inf")
    for row in sorted(ranges, reverse=True):
        words += row["words"]
        if words > HEAD_WORDS:
            break
        lowest = row["range"]
    return counts.where(frequency >= F.lit(lowest)).select("token", "n")


def _initial(counts: DataFrame, states: int) -> HiddenMarkovModel:
    """Classes from the token counts, with emissions near the overall frequencies."""
    top = sorted((np.int64(r["token"]).astype(np.uint64), r["n"]) for r in _most_frequent(counts).collect())
    head, head_counts = np.array([t for t, _ in top], np.uint64), np.array([n for _, n in top], np.int64)
    by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    totals, masses = np.ones(ENDINGS), np.zeros(ENDINGS)
    for row in by_ending:
        totals[row["ending"]] += row["n"] + row["words"]
        masses[row["ending"]] += row["n"]
    # What the head words have is not part of their ending's class.
    own = {r["ending"]: (r["n"], r["words"]) for r in _of_head(counts, top)}
    for ending, (n, words) in own.items():
        totals[ending] -= n + words
        masses[ending] -= n
    frequency = np.concatenate([head_counts, masses]) + 0.5
    random = np.random.default_rng(0)
    emissions = frequency[:, None] * random.gamma(1.0, 1.0, (len(frequency), states)) + 1e-3
    moves = np.full((states, states), 0.05 / max(states - 1, 1))
    np.fill_diagonal(moves, 0.95)
    return HiddenMarkovModel(
        head, head_counts, totals, np.full(states, 1 / states), moves / moves.sum(1, keepdims=True),
        emissions / emissions.sum(0),
    )


def _of_head(counts: DataFrame, top: list[tuple[np.uint64, int]]) -> list:
    """Per ending, the counts and number of the head words."""
    if not top:
        return []
    least = min(n for _, n in top)
    tokens = np.sort(np.array([t for t, _ in top], np.uint64))

    def kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token = batch.column("token").to_numpy().astype(np.int64).view(np.uint64)
            at = np.minimum(np.searchsorted(tokens, token), len(tokens) - 1)
            yield batch.filter(pa.array(tokens[at] == token))

    found = counts.where(F.col("n") >= least).mapInArrow(kept, "token bigint, ending int, n bigint")
    return found.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()


def train(texts: DataFrame, counts: DataFrame, states: int = STATES, steps: int = STEPS) -> HiddenMarkovModel:
    """Fit by expectation-maximisation to all ``texts`` (doc_id, text), given their token counts.

    The first steps read parts of the texts. Each of the last ``steps`` counts all texts alike, and
    nothing of the steps before it. Tasks return their expected counts, a table of fixed
    size, which Spark sums.
    """
    model, held = _initial(counts, states), None
    part = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(PARTS)) + 1
    names = [f"s{k}" for k in range(states)]
    for step in range(FIRST_STEPS + steps):
        whole = step >= FIRST_STEPS
        now = (texts if whole else texts.where((part >= 2**step) & (part < 2 ** (step + 1)))).select("text")

        def expect(batches: Iterable[pa.RecordBatch], model: HiddenMarkovModel = model) -> Iterator[pa.RecordBatch]:
            # Rows: emissions by class, then moves by state, then starts.
            total = np.zeros((len(model.emissions) + states + 1, states))
            for _, block in text_blocks(batches):
                hashes, endings, bounds = _tokens(block)
                starts, moves, emissions = model.expected(model.classes(hashes, endings), bounds)
                total += np.concatenate([emissions, moves, starts[None]])
            rows = np.flatnonzero(total.sum(1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), *(pa.array(total[rows, k]) for k in range(states))], ["row", *names]
            )

        sums = now.mapInArrow(expect, ", ".join(["row bigint", *(f"{n} double" for n in names)])).groupBy("row")
        table = sums.agg(*(F.sum(n).alias(n) for n in names)).toArrow()
        new = np.zeros((len(model.emissions) + states + 1, states))
        new[table.column("row").to_numpy()] = np.column_stack([table.column(n).to_numpy() for n in names])
        held = new if whole or held is None else new + held / 2
        model = model.updated(held[-1], held[-states - 1 : -1], held[: -states - 1])
    return model


SCORED = (
    "doc_id bigint, n_tokens bigint, n_head bigint, head_log double, states_log double, "
    "rare array<bigint>, ending_log double"
)


def _scored(documents: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    """Each text's score but for the counts of its rarer words, whose hashes are in ``rare``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flushed() -> pa.RecordBatch:
            ids, classes, rare, head, head_log, ending_log, sizes = (
                np.concatenate(x) if isinstance(x[0], np.ndarray) else sum(x, []) for x in zip(*held)
            )
            likelihoods = model.log_likelihoods(classes, np.concatenate([[0], np.cumsum(sizes)]))
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes), pa.array(head), pa.array(head_log), pa.array(likelihoods),
                 pa.array(rare, pa.list_(pa.int64())), pa.array(ending_log)],
                [c.split()[0] for c in SCORED.split(", ")],
            )

        for batch, texts in text_blocks(batches):
            hashes, endings, bounds = _tokens(texts)
            classes, starts = model.classes(hashes, endings), bounds[:-1]
            known = classes < len(model.head)
            counts = np.where(known, np.append(model.head_counts, 0)[np.where(known, classes, -1)], 0)
            shares = np.where(known, 0.0, np.log10(model.ending_totals)[endings])
            rare = np.split(hashes[~known].view(np.int64), np.cumsum(np.add.reduceat(~known, starts, dtype=np.int64))[:-1])
            held.append((
                batch.column("doc_id").to_pylist(), classes, rare, np.add.reduceat(known, starts, dtype=np.int64),
                np.add.reduceat(np.log10(counts + 1.0), starts), np.add.reduceat(shares, starts), np.diff(bounds),
            ))
            size += len(classes)
            if size > 2_000_000:  # many texts at a time share the cost of a step
                yield flushed()
                held, size = [], 0
        if held:
            yield flushed()

    return documents.mapInArrow(run, SCORED)


def likelihoods(spark: SparkSession, documents: DataFrame, training: DataFrame) -> DataFrame:
    """Score every document by a model of the ``training`` documents.

    Returns doc_id, n_tokens (words and one end mark), n_known (tokens seen in training),
    train_tokens, base_score (log10 probability by smoothed token counts alone) and score
    (log10 probability by the hidden Markov model). Null and empty texts are an end mark.
    Repeated rows are scored each.
    """
    checkpoint_root(spark)
    rows, learned = (
        d.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")) for d in (documents, training)
    )
    counts = token_counts(learned).checkpoint()
    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scored = _scored(rows, train(learned, counts)).checkpoint().withColumn("row", F.monotonically_increasing_id())
    # The counts of rarer words are as many as the corpus has words, so they are joined, not sent.
    rare = scored.select("row", F.explode("rare").alias("token")).join(counts.select("token", "n"), "token")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1.0)).alias("rare_log"), F.count("*").alias("n_rare"))
    by_counts = F.col("head_log") + F.coalesce("rare_log", F.lit(0.0))
    by_states = F.col("states_log") + F.coalesce("rare_log", F.lit(0.0)) - F.col("ending_log")
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_head") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (by_counts - F.col("n_tokens") * F.log10(F.lit(float(tokens + words + 1)))).alias("base_score"),
        by_states.alias("score"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; those whose id has checksum 2 modulo 7 are held out of training."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = likelihoods(spark, documents, documents.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
