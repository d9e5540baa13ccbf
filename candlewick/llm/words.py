"""Words of many texts at once, as arrays: where they are and a 64-bit hash of each.

Texts are taken as UTF-8 bytes with A-Z in lower case. Hashes are polynomials over the
bytes, mixed so that every bit can be used for bucketing; they depend only on the word,
not on the batch, the process or the machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)


def byte_class(excluded: Iterable[int]) -> np.ndarray:
    """A 256-entry table that is false for the excluded bytes."""
    table = np.ones(256, bool)
    table[list(excluded)] = False
    return table


#: Runs of anything but ASCII white space.
SPACED = byte_class([0x20, *range(0x09, 0x0E)])
#: Runs of ASCII letters and digits (in lower case) and all non-ASCII characters.
ALPHANUMERIC = byte_class([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


@dataclass
class Words:
    """Words of consecutive texts. ``bounds[i]:bounds[i + 1]`` are the words of text i."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self, first: int | None = None, last: int | None = None) -> np.ndarray:
        """Of whole words, or of their ``first`` or ``last`` so many bytes."""
        starts, ends = self.starts, self.ends
        if first:
            ends = np.minimum(ends, starts + first)
        if last:
            starts = np.maximum(starts, ends - last)
        sizes = ends - starts
        if not len(sizes):
            return np.zeros(0, np.uint64)
        before = np.cumsum(sizes) - sizes
        within = np.arange(before[-1] + sizes[-1]) - np.repeat(before, sizes)
        codes = np.frombuffer(self.data, np.uint8)[within + np.repeat(starts, sizes)]
        powers = np.multiply.accumulate(np.full(int(sizes.max()), _BASE))
        return mixed(np.add.reduceat((codes + np.uint64(1)) * powers[within], before))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (reversible)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def words_of(texts: list[bytes], is_word: np.ndarray) -> Words:
    data = b"\n".join(texts).lower() + b"\n"
    inside = np.concatenate([[False], is_word[np.frombuffer(data, np.uint8)]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    firsts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return Words(data, starts, ends, np.searchsorted(starts, firsts))


def text_blocks(
    batches: Iterable[pa.RecordBatch], limit: int = 1 << 21
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Parts of the batches with their texts as bytes, about ``limit`` bytes or one text each.

    Null texts are empty.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column("text").cast(pa.binary()), b"").to_pylist()
        at = 0
        while at < len(texts):
            to, size = at, 0
            while to < len(texts) and (to == at or size + len(texts[to]) <= limit):
                size += len(texts[to])
                to += 1
            yield batch.slice(at, to - at), texts[at:to]
            at = to
