"""Pack tokenized documents into as few fixed-length training sequences as possible.

Documents become pieces of at most ``capacity`` tokens. Bins are filled by minimum bin
slack: for each bin, a bitset subset-sum over the lengths still available finds the
fullest combination that fits, and that combination is taken out. Only the number of
pieces of each length matters for this, a table of at most ``capacity`` rows, and a
combination is repeated as often as the counts allow, so the plan stays small for any
number of documents. The pieces themselves are placed by their rank among the pieces of
equal length.
"""

from __future__ import annotations

import base64
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.session import checkpoint_root

CAPACITY = 2048
END_ID = 0
#: The vocabulary as ranks, and as a whole with its special tokens.
VOCABULARY_FILE, TOKENIZER_FILE = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Where white space is next to a space, or is not ASCII, splitting at spaces could cut a token.
_UNSPLITTABLE = r"\s | \s|[\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_CACHED_WORDS = 400_000
_BLOCK_ROWS = 250_000

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


@lru_cache(maxsize=2)
def _encoder(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.join(os.path.dirname(path), TOKENIZER_FILE)) as whole:
        special = {token["content"]: token["id"] for token in json.load(whole)["added_tokens"]}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


class Tokenizer:
    """Token ids of whole texts, as little-endian unsigned 32-bit bytes.

    A token never spans the space before a word, so each distinct word of a batch is
    encoded once and the texts are put together from the words' ids. A special token that
    is spelled out in a text, such as an end-of-text marker, is one token.
    """

    def __init__(self, path: str):
        encoder = _encoder(path)
        self._encode = partial(encoder.encode, allowed_special="all")
        self._unsplittable = "|".join([_UNSPLITTABLE, *map(re.escape, sorted(encoder.special_tokens_set))])
        self._words: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return array("I", self._encode(text)).tobytes()

    def __call__(self, texts: pa.Array) -> list[bytes]:
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, self._unsplittable)
        words = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        coded = words.flatten().dictionary_encode()
        offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        known, encoded = self._words, []
        for word in coded.dictionary.to_pylist():
            ids = known.get(word)
            if ids is None:
                ids = known[word] = self._ids(" " + word)
            encoded.append(ids)
        if len(known) > _CACHED_WORDS:
            known.clear()
        index = coded.indices.to_numpy().astype(np.int64)
        firsts = coded.dictionary.take(coded.indices.take(pa.array(offsets[:-1]))).to_pylist()
        index[offsets[:-1]] = len(encoded) + np.arange(len(firsts))
        encoded += [self._ids(word) for word in firsts]

        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        starts = np.cumsum(sizes) - sizes
        flat = np.frombuffer(b"".join(encoded), "<u4")
        ends = np.cumsum(sizes[index])
        source = np.repeat(starts[index] - ends + sizes[index], sizes[index])
        source += np.arange(len(source))
        ids = flat[source]
        bounds = np.concatenate([[0], ends])[offsets]
        return [
            self._ids(text.as_py()) if odd else ids[a:b].tobytes()
            for text, odd, a, b in zip(texts, whole.to_pylist(), bounds[:-1], bounds[1:])
        ]


def _slices(batch: pa.RecordBatch, limit: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``limit`` bytes of text each; a longer text is alone."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        past = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, past + limit, "right")))
        yield batch.slice(at, to - at)
        at = to


def token_pieces(
    documents: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """Each document's token ids and a closing ``end_id``, cut into pieces.

    Returns doc_id, piece (from 0), start (ids before the piece), length, and ids (binary,
    little-endian unsigned 32-bit). A document of up to ``capacity`` tokens is one piece;
    of a longer one, every piece but perhaps the first holds exactly ``capacity``. A null
    or empty text is a single end token. Repeated rows each give their own pieces.
    """
    path = os.path.join(tokenizer_dir, VOCABULARY_FILE)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize, end = Tokenizer(path), array("I", [end_id]).tobytes()
        for batch in (part for whole in batches for part in _slices(whole)):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenize(batch.column("text"))):
                ids += end
                total = len(ids) // 4
                first = total % capacity or capacity
                bounds = [0, *range(min(first, total), total + 1, capacity)]
                rows += [
                    (doc_id, k, a, b - a, ids[4 * a : 4 * b])
                    for k, (a, b) in enumerate(zip(bounds, bounds[1:]))
                ]
            columns = zip(*rows)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids"]
            )

    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(cut, PIECES)


def fullest(room: int, available: dict[int, int]) -> dict[int, int]:
    """The combination of available lengths that fills ``room`` best, as {length: copies}.

    ``available`` maps lengths to counts. Lengths are tried from the longest on, and no
    further than it takes to fill the room, which leaves short pieces for later gaps.
    """
    sums, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in sorted((x for x in available if x <= room), reverse=True):
        left, copies = min(available[length], room // length), 1
        while left:
            copies = min(copies, left)
            steps.append((length, copies, sums))
            sums |= (sums << (length * copies)) & within
            left -= copies
            copies *= 2
        if sums >> room:
            break
    at, chosen = sums.bit_length() - 1, {}
    for length, copies, before in reversed(steps):
        if not before >> at & 1:
            chosen[length] = chosen.get(length, 0) + copies
            at -= length * copies
    return chosen


def plan_bins(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go, for ``counts`` pieces by length.

    Returns (length, first rank, copies in a bin, first bin, place in the bin) rows; each
    holds for the ranks up to the next row of that length.
    """
    left = {length: n for length, n in counts.items() if n}
    ranks, bins, plan = dict.fromkeys(left, 0), 0, []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest(capacity - longest, {x: n for x, n in left.items() if n})
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[length] // copies for length, copies in chosen.items())
        place = 0
        for length, copies in chosen.items():
            plan.append((length, ranks[length], copies, bins, place))
            ranks[length] += copies * times
            place += length * copies
            left[length] -= copies * times
            if not left[length]:
                del left[length]
        bins += times
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, rows with doc_id, piece and length (1 to ``capacity``).

    Pieces of one sequence lie without gaps from offset 0. Repeated rows get places of
    their own. No pieces give no rows. The input is read several times: pass a written or
    checkpointed table.
    """
    by_length = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = sorted(plan_bins(by_length, capacity))
    # A rank within a length is a block's first rank plus the rank in that block, so that no
    # task sorts all pieces of a very common length.
    blocks = sum(by_length.values()) // _BLOCK_ROWS + 1
    blocked = pieces.withColumn("_block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    firsts = (
        blocked.groupBy("length", "_block")
        .agg(F.count("*").alias("_n"))
        .withColumn("_first", F.sum("_n").over(Window.partitionBy("length").orderBy("_block")) - F.col("_n"))
        .drop("_n")
    )
    within = Window.partitionBy("length", "_block").orderBy("doc_id", "piece")
    ranked = (
        blocked.withColumn("_rank", F.row_number().over(within) - 1)
        .join(firsts, ["length", "_block"])
        .withColumn("_rank", F.col("_rank") + F.col("_first"))
        .select(*pieces.columns, "_rank")
    )
    length, first, copies, bins, place = (np.array(x, np.int64) for x in (zip(*plan) if plan else [[]] * 5))
    keys = (length << 48) + first

    def put(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = (batch.column(c).to_numpy().astype(np.int64) for c in ("length", "_rank"))
            row = np.searchsorted(keys, (size << 48) + rank, "right") - 1
            nth = rank - first[row]
            sequence, offset = bins[row] + nth // copies[row], place[row] + nth % copies[row] * size
            kept = [c for c in batch.schema.names if c != "_rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sequence), pa.array(offset)],
                [*kept, "sequence_id", "offset"],
            )

    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)
    return ranked.mapInArrow(put, f"{schema}, sequence_id bigint, offset bigint")


def sequences(placed: DataFrame) -> DataFrame:
    """The packed token sequences: sequence_id and ids, from pieces that kept their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (
        placed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select("sequence_id", F.expr("aggregate(parts.ids, X'', (a, b) -> a || b)").alias("ids"))
    )


def packed_documents(spark: SparkSession, documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Place all documents in training sequences; returns a row per piece with a checksum of its ids.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset. The vocabulary
    is read from ``tokenizer_dir`` (default: the folder that TOKENIZER_DIR names).
    """
    checkpoint_root(spark)
    pieces = token_pieces(documents, tokenizer_dir or os.environ["TOKENIZER_DIR"])
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(digests.checkpoint())


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document of the ``documents`` table."""
    return packed_documents(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
