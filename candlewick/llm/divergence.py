"""How much the sources of each language differ in the words they use, and by which words.

Every source's share of a term is compared with another share, of a second source or of the
whole language, by f = (p - q)^2 / (p + q). As f depends on counts alone, terms are grouped
into cells of equal counts: f is worked out once for each cell, and a cell weighs as much as
it has terms. To find the terms that stand out, cells are ranked by f, and only those that
reach into the first ranks are taken apart again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.words import byte_class, text_blocks, words_of
from candlewick.session import checkpoint_root

#: Runs of ASCII letters (in lower case) and non-ASCII characters.
LETTERS = byte_class([*range(0x61), *range(0x7B, 0x80)])
MIN_DOCUMENTS = 10
RANKS = 10
#: Most cells of a table of terms and sources that is laid out at once.
_TABLE = 1 << 21

_GROUP = ["lang", "source"]


def term_counts(documents: DataFrame) -> DataFrame:
    """lang, source, term, n (its occurrences there) and documents (those that have it)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches, 1 << 23):
            words = words_of(texts, LETTERS)
            if not len(words.starts):
                continue
            letters = np.frombuffer(words.data, np.uint8)
            ends = np.cumsum(words.ends - words.starts)
            packed = letters[LETTERS[letters]].tobytes()
            buffers = [None, pa.py_buffer(np.r_[0, ends].astype(np.int64)), pa.py_buffer(packed)]
            terms = pa.Array.from_buffers(pa.large_binary(), len(ends), buffers).dictionary_encode()
            n_terms = len(terms.dictionary)
            of = np.repeat(np.arange(len(texts)), words.counts) * n_terms + terms.indices.to_numpy()
            of, n = np.unique(of, return_counts=True)  # one for each document and term
            keys = [batch.column(c).dictionary_encode() for c in _GROUP]
            group = keys[0].indices.to_numpy().astype(np.int64) * len(keys[1].dictionary) + keys[1].indices.to_numpy()
            cell, which = np.unique(group[of // n_terms] * n_terms + of % n_terms, return_inverse=True)
            lang, source = np.divmod(cell // n_terms, len(keys[1].dictionary))
            columns = [
                keys[0].dictionary.take(pa.array(lang)),
                keys[1].dictionary.take(pa.array(source)),
                pc.cast(terms.dictionary.take(pa.array(cell % n_terms)), pa.large_string()).cast(pa.string()),
                pa.array(np.bincount(which, weights=n).astype(np.int64)),
                pa.array(np.bincount(which)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [*_GROUP, "term", "n", "documents"])

    found = documents.mapInArrow(run, "lang string, source string, term string, n bigint, documents bigint")
    return found.groupBy(*_GROUP, "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _share(n: str, total: str, terms: str = "terms") -> Column:
    """A smoothed share in whole billionths, one at least."""
    return F.expr(f"1 + (1000000000BD * ({n} + 2)) div greatest({total} + 2 * {terms}, 1)")


def _apart(p: str, q: str) -> str:
    """(p - q)^2 / (p + q) in SQL, rounded down."""
    return f"((({p} - {q}) * ({p} - {q})) div ({p} + {q}))"


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, ranks: int = RANKS) -> DataFrame:
    """For each source of each language: lang, source, part, item, value and rank (from 1).

    Part ``pair`` has every other source of the language with the summed f of all terms,
    part ``term`` the terms that are more frequent than in the whole language, with their f,
    up to rank ``ranks``. Greater values come first, equal ones by the item's bytes.

    Terms are runs of letters with A-Z in lower case; a language keeps those in at least
    ``min_documents`` of its documents. Shares are smoothed by two occurrences of every kept
    term. Null text, language and source are empty; repeated rows each count. A source
    without kept terms takes part with smoothed shares only.
    """
    checkpoint_root(documents.sparkSession)
    rows = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*_GROUP, "text")))
    counts = F.collect_list(F.struct("source", "n"))  # one for each source at most
    terms = term_counts(rows).groupBy("lang", "term").agg(
        counts.alias("counts"), F.sum("n").alias("lang_n"), F.sum("documents").alias("documents")
    )
    terms = terms.where(F.col("documents") >= min_documents).checkpoint()
    kept = terms.select("lang", "term", "lang_n", F.inline("counts"))

    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy(*_GROUP).agg(F.sum("n").alias("total"))
    groups = rows.select(*_GROUP).distinct().join(totals, _GROUP, "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["total", "terms", "lang_total"]).checkpoint()
    return _terms(kept, groups, ranks).unionByName(_pairs(terms, groups))


def _terms(kept: DataFrame, groups: DataFrame, ranks: int) -> DataFrame:
    cells = kept.groupBy(*_GROUP, "n", "lang_n").agg(F.count("*").alias("many")).join(groups, _GROUP)
    cells = cells.withColumns({"p": _share("n", "total"), "q": _share("lang_n", "lang_total")}).where("p > q")
    cells = cells.withColumn("value", F.expr(_apart("p", "q")))
    # Equal values stand together, and only so many greatest ones can reach into the first ranks.
    by_value = Window.partitionBy(*_GROUP).orderBy(F.desc("value"))
    values = cells.groupBy(*_GROUP, "value").agg(F.sum("many").alias("many"))
    values = values.withColumn("place", F.row_number().over(by_value)).where(F.col("place") <= ranks)
    before = F.sum("many").over(by_value) - F.col("many")
    values = values.withColumn("before", before).where(F.col("before") < ranks).select(*_GROUP, "value")
    reached = cells.join(values, [*_GROUP, "value"]).select(*_GROUP, "n", "lang_n", "value")
    order = Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "term")
    terms = kept.join(reached, [*_GROUP, "n", "lang_n"]).withColumn("rank", F.row_number().over(order))
    return terms.where(F.col("rank") <= ranks).select(
        *_GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank"
    )


def _pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """Summed f of every two sources of a language.

    Each task lays its terms out as a table with a column for each source, and sends one sum
    for every two columns.
    """
    # One row for each source of a language; the result has one for every two of them.
    sources: dict[str, dict[str, int]] = {}
    n_terms = {}
    for lang, source, total, many in groups.select(*_GROUP, "total", "terms").collect():
        sources.setdefault(lang, {})[source] = total
        n_terms[lang] = many
    columns = {lang: {source: k for k, source in enumerate(own)} for lang, own in sources.items()}

    def table(lang: str, source: np.ndarray, term: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Each term's share in each source, worked out once for each count."""
        counts = np.zeros((len(sources[lang]), term[-1] + 1), np.int64)
        counts[source, term] = n
        for row, total in zip(counts, sources[lang].values()):
            found, at = np.unique(row, return_inverse=True)
            shares = [1 + 10**9 * (n + 2) // (total + 2 * n_terms[lang]) for n in found.tolist()]
            row[:] = np.array(shares)[at]
        return counts

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                part = batch.filter(pc.equal(langs.indices, code))
                # What one row says of its term: which sources have it, and how often.
                sizes = pc.list_value_length(part.column("counts")).to_numpy()
                flat = part.column("counts").flatten()
                names = flat.field("source").dictionary_encode()
                places = np.array([columns[lang][x] for x in names.dictionary.to_pylist()])
                source, n = places[names.indices.to_numpy()], flat.field("n").to_numpy()
                term = np.repeat(np.arange(len(sizes)), sizes)
                own = sums.setdefault(lang, np.zeros((len(columns[lang]),) * 2, np.int64))
                step = max(1, _TABLE // len(own))
                for first in range(0, len(sizes), step):
                    at = slice(*np.searchsorted(term, [first, first + step]))
                    shares = table(lang, source[at], term[at] - first, n[at])
                    for k in range(len(shares) - 1):
                        p, q = shares[k], shares[k + 1 :]
                        own[k, k + 1 :] += ((p - q) ** 2 // (p + q)).sum(1)
        for lang, own in sums.items():
            names = list(columns[lang])
            a, b = np.triu_indices(len(names), 1)
            found = [[lang] * len(a), [names[k] for k in a], [names[k] for k in b], own[a, b]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found[:3]] + [pa.array(found[3])], [*_GROUP, "item", "value"])

    summed = terms.select("lang", "counts").mapInArrow(run, "lang string, source string, item string, value bigint")
    other = groups.select("lang", F.col("source").alias("item"), F.lit(0).cast("bigint").alias("value"))
    none = groups.select(*_GROUP).join(other, "lang").where("source != item").select(*_GROUP, "item", "value")
    both = summed.unionAll(summed.select("lang", "item", "source", "value")).unionAll(none)
    both = both.groupBy(*_GROUP, "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")
    return both.select(*_GROUP, F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def document_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of the ``documents`` table differ in their words, language by language."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
