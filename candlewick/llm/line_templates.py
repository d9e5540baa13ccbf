"""Drop boilerplate lines that recur across documents, by their templates.

As in a log-parsing tree of fixed depth, a line is filed by its number of tokens, then by its
leading tokens, and ends in a leaf with all lines that agree in those. Tokens that hold a digit
are variable fields and match any other, so "Page 3 of 10" and "Page 4 of 12" share a template.
So are, within a leaf, positions where most lines differ: "Posted by Anna in News" and "Posted
by Ben in Sports" share one too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.quality_rules import SPACE, SPACES
from candlewick.session import checkpoint_root

#: Leading tokens that the tree branches on.
DEPTH = 2
#: A short template recurs from this number of different documents on, as short lines can be
#: equal by chance.
MIN_DOCUMENTS = 10
#: Templates of so many fixed words are not equal by chance, and recur from two documents on.
LONG_WORDS = 10
#: Leaves whose lines vary are marked in a table of this size, small enough to send to all executors.
MARKS = 1 << 20

FIELD = "<*>"
_FIELD = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D\d]*+\d[^\x20\x09-\x0D]*+"


def _filed(line: Column, with_tokens: bool) -> Column:
    """A line's number of fixed words, its leaf (null if only one token follows the leading ones
    or none), its template and, if asked for, its tokens.

    Numbers alone say nothing of a line's kind, so the template of a line without a fixed word
    is the line itself."""
    split = lambda text: F.split(F.btrim(text, F.lit(SPACE)), SPACES)
    tokens = F.when(line.rlike("[0-9]"), split(F.regexp_replace(line, _FIELD, FIELD))).otherwise(split(line))
    counted = lambda t: F.struct(t.alias("tokens"), F.size(F.array_remove(t, FIELD)).alias("words"))
    path = lambda t: F.struct(
        t["words"].alias("words"),
        F.when(
            (F.size(t["tokens"]) > DEPTH + 1) & (t["words"] > DEPTH), F.xxhash64(F.size(t["tokens"]), F.slice(t["tokens"], 1, DEPTH))
        ).alias("leaf"),
        F.xxhash64(t["tokens"], F.when(t["words"] == 0, line)).alias("template"),
        *([t["tokens"].alias("tokens")] if with_tokens else []),
    )
    return F.transform(F.transform(F.array(tokens), counted), path)[0]


def templates(documents: DataFrame, with_tokens: bool = False) -> DataFrame:
    """A row for each line with a letter or digit: document, copy, doc_id, line (from 0), words,
    leaf, template and, if asked for, tokens."""
    numbered = F.transform(F.split("text", "\n"), lambda t, k: F.struct(k.alias("line"), t.alias("text")))
    spoken = F.filter(numbered, lambda t: t["text"].rlike(r"[\p{L}\p{N}]"))
    found = F.transform(spoken, lambda t: F.struct(t["line"].alias("line"), _filed(t["text"], with_tokens).alias("filed")))
    return documents.select("document", "copy", "doc_id", F.inline(found)).select("document", "copy", "doc_id", "line", "filed.*")


def generalised(lines: DataFrame) -> DataFrame:
    """The ``lines`` (with tokens) that fit their leaf's general template, which has the leaf's name.

    A position of it is fixed if more than half of the leaf's different lines have the same word
    there. A line fits if it has more than half of its tokens, and one after the leading ones,
    in common with the fixed words."""
    different = lines.groupBy("leaf", "template").agg(F.first("tokens").alias("tokens"))
    tokens = different.select("leaf", F.posexplode("tokens").alias("at", "token")).groupBy("leaf", "at", "token").agg(F.count("*").alias("n"))
    positions = tokens.groupBy("leaf", "at").agg(F.max(F.struct("n", "token")).alias("top"), F.sum("n").alias("n"))
    fixed = F.when((F.col("top.n") * 2 > F.col("n")) & (F.col("top.token") != FIELD), F.col("top.token"))
    words = positions.groupBy("leaf").agg(F.array_sort(F.collect_list(F.struct("at", fixed.alias("word")))).alias("fixed"))
    same = F.size(F.filter(F.zip_with("tokens", "fixed.word", lambda t, word: t == word), lambda x: x))
    fits = (same > DEPTH) & (same * 2 > F.size("tokens"))
    return lines.join(words, "leaf").where(fits).select("document", "copy", "doc_id", "line", F.col("leaf").alias("template"))


def _repeated(lines: DataFrame, needed: Column | int, *keys: str) -> DataFrame:
    """document and line of the ``lines`` whose template is in ``needed`` different texts, but for
    those of the first document with it. ``keys`` are columns that the template decides."""
    owner = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "document")
    recurring = (
        lines.groupBy("template", *keys, "copy")
        .agg(F.min(owner).alias("first"))
        .groupBy("template", *keys)
        .agg(F.count("*").alias("documents"), F.min("first").alias("first"))
        .where(F.col("documents") >= needed)
        .select("template", F.col("first.document").alias("keeper"))
    )
    return lines.select("template", "document", "line").join(recurring, "template").where("document != keeper").select("document", "line")


def without_boilerplate(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, counted: str = "n_dropped"
) -> DataFrame:
    """Every document without the lines whose templates recur; all other columns stay.

    A template recurs if it stands in ``min_documents`` (2 or more) different texts, or in two if
    it has LONG_WORDS fixed words. Copies of a whole document count once, and so lose nothing for
    being copies. The first document (by doc_id) with a recurring template keeps its lines. Lines
    without a letter or digit, such as closing brackets, belong to the text around them and stay.
    Adds how many lines were dropped, as the column ``counted``, in place of one of that name. A
    null text stays null, and a text that loses all lines is empty. Repeated rows lose the same
    lines.
    """
    keyed = documents.withColumn("_document", F.xxhash64("doc_id", "text"))
    texts = keyed.select(F.col("_document").alias("document"), F.xxhash64("text").alias("copy"), "doc_id", "text")
    texts = texts.where(F.col("text").isNotNull())
    checkpoint_root(documents.sparkSession)
    lines = templates(texts).checkpoint()
    mark = F.pmod("leaf", F.lit(MARKS)).cast("int").alias("mark")
    varied = (
        lines.where(F.col("leaf").isNotNull())
        .groupBy("leaf")
        .agg(F.count("*").alias("n"), F.min("template").alias("least"), F.max("template").alias("most"))
        .where((F.col("n") >= min_documents) & (F.col("least") != F.col("most")))
        .select(mark)
        .distinct()
    )
    # Unvaried leaves with the same mark come along; their general template is the line itself.
    candidates = templates(texts, with_tokens=True).select("*", mark).join(F.broadcast(varied), "mark", "left_semi")
    general = generalised(candidates.checkpoint())
    dropped = _repeated(lines, F.when(F.col("words") >= LONG_WORDS, 2).otherwise(min_documents), "words")
    dropped = dropped.union(_repeated(general, min_documents))
    dropped = dropped.groupBy(F.col("document").alias("_document")).agg(F.collect_set("line").alias("_dropped"))
    split = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_dropped"))
    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda k: F.get("_lines", k)), "\n")
    )
    joined = keyed.join(dropped, "_document", "left").withColumn("_lines", F.when(F.col("_dropped").isNotNull(), split))
    columns = [text.alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns if c != counted]
    return joined.select(*columns, F.coalesce(F.size("_dropped"), F.lit(0)).alias(counted))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, text and n_dropped of every document, without lines that recur across documents."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return without_boilerplate(documents.select("doc_id", "text"))
