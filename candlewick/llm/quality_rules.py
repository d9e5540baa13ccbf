"""Rule-based document quality: measures of length, symbols, stop words and lines against thresholds.

The table of rules is compiled into one Spark projection of built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
#: Words in a window that is looked for again in the same text.
WINDOW = 5
#: Frequent short words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it with as was on be by this are from or an at have not they which "
    "de la le les et des un une du en que qui est pour dans par sur au il elle "
    "der die und den von zu das mit sich auf für ist im dem nicht ein eine als auch "
    "el los las y se del por con no una su lo es al más"
).split()


@dataclass(frozen=True)
class Rule:
    """A measure, an SQL expression over the measured columns, and the range that passes."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None

    def passes(self) -> Column:
        value, passed = F.expr(self.measure), F.lit(True)
        if self.low is not None:
            passed &= value >= self.low
        if self.high is not None:
            passed &= value <= self.high
        return F.coalesce(passed, F.lit(True))


RULES = (
    Rule("word_length", "word_chars / n_words", 2, 20),
    Rule("symbols", "n_symbols / n_words", high=0.1),
    Rule("stop_words", "if(n_words < 30, 1, n_stop_words)", low=1),
    Rule("repeated_lines", "n_dup_lines / n_lines", high=0.6),
)


def _with_words(documents: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    trimmed = F.btrim("text", F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))
    return documents.select(F.col("doc_id").cast("bigint"), text.alias("text")).withColumn("words", words)


def _repeated_words(places: Column) -> Column:
    """Words inside windows that start at ``places``, in rising order."""
    reach = F.transform(places, lambda p, k: F.coalesce(F.least(F.get(places, k + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
    return F.aggregate(reach, F.lit(0), lambda total, n: total + n)


def measured(documents: DataFrame) -> DataFrame:
    """Per document: n_words, word_chars, n_symbols, n_stop_words (different ones), n_lines and
    n_dup_lines (with a word; equal to an earlier one) and n_repeat_words (in a window of five
    words that the text has twice or more).

    Words are runs of anything but ASCII white space. A null or empty text has none.
    """
    stops = F.array(*(F.lit(form) for w in STOP_WORDS for form in (w, w.capitalize())))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    window = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - WINDOW + 1, F.lit(0))),
        lambda word, k: F.xxhash64(word, *(F.get("words", k + n) for n in range(1, WINDOW))),
    )
    rows = _with_words(documents).select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        F.size(F.array_intersect("words", stops)).cast("bigint").alias("n_stop_words"),
        lines.alias("lines"),
        window.alias("windows"),
    )
    # Few texts repeat a window. For those, windows are sorted to bring equal ones together.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda w, k: F.struct(w.alias("window"), k.alias("place"))))
    rows = rows.select(
        *rows.columns[:5],
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(repeats, placed).alias("placed"),
    )
    again = F.filter(
        "placed",
        lambda w, k: F.coalesce(w["window"] == F.get("placed", k - 1)["window"], F.lit(False))
        | F.coalesce(w["window"] == F.get("placed", k + 1)["window"], F.lit(False)),
    )
    rows = rows.withColumn("places", F.sort_array(F.transform(again, lambda w: w["place"])))
    repeated = F.coalesce(_repeated_words(F.col("places")), F.lit(0)).cast("bigint")
    return rows.withColumn("n_repeat_words", repeated).drop("placed", "places")


def judged(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The measures of every document, base_failed, failed_rules and kept.

    A document fails at once if it has under ten words or if over a fifth of its words are in
    repeated windows. Of the others, those that pass all rules are kept.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    broken = F.array_compact(F.array(*(F.when(~rule.passes(), rule.name) for rule in rules)))
    return (
        measured(documents)
        .withColumns({"base_failed": failed, "failed_rules": F.when(failed, F.array().cast("array<string>")).otherwise(broken)})
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document of the ``documents`` table."""
    return judged(spark.read.parquet(f"{data_dir}/documents.parquet"))
