"""Quality rules for documents, applied as a short-circuit cascade.

A rule is a name and a condition under which a document is rejected.  ``order_rules`` measures
on a sample how long each rule takes and how many documents it rejects, and puts the rules with
the most rejections per second first.  ``rejected_by`` then tries them in that order and stops
at the first that rejects, so costly rules only see what cheap ones let through.  The order
changes the work, never which documents are kept.

Everything is built from column expressions; no Python runs on the executors.  A word is a run
of characters other than space, tab, newline, vertical tab, form feed and carriage return.  A
null text has no words.  Rows are judged one by one, so repeated rows get equal results and
columns beside the text do not matter.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACES = "[\\x20\\x09-\\x0D]+"
REPEAT_WINDOW = 8
#: Fewer repeated lines than this, such as a heading or a refrain, are no boilerplate list.
LEAST_REPEATED_LINES = 3


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it several times in ``body``."""
    return F.transform(F.array(value), body).getItem(0)


def words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), _SPACES), lambda w: w != "")


def symbol_count(text: Column) -> Column:
    """Characters of ``#*$%&|<>``."""
    return F.char_length(F.regexp_replace(F.coalesce(text, F.lit("")), "[^#*$%&|<>]+", "")).cast("long")


def capital_count(text: Column) -> Column:
    return F.char_length(F.regexp_replace(F.coalesce(text, F.lit("")), "[^A-Z]+", "")).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(
        F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")
    )
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(word_list: Column) -> Column:
    """Words that lie in an 8-word window found at least twice in the text."""

    def covered(windows: Column) -> Column:
        """Sort the windows by hash, take those equal to a neighbour, and measure their union."""
        ranked = F.array_sort(
            F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        )
        twice = let(
            ranked,
            lambda r: F.filter(
                r,
                lambda e, i: F.coalesce(F.get(r, i - 1)["h"] == e["h"], F.lit(False))
                | F.coalesce(F.get(r, i + 1)["h"] == e["h"], F.lit(False)),
            ),
        )
        starts = F.array_sort(F.transform(twice, lambda e: e["i"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, s: F.struct(
                (a["n"] + F.lit(REPEAT_WINDOW) - F.greatest(F.lit(0), a["end"] - s)).alias("n"),
                (s + F.lit(REPEAT_WINDOW)).alias("end"),
            ),
            lambda a: a["n"],
        )

    def count(w: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(1), F.size(w) - (REPEAT_WINDOW - 1)),
            lambda i: F.xxhash64(F.slice(w, i, REPEAT_WINDOW)),
        )
        return F.when(
            F.size(w) > REPEAT_WINDOW,
            let(
                windows,
                lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)),
            ),
        ).otherwise(F.lit(0))

    return let(word_list, count).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars (characters in words), n_symbols, n_dup_lines and n_repeat_words."""
    t = F.col(text)
    counted = let(
        words(t),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )
    return docs.withColumn("_words", counted).withColumns(
        {
            "n_words": F.col("_words.n_words"),
            "word_chars": F.col("_words.word_chars"),
            "n_symbols": symbol_count(t),
            "n_dup_lines": repeated_lines(t),
            "n_repeat_words": F.col("_words.n_repeat_words"),
        }
    ).drop("_words")


@dataclass(frozen=True)
class Rule:
    """``rejects`` takes the text column and gives the condition for rejecting a document."""

    name: str
    rejects: Callable[[Column], Column]


#: The two rules every corpus needs: enough words, and not mostly repetition.
BASE_RULES = (
    Rule("few_words", lambda t: F.size(words(t)) < 20),
    Rule(
        "repetitive",
        lambda t: let(words(t), lambda w: repeated_words(w) * 100 > F.size(w).cast("long") * 30),
    ),
)

#: Rules for markup residue, shouting, boilerplate lists and text that is not made of words.
STYLE_RULES = (
    Rule("symbols", lambda t: symbol_count(t) * 5 > F.size(words(t))),
    Rule("capitals", lambda t: capital_count(t) * 10 > F.char_length(t).cast("long") * 4),
    Rule(
        "repeated_lines",
        lambda t: let(
            repeated_lines(t),
            lambda n: (n >= LEAST_REPEATED_LINES) & (n * 10 > F.size(F.split(t, "\n")) * 3),
        ),
    ),
    Rule(
        "word_length",
        lambda t: let(
            words(t),
            lambda w: ~F.char_length(F.array_join(w, "")).between(F.size(w) * 2, F.size(w).cast("long") * 20),
        ),
    ),
)


def order_rules(
    docs: DataFrame, rules: Sequence[Rule], text: str = "text", sample_rows: int = 2000
) -> list[Rule]:
    """Rules in order of documents rejected per second, measured on about ``sample_rows`` rows.

    A rule that rejects nothing in the sample comes last, the cheapest of those first."""
    total = docs.count()
    if not total:
        return list(rules)
    sample = docs.select(F.col(text).alias("_t")).sample(min(1.0, sample_rows / total), seed=7).persist()
    try:
        sample.count()
        measured = []
        for rule in rules:
            seconds = []
            for _ in range(2):  # the first run also compiles the expression
                began = time.perf_counter()
                rejected = sample.agg(F.count_if(F.coalesce(rule.rejects(F.col("_t")), F.lit(False)))).first()[0]
                seconds.append(time.perf_counter() - began)
            measured.append((-rejected / min(seconds), min(seconds), rule.name, rule))
    finally:
        sample.unpersist()
    return [m[-1] for m in sorted(measured, key=lambda m: m[:3])]


def rejected_by(text: Column, rules: Sequence[Rule]) -> Column:
    """Name of the first of the ordered ``rules`` that rejects the text; null if none does."""
    out = None
    for rule in rules:
        condition = F.coalesce(rule.rejects(text), F.lit(False))
        out = F.when(condition, rule.name) if out is None else out.when(condition, rule.name)
    return out if out is not None else F.lit(None).cast("string")


def good_documents(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + STYLE_RULES) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns."""
    return docs.where(rejected_by(F.col("text"), order_rules(docs, rules)).isNull())


def document_quality(docs: DataFrame) -> DataFrame:
    """Measures and verdict for every document: ``base_failed`` by the two base rules, ``kept``
    if the style rules reject it neither."""
    judged = measure(docs.select("doc_id", "text")).withColumn(
        "base_failed", (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
    )
    style = rejected_by(F.col("text"), order_rules(docs, STYLE_RULES))
    return judged.withColumn("kept", ~F.col("base_failed") & style.isNull()).drop("text")


def document_quality_job(spark, folder: str) -> DataFrame:
    return document_quality(spark.read.parquet(f"{folder}/documents.parquet"))
