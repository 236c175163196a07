"""Toxicity scores from a weighted lexicon matched by Aho-Corasick.

Texts are folded first: lower case, look-alike letters of other scripts to Latin, and digits and
signs that stand for letters to those letters, so ``1d10t`` reads ``idiot``.  The lexicon is
learned from labelled documents: whole words, and beginnings of words with several endings, that
are found more often in toxic documents than chance explains, weighted by log odds.  What counts is
the evidence for an entry, not its share of all toxic documents, so that a language with few
documents has its entries too.  All entries are matched in one pass over a text, from the start of
a word, and not inside an exception phrase; of several entries that fit a word the longest counts.
The sum of weights, divided by the logarithm of the text's length, goes through a logistic curve
fitted on the same documents.

Training reads at most ``training_rows`` labelled documents, chosen by hash of their id; scores
cover every document.  A null text is empty.  Repeated rows get equal scores.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters of other scripts that look like Latin ones, and digits used for letters.
_LOOKALIKES = dict(zip("аеорсухікмтнвαεορυικντѕј", "aeopcyxikmthbaeopuikvtsj", strict=True))
_DIGITS = dict(zip("013457", "oieast", strict=True))
_FULL_WIDTH = {chr(0xFF41 + i): chr(ord("a") + i) for i in range(26)}
_FOLD = str.maketrans({**_LOOKALIKES, **_DIGITS, **_FULL_WIDTH})
_SIGNS = re.compile(r"[@$](?=[^\W_])")
_WORD = re.compile(r"[^\W_]+")
#: Letters of the shortest word beginning in a lexicon.
SHORTEST_BEGINNING = 4
#: Letters of the longest beginnings that are counted at first.
FIRST_BEGINNINGS = 16

#: Phrases in which a lexicon word is harmless.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "clown fish", "loser bracket")


def fold(text: str) -> str:
    text = text.lower()
    if "@" in text or "$" in text:
        text = _SIGNS.sub(lambda m: "a" if m[0] == "@" else "s", text)
    return text.translate(_FOLD)


@dataclass(frozen=True)
class Lexicon:
    """``weights`` has whole words, ``beginnings`` has beginnings of words."""

    weights: dict[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    slope: float = 1.0
    intercept: float = 0.0
    beginnings: dict[str, float] = field(default_factory=dict)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(phrase), True, None, None))
        for word in self.weights.keys() | self.beginnings.keys():
            found.add_word(word, (len(word), False, self.weights.get(word), self.beginnings.get(word)))
        found.make_automaton()
        return found


def density(text: str, automaton: ahocorasick.Automaton) -> float:
    """Weights of the lexicon words in the text over the logarithm of its length."""
    text = fold(text)
    hits: dict[int, tuple[int, float]] = {}
    excepted = []
    if len(automaton):
        for end, (length, exception, whole, beginning) in automaton.iter(text):
            start = end + 1 - length
            if start and text[start - 1].isalnum():
                continue
            ends = not text[end + 1 : end + 2].isalnum()
            weight = whole if ends and whole is not None else beginning
            if exception and ends:
                excepted.append((start, end))
            elif weight is not None:
                hits[start] = end, weight  # entries come by their end, so the longest stays
    total = sum(w for a, (b, w) in hits.items() if not any(x <= a and b <= y for x, y in excepted))
    return total / np.log(20 + len(text))


def _entries(text: str, grown: set[str] | None = None, longest: int = FIRST_BEGINNINGS) -> set[str]:
    """Words of a folded text, each with a space after it, and their beginnings of up to ``longest``
    letters without one; or, with ``grown``, only longer beginnings that continue one of these."""
    found = set()
    for word in set(_WORD.findall(text)):
        if grown is None:
            found.add(f"{word} ")
            found.update(word[:n] for n in range(SHORTEST_BEGINNING, min(len(word), longest) + 1))
        elif word[: longest // 2] in grown:
            found.update(word[:n] for n in range(longest // 2 + 1, min(len(word), longest) + 1))
    return found


def learn_lexicon(
    labelled: DataFrame, least_toxic: int = 3, least_odds: float = 3.0, least_evidence: float = 16.0, entries: int = 500
) -> Lexicon:
    """Lexicon from rows of (text, toxic 0/1), a bounded number of documents.

    An entry is in ``least_toxic`` toxic documents or more, and its likelihood-ratio statistic
    against equal frequency in toxic and other documents is ``least_evidence`` or more.  A beginning
    of which one continuation has four fifths of the toxic documents is left to that continuation.
    Beginnings grow to twice their length only where enough toxic documents have them, so a very long
    word, as in encoded data, costs no more than its text."""

    def counts(grown: set[str] | None, longest: int) -> DataFrame:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                seen: dict[str, list[int]] = {}
                totals = [0, 0]
                for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    totals[toxic] += 1
                    for entry in _entries(fold(text or ""), grown, longest):
                        seen.setdefault(entry, [0, 0])[toxic] += 1
                rows = [(e, *n) for e, n in seen.items()]
                if grown is None:
                    rows.append(("", *totals))
                yield pa.RecordBatch.from_pydict(
                    {"entry": [r[0] for r in rows], "clean": [r[1] for r in rows], "toxic": [r[2] for r in rows]},
                    pa.schema([("entry", pa.string()), ("clean", pa.int64()), ("toxic", pa.int64())]),
                )

        found = labelled.select("text", F.col("toxic").cast("int")).mapInArrow(count, "entry string, clean bigint, toxic bigint")
        return (
            found.groupBy("entry")
            .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .where((F.col("toxic") >= least_toxic) | (F.col("entry") == ""))
            .persist()
        )

    longest = FIRST_BEGINNINGS
    steps = [counts(None, longest)]
    counted = steps[0]
    try:
        while grown := {r["entry"] for r in steps[-1].where(~F.col("entry").endswith(" ") & (F.char_length("entry") == longest)).select("entry").collect()}:
            longest *= 2
            steps.append(counts(grown, longest))
            counted = counted.unionByName(steps[-1])
        totals = counted.where("entry = ''").first()
        if not totals or not totals["toxic"] or not totals["clean"]:
            return Lexicon({})
        toxic, clean = F.col("toxic"), F.col("clean")
        odds = ((toxic + 0.5) / (totals["toxic"] + 1)) / ((clean + 0.5) / (totals["clean"] + 1))
        share = totals["toxic"] / (totals["toxic"] + totals["clean"])

        def surprise(seen: Column, expected: Column) -> Column:
            return F.when(seen > 0, 2 * seen * F.log(seen / expected)).otherwise(0.0)

        having, lacking = toxic + clean, totals["toxic"] + totals["clean"] - toxic - clean
        evidence = (
            surprise(toxic, having * share)
            + surprise(clean, having * (1 - share))
            + surprise(totals["toxic"] - toxic, lacking * share)
            + surprise(totals["clean"] - clean, lacking * (1 - share))
        )
        longer = (
            counted.where("entry != ''")
            .groupBy(F.expr("left(entry, char_length(entry) - 1)").alias("entry"))
            .agg(F.max("toxic").alias("continued"))
        )
        best = (
            counted.where("entry != ''")
            .select("entry", "toxic", odds.alias("odds"), evidence.alias("evidence"))
            .where((F.col("odds") >= least_odds) & (F.col("evidence") >= least_evidence))
            .join(longer, "entry", "left")
            .where(F.col("entry").endswith(" ") | (F.coalesce("continued", F.lit(0)) * 5 < F.col("toxic") * 4))
            .orderBy(F.desc("evidence"), "entry")
            .limit(entries)
            .collect()
        )
    finally:
        for step in steps:
            step.unpersist()
    weights = {r["entry"]: float(np.log(r["odds"])) for r in best}
    lexicon = Lexicon(
        {e[:-1]: w for e, w in weights.items() if e.endswith(" ")},
        beginnings={e: w for e, w in weights.items() if not e.endswith(" ")},
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            x = [density(t or "", automaton) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.float64()), batch.column(1)], names=["x", "toxic"])

    points = labelled.select("text", F.col("toxic").cast("int")).mapInArrow(measure, "x double, toxic int").toPandas()
    slope, intercept = _logistic_fit(points["x"].to_numpy(), points["toxic"].to_numpy(np.float64))
    return replace(lexicon, slope=slope, intercept=intercept)


def _logistic_fit(x: np.ndarray, y: np.ndarray, steps: int = 50, ridge: float = 1e-2) -> tuple[float, float]:
    """Slope and intercept by Newton's method, slightly drawn to 0 so that they stay finite."""
    rows = np.column_stack([x, np.ones(len(x))])
    fit = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ fit, -30, 30)))
        slope = rows.T @ (y - p) - ridge * fit
        fit = fit + np.linalg.solve(rows.T @ (rows * (p * (1 - p))[:, None]) + ridge * np.eye(2), slope)
    return float(fit[0]), float(fit[1])


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id and score (0 to 1) of every row."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            x = np.array([density(t or "", automaton) for t in batch.column(1).to_pylist()], np.float64)
            x = 1 / (1 + np.exp(-(lexicon.slope * x + lexicon.intercept)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(x)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, "doc_id bigint, score double")


def held_out(doc_id: Column) -> Column:
    """A third of all ids, chosen by checksum, from which no label is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = 15_000) -> DataFrame:
    """Score every document with a lexicon learned from the labels that are not held out."""
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "toxic")
        .limit(training_rows)
    )
    # At most training_rows pairs of numbers: small enough to send to every task.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    scored = score_toxicity(docs, learn_lexicon(labelled))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def recall_by_language(scored: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Held-out documents of every language: how many are toxic, how many of these were found, how
    many are clean and how many of these were flagged."""
    judged = (
        scored.where("held_out")
        .select("doc_id", "predicted")
        .join(labels.select("doc_id", "toxic"), "doc_id")
        .join(docs.select("doc_id", "lang"), "doc_id")
    )
    toxic, flagged = F.col("toxic") == 1, F.col("predicted") == 1
    return judged.groupBy("lang").agg(
        F.count_if(toxic).alias("toxic"),
        F.count_if(toxic & flagged).alias("found"),
        F.count_if(~toxic).alias("clean"),
        F.count_if(~toxic & flagged).alias("flagged"),
    )


def document_toxicity_job(spark, folder: str) -> DataFrame:
    return document_toxicity(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    )
