"""Licence notices in documents, found through a positional index of rare words.

Notices are templates of words.  Their words' document frequencies are counted over the whole
corpus, and each template is indexed by its rarest words with their positions.  A document's
occurrences of indexed words vote for where a template would start; the template is compared
there word by word, weighted by inverse document frequency, and counts if enough of the weight
agrees and the notice's key phrase stands in the document.  Three plain phrases also label a
document on their own.

Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.  A null text
has no words.  Rows are scanned one by one, so repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.bytetext import text_chunks, word_hashes, word_spans

_byte = np.arange(256)
_SEPARATORS = ~((_byte >= 0x30) & (_byte <= 0x39) | (((_byte | 0x20) >= 0x61) & ((_byte | 0x20) <= 0x7A) & (_byte < 0x80)) | (_byte >= 0x80))

#: Phrases that label a document wherever they stand.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices by label: the usual wording, and the phrase that must stand in the document.
NOTICES = (
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    ("apache", "licensed under the apache license version 2 0", "apache license version 2"),
    ("gpl", "licensed under the gnu general public license version 3", "gnu general public license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation", "lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license as published by the free software foundation", "affero general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "permission to use copy modify"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4"),
)
#: Short identifiers as they follow "SPDX-License-Identifier:" in source files, by label.
IDENTIFIERS = {
    "mit": ("MIT",),
    "apache": ("Apache-2.0",),
    "gpl": ("GPL-2.0", "GPL-3.0"),
    "lgpl": ("LGPL-2.1", "LGPL-3.0"),
    "agpl": ("AGPL-3.0",),
    "bsd": ("BSD-2-Clause", "BSD-3-Clause"),
    "isc": ("ISC",),
    "mpl": ("MPL-2.0",),
    "cc-by": ("CC-BY-4.0",),
    "cc-by-sa": ("CC-BY-SA-4.0",),
    "cc-by-nc": ("CC-BY-NC-4.0",),
}
_LINES = [(label, f"SPDX-License-Identifier: {name}") for label, names in IDENTIFIERS.items() for name in names]
#: All templates; an identifier's line has to stand in the document as a whole.
TEMPLATES = (*NOTICES, *((label, line, line) for label, line in _LINES))
#: Words by which a template is indexed, and the share of its weight that has to agree.
RARE_WORDS, LEAST_SHARE = 4, 0.6
_SCAN_SCHEMA = "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"


def _hashed(phrase: str) -> np.ndarray:
    data = np.frombuffer(phrase.encode(), np.uint8)
    starts, ends, _ = word_spans(data, np.array([0, len(data)]), _SEPARATORS)
    return word_hashes(data, starts, ends, fold_case=True)


def _phrase_starts(words: np.ndarray, document: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the phrase's words stand one after another within one document."""
    found = np.flatnonzero(words[: max(0, len(words) - len(phrase) + 1)] == phrase[0])
    for k, word in enumerate(phrase[1:].tolist(), 1):
        found = found[words[found + k] == np.uint64(word)]
    return found[document[found] == document[found + len(phrase) - 1]]


def _chunk_words(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    for first, last, data, offsets in text_chunks(column):
        starts, ends, at = word_spans(data, offsets, _SEPARATORS)
        yield first, last, word_hashes(data, starts, ends, fold_case=True), at, np.repeat(np.arange(last - first), np.diff(at))


def word_weights(docs: DataFrame) -> dict[int, float]:
    """Inverse document frequency of every template word, from all documents."""
    vocabulary = np.unique(np.concatenate([_hashed(text) for _, text, _ in TEMPLATES]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(len(vocabulary), np.int64), 0
        for batch in batches:
            for first, last, words, _, document in _chunk_words(batch.column(0)):
                place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                known = vocabulary[place] == words
                pairs = np.unique(document[known] * len(vocabulary) + place[known])
                seen += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
                total += last - first
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(vocabulary) + 1)), pa.array(np.append(seen, total))], names=["word", "n"]
        )

    counts = docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    n = {r["word"]: r["n"] for r in counts.collect()}
    total = n.get(len(vocabulary), 0)
    return {int(w): float(np.log((total + 1) / (n.get(i, 0) + 0.5))) + 1e-6 for i, w in enumerate(vocabulary)}


def scan_licences(docs: DataFrame) -> DataFrame:
    """Add to doc_id: n_words, n_base (places of base phrases), first_word and last_word (their
    least and greatest start), base_labels, labels and score (share of the best notice's weight
    that agrees; a base phrase alone counts half)."""
    weights = word_weights(docs)
    base = [(_hashed(phrase), label) for phrase, label in BASE_PHRASES.items()]
    templates = []
    postings: dict[int, list[tuple[int, int]]] = {}
    for t, (label, text, key) in enumerate(TEMPLATES):
        words = _hashed(text)
        weight = np.array([max(0.0, weights[int(w)]) for w in words])
        templates.append((label, words, weight, _hashed(key)))
        for q in np.argsort(-weight, kind="stable")[:RARE_WORDS].tolist():
            postings.setdefault(int(words[q]), []).append((t, q))
    indexed = np.array(sorted(postings), np.uint64)

    def notices(words: np.ndarray, hits: list[int]) -> dict[str, float]:
        """Labels of one document from the places of its indexed words."""
        starts = {(t, p - q) for p in hits for t, q in postings[int(words[p])]}
        found: dict[str, float] = {}
        for t, start in starts:
            label, template, weight, key = templates[t]
            a, b = max(0, start), min(len(words), start + len(template))
            agree = words[a:b] == template[a - start : b - start]
            share = float(weight[a - start : b - start][agree].sum() / weight.sum())
            if share >= LEAST_SHARE and share > found.get(label, 0.0):
                if len(_phrase_starts(words, np.zeros(len(words), np.int8), key)):
                    found[label] = min(1.0, share)
        return found

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words, at, document in _chunk_words(batch.column(1)):
                n = last - first
                places, labels = [], [set() for _ in range(n)]
                for phrase, label in base:
                    found = _phrase_starts(words, document, phrase)
                    places.append(found)
                    for i in np.unique(document[found]).tolist():
                        labels[i].add(label)
                found = np.sort(np.concatenate(places))
                counts = np.bincount(document[found], minlength=n)
                low, high = np.full(n, -1), np.full(n, -1)
                low[document[found[::-1]]] = found[::-1]
                high[document[found]] = found
                scores = np.where(counts > 0, 0.5, 0.0)
                both = [set(x) for x in labels]
                hits = np.flatnonzero(np.isin(words, indexed))
                owner = document[hits]
                for i in np.unique(owner).tolist():
                    own = hits[np.searchsorted(owner, i) : np.searchsorted(owner, i, "right")]
                    more = notices(words[at[i] : at[i + 1]], (own - at[i]).tolist())
                    both[i] |= more.keys()
                    scores[i] = max([scores[i], *more.values()])
                none = counts == 0
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, n),
                        pa.array(np.diff(at)),
                        pa.array(counts),
                        pa.array(low - at[:-1], mask=none),
                        pa.array(high - at[:-1], mask=none),
                        pa.array([",".join(sorted(x)) for x in labels]),
                        pa.array([",".join(sorted(x)) for x in both]),
                        pa.array(scores),
                    ],
                    names=["doc_id", *(c.split()[0] for c in _SCAN_SCHEMA.split(", "))],
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(scan, f"doc_id bigint, {_SCAN_SCHEMA}")


def licence_scan_job(spark, folder: str) -> DataFrame:
    return scan_licences(spark.read.parquet(f"{folder}/documents.parquet"))
