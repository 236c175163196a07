import random

import numpy as np
import tiktoken

from shopflow.llm import merges

PARTS = ["a", "e", "th", "in", " ", "  ", "\n", " \n ", "é", "ñ", "🤗", "1", "23", "'s", "'", ".", "-", "\t", "\x1c", "　", "\x85", "漢", "ß", "QU", "<|endoftext|>"]


def reference():
    return tiktoken.Encoding("own", pat_str=merges.SPLIT_PATTERN, mergeable_ranks=merges.read_ranks(), special_tokens={})


def mixed_texts(n):
    rng = random.Random(3)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 50))) for _ in range(n)]
    return texts + [None, "", " ", "a " * 50, "a" * 5000, "ab" * 3001, " " * 999, "".join(rng.choice("aeinrst") for _ in range(20_000))]


def test_texts_get_the_ids_that_merging_one_by_one_gives():
    coder, texts, plain = merges.MergeReplay(merges.read_ranks()), mixed_texts(3000), reference()
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(text or ""), text


def test_stretches_and_long_texts_change_nothing(monkeypatch):
    texts = mixed_texts(300)
    whole = list(merges.MergeReplay(merges.read_ranks()).encode(texts))
    monkeypatch.setattr(merges, "STRETCH", 7)
    monkeypatch.setattr(merges, "REMEMBERED", 1000)
    assert list(merges.MergeReplay(merges.read_ranks()).encode(texts)) == whole
    monkeypatch.setattr(merges, "LONG_TEXT", 10)
    assert list(merges.MergeReplay(merges.read_ranks()).encode(texts)) == whole


def test_a_token_may_merge_below_its_own_rank():
    """In this made-up vocabulary 'ab' + 'c' merges before 'ab' itself, so places must wait."""
    ranks = {bytes([i]): i + 10 for i in range(256)} | {b"ab": 400, b"abc": 5, b"ca": 300, b"abab": 399}
    plain = tiktoken.Encoding("own", pat_str=merges.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["abcabc", "ababcab", "cabcab", "abababab", "aabbccabca"]
    for text, ids in zip(texts, merges.MergeReplay(ranks).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(text), text


def test_documents_round_trip(spark):
    texts = mixed_texts(40)
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "again")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    got = merges.decode_ids(merges.encode_texts(docs)).collect()
    assert sorted((r.doc_id, bytes(r.decoded)) for r in got) == sorted((i, (t or "").encode()) for i, t, _ in rows)
    assert sorted(map(tuple, merges.encode_texts(docs, read_back=True).collect())) == sorted(map(tuple, got))
    assert merges.decode_ids(merges.encode_texts(docs.limit(0))).count() == 0
