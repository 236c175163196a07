import hashlib
from collections import Counter

import pytest

from shopflow.llm import fmindex, near, repeats, suffixes
from tests.llm.corpus import SCHEMA, WORD, corpus, fold


def shingles(text):
    words = WORD.findall(fold(text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(rows):
    """Least id reachable through links, by comparing all pairs."""
    sets = {r[0]: shingles(r[1]) for r in rows}
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b) and least[i] > least[j]:
                    least[i], changed = least[j], True
    return sets, least


@pytest.mark.parametrize("block", [1024, 3])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK", block)
    rows = corpus()
    sets, least = components(rows)
    got = near.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in got} == {(i, len(sets[i]), least[i], least[i] == i) for i in sets}
    kept = near.without_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert {r["doc_id"] for r in kept.collect()} == {i for i in sets if least[i] == i}
    assert kept.columns == ["doc_id", "text", "source", "n_words", "row"]


def test_missed_links_finds_links_and_leaves_unlike_documents(spark):
    """The last comparison alone: all documents of one key, none connected yet."""
    import pyarrow as pa

    rows = [r for r in corpus() if shingles(r[1])]
    batch = pa.RecordBatch.from_pydict({"doc_id": [r[0] for r in rows], "text": [r[1] for r in rows]})
    signed = pa.Table.from_batches(near._signatures(iter([batch])))
    bands = [[1, *b[1:]] for b in signed["bands"].to_pylist()]  # one key that all share
    n = len(rows)
    group = pa.RecordBatch.from_arrays(
        [pa.array([7] * n), pa.array([0] * n, pa.int32()), signed["doc_id"].combine_chunks(), signed["doc_id"].combine_chunks(),
         pa.array([1] * n), signed["bits"].combine_chunks(), pa.array(bands, pa.list_(pa.int64())), batch.column(1)],
        names=["group", "side", "src", "component", "key", "bits", "bands", "text"],
    )
    found = {tuple(r.values()) for b in near._missed_links(iter([group.slice(0, 5), group.slice(5)])) for r in b.to_pylist()}
    sets = {r[0]: shingles(r[1]) for r in rows}
    ids = [r[0] for r in rows]
    alike = {(a, b) for k, a in enumerate(ids) for b in ids[k + 1 :] if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert found == alike and len(alike) > 5


@pytest.mark.parametrize("crowded", [50_000, 2])
def test_repeated_bytes_match_every_window(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    rows = corpus()
    size = suffixes.MATCH_BYTES
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(t[i : i + size] for t in texts.values() for i in range(len(t) - size + 1))
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r["row"]["doc_id"]: r for r in suffixes.without_repeats(docs, batches=3).collect()}
    assert len(got) == len(rows)
    for i, text in texts.items():
        gone = {k + j for k in range(len(text) - size + 1) if seen[text[k : k + size]] > 1 for j in range(size)}
        kept = bytes(b for k, b in enumerate(text) if k not in gone)
        spans = sum(1 for k in gone if k - 1 not in gone)
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"], bytes(got[i]["kept"])) == (len(text), len(gone), spans, kept)
    cleaned = suffixes.cleaned_documents(docs)
    assert cleaned.columns == docs.columns
    assert all("�" not in r["text"] for r in cleaned.collect())


def test_later_batches_are_matched_against_stored_levels(spark):
    rows = corpus()
    size = suffixes.MATCH_BYTES
    texts = repeats.tagged_texts(spark.createDataFrame(rows, SCHEMA)).cache()
    levels, gone = [], {r[0]: set() for r in rows}
    for batch in range(4):
        family = suffixes.SuffixFamily(spark, levels)  # as another session would go on
        keys = family.add(texts.where(f"doc_id div 3 % 4 = {batch}"))
        so_far = {r[0]: (r[1] or "").encode() for r in rows if r[0] // 3 % 4 <= batch}
        for r in family.matches(texts.where(f"doc_id div 3 % 4 <= {batch}"), keys).collect():
            gone[r.doc_id].update(range(r.begin, r.end))
        seen = Counter(t[i : i + size] for t in so_far.values() for i in range(len(t) - size + 1))
        for i, t in so_far.items():
            assert gone[i] == {k + j for k in range(len(t) - size + 1) if seen[t[k : k + size]] > 1 for j in range(size)}
        levels = family.levels
    assert [generation for generation, _ in levels] == [1, 0, 0]
    merged = spark.read.parquet(levels[0][1])
    assert {"key", "doc_id", "place"} <= set(merged.columns) and merged.count() > 0


def test_keys_begin_with_bytes_of_their_window(spark):
    rows = corpus()
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    found = repeats.window_runs(repeats.tagged_texts(spark.createDataFrame(rows, SCHEMA)), suffixes.BYTES).where("place >= 0").collect()
    assert len(found) > 100
    for r in found:
        head = ((r.key >> 32) + (1 << 31)).to_bytes(4, "big")
        start = r.place >> 8 & (1 << 40) - 1
        assert head in texts[r.doc_id][start : start + suffixes.MATCH_BYTES]


@pytest.mark.parametrize("crowded", [50_000, 2])
def test_earlier_passages_match_every_window(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    rows = corpus()
    got = {r["doc_id"]: r for r in fmindex.without_earlier_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    seen = set()
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept"]) == (len(words), len(gone), kept)


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text, "s", "", ""), (4, text, "s", "", ""), (4, text, "s", "", ""), (9, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted((r["doc_id"] or -1, r["kept"]) for r in near.near_duplicates(docs).collect()) == [(-1, True), (4, True), (4, True), (9, True)]
    removed = [(r["row"]["doc_id"], r["n_removed"]) for r in suffixes.without_repeats(docs).collect()]
    assert sorted(removed, key=str) == [(4, len(text)), (4, len(text)), (9, 0), (None, len(text))]
    assert sorted((r["doc_id"] or -1, r["n_removed"]) for r in fmindex.without_earlier_passages(docs).collect()) == [(-1, 0), (4, 60), (4, 60), (9, 0)]
    for job in (near.near_duplicates, suffixes.without_repeats, fmindex.without_earlier_passages):
        assert job(docs.limit(0)).count() == 0


def test_index_finds_every_pattern():
    import numpy as np

    text = np.random.default_rng(3).integers(1, 6, 400)
    index = fmindex.FmIndex(np.append(text, np.zeros(40, np.int64)), 6, 20)
    for start, length in ((0, 3), (17, 8), (90, 20), (250, 1)):
        pattern = text[start : start + length]
        low, high = np.array([0]), np.array([440])
        for symbol in pattern[::-1]:
            low, high = index.extend(np.array([symbol]), low, high)
        places = {i for i in range(441 - length) if (np.append(text, np.zeros(40, int))[i : i + length] == pattern).all()}
        assert set(index.rows[low[0] : high[0]].tolist()) == places


def test_digest_of_kept_text(spark, tmp_path):
    spark.createDataFrame(corpus(), SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    row = next(r for r in fmindex.earlier_passages_job(spark, str(tmp_path)).collect() if r["n_words"] == 0)
    assert row["kept_sha256"] == hashlib.sha256(b"").hexdigest()
