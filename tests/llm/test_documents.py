import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shopflow.llm import fingerprints, licences, mixing, packing, quality, toxicity
from shopflow.llm.storage import stored
from tests.llm.corpus import SCHEMA, WORD, corpus


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA)


def test_quality_measures(spark, docs):
    got = {r["doc_id"]: r for r in quality.document_quality(docs).collect()}
    for i, text, *_ in corpus():
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        again = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert (r.n_symbols, r.n_dup_lines) == (sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))
    assert {r["doc_id"] for r in quality.good_documents(docs).collect()} == {i for i, r in got.items() if r.kept}
    assert quality.document_quality(docs.limit(0)).count() == 0


def test_one_repeated_line_does_not_reject_a_short_text(spark):
    long_line = " ".join(f"word{i}" for i in range(40))
    texts = [f"All rights reserved.\n{long_line}\nAll rights reserved.", f"{long_line}\n" + "Read more\n" * 6]
    judged = quality.document_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert {r.doc_id: (r.n_dup_lines, r.kept) for r in judged.collect()} == {0: (1, True), 1: (5, False)}


def test_rules_that_reject_most_for_their_cost_come_first(spark):
    texts = spark.createDataFrame([("### " * 30,), ("plain words here " * 30,)] * 50, "text string")
    rules = [quality.Rule("never", lambda t: t == "no such text"), *[r for r in quality.STYLE_RULES if r.name == "symbols"]]
    assert [r.name for r in quality.order_rules(texts, rules)] == ["symbols", "never"]


def test_packing_is_an_exact_round_trip(spark, docs):
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(dict), defaultdict(dict)
    for r in packing.pack_documents(docs).collect():
        pieces[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4")
        sequences[r.sequence_id][r.offset] = r.length
    for i, text, *_ in corpus():
        joined, expected = [], [*coder.encode(text or "", add_special_tokens=False).ids, 0]
        for start, ids in sorted(pieces[i].items()):
            assert start == len(joined)
            joined.extend(ids.tolist())
        assert joined == expected
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts.items()):
            assert offset == end
            end += length
        assert end <= 1024 and end & (end - 1) == 0


def test_special_tokens_in_a_text_have_their_own_id(spark):
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    end = "<|endoftext|>"
    texts = [f"a{end}b", f"one {end} two.", f"{end}{end}", f"ends <|endo", "ftext|> begins", f"é{end}ñ <|end", end[:-1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    found = defaultdict(list)
    for r in packing.pack_documents(docs).orderBy("doc_id", "start").collect():
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert found[0] == [64, 50256, 65, 0]
    assert dict(found) == {i: [*coder.encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}


def test_packer_keeps_all_three_limits():
    limits = packing.Limits(tokens=64, segments=3, loss_tokens=40)
    packer = packing.Packer(limits)
    rng = np.random.default_rng(1)
    sizes = [(int(n), int(rng.integers(0, n))) for n in rng.integers(1, 150, 900)]
    for i, (tokens, prompt) in enumerate(sizes):
        packer.add(i, tokens, prompt)
    packer.finish()
    held = defaultdict(lambda: [0, 0, 0])
    covered = Counter()
    for example, start, length, sequence, _ in packer.placed:
        loss = max(0, start + length - max(start, sizes[example][1]))
        held[sequence] = [a + b for a, b in zip(held[sequence], (length, 1, loss))]
        covered[example] += length
    assert covered == Counter({i: n for i, (n, _) in enumerate(sizes)})
    assert all(t <= 64 and s <= 3 and x <= 40 for t, s, x in held.values())


def test_packing_examples_with_prompts_keeps_the_loss_limit(spark):
    # Made-up prompts and answers.
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [(i, "Où est-ce ? 😀 " * (i % 9), " the answer is here" * (i % 7)) for i in range(200)] + [(200, None, "")]
    examples = [(i, None if p is None else p + a, None if p is None else len(p)) for i, p, a in rows]
    limits = packing.Limits(tokens=128, segments=8, loss_tokens=40)
    docs = spark.createDataFrame(examples, "doc_id bigint, text string, prompt_length int")
    loss, held, ids = Counter(), Counter(), defaultdict(list)
    for r in sorted(packing.pack_documents(docs, limits, prompt="prompt_length").collect(), key=lambda r: r.start):
        loss[r.doc_id] += r.loss_tokens
        held[r.sequence_id] += r.loss_tokens
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    for i, prompt, answer in rows:
        first, second = (coder.encode(x or "", add_special_tokens=False).ids for x in (prompt, answer))
        assert ids[i] == [*first, *second, 0] and loss[i] == len(second) + 1
    assert max(held.values()) <= 40


def test_mixing_stays_within_a_block_of_the_weights(spark):
    quotas = {"a": 500, "b": 333, "c": 150, "d": 17}
    slots = mixing.fair_slots(quotas)
    order = [s for _, s in sorted((t, s) for s, ts in slots.items() for t in ts)]
    done = Counter()
    for t, s in enumerate(order, 1):
        done[s] += 1
        assert all(abs(done[x] - q * t / 1000) < 1 for x, q in quotas.items())
    rows = [(i, "abc"[min(2, i % 5)]) for i in range(4000)] + [(None, None), (7, "a"), (7, "a")]
    mixed = mixing.interleave(spark.createDataFrame(rows, "doc_id bigint, source string"), {"a": 0.2, "b": 0.2, "c": 0.6}, block_rows=4)
    got = mixed.orderBy("position").collect()
    assert Counter((r.doc_id, r.source) for r in got) == Counter(rows) and len({r.position for r in got}) == len(rows)
    assert abs(sum(r.source == "a" for r in got[:2000]) - 400) <= 8


def test_mixing_keeps_columns_with_clashing_names(spark):
    rows = [(i, f"s{i % 2}", 7, "k", 1, "c", "d") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, position int, _key string, _row int, _cell string, `a.b` string")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == ["doc_id", "source", "_key", "_row", "_cell", "a.b", "position"]
    assert mixed.select("position").distinct().count() == 20
    assert {tuple(r)[2:6] for r in mixed.collect()} == {("k", 1, "c", "d")}


def test_packed_sequences_follow_the_mixed_order(spark):
    # The large source is left alone at the end of the schedule, and its files are the largest.
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(map(str, rng.integers(0, 10**6, 20))), "large") for i in range(8000)]
    rows += [(8000 + i, "the same words again and again " * 10, f"small {i % 2}") for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    small = {i for i, _, source in rows if source != "large"}
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        mixed = stored(corpus_pipeline.mixed_documents(spark, docs, ""), "mixed")
        pieces = corpus_pipeline.packed_sequences(spark, mixed, "").select("doc_id", "start", "sequence_id").collect()
        in_order = [r.doc_id for r in mixed.orderBy("position").select("doc_id").collect()]
    finally:
        spark.conf.set(setting, before)
    packed = [r.doc_id for r in sorted(pieces, key=lambda r: r.sequence_id) if r.start == 0]
    assert sorted(packed) == sorted(in_order) == list(range(len(rows)))
    for at in range(0, len(rows), 1200):
        shares = [sum(i in small for i in ids[at : at + 1200]) / 1200 for ids in (packed, in_order)]
        assert abs(shares[0] - shares[1]) < 0.1


def test_fingerprints_survive_edits(spark, docs):
    rng = np.random.default_rng(2)
    text = " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(400))
    other = " ".join("".join(rng.choice(list("ijklmnop"), 5)) for _ in range(400))
    rows = [(1, text, text), (2, text, text[:1800] + "changed" + text[1850:]), (3, text, other), (4, None, "")]
    df = fingerprints.with_fingerprints(spark.createDataFrame(rows, "doc_id bigint, a string, b string"), [("a", "x"), ("b", "y")])
    from pyspark.sql import functions as F

    near = {r["doc_id"]: r["n"] for r in df.select("doc_id", fingerprints.likeness(F.col("x"), F.col("y")).alias("n")).collect()}
    assert near[1] == 1.0 and 0.8 < near[2] < 1.0 and near[3] < 0.3 and near[4] == 1.0


def test_licence_notices(spark):
    rows = [
        (1, "x y z Released under the MIT License. Apache\nLicense"),
        (2, "Licensed under CC BY-NC 4.0."),
        (3, "the work of the people in the city"),
        (4, None),
        (5, "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ]
    got = {r.doc_id: r for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert tuple(got[1])[1:7] == (10, 2, 6, 8, "apache,mit", "apache,mit")
    assert (got[2].labels, got[2].n_base, got[2].first_word) == ("cc-by-nc", 0, None)
    assert (got[3].labels, got[3].score, got[4].n_words) == ("", 0.0, 0)
    assert got[5].labels == "bsd"


def test_identifier_lines_name_their_licence(spark):
    # Source files made up for the test; the last ones name no licence.
    names = [(label, name) for label, group in licences.IDENTIFIERS.items() for name in group]
    texts = [f"// SPDX-License-Identifier: {name}\nint main() {{ return {i}; }}" for i, (_, name) in enumerate(names)]
    texts += ["# spdx-license-identifier: GPL-2.0-or-later", "SPDX-License-Identifier: Proprietary", "the identifier of MIT", None]
    expected = [label for label, _ in names] + ["gpl", "", "", ""]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id bigint, text string")
    got = [(r.doc_id, r.labels, r.n_base) for r in licences.scan_licences(docs).collect()]
    assert sorted(got) == sorted((i, expected[i], 0) for i in [*range(len(texts)), 0])
    assert licences.scan_licences(docs.limit(0)).count() == 0


def test_toxicity_learns_folds_and_excepts(spark):
    # Made-up insults; "florbish" and "grunkel" stand for real ones.
    plain = [(i, f"such a quiet person number {i}", 0) for i in range(0, 300)]
    toxic = [(i, f"such a {'grunkel' if i % 2 else 'florbish'} person number {i}", 1) for i in range(300, 400)]
    all_rows = spark.createDataFrame(plain + toxic, "doc_id bigint, text string, toxic int")
    extra = spark.createDataFrame([(1000, "such a fl0rb1$h thing"), (1001, None), (1002, "florbishness is fine")], "doc_id bigint, text string")
    scored = toxicity.document_toxicity(all_rows.select("doc_id", "text").unionByName(extra), all_rows.select("doc_id", "toxic"))
    got = {r.doc_id: r for r in scored.collect()}
    tested = [r for i, r in got.items() if r.held_out and i < 1000]
    assert tested and all(r.predicted == (r.doc_id >= 300) for r in tested)
    assert (got[1000].predicted, got[1001].predicted, got[1002].predicted) == (1, 0, 0)
    lexicon = toxicity.Lexicon({"trash": 3.0})
    assert toxicity.density("put it in the trash can", lexicon.automaton()) == 0
    assert toxicity.density("this is trash", lexicon.automaton()) > 0


def test_toxicity_finds_inflected_words_of_a_rare_language(spark):
    # Made-up insults: "florbish" is always the same word, "zorblen" has a new ending every time.
    rows = [(i, f"such a quiet person number {i}", "a", 0) for i in range(600)]
    rows += [(i, f"such a florbish person number {i}", "a", 1) for i in range(600, 1800)]
    rows += [(i, f"wen quiro patal {i}", "b", 0) for i in range(1800, 2300)]
    endings = [a + b for a in "abcdefgh" for b in "aeiou"]
    rows += [(2300 + i, f"wen zorblen{e} patal {i}", "b", 1) for i, e in enumerate(endings)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int").persist()
    labels = docs.select("doc_id", "toxic")
    scored = toxicity.document_toxicity(docs.drop("toxic"), labels)
    got = {r.lang: r for r in toxicity.recall_by_language(scored, docs.drop("toxic"), labels).collect()}
    assert got["b"].toxic > 5 and all(r.found == r.toxic and r.flagged == 0 for r in got.values())


def test_a_lexicon_is_learned_beside_very_long_words(spark):
    """One word of 200,000 letters has beginnings of 20 GB together; made-up words stand for insults."""
    long = "ab" * 100_000
    shared = "grumble" * 6
    rows = [(f"you {shared}{i} there", 1) for i in range(30)] + [(f"you are kind {i} there", 0) for i in range(60)] + [(long, 1), (long, 0)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert shared in lexicon.beginnings
