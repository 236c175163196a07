"""Near-duplicate documents by b-bit MinHash.

A document's set is its distinct 5-word shingles (A-Z lower-cased); with fewer words, the whole
sequence is its one shingle.  Documents are linked when the sets' similarity is 0.75 or more, and
the documents that links connect form a component.

1. One pass over the texts takes 128 minima per set.  Groups of four minima are the band keys;
   the low four bits of each minimum are packed into 64 bytes.
2. Equal sets collapse to one representative, so copies never meet in pairs.
3. Documents that share a band key are candidates.  Each is first compared with one chosen
   document per key: the most central one, then others picked by hash.  This connects large
   groups with a number of comparisons that grows with the group, not with its square.
4. Candidates of one key that are still in different components are compared in blocks, within
   tasks that return links and never pairs.
5. Packed bits rule out pairs whose estimated similarity, corrected for chance collisions, cannot
   reach the threshold.  Every link is confirmed on the full shingle sets of the two texts.

Two sets at the threshold share no band key with a chance of 5 in a million.  Documents without
words have no set and are linked with nothing.  Rows with equal doc_id are one node; rows with a
null doc_id are linked with nothing and kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.bytetext import gram_hashes, list_column, mix, prefix_sums, text_chunks, word_hashes, word_spans
from shopflow.llm.storage import stored
from shopflow.operators.graph import star_components

SHINGLE = 5
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
#: Least estimated similarity to confirm: 0.75 less more than four standard errors.
CANDIDATE_SIMILARITY = 0.58
_random = np.random.default_rng(20240229)
_FACTORS = _random.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32)
_BAND_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct shingle hashes of every text, by chunk: first row, row after the last, all sets
    one after another (each sorted), and where each set starts (with the end)."""
    for first, last, data, offsets in text_chunks(column):
        starts, ends, at = word_spans(data, offsets)
        sums = prefix_sums(word_hashes(data, starts, ends, fold_case=True))
        grams = gram_hashes(sums, SHINGLE)
        sets = []
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a >= SHINGLE:
                own = np.sort(grams[a : b - SHINGLE + 1])
                keep = np.ones(len(own), bool)
                np.not_equal(own[1:], own[:-1], out=keep[1:])
                sets.append(own[keep])
            elif b > a:
                whole = prefix_sums(word_hashes(data, starts[a:b], ends[a:b], fold_case=True))
                sets.append(mix(gram_hashes(whole, b - a) + np.uint64(b - a)))
            else:
                sets.append(np.zeros(0, np.uint64))
        sizes = np.cumsum([0, *map(len, sets)])
        yield first, last, np.concatenate(sets), sizes


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, shingles, at in shingle_sets(batch.column(1)):
            n = np.diff(at)
            full = n > 0
            minima = np.zeros((last - first, HASHES), np.uint32)
            spread = np.zeros((last - first, 2), np.uint64)
            if full.any():
                begins = at[:-1][full]
                short = (shingles >> np.uint64(32)).astype(np.uint32)
                for i in range(HASHES):
                    minima[full, i] = np.minimum.reduceat(short * _FACTORS[i] + _SHIFTS[i], begins)
                for i in range(2):
                    spread[full, i] = np.add.reduceat(mix(shingles + np.uint64(i + 1)), begins)
            keys = minima.astype(np.uint64) * _BAND_FACTORS
            bands = mix(keys.reshape(-1, BANDS, ROWS).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            low = (minima & np.uint32(15)).astype(np.uint64).reshape(-1, HASHES // 16, 16)
            packed = (low << np.arange(0, 64, 4, dtype=np.uint64)).sum(axis=2, dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, last - first),
                    pa.array(n),
                    pa.array(spread[:, 0].view(np.int64)),
                    pa.array(spread[:, 1].view(np.int64)),
                    list_column(bands.reshape(-1).view(np.int64), BANDS),
                    list_column(packed.reshape(-1).view(np.int64), HASHES // 16),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "bits"],
            )


def similarity(bits: Column, other: Column) -> Column:
    """Estimated similarity from packed low bits: share of equal fields, less the one in sixteen
    that agrees by chance."""
    differing = F.lit(0)
    for i in range(HASHES // 16):
        x = F.get(bits, F.lit(i)).bitwiseXOR(F.get(other, F.lit(i)))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2)).bitwiseAND(F.lit(0x1111111111111111))
        differing = differing + F.bit_count(x)
    return F.lit(1.0) - differing * F.lit(16 / 15 / HASHES)


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets are similar enough.  Sets are held for a few pairs at a time, as
    a batch may hold thousands of pairs with both their texts."""
    for batch in batches:
        keep = []
        for start in range(0, batch.num_rows, PAIRS):
            sides = []
            for side in (2, 3):
                sets = []
                for _, _, shingles, at in shingle_sets(batch.column(side).slice(start, PAIRS)):
                    sets.extend(np.split(shingles, at[1:-1]))
                sides.append(sets)
            for a, b in zip(*sides):
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(common > 0 and 100 * common >= 75 * (len(a) + len(b) - common))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _missed_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each group of rows (sorted by group) between different components.

    Rows: group, side, src, component, key, bits, bands, text.  Side 0 is compared with itself,
    sides 1 and 2 with each other.  A pair that shares several keys is left to the first of them.
    Packed bits rule most pairs out, full sets decide, and one link from a document to each other
    component is enough."""
    most = int((1 - CANDIDATE_SIMILARITY) * HASHES * 15 / 16)
    ones = np.uint64(0x1111111111111111)

    def lists(rows: pa.Table, column: int) -> np.ndarray:
        return rows.column(column).combine_chunks().flatten().to_numpy().reshape(len(rows), -1)

    def links(rows: pa.Table) -> np.ndarray:
        side, node, component = (rows.column(i).to_numpy() for i in (1, 2, 3))
        key = rows.column(4)[0].as_py()
        bits, bands = lists(rows, 5).view(np.uint64), lists(rows, 6)
        sets: list[np.ndarray] | None = None
        found = []
        right = np.flatnonzero(side != 1)
        for i in np.flatnonzero(side < 2).tolist():
            others = right[right > i] if side[i] == 0 else right
            others = others[component[others] != component[i]]
            x = bits[others] ^ bits[i]
            x |= x >> np.uint64(1)
            x |= x >> np.uint64(2)
            others = others[np.bitwise_count(x & ones).sum(axis=1) <= most]
            first = np.argmax(bands[others] == bands[i], axis=1)
            others = others[bands[i][first] == key]
            if not len(others):
                continue
            if sets is None:
                sets = [x for _, _, all_sets, at in shingle_sets(rows.column(7)) for x in np.split(all_sets, at[1:-1])]
            own = sets[i]
            sizes = np.array([len(sets[j]) for j in others])
            joined = np.concatenate([sets[j] for j in others])
            place = np.minimum(np.searchsorted(own, joined), len(own) - 1)
            common = np.add.reduceat((own[place] == joined).astype(np.int64), np.cumsum(sizes) - sizes)
            others = others[100 * common >= 75 * (len(own) + sizes - common)]
            _, one = np.unique(component[others], return_index=True)
            found.append(np.column_stack([np.full(len(one), node[i]), node[others[one]]]))
        return np.concatenate(found) if found else np.zeros((0, 2), np.int64)

    held: pa.Table | None = None
    for batch in _with_end(batches):
        rows = held if batch is None else pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        if rows is None or not len(rows):
            continue
        group = rows.column(0).to_numpy()
        limits = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group)).tolist()
        if batch is not None:  # the last group may go on in the next batch
            held = rows.slice(limits[-2])
            limits.pop()
        out = [links(rows.slice(a, b - a)) for a, b in zip(limits, limits[1:])]
        if out:
            both = np.concatenate(out)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["src", "dst"])


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


#: Pairs whose full sets a task holds at a time.
PAIRS = 64
#: Documents of one key that are compared with each other in one step.
BLOCK = 1024


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (least doc_id reachable through
    links, itself included) and kept (whether it is that document)."""
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    signed = stored(
        texts.mapInArrow(
            _signatures,
            "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, bits array<bigint>",
        ),
        "near-signatures",
    )
    usable = signed.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    same = ["set_a", "set_b"]
    firsts = usable.groupBy(*same).agg(F.min("doc_id").alias("first"))
    copies = usable.select("doc_id", *same).join(firsts, same).select(
        F.col("doc_id").alias("src"), F.col("first").alias("dst")
    )
    single = usable.join(firsts, same).where(F.col("doc_id") == F.col("first")).dropDuplicates(["doc_id", *same])

    keyed = single.select(F.col("doc_id").alias("src"), F.explode("bands").alias("key"))
    crowded = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(keyed.join(crowded, "key").distinct(), "near-keys")
    candidates = shared.select("src").distinct()
    packed = stored(
        single.select(F.col("doc_id").alias("src"), "bits", "bands").join(candidates, "src", "left_semi"), "near-bits"
    )
    bits = packed.select("src", "bits")
    full = stored(
        texts.withColumnRenamed("doc_id", "src").join(candidates, "src", "left_semi"), "near-texts"
    )

    def confirm(pairs: DataFrame) -> DataFrame:
        other = full.select(F.col("src").alias("dst"), F.col("text").alias("other"))
        both = pairs.join(full, "src").join(other, "dst").select("src", "dst", "text", "other")
        return both.mapInArrow(_confirmed, "src bigint, dst bigint")

    def components(links: DataFrame) -> DataFrame:
        found = star_components(links)
        return candidates.join(found.withColumnRenamed("node", "src"), "src", "left").select(
            "src", F.coalesce("component", "src").alias("component")
        )

    central = shared.groupBy("src").agg(F.sum("n").alias("weight"))
    links = None
    for step in range(3):
        weighed = shared.join(central, "src") if step == 0 else shared.withColumn(
            "weight", F.xxhash64("src", "key", F.lit(step))
        )
        if links is not None:
            weighed = weighed.join(components(links), "src")
        else:
            weighed = weighed.withColumn("component", F.col("src"))
        weighed = stored(weighed, "near-round")
        chosen = weighed.groupBy("key").agg(
            F.max(F.struct("weight", F.col("src").alias("dst"), F.col("component").alias("other"))).alias("c"),
            F.min("component").alias("low"),
            F.max("component").alias("high"),
        ).where("low < high").select("key", "c.dst", "c.other")
        pairs = weighed.join(chosen, "key").where(F.col("component") != F.col("other")).select("src", "dst").distinct()
        near = (
            pairs.join(bits, "src")
            .join(bits.select(F.col("src").alias("dst"), F.col("bits").alias("other_bits")), "dst")
            .where(similarity(F.col("bits"), F.col("other_bits")) >= CANDIDATE_SIMILARITY)
            .select("src", "dst")
        )
        found = stored(confirm(near), "near-links")
        links = found if links is None else links.unionByName(found)

    # What the chosen documents did not connect: compare all candidates of different components.
    parted = stored(shared.join(components(links), "src"), "near-round")
    mixed = parted.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("m")
    ).where("low < high").select("key", F.ceil(F.col("m") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("src", F.lit(9)), F.col("blocks")).cast("int")
    dealt = (
        parted.join(mixed, "key")
        .withColumn("own", block)
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.xxhash64("key", F.least("own", "with"), F.greatest("own", "with")).alias("group"),
            F.when(F.col("own") == F.col("with"), 0).when(F.col("own") < F.col("with"), 1).otherwise(2).alias("side"),
            "src",
            "component",
            "key",
        )
        .join(packed, "src")
        .join(full, "src")
        .select("group", "side", "src", "component", "key", "bits", "bands", "text")
    )
    missed = dealt.repartition("group").sortWithinPartitions("group").mapInArrow(_missed_links, "src bigint, dst bigint")
    links = links.unionByName(stored(missed, "near-links"))

    found = star_components(links.unionByName(copies))
    return (
        signed.select("doc_id", "n_shingles")
        .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
            F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
        )
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those of which a near-duplicate with a lower doc_id exists."""
    dropped = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def near_duplicates_job(spark, folder: str) -> DataFrame:
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
