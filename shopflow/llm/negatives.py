"""Hard negatives for training embeddings: rows of another label that score close to a positive.

Scores are exact integer inner products.  Every component is made non-negative by adding a bias,
and the components of several candidates are packed into separate fields of one wide integer.  One
multiplication per anchor component then serves all of them, and the fields of the sum are the
candidates' biased products.  The wide integers have at most 53 bits, which a double holds exactly,
so the products run as matrix products.  Components that need more bits than a field allows are
multiplied digit by digit; there is no limit on them but that a score must fit 64 bits.

Anchors and candidates are dealt into blocks, and a task compares one block of each.  What a task
holds is bounded by the block sizes; the number of tasks grows with the work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.storage import stored

#: Components in a block of candidates and in a block of anchors (65,536 and 16,384 rows of 64).
CANDIDATE_VALUES, ANCHOR_VALUES = 1 << 22, 1 << 20
#: Scores that a task holds at a time.
SCORES = 1 << 20
_NONE = np.iinfo(np.int64).min
_VECTORS = ["vec_id", "label", "components"]


@dataclass(frozen=True)
class Layout:
    """Components less ``low`` are written in ``digits`` digits of ``bits`` bits; the products of two
    digits, summed over all dimensions, fit a field of ``width`` bits, and ``fields`` of these one
    wide integer."""

    dimensions: int
    low: int
    digits: int
    bits: int
    width: int
    fields: int

    @staticmethod
    def of(dimensions: int, low: int, high: int) -> Layout:
        needed = max(1, (high - low).bit_length())
        bits = max(1, min(needed, (26 - dimensions.bit_length()) // 2))
        width = max(1, (dimensions * ((1 << bits) - 1) ** 2).bit_length())
        return Layout(dimensions, low, -(-needed // bits), bits, width, 53 // width)

    def split(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The digits of all components, lowest first."""
        biased = (vectors - np.int64(self.low)).view(np.uint64)
        mask = np.uint64((1 << self.bits) - 1)
        return [((biased >> np.uint64(self.bits * i)) & mask).astype(np.float64) for i in range(self.digits)]


class PackedCandidates:
    """The vectors of a block, packed for exact products with any number of anchors."""

    def __init__(self, vectors: np.ndarray, layout: Layout):
        self.layout, self.rows, self.sums = layout, len(vectors), vectors.sum(axis=1)
        full = np.full((-len(vectors) % layout.fields, layout.dimensions), layout.low, np.int64)
        places = 2.0 ** (layout.width * np.arange(layout.fields))
        self.wide = [
            np.einsum("gfd,f->gd", digit.reshape(-1, layout.fields, layout.dimensions), places)
            for digit in layout.split(np.concatenate([vectors, full]))
        ]

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Inner products of every anchor (rows) with every candidate (columns)."""
        w = self.layout
        out = np.zeros((len(anchors), len(self.wide[0]) * w.fields), np.int64)
        for i, digit in enumerate(w.split(anchors)):
            for k, wide in enumerate(self.wide):
                if w.bits * (i + k) < 64:
                    sums = (digit @ wide.T).astype(np.int64)
                    for f in range(w.fields):
                        out[:, f :: w.fields] += ((sums >> (w.width * f)) & ((1 << w.width) - 1)) << (w.bits * (i + k))
        # (a - low)(c - low) = ac - low (a + c) + low^2, summed over the dimensions
        out = out[:, : self.rows] + np.int64(w.low) * (anchors.sum(axis=1)[:, None] + self.sums)
        square = (w.dimensions * w.low * w.low + (1 << 63)) % (1 << 64) - (1 << 63)
        return out - np.int64(square)


def usable_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id, label and integer components, floor(``scale`` * x), of the rows that can take part.

    Rows with a null label or vector, or with a null or non-finite component, are left out.  Of rows
    that share a vec_id the one with the least label and components stays."""
    value = F.col("embedding")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.where(F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("bigint"),
        F.struct(
            F.col("label").cast("bigint").alias("label"),
            F.transform(value, lambda x: F.floor(x.cast("double") * scale).cast("bigint")).alias("components"),
        ).alias("row"),
    )
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.components")


def _matrix(column: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    out = np.zeros((len(lists), dimensions), np.int64)
    at = np.arange(int(lengths.sum())) - np.repeat(starts, lengths)
    out[np.repeat(np.arange(len(lists)), lengths), at] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _best(scores: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``count`` highest of each row that are not ``_NONE``, as (rows, columns, scores); ties go
    to the first column.  Overwrites ``scores``."""
    every = np.arange(len(scores))
    for _ in range(min(count, scores.shape[1])):
        columns = scores.argmax(axis=1)
        values = scores[every, columns]
        found = np.flatnonzero(values > _NONE)
        if not len(found):
            return
        yield found, columns[found], values[found]
        scores[every, columns] = _NONE


def _in_blocks(
    anchors: DataFrame, candidates: DataFrame, compare: Callable[[pa.Table, pa.Table], list[np.ndarray]],
    schema: str, blocks: tuple[int, int], dimensions: int,
) -> DataFrame:
    """Run ``compare`` on every block of anchors with every block of candidates (sorted by id)."""
    across, down = blocks
    names = [field.split()[0] for field in schema.split(", ")]

    def cell(table: pa.Table) -> pa.Table:
        flags = table["wanted"].is_valid()
        found = compare(table.filter(flags), table.filter(table["wanted"].is_null()).sort_by("vec_id"))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * len(names)
        return pa.table(dict(zip(names, columns)))

    def dealt(rows: DataFrame, own: int, others: int, place: Callable[[Column, Column], Column]) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id", F.lit(own)), F.lit(own))
        each = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias("other")
        return rows.select("*", block.alias("block"), each).withColumn("cell", place(F.col("block"), F.col("other"))).drop("block", "other")

    wanted = anchors.schema["wanted"].dataType
    rows = dealt(anchors, down, across, lambda own, other: own * across + other).unionByName(
        dealt(candidates.withColumn("wanted", F.lit(None).cast(wanted)), across, down, lambda own, other: other * across + own)
    )
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), across * down // 8)
    return rows.repartition(tasks, "cell").groupBy("cell").applyInArrow(cell, schema)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
) -> DataFrame:
    """The hard negatives of every anchor and positive.

    ``vectors`` has vec_id, label and components, as ``usable_vectors`` returns them, and ``anchors``
    is a condition on its columns.  An anchor's positives are the ``positives`` other rows of its
    label with the highest scores; the negatives of a positive are the ``negatives`` highest-scoring
    rows of other labels whose score lies between ``least_percent`` and ``most_percent`` of the
    positive's.  Ties go to the smaller vec_id; all rows are compared.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.  A vector
    shorter than others counts as ending in zeros.  Positives without a negative have no row; an
    empty table gives none."""
    vectors = stored(vectors.select(*_VECTORS, F.coalesce(anchors, F.lit(False)).alias("anchor")), "vectors")
    facts = vectors.agg(
        F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"), F.max(F.size("components")).alias("dimensions"),
        F.min(F.array_min("components")).alias("low"), F.max(F.array_max("components")).alias("high"),
    ).first()
    dimensions = max(1, facts["dimensions"] or 1)
    # Zero is always among the values, as vectors may end in zeros.
    layout = Layout.of(dimensions, min(0, facts["low"] or 0), max(0, facts["high"] or 0))
    parallel = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = (
        max(parallel, -(-facts["rows"] * dimensions // CANDIDATE_VALUES)),
        max(1, -(-facts["anchors"] * dimensions // ANCHOR_VALUES)),
    )

    def near(anchors: pa.Table, others: pa.Table) -> list[tuple[np.ndarray, ...]]:
        """The best rows of each anchor's own label."""
        found = []
        ids, labels, points = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["components"], dimensions)
        other_ids, other_labels, other_points = others["vec_id"].to_numpy(), others["label"].to_numpy(), _matrix(others["components"], dimensions)
        for label in np.intersect1d(labels, other_labels):
            mine, same = np.flatnonzero(labels == label), np.flatnonzero(other_labels == label)
            packed, known = PackedCandidates(other_points[same], layout), other_ids[same]
            for some in np.array_split(mine, 1 + len(mine) * len(same) // SCORES):
                scores = packed.scores(points[some])
                itself = np.minimum(np.searchsorted(known, ids[some]), len(known) - 1)
                met = np.flatnonzero(known[itself] == ids[some])
                scores[met, itself[met]] = _NONE
                found += [(ids[some[r]], known[c], s) for r, c, s in _best(scores, positives)]
        return found

    def apart(anchors: pa.Table, others: pa.Table) -> list[tuple[np.ndarray, ...]]:
        """The best rows of other labels within the bounds that each positive sets."""
        found = []
        if not len(anchors) or not len(others):
            return found
        ids, labels, points = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["components"], dimensions)
        other_ids, other_labels = others["vec_id"].to_numpy(), others["label"].to_numpy()
        packed = PackedCandidates(_matrix(others["components"], dimensions), layout)
        wanted = anchors["wanted"].combine_chunks()
        owner = np.repeat(np.arange(len(ids)), wanted.value_lengths().to_numpy(zero_copy_only=False))
        positive_ids, positive_scores = (wanted.flatten().field(i).to_numpy() for i in (0, 1))
        # Whole hundreds and the rest apart, so that nothing exceeds 64 bits.
        whole, rest = np.divmod(positive_scores, 100)
        most, least = whole * most_percent + rest * most_percent // 100, whole * least_percent - (-rest * least_percent // 100)
        for some in np.array_split(np.arange(len(ids)), 1 + len(ids) * len(other_ids) // SCORES):
            scores = packed.scores(points[some])
            scores[labels[some][:, None] == other_labels] = _NONE
            pairs = np.flatnonzero((owner >= some[0]) & (owner <= some[-1])) if len(some) else []
            for part in np.array_split(pairs, positives):
                if len(part):
                    own = scores[owner[part] - some[0]]
                    own[(own > most[part][:, None]) | (own < least[part][:, None])] = _NONE
                    found += [
                        (ids[owner[part[r]]], positive_ids[part[r]], positive_scores[part[r]], other_ids[c], s)
                        for r, c, s in _best(own, negatives)
                    ]
        return found

    queries = vectors.where("anchor").select(*_VECTORS)
    candidates = vectors.select(*_VECTORS)
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    chosen = (
        _in_blocks(queries.withColumn("wanted", F.lit(True)), candidates, near,
                   "anchor_id bigint, positive_id bigint, score bigint", blocks, dimensions)
        .withColumn("place", F.row_number().over(first))
        .where(F.col("place") <= positives)
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.collect_list(F.struct("positive_id", "score")).alias("wanted"))
    )
    close = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        _in_blocks(queries.join(chosen, "vec_id"), candidates, apart,
                   "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint",
                   blocks, dimensions)
        .withColumn("rank", F.row_number().over(close))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
