import random

import pytest
from pyspark.sql import functions as F

from shopflow.llm import negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int, rank string"


def plain_answer(rows, every):
    """All rows compared with all, in whole numbers of any size."""
    usable = {}
    for i, vector, label, _ in rows:
        if label is not None and vector is not None and all(x is not None and abs(x) < float("inf") for x in vector):
            usable.setdefault(i, (label, [int(x * 256 // 1) for x in vector]))
    out = []
    for a, (label, vector) in usable.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, other)), i) for i, (_, other) in usable.items() if i != a)
        for ps, p in [s for s in scores if usable[s[1]][0] == label][:5]:
            fits = [s for s in scores if usable[s[1]][0] != label and -50 * ps <= -100 * s[0] <= -95 * ps]
            out += [(a, p, k, i, -ps, -s) for k, (s, i) in enumerate(fits[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("reach,dimensions", [(1, 7), (40_000, 5), (0.01, 300)])
def test_same_negatives_as_comparing_all_rows(spark, reach, dimensions):
    rng = random.Random(dimensions)
    centres = [[rng.uniform(-reach, reach) for _ in range(dimensions)] for _ in range(2)]
    rows = [
        (i - 50, [x + rng.uniform(-reach, reach) for x in rng.choice(centres)][: dimensions - (i % 11 == 0)], rng.randint(0, 3), "r")
        for i in range(300)
    ]
    rows += [(500 + i, rows[10][1], i % 2, None) for i in range(20)]  # ties
    rows += [(600, None, 1, "r"), (610, [float("nan")], 1, "r"), (620, [None, 1.0], 1, "r"), (630, [1.0], None, "r"), (640, [], 9, "r"), (650, [float("-inf")], 1, "")]
    found = negatives.hard_negatives(negatives.usable_vectors(spark.createDataFrame(rows + rows[:3], SCHEMA)), F.col("vec_id") % 10 == 0)
    got = sorted(map(tuple, found.collect()))
    assert got and got == plain_answer(rows, 10)


def test_no_vectors_and_no_anchors(spark):
    vectors = negatives.usable_vectors(spark.createDataFrame([(1, [1.0], 1, ""), (2, [1.0], 1, "")], SCHEMA))
    assert negatives.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
    assert negatives.hard_negatives(vectors, F.lit(False)).count() == 0
    assert negatives.hard_negatives(vectors, F.lit(True)).count() == 0
