"""Mixing of sources to target weights by proportionate-fair scheduling.

Every source's documents form blocks of equal size.  In a schedule of P slots a source with q
blocks releases block j at slot floor(j * P / q) and must place it before ceil((j + 1) * P / q);
taking the released block with the earliest deadline meets all deadlines, so after any number of
slots each source is less than one block away from its weight.  Such a schedule repeats, so one
period is computed on the driver from the weights alone, and each block finds its slot by
arithmetic.  When a source runs out, the others go on in proportion to their weights.

Every document is placed exactly once.  Sources without a given weight, and a null source, get
the share of the corpus that their document count raised to ``TEMPER`` has, which lifts small
sources.  Repeated rows are placed each.
"""

from __future__ import annotations

import heapq
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 32
#: Slots of one period; a source's weight is met to one part in this many.
PERIOD = 1000
TEMPER = 0.7
_CELL_ROWS = 20_000


def fair_slots(quotas: dict[str | None, int]) -> dict[str | None, list[int]]:
    """Slot of each source's blocks in one period, by earliest deadline first."""
    period = sum(quotas.values())
    order = {s: i for i, s in enumerate(quotas)}
    slots: dict[str | None, list[int]] = {s: [] for s in quotas}
    coming = [(0, order[s], s) for s, q in quotas.items() if q]
    heapq.heapify(coming)
    released: list[tuple[int, int, str | None]] = []
    for slot in range(period):
        while coming and coming[0][0] <= slot:
            _, i, s = heapq.heappop(coming)
            done = len(slots[s])
            heapq.heappush(released, (-(-(done + 1) * period // quotas[s]), i, s))
        _, i, s = heapq.heappop(released)
        slots[s].append(slot)
        done = len(slots[s])
        if done < quotas[s]:
            heapq.heappush(coming, (done * period // quotas[s], i, s))
    return slots


def _quotas(weights: dict[str | None, float], period: int) -> dict[str | None, int]:
    """Whole blocks per period in proportion to the weights, one at least, by largest remainder."""
    period = max(period, 2 * len(weights))
    total = sum(map(Fraction, weights.values()))
    exact = {s: Fraction(w) * period / total for s, w in weights.items()}
    quotas = {s: max(1, int(x)) for s, x in exact.items()}
    spare = period - sum(quotas.values())
    for s in sorted(exact, key=lambda s: int(exact[s]) - exact[s])[: max(0, spare)]:
        quotas[s] += 1
    return quotas


def schedule(blocks: dict[str | None, int], weights: dict[str | None, float], period: int = PERIOD) -> list[tuple]:
    """Stretches of the schedule, each with the same sources active: rows of (source, first block,
    blocks, slots per period, first slot, slots of one period's blocks)."""
    left = {s: n for s, n in blocks.items() if n}
    placed = dict.fromkeys(left, 0)
    base, rows = 0, []
    while left:
        quotas = _quotas({s: weights[s] for s in left}, period)
        periods = min(left[s] // q for s, q in quotas.items())
        if not periods:  # less than a period of some source is left: place that much
            least = min(Fraction(left[s], q) for s, q in quotas.items())
            quotas = {s: min(left[s], max(1, int(q * least))) for s, q in quotas.items()}
            periods = 1
        slots = fair_slots(quotas)
        size = sum(quotas.values())
        for s, q in quotas.items():
            rows.append((s, placed[s], q * periods, size, base, slots[s]))
            placed[s] += q * periods
            left[s] -= q * periods
        base += size * periods
        left = {s: n for s, n in left.items() if n}
    return rows


def interleave(docs: DataFrame, weights: dict[str, float] | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``position``, the place of every row in the mixed corpus (unique; gaps follow blocks
    that are not full).  ``weights`` maps values of ``source`` to target weights.  A column
    ``position`` that ``docs`` has already gives way to the new one."""
    spark = docs.sparkSession
    cells = docs.count() // _CELL_ROWS + 1
    columns = [F.col(f"`{c}`") for c in docs.columns]
    mixed = docs.select(F.struct(*columns).alias("_doc"), "source", F.xxhash64(*columns).alias("_key"))
    mixed = mixed.withColumn("_cell", F.pmod("_key", F.lit(cells)))
    # Rows are numbered within small cells of a source; the cells' counts give the offsets.
    counts = mixed.groupBy("source", "_cell").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("source").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("source").alias("_source"), F.col("_cell").alias("_c"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    sizes = {r["source"]: r["n"] for r in counts.groupBy("source").agg(F.sum("_n").alias("n")).collect()}
    total = sum(n**TEMPER for n in sizes.values())
    targets = {s: (weights or {}).get(s, n**TEMPER / total) for s, n in sizes.items()}
    if any(w <= 0 for w in targets.values()):
        raise ValueError("weights must be positive")
    plan = spark.createDataFrame(
        schedule({s: -(-n // block_rows) for s, n in sizes.items()}, targets),
        "_source string, _first bigint, _blocks bigint, _period bigint, _base bigint, _slots array<int>",
    )
    own = Window.partitionBy("source", "_cell").orderBy("_key")
    numbered = (
        mixed.withColumn("_row", F.row_number().over(own) - 1)
        .join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_cell") == F.col("_c")))
        .withColumn("_row", F.col("_row") + F.col("_offset"))
        .withColumn("_block", F.floor(F.col("_row") / block_rows))
        .drop("_source", "_c", "_offset")
    )
    # The plan has a few rows per source, whatever the number of documents.
    placed = numbered.join(
        F.broadcast(plan),
        F.col("source").eqNullSafe(F.col("_source"))
        & (F.col("_block") >= F.col("_first"))
        & (F.col("_block") < F.col("_first") + F.col("_blocks")),
    )
    local = F.col("_block") - F.col("_first")
    quota = F.size("_slots")
    slot = (
        F.col("_base")
        + F.floor(local / quota) * F.col("_period")
        + F.get("_slots", (local % quota).cast("int"))
    )
    return placed.select(
        *[F.col(f"_doc.`{c}`").alias(c) for c in docs.columns if c.lower() != "position"],
        (slot * block_rows + F.col("_row") % block_rows).cast("long").alias("position"),
    )


def mixed_documents(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """The rows of ``docs`` in mixed order, with their ``position``: files and rows follow the
    schedule, and a reader that gets the files in another order can restore it by position."""
    placed = interleave(docs, weights)
    return placed.repartitionByRange("position").sortWithinPartitions("position")


def mixing_schedule_job(spark, folder: str) -> DataFrame:
    """Source and place in the mixed corpus of every document."""
    return interleave(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source"))
