"""Global ordering: consecutive positions and first-k selection without a single-partition
window.

``positions`` gives rows consecutive numbers by a total order.  The rows are range-partitioned
and sorted within partitions, then checkpointed so that the sampled range boundaries cannot
change between the two passes that follow: a count per partition (one small row per partition)
and the final numbering, ``offset of the partition + place within it``.  Only the per-partition
counts, whose size is the number of partitions, are broadcast.

``first_k`` keeps the first k rows of an order.  A k up to ``local_limit`` uses Spark's
take-ordered plan (each task keeps at most k rows and one task merges those); a larger k,
which grows with the data, numbers the rows with ``positions`` and filters, so no task holds
more than its own partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import checkpoint_dir

_LOCAL_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row's place in 33 low bits
DEFAULT_LOCAL_LIMIT = 10_000


def positions(
    df: DataFrame, order: Sequence[Column], name: str = "position", start: int = 1
) -> DataFrame:
    """Add ``name``: consecutive numbers from ``start`` by ``order``, which must be total (end
    it with a unique key).  The numbers do not depend on the partitioning of ``df``."""
    return number_in_place(df.repartitionByRange(*order).sortWithinPartitions(*order), name, start)


def number_in_place(ordered: DataFrame, name: str = "position", start: int = 1) -> DataFrame:
    """Like :func:`positions` for rows that lie in order already, from partition to partition and
    within each.  Rows that :func:`positions` numbered do, also after a ``posexplode``: so parents are
    sorted and their many children are not.  The result lies in order too."""
    checkpoint_dir(ordered.sparkSession)
    ordered = ordered.checkpoint(eager=True)
    placed = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_BITS))).alias("_local"),
    )
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    numbered = placed.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        name, (F.col("_offset") + F.col("_local") + F.lit(start)).cast("long")
    ).drop("_part", "_local", "_offset")


def first_k(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    rank_name: str | None = None,
    local_limit: int = DEFAULT_LOCAL_LIMIT,
) -> DataFrame:
    """The first ``k`` rows of ``df`` by the total order ``order``; with ``rank_name``, also
    their place 1..k."""
    if k <= 0:
        empty = df.limit(0)
        return empty.withColumn(rank_name, F.lit(None).cast("long")) if rank_name else empty
    if k <= local_limit:
        top = df.orderBy(*order).limit(k)
        if rank_name:
            # At most k rows, so one window partition is bounded by k.
            top = top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("long"))
        return top
    numbered = positions(df, order, name="_pos")
    kept = numbered.where(F.col("_pos") <= k)
    if rank_name:
        return kept.withColumnRenamed("_pos", rank_name)
    return kept.drop("_pos")
