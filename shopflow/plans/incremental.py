"""Incremental tables kept up to date batch by batch, without a table format that supports
MERGE.  A merged table is stored in parts by range of ids.  A merge reads and rewrites only the parts
that its batch touches; the marker of the new version lists them beside the untouched parts of earlier
versions.  Recent ids change most, so the bytes written follow the batch, not the table.  Every append
is committed by a marker written after its rows.  One job may merge into a table at a time.

* :func:`merge_status_events` keeps each order's current status from batches of status
  events.  The state holds, per order, the latest event and the ids of its events, so
  re-applying a batch changes nothing.
* :func:`merge_by_id` applies row updates (such as a late actual delivery time) to a table
  keyed by id; unknown ids are inserted only when they carry every required column.
* :func:`append_order_facts` adds the lines of orders not yet processed to an order-line fact
  table and records the last processed order id; a rerun after a stop adds nothing twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.sources.runs import finished, latest_complete_run, mark_complete, new_run_folder, table_parts

#: Ids in one part of a merged table; a table keeps the value it was begun with.
IDS_PER_PART = 1_000_000
#: The part without rows that holds the columns.
_COLUMNS = "columns"


def read_version(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest complete version of a merged table, or None if there is none."""
    if latest_complete_run(spark, folder) is None:
        return None
    return spark.read.parquet(*[path for paths in table_parts(spark, folder).values() for path in paths])


def merge_parts(
    spark: SparkSession,
    folder: str,
    key: str,
    batch: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    start: DataFrame | None,
) -> str:
    """Write the newest version of the table under ``folder``: ``merge(rows, batch)``, where ``rows``
    are those in the parts that hold the batch's keys, or all of ``start`` for a new table.  Returns
    the version's folder."""
    part = F.floor(F.col(key) / IDS_PER_PART).cast("string")
    stored: dict[str, list[str]] = {}
    if latest_complete_run(spark, folder) is not None:
        stored = table_parts(spark, folder)
        touched = {str(row[0]) for row in batch.select(part).distinct().collect()}
        start = spark.read.parquet(*stored[_COLUMNS], *[path for name in touched for path in stored.get(name, [])])
    elif start is None:
        raise ValueError("no table to merge into")
    run = new_run_folder(folder)
    merged = merge(start, batch).withColumn("part", F.coalesce(part, F.lit("None")))
    if not stored:
        stored[_COLUMNS] = [f"{run}/{_COLUMNS}"]
        merged.drop("part").limit(0).write.parquet(*stored[_COLUMNS])
    merged.repartitionByRange(key).write.partitionBy("part").parquet(f"{run}/rows")
    types = merged.schema
    names = [row[0] for row in spark.read.schema(types).parquet(f"{run}/rows").select("part").distinct().collect()]
    mark_complete(spark, run, [], stored | {name: [f"{run}/rows/part={name}"] for name in names})
    return run


# Current order status -----------------------------------------------------------------------

_STATE_SCHEMA = (
    "placed_order_id bigint, last struct<status_time: timestamp_ntz, status_catalog_id: bigint, "
    "id: bigint>, event_ids array<bigint>"
)


def status_batch_state(events: DataFrame) -> DataFrame:
    """One state row per order of a batch of status events: its latest event and its ids."""
    return events.groupBy("placed_order_id").agg(
        F.max(F.struct("status_time", "status_catalog_id", "id")).alias("last"),
        F.array_sort(F.collect_set("id")).alias("event_ids"),
    )


def merge_status_state(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge batch state into the state by placed_order_id: insert new orders; keep the later
    latest event (time, then status id, then id); join the event id sets."""
    j = state.alias("s").join(batch.alias("b"), "placed_order_id", "full_outer")
    return j.select(
        "placed_order_id",
        F.greatest(F.col("s.last"), F.col("b.last")).alias("last"),
        F.array_sort(
            F.array_union(
                F.coalesce(F.col("s.event_ids"), F.array().cast("array<bigint>")),
                F.coalesce(F.col("b.event_ids"), F.array().cast("array<bigint>")),
            )
        ).alias("event_ids"),
    )


def merge_status_events(spark: SparkSession, state_folder: str, events: DataFrame) -> str:
    """Merge one batch of status events into the state table kept under ``state_folder`` and
    write the result as its newest version; returns the version folder."""
    empty = spark.createDataFrame([], _STATE_SCHEMA)
    return merge_parts(spark, state_folder, "placed_order_id", status_batch_state(events), merge_status_state, empty)


def current_status_view(state: DataFrame, status_catalog: DataFrame) -> DataFrame:
    """The state as placed_order_id, status_catalog_id, status_name, status_time, events."""
    catalog = status_catalog.select(F.col("id").alias("status_catalog_id"), "status_name")
    return state.select(
        "placed_order_id",
        F.col("last.status_catalog_id").alias("status_catalog_id"),
        F.col("last.status_time").alias("status_time"),
        F.size("event_ids").cast("long").alias("events"),
    ).join(catalog, "status_catalog_id", "left").select(
        "placed_order_id", "status_catalog_id", "status_name", "status_time", "events"
    )


# Row updates by id ------------------------------------------------------------------------------


def merge_by_id(
    base: DataFrame, updates: DataFrame, set_columns: list[str], required: list[str]
) -> DataFrame:
    """``base`` with ``updates`` applied by id: a matching row takes the update's
    ``set_columns``; an update with an unknown id is inserted only if it has every column of
    ``required`` filled.  Repeated update rows with one id must agree; applying the same
    updates again changes nothing."""
    upd = updates.dropDuplicates(["id"])
    cols = base.columns
    b = base.alias("b")
    u = upd.alias("u")
    matched = b.join(u, F.col("b.id") == F.col("u.id"), "left").select(
        *[
            (F.when(F.col("u.id").isNotNull(), F.col(f"u.{c}")).otherwise(F.col(f"b.{c}")) if c in set_columns else F.col(f"b.{c}")).alias(c)
            for c in cols
        ]
    )
    new = upd.join(base.select("id"), "id", "left_anti")
    for c in cols:
        if c not in new.columns:
            new = new.withColumn(c, F.lit(None).cast(base.schema[c].dataType))
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    return matched.unionByName(new.where(ok).select(*cols))


def merge_updates(
    spark: SparkSession,
    folder: str,
    updates: DataFrame,
    set_columns: list[str],
    required: list[str],
    base: DataFrame | None = None,
) -> str:
    """Merge ``updates`` into the newest version of the table under ``folder`` (or into
    ``base`` when there is none yet) and write the result as the newest version."""
    return merge_parts(
        spark, folder, "id", updates, lambda rows, new: merge_by_id(rows, new, set_columns, required), base
    )


# Order-line facts ------------------------------------------------------------------------------

PROGRESS = "_progress"


def _committed(spark: SparkSession, facts_folder: str) -> DataFrame | None:
    written = finished(spark, f"{facts_folder.rstrip('/')}/{PROGRESS}/*.json")
    return spark.read.json(written) if written else None


def last_processed_order(spark: SparkSession, facts_folder: str) -> int | None:
    progress = _committed(spark, facts_folder)
    if progress is None:
        return None
    return progress.agg(F.max("last_order_id")).first()[0]


def read_order_facts(spark: SparkSession, facts_folder: str) -> DataFrame | None:
    """The committed fact rows (uncommitted attempts are never read)."""
    progress = _committed(spark, facts_folder)
    if progress is None:
        return None
    parts = [r["part"] for r in progress.select("part").collect()]
    return spark.read.parquet(*parts)


def order_fact_rows(placed_order: DataFrame, order_item: DataFrame) -> DataFrame:
    orders = placed_order.select(
        F.col("id").alias("placed_order_id"), "customer_id", "delivery_city_id", "time_placed"
    )
    lines = order_item.select(
        F.col("id").alias("order_item_id"), "placed_order_id", "item_id", "quantity", "price"
    )
    return lines.join(orders, "placed_order_id").select(
        "order_item_id", "placed_order_id", "customer_id", "delivery_city_id", "time_placed",
        "item_id", "quantity", "price",
    )


def append_order_facts(
    spark: SparkSession,
    facts_folder: str,
    placed_order: DataFrame,
    order_item: DataFrame,
    up_to_order_id: int | None = None,
) -> int | None:
    """Add the lines of orders after the last processed order id (up to ``up_to_order_id``)
    to the fact table under ``facts_folder``.  Rows go to a new part folder, then a progress
    record naming the part and the last order id commits them; returns that id."""
    last = last_processed_order(spark, facts_folder)
    orders = placed_order
    if last is not None:
        orders = orders.where(F.col("id") > F.lit(last))
    if up_to_order_id is not None:
        orders = orders.where(F.col("id") <= F.lit(up_to_order_id))
    top = orders.agg(F.max("id")).first()[0]
    if top is None:
        return last
    part = f"{facts_folder.rstrip('/')}/part-{top}-{uuid.uuid4().hex[:8]}"
    order_fact_rows(orders.where(F.col("id") <= F.lit(top)), order_item).write.parquet(part)
    spark.createDataFrame([(part, int(top))], "part string, last_order_id bigint").coalesce(1).write.json(
        f"{facts_folder.rstrip('/')}/{PROGRESS}/{top}-{uuid.uuid4().hex[:8]}.json"
    )
    return top
